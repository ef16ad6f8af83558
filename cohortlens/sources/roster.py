"""Roster scans.

A roster lists profile links by cohort.  Columns are taken by name, so extra
columns and any column order are fine.  Empty cells are empty text, never
NULL, and values are returned exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_roster_csv(spark: SparkSession, path: str, label_col: str = "Cohort",
                    url_col: str = "LinkedIn", seq_col: str | None = None) -> DataFrame:
    """Read a roster CSV with a header; every value is text.

    ``multiLine`` and ``escape='"'`` read quoted cells with embedded commas,
    newlines and doubled quotes correctly.  Without a sequence column the row
    order is captured right after the scan with a monotonically increasing
    id, which follows file and line order.
    """
    raw = (spark.read.option("header", "true").option("multiLine", "true")
           .option("escape", '"').option("inferSchema", "false")
           .csv(path))
    seq = (F.col(seq_col).cast("long") if seq_col
           else F.monotonically_increasing_id())
    return raw.select(seq.alias("roster_seq"),
                      F.col(f"`{label_col}`").alias("cohort_label"),
                      F.col(f"`{url_col}`").alias("profile_url"))


def normalise_roster(roster: DataFrame) -> DataFrame:
    """roster_seq, cohort_label, profile_url with NULL text as ''."""
    return roster.select(
        "roster_seq",
        F.coalesce(F.col("cohort_label"), F.lit("")).alias("cohort_label"),
        F.coalesce(F.col("profile_url"), F.lit("")).alias("profile_url"))
