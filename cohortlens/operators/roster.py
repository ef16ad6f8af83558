"""Roster operators: cohort grouping, quality report, paths, landed skipping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.cohort import (parse_cohort_id, profiles_file_name,
                                         rejects_file_name)
from cohortlens.functions.text import is_blank
from cohortlens.operators.joins import broadcast_if_small
from cohortlens.operators.responses import roster_attempts


def group_urls_by_cohort(roster: DataFrame) -> DataFrame:
    """One row per cohort id: its links in roster order ('' for NULL).

    Rows whose label gives no id are left out here; see
    :func:`unparseable_labels` for the report of those rows.
    """
    rows = roster_attempts(roster).where(F.col("cohort_id").isNotNull())
    pairs = F.struct(F.col("roster_seq"), F.coalesce("profile_url", F.lit("")).alias("url"))
    return (rows.groupBy("cohort_id")
            .agg(F.sort_array(F.collect_list(pairs)).alias("items"))
            .select("cohort_id", F.col("items.url").alias("urls")))


def unparseable_labels(roster: DataFrame) -> DataFrame:
    """Roster rows whose cohort label gives no id."""
    return (roster_attempts(roster).where(F.col("cohort_id").isNull())
            .select("roster_seq", "cohort_label", "profile_url"))


def roster_quality_report(roster: DataFrame) -> DataFrame:
    """Per cohort id (NULL for unparseable labels): row and link counts.

    Distinct links are counted exactly with a two-level aggregation: first
    per (cohort, link), combined on the map side, then per cohort.
    """
    rows = roster_attempts(roster).withColumn("blank", is_blank("profile_url"))
    per_url = (rows.groupBy("cohort_id", "blank", "profile_url")
               .agg(F.count(F.lit(1)).alias("n")))
    report = (per_url.groupBy("cohort_id")
              .agg(F.sum("n").cast("long").alias("n_rows"),
                   F.sum(F.when(F.col("blank"), F.col("n")).otherwise(0)).cast("long")
                   .alias("n_blank_url"),
                   F.count_if(~F.col("blank")).cast("long").alias("n_distinct_url")))
    return report.withColumn(
        "n_repeat_url", F.col("n_rows") - F.col("n_blank_url") - F.col("n_distinct_url"))


def cohort_paths(roster: DataFrame, prefix: str = "profiles/") -> DataFrame:
    """Landed-profile and rejected-link file names per distinct cohort id."""
    ids = (roster.select(parse_cohort_id("cohort_label").alias("cohort_id"))
           .where(F.col("cohort_id").isNotNull()).distinct())
    return ids.select("cohort_id",
                      profiles_file_name(F.lit(prefix), "cohort_id").alias("profiles_path"),
                      rejects_file_name("cohort_id").alias("rejects_path"))


def anti_join_landed(roster: DataFrame, landed: DataFrame) -> DataFrame:
    """Roster rows whose cohort has not landed yet (NULL ids left out).

    The landed set has one row per cohort; it is broadcast only after its
    size has been checked.
    """
    rows = (roster_attempts(roster).where(F.col("cohort_id").isNotNull())
            .select("roster_seq", "cohort_id", "profile_url"))
    return rows.join(broadcast_if_small(landed.select("cohort_id")), "cohort_id",
                     "left_anti").select("roster_seq", "cohort_id", "profile_url")
