"""Load job: landed nested profiles to the flat, cohort-tagged table.

Rows are flattened where they are read, then gathered by cohort so that a
cohort gets few files; Spark splits cohorts that are too large for one task.
The write uses dynamic partition overwrite, so a rerun replaces exactly the cohorts it
loads and never duplicates documents; cohorts absent from the input stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.functions.text import is_blank
from cohortlens.operators import profiles as prof
from cohortlens.session import path_exists


def load_profiles(profiles: DataFrame, path: str, keep: list[str] | None = None) -> DataFrame:
    """Flatten, tag and write ``profiles`` into the table at ``path``.

    Returns the whole table read back (all cohorts, earlier ones included).
    """
    docs = prof.to_documents(profiles, keep=keep)
    # few files per cohort, and a large cohort's rows over several tasks
    (docs.hint("rebalance", "cohort").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("cohort").parquet(path))
    return read_flat_table(profiles.sparkSession, path, docs.schema)


def read_flat_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def split_valid(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, bad): bad rows have a NULL, empty or white-space identifier."""
    bad = is_blank("public_identifier")
    return profiles.where(~bad), profiles.where(bad)


def quarantine(profiles: DataFrame, quarantine_path: str) -> DataFrame:
    """Write rows without a usable identifier to a quarantine table.

    Returns the good rows, unchanged, for the next step.  The bad rows are
    written whole (all columns) so they can be inspected and replayed; those
    set aside by an earlier run (same record_id) aren't written again.
    """
    good, bad = split_valid(profiles)
    if path_exists(profiles.sparkSession, quarantine_path):
        known = profiles.sparkSession.read.schema(profiles.schema).parquet(quarantine_path).select("record_id").distinct()
        bad = bad.join(known, "record_id", "left_anti").select(*profiles.columns)
    bad.write.mode("append").parquet(quarantine_path)
    return good
