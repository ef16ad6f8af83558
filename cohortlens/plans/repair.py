"""Repair job for landed cohort files.

Keeps only the JSON objects of each array file, in their original order and
with all their keys.  Nothing is rewritten in place: the repaired files go to
a new table (``files``: path, n_before, n_after, content) and every file that
is not a JSON array is listed in ``problems`` (path, problem) and left alone.
Each file is one row and one task's worth of work, so the job parallelises
over files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.cohort import landed_cohort_ids
from cohortlens.sources.landed import file_problem, repaired_files


def repair_files(files: DataFrame, out_dir: str) -> DataFrame:
    """Write repaired files and the problem report; return per-file counts."""
    spark = files.sparkSession
    repaired_files(files).write.parquet(f"{out_dir}/files")
    (files.select("path", file_problem(F.col("content")).alias("problem"))
     .where(F.col("problem").isNotNull())
     .write.parquet(f"{out_dir}/problems"))
    return spark.read.parquet(f"{out_dir}/files").select("path", "n_before", "n_after")


def repair_audit(files: DataFrame) -> DataFrame:
    """Per cohort id: qualifying files and their element counts before and after."""
    counts = repaired_files(files).select(F.explode(landed_cohort_ids("path")).alias("cohort_id"),
                                          "n_before", "n_after")
    return (counts.groupBy("cohort_id")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.sum("n_before").cast("long").alias("n_before"),
                 F.sum("n_after").cast("long").alias("n_after")))
