"""From roster to collection in one run.

Cohorts with landed files are read from those; only the others are looked up
among the responses, and their objects, rejects and audit are written as the
extract job does.  All objects are flattened into documents.

Outputs under ``out_dir``: ``extract/`` (see :mod:`cohortlens.plans.extract`),
``problems/`` (landed files that hold nothing readable) and ``documents/``,
partitioned by cohort.  A rerun replaces the cohorts it loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.functions import json_kind
from cohortlens.functions.cohort import folder_cohort_ids
from cohortlens.operators import profiles as prof
from cohortlens.operators.responses import roster_attempts
from cohortlens.plans.collection import read_version
from cohortlens.plans.extract import extract_cohorts, read_objects
from cohortlens.sources.landed import file_problem, landed_cohorts, landed_objects


def ingest_cohorts(spark: SparkSession, roster: DataFrame, responses: DataFrame, files: DataFrame,
                   out_dir: str) -> DataFrame:
    """Bring every roster cohort into the collection at ``out_dir``; returns its documents."""
    landed = landed_cohorts(files)
    attempts = roster_attempts(roster)
    new = attempts.join(landed, "cohort_id", "left_anti").select("roster_seq", "cohort_label", "profile_url")
    extract_cohorts(spark, new, responses, f"{out_dir}/extract")

    # many files may lie in one split of their table, and parsing them takes longest
    files = files.repartition(4 * spark.sparkContext.defaultParallelism, "path")
    by_line = (F.size(folder_cohort_ids("path")) > 0) & F.exists(
        F.split("content", "\n"), lambda line: json_kind.response_outcome(line) == json_kind.SCRAPED)
    files.select("path", F.when(~by_line, file_problem(F.col("content"))).alias("problem")).where(
        "problem is not null").write.mode("overwrite").parquet(f"{out_dir}/problems")

    on_roster = attempts.where("cohort_id is not null").select("cohort_id").distinct()
    earlier = landed_objects(files).join(on_roster, "cohort_id", "left_semi")
    scraped = read_objects(spark, f"{out_dir}/extract").join(landed, "cohort_id", "left_anti")
    parsed = earlier.union(scraped.select("cohort_id", "body")).select(
        F.concat(F.lit("Cohort_"), "cohort_id").alias("cohort"), F.from_json("body", schemas.PROFILE).alias("p"))
    # gathered by cohort before flattening, so that each object is parsed once
    gathered = parsed.hint("rebalance", "cohort").select("cohort", "p.*")
    docs = prof.flatten_profiles(gathered, keep=["cohort"]).select(*schemas.DOCUMENT_COLUMNS)
    (docs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("cohort").parquet(f"{out_dir}/documents"))
    return read_version(spark, f"{out_dir}/documents", docs.schema)
