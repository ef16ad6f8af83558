"""Keep an extract's outputs up to date while lookup responses arrive.

The outputs are those of :mod:`cohortlens.plans.extract`.  At first every
attempt counts as failed.  Each micro-batch then

1. adds its responses to ``received/``, filed by batch and by the cohorts
   whose roster holds their links (others are left out);
2. routes the cohorts it touched anew, from all their responses so far;
3. replaces the outputs of just these cohorts.

A response's place among the others follows from its own time, so the order of
arrival does not matter.  A batch repeated after a failure writes the same
files again, and no earlier batch's responses are ever rewritten.  Every batch
adds a file per cohort it touches: prefer fewer, larger batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohortlens.operators.joins import broadcast_if_small
from cohortlens.operators.responses import roster_attempts
from cohortlens.plans import extract
from cohortlens.streaming.jobs import read_stream, run

RECEIVED_SCHEMA = "url string, fetched_at timestamp, http_status int, body string, batch long, cohort_id int"


def file_responses(batch: DataFrame, roster: DataFrame, path: str) -> None:
    """Write a batch's responses by cohort; a link on several cohorts' rosters goes to each."""
    links = roster_attempts(roster).where("cohort_id is not null and profile_url != ''").select(
        "cohort_id", F.col("profile_url").alias("url")).distinct()
    (batch.select("url", "fetched_at", "http_status", "body").join(links, "url")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("cohort_id").parquet(path))


def empty_cohorts(written: DataFrame, remaining: DataFrame, write_none) -> None:
    """Empty the written cohorts that have no rows any more.

    ``written`` has the rows on storage of the cohorts in question and
    ``remaining`` those that should be there.  Replacing partitions passes
    over cohorts without new rows, so these are written one by one.
    """
    stale = written.select("cohort_id").distinct().join(remaining.select("cohort_id").distinct(), "cohort_id", "left_anti")
    for row in stale.collect():
        write_none(row.cohort_id)


def refresh_cohorts(spark: SparkSession, roster: DataFrame, received: DataFrame, touched: DataFrame,
                    out_dir: str) -> None:
    """Route the ``touched`` cohorts from all responses received and replace their outputs."""
    touched = broadcast_if_small(touched)
    attempts = roster_attempts(roster).join(touched, "cohort_id", "left_semi").drop("cohort_id")
    responses = received.join(touched, "cohort_id", "left_semi").drop("cohort_id", "batch")
    with extract.routed_once(spark, attempts, responses, out_dir) as routed:
        extract.write_outputs(routed, out_dir)
        nothing = spark.createDataFrame([], "value string")
        empty_cohorts(extract.read_objects(spark, out_dir).join(touched, "cohort_id", "left_semi"),
                      routed.where("outcome = 'scraped'"),
                      lambda c: nothing.write.mode("overwrite").text(f"{out_dir}/objects/cohort_id={c}"))
        empty_cohorts(extract.read_rejects(spark, out_dir).join(touched, "cohort_id", "left_semi"),
                      routed.where("outcome = 'invalid'"),
                      lambda c: nothing.write.mode("overwrite").csv(f"{out_dir}/rejects/cohort_id={c}"))


def extract_cohorts_stream(spark: SparkSession, roster: DataFrame, source: str, schema: StructType, out_dir: str,
                           checkpoint: str, available_now: bool = True, glob: str | None = None,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Route responses arriving in ``source`` and keep the extract in ``out_dir`` up to date.

    After all responses have arrived the outputs equal those of
    ``extract_cohorts`` over the same tables.
    """
    # cohorts without outputs start with every attempt failed; the others stay as they are
    extract.extract_cohorts(spark, roster, spark.createDataFrame([], schema), out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        file_responses(batch, roster, f"{out_dir}/received/batch={batch_id}")
        received = spark.read.schema(RECEIVED_SCHEMA).parquet(f"{out_dir}/received")
        touched = received.where(F.col("batch") == batch_id).select("cohort_id").distinct()
        refresh_cohorts(spark, roster, received, touched, out_dir)

    writer = (read_stream(spark, source, schema, max_files_per_trigger, glob=glob).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    return run(writer, available_now)
