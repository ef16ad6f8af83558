"""Structured Streaming jobs over landing folders.

Every job takes a source folder of Parquet files (new files are picked up as
they land; ``max_files_per_trigger`` bounds each micro-batch), an output
folder and a checkpoint folder.  The checkpoint holds
the source offsets and the operator state, so a stopped job restarted with
the same checkpoint resumes where it left off: no record is lost or
repeated.

* :func:`load_profiles_stream`  flattens profiles into a cohort-partitioned
  table through the file sink, whose commit log makes the output exactly
  once per record.
* :func:`route_counts_stream`  keeps running outcome counts in state.
* :func:`hourly_audit_stream`  counts outcomes per UTC hour; late rows update
  their own, already emitted hour.  No watermark is set, because no row may
  be dropped for being late; the state holds one small row per (hour,
  outcome).
* :func:`dedupe_responses_stream`  passes each distinct delivery once.  The
  dedupe state keeps every delivery key seen, with a digest in place of the
  body; use the RocksDB state store
  provider for large streams so that state spills to local disk.

Aggregations publish their full, current result on every micro-batch with
``foreachBatch``; each batch overwrites the result table, so replaying a
batch after a failure writes the same table again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohortlens.functions import json_kind
from cohortlens.operators import profiles as prof


def read_stream(spark: SparkSession, source: str, schema: StructType,
                max_files_per_trigger: int | None = None,
                glob: str | None = None) -> DataFrame:
    """Parquet files arriving in the folder ``source`` (optionally only the
    file names matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def load_profiles_stream(spark: SparkSession, source: str, schema: StructType,
                         out_dir: str, checkpoint: str,
                         available_now: bool = True, glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Flatten landing profiles continuously into ``out_dir`` (append, by cohort)."""
    rows = read_stream(spark, source, schema, max_files_per_trigger, glob=glob)
    docs = prof.to_documents(rows, keep=["record_id"])
    writer = (docs.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).partitionBy("cohort")
              .option("path", out_dir))
    return run(writer, available_now)


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def route_counts_stream(spark: SparkSession, source: str, schema: StructType,
                        out_dir: str, checkpoint: str,
                        available_now: bool = True, glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running count of lookup outcomes (outcome, n_rows)."""
    counts = (read_stream(spark, source, schema, max_files_per_trigger, glob=glob)
              .select(json_kind.response_outcome("body").alias("outcome"))
              .groupBy("outcome").agg(F.count(F.lit(1)).alias("n_rows")))
    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_overwrite_each_batch(out_dir)))
    return run(writer, available_now)


def hourly_audit_stream(spark: SparkSession, source: str, schema: StructType,
                        out_dir: str, checkpoint: str,
                        available_now: bool = True, glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Outcome counts per whole UTC hour of fetch time (window_start, outcome, n_rows)."""
    rows = read_stream(spark, source, schema, max_files_per_trigger, glob=glob).select(
        F.window("fetched_at", "1 hour").start.alias("window_start"),
        json_kind.response_outcome("body").alias("outcome"))
    counts = rows.groupBy("window_start", "outcome").agg(F.count(F.lit(1)).alias("n_rows"))
    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_overwrite_each_batch(out_dir)))
    return run(writer, available_now)


def dedupe_responses_stream(spark: SparkSession, source: str, schema: StructType,
                            out_dir: str, checkpoint: str,
                            available_now: bool = True, glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Each distinct (url, fetched_at, http_status, body) delivery, once."""
    rows = (read_stream(spark, source, schema, max_files_per_trigger, glob=glob)
            .select("url", "fetched_at", "http_status", "body", F.sha2("body", 256).alias("body_key"))
            .dropDuplicates(["url", "fetched_at", "http_status", "body_key"]).drop("body_key"))
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out_dir))
    return run(writer, available_now)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
