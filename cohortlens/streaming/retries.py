"""Putting failed profile lookups up again after growing waits.

A link's attempts are kept in keyed state, so late and repeated responses
find their place, and a timer runs until its wait ends.  The state lies in
RocksDB, and Python needs the protobuf package to reach it.  Every change of a
link's schedule is written under the number of its micro-batch; a batch that
is repeated after a failure writes the same folder again.  Links that were
answered at once are never written.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues
from pyspark.sql.types import StructType

from cohortlens.functions import json_kind
from cohortlens.streaming.jobs import read_stream, run

HOUR = 3_600_000_000  # microseconds
# Several responses to one attempt count as the first of these.
OUTCOMES = [json_kind.SCRAPED, json_kind.DROPPED, json_kind.INVALID]
IDLE_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
FAILED = OUTCOMES.index(json_kind.INVALID)
LINK = "times array<long>, outcomes array<long>, put_up long"
CHANGES = "url string, failures long, last_failed long, retry long, due boolean"
WRITTEN = "url string, failures long, last_failed_at timestamp, retry_at timestamp, due boolean, batch long"

# Spark's driver also loads Retries in a process that doesn't see packages shipped with --py-files.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def failures_in_a_row(attempts: dict[int, int]) -> int:
    """Failed attempts since the latest one with another outcome; attempts maps times to outcomes."""
    count = 0
    for at in sorted(attempts, reverse=True):
        if attempts[at] != FAILED:
            break
        count += 1
    return count


class Retries(StatefulProcessor):
    """Keeps each link's attempts, and a timer until its wait ends."""

    def __init__(self, first_wait: int, longest_wait: int):
        self.first_wait, self.longest_wait = first_wait, longest_wait

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.timers = handle
        self.link = handle.getValueState("link", LINK)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        times, outcomes, put_up = self.link.get() or ([], [], None)
        attempts = dict(zip(times, outcomes))
        listed = failures_in_a_row(attempts) > 0
        for row in rows:
            attempts[row.at] = min(row.outcome, attempts.get(row.at, row.outcome))
        change = self.schedule(key[0], attempts, put_up, timerValues)
        if listed or change.failures:
            yield change

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues,
                           expiredTimerInfo: ExpiredTimerInfo) -> Iterator[Row]:
        times, outcomes, put_up = self.link.get()
        change = self.schedule(key[0], dict(zip(times, outcomes)), put_up, timerValues)
        if change.due:  # otherwise a later attempt has replaced the wait
            yield change

    def schedule(self, url: str, attempts: dict[int, int], put_up: int | None, now: TimerValues) -> Row:
        """Store the link, with the failure it was last put up for, and set its timer."""
        failures, last = failures_in_a_row(attempts), max(attempts)
        retry = last + min(self.first_wait * 2 ** max(failures - 1, 0), self.longest_wait)
        waiting = failures > 0 and put_up != last
        due = waiting and retry <= now.getCurrentProcessingTimeInMs() * 1000
        self.link.update((list(attempts), list(attempts.values()), last if due else put_up))
        if waiting and not due:
            self.timers.registerTimer(retry // 1000 + 1)
        return Row(url=url, failures=failures, last_failed=last, retry=retry, due=due)


def retry_stream(spark: SparkSession, source: str, schema: StructType, out_dir: str, checkpoint: str,
                 first_wait: int = HOUR, longest_wait: int = 24 * HOUR, available_now: bool = True,
                 glob: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the retry schedule of failed links up to date in ``out_dir`` while responses arrive.

    The wait doubles with each failure in a row, from first_wait to
    longest_wait (microseconds).  Read the result with retry_schedule and
    links_put_up.  Run it continuously to have links put up the moment their
    wait ends; over the available files only, that happens with the next
    batch of responses.
    """
    outcome = F.array_position(F.array(*map(F.lit, OUTCOMES)), json_kind.response_outcome("body")) - 1
    attempts = read_stream(spark, source, schema, max_files_per_trigger, glob).where(
        "url is not null and fetched_at is not null").select(
        "url", F.unix_micros("fetched_at").alias("at"), outcome.alias("outcome"))
    changes = attempts.groupBy("url").transformWithState(
        Retries(first_wait, longest_wait), CHANGES, "update", "ProcessingTime")

    def write(batch: DataFrame, number: int) -> None:
        batch.select("url", "failures", F.timestamp_micros("last_failed").alias("last_failed_at"),
                     F.timestamp_micros("retry").alias("retry_at"), "due").write.mode("overwrite").parquet(
            f"{out_dir}/batch={number}")
    writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    # batches without rows only serve the timers, and would keep a run over the available files from ending
    settings = {IDLE_BATCHES: str(not available_now).lower(), STATE_STORE: ROCKSDB}
    previous = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        return run(writer, available_now)
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


def retry_schedule(spark: SparkSession, out_dir: str) -> DataFrame:
    """url, failures, last_failed_at, retry_at of every link whose latest attempt failed."""
    changes = spark.read.schema(WRITTEN).parquet(out_dir)
    latest = changes.groupBy("url").agg(F.max_by(F.struct("failures", "last_failed_at", "retry_at"), "batch").alias("now"))
    return latest.select("url", "now.*").where("failures > 0")


def links_put_up(spark: SparkSession, out_dir: str, after_batch: int = -1) -> DataFrame:
    """url, last_failed_at, batch of every link put up for lookup since a batch: once for each failure."""
    return spark.read.schema(WRITTEN).parquet(out_dir).where(F.col("due") & (F.col("batch") > after_batch)).select(
        "url", "last_failed_at", "batch")
