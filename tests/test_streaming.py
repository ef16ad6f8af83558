"""Streaming jobs: restarts neither lose nor repeat rows."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from cohortlens.streaming import jobs
from tests.helpers import PROFILE_TABLE, profile_row, profiles_df

RESPONSES = "url string, fetched_at timestamp, http_status int, body string"


def _land(df, folder, name):
    """Write one batch of rows as a new Parquet file in the landing folder."""
    tmp = f"{folder}_staging_{name}"
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.replace(f"{tmp}/{part}", f"{folder}/{name}.parquet")


def test_stream_load_restart_exactly_once(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    os.makedirs(landing)
    rows = [profile_row(i, public_identifier=f"p{i}", source_file=f"l/Cohort_{1 + i % 3}.json",
                        scraped_at=dt.datetime(2024, 1, 1) - dt.timedelta(days=400 * (i % 2)))
            for i in range(12)]
    _land(profiles_df(spark, rows[:5]), landing, "a")
    jobs.run_to_end(jobs.load_profiles_stream(spark, landing, PROFILE_TABLE, out, ckpt))
    assert spark.read.parquet(out).count() == 5
    # restart with the same checkpoint after more files landed, then again
    _land(profiles_df(spark, rows[5:9]), landing, "b")
    _land(profiles_df(spark, rows[9:]), landing, "c")
    jobs.run_to_end(jobs.load_profiles_stream(spark, landing, PROFILE_TABLE, out, ckpt,
                                              max_files_per_trigger=1))
    jobs.run_to_end(jobs.load_profiles_stream(spark, landing, PROFILE_TABLE, out, ckpt))
    got = sorted(r.record_id for r in spark.read.parquet(out).collect())
    assert got == list(range(12))


def test_stream_counts_and_dedupe_across_restarts(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    t0 = dt.datetime(2024, 1, 1, 10, 5)
    late = dt.datetime(2023, 6, 1, 3, 59, 59)
    first = [("u1", t0, 200, "{}"), ("u1", t0, 200, "{}"), ("u2", t0, None, None)]
    second = [("u1", t0, 200, "{}"), ("u3", late, 200, "[]"), ("u1", t0 + dt.timedelta(hours=1), 200, "{}")]
    _land(spark.createDataFrame(first, RESPONSES), landing, "a")
    schema = spark.createDataFrame(first, RESPONSES).schema
    for name, fn in (("counts", jobs.route_counts_stream), ("hourly", jobs.hourly_audit_stream),
                     ("dedupe", jobs.dedupe_responses_stream)):
        jobs.run_to_end(fn(spark, landing, schema, f"{scratch}/{name}", f"{scratch}/{name}_ckpt"))
    _land(spark.createDataFrame(second, RESPONSES), landing, "b")
    for name, fn in (("counts", jobs.route_counts_stream), ("hourly", jobs.hourly_audit_stream),
                     ("dedupe", jobs.dedupe_responses_stream)):
        jobs.run_to_end(fn(spark, landing, schema, f"{scratch}/{name}", f"{scratch}/{name}_ckpt"))
    counts = {r.outcome: r.n_rows for r in spark.read.parquet(f"{scratch}/counts").collect()}
    assert counts == {"scraped": 4, "invalid": 1, "dropped": 1}
    hourly = {(r.window_start, r.outcome): r.n_rows for r in spark.read.parquet(f"{scratch}/hourly").collect()}
    assert hourly == {(dt.datetime(2024, 1, 1, 10), "scraped"): 3,
                      (dt.datetime(2024, 1, 1, 10), "invalid"): 1,
                      (dt.datetime(2024, 1, 1, 11), "scraped"): 1,
                      (dt.datetime(2023, 6, 1, 3), "dropped"): 1}
    deduped = sorted((r.url, r.fetched_at) for r in spark.read.parquet(f"{scratch}/dedupe").collect())
    assert deduped == sorted([("u1", t0), ("u2", t0), ("u3", late), ("u1", t0 + dt.timedelta(hours=1))])
