"""Tables stored as folders of files, and tables that lack a column."""

from __future__ import annotations

import os
import shutil

import pytest

from cohortlens import queries


@pytest.fixture()
def folder_tables(spark, data_root, scratch):
    """A copy of the tables in which responses and profiles are folders of several files."""
    source = os.path.join(data_root, "sf0.001")
    for name in ("roster", "landed_files", "profile_docs"):
        shutil.copy(f"{source}/{name}.parquet", f"{scratch}/{name}.parquet")
    for name in ("responses", "profiles"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(5).write.parquet(f"{scratch}/{name}.parquet")
    return source, scratch


@pytest.mark.parametrize("name", ["stream_load_profiles", "stream_route_responses", "stream_lookup_audit_hourly",
                                  "stream_dedupe_responses"])
def test_streams_read_one_file_and_many_alike(spark, folder_tables, name):
    one, many = (sorted(map(str, getattr(queries, name)(spark, d).collect())) for d in folder_tables)
    assert one == many and one


def test_absent_columns_are_null(spark, data_root, scratch):
    spark.read.parquet(f"{data_root}/sf0.001/profiles.parquet").drop("certifications", "city").write.parquet(
        f"{scratch}/profiles.parquet")
    found = queries.load_profiles(spark, scratch)
    assert found.count() > 0 and found.where("city is not null").isEmpty()
