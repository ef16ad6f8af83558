"""Physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import os

import pytest

from cohortlens import queries as q
from cohortlens.operators import matching
from tests.helpers import profile_row, profiles_df


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def table_dir(data_root):
    path = os.path.join(data_root, "sf0.001")
    if not os.path.exists(os.path.join(path, "profiles.parquet")):
        pytest.skip("no tables")
    return path


@pytest.mark.parametrize("name", ["flatten_profiles", "flatten_education", "rows_to_documents",
                                  "union_cohorts", "education_summary", "experience_summary",
                                  "scan_json_elements", "scan_profiles_json"])
def test_row_wise_queries_have_no_shuffle_and_no_python(spark, table_dir, name):
    plan = _plan(getattr(q, name)(spark, table_dir))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scans_read_only_needed_nested_fields(spark, table_dir):
    plan = _plan(q.certification_names(spark, table_dir))
    assert "ReadSchema: struct<record_id:bigint,certifications:array<struct<name:string>>>" in plan
    plan = _plan(q.top_companies_by_cohort(spark, table_dir))
    assert "experiences:array<struct<company:string>>" in plan


def test_top_k_limits_before_shuffle(spark, table_dir):
    plan = _plan(q.top_companies_by_cohort(spark, table_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_pair_aggregation_reuses_alumni_partitioning(spark):
    rows = [profile_row(i, public_identifier=f"p{i}", source_file=f"l/Cohort_{30 if i % 4 == 0 else 2}.json",
                        languages=["English"], experiences=[("A", "Hot", "x", (2015, 1), (2016, 1))])
            for i in range(40)]
    df = matching.background_similarity(profiles_df(spark, rows))
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
