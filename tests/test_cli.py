"""The command-line entry point."""

from __future__ import annotations

import os

from cohortlens.__main__ import available, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    for name in ("load_profiles", "recommend_alumni", "parse_cohort_id", "stream_load_profiles"):
        assert name in out
    assert all(fn.__doc__ for fn in available().values())


def test_runs_a_job(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "degree_mix")
    assert main(["degree_mix_by_cohort", "--tables", tables, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_candidate_probability():
    from cohortlens.operators.matching import candidate_probability
    assert candidate_probability(1.0) == 1.0 and candidate_probability(0.0) == 0.0
    assert candidate_probability(0.5) > 0.95 and candidate_probability(0.2) < 0.2
