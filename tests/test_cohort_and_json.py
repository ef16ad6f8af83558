"""Cohort ids, tags, paths and JSON routing on small hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.cohort import (cohort_id_from_tag, cohort_tag_from_path,
                                         landed_cohort_ids, parse_cohort_id)
from cohortlens.functions.json_kind import response_outcome

LABELS = [
    ("Cohort 7", 7), (" Evening Cohort\t010 ", 10), (" Cohort\t012 ", 12),
    ("Cohort TBD", None), ("Cohort 12a", None), ("Cohort", None), ("", None), (None, None),
    ("Cohort 1 2", 2), ("cohort +5", 5), ("Cohort -3", -3), ("Cohort 99999999999", None),
    ("Cohort\u30007", 7), ("Cohort \u0663", None), ("Cohort 7\u00a0", 7),
]


def test_parse_cohort_id(spark):
    df = spark.createDataFrame([(i, lab) for i, (lab, _) in enumerate(LABELS)], "i int, lab string")
    got = {r.i: r.c for r in df.select("i", parse_cohort_id("lab").alias("c")).collect()}
    assert [got[i] for i in range(len(LABELS))] == [e for _, e in LABELS]


@pytest.mark.parametrize("path,tag", [
    ("profiles/Cohort_7.json", "Cohort_7"), ("a.b/Cohort_7.v2.json", "Cohort_7"),
    ("landing/a.b/Cohort_7.v2.json", "Cohort_7"), ("Cohort_3", "Cohort_3"),
    ("x/cohort_7.JSON", "cohort_7"),
])
def test_cohort_tag(spark, path, tag):
    assert spark.range(1).select(cohort_tag_from_path(F.lit(path))).first()[0] == tag


def test_cohort_ids_from_paths_and_tags(spark):
    rows = [("landing/Cohort_12.json", [12]), ("landing/run/cohort_id=16/part-0.json", [16]),
            ("landing/Cohort_12", []), ("landing/Cohort_x.json", []), ("cohort_id=4/cohort_id=5/Cohort_5.json", [5, 4]),
            ("cohort_id=4/Cohort_5.json", [5, 4]), ("landing/other.json", []), ("cohort_id=99999999999/x", [])]
    df = spark.createDataFrame(rows, "p string, e array<int>")
    for r in df.select(landed_cohort_ids("p").alias("c"), "e").collect():
        assert r.c == r.e
    tags = spark.createDataFrame([("Cohort_12",), ("Cohort_x",), ("cohort_3",), (None,)], "t string")
    assert [r[0] for r in tags.select(cohort_id_from_tag("t")).collect()] == [12, None, None, None]


BODIES = [
    ('{"a":1} x', "invalid"), ('{"a":1,"a":2}', "scraped"), ('{"a":1}]', "invalid"), ("1,2", "invalid"),
    (' \n{"a":1}\t', "scraped"), ("{'a':1}", "invalid"),
    ('{"full_name":"A"}', "scraped"), ('{"message":"quota"}', "scraped"), ("{}", "scraped"),
    ("[{}]", "dropped"), ("[]", "dropped"), ("null", "dropped"), ('"not found"', "dropped"),
    ("3", "dropped"), ("true", "dropped"), ("<html>", "invalid"), (None, "invalid"),
    ('{"a": "cut off', "invalid"), ("", "invalid"), ('{"name":"\\u00e9l\u00e8ve"}', "scraped"),
]


def test_response_outcome(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(BODIES)], "i int, b string")
    got = {r.i: r.o for r in df.select("i", response_outcome("b").alias("o")).collect()}
    assert [got[i] for i in range(len(BODIES))] == [o for _, o in BODIES]


def test_text_after_a_value_makes_a_body_invalid(spark):
    # made-up bodies: some close an enclosing array themselves
    bodies = ['{"a":1},2] junk', '1,2]', '{"a":1},["x"]]', '{"a":1}] ]', '{} {}', '{"a":1},', '[1],[2]] junk', '{}]']
    good = ['{"a":1,"a":2}', ' [1, {"b": "]"}]\n', '"1,2]"', '1']
    rows = spark.createDataFrame([(b,) for b in bodies + good], "body string")
    found = {r.body: r.o for r in rows.select("body", response_outcome("body").alias("o")).collect()}
    assert {found[b] for b in bodies} == {"invalid"}
    assert [found[b] for b in good] == ["scraped", "dropped", "dropped", "dropped"]


def _responses(spark, rows):
    return spark.createDataFrame(rows, "url string, fetched_at timestamp, http_status int, body string")
