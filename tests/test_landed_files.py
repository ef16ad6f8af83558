"""Landed-file scans and the repair job."""

from __future__ import annotations

import json
import re

from cohortlens.plans.repair import repair_audit, repair_files
from pyspark.sql import functions as F

from cohortlens.sources import landed

# Made-up file contents for the test, including deliberately broken files.
FILES = [
    ("l/Cohort_1.json", '[{"full_name":"a"},"oops",null,[1],3,{}]'),
    ("l/Cohort_2.json", '["{}",{}]'),
    ("l/Cohort_3.json", "[]"),
    ("l/Cohort_3.v2.json", '[\n  {"public_identifier": "p-1", "x": {"y": [1, 2]}},\n  {"public_identifier": 5}\n]'),
    ("l/Cohort_4.json", ""),
    ("l/Cohort_5.json", '[{"a": 1}, {"b"'),
    ("l/Cohort_6.json", '{"public_identifier": "top"}'),
    ("l/cohort_id=7/part-0.json", '{"public_identifier": "a"}\n{"public_identifier": "b"}\n'),
]


def _files(spark):
    return spark.createDataFrame(FILES, "path string, content string")


def test_elements_and_kinds(spark):
    rows = landed.json_elements(_files(spark)).collect()
    got = {(r.path, r.pos): (r.kind, r.public_identifier) for r in rows}
    assert [got[("l/Cohort_1.json", i)][0] for i in range(6)] == \
        ["object", "string", "null", "array", "number", "object"]
    assert got[("l/Cohort_2.json", 0)] == ("string", None)
    assert got[("l/Cohort_3.v2.json", 0)] == ("object", "p-1")
    assert got[("l/Cohort_3.v2.json", 1)] == ("object", None)
    assert {p for p, _ in got} == {"l/Cohort_1.json", "l/Cohort_2.json", "l/Cohort_3.v2.json"}


def test_objects_only(spark):
    rows = landed.json_objects(_files(spark)).collect()
    got = sorted((r.path, r.pos, r.n_keys) for r in rows)
    assert got == [("l/Cohort_1.json", 0, 1), ("l/Cohort_1.json", 5, 0), ("l/Cohort_2.json", 1, 0),
                   ("l/Cohort_3.v2.json", 0, 2), ("l/Cohort_3.v2.json", 1, 1)]


def test_raw_stats(spark):
    got = {r.path: (r.n_chars, r.n_bytes, r.n_lines) for r in landed.raw_file_stats(
        spark.createDataFrame([("a", ""), ("b", "é\n"), ("c", "x")], "path string, content string")).collect()}
    assert got == {"a": (0, 0, 0), "b": (2, 3, 2), "c": (1, 1, 1)}


def test_repair_writes_objects_in_order(spark, scratch):
    counts = {r.path: (r.n_before, r.n_after) for r in repair_files(_files(spark), scratch).collect()}
    assert counts == {"l/Cohort_1.json": (6, 2), "l/Cohort_2.json": (2, 1), "l/Cohort_3.json": (0, 0),
                      "l/Cohort_3.v2.json": (2, 2)}
    repaired = {r.path: json.loads(r.content) for r in spark.read.parquet(f"{scratch}/files").collect()}
    assert repaired["l/Cohort_1.json"] == [{"full_name": "a"}, {}]
    assert repaired["l/Cohort_3.v2.json"] == [{"public_identifier": "p-1", "x": {"y": [1, 2]}},
                                              {"public_identifier": 5}]
    problems = {r.path: r.problem for r in spark.read.parquet(f"{scratch}/problems").collect()}
    assert problems == {"l/Cohort_4.json": "empty", "l/Cohort_5.json": "unparseable",
                        "l/Cohort_6.json": "not_array", "l/cohort_id=7/part-0.json": "not_array"}


def test_repair_audit_by_cohort(spark):
    got = {r.cohort_id: (r.n_files, r.n_before, r.n_after) for r in repair_audit(_files(spark)).collect()}
    assert got == {1: (1, 6, 2), 2: (1, 2, 1), 3: (2, 2, 2)}


def test_landed_cohorts_both_layouts(spark):
    got = sorted(r.cohort_id for r in landed.landed_cohorts(_files(spark)).collect())
    assert got == [1, 2, 3, 4, 5, 6, 7]


def test_read_raw_files_includes_empty(spark, scratch):
    import os
    os.makedirs(f"{scratch}/in/cohort_id=3")
    open(f"{scratch}/in/Cohort_1.json", "w").write("[{}]")
    open(f"{scratch}/in/Cohort_2.json", "w").close()
    open(f"{scratch}/in/cohort_id=3/part-0.json", "w").write('{"a":1}\n')
    files = landed.read_raw_files(spark, f"{scratch}/in")
    names = sorted(r.path.rsplit("/", 2)[-1] for r in files.collect())
    assert names == ["Cohort_1.json", "Cohort_2.json", "part-0.json"]
    assert sorted(r.cohort_id for r in landed.landed_cohorts(files).collect()) == [1, 2, 3]
    assert landed.read_raw_files(spark, f"{scratch}/missing").count() == 0


def test_only_whole_arrays_count_and_numbers_keep_their_digits(spark):
    long_number = "1" * 45
    files = spark.createDataFrame([
        ("good", f'[{{"a":{long_number}}}, "{{}}", {{"b":1,"b":2}}]'), ("tail", '[{"a":1}] junk'), ("two", "[1],[2]"),
        ("object", '{"a":1}'), ("cut", '[{"a":1')], "path string, content string")
    found = landed.repaired_files(files).collect()
    assert [(r.path, r.n_before, r.n_after, r.content) for r in found] == [
        ("good", 3, 2, f'[{{"a":{long_number}}},{{"b":1,"b":2}}]')]
    problems = {r.path: r.p for r in files.select("path", landed.file_problem(F.col("content")).alias("p")).collect()}
    assert problems == {"good": None, "tail": "unparseable", "two": "unparseable", "object": "not_array",
                        "cut": "unparseable"}


def test_text_after_an_array_is_reported(spark, scratch):
    # made-up contents that close an enclosing array themselves
    files = spark.createDataFrame([("Cohort_1.json", '[{"a":1}],[2]] junk'), ("Cohort_2.json", '[{"a":1}],["x"]]'),
                                   ("Cohort_3.json", '[{"a":1}] [2]')], "path string, content string")
    assert landed.json_elements(files).collect() == [] and repair_files(files, scratch).collect() == []
    assert {r.problem for r in spark.read.parquet(f"{scratch}/problems").collect()} == {"unparseable"}


def test_repair_keeps_numbers_as_written(spark):
    objects = ['{"a":0.12345678901234567890123,"b":-1.50}', '{"n":[1e400,1E-5,12345678901234567890123],"é":"1.50, \\"2.0\\" -3"}',
               '{"last":"x 5"}']
    files = spark.createDataFrame([("Cohort_1.json", f"[{objects[0]}, 7.10, {objects[1]},null ,{objects[2]}]")],
                                  "path string, content string")
    assert [r.content for r in landed.repaired_files(files).collect()] == ["[" + ",".join(objects) + "]"]


def test_repair_of_a_large_file(spark):
    item = {"text": 'words "quoted" 12.50 and \\ more ' * 50, "n": 0.5}
    text = json.dumps([{**item, "id": i} for i in range(5000)])
    files = spark.createDataFrame([("Cohort_1.json", text)], "path string, content string")
    assert json.loads(landed.repaired_files(files).first().content) == json.loads(text)


def test_a_file_is_not_parsed_again_for_each_element(spark):
    files = spark.createDataFrame([("x/Cohort_2.json", '[{"a":1},"{}",{"b":2.50}]')], "path string, content string")
    objects = landed.landed_objects(files)
    assert [tuple(r) for r in objects.collect()] == [(2, '{"a":1}'), (2, '{"b":2.50}')]
    plan = objects._jdf.queryExecution().optimizedPlan().toString()
    # the kind is taken from the element at hand, not from an array parsed for it
    assert set(re.findall(r"schemaOfVariant\((\w+)", plan)) == {"lambda"}
