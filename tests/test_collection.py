"""Collection maintenance: conditions with NULLs, idempotent rewrites, catalog ops."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.operators import collection as coll
from cohortlens.plans import collection as plan
from tests.helpers import profile_row, profiles_df

T0, T1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def _doc(doc_id, pid, cohort, loaded_at=T0, years="1", city="X", summary="s"):
    values = {c: None for c in schemas.COLLECTION_COLUMNS}
    values.update(doc_id=doc_id, public_identifier=pid, cohort=cohort, loaded_at=loaded_at,
                  total_years_of_experience=years, city=city, summary=summary, state="S")
    return tuple(values[c] for c in schemas.COLLECTION_COLUMNS)


def _docs(spark, rows):
    return spark.createDataFrame(rows, schemas.COLLECTION)


def test_update_sees_original_row_and_skips_nulls(spark):
    docs = _docs(spark, [_doc("a", "p", "Cohort_12"), _doc("b", "q", None), _doc("c", "r", "Cohort_1")])
    out = {r.doc_id: r for r in coll.update(
        docs, F.col("cohort") == "Cohort_12",
        {"state": F.lit("Remote"), "city": F.lit(None).cast("string"),
         "summary": F.col("city")}).collect()}
    assert (out["a"].state, out["a"].city, out["a"].summary) == ("Remote", None, "X")
    assert (out["b"].state, out["b"].city) == ("S", "X")
    assert (out["c"].state, out["c"].city) == ("S", "X")


def test_delete_null_condition_survives(spark):
    docs = _docs(spark, [_doc("a", None, "C"), _doc("b", "p", "C", years="-1"),
                         _doc("c", "q", "C", years="abc"), _doc("d", "r", "C", years=None),
                         _doc("e", "s", "C", years="0")])
    years = F.col("total_years_of_experience").try_cast("int")
    cond = F.col("public_identifier").isNull() | (years < 0)
    kept = sorted(r.doc_id for r in coll.delete(docs, cond).collect())
    assert kept == ["c", "d", "e"]


def test_dedupe_keeps_first_and_is_idempotent(spark):
    docs = _docs(spark, [_doc("b", "p", "C", T0), _doc("a", "p", "C", T0), _doc("c", "p", "C", T1),
                         _doc("d", "p", "C", T1, city=None), _doc("e", "p", "C", T0, city=None)])
    once = coll.dedupe(docs)
    assert sorted(r.doc_id for r in once.collect()) == ["a", "e"]
    twice = coll.dedupe(once.select(*schemas.COLLECTION_COLUMNS))
    assert sorted(r.doc_id for r in twice.collect()) == ["a", "e"]


def test_count_and_find(spark):
    docs = _docs(spark, [_doc("a", "p", "Cohort_12"), _doc("b", "q", "cohort_12"), _doc("c", "r", None)])
    assert coll.count(docs, F.col("cohort") == "Cohort_12").first().n_docs == 1
    assert coll.count(docs, F.col("cohort") == "none").first().n_docs == 0
    assert [r.doc_id for r in coll.find(docs, F.col("cohort") == "Cohort_12", ["doc_id"]).collect()] == ["a"]


def test_upsert_replaces_key_and_is_idempotent(spark):
    docs = _docs(spark, [_doc("a", "p1", "Cohort_1"), _doc("b", "p1", "Cohort_1"),
                         _doc("c", "p1", "Cohort_2"), _doc("d", None, "Cohort_1")])
    profiles = profiles_df(spark, [
        profile_row(1, public_identifier="p1", source_file="x/Cohort_1.json", scraped_at=T0, city="old"),
        profile_row(2, public_identifier="p1", source_file="x/Cohort_1.json", scraped_at=T1, city="new"),
        profile_row(3, public_identifier="p1", source_file="x/Cohort_1.json", scraped_at=None, city="none"),
        profile_row(4, public_identifier="  ", source_file="x/Cohort_1.json", city="blank"),
        profile_row(5, public_identifier="p9", source_file="x/Cohort_3.json", city="fresh"),
    ])
    merged = coll.upsert_latest(docs, profiles)
    rows = sorted((r.cohort, r.public_identifier or "", r.city or "") for r in merged.collect())
    assert rows == [("Cohort_1", "", "X"), ("Cohort_1", "p1", "new"), ("Cohort_2", "p1", "X"),
                    ("Cohort_3", "p9", "fresh")]
    ids = {r.doc_id: r.loaded_at for r in merged.collect()}
    assert ids["c"] == ids["d"] == T0 and None not in ids and len(ids) == 4
    assert _rows(coll.content(coll.upsert_latest(merged, profiles))) == _rows(coll.content(merged))


def test_replace_touches_only_the_loaded_cohorts(spark, scratch):
    db = plan.create_database(spark, "replace_test_db", f"{scratch}/db")
    table = f"{db}.docs"
    plan.save_collection(_docs(spark, [_doc("a", "p", "Cohort_1"), _doc("b", "p", "Cohort_1"),
                                       _doc("c", "q", "Cohort_2"), _doc("d", "q", "Cohort_9")]), table)
    fresh = _docs(spark, [_doc("e", "n", "Cohort_2"), _doc("f", "m", "Cohort_3"), _doc("g", "x", "Cohort_4")])
    for _ in range(2):
        found = plan.replace_cohorts(fresh, table, ["Cohort_2", "Cohort_3", "Cohort_9"])
        assert sorted((r.cohort, r.doc_id) for r in found.collect()) == \
            [("Cohort_1", "a"), ("Cohort_1", "b"), ("Cohort_2", "e"), ("Cohort_3", "f")]
    plan.drop(spark, table)


def test_refresh_leaves_a_collection_that_can_be_refreshed_again(spark, scratch):
    docs = _docs(spark, [_doc("a", "p1", "Cohort_1"), _doc("b", "p2", "Cohort_1", T1), _doc("c", "p2", "Cohort_1"),
                         _doc("d", " ", "Cohort_1"), _doc("e", None, "Cohort_2")])
    profiles = profiles_df(spark, [profile_row(1, public_identifier="p1", source_file="x/Cohort_1.json", city="new")])
    once = plan.write_version(coll.refresh(docs, profiles), f"{scratch}/once")
    found = {r.public_identifier: r for r in once.collect()}
    assert set(found) == {"p1", "p2"} and found["p2"].doc_id == "c" and found["p1"].city == "new"
    twice = plan.write_version(coll.refresh(once, profiles), f"{scratch}/twice")
    assert _rows(coll.content(twice)) == _rows(coll.content(once))


def test_catalog_truncate_and_drop(spark, scratch):
    db = plan.create_database(spark, "coll_test_db", f"{scratch}/db")
    table = f"{db}.docs"
    plan.save_collection(_docs(spark, [_doc("a", "p", "Cohort_1"), _doc("b", "q", "Cohort_2")]), table)
    plan.append_documents(_docs(spark, [_doc("a", "p", "Cohort_1")]), table)
    assert spark.table(table).count() == 3
    plan.replace_partitions(_docs(spark, [_doc("z", "p", "Cohort_1")]), table)
    assert sorted(r.doc_id for r in spark.table(table).collect()) == ["b", "z"]
    t = plan.truncate(spark, table).first()
    assert (t.docs_before, t.docs_after, t.still_exists) == (2, 0, True)
    assert set(spark.table(table).columns) == set(schemas.COLLECTION_COLUMNS)
    d = plan.drop(spark, table).first()
    assert (d.existed_before, d.exists_after) == (True, False)
    d = plan.drop(spark, table).first()
    assert (d.existed_before, d.exists_after) == (False, False)


def test_drift_lists_changed_fields(spark):
    docs = _docs(spark, [_doc("a", "p1", "Cohort_1", city="new"), _doc("b", "p1", "Cohort_1", city="X"),
                         _doc("c", "p2", "Cohort_1"), _doc("d", None, "Cohort_1")])
    profiles = profiles_df(spark, [
        profile_row(1, public_identifier="p1", source_file="x/Cohort_1.json", city="new", summary="s",
                    state="S", scraped_at=T1),
        profile_row(2, public_identifier="p1", source_file="x/Cohort_1.json", city="X", scraped_at=T0)])
    # documents hold NULL in the three list columns (flattening gives '') and
    # one year of experience (the profiles have no experiences: NULL)
    fixed = {"languages", "volunteer_work", "certifications", "total_years_of_experience"}
    out = {r.doc_id: sorted(r.changed_fields) for r in coll.drift(docs, profiles).collect()}
    assert out == {"a": sorted(fixed), "b": sorted(list(fixed) + ["city"])}
