"""Queries over the project's tables, checked against SQL or brute force.

The table folders come from TEST_DATA_DIR (the folder holding sf0.001 and
the other scales).  Queries with a reference SQL statement are compared with
DuckDB; the others with a direct Python computation over the same rows.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from cohortlens import queries as q
from cohortlens import reference_sql

TABLES = ["roster", "responses", "profiles", "landed_files", "profile_docs"]
# table folders under TEST_DATA_DIR to check; TEST_SCALES picks others
SCALES = os.environ.get("TEST_SCALES", "sf0.001,odd").split(",")


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=SCALES)
def table_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.exists(os.path.join(path, "profiles.parquet")):
        pytest.skip(f"no tables in {path}")
    return path


@pytest.fixture(scope="module")
def duck(table_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_dir}/{t}.parquet')")
    return con


def _rows(duck, sql):
    res = duck.execute(sql)
    cols = [c[0] for c in res.description]
    return [dict(zip(cols, r)) for r in res.fetchall()]


def _outcome(body):
    if body is None:
        return "invalid"
    try:
        value = json.loads(body)
    except ValueError:
        return "invalid"
    return "scraped" if isinstance(value, dict) else "dropped"


def _cohort_id(label):
    if label is None:
        return None
    toks = re.split(r"[\t\n\x0b\x0c\r \x85\xa0  -     　]+",
                    label.strip("\t\n\x0b\x0c\r \x85\xa0       "
                                "         　"))
    tok = toks[-1] if toks else ""
    if not re.fullmatch(r"[+-]?[0-9]+", tok):
        return None
    v = int(tok)
    return v if -2**31 <= v < 2**31 else None


def test_roster_reports(spark, table_dir, duck):
    roster = _rows(duck, "SELECT roster_seq, cohort_label, profile_url FROM roster")
    groups = defaultdict(list)
    for r in sorted(roster, key=lambda r: r["roster_seq"]):
        groups[_cohort_id(r["cohort_label"])].append(r["profile_url"])
    urls = {r.cohort_id: list(r.urls) for r in q.group_urls_by_cohort(spark, table_dir).collect()}
    assert urls == {c: [u or "" for u in us] for c, us in groups.items() if c is not None}
    report = {r.cohort_id: tuple(r[1:]) for r in q.roster_quality_report(spark, table_dir).collect()}
    want = {}
    for c, us in groups.items():
        blank = sum(1 for u in us if u is None or u.strip() == "")
        distinct = len({u for u in us if u is not None and u.strip() != ""})
        want[c] = (len(us), blank, distinct, len(us) - blank - distinct)
    assert report == want
    paths = {r.cohort_id: (r.profiles_path, r.rejects_path) for r in q.cohort_paths(spark, table_dir).collect()}
    assert paths == {c: (f"profiles/Cohort_{c}.json", f"invalid_profiles/Cohort_{c}.csv")
                     for c in groups if c is not None}


def _landed_ids(paths):
    ids = set()
    for p in paths:
        m = re.match(r"Cohort_([0-9]+)\.", p.rsplit("/", 1)[-1])
        d = re.search(r"(?:^|/)cohort_id=([0-9]+)/", p)
        if m:
            ids.add(int(m.group(1)))
        elif d:
            ids.add(int(d.group(1)))
    return ids


def test_landed_scans(spark, table_dir, duck):
    files = _rows(duck, "SELECT path, content FROM landed_files")
    assert {r.cohort_id for r in q.scan_landed_cohorts(spark, table_dir).collect()} == \
        _landed_ids(f["path"] for f in files)
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null",
             int: "number", float: "number"}
    want_elems, want_repair = {}, {}
    for f in files:
        try:
            value = json.loads(f["content"])
        except ValueError:
            continue
        if not isinstance(value, list):
            continue
        want_repair[f["path"]] = (len(value), sum(isinstance(v, dict) for v in value))
        for i, v in enumerate(value):
            pid = v.get("public_identifier") if isinstance(v, dict) else None
            want_elems[(f["path"], i)] = (kinds[type(v)], pid if isinstance(pid, str) else None)
    got = {(r.path, r.pos): (r.kind, r.public_identifier) for r in q.scan_json_elements(spark, table_dir).collect()}
    assert got == want_elems
    objs = {(r.path, r.pos) for r in q.filter_json_objects(spark, table_dir).collect()}
    assert objs == {k for k, v in want_elems.items() if v[0] == "object"}
    repaired = {r.path: (r.n_before, r.n_after) for r in q.repair_cohort_files(spark, table_dir).collect()}
    assert repaired == want_repair
    stats = {r.path: (r.n_chars, r.n_bytes, r.n_lines) for r in q.scan_raw_files(spark, table_dir).collect()}
    assert stats == {f["path"]: (len(f["content"]), len(f["content"].encode()),
                                 0 if f["content"] == "" else f["content"].count("\n") + 1) for f in files}


def test_language_counts(spark, table_dir, duck):
    want = Counter()
    for r in _rows(duck, "SELECT source_file, languages FROM profiles"):
        cohort = r["source_file"].rsplit("/", 1)[-1].split(".")[0]
        langs = {x.strip() for x in r["languages"] or [] if x is not None and x.strip()}
        for lang in langs:
            want[(cohort, lang)] += 1
    got = {(r.cohort, r.language): r.n_profiles for r in q.language_counts_by_cohort(spark, table_dir).collect()}
    assert got == dict(want)


def test_approximate_reports_within_bounds(spark, table_dir, duck):
    years = defaultdict(list)
    companies = defaultdict(set)
    for r in _rows(duck, "SELECT source_file, experiences FROM profiles"):
        cohort = r["source_file"].rsplit("/", 1)[-1].split(".")[0]
        for e in r["experiences"] or []:
            if e and e["company"] is not None and e["company"].strip():
                companies[cohort].add(e["company"].strip())
    for r in _rows(duck, reference_sql.EXPERIENCE_SUMMARY.replace(
            "SELECT record_id, titles", "SELECT split_part(regexp_replace(source_file, '^.*/', ''), '.', 1) AS cohort, titles")):
        if r["total_years_of_experience"] is not None:
            years[r["cohort"]].append(int(r["total_years_of_experience"]))
    for r in q.approx_distinct_companies_by_cohort(spark, table_dir).collect():
        exact = len(companies[r.cohort])
        assert abs(r.n_companies - exact) <= (2 if exact < 40 else 0.05 * exact)
    assert {r.cohort for r in q.approx_distinct_companies_by_cohort(spark, table_dir).collect()} == \
        {c for c, s in companies.items() if s}
    for r in q.approx_experience_quantiles(spark, table_dir).collect():
        ys = years[r.cohort]
        assert r.n == len(ys)
        for qv, v in ((0.5, r.p50_years), (0.9, r.p90_years)):
            below = sum(y < v for y in ys) / len(ys)
            at_or_below = sum(y <= v for y in ys) / len(ys)
            assert below <= qv + 0.01 and at_or_below >= qv - 0.01


def test_documents_parse_to_loaded_rows(spark, table_dir):
    docs = {r.record_id: json.loads(r.doc) for r in q.rows_to_documents(spark, table_dir).collect()}
    flat = q.flatten_profiles(spark, table_dir).collect()
    tags = {r.record_id: r.cohort for r in q.union_cohorts(spark, table_dir).collect()}
    for r in flat:
        want = r.asDict()
        want.pop("record_id")
        want["cohort"] = tags[r.record_id]
        assert docs[r.record_id] == want


def test_preview_is_first_three(spark, table_dir):
    rows = q.flatten_education(spark, table_dir).collect()
    rows.sort(key=lambda r: (r.public_identifier is None,
                             (r.public_identifier or "").encode("utf-8"), r.record_id))
    assert [r.record_id for r in q.preview_profiles(spark, table_dir).collect()] == \
        [r.record_id for r in rows[:3]]


def test_reconciliation(spark, table_dir, duck):
    want = defaultdict(lambda: [0, set(), 0, set(), 0])
    for r in _rows(duck, "SELECT cohort_label, profile_url FROM roster"):
        c = _cohort_id(r["cohort_label"])
        if c is not None:
            want[c][0] += 1
            if r["profile_url"]:
                want[c][1].add(r["profile_url"])
    for r in _rows(duck, "SELECT source_file, public_identifier FROM profiles"):
        m = re.fullmatch(r"Cohort_([0-9]+)", r["source_file"].rsplit("/", 1)[-1].split(".")[0])
        if m:
            c = int(m.group(1))
            want[c][2] += 1
            if r["public_identifier"] is not None:
                want[c][3].add(r["public_identifier"])
    for r in _rows(duck, "SELECT cohort FROM profile_docs"):
        m = re.fullmatch(r"Cohort_([0-9]+)", r["cohort"])
        if m:
            want[int(m.group(1))][4] += 1
    got = {r.cohort_id: tuple(r[1:]) for r in q.cohort_load_reconciliation(spark, table_dir).collect()}
    assert got == {c: (v[0], len(v[1]), v[2], len(v[3]), v[4]) for c, v in want.items()}


def test_components_on_tables(spark, table_dir, duck):
    persons = {}
    for r in _rows(duck, "SELECT record_id, scraped_at, public_identifier, experiences FROM profiles"):
        pid = r["public_identifier"]
        if pid is None or not pid.strip():
            continue
        key = (r["scraped_at"] is not None, _norm(r["scraped_at"]) or dt.datetime.min, r["record_id"])
        if pid not in persons or key > persons[pid][0]:
            persons[pid] = (key, r["experiences"])
    parent = {p: p for p in persons}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    seen = {}
    for p, (_, exps) in persons.items():
        for e in exps or []:
            c = e["company"].strip() if e and e["company"] else ""
            if c:
                if c in seen:
                    a, b = find(seen[c]), find(p)
                    if a != b:
                        parent[max(a, b)] = min(a, b)
                else:
                    seen[c] = p
    members = defaultdict(list)
    for p in persons:
        members[find(p)].append(p)
    want = {p: (min(ms), len(ms)) for ms in members.values() for p in ms}
    got = {r.public_identifier: (r.component_id, r.component_size)
           for r in q.alumni_employer_components(spark, table_dir).collect()}
    assert got == want


def test_interest_scores_are_cosines(spark, table_dir):
    rows = q.interest_similarity(spark, table_dir).collect()
    assert all(0 < r.score <= 1 + 1e-9 for r in rows)
    assert len({(r.student_id, r.alumni_id) for r in rows}) == len(rows)
    assert math.isfinite(sum(r.score for r in rows))


def test_profiles_from_bodies_brute_force(spark, table_dir, duck):
    def text(v):
        return v if isinstance(v, str) or v is None else json.dumps(v)

    def entries(v, fields):
        if not isinstance(v, list):
            return None
        return [None if e is None else tuple(text(e.get(f)) if not isinstance(e.get(f), dict)
                                             else (e[f].get("year"), e[f].get("month"))
                                             for f in fields) for e in v]
    want = []
    for r in _rows(duck, "SELECT url, body FROM responses"):
        try:
            value = json.loads(r["body"]) if r["body"] is not None else None
        except ValueError:
            continue
        if not isinstance(value, dict):
            continue
        want.append((r["url"], text(value.get("public_identifier")), text(value.get("full_name")),
                     text(value.get("city")),
                     None if value.get("languages") is None else list(value["languages"]),
                     entries(value.get("education"), ["degree_name", "school", "field_of_study"]),
                     entries(value.get("experiences"), ["title", "company", "description",
                                                        "starts_at", "ends_at"]),
                     entries(value.get("certifications"), ["name"])))
    got = []
    for r in q.scan_profiles_json(spark, table_dir).collect():
        def ent(arr, fields):
            if arr is None:
                return None
            return [None if e is None else tuple(
                (e[f]["year"], e[f]["month"]) if f in ("starts_at", "ends_at") and e[f] is not None
                else e[f] for f in fields) for e in arr]
        got.append((r.url, r.public_identifier, r.full_name, r.city,
                    None if r.languages is None else list(r.languages),
                    ent(r.education, ["degree_name", "school", "field_of_study"]),
                    ent(r.experiences, ["title", "company", "description", "starts_at", "ends_at"]),
                    ent(r.certifications, ["name"])))
    assert _sorted(got) == _sorted(want)


@pytest.mark.parametrize("rare", [0, 3, 30])
def test_pruned_top5_on_tables(spark, table_dir, rare):
    from cohortlens.operators import matching
    from cohortlens.sources import tables
    profiles = tables.profiles(spark, table_dir)
    full = matching.top_k(matching.background_similarity(profiles), 5)
    pruned = matching.top5_alumni_matches(profiles, rare_alumni=rare, max_pair_rows=0)
    assert _sorted(pruned.collect()) == _sorted(full.collect())


def test_interest_similarity_equals_sql_within_rounding(spark, table_dir, duck):
    got = {(r.student_id, r.alumni_id): r.score for r in q.interest_similarity(spark, table_dir).collect()}
    want = {(r[0], r[1]): r[2] for r in duck.execute(reference_sql.INTEREST_SIMILARITY).fetchall()}
    # pairs whose score is positive only by rounding noise may differ
    tiny = 1e-12
    assert {k for k, v in got.items() if v > tiny} == {k for k, v in want.items() if v > tiny}
    for k, v in want.items():
        if v > tiny:
            assert math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-12)


def test_blended_and_interest_rankings_on_tables(spark, table_dir):
    bg = {(r.student_id, r.alumni_id): r.score for r in q.background_similarity(spark, table_dir).collect()}
    it = {(r.student_id, r.alumni_id): r.score for r in q.interest_similarity(spark, table_dir).collect()}

    def ranked(scores):
        by_s = defaultdict(list)
        for (s, a), v in scores.items():
            by_s[s].append((-round(v, 9), a))
        return {s: [a for _, a in sorted(c)[:5]] for s, c in by_s.items()}

    def top(df):
        out = defaultdict(list)
        for r in df.collect():
            out[r.student_id].append((r.match_rank, r.alumni_id))
        return {s: [a for _, a in sorted(v)] for s, v in out.items()}

    blended = {k: 0.5 * bg.get(k, 0.0) + 0.5 * it.get(k, 0.0) for k in set(bg) | set(it)}
    assert top(q.blended_recommendations(spark, table_dir)) == ranked(blended)
    assert top(q.interest_top5_matches(spark, table_dir)) == ranked(it)
