"""Matching and graph components against brute-force Python versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from cohortlens.operators import components, matching
from tests.helpers import profile_row, profiles_df

DEGREES = ["MS", "BS", "PhD", "MBA"]
SCHOOLS = ["Elm", "Oak", "Ash"]
FIELDS = ["Data", "Math", "Bio"]
COMPANIES = ["Acme", "Birch", "Cedar", "Dune", "Elk", "Fjord"]
LANGS = ["English", "Spanish", "French"]
WORDS = ["data", "model", "river", "garden", "cloud", "piano", "chess", "bridge"]


def _people(n=70, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        cohort = 30 if i % 5 == 0 else 1 + i % 7
        edu = [(rng.choice(DEGREES), rng.choice(SCHOOLS), rng.choice(FIELDS)) for _ in range(rng.randint(0, 2))]
        jobs = [("Analyst" if rng.random() < .5 else " analyst ", "Hot Co", rng.choice(WORDS), (2015, 1), (2019, 1))]
        jobs += [(rng.choice(["Dev", "Lead"]), rng.choice(COMPANIES), " ".join(rng.choices(WORDS, k=3)),
                  (2019, 2), (2020 + rng.randint(0, 9), 1)) for _ in range(rng.randint(0, 2))]
        rows.append(profile_row(
            i, public_identifier=f"p{i:03d}", source_file=f"l/Cohort_{cohort}.json",
            education=edu, experiences=jobs, languages=rng.sample(LANGS, rng.randint(0, 2)),
            headline=" ".join(rng.choices(WORDS, k=2)), summary=None if i % 9 == 0 else " ".join(rng.choices(WORDS, k=4)),
            volunteer_work=[rng.choice(WORDS)], certifications=[]))
    # an older row of a person that must lose to the newer one
    rows.append(profile_row(999, public_identifier="p001", source_file="l/Cohort_2.json",
                            experiences=[("Old", "Gone Co", None, None, None)],
                            scraped_at=__import__("datetime").datetime(2000, 1, 1)))
    return rows


def _py_tokens(row):
    def norm(v):
        return v.lower().strip() if v is not None else None
    toks = set()
    for e in row["education"] or []:
        if e and all(e[k] for k in ("degree_name", "school", "field_of_study")):
            for kind, key in (("degree", "degree_name"), ("field", "field_of_study"), ("school", "school")):
                if norm(e[key]):
                    toks.add(f"{kind}:{norm(e[key])}")
    days = 0
    for j in row["experiences"] or []:
        if j is None:
            continue
        for kind in ("title", "company"):
            if norm(j[kind]):
                toks.add(f"{kind}:{norm(j[kind])}")
        s, e = j["starts_at"], j["ends_at"]
        if j["company"] and s and e and s["year"] and s["month"] and e["year"] and e["month"]:
            import datetime as dt
            days += (dt.date(e["year"], e["month"], 1) - dt.date(s["year"], s["month"], 1)).days
    for lang in row["languages"] or []:
        if norm(lang):
            toks.add(f"language:{norm(lang)}")
    if row["experiences"] is not None:
        toks.add(f"tenure:{min(max((days // 360) // 5, 0), 4)}")
    return toks


def _persons(rows):
    best = {}
    for r in rows:
        pid = r["public_identifier"]
        key = (r["scraped_at"] is not None, r["scraped_at"] or 0, r["record_id"])
        if pid not in best or key > best[pid][0]:
            best[pid] = (key, r)
    return {pid: v[1] for pid, v in best.items()}


def _brute_jaccard(rows):
    persons = _persons(rows)
    toks = {p: _py_tokens(r) for p, r in persons.items()}
    students = [p for p, r in persons.items() if "Cohort_30" in r["source_file"]]
    alumni = [p for p in persons if p not in students]
    out = {}
    for s in students:
        for a in alumni:
            shared = len(toks[s] & toks[a])
            if shared:
                out[(s, a)] = (shared, shared / len(toks[s] | toks[a]))
    return out


@pytest.fixture(scope="module")
def people(spark):
    rows = _people()
    return rows, profiles_df(spark, rows)


def test_profile_features_match_python(people):
    rows, df = people
    got = defaultdict(set)
    for r in matching.profile_features(df).collect():
        got[r.public_identifier].add(r.token)
    want = {p: _py_tokens(r) for p, r in _persons(rows).items()}
    assert dict(got) == {p: t for p, t in want.items() if t}


@pytest.mark.parametrize("options", [{}, {"max_broadcast_rows": 0, "rows_per_bucket": 3},
                                     {"max_broadcast_bytes": 1}],
                         ids=["broadcast", "salted", "too-many-bytes"])
def test_background_similarity_brute_force(people, options):
    rows, df = people
    got = {(r.student_id, r.alumni_id): (r.shared, r.score)
           for r in matching.background_similarity(df, **options).collect()}
    want = _brute_jaccard(rows)
    assert got.keys() == want.keys()
    for k, (shared, score) in want.items():
        assert got[k][0] == shared and math.isclose(got[k][1], score)


def test_top5_brute_force(people):
    rows, df = people
    want = defaultdict(list)
    for (s, a), (_, score) in _brute_jaccard(rows).items():
        want[s].append((-score, a))
    got = defaultdict(list)
    for r in matching.top5_alumni_matches(df).collect():
        got[r.student_id].append((r.match_rank, r.alumni_id))
    for s, cands in want.items():
        ranked = [a for _, a in sorted(cands)[:5]]
        assert [a for _, a in sorted(got[s])] == ranked


def test_approx_top5_recall(people):
    rows, df = people
    exact = _brute_jaccard(rows)
    by_student = defaultdict(list)
    for (s, a), (_, score) in exact.items():
        by_student[s].append((-score, a))
    approx = matching.approx_top5_matches(df).collect()
    returned = defaultdict(dict)
    for r in approx:
        assert abs(r.score - exact[(r.student_id, r.alumni_id)][1]) <= 0.05
        returned[r.student_id][r.alumni_id] = r.score
    assert all(len(v) <= 5 for v in returned.values())
    hits = total = 0
    for s, cands in by_student.items():
        for neg, a in sorted(cands)[:5]:
            if -neg >= 0.5:
                total += 1
                tied = any(math.isclose(exact[(s, b)][1], -neg) for b in returned[s])
                hits += a in returned[s] or tied
    assert total == 0 or hits / total >= 0.9


def _brute_interest(rows):
    persons = _persons(rows)
    texts = {}
    for p, r in persons.items():
        parts = [r["headline"], r["summary"]] + [j["description"] for j in r["experiences"] or [] if j]
        parts += [v["title"] for v in r["volunteer_work"] or [] if v]
        parts += [c["name"] for c in r["certifications"] or [] if c]
        texts[p] = Counter(t.lower() for t in re.findall(r"[^\W_]+", " ".join(x for x in parts if x)))
    n = len(texts)
    df = Counter(t for c in texts.values() for t in c)
    vecs = {}
    for p, c in texts.items():
        w = {t: tf * math.log((n + 1) / (df[t] + 1)) for t, tf in c.items()}
        norm = math.sqrt(sum(x * x for x in w.values()))
        if norm > 0:
            vecs[p] = {t: x / norm for t, x in w.items()}
    students = [p for p, r in persons.items() if "Cohort_30" in r["source_file"]]
    out = {}
    for s in students:
        for a in persons:
            if a in students or s not in vecs or a not in vecs:
                continue
            score = sum(x * vecs[a].get(t, 0.0) for t, x in vecs[s].items())
            if score > 1e-12:
                out[(s, a)] = score
    return out


def test_interest_similarity_brute_force(people):
    rows, df = people
    got = {(r.student_id, r.alumni_id): r.score for r in matching.interest_similarity(df).collect()}
    want = _brute_interest(rows)
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-12)


def _union_find(persons, edges):
    parent = {p: p for p in persons}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_company = defaultdict(list)
    for p, c in edges:
        by_company[c].append(p)
    for members in by_company.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for p in persons:
        comps[find(p)].append(p)
    return {p: (min(ms), len(ms)) for ms in comps.values() for p in ms}


def test_long_chain_settles_in_few_rounds(spark, monkeypatch):
    rounds, tidy = [], components._tidy
    monkeypatch.setattr(components, "_tidy", lambda edges: rounds.append(1) or tidy(edges))
    chain = spark.range(1000).selectExpr("id + 1 as node", "id as root")
    assert {(r.node, r.root) for r in components.smallest_reachable(chain).collect()} == {
        (i, 0) for i in range(1, 1001)}
    assert len(rounds) <= 1 + 2 * 14


def test_components_union_find(spark):
    rng = random.Random(5)
    persons = [f"q{i:03d}" for i in range(80)]
    edges = set()
    for i, p in enumerate(persons):
        if i % 10 == 0:
            continue  # no employer: a component of its own
        edges.add((p, f"c{rng.randint(0, 60)}"))
        if i % 3 == 0:
            edges.add((p, f"c{rng.randint(0, 60)}"))
    edges |= {(persons[i], f"chain{i}") for i in range(1, 30)} | {(persons[i + 1], f"chain{i}") for i in range(1, 29)}
    edges |= {(p, "hot") for p in persons[40:70]}
    nodes = spark.createDataFrame([(p,) for p in persons], "public_identifier string")
    e = spark.createDataFrame(sorted(edges), "public_identifier string, company string")
    got = {r.public_identifier: (r.component_id, r.component_size)
           for r in components.connected_components(nodes, e).collect()}
    assert got == _union_find(persons, edges)


def test_no_cartesian_products_in_pair_plans(people):
    _, df = people
    for plan_df in (matching.background_similarity(df),
                    matching.background_similarity(df, max_broadcast_rows=0)):
        plan = plan_df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_blended_recommendations_brute_force(people):
    rows, df = people
    bg = {k: v[1] for k, v in _brute_jaccard(rows).items()}
    it = _brute_interest(rows)
    blended = defaultdict(list)
    for pair in set(bg) | set(it):
        b, i = bg.get(pair, 0.0), it.get(pair, 0.0)
        blended[pair[0]].append((-(0.5 * b + 0.5 * i), pair[1], b, i))
    got = defaultdict(list)
    for r in matching.blended_recommendations(df).collect():
        got[r.student_id].append((r.match_rank, r.alumni_id, r.background_score, r.interest_score))
    assert set(got) == set(blended)
    for s, cands in blended.items():
        want = sorted(cands)[:5]
        have = sorted(got[s])
        assert [a for _, a, _, _ in have] == [a for _, a, _, _ in want]
        for (_, _, b, i), (_, _, wb, wi) in zip(have, want):
            assert math.isclose(b, wb) and math.isclose(i, wi, abs_tol=1e-12)


def test_interest_top5_orders_by_score_then_id(people):
    rows, df = people
    it = _brute_interest(rows)
    by_s = defaultdict(list)
    for (s, a), v in it.items():
        by_s[s].append((-round(v, 12), a))
    got = defaultdict(list)
    for r in matching.interest_top5_matches(df).collect():
        got[r.student_id].append((r.match_rank, r.alumni_id))
    for s, cands in by_s.items():
        assert [a for _, a in sorted(got[s])] == [a for _, a in sorted(cands)[:5]]


@pytest.mark.parametrize("rare", [0, 2, 5, 20])
def test_pruned_top5_equals_ranking_all_pairs(people, rare):
    rows, df = people
    want = defaultdict(list)
    for (s, a), (_, score) in _brute_jaccard(rows).items():
        want[s].append((-score, a))
    got = defaultdict(list)
    for r in matching.top5_alumni_matches(df, rare_alumni=rare, max_pair_rows=0).collect():
        got[r.student_id].append((r.match_rank, r.alumni_id, r.score))
    assert set(got) == set(want)
    for s, cands in want.items():
        top = sorted(cands)[:5]
        assert [(a, round(-n, 12)) for n, a in top] == [(a, round(sc, 12)) for _, a, sc in sorted(got[s])]
