"""Name matching, identity resolution, alumni search and lookup retries against brute force."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import subprocess
import sys
import time
from collections import Counter

from pyspark import cloudpickle

from cohortlens.operators import identities, names, search
from cohortlens.streaming import jobs, retries
from tests.helpers import profile_row, profiles_df

RESPONSES = "url string, fetched_at timestamp, http_status int, body string"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def mistyped(draw, name, errors):
    for _ in range(errors):
        at = draw.randint(0, len(name))
        name = name[:at] + draw.choice(["", "x", "é"]) + name[at + draw.randint(0, 1):]
    return name


def test_similar_names_equal_all_comparisons(spark):
    draw, found = random.Random(5), {"", "a", "ab", "b" * 300}
    for size in [2, 3, 4, 5, 6, 7, 8, 12, 21, 22, 23, 24, 25, 26, 27, 40, 90]:
        for _ in range(4):
            name = "".join(draw.choices("ab é\U0001f600", k=size))
            found |= {name, *(mistyped(draw, name, e) for e in (1, 2, 2, 3))}
    table = spark.createDataFrame([(n,) for n in sorted(found)], "name string")
    got = {(r.left_name, r.right_name, r.distance) for r in names.similar_names(table, table).collect()}
    assert got == {(a, b, edits(a, b)) for a in found for b in found if abs(len(a) - len(b)) < 3 and edits(a, b) <= 2}


def test_lost_roster_rows_get_their_nearest_people(spark):
    # made-up people
    people = profiles_df(spark, [profile_row(i, public_identifier=p, full_name=n) for i, (p, n) in enumerate([
        ("ann", "Ann  Lee"), ("anna", "Anna Lee"), ("ann2", "ann lee"), ("bo", "Bo Rung"), (None, "Cy Young"), ("x", None)])])
    roster = spark.createDataFrame([
        (1, "Cohort 1", None, " ANN LEE "), (2, "Cohort 1", "", "Anne Lee"), (3, "c", " ", "Cy Young"), (4, "c", None, None),
        (5, "c", "https://example.com/in/bo", "Bo Rung"), (6, "c", "?trk=1", "Bo Runk"), (7, "c", None, " ANN LEE ")],
        "roster_seq long, cohort_label string, profile_url string, full_name string")
    got = sorted(tuple(r) for r in names.match_roster_names(roster, people).collect())
    assert got == [(1, "ann", 0), (1, "ann2", 0), (2, "ann", 1), (2, "ann2", 1), (2, "anna", 1), (6, "bo", 1),
                   (7, "ann", 0), (7, "ann2", 0)]
    assert names.match_roster_names(roster.limit(0), people).collect() == []


def made_up_people(draw, count):
    """Profiles of invented people, some under two identifiers; one name in ten belongs to two people."""
    rows, who = [], []
    for person in range(count):
        name = f"N{person // 2 if person % 20 < 2 else person} Family{person % 7 if person % 20 > 1 else 0}"
        city, school = f"City {draw.randint(1, 30)}", f"School {draw.randint(1, 20)}"
        for version in range(draw.randint(1, 4)):
            jobs_held = [("Analyst", draw.choice(["Huge Inc", f"Firm {draw.randint(1, 60)}"]), None, (2001 + version, 3), None)]
            rows.append(profile_row(len(rows), public_identifier=f"p{person}-{version % 2 if person % 5 == 0 else 0}",
                                    full_name=name.upper() if version == 2 else name, city=city,
                                    education=[("BA", school, "Law")] if draw.random() < 0.8 else None, experiences=jobs_held))
            who.append(person)
    return rows, who


def test_people_are_found_under_several_identifiers(spark):
    rows, who = made_up_people(random.Random(2), 300)
    rows += [profile_row(len(rows) + i) for i in range(3)]
    who += [-1, -2, -3]
    profiles = profiles_df(spark, rows)
    groups = identities.resolve_people(profiles)
    person = {r.record_id: r.person_no for r in groups.collect()}
    assert sorted(person) == list(range(len(rows))) and all(person[n] == n for n in person.values())
    assert all(person[i] == i for i in range(len(rows) - 3, len(rows)))

    def pairs(keys):
        return sum(n * (n - 1) // 2 for n in Counter(keys).values())
    both = pairs((person[i], who[i]) for i in person)
    assert both >= 0.95 * pairs(person.values()) and both >= 0.9 * pairs(who)
    several = {r.person_no: r.n_identifiers for r in identities.several_identifiers(profiles, groups).collect()}
    held = {n: {rows[i]["public_identifier"] for i in person if person[i] == n} for n in set(person.values())}
    assert several == {n: len(ids) for n, ids in held.items() if len(ids) > 1} and len(several) > 20


def test_identifiers_and_order_do_not_change_the_groups(spark):
    rows, _ = made_up_people(random.Random(4), 60)
    before = {tuple(r) for r in identities.resolve_people(profiles_df(spark, rows)).collect()}
    other = [r | {"public_identifier": None, "source_file": "y"} for r in reversed(rows)]
    assert {tuple(r) for r in identities.resolve_people(profiles_df(spark, other)).collect()} == before
    assert identities.resolve_people(profiles_df(spark, [])).collect() == []


def test_search_equals_the_formula(spark):
    draw = random.Random(1)
    texts = {f"p{i:02}": " ".join(draw.choices(["Fraud", "risk", "risk-free", "data", "été", "x"], k=draw.randint(0, 30)))
             for i in range(40)}
    rows = [profile_row(i, public_identifier=p, summary=t) for i, (p, t) in enumerate(texts.items())]
    rows.append(profile_row(99, public_identifier="student", summary="fraud", source_file="l/Cohort_30.json"))
    words = {p: t.lower().replace("-", " ").split() for p, t in texts.items()}
    mean = sum(map(len, words.values())) / len(words)
    questions, expected = ["risk FRAUD risk", "été", "nothing"], []
    for question in questions:
        scores = Counter()
        for term in set(question.lower().split()):
            df = sum(term in w for w in words.values())
            for p, w in words.items():
                tf = w.count(term)
                scores[p] += math.log(1 + (len(words) - df + 0.5) / (df + 0.5)) * tf * 2.2 / (
                    tf + 1.2 * (0.25 + 0.75 * len(w) / mean))
        best = sorted((-round(s, 6), p) for p, s in scores.items() if s > 0)[:10]
        expected += [(question, i, p, -s) for i, (s, p) in enumerate(best, 1)]
    got = sorted(tuple(r) for r in search.search_alumni(profiles_df(spark, rows), questions).collect())
    assert [g[:3] for g in got] == [e[:3] for e in sorted(expected)]
    assert all(abs(g[3] - e[3]) < 2e-6 for g, e in zip(got, sorted(expected)))


def test_retries_do_not_depend_on_order_or_restarts(spark, scratch):
    start, hour = dt.datetime(2024, 1, 1), dt.timedelta(hours=1)
    draw, rows = random.Random(3), []
    for url in [f"u{i}" for i in range(12)]:
        rows += [(url, start + hour * draw.randint(0, 9), 200, draw.choice([None, "<html>", "{}", "[]", "oops"]))
                 for _ in range(draw.randint(1, 9))]
    future = dt.datetime.now().replace(microsecond=0) + hour * 48
    rows += [("late", future, None, None), *rows[:10]]
    expected = {}
    for url in {r[0] for r in rows}:
        attempts = {}
        for _, at, _, body in (r for r in rows if r[0] == url):
            attempts[at] = min(attempts.get(at, 2), {"{}": 0, "[]": 1}.get(body, 2))
        failures = retries.failures_in_a_row(attempts)
        if failures:
            last = max(attempts)
            expected[url] = (failures, last, last + min(hour * 2 ** (failures - 1), hour * 24))
    for run in range(2):
        draw.shuffle(rows)
        landing, out = f"{scratch}/landing{run}", f"{scratch}/out{run}"
        os.makedirs(landing)
        for part in range(3):  # each part is a run of its own, continued from the checkpoint
            df = spark.createDataFrame(rows[part::3], RESPONSES)
            df.coalesce(1).write.mode("append").parquet(landing)
            jobs.run_to_end(retries.retry_stream(spark, landing, df.schema, out, f"{scratch}/checkpoint{run}"))
        assert {r[0]: tuple(r[1:]) for r in retries.retry_schedule(spark, out).collect()} == expected
        put_up = Counter((r.url, r.last_failed_at) for r in retries.links_put_up(spark, out).collect())
        assert set(put_up.values()) == {1}
        assert {(u, e[1]) for u, e in expected.items() if u != "late"} <= set(put_up) and ("late", future) not in put_up


def test_only_links_on_the_schedule_are_written(spark, scratch):
    at = dt.datetime(2024, 1, 1)
    first = [("answered", at, 200, "{}"), ("failed", at, 500, None), ("failed", at, 500, None),
             (None, at, 500, None), ("no time", None, 500, None)]
    for part, rows in enumerate([first, [("failed", at + dt.timedelta(hours=1), 200, "{}"), ("answered", at, 200, "{}")]]):
        df = spark.createDataFrame(rows, RESPONSES)
        df.coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        jobs.run_to_end(retries.retry_stream(spark, f"{scratch}/landing", df.schema, f"{scratch}/out", f"{scratch}/checkpoint"))
        changes = spark.read.parquet(f"{scratch}/out").select("batch", "url", "failures", "due").collect()
        assert sorted(map(tuple, changes)) == [(0, "failed", 1, True), (1, "failed", 0, False)][:part + 1]
    assert retries.retry_schedule(spark, f"{scratch}/out").collect() == []


def test_retries_load_where_the_package_is_missing(scratch):
    sent = cloudpickle.dumps(retries.Retries(1, 2))
    code = "import pickle, sys; print(pickle.load(sys.stdin.buffer).longest_wait, 'cohortlens' in sys.modules)"
    found = subprocess.run([sys.executable, "-I", "-c", code], input=sent, capture_output=True, cwd=scratch, check=True)
    assert found.stdout.split() == [b"2", b"False"]


def test_links_are_put_up_when_their_wait_ends(spark, scratch):
    at = dt.datetime.now().replace(microsecond=0)
    df = spark.createDataFrame([("u", at, 500, None)], RESPONSES)
    df.write.parquet(f"{scratch}/landing")
    query = retries.retry_stream(spark, f"{scratch}/landing", df.schema, f"{scratch}/out", f"{scratch}/checkpoint",
                                 first_wait=20_000_000, available_now=False)
    put_up = []
    while query.isActive and not put_up and dt.datetime.now() < at + dt.timedelta(minutes=3):
        time.sleep(1)
        if os.path.exists(f"{scratch}/out/batch=0/_SUCCESS"):
            put_up = [(r.url, r.last_failed_at) for r in retries.links_put_up(spark, f"{scratch}/out").collect()]
    query.stop()
    assert put_up == [("u", at)] and dt.datetime.now() >= at + dt.timedelta(seconds=20)
