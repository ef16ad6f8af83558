"""Roster cohorts into the collection, and alumni shared out among students."""

from __future__ import annotations

import random

from cohortlens.operators.matching import person_tokens
from cohortlens.operators.outreach import choose_pairs, plan_outreach
from cohortlens.plans.ingest import ingest_cohorts
from tests.helpers import profile_row, profiles_df


def test_landed_cohorts_are_read_and_others_scraped(spark, scratch):
    roster = spark.createDataFrame(
        [(1, "Cohort 1", "u1"), (2, "Cohort 2", "u2"), (3, "Cohort 3", "u3"), (4, "Cohort 4", "u1"), (5, "TBD", "u1")],
        "roster_seq long, cohort_label string, profile_url string")
    responses = spark.createDataFrame(
        [(u, None, None, f'{{"public_identifier":"{u}","city":null,"more":1,"more":2}}') for u in ("u1", "u2")],
        "url string, fetched_at timestamp, http_status int, body string")
    files = spark.createDataFrame([
        ("x/Cohort_2.json", '[{"public_identifier":"old"},"{}",{}]'), ("x/Cohort_3.json", "[broken"),
        ("x/cohort_id=2/part.json", '{"public_identifier":"line"}\nnull\n'), ("x/Cohort_9.json", '[{"a":1}]')],
        "path string, content string")
    for _ in range(2):
        docs = ingest_cohorts(spark, roster, responses, files, f"{scratch}/out")
        assert sorted((r.cohort, str(r.public_identifier)) for r in docs.collect()) == [
            ("Cohort_1", "u1"), ("Cohort_2", "None"), ("Cohort_2", "line"), ("Cohort_2", "old"), ("Cohort_4", "u1")]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out/problems").collect()] == [
        ("x/Cohort_3.json", "unparseable")]


def test_choice_equals_going_through_the_pairs_in_order(spark):
    draw = random.Random(2)
    pairs = [(f"s{s}", f"a{a}", draw.randint(1, 6) / 8) for s in range(12) for a in range(40) if draw.random() < 0.5]
    room, free, wanted = {}, set(), set()
    for student, alumnus, score in sorted(pairs, key=lambda p: (-p[2], p[0], p[1])):
        if room.get(student, 0) < 3 and alumnus not in free:
            room[student] = room.get(student, 0) + 1
            free.add(alumnus)
            wanted.add((student, alumnus, score, room[student]))
    table = spark.createDataFrame(pairs, "student_id string, alumni_id string, score double")
    assert set(map(tuple, choose_pairs(table, 3).collect())) == wanted


def test_short_lists_give_the_choice_over_all_pairs(spark):
    draw = random.Random(5)
    # few languages, so that many people are alike and many scores equal
    rows = [profile_row(n, public_identifier=f"{side}{n:02}", source_file=f"x/Cohort_{cohort}.json", education=[],
                        experiences=[], languages=draw.sample("ABCDE", draw.randint(1, 3)))
            for side, size, cohort in (("s", 14, 30), ("a", 60, 7)) for n in range(size)]
    profiles = profiles_df(spark, rows)
    people = {r.public_identifier: frozenset(r.tokens) for r in person_tokens(profiles).collect()}
    order = sorted((-len(people[s] & people[a]) / len(people[s] | people[a]), s, a)
                   for s in people for a in people if s[0] == "s" and a[0] == "a" and people[s] & people[a])
    room, free, wanted = {}, set(), set()
    for score, student, alumnus in order:
        if room.get(student, 0) < 4 and alumnus not in free:
            room[student] = room.get(student, 0) + 1
            free.add(alumnus)
            wanted.add((student, alumnus, -score, room[student]))
    chosen = plan_outreach(profiles, per_student=4, listed=5)
    assert {(r.student_id, r.alumni_id, r.score, r.match_rank) for r in chosen.collect()} == wanted
