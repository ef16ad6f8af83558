"""Scores in blocks of people: many small blocks give what one join over all pairs gives."""

from __future__ import annotations

import os
import random
from urllib.parse import urlparse

import pytest

from cohortlens import queries
from cohortlens.operators import matching
from tests.helpers import profile_row, profiles_df
from tests.test_matching import  people


def _best(scores, k=5):
    ranked = {}
    for (student, alumnus), score in sorted(scores.items(), key=lambda p: (p[0][0], -p[1], p[0][1])):
        ranked.setdefault(student, []).append((alumnus, round(score, 12)))
    return {(s, a, score, place) for s, best in ranked.items() for place, (a, score) in enumerate(best[:k], 1)}


def _rows(matches):
    return {(r.student_id, r.alumni_id, round(r.score, 12), r.match_rank) for r in matches.collect()}


def test_terms_that_people_share_take_little_room(spark):
    rng = random.Random(1)
    words = [f"word{i}" for i in range(150)]
    texts = [" ".join(rng.sample(words, 100)) for _ in range(600)]
    df = profiles_df(spark, [profile_row(i, public_identifier=f"p{i}", summary=text) for i, text in enumerate(texts)])
    people, _ = matching.people_terms(df.coalesce(1))
    stored = sum(os.path.getsize(urlparse(file).path) for file in people.inputFiles())
    assert people.count() == 600 and stored < sum(map(len, texts)) / 2


def test_counted_terms(spark):
    texts = ["b a, B-c  b", "", None, "...", "Über über x1 ÜBER"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [r.t and dict(zip(r.t.terms, r.t.counts)) for r in df.select(matching.counted_terms(df.text).alias("t")).collect()]
    assert found == [{"a": 1, "b": 3, "c": 1}, None, None, None, {"x1": 1, "über": 3}]


def test_band_keys_come_from_the_tokens_alone(spark):
    sets = [["a", "b", "c"], ["c", "a", "b"], ["x", "y"]]
    df = spark.createDataFrame([(s,) for s in sets], "tokens array<string>")
    first, same, other = (r[0] for r in df.select(matching.band_keys(24, 3)).collect())
    assert first == same and len(set(first)) == 24 and not set(first) & set(other)


def test_blended_matches_of_people_without_texts(spark):
    job = [(None, "Acme", None, None, None)]
    df = profiles_df(spark, [
        profile_row(1, public_identifier="s", experiences=job, source_file="l/Cohort_30.json"),
        profile_row(2, public_identifier="a", experiences=job),
        profile_row(3, public_identifier="b", headline="chess")])
    found = matching.blended_recommendations(df).collect()
    assert [(*r,) for r in found] == [("s", "a", 1.0, 0.0, 0.5, 1)]
