"""Where roster rows got to, and how profiles changed."""

from __future__ import annotations

import datetime as dt

from cohortlens.operators import trace
from tests.helpers import profile_row, profiles_df


def test_stages_of_roster_rows(spark):
    links = ["https://example.com/in/ann/?trk=1", " HTTP://example.com/in/bob// ", "cy", "dee#x", "eve", "fay", "", None, "gus"]
    labels = ["Cohort 1"] * 8 + ["Cohort"]
    roster = spark.createDataFrame([(i, c, u) for i, (c, u) in enumerate(zip(labels, links))],
                                   "roster_seq long, cohort_label string, profile_url string")
    responses = spark.createDataFrame(
        [("x/cy", None, None, "{}"), ("x/cy", None, None, None), ("x/dee", None, None, "[]"), ("x/ann", None, None, "{}")],
        "url string, fetched_at timestamp, http_status int, body string")
    profiles = profiles_df(spark, [profile_row(1, public_identifier="bob"), profile_row(2, public_identifier="ann")])
    docs = spark.createDataFrame([("ann",), ("ann",), (None,)], "public_identifier string")
    found = {r.roster_seq: (r.person_id, r.stage) for r in trace.trace_roster_rows(roster, responses, profiles, docs).collect()}
    assert found == {0: ("ann", "loaded"), 1: ("bob", "landed"), 2: ("cy", "scraped"), 3: ("dee", "failed"),
                     4: ("eve", "waiting"), 5: ("fay", "waiting"), 6: (None, "no link"), 7: (None, "no link"),
                     8: ("gus", "set aside")}


def test_versions_of_a_profile(spark):
    day = [dt.datetime(2024, 1, d) for d in range(1, 10)]
    cities = [(1, 0, "a"), (2, 1, "a"), (3, 2, "b"), (4, 3, "a"), (6, 4, "c"), (5, 4, "lost"), (7, 5, None), (8, None, "x")]
    rows = [profile_row(i, public_identifier="p", city=c, scraped_at=None if d is None else day[d]) for i, d, c in cities]
    rows.append(profile_row(9, public_identifier=" ", scraped_at=day[0]))
    found = trace.profile_history(profiles_df(spark, rows)).orderBy("version").collect()
    assert [(r.version, r.city, r.valid_from, r.valid_to) for r in found] == [
        (1, "a", day[0], day[2]), (2, "b", day[2], day[3]), (3, "a", day[3], day[4]), (4, "c", day[4], day[5]),
        (5, None, day[5], None)]
