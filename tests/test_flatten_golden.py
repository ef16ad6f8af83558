"""Hand-derived cases for the education, experience and list columns."""

from __future__ import annotations

import pytest

from cohortlens import schemas
from cohortlens.operators import profiles as prof
from tests.helpers import profile_row, profiles_df

EDU_CASES = [
    ("edu-null", None, [None] * 7),
    ("edu-empty", [], ["0", None, None, None, None, None, None]),
    ("edu-incomplete", [("MS", "Elm", None)], ["0", None, None, None, None, None, None]),
    ("edu-one-padded", [(" MS\t", "Elm ", "Data\n")], ["1", "MS", "Data", "Elm", "", "", ""]),
    ("edu-blank-kept", [("  ", "Elm", "Data")], ["1", "", "Data", "Elm", "", "", ""]),
    ("edu-first-dropped",
     [("PhD", "", "Bio"), ("MS", "Elm", "Data"), ("BS", "Oak", "Math"), ("AA", "Ash", "Art")],
     ["3", "MS", "Data", "Elm", "BS,AA", "Math,Art", "Oak,Ash"]),
    ("edu-null-entry", [None, ("MS", "Elm", "Data")], ["1", "MS", "Data", "Elm", "", "", ""]),
    ("edu-unicode-space", [("　MS ", "\x1cElm ", "Data ")],
     ["1", "MS", "Data", "Elm", "", "", ""]),
    ("edu-inner-space-kept", [("M S", "Elm", "Data")], ["1", "M S", "Data", "Elm", "", "", ""]),
]

EXP_CASES = [
    ("exp-null", None, [None] * 4),
    ("exp-empty", [], ["", "", "0", ""]),
    ("exp-334-days", [(" A", "X", "d", (2019, 1), (2019, 12))], [" A", "X", "0", "d"]),
    ("exp-2160-days", [("A", "X", None, (2014, 1), (2019, 12))], ["A", "X", "6", ""]),
    ("exp-sum-then-floor", [("A", "X", "", (2019, 1), (2019, 7)), ("", "Y", "e", (2019, 7), (2020, 1))],
     ["A", "X,Y", "1", "e"]),
    ("exp-overlap", [("A", "X", "d", (2019, 1), (2020, 1)), ("B", "X", "e", (2019, 1), (2020, 1))],
     ["A,B", "X,X", "2", "d\ne"]),
    ("exp-no-company", [("A", None, "d", (2010, 1), (2020, 1))], ["A", "", "0", "d"]),
    ("exp-negative", [("A", "X", None, (2020, 2), (2020, 1))], ["A", "X", "-1", ""]),
    ("exp-no-month", [("A", "X", None, (2015, None), (2020, 1))], ["A", "X", "0", ""]),
    ("exp-year-zero", [("A", "X", None, (0, 1), (2020, 1))], ["A", "X", "0", ""]),
    ("exp-current-job", [("A", "X", None, (2015, 1), None)], ["A", "X", "0", ""]),
    ("exp-month-13", [("A", "X", None, (2015, 13), (2020, 1))], ["A", "X", "0", ""]),
    ("exp-null-entry", [None, ("A", "X", None, (2014, 1), (2019, 12))], ["A", "X", "6", ""]),
]


@pytest.fixture(scope="module")
def flat(spark):
    rows = []
    for i, (_, e, _) in enumerate(EDU_CASES):
        rows.append(profile_row(i, education=e))
    for j, (_, x, _) in enumerate(EXP_CASES):
        rows.append(profile_row(100 + j, experiences=x))
    rows.append(profile_row(200, languages=None, volunteer_work=None, certifications=None))
    rows.append(profile_row(201, languages=["English", None, "Sign Language"],
                            volunteer_work=["Tutor", "", "Coach"],
                            certifications=["Tutor", None]))
    rows.append(profile_row(202, languages=[], volunteer_work=[None, "A"], certifications=[]))
    out = prof.flatten_profiles(profiles_df(spark, rows)).collect()
    return {r["record_id"]: r for r in out}


@pytest.mark.parametrize("i,case", list(enumerate(EDU_CASES)), ids=[c[0] for c in EDU_CASES])
def test_education_summary(flat, i, case):
    row = flat[i]
    assert [row[c] for c in schemas.EDUCATION_COLUMNS] == case[2]


@pytest.mark.parametrize("j,case", list(enumerate(EXP_CASES)), ids=[c[0] for c in EXP_CASES])
def test_experience_summary(flat, j, case):
    row = flat[100 + j]
    assert [row[c] for c in schemas.EXPERIENCE_COLUMNS] == case[2]


def test_joined_lists(flat):
    assert (flat[200]["languages"], flat[200]["volunteer_work"], flat[200]["certifications"]) == ("", "", "")
    assert flat[201]["languages"] == "English Sign Language"
    assert flat[201]["volunteer_work"] == "Tutor,,Coach"
    assert flat[201]["certifications"] == "Tutor"
    assert (flat[202]["languages"], flat[202]["volunteer_work"], flat[202]["certifications"]) == ("", "A", "")


def test_flatten_keeps_every_row(flat):
    assert len(flat) == len(EDU_CASES) + len(EXP_CASES) + 3


def test_flatten_plan_is_one_stage(spark):
    df = prof.flatten_profiles(profiles_df(spark, [profile_row(1)]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_pipe_separator(spark):
    df = profiles_df(spark, [profile_row(1, education=[("MS", "Elm", "Data"), ("BS", "Oak", "Math"), ("AA", "Ash", "Art")])])
    row = prof.flatten_education(df).collect()[0]
    assert (row["previous_degrees"], row["previous_fields_of_study"], row["previous_schools"]) == ("BS|AA", "Math|Art", "Oak|Ash")
