"""Assign alumni to students so that no alumnus is asked twice.

The choice is the one made by going through all pairs from the best to the
worst.  It needs no table of all pairs: students ask the best alumni on a short
list, alumni keep the best student who asks, and students with room left get a
new list of alumni who would still prefer them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.matching import STUDENT_COHORT, _with_role, background_scorer, materialised, person_tokens
from cohortlens.operators.pair_blocks import score_blocks

# Alumni on a student's first list; later lists are longer, as fewer students need one.
LISTED = 20


def _place() -> Column:
    """1 for a student's best pair, and so on."""
    return F.row_number().over(Window.partitionBy("student_id").orderBy(F.col("score").desc(), F.col("alumni_id")))


def choose_pairs(pairs: DataFrame, per_student: int = 5) -> DataFrame:
    """student_id, alumni_id, score, match_rank of a greedy choice over all pairs.

    Pairs are taken by score, ties by smaller student_id, then alumni_id: a
    pair is chosen if its student has fewer than per_student pairs and its
    alumnus none.  The choice is made in rounds, for all people at once: each
    student asks the best alumni left, and an alumnus who is asked drops all
    students after the best one asking.
    """
    left = materialised(pairs.select("student_id", "alumni_id", "score"))
    n_left, before = left.count(), None
    while n_left != before:
        asking = left.withColumn("place", _place()).where(F.col("place") <= per_student)
        wish = F.struct((-F.col("score")).alias("s"), F.col("student_id").alias("student"))
        best = asking.groupBy("alumni_id").agg(F.min(wish).alias("best"))
        left = materialised(left.join(best, "alumni_id", "left").where(F.col("best").isNull() | (wish <= F.col("best")))
                            .select("student_id", "alumni_id", "score"))
        n_left, before = left.count(), n_left
    return left.withColumn("match_rank", _place()).where(F.col("match_rank") <= per_student)


def offer_scorer(students, alumni):
    """Background scores of pairs that the alumnus prefers to the one of ``held_score`` and ``held_by``; else 0."""
    score = background_scorer()(students, alumni)
    held = alumni["held_score"].fill_null(0.0).to_numpy()
    ids = np.array(students["public_identifier"].to_pylist(), object)
    # students before this place have smaller ids than the student held
    before = np.searchsorted(ids, np.array(alumni["held_by"].fill_null("").to_pylist(), object))

    def values(student: int, at=slice(None)) -> dict[str, np.ndarray]:
        scores = score(student, at)["score"]
        preferred = (scores > held[at]) | ((scores == held[at]) & (student < before[at]))
        return {"score": np.where(preferred, scores, 0.0)}
    return values


def next_offers(people: DataFrame, chosen: DataFrame, per_student: int, places: int) -> DataFrame:
    """student_id, alumni_id, score: the next best alumni for each student with room, about ``places`` in all.

    Students with equal tokens rank alumni alike, and alumni prefer the smaller
    id among them.  So one list serves them all, and each starts on it after the
    places that those with smaller ids will fill.
    """
    has = chosen.groupBy(F.col("student_id").alias("public_identifier")).agg(F.count(F.lit(1)).alias("has"))
    room = per_student - F.coalesce("has", F.lit(0))
    alike = Window.partitionBy("tokens").orderBy("public_identifier")
    students = materialised(
        people.where("is_student").join(has, "public_identifier", "left").withColumn("room", room).where("room > 0")
        .withColumn("first", F.first("public_identifier").over(alike))
        .withColumn("start", F.sum("room").over(alike.rowsBetween(Window.unboundedPreceding, 0)) - F.col("room"))
        .select("public_identifier", "tokens", "first", "start"))
    listed = max(places // max(students.count(), 1), 1)
    wanted = students.groupBy("first").agg((F.max("start") + listed).cast("int").alias("wanted"))
    lists = students.where("public_identifier = first").join(wanted, "first").select(
        "public_identifier", F.lit(True).alias("is_student"), "tokens", "wanted",
        F.lit(None).cast("double").alias("held_score"), F.lit(None).cast("string").alias("held_by"))
    held = chosen.select(F.col("alumni_id").alias("public_identifier"), F.col("score").alias("held_score"),
                         F.col("student_id").alias("held_by"))
    alumni = people.where(~F.col("is_student")).join(held, "public_identifier", "left").select(
        "public_identifier", "is_student", "tokens", F.lit(None).cast("int").alias("wanted"), "held_score", "held_by")
    offers = (score_blocks(materialised(lists.union(alumni)), offer_scorer, "score double", "wanted")
              .withColumn("place", _place() - 1).withColumnRenamed("student_id", "first")
              .withColumn("part", F.floor(F.col("place") / listed)))
    # a student's stretch of the list lies in one or two parts of it
    parts = F.sequence(F.floor(F.col("start") / listed), F.floor((F.col("start") + listed - 1) / listed))
    return students.select("first", "start", F.col("public_identifier").alias("student_id"),
                           F.explode(parts).alias("part")).join(offers, ["first", "part"]).where(
        (F.col("place") >= F.col("start")) & (F.col("place") < F.col("start") + listed)).select(
        "student_id", "alumni_id", "score")


def plan_outreach(profiles: DataFrame, student_cohort: str = STUDENT_COHORT, per_student: int = 5,
                  listed: int = LISTED) -> DataFrame:
    """The chosen pairs by background similarity, with the tokens both people have."""
    people = materialised(_with_role(person_tokens(profiles), student_cohort, F.sort_array("tokens").alias("tokens"))
                          .where(F.size("tokens") > 0))
    places = listed * people.where("is_student").count()
    chosen = people.sparkSession.createDataFrame(
        [], "student_id string, alumni_id string, score double, match_rank int")
    while not (offers := materialised(next_offers(people, chosen, per_student, places))).isEmpty():
        chosen = materialised(choose_pairs(chosen.drop("match_rank").union(
            offers).distinct(), per_student))
    tokens = people.select("public_identifier", "tokens")
    student = tokens.toDF("student_id", "student_tokens")
    alumnus = tokens.toDF("alumni_id", "alumni_tokens")
    return chosen.join(student, "student_id").join(alumnus, "alumni_id").select(
        "student_id", "alumni_id", "score", "match_rank",
        F.array_sort(F.array_intersect("student_tokens", "alumni_tokens")).alias("common_tokens"))
