"""Answering short questions with the alumni whose profile texts fit best."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.cohort import cohort_tag_from_path
from cohortlens.operators.matching import STUDENT_COHORT, TERM_PATTERN, interest_text, latest_persons, materialised

QUESTIONS = ("fraud risk", "machine learning", "clinical data", "public policy")
# How soon further occurrences of a term stop counting, and how much long texts are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def terms(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(TERM_PATTERN), F.lit(0)), F.lower)


def search_alumni(profiles: DataFrame, questions: Sequence[str] = QUESTIONS, answers: int = 10,
                  student_cohort: str = STUDENT_COHORT) -> DataFrame:
    """question, answer_rank, public_identifier, score: the best alumni per question by BM25.

    Rare terms count more, and an answer needn't have every term.  Each text
    is read once and reduced to the questions' terms before any shuffle.
    """
    spark = profiles.sparkSession
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(questions)], "question string").select(
        "question", F.explode(F.array_distinct(terms(F.col("question")))).alias("term"))
    wanted = F.array(*(F.lit(r.term) for r in asked.select("term").distinct().collect())).cast("array<string>")
    alumni = latest_persons(profiles, [cohort_tag_from_path("source_file").alias("cohort"),
                                       terms(interest_text()).alias("terms")]).where(
        ~F.coalesce(F.col("cohort") == student_cohort, F.lit(False)))
    counted = F.transform(F.array_intersect("terms", wanted), lambda t: F.struct(
        t.alias("term"), F.size(F.filter("terms", lambda other: other == t)).alias("tf")))
    texts = materialised(alumni.select("public_identifier", F.size("terms").alias("length"), counted.alias("hits")))
    people, mean = texts.agg(F.count("*"), F.avg("length")).first()
    hits = texts.select("public_identifier", "length", F.explode("hits").alias("hit")).select(
        "public_identifier", "length", "hit.*")
    df = F.col("df")
    rarity = hits.groupBy("term").agg(F.count("*").alias("df")).select(
        "term", F.log(1 + (people - df + 0.5) / (df + 0.5)).alias("rarity"))
    # one row per question and term
    weights = F.broadcast(asked.join(rarity, "term"))
    held_back = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean))
    part = F.col("rarity") * F.col("tf") * (SATURATION + 1) / (F.col("tf") + held_back)
    scores = hits.join(weights, "term").groupBy("question", "public_identifier").agg(
        F.round(F.sum(part), 6).alias("score")).where("score > 0")
    order = Window.partitionBy("question").orderBy(F.desc("score"), "public_identifier")
    return scores.withColumn("answer_rank", F.row_number().over(order)).where(F.col("answer_rank") <= answers).select(
        "question", "answer_rank", "public_identifier", "score")
