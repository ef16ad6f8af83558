"""Matching current students with similar alumni.

A *person* is the latest landed row per non-blank public_identifier (greatest
scraped_at, NULL lowest, ties to the greater record_id), across all cohorts;
its cohort is the cohort tag of that row.  Students are the persons of one
cohort (the newest by default), alumni all other persons.

Background similarity is the Jaccard score of two persons' token sets.  Where
every pair is wanted and there are few, students and alumni are joined on the
token and pairs counted.  Otherwise pairs are scored in blocks of people
(operators/pair_blocks.py): the shuffle carries people, not pairs, and a task
keeps only each student's best alumni where no more are asked for.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import education as edu
from cohortlens.functions import experience as exp
from cohortlens.functions.cohort import cohort_tag_from_path
from cohortlens.functions.text import is_blank, strip
from cohortlens.operators.collection import latest_per_key
from cohortlens.operators.pair_blocks import BLOCK_PAIRS, Shared, SharedWeights, score_blocks
from cohortlens.operators.skew import pair_join
from cohortlens.session import checkpoint_dir, work_path

STUDENT_COHORT = "Cohort_30"
TENURE_BAND_YEARS = 5
TENURE_MAX_BAND = 4
# Up to so many student-alumnus pairs are found by joining people on their tokens.
JOINED_PAIRS = 10_000_000
# Tokens of more alumni than this are added up over all alumni of a block at once.
RARE_ALUMNI = 1000


# ---- persons and tokens ------------------------------------------------------------

def _norm(v: Column) -> Column:
    return strip(F.lower(v))


def _tag(kind: str, values: Column) -> Column:
    """kind:value tokens for an array of raw values; empty values give NULL."""
    return F.coalesce(
        F.transform(values, lambda v: F.when(_norm(v) != "",
                                             F.concat(F.lit(kind + ":"), _norm(v)))),
        F.array().cast("array<string>"))


def background_tokens() -> Column:
    """Distinct background tokens of a nested profile row."""
    kept = edu.kept_entries("education")
    jobs = F.filter(F.col("experiences"), lambda e: e.isNotNull())
    years = exp.experience_years("experiences").cast("long")
    band = F.least(F.greatest(F.floor(years / TENURE_BAND_YEARS), F.lit(0)),
                   F.lit(TENURE_MAX_BAND))
    tenure = F.when(years.isNotNull(),
                    F.array(F.concat(F.lit("tenure:"), band.cast("string"))))
    parts = [
        _tag("degree", kept["degree_name"]),
        _tag("field", kept["field_of_study"]),
        _tag("school", kept["school"]),
        _tag("title", jobs["title"]),
        _tag("company", jobs["company"]),
        _tag("language", F.col("languages")),
        F.coalesce(tenure, F.array().cast("array<string>")),
    ]
    return F.array_distinct(F.filter(F.concat(*parts), lambda t: t.isNotNull()))


def latest_persons(profiles: DataFrame, payload: list[Column]) -> DataFrame:
    """One row per person: public_identifier plus ``payload`` of its latest row."""
    valid = profiles.where(~is_blank("public_identifier"))
    return latest_per_key(valid, ["public_identifier"], payload)


def person_tokens(profiles: DataFrame) -> DataFrame:
    """public_identifier, cohort, tokens (distinct array) per person."""
    return latest_persons(profiles, [
        cohort_tag_from_path("source_file").alias("cohort"),
        background_tokens().alias("tokens"),
    ])


def profile_features(profiles: DataFrame) -> DataFrame:
    """One row per distinct (public_identifier, token)."""
    return person_tokens(profiles).select("public_identifier",
                                          F.explode("tokens").alias("token"))


# ---- exact background similarity -----------------------------------------------------

def _role_tokens(persons: DataFrame, student_cohort: str):
    is_student = F.col("cohort") == student_cohort
    base = persons.select("public_identifier", F.coalesce(is_student, F.lit(False)).alias("s"),
                          F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    students = base.where("s").select(F.col("public_identifier").alias("student_id"),
                                      F.col("n").alias("n_s"), "token")
    alumni = base.where(~F.col("s")).select(F.col("public_identifier").alias("alumni_id"),
                                            F.col("n").alias("n_a"), "token")
    return students, alumni


def materialised(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from there.

    Used where one aggregate feeds several consumers: it is computed once,
    and a lost executor does not send the job back to the raw scan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _with_role(persons: DataFrame, student_cohort: str, *columns: str) -> DataFrame:
    return persons.select("public_identifier", F.coalesce(F.col("cohort") == student_cohort, F.lit(False))
                          .alias("is_student"), *columns)


def background_similarity(profiles: DataFrame, student_cohort: str = STUDENT_COHORT,
                          joined_pairs: int = JOINED_PAIRS, **salt_options) -> DataFrame:
    """student_id, alumni_id, shared, score for pairs sharing a token."""
    persons = materialised(person_tokens(profiles))
    people = _with_role(persons, student_cohort, "tokens")
    students, everyone = people.agg(F.count_if("is_student"), F.count(F.lit(1))).first()
    if students * (everyone - students) <= joined_pairs:
        return _all_pairs(*_role_tokens(persons, student_cohort), **salt_options)
    return score_blocks(people.where(F.size("tokens") > 0), background_scorer(), "shared bigint, score double")


def background_scorer(common: int = RARE_ALUMNI):
    """Scores blocks of people by their ``tokens``: number shared, and Jaccard score."""
    def prepare(students, alumni):
        mine, theirs = (side["tokens"].combine_chunks() for side in (students, alumni))
        tokens = Shared(theirs, mine, common)
        n_mine, n_theirs = (np.asarray(side.value_lengths()) for side in (mine, theirs))

        def values(student: int, at=slice(None)) -> dict[str, np.ndarray]:
            shared = tokens.with_student(student)[at]
            either = np.maximum(n_mine[student] + n_theirs[at] - shared, 1)
            return {"shared": shared.astype(np.int64), "score": shared / either}
        return values
    return prepare


def _all_pairs(students: DataFrame, alumni: DataFrame, **salt_options) -> DataFrame:
    pairs = pair_join(students, alumni, ["token"], "alumni_id", **salt_options)
    shared = (pairs.groupBy("student_id", "alumni_id", "n_s", "n_a")
              .agg(F.count(F.lit(1)).alias("shared")))
    return shared.select(
        "student_id", "alumni_id", "shared",
        (F.col("shared") / (F.col("n_s") + F.col("n_a") - F.col("shared")))
        .cast("double").alias("score"))


def top_k(scores: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` alumni per student: highest score, ties to the smaller id."""
    w = Window.partitionBy("student_id").orderBy(F.col("score").desc(),
                                                 F.col("alumni_id").asc())
    return (scores.withColumn("match_rank", F.row_number().over(w))
            .where(F.col("match_rank") <= k)
            .select("student_id", "alumni_id", "score",
                    F.col("match_rank").cast("int")))


def top5_alumni_matches(profiles: DataFrame, student_cohort: str = STUDENT_COHORT,
                        k: int = 5, rare_alumni: int = RARE_ALUMNI,
                        max_pair_rows: int = BLOCK_PAIRS) -> DataFrame:
    """Exact top-k alumni per student.

    Every sharing pair is scored, in blocks of people with about
    ``max_pair_rows`` pairs each, of which a task returns each student's k best.
    Tokens that at most ``rare_alumni`` alumni of a block have are counted
    through those alumni alone; this changes the speed, not the result.
    """
    people = _with_role(materialised(person_tokens(profiles)), student_cohort, "tokens")
    return top_k(score_blocks(people.where(F.size("tokens") > 0), background_scorer(rare_alumni), "score double", k,
                              block_pairs=max_pair_rows), k)


# ---- interest similarity (TF-IDF cosine) ------------------------------------------------

TERM_PATTERN = r"[\p{L}\p{N}]+"


def interest_text() -> Column:
    """Headline, summary, job descriptions, volunteer titles, certification names."""
    return F.concat_ws(
        " ", F.col("headline"), F.col("summary"),
        F.concat_ws(" ", F.col("experiences.description")),
        F.concat_ws(" ", F.col("volunteer_work.title")),
        F.concat_ws(" ", F.col("certifications.name")))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def counted_terms(text: Column) -> Column:
    """The distinct terms of a text in order, and how often each occurs, as struct of ``terms`` and ``counts``."""
    def count(terms: Column, starts: Column) -> Column:
        ends = F.array_append(F.slice(starts, 2, F.size(starts)), F.size(terms))
        return F.struct(F.transform(starts, lambda i: F.get(terms, i)).alias("terms"),
                        F.zip_with(ends, starts, lambda end, start: end - start).alias("counts"))

    def starts(terms: Column) -> Column:
        places = F.slice(F.sequence(F.lit(0), F.size(terms)), 1, F.size(terms))
        return F.filter(places, lambda i: (i == 0) | (F.get(terms, i) != F.get(terms, i - 1)))
    # lower-casing the text at once could change how a letter ends a word
    words = F.sort_array(F.transform(F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0), F.lower))
    return _bound(words, lambda terms: F.when(F.size(terms) > 0, _bound(starts(terms), lambda at: count(terms, at))))


def people_terms(profiles: DataFrame, student_cohort: str = STUDENT_COHORT, *more: Column) -> tuple[DataFrame, DataFrame]:
    """People with their terms, and how much each term weighs.

    People have public_identifier, is_student, ``words`` (their distinct terms in
    order, joined by spaces), ``counts`` and ``more`` columns.  Terms have a word and
    its ``idf``, and an empty is_student.  The people are kept as a Parquet table in
    the shared folder, where repeated words take little room.
    """
    spark = profiles.sparkSession
    stored = work_path(spark, "people_terms")
    # sorted terms are much alike from person to person, so the shuffle packs them well
    latest_persons(profiles, [cohort_tag_from_path("source_file").alias("cohort"), *more,
                              counted_terms(interest_text()).alias("t")]).select(
        "*", "t.*").drop("t").write.parquet(stored)
    people = spark.read.parquet(stored)
    n_persons = people.count()
    idf = F.log((F.lit(n_persons) + 1) / (F.count(F.lit(1)) + 1))
    terms = materialised(people.select(F.explode("terms").alias("words")).groupBy("words").agg(idf.alias("idf")))
    return (people.select("public_identifier", F.coalesce(F.col("cohort") == student_cohort, F.lit(False))
                          .alias("is_student"), F.array_join("terms", " ").alias("words"),
                          F.coalesce("counts", F.array().cast("array<int>")).alias("counts"),
                          *(c for c in people.columns if c not in ("public_identifier", "cohort", "terms", "counts"))),
            terms.select(F.lit("").alias("public_identifier"), F.lit(None).cast("boolean").alias("is_student"), "words", "idf"))


def _weighted(people: pa.Table, terms: pa.Table) -> tuple[pa.ListArray, np.ndarray]:
    """The terms of each person, and their tf-idf weights divided by the person's norm."""
    counts = people["counts"].combine_chunks()
    sizes = np.asarray(counts.value_lengths())
    words = pc.split_pattern(people["words"].combine_chunks(), " ").flatten()
    weights = counts.flatten().to_numpy() * terms["idf"].to_numpy()[pc.index_in(words, terms["words"]).to_numpy()]
    person = np.repeat(np.arange(len(people)), sizes)
    norm = np.sqrt(np.bincount(person, weights * weights, len(people)))
    ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    return pa.ListArray.from_arrays(ends, words), weights / np.where(norm > 0, norm, 1.0)[person]


def _interest(students, alumni, terms):
    """Function from a student's place, and those of alumni or None, to their cosines."""
    (theirs, their_weights), (mine, my_weights) = _weighted(alumni, terms), _weighted(students, terms)
    sums = SharedWeights(theirs, mine, len(alumni) // 10, their_weights, my_weights)
    return lambda student, at: sums.with_student(student) if at is None else sums.settled(student, at)


def interest_scorer(students, alumni, terms):
    """Scores people by the cosine of the weights of their ``words``."""
    cosines = _interest(students, alumni, terms)
    return lambda student, at=None: {"score": cosines(student, at)}


def _interest_scores(profiles: DataFrame, student_cohort: str, k: int | None = None) -> DataFrame:
    people, terms = people_terms(profiles, student_cohort)
    return score_blocks(people.where(F.size("counts") > 0), interest_scorer, "score double", k, common=terms)


def interest_similarity(profiles: DataFrame, student_cohort: str = STUDENT_COHORT) -> DataFrame:
    """student_id, alumni_id, score (cosine of tf-idf vectors) where score > 0."""
    return _interest_scores(profiles, student_cohort)


# ---- approximate matches with MinHash banding -------------------------------------------

def band_keys(bands: int, rows_per_band: int) -> Column:
    """A key per band of the MinHash signature of the ``tokens`` array.

    Each token is hashed once; the signature's functions rehash that long,
    which is much cheaper than rehashing the token text for every function.
    """
    def minimum(hashes: Column, i: Column) -> Column:
        return F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, i)))

    def key(hashes: Column, band: Column) -> Column:
        first = band * rows_per_band
        return F.xxhash64(band, F.xxhash64(*(minimum(hashes, first + row) for row in range(rows_per_band))))
    return _bound(F.transform("tokens", lambda t: F.xxhash64(t)), lambda hashes: F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)), lambda band: key(hashes, band)))


def approx_top5_matches(profiles: DataFrame, student_cohort: str = STUDENT_COHORT,
                        k: int = 5, bands: int = 24, rows_per_band: int = 3) -> DataFrame:
    """Top-k alumni per student among MinHash candidates, scored exactly.

    A pair with Jaccard score J becomes a candidate when its signatures agree
    on a whole band, with probability 1 - (1 - J^r)^b; with b = 24 bands of
    r = 3 rows that is 0.96 for J = 0.5 and above 0.99 for J >= 0.6, while a
    pair with J = 0.2 becomes a candidate with probability 0.18 only.
    Candidates are found and scored in blocks of people, so neither they nor
    their token sets are shuffled.
    """
    # the keys are random numbers that no disk can pack, so they are made from the stored tokens on the way
    persons = materialised(person_tokens(profiles).where(F.size("tokens") > 0))
    people = _with_role(persons.withColumn("keys", band_keys(bands, rows_per_band)), student_cohort, "tokens", "keys")
    return top_k(score_blocks(people, candidate_scorer, "score double", k), k)


def candidate_scorer(students, alumni):
    """Scores, by their tokens, the pairs of two blocks that have one of their ``keys`` in common."""
    keys = Shared(*(side["keys"].combine_chunks() for side in (alumni, students)), RARE_ALUMNI)
    score = background_scorer()(students, alumni)

    def values(student: int, at=slice(None)) -> dict[str, np.ndarray]:
        if not isinstance(at, slice):
            return score(student, at)
        candidates = keys.with_student(student) > 0
        return {"score": score(student)["score"] * candidates if candidates.any() else np.zeros(len(candidates))}
    return values


def candidate_probability(j: float, bands: int = 24, rows_per_band: int = 3) -> float:
    """Chance that a pair with Jaccard score ``j`` becomes a candidate."""
    return 1.0 - math.pow(1.0 - math.pow(j, rows_per_band), bands)


# ---- combined recommendations -----------------------------------------------------------

def interest_top5_matches(profiles: DataFrame, student_cohort: str = STUDENT_COHORT,
                          k: int = 5) -> DataFrame:
    """Up to k alumni per student by interest similarity, ties to the smaller id."""
    return top_k(_interest_scores(profiles, student_cohort, k), k)


def blended_scorer(background_weight: float):
    """Scores blocks of people by ``w * background + (1 - w) * interest``; -1 where neither scores a pair."""
    def prepare(students, alumni, terms):
        background, interest = background_scorer()(students, alumni), _interest(students, alumni, terms)

        def values(student: int, at=None) -> dict[str, np.ndarray]:
            b = background(student, slice(None) if at is None else at)["score"]
            i = interest(student, at)
            score = background_weight * b + (1.0 - background_weight) * i
            return {"background_score": b, "interest_score": i, "score": np.where((b > 0) | (i > 0), score, -1.0)}
        return values
    return prepare


def blended_recommendations(profiles: DataFrame, student_cohort: str = STUDENT_COHORT,
                            k: int = 5, background_weight: float = 0.5) -> DataFrame:
    """Top-k alumni per student by the blended score, with both component scores (0 when absent)."""
    people, terms = people_terms(profiles, student_cohort, background_tokens().alias("tokens"))
    scores = score_blocks(people.where((F.size("tokens") > 0) | (F.size("counts") > 0)), blended_scorer(float(background_weight)),
                          "background_score double, interest_score double, score double", k, above=-1.0, common=terms)
    w = Window.partitionBy("student_id").orderBy(F.col("score").desc(), F.col("alumni_id").asc())
    return (scores.withColumn("match_rank", F.row_number().over(w))
            .where(F.col("match_rank") <= k)
            .select("student_id", "alumni_id", "background_score", "interest_score", "score",
                    F.col("match_rank").cast("int")))
