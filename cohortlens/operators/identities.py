"""Finding profiles that belong to one person, whatever identifier they carry.

Profiles are compared field by field.  How much an agreement or a difference
says is learned from the profiles themselves: how often strangers agree by
chance follows from how common the values are, how often one person's
profiles agree is estimated by expectation-maximisation.  No examples are
needed, and rare names weigh more than common ones.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.text import plain_name
from cohortlens.operators.components import smallest_reachable
from cohortlens.operators.matching import materialised
from cohortlens.operators.skew import salted_join

CONTENT = ["full_name", "headline", "summary", "country", "country_full_name", "city", "state", "languages",
           "education", "experiences", "volunteer_work", "certifications"]
FIELDS = ["name", "city", "country", "schools", "companies", "summary"]
ROUNDS = 100
FIRST_GUESS = 0.9  # how often one person's profiles agree in a field, before anything is learned
# One person's profiles hardly ever differ in name.  Without this bound, people who share a city and an employer
# could pass for one person where names are the only telling field.
NAME_KEPT = 0.98
# Pseudo-counts that keep a learned share away from 0 and 1.
DOUBT = 0.5


def _hashes(values: Column) -> Column:
    """Distinct hashes of the values that aren't blank."""
    plain = F.array_compact(F.transform(values, plain_name))
    return F.coalesce(F.array_distinct(F.transform(plain, lambda v: F.xxhash64(v))), F.array().cast("array<long>"))


def _job(job: Column) -> Column:
    """Title, company and first month of a job; NULL if one is missing."""
    start = job["starts_at"]
    return F.concat(plain_name(job["title"]), F.lit("|"), plain_name(job["company"]), F.lit("|"),
                    start["year"].cast("string"), F.lit("-"), start["month"].cast("string"))


def described(profiles: DataFrame) -> DataFrame:
    """person (least record_id) and the compared fields of each distinct profile, with the record_ids that share it.

    Rows with equal content are one profile if they have a name or a job.
    """
    jobs = F.transform("experiences", _job)
    fields = {"name": F.array("full_name"), "city": F.array("city"), "country": F.array("country"),
              "schools": F.col("education.school"), "companies": F.col("experiences.company"), "jobs": jobs,
              "summary": F.array("summary")}
    telling = plain_name("full_name").isNotNull() | (F.size(_hashes(jobs)) > 0)
    content = F.sha2(F.to_json(F.struct(*CONTENT)), 256)
    return profiles.select("record_id", F.when(telling, content).otherwise(F.col("record_id").cast("string")).alias("content"),
                           *(_hashes(values).alias(name) for name, values in fields.items()))


def _with_commonness(profiles: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Profiles with the level of their name, and how likely two strangers share a name of each level.

    A name's count is the number of cities it occurs in, so that one person's
    many profiles don't make a name common.  A level spans a doubling.
    """
    name = F.get("name", F.lit(0))
    counts = materialised(profiles.select(name.alias("_name"), F.get("city", F.lit(0)).alias("_city")).where(
        "_name is not null").distinct().groupBy("_name").agg(F.count("*").alias("n")).select(
        "_name", "n", (F.floor(F.log2("n") + 1e-9) + 1).cast("int").alias("level")))
    levels = counts.groupBy("level").agg(F.sum("n"), F.sum(F.col("n").cast("double") * F.col("n"))).collect()
    total = sum(r[1] for r in levels)
    chance = np.zeros(max([r.level for r in levels], default=1) + 1)
    for level, _, squares in levels:
        chance[level] = squares / total**2
    named = salted_join(counts.drop("n"), profiles.withColumn("_name", name).where("_name is not null"), ["_name"], "person")
    nameless = profiles.where(F.size("name") == 0).withColumn("level", F.lit(0))
    return named.select(*nameless.columns).union(nameless), chance


def _chances(profiles: DataFrame) -> dict[str, float]:
    """How likely two profiles share a value of each field by chance."""
    def tagged(field: str) -> Column:
        return F.transform(field, lambda v: F.struct(F.lit(field).alias("field"), v.alias("value")))
    counts = profiles.select(F.explode(F.concat(*map(tagged, FIELDS[1:]))).alias("v")).groupBy("v").agg(F.count("*").cast("double").alias("n"))
    squares = {r.field: r.squares for r in counts.groupBy("v.field").agg(F.sum(F.col("n") * F.col("n")).alias("squares")).collect()}
    known = profiles.agg(*(F.count_if(F.size(f) > 0).alias(f) for f in FIELDS[1:])).first()
    return {f: min(squares.get(f, 0.0) / max(known[f], 1) ** 2, 0.99) for f in FIELDS[1:]}


def _candidates(profiles: DataFrame) -> DataFrame:
    """Pairs worth comparing, as (person, other, one level per field): 0 differs, -1 unknown.

    Profiles that share a name, a name with another value, a job in a city or
    a summary are each compared with the first of them only, so the pairs
    grow with the profiles, not with their square.
    """
    def with_name(field: str) -> Column:
        return F.flatten(F.transform("name", lambda n: F.transform(field, lambda v: F.xxhash64(F.lit(field), n, v))))
    in_city = F.flatten(F.transform("city", lambda c: F.transform("jobs", lambda j: F.xxhash64(c, j))))
    keys = F.concat("name", "summary", in_city, *map(with_name, ("city", "schools", "companies")))
    features = F.struct("person", "level", *FIELDS)
    rows = materialised(profiles.select("person", features.alias("own"), F.explode(F.array_distinct(keys)).alias("key")))
    firsts = rows.groupBy("key").agg(F.min_by("own", "person").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = salted_join(firsts, rows, ["key"], "person").where(F.col("person") != F.col("first.person"))

    def level(field: str) -> Column:
        a, b = F.col(f"own.{field}"), F.col(f"first.{field}")
        agree = F.col("own.level") if field == "name" else F.lit(1)
        return F.when((F.size(a) == 0) | (F.size(b) == 0), -1).when(F.arrays_overlap(a, b), agree).otherwise(0)
    return pairs.select("person", F.col("first.person").alias("other"), *(level(f).alias(f) for f in FIELDS)).distinct()


def _name_kept(shares: np.ndarray) -> np.ndarray:
    differs = min(shares[0], 1 - NAME_KEPT)
    return np.append(differs, shares[1:] * (1 - differs) / shares[1:].sum())


def learn_weights(patterns: np.ndarray, counts: np.ndarray, chances: list[np.ndarray], all_pairs: float) -> np.ndarray:
    """The probability that a pair with each pattern of agreement is one person.

    patterns has a row per pattern and a column per field; chances holds, per
    field, how likely strangers reach each level.  Pairs that aren't
    candidates count as strangers.
    """
    known = patterns >= 0
    shares = []
    for f, chance in enumerate(chances):
        reached = np.bincount(patterns[known[:, f], f], counts[known[:, f]], len(chance)) + DOUBT * chance
        reached[0] = 0
        shares.append(np.append(1 - FIRST_GUESS, FIRST_GUESS * reached[1:] / reached.sum()))
    shares[0] = _name_kept(shares[0])
    expected, same = counts.sum() / 2, np.zeros(len(patterns))
    for _ in range(ROUNDS):
        odds = np.full(len(patterns), np.log(expected / all_pairs))
        for f, chance in enumerate(chances):
            has = known[:, f]
            odds[has] += np.log(shares[f] / chance)[patterns[has, f]]
        before, same = same, 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        if np.abs(same - before).max() < 1e-9:
            break
        weight = same * counts
        expected = max(weight.sum(), DOUBT)
        for f, chance in enumerate(chances):
            has = known[:, f]
            share = np.bincount(patterns[has, f], weight[has], len(chance)) + DOUBT * chance
            shares[f] = share / share.sum()
        shares[0] = _name_kept(shares[0])
    return same


def resolve_people(profiles: DataFrame, least_probability: float = 0.5) -> DataFrame:
    """record_id and person_no, the least record_id among the rows that describe the same person.

    Identifiers, file names and times are not read.  Every row is in exactly
    one group; a row that says nothing is alone.
    """
    rows = materialised(described(profiles))
    persons = rows.groupBy("content").agg(F.min("record_id").alias("person"))
    of_rows = materialised(salted_join(persons, rows.select("record_id", "content"), ["content"], "record_id").drop("content"))
    distinct = materialised(rows.join(of_rows.where("record_id = person"), "record_id").select("person", "jobs", *FIELDS))
    people = distinct.count()
    if not people:
        return of_rows.select("record_id", F.col("person").alias("person_no"))
    levelled, name_chances = _with_commonness(distinct)
    levelled = materialised(levelled)
    pairs = materialised(_candidates(levelled))
    found = pairs.groupBy(*FIELDS).agg(F.count("*").alias("n")).orderBy(*FIELDS).collect()
    if not found:
        return of_rows.select("record_id", F.col("person").alias("person_no"))
    others = _chances(distinct)
    chances = [np.clip(c, 1e-15, None) for c in (name_chances, *(np.array([0, others[f]]) for f in FIELDS[1:]))]
    for c in chances:
        c[0] = max(1 - c[1:].sum(), 0.01)
    patterns = np.array([r[:-1] for r in found], int)
    same = learn_weights(patterns, np.array([r.n for r in found], float), chances, people * (people - 1) / 2)
    chosen = profiles.sparkSession.createDataFrame(
        [(*map(int, p),) for p in patterns[same >= least_probability]], ", ".join(f"{f} int" for f in FIELDS))
    links = pairs.join(F.broadcast(chosen), FIELDS).select(F.col("person").alias("node"), F.col("other").alias("root"))
    roots = distinct.select("person").join(smallest_reachable(links), F.col("person") == F.col("node"), "left").select(
        "person", F.coalesce("root", "person").alias("person_no"))
    return salted_join(roots, of_rows, ["person"], "record_id").select("record_id", "person_no")


def several_identifiers(profiles: DataFrame, groups: DataFrame) -> DataFrame:
    """person_no, n_identifiers and first and last identifier of the groups that hold more than one."""
    named = groups.join(profiles.select("record_id", "public_identifier"), "record_id").where("trim(public_identifier) <> ''")
    pairs = named.select("person_no", "public_identifier").distinct()
    return pairs.groupBy("person_no").agg(
        F.count("*").alias("n_identifiers"), F.min("public_identifier").alias("first_identifier"),
        F.max("public_identifier").alias("last_identifier")).where("n_identifiers > 1")
