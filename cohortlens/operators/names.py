"""Finding people by name where the link to their profile is lost."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.text import plain_name
from cohortlens.operators.matching import latest_persons, materialised
from cohortlens.operators.skew import salted_join
from cohortlens.operators.trace import person_id

LONG_NAME = 24
# Very many different names may have so few characters in common, for example Chinese ones.
CROWDED = 4


def shortened(name: Column, times: int, wanted: Callable[[Column], Column]) -> Column:
    """The name and everything that is left of it after deleting up to ``times`` characters, if wanted, hashed."""
    forms = F.array(name)
    for _ in range(times):
        less = F.flatten(F.transform(forms, lambda n: F.transform(
            F.sequence(F.lit(0), F.length(n)), lambda i: F.concat(F.substring(n, F.lit(1), i), F.substring(
                n, i + 2, F.length(n))))))
        forms = F.array_distinct(F.concat(forms, less))
    return F.transform(F.filter(forms, wanted), lambda n: F.xxhash64(n))


def _piece(name: Column, length: Column, part: Column, parts: int, shift: Column) -> Column:
    """Piece ``part`` of a name of ``length`` characters cut into equal ``parts``, read ``shift`` characters further on."""
    start, end = (F.floor(length * p / parts).cast("int") for p in (part, part + 1))
    text = F.when(start + shift >= 0, F.substring(name, start + shift + 1, end - start))
    return F.when(F.length(text) == end - start, F.xxhash64(length, part, text))


def own_pieces(name: Column, errors: int) -> Column:
    """One hash for each of errors + 1 pieces of the name: as many errors leave one of them whole."""
    parts = F.sequence(F.lit(0), F.lit(errors))
    return F.transform(parts, lambda p: _piece(name, F.length(name), p, errors + 1, F.lit(0)))


def possible_pieces(name: Column, errors: int) -> Column:
    """The hashes of own_pieces that a name within ``errors`` of this one may have in common with it."""
    around = F.sequence(F.lit(-errors), F.lit(errors))
    parts = F.sequence(F.lit(0), F.lit(errors))
    found = F.flatten(F.transform(around, lambda more: F.flatten(F.transform(parts, lambda p: F.transform(
        around, lambda shift: _piece(name, F.length(name) + more, p, errors + 1, shift))))))
    return F.array_distinct(F.array_compact(found))


def similar_names(left: DataFrame, right: DataFrame, errors: int = 2) -> DataFrame:
    """(left_name, right_name, distance) for all names of two tables at most ``errors`` edits apart.

    Both tables have distinct names in column ``name``.  Names are compared
    only if they share a hash.  Two names that near share a form shortened by
    up to ``errors`` characters; the number of forms grows with a power of the
    length, so long names are found by a piece they share instead.  Only very
    short forms and pieces can belong to so many names that their pairs must
    be split over tasks.
    """
    name, size, none = F.col("name"), F.length("name"), F.array().cast("array<long>")

    def hashed(names: DataFrame, side: str, hashes: Column) -> DataFrame:
        return names.select(name.alias(side), F.explode(F.array_distinct(hashes)).alias("hash"))

    def by_form(names: DataFrame, side: str) -> DataFrame:
        return hashed(names.where((size > CROWDED) & (size <= LONG_NAME)), side,
                      shortened(name, errors, lambda form: F.length(form) > CROWDED))

    def crowded(names: DataFrame, side: str, pieces: Column) -> DataFrame:
        # two names in reach of each other are both short or both long enough for one of the ways
        short = F.when(size <= CROWDED + errors, shortened(name, errors, lambda form: F.length(form) <= CROWDED)).otherwise(none)
        long = F.when(size > LONG_NAME - errors, pieces).otherwise(none)
        return hashed(names.where((size <= CROWDED + errors) | (size > LONG_NAME - errors)), side, F.concat(short, long))
    pairs = by_form(left, "left_name").join(by_form(right, "right_name"), "hash").unionByName(
        salted_join(crowded(left, "left_name", possible_pieces(name, errors)),
                    crowded(right, "right_name", own_pieces(name, errors)), ["hash"], "right_name"))
    distance = F.levenshtein("left_name", "right_name", errors)
    return pairs.select("left_name", "right_name", distance.alias("distance")).where("distance >= 0").distinct()


def match_roster_names(roster: DataFrame, profiles: DataFrame, errors: int = 2) -> DataFrame:
    """roster_seq, public_identifier, distance: the nearest people by name for roster rows without a usable link.

    Case and white space don't count.  All people at the least distance are
    returned, if that is at most ``errors`` edits.  Each distinct name is
    compared once, however many rows and people have it.
    """
    lost = materialised(roster.where(person_id("profile_url").isNull()).select(
        "roster_seq", plain_name("full_name").alias("left_name")).where("left_name is not null"))
    people = materialised(latest_persons(profiles, [plain_name("full_name").alias("right_name")]).where(
        "right_name is not null"))
    near = materialised(similar_names(lost.select(F.col("left_name").alias("name")).distinct(),
                                      people.select(F.col("right_name").alias("name")).distinct(), errors))
    least = near.groupBy("left_name").agg(F.min("distance").alias("distance"))
    nearest = near.join(least, ["left_name", "distance"])
    found = salted_join(nearest, people, ["right_name"], "public_identifier").drop("right_name")
    return salted_join(lost, found, ["left_name"], "public_identifier").select(
        "roster_seq", "public_identifier", F.col("distance").cast("int"))
