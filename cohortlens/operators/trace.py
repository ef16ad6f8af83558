"""Following people through the jobs: where roster rows got to, and how profiles changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.functions import json_kind
from cohortlens.functions.text import is_blank, strip
from cohortlens.operators import profiles as prof
from cohortlens.operators.responses import roster_attempts, route_responses


def person_id(link: Column | str) -> Column:
    """The last part of a profile link's path, without query, fragment and outer space; NULL if nothing remains."""
    path = F.rtrim(F.regexp_replace(strip(link), r"(?s)[?#].*$", ""), F.lit("/"))
    last = F.substring_index(path, "/", -1)
    return F.when(last != "", last)


def trace_roster_rows(roster: DataFrame, responses: DataFrame, profiles: DataFrame, docs: DataFrame) -> DataFrame:
    """roster_seq, cohort_id, person_id and stage of every roster row.

    stage is the first that holds: set aside (no cohort), no link, loaded (in
    the collection), landed, scraped, failed (looked up only), waiting.  Each
    source is reduced to one row per person before it meets the roster.
    """
    known = docs.select("public_identifier", F.lit(3).alias("reached")).union(
        profiles.select("public_identifier", F.lit(2))).union(
        route_responses(responses).select(
            person_id("url"), F.when(F.col("outcome") == json_kind.SCRAPED, 1).otherwise(0)))
    furthest = known.where("public_identifier is not null").groupBy("public_identifier").agg(
        F.max("reached").alias("reached"))
    rows = roster_attempts(roster).withColumn("person_id", person_id("profile_url"))
    stage = (F.when(F.col("cohort_id").isNull(), "set aside").when(F.col("person_id").isNull(), "no link")
             .when(F.col("reached").isNull(), "waiting")
             .otherwise(F.element_at(F.array(*map(F.lit, ["failed", "scraped", "landed", "loaded"])),
                                     F.coalesce("reached", F.lit(0)) + 1)))
    return rows.join(furthest, F.col("person_id") == F.col("public_identifier"), "left").select(
        "roster_seq", "cohort_id", "person_id", stage.alias("stage"))


def profile_history(profiles: DataFrame) -> DataFrame:
    """One row per version of a person's profile: version (1..), valid_from, valid_to and its 21 flat columns.

    Landings stand in order of scraped_at, the greatest record_id counting
    among equal times; neighbours with the same content are one version.  Only
    a digest of the content is ordered per person; the content is joined to
    the rows that begin a version.
    """
    fields = schemas.FLAT_COLUMNS[1:]
    flat = prof.flatten_profiles(profiles.where(~is_blank("public_identifier") & F.col("scraped_at").isNotNull()),
                                 keep=["record_id", "scraped_at"])
    digest = F.sha2(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), 256)
    landings = flat.groupBy("public_identifier", "scraped_at").agg(
        F.max(F.struct("record_id", digest.alias("digest"))).alias("last")).select(
        "public_identifier", "scraped_at", "last.*")
    person = Window.partitionBy("public_identifier").orderBy("scraped_at")
    begins = landings.withColumn("before", F.lag("digest").over(person)).where(
        ~F.col("digest").eqNullSafe(F.col("before")))
    versions = begins.select(
        "record_id", F.row_number().over(person).alias("version"), F.col("scraped_at").alias("valid_from"),
        F.lead("scraped_at").over(person).alias("valid_to"))
    return versions.join(flat.select("record_id", "public_identifier", *fields), "record_id").select(
        "public_identifier", "version", "valid_from", "valid_to", *fields)
