"""Per-cohort reports over landed profiles.

Every report is an aggregation keyed by the cohort tag.  Distinct counts are
computed exactly with two aggregation levels (first by the distinct key, then
by the report key), which Spark combines on the map side; the large cohort
therefore costs more rows, never one oversized group.  Approximate variants
use HyperLogLog++ and the Greenwald-Khanna quantile sketch, both of which
merge partial sketches instead of moving rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import education as edu
from cohortlens.functions import experience as exp
from cohortlens.functions.cohort import cohort_id_from_tag, cohort_tag_from_path, parse_cohort_id
from cohortlens.functions.text import strip


def _tagged(profiles: DataFrame, *cols) -> DataFrame:
    return profiles.select(cohort_tag_from_path("source_file").alias("cohort"), *cols)


def stripped_companies() -> Column:
    """Stripped, non-empty company names of non-NULL experience entries."""
    return F.filter(F.transform(F.col("experiences.company"), strip),
                    lambda c: F.coalesce(c != "", F.lit(False)))


def top_companies_by_cohort(profiles: DataFrame, k: int = 10) -> DataFrame:
    """Per cohort the k companies with most distinct people."""
    pairs = (_tagged(profiles, "public_identifier",
                     F.explode(F.array_distinct(stripped_companies())).alias("company"))
             .where(F.col("public_identifier").isNotNull())
             .groupBy("cohort", "company", "public_identifier").agg(F.lit(1).alias("_one")))
    counts = pairs.groupBy("cohort", "company").agg(F.count(F.lit(1)).alias("n_people"))
    w = Window.partitionBy("cohort").orderBy(F.col("n_people").desc(), F.col("company").asc())
    return (counts.withColumn("company_rank", F.row_number().over(w))
            .where(F.col("company_rank") <= k)
            .select("cohort", F.col("company_rank").cast("int"), "company",
                    F.col("n_people").cast("long")))


def degree_mix_by_cohort(profiles: DataFrame) -> DataFrame:
    recent = edu.recent_education("education")["recent_degree"]
    return (_tagged(profiles, recent.alias("recent_degree"))
            .groupBy("cohort", "recent_degree")
            .agg(F.count(F.lit(1)).alias("n_profiles")))


def language_counts_by_cohort(profiles: DataFrame) -> DataFrame:
    langs = F.array_distinct(F.filter(F.transform(F.col("languages"), strip),
                                      lambda v: F.coalesce(v != "", F.lit(False))))
    return (_tagged(profiles, F.explode(langs).alias("language"))
            .groupBy("cohort", "language").agg(F.count(F.lit(1)).alias("n_profiles")))


def location_counts_by_cohort(profiles: DataFrame) -> DataFrame:
    per_person = (_tagged(profiles, "country", "city", "public_identifier")
                  .groupBy("cohort", "country", "city", "public_identifier")
                  .agg(F.count(F.lit(1)).alias("n")))
    return (per_person.groupBy("cohort", "country", "city")
            .agg(F.sum("n").cast("long").alias("n_profiles"),
                 F.count("public_identifier").cast("long").alias("n_people")))


def _years() -> Column:
    return exp.experience_years("experiences").cast("long")


def cohort_experience_summary(profiles: DataFrame) -> DataFrame:
    rows = _tagged(profiles, _years().alias("y"),
                   edu.count_degrees("education").cast("long").alias("d"))
    return (rows.groupBy("cohort")
            .agg(F.count(F.lit(1)).alias("n_profiles"),
                 F.count("y").alias("n_with_years"),
                 F.avg("y").alias("avg_years"),
                 F.min("y").alias("min_years"),
                 F.max("y").alias("max_years"),
                 F.count_if(F.coalesce(F.col("d") >= 1, F.lit(False))).alias("n_with_degree")))


def approx_distinct_companies_by_cohort(profiles: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (_tagged(profiles, F.explode(stripped_companies()).alias("company"))
            .groupBy("cohort")
            .agg(F.approx_count_distinct("company", rsd).cast("long").alias("n_companies")))


def approx_experience_quantiles(profiles: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx("y", [0.5, 0.9], accuracy)
    return (_tagged(profiles, _years().alias("y")).where(F.col("y").isNotNull())
            .groupBy("cohort")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("cohort", "n", F.col("q")[0].cast("long").alias("p50_years"),
                    F.col("q")[1].cast("long").alias("p90_years")))


def cohort_load_reconciliation(roster: DataFrame, profiles: DataFrame,
                               docs: DataFrame) -> DataFrame:
    """Per cohort id: roster rows and links, landed rows and people, documents.

    Each source is reduced to one row per cohort first; the small results are
    unioned and summed, so no join is needed.
    """
    zero = F.lit(0).cast("long")
    r = (roster.select(parse_cohort_id("cohort_label").alias("cohort_id"),
                       F.when(F.coalesce(F.col("profile_url") != "", F.lit(False)),
                              F.col("profile_url")).alias("u"))
         .where(F.col("cohort_id").isNotNull())
         .groupBy("cohort_id", "u").agg(F.count(F.lit(1)).alias("n"))
         .groupBy("cohort_id").agg(F.sum("n").cast("long").alias("roster_rows"),
                                   F.count("u").cast("long").alias("roster_urls"))
         .select("cohort_id", "roster_rows", "roster_urls", zero.alias("landed_rows"),
                 zero.alias("landed_people"), zero.alias("docs")))
    p = (profiles.select(cohort_id_from_tag(cohort_tag_from_path("source_file")).alias("cohort_id"),
                         "public_identifier")
         .where(F.col("cohort_id").isNotNull())
         .groupBy("cohort_id", "public_identifier").agg(F.count(F.lit(1)).alias("n"))
         .groupBy("cohort_id").agg(F.sum("n").cast("long").alias("landed_rows"),
                                   F.count("public_identifier").cast("long").alias("landed_people"))
         .select("cohort_id", zero.alias("roster_rows"), zero.alias("roster_urls"),
                 "landed_rows", "landed_people", zero.alias("docs")))
    d = (docs.select(cohort_id_from_tag("cohort").alias("cohort_id"))
         .where(F.col("cohort_id").isNotNull())
         .groupBy("cohort_id").agg(F.count(F.lit(1)).cast("long").alias("docs"))
         .select("cohort_id", zero.alias("roster_rows"), zero.alias("roster_urls"),
                 zero.alias("landed_rows"), zero.alias("landed_people"), "docs"))
    cols = ["roster_rows", "roster_urls", "landed_rows", "landed_people", "docs"]
    return (r.unionByName(p).unionByName(d).groupBy("cohort_id")
            .agg(*[F.sum(c).cast("long").alias(c) for c in cols]))
