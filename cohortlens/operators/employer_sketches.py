"""Stored summaries of each cohort's employers, and what two cohorts have in common.

A summary is a theta sketch: it stays small however many profiles it covers,
merges with others, and gives the size of unions and intersections.  Up to
2^16 different employers it is exact; beyond, unions are off by about 0.4%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.cohort import cohort_tag_from_path
from cohortlens.operators.analytics import stripped_companies

LG_ENTRIES = 16


def summarise_employers(profiles: DataFrame) -> DataFrame:
    """cohort and sketch, one row per cohort that has an employer."""
    employers = profiles.select(cohort_tag_from_path("source_file").alias("cohort"),
                                F.explode(stripped_companies()).alias("company"))
    return employers.groupBy("cohort").agg(F.theta_sketch_agg("company", LG_ENTRIES).alias("sketch"))


def merge_summaries(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored summaries brought up to date with those of further profiles."""
    return stored.unionByName(new).groupBy("cohort").agg(F.theta_union_agg("sketch", LG_ENTRIES).alias("sketch"))


def cohort_overlap(summaries: DataFrame) -> DataFrame:
    """cohort_a, cohort_b, n_either, n_both: estimated employers in at least one of two cohorts, and in both."""
    # united with itself, a sketch keeps the same entries whether it was merged or made at once
    even = summaries.select("cohort", F.theta_union("sketch", "sketch", LG_ENTRIES).alias("sketch"))
    a, b = (even.select(F.col("cohort").alias(f"cohort_{x}"), F.col("sketch").alias(x)) for x in "ab")
    either = F.theta_sketch_estimate(F.theta_union("a", "b", LG_ENTRIES))
    both = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return a.join(b, F.col("cohort_a") < F.col("cohort_b")).select(
        "cohort_a", "cohort_b", either.alias("n_either"), both.alias("n_both"))
