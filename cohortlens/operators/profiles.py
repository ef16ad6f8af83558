"""Flattening of nested profiles.

All operators here are narrow projections built from higher-order functions
(``filter``, ``transform``, ``aggregate``): they never shuffle, never leave the
JVM and keep one output row per input row, so scan -> flatten -> write runs
as a single stage whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.functions import education as edu
from cohortlens.functions import experience as exp
from cohortlens.functions import lists
from cohortlens.functions.cohort import cohort_tag_from_path
from cohortlens.functions.text import strip


def flat_columns(education_sep: str = ",") -> list:
    """The 22 flat text columns as expressions over a nested profile."""
    e = edu.education_summary("education", sep=education_sep)
    x = exp.experience_summary("experiences")
    return (
        [F.col(c) for c in schemas.IDENTITY_COLUMNS]
        + [lists.join_languages("languages").alias("languages")]
        + [e[c].alias(c) for c in schemas.EDUCATION_COLUMNS]
        + [lists.volunteer_titles("volunteer_work").alias("volunteer_work")]
        + [x[c].alias(c) for c in schemas.EXPERIENCE_COLUMNS]
        + [lists.certification_names("certifications").alias("certifications")]
    )


def flatten_profiles(profiles: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One flat row per nested profile; ``keep`` columns are carried first."""
    keep = keep if keep is not None else ["record_id"]
    return profiles.select(*[F.col(k) for k in keep], *flat_columns(","))


def flatten_education(profiles: DataFrame, keep: list[str] | None = None,
                      sep: str = "|") -> DataFrame:
    """Identity, languages and the seven education columns (pipe-joined)."""
    keep = keep if keep is not None else ["record_id"]
    e = edu.education_summary("education", sep=sep)
    return profiles.select(
        *[F.col(k) for k in keep],
        *[F.col(c) for c in schemas.IDENTITY_COLUMNS],
        lists.join_languages("languages").alias("languages"),
        *[e[c].alias(c) for c in schemas.EDUCATION_COLUMNS],
    )


def to_documents(profiles: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Flat, cohort-tagged documents: the 22 flat columns plus ``cohort``."""
    keep = keep or []
    return profiles.select(*[F.col(k) for k in keep], *flat_columns(","),
                           cohort_tag_from_path("source_file").alias("cohort"))


def document_json(df: DataFrame, id_cols: list[str]) -> DataFrame:
    """One JSON object per flat row with all 23 keys; NULLs kept as null."""
    doc = F.to_json(F.struct(*[F.col(c) for c in schemas.DOCUMENT_COLUMNS]),
                    {"ignoreNullFields": "false"})
    return df.select(*id_cols, doc.alias("doc"))


# ---- per-entry views -------------------------------------------------------

def education_entries(profiles: DataFrame) -> DataFrame:
    """One row per non-NULL education entry with its 0-based position."""
    return (profiles
            .select("record_id", F.posexplode("education").alias("entry_pos", "e"))
            .where(F.col("e").isNotNull())
            .select("record_id", F.col("entry_pos").cast("int"), "e"))


def complete_education_entries(profiles: DataFrame) -> DataFrame:
    return (education_entries(profiles)
            .where(edu.is_complete_entry(F.col("e")))
            .select("record_id", "entry_pos", "e.degree_name", "e.school",
                    "e.field_of_study"))


def stripped_education_entries(profiles: DataFrame) -> DataFrame:
    return education_entries(profiles).select(
        "record_id", "entry_pos",
        strip("e.degree_name").alias("degree_name"),
        strip("e.school").alias("school"),
        strip("e.field_of_study").alias("field_of_study"))


def dated_job_entries(profiles: DataFrame) -> DataFrame:
    """Experience entries that count toward tenure, with their positions."""
    return (profiles
            .select("record_id", F.posexplode("experiences").alias("entry_pos", "e"))
            .where(exp.is_dated_job(F.col("e")))
            .select("record_id", F.col("entry_pos").cast("int"),
                    F.col("e.company").alias("company"),
                    F.col("e.starts_at.year").alias("start_year"),
                    F.col("e.starts_at.month").alias("start_month"),
                    F.col("e.ends_at.year").alias("end_year"),
                    F.col("e.ends_at.month").alias("end_month"),
                    exp.span_days(F.col("e")).alias("span_days")))


def experience_field_lists(profiles: DataFrame) -> DataFrame:
    """Per profile with experiences: titles, descriptions, companies lists."""
    return (profiles.where(F.col("experiences").isNotNull())
            .select("record_id",
                    exp.non_empty_values("experiences", "title").alias("titles"),
                    exp.non_empty_values("experiences", "description").alias("descriptions"),
                    exp.non_empty_values("experiences", "company").alias("companies")))
