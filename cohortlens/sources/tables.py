"""Readers for the project's Parquet tables.

Every table is read with its fixed schema, by column name: a column that a
table lacks is NULL.  Each reader returns a lazy DataFrame; Catalyst prunes
unused columns (nested fields included) and pushes filters into the Parquet
scan, so callers select only what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens import schemas
from cohortlens.session import table_path

ROSTER = "roster"
RESPONSES = "responses"
PROFILES = "profiles"
LANDED_FILES = "landed_files"
PROFILE_DOCS = "profile_docs"

SCHEMAS = {
    ROSTER: schemas.ROSTER,
    RESPONSES: schemas.RESPONSES,
    PROFILES: schemas.LANDED_PROFILES,
    LANDED_FILES: schemas.LANDED_FILES,
    PROFILE_DOCS: schemas.COLLECTION,
}


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(table_dir, name))


def roster(spark: SparkSession, table_dir: str) -> DataFrame:
    """roster_seq, cohort_label, profile_url, full_name."""
    return read_table(spark, table_dir, ROSTER)


def responses(spark: SparkSession, table_dir: str) -> DataFrame:
    """url, fetched_at, http_status, body: one row per lookup attempt."""
    return read_table(spark, table_dir, RESPONSES)


def profiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Nested landed profiles with record_id, source_file, file_pos, scraped_at."""
    return read_table(spark, table_dir, PROFILES)


def landed_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """path, content, modified_at: the whole text of each landed file."""
    # objects in landed files may repeat keys, which variants refuse by default
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return read_table(spark, table_dir, LANDED_FILES)


def profile_docs(spark: SparkSession, table_dir: str) -> DataFrame:
    """The document collection of flattened profiles."""
    return read_table(spark, table_dir, PROFILE_DOCS)
