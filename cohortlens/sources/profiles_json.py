"""Nested profiles from JSON text, always with the fixed profile schema.

Schema inference would cost an extra pass over the data and would make the
output depend on which keys happen to appear; with the fixed schema an absent
key simply reads as NULL and extra keys are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.functions import json_kind


def profiles_from_bodies(responses: DataFrame, body_col: str = "body",
                         keep: tuple[str, ...] = ("url", "fetched_at")) -> DataFrame:
    """Rows whose body is a JSON object, parsed into the 13 profile fields."""
    is_obj = json_kind.response_outcome(body_col) == json_kind.SCRAPED
    parsed = F.from_json(F.col(body_col), schemas.PROFILE, {"mode": "PERMISSIVE"})
    return (responses.where(is_obj)
            .select(*keep, parsed.alias("p"))
            .select(*keep, *[F.col(f"p.{c}").alias(c) for c in schemas.PROFILE_FIELDS]))


def read_profiles_json(spark: SparkSession, paths: str | list[str],
                       multi_line: bool = False) -> DataFrame:
    """Landed profile files with the fixed schema plus their ``source_file``.

    JSON Lines by default; ``multi_line`` reads one JSON array (or a
    pretty-printed document) per file.  Files with non-object elements should
    go through the landed-file repair first: one bad element makes the
    JSON reader reject the whole array.
    """
    reader = spark.read.schema(schemas.PROFILE).option("multiLine", str(multi_line).lower())
    df = reader.json(paths)
    return df.select(F.col("_metadata.file_path").alias("source_file"),
                     *schemas.PROFILE_FIELDS)
