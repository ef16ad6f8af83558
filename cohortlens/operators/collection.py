"""Bulk operations on the document collection of flattened profiles.

The collection is a table: ``doc_id``, the 22 flat columns, ``cohort`` and
``loaded_at``.  Conditions are Spark Columns.  A condition that evaluates to
NULL counts as false, so a delete or update never touches a row it cannot
decide on.  Every operation is a transformation of the whole table; writing
the result is left to :mod:`cohortlens.plans.collection`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.functions.cohort import cohort_tag_from_path
from cohortlens.functions.text import is_blank
from cohortlens.operators import profiles as prof


def _holds(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def find(docs: DataFrame, cond: Column, fields: list[str]) -> DataFrame:
    """Documents matching ``cond``, projected to ``fields``."""
    return docs.where(cond).select(*fields)


def count(docs: DataFrame, cond: Column) -> DataFrame:
    """One row: n_docs, the number of matching documents (0 if none)."""
    return docs.where(cond).agg(F.count("*").alias("n_docs"))


def update(docs: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Every document; matching ones get ``assignments``.

    All assignments are evaluated against the original row in one
    projection, so one assignment never sees another's result.
    """
    hit = _holds(cond)
    cols = []
    for c in docs.columns:
        if c in assignments:
            cols.append(F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return docs.select(*cols)


def delete(docs: DataFrame, cond: Column) -> DataFrame:
    """Documents that survive deleting every match of ``cond``."""
    return docs.where(~_holds(cond))


def dedupe(docs: DataFrame) -> DataFrame:
    """One document per group of identical content, the first loaded.

    Groups compare all 23 content columns exactly (NULL equals NULL).  The
    kept document has the earliest loaded_at, ties to the smallest doc_id.
    The aggregation combines on the map side, so a document inserted very
    many times never becomes one large group in one task.
    """
    first = F.min(F.struct("loaded_at", "doc_id")).alias("first")
    return (docs.groupBy(*schemas.DOCUMENT_COLUMNS).agg(first)
            .select(F.col("first.doc_id").alias("doc_id"), *schemas.DOCUMENT_COLUMNS,
                    F.col("first.loaded_at").alias("loaded_at")))


def content(docs: DataFrame) -> DataFrame:
    """The 23 content columns of each document."""
    return docs.select(*schemas.DOCUMENT_COLUMNS)


def append(docs: DataFrame, new_docs: DataFrame) -> DataFrame:
    """Existing and new documents, nothing deduplicated."""
    return content(docs).unionByName(content(new_docs))


def latest_per_key(profiles: DataFrame, keys: list[str], payload: list[Column]) -> DataFrame:
    """The latest row per key: greatest scraped_at (NULL lowest), then record_id.

    ``payload`` columns of the winning row are carried through a ``max_by``
    aggregate, which Spark combines partially before the shuffle.
    """
    order = F.struct(F.col("scraped_at"), F.col("record_id"))
    win = F.max_by(F.struct(*payload), order).alias("w")
    return profiles.groupBy(*keys).agg(win).select(*keys, "w.*")


def new_document(rows: DataFrame) -> DataFrame:
    """Flattened, tagged rows as new documents: a fresh doc_id of 24 hex digits and the time of insertion.

    The ids are random, so write the result before reading it twice.
    """
    doc_id = F.substring(F.replace(F.expr("uuid()"), F.lit("-"), F.lit("")), 1, 24)
    return rows.select(doc_id.alias("doc_id"), *schemas.DOCUMENT_COLUMNS, F.current_timestamp().alias("loaded_at"))


def upsert_latest(docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Merge the newest landed profile per (cohort, public_identifier).

    Documents whose key occurs in ``profiles`` are replaced by one new
    document for that key; all others (NULL identifiers included) stay as they
    are, with their doc_id and loaded_at.
    """
    tagged = (profiles.where(~is_blank("public_identifier"))
              .withColumn("cohort", cohort_tag_from_path("source_file")))
    # The identifier is part of the key; the other 21 flat columns ride along.
    flat = prof.flat_columns(",")[1:]
    newest = latest_per_key(tagged, ["cohort", "public_identifier"], flat)
    keys = newest.select("cohort", "public_identifier")
    kept = docs.join(keys, ["cohort", "public_identifier"], "left_anti").select(*schemas.COLLECTION_COLUMNS)
    return kept.unionByName(new_document(newest))


def refresh(docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Merge new profiles, then remove documents without a person, then repeated documents."""
    return dedupe(delete(upsert_latest(docs, profiles), is_blank("public_identifier")))


def drift(docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Documents whose content differs from the newest landed profile of their key.

    The key is (cohort, public_identifier); the newest profile is chosen and
    flattened as in :func:`upsert_latest`.  One row per differing document:
    doc_id, cohort, public_identifier, changed_fields (names of the flat
    columns that differ, NULL-safe) and n_changed.  Documents whose key has
    no landed profile are not compared.
    """
    tagged = (profiles.where(~is_blank("public_identifier"))
              .withColumn("cohort", cohort_tag_from_path("source_file")))
    flat = prof.flat_columns(",")[1:]
    newest = latest_per_key(tagged, ["cohort", "public_identifier"], flat)
    fields = schemas.FLAT_COLUMNS[1:]
    fresh = newest.select("cohort", "public_identifier",
                          *[F.col(c).alias(f"_new_{c}") for c in fields])
    paired = docs.select("doc_id", "cohort", "public_identifier", *fields).join(
        fresh, ["cohort", "public_identifier"])
    changed = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_new_{c}")), F.lit(c))
                                 for c in fields]), lambda x: x.isNotNull())
    return (paired.select("doc_id", "cohort", "public_identifier", changed.alias("changed_fields"))
            .withColumn("n_changed", F.size("changed_fields"))
            .where(F.col("n_changed") > 0))
