"""Exact duplicate removal by Grace hashing.

Texts are equal when they are identical after lower-casing A-Z.  Records are
dealt to buckets by a digest of their text; each bucket is folded into a hash
table that compares complete contents (a Python dict: open addressing, full
key comparison).  A bucket with more distinct text than fits the table's
memory leaves the rest in a spill table in the shared checkpoint folder, which
is dealt again by another hash, until nothing is left over.

Every input partition folds its own copies first, so a text that a third of
all rows repeat reaches its bucket once per partition, not once per row.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.corpus import keep_ids, map_batches, read, slices, stored, text_bytes

TABLE_BYTES = 64 << 20

GROUP = pa.schema([("text_sha256", pa.string()), ("keep_id", pa.int64()),
                   ("group_size", pa.int64()), ("content", pa.binary())])
GROUP_DDL = "text_sha256 string, keep_id long, group_size long, content binary"


def _merge(group: list, doc_id: int | None, rows: int) -> None:
    """Add rows with a largest id to a group, a [largest id, rows] pair."""
    if group[0] is None or doc_id is not None and doc_id > group[0]:
        group[0] = doc_id
    group[1] += rows


def _rows(table: dict, with_content: bool) -> Iterator[pa.RecordBatch]:
    items = list(table.items())
    for at in range(0, len(items), 2000):
        part = items[at:at + 2000]
        yield pa.RecordBatch.from_arrays([
            pa.array([hashlib.sha256(c).hexdigest() for c, _ in part]),
            *(pa.array([g[k] for _, g in part], pa.int64()) for k in range(2)),
            pa.array([c if with_content else None for c, _ in part], pa.binary())], schema=GROUP)


def fold_partition(batches: Iterator[pa.RecordBatch], table_bytes: int) -> Iterator[pa.RecordBatch]:
    """Groups of equal texts within one input partition, contents kept."""
    table, held = {}, 0
    for batch in batches:
        for part in slices(batch, "content"):
            for doc_id, content in zip(part.column("doc_id").to_pylist(), part.column("content").to_pylist()):
                content = content.lower()
                if (group := table.get(content)) is None:
                    table[content] = [doc_id, 1]
                    held += len(content) + 300
                else:
                    _merge(group, doc_id, 1)
            if held > table_bytes:
                yield from _rows(table, True)
                table, held = {}, 0
    yield from _rows(table, True)


def fold_bucket(batches: Iterator[pa.RecordBatch], table_bytes: int) -> Iterator[pa.RecordBatch]:
    """Merge one bucket's groups by complete content.

    Finished groups come out without content.  Once the table is full, groups
    whose text it does not hold come out as they are, for another round; all
    groups of a text take the same way, since the table never shrinks.
    """
    table, held = {}, 0
    for batch in batches:
        for part in slices(batch, "content"):
            rest = []
            columns = [part.column(name).to_pylist() for name in ("keep_id", "group_size", "content")]
            for i, (keep_id, size, content) in enumerate(zip(*columns)):
                if (group := table.get(content)) is not None:
                    _merge(group, keep_id, size)
                elif not table or held < table_bytes:
                    table[content] = [keep_id, size]
                    held += len(content) + 300
                else:
                    rest.append(i)
            if rest:
                yield pa.RecordBatch.from_arrays(part.take(pa.array(rest)).columns, schema=GROUP)
    yield from _rows(table, False)


def equal_text_groups(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per distinct text: text_sha256, keep_id (largest doc_id)
    and group_size."""
    left = map_batches(docs.select("doc_id", text_bytes().alias("content")), fold_partition, GROUP_DDL,
                       table_bytes=table_bytes)
    rounds = []
    while not rounds or not left.isEmpty():
        dealt = left.repartition(F.xxhash64("text_sha256", F.lit(len(rounds))))
        folded = stored(map_batches(dealt, fold_bucket, GROUP_DDL, table_bytes=table_bytes))
        rounds.append(folded.where("content is null").drop("content"))
        left = folded.where("content is not null")
    return reduce(DataFrame.union, rounds)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "content"):
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").cast(pa.int64()),
                pa.array([hashlib.sha256(c.lower()).hexdigest() for c in part.column("content").to_pylist()],
                         pa.string())], names=["doc_id", "text_sha256"])


def find_exact_copies(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest doc_id stays.  Null and empty
    texts are equal.  A null doc_id is smaller than any other; rows repeated
    with the same doc_id and text share one verdict.  Other columns are not
    read.  The join on the digest has one row per text on its right side, so
    Spark can split the left side's hot texts over tasks.
    """
    groups = equal_text_groups(docs, table_bytes)
    rows = map_batches(docs.select("doc_id", text_bytes().alias("content")), _digests,
                       "doc_id long, text_sha256 string")
    return rows.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """docs with one row left of every group of equal texts, columns unchanged."""
    groups = equal_text_groups(docs)
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return keep_ids(docs, groups.select(F.col("keep_id").alias("doc_id")))
    # an id names several rows: choose by id and text, then among whole repeats
    text = F.translate(F.coalesce(docs["text"], F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    keyed = docs.withColumn("_text_key", F.sha2(text, 256))
    wanted = groups.select(F.col("keep_id").alias("_wanted_id"), F.col("text_sha256").alias("_wanted_key"))
    same = keyed["doc_id"].eqNullSafe(wanted["_wanted_id"]) & (keyed["_text_key"] == wanted["_wanted_key"])
    return keyed.join(wanted, same, "left_semi").dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")


def exact_copies(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mark every document that repeats another one's text, and the one to keep."""
    return find_exact_copies(read(spark, table_dir, "documents"))
