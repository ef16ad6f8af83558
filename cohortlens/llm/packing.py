"""Concatenate-and-cut packing of documents into fixed-length token sequences.

All documents lie one after another on one line of tokens, which is cut every
`length` tokens.  A document's place on that line is its offset within its
partition plus the totals of the partitions before: two passes, no global
sort.  Only partition totals (one row per partition) meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.corpus import map_batches, read, slices, stored, text_bytes, tokenizer_file
from cohortlens.llm.token_ids import encode

END = 0


def _tokenise(batches: Iterator[pa.RecordBatch], tokenizer_path: str) -> Iterator[pa.RecordBatch]:
    part, before = TaskContext.get().partitionId(), 0
    for batch in batches:
        for rows in slices(batch, "content"):
            ids = [np.append(encode(c.decode(), tokenizer_path), END).astype("<u4")
                   for c in rows.column("content").to_pylist()]
            sizes = np.array([len(x) for x in ids], np.int64)
            ends = before + np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id").cast(pa.int64()), pa.array(np.full(len(ids), part, np.int32)),
                pa.array(ends - sizes), pa.array(sizes),
                # two bytes an id where that holds them all
                pa.array([(x.astype("<u2") if x.max() < 1 << 16 else x).tobytes() for x in ids], pa.binary()),
            ], names=["doc_id", "part", "before", "doc_tokens", "ids"])
            before = int(ends[-1])


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "ids"):
            out: list[tuple] = []
            for doc_id, at, size, ids in zip(*(c.to_pylist() for c in rows.columns)):
                ids = np.frombuffer(ids, "<u4" if len(ids) == 4 * size else "<u2").astype("<u4")
                start = 0
                while start < size:
                    sequence, offset = divmod(at + start, length)
                    n = min(size - start, length - offset)
                    out.append((doc_id, start, n, size, sequence, offset, ids[start:start + n].tobytes()))
                    start += n
            kinds = [pa.int64()] * 6 + [pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"])


def pack(docs: DataFrame, tokenizer_path: str, length: int = 1024) -> DataFrame:
    """One row per piece of a document in a sequence.

    doc_id, start (the document's tokens before the piece), length,
    doc_tokens, sequence_id, offset (place in the sequence), token_ids
    (little-endian unsigned 32-bit).  Every document ends with token 0.  All
    sequences are full except the last one.  Null and empty texts take one
    token; repeated rows are packed again; other columns are not read.
    """
    rows = stored(map_batches(
        docs.select("doc_id", text_bytes().alias("content")), _tokenise,
        "doc_id long, part int, before long, doc_tokens long, ids binary", tokenizer_path=tokenizer_path))
    totals = rows.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    placed = rows.join(F.broadcast(starts), "part")  # one row per partition
    return map_batches(
        placed.select("doc_id", F.expr("base + before").alias("at"), "doc_tokens", "ids"), _cut,
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary",
        length=length)


def packed_sequences(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pack every document into sequences of 1024 tokens; one row per piece, with a checksum of its ids."""
    pieces = pack(read(spark, table_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
