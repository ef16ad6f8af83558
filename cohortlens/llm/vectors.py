"""Vectors of whole numbers and their nearest entries.

Components become integers, so squared distances are exact, ties are real and
every run gives the same result.  An index answers, for many vectors at once,
which of a few entries is nearest; it is built on the driver and broadcast.
Its size depends on the number of entries only, never on the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.corpus import map_batches, stored

STEPS = 256
# Squared distances over 64 components below this bound fit into 64 bits.
LARGEST = 1 << 19


class Index(Protocol):
    """Finds nearest entries; entries has the shape parts x entries x width."""

    entries: np.ndarray

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For vectors (rows x parts x width): number of the nearest entry and squared distance, rows x parts."""


def whole_vectors(vectors: DataFrame, columns: list[str], size: int | None = None) -> DataFrame:
    """The given columns and `components`, floor(256 * x) for each component x, stored for repeated reading.

    Left out are null and empty vectors and those with a null, non-finite or
    huge (2^19 or more) component, or with another number of components than
    size; without a size, than the vector with the smallest vec_id.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS).cast("int"))
    kept = stored(vectors.where(usable & (F.size("embedding") > 0)).select(*columns, whole.alias("components")))
    if size is None:
        first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "components").select(F.size("components")).first()
        size = first[0] if first else 0
    return kept.where(F.size("components") == size)


def cut(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Cut each row into parts of equal width; zeros fill up the last part."""
    width = -(-vectors.shape[1] // parts)
    padded = np.pad(vectors, ((0, 0), (0, width * parts - vectors.shape[1])))
    return padded.reshape(len(vectors), parts, width)


def components(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    flat = batch.column("components").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return cut(flat.reshape(batch.num_rows, -1), parts)


def first_entries(ordered: DataFrame, count: int, parts: int) -> np.ndarray:
    """The first rows of an ordered table as entries: parts x count x width."""
    rows = [r.components for r in ordered.select("components").limit(count).collect()]
    return cut(np.array(rows, np.int64), parts).swapaxes(0, 1) if rows else np.zeros((parts, 0, 1), np.int64)


def _add_up(batches: Iterator[pa.RecordBatch], index: Broadcast) -> Iterator[pa.RecordBatch]:
    """Sums of the components, and number, of the partition's vectors at each entry."""
    parts, entries, width = index.value.entries.shape
    total = np.zeros((parts, entries, width + 1), np.int64)
    for batch in batches:
        if batch.num_rows:
            vectors = components(batch, parts)
            chosen, _ = index.value.nearest(vectors)
            counted = np.concatenate([vectors, np.ones_like(vectors[..., :1])], axis=-1)
            np.add.at(total, (np.arange(parts), chosen), counted)
    places = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total.ravel()[places])], names=["place", "value"])


def refined(vectors: DataFrame, entries: np.ndarray, index: type[Index], rounds: int) -> Broadcast:
    """An index whose entries moved, in every round, to the floored mean of the vectors nearest to them.

    Entries without vectors stay.  Each partition sends one sum per entry and
    component, so what is shuffled and fetched doesn't grow with the rows.
    """
    context = vectors.sparkSession.sparkContext
    parts, count, width = entries.shape
    for _ in range(rounds if count else 0):
        sums = map_batches(vectors.select("components"), _add_up, "place long, value long",
                           index=context.broadcast(index(entries)))
        total = np.zeros(parts * count * (width + 1), np.int64)
        for place, value in sums.groupBy("place").agg(F.sum("value")).collect():
            total[place] = value
        total = total.reshape(parts, count, width + 1)
        used = total[..., -1:]
        entries = np.where(used > 0, total[..., :-1] // np.maximum(used, 1), entries)
    return context.broadcast(index(entries))


def _assign(batches: Iterator[pa.RecordBatch], index: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            chosen, away = index.value.nearest(components(batch, index.value.entries.shape[0]))
            kept = batch.drop_columns("components")
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(list(chosen.astype(np.int32))), pa.array(away.sum(axis=1))],
                names=[*kept.schema.names, "nearest", "distance"])


def assigned(vectors: DataFrame, index: Broadcast) -> DataFrame:
    """`nearest` (an entry number per part) and `distance` (squared, over all parts) in place of the components."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema if f.name != "components")
    return map_batches(vectors, _assign, f"{columns}, nearest array<int>, distance long", index=index)
