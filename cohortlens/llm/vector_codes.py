"""Compress vectors to short codes.

A vector is cut into parts, and each part is replaced by the number of the
nearest entry in a codebook for that position (product quantisation).  Entries
are found by Orchard's search, which measures only a few of them: a candidate's
neighbours are tried in order of their distance to it, and a nearer one takes
its place at once.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.corpus import read, stored
from cohortlens.llm.vectors import assigned, first_entries, refined, whole_vectors
from cohortlens.operators.joins import broadcast_if_small

PARTS = 16
ENTRIES = 64
ROUNDS = 2


class NeighbourLists:
    """For each entry of each part, all entries of that part in order of distance to it."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = ((entries[:, :, None] - entries[:, None]) ** 2).sum(axis=-1)
        self.order = np.argsort(apart, axis=-1, kind="stable")
        self.apart = np.take_along_axis(apart, self.order, axis=-1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Search for all vectors in step; at equal distance the smaller entry number wins.

        An entry nearer than the candidate lies within twice the candidate's
        distance of it, so a list is left behind that point: four times, for
        squares.  Entries just there may tie and are still measured.
        """
        (parts, count, width), rows = self.entries.shape, len(vectors)
        wanted = np.ascontiguousarray(vectors).reshape(-1, width)
        part = np.tile(np.arange(parts), rows)
        best = np.zeros(len(wanted), np.int64)
        away = ((wanted - self.entries[part, 0]) ** 2).sum(axis=1)
        visited = np.zeros((len(wanted), count), bool)
        visited[:, 0] = True
        place = np.zeros(len(wanted), np.int64)
        open_ = np.arange(len(wanted))
        while len(open_):
            at = part[open_], best[open_], place[open_]
            near = self.apart[at] <= 4 * away[open_]
            open_, other = open_[near], self.order[at][near]
            place[open_] += 1
            new = ~visited[open_, other]
            tried, other = open_[new], other[new]
            visited[tried, other] = True
            distance = ((wanted[tried] - self.entries[part[tried], other]) ** 2).sum(axis=1)
            better = (distance < away[tried]) | ((distance == away[tried]) & (other < best[tried]))
            moved = tried[better]
            best[moved], away[moved], place[moved] = other[better], distance[better], 0
            open_ = open_[place[open_] < count]
        return best.reshape(rows, parts), away.reshape(rows, parts)


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Broadcast:
    """Codebooks that start as the vectors with the smallest vec_id and move to the means of what they stand for.

    vectors is a result of whole_vectors.  With fewer vectors than entries the
    codebooks are shorter.
    """
    first = first_entries(vectors.orderBy(F.col("vec_id").asc_nulls_last(), "components"), entries, parts)
    return refined(vectors, first, NeighbourLists, rounds)


def compressed_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                       rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, codes, error) of every usable vector, and the codebooks (parts x entries x width).

    codes names an entry per part; error is the squared distance between the
    vector and its entries.  whole_vectors says which vectors are usable and
    what becomes of their components.  Repeated rows are coded again; further
    columns are not read; an empty table gives no rows.
    """
    kept = whole_vectors(vectors, ["vec_id", "label"])
    books = fit_codebooks(kept, parts, entries, rounds)
    return (assigned(kept, books).withColumnsRenamed({"nearest": "codes", "distance": "error"}), books.value.entries)


def restored(codes: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    """The vectors (rows x components) that codes stand for."""
    return codebooks[np.arange(len(codebooks)), codes].reshape(len(codes), -1)


def vector_codes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Code every embedding in 16 bytes and show how much is lost, per vector and per label."""
    coded, codebooks = compressed_vectors(read(spark, table_dir, "embeddings"))
    coded = stored(coded)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    errors = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digits = F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0"))
    return coded.join(broadcast_if_small(errors), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))
