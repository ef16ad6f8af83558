"""Cluster vectors around centroids.

Every round sorts the centroids into a vantage-point tree, broadcasts it, and
looks up each vector's nearest centroid best-first: the part of the tree that
may hold the nearest one is opened next, and a search ends when no part left
can hold one as near as the best found.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.corpus import read, stored
from cohortlens.llm.vectors import assigned, first_entries, refined, whole_vectors

CENTROIDS = 40
ROUNDS = 5
COMPONENTS = 64
LEAF = 4


class VantagePointTree:
    """Centroids by distance to chosen ones, the vantage points.

    Each node measures `members` (its vantage point, or all centroids of a
    leaf).  Its children hold the others: the near half, within a radius of
    the vantage point, and the far half, beyond another.
    """

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.members: list[np.ndarray] = []
        self.children: list[list[tuple[int, float, float]]] = []
        if entries.shape[1]:
            self._add(np.arange(entries.shape[1]))

    def _add(self, numbers: np.ndarray) -> int:
        """Add a node for these centroids; a child is (node, least and greatest distance to the vantage point)."""
        node = len(self.members)
        self.members.append(numbers if len(numbers) <= LEAF else numbers[:1])
        self.children.append([])
        if len(numbers) > LEAF:
            points, others = self.entries[0], numbers[1:]
            apart = np.sqrt(((points[others] - points[numbers[0]]) ** 2).sum(axis=1))
            order = np.argsort(apart, kind="stable")
            for half in np.array_split(order, 2):
                child = self._add(np.sort(others[half]))
                self.children[node].append((child, apart[half].min(), apart[half].max()))
        return node

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Search for all vectors in step; at equal distance the smaller centroid number wins.

        Bounds are rounded numbers, so a node is left out only if its bound is
        clearly above the best distance; distances themselves are exact.
        """
        wanted, points = vectors[:, 0], self.entries[0]
        best = np.full(len(wanted), len(points))
        away = np.full(len(wanted), np.iinfo(np.int64).max)
        bound = np.full((len(wanted), len(self.members)), np.inf)
        bound[:, 0] = 0
        open_ = np.arange(len(wanted))
        while len(open_):
            node = bound[open_].argmin(axis=1)
            least = bound[open_, node]
            possible = np.isfinite(least) & (least <= np.sqrt(away[open_]) * (1 + 1e-9) + 1e-9)
            open_, node = open_[possible], node[possible]
            bound[open_, node] = np.inf
            for n in np.unique(node):
                self._open(n, open_[node == n], wanted, best, away, bound)
        return best[:, None], away[:, None]

    def _open(self, node: int, rows: np.ndarray, wanted: np.ndarray, best: np.ndarray, away: np.ndarray,
              bound: np.ndarray) -> None:
        """Measure a node's centroids for some vectors and bound the distance to its children."""
        for number in self.members[node]:
            distance = ((wanted[rows] - self.entries[0, number]) ** 2).sum(axis=1)
            better = (distance < away[rows]) | ((distance == away[rows]) & (number < best[rows]))
            best[rows[better]], away[rows[better]] = number, distance[better]
        for child, nearest, farthest in self.children[node]:
            # only inner nodes have children, and they measure one centroid
            from_point = np.sqrt(distance)
            bound[rows, child] = np.maximum(0, np.maximum(nearest - from_point, from_point - farthest))


def cluster(vectors: DataFrame, centroids: int = CENTROIDS, rounds: int = ROUNDS, size: int | None = COMPONENTS,
            seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of every usable vector, and the centroids (one a row).

    The first centroids are chosen by a hash of seed and vec_id.  distance is
    squared.  whole_vectors says which vectors are usable and what becomes of
    their components.  Repeated rows count each; further columns are not read;
    an empty table gives no rows.
    """
    kept = whole_vectors(vectors, ["vec_id"], size)
    chosen = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = first_entries(kept.orderBy(chosen.asc_nulls_last(), "components"), centroids, 1)
    tree = refined(kept, first, VantagePointTree, rounds)
    found = assigned(kept, tree).select("vec_id", F.col("nearest")[0].alias("cluster"), "distance")
    return found, tree.value.entries[0]


def vector_clusters(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cluster the embeddings around 40 centroids and show how tight each cluster is."""
    found, centroids = cluster(read(spark, table_dir, "embeddings"))
    found = stored(found)
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(
        spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    # one row per centroid
    totals = sums.withColumn("inertia", F.lit(found.agg(F.sum("distance")).first()[0]).cast("long"))
    return found.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
