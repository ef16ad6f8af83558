import hashlib
import math
import random

import numpy as np
import pytest

from cohortlens.llm.vector_clusters import VantagePointTree, cluster, vector_clusters
from cohortlens.llm.vector_codes import NeighbourLists, compressed_vectors, restored, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, components string, distance string"


def rows(count, size=64, seed=0):
    """Vectors on a coarse grid, so that many distances tie; some repeat."""
    draw = random.Random(seed)
    made = [[draw.randint(-2, 2) / 4 for _ in range(size)] for _ in range(count)]
    return [(i, made[i // 2 if i % 5 == 0 else i], i % 3 or None, "x", "y") for i in range(count)]


UNUSABLE = [(9001, None, 1, "x", "y"), (9002, [0.5] * 63 + [None], 1, "x", "y"), (9004, [], 1, "x", "y"),
            (9003, [0.5] * 63 + [math.nan], 1, "x", "y"), (9005, [0.5] * 63 + [math.inf], None, "x", "y")]


def nearest(vector, entries):
    return min((sum((a - b) ** 2 for a, b in zip(vector, e)), i) for i, e in enumerate(entries))


def settle(vectors, entries, rounds):
    """Plain rounds of assigning and averaging."""
    for _ in range(rounds):
        found = [nearest(v, entries)[1] for v in vectors]
        for i in range(len(entries)):
            if own := [v for v, f in zip(vectors, found) if f == i]:
                entries[i] = [sum(c) // len(own) for c in zip(*own)]
    return [nearest(v, entries) for v in vectors], entries


def whole(table):
    return {i: [math.floor(256 * x) for x in v] for i, v, *_ in table}


def written(spark, folder, table):
    spark.createDataFrame(table, SCHEMA).repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return folder


@pytest.mark.parametrize("index", [NeighbourLists, VantagePointTree])
@pytest.mark.parametrize("count", [1, 2, 7, 40])
def test_indexes_find_the_nearest_entry_and_the_first_of_equals(index, count):
    draw = np.random.default_rng(count)
    parts = 1 if index is VantagePointTree else 3
    entries = draw.integers(-3, 4, (parts, count, 3))
    vectors = draw.integers(-5, 6, (400, parts, 3))
    chosen, away = index(entries).nearest(vectors)
    distances = ((vectors[:, :, None] - entries[None]) ** 2).sum(axis=-1)
    assert (chosen == distances.argmin(axis=-1)).all() and (away == distances.min(axis=-1)).all()


def test_clusters_equal_plain_rounds(spark, scratch):
    table = rows(150)
    vectors = whole(table)
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    found, centroids = settle(list(vectors.values()), [vectors[i] for i in order[:40]], 5)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    tight = [sum(d for d, c in found if c == k) for k in range(40)]
    other_size = [(9100, [0.5] * 32, 1, "x", "y")]
    result = vector_clusters(spark, written(spark, scratch, table + UNUSABLE + other_size)).collect()
    assert sorted(map(tuple, result)) == [
        (i, c, d, tight[c], sum(tight), digests[c]) for i, (d, c) in zip(vectors, found)]


def test_codes_equal_plain_rounds(spark, scratch):
    table = rows(200)
    vectors = whole(table)
    distance, code, books = dict.fromkeys(vectors, 0), dict.fromkeys(vectors, ""), []
    for at in range(0, 64, 4):
        parts = [v[at:at + 4] for v in vectors.values()]
        found, entries = settle(parts, [vectors[i][at:at + 4] for i in range(64)], 2)
        books += entries
        for i, (d, c) in zip(vectors, found):
            distance[i] += d
            code[i] += f"{c:02x}"
    by_label = {}
    for i, _, label, *_ in table:
        by_label[label] = by_label.get(label, 0) + distance[i]
    digest = hashlib.sha256(",".join(str(c) for e in books for c in e).encode()).hexdigest()
    result = vector_codes(spark, written(spark, scratch, table + UNUSABLE)).collect()
    assert sorted(map(tuple, result)) == [
        (i, code[i], distance[i], by_label[label], digest) for i, _, label, *_ in table]


def test_codes_stand_for_vectors_near_the_originals(spark):
    table = rows(300, size=10)
    coded, books = compressed_vectors(spark.createDataFrame(table, SCHEMA), parts=4, entries=16, rounds=3)
    vectors = whole(table)
    for r in coded.collect():
        back = restored(np.array([r.codes]), books)[0]
        assert r.error == sum((a - b) ** 2 for a, b in zip([*vectors[r.vec_id], 0, 0], back))


def test_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame(UNUSABLE, SCHEMA)
    assert cluster(none)[0].collect() == [] and compressed_vectors(none)[0].collect() == []
    same = spark.createDataFrame(rows(1) * 5, SCHEMA)
    assert [r.cluster for r in cluster(same)[0].collect()] == [0] * 5
    assert [r.error for r in compressed_vectors(same)[0].collect()] == [0] * 5
