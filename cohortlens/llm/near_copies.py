"""Near-duplicate removal with MinHash bands and odd sketches.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75.  A group is everything reachable over links.

1. Every text becomes a set of hashed shingles, a MinHash signature, its band
   hashes, and an odd sketch: the signature folded into a parity bitmap.  The
   XOR of two bitmaps counts, nearly, the samples in which they differ.
2. Documents with the same set are one class; only classes go on.
3. Classes that share a band meet in one bucket.  Their sketches tell which
   may be similar enough; a bucket reports who is connected, not every pair.
4. Within those groups the links are confirmed on the full shingle sets.

Buckets and groups too large for one task are cut into blocks, and every pair
of blocks is compared, so no link is lost and no task holds a whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.corpus import map_batches, read, slices, stored, text_bytes
from cohortlens.operators.components import smallest_reachable

SHINGLE = 5
PERCENT = 75
SAMPLES = 256
BANDS, ROWS = 32, 4
SKETCH_BITS = 1024
# Similarity 0.75 leaves 64 +- 7 of 256 samples different and 113 +- 12 bits
# odd; beyond this count a pair is not similar enough (4.5 deviations).
MOST_ODD_BITS = 168
BLOCK_DOCS = 4096
BLOCK_SHINGLES = 750_000
REMEMBERED_WORDS = 250_000

_random = np.random.default_rng(20)
FACTORS = (_random.integers(0, 1 << 32, SAMPLES, np.uint32) | np.uint32(1))[:, None]
SHIFTS = _random.integers(0, 1 << 32, SAMPLES, np.uint32)[:, None]
SAMPLE_NUMBERS = np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hash of each word, remembered up to a number of words, and until the end of a task."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


_words = WordHashes()


def shingles(content: bytes) -> np.ndarray:
    """Sorted distinct hashes of a text's five-word shingles; of the whole sequence if it is shorter."""
    words = content.lower().split()
    hashes = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE, len(words))
    if not width:
        return hashes
    joined = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + hashes[k:len(words) - width + 1 + k]
    return np.unique(mixed(joined + np.uint64(width)))


def signature(shingle_set: np.ndarray) -> np.ndarray:
    values, smallest = (shingle_set >> np.uint64(32)).astype(np.uint32), None
    for at in range(0, len(values), 2048):
        block = (values[None, at:at + 2048] * FACTORS + SHIFTS).min(axis=1)
        smallest = block if smallest is None else np.minimum(smallest, block)
    return smallest


def band_hashes(samples: np.ndarray) -> np.ndarray:
    rows = samples[:BANDS * ROWS].astype(np.uint64).reshape(BANDS, ROWS)
    joined = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        joined = mixed(joined * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return joined.view(np.int64)


def odd_sketch(samples: np.ndarray) -> bytes:
    """Bit i is set if an odd number of samples fall on it."""
    bits = mixed(SAMPLE_NUMBERS | samples.astype(np.uint64)) % np.uint64(SKETCH_BITS)
    return np.packbits((np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1).astype(np.uint8)).tobytes()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "content"):
            sizes, keys, bands, sketches = [], [], [], []
            for content in rows.column("content").to_pylist():
                found = shingles(content)
                samples = signature(found)
                sizes.append(len(found))
                keys.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                bands.append(band_hashes(samples) if len(found) else None)
                sketches.append(odd_sketch(samples) if len(found) else None)
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                names=["doc_id", "n_shingles", "set_key", "bands", "sketch"])
    _words.clear()


def connected(sizes: np.ndarray, neighbours: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Smallest member of each member's component; neighbours(i, others) marks those linked to i."""
    root, left = np.full(len(sizes), -1), np.arange(len(sizes))
    while len(left):
        first, left = left[0], left[1:]
        root[first], reached = first, [first]
        while reached and len(left):
            linked = neighbours(reached.pop(), left)
            root[left[linked]] = first
            reached.extend(left[linked])
            left = left[~linked]
    return root


def by_sketch(sizes: np.ndarray, sketches: np.ndarray) -> Callable:
    def neighbours(i: int, others: np.ndarray) -> np.ndarray:
        odd = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1)
        small, large = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
        return (odd <= MOST_ODD_BITS) & (100 * small >= PERCENT * large)
    return neighbours


def by_shingles(sizes: np.ndarray, sets: list[np.ndarray]) -> Callable:
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    starts, marked = np.concatenate([[0], np.cumsum(sizes)]), np.zeros(len(values), bool)

    def neighbours(i: int, others: np.ndarray) -> np.ndarray:
        possible = 100 * np.minimum(sizes[others], sizes[i]) >= PERCENT * np.maximum(sizes[others], sizes[i])
        own = place[starts[i]:starts[i + 1]]
        marked[own] = True
        shared = np.zeros(len(others), np.int64)
        for k in np.flatnonzero(possible):
            shared[k] = np.count_nonzero(marked[place[starts[others[k]]:starts[others[k] + 1]]])
        marked[own] = False
        return possible & (100 * shared >= PERCENT * (sizes[others] + sizes[i] - shared))
    return neighbours


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Rows of sorted batches, group by group: ids in order, shingle counts, payloads as `load` gives them."""
    key, ids, sizes, loads = None, [], [], []
    for batch in batches:
        for *now, doc, size, load in zip(*(c.to_pylist() for c in batch.columns)):
            if now != key:
                if len(ids) > 1:
                    yield np.array(ids), np.array(sizes), loads
                key, ids, sizes, loads = now, [], [], []
            if not ids or ids[-1] != doc:
                ids.append(doc)
                sizes.append(size)
                loads.append(load)
    if len(ids) > 1:
        yield np.array(ids), np.array(sizes), loads


def _connect(batches: Iterator[pa.RecordBatch], exact: bool) -> Iterator[pa.RecordBatch]:
    nodes, roots = [], []
    if exact:
        batches = (_with_sets(rows) for batch in batches for rows in slices(batch, "load"))
    for ids, sizes, loads in _groups(batches):
        if exact:
            test = by_shingles(sizes, [np.frombuffer(x, np.uint64) for x in loads])
        else:
            test = by_sketch(sizes, np.frombuffer(b"".join(loads), np.uint64).reshape(len(ids), -1))
        root = connected(sizes, test)
        linked = root != np.arange(len(ids))
        nodes.append(ids[linked])
        roots.append(ids[root[linked]])
    _words.clear()
    if nodes:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(nodes)), pa.array(np.concatenate(roots))],
                                         names=["node", "root"])


def _with_sets(rows: pa.RecordBatch) -> pa.RecordBatch:
    sets = pa.array([shingles(c).tobytes() for c in rows.column("load").to_pylist()], pa.binary())
    return rows.set_column(rows.num_columns - 1, "load", sets)


def connect_groups(members: DataFrame, sizes: DataFrame, loads: DataFrame, exact: bool) -> DataFrame:
    """(node, root) links within groups, one task per group or per pair of its blocks.

    members: group, class_id; sizes: group, blocks; loads: class_id,
    n_shingles, load (sketch or text).
    """
    def block(n):
        return F.pmod(F.xxhash64("class_id"), n)
    dealt = members.join(sizes, "group").withColumn("own", block(F.col("blocks"))).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cells = dealt.select("group", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "class_id")
    rows = cells.join(loads, "class_id").select("group", "a", "b", "class_id", "n_shingles", "load")
    ordered = rows.repartition("group", "a", "b").sortWithinPartitions("group", "a", "b", "class_id")
    return map_batches(ordered, _connect, "node long, root long", exact=exact)


def find_near_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    component_id is the smallest doc_id reachable over links, itself included;
    that document is kept.  Documents without words (null texts too) have no
    shingles and are linked with nothing.  Repeated rows share a verdict;
    other columns are not read.
    """
    described = stored(map_batches(
        docs.select("doc_id", text_bytes().alias("content")), _describe,
        "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch binary"))
    classes = stored(described.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("class_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("bands").alias("bands"), F.first("sketch").alias("load")))

    # buckets with the same members are the same work: one of them is enough
    banded = classes.select("class_id", F.explode("bands").alias("group"))
    buckets = banded.groupBy("group").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("class_id")).alias("who"))
    buckets = stored(buckets.where("n > 1").groupBy("n", "who").agg(F.min("group").alias("group")).select(
        "group", F.ceil(F.col("n") / BLOCK_DOCS).alias("blocks")))
    likely = smallest_reachable(connect_groups(banded, buckets, classes.select("class_id", "n_shingles", "load"), False))

    # confirm on the full sets, within each likely group
    grouped = likely.select(F.col("node").alias("class_id"), F.col("root").alias("group")).union(
        likely.select("root", "root").distinct())
    counted = stored(grouped.join(classes.select("class_id", "n_shingles"), "class_id"))
    groups = counted.groupBy("group").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    texts = docs.select(F.col("doc_id").alias("_id"), text_bytes().alias("load")).join(
        counted.select("class_id", "n_shingles"), F.col("_id") == F.col("class_id")).drop("_id")
    linked = smallest_reachable(connect_groups(counted.select("class_id", "group"), groups, texts, True))

    named = classes.select("set_key", "class_id").join(linked, F.col("class_id") == F.col("node"), "left").select(
        "set_key", F.coalesce("root", "class_id").alias("component"))
    result = described.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
    return result.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def near_copies(spark: SparkSession, table_dir: str) -> DataFrame:
    """Group documents that nearly repeat each other and keep one of each group."""
    return find_near_copies(read(spark, table_dir, "documents"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """docs with one document left of every group of near copies, columns unchanged.

    The smallest doc_id of a group stays, null last.  Rows are told apart by a
    key of their own, so different texts may share a doc_id or have none.
    """
    keyed = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = find_near_copies(keyed.select(F.col("_row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_member"), "component_id")
    named = keyed.select("_row", "doc_id").join(groups, F.col("_row") == F.col("_member"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = named.groupBy("component_id").agg(first.alias("_kept")).select("_kept")
    return keyed.join(kept, F.col("_row") == F.col("_kept"), "left_semi").select(*docs.columns)
