"""Quality rules: hard limits on text statistics, then boosted trees over them.

The trees learn from labelled documents which mixtures of statistics mark poor
text.  More symbols, repeats, capitals or exclamation marks can only lower a
document's score, whatever the sample shows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.boosting import Trees, fit_trees
from cohortlens.llm.corpus import map_batches, read, slices, stored, text_bytes

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
WINDOW = 8
SAMPLE_DOCS = 9000
THRESHOLD = 0.3

SPACES, SYMBOLS = list(b" \t\n\v\f\r"), list(b"#*$%&|<>")
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_distinct_words", "n_capitals", "n_exclamations", "n_digits", "n_bars"]
COUNTS_DDL = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
# word length, words a line, and per word: distinct ones, digits; then shares
# of symbols, repeated lines, repeated words, capitals, exclamations, bars
DIRECTIONS = [0, 0, 0, 0, -1, -1, -1, -1, -1, -1]


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in an eight-word window found twice or more in the text.

    Windows get numbers by pairing: of single words, then of 2, 4 and 8 words.
    """
    if len(words) <= WINDOW:
        return 0
    number = dict(zip(words, range(len(words))))
    codes, width = np.fromiter(map(number.__getitem__, words), np.int64, len(words)), 1
    while width < WINDOW:
        pairs = codes[:-width] * len(words) + codes[width:]
        found, codes, times = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(found) == len(pairs):
            return 0
        width *= 2
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(times[codes] > 1)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(content: bytes) -> list[int]:
    """The numbers named in COUNTS for one text."""
    words = content.split()
    lines = [line for line in content.split(b"\n") if line.strip()]
    byte = np.bincount(np.frombuffer(content, np.uint8), minlength=256)
    characters = len(content) - byte[128:192].sum()
    return [len(words), characters - byte[SPACES].sum(), byte[SYMBOLS].sum(), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), len(set(words)), byte[65:91].sum(), byte[33], byte[48:58].sum(),
            byte[124]]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "content"):
            found = np.array([measure(c) for c in rows.column("content").to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").cast(pa.int64()), *map(pa.array, found.T)], names=["doc_id", *COUNTS])


def features(counts: np.ndarray) -> np.ndarray:
    """Ratios that don't grow with a text's length, from the columns of COUNTS."""
    (words, characters, symbols, dup_lines, repeats, lines, distinct, capitals, exclamations, digits,
     bars) = np.maximum(counts.astype(float), 0).T
    w, c, n = np.maximum(words, 1), np.maximum(characters, 1), np.maximum(lines, 1)
    return np.column_stack([characters / w, words / n, distinct / w, digits / c, symbols / c, dup_lines / n,
                            repeats / w, capitals / c, exclamations / c, bars / w])


def _judge(batches: Iterator[pa.RecordBatch], trees: Trees | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.column_stack([batch.column(c).to_numpy() for c in COUNTS])
        good = trees.probability(features(counts)) if trees else np.ones(len(counts))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(good)], names=["doc_id", *COUNTS, "score"])


def fit(counts: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Trees | None:
    """Trees from the statistics of at most sample_docs labelled documents; None without both labels.

    Where several rows share a doc_id, one of them is taken.
    """
    chosen = labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").alias("_id"), "quality").orderBy(
        F.xxhash64("_id"), "_id", "quality").limit(sample_docs)
    found = counts.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    one = found.groupBy("_id").agg(F.min(F.struct("quality", *COUNTS)).alias("one"))
    sample = one.select("_id", "one.*").orderBy("_id").toPandas()
    if sample.quality.nunique() < 2:
        return None
    return fit_trees(features(sample[COUNTS].to_numpy()), sample.quality.to_numpy(float), DIRECTIONS)


def apply_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, its counts, base_failed, kept and score.

    A document fails the hard limits with fewer than 20 words or with over 30%
    of its words in repeated windows; null and empty texts therefore fail.
    Others are kept if the trees give them a good enough score.  Without
    labels of both kinds only the hard limits hold.  Repeated rows are judged
    again; further columns are not read.
    """
    counts = stored(map_batches(docs.select("doc_id", text_bytes().alias("content")), _measure, COUNTS_DDL))
    judged = map_batches(counts, _judge, COUNTS_DDL + ", score double", trees=fit(counts, labels))
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= THRESHOLD))


def quality_rules(spark: SparkSession, table_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    judged = apply_rules(read(spark, table_dir, "documents"), read(spark, table_dir, "labels"))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", "score")
