"""Quality classifier from compression dictionaries.

Two zstandard dictionaries are trained, one on good and one on bad labelled
text.  A text that resembles good text compresses better with the good
dictionary; the difference per byte, calibrated on other labelled documents,
is the probability that the text is good.  Texts are compressed in short
pieces so that the dictionary decides, not what a long text says before.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.corpus import map_batches, python_workers, read, slices, stored, text_bytes

PIECE = 500
PIECES_PER_DOC = 6
DICTIONARY_BYTES = 112_640
SAMPLE_DOCS = 9000
THRESHOLD = 0.3


@dataclass
class CompressionModel:
    """Dictionaries for bad and good text, and the line that turns a size difference into log odds."""

    bad: bytes | None
    good: bytes | None
    slope: float
    intercept: float

    def differences(self, texts: Iterator[bytes]) -> np.ndarray:
        """How many bytes fewer per byte of text the good dictionary needs."""
        if self.bad is None or self.good is None:
            return np.zeros(sum(1 for _ in texts))
        packers = []
        for data in (self.bad, self.good):
            dictionary = zstandard.ZstdCompressionDict(data)
            dictionary.precompute_compress(level=3)
            packers.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False,
                                                    write_dict_id=False))
        with_bad, with_good = (p.compress for p in packers)
        found = []
        for text in texts:
            pieces = [text[i:i + PIECE] for i in range(0, len(text), PIECE)]
            saved = sum(len(with_bad(p)) - len(with_good(p)) for p in pieces)
            found.append(saved / (len(text) + 50))
        return np.array(found, float)

    def scores(self, texts: Iterator[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.differences(texts) + self.intercept, -30, 30)))


def fit_line(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Logistic regression of y on x with a slight pull towards 0, by Newton's method."""
    scale = x.std() or 1.0
    design = np.column_stack([x / scale, np.ones_like(x)])
    beta, pull = np.zeros(2), np.diag([0.1, 0.01])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        change = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + pull,
                                 design.T @ (y - p) - pull @ beta)
        beta += np.clip(change, -2, 2)
        if np.abs(change).max() < 1e-8:
            break
    return float(beta[0] / scale), float(beta[1])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A few pieces of each text, spread over its whole length."""
    for batch in batches:
        for rows in slices(batch, "content"):
            label, piece = [], []
            for content, good in zip(rows.column("content").to_pylist(), rows.column("good").to_pylist()):
                starts = range(0, len(content), PIECE)
                for k in sorted({i * len(starts) // PIECES_PER_DOC for i in range(PIECES_PER_DOC)} if starts else ()):
                    label.append(good)
                    piece.append(content[starts[k]:starts[k] + PIECE])
            yield pa.RecordBatch.from_arrays([pa.array(label, pa.bool_()), pa.array(piece, pa.binary())],
                                             names=["good", "piece"])


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents that never serve for learning: a fifth, by checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, sample_docs: int) -> DataFrame:
    """doc_id, content and good of at most sample_docs labelled documents, never held-out ones.

    Where several rows share a doc_id, one of them is taken.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & ~held_out())
              .select(F.col("doc_id").alias("_id"), (F.col(label) == 1).alias("good"))
              .orderBy(F.xxhash64("_id"), "_id", "good").limit(sample_docs))
    found = docs.select("doc_id", text_bytes().alias("content")).join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    return found.groupBy("doc_id").agg(F.min(F.struct("content", "good")).alias("one")).select("doc_id", "one.*")


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality",
        sample_docs: int = SAMPLE_DOCS) -> CompressionModel:
    """Learn from at most sample_docs labelled documents.

    Two thirds of them give the dictionaries, a few pieces each; the rest
    calibrate.  With labels of one kind only, or too few to build
    dictionaries, every text gets the share of good labels (1 without any).
    """
    sample = stored(labelled_sample(docs, labels, label, sample_docs))
    calibrates = F.xxhash64("doc_id", F.lit(1)) % 3 == 0
    pieces = map_batches(sample.where(~calibrates), _pieces, "good boolean, piece binary").distinct().toPandas()
    pieces = pieces.sort_values("piece").sample(frac=1, random_state=0)
    try:
        bad, good = (zstandard.train_dictionary(
            DICTIONARY_BYTES, [bytes(p) for p in pieces.piece[pieces.good == kind]]).as_bytes()
            for kind in (False, True))
    except zstandard.ZstdError:
        bad = good = None
    model = CompressionModel(bad, good, 1.0, 0.0)
    found = sample.where(calibrates).select("good", text_function(model.differences)("content").alias("x")).toPandas()
    if bad is None or found.good.nunique() < 2:
        share = float((sample.agg(F.avg(F.col("good").cast("int"))).first()[0]) or 0) if not sample.isEmpty() else 1.0
        share = min(max(share, 1e-6), 1 - 1e-6)
        return CompressionModel(None, None, 0.0, float(np.log(share / (1 - share))))
    model.slope, model.intercept = fit_line(found.x.to_numpy(float), found.good.to_numpy(float))
    return model


def text_function(function):
    """A column function from binary texts to doubles; function maps an iterator of bytes to an array."""
    python_workers()

    @F.pandas_udf("double")
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(function(iter(texts)), dtype=float)
    return apply


def score(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """doc_id and score (0 to 1, higher: likelier good) of every whole text; null texts count as empty.

    Repeated rows are scored again; further columns are not read.
    """
    return docs.select("doc_id", text_function(model.scores)(text_bytes()).alias("score"))


def quality_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score every document's quality and mark the documents that weren't learned from."""
    docs = read(spark, table_dir, "documents")
    scored = score(docs, fit(docs, read(spark, table_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """docs without those scored below the threshold, columns unchanged; rows that repeat share a verdict."""
    model = fit(docs, labels)
    return docs.where(text_function(model.scores)(text_bytes()) >= THRESHOLD)
