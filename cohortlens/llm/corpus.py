"""Shared helpers for operators over document tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import checkpoint_dir, table_path

PACKAGE_FOLDER = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(table_dir, name))


def stored(df: DataFrame) -> DataFrame:
    """df written to the shared checkpoint folder and read from there.

    The files outlive any executor, and Spark's cleaner removes them once
    nothing refers to the result.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def python_workers() -> None:
    """Let Python workers import this package.

    On a cluster it arrives with --py-files; for workers on this machine, its
    own folder is put on their path.
    """
    environment = SparkSession.active().sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if PACKAGE_FOLDER not in paths:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, PACKAGE_FOLDER]))


def map_batches(df: DataFrame, function: Callable, schema: str, **options) -> DataFrame:
    """df.mapInArrow(function) with options bound to it."""
    python_workers()
    return df.mapInArrow(partial(function, **options), schema)


def text_bytes(col: str = "text") -> Column:
    """The UTF-8 bytes of a text column; null counts as empty."""
    return F.coalesce(F.col(col), F.lit("")).cast("binary")


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about max_bytes of one column (one row at least)."""
    start = held = 0
    for i, size in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
        if held and held + (size or 0) > max_bytes:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def keep_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of docs whose doc_id is in ids, with docs' own columns only."""
    wanted = ids.select(F.col("doc_id").alias("_wanted_id"))
    return docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["_wanted_id"]), "left_semi")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote in this run, on any file system Spark reaches."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
