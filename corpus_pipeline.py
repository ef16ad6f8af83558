"""From raw documents to packed token sequences, in five stages.

Every stage works on all that the one before kept.  Its result is written as
Parquet in the shared checkpoint folder and read back, so a stage never runs
twice and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm.compression_quality import drop_low_quality
from cohortlens.llm.corpus import read, remove_folder, tokenizer_file
from cohortlens.llm.exact_copies import drop_exact_copies
from cohortlens.llm.mixing import take_mix
from cohortlens.llm.near_copies import drop_near_copies
from cohortlens.llm.packing import pack
from cohortlens.session import work_path


def quality(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from labelled rows of docs."""
    return drop_low_quality(docs, read(spark, table_dir, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep one document of every group with the same text."""
    return drop_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return drop_near_copies(docs)


def mixing(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Take documents so that the sources reach their target weights; some appear several times, some not at all."""
    return take_mix(docs)


def packing(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Cut the token ids of all documents into sequences of 1024; one row per piece of a document."""
    return pack(docs, tokenizer_file())


STAGES = [
    ("quality", quality),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    folder = work_path(spark, "corpus-pipeline")
    docs, written = read(spark, table_dir, "documents"), None
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, table_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if written:
            remove_folder(spark, written)
        written = path
    return docs
