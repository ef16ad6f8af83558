"""Scans of landed cohort files.

Landed files are held as one row per file (``path``, ``content``): either a
table such as ``landed_files`` or the result of :func:`read_raw_files` over a
folder.  A JSON array file cannot be split, so these scans parallelise over
files; each is parsed in the JVM, element by element.  One element must stay
below Spark's variant size limit (128 MiB); a file may be larger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import json_kind
from cohortlens.functions.cohort import folder_cohort_ids, landed_cohort_ids


def read_raw_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """One row per file under ``folder``: ``path`` and whole ``content``.

    Zero-byte files are included.  A missing folder gives no rows.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], "path string, content string")
    read = (spark.read.option("wholetext", "true").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", glob).text(folder))
    texts = read.select(_local_uri(F.col("_metadata.file_path")).alias("path"),
                        F.col("value").alias("content"))
    # The text reader skips zero-byte files; the file index Spark already
    # built for the scan still lists them, so add them back as empty text.
    listed = spark.createDataFrame([(p,) for p in read.inputFiles()], "path string")
    empty = (listed.select(_local_uri(F.col("path")).alias("path"))
             .join(texts.select("path"), "path", "left_anti")
             .select("path", F.lit("").alias("content")))
    return texts.unionByName(empty)


def _local_uri(path: Column) -> Column:
    """One spelling for local-file URIs (``file:///x`` and ``file:/x``)."""
    return F.regexp_replace(path, "^file:/+", "file:/")


def raw_file_stats(files: DataFrame) -> DataFrame:
    """path, n_chars (code points), n_bytes (UTF-8), n_lines (newlines + 1, 0 if empty)."""
    c = F.col("content")
    return files.select(
        "path",
        F.char_length(c).cast("long").alias("n_chars"),
        F.octet_length(c).cast("long").alias("n_bytes"),
        F.when(F.length(c) == 0, F.lit(0))
        .otherwise(F.length(c) - F.length(F.regexp_replace(c, "\n", "")) + 1)
        .cast("long").alias("n_lines"),
    )


def landed_cohorts(files: DataFrame) -> DataFrame:
    """Distinct cohort ids named by landed paths, in either file layout."""
    return files.select(F.explode(landed_cohort_ids("path")).alias("cohort_id")).distinct()


def array_elements(content: Column) -> Column:
    """The top-level JSON array as ARRAY<VARIANT>; NULL if not an array."""
    return json_kind.whole_value(content, "array<variant>")


def is_object(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def json_elements(files: DataFrame) -> DataFrame:
    """One row per element of each array file: path, pos, kind, public_identifier."""
    exploded = files.select(
        "path", F.posexplode(array_elements(F.col("content"))).alias("pos", "v"))
    return exploded.select(
        "path", F.col("pos").cast("int"),
        json_kind.kind_of(F.col("v")).alias("kind"),
        F.when(is_object(F.col("v")),
               json_kind.string_field(F.col("v"), "public_identifier"))
        .alias("public_identifier"))


def json_objects(files: DataFrame) -> DataFrame:
    """Object elements only: path, pos, n_keys, public_identifier."""
    exploded = files.select(
        "path", F.posexplode(array_elements(F.col("content"))).alias("pos", "v"))
    return (exploded.where(is_object(F.col("v")))
            .select("path", F.col("pos").cast("int"),
                    F.size(F.json_object_keys(F.to_json("v"))).cast("int").alias("n_keys"),
                    json_kind.string_field(F.col("v"), "public_identifier")
                    .alias("public_identifier")))


def file_problem(content: Column) -> Column:
    """Why a file is not a JSON array: empty, unparseable or not_array; else NULL."""
    return (F.when(F.length(F.trim(content)) == 0, "empty")
            # objects, also several on lines of their own
            .when(~json_kind.opens_with(content, "[") & F.try_parse_json(content).isNotNull(), "not_array")
            .when(~json_kind.is_json(content), "unparseable")
            .when(array_elements(content).isNull(), "element_too_large"))


def object_texts(files: DataFrame) -> DataFrame:
    """For each JSON array file: path, n_before (its elements) and the text of its objects in order."""
    # the elements' text is written anew from parsed values, which would round numbers
    texts = json_kind.whole_value(json_kind.quote_numbers(F.col("content")), "array<string>")
    # zipped, since Spark may put the parsing of a column that is looked up for every element into that lookup
    objects = F.transform(F.filter(F.zip_with("texts", "arr", lambda text, v: F.when(is_object(v), text)), F.isnotnull),
                          json_kind.unquote_numbers)
    return (files.select("path", array_elements(F.col("content")).alias("arr"), texts.alias("texts"))
            .where(F.col("arr").isNotNull())
            .select("path", F.size("arr").cast("long").alias("n_before"), objects.alias("objects")))


def repaired_files(files: DataFrame) -> DataFrame:
    """For each JSON array file: counts and the content keeping only objects.

    Columns: path, n_before, n_after, content (a JSON array of the objects in
    original order, each with all its keys and values).
    """
    return object_texts(files).select(
        "path", "n_before", F.size("objects").cast("long").alias("n_after"),
        F.concat(F.lit("["), F.array_join("objects", ","), F.lit("]")).alias("content"))


def landed_objects(files: DataFrame) -> DataFrame:
    """cohort_id and body of every landed object.

    Array files count for each cohort their path names.  Other files hold an
    object a line, and count for the cohorts whose folder they lie in.
    """
    arrays = object_texts(files).select(F.explode(landed_cohort_ids("path")).alias("cohort_id"), "objects").select(
        "cohort_id", F.explode("objects").alias("body"))
    lines = files.where(array_elements(F.col("content")).isNull()).select(
        F.explode(folder_cohort_ids("path")).alias("cohort_id"), "content").select(
        "cohort_id", F.explode(F.split("content", "\n")).alias("body"))
    return arrays.union(lines.where(json_kind.response_outcome("body") == json_kind.SCRAPED))
