"""Writing the document collection.

The collection is a catalog table stored as Parquet and partitioned by
``cohort``, so a job touching some cohorts reads and rewrites only those
partitions.  Parquet tables cannot be updated in place or overwritten while
being read, so update, delete, dedupe, upsert and replace write a new
version of the table and return it; the caller swaps names if it wants to.
Truncate and drop go through the catalog (``TRUNCATE TABLE``,
``DROP TABLE``), which removes the data of managed tables itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_database(spark: SparkSession, name: str, location: str) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def save_collection(df: DataFrame, table: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as a cohort-partitioned Parquet table and read it back."""
    (df.write.mode(mode).format("parquet").partitionBy("cohort")
     .saveAsTable(table))
    return df.sparkSession.table(table)


def append_documents(df: DataFrame, table: str) -> DataFrame:
    """Append documents (no deduplication); creates the table if needed."""
    spark = df.sparkSession
    if table_exists(spark, table):
        df.select(*spark.table(table).columns).write.insertInto(table)
    else:
        save_collection(df, table)
    return spark.table(table)


def replace_partitions(df: DataFrame, table: str) -> DataFrame:
    """Overwrite only the cohorts present in ``df`` (dynamic partition overwrite)."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return spark.table(table)


def replace_cohorts(df: DataFrame, table: str, cohorts: list[str]) -> DataFrame:
    """Make ``df`` the only documents of ``cohorts``; other partitions are not touched.

    A cohort for which ``df`` has no rows is emptied.
    """
    spark = df.sparkSession
    wanted = df.where(F.col("cohort").isin(cohorts))
    replace_partitions(wanted, table)
    filled = {row.cohort for row in wanted.select("cohort").distinct().collect()}
    emptied = [c.replace("\\", "\\\\").replace("'", "\\'") for c in cohorts if c not in filled]
    if emptied:
        parts = ", ".join(f"PARTITION (cohort = '{c}')" for c in emptied)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {parts}")
    return spark.table(table)


def truncate(spark: SparkSession, table: str) -> DataFrame:
    """Empty the table but keep its definition.

    Returns one row: docs_before, docs_after, still_exists.
    """
    before = spark.table(table).count()
    spark.sql(f"TRUNCATE TABLE {table}")
    after = spark.table(table).count()
    exists = table_exists(spark, table)
    return spark.createDataFrame([(before, after, exists)],
                                 "docs_before bigint, docs_after bigint, still_exists boolean")


def drop(spark: SparkSession, table: str) -> DataFrame:
    """Drop the table and its data; dropping a missing table is not an error.

    Returns one row: existed_before, exists_after.
    """
    existed = table_exists(spark, table)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    return spark.createDataFrame([(existed, table_exists(spark, table))],
                                 "existed_before boolean, exists_after boolean")


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Write a new version of the collection to ``path`` and read it back."""
    df.write.mode("errorifexists").partitionBy("cohort").parquet(path)
    return read_version(df.sparkSession, path, df.schema)


def read_version(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a written collection with its own schema (no type inference on
    the cohort partition values)."""
    return spark.read.schema(schema).parquet(path).select(*[F.col(c) for c in schema.names])
