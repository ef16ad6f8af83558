"""Partition-parallel lookups of profile links at an external service.

Each distinct link is looked up once.  Links are spread over ``partitions``
tasks (the number of concurrent callers), and each task calls ``fetch`` for
its links inside ``mapInPandas``.  A failure affects only its own link: it is
recorded as a row with a NULL body and the error text.

Spark may run a task more than once (retries, speculation, executor loss), so
the result must be written once and read back before it has more than one
consumer; :func:`lookup_to_table` does that.
"""

from __future__ import annotations

import datetime as _dt
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOOKUP_SCHEMA = ("url string, fetched_at timestamp, http_status int, "
                 "body string, error string")

Fetch = Callable[[str], tuple[int | None, str | None]]


def http_fetch(timeout: float = 30.0, headers: dict[str, str] | None = None) -> Fetch:
    """A fetch function doing one HTTP GET per link."""
    def fetch(url: str) -> tuple[int | None, str | None]:
        req = urllib.request.Request(url, headers=headers or {})
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    return fetch


def _lookup_batches(fetch: Fetch) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for url in batch["url"]:
                now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
                try:
                    status, body = fetch(url)
                    out.append((url, now, status, body, None))
                except Exception as exc:
                    out.append((url, now, None, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["url", "fetched_at", "http_status",
                                             "body", "error"])
    return run


def lookup_urls(urls: DataFrame, fetch: Fetch, partitions: int = 64,
                url_col: str = "profile_url") -> DataFrame:
    """One lookup per distinct non-blank link: url, fetched_at, http_status, body, error."""
    distinct = (urls.select(F.col(url_col).alias("url"))
                .where(F.coalesce(F.col("url") != "", F.lit(False)))
                .distinct()
                .repartition(partitions, "url"))
    return distinct.mapInPandas(_lookup_batches(fetch), LOOKUP_SCHEMA)


def lookup_to_table(spark: SparkSession, urls: DataFrame, fetch: Fetch, path: str,
                    partitions: int = 64, url_col: str = "profile_url") -> DataFrame:
    """Run the lookups once, write them to ``path`` and read them back."""
    lookup_urls(urls, fetch, partitions, url_col).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
