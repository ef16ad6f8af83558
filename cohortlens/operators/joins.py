"""Join helpers that only broadcast what has been measured to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count sent to every executor as a broadcast side.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The count runs ``df``'s plan once (callers pass small, cheap sides such as
    a set of cohort ids).  Beyond the bound the side is joined by a shuffle
    join, which AQE may still turn into a broadcast at runtime.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
