"""Join-side sizing: broadcast a dimension only when its size in bytes has a proven bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark can't tell the size of a table that joins and sweeps derive. One whose bound is
# below this many bytes is shipped to every task; larger ones are joined by shuffle, where adaptive
# execution splits skewed partitions.
BROADCAST_MAX_BYTES = 256 << 20


def can_broadcast(size_bound: int) -> bool:
    return size_bound <= BROADCAST_MAX_BYTES


def broadcast_if_bounded(df: DataFrame, size_bound: int) -> DataFrame:
    """Broadcast ``df`` when an upper bound on its bytes is small enough."""
    return F.broadcast(df) if can_broadcast(size_bound) else df
