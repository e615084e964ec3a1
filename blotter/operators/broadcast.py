"""Broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a lookup side may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``limit`` rows; otherwise ``df`` as
    it is, so the join falls back to a shuffle.  The check reads at most ``limit + 1`` rows."""
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df
