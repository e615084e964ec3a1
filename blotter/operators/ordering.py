"""Exact positions by a numeric key without a single-task sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def key_rank(df: DataFrame, key: str, buckets: int = 4096, rank_col: str = "key_rank") -> DataFrame:
    """Add the 1-based position of each row in ascending order of a numeric unique ``key``.

    Rows are cut into ``buckets`` equal key ranges; range sizes (a tiny aggregate) give each
    range's offset and rows are numbered inside their range, in parallel across ranges.
    """
    bounds = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    if bounds["lo"] is None:
        return df.withColumn(rank_col, F.lit(None).cast("bigint"))
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    span = (hi - lo) or 1.0
    bucket = F.least(F.floor((F.col(key).cast("double") - F.lit(lo)) / F.lit(span) * buckets), F.lit(buckets - 1))
    keyed = df.withColumn("_range", bucket.cast("int"))
    sizes = keyed.groupBy("_range").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(key)
    return (keyed.join(F.broadcast(offsets), "_range")
            .withColumn(rank_col, (F.col("_offset") + F.row_number().over(within)).cast("bigint"))
            .drop("_range", "_offset"))


def first_by_key(df: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` rows of smallest ``key`` (all rows if fewer)."""
    return key_rank(df, key).where(F.col("key_rank") <= n).drop("key_rank")
