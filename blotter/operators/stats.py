"""Descriptive statistics: exact quantiles, box-plot statistics and dense crosstabs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def linear_quantile(col: str, p: float) -> Column:
    """Exact quantile by linear interpolation between order statistics (position
    ``1 + p (m - 1)`` of ``m`` sorted values).  Spark's ``percentile`` keeps a count per
    distinct value, so its state grows with the number of distinct values, not rows."""
    return F.percentile(F.col(col).cast("double"), F.lit(p))


def boxplot_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and the sorted outliers of ``value`` per ``keys``.

    The whiskers are the most extreme values inside the fences; outliers keep repeats.
    A second aggregation over the values joined with their group's fences finds them.
    """
    q = (df.groupBy(*keys)
         .agg(F.count(value).alias("n_periods"), linear_quantile(value, 0.25).alias("q1"),
              linear_quantile(value, 0.5).alias("median"), linear_quantile(value, 0.75).alias("q3"))
         .withColumn("iqr", F.col("q3") - F.col("q1")))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    v = F.col(value)
    inside = (v >= lo_fence) & (v <= hi_fence)
    extremes = (df.select(*keys, value).join(q, list(keys))
                .groupBy(*keys)
                .agg(F.min(F.when(inside, v)).alias("lower_whisker"),
                     F.max(F.when(inside, v)).alias("upper_whisker"),
                     F.sort_array(F.collect_list(F.when(~inside, v))).alias("outliers")))
    return q.join(extremes, list(keys)).drop("iqr")


def dense_counts(counts: DataFrame, row_key: str, col_key: str, col_values: Sequence,
                 value: str = "n") -> DataFrame:
    """Fill the absent cells of an aggregated ``(row_key, col_key, value)`` table with 0.

    ``col_values`` lists every column level (for example all years); each row level gets
    one row per column level.  The table is pivoted wide and melted back, so the zero cells
    come from the aggregate itself rather than from a product of key tables.
    """
    wide = counts.groupBy(row_key).pivot(col_key, list(col_values)).agg(F.first(value))
    cols = [str(c) for c in col_values]
    long = wide.unpivot([row_key], cols, col_key, value)
    return long.select(row_key, F.col(col_key), F.coalesce(F.col(value), F.lit(0)).cast("bigint").alias(value))
