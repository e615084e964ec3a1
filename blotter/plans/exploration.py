"""Category rankings, top-category trends and calendar counts of reports.

All jobs here are aggregations: Spark computes partial counts on every map task before the
shuffle, so even a category or address holding a large share of the rows costs one small
partial aggregate per task.  Windows only ever run over the aggregated rows (one per category
or period), never over the reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.plans.common import sql_with_ts, timed
from blotter.sources.tables import reports


def category_counts(df: DataFrame) -> DataFrame:
    """Reports per category: ``(category, n)``."""
    return df.groupBy("category").agg(F.count(F.lit(1)).alias("n"))


def rank_categories(counts: DataFrame) -> DataFrame:
    """Rank aggregated ``(category, n)`` rows by ``n`` descending, ties by name, with each
    category's share of the total and the running share."""
    order = Window.orderBy(F.desc("n"), F.asc("category"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("n").over(Window.partitionBy())
    return (counts
            .withColumn("rank", F.row_number().over(order).cast("int"))
            .withColumn("share", F.col("n") / total)
            .withColumn("cum_share", F.sum("n").over(running) / total)
            .select("rank", "category", "n", "share", "cum_share"))


def category_share_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """How few categories cover most incidents: every category ranked by report count, with
    its share and the running share (the last row reaches 1).  All reports count."""
    return rank_categories(category_counts(reports(spark, data_dir)))


def top_categories(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent categories of ``df`` (ties by name) as ``(rank, category)``."""
    return (rank_categories(category_counts(df)).where(F.col("rank") <= k)
            .select("rank", "category"))


def top_category_year_counts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Yearly counts of the ``k`` most frequent categories, numbered by year then category:
    the yearly-count file behind the trend charts."""
    rep = reports(spark, data_dir)
    top = F.broadcast(top_categories(rep, k).select("category"))
    counts = (timed(rep.join(top, "category", "left_semi"))
              .groupBy("year", "category").agg(F.count(F.lit(1)).alias("n")))
    order = Window.orderBy("year", "category")
    return counts.select(F.row_number().over(order).cast("int").alias("row_no"),
                         "year", "category", "n")


def top_category_month_counts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Counts per year, month and category of the ``k`` most frequent categories
    (the data of the animated trend chart)."""
    rep = reports(spark, data_dir)
    top = F.broadcast(top_categories(rep, k).select("category"))
    return (timed(rep.join(top, "category", "left_semi"))
            .groupBy("year", "month", "category").agg(F.count(F.lit(1)).alias("n")))


def period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per year-month split three ways -- by weekday, by month and by hour -- the input
    of the seasonality box plots.  One pass: each report expands to its three keys."""
    rep = timed(reports(spark, data_dir))
    keys = F.explode(F.array(
        F.struct(F.lit("weekday").alias("part"), F.col("day_of_week").alias("value")),
        F.struct(F.lit("month").alias("part"), F.col("month").cast("string").alias("value")),
        F.struct(F.lit("hour").alias("part"), F.col("hour").cast("string").alias("value")),
    ))
    return (rep.select(keys.alias("k"), F.date_format("ts", "yyyy-MM").alias("year_month"))
            .groupBy(F.col("k.part").alias("part"), F.col("k.value").alias("value"), "year_month")
            .agg(F.count(F.lit(1)).alias("n")))


def category_month_series(spark: SparkSession, data_dir: str,
                          categories: Sequence[str] = ("LARCENY/THEFT",),
                          weekday: str | None = None) -> DataFrame:
    """Monthly counts per year of the listed categories taken together.  ``weekday`` is
    accepted for compatibility with the plotting helper it replaces and has no effect."""
    rep = reports(spark, data_dir).where(F.col("category").isin(list(categories)))
    return (timed(rep).groupBy("year", "month").agg(F.count(F.lit(1)).alias("n")))


def _seasonal_zscore(spark: SparkSession, data_dir: str, part: str) -> DataFrame:
    counts = (timed(reports(spark, data_dir))
              .groupBy("category", part).agg(F.count(F.lit(1)).alias("n")))
    per_cat = Window.partitionBy("category")
    sd = F.stddev_samp("n").over(per_cat)
    z = F.when(sd > 0, (F.col("n") - F.avg("n").over(per_cat)) / sd)
    return counts.select("category", F.col(part).cast("int").alias(part), "n", z.alias("z"))


def seasonal_zscore_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's count per month (all years together) as a z-score against that
    category's own monthly counts; null when it has one month or all counts are equal."""
    return _seasonal_zscore(spark, data_dir, "month")


def seasonal_zscore_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's count per hour of day as a z-score against its own hourly counts."""
    return _seasonal_zscore(spark, data_dir, "hour")


CATEGORY_SHARE_RANKING_SQL = sql_with_ts("""
WITH c AS (SELECT category, count(*) AS n FROM incident_reports GROUP BY category)
SELECT CAST(row_number() OVER (ORDER BY n DESC, category) AS INTEGER) AS rank, category, n,
       n / sum(n) OVER () AS share,
       sum(n) OVER (ORDER BY n DESC, category ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / sum(n) OVER () AS cum_share
FROM c
""")

_TOP10 = """top AS (SELECT category FROM (SELECT category, row_number() OVER (ORDER BY count(*) DESC, category) AS r
          FROM incident_reports GROUP BY category) WHERE r <= 10)"""

TOP_CATEGORY_YEAR_COUNTS_SQL = sql_with_ts(f"""
WITH {_TOP10},
t AS (SELECT category, {{TS}} AS ts FROM incident_reports WHERE category IN (SELECT category FROM top)),
c AS (SELECT CAST(year(ts) AS INTEGER) AS year, category, count(*) AS n FROM t WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY year, category) AS INTEGER) AS row_no, year, category, n FROM c
""")

TOP_CATEGORY_MONTH_COUNTS_SQL = sql_with_ts(f"""
WITH {_TOP10},
t AS (SELECT category, {{TS}} AS ts FROM incident_reports WHERE category IN (SELECT category FROM top))
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, category, count(*) AS n
FROM t WHERE ts IS NOT NULL GROUP BY 1, 2, 3
""")

PERIOD_COUNTS_SQL = sql_with_ts("""
WITH t AS (SELECT day_of_week, {TS} AS ts FROM incident_reports),
v AS (SELECT day_of_week, ts, strftime(ts, '%Y-%m') AS ym FROM t WHERE ts IS NOT NULL)
SELECT 'weekday' AS part, day_of_week AS value, ym AS year_month, count(*) AS n FROM v GROUP BY 2, 3
UNION ALL
SELECT 'month', CAST(month(ts) AS VARCHAR), ym, count(*) FROM v GROUP BY 2, 3
UNION ALL
SELECT 'hour', CAST(hour(ts) AS VARCHAR), ym, count(*) FROM v GROUP BY 2, 3
""")

CATEGORY_MONTH_SERIES_SQL = sql_with_ts("""
WITH t AS (SELECT {TS} AS ts FROM incident_reports WHERE category IN ('LARCENY/THEFT'))
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, count(*) AS n
FROM t WHERE ts IS NOT NULL GROUP BY 1, 2
""")

_ZSCORE = """
WITH t AS (SELECT category, {{TS}} AS ts FROM incident_reports),
c AS (SELECT category, CAST({part}(ts) AS INTEGER) AS {part}, count(*) AS n FROM t WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT category, {part}, n,
       CASE WHEN stddev_samp(n) OVER (PARTITION BY category) > 0
            THEN (n - avg(n) OVER (PARTITION BY category)) / stddev_samp(n) OVER (PARTITION BY category) END AS z
FROM c
"""
SEASONAL_ZSCORE_MONTH_SQL = sql_with_ts(_ZSCORE.format(part="month"))
SEASONAL_ZSCORE_HOUR_SQL = sql_with_ts(_ZSCORE.format(part="hour"))
