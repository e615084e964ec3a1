"""Counts of violent reports: per category, per calendar facet, per hour and weekday, per day.

Violent categories come from the lookup table's ``violent`` flag; the lookup has one row per
category, so the semi-join against it is a broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.calendar import WEEKDAYS, round_to_day
from blotter.plans.common import sql_with_ts, timed
from blotter.sources.tables import offense_groups, reports


def violent_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports whose category the lookup flags as violent (exact text match)."""
    violent = F.broadcast(offense_groups(spark, data_dir).where(F.col("violent")).select("category"))
    return reports(spark, data_dir).join(violent, "category", "left_semi")


def violent_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of reports of each violent category (every report counted)."""
    return violent_reports(spark, data_dir).groupBy("category").agg(F.count(F.lit(1)).alias("n"))


def violent_facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violent counts by weekday, hour and month, per violent category and for all of them
    together (``category`` null).  One grouping-set aggregation over the expanded keys."""
    rep = timed(violent_reports(spark, data_dir))
    keys = F.explode(F.array(
        F.struct(F.lit("weekday").alias("facet"), F.col("day_of_week").alias("value")),
        F.struct(F.lit("hour").alias("facet"), F.col("hour").cast("string").alias("value")),
        F.struct(F.lit("month").alias("facet"), F.col("month").cast("string").alias("value")),
    ))
    expanded = rep.select(keys.alias("k"), "category").select("k.facet", "k.value", "category")
    return (expanded.rollup("facet", "value", "category")
            .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("g"))
            .where(F.col("g") <= 1).drop("g"))


def violent_hour_weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violent counts for each of the 7 x 24 weekday-hour cells, 0 where none."""
    rep = timed(violent_reports(spark, data_dir)).where(F.col("day_of_week").isin(WEEKDAYS))
    counts = rep.groupBy("day_of_week", "hour").agg(F.count(F.lit(1)).alias("n"))
    cells = spark.range(24).select(
        F.explode(F.array(*[F.lit(d) for d in WEEKDAYS])).alias("day_of_week"),
        F.col("id").cast("int").alias("hour"))
    return (cells.join(counts, ["day_of_week", "hour"], "left")
            .select("day_of_week", "hour", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def daily_violent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violent counts per category and day, times rounded to the nearest midnight."""
    rep = timed(violent_reports(spark, data_dir))
    return (rep.groupBy(round_to_day("ts").alias("day"), "category")
            .agg(F.count(F.lit(1)).alias("n")))


_VIOLENT = "category IN (SELECT category FROM offense_groups WHERE violent)"

VIOLENT_CATEGORY_COUNTS_SQL = f"""
SELECT category, count(*) AS n FROM incident_reports WHERE {_VIOLENT} GROUP BY 1
"""

VIOLENT_FACET_COUNTS_SQL = sql_with_ts(f"""
WITH t AS (SELECT category, day_of_week, {{TS}} AS ts FROM incident_reports WHERE {_VIOLENT}),
v AS (SELECT * FROM t WHERE ts IS NOT NULL),
e AS (SELECT 'weekday' AS facet, day_of_week AS value, category FROM v
      UNION ALL SELECT 'hour', CAST(hour(ts) AS VARCHAR), category FROM v
      UNION ALL SELECT 'month', CAST(month(ts) AS VARCHAR), category FROM v)
SELECT facet, value, category, count(*) AS n FROM e GROUP BY 1, 2, 3
UNION ALL SELECT facet, value, NULL, count(*) FROM e GROUP BY 1, 2
""")

VIOLENT_HOUR_WEEKDAY_COUNTS_SQL = sql_with_ts(f"""
WITH t AS (SELECT day_of_week, CAST(hour({{TS}}) AS INTEGER) AS hour FROM incident_reports WHERE {_VIOLENT}),
d AS (SELECT unnest(['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday']) AS day_of_week),
h AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24))
SELECT d.day_of_week, h.hour, (SELECT count(*) FROM t WHERE t.day_of_week = d.day_of_week AND t.hour = h.hour) AS n
FROM d, h
""")

DAILY_VIOLENT_COUNTS_SQL = sql_with_ts(f"""
WITH t AS (SELECT category, {{TS}} AS ts FROM incident_reports WHERE {_VIOLENT})
SELECT CAST(ts + INTERVAL 12 HOUR AS DATE) AS day, category, count(*) AS n FROM t WHERE ts IS NOT NULL GROUP BY 1, 2
""")
