"""Box-plot statistics of period counts and category-by-year tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.stats import boxplot_stats, dense_counts
from blotter.plans.common import sql_with_ts, timed
from blotter.plans.exploration import period_counts
from blotter.sources.tables import offense_groups, reports

# Categories that are not offences and are left out of the category-by-year table.
NON_OFFENCE_CATEGORIES = ["NON-CRIMINAL", "OTHER OFFENSES", "WARRANTS"]


def period_count_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of the monthly counts behind each weekday, month and hour."""
    stats = boxplot_stats(period_counts(spark, data_dir), ["part", "value"], "n")
    return stats.select("part", "value", "n_periods", "q1", "median", "q3",
                        F.col("lower_whisker").cast("bigint"), F.col("upper_whisker").cast("bigint"),
                        F.col("outliers").cast("array<bigint>"))


def category_year_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (category, year) pair of the offence reports with its count, zeros included."""
    rep = timed(reports(spark, data_dir).where(~F.col("category").isin(NON_OFFENCE_CATEGORIES)))
    counts = rep.groupBy("category", "year").agg(F.count(F.lit(1)).alias("n")).cache()
    # The year levels are a handful of calendar values; reading them to the driver is bounded.
    years = sorted(r["year"] for r in counts.select("year").distinct().collect())
    if not years:
        return counts.select("category", "year", "n")
    dense = dense_counts(counts, "category", "year", years)
    return dense.select("category", F.col("year").cast("int"), "n")


def collar_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly totals of white-collar, blue-collar and other offences, from the crosstab.

    A category missing from the lookup counts as OTHER.  The lookup has one row per
    category, so it is broadcast.
    """
    groups = F.broadcast(offense_groups(spark, data_dir).select("category", "collar"))
    table = category_year_crosstab(spark, data_dir).join(groups, "category", "left")
    return (table.withColumn("collar", F.coalesce("collar", F.lit("OTHER")))
            .groupBy("collar", "year").agg(F.sum("n").cast("bigint").alias("n")))


_PC = """
WITH t AS (SELECT day_of_week, {TS} AS ts FROM incident_reports),
v AS (SELECT day_of_week, ts, strftime(ts, '%Y-%m') AS ym FROM t WHERE ts IS NOT NULL),
pc AS (
SELECT 'weekday' AS part, day_of_week AS value, ym, count(*) AS n FROM v GROUP BY 2, 3
UNION ALL SELECT 'month', CAST(month(ts) AS VARCHAR), ym, count(*) FROM v GROUP BY 2, 3
UNION ALL SELECT 'hour', CAST(hour(ts) AS VARCHAR), ym, count(*) FROM v GROUP BY 2, 3),
q AS (SELECT part, value, count(*) AS n_periods, quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.5) AS median,
             quantile_cont(n, 0.75) AS q3 FROM pc GROUP BY 1, 2)
SELECT q.part, q.value, n_periods, q1, median, q3,
  min(CASE WHEN n BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) THEN n END) AS lower_whisker,
  max(CASE WHEN n BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) THEN n END) AS upper_whisker,
  coalesce(list_sort(list(n) FILTER (WHERE n < q1 - 1.5 * (q3 - q1) OR n > q3 + 1.5 * (q3 - q1))), []) AS outliers
FROM q JOIN pc USING (part, value) GROUP BY ALL
"""
PERIOD_COUNT_BOXPLOTS_SQL = sql_with_ts(_PC)

CATEGORY_YEAR_CROSSTAB_SQL = sql_with_ts("""
WITH t AS (SELECT category, CAST(year({TS}) AS INTEGER) AS year FROM incident_reports
           WHERE category NOT IN ('NON-CRIMINAL', 'OTHER OFFENSES', 'WARRANTS')),
v AS (SELECT * FROM t WHERE year IS NOT NULL),
c AS (SELECT DISTINCT category FROM v), y AS (SELECT DISTINCT year FROM v)
SELECT c.category, y.year, (SELECT count(*) FROM v WHERE v.category = c.category AND v.year = y.year) AS n
FROM c, y
""")

COLLAR_YEAR_TOTALS_SQL = sql_with_ts("""
WITH t AS (SELECT category, CAST(year({TS}) AS INTEGER) AS year FROM incident_reports
           WHERE category NOT IN ('NON-CRIMINAL', 'OTHER OFFENSES', 'WARRANTS')),
v AS (SELECT * FROM t WHERE year IS NOT NULL),
c AS (SELECT DISTINCT category FROM v), y AS (SELECT DISTINCT year FROM v),
x AS (SELECT c.category, y.year, (SELECT count(*) FROM v WHERE v.category = c.category AND v.year = y.year) AS n FROM c, y)
SELECT coalesce(g.collar, 'OTHER') AS collar, x.year, CAST(sum(x.n) AS BIGINT) AS n
FROM x LEFT JOIN offense_groups g USING (category) GROUP BY 1, 2
""")
