"""Point lists, grid-cell counts, marginal histograms and the numeric column summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.stats import linear_quantile
from blotter.plans.common import sql_with_ts, with_time
from blotter.plans.exploration import top_categories
from blotter.sources.tables import reports

# The map extent used for histograms and densities: longitude and latitude bounds.
MAP_X = (-122.52, -122.35)
MAP_Y = (37.70, 37.84)
# Width of a square grid cell in degrees.
CELL_DEGREES = 0.005


def category_points(spark: SparkSession, data_dir: str,
                    categories: Sequence[str] = ("SUICIDE", "LARCENY/THEFT")) -> DataFrame:
    """Every report of the listed categories with its point, for mapping."""
    return (reports(spark, data_dir).where(F.col("category").isin(list(categories)))
            .select("row_no", "category", "x", "y"))


def top_crime_points(spark: SparkSession, data_dir: str,
                     ranks: Sequence[int] = (1, *range(3, 14))) -> DataFrame:
    """Points of the reports of categories ranked 1 and 3-13 by report count; rank 2, the
    catch-all category, is skipped by position."""
    rep = reports(spark, data_dir)
    chosen = F.broadcast(top_categories(rep, max(ranks)).where(F.col("rank").isin(list(ranks))))
    return rep.join(chosen, "category").select("row_no", "rank", "category", "x", "y")


def grid_cell_counts(spark: SparkSession, data_dir: str, step: float = CELL_DEGREES) -> DataFrame:
    """Report counts per category in square cells; a cell index is the coordinate over the
    cell width rounded half to even."""
    rep = reports(spark, data_dir).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return (rep.groupBy(F.bround(F.col("x") / step).cast("bigint").alias("cell_x"),
                        F.bround(F.col("y") / step).cast("bigint").alias("cell_y"), "category")
            .agg(F.count(F.lit(1)).alias("n")))


def in_map(df: DataFrame) -> DataFrame:
    return df.where(F.col("x").between(*MAP_X) & F.col("y").between(*MAP_Y))


def marginal_histograms(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width histograms of longitude and latitude inside the map extent, every bin
    listed (0 when empty); the maximum falls in the last bin."""
    pts = in_map(reports(spark, data_dir))
    long = pts.select(F.explode(F.array(
        F.struct(F.lit("x").alias("axis"), F.col("x").alias("v")),
        F.struct(F.lit("y").alias("axis"), F.col("y").alias("v")))).alias("p")).select("p.*")
    ranges = long.groupBy("axis").agg(F.min("v").alias("lo_axis"), F.max("v").alias("hi_axis"))
    width = (F.col("hi_axis") - F.col("lo_axis")) / bins
    binned = (long.join(F.broadcast(ranges), "axis")
              .withColumn("bin", F.when(width > 0, F.least(F.floor((F.col("v") - F.col("lo_axis")) / width) + 1,
                                                          F.lit(bins))).otherwise(1).cast("int")))
    counts = binned.groupBy("axis", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = ranges.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return (grid.join(counts, ["axis", "bin"], "left")
            .select("axis", "bin",
                    (F.col("lo_axis") + (F.col("bin") - 1) * width).alias("lo"),
                    (F.col("lo_axis") + F.col("bin") * width).alias("hi"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, nulls, minimum, quartiles, mean and maximum of x, y and the time parts."""
    rep = with_time(reports(spark, data_dir))
    names = ["x", "y", "year", "month", "day", "hour"]
    long = rep.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias("v"))
        for c in names])).alias("p")).select("p.*")
    return (long.groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("v").isNull()).alias("n_null"),
                 F.min("v").alias("min"), linear_quantile("v", 0.25).alias("q1"),
                 linear_quantile("v", 0.5).alias("median"), F.avg("v").alias("mean"),
                 linear_quantile("v", 0.75).alias("q3"), F.max("v").alias("max")))


CATEGORY_POINTS_SQL = """
SELECT row_no, category, x, y FROM incident_reports WHERE category IN ('SUICIDE', 'LARCENY/THEFT')
"""

TOP_CRIME_POINTS_SQL = """
WITH r AS (SELECT category, CAST(row_number() OVER (ORDER BY count(*) DESC, category) AS INTEGER) AS rank
           FROM incident_reports GROUP BY category)
SELECT row_no, rank, category, x, y FROM incident_reports JOIN r USING (category)
WHERE rank = 1 OR rank BETWEEN 3 AND 13
"""

GRID_CELL_COUNTS_SQL = """
SELECT CAST(round_even(x / 0.005, 0) AS BIGINT) AS cell_x, CAST(round_even(y / 0.005, 0) AS BIGINT) AS cell_y,
       category, count(*) AS n
FROM incident_reports WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY 1, 2, 3
"""

MARGINAL_HISTOGRAMS_SQL = """
WITH p AS (SELECT x, y FROM incident_reports WHERE x BETWEEN -122.52 AND -122.35 AND y BETWEEN 37.70 AND 37.84),
l AS (SELECT 'x' AS axis, x AS v FROM p UNION ALL SELECT 'y', y FROM p),
r AS (SELECT axis, min(v) AS lo_axis, max(v) AS hi_axis, (max(v) - min(v)) / 30 AS w FROM l GROUP BY 1),
b AS (SELECT l.axis, CASE WHEN w > 0 THEN least(floor((v - lo_axis) / w) + 1, 30) ELSE 1 END AS bin FROM l JOIN r USING (axis)),
g AS (SELECT axis, CAST(range AS INTEGER) AS bin, lo_axis, w FROM r, range(1, 31))
SELECT g.axis, g.bin, lo_axis + (g.bin - 1) * w AS lo, lo_axis + g.bin * w AS hi,
       (SELECT count(*) FROM b WHERE b.axis = g.axis AND b.bin = g.bin) AS n
FROM g
"""

COLUMN_SUMMARY_SQL = sql_with_ts("""
WITH t AS (SELECT x, y, {TS} AS ts FROM incident_reports),
l AS (SELECT 'x' AS column_name, CASE WHEN NOT isnan(x) THEN x END AS v FROM t
      UNION ALL SELECT 'y', CASE WHEN NOT isnan(y) THEN y END FROM t
      UNION ALL SELECT 'year', CAST(year(ts) AS DOUBLE) FROM t
      UNION ALL SELECT 'month', CAST(month(ts) AS DOUBLE) FROM t
      UNION ALL SELECT 'day', CAST(day(ts) AS DOUBLE) FROM t
      UNION ALL SELECT 'hour', CAST(hour(ts) AS DOUBLE) FROM t)
SELECT column_name, count(*) AS n_rows, count(*) FILTER (WHERE v IS NULL) AS n_null, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, avg(v) AS mean,
       quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM l GROUP BY 1
""")
