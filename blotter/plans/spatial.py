"""Density maps of violent reports, their hotspot bands, and collar-group medoids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.density import bandwidth_stats, grid_axis, kde_grid
from blotter.operators.medoids import k_medoids
from blotter.plans.common import with_time
from blotter.plans.mapping import in_map
from blotter.plans.violence import violent_reports
from blotter.session import cut_lineage
from blotter.sources.tables import offense_groups, reports

# The zoomed city window in which density grids are shown: longitude and latitude bounds.
ZOOM_X = (-122.47, -122.37)
ZOOM_Y = (37.70, 37.81)
FACETS = {"category": "category", "day_of_week": "day_of_week", "hour": "hour", "month": "month"}


def _zoom(df: DataFrame) -> DataFrame:
    return df.where(F.col("gx").between(*ZOOM_X) & F.col("gy").between(*ZOOM_Y))


def _extent(points: DataFrame):
    r = points.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    return r[0], r[1], r[2], r[3]


def density_grid(spark: SparkSession, data_dir: str, size: int = 200) -> DataFrame:
    """Kernel density of violent reports inside the map extent on a ``size``-square grid
    spanning the points, returned inside the zoomed city window."""
    pts = in_map(violent_reports(spark, data_dir)).select("x", "y")
    bw = bandwidth_stats(pts).first()
    empty = spark.createDataFrame([], "i int, j int, gx double, gy double, density double")
    if bw is None or not bw["n"]:
        return empty
    x0, x1, y0, y1 = _extent(pts)
    grid = kde_grid(pts, {None: (bw["n"], bw["hx"], bw["hy"])}, grid_axis(x0, x1, size), grid_axis(y0, y1, size))
    return _zoom(grid)


def faceted_density(spark: SparkSession, data_dir: str, facet: str = "category", size: int = 100) -> DataFrame:
    """Kernel density of violent reports per value of ``facet`` (category, day_of_week, hour
    or month) on one shared grid; each value has its own count and bandwidths."""
    pts = in_map(violent_reports(spark, data_dir))
    if facet in ("hour", "month"):
        pts = with_time(pts).where(F.col("ts").isNotNull())
    pts = pts.select(F.col(FACETS[facet]).cast("string").alias("facet"), "x", "y")
    empty = spark.createDataFrame([], "facet_value string, i int, j int, gx double, gy double, density double")
    x0, x1, y0, y1 = _extent(pts)
    if x0 is None:
        return empty
    params = {r["facet"]: (r["n"], r["hx"], r["hy"]) for r in bandwidth_stats(pts, "facet").collect()
              if r["n"] >= 2 and r["facet"] is not None}
    if not params:
        return empty
    grid = kde_grid(pts, params, grid_axis(x0, x1, size), grid_axis(y0, y1, size), facet="facet")
    return _zoom(grid)


def density_hotspots(spark: SparkSession, data_dir: str, bands: int = 10) -> DataFrame:
    """Each returned density cell in one of ten equal-width bands between the smallest and
    largest density; band 10 marks the hotspots."""
    # Bounds and bands must come from the same sums, so the grid is computed once.
    grid = cut_lineage(density_grid(spark, data_dir), "density")
    lo, hi = grid.agg(F.min("density"), F.max("density")).first()
    if lo is None:
        return grid.select("i", "j", "gx", "gy", F.lit(1).alias("band"))
    if hi == lo:
        band = F.lit(1)
    else:
        band = F.least(F.floor(F.lit(bands) * (F.col("density") - F.lit(lo)) / F.lit(hi - lo)) + 1, F.lit(bands))
    return grid.select("i", "j", "gx", "gy", band.cast("int").alias("band"))


def collar_medoids(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Three medoid locations each for white-collar and blue-collar reports."""
    groups = F.broadcast(offense_groups(spark, data_dir)
                         .where(F.col("collar").isin("WHITE COLLAR", "BLUE COLLAR")).select("category", "collar"))
    pts = reports(spark, data_dir).join(groups, "category").select("collar", "x", "y")
    return k_medoids(pts, "collar", k).select("collar", "medoid_no", "x", "y")


_DENSITY = """
WITH p AS (SELECT x, y FROM incident_reports
           WHERE category IN (SELECT category FROM offense_groups WHERE violent)
             AND x BETWEEN -122.52 AND -122.35 AND y BETWEEN 37.70 AND 37.84),
s AS (SELECT count(*) AS n, min(x) x0, max(x) x1, min(y) y0, max(y) y1,
        greatest(1.06 * least(stddev_samp(x), (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) / 1.34) * pow(count(*), -0.2), 1e-6) AS hx,
        greatest(1.06 * least(stddev_samp(y), (quantile_cont(y, 0.75) - quantile_cont(y, 0.25)) / 1.34) * pow(count(*), -0.2), 1e-6) AS hy FROM p),
g AS (SELECT CAST(range + 1 AS INTEGER) AS i FROM range(200)),
gx AS (SELECT i, x0 + (x1 - x0) * (i - 1) / 199 AS gx FROM g, s),
gy AS (SELECT i AS j, y0 + (y1 - y0) * (i - 1) / 199 AS gy FROM g, s),
pt AS (SELECT row_number() OVER () AS pid, x, y FROM p),
a AS (SELECT i, gx, pid, exp(-0.5 * pow((gx - x) / hx, 2)) / (hx * sqrt(2 * pi())) AS a FROM gx, pt, s WHERE gx BETWEEN -122.47 AND -122.37),
b AS (SELECT j, gy, pid, exp(-0.5 * pow((gy - y) / hy, 2)) / (hy * sqrt(2 * pi())) AS b FROM gy, pt, s WHERE gy BETWEEN 37.70 AND 37.81)
SELECT i, j, any_value(gx) AS gx, any_value(gy) AS gy, sum(a * b) / any_value(n) AS density
FROM a JOIN b USING (pid), s GROUP BY i, j
"""
DENSITY_GRID_SQL = _DENSITY
