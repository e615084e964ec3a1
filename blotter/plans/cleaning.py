"""Cleaned reports: tidy addresses, gaps filled from the same address, repeats merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.address import tidy_address
from blotter.sources.tables import reports

# Where the geocoder puts addresses that it can't find.
FAILED_POINT = (-120.5, 90.0)
_SAME = ["dates", "category", "descript", "day_of_week", "district", "resolution", "address", "x", "y"]


def usable_point(x: Column, y: Column) -> Column:
    """Whether a report's point is a real one: finite and not the geocoder's placeholder."""
    finite = [v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")) for v in (x, y)]
    return F.coalesce(finite[0] & finite[1] & ~((x == FAILED_POINT[0]) & (y == FAILED_POINT[1])), F.lit(False))


def _most_frequent(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """The most frequent value of each address; ties go to the smallest."""
    counts = rows.groupBy("address", value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("address").agg(F.min(F.struct(-F.col("n"), "value"))["value"].alias(name))


def incomplete() -> Column:
    """Whether a report lacks a usable point or its district."""
    return ~F.col("usable") | F.col("pd_district").isNull()


def clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct cleaned report, with the number of reports it stands for.

    A missing point or district is taken from the most frequent one at the report's address;
    ``point_filled`` and ``district_filled`` tell where that happened.  Points that can't be
    filled become null.
    """
    rows = reports(spark, data_dir).withColumn("address", tidy_address("address")).withColumn("usable", usable_point(F.col("x"), F.col("y")))
    located = rows.where(F.col("address").isNotNull())
    points = _most_frequent(located.where("usable"), F.struct("x", "y"), "usual_point")
    districts = _most_frequent(located.where(F.col("pd_district").isNotNull()), F.col("pd_district"), "usual_district")
    # Only reports with gaps meet at their address, since a single address can hold a tenth of all reports.
    filled = rows.where(incomplete()).join(points, "address", "left").join(districts, "address", "left").withColumns({
        "point_filled": ~F.col("usable") & F.col("usual_point").isNotNull(),
        "district_filled": F.col("pd_district").isNull() & F.col("usual_district").isNotNull(),
        "district": F.coalesce("pd_district", "usual_district"),
        "x": F.when(F.col("usable"), F.col("x")).otherwise(F.col("usual_point.x")),
        "y": F.when(F.col("usable"), F.col("y")).otherwise(F.col("usual_point.y")),
    })
    whole = rows.where(~incomplete()).withColumns({"point_filled": F.lit(False), "district_filled": F.lit(False), "district": F.col("pd_district")})
    columns = ["row_no", *_SAME, "point_filled", "district_filled"]
    filled = whole.select(columns).unionByName(filled.select(columns))
    first = F.min(F.struct("row_no", "point_filled", "district_filled"))
    # Nearly all reports differ, so merging them before the shuffle would only fill a task's memory with its part of the table.
    return filled.repartition(*_SAME).groupBy(*_SAME).agg(first.alias("first"), F.count(F.lit(1)).alias("n_copies")).select(
        "first.row_no", *_SAME, "first.point_filled", "first.district_filled", "n_copies")


def write_clean_reports(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the cleaned report table."""
    clean_reports(spark, data_dir).write.mode("overwrite").parquet(path)


CLEAN_REPORTS_SQL = r"""
WITH r AS (
  SELECT * REPLACE (nullif(regexp_replace(trim(address, e' \t\r\n'), '[ \t\r\n]+', ' ', 'g'), '') AS address),
         coalesce(isfinite(x) AND isfinite(y) AND NOT (x = -120.5 AND y = 90), false) AS usable
  FROM incident_reports),
p AS (SELECT address, x AS ux, y AS uy FROM r WHERE usable AND address IS NOT NULL GROUP BY address, x, y
      QUALIFY row_number() OVER (PARTITION BY address ORDER BY count(*) DESC, x, y) = 1),
d AS (SELECT address, pd_district AS ud FROM r WHERE pd_district IS NOT NULL AND address IS NOT NULL GROUP BY address, pd_district
      QUALIFY row_number() OVER (PARTITION BY address ORDER BY count(*) DESC, pd_district) = 1),
f AS (SELECT row_no, dates, category, descript, day_of_week, coalesce(pd_district, ud) AS district, resolution, r.address,
             CASE WHEN usable THEN x ELSE ux END AS x, CASE WHEN usable THEN y ELSE uy END AS y,
             NOT usable AND ux IS NOT NULL AS pf, pd_district IS NULL AND ud IS NOT NULL AS df
      FROM r LEFT JOIN p ON r.address = p.address LEFT JOIN d ON r.address = d.address)
SELECT min(row_no) AS row_no, dates, category, descript, day_of_week, district, resolution, address, x, y,
       arg_min(pf, row_no) AS point_filled, arg_min(df, row_no) AS district_filled, count(*) AS n_copies
FROM f GROUP BY dates, category, descript, day_of_week, district, resolution, address, x, y
"""
