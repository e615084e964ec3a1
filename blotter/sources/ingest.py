"""Curated ingest of the report and query exports.

Reports whose time cannot be read are quarantined with a reason; every query is kept with a
validity flag, because every query id must be scored later.  Writes use overwrite mode, so a
rerun replaces the earlier output instead of adding to it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.calendar import TS_SHAPE, parse_wallclock
from blotter.sources.tables import queries, reports

CURATED_REPORT_COLUMNS = ["row_no", "ts", "category", "descript", "day_of_week", "district",
                          "resolution", "address", "x", "y"]
CURATED_QUERY_COLUMNS = ["id", "ts", "ts_valid", "day_of_week", "district", "address", "x", "y"]


def unreadable_reason(text: Column | str) -> Column:
    """Why a time text cannot be read, or null when it can."""
    t = F.col(text) if isinstance(text, str) else text
    return (F.when(t.isNull() | (F.trim(t) == ""), "empty")
            .when(~t.rlike(TS_SHAPE), "bad_layout")
            .when(parse_wallclock(t).isNull(), "impossible_time"))


def curate_reports(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw report rows into the curated table and the quarantine table.

    The two outputs partition the input: each row lands in exactly one of them.
    """
    typed = raw.withColumn("ts", parse_wallclock("dates")).withColumnRenamed("pd_district", "district")
    curated = typed.where(F.col("ts").isNotNull()).select(*CURATED_REPORT_COLUMNS)
    quarantine = (raw.select("row_no", F.col("dates").alias("raw_dates"), unreadable_reason("dates").alias("reason"))
                  .where(F.col("reason").isNotNull()))
    return curated, quarantine


def curate_queries(raw: DataFrame) -> DataFrame:
    """Every query row, with ``ts`` (null when unreadable) and ``ts_valid``."""
    return (raw.withColumn("ts", parse_wallclock("dates"))
            .withColumn("ts_valid", F.col("ts").isNotNull())
            .withColumnRenamed("pd_district", "district")
            .select(*CURATED_QUERY_COLUMNS))


def ingest_reports(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed, validated reports.  With ``output_dir`` the curated table is written to
    ``output_dir/reports`` and the quarantine to ``output_dir/report_quarantine``.

    The quarantine pass reads only ``row_no`` and ``dates``, so writing both costs one full
    scan plus a two-column scan.
    """
    curated, quarantine = curate_reports(reports(spark, data_dir))
    if output_dir:
        curated.write.mode("overwrite").parquet(os.path.join(output_dir, "reports"))
        quarantine.write.mode("overwrite").parquet(os.path.join(output_dir, "report_quarantine"))
    return curated


def report_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports whose time cannot be read: ``row_no, raw_dates, reason``."""
    return curate_reports(reports(spark, data_dir))[1]


def ingest_queries(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed queries, none dropped.  With ``output_dir`` the table is written to
    ``output_dir/queries``."""
    curated = curate_queries(queries(spark, data_dir))
    if output_dir:
        curated.write.mode("overwrite").parquet(os.path.join(output_dir, "queries"))
    return curated


def unreadable_query_counts(curated: DataFrame) -> DataFrame:
    """How many curated queries have a readable and an unreadable time."""
    return curated.agg(F.count(F.lit(1)).alias("n_queries"),
                       F.count_if(~F.col("ts_valid")).alias("n_unreadable_time"))


_TS = ("CASE WHEN regexp_full_match(dates, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
       "THEN try_strptime(dates, '%Y-%m-%d %H:%M:%S') END")

CURATED_REPORTS_SQL = f"""
SELECT row_no, ts, category, descript, day_of_week, district, resolution, address, x, y FROM (
  SELECT *, {_TS} AS ts, pd_district AS district FROM incident_reports) WHERE ts IS NOT NULL
"""

CURATED_QUERIES_SQL = f"""
SELECT id, ts, ts IS NOT NULL AS ts_valid, day_of_week, pd_district AS district, address, x, y
FROM (SELECT *, {_TS} AS ts FROM incident_queries)
"""

REPORT_QUARANTINE_SQL = """
SELECT row_no, dates AS raw_dates,
  CASE WHEN dates IS NULL OR trim(dates) = '' THEN 'empty'
       WHEN NOT regexp_full_match(dates, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN 'bad_layout'
       ELSE 'impossible_time' END AS reason
FROM incident_reports
WHERE NOT coalesce(regexp_full_match(dates, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   AND try_strptime(dates, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)
"""
