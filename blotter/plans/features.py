"""Per-report features: calendar parts, indicators, treatment dummies and scaled position.

Feature vocabularies and scaling statistics are model-sized (a few hundred names, six
numbers); they are computed by aggregations and the rows are then transformed by narrow
projections, so the reports are never shuffled to build features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.address import address_type
from blotter.functions.calendar import weekday_number, weekend_flag
from blotter.operators.broadcast import bounded_broadcast
from blotter.plans.common import sql_with_ts, with_time
from blotter.sources.tables import queries, reports

INDICATOR_FAMILIES = ["year", "weekday", "hour", "district", "month", "district_year"]


def incident_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts, year-month, Monday-first weekday number, weekend flag and address type."""
    rep = with_time(reports(spark, data_dir))
    return rep.select(
        "row_no", F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"),
        F.col("hour").cast("int"), F.date_format("ts", "yyyy-MM").alias("year_month"),
        weekday_number("day_of_week").alias("weekday_no"), weekend_flag("day_of_week").alias("weekend"),
        address_type("address").alias("address_type"))


def candidate_indicators(df: DataFrame) -> Column:
    """The (up to six) indicator names of a row with time parts and ``pd_district``."""
    d = F.col("pd_district")
    names = [
        F.concat(F.lit("year_"), F.col("year").cast("string")),
        F.concat(F.lit("weekday_"), F.col("day_of_week")),
        F.concat(F.lit("hour_"), F.col("hour").cast("string")),
        F.concat(F.lit("district_"), d),
        F.concat(F.lit("month_"), F.col("month").cast("string")),
        F.concat(F.lit("district_year_"), d, F.lit("_"), F.col("year").cast("string")),
    ]
    return F.filter(F.array(*names), lambda n: n.isNotNull())


def indicator_levels(timed_reports: DataFrame) -> DataFrame:
    """Every indicator name that occurs in reports with a readable time (the vocabulary)."""
    return (timed_reports.where(F.col("year").isNotNull())
            .select(F.explode(candidate_indicators(timed_reports)).alias("feature")).distinct())


def indicator_rows(rows: DataFrame, levels: DataFrame, source: str, id_col: str) -> DataFrame:
    """``(source, id, feature)`` for each candidate indicator of ``rows`` that is a level."""
    exploded = rows.select(F.lit(source).alias("source"), F.col(id_col).alias("id"),
                           F.explode(candidate_indicators(rows)).alias("feature"))
    return exploded.join(bounded_broadcast(levels), "feature", "left_semi").select("source", "id", "feature")


def indicator_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators of year, weekday, hour, district, month and district-year for reports and
    queries, named after their level; levels come from the reports with a readable time."""
    rep = with_time(reports(spark, data_dir))
    qry = with_time(queries(spark, data_dir))
    levels = indicator_levels(rep)
    return indicator_rows(rep, levels, "report", "row_no").unionByName(indicator_rows(qry, levels, "query", "id"))


def treatment_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The neural-net design in long form: x, y and hour, plus weekday and district dummies
    without their first (byte-order) level; zero dummies are not listed."""
    rep = with_time(reports(spark, data_dir)).where(F.col("ts").isNotNull() & F.col("pd_district").isNotNull())
    base = rep.agg(F.min("day_of_week").alias("w"), F.min("pd_district").alias("d")).first()
    if base is None or base["w"] is None:
        return rep.select(F.col("row_no"), F.lit(None).cast("string").alias("feature"),
                          F.lit(None).cast("double").alias("value")).limit(0)
    entries = F.array(
        F.struct(F.lit("x").alias("feature"), F.col("x").alias("value")),
        F.struct(F.lit("y").alias("feature"), F.col("y").alias("value")),
        F.struct(F.lit("hour").alias("feature"), F.col("hour").cast("double").alias("value")),
        F.struct(F.when(F.col("day_of_week") != F.lit(base["w"]), F.concat(F.lit("dow_"), F.col("day_of_week")))
                 .alias("feature"), F.lit(1.0).alias("value")),
        F.struct(F.when(F.col("pd_district") != F.lit(base["d"]), F.concat(F.lit("district_"), F.col("pd_district")))
                 .alias("feature"), F.lit(1.0).alias("value")),
    )
    return (rep.select("row_no", F.explode(entries).alias("e"))
            .where(F.col("e.feature").isNotNull()).select("row_no", "e.feature", "e.value"))


def scaling_stats(rep: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """Mean and sample deviation of x, y and hour over all reports (non-null values)."""
    row = rep.agg(*[agg(c).alias(f"{name}_{c}") for c in ("x", "y", "hour")
                    for name, agg in (("mean", F.avg), ("sd", F.stddev_samp))]).first()
    return {c: (row[f"mean_{c}"], row[f"sd_{c}"]) for c in ("x", "y", "hour")}


def scaled(col: str, stats: dict) -> Column:
    mean, sd = stats[col]
    if mean is None or sd is None or sd == 0 or sd != sd:
        return F.lit(None).cast("double")
    return (F.col(col) - F.lit(mean)) / F.lit(sd)


def scaled_columns(df: DataFrame, stats: dict) -> DataFrame:
    """Add ``x_s, y_s, hour_s`` to timed rows with the given training statistics."""
    return df.withColumns({"x_s": scaled("x", stats), "y_s": scaled("y", stats), "hour_s": scaled("hour", stats)})


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longitude, latitude and hour standardised by the reports' mean and sample deviation,
    applied alike to reports and queries (queries never use their own statistics)."""
    rep = with_time(reports(spark, data_dir))
    stats = scaling_stats(rep)
    qry = with_time(queries(spark, data_dir))
    cols = ["source", "id", "x_s", "y_s", "hour_s"]
    return (scaled_columns(rep.withColumn("source", F.lit("report")).withColumn("id", F.col("row_no")), stats)
            .select(*cols)
            .unionByName(scaled_columns(qry.withColumn("source", F.lit("query")), stats).select(*cols)))


INCIDENT_FEATURES_SQL = sql_with_ts("""
WITH t AS (SELECT row_no, day_of_week, address, {TS} AS ts FROM incident_reports),
a AS (SELECT *, regexp_replace(address, '/$', '') AS a2 FROM t)
SELECT row_no, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day,
  CAST(hour(ts) AS INTEGER) AS hour, strftime(ts, '%Y-%m') AS year_month,
  CAST(list_position(['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'], day_of_week) AS INTEGER) AS weekday_no,
  CASE WHEN day_of_week IN ('Friday', 'Saturday', 'Sunday') THEN 'Weekend' ELSE 'Weekday' END AS weekend,
  CASE WHEN address IS NOT NULL AND len(string_split(a2, '/')) = 2 THEN 'Intersection' ELSE 'Non-Intersection' END AS address_type
FROM a
""")

_CANDIDATES = """
  SELECT '{src}' AS source, {idc} AS id, unnest([
    'year_' || CAST(year(ts) AS VARCHAR), 'weekday_' || day_of_week, 'hour_' || CAST(hour(ts) AS VARCHAR),
    'district_' || pd_district, 'month_' || CAST(month(ts) AS VARCHAR),
    'district_year_' || pd_district || '_' || CAST(year(ts) AS VARCHAR)]) AS feature, ts
  FROM (SELECT *, {{TS}} AS ts FROM {tab})"""

INDICATOR_FEATURES_SQL = sql_with_ts(f"""
WITH r AS ({_CANDIDATES.format(src='report', idc='row_no', tab='incident_reports')}),
q AS ({_CANDIDATES.format(src='query', idc='id', tab='incident_queries')}),
lv AS (SELECT DISTINCT feature FROM r WHERE ts IS NOT NULL AND feature IS NOT NULL)
SELECT source, id, feature FROM r WHERE feature IN (SELECT feature FROM lv)
UNION ALL
SELECT source, id, feature FROM q WHERE feature IN (SELECT feature FROM lv)
""")

TREATMENT_DUMMIES_SQL = sql_with_ts("""
WITH t AS (SELECT row_no, day_of_week, pd_district, x, y, CAST(hour({TS}) AS DOUBLE) AS hour
           FROM incident_reports WHERE pd_district IS NOT NULL),
v AS (SELECT * FROM t WHERE hour IS NOT NULL),
b AS (SELECT min(day_of_week) AS w, min(pd_district) AS d FROM v)
SELECT row_no, 'x' AS feature, x AS value FROM v
UNION ALL SELECT row_no, 'y', y FROM v
UNION ALL SELECT row_no, 'hour', hour FROM v
UNION ALL SELECT row_no, 'dow_' || day_of_week, 1.0 FROM v, b WHERE day_of_week <> b.w
UNION ALL SELECT row_no, 'district_' || pd_district, 1.0 FROM v, b WHERE pd_district <> b.d
""")

SCALED_FEATURES_SQL = sql_with_ts("""
WITH r AS (SELECT row_no AS id, x, y, CAST(hour({TS}) AS DOUBLE) AS hour FROM incident_reports),
q AS (SELECT id, x, y, CAST(hour({TS}) AS DOUBLE) AS hour FROM incident_queries),
s AS (SELECT avg(x) mx, stddev_samp(x) sx, avg(y) my, stddev_samp(y) sy, avg(hour) mh, stddev_samp(hour) sh FROM r),
u AS (SELECT 'report' AS source, * FROM r UNION ALL SELECT 'query', * FROM q)
SELECT source, id, CASE WHEN sx > 0 THEN (x - mx) / sx END AS x_s, CASE WHEN sy > 0 THEN (y - my) / sy END AS y_s,
       CASE WHEN sh > 0 THEN (hour - mh) / sh END AS hour_s
FROM u, s
""")
