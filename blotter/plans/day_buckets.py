"""Day-bucket counts, their dominant categories and the categorical naive Bayes built on them.

A day bucket is (district, part of day, month, day decade).  Reports are counted per category
and calendar day inside each bucket; the bucket's winner is the category with the busiest
single day.  The winners train a categorical naive Bayes model that scores every query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.calendar import day_decade, day_part
from blotter.operators.naive_bayes import CategoricalNaiveBayes
from blotter.operators.metrics import accuracy_kappa
from blotter.operators.sampling import seeded_rank
from blotter.plans.common import sql_with_ts, with_time
from blotter.session import cut_lineage
from blotter.sources.tables import queries, reports

BUCKET_FEATURES = ["district", "day_part", "month", "day_decade"]


def bucket_features(df: DataFrame) -> DataFrame:
    """Add the bucket features of rows carrying ``dates`` and ``pd_district``."""
    return (with_time(df)
            .withColumns({"district": F.col("pd_district"), "day_part": day_part("hour"),
                          "day_decade": day_decade("day"), "date": F.to_date("ts")}))


def daily_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per category, district, part of day, month, day decade and calendar date."""
    rep = bucket_features(reports(spark, data_dir).where(F.col("pd_district").isNotNull()))
    return (rep.where(F.col("ts").isNotNull())
            .groupBy("category", "district", "day_part", "month", "day_decade", "date")
            .agg(F.count(F.lit(1)).alias("n")))


def dominant_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day bucket, the category with the largest single-day count (ties by name)."""
    return dominant_of(daily_bucket_counts(spark, data_dir))


def dominant_of(daily: DataFrame) -> DataFrame:
    """Winner per bucket of daily counts: largest ``n``, ties to the first category name.

    ``min_by`` over the key (-n, category) is an ordinary hash aggregate with map-side
    partial results, so a crowded bucket adds no skew."""
    key = F.struct(F.negative("n").alias("neg_n"), F.col("category"))
    return (daily.groupBy("district", "day_part", "month", "day_decade")
            .agg(F.min_by(F.struct("category", "n"), key).alias("w"))
            .select("district", "day_part", "month", "day_decade", "w.category", "w.n"))


def _query_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return bucket_features(queries(spark, data_dir)).select("id", *BUCKET_FEATURES)


def naive_bayes_day_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit categorical naive Bayes on the bucket winners and predict a category for every
    query from its own district, part of day, month and day decade."""
    model = CategoricalNaiveBayes("category", BUCKET_FEATURES).fit(dominant_category(spark, data_dir))
    return model.transform(_query_buckets(spark, data_dir)).select("id", "predicted", "prob")


def naive_bayes_holdout_accuracy(spark: SparkSession, data_dir: str, seed: int = 42,
                                 fraction: float = 0.8) -> DataFrame:
    """Accuracy and kappa of the day-bucket classifier on a seeded fifth of each category's
    bucket winners, fitted on the other ``ceil(0.8 n_c)`` winners of each category."""
    # The split reads the winners several times; there is one per bucket, so they are written down instead of counted anew.
    winners = cut_lineage(dominant_category(spark, data_dir), "bucket-winners")
    ranked = seeded_rank(winners, BUCKET_FEATURES, seed, ["category"])
    ranked = ranked.withColumn("is_train", F.col("draw_rank") <= F.ceil(F.col("group_size") * F.lit(fraction)))
    ranked = cut_lineage(ranked)
    model = CategoricalNaiveBayes("category", BUCKET_FEATURES).fit(ranked.where("is_train"))
    scored = model.transform(ranked.where(~F.col("is_train")))
    metrics = accuracy_kappa(scored, "category", "predicted")
    return metrics.select(F.col("n").alias("n_holdout"), "accuracy", "kappa")


DAILY_BUCKET_COUNTS_SQL = sql_with_ts("""
WITH t AS (SELECT category, pd_district AS district, {TS} AS ts FROM incident_reports WHERE pd_district IS NOT NULL),
v AS (SELECT category, district,
        CASE WHEN hour(ts) <= 4 THEN 'NIGHT' WHEN hour(ts) <= 8 THEN 'PRE-JOB' WHEN hour(ts) <= 12 THEN 'MORNING'
             WHEN hour(ts) <= 17 THEN 'AFTERNOON' ELSE 'EVENING' END AS day_part,
        CAST(month(ts) AS INTEGER) AS month, CAST(floor(day(ts) / 10) AS INTEGER) AS day_decade, CAST(ts AS DATE) AS date
      FROM t WHERE ts IS NOT NULL)
SELECT category, district, day_part, month, day_decade, date, count(*) AS n FROM v GROUP BY ALL
""")

DOMINANT_CATEGORY_SQL = DAILY_BUCKET_COUNTS_SQL.replace(
    "SELECT category, district, day_part, month, day_decade, date, count(*) AS n FROM v GROUP BY ALL",
    """, d AS (SELECT category, district, day_part, month, day_decade, date, count(*) AS n FROM v GROUP BY ALL)
SELECT district, day_part, month, day_decade, category, n FROM (
  SELECT *, row_number() OVER (PARTITION BY district, day_part, month, day_decade
                               ORDER BY n DESC, category) AS r FROM d) WHERE r = 1""")
