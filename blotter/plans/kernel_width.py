"""Range of radial-kernel widths from quantiles of inverse squared distances between reports.

Forming every pair of reports is quadratic, so the distribution over all pairs is estimated
from random pairs: for each of ``m`` pairings, two independent seeded permutations of the
reports are aligned position by position.  With at least ``target_pairs`` pairs the sample
quantile's rank error is far inside 0.01 (its standard deviation is below 0.5 / sqrt(pairs)).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.sampling import DRAW_RANK, seeded_rank
from blotter.plans.neighbours import DIMS, scaled_reports_and_queries

LEVELS = [0.1, 0.5, 0.9]


def rbf_width_estimate(spark: SparkSession, data_dir: str, seed: int = 42,
                       target_pairs: int = 200_000) -> DataFrame:
    """Quantiles 0.1, 0.5 and 0.9 of ``1 / |a - b|^2`` over pairs of distinct reports with
    non-zero distance, in scaled longitude, latitude and hour."""
    rep, _ = scaled_reports_and_queries(spark, data_dir)
    ok = F.col("x_s").isNotNull() & F.col("y_s").isNotNull() & F.col("hour_s").isNotNull()
    pts = rep.where(ok).select("row_no", *DIMS)
    n = pts.count()
    if n < 2:
        return spark.createDataFrame([(lv, None) for lv in LEVELS], "level double, value double")
    pairings = max(1, math.ceil(target_pairs / n))
    copies = pts.withColumn("pairing", F.explode(F.sequence(F.lit(0), F.lit(pairings - 1))))
    a = seeded_rank(copies, ["pairing", "row_no"], seed, ["pairing"]).select(
        "pairing", DRAW_RANK, *[F.col(c).alias(f"a_{c}") for c in ["row_no", *DIMS]])
    b = seeded_rank(copies, ["pairing", "row_no"], seed + 1, ["pairing"]).select(
        "pairing", DRAW_RANK, *[F.col(c).alias(f"b_{c}") for c in ["row_no", *DIMS]])
    d2 = sum(((F.col(f"a_{c}") - F.col(f"b_{c}")) ** 2 for c in DIMS), F.lit(0.0))
    pairs = (a.join(b, ["pairing", DRAW_RANK]).where(F.col("a_row_no") != F.col("b_row_no"))
             .select(d2.alias("d2")).where(F.col("d2") > 0).select((1.0 / F.col("d2")).alias("v")))
    q = pairs.agg(F.percentile_approx("v", LEVELS, 10_000).alias("q")).first()["q"]
    return spark.createDataFrame([(lv, float(v)) for lv, v in zip(LEVELS, q)], "level double, value double")
