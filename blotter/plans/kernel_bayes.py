"""Naive Bayes with kernel densities of place and hour."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.kernel_sums import FrequentDensity, kernel_densities
from blotter.operators.scoring import best_class_udf, spread
from blotter.plans.neighbours import DIMS, scaled_reports_and_queries

LEAST_DENSITY = 1e-300


def kernel_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each query's most likely category and its posterior, from kernel densities of scaled longitude, latitude and hour.

    Null features are left out of a query's score, and a feature that no report of a category has is left out of that category's.
    """
    rep, qry = scaled_reports_and_queries(spark, data_dir)
    shares = {r["category"]: r["count"] for r in rep.groupBy("category").count().collect()}
    classes = sorted(shares, key=str.encode)
    prior = np.log([shares[c] / sum(shares.values()) for c in classes])
    densities = {key: FrequentDensity(d) for key, d in kernel_densities(rep, "category", DIMS).items()}

    def scores(*cols):
        total = np.tile(prior, (len(cols[0]), 1))
        for name, col in zip(DIMS, cols, strict=True):
            # Many queries share an address or an hour, so each value is looked up once.
            values, which = np.unique(col.to_numpy(dtype=float, na_value=np.nan), return_inverse=True)
            known = values[~np.isnan(values)]
            for at, category in enumerate(classes):
                if (category, name) in densities:
                    term = np.zeros(len(values))
                    term[:len(known)] = np.log(np.maximum(densities[category, name].at(known), LEAST_DENSITY))
                    total[:, at] += term[which]
        return total

    best = best_class_udf(scores, classes)
    return spread(qry.select("id", *DIMS)).select("id", best(*[F.col(d) for d in DIMS]).alias("b")).select("id", "b.predicted", "b.prob")
