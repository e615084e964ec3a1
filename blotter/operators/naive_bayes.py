"""Categorical naive Bayes.

Fitting is two small aggregations (class counts, and counts per class, feature and value);
the model -- classes times distinct feature values -- is read to the driver.  Scoring is a
narrow, Arrow-batched pandas UDF holding the per-class log probabilities of every value, so
no join or shuffle touches the scored rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.scoring import best_class_udf, spread

ZERO_PROB_FLOOR = 0.001


@dataclass
class CategoricalNaiveBayesModel:
    classes: list[str]
    log_prior: list[float]
    # feature -> value text -> per-class log P(value | class)
    log_cond: dict[str, dict[str, list[float]]]

    def transform(self, df: DataFrame, predicted: str = "predicted", prob: str = "prob") -> DataFrame:
        """Add the most likely class and its posterior; null features and unseen values add
        nothing to a row's scores."""
        features = list(self.log_cond)
        prior = np.array(self.log_prior)
        tables = [self.log_cond[f] for f in features]

        def scores(*cols):
            out = np.tile(prior, (len(cols[0]), 1))
            for table, col in zip(tables, cols):
                for r, v in enumerate(col):
                    logs = table.get(v) if v is not None else None
                    if logs is not None:
                        out[r] += logs
            return out

        best = best_class_udf(scores, self.classes)
        args = [F.col(f).cast("string") for f in features]
        return (spread(df).withColumn("_b", best(*args))
                .withColumn(predicted, F.col("_b.predicted")).withColumn(prob, F.col("_b.prob")).drop("_b"))


class CategoricalNaiveBayes:
    """Priors are class shares; ``P(f = v | c)`` is the share of class ``c`` rows with value
    ``v``, a zero share replaced by 0.001.  Classes are the labels present in training."""

    def __init__(self, label: str, features: Sequence[str]):
        self.label = label
        self.features = list(features)

    def fit(self, df: DataFrame) -> CategoricalNaiveBayesModel:
        """One aggregation: counts per (class, feature, value), nulls included, so the class
        sizes are the counts summed over any one feature's values."""
        long = df.select(self.label, F.explode(F.array(*[
            F.struct(F.lit(f).alias("f"), F.col(f).cast("string").alias("v")) for f in self.features
        ])).alias("p")).select(self.label, "p.f", "p.v")
        counts = long.groupBy(self.label, "f", "v").count().collect()
        first = self.features[0]
        class_rows: dict[str, int] = {}
        table: dict[str, dict[str, dict[str, int]]] = {f: {} for f in self.features}
        for r in counts:
            if r["f"] == first:
                class_rows[r[self.label]] = class_rows.get(r[self.label], 0) + r["count"]
            if r["v"] is not None:
                table[r["f"]].setdefault(r["v"], {})[r[self.label]] = r["count"]
        classes = sorted(class_rows)
        total = sum(class_rows.values())
        log_cond = {
            f: {v: [math.log((per.get(c, 0) / class_rows[c]) or ZERO_PROB_FLOOR) for c in classes]
                for v, per in values.items()}
            for f, values in table.items()
        }
        return CategoricalNaiveBayesModel(classes, [math.log(class_rows[c] / total) for c in classes], log_cond)
