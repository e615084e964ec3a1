import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from blotter.operators.sampling import seeded_rank
from blotter.plans import day_buckets as db
from blotter.plans import features as fe


def _prior_loss(spark, data_dir):
    rep = spark.read.parquet(data_dir + "/incident_reports.parquet").toPandas()
    shares = rep["category"].value_counts(normalize=True)
    truth = spark.read.parquet(data_dir + "/query_truth.parquet").toPandas()
    return float(np.mean([-math.log(max(shares.get(c, 0.0), 1e-15)) for c in truth["category"]])), truth


def _check_laws(spark, data_dir, long_probs):
    pdf = long_probs.toPandas()
    sums = pdf.groupby("id")["prob"].sum()
    assert (abs(sums - 1) < 1e-9).all()
    n_queries = spark.read.parquet(data_dir + "/incident_queries.parquet").count()
    assert len(sums) == n_queries and (pdf.groupby("id").size() == 39).all()
    prior, truth = _prior_loss(spark, data_dir)
    m = truth.merge(pdf, on=["id", "category"])
    loss = float(np.mean(-np.log(np.clip(m["prob"], 1e-15, None))))
    assert loss < prior


def test_naive_bayes_day_buckets_matches_numpy(spark, sf001):
    train = db.dominant_category(spark, sf001).toPandas()
    got = db.naive_bayes_day_buckets(spark, sf001).toPandas().set_index("id")
    q = db.bucket_features(spark.read.parquet(sf001 + "/incident_queries.parquet")).select(
        "id", *db.BUCKET_FEATURES).toPandas()
    classes = sorted(train["category"].unique())
    prior = train["category"].value_counts(normalize=True)
    for _, row in q.iterrows():
        scores = []
        for c in classes:
            s = prior[c]
            rows_c = train[train["category"] == c]
            for f in db.BUCKET_FEATURES:
                v = row[f]
                if v is None or (isinstance(v, float) and math.isnan(v)):
                    continue
                p = (rows_c[f].astype(str) == str(v if not isinstance(v, float) else int(v))).mean()
                s *= p if p > 0 else 0.001
            scores.append(s)
        scores = np.array(scores)
        best = classes[int(np.argmax(scores))]
        assert got.loc[row["id"], "predicted"] == best
        assert abs(got.loc[row["id"], "prob"] - scores.max() / scores.sum()) < 1e-9


def _dense_indicators(spark, data_dir):
    rows = fe.indicator_features(spark, data_dir).toPandas()
    names = sorted(rows.loc[rows["source"] == "report", "feature"].unique())
    return rows, names


def test_bucket_winners_are_counted_once(spark, sf001, monkeypatch):
    def rank(winners, *args):
        # The split reads its input several times, so this must not lead back to the reports.
        assert not [f for f in winners.inputFiles() if "incident_reports" in f]
        return seeded_rank(winners, *args)

    monkeypatch.setattr(db, "seeded_rank", rank)
    assert db.naive_bayes_holdout_accuracy(spark, sf001).first()["n_holdout"] > 0
