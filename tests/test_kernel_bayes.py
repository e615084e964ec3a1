"""Binned kernel densities against a sum over every value."""

from __future__ import annotations

import numpy as np
import pytest

from blotter.operators.kernel_sums import LEAST_SPREAD, FrequentDensity, KernelDensity, bandwidth, kernel_densities
from blotter.plans.features import scaled_features
from blotter.plans.kernel_bayes import kernel_naive_bayes


def plain_density(values: np.ndarray, points: np.ndarray) -> np.ndarray:
    n = len(values)
    deviation = values.std(ddof=1) if n > 1 else 0.0
    low, high = np.percentile(values, [25, 75])
    h = 0.9 * (min(deviation, (high - low) / 1.34) or deviation or 1e-3) * n ** -0.2
    return np.exp(-((points[:, None] - values) / h) ** 2 / 2).sum(axis=1) / (n * h * np.sqrt(2 * np.pi))


def test_densities_equal_a_sum_over_all_values(spark):
    rng = np.random.default_rng(4)
    groups = {"wide": rng.normal(3, 2, 700), "two towns": np.append(rng.normal(0, 0.1, 300), rng.normal(9, 0.01, 50)),
              "one place": np.full(5, 2.5), "single": np.array([-1.0]), "mostly one place": np.append(np.zeros(90), [4.0, 5.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("wide", None), ("nothing", None)]
    found = kernel_densities(spark.createDataFrame(rows, "name_ string, v double"), "name_", ["v"])
    assert {g for g, _ in found} == set(groups)
    for g, values in groups.items():
        points = np.sort(np.concatenate([rng.uniform(-12, 20, 900), values[:50]]))
        want, got = plain_density(values, points), found[g, "v"].at(points)
        seen = want > 1e-300
        assert seen.any() and np.allclose(got[seen], want[seen], rtol=1e-6, atol=0) and (got[~seen] < 1.1e-300).all()
        near = want > want.max() * 1e-12
        assert np.allclose(got[near], want[near], rtol=1e-11, atol=0)


def test_many_points_cost_few_sums(monkeypatch):
    rng = np.random.default_rng(5)
    density = KernelDensity(0.5, 40, np.arange(-20, 20) / 32 + 1 / 64, np.eye(1, 12) * rng.random((40, 1)))
    points = np.sort(np.append(rng.uniform(-3, 3, 5000), [-30.0, 17.0, 25.0]))
    want, summed, plain = density.at(points), [], KernelDensity.at
    monkeypatch.setattr(KernelDensity, "at", lambda self, some: summed.append(len(some)) or plain(self, some))
    frequent = FrequentDensity(density)
    for part in (points[::2], points[1::2], points):
        assert np.allclose(frequent.at(part), plain(density, part), rtol=1e-11, atol=1e-300)
    assert np.allclose(frequent.at(points), want, rtol=1e-11, atol=1e-300) and sum(summed) < len(points)


def test_bandwidth_without_spread():
    assert bandwidth(32, 0.0, [1.0, 1.0]) == bandwidth(32, None, [1.0, 1.0]) == pytest.approx(0.9 * LEAST_SPREAD / 2)
    assert bandwidth(32, 2.0, [1.0, 1.0]) == pytest.approx(0.9)


def test_queries_get_the_category_of_the_plain_sums(spark, sf001):
    feats = scaled_features(spark, sf001).toPandas()
    category = spark.read.parquet(sf001 + "/incident_reports.parquet").select("row_no", "category").toPandas().set_index("row_no")["category"]
    known, wanted = feats[feats.source == "report"], feats[feats.source == "query"]
    label = known["id"].map(category)
    classes = sorted(label.unique())
    score = np.zeros((len(wanted), len(classes)))
    for i, c in enumerate(classes):
        score[:, i] = np.log((label == c).mean())
        for d in ("x_s", "y_s", "hour_s"):
            points = wanted[d].to_numpy(dtype=float)
            density = np.log(np.maximum(plain_density(known.loc[label == c, d].dropna().to_numpy(), points), 1e-300))
            score[:, i] += np.where(np.isnan(points), 0, density)
    odds = np.exp(score - score.max(axis=1, keepdims=True))
    got = kernel_naive_bayes(spark, sf001).toPandas().set_index("id").loc[wanted["id"]]
    assert len(got) == len(wanted)
    assert (got["predicted"].to_numpy() == np.array(classes)[score.argmax(axis=1)]).mean() > 0.9999
    assert np.allclose(got["prob"], 1 / odds.sum(axis=1), atol=1e-7)
