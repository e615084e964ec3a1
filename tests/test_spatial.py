import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from blotter.operators.density import kde_grid
from blotter.operators.medoids import k_medoids
from blotter.plans import spatial as sp
from tests.conftest import assert_matches_sql


def test_density_grid_matches_sql(spark, sf001):
    got = sp.density_grid(spark, sf001)
    assert_matches_sql(got.select("i", "j", "gx", "gy", F.round("density", 3).alias("d")), sf001,
                       "SELECT i, j, gx, gy, round(density, 3) FROM (" + sp.DENSITY_GRID_SQL + ")")


def test_kde_grid_brute_force(spark):
    rng = np.random.default_rng(0)
    pts = rng.normal(0, 1, (200, 2))
    df = spark.createDataFrame([(float(a), float(b), "a" if i % 3 else "b") for i, (a, b) in enumerate(pts)],
                               "x double, y double, f string").repartition(5)
    gx, gy = np.linspace(-2, 2, 7), np.linspace(-1, 1, 5)
    params = {"a": (float(sum(1 for i in range(200) if i % 3)), 0.5, 0.4)}
    got = {(r["facet_value"], r["i"], r["j"]): r["density"] for r in kde_grid(df, params, gx, gy, "f").collect()}
    sel = np.array([i % 3 != 0 for i in range(200)])
    n, hx, hy = params["a"]
    for i, j in itertools.product(range(7), range(5)):
        k = np.exp(-0.5 * ((gx[i] - pts[sel, 0]) / hx) ** 2 - 0.5 * ((gy[j] - pts[sel, 1]) / hy) ** 2)
        want = k.sum() / (n * hx * hy * 2 * math.pi)
        assert abs(got[("a", i + 1, j + 1)] - want) < 1e-12
    assert not any(key[0] == "b" for key in got)


def test_hotspot_bands(spark, sf001):
    bands = sp.density_hotspots(spark, sf001)
    r = bands.agg(F.min("band"), F.max("band"), F.count("*")).first()
    assert r[0] == 1 and r[1] == 10 and r[2] == sp.density_grid(spark, sf001).count()


def test_k_medoids_near_optimal(spark):
    rng = np.random.default_rng(3)
    centres = np.array([[0, 0], [5, 5], [0, 6]])
    pts = np.vstack([c + rng.normal(0, 0.9, (22, 2)) for c in centres])
    pts = np.vstack([pts, np.repeat(pts[:1], 30, axis=0)])
    df = spark.createDataFrame([("g", float(a), float(b)) for a, b in pts], "g string, x double, y double")
    med = k_medoids(df, "g", 3).collect()
    chosen = np.array([[r["x"], r["y"]] for r in med])
    uniq = np.unique(pts, axis=0)
    assert len(np.unique(chosen, axis=0)) == 3
    assert all(any((c == u).all() for u in uniq) for c in chosen)
    d = np.sqrt(((pts[:, None, :] - uniq[None]) ** 2).sum(-1))
    combos = np.array(list(itertools.combinations(range(len(uniq)), 3)))
    best = min(np.minimum(np.minimum(d[:, c[:, 0]], d[:, c[:, 1]]), d[:, c[:, 2]]).mean(0).min()
               for c in np.array_split(combos, 50))
    got = np.sqrt(((pts[:, None, :] - chosen[None]) ** 2).sum(-1)).min(1).mean()
    assert got <= best * 1.02
