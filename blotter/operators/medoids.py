"""k-medoids of planar points per group, over every point.

Points are first reduced to distinct locations with their multiplicity, so a location holding
a third of all rows becomes one weighted point.  Several starts are drawn from all locations, far
ones more likely, and moved towards the medians of their clusters.  The locations next to the
final centres are then compared by their exact cost.  Every step is a pass in which tasks return
sums or their few nearest points; no pairwise table of points is ever formed.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.partials import partial_results
from blotter.session import cut_lineage

STARTS = 16
MOVES = 30
# Locations compared around each centre, and starts that reach the comparison.
NEAREST, FINALISTS = 6, 3


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Distance of every point to centres of any leading shape."""
    return np.sqrt(((points.reshape(-1, *[1] * (centres.ndim - 1), 2) - centres) ** 2).sum(-1))


def _draw(locations: DataFrame, starts: int, chosen: np.ndarray, seed: int) -> np.ndarray:
    """One more location for every start, with odds of weight times distance to those chosen."""
    def race(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        points = batch[["x", "y"]].to_numpy(float)
        odds = np.repeat(batch["w"].to_numpy(float)[:, None], starts, axis=1)
        if chosen.shape[1]:
            odds = odds * _distances(points, chosen).min(axis=-1)
        # The draw of a location depends on its coordinates only, not on how the table is split.
        keys = pd.util.hash_pandas_object(batch[["x", "y"]], index=False).to_numpy(np.uint64)
        mixed = (keys[:, None] ^ np.arange(1, starts + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 2 * seed)) * np.uint64(0xD6E8FEB86659FD93)
        uniform = ((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(11)) / 2.0**53
        with np.errstate(divide="ignore"):
            arrival = -np.log1p(-uniform) / odds
        first = arrival.argmin(axis=0)
        return arrival[first, np.arange(starts)], points[first]

    arrivals, points = zip(*partial_results(locations, race), strict=True)
    return np.stack(points)[np.argmin(arrivals, axis=0), np.arange(starts)]


def _move(locations: DataFrame, centres: np.ndarray, blur: float) -> tuple[np.ndarray, np.ndarray]:
    """Centres one step closer to the medians of their clusters, and the cost before the step."""
    def sums(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        points, w = batch[["x", "y"]].to_numpy(float), batch["w"].to_numpy(float)
        distance = _distances(points, centres)
        pull = (distance == distance.min(axis=-1, keepdims=True)) * w[:, None, None] / np.sqrt(distance**2 + blur**2)
        moved = np.stack([pull.sum(axis=0), *(np.tensordot(points[:, i], pull, axes=(0, 0)) for i in (0, 1))])
        return moved, w @ distance.min(axis=-1)

    moved, cost = (sum(x) for x in zip(*partial_results(locations, sums), strict=True))
    weight = np.maximum(moved[0], 1e-300)
    return np.where((moved[0] > 0)[..., None], np.stack([moved[1] / weight, moved[2] / weight], axis=-1), centres), cost


def _nearest(locations: DataFrame, centres: np.ndarray) -> list[np.ndarray]:
    """The NEAREST locations to each of a few centres."""
    def top(batch: pd.DataFrame) -> list[np.ndarray]:
        points = batch[["x", "y"]].to_numpy(float)
        return [points[np.argsort(d, kind="stable")[:NEAREST]] for d in _distances(points, centres).T]

    found = [np.unique(np.concatenate(parts), axis=0) for parts in zip(*partial_results(locations, top), strict=True)]
    return [p[np.argsort(_distances(p, c[None])[:, 0], kind="stable")[:NEAREST]] for p, c in zip(found, centres, strict=True)]


def _best_set(locations: DataFrame, options: list[np.ndarray]) -> np.ndarray:
    """The set of locations with the least total distance from every point to its nearest member."""
    sets = np.array([s for s in options if len(np.unique(s, axis=0)) == len(s)])

    def cost(batch: pd.DataFrame) -> np.ndarray:
        points, w = batch[["x", "y"]].to_numpy(float), batch["w"].to_numpy(float)
        used, index = np.unique(sets.reshape(-1, 2), axis=0, return_inverse=True)
        distance, index = _distances(points, used), index.reshape(sets.shape[:2])
        return np.array([w @ distance[:, members].min(axis=1) for members in index])

    return sets[np.argmin(sum(partial_results(locations, cost)))]


def k_medoids(df: DataFrame, group: str, k: int = 3, seed: int = 42, starts: int = STARTS) -> DataFrame:
    """``group, medoid_no, x, y``: ``k`` medoids per group of points ``(x, y)`` under Euclidean
    distance, numbered by x then y.  Groups with fewer than ``k`` distinct points are skipped."""
    every = cut_lineage(df.where(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col(group).isNotNull())
                        .groupBy(group, "x", "y").agg(F.count(F.lit(1)).cast("double").alias("w")), "locations")
    rows = []
    for name in sorted(r[0] for r in every.groupBy(group).count().where(F.col("count") >= k).collect()):
        locations = every.where(F.col(group) == name).select("x", "y", "w")
        centres = np.zeros((starts, 0, 2))
        for turn in range(k):
            centres = np.concatenate((centres, _draw(locations, starts, centres, seed + turn)[:, None]), axis=1)
        for turn in range(MOVES):
            # The blur keeps centres from sticking to the location they start on.
            centres, cost = _move(locations, centres, 0.02 * 0.7**turn)
        options = []
        for start in np.argsort(cost)[:FINALISTS]:
            options += [np.array(s) for s in itertools.product(*_nearest(locations, centres[start]))]
        best = _best_set(locations, options)
        rows += [(name, i + 1, float(x), float(y)) for i, (x, y) in enumerate(sorted(map(tuple, best)))]
    return df.sparkSession.createDataFrame(rows, f"{group} string, medoid_no int, x double, y double")


def medoid_cost(df: DataFrame, medoids: DataFrame, group: str) -> DataFrame:
    """Mean distance from each point of a group to its nearest medoid."""
    meds = medoids.groupBy(group).agg(F.collect_list(F.struct("x", "y")).alias("m"))
    near = F.array_min(F.transform("m", lambda p: F.sqrt((F.col("x") - p["x"]) ** 2 + (F.col("y") - p["y"]) ** 2)))
    return df.join(F.broadcast(meds), group).groupBy(group).agg(F.avg(near).alias("cost"))
