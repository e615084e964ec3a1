"""One-dimensional Gaussian kernel densities per group, from binned moments instead of single values.

Values are binned 16 to a bandwidth h, and a bin keeps its first 12 moments.  With a the distance of a point and b that of a value from the
bin's centre, in bandwidths, the kernel is exp(-a^2/2) exp(-b^2/2) exp(ab), and the moments are those of the series of exp(ab).  As
|b| <= 1/32, twelve terms leave a relative error below 1e-15 for points up to 8 bandwidths away and below 1e-6 wherever a density
of 1e-300 or more can come from.  The tables grow with the range of the values in bandwidths, not with their number.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 16
MOMENTS = 12
# Kernels further away than this many bandwidths are 0 in double precision.
REACH = 39
LEAST_SPREAD = 1e-3
AT_ONCE = 512
# Terms of the Chebyshev series of a density within one bin; a kernel at the edge of its reach leaves an error below 1e-13 of it.
TERMS = 14
_ANGLES = np.pi * (np.arange(TERMS)[::-1] + 0.5) / TERMS
NODES = np.cos(_ANGLES)
TO_SERIES = np.cos(np.outer(np.arange(TERMS), _ANGLES)) * np.where(np.arange(TERMS) == 0, 1, 2)[:, None] / TERMS


@dataclass(frozen=True)
class KernelDensity:
    """Density of one value column in one group: ``centres`` ascend; ``moments`` has a row for each of them."""

    width: float
    count: int
    centres: np.ndarray
    moments: np.ndarray

    def at(self, points: np.ndarray) -> np.ndarray:
        """Density at ascending ``points``."""
        found = np.zeros(len(points))
        for first in range(0, len(points), AT_ONCE):
            some = points[first:first + AT_ONCE]
            low, high = np.searchsorted(self.centres, (some[0] - REACH * self.width, some[-1] + REACH * self.width))
            away = (some[:, None] - self.centres[low:high]) / self.width
            series = np.zeros_like(away)
            for moment in self.moments[low:high, ::-1].T:
                series = series * away + moment
            found[first:first + AT_ONCE] = (series * np.exp(-away * away / 2)).sum(axis=1)
        return found / (self.count * self.width * math.sqrt(2 * math.pi))


class FrequentDensity:
    """A density for any number of points.

    A bin that was asked for ``TERMS`` times gets a series of its own, so that further points in it cost a few
    multiplications instead of a sum over all bins in reach.
    """

    def __init__(self, density: KernelDensity) -> None:
        self.density = density
        self.bins = np.zeros(0)
        self.asked = np.zeros(0, np.int64)
        self.series = np.zeros((TERMS, 0))

    def _rows(self, bins: np.ndarray) -> np.ndarray:
        """Where the given bins are filed; new ones are added without a series."""
        known = np.union1d(self.bins, bins)
        if len(known) > len(self.bins):
            old = np.searchsorted(known, self.bins)
            asked, series = np.zeros(len(known), np.int64), np.full((TERMS, len(known)), np.nan)
            asked[old], series[:, old] = self.asked, self.series
            self.bins, self.asked, self.series = known, asked, series
        return np.searchsorted(known, bins)

    def at(self, points: np.ndarray) -> np.ndarray:
        """Density at ascending ``points``."""
        place = points / self.density.width * BINS
        bins, which, count = np.unique(np.floor(place), return_inverse=True, return_counts=True)
        rows = self._rows(bins)
        self.asked[rows] += count
        due = rows[(self.asked[rows] >= TERMS) & np.isnan(self.series[0, rows])]
        if len(due):
            nodes = (self.bins[due, None] + (NODES + 1) / 2) * (self.density.width / BINS)
            self.series[:, due] = TO_SERIES @ self.density.at(nodes.ravel()).reshape(-1, TERMS).T
        row = rows[which]
        quick = ~np.isnan(self.series[0, row])
        out = np.empty(len(points))
        out[~quick] = self.density.at(points[~quick])
        out[quick] = np.polynomial.chebyshev.chebval(2 * (place - bins[which])[quick] - 1, self.series[:, row[quick]], tensor=False)
        return out


def bandwidth(count: int, deviation: float | None, quartiles: Sequence[float]) -> float:
    """0.9 * spread * count^(-1/5), where the spread is the lesser of the deviation and the quartile range / 1.34.

    A spread of 0 is replaced by the deviation, and if that is 0 or undefined by LEAST_SPREAD.
    """
    deviation = deviation or 0.0
    spread = min(deviation, (quartiles[1] - quartiles[0]) / 1.34) or deviation or LEAST_SPREAD
    return 0.9 * spread * count ** -0.2


def kernel_densities(df: DataFrame, group: str, columns: Sequence[str]) -> dict[tuple[str, str], KernelDensity]:
    """The density of every column in every group with a non-null value, by (group, column)."""
    stats = df.groupBy(group).agg(*[e for c in columns for e in (
        F.count(c).alias(f"n_{c}"), F.stddev_samp(c).alias(f"s_{c}"), F.percentile(c, F.array(F.lit(0.25), F.lit(0.75))).alias(f"q_{c}"))])
    widths = {(r[group], c): (bandwidth(r[f"n_{c}"], r[f"s_{c}"], r[f"q_{c}"]), r[f"n_{c}"])
              for r in stats.collect() for c in columns if r[f"n_{c}"]}
    if not widths:
        return {}
    known = df.sparkSession.createDataFrame([(g, c, w) for (g, c), (w, _) in widths.items()], f"{group} string, name string, width double")
    values = df.select(group, F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in columns])).alias("v"))
    values = values.select(group, "v.*").where("value IS NOT NULL").join(F.broadcast(known), [group, "name"])
    binned = values.withColumn("bin", F.floor(F.col("value") / F.col("width") * BINS))
    off = F.col("value") / F.col("width") - (F.col("bin") + 0.5) / BINS
    terms = binned.withColumn("off", off).withColumn("weight", F.exp(-F.col("off") * F.col("off") / 2))
    summed = terms.groupBy(group, "name", "bin").agg(
        *[F.sum(F.col("weight") * F.pow("off", F.lit(k)) / math.factorial(k)).alias(f"m{k}") for k in range(MOMENTS)]).toPandas()
    out = {}
    for key, part in summed.sort_values("bin").groupby([group, "name"]):
        width, count = widths[key]
        out[key] = KernelDensity(width, count, (part["bin"].to_numpy() + 0.5) * (width / BINS), part[[f"m{k}" for k in range(MOMENTS)]].to_numpy())
    return out
