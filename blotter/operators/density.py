"""Gaussian kernel density on a regular grid.

The product kernel is separable, so the density at grid point (i, j) is
``(1/n) sum_p A[i, p] B[j, p]`` with ``A[i, p] = phi((gx_i - x_p) / hx) / hx`` and ``B`` alike
for y.  Each task turns its batch of points into one matrix product ``A B^T`` (NumPy inside
``mapInPandas``) and emits its partial grid; Spark sums the partial grids per cell.  The
shuffle carries one partial grid per task, independent of how many points a task holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.stats import linear_quantile

# The smallest bandwidth used, for facets whose points do not spread.
MIN_BANDWIDTH = 1e-6
SQRT_2PI = float(np.sqrt(2.0 * np.pi))


def bandwidth_stats(points: DataFrame, facet: str | None = None) -> DataFrame:
    """Per facet: ``n`` and the normal-reference bandwidths ``hx, hy``:
    ``1.06 min(sd, IQR / 1.34) n^(-1/5)`` per axis, floored at 1e-6."""
    keys = [facet] if facet else []
    agg = points.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        *[e for c in ("x", "y") for e in (
            F.stddev_samp(c).alias(f"sd_{c}"),
            (linear_quantile(c, 0.75) - linear_quantile(c, 0.25)).alias(f"iqr_{c}"))])
    out = agg
    for c in ("x", "y"):
        spread = F.least(F.col(f"sd_{c}"), F.col(f"iqr_{c}") / 1.34)
        h = 1.06 * spread * F.pow(F.col("n").cast("double"), F.lit(-0.2))
        out = out.withColumn(f"h{c}", F.greatest(F.coalesce(h, F.lit(MIN_BANDWIDTH)), F.lit(MIN_BANDWIDTH)))
    return out.select(*keys, "n", "hx", "hy")


def grid_axis(lo: float, hi: float, size: int) -> np.ndarray:
    return np.linspace(lo, hi, size) if size > 1 else np.array([lo])


def kde_grid(points: DataFrame, params: dict, gx: np.ndarray, gy: np.ndarray,
             facet: str | None = None) -> DataFrame:
    """Density on the grid ``gx x gy`` per facet value.

    ``params`` maps a facet value (``None`` without facets) to ``(n, hx, hy)``; values not in
    it are skipped.  Returns ``facet_value?, i, j, gx, gy, density`` with ``i, j`` from 1.
    """
    fcol = facet or "_all"
    src = points.select((F.col(facet).cast("string") if facet else F.lit(None).cast("string")).alias(fcol), "x", "y")
    gxs, gys = gx.astype(float), gy.astype(float)
    table = {k: (float(v[0]), float(v[1]), float(v[2])) for k, v in params.items()}

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict = {}
        for pdf in batches:
            for value, grp in pdf.groupby(fcol, dropna=False, sort=False):
                key = None if (isinstance(value, float) and np.isnan(value)) else value
                if key not in table:
                    continue
                n, hx, hy = table[key]
                x = grp["x"].to_numpy(float)
                y = grp["y"].to_numpy(float)
                a = np.exp(-0.5 * ((gxs[:, None] - x[None, :]) / hx) ** 2) / (hx * SQRT_2PI)
                b = np.exp(-0.5 * ((gys[:, None] - y[None, :]) / hy) ** 2) / (hy * SQRT_2PI)
                part = a @ b.T / n
                sums[key] = sums[key] + part if key in sums else part
        for key, grid in sums.items():
            ii, jj = np.meshgrid(np.arange(1, len(gxs) + 1), np.arange(1, len(gys) + 1), indexing="ij")
            yield pd.DataFrame({fcol: key, "i": ii.ravel().astype("int32"), "j": jj.ravel().astype("int32"),
                                "density": grid.ravel()})

    schema = f"{fcol} string, i int, j int, density double"
    sums = src.mapInPandas(partial, schema).groupBy(fcol, "i", "j").agg(F.sum("density").alias("density"))
    gx_arr = F.array(*[F.lit(float(v)) for v in gxs])
    gy_arr = F.array(*[F.lit(float(v)) for v in gys])
    out = sums.select(*([F.col(fcol).alias("facet_value")] if facet else []), "i", "j",
                      F.element_at(gx_arr, F.col("i")).alias("gx"), F.element_at(gy_arr, F.col("j")).alias("gy"),
                      "density")
    return out
