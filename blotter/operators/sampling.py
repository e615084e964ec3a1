"""Seeded, exact and partition-independent sampling.

Every row gets a pseudo-random key ``xxhash64(seed, id)``; ordering rows by that key is a
uniformly random permutation that depends only on the seed and the ids.  An exact position in
that order is computed without a global window: rows are spread over hash buckets, bucket
sizes are counted (a tiny aggregate), their running offsets are joined back and each row's
position is its bucket offset plus its position inside the bucket.  The only large shuffle
is by (group, bucket), which splits even a group holding a third of all rows into many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import cut_lineage

DRAW_KEY = "draw_key"
DRAW_RANK = "draw_rank"
GROUP_SIZE = "group_size"


def draw_key(seed: int, id_cols: Sequence[str]) -> Column:
    """The pseudo-random ordering key of a row for ``seed``."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in id_cols])


def seeded_rank(df: DataFrame, id_cols: Sequence[str], seed: int,
                group_cols: Sequence[str] = (), buckets: int = 4096) -> DataFrame:
    """Add ``draw_rank`` (1..n within each group, a seeded random order) and ``group_size``.

    ``id_cols`` must identify rows uniquely; ties of the hash are broken by them.
    """
    groups = list(group_cols)
    keyed = df.withColumn(DRAW_KEY, draw_key(seed, id_cols)).withColumn("_bucket", F.pmod(F.col(DRAW_KEY), F.lit(buckets)))
    sizes = keyed.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    by_group = Window.partitionBy(*groups)
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sizes.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
               .withColumn(GROUP_SIZE, F.sum("_cnt").over(by_group))
               .drop("_cnt"))
    within = Window.partitionBy(*groups, "_bucket").orderBy(DRAW_KEY, *id_cols)
    ranked = keyed.join(offsets, [*groups, "_bucket"])
    return (ranked.withColumn(DRAW_RANK, (F.col("_offset") + F.row_number().over(within)).cast("bigint"))
            .drop("_bucket", "_offset"))


def exact_split(df: DataFrame, id_cols: Sequence[str], seed: int, quota: Column,
                group_cols: Sequence[str] = (), label_in: str = "train",
                label_out: str = "holdout", split_col: str = "split") -> DataFrame:
    """Label exactly ``quota`` rows per group (an expression of ``group_size``) as ``label_in``."""
    ranked = seeded_rank(df, id_cols, seed, group_cols)
    return (ranked.withColumn(split_col, F.when(F.col(DRAW_RANK) <= quota, label_in).otherwise(label_out))
            .drop(DRAW_KEY, DRAW_RANK, GROUP_SIZE))


def fold_column(df: DataFrame, id_cols: Sequence[str], seed: int, folds: int,
                fold_col: str = "fold", group_cols: Sequence[str] = ()) -> DataFrame:
    """Assign folds 1..k of near-equal size (differing by at most one) in a seeded random order."""
    ranked = seeded_rank(df, id_cols, seed, group_cols)
    return (ranked.withColumn(fold_col, (F.pmod(F.col(DRAW_RANK) - 1, F.lit(folds)) + 1).cast("int"))
            .drop(DRAW_KEY, DRAW_RANK, GROUP_SIZE))


def reordered(positions: np.ndarray, n: int, seed: int) -> np.ndarray:
    """The positions 0..n-1 in another seeded order, without looking at any other row.

    Positions that are random already stay random under ``a * position + b`` modulo ``n``, which maps them one to one
    if ``a`` and ``n`` have no common factor.  One random order so serves any number of exact splits.
    """
    rng = np.random.default_rng(seed)
    most = min(max(n, 2), (1 << 62) // max(n, 1))  # keeps the product within 64 bits
    factor = int(rng.integers(1, most))
    while math.gcd(factor, n) > 1:
        factor = factor % most + 1
    return (positions * factor + int(rng.integers(0, max(n, 1)))) % max(n, 1)


def bootstrap_draws(df: DataFrame, id_cols: Sequence[str], seed: int, resamples: int = 25) -> DataFrame:
    """Add ``draws``: how often each of ``resamples`` bootstrap resamples draws the row.

    Every resample is exactly n draws with replacement among the n rows.  Independent Poisson counts, a little too low in
    total, come from a hash of the row; the few missing draws then go to rows at random places of a seeded
    order.  Rows with count 0 are the ones to score.  ``id_cols`` must identify rows uniquely.
    """
    ranked = seeded_rank(df, id_cols, seed)
    n = ranked.select(F.max(GROUP_SIZE)).first()[0] or 0
    rate = max(1 - 6 / math.sqrt(max(n, 1)), 0.0)
    chance = np.cumsum([math.exp(-rate) * rate**k / math.factorial(k) for k in range(25)])

    @F.pandas_udf("array<int>")
    def poisson(keys: pd.Series) -> pd.Series:
        mixed = keys.to_numpy().view(np.uint64)[:, None] + np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
        uniform = (mixed >> np.uint64(11)) / 2.0**53
        return pd.Series(list(np.searchsorted(chance, uniform, "right").astype(np.int32)), dtype=object)

    drawn = cut_lineage(ranked.withColumn("draws", poisson(DRAW_KEY)), "draws")
    totals = drawn.agg(*[F.coalesce(F.sum(F.col("draws")[b]), F.lit(0)) for b in range(resamples)]).first()
    if max(totals, default=0) > n:
        raise RuntimeError("too many draws; choose another seed")
    # About 6 times the square root of n draws for each resample.
    missing = df.sparkSession.createDataFrame([(b, n - t) for b, t in enumerate(totals)], "resample int, missing long").where("missing > 0")
    place = F.pmod(F.xxhash64(F.lit(int(seed) + 1), "resample", "draw"), F.lit(max(n, 1))) + 1
    more = (missing.withColumn("draw", F.explode(F.sequence(F.lit(1).cast("long"), "missing"))).withColumn(DRAW_RANK, place)
            .groupBy(DRAW_RANK).agg(F.array(*[F.count_if(F.col("resample") == b).cast("int") for b in range(resamples)]).alias("more")))
    both = F.when(F.col("more").isNull(), F.col("draws")).otherwise(F.zip_with("draws", "more", lambda a, b: a + b))
    return drawn.join(more, DRAW_RANK, "left").select(*df.columns, both.alias("draws"))
