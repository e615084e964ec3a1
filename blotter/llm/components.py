"""Connected components of a link table, as a short series of joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import cut_lineage


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Smallest node reachable from every linked node: columns ``node`` and ``component``.

    Each round hangs the larger neighbours of a node on its smallest neighbour, then hangs every node
    on its smallest smaller neighbour, until only stars remain.  The number of rounds grows with the
    logarithm of the longest chain.  Every round is written to the shared checkpoint folder, so
    a lost executor costs no earlier round.  Links with a null end and links from a node to
    itself are ignored.
    """
    pairs = links.select(F.least(left, right).alias("low"), F.greatest(left, right).alias("high"))
    stars = cut_lineage(pairs.where(F.col("low") < F.col("high")).distinct(), "components")
    before = None
    while (now := _state(stars)) != before:
        before = now
        stars = cut_lineage(_hang_smaller(_hang_larger(stars)), "components")
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(roots)


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(low, high))")).first())


def _hang_larger(stars: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node next to it."""
    both = stars.unionAll(stars.select(F.col("high").alias("low"), F.col("low").alias("high")))
    smallest = both.groupBy("low").agg(F.least(F.min("high"), F.first("low")).alias("root"))
    return (both.where(F.col("high") > F.col("low")).join(smallest, "low")
            .select(F.col("root").alias("low"), "high").distinct())


def _hang_smaller(stars: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = stars.groupBy("high").agg(F.min("low").alias("root"))
    moved = (stars.join(smallest, "high").where(F.col("low") > F.col("root"))
             .select(F.col("root").alias("low"), F.col("low").alias("high")))
    return moved.unionAll(smallest.select(F.col("root").alias("low"), "high")).distinct()
