"""A Merkle manifest of a document collection: one root digest that vouches for every row.

Each document is a leaf.  The leaves of a source, in order of doc_id, are hashed in runs of 16 until one digest,
the source's subroot, remains; the subroots are hashed likewise into the root.  Whoever holds the root can
check a single document from its own row and the digests of its siblings, without the rest.

A level is one equijoin of the nodes with themselves: the node in slot 0 of each run computes the places of its
siblings, fetches their digests and emits the parent.  Joins are keyed by place, so a source that holds most
rows is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.common import ascii_lower, documents
from blotter.session import cut_lineage

WIDTH = 16
DIGEST_BYTES = 32
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def hex_text(digests: Column) -> Column:
    """Binary digests as lowercase hexadecimal text."""
    return F.lower(F.hex(digests))


def combined(digests: Column) -> Column:
    """Digest of a run of digests, which are hashed as hexadecimal text."""
    return F.unhex(F.sha2(hex_text(digests), 256))


def leaf_digest(**changed: Column) -> Column:
    """Digest of a document row; ``changed`` replaces the value of a field.

    Every value is preceded by its length in bytes and null is a dash, so different rows never hash the same text.
    """
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.unhex(F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256))


def numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add the place (from 0) of each row in its group, the group's size and ``tree``, a number that sorts like the groups.

    Rows are sorted by ranges over all tasks; a place is the row's offset in its task plus the rows of its
    group in earlier tasks, so no task needs a whole group.
    """
    placed = cut_lineage(rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
                         .withColumn("at", F.monotonically_increasing_id()), "manifest-order")
    placed = placed.withColumn("part", F.shiftright("at", 33))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy(*group, "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).select(
        *[F.col(g).alias(f"run_{g}") for g in group], F.col("part").alias("run_part"), F.min("first").over(whole).alias("tree"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    same = F.col("part") == F.col("run_part")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"run_{g}"))
    return placed.join(runs, same).select(*rows.columns, "tree", (F.col("at") + F.col("shift")).alias("place"), "size")


def _next_level(nodes: DataFrame, width: int) -> DataFrame:
    """The parents of ``nodes``: tree, place, size and ``run``, the digests of their children.

    The node in slot 0 of each run computes the places of its siblings, fetches their digests and emits the parent.
    """
    places = F.sequence("place", F.least(F.col("place") + F.lit(width - 1), F.col("size") - 1))
    wanted = nodes.where(F.col("place") % width == 0).select("tree", "place", "size", F.explode(places).alias("sibling"))
    met = wanted.join(nodes.select("tree", F.col("place").alias("sibling"), "digest"), ["tree", "sibling"])
    runs = met.groupBy("tree", "place", "size").agg(F.array_sort(F.collect_list(F.struct("sibling", "digest"))).alias("run"))
    return runs.select("tree", _parent(width).alias("place"), F.ceil(F.col("size") / width).alias("size"),
                       F.aggregate("run", F.lit(b""), lambda done, node: F.concat(done, node["digest"])).alias("run"))


def _parent(width: int) -> Column:
    return F.expr(f"place div {width}")


def _climb(nodes: DataFrame, width: int) -> tuple[list[DataFrame], DataFrame]:
    """The levels of all trees above their leaves, and what remains of each tree: tree and digest."""
    largest = nodes.agg(F.max("size")).first()[0] or 0
    levels, remains = [], nodes.where("size = 1").select("tree", "digest")
    while largest > 1:
        levels.append(cut_lineage(_next_level(nodes.where("size > 1"), width), "manifest-level"))
        nodes = levels[-1].select("tree", "place", "size", combined(F.col("run")).alias("digest"))
        remains = remains.unionAll(nodes.where("size = 1").select("tree", "digest"))
        largest = -(-largest // width)
    return levels, cut_lineage(remains, "manifest-tops")


def _with_paths(nodes: DataFrame, above: DataFrame | None, tops: DataFrame, width: int) -> DataFrame:
    """Add path and subroot to ``nodes``: those of a tree's top from ``tops``, all others from their parents ``above``."""
    known = nodes.where("size = 1").join(tops, "tree").select(*nodes.columns, "path", "subroot")
    if above is None:
        return known
    begin = F.col("place") % width * DIGEST_BYTES
    siblings = F.struct(F.substring("run_above", F.lit(1), begin).alias("before"),
                        F.substring("run_above", begin + (DIGEST_BYTES + 1), F.lit(width * DIGEST_BYTES)).alias("after"))
    parents = above.select("tree", F.col("place").alias("parent"), F.col("run").alias("run_above"), F.col("path").alias("rest"), "subroot")
    lower = nodes.where("size > 1").withColumn("parent", _parent(width)).join(parents, ["tree", "parent"])
    return known.unionAll(lower.select(*nodes.columns, F.concat(F.array(siblings), "rest").alias("path"), "subroot"))


def _descend(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame, width: int) -> DataFrame:
    """``leaves`` with path and subroot; ``tops`` holds those of every tree's top."""
    above = None
    for level in reversed(levels):
        above = _with_paths(level, above, tops, width)
    return _with_paths(leaves, above, tops, width)


def manifest(leaves: DataFrame, width: int = WIDTH) -> DataFrame:
    """``leaves`` (doc_id, source, leaf and any others but tree, place and size) with its place in the manifest.

    Adds subroot and root (binary digests) and path: for every level from the leaf to the root the digests
    ``before`` and ``after`` the node in its run.  Null sources form a source of their own, which comes first; null
    ids come first in their source, and rows that repeat an id are ordered by their digest.  An empty table has no rows and no root.
    """
    leaves = numbered(cut_lineage(leaves, "manifest-leaves"), ["source"], ["doc_id", "leaf"])
    levels, subroots = _climb(leaves.select("tree", "place", "size", F.col("leaf").alias("digest")), width)
    sources = numbered(subroots.select(F.col("tree").alias("source_tree"), "digest"), [], ["source_tree"])
    upper_levels, top = _climb(sources.select("tree", "place", "size", "digest"), width)
    root = top.first()
    start = top.select("tree", F.expr("cast(array() as array<struct<before: binary, after: binary>>)").alias("path"),
                       F.lit(None).cast("binary").alias("subroot"))
    tops = cut_lineage(_descend(sources, upper_levels, start, width).select(
        F.col("source_tree").alias("tree"), "path", F.col("digest").alias("subroot")), "manifest-sources")
    return (_descend(leaves, levels, tops, width).drop("tree", "place", "size")
            .withColumn("root", F.lit(bytes(root["digest"]) if root else None).cast("binary")))


def proof_digest(path: Column) -> Column:
    """One digest of all siblings on a path."""
    return combined(F.aggregate(path, F.lit(b""), lambda done, run: F.concat(done, run["before"], run["after"])))


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings; it equals the manifest's only if the row is unchanged."""
    return F.aggregate(path, leaf, lambda node, run: combined(F.concat(run["before"], node, run["after"])))


def tamper_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest of the whole document table and check every row against it after a trial change:
    about a fifth of the rows, drawn by a checksum of doc_id, have the capital letters A-Z of their text lowered.

    Digests are lowercase hexadecimal text.  ``verified`` is false exactly where a changed row is found out.
    """
    drawn = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaves = documents(spark, data_dir).select(
        "doc_id", "source", leaf_digest().alias("leaf"), F.when(drawn, leaf_digest(text=ascii_lower(F.col("text")))).alias("changed"))
    folded = folded_root(F.coalesce("changed", "leaf"), F.col("path"))
    rows = manifest(leaves).withColumns({"proof_sha256": proof_digest(F.col("path")), "folded_root": folded})
    return rows.select("doc_id", *[hex_text(F.col(c)).alias(c) for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")],
                       (F.col("folded_root") == F.col("root")).alias("verified"))
