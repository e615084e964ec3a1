"""Near-duplicate documents by MinHash bands, odd sketches and a full check of the shingle sets.

1. Every document is reduced to MinHash samples of its set of five-word shingles.  The samples
   form bands, and are folded into an odd sketch: a bitmap that keeps the parity of the number
   of samples falling on each bit.  The bits in which two sketches differ estimate high
   similarities closely.
2. Documents with equal sets share one representative.  Representatives that meet in a band
   form candidate clusters.
3. Inside a cluster, sketches rule out dissimilar pairs, and the remaining ones are compared on
   their full sets.  Clusters are searched outward from one document at a time, so a linked
   group costs a comparison per member, not per pair, and only links of a spanning tree leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import MOST_IDS, documents, drop_documents, stand_in_id
from blotter.llm.components import connected_components
from blotter.llm.rolling import ASCII_LOWER, mix, row_windows, text_chunks
from blotter.operators.broadcast import bounded_broadcast
from blotter.session import cut_lineage

SHINGLE_WORDS = 5
# A pair of similarity 0.80 misses all 38 bands of 6 samples once in 100,000 times.
BANDS, BAND_ROWS = 38, 6
SKETCH_BITS = 512
# Sketches of linked pairs estimate at least this much, five standard deviations below 0.80.
SKETCH_SLACK = 0.15
# Clusters with more shingles are compared in pairs of blocks of this size.
BLOCK_SHINGLES = 1_000_000


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct shingle hashes of each row: first row number, hashes, first hash of each row."""
    for first, data, offsets in text_chunks(texts):
        hashes, begin = row_windows(ASCII_LOWER[data], offsets, width, 11)
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(begin))
        order = np.lexsort((hashes, rows))
        hashes, rows = hashes[order], rows[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
        yield first, hashes[new], np.searchsorted(rows[new], np.arange(len(offsets)))


def min_hashes(hashes: np.ndarray, begin: np.ndarray, samples: int) -> np.ndarray:
    """MinHash samples of every non-empty set, one row each."""
    rng = np.random.default_rng(7)
    out = np.empty((len(begin), samples), np.uint64)
    for k, (shift, factor) in enumerate(zip(rng.integers(0, 2**64, samples, np.uint64),
                                            rng.integers(0, 2**64, samples, np.uint64) | np.uint64(1), strict=True)):
        out[:, k] = np.minimum.reduceat((hashes ^ shift) * factor, begin)
    return out


def odd_sketches(samples: np.ndarray, bits: int = SKETCH_BITS) -> np.ndarray:
    """Parity bitmaps of MinHash samples, one row of packed bytes each."""
    place = (mix(samples + np.arange(samples.shape[1], dtype=np.uint64)) % np.uint64(bits)).astype(np.int64)
    flat = (place + np.arange(len(samples))[:, None] * bits).ravel()
    return np.packbits((np.bincount(flat, minlength=len(samples) * bits) & 1).astype(bool).reshape(-1, bits), axis=1)


def sketch_similarity(one: np.ndarray, others: np.ndarray, samples: int) -> np.ndarray:
    """Similarity estimated from the number of bits in which odd sketches differ."""
    bits = others.shape[1] * 8
    differ = np.bitwise_count(np.bitwise_xor(others, one)).sum(axis=1, dtype=np.int64)
    return 1 + bits / (4 * samples) * np.log(np.maximum(1 - 2 * differ / bits, 1e-9))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, hashes, begin in shingle_sets(batch.column("text")):
            sizes = np.diff(begin)
            full = np.flatnonzero(sizes)
            bands, sketches = np.zeros((len(sizes), BANDS), np.int64), [None] * len(sizes)
            checks = np.zeros((2, len(sizes)), np.int64)
            if len(full):
                samples = min_hashes(hashes, begin[full], BANDS * BAND_ROWS)
                weights = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
                bands[full] = mix((samples * weights).reshape(len(full), BANDS, BAND_ROWS).sum(axis=2)).view(np.int64)
                checks[:, full] = [np.add.reduceat(mix(hashes ^ np.uint64(s)), begin[full]).view(np.int64) for s in (1, 2)]
                for row, sketch in zip(full, odd_sketches(samples), strict=True):
                    sketches[row] = sketch.tobytes()
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(first, len(sizes)), pa.array(sizes, pa.int64()),
                pa.array(checks[0]), pa.array(checks[1]),
                pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), pa.array(bands.ravel())),
                pa.array(sketches, pa.binary())], ["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"])


def signatures(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, set_a and set_b (together the identity of its set),
    the band keys and the odd sketch (null for an empty set)."""
    return docs.select("doc_id", "text").mapInArrow(
        _signatures, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary")


def _linked(sets: list[np.ndarray], sketches: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links of a spanning forest over sets with ``100 * intersection >= percent * union``."""
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    begin = np.cumsum(sizes) - sizes
    marked = np.zeros(codes.max() + 1, bool)
    open_rows = np.arange(len(sets))
    while len(open_rows):
        queue, open_rows = [open_rows[0]], open_rows[1:]
        while queue and len(open_rows):
            one = queue.pop()
            near = ((100 * np.minimum(sizes[open_rows], sizes[one]) >= percent * np.maximum(sizes[open_rows], sizes[one]))
                    & (sketch_similarity(sketches[one], sketches[open_rows], BANDS * BAND_ROWS)
                       >= percent / 100 - SKETCH_SLACK))
            rows = open_rows[near]
            if not len(rows):
                continue
            own = codes[begin[one]:begin[one] + sizes[one]]
            marked[own] = True
            starts = np.cumsum(sizes[rows]) - sizes[rows]
            place = np.arange(sizes[rows].sum()) + np.repeat(begin[rows] - starts, sizes[rows])
            common = np.add.reduceat(marked[codes[place]].astype(np.int64), starts)
            marked[own] = False
            found = rows[100 * common >= percent * (sizes[rows] + sizes[one] - common)]
            yield from ((int(one), int(x)) for x in found)
            queue.extend(found)
            open_rows = np.setdiff1d(open_rows, found, assume_unique=True)


def _cluster_links(percent: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, sketches in _clusters(batches):
            sets = [hashes[begin[i]:begin[i + 1]] for _, hashes, begin in shingle_sets(texts) for i in range(len(begin) - 1)]
            found = list(_linked(sets, sketches, percent))
            if found:
                ends = ids[np.array(found)]
                yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])
    return links


def _clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
    """Ids, texts and sketches of each run of rows with the same cluster and blocks."""
    held: list[pa.RecordBatch] = []
    keys = ("cluster", "block_a", "block_b")

    def whole(parts: list[pa.RecordBatch]):
        table = pa.Table.from_batches(parts)
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(len(table), -1)
        return table["doc_id"].to_numpy(), pa.concat_arrays(table["text"].chunks), sketches

    for batch in batches:
        values = np.stack([batch.column(k).to_numpy() for k in keys])
        cuts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1), batch.num_rows]
        for low, high in zip(cuts, cuts[1:]):
            if low == high:
                continue
            if held and any(held[-1].column(k)[0] != batch.column(k)[low] for k in keys):
                yield whole(held)
                held = []
            held.append(batch.slice(low, high - low))
    if held:
        yield whole(held)


def near_copy_components(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Components of documents linked by ``100 * intersection >= percent * union`` of their shingle sets.

    Returns doc_id, n_shingles, component_id (smallest doc_id reachable) and kept (the document is
    that one), one row per input row.  ``percent`` must be 80 or more, which the bands are made for.
    Null texts and texts without words have no shingles and stay alone.  Rows that repeat a doc_id
    share a component if their texts do.  Rows without a doc_id are not compared and never kept.
    Other columns are ignored.
    """
    if percent < 80:
        raise ValueError("bands are made for similarities of 80 percent or more")
    signed = cut_lineage(signatures(docs), "signatures")
    sets = ["set_a", "set_b", "n_shingles"]
    known = signed.where("doc_id is not null and n_shingles > 0")
    firsts = cut_lineage(known.groupBy(*sets).agg(F.min("doc_id").alias("rep")), "sets")
    reps = known.join(firsts.select(F.col("rep").alias("doc_id"), *sets), ["doc_id", *sets], "left_semi")

    bands = reps.select("doc_id", F.posexplode("bands").alias("band", "band_key"))
    pivots = bands.groupBy("band", "band_key").agg(F.min("doc_id").alias("pivot"), F.count(F.lit(1)).alias("n")).where("n > 1")
    met = bands.join(pivots, ["band", "band_key"]).select(F.col("pivot").alias("a"), F.col("doc_id").alias("b"))
    clusters = connected_components(met).withColumnsRenamed({"node": "doc_id", "component": "cluster"})

    members = cut_lineage(reps.join(clusters, "doc_id").select("doc_id", "cluster", "n_shingles", "sketch", *sets[:2]), "members")
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    placed = (members.join(blocks, "cluster").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("doc_id", "cluster", "sketch", F.least("own", "other").alias("block_a"),
                      F.greatest("own", "other").alias("block_b")))
    keys = ["cluster", "block_a", "block_b"]
    # Only texts of candidates are shuffled.
    texts = docs.select("doc_id", "text").join(bounded_broadcast(members.select("doc_id"), MOST_IDS), "doc_id", "left_semi")
    links = (texts.join(placed, "doc_id").repartition(*keys).sortWithinPartitions(*keys)
             .mapInArrow(_cluster_links(percent), "a long, b long"))
    joined = connected_components(links).withColumnsRenamed({"node": "rep"})

    component = F.coalesce("component", "rep", "doc_id")
    roots = firsts.join(joined, "rep", "left").select(*sets, "rep", "component")
    return (signed.select("doc_id", *sets).join(cut_lineage(roots, "roots"), sets, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))


def drop_near_copies(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``docs`` with one document, the one with the smallest doc_id, of each group of near copies.

    Documents without a doc_id are compared as well, and stay if no other one stands for them.
    """
    text = F.coalesce("text", F.lit(""))
    named = docs.select(stand_in_id(text).alias("doc_id"), "text")
    copies = near_copy_components(named, percent).where("doc_id <> component_id").select("doc_id").distinct()
    ids = bounded_broadcast(cut_lineage(copies, "copies"), MOST_IDS)
    return drop_documents(docs, named.join(ids, "doc_id", "left_semi").select("doc_id", F.xxhash64(text).alias("text_check")), text)


def near_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy components of the whole document table."""
    return near_copy_components(documents(spark, data_dir))
