"""Shuffle very many small records as blocks: where in which document a hash occurs.

A task packs the postings of each bucket of hashes into one row of three number arrays, which takes
a third of the space and a small part of the time of a row per posting.  Buckets are numbered so
that each holds about the same number of postings at any size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of text per bucket; about a million postings.
BUCKET_TEXT = 16 << 20
BLOCK_SCHEMA = "bucket int, known boolean, postings binary"
VALUES_SCHEMA = "bucket int, found binary"


def bucket_count(docs: DataFrame) -> int:
    """Number of buckets that suits the amount of text in ``docs``."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return int(min(total // BUCKET_TEXT + 1, 1 << 20))


def pack(keys: np.ndarray, docs: np.ndarray, places: np.ndarray) -> bytes:
    return keys.astype("<u8").tobytes() + docs.astype("<i8").tobytes() + places.astype("<i4").tobytes()


def unpack(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n = len(block) // 20
    return (np.frombuffer(block, "<u8", n), np.frombuffer(block, "<i8", n, 8 * n), np.frombuffer(block, "<i4", n, 16 * n))


def blocks(hashes: np.ndarray, docs: np.ndarray, places: np.ndarray, buckets: int,
           first_is_known: bool) -> pa.RecordBatch:
    """Blocks of one task's postings.

    Of postings with the same hash only the first (smallest document, then place) travels to the
    bucket, so a hash that a third of all documents hold costs its bucket one posting per task.
    What the task already knows, that the later ones (or all, if ``first_is_known``) have an
    equal, travels to buckets of their documents as ``known``.
    """
    order = np.lexsort((places, docs, hashes))
    later = np.zeros(len(order), bool)
    later[1:] = hashes[order][1:] == hashes[order][:-1]
    known = later.copy()
    if first_is_known:
        known[:-1] |= later[1:]
    rows = []
    for chosen, is_known in ((np.sort(order[~later]), False), (np.sort(order[known]), True)):
        bucket = ((docs[chosen] if is_known else hashes[chosen] >> np.uint64(20)).astype(np.uint64) % np.uint64(buckets)).astype(np.int32)
        by_bucket = np.argsort(bucket, kind="stable")
        chosen, bucket = chosen[by_bucket], bucket[by_bucket]
        cuts = np.flatnonzero(np.diff(bucket)) + 1
        for part in np.split(np.arange(len(bucket)), cuts) if len(bucket) else []:
            at = chosen[part]
            rows.append((int(bucket[part[0]]), is_known, pack(hashes[at], docs[at], places[at])))
    columns = list(zip(*rows, strict=True)) or [(), (), ()]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.bool_()), pa.array(columns[2], pa.binary())],
        ["bucket", "known", "postings"])


def repeated_places(dealt: DataFrame, buckets: int, keep_first: bool) -> DataFrame:
    """Places whose hash occurs more than once (``keep_first``: but for its first occurrence).

    Returns doc_id and ``found``, its packed places, one row per document that has any.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[bytes]] = {}
        for batch in batches:
            for bucket, known, block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if known:
                    yield deal_values(*unpack(block)[1:], buckets)
                else:
                    held.setdefault(bucket, []).append(block)
        while held:
            keys, docs, places = map(np.concatenate, zip(*map(unpack, held.popitem()[1]), strict=True))
            order = np.lexsort((places, docs, keys))
            same = np.zeros(len(order) + 1, bool)
            same[1:-1] = keys[order][1:] == keys[order][:-1]
            found = np.sort(order[same[:-1] if keep_first else same[:-1] | same[1:]])
            yield deal_values(docs[found], places[found], buckets)

    return values_by_document(dealt.repartition(buckets, "bucket").mapInArrow(find, VALUES_SCHEMA), buckets, np.dtype("<i4"))


def deal_values(docs: np.ndarray, values: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Pack values found for documents into one row per bucket of documents."""
    bucket = (docs.astype(np.uint64) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    parts = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []
    return pa.RecordBatch.from_arrays(
        [pa.array([int(bucket[part[0]]) for part in parts], pa.int32()),
         pa.array([docs[part].astype("<i8").tobytes() + values[part].tobytes() for part in parts], pa.binary())],
        ["bucket", "found"])


def values_by_document(dealt: DataFrame, buckets: int, dtype: np.dtype) -> DataFrame:
    """One row per document, doc_id and ``found``, from the rows of :func:`deal_values`."""
    size = 8 + dtype.itemsize

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[bytes]] = {}
        for batch in batches:
            for bucket, block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held.setdefault(bucket, []).append(block)
        while held:
            parts = held.popitem()[1]
            docs = np.concatenate([np.frombuffer(x, "<i8", len(x) // size) for x in parts])
            values = np.concatenate([np.frombuffer(x, dtype, len(x) // size, len(x) // size * 8) for x in parts])
            order = np.argsort(docs, kind="stable")
            docs, packed = docs[order], values[order].tobytes()
            first = np.flatnonzero(np.concatenate(([True], docs[1:] != docs[:-1])))
            ends = np.concatenate((first, [len(docs)])) * dtype.itemsize
            offsets = pa.py_buffer(ends.astype(np.int64).tobytes())
            found = pa.Array.from_buffers(pa.large_binary(), len(first), [None, offsets, pa.py_buffer(packed)])
            yield pa.RecordBatch.from_arrays([pa.array(docs[first], pa.int64()), found.cast(pa.binary())], ["doc_id", "found"])

    return dealt.repartition(buckets, "bucket").mapInArrow(gather, "doc_id long, found binary")


def with_found(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """doc_id and text of ``docs`` with what was found for each document.

    The key is never null, so inner and outer joins of the same ``docs`` share one shuffle of the texts.
    """
    keyed = docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("key"), "doc_id", "text")
    return keyed.join(found.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("key"), "found"), "key", how).select(
        "doc_id", "text", "found")


def place_mask(found: pa.Array, begin: np.ndarray) -> np.ndarray:
    """Mark the places of each row on one long array in which row ``i`` starts at ``begin[i]``."""
    mask = np.zeros(int(begin[-1]), bool)
    for row, packed in enumerate(found.to_pylist()):
        if packed:
            mask[np.frombuffer(packed, "<i4") + begin[row]] = True
    return mask
