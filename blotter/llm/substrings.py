"""Remove every long byte string that occurs more than once, wherever it starts.

Equal strings must meet in one task without shuffling every suffix of the corpus:

1. Each window of 400 bytes is filed under its minimiser, the 32-byte piece with the smallest hash in
   it.  Neighbouring windows mostly share it, so a text falls into a few overlapping segments.
   Segments whose minimiser occurs once cannot repeat and stay at home.
2. The other segments meet by minimiser.  They are cut into blocks counted from the minimiser, so that equal
   windows hold equal blocks, and a suffix array over the blocks finds the segments that share a
   run of them.
3. Those segments are compared byte by byte: the windows that occur again mark the bytes to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import documents
from blotter.llm.postings import (BLOCK_SCHEMA, VALUES_SCHEMA, blocks, bucket_count, deal_values, place_mask, repeated_places, values_by_document,
                                  with_found)
from blotter.llm.rolling import CHUNK_BYTES, text_chunks, window_hashes
from blotter.llm.suffixes import suffix_array

WINDOW = 400
PIECE = 32
BLOCK = 64
# Any window holds this many whole blocks, wherever it starts.
WHOLE_BLOCKS = (WINDOW - BLOCK + 1) // BLOCK
SEGMENT_FIELDS = np.dtype([("key", "<u8"), ("doc", "<i8"), ("start", "<i4"), ("length", "<i4"), ("piece", "<i4")])
RANGE = np.dtype([("start", "<i4"), ("stop", "<i4")])


def segments(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Runs of windows with the same minimiser: row, start and number of windows, place and hash of the piece.

    Places count from the start of the row's text; of equal pieces in a window the first is taken.
    """
    dtype = np.dtype([("row", "<i8"), ("start", "<i8"), ("windows", "<i8"), ("piece", "<i8"), ("key", "<u8")])
    if len(data) < WINDOW:
        return np.zeros(0, dtype)
    hashes = window_hashes(data, PIECE, 41)
    # The upper half decides, ties go to the earlier place; the lower half carries the place.
    best = (hashes & np.uint64(0xFFFFFFFF << 32)) | np.arange(len(hashes), dtype=np.uint64)
    span, size = WINDOW - PIECE + 1, 1
    while 2 * size <= span:
        best = np.minimum(best[:-size], best[size:])
        size *= 2
    count = len(data) - WINDOW + 1
    best = np.minimum(best[:count], best[span - size:span - size + count]) & np.uint64(0xFFFFFFFF)
    best = best.astype(np.int64)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:count]
    whole = np.arange(count) + WINDOW <= offsets[rows + 1]
    new = whole.copy()
    new[1:] &= ~whole[:-1] | (best[1:] != best[:-1]) | (rows[1:] != rows[:-1])
    first = np.flatnonzero(new)
    out = np.zeros(len(first), dtype)
    out["row"], out["start"], out["piece"], out["key"] = rows[first], first, best[first], hashes[best[first]]
    out["windows"] = np.add.reduceat(whole, first) if len(first) else 0
    out["start"] -= offsets[out["row"]]
    out["piece"] -= offsets[out["row"]]
    return out


def _pieces(buckets: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = batch.column("doc_id").to_numpy(), []
            for first, data, offsets in text_chunks(batch.column("text")):
                found = segments(data, offsets)
                # A piece can head several runs of windows; it still occurs only once.
                found = found[np.unique(found[["row", "piece"]], return_index=True)[1]]
                parts.append((found["key"], ids[found["row"] + first], found["piece"]))
            if parts:
                yield blocks(*map(np.concatenate, zip(*parts, strict=True)), buckets, first_is_known=True)
    return pieces


def _gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given pieces of ``data`` one after the other, and where each begins."""
    begin = np.concatenate(([0], np.cumsum(lengths)))
    return data[np.arange(begin[-1]) + np.repeat(starts - begin[:-1], lengths)], begin


def _identities(hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Number of each distinct segment.  Its first and last window cover it whole."""
    known = np.stack([hashes[starts], hashes[starts + lengths - WINDOW], lengths.astype(np.uint64)])
    return np.unique(known, axis=1, return_inverse=True)[1].ravel()


def _dealt_segments(buckets: int):
    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, data, offsets in text_chunks(batch.column("text")):
                found = segments(data, offsets)
                shared = place_mask(batch.column("found").slice(first, len(offsets) - 1), offsets)
                found = found[shared[found["piece"] + offsets[found["row"]]]]
                if not len(found):
                    continue
                starts, lengths = found["start"] + offsets[found["row"]], found["windows"] + WINDOW - 1
                same = _identities(window_hashes(data, WINDOW, 42), starts, lengths)
                out = np.zeros(len(found), SEGMENT_FIELDS)
                out["key"], out["doc"], out["start"] = found["key"], ids[found["row"] + first], found["start"]
                out["length"], out["piece"] = lengths, found["piece"] - found["start"]
                # Of equal segments one travels to the bucket; that they repeat is known already.
                repeated = np.bincount(same)[same] > 1
                yield from _known_ranges(out[repeated], buckets)
                one = np.sort(np.unique(same, return_index=True)[1])
                bucket = ((out["key"][one] >> np.uint64(20)) % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                rows = []
                for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                    chosen = one[part]
                    text, _ = _gather(data, starts[chosen], lengths[chosen])
                    rows.append((int(bucket[part[0]]), out[chosen].tobytes(), text.tobytes()))
                yield _segment_batch(*zip(*rows, strict=True), known=False)
    return dealt


def _segment_batch(buckets, fields, texts, known: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(buckets, pa.int32()), pa.array([known] * len(buckets)), pa.array(fields, pa.binary()), pa.array(texts, pa.binary())],
        ["bucket", "known", "fields", "texts"])


def _known_ranges(found: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    if len(found):
        bucket = found["doc"].astype(np.uint64) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        parts = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
        yield _segment_batch([int(bucket[p[0]]) for p in parts], [found[p].tobytes() for p in parts], [None] * len(parts), known=True)


def _sharing_blocks(data: np.ndarray, begin: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """Which segments hold a run of WHOLE_BLOCKS blocks that starts elsewhere too, by suffix array."""
    hashes = window_hashes(data, BLOCK, 43)
    first = begin[:-1] + pieces % BLOCK
    counts = (begin[1:] - first) // BLOCK + 1  # one more for the separator
    ends = np.cumsum(counts)
    segment = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(ends[-1]) - np.repeat(ends - counts, counts)
    places = np.minimum(first[segment] + number * BLOCK, len(hashes) - 1)
    symbols = np.unique(hashes[places], return_inverse=True)[1] + 1
    symbols[ends - 1] = 0
    order = suffix_array(symbols)
    padded = np.concatenate((symbols, np.zeros(WHOLE_BLOCKS, symbols.dtype)))
    runs = np.stack([padded[order + k] for k in range(WHOLE_BLOCKS)])
    equal = (runs[:, 1:] == runs[:, :-1]).all(axis=0) & (runs[:, 1:] > 0).all(axis=0)
    out = np.zeros(len(counts), bool)
    out[segment[order[1:][equal]]] = True
    out[segment[order[:-1][equal]]] = True
    return out


def _repeated_windows(found: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents and ranges of window starts that occur more than once among the segments."""
    lengths = found["length"].astype(np.int64)
    begin = np.concatenate(([0], np.cumsum(lengths)))
    same = _identities(window_hashes(data, WINDOW, 42), begin[:-1], lengths)
    _, one = np.unique(same, return_index=True)
    # Each distinct segment once; those that came more than once repeat from end to end.
    text, first = _gather(data, begin[one], lengths[one])
    whole = np.bincount(same) > 1
    open_ones = np.flatnonzero(_sharing_blocks(text, first, found["piece"][one].astype(np.int64)) | whole)
    text, first = _gather(text, first[open_ones], lengths[one][open_ones])
    marks = np.zeros(len(text) + 1, np.int8)
    if len(text):
        segment = np.repeat(np.arange(len(open_ones)), np.diff(first))
        starts = np.flatnonzero(np.arange(len(text)) + WINDOW <= first[segment + 1])
        hashes = window_hashes(text, WINDOW, 44)[starts]
        order = np.argsort(hashes)
        equal = hashes[order][1:] == hashes[order][:-1]
        marks[starts[order[1:][equal]]] = 1
        marks[starts[order[:-1][equal]]] = 1
        for k in np.flatnonzero(whole[open_ones]):
            marks[first[k]:first[k + 1] - WINDOW + 1] = 1
    # A segment ends with WINDOW - 1 places where no window starts, so ranges never run into the next one.
    edges = np.diff(np.concatenate(([0], marks)))
    low, high = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    owner = np.searchsorted(first, low, "right") - 1
    # Every copy of a distinct segment gets its ranges.
    per_open = np.bincount(owner, minlength=len(open_ones))
    at = np.full(same.max() + 1, -1)
    at[open_ones] = np.arange(len(open_ones))
    copies = np.flatnonzero(at[same] >= 0)
    mine = at[same[copies]]
    counts = per_open[mine]
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    which = np.repeat((np.cumsum(per_open) - per_open)[mine], counts) + nth
    copy = np.repeat(copies, counts)
    ranges = np.zeros(len(which), RANGE)
    ranges["start"] = low[which] - first[owner[which]] + found["start"][copy]
    ranges["stop"] = high[which] - first[owner[which]] + found["start"][copy]
    return found["doc"][copy], ranges


def _ranges(buckets: int):
    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, found in _find_ranges(batches):
            yield deal_values(docs, found, buckets)
    return ranges


def _find_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Documents and ranges of repeated windows, from the segments of whole buckets."""
    held: dict[int, list[tuple[bytes, bytes]]] = {}
    for batch in batches:
        for bucket, known, fields, texts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if known:
                found = np.frombuffer(fields, SEGMENT_FIELDS)
                ranges = np.zeros(len(found), RANGE)
                ranges["start"], ranges["stop"] = found["start"], found["start"] + found["length"] - WINDOW + 1
                yield found["doc"], ranges
            else:
                held.setdefault(bucket, []).append((fields, texts))
    while held:
        fields, texts = zip(*held.popitem()[1], strict=True)
        found, data = np.frombuffer(b"".join(fields), SEGMENT_FIELDS), np.frombuffer(b"".join(texts), np.uint8)
        begin = np.cumsum(found["length"], dtype=np.int64) - found["length"]
        order = np.argsort(found["key"], kind="stable")
        # Segments of one minimiser stay together; about CHUNK_BYTES of text are compared at a time.
        size = np.cumsum(found["length"][order], dtype=np.int64)
        keys = found["key"][order]
        new_key = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1))
        cuts = new_key[np.concatenate(([True], np.diff(size[new_key] // CHUNK_BYTES) > 0))]
        for part in np.split(order, cuts[1:]):
            text, _ = _gather(data, begin[part], found["length"][part].astype(np.int64))
            yield _repeated_windows(found[part], text)


def _kept_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("found")
        for first, data, offsets in text_chunks(batch.column("text")):
            depth = np.zeros(len(data) + 1, np.int32)
            for row, packed in enumerate(lists.slice(first, len(offsets) - 1).to_pylist()):
                if packed:
                    ranges = np.frombuffer(packed, RANGE)
                    np.add.at(depth, ranges["start"] + offsets[row], 1)
                    np.add.at(depth, ranges["stop"] + offsets[row] + WINDOW - 1, -1)
            gone = np.cumsum(depth)[:-1] > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            opens[offsets[:-1][offsets[:-1] < len(data)]] |= gone[offsets[:-1][offsets[:-1] < len(data)]]
            removed, spans = (np.diff(np.concatenate(([0], np.cumsum(x, dtype=np.int64)))[offsets]) for x in (gone, opens))
            kept = [data[low:high][~gone[low:high]].tobytes() for low, high in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, len(kept)), pa.array(np.diff(offsets), pa.int64()),
                 pa.array(removed), pa.array(spans), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_substrings(docs: DataFrame) -> DataFrame:
    """Texts without the bytes of any 400-byte string that also starts anywhere else.

    All occurrences go, the first one too; overlapping ones count, within a document as well, and
    strings never cross documents.  Returns doc_id, n_bytes, n_removed, n_spans (runs of removed
    bytes) and kept (the remaining UTF-8 bytes, which may start or end inside a character), one row
    per input row.  Null texts are empty.  Rows that repeat a doc_id are copies of one another and
    must hold the same text.  Rows without a doc_id are returned whole.  Other columns are ignored.
    """
    buckets = bucket_count(docs)
    known = docs.where("doc_id is not null").select("doc_id", "text")
    shared = repeated_places(known.mapInArrow(_pieces(buckets), BLOCK_SCHEMA), buckets, keep_first=False)
    dealt = with_found(docs, shared, "inner").mapInArrow(
        _dealt_segments(buckets), "bucket int, known boolean, fields binary, texts binary")
    ranges = values_by_document(dealt.repartition(buckets, "bucket").mapInArrow(_ranges(buckets), VALUES_SCHEMA), buckets, RANGE)
    return with_found(docs, ranges, "left").mapInArrow(
        _kept_bytes, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_substring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document once repeated substrings are gone, with a digest of the kept bytes."""
    return remove_repeated_substrings(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
