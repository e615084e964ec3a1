"""Remove passages of twenty or more words that occurred before, anywhere in the corpus.

Hashing every window of every text would be too much to shuffle, so windows are found in two steps:

1. Anchors of 8 words are hashed only where their word number modulo 13 is in the difference
   cover {0, 1, 3, 9}.  Any two residues differ from two members of the cover by the same shift, so two
   equal passages of 20 words always share an anchor at the same distance from their starts.
2. Anchors found more than once are extended: the 20-word windows around them are hashed and
   compared, and all but the first occurrence of each window are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import documents
from blotter.llm.postings import BLOCK_SCHEMA, blocks, bucket_count, place_mask, repeated_places, with_found
from blotter.llm.rolling import text_chunks, window_hashes, word_hashes, word_spans

WINDOW = 20
PERIOD, COVER = 13, (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1


def _windows(words: np.ndarray, first: np.ndarray, width: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and word number of each full window inside a row."""
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    places = np.arange(len(words)) - first[rows]
    full = np.flatnonzero(places + width <= np.diff(first)[rows])
    return window_hashes(words, width, seed)[full], rows[full], places[full]


def _anchors(buckets: int):
    covered = np.isin(np.arange(PERIOD), COVER)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            parts = []
            for first, data, offsets in text_chunks(batch.column("text")):
                starts, ends, words = word_spans(data, offsets)
                hashes, rows, places = _windows(word_hashes(data, starts, ends, 31), words, ANCHOR, 32)
                chosen = covered[places % PERIOD]
                parts.append((hashes[chosen] & np.uint64(0xFFFFFFFF << 20), ids[rows[chosen] + first], places[chosen]))
            if parts:
                yield blocks(*map(np.concatenate, zip(*parts, strict=True)), buckets, first_is_known=True)
    return anchors


def _extended(buckets: int):
    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            parts = []
            for first, data, offsets in text_chunks(batch.column("text")):
                starts, ends, words = word_spans(data, offsets)
                anchored = np.concatenate(([0], np.cumsum(place_mask(batch.column("found").slice(first, len(offsets) - 1), words))))
                hashes, rows, places = _windows(word_hashes(data, starts, ends, 33), words, WINDOW, 34)
                at = words[rows] + places
                chosen = anchored[at + PERIOD] > anchored[at]
                parts.append((hashes[chosen], ids[rows[chosen] + first], places[chosen]))
            if parts:
                yield blocks(*map(np.concatenate, zip(*parts, strict=True)), buckets, first_is_known=False)
    return extended


def _kept_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_chunks(batch.column("text")):
            starts, ends, words = word_spans(data, offsets)
            # Each repeated window covers the words from its start on: +1 there, -1 behind it.
            opened = place_mask(batch.column("found").slice(first, len(offsets) - 1), words).astype(np.int64)
            closed = np.zeros_like(opened)
            closed[WINDOW:] = opened[:-WINDOW]
            kept = np.cumsum(opened - closed) == 0
            total = np.concatenate(([0], np.cumsum(kept)))[words]
            lengths = ends[kept] - starts[kept] + 1
            begin = np.cumsum(lengths) - lengths
            out = data[np.minimum(np.arange(lengths.sum()) + np.repeat(starts[kept] - begin, lengths), max(len(data) - 1, 0))]
            out[begin + lengths - 1] = 32
            byte = np.concatenate((begin, [lengths.sum()]))[total]
            texts = [out[low:max(high - 1, low)].tobytes() for low, high in zip(byte[:-1], byte[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, len(texts)), pa.array(np.diff(words), pa.int64()),
                 pa.array(np.diff(words) - np.diff(total), pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Texts without the words of any 20-word window that also starts earlier.

    Earlier means in a document with a smaller doc_id, or further ahead in the same one.  Windows are
    judged on the input, and words are runs of anything but blanks.  Returns doc_id, n_words,
    n_removed and text (the kept words, joined by single spaces), one row per input row.  Null
    texts have no words.  Rows that repeat a doc_id count as the same document.  Rows without a
    doc_id are returned whole.  Other columns are ignored.
    """
    buckets = bucket_count(docs)
    known = docs.where("doc_id is not null").select("doc_id", "text")
    anchors = repeated_places(known.mapInArrow(_anchors(buckets), BLOCK_SCHEMA), buckets, keep_first=False)
    anchored = with_found(docs, anchors, "inner")
    later = repeated_places(anchored.mapInArrow(_extended(buckets), BLOCK_SCHEMA), buckets, keep_first=True)
    return with_found(docs, later, "left").mapInArrow(_kept_words, "doc_id long, n_words long, n_removed long, text string")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document once repeated passages are gone, with a digest of the kept words."""
    return remove_repeated_passages(documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
