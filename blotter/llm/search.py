"""Rank all documents for each item of a query set, by a reversed search.

The items, not the documents, are indexed: every task gets the inverted index of their terms, streams
the term counts of its documents through it and keeps a short list of best documents per item.  The lists are
then merged.  The corpus is read where it lies and never shuffled.  Item sets beyond the size of
one index are answered block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.common import documents
from blotter.llm.rolling import ASCII_LOWER, LETTERS, text_chunks, word_hashes, word_spans
from blotter.session import cut_lineage
from blotter.sources.tables import read_table

TOP = 20
# Items and bytes of item text in one index, which goes to every task.
BLOCK_ITEMS, BLOCK_BYTES = 5_000, 4 << 20
# Scores and index entries held at a time inside a task.
CELLS = 2_000_000
MERGE_SALTS = 64

# Terms are runs of letters and digits; every byte outside ASCII counts as a letter.
TERM_BYTES = LETTERS.copy()
TERM_BYTES[48:58] = True


@dataclass(frozen=True)
class ItemIndex:
    """Inverted index of a block of items: the entries of term ``t`` are ``first[t]`` up to ``first[t + 1]``."""

    terms: np.ndarray
    checks: np.ndarray
    first: np.ndarray
    items: np.ndarray
    times: np.ndarray
    n_items: int

    def find(self, lower: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words are terms of the index, and their term numbers; two hashes must agree."""
        if not len(self.terms):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        hashes = word_hashes(lower, starts, ends, 31)
        place = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        words = np.flatnonzero(self.terms[place] == hashes)
        same = self.checks[place[words]] == word_hashes(lower, starts[words], ends[words], 32)
        return words[same], place[words[same]]


def index_items(texts: list[str | None]) -> ItemIndex:
    """Index the terms of the items, numbered by their position in ``texts``."""
    items, hashes, checks = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    for first, data, offsets in text_chunks(pa.array(texts, pa.string())):
        starts, ends, words = word_spans(data, offsets, TERM_BYTES)
        items.append(np.repeat(np.arange(first, first + len(offsets) - 1), np.diff(words)))
        hashes.append(word_hashes(ASCII_LOWER[data], starts, ends, 31))
        checks.append(word_hashes(ASCII_LOWER[data], starts, ends, 32))
    terms, one, place = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    entries, times = np.unique(place * len(texts) + np.concatenate(items), return_counts=True)
    return ItemIndex(terms, np.concatenate(checks)[one], np.searchsorted(entries, np.arange(len(terms) + 1) * len(texts)),
                     entries % max(len(texts), 1), times, len(texts))


def term_counts(texts: pa.Array, index: ItemIndex) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """First row number, terms of each row, and row, term number and count of every term that is in the index."""
    for first, data, offsets in text_chunks(texts):
        starts, ends, words = word_spans(data, offsets, TERM_BYTES)
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(words))
        known, place = index.find(ASCII_LOWER[data], starts, ends)
        pairs, counts = np.unique(rows[known] * len(index.terms) + place, return_counts=True)
        size = max(len(index.terms), 1)
        yield first, np.diff(words), pairs // size, pairs % size, counts


@dataclass(frozen=True)
class CorpusFigures:
    """Documents with a term, all their terms, and the weight of each term of an index."""

    documents: int
    terms: int
    weights: np.ndarray


def corpus_figures(docs: DataFrame, index: ItemIndex) -> CorpusFigures:
    """Count over the whole corpus how common the index's terms are."""
    size = len(index.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size + 2, np.int64)
        for batch in batches:
            for _, lengths, _, terms, _ in term_counts(batch.column("text"), index):
                found[:size] += np.bincount(terms, minlength=size)[:size]
                found[size:] += [np.count_nonzero(lengths), lengths.sum()]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 2)), pa.array(found)], ["term", "n"])

    totals = np.zeros(size + 2, np.int64)
    # As many rows as the index has terms.
    for term, n in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        totals[term] = n
    n_docs = int(totals[size])
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in totals[:size]]
    return CorpusFigures(n_docs, int(totals[size + 1]), np.array(weights, np.int64))


def score_documents(index: ItemIndex, figures: CorpusFigures, lengths: np.ndarray, rows: np.ndarray, terms: np.ndarray,
                    counts: np.ndarray) -> np.ndarray:
    """Score of every document (row) for every item (column), in whole numbers."""
    norm = 75 + 25 * lengths * figures.documents // max(figures.terms, 1)
    value = figures.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * norm[rows]))
    scores = np.zeros(len(lengths) * index.n_items, np.int64)
    entries = index.first[terms + 1] - index.first[terms]
    done = np.concatenate(([0], np.cumsum(entries)))
    low = 0
    while low < len(terms):
        high = max(int(np.searchsorted(done, done[low] + CELLS, "right")) - 1, low + 1)
        n = entries[low:high]
        at = np.arange(done[high] - done[low]) + np.repeat(index.first[terms[low:high]] - done[low:high] + done[low], n)
        np.add.at(scores, np.repeat(rows[low:high] * index.n_items, n) + index.items[at], np.repeat(value[low:high], n) * index.times[at])
        low = high
    return scores.reshape(len(lengths), index.n_items)


class BestLists:
    """The best ``top`` documents of each item so far; equal scores rank by doc_id."""

    def __init__(self, n_items: int, top: int):
        self.top = top
        self.floor = np.ones(n_items, np.int64)
        self.item = self.doc = self.score = np.zeros(0, np.int64)

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        row, item = np.nonzero(scores >= self.floor)
        if not len(row):
            return
        item = np.concatenate((self.item, item))
        doc = np.concatenate((self.doc, docs[row]))
        score = np.concatenate((self.score, scores[row, item[len(self.item):]]))
        order = np.lexsort((doc, -score, item))
        item = item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        keep = rank < self.top
        self.item, self.doc, self.score = item[keep], doc[order][keep], score[order][keep]
        last = rank[keep] == self.top - 1
        self.floor[self.item[last]] = self.score[last]


def _best_of_task(index: ItemIndex, figures: CorpusFigures, top: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, step = BestLists(index.n_items, top), max(CELLS // index.n_items, 1)
        for batch in batches:
            for first, lengths, rows, terms, counts in term_counts(batch.column("text"), index):
                ids = batch.column("doc_id").slice(first, len(lengths)).to_numpy()
                for low in range(0, len(lengths), step):
                    part = slice(*np.searchsorted(rows, (low, low + step)))
                    scores = score_documents(index, figures, lengths[low:low + step], rows[part] - low, terms[part], counts[part])
                    best.add(ids[low:low + step], scores)
        yield pa.RecordBatch.from_arrays([pa.array(best.item), pa.array(best.doc), pa.array(best.score)], ["item", "doc_id", "score"])
    return search


def _leading(lists: DataFrame, top: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents (doc_id, text) of highest score above 0 for each item (item_id, text).

    Returns item_id, rank (from 1), doc_id and score.  Scores follow BM25 in whole numbers, over terms of
    letters and digits with A-Z lowered; a term that an item repeats counts each time.  Equal scores rank by doc_id.
    Null and wordless texts match nothing.  Rows that repeat an item with the same text are answered once, and
    rows with its id but another text on their own.  Documents without a doc_id count in the statistics but are not listed; rows
    that repeat a doc_id are listed one by one.  Other columns are ignored.
    """
    spark = docs.sparkSession
    items = cut_lineage(items.select("item_id", "text").distinct(), "items")
    n, size = items.agg(F.count(F.lit(1)), F.sum(F.octet_length("text"))).first()
    blocks = max(-(-n // BLOCK_ITEMS), -(-(size or 0) // BLOCK_BYTES), 1)
    found = []
    for block in range(blocks):
        # A block holds about BLOCK_ITEMS items and BLOCK_BYTES bytes at most, whatever the size of the set.
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if not rows:
            continue
        index = index_items([r["text"] for r in rows])
        search = _best_of_task(index, corpus_figures(docs, index), top)
        lists = docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(search, "item long, doc_id long, score long")
        merged = _leading(lists.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_SALTS))), top, "item", "salt")
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], "item long, item_id long")
        found.append(_leading(merged, top, "item").join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionAll, found)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best documents of the whole document table for every benchmark item."""
    return rank_documents(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
