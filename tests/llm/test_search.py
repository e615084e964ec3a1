import collections
import math
import re

import numpy as np
import pyarrow as pa

from blotter.llm import search
from tests.llm.texts import frame, odd_texts, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(docs, items, top=20):
    """Score every document for every item."""
    counts = [(i, collections.Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = collections.Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc, c in counts:
            m = 75 + 25 * sum(c.values()) * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text) if c[t])
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def item_frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_ranking_matches_scoring_every_pair(spark):
    docs = odd_texts() + [prose(k, 30 + k) for k in range(60)] + ["tie x1", "X1 tie", "1 2 3", "É é w1é"]
    items = [prose(k, 12) for k in range(8)] + [None, "", "tie tie", "Word1 unknown", "3", "é"]
    got = search.rank_documents(frame(spark, docs, extra=True), item_frame(spark, items))
    assert sorted(map(tuple, got.collect())) == by_hand(list(enumerate(docs)), list(enumerate(items)))


def test_scores_do_not_depend_on_the_size_of_steps(monkeypatch):
    index = search.index_items([prose(k, 12, 30) for k in range(8)])
    figures = search.CorpusFigures(40, 2_000, np.arange(len(index.terms)) + 5)
    (_, *counts), = search.term_counts(pa.array([prose(k, 50, 30) for k in range(40)]), index)
    whole = search.score_documents(index, figures, *counts)
    monkeypatch.setattr(search, "CELLS", 20)
    assert (search.score_documents(index, figures, *counts) == whole).all() and whole.any()


def test_blocks_of_items_repeated_rows_and_missing_ids(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_ITEMS", 3)
    docs = [prose(k, 25) for k in range(30)] * 2
    ids = [*range(30), *range(29), None]
    items = [prose(k, 6) for k in range(10)]
    got = search.rank_documents(frame(spark, docs, ids=ids), item_frame(spark, items).unionAll(item_frame(spark, items)), top=5)
    assert sorted(map(tuple, got.collect())) == by_hand(list(zip(ids, docs)), list(enumerate(items)), top=5)


def test_empty_tables(spark):
    docs, items = frame(spark, ["a b"]), item_frame(spark, ["a"])
    assert search.rank_documents(docs.where("false"), items).collect() == []
    assert search.rank_documents(docs, items.where("false")).collect() == []
