import collections
import hashlib
import random
import re

import numpy as np
import pytest

from blotter.llm import exact_copies, near_copies
from blotter.llm.components import connected_components
from tests.llm.texts import SCHEMA, frame, odd_texts, prose, rows_by_id

BLANK = r"[\x20\x09-\x0D]"


def exact_by_hand(texts):
    normal = [re.sub(BLANK + "+", " ", t or "") for t in texts]
    size = collections.Counter(normal)
    return {i: (normal.index(t), size[t], normal.index(t) == i, hashlib.sha256(t.encode()).hexdigest()) for i, t in enumerate(normal)}


@pytest.mark.parametrize("extra", [False, True])
def test_exact_copies(spark, extra):
    texts = odd_texts()
    assert rows_by_id(exact_copies.exact_copy_groups(frame(spark, texts, extra=extra))) == exact_by_hand(texts)


def test_exact_copies_without_ids_and_repeated_rows(spark):
    got = exact_copies.exact_copy_groups(frame(spark, ["a", "a", "a", "b"], ids=[None, 3, 3, None])).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in got) == [
        ("3", "3", 3, True), ("3", "3", 3, True), ("None", "3", 3, False), ("None", "None", 1, False)]


def test_drop_exact_copies_keeps_columns(spark):
    docs = frame(spark, odd_texts(), extra=True)
    kept = exact_copies.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in exact_by_hand(odd_texts()).items() if r[2]}


def near_by_hand(texts, percent=85):
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


@pytest.mark.parametrize("extra", [False, True])
def test_near_copies_match_all_pairs(spark, extra):
    texts, rng = odd_texts(), random.Random(5)
    for base in range(6):  # copies with a few words changed, some linked only through others
        words = prose(50 + base, 80 + 30 * base).split()
        for _ in range(8):
            words = list(words)
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = f"new{rng.random()}"
            texts.append(" ".join(words))
    assert rows_by_id(near_copies.near_copy_components(frame(spark, texts, extra=extra))) == near_by_hand(texts)


def test_near_copies_in_blocks(spark, monkeypatch):
    # Tiny blocks force one cluster to be compared in several pairs of blocks.
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 300)
    base = prose(9, 100).split()
    texts = [" ".join([*base[:-1], f"end{i}"]) for i in range(20)]
    assert {r[1] for r in rows_by_id(near_copies.near_copy_components(frame(spark, texts))).values()} == {0}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_copies.exact_copy_groups(docs).count() == 0
    assert near_copies.near_copy_components(docs).count() == 0


def test_odd_sketch_estimates_high_similarity():
    rng = np.random.default_rng(2)
    a = rng.integers(0, 2**64, 1000, np.uint64)
    b = np.concatenate((a[:950], rng.integers(0, 2**64, 50, np.uint64)))
    samples = near_copies.min_hashes(np.concatenate((a, b)), np.array([0, 1000]), 144)
    sketches = near_copies.odd_sketches(samples)
    assert abs(near_copies.sketch_similarity(sketches[0], sketches[1:], 144)[0] - 950 / 1050) < 0.1


def test_components_of_chains_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 105), (105, 103), (7, 7), (None, 3)]
    got = rows_by_id(connected_components(spark.createDataFrame(links, "a long, b long")))
    assert got == {**{i: (0,) for i in range(41)}, **{i: (100,) for i in (100, 103, 105)}}


@pytest.mark.parametrize("drop", [exact_copies.drop_exact_copies, near_copies.drop_near_copies])
def test_documents_without_ids_stay_once(spark, drop):
    one, two, three = (prose(i, 40) for i in (70, 71, 72))
    docs = frame(spark, [one, one, two, two, three], ids=[None, 3, None, None, 5], extra=True)
    kept = drop(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == sorted([("3", one), ("None", two), ("5", three)])
