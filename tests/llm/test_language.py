import itertools

import numpy as np
import pytest

from blotter.llm import language
from blotter.llm.chains import forward_backward
from tests.llm.texts import frame, odd_texts


@pytest.mark.parametrize("n", [1, 2, 5, 7])
def test_forward_backward_matches_all_labellings(n):
    rng = np.random.default_rng(n)
    scores, moves = rng.normal(size=(n, 3)) * 2, rng.normal(size=(3, 3))
    starts = rng.random(n) < 0.3
    starts[0] = True
    total, labels, pairs = 0.0, np.zeros((n, 3)), np.zeros((3, 3))
    for path in itertools.product(range(3), repeat=n):
        inner = [(a, b) for i, (a, b) in enumerate(zip(path, path[1:])) if not starts[i + 1]]
        weight = np.exp(sum(scores[i, a] for i, a in enumerate(path)) + sum(moves[m] for m in inner)) / 3 ** starts.sum()
        total += weight
        labels[np.arange(n), path] += weight
        for m in inner:
            pairs[m] += weight
    got = forward_backward(scores, moves, starts)
    assert np.allclose(got.labels, labels / total) and np.allclose(got.moves, pairs / total)
    assert np.isclose(got.log_total, np.log(total))


@pytest.fixture(scope="module")
def corpus(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    return docs, language.fit_languages(docs.where("doc_id % 5 > 0"))


def test_held_out_documents(spark, sf01):
    docs = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    rows = language.language_report(spark, sf01).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(docs)
    held = [r for r in rows if r["held_out"]]
    assert 150 < len(held) < 250 and all(0 <= r["score"] <= 1 for r in rows)
    assert sum(r["lang_pred"] == docs[r["doc_id"]] for r in held) >= 0.97 * len(held)


def test_words_of_mixed_texts(spark, corpus):
    docs, model = corpus
    rows = [r for r in docs.where("doc_id % 5 = 0 and length(text) > 1500").orderBy("doc_id").collect()]
    parts = [(r["lang"], " ".join("".join(c if c.isalpha() else " " for c in r["text"]).split()[40:70])) for r in rows]
    mixed = [parts[i:i + 3] for i in range(0, len(parts) - 2, 3)]
    got = language.label_words(frame(spark, [" ".join(t for _, t in m) for m in mixed]), model).collect()
    right = [x == y for r in got for x, y in zip(r["languages"], [lang for lang, _ in mixed[r["doc_id"]] for _ in range(30)], strict=True)]
    assert len(right) > 1_000 and np.mean(right) > 0.93


def test_odd_texts(spark, corpus):
    texts = odd_texts() + ["123 \u20ac \u2014 45", "\u00e9"]
    rows = {r["doc_id"]: r for r in language.identify_languages(frame(spark, texts, extra=True), corpus[1]).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        lettered = any(c.isalpha() for c in text or "")
        assert (rows[i]["lang_pred"] in corpus[1].languages) == lettered and (rows[i]["score"] > 0) == lettered


def test_no_labels_and_one_language(spark):
    docs = frame(spark, ["one two", None, ""])
    none = language.fit_languages(docs.where("lang = 'xx'"))
    assert {r["lang_pred"] for r in language.identify_languages(docs, none).collect()} == {"und"}
    one = language.fit_languages(docs.selectExpr("doc_id", "'one two' as text", "'en' as lang"))
    assert sorted(map(tuple, language.identify_languages(docs, one).collect())) == [(0, "en", 1.0), (1, "und", 0.0), (2, "und", 0.0)]
