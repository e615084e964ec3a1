import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest

from blotter.llm import line_templates, passages, substrings
from blotter.llm.suffixes import suffix_array
from tests.llm.texts import SCHEMA, frame, odd_texts, rows_by_id


def passages_by_hand(texts, width=20):
    seen, out = set(), {}
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        kept = [True] * len(words)
        for k in range(len(words) - width + 1):
            window = tuple(words[k:k + width])
            if window in seen:
                kept[k:k + width] = [False] * width
            seen.add(window)
        out[i] = (len(words), len(words) - sum(kept), " ".join(w for w, k in zip(words, kept, strict=True) if k))
    return out


@pytest.mark.parametrize("extra", [False, True])
def test_repeated_passages(spark, extra):
    texts = odd_texts()
    assert rows_by_id(passages.remove_repeated_passages(frame(spark, texts, extra=extra))) == passages_by_hand(texts)


def substrings_by_hand(texts, width=400):
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[k:k + width] for d in data for k in range(len(d) - width + 1))
    out = {}
    for i, d in enumerate(data):
        gone = bytearray(len(d) + 1)
        for k in range(len(d) - width + 1):
            if seen[d[k:k + width]] > 1:
                gone[k:k + width] = b"\1" * width
        spans = sum(gone[k] > gone[k - 1] for k in range(len(d)))
        out[i] = (len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g))
    return out


@pytest.mark.parametrize("extra", [False, True])
def test_repeated_substrings(spark, extra):
    texts = odd_texts()
    assert rows_by_id(substrings.remove_repeated_substrings(frame(spark, texts, extra=extra))) == substrings_by_hand(texts)


def test_repeats_without_ids_stay_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(200))
    docs = frame(spark, [text, text], ids=[None, 4])
    for job in (passages.remove_repeated_passages, substrings.remove_repeated_substrings):
        assert [r.n_removed for r in job(docs).collect()] == [0, 0]
        assert job(spark.createDataFrame([], SCHEMA)).count() == 0


def test_suffix_array_matches_sorting():
    rng = np.random.default_rng(1)
    for _ in range(500):
        text = rng.integers(0, rng.integers(1, 5), rng.integers(0, 30))
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_recurring_line_templates(spark):
    log = "2024-01-{0:02d} worker {0} finished the job in {1} ms"
    texts = [f"This body is {'abcdefghijkl'[i]} and speaks of its own things\n{log.format(i, 7 * i)}\nok" for i in range(12)]
    texts += ["Own words only here\n\nand there", None, "", texts[0], texts[0]]
    got = rows_by_id(line_templates.drop_recurring_lines(frame(spark, texts, extra=True), min_texts=10, constant_share=0.5))
    # The first lines differ in one word only, so they follow one template as well.
    assert all(got[i] == (3, 3, "") for i in (*range(12), 15, 16))
    assert got[12] == (3, 0, texts[12]) and got[13] == (0, 0, None) and got[14] == (1, 0, "")
    # Copies of one text are no recurrence.
    copied = rows_by_id(line_templates.drop_recurring_lines(frame(spark, [texts[0]] * 12)))
    assert {r[1] for r in copied.values()} == {0}
    assert line_templates.drop_recurring_lines(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("size", [500, 5000])
def test_frequent_field_values_stay_variables(spark, size):
    texts = [f"This page was edited by name{'abcdefghij'[i % 10]}{'abcdefghij'[i // 10 % 10]} in "
             f"city{'abcdefghij'[i * 7 // 100 % 10]}{'abcdefghij'[i * 3 % 10]}\nown{i} words" for i in range(size)]
    got = line_templates.drop_recurring_lines(frame(spark, texts))
    assert got.where("n_removed != 1").count() == 0


def test_short_and_numeric_lines_recur_word_for_word(spark):
    footer = "Tel 555 0100 200 300"  # made up for the test
    texts = [f"own{i} words{i}\n\nLog in\n{footer}\nTel 555 0100 200 {i}" for i in range(12)]
    got = rows_by_id(line_templates.drop_recurring_lines(frame(spark, texts)))
    assert got == {i: (5, 2, f"own{i} words{i}\n\nTel 555 0100 200 {i}") for i in range(12)}


def test_a_row_without_id_keeps_no_recurring_line(spark):
    texts = [f"All rights reserved by the owner\nown{i} words{i}" for i in range(12)]
    got = line_templates.drop_recurring_lines(frame(spark, texts, ids=[None, *range(1, 12)])).collect()
    assert [r.n_removed for r in got] == [1] * 12


def test_sentences_with_the_same_first_words_stay(spark):
    letters = "abcdefghijkl"
    texts = [f"There is a {c}at {c}nder {c}oof\nPage {i} of {i + 7}" for i, c in enumerate(letters)]
    got = rows_by_id(line_templates.drop_recurring_lines(frame(spark, texts)))
    assert got == {i: (2, 1, text.split("\n")[0]) for i, text in enumerate(texts)}


def recurring_by_definition(texts: list[str], min_texts: int, share: float) -> list[int]:
    """Removed lines per text, with every line compared in plain Python."""
    found = []
    for at, text in enumerate(texts):
        for line in text.split("\n"):
            words = line.split()
            shown = tuple("#" if any(c.isdigit() for c in w) else w for w in words)
            if words:
                literal = len(words) < 3 or sum(w != "#" for w in shown) < math.ceil(len(words) * share)
                found.append((at, text, literal, tuple(words) if literal else shown))
    lines, leaves, common = (collections.defaultdict(set) for _ in range(3))
    for _, text, literal, key in found:
        lines[literal, key].add(text)
        if not literal:
            leaves[len(key), key[:3]].add(text)
    counts = collections.Counter()
    for (literal, key), holders in lines.items():
        for place, word in enumerate(key[3:] if not literal else ()):
            counts[len(key), key[:3], place, word] += len(holders)
    templates = {}
    for literal, key in lines:
        leaf = len(key), key[:3]
        if not literal and len(leaves[leaf]) >= min_texts:
            rest = [(-counts[*leaf, place, word], place, word) for place, word in enumerate(key[3:]) if word != "#"]
            needed = math.ceil(len(rest) * share)
            frequent = sorted(r for r in rest if -r[0] >= min_texts)
            if len(frequent) >= needed:
                templates[key] = leaf, tuple(frequent[:needed])
                common[templates[key]] |= lines[literal, key]
    return [sum(at == own and (len(lines[literal, key]) >= min_texts if literal else len(common.get(templates.get(key), ())) >= min_texts)
                for own, _, literal, key in found) for at in range(len(texts))]


def test_line_templates_equal_their_definition(spark):
    rng = random.Random(8)
    texts = ["\n".join(" ".join(rng.choice(["a", "b", "c", "7", "x9"] if i < 3 else ["a", "b", "c", "d", "e", "f", "g", "5", "66"])
                                for i in range(rng.choice([0, 1, 2, 3, 4, 5, 6, 7]))) for _ in range(8)) for _ in range(150)]
    texts += texts[:20]
    got = rows_by_id(line_templates.drop_recurring_lines(frame(spark, texts), min_texts=4))
    want = recurring_by_definition(texts, 4, 0.5)
    assert [got[i][1] for i in range(len(texts))] == want and 0 < sum(want) < sum(r[0] for r in got.values())
