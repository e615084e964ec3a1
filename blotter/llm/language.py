"""Label every word of a text with its language, by a linear-chain conditional random field.

A word's evidence is its letter triples, its first and last letters and whether it belongs to the lexicon of frequent
words; learned transitions say how readily a text switches languages.  Forward-backward turns both into the
probability of every language at every word, so texts that mix languages are told apart word by word.  A
document's language is the one with most expected words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.chains import forward_backward
from blotter.llm.common import documents, uniform
from blotter.llm.rolling import ASCII_LOWER, LETTERS, text_chunks, word_hashes, word_spans
from blotter.operators.minimise import minimise

# The fit reads about this many labelled documents of each language, and of these at most so many runs of up to RUN_WORDS words.
DOCS_PER_LANGUAGE, RUNS_PER_LANGUAGE, RUN_WORDS = 400, 1_500, 30
LEXICON_USES = 5
AFFIX_BYTES = 4
PENALTY = 1.0
UNDETERMINED = "und"

# Sizes of the hashed tables of letter triples and of affixes.
TRIPLES, AFFIXES = 1 << 15, 1 << 14
RUN = r"(?:[^\x00-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x40\x5B-\x60\x7B-\x7F]*){1,%d}" % RUN_WORDS


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the hashes of the lexicon's words in order, one weight per feature and language, and those of moves."""

    languages: list[str]
    lexicon: np.ndarray
    weights: np.ndarray
    moves: np.ndarray


@dataclass(frozen=True)
class WordFeatures:
    """Feature numbers: of each letter's triple (word ``w`` begins at ``begin[w]``) and three of each whole word."""

    triples: np.ndarray
    begin: np.ndarray
    whole: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Score of every word (row) and language (column)."""
        if not len(self.begin):
            return np.zeros((0, weights.shape[1]))
        return np.add.reduceat(weights[self.triples], self.begin) + weights[self.whole].sum(axis=1)

    def sums(self, values: np.ndarray, size: int) -> np.ndarray:
        """Sum of the words' values (word x language) over every feature."""
        lengths = np.diff(np.append(self.begin, len(self.triples)))
        places = np.concatenate((self.triples, *self.whole.T))
        spread = np.concatenate((np.repeat(values, lengths, axis=0), np.tile(values, (self.whole.shape[1], 1))))
        return np.stack([np.bincount(places, column, size) for column in spread.T], axis=1)


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lexicon: np.ndarray) -> WordFeatures:
    """Features of the words of a buffer; words outside the lexicon share the last feature."""
    data = ASCII_LOWER[data]
    lengths = ends - starts
    begin = np.cumsum(lengths) - lengths
    letters = data[np.arange(lengths.sum()) + np.repeat(starts - begin, lengths)].astype(np.uint32)
    before, after = np.roll(letters, 1), np.roll(letters, -1)
    before[begin] = after[begin + lengths - 1] = 0
    triples = ((before << 16 | letters << 8 | after) * np.uint32(0x9E3779B1)) >> np.uint32(32 - TRIPLES.bit_length() + 1)
    head = word_hashes(data, starts, np.minimum(ends, starts + AFFIX_BYTES), 41) % AFFIXES
    tail = word_hashes(data, np.maximum(starts, ends - AFFIX_BYTES), ends, 42) % AFFIXES
    entry = np.full(len(starts), len(lexicon))
    if len(lexicon):
        hashes = word_hashes(data, starts, ends, 43)
        place = np.minimum(np.searchsorted(lexicon, hashes), len(lexicon) - 1)
        entry = np.where(lexicon[place] == hashes, place, len(lexicon))
    whole = np.stack([head.astype(np.int64) + TRIPLES, tail.astype(np.int64) + TRIPLES + AFFIXES, entry + TRIPLES + 2 * AFFIXES], axis=1)
    return WordFeatures(triples.astype(np.int64), begin, whole)


def training_runs(docs: DataFrame) -> DataFrame:
    """A bounded sample of labelled runs of words, in a random order: lang and run.

    Documents are drawn by a hash of doc_id at a rate that follows from the number of each language, so rare ones count as well.
    """
    known = docs.where("lang is not null and doc_id is not null").select("doc_id", "text", "lang")
    rates = known.groupBy("lang").agg((F.lit(float(DOCS_PER_LANGUAGE)) / F.count(F.lit(1))).alias("rate"))
    drawn = known.join(F.broadcast(rates), "lang").where(uniform(F.col("doc_id"), 44) < F.col("rate"))
    runs = drawn.select("lang", "doc_id", F.posexplode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("place", "run"))
    order = F.xxhash64("doc_id", "place", F.lit(45))
    first = Window.partitionBy("lang").orderBy(order, "doc_id", "place")
    return (runs.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= RUNS_PER_LANGUAGE)
            .orderBy(order, "doc_id", "place").select("lang", "run"))


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn from the labelled documents (doc_id, text, lang) of ``docs``; null labels and texts are left out.

    Runs of all languages follow each other in one long chain, which shows the model texts that switch.
    """
    # At most RUNS_PER_LANGUAGE runs of RUN_WORDS words for each language.
    runs = training_runs(docs).collect()
    languages = sorted({r["lang"] for r in runs}, key=str.encode)
    (_, data, offsets), = text_chunks(pa.array([" ".join(r["run"] for r in runs)]), limit=1 << 40)
    starts, ends, _ = word_spans(data, offsets, LETTERS)
    per_run = [word_spans(d, o, LETTERS)[2] for _, d, o in text_chunks(pa.array([r["run"] for r in runs], pa.string()))]
    words = np.concatenate([np.diff(first) for first in per_run]) if runs else np.zeros(0, np.int64)
    truth = np.repeat(np.array([languages.index(r["lang"]) for r in runs], np.int64), words)
    seen, uses = np.unique(word_hashes(ASCII_LOWER[data], starts, ends, 43), return_counts=True)
    lexicon = seen[uses >= LEXICON_USES]
    features = word_features(data, starts, ends, lexicon)
    k, size = len(languages), TRIPLES + 2 * AFFIXES + len(lexicon) + 1
    if k < 2:
        return LanguageModel(languages, lexicon, np.zeros((size, k), np.float32), np.zeros((k, k)))
    given = np.eye(k)[truth]
    given_moves = np.zeros((k, k))
    np.add.at(given_moves, (truth[:-1], truth[1:]), 1)
    begins = np.arange(len(truth)) == 0

    def measure(point: np.ndarray) -> tuple[float, np.ndarray]:
        weights, moves = point[:size], point[size:]
        scores = features.scores(weights)
        found = forward_backward(scores, moves, begins)
        loss = found.log_total - (scores * given).sum() - (moves * given_moves).sum() + PENALTY / 2 * (point**2).sum()
        slope = np.concatenate((features.sums(found.labels - given, size), found.moves - given_moves))
        return float(loss), slope + PENALTY * point

    point = minimise(measure, np.zeros((size + k, k)), tolerance=1e-2)
    return LanguageModel(languages, lexicon, point[:size].astype(np.float32), point[size:])


def _word_labels(texts: pa.Array, model: LanguageModel) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row number, the first word of each row, and the probability of every language (column) at every word."""
    for first, data, offsets in text_chunks(texts):
        starts, ends, words = word_spans(data, offsets, LETTERS)
        fresh = np.zeros(len(starts) + 1, bool)
        fresh[words] = True
        scores = word_features(data, starts, ends, model.lexicon).scores(model.weights)
        yield first, words, forward_backward(scores, model.moves, fresh[:-1]).labels


def _with_letters(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"))


def label_words(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: doc_id and the most likely language of each of its words, which are runs of letters."""
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(model.languages, pa.string())
        for batch in batches:
            for first, words, labels in _word_labels(batch.column("text"), model):
                found = names.take(pa.array(labels.argmax(axis=1))) if len(labels) else pa.array([], pa.string())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(words) - 1),
                                                  pa.ListArray.from_arrays(pa.array(words, pa.int32()), found)], ["doc_id", "languages"])

    if not model.languages:
        return docs.select("doc_id", F.expr("cast(array() as array<string>)").alias("languages"))
    return _with_letters(docs).mapInArrow(label, "doc_id long, languages array<string>")


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document (doc_id, text): doc_id, lang_pred and score, that language's share of the words.

    Every word of the text counts; case of A-Z does not.  Null texts and texts without a letter get ``und`` and score 0, as do
    all texts if the model has learned no language.  Input rows map to output rows one to one; other columns are ignored.
    """
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            for first, words, labels in _word_labels(batch.column("text"), model):
                done = np.concatenate((np.zeros((1, labels.shape[1])), np.cumsum(labels, axis=0)))
                count = np.diff(words)
                share = np.diff(done[words], axis=0) / np.maximum(count, 1)[:, None]
                best = np.where(count > 0, share.argmax(axis=1), len(names) - 1)
                score = np.where(count > 0, np.clip(share.max(axis=1), 0, 1), 0.0)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(count)), pa.array(names[best], pa.string()),
                                                  pa.array(score)], ["doc_id", "lang_pred", "score"])

    if not model.languages:
        return docs.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return _with_letters(docs).mapInArrow(identify, "doc_id long, lang_pred string, score double")


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that never sees the held-out fifth (by a checksum of doc_id)."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    found = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
