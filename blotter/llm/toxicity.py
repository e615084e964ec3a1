"""Grade the toxicity of documents with a cumulative-link ordinal regression.

A document's features are the words it contains and the first bytes of those words, so that
inflected and compounded insults share evidence.  The regression has one weight per feature,
shared by all severity grades, and one threshold per grade.  Its answer is the expected severity.

Where labels only say toxic or not, toxic documents are split into two grades at the median of
their number of telling features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import documents
from blotter.llm.rolling import ASCII_LOWER, LETTERS, text_chunks, word_hashes, word_spans
from blotter.session import cut_lineage
from blotter.sources.tables import read_table

# Labelled documents used of each class, and features kept of those seen in them.
SAMPLE_PER_CLASS = 4_000
FEATURES = 600
PREFIX_BYTES = (4, 6)


@dataclass(frozen=True)
class SeverityModel:
    """Sorted feature hashes, their weights and the ascending thresholds of grades 1, 2, ..."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """Probability of each grade or a higher one, a column per grade."""
        return 1 / (1 + np.exp(-np.clip(scores[:, None] - self.thresholds, -500, 500)))


def text_features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row number, number of rows, and for every word form its row and feature hash."""
    for first, data, offsets in text_chunks(texts):
        starts, ends, words = word_spans(data, offsets, LETTERS)
        data = ASCII_LOWER[data]
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(words))
        forms = [word_hashes(data, starts, ends, 21)]
        forms += [word_hashes(data, starts, np.minimum(ends, starts + size), 21 + size) for size in PREFIX_BYTES]
        yield first, len(offsets) - 1, np.tile(rows, len(forms)), np.concatenate(forms)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, _, rows, hashes in text_features(batch.column("text")):
            found = np.unique(np.stack([rows.astype(np.uint64), hashes]), axis=1)
            rows = pa.array(found[0].astype(np.int64) + first)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), batch.column("toxic").take(rows), pa.array(found[1].view(np.int64))],
                ["doc_id", "toxic", "feature"])


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """At most ``per_class`` toxic and as many other labelled documents, chosen by a hash of doc_id."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    order = F.xxhash64("doc_id", F.lit(5))
    chosen = [known.where(F.col("toxic") == k).orderBy(order, "doc_id").limit(per_class) for k in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id")


def telling_features(seen: DataFrame, docs_by_class: dict[int, int], count: int = FEATURES) -> DataFrame:
    """The features whose share of toxic documents differs most from that of the others."""
    shares = seen.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).where("n >= 3")
    toxic, clean = max(docs_by_class.get(1, 0), 1), max(docs_by_class.get(0, 0), 1)
    p, q = F.col("toxic") / toxic, (F.col("n") - F.col("toxic")) / clean
    gap = F.abs(p - q) / F.sqrt((p + q) / 2 * (1 - (p + q) / 2) + 1.0 / (toxic + clean))
    return shares.select("feature", gap.alias("gap"), (p > q).alias("toxic_side")).orderBy(F.desc("gap"), "feature").limit(count)


def fit_severity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS,
                 features: int = FEATURES) -> SeverityModel:
    """Fit the ordinal regression on a bounded sample of labelled documents (see SAMPLE_PER_CLASS).

    ``labels`` holds doc_id and toxic (0 or 1; other values are ignored).  Thresholds are shifted
    back to the share of toxic documents among all labels.  Without labels of both classes
    every document gets severity 0.
    """
    sample = labelled_sample(docs, labels, per_class)
    seen = cut_lineage(sample.mapInArrow(_feature_rows, "doc_id long, toxic int, feature long"), "features")
    drawn = dict(seen.groupBy("toxic").agg(F.countDistinct("doc_id")).collect())
    if len(drawn) < 2:
        return SeverityModel(np.zeros(0, np.int64), np.zeros(0), np.array([np.inf]))
    chosen = telling_features(seen, drawn, features).collect()
    chosen = sorted((r["feature"], r["gap"], r["toxic_side"]) for r in chosen)
    hashes = np.array([c[0] for c in chosen], np.int64)
    # At most 2 * per_class rows of at most ``features`` numbers.
    rows = (seen.join(F.broadcast(seen.sparkSession.createDataFrame([(int(h), i) for i, h in enumerate(hashes)],
                                                                    "feature long, place int")), "feature", "left")
            .groupBy("doc_id", "toxic").agg(F.collect_list("place").alias("places")).orderBy("doc_id").collect())
    matrix = np.zeros((len(rows), len(hashes)), np.float32)
    for i, row in enumerate(rows):
        matrix[i, row["places"]] = 1
    toxic = np.array([r["toxic"] for r in rows])
    # Features of the toxic side that hardly occur elsewhere count towards the grade.
    evidence = matrix[:, np.array([c[2] for c in chosen], bool)].sum(axis=1)
    grades = toxic + (toxic * (evidence > np.median(evidence[toxic == 1])))
    weights, thresholds = cumulative_logit(matrix, grades)
    all_labels = dict(labels.where("toxic in (0, 1)").groupBy("toxic").count().collect())
    shift = np.log(drawn[1] / drawn[0]) - np.log(all_labels[1] / all_labels[0])
    return SeverityModel(hashes, weights, thresholds + shift)


def cumulative_logit(x: np.ndarray, grades: np.ndarray, penalty: float = 0.1,
                     tolerance: float = 1e-4, max_steps: int = 3_000) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds of ``P(grade >= k) = logistic(x @ w - threshold_k)``.

    Minimises the negative log likelihood plus ``penalty / 2 * |w|^2`` by accelerated descent.
    """
    top = int(grades.max())
    rows = np.arange(len(grades))
    start = np.array([np.log(max((grades < k).sum(), 1) / max((grades >= k).sum(), 1)) for k in range(1, top + 1)])
    start = np.maximum.accumulate(start + 1e-3 * np.arange(top))
    point = np.concatenate((np.zeros(x.shape[1]), start))
    ahead, previous, momentum = point.copy(), point, 1.0
    # A bound on the curvature: half the largest squared singular value (power iteration), plus the penalty.
    v = np.ones(x.shape[1], np.float32)
    for _ in range(20):
        v = x.T @ (x @ (v / np.linalg.norm(v)))
    step = 1 / (0.5 * (float(np.linalg.norm(v)) + len(rows)) + penalty)

    def gradient(at: np.ndarray) -> np.ndarray:
        weights, cuts = at[:-top], at[-top:]
        tail = 1 / (1 + np.exp(-np.clip((x @ weights.astype(np.float32))[:, None] - cuts, -30, 30)))
        tail = np.concatenate((np.ones((len(rows), 1)), tail, np.zeros((len(rows), 1))), axis=1)
        slope = tail * (1 - tail)
        share = np.maximum(tail[rows, grades] - tail[rows, grades + 1], 1e-12)
        by_score = -(slope[rows, grades] - slope[rows, grades + 1]) / share
        by_cut = np.zeros((len(rows), top + 2))
        by_cut[rows, grades] = slope[rows, grades] / share
        by_cut[rows, grades + 1] -= slope[rows, grades + 1] / share
        return np.concatenate((x.T @ by_score.astype(np.float32) + penalty * weights, by_cut[:, 1:-1].sum(axis=0)))

    for _ in range(max_steps):
        slope = gradient(ahead)
        point = ahead - step * slope
        point[-top:] = np.maximum.accumulate(point[-top:])
        if np.abs(slope).max() <= tolerance * len(rows):
            break
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = point + (momentum - 1) / following * (point - previous)
        previous, momentum = point, following
    return point[:-top], point[-top:]


def grade_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Per document: doc_id, severity (expected grade), p_toxic (of grade 1 or more) and toxic
    (p_toxic of at least one half).

    Every word of the text counts.  Null and wordless texts have no evidence and are never toxic.
    Input rows map to output rows one to one; other columns are ignored.
    """
    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, count, rows, hashes in text_features(batch.column("text")):
                scores, likely = _scores(model, count, rows, hashes.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, count), pa.array(scores), pa.array(likely), pa.array(likely >= 0.5)],
                    ["doc_id", "severity", "p_toxic", "toxic"])
    return docs.select("doc_id", "text").mapInArrow(grade, "doc_id long, severity double, p_toxic double, toxic boolean")


def _scores(model: SeverityModel, count: int, rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    scores = np.zeros(count)
    if len(model.features):
        place = np.minimum(np.searchsorted(model.features, hashes), len(model.features) - 1)
        known = model.features[place] == hashes
        found = np.unique(rows[known] * len(model.features) + place[known])
        scores += np.bincount(found // len(model.features), model.weights[found % len(model.features)], count)
    tails = model.at_least(scores)
    tails[np.bincount(rows, minlength=count) == 0] = 0
    return tails.sum(axis=1), tails[:, 0]


def drop_toxic(docs: DataFrame, labels: DataFrame, labelled_docs: DataFrame | None = None) -> DataFrame:
    """``docs`` without the documents that a model fitted to ``labels`` finds toxic.

    The labels belong to ``labelled_docs``, by default to ``docs`` itself.
    """
    model = fit_severity(docs if labelled_docs is None else labelled_docs, labels)
    toxic = grade_severity(docs, model).where("toxic").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def severity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity of every document, by a model fitted to the label table."""
    docs = documents(spark, data_dir)
    return grade_severity(docs, fit_severity(docs, read_table(spark, data_dir, "labels")))
