"""Turn raw documents into a training mix: toxic texts, copies and benchmark passages go, the rest is mixed.

Every stage takes (spark, docs, data_dir) and returns the documents that it keeps.  ``run`` writes
each result to the shared checkpoint folder before the next stage reads it, so a lost executor
never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.llm.common import documents
from blotter.llm.contamination import drop_contaminated
from blotter.llm.exact_copies import drop_exact_copies
from blotter.llm.mixing import draw_documents
from blotter.llm.near_copies import drop_near_copies
from blotter.llm.toxicity import drop_toxic
from blotter.session import cut_lineage
from blotter.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the severity model, fitted to the label table, does not find toxic."""
    return drop_toxic(docs, read_table(spark, data_dir, "labels"), documents(spark, data_dir))


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of every distinct text."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, which share at least 80 percent of their shingles."""
    return drop_near_copies(docs, percent=80)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no window of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn by source, language and topic, with the number of copies to train on."""
    return draw_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_copies", without_exact_copies),
    ("near_copies", without_near_copies),
    ("decontamination", without_benchmark_passages),
    ("mixing", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the document table."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), name)
    return docs
