"""Exact deduplication of documents that survives groups of copies holding a large share of all rows.

Equal texts are combined in three steps, and each step groups by the digest *and* the full
text, so a digest collision can never merge different documents:

1. every task combines the copies it reads (Spark's partial aggregation),
2. the survivors meet per digest and salt, so a huge group is spread over many tasks,
3. the winners of the salts are combined into one row per text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import BLANKS, MOST_IDS, documents, drop_documents, stand_in_id
from blotter.operators.broadcast import bounded_broadcast
from blotter.session import cut_lineage

SALTS = 16


def normalised_text(text: Column) -> Column:
    """``text`` with every run of blanks as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def text_winners(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per distinct text: text_sha256, text_check, keep_id (smallest doc_id), group_size."""
    rows = _fingerprints(docs.select("doc_id", normalised_text(F.col("text")).alias("body")), "doc_id", "body")
    salted = (rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
              .groupBy("text_sha256", "text_check", "salt", "body")
              .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    return (salted.groupBy("text_sha256", "text_check", "body")
            .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
            .drop("body"))


def _fingerprints(rows: DataFrame, *columns: str) -> DataFrame:
    """Add the digest of ``body`` and a second, independent hash."""
    return rows.select(*columns, F.sha2("body", 256).alias("text_sha256"), F.xxhash64("body").alias("text_check"))


def exact_copy_groups(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """For every row of ``docs`` (doc_id, text) the document that stands for its text.

    Returns doc_id, keep_id, group_size, kept and text_sha256, one row per input row.
    Null texts count as empty, so they are copies of each other and of blank-free empty
    texts.  Rows that repeat a doc_id with the same text share its ``kept`` value.  Rows
    without a doc_id count in their group but are never kept.  Other columns are ignored.
    """
    return _checked_groups(docs, salts).drop("text_check")


def _checked_groups(docs: DataFrame, salts: int) -> DataFrame:
    rows = _fingerprints(docs.select("doc_id", normalised_text(F.col("text")).alias("body")), "doc_id")
    return (rows.join(text_winners(docs, salts), ["text_sha256", "text_check"])
            .select("doc_id", "keep_id", "group_size",
                    F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"), "text_sha256", "text_check"))


def drop_exact_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """``docs`` with only the first document (smallest doc_id) of every distinct text.

    A document without a doc_id stays if no other one stands for its text.  Only texts whose digest repeats are compared, and only
    the ids of copies are joined back.
    """
    text = normalised_text(F.col("text"))
    named = docs.select(stand_in_id(text).alias("doc_id"), "text")
    prints = cut_lineage(named.select("doc_id", F.xxhash64(text).alias("text_check")), "digests")
    repeated = prints.groupBy("text_check").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("text_check")
    members = cut_lineage(prints.join(repeated, "text_check", "left_semi"), "repeated")
    # Written once, so that the texts without copies are not normalised again.
    suspects = cut_lineage(named.join(bounded_broadcast(members.select("doc_id").distinct(), MOST_IDS), "doc_id", "left_semi"), "suspects")
    groups = _checked_groups(suspects, salts).where("doc_id <> keep_id").select("doc_id", "text_check")
    return drop_documents(docs, groups, text)


def exact_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copy groups of the whole document table."""
    return exact_copy_groups(documents(spark, data_dir))
