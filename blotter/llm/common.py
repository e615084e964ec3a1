"""Inputs shared by the corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.broadcast import bounded_broadcast
from blotter.session import cut_lineage
from blotter.sources.tables import read_table

# One run of blank characters: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document table: doc_id, text, lang, source, n_chars."""
    return read_table(spark, data_dir, "documents")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is.

    ``lower`` is much faster than ``translate`` and agrees with it on pure ASCII text.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower()))


def uniform(key: Column, seed: int) -> Column:
    """A repeatable number in [0, 1) for each key."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))


def stand_in_id(text: Column) -> Column:
    """``doc_id``, or for rows without one a number made from ``text``.

    Equal texts get equal numbers.  They lie above common ids, so that a document with an id of its own comes first.
    """
    return F.coalesce("doc_id", F.xxhash64(text).bitwiseAND((1 << 61) - 1) + F.lit(1 << 62))


# Ids that may go to every task to pick or drop documents; beyond that the documents are shuffled by id.
MOST_IDS = 2_000_000


def drop_documents(docs: DataFrame, dropped: DataFrame, text: Column) -> DataFrame:
    """``docs`` without the rows whose :func:`stand_in_id` and text are in ``dropped`` (doc_id and text_check, the
    ``xxhash64`` of ``text``); of rows without an id and with equal ``text`` only one stays.

    Copies are few beside the documents, so it is their ids that travel.
    """
    dropped = bounded_broadcast(cut_lineage(dropped.select(F.col("doc_id").alias("dropped_id"), "text_check"), "dropped"), MOST_IDS)
    names = docs.columns

    def remaining(rows: DataFrame, number: Column) -> DataFrame:
        # The exclusive or keeps the texts from being hashed where no id matches.
        same = (number == F.col("dropped_id")) & (F.xxhash64(text).bitwiseXOR(F.col("text_check")) == 0)
        return rows.join(dropped, same, "left_anti")

    unnamed = docs.where("doc_id is null").withColumn("stand_in", stand_in_id(text)).dropDuplicates(["stand_in"])
    return remaining(docs.where("doc_id is not null"), F.col("doc_id")).select(names).unionAll(
        remaining(unnamed, F.col("stand_in")).select(names))
