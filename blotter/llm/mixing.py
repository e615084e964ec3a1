"""Mix documents to target weights by iterative proportional fitting.

Token counts are summed per cell (source, language, topic).  The cell weights are raked: scaled to
the source targets, then the language targets, then the topic targets, again and again until all
three hold.  A document of a cell is then drawn with the cell's calibrated rate.  Rates above one
repeat the document: the whole part is certain, the rest is drawn.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import WORD, documents, uniform
from blotter.session import cut_lineage

MARGINS = ("source", "language", "topic")
# Phrases that tell a document's topic; the first topic with a phrase in the text wins.
TOPIC_PHRASES = {
    "licensing": ("Licensed under", "is licensed", "All rights reserved", "Released under"),
    "tabular": (" | ",),
    "credentials": ("token = ", "password", "api_key"),
}
OTHER_TOPIC = "general"


def phrase_topic(text: Column, phrases: dict[str, tuple[str, ...]] | None = None) -> Column:
    """The first topic one of whose phrases occurs in the text, else ``general``."""
    out = None
    for topic, words in (phrases or TOPIC_PHRASES).items():
        found = F.lit(False)
        for word in words:
            found = found | F.contains(text, F.lit(word))
        out = F.when(found, topic) if out is None else out.when(found, topic)
    return out.otherwise(OTHER_TOPIC)


def mixing_units(docs: DataFrame, topic: Column | None = None) -> DataFrame:
    """Per row of ``docs``: the row itself as ``doc``, its source, language, topic and number of tokens.

    Null sources and languages form groups of their own; null texts have no tokens.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"), F.coalesce("source", F.lit("(none)")).alias("source"),
        F.coalesce("lang", F.lit("(none)")).alias("language"),
        F.coalesce(topic if topic is not None else phrase_topic(text), F.lit("(none)")).alias("topic"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_tokens"))


def tempered_rates(cells: DataFrame, exponent: float) -> DataFrame:
    """Cells with the ``rate`` that brings each to its token share to the power ``exponent``, scaled to sum to one.

    An exponent of one keeps the corpus as it is, zero weighs all cells alike.
    """
    raised = F.pow(F.col("n_tokens").cast("double"), F.lit(exponent))
    total, weight = cells.agg(F.sum("n_tokens"), F.sum(raised)).first()
    return cells.withColumn("rate", raised / F.col("n_tokens") * F.lit(float(total or 0) / (weight or 1.0)))


def margin_targets(rated: DataFrame) -> dict[str, DataFrame]:
    """The shares that cells with a ``rate`` give to the groups of each margin; they never contradict each other."""
    total = rated.agg(F.sum("n_tokens")).first()[0] or 1
    return {m: cut_lineage(rated.groupBy(m).agg((F.sum(F.col("rate") * F.col("n_tokens")) / F.lit(float(total))).alias("target")),
                           "targets") for m in MARGINS}


class TargetsNotMet(ValueError):
    """Raking ended before every margin had its target."""


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-6, max_sweeps: int = 300) -> DataFrame:
    """Cells with ``rate``, the factor that brings their tokens to the targets of every margin.

    Raking starts from the ``rate`` that the cells have, or from one.

    ``targets`` holds for each margin the share of all tokens that each of its groups should get.
    Groups without a target get rate 0.  Raises if the targets contradict each other, so that
    no rates within ``tolerance`` are found.
    """
    total = cells.agg(F.sum("n_tokens")).first()[0] or 0
    state = cells if "rate" in cells.columns else cells.withColumn("rate", F.lit(1.0))
    if not total:
        return state
    for _ in range(max_sweeps):
        for margin, target in targets.items():
            # Each step reads the state twice, so it is written down before the next one.
            state = cut_lineage(_scale(state, margin, target, total), "raking")
        if _largest_gap(state, targets, total) <= tolerance:
            return state
    raise TargetsNotMet(f"the target weights were not met within {max_sweeps} sweeps; they may contradict each other")


def default_rates(cells: DataFrame, exponent: float = 0.7, max_sweeps: int = 20) -> DataFrame:
    """Cells raked from rate one to the margins that tempering each cell would give.

    So every margin gets its tempered share, while the cells inside stay as close to the corpus as the margins allow.  Where only a few
    documents link some groups, raking would take very many sweeps; then the tempered rates, which meet the same margins, are taken.
    """
    tempered = tempered_rates(cells, exponent)
    targets = margin_targets(tempered)
    try:
        return rake(cells, targets, max_sweeps=max_sweeps)
    except TargetsNotMet:
        return rake(tempered, targets)


def _shares(state: DataFrame, margin: str, target: DataFrame, total: int) -> DataFrame:
    shares = state.groupBy(margin).agg((F.sum(F.col("rate") * F.col("n_tokens")) / F.lit(float(total))).alias("share"))
    return shares.join(target, margin, "left").select(margin, "share", F.coalesce("target", F.lit(0.0)).alias("target"))


def _scale(state: DataFrame, margin: str, target: DataFrame, total: int) -> DataFrame:
    factor = _shares(state, margin, target, total).select(
        margin, F.when(F.col("share") > 0, F.col("target") / F.col("share")).otherwise(0.0).alias("factor"))
    return state.join(factor, margin).withColumn("rate", F.col("rate") * F.col("factor")).drop("factor")


def _largest_gap(state: DataFrame, targets: dict[str, DataFrame], total: int) -> float:
    gaps = [_shares(state, margin, target, total).select(F.abs(F.col("share") - F.col("target")).alias("gap"))
            for margin, target in targets.items()]
    return reduce(DataFrame.unionAll, gaps).agg(F.max("gap")).first()[0] or 0.0


def mix_to_targets(docs: DataFrame, exponent: float = 0.7, size: float = 1.0, seed: int = 17,
                   targets: dict[str, DataFrame] | None = None, topic: Column | None = None) -> DataFrame:
    """Draw documents so that sources, languages and topics get their target share of the tokens.

    ``size`` is the expected number of tokens drawn, as a share of those in ``docs``; ``targets``
    (margin name to a table of group and ``target`` share) default to those of
    :func:`default_rates`.  Returns
    doc (the input row), source, language, topic, n_tokens, rate (expected copies) and copies
    (drawn, at least one).  The draw depends on doc_id and seed only.  Documents without words
    carry no weight and are left out.  Rows that repeat a doc_id are drawn together.  An empty
    table stays empty.
    """
    units = mixing_units(docs, topic)
    cells = cut_lineage(units.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("n_tokens")).where("n_tokens > 0"), "cells")
    rated = default_rates(cells, exponent) if targets is None else rake(cells, targets)
    rates = rated.select(*MARGINS, (F.col("rate") * F.lit(size)).alias("rate"))
    drawn = units.where("n_tokens > 0").join(rates, list(MARGINS))
    whole = F.floor("rate")
    extra = (uniform(F.col("doc.doc_id"), seed) < F.col("rate") - whole).cast("long")
    return (drawn.withColumn("copies", whole + extra).where("copies > 0")
            .select("doc", *MARGINS, "n_tokens", "rate", "copies"))


def draw_documents(docs: DataFrame, **options) -> DataFrame:
    """The drawn rows of ``docs`` as they are, with ``copies``, the number of times to train on each.

    Takes the options of :func:`mix_to_targets`.  A column ``copies`` of the input is replaced.
    """
    drawn = mix_to_targets(docs, **options)
    return drawn.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c != "copies"], "copies")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole document table, mixed to tempered shares of its sources, languages and topics."""
    mixed = mix_to_targets(documents(spark, data_dir))
    return mixed.select("doc.doc_id", *MARGINS, "n_tokens", "rate", "copies")
