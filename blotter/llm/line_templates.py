"""Drop lines that follow a template recurring across documents.

A fixed-depth tree sorts lines by their number of words and their first words, with every word that
holds a digit as a variable.  Inside a leaf, the words behind these first ones that most texts have at their
place form a line's template, and the others are variables.  Words are only ranked against each other, so a field with a
hundred values stays a variable however often each value occurs.  Lines whose template many
different texts share are boilerplate: licence notes, menus, log lines, page footers.
So are lines without a template, too short or mostly numbers, that recur word for word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import WORD, documents
from blotter.session import cut_lineage

VARIABLE = "<*>"
# A word with a digit in it; no other word is read more than once.
NUMBERED_WORD = r"(?<!\S)[^\s\d]*+\d\S*"
LEADING_WORDS = 3
LEAF, LINE = "leaf", ["leaf", "line_key"]


def line_keys(docs: DataFrame, constant_share: float) -> DataFrame:
    """Every line with a word: doc_id, text_key, line_no, leaf, line_key and literal.

    ``literal`` lines have fewer than LEADING_WORDS words or too few without a digit for a template; their key
    is that of their original words.  The key of the others leaves numbers open.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.arrays_zip(
        F.split("text", "\n").alias("line"), F.split(F.regexp_replace("text", NUMBERED_WORD, VARIABLE), "\n").alias("open"))).alias("line_no", "l"))
    words = lines.where(F.col("l.line").rlike(WORD)).withColumn("words", F.regexp_extract_all("l.open", F.lit(WORD), F.lit(0)))
    constants = F.size(F.filter("words", lambda w: w != VARIABLE))
    literal = (F.size("words") < LEADING_WORDS) | (constants < F.ceil(F.size("words") * F.lit(constant_share)))
    return words.withColumn("literal", literal).select(
        "doc_id", "text_key", "line_no", F.xxhash64(F.size("words"), F.slice("words", 1, LEADING_WORDS)).alias("leaf"),
        F.when(F.col("literal"), F.xxhash64(F.regexp_extract_all("l.line", F.lit(WORD), F.lit(0))))
        .otherwise(F.xxhash64("words")).alias("line_key"), "literal")


def _shared(keys: DataFrame, by: list[str], min_texts: int) -> DataFrame:
    """The groups that at least ``min_texts`` different texts have."""
    return (keys.select(*by, "text_key").distinct().groupBy(*by).agg(F.count(F.lit(1)).alias("texts"))
            .where(F.col("texts") >= min_texts))


def recurring_lines(docs: DataFrame, keys: DataFrame, min_texts: int, constant_share: float) -> DataFrame:
    """Leaf and line_key of every line that recurs in ``min_texts`` different texts, by template or word for word."""
    literal, open_ones = keys.where("literal"), keys.where("not literal")
    busy = open_ones.join(_shared(open_ones, [LEAF], min_texts).select(LEAF), LEAF)
    # One occurrence stands for all equal lines, so a line in a third of all documents is one row from here on.
    counts = _shared(busy, LINE, 1)
    samples = busy.groupBy(*LINE).agg(F.min(F.struct("doc_id", "text_key", "line_no")).alias("at")).join(counts, LINE)
    wanted = samples.groupBy("at.doc_id", "at.text_key").agg(F.collect_list(F.struct("at.line_no", *LINE, "texts")).alias("wanted"))
    wanted = wanted.select(F.col("doc_id").alias("in_doc"), F.col("text_key").alias("in_text"), "wanted")
    same = F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("text_key") == F.col("in_text"))
    found = (docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).join(wanted, same)
             .select(F.split(F.regexp_replace("text", NUMBERED_WORD, VARIABLE), "\n").alias("lines"), F.explode("wanted").alias("w")))
    split = found.select("w.leaf", "w.line_key", "w.texts", F.regexp_extract_all(
        F.col("lines")[F.col("w.line_no")], F.lit(WORD), F.lit(0)).alias("words"))
    # The leaf fixes the first words already, so only those behind them tell one sentence from another.
    behind = F.filter(F.transform("words", lambda w, i: F.struct(i.alias("at"), w.alias("word"))),
                      lambda p: (p["at"] >= LEADING_WORDS) & (p["word"] != VARIABLE))
    rest = split.select(*LINE, "texts", behind.alias("rest")).withColumn("needed", F.ceil(F.size("rest") * F.lit(constant_share)).cast("int"))
    words = cut_lineage(rest.select(*LINE, "texts", "needed", F.explode_outer("rest").alias("w")).select(*LINE, "texts", "needed", "w.*")
                        .distinct(), "line-words")

    place = [LEAF, "at", "word"]
    # A word that too few texts have at its place can't be in a template that enough of them share.
    common = words.where("needed > 0").groupBy(*place).agg(F.sum("texts").alias("n")).where(F.col("n") >= min_texts)
    templates = (words.join(common, place).groupBy(*LINE, "needed")
                 .agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("rank"), "at", "word"))).alias("ranked"))
                 .where(F.size("ranked") >= F.col("needed")).withColumn("template", F.xxhash64(F.slice("ranked", 1, F.col("needed")))))
    # Lines that go on with numbers only, or not at all, have their leaf for a template.
    templates = templates.select(*LINE, "template").unionAll(words.where("needed = 0").select(*LINE, F.lit(0).cast("long").alias("template")))
    templates = cut_lineage(templates, "templates")
    recurring = _shared(busy.join(templates, LINE), [LEAF, "template"], min_texts)
    return templates.join(recurring, [LEAF, "template"], "left_semi").select(*LINE).unionAll(
        _shared(literal, LINE, min_texts).select(*LINE))


def drop_recurring_lines(docs: DataFrame, min_texts: int = 10, constant_share: float = 0.5) -> DataFrame:
    """Texts without the lines whose template at least ``min_texts`` different texts share.

    A template holds a line's first three words and ``constant_share`` of the words without a digit behind them, those that most
    texts have there.  Copies of a whole text count once, so a document is not emptied because it was copied.  Returns doc_id, n_lines, n_removed
    and text (the remaining lines), one row per input row.  Lines without a template go if ``min_texts``
    different texts hold them word for word; blank lines stay.  Null texts stay null and have no lines.  Other columns are ignored.
    """
    keys = cut_lineage(line_keys(docs, constant_share), "lines")
    recurring = recurring_lines(docs, keys, min_texts, constant_share)
    dropped = (keys.join(recurring, LINE, "left_semi").groupBy("doc_id", "text_key")
               .agg(F.collect_set("line_no").alias("dropped"))
               .select(F.col("doc_id").alias("in_doc"), F.col("text_key").alias("in_text"), "dropped"))
    rows = docs.select("doc_id", "text").withColumn("text_key", F.xxhash64("text"))
    lines = F.split("text", "\n")
    kept = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
        F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("dropped", i)), "\n"))
    same = F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("text_key") == F.col("in_text"))
    return rows.join(dropped, same, "left").select(
        "doc_id", F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_removed"), kept.alias("text"))


def boilerplate_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole document table without recurring lines."""
    return drop_recurring_lines(documents(spark, data_dir))
