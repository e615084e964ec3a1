"""Find benchmark passages in training documents.

Every run of ten consecutive benchmark words (or a whole item of fewer) goes into a hash table
that is broadcast after a check of its size.  Documents are scanned word by word; a window whose
hash is in the table is compared word for word, so a hit is always a true match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import ascii_lower, documents
from blotter.operators.broadcast import bounded_broadcast
from blotter.sources.tables import read_table

WINDOW_WORDS = 10
# Letters, digits and everything outside ASCII, once A-Z are in lower case.
ALNUM_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The same words where A-Z are still there.
CASED_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(ALNUM_WORD), F.lit(0))


def benchmark_windows(benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of each item: item_id (as text), gram (its words), size and gram_key."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                             _words(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = items.withColumn("size", F.least(F.size("words"), F.lit(width)))
    starts = items.select("item_id", "words", "size", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("at"))
    return (starts.select("item_id", "size", F.slice("words", F.col("at"), F.col("size")).alias("gram")).distinct()
            .withColumn("gram_key", F.xxhash64("gram")))


def benchmark_hits(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Every occurrence of a benchmark window: doc_id, text_key, at (first word), size and item_id."""
    # Windows are as long as the shortest items at least, so there are at most ten sizes.
    sizes = sorted(r[0] for r in windows.select("size").distinct().collect())
    known = bounded_broadcast(windows)
    words = docs.select("doc_id", F.xxhash64("text").alias("text_key"), _words(F.col("text")).alias("words"))
    places = words.select("doc_id", "text_key", "words", F.posexplode_outer("words").alias("at", "word"))
    # Compared on candidates only; a plain equality would become a slow array key of the join.
    same = F.forall(F.zip_with("seen", "gram", lambda a, b: a == b), lambda equal: equal)

    def of_size(size: int) -> DataFrame:
        seen = places.where(F.col("at") <= F.size("words") - size).withColumn("seen", F.slice("words", F.col("at") + 1, size))
        return (seen.withColumn("gram_key", F.xxhash64("seen")).join(known.where(F.col("size") == size), "gram_key")
                .where(same).select("doc_id", "text_key", "at", "size", "item_id"))

    if not sizes:
        return places.where(F.lit(False)).select("doc_id", "text_key", "at", F.lit(0).alias("size"), F.lit("").alias("item_id"))
    return reduce(DataFrame.unionAll, [of_size(size) for size in sizes])


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document stands in a benchmark window.

    Returns doc_id, n_words, n_hit (words inside any occurring window), n_items (items with an
    occurring window), items_sha256 (digest of their sorted, comma-joined ids) and contaminated,
    one row per input row.  Null and wordless texts have no hits; items without words match
    nothing; items without an id count as one item with an empty id.  Other columns are ignored.
    """
    hits = benchmark_hits(docs, benchmark_windows(benchmark, width)).groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("at", "size")).alias("spans"), F.collect_set("item_id").alias("items"))
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["at"], s["at"] + s["size"] - 1))))
    hits = hits.select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"),
                       F.size(covered).cast("long").alias("n_hit"), F.array_sort("items").alias("items"))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                       F.regexp_count(text, F.lit(CASED_WORD)).cast("long").alias("n_words"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return (rows.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.size(items).cast("long").alias("n_items"),
                    F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                    F.col("n_hit").isNotNull().alias("contaminated")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the documents in which a benchmark window occurs."""
    hits = benchmark_hits(docs, benchmark_windows(benchmark, width)).select(
        F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key")).distinct()
    found = docs["doc_id"].eqNullSafe(hits["hit_id"]) & (F.xxhash64(docs["text"]) == hits["hit_key"])
    return docs.join(hits, found, "left_anti")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in the whole document table."""
    return contamination(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
