"""Find credentials in documents and drop false alarms with a random forest.

Candidates are long runs of key characters that mix in digits, and whatever is assigned to a credential's
name, be it short or without a digit.  The forest judges each by its length, the changes between
letters, digits and signs along it, the part that everyday word pieces cover, whether it looks
like a path, and the words around it.  It is trained on labelled findings.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import BLANKS, documents
from blotter.session import cut_lineage

MIN_LENGTH = 16
# Everyday word pieces; what they cover of a candidate speaks against a random key.
WORD_PIECES = ("the", "ing", "tion", "and", "ent", "ment", "ver", "der", "ein", "ich", "que", "est", "are", "con",
               "com", "www", "http", "html", "page", "file", "user", "test", "data", "index", "image")
# Authors and secretaries are none.
CREDENTIAL_NAMES = r"(?i)(?:token|secret(?!ar)|passw(?:or)?d|api_?key|access_?key|credential|auth(?!or(?!i)))"
# A credential's name up to the value: the rest of the name, quotes, a sign and an opening quote.
NAME_END = r"[A-Za-z0-9_\-]*[\"'`\]]*"
ASSIGNMENT = CREDENTIAL_NAMES + NAME_END + r"\s*[=:]+>?\s*(?:(?:Bearer|Basic)\s+)?[\"'`]?"
# A quoted value ends with a quote, another one also where the next field begins.  The scheme of an
# authorization is no value.
ASSIGNED = ASSIGNMENT + r"(?!(?<=authorization[\"'`:=\s]{1,6})(?:Bearer|Basic)$)((?:(?<=[\"'`])[^\s\"'`]+|[^\s\"'`,;&<>(){}\[\]=:]+[^\s\"'`,;&<>(){}\[\]]*))"
# The end of the words ahead, if a credential's name there still waits for its value.
WAITING = "(" + CREDENTIAL_NAMES + NAME_END + r"\s*(?:[=:]+>?\s*(?:Bearer|Basic)?)?)$"
HARMLESS_NAMES = r"(?i)(?:example|sample|test|dummy|uuid|sha\d*|md5|commit|phone|card|order|invoice)"
FEATURES = ("length", "transitions", "digit_share", "upper_share", "distinct_share", "dictionary_share", "path_signs",
            "quoted", "assigned", "credential_near", "harmless_near")
# Labelled findings used of each class.
SAMPLE_PER_CLASS = 20_000


def candidates(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Possible secrets: doc_id, word_no, word, candidate (without quotes and marks), before and after.

    These are all runs of ``min_length`` or more key characters with a digit, and all values assigned to a
    credential's name.  ``word`` is the part of the blank-delimited word that holds the candidate and the name ahead
    of it; ``before`` holds the three words ahead and ``after`` the next one.
    """
    words = docs.select("doc_id", F.split("text", BLANKS).alias("words"))
    # Word numbers first: most texts have neither a long word with a digit nor a credential's name.
    long_ones = F.filter("words", lambda w: (F.length(w) >= min_length) & w.rlike(r"\d"))
    names = F.filter("words", lambda w: w.rlike(CREDENTIAL_NAMES))
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.array_contains("long_ones", F.col("words")[i])
                      | F.arrays_overlap("names", F.slice("words", F.greatest(i - 2, F.lit(1)), F.least(i + 1, F.lit(4)))))
    found = (words.withColumns({"long_ones": F.array_distinct(long_ones), "names": F.array_distinct(names)})
             .where((F.size("long_ones") > 0) | (F.size("names") > 0)).select("doc_id", "words", F.explode(places).alias("word_no")))
    at = F.col("word_no")
    near = found.select(
        "doc_id", "word_no", F.col("words")[at].alias("whole"),
        F.array_join(F.slice("words", F.greatest(at - 2, F.lit(1)), F.least(at, F.lit(3))), " ").alias("before"),
        F.coalesce(F.get("words", at + 1), F.lit("")).alias("after"))
    # A name ahead is put in front of the word, so that one pattern finds its value wherever the blanks are.
    joined = near.withColumn("joined", F.concat_ws(" ", F.regexp_extract("before", WAITING, 1), "whole"))
    run = rf"[A-Za-z0-9+/_=.\-]{{{min_length},}}"
    # A name shorter than a key may precede a run.
    named_run = rf"(?:[A-Za-z0-9_.\-]{{1,{min_length - 1}}}[\"'`]?[=:][\"'`]?)?[\"'`]?({run})"
    rest = F.regexp_replace("joined", ASSIGNED, " ")

    def pieces(text: Column, pattern: str) -> Column:
        return F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("word"),
                            F.regexp_extract_all(text, F.lit(pattern), F.lit(1)).alias("candidate"))

    runs = F.filter(pieces(rest, named_run), lambda p: p["candidate"].rlike("[0-9]"))
    return joined.select("doc_id", "word_no", "before", "after", F.explode(F.concat(pieces(F.col("joined"), ASSIGNED), runs)).alias("piece")).select(
        "doc_id", "word_no", "piece.word", "piece.candidate", "before", "after")


def candidate_features(found: DataFrame) -> DataFrame:
    """``found`` with the columns named in FEATURES."""
    text, near = F.col("candidate"), F.concat_ws(" ", "before", "word", "after")
    size = F.length(text).cast("double")

    def share(pattern: str, of: Column = text) -> Column:
        return 1 - F.length(F.regexp_replace(of, pattern, "")) / size

    # Each class of characters becomes one sign, then each run one; their number is that of the changes.
    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, "[A-Za-z]+", "a"), "[0-9]+", "0"), "[^a0]+", "-")
    return found.withColumns({
        "length": size,
        "transitions": (F.length(classes) - 1) / size,
        "digit_share": share("[0-9]"),
        "upper_share": share("[A-Z]"),
        "distinct_share": F.size(F.array_distinct(F.split(text, ""))) / size,
        "dictionary_share": share("(?:" + "|".join(sorted(WORD_PIECES, key=len, reverse=True)) + ")", F.lower(text)),
        "path_signs": F.regexp_count(text, F.lit(r"[/.]")).cast("double"),
        "quoted": F.col("word").rlike("[\"'`]").cast("double"),
        "assigned": F.concat_ws(" ", "before", "word").rlike("[=:]\\s*[\"'`]?[A-Za-z0-9+/_=.\\-]{8,}").cast("double"),
        "credential_near": near.rlike(CREDENTIAL_NAMES).cast("double"),
        "harmless_near": near.rlike(HARMLESS_NAMES).cast("double"),
    })


def label_by_name(found: DataFrame) -> DataFrame:
    """Labelled findings for corpora without reviewed ones: ``label`` is 1 for a value assigned to a credential's
    name that is not a plain number, 0 for plain numbers and values without such a name."""
    # The word of an assigned value holds the name as well.
    named = F.col("word").rlike(ASSIGNMENT)
    return found.withColumn("label", (named & ~F.col("candidate").rlike("^[0-9.\\-]+$")).cast("double"))


def find_secrets(docs: DataFrame, findings: DataFrame | None = None, per_class: int = SAMPLE_PER_CLASS,
                 trees: int = 20, depth: int = 6, seed: int = 3) -> DataFrame:
    """Every candidate of every text with the forest's verdict.

    ``findings`` are reviewed candidates (the columns of :func:`candidates` and ``label``, 1 for a true
    secret); without them the candidates are labelled by name.  At most ``per_class`` of each label,
    chosen by hash, train the forest.  Returns doc_id, word_no, length, value_sha256 (never
    the value itself), probability and is_secret.  If all labels are the same, every candidate gets
    that label.  Null texts have no candidates; repeated rows are reported again; other columns are ignored.
    """
    found = cut_lineage(candidate_features(candidates(docs)), "candidates")
    known = label_by_name(found) if findings is None else candidate_features(findings)
    order = F.xxhash64("candidate", "before", "doc_id", "word_no")
    parts = [known.where(F.col("label") == k).orderBy(order).limit(per_class) for k in (0.0, 1.0)]
    sample = cut_lineage(parts[0].unionAll(parts[1]).select("label", *FEATURES), "findings")
    labels = [r[0] for r in sample.select("label").distinct().collect()]
    if len(labels) < 2:
        judged = found.withColumn("probability", F.lit(float(labels[0]) if labels else 0.0))
    else:
        rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(rows.transform(sample))
        judged = (forest.transform(rows.transform(found.drop("probability")))
                  .withColumn("probability", vector_to_array("probability")[1]))
    return judged.select("doc_id", "word_no", F.col("length").cast("long").alias("length"),
                         F.sha2("candidate", 256).alias("value_sha256"), "probability",
                         (F.col("probability") >= 0.5).alias("is_secret"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates in the whole document table and which of them are secrets."""
    return find_secrets(documents(spark, data_dir))
