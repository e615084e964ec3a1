"""Small invented documents for the tests, odd rows included."""

import random

from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                       T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                       T.StructField("n_chars", T.LongType())])


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):x}é" if rng.random() < 0.1 else f"Word{rng.randrange(vocabulary)}" for _ in range(words))


def odd_texts() -> list[str | None]:
    """Copies, shared passages, repeats inside a text, blanks, short, empty and null texts and a long one."""
    passage = prose(1, 90)
    return [prose(2, 60), passage + "\n" + prose(3, 40), prose(4, 50) + "\t" + passage + " " + prose(5, 5), prose(2, 60),
            None, "", " \n\t ", "one", "one two three", "one  two\nthree", "so " * 300, prose(6, 30) + " " + " ".join([prose(7, 25)] * 3),
            prose(8, 4000), prose(8, 4000) + " end", passage, passage.lower(), None]


def frame(spark, texts, ids=None, extra=False):
    rows = [(i if ids is None else ids[i], t, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    if extra:  # names that the operators use themselves
        for name in ("key", "found", "words", "kept", "n_words", "bucket", "text_sha256", "component", "copies", "topic"):
            docs = docs.selectExpr("*", f"'x' as {name}")
    return docs


def rows_by_id(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}
