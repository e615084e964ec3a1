"""Zipped CSV exports.

Spark has no ZIP codec, so archives are read with the ``binaryFile`` source, one row (and one
task) per archive; each task opens its archive and yields the CSV lines of every member.  The
lines then go through Spark's CSV reader, which infers the column types.  A task holds its packed
archives and a few thousand unpacked lines, however long the members are.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINES_AT_ONCE = 10_000


def _archive_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                for member in sorted(zf.namelist()):
                    if member.endswith("/"):
                        continue
                    with io.TextIOWrapper(zf.open(member), "utf-8", newline="") as text:
                        first = 0
                        for some in batched(text, LINES_AT_ONCE):
                            lines = "".join(some).splitlines()
                            yield pd.DataFrame({"archive": path, "member": member, "line_no": range(first, first + len(lines)),
                                                "line": lines})
                            first += len(lines)


def zipped_csv_lines(spark: SparkSession, source: str) -> DataFrame:
    """``archive, member, line_no, line`` for every line of every CSV inside the archives."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(source).select("path", "content")
    return files.mapInPandas(_archive_lines, "archive string, member string, line_no long, line string")


def read_zipped_csv(spark: SparkSession, source: str, header: bool = True) -> DataFrame:
    """Rows of the headed CSV files inside the ZIP archives at ``source``, types inferred.

    Every member must share one header; header lines of all members are dropped before parsing.
    """
    lines = zipped_csv_lines(spark, source)
    if header:
        first = lines.where(F.col("line_no") == 0).select("line").first()
        if first is None:
            return spark.createDataFrame([], "value string")
        head = first["line"]
        body = lines.where(F.col("line_no") > 0).select("line")
        text = spark.sparkContext.parallelize([head]).union(body.rdd.map(lambda r: r[0]))
        return spark.read.csv(text, header=True, inferSchema=True)
    return spark.read.csv(lines.select("line").rdd.map(lambda r: r[0]), header=False, inferSchema=True)
