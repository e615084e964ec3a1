"""Headed CSV files: typed reads of the report exports and the yearly-count file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from blotter.sources.tables import QUERIES_SCHEMA, REPORTS_SCHEMA

YEAR_COUNTS_SCHEMA = T.StructType([
    T.StructField("row_no", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("n", T.LongType()),
])


def read_reports_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV export of reports, read with the report schema (no inference pass)."""
    return spark.read.schema(REPORTS_SCHEMA).option("header", True).csv(path)


def read_queries_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(QUERIES_SCHEMA).option("header", True).csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Any headed CSV with column types inferred by Spark (an extra pass over the data)."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def write_year_counts(df: DataFrame, path: str) -> None:
    """Write the numbered yearly counts as one headed text file, ordered by its row number."""
    df.orderBy("row_no").coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def read_year_counts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(YEAR_COUNTS_SCHEMA).option("header", True).csv(path)
