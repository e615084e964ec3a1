"""Typed scans of the incident tables.

Every table is Parquet, one folder per data set.  Scans pass an explicit schema so that a
projection reads only the needed columns and filters reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORTS_SCHEMA = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("dates", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("descript", T.StringType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("pd_district", T.StringType()),
    T.StructField("resolution", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])

QUERIES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("dates", T.StringType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("pd_district", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])

TRUTH_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("category", T.StringType()),
])

GROUPS_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("prob_column", T.StringType()),
    T.StructField("collar", T.StringType()),
    T.StructField("violent", T.BooleanType()),
])

SCHEMAS = {
    "incident_reports": REPORTS_SCHEMA,
    "incident_queries": QUERIES_SCHEMA,
    "query_truth": TRUTH_SCHEMA,
    "offense_groups": GROUPS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of a data set; known tables are read with their explicit schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def with_finite_points(df: DataFrame) -> DataFrame:
    """``df`` with null for every coordinate that is NaN or infinite, so that one bad point can't spoil a mean."""
    return df.withColumns({c: F.when(F.abs(c) < F.lit(float("inf")), F.col(c)) for c in ("x", "y")})


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled report table."""
    return with_finite_points(read_table(spark, data_dir, "incident_reports"))


def queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unlabelled query table."""
    return with_finite_points(read_table(spark, data_dir, "incident_queries"))


def truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hidden labels of most queries."""
    return read_table(spark, data_dir, "query_truth")


def offense_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed 39-row category lookup (probability column name, collar group, violent flag)."""
    return read_table(spark, data_dir, "offense_groups")


def submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """A submitted probability file: ``id`` plus one double column per category.

    Its columns depend on the submitter, so the schema is taken from the file itself.
    """
    return spark.read.parquet(table_path(data_dir, "submission_probs"))
