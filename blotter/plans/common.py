"""Shared derivations used by many jobs."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.calendar import parse_wallclock
from blotter.operators.broadcast import bounded_broadcast
from blotter.operators.encoding import PARTS
from blotter.session import cut_lineage

# Scored combinations of ``PARTS`` that may go to every task: about 13 years with 10 districts.
MOST_SETS = 300_000

# DuckDB expression with the same strict reading of a time text (used by the SQL statements).
SQL_TS = ("CASE WHEN regexp_full_match(dates, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
          "THEN try_strptime(dates, '%Y-%m-%d %H:%M:%S') END")


def with_time(df: DataFrame, text_col: str = "dates") -> DataFrame:
    """Add ``ts`` (strictly parsed) and its integer parts ``year, month, day, hour``."""
    return (df.withColumn("ts", parse_wallclock(text_col))
              .withColumns({"year": F.year("ts"), "month": F.month("ts"),
                            "day": F.dayofmonth("ts"), "hour": F.hour("ts")}))


def timed(df: DataFrame, text_col: str = "dates") -> DataFrame:
    """Rows whose time text is readable, with ``ts`` and its parts."""
    return with_time(df, text_col).where(F.col("ts").isNotNull())


def scored_by_parts(rows: DataFrame, score: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``rows`` with the columns that ``score`` adds to their distinct ``PARTS``, which are dropped.

    Rows with the same parts have the same indicators, so a model looks at each combination once, however many rows there are.
    """
    scored = score(rows.select(*PARTS).distinct())
    added = [c for c in scored.columns if c not in PARTS]
    scored = cut_lineage(scored.select(*[F.col(c).alias(f"set_{c}") for c in PARTS], *added), "scored-sets")
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"set_{c}")) for c in PARTS])
    return rows.join(bounded_broadcast(scored, MOST_SETS), same).drop(*PARTS, *[f"set_{c}" for c in PARTS])


def class_names(rows: DataFrame) -> list[str]:
    """The categories of ``rows`` in byte order."""
    return sorted((r[0] for r in rows.select("category").distinct().collect()), key=str.encode)


def sql_with_ts(statement: str) -> str:
    """Fill the ``{TS}`` placeholder of a DuckDB statement with the strict time reading."""
    return statement.replace("{TS}", SQL_TS)
