"""Model-sized summaries of each part of a table."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def partial_results(df: DataFrame, summarise: Callable[[pd.DataFrame], Any]) -> list[Any]:
    """``summarise(batch)`` for every non-empty Arrow batch, brought to the driver.

    For summaries whose size depends on the model at hand, never on the number of rows.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"part": [pickle.dumps(summarise(batch))]})

    return [pickle.loads(row[0]) for row in df.mapInPandas(run, "part binary").collect()]


# Numbers that travel together when vectors are added up.
PIECE = 4096


def joined(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The batches, with consecutive ones joined until they have ``rows`` rows."""
    some, found = [], 0
    for batch in batches:
        some.append(batch)
        found += batch.num_rows
        if found >= rows:
            yield pa.concat_batches(some)
            some, found = [], 0
    if some:
        yield pa.concat_batches(some)


def summed(df: DataFrame, summarise: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """Total of ``summarise(batch)``, a vector of ``size`` numbers, over all Arrow batches of ``df``.

    Every task adds up its own batches; the sums are then cut into pieces and added piece by piece in
    other tasks, so the driver receives one vector however many tasks there are.
    """
    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += summarise(batch)
        yield _pieces({at: total[at:at + PIECE] for at in range(0, size, PIECE)})

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, values in zip(batch.column("at").to_pylist(), batch.column("values").to_pylist(), strict=True):
                found[at] = found.get(at, 0) + np.frombuffer(values)
        yield _pieces(found)

    schema = "at long, values binary"
    parts = df.mapInArrow(own, schema).repartition("at").mapInArrow(merged, schema)
    total = np.zeros(size)
    for row in parts.collect():
        total[row["at"]:row["at"] + PIECE] = np.frombuffer(row["values"])
    return total


def _pieces(values: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(values), pa.int64()), pa.array([v.tobytes() for v in values.values()], pa.binary())],
                                      ["at", "values"])
