"""Streaming ingest of report files, equal in result to the batch ingest.

Report files arriving in a folder are read by Structured Streaming's file source; each
micro-batch is split into curated rows and quarantined rows by the same expressions as the
batch ingest.  Every batch is written to folders named by its batch id in overwrite mode, so
when a stopped query restarts and replays its last uncommitted batch (the offset log fixes
which files that batch holds), the replay replaces its earlier partial output instead of
duplicating it.  Progress lives in the checkpoint folder; the file source remembers which
files it has seen, so restarts neither lose nor repeat files.  Results do not depend on
arrival order: each row is validated on its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from blotter.session import scratch_path
from blotter.sources.ingest import curate_reports
from blotter.sources.tables import REPORTS_SCHEMA


def _write_batch(output_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        curated, quarantine = curate_reports(batch)
        curated.write.mode("overwrite").parquet(os.path.join(output_dir, "reports", f"batch_id={batch_id}"))
        quarantine.write.mode("overwrite").parquet(
            os.path.join(output_dir, "report_quarantine", f"batch_id={batch_id}"))
    return write


def start_report_stream(spark: SparkSession, source: str, output_dir: str, checkpoint: str,
                        files_per_batch: int | None = None, available_now: bool = True):
    """Start the ingest query over report files matching ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(REPORTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)
    writer = stream.writeStream.foreachBatch(_write_batch(output_dir)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def curated_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """The curated reports written so far (all batches)."""
    return spark.read.parquet(os.path.join(output_dir, "reports")).drop("batch_id")


def quarantine_table(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(output_dir, "report_quarantine")).drop("batch_id")


def stream_ingest_reports(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                          source_glob: str = "incident_reports*.parquet") -> DataFrame:
    """Ingest every report file of ``data_dir`` that has arrived, as a stream run to
    completion, and return the curated table.  Re-running with the same ``output_dir``
    resumes from the recorded progress."""
    out = output_dir or scratch_path(spark, "report-stream")
    query = start_report_stream(spark, os.path.join(data_dir, source_glob), out, os.path.join(out, "_progress"))
    query.awaitTermination()
    return curated_table(spark, out)
