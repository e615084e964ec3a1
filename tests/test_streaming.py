import os

import pyarrow.parquet as pq

from blotter.sources.ingest import ingest_reports, report_quarantine
from blotter.streaming.report_stream import curated_table, quarantine_table, start_report_stream


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_equals_batch_across_restarts(spark, odd, tmp_path):
    table = pq.read_table(os.path.join(odd, "incident_reports.parquet"))
    arrivals = tmp_path / "arrivals"
    arrivals.mkdir()
    # Files arrive out of time order: the newest rows first, then older ones.
    n = table.num_rows
    cuts = [0, n // 5, n // 2, 3 * n // 4, n]
    chunks = [table.slice(a, b - a) for a, b in zip(cuts, cuts[1:])]
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, chunk in enumerate(chunks[:2]):
        pq.write_table(chunk, arrivals / f"part{i}.parquet")
    start_report_stream(spark, str(arrivals), out, ckpt, files_per_batch=1).awaitTermination()
    for i, chunk in enumerate(chunks[2:], start=2):
        pq.write_table(chunk, arrivals / f"part{i}.parquet")
    start_report_stream(spark, str(arrivals), out, ckpt, files_per_batch=1).awaitTermination()
    # A third start finds nothing new and must not duplicate anything.
    start_report_stream(spark, str(arrivals), out, ckpt).awaitTermination()
    batch = ingest_reports(spark, odd)
    assert _rows(curated_table(spark, out).select(*batch.columns)) == _rows(batch)
    q = report_quarantine(spark, odd)
    assert _rows(quarantine_table(spark, out).select(*q.columns)) == _rows(q)


def test_replayed_batch_overwrites(spark, sf001, tmp_path):
    table = pq.read_table(os.path.join(sf001, "incident_reports.parquet"))
    arrivals = tmp_path / "a"
    arrivals.mkdir()
    pq.write_table(table, arrivals / "p.parquet")
    out, ckpt = str(tmp_path / "o"), str(tmp_path / "c")
    start_report_stream(spark, str(arrivals), out, ckpt).awaitTermination()
    first = curated_table(spark, out).count()
    # Simulate a crash after the batch's files were written but before its commit was recorded.
    commits = os.path.join(ckpt, "commits")
    for name in os.listdir(commits):
        os.remove(os.path.join(commits, name))
    start_report_stream(spark, str(arrivals), out, ckpt).awaitTermination()
    assert curated_table(spark, out).count() == first
