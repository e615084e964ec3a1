import pytest
from pyspark.sql import functions as F

from blotter.plans import features as fe
from blotter.plans import mapping
from blotter.sources import ingest
from blotter.sources.tables import reports
from tests.conftest import assert_matches_sql, duck


def test_ingest_partitions_input(spark, odd, tmp_path):
    out = str(tmp_path / "curated")
    curated = ingest.ingest_reports(spark, odd, out)
    q = spark.read.parquet(out + "/report_quarantine")
    c = spark.read.parquet(out + "/reports")
    n = reports(spark, odd).count()
    n_curated = c.count()
    assert n_curated + q.count() == n
    assert c.join(q, "row_no").count() == 0
    assert curated.count() == c.count()
    assert {r[0] for r in q.select("reason").distinct().collect()} <= {"empty", "bad_layout", "impossible_time"}
    want = duck(odd, "SELECT count(*) FROM incident_reports WHERE NOT coalesce(regexp_full_match(dates, "
                     "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND "
                     "try_strptime(dates, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)")[0][0]
    assert q.count() == want
    ingest.ingest_reports(spark, odd, out)
    assert spark.read.parquet(out + "/reports").count() == n_curated


def test_ingest_queries_keeps_all(spark, odd):
    cur = ingest.ingest_queries(spark, odd)
    assert cur.count() == spark.read.parquet(odd + "/incident_queries.parquet").count()
    r = ingest.unreadable_query_counts(cur).first()
    assert r["n_unreadable_time"] == cur.where(F.col("ts").isNull()).count()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_curated_tables_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(ingest.ingest_reports(spark, data_dir), data_dir, ingest.CURATED_REPORTS_SQL)
    assert_matches_sql(ingest.ingest_queries(spark, data_dir), data_dir, ingest.CURATED_QUERIES_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quarantine_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(ingest.report_quarantine(spark, data_dir), data_dir, ingest.REPORT_QUARANTINE_SQL)


def test_points_that_are_no_numbers_count_as_missing(spark, sf001, tmp_path):
    """Every hundredth coordinate is spoiled for the test."""
    for name, key in (("incident_reports", "row_no"), ("incident_queries", "id")):
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        spoiled = F.when(F.col(key) % 300 == 0, F.lit(float("nan"))).when(F.col(key) % 300 == 100, F.lit(float("-inf"))).when(
            F.col(key) % 300 == 200, F.lit(float("inf")))
        table.withColumn("x", F.coalesce(spoiled, "x")).write.parquet(f"{tmp_path}/spoiled/{name}.parquet")
        table.withColumn("x", F.when(spoiled.isNull(), F.col("x"))).write.parquet(f"{tmp_path}/missing/{name}.parquet")
    for job in (fe.scaled_features, mapping.grid_cell_counts):
        got, want = (sorted(map(str, job(spark, f"{tmp_path}/{folder}").collect())) for folder in ("spoiled", "missing"))
        assert got == want and got
