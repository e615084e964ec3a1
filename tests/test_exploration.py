import pytest

from blotter.plans import exploration as ex
from tests.conftest import assert_matches_sql

CASES = [
    (ex.category_share_ranking, ex.CATEGORY_SHARE_RANKING_SQL),
    (ex.top_category_year_counts, ex.TOP_CATEGORY_YEAR_COUNTS_SQL),
    (ex.top_category_month_counts, ex.TOP_CATEGORY_MONTH_COUNTS_SQL),
    (ex.period_counts, ex.PERIOD_COUNTS_SQL),
    (ex.category_month_series, ex.CATEGORY_MONTH_SERIES_SQL),
    (ex.seasonal_zscore_month, ex.SEASONAL_ZSCORE_MONTH_SQL),
    (ex.seasonal_zscore_hour, ex.SEASONAL_ZSCORE_HOUR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_share_ranking_ends_at_one(spark, sf001):
    rows = ex.category_share_ranking(spark, sf001).orderBy("rank").collect()
    assert rows[0]["rank"] == 1
    assert abs(rows[-1]["cum_share"] - 1.0) < 1e-12
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))


def test_year_counts_csv_round_trip(spark, sf001, tmp_path):
    from blotter.sources.text_files import read_year_counts, write_year_counts
    df = ex.top_category_year_counts(spark, sf001)
    path = str(tmp_path / "crime_year")
    write_year_counts(df, path)
    back = read_year_counts(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    assert [r["row_no"] for r in back.collect()] == list(range(1, df.count() + 1))
