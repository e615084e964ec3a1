import pytest

from blotter.plans import day_buckets as db
from blotter.plans import mapping as mp
from blotter.plans import seasonality as se
from blotter.plans import violence as vi
from tests.conftest import assert_matches_sql

CASES = [
    (se.period_count_boxplots, se.PERIOD_COUNT_BOXPLOTS_SQL),
    (se.category_year_crosstab, se.CATEGORY_YEAR_CROSSTAB_SQL),
    (se.collar_year_totals, se.COLLAR_YEAR_TOTALS_SQL),
    (vi.violent_category_counts, vi.VIOLENT_CATEGORY_COUNTS_SQL),
    (vi.violent_facet_counts, vi.VIOLENT_FACET_COUNTS_SQL),
    (vi.violent_hour_weekday_counts, vi.VIOLENT_HOUR_WEEKDAY_COUNTS_SQL),
    (vi.daily_violent_counts, vi.DAILY_VIOLENT_COUNTS_SQL),
    (mp.category_points, mp.CATEGORY_POINTS_SQL),
    (mp.top_crime_points, mp.TOP_CRIME_POINTS_SQL),
    (mp.grid_cell_counts, mp.GRID_CELL_COUNTS_SQL),
    (mp.marginal_histograms, mp.MARGINAL_HISTOGRAMS_SQL),
    (mp.column_summary, mp.COLUMN_SUMMARY_SQL),
    (db.daily_bucket_counts, db.DAILY_BUCKET_COUNTS_SQL),
    (db.dominant_category, db.DOMINANT_CATEGORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)
