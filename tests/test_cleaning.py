import re

from blotter.plans.cleaning import clean_reports
from blotter.sources.tables import REPORTS_SCHEMA


def test_only_reports_with_gaps_are_joined_by_address(spark, tmp_path):
    # Made-up reports: one crowded address, where one lacks its point and one its district.
    rows = [(i, f"2015-01-01 00:00:{i % 60:02d}", "ARSON", str(i), "Thursday", "NORTH", "NONE", "1 Block of A ST", -122.0, 37.0) for i in range(200)]
    rows[7] = (*rows[7][:8], -120.5, 90.0)
    rows[9] = (*rows[9][:5], None, *rows[9][6:])
    spark.createDataFrame(rows, REPORTS_SCHEMA).write.parquet(str(tmp_path / "incident_reports.parquet"))
    cleaned = clean_reports(spark, str(tmp_path))
    found = cleaned.collect()
    assert len(found) == 200 and {(r["x"], r["y"], r["district"]) for r in found} == {(-122.0, 37.0, "NORTH")}
    assert [r["row_no"] for r in found if r["point_filled"]] == [7] and [r["row_no"] for r in found if r["district_filled"]] == [9]
    plan = cleaned._jdf.queryExecution().optimizedPlan().toString()
    joined = plan[plan.index("Join LeftOuter"):]
    assert "Union" in plan[:plan.index("Join LeftOuter")] and re.search(r"Filter .*isnull\(pd_district", joined)
