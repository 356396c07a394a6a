"""Late and corrected lines, provincial forecasts and untidy CSV headers on small made-up rows."""

import datetime as dt

import pytest

from weekcast.operators import lines as line_versions, panel
from weekcast.plans import jobs
from weekcast.sources.tables import MissingColumnError

MONDAY = dt.date(2023, 12, 4)  # four weeks before the first week of 2024


def test_untidy_csv_headers(spark, tmp_path):
    (tmp_path / "weekly_weather.csv").write_text(" WIND_max ,Week,extra,YEAR,station, Temp_Mean,precip_mm\n9.5,1,?,2024,s,3.5,\n")
    (tmp_path / "race_calendar.csv").write_text("Race_Week,race_year,RACE_NAME,duration_days \n2,2024,r,1.5\n")
    got = sorted(map(tuple, jobs.week_context_from_csv(spark, str(tmp_path)).collect()))
    assert got == [(2024, 1, 3.5, None, 9.5, 0, 0.0, 0), (2024, 2, None, None, None, 1, 1.5, 1)]
    (tmp_path / "race_calendar.csv").write_text("race_week,race_name,duration_days\n2,r,1.5\n")
    with pytest.raises(MissingColumnError, match="race_year"):
        jobs.week_context_from_csv(spark, str(tmp_path)).collect()


def test_national_demand_from_provincial_sums(spark):
    scoped = spark.createDataFrame(
        [("A", "c1", 2023, 5, 7.0, 70.0, 10.0), ("A", "c2", 2023, 5, -9.0, -90.0, 0.0), ("A", "c3", 2023, 5, 4.0, 40.0, 5.0), ("A", "c1", 2023, 6, -2.0, -20.0, 0.0),
         ("B", "c9", 2023, 5, 3.0, 30.0, 20.0), ("B", "c2", 2024, 1, 0.0, 0.0, 15.0)],
        "sku string, customer_code string, iso_year int, iso_week int, units double, net_amount double, discount2_pct double")
    places = spark.createDataFrame([("c1", "LUGO"), ("c2", "SORIA"), ("c3", None)], "customer_code string, province string")
    sums = panel.provincial_weekly_sums(scoped, places)
    assert {(r["sku"], r["province"], r["iso_week"]): r["units"] for r in sums.collect()} == {
        ("A", "LUGO", 5): 7.0, ("A", "SORIA", 5): -9.0, ("A", None, 5): 4.0, ("A", "LUGO", 6): -2.0, ("B", None, 5): 3.0, ("B", "SORIA", 1): 0.0}
    assert sorted(map(tuple, panel.national_demand(sums).collect())) == sorted(map(tuple, panel.weekly_demand(scoped).collect()))


@pytest.mark.parametrize("job", ["planning_table", "top_down_split", "provincial_profile", "provincial_forecast"])
def test_lines_are_summed_once_for_nation_and_provinces(spark, sf_small, capsys, job):
    getattr(jobs, job)(spark, sf_small).explain()
    plan = capsys.readouterr().out
    assert "Scan" in plan and "delivery_lines" not in plan


def test_current_lines_are_sorted_once(spark, capsys):
    rows = [(1, 1, "old"), (1, 3, "new"), (1, 2, "between"), (2, 1, "only"), (2, 1, "only")]
    versions = spark.createDataFrame(rows, "line_id long, loaded_at int, remark string")
    current = line_versions.current_lines(versions)
    assert sorted(map(tuple, current.select("line_id", "remark").collect())) == [(1, "new"), (2, "only")]
    current.explain()
    plan = capsys.readouterr().out.split("Initial Plan")[-1]
    assert plan.count("Sort ") == 1 and "SortAggregate" not in plan
