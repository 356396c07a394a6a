"""Fleet and launch forecasts on short series, and Shapley values against the exact ones."""

import math

from pyspark.sql import functions as F

from tests.test_units import series
from weekcast.operators import baselines, launches


def test_tsb_fades_after_the_last_sale(spark):
    sales = [0, 0, 4, 0, 0, 0, 6, 0, 2, 0, 0, 0, 0, 8]
    rows = baselines.tsb_backtest(series(spark, sales + [0] * 11), 24).orderBy("t").collect()
    assert [r["tsb"] for r in rows[:3]] == [0, 0, 0]
    assert math.isclose(rows[14]["tsb"], 16.378981, abs_tol=1e-6)
    assert math.isclose(rows[24]["tsb"], 5.710998, abs_tol=1e-6)


def launched(spark, first_week: int, units: float, sku: str, weeks: int = 140, first_test_week: int = 104):
    return spark.range(weeks).select(
        F.lit(sku).alias("sku"), F.col("id").cast("int").alias("t"), F.when(F.col("id") < first_test_week, 2023).otherwise(2024).alias("iso_year"),
        F.col("id").cast("int").alias("iso_week"), F.when(F.col("id") >= first_week, F.lit(units)).otherwise(0.0).alias("units"))


def test_launches_follow_the_curve_of_earlier_ones(spark):
    panel = launched(spark, 60, 10.0, "earlier").union(launched(spark, 110, 3.0, "new")).union(launched(spark, 5, 99.0, "always sold"))
    rows = launches.launch_forecast(panel, 104, 139).orderBy("iso_week").collect()
    assert {r["sku"] for r in rows} == {"new"} and [r["age_weeks"] for r in rows] == list(range(1, 30))
    assert all(math.isclose(r["pred"], 36.0) for r in rows)
    assert rows[0]["actual"] == 36.0 and rows[-1]["actual"] is None
    alone = launches.launch_forecast(launched(spark, 110, 3.0, "new"), 104, 139).collect()
    assert alone and all(r["pred"] == r["naive"] for r in alone)
