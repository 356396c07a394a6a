"""Forecasts of newly launched products from the launch curve of earlier ones."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window, functions as F

from weekcast.config import DEFAULT, ForecastConfig
from weekcast.operators import features
from weekcast.operators.features import units

FULL_YEAR = 52


def with_first_sale(panel: DataFrame) -> DataFrame:
    """Adds ``first_t``, the week of the product's first sale."""
    return panel.withColumn("first_t", F.min(F.when(units() > 0, F.col("t"))).over(Window.partitionBy("sku")))


def launch_curve(panel: DataFrame, first_test_t: int) -> list[float]:
    """Mean units by weeks since the first sale, over products launched in the training weeks.

    Products already sold in the first year don't count, as their launch may lie
    before the panel.  At most one number per training week reaches the driver.
    """
    sold = with_first_sale(panel).where(F.col("first_t").between(FULL_YEAR, first_test_t - 1) & F.col("t").between(F.col("first_t"), first_test_t - 1))
    means = sold.groupBy((F.col("t") - F.col("first_t")).alias("age")).agg(F.avg(units()).alias("units")).orderBy("age").collect()
    return [r["units"] for r in means]


def launch_forecast(panel: DataFrame, first_test_t: int, last_t: int, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """12-week forecasts of products launched in the test year, at each later week of that year.

    A product's sales so far are carried on as the launch curve goes on from the
    same age: pred = sales so far x curve of the next weeks / curve so far.  Ages
    beyond the curve take its last value.  Without earlier launches the naive
    forecast stands in.  ``actual`` is null where the panel ends too early.
    """
    curve = launch_curve(panel, first_test_t)
    ahead = features.series_window().rowsBetween(1, cfg.horizon)
    rows = (with_first_sale(features.naive_baselines(panel, cfg))
            .withColumns({"so_far": F.sum(units()).over(features.history()), "age_weeks": F.col("t") - F.col("first_t"),
                          "actual": F.when(F.count(units()).over(ahead) == cfg.horizon, F.sum(units()).over(ahead))})
            .where((F.col("iso_year") == cfg.test_year) & (F.col("first_t") >= first_test_t) & (F.col("age_weeks") > 0)))
    pred = F.col("naive")
    if curve:
        longest = last_t - first_test_t + cfg.horizon + 1
        total = F.lit(list(accumulate(curve + curve[-1:] * (longest - len(curve)))))  # total[a]: units of ages 0 to a
        age = F.col("age_weeks")
        pred = F.col("so_far") * (total[age + cfg.horizon] - total[age]) / total[age - 1]
    return rows.select("sku", "iso_year", "iso_week", F.col("age_weeks").cast("int"), pred.alias("pred"), "naive", "actual")
