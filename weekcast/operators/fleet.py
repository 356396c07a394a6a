"""Forecasts of fleet demand: rare, large orders outside the scope of the main forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from weekcast.config import DEFAULT, ForecastConfig
from weekcast.operators import baselines, features
from weekcast.operators.features import units
from weekcast.operators.panel import with_empty_weeks


def fleet_forecast(weekly: DataFrame, calendar: DataFrame, last_t: int, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Naive, Croston and TSB forecasts of the next 12 weeks per product and test-year week, with the actual total.

    ``weekly`` holds the weekly fleet units, ``calendar`` every week from the
    first to the last with a fleet line.  ``actual`` is null where the weeks end
    too early.
    """
    weeks = F.broadcast(calendar.select("t", "iso_year", "iso_week"))
    series = with_empty_weeks(weekly, calendar, last_t, ["units"]).join(weeks, "t")
    ahead = features.series_window().rowsBetween(1, cfg.horizon)
    rows = baselines.croston_backtest(baselines.tsb_backtest(features.naive_baselines(series, cfg), last_t, cfg), None, cfg)
    return (rows.withColumn("actual", F.when(F.count(units()).over(ahead) == cfg.horizon, F.sum(units()).over(ahead)))
            .where(F.col("iso_year") == cfg.test_year)
            .select("sku", "iso_year", "iso_week", "naive", "croston", "tsb", "actual"))
