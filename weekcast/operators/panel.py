"""Weekly roll-ups, the week calendar and the dense product-by-week panel."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions import dates

PANEL_COLUMNS = ["sku", "iso_year", "iso_week", "t", "units", "net_amount", "discount_wavg",
                 "working_days", "temp_mean", "precip_mm", "wind_max", "n_races", "race_days", "had_race"]


def weekly_demand(scoped: DataFrame) -> DataFrame:
    """Net units (floored at 0 after returns), amount and unit-weighted discount per product-week.

    A plain grouped aggregate: each task pre-aggregates (partial aggregation),
    so a product holding a large share of all lines spreads over its weeks
    instead of landing in one task.
    """
    w = F.abs(F.col("units"))
    return (scoped.groupBy("sku", "iso_year", "iso_week")
                  .agg(F.greatest(F.sum("units"), F.lit(0.0)).alias("units"),
                       F.sum("net_amount").alias("net_amount"),
                       F.coalesce(F.try_divide(F.sum(F.col("discount2_pct") * w), F.sum(w)),
                                  F.lit(0.0)).alias("discount_wavg")))


def provincial_weekly_sums(scoped: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Weekly sums per product and customer's province, null where that is unknown; returns are netted, not floored."""
    w = F.abs(F.col("units"))
    return (scoped.join(customer_dim.select("customer_code", "province"), "customer_code", "left")
                  .groupBy("sku", "province", "iso_year", "iso_week")
                  .agg(F.sum("units").alias("units"), F.sum("net_amount").alias("net_amount"),
                       F.sum(F.col("discount2_pct") * w).alias("discount"), F.sum(w).alias("weight")))


def national_demand(provincial: DataFrame) -> DataFrame:
    """The weekly demand of :func:`weekly_demand` from the sums of the provinces."""
    return (provincial.groupBy("sku", "iso_year", "iso_week")
                      .agg(F.greatest(F.sum("units"), F.lit(0.0)).alias("units"),
                           F.sum("net_amount").alias("net_amount"),
                           F.coalesce(F.try_divide(F.sum("discount"), F.sum("weight")), F.lit(0.0)).alias("discount_wavg")))


def weather_rollup(weather: DataFrame) -> DataFrame:
    """National weekly weather: mean over stations; exact repeats count once."""
    return (weather.dropDuplicates()
                   .groupBy(F.col("year").alias("iso_year"), F.col("week").alias("iso_week"))
                   .agg(F.avg("temp_mean").alias("temp_mean"),
                        F.avg("precip_mm").alias("precip_mm"),
                        F.avg("wind_max").alias("wind_max")))


def event_rollup(races: DataFrame) -> DataFrame:
    return (races.groupBy(F.col("race_year").alias("iso_year"), F.col("race_week").alias("iso_week"))
                 .agg(F.count(F.lit(1)).alias("n_races"),
                      F.coalesce(F.sum("duration_days"), F.lit(0.0)).alias("race_days"),
                      F.lit(1).alias("had_race")))


def week_bounds(weekly: DataFrame) -> tuple[dt.date, dt.date] | None:
    """Mondays of the first and last ISO week holding a line (one-row summary of the weekly sums)."""
    monday = dates.iso_week_monday(F.col("iso_year"), F.col("iso_week"))
    row = weekly.agg(F.min(monday).alias("lo"), F.max(monday).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"], row["hi"]


def calendar_features(cal: DataFrame) -> DataFrame:
    """Pseudo-month, quarter, week of month, month end, seasonal sine/cosine, high season."""
    w = F.col("iso_week")
    month = F.least(F.greatest(F.floor((w - 1) / 4) + 1, F.lit(1)), F.lit(12)).cast("int")
    wom = (F.pmod(w - 1, F.lit(4)) + 1).cast("int")
    angle = 2 * math.pi * w / 52.18
    return (cal.withColumn("month", month)
               .withColumn("quarter", (F.floor((F.col("month") - 1) / 3) + 1).cast("int"))
               .withColumn("week_of_month", wom)
               .withColumn("month_end", F.when(wom == 4, 1).otherwise(0))
               .withColumn("sem_sin", F.sin(angle))
               .withColumn("sem_cos", F.cos(angle))
               .withColumn("high_season", F.when(w.between(14, 39), 1).otherwise(0)))


def week_calendar(spark: SparkSession, first_monday: dt.date, last_monday: dt.date) -> DataFrame:
    """Every ISO week between two Mondays, gaps included, with index ``t`` from 0.

    Its size is bounded by the calendar span (52-53 rows per year), never by
    the data volume, so joins against it are broadcast.
    """
    n = (last_monday - first_monday).days // 7 + 1
    holidays = dates.holiday_dates(first_monday.year - 1, last_monday.year + 1)
    cal = (spark.range(n).select(F.col("id").cast("int").alias("t"))
           .withColumn("week_start", F.date_add(F.lit(first_monday), F.col("t") * 7))
           .withColumn("iso_year", dates.iso_year(F.col("week_start")))
           .withColumn("iso_week", dates.iso_week(F.col("week_start")))
           .withColumn("working_days", dates.working_days(F.col("week_start"), holidays)))
    return calendar_features(cal)


def week_context(weather: DataFrame, events: DataFrame) -> DataFrame:
    """One row per ISO week with weather or races; weeks without races count 0, without weather null."""
    return weather.join(events, ["iso_year", "iso_week"], "full").select(
        "iso_year", "iso_week", "temp_mean", "precip_mm", "wind_max",
        F.coalesce(F.col("n_races"), F.lit(0)).cast("long").alias("n_races"),
        F.coalesce(F.col("race_days"), F.lit(0.0)).alias("race_days"),
        F.coalesce(F.col("had_race"), F.lit(0)).cast("int").alias("had_race"))


def with_empty_weeks(weekly: DataFrame, calendar: DataFrame, last_t: int, sums: list[str]) -> DataFrame:
    """(sku, t, sums): each SKU's weekly sums with zeros in the weeks it lacks.

    Each SKU's sales weeks are gathered in one array, bounded by the number of
    weeks, and the missing weeks are added to it before it is spread out again.
    So only the sales weeks are shuffled, once and by ``sku``, and the per-SKU
    windows downstream reuse that partitioning.
    """
    week_t = F.broadcast(calendar.select("t", "iso_year", "iso_week"))
    sales = (weekly.join(week_t, ["iso_year", "iso_week"], "inner").groupBy("sku")
                   .agg(F.collect_list(F.struct("t", *(F.col(c).cast("double").alias(c) for c in sums))).alias("weeks")))
    missing = F.transform(F.array_except(F.sequence(F.lit(0), F.lit(last_t)), F.col("weeks.t")),
                          lambda t: F.struct(t.alias("t"), *(F.lit(0.0).alias(c) for c in sums)))
    return sales.select("sku", F.inline(F.concat("weeks", missing)))


def dense_panel(weekly: DataFrame, calendar: DataFrame, weather: DataFrame, events: DataFrame) -> DataFrame:
    """SKU x week grid with explicit zero weeks and the week-level exogenous columns.

    Week-level columns come from one broadcast of the calendar, which is bounded
    by the number of weeks.
    """
    n_weeks_row = calendar.agg(F.max("t").alias("m")).first()
    last_t = int(n_weeks_row["m"])
    week_cols = (calendar.select("t", "iso_year", "iso_week", "working_days")
                 .join(weather, ["iso_year", "iso_week"], "left")
                 .join(events, ["iso_year", "iso_week"], "left")
                 .select("t", "iso_year", "iso_week", "working_days", "temp_mean", "precip_mm", "wind_max",
                         F.coalesce(F.col("n_races"), F.lit(0)).cast("long").alias("n_races"),
                         F.coalesce(F.col("race_days"), F.lit(0.0)).alias("race_days"),
                         F.coalesce(F.col("had_race"), F.lit(0)).cast("int").alias("had_race")))
    return (with_empty_weeks(weekly, calendar, last_t, ["units", "net_amount", "discount_wavg"])
                .join(F.broadcast(week_cols), "t", "inner")
                .select("sku", "iso_year", "iso_week", "t",
                        F.coalesce(F.col("units"), F.lit(0.0)).alias("units"),
                        F.coalesce(F.col("net_amount"), F.lit(0.0)).alias("net_amount"),
                        F.coalesce(F.col("discount_wavg"), F.lit(0.0)).alias("discount_wavg"),
                        "working_days", "temp_mean", "precip_mm", "wind_max",
                        "n_races", "race_days", "had_race"))
