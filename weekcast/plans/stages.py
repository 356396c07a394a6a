"""The stage graph of a forecasting run, built lazily from one base folder.

Each property is a DataFrame defined from earlier ones; nothing runs until a
result is written or collected, so Catalyst sees the whole chain from the
Parquet scans (column pruning and filter pushdown included).  The only values
that reach the driver are the calendar bounds (two dates).
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.config import DEFAULT, ForecastConfig
from weekcast.operators import baselines, classify, dimensions, features, lines, panel, scope
from weekcast.session import shared_dir
from weekcast.sources.tables import Sources, require_columns

FEATURE_COLUMNS = [
    "sku", "iso_year", "iso_week", "t", "units", "net_amount", "discount_wavg", "working_days",
    "temp_mean", "precip_mm", "wind_max", "n_races", "race_days", "had_race", "month", "quarter",
    "week_of_month", "month_end", "sem_sin", "sem_cos", "high_season", "lag_1w", "lag_5w", "lag_9w",
    "lag_52w", "roll_4w", "roll_8w", "roll_12w", "roll_std_8w", "roll_std_12w", "ewm_4w", "ewm_8w",
    "ewm_12w", "trend_4v4", "ratio_yoy", "tsls", "sale_freq_12w", "age_weeks", "lifecycle_ratio",
    "stockout_freq_12w", "unit_price", "weekly_plan", "growth_factor", "list_price", "range_cat",
    "type_cat", "material_cat", "area_cat", "target",
]

CATEGORICAL_FEATURES = ["range_cat", "type_cat", "material_cat", "area_cat"]
NUMERIC_FEATURES = [c for c in FEATURE_COLUMNS
                    if c not in ("sku", "target", "t", "units", "net_amount") + tuple(CATEGORICAL_FEATURES)]


class Stages:
    """Lazily built DataFrames of one run over the raw tables in ``base``.

    Other ``delivery_lines`` may replace those of the folder; an incremental run
    passes its stored weekly demand and panel instead.  With ``by_province`` the
    weekly demand comes from the sums per province, for jobs that need both.
    """

    def __init__(self, spark: SparkSession, base: str, cfg: ForecastConfig = DEFAULT,
                 delivery_lines: DataFrame | None = None, weekly: DataFrame | None = None, stored_panel: DataFrame | None = None,
                 by_province: bool = False):
        self.spark = spark
        self.cfg = cfg
        self.src = Sources(spark, base)
        self._lines = delivery_lines
        self._by_province = by_province
        if weekly is not None:
            self.weekly = weekly
        if stored_panel is not None:
            self.panel = stored_panel

    # ---- lines -----------------------------------------------------------
    @cached_property
    def raw_lines(self) -> DataFrame:
        return self._lines if self._lines is not None else self.src.delivery_lines

    @cached_property
    def current(self) -> DataFrame:
        return lines.current_lines(self.raw_lines)

    @cached_property
    def current_for_typing(self) -> DataFrame:
        """Current lines with only the columns typing reads."""
        return lines.current_lines(self.raw_lines, lines.TYPING_INPUTS)

    @cached_property
    def typed(self) -> DataFrame:
        return lines.typed_lines(self.current_for_typing)

    @cached_property
    def product_dim(self) -> DataFrame:
        return dimensions.product_dimension(self.src.products, self.src.product_families)

    @cached_property
    def customer_dim(self) -> DataFrame:
        return dimensions.customer_dimension(self.src.trade_customers, self.src.provinces)

    @cached_property
    def scoped(self) -> DataFrame:
        return scope.market_scope(self.typed, self.src.trade_customers, self.src.channel_map, self.cfg)

    @cached_property
    def weekly(self) -> DataFrame:
        """Weekly sums, checkpointed to the shared folder.

        The calendar bounds (a one-row summary collected on the driver) and the
        panel both read this table, so the delivery lines are scanned, typed and
        shuffled once.  One row per product-week is far smaller than the lines.
        """
        shared_dir(self.spark)
        weekly = panel.national_demand(self.provincial_weekly) if self._by_province else panel.weekly_demand(self.scoped)
        return weekly.checkpoint()

    @cached_property
    def provincial_weekly(self) -> DataFrame:
        """Weekly sums per product and province, checkpointed for the same reason."""
        shared_dir(self.spark)
        return panel.provincial_weekly_sums(self.scoped, self.customer_dim).checkpoint()

    @cached_property
    def fleet_weekly(self) -> DataFrame:
        """Weekly sums of fleet lines, checkpointed for the same reason."""
        shared_dir(self.spark)
        fleet = scope.fleet_lines(self.typed, self.src.trade_customers, self.src.channel_map, self.cfg)
        return scope.fleet_weekly_demand(fleet).checkpoint()

    # ---- calendar and panel ---------------------------------------------
    @cached_property
    def bounds(self):
        b = panel.week_bounds(self.weekly)
        if b is None:
            raise ValueError("no scoped delivery lines: the panel would be empty")
        return b

    @cached_property
    def calendar(self) -> DataFrame:
        lo, hi = self.bounds
        return panel.week_calendar(self.spark, lo, hi)

    @cached_property
    def last_t(self) -> int:
        lo, hi = self.bounds
        return (hi - lo).days // 7

    @cached_property
    def first_test_t(self) -> int:
        """Index of the first test week, which is also the number of training weeks."""
        lo, _ = self.bounds
        return min(max((dt.date.fromisocalendar(self.cfg.test_year, 1, 1) - lo).days // 7, 0), self.last_t + 1)

    @cached_property
    def panel(self) -> DataFrame:
        return panel.dense_panel(self.weekly, self.calendar,
                                 panel.weather_rollup(self.src.weekly_weather),
                                 panel.event_rollup(self.src.race_calendar))

    @cached_property
    def classes(self) -> DataFrame:
        return classify.classify_demand(self.weekly, self.cfg, self.first_test_t)

    # ---- windows over the panel -----------------------------------------
    @cached_property
    def panel_windows(self) -> DataFrame:
        """Panel with history features, naive/MA4 and the (nullable) target, all rows."""
        h = self.cfg.horizon
        frame = features.series_window().rowsBetween(1, h)
        return (features.history_features(self.panel, self.last_t, self.cfg)
                .transform(lambda d: features.naive_baselines(d, self.cfg))
                .withColumn("target", F.when(F.count(features.units()).over(frame) == h,
                                             F.sum(features.units()).over(frame))))

    @cached_property
    def labelled(self) -> DataFrame:
        """Panel rows with a full forward horizon (target known)."""
        return self.panel_windows.where(F.col("target").isNotNull())

    @cached_property
    def evaluation(self) -> DataFrame:
        """Test-year rows with a target: y = target, p = naive, m = 12 x ewm_12w."""
        return (self.labelled.where(F.col("iso_year") == self.cfg.test_year)
                .select("sku", "iso_year", "iso_week", "t",
                        F.col("target").alias("y"), F.col("naive").alias("p"),
                        F.col("ma4"),
                        (F.coalesce(F.col("ewm_12w"), F.lit(0.0)) * self.cfg.horizon).alias("m")))

    @cached_property
    def categories(self) -> DataFrame:
        return dimensions.normalize_categories(self.product_dim)

    def product_attrs(self) -> DataFrame:
        return (self.product_dim.select("sku", F.col("sale_price").alias("unit_price"), "weekly_plan",
                                        "growth_factor", "list_price")
                .join(self.categories, "sku"))

    def with_features(self, rows: DataFrame) -> DataFrame:
        """Attach calendar features and product attributes to panel-window rows."""
        cal = F.broadcast(self.calendar.select("t", "month", "quarter", "week_of_month", "month_end",
                                               "sem_sin", "sem_cos", "high_season"))
        out = (rows.join(cal, "t", "inner")
                   .join(self.product_attrs(), "sku", "left")
                   .fillna({"unit_price": 0.0, "weekly_plan": 0.0, "growth_factor": 1.0, "list_price": 0.0,
                            "range_cat": "DESCONOCIDO", "type_cat": "DESCONOCIDO",
                            "material_cat": "DESCONOCIDO", "area_cat": "SIN_AREA"}))
        return out

    @cached_property
    def feature_matrix(self) -> DataFrame:
        fm = self.with_features(self.labelled)
        require_columns(fm, FEATURE_COLUMNS, "feature matrix")
        return fm.select(*FEATURE_COLUMNS)

    def croston(self, skus: DataFrame | None = None) -> DataFrame:
        return baselines.croston_backtest(self.panel, skus, self.cfg)
