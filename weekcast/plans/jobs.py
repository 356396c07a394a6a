"""Runnable jobs: each takes (spark, base folder of the raw tables) and returns a DataFrame.

These compose the operators over the lazily built stages of one run, so a job
is one Spark plan from the Parquet scans to its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.config import DEFAULT, ForecastConfig
from weekcast.operators import (analysis, baselines, censoring, classify, clusters, dimensions, evaluation, features, fleet, folds,
                                intervals, launches, lines, panel, provincial, reporting, returns, scope, selection, sessions, vintages)
from weekcast.plans.stages import NUMERIC_FEATURES, Stages
from weekcast.sources.tables import Sources

KEY = ["sku", "iso_year", "iso_week"]


def _st(spark: SparkSession, base: str, cfg: ForecastConfig = DEFAULT, by_province: bool = False) -> Stages:
    return Stages(spark, base, cfg, by_province=by_province)


# ---- lines ------------------------------------------------------------------

def current_delivery_lines(spark, base):
    """Latest version of every delivery line."""
    return _st(spark, base).current.select(*lines.LINE_COLUMNS)


def typed_delivery_lines(spark, base):
    """Typed current lines (readable dates only)."""
    return _st(spark, base).typed


def quarantined_delivery_lines(spark, base):
    """Current lines whose delivery date cannot be read, set aside with their raw text."""
    st = _st(spark, base)
    return lines.quarantined_lines(st.current_for_typing)


def quarantine_report(spark, base):
    """Current lines per data-quality problem (all six reasons) with their share of all lines."""
    st = _st(spark, base)
    return lines.quarantine_report(st.current_for_typing, st.product_dim, st.src.trade_customers,
                                   st.src.channel_map)


def spanish_dates(spark, base):
    """Strict parse of the long Spanish date text of every line version."""
    return lines.parse_dates(_st(spark, base).src.delivery_lines)


def lenient_dates(spark, base):
    """Lenient date parse (no weekday, ISO form accepted) with calendar year and month."""
    return lines.parse_lenient(_st(spark, base).src.delivery_lines)


def matched_returns(spark, base):
    """Every returned line with the sale it most likely undoes."""
    return returns.match_returns(_st(spark, base).typed)


def order_sessions(spark, base):
    """Deliveries of each customer grouped into order sessions."""
    return sessions.order_sessions(sessions.order_days(_st(spark, base).typed))


# ---- dimensions and scope ---------------------------------------------------

def product_dimension(spark, base):
    """Cleaned product master with family attributes, one row per trimmed product code."""
    st = _st(spark, base)
    return st.product_dim.select("sku", "abc_class", "growth_factor", "annual_plan_units", "weekly_plan",
                                 "list_price", "sale_price", "standard_cost", "range_name", "product_type",
                                 "material_group", "competition_area", "description", "family_code", "obsolete")


def customer_dimension(spark, base):
    """Customer master with province, community and macro-region, one row per code."""
    return _st(spark, base).customer_dim


def region_recode(spark, base):
    """Macro-region of every autonomous community in the province table."""
    return dimensions.region_recode(_st(spark, base).src.provinces)


def category_folding(spark, base):
    """ASCII-folded category columns of the product dimension (model inputs)."""
    return _st(spark, base).categories


def enriched_lines(spark, base):
    """Typed lines with channel, customer place and macro-region, never duplicated."""
    st = _st(spark, base)
    return scope.enrich_lines(st.typed, st.src.channel_map, st.customer_dim)


def scoped_lines(spark, base):
    """Home-market, non-fleet typed lines from the first in-scope ISO year."""
    return _st(spark, base).scoped


def fleet_lines(spark, base):
    """Home-market fleet lines, the side output of the market scope."""
    st = _st(spark, base)
    return scope.fleet_lines(st.typed, st.src.trade_customers, st.src.channel_map)


def fleet_weekly_demand(spark, base):
    """Weekly lines, units and amount per product of the home-market fleet lines."""
    st = _st(spark, base)
    return scope.fleet_weekly_demand(scope.fleet_lines(st.typed, st.src.trade_customers, st.src.channel_map))


def hygiene_lines(spark, base):
    """Scoped sales lines without returns, zero lines or obsolete products."""
    st = _st(spark, base)
    return scope.hygiene_filter(st.scoped, st.product_dim)


def hygiene_drop_counts(spark, base):
    """Lines the hygiene filter drops, by reason."""
    st = _st(spark, base)
    return scope.hygiene_drop_counts(st.scoped, st.product_dim)


# ---- weekly roll-ups and panel -------------------------------------------

def weekly_demand(spark, base):
    """Net weekly units, amount and unit-weighted discount per product and ISO week."""
    return _st(spark, base).weekly


def weather_rollup(spark, base):
    """National weekly weather: station means of temperature, rain and maximum wind."""
    return panel.weather_rollup(_st(spark, base).src.weekly_weather)


def event_rollup(spark, base):
    """Race events per ISO week: count, racing days and a flag."""
    return panel.event_rollup(_st(spark, base).src.race_calendar)


def working_days(spark, base):
    """Working days of each panel week after national holidays and Good Friday."""
    return _st(spark, base).calendar.select("iso_year", "iso_week", "working_days")


def calendar_features(spark, base):
    """Calendar columns of each panel week."""
    return _st(spark, base).calendar.select("iso_year", "iso_week", "month", "quarter", "week_of_month",
                                            "month_end", "sem_sin", "sem_cos", "high_season")


def weekly_panel(spark, base):
    """Dense product-by-week panel with zero weeks and week-level exogenous columns."""
    return _st(spark, base).panel.select(*panel.PANEL_COLUMNS)


def repaired_demand(spark, base):
    """Panel with an estimate of demand in weeks with a suspected stock-out."""
    return censoring.repaired_demand(_st(spark, base).panel)


def repair_error(spark, base):
    """Error of that estimate, and of taking 0, on weeks whose known sales were hidden."""
    return censoring.repair_error(_st(spark, base).panel)


# ---- features ---------------------------------------------------------------

def _panel_cols(spark, base, cols):
    return _st(spark, base).panel_windows.select(*KEY, *cols)


def lag_features(spark, base):
    """Units 1, 5, 9 and 52 weeks before each panel week."""
    return _panel_cols(spark, base, ["lag_1w", "lag_5w", "lag_9w", "lag_52w"])


def rolling_features(spark, base):
    """Trailing means (4, 8, 12 weeks) and sample SDs (8, 12 weeks) before each week."""
    return _panel_cols(spark, base, ["roll_4w", "roll_8w", "roll_12w", "roll_std_8w", "roll_std_12w"])


def ewm_features(spark, base):
    """Exponentially weighted means of past units (spans 4, 8, 12)."""
    return _panel_cols(spark, base, ["ewm_4w", "ewm_8w", "ewm_12w"])


def ratio_features(spark, base):
    """Short-term trend ratio and year-on-year ratio."""
    return _panel_cols(spark, base, ["trend_4v4", "ratio_yoy"])


def recency_features(spark, base):
    """Weeks since the last sale and sale weeks among the previous twelve."""
    return _panel_cols(spark, base, ["tsls", "sale_freq_12w"])


def lifecycle_features(spark, base):
    """Product age since first sale and recent-to-yearly demand ratio."""
    return _panel_cols(spark, base, ["age_weeks", "lifecycle_ratio"])


def stockout_features(spark, base):
    """Suspected stock-out weeks among the previous twelve."""
    return _panel_cols(spark, base, ["stockout_freq_12w"])


def forward_target(spark, base):
    """Twelve-week forward demand total of every origin with a full horizon."""
    return _st(spark, base).labelled.select(*KEY, "t", "target")


def naive_forecasts(spark, base):
    """Naive (sum of the last 12 weeks) and MA4 12-week forecasts per panel row."""
    return _panel_cols(spark, base, ["naive", "ma4"])


def feature_matrix(spark, base):
    """Every model input and the forward target, one row per labelled product-week."""
    return _st(spark, base).feature_matrix


# ---- classes and baselines -------------------------------------------------

def demand_statistics(spark, base):
    """Statistics of positive training weeks per product."""
    st = _st(spark, base)
    return classify.demand_statistics(st.weekly, st.cfg, st.first_test_t)


def demand_classes(spark, base):
    """Demand class, reliability and lumpy subtype per product."""
    return _st(spark, base).classes


def segment_routing(spark, base):
    """Forecasting segment of every product: regular, sporadic or newborn."""
    return classify.route(_st(spark, base).classes)


def class_distribution(spark, base):
    """Products per class, subtype, reliability and route."""
    return classify.class_distribution(_st(spark, base).classes)


def clustered_products(st: Stages) -> tuple[DataFrame, list[tuple[int, float]]]:
    """Profiles and groups of the sporadic products, and the mean silhouette per number of groups."""
    sporadic = classify.route(st.classes).where(F.col("route") == "sporadic")
    return clusters.cluster(clusters.seasonal_profiles(st.panel, sporadic, st.cfg), st.cfg.seed)


def sporadic_clusters(spark, base):
    """Sporadic products grouped by their seasonal pattern."""
    return clustered_products(_st(spark, base))[0].select("sku", "cluster", "peak_month", "autocorrelation")


def sporadic_cluster_profiles(spark, base):
    """Size and mean seasonal profile of each group of sporadic products."""
    return clusters.cluster_profiles(clustered_products(_st(spark, base))[0])


def fold_classes(spark, base):
    """Demand class recomputed on each expanding fold's training years."""
    st = _st(spark, base)
    return classify.fold_classes(st.panel, st.classes, st.cfg)


def croston_sba_backtest(spark, base):
    """Rolling-origin Croston and SBA forecasts of Intermittent products in the test year."""
    st = _st(spark, base)
    inter = st.classes.where(F.col("sb_class") == "Intermittent").select("sku")
    out = st.croston(inter)
    return out.where(F.col("iso_year") == st.cfg.test_year).select(*KEY, "croston", "sba")


def latest_baselines(spark, base):
    """Naive, MA4, Croston and SBA from each product's full history."""
    st = _st(spark, base)
    return baselines.latest_baselines(st.panel, st.last_t, st.cfg)


# ---- evaluation of the naive forecast --------------------------------------

def _eval_with_segments(st: Stages) -> DataFrame:
    abc = st.product_dim.select("sku", "abc_class")
    return (st.evaluation.join(abc, "sku", "left")
            .withColumn("abc_class", F.coalesce("abc_class", F.lit("C")))
            .join(st.classes.select("sku", "sb_class"), "sku", "left"))


def global_metrics(spark, base):
    """Accuracy of the naive forecast over the test year."""
    return evaluation.global_metrics(_st(spark, base).evaluation)


def segment_metrics(spark, base):
    """Accuracy of the naive forecast overall, by ABC class and by demand class."""
    return evaluation.segment_metrics(_eval_with_segments(_st(spark, base)))


def abc_class_matrix(spark, base):
    """WMAPE and rows per ABC x demand-class cell, empty cells included."""
    return evaluation.abc_class_matrix(_eval_with_segments(_st(spark, base)))


def error_analysis(spark, base):
    """Per-product error totals ranked by total absolute error."""
    return evaluation.error_analysis(_st(spark, base).evaluation).select(
        "sku", "n_weeks", "total_actual", "total_pred", "total_abs_error", "total_bias", "wmape_pct", "bias_pct",
        "direction", "rank")


def error_concentration(spark, base):
    """Share of all error carried by the worst 10 and 50 products."""
    return evaluation.error_concentration(error_analysis(spark, base))


def root_cause_tags(spark, base):
    """Rule-based root-cause labels of the 15 products with the largest error."""
    st = _st(spark, base)
    errs = evaluation.error_analysis(st.evaluation)
    seg = (st.classes.select("sku", "sb_class")
           .join(st.product_dim.select("sku", "abc_class"), "sku", "left")
           .withColumn("abc_class", F.coalesce("abc_class", F.lit("C"))))
    return evaluation.root_cause_tags(errs.join(seg, "sku", "left"))


def weekly_walk_forward(spark, base):
    """Accuracy per test-year origin week."""
    return evaluation.weekly_walk_forward(_st(spark, base).evaluation)


def stability_summary(spark, base):
    """One-row summary of weekly accuracy."""
    return evaluation.stability_summary(weekly_walk_forward(spark, base))


def overfitting_check(spark, base):
    """Test minus training WMAPE of the stand-in model, with a verdict."""
    st = _st(spark, base)
    rows = st.labelled.select("iso_year", F.col("target").alias("y"),
                              (F.coalesce("ewm_12w", F.lit(0.0)) * st.cfg.horizon).alias("p"))
    return evaluation.overfitting_check(rows.where(F.col("iso_year") < st.cfg.test_year),
                                        rows.where(F.col("iso_year") == st.cfg.test_year))


def forecast_value_added(spark, base):
    """Value added by the stand-in model over naive, overall and per class."""
    st = _st(spark, base)
    rows = st.evaluation.join(st.classes.select("sku", "sb_class"), "sku", "left")
    return evaluation.forecast_value_added(rows)


def wilcoxon_test(spark, base):
    """Signed-rank test of per-product MAE between the stand-in model and naive."""
    st = _st(spark, base)
    per = st.evaluation.groupBy("sku").agg(F.avg(F.abs(F.col("y") - F.col("p"))).alias("mae_naive"),
                                           F.avg(F.abs(F.col("y") - F.col("m"))).alias("mae_model"))
    return evaluation.wilcoxon_test(per)


def operating_cost(spark, base):
    """Stock-out rate and overstock cost per demand class."""
    st = _st(spark, base)
    rows = st.evaluation.join(st.classes.select("sku", "sb_class"), "sku", "left")
    return evaluation.operating_cost(rows, unit_cost=st.cfg.overstock_unit_cost)


def point_in_time_backtest(spark, base):
    """Naive forecasts from the lines loaded by each origin week beside those from the final lines."""
    st = _st(spark, base)
    known = vintages.known_forecasts(st.raw_lines, st.src.trade_customers, st.src.channel_map, st.bounds[0],
                                     st.first_test_t, st.last_t, st.cfg)
    rows = st.evaluation.join(known, ["sku", "t"], "left").withColumn("pred_known", F.coalesce("pred_known", F.lit(0.0)))
    return rows.select(*KEY, "pred_known", F.col("p").alias("pred_final"), F.col("y").alias("actual"),
                       F.abs(F.col("y") - F.col("pred_known")).alias("error_known"), F.abs(F.col("y") - F.col("p")).alias("error_final"))


def provincial_forecast(spark, base):
    """National forecast split over provinces beside each province's own recent demand."""
    st = _st(spark, base, by_province=True)
    return provincial.forecasts_of_sums(st.evaluation, st.provincial_weekly, st.bounds[0], st.first_test_t, st.last_t, st.cfg)


def provincial_accuracy(spark, base):
    """WMAPE of both provincial forecasts on identical rows."""
    return provincial.provincial_accuracy(provincial_forecast(spark, base))


def reconciled_forecast(spark, base):
    """The provinces' own forecasts made to add up to the backtest's national forecast."""
    from weekcast.plans.forecasting import backtest_forecast
    st = _st(spark, base, by_province=True)
    national = backtest_forecast(spark, base).select(*KEY, F.col("pred").alias("pred_national"))
    rows = provincial.provincial_rows(st.evaluation.select(*KEY, "t"), st.provincial_weekly, st.bounds[0], st.first_test_t,
                                      st.last_t, st.cfg, unknown="SIN_DATOS")
    return provincial.reconciled(rows.withColumnRenamed("own", "pred_own").join(national, KEY))


def reconciled_accuracy(spark, base):
    """WMAPE of the national and provincial forecasts before and after they are made to agree."""
    from weekcast.plans.forecasting import backtest_forecast
    return provincial.reconciled_accuracy(reconciled_forecast(spark, base), backtest_forecast(spark, base))


def fleet_forecast(spark, base):
    """Forecasts of rare, large fleet orders at each test-year week, with the actual total; empty without fleet lines."""
    st = _st(spark, base)
    bounds = panel.week_bounds(st.fleet_weekly)
    if bounds is None:
        return spark.createDataFrame([], "sku string, iso_year int, iso_week int, naive double, croston double, tsb double, actual double")
    return fleet.fleet_forecast(st.fleet_weekly, panel.week_calendar(spark, *bounds), (bounds[1] - bounds[0]).days // 7, st.cfg)


def fleet_accuracy(spark, base):
    """WMAPE of the three fleet forecasts on identical rows."""
    return evaluation.accuracy_by_forecast(fleet_forecast(spark, base), ["naive", "croston", "tsb"])


def launch_forecast(spark, base):
    """Forecasts of products launched in the test year from the launch curve of earlier products."""
    st = _st(spark, base)
    return launches.launch_forecast(st.panel, st.first_test_t, st.last_t, st.cfg)


def launch_accuracy(spark, base):
    """WMAPE of the launch forecast, the naive one and 0 on identical rows."""
    return evaluation.accuracy_by_forecast(launch_forecast(spark, base).withColumn("zero", F.lit(0.0)), ["pred", "naive", "zero"])


def week_context_from_csv(spark, folder):
    """Weather and races per ISO week from the CSV exports in a folder."""
    src = Sources(spark, folder, "csv")
    return panel.week_context(panel.weather_rollup(src.weekly_weather), panel.event_rollup(src.race_calendar))


# ---- planning-table columns -------------------------------------------------

def provincial_profile(spark, base):
    """Top province, its share, active provinces and HHI of each product's training demand."""
    st = _st(spark, base, by_province=True)
    return reporting.profile_of_sums(st.provincial_weekly, st.provincial_weekly, st.cfg)


def top_down_split(spark, base):
    """Forecast split between the product's top province and the rest."""
    st = _st(spark, base, by_province=True)
    prof = reporting.profile_of_sums(st.provincial_weekly, st.provincial_weekly, st.cfg)
    return reporting.top_down_split(st.evaluation, prof)


def financial_impact(spark, base):
    """Sales at risk and tied-up capital per evaluation row."""
    st = _st(spark, base)
    return reporting.financial_impact(st.evaluation, st.product_dim)


def financial_totals(spark, base):
    """Total sales at risk and total tied-up capital."""
    return reporting.financial_totals(financial_impact(spark, base))


def confidence_light(spark, base):
    """Traffic-light confidence per product."""
    return reporting.confidence(_st(spark, base).classes)


def coverage_pct(spark, base):
    """Forecast coverage of actual demand, capped at 999 %."""
    return reporting.coverage(_st(spark, base).evaluation, cap=DEFAULT.coverage_cap)


def climate_context(spark, base):
    """Mean national temperature and the two fixed climate constants."""
    st = _st(spark, base)
    return reporting.climate_context(panel.weather_rollup(st.src.weekly_weather), st.cfg)


def fixed_band_interval(spark, base):
    """70 % and 140 % bands around the naive forecast."""
    return intervals.fixed_band(_st(spark, base).evaluation)


def planning_table(spark, base):
    """Planning table with naive stand-in forecasts and fixed 70/140 % bands."""
    st = _st(spark, base, by_province=True)
    rows = st.evaluation.select(*KEY, F.col("y").alias("actual"), F.col("p").alias("pred"),
                                (st.cfg.band_low * F.col("p")).alias("pred_p10"),
                                (st.cfg.band_high * F.col("p")).alias("pred_p90"))
    prof = reporting.profile_of_sums(st.provincial_weekly, st.provincial_weekly, st.cfg)
    clim = reporting.climate_context(panel.weather_rollup(st.src.weekly_weather), st.cfg)
    return reporting.planning_table(rows, st.classes, st.product_dim, prof, clim, st.cfg)


def _model_table(st: Stages, forecasts: DataFrame, columns: list[str]) -> DataFrame:
    prof = reporting.profile_of_sums(st.provincial_weekly, st.weekly, st.cfg)
    clim = reporting.climate_context(panel.weather_rollup(st.src.weekly_weather), st.cfg)
    return reporting.planning_table(forecasts, st.classes, st.product_dim, prof, clim, st.cfg, columns)


def backtest_planning_table(spark, base):
    """Planning table of the backtest's own forecasts."""
    from weekcast.plans.forecasting import backtest_forecast
    rows = backtest_forecast(spark, base).select(*KEY, "method", "actual", "pred", "pred_p10", "pred_p90")
    return _model_table(_st(spark, base, by_province=True), rows, reporting.MODEL_COLUMNS)


def forward_planning_table(spark, base):
    """Planning table of the next 12 weeks from the production forecasts."""
    from weekcast.plans.forecasting import production_forecast
    rows = production_forecast(spark, base).select(*KEY, "method", F.lit(None).cast("double").alias("actual"), "pred", "pred_p10", "pred_p90")
    return _model_table(_st(spark, base, by_province=True), rows, reporting.FORWARD_COLUMNS)


# ---- analyses ----------------------------------------------------------------

def _star(st: Stages) -> DataFrame:
    return analysis.analysis_star(st.current_for_typing, st.src.trade_customers, st.product_dim, st.src.countries)


def analysis_star(spark, base):
    """Current lines with known customer and product, repaired country and lenient dates."""
    return _star(_st(spark, base))


def market_share_by_country(spark, base):
    """Revenue share, rank and home flag per country."""
    return analysis.market_share_by_country(_star(_st(spark, base)))


def monthly_seasonality(spark, base):
    """Home-market units of active products per calendar year and month."""
    st = _st(spark, base)
    return analysis.monthly_seasonality(_star(st), st.cfg.home_country)


def fortnightly_channel_demand(spark, base):
    """Home-market units per channel in 14-day buckets ending on Sundays."""
    st = _st(spark, base)
    return analysis.fortnightly_channel_demand(_star(st), st.cfg.home_country, st.cfg.fleet_channel)


def channel_volatility(spark, base):
    """Spread of fortnightly demand per channel."""
    return analysis.channel_volatility(fortnightly_channel_demand(spark, base))


def data_quality_profile(spark, base):
    """Lines by cleaned obsolete flag and by sign of units."""
    return analysis.data_quality_profile(_star(_st(spark, base)))


# ---- selection, hybrid and intervals with stand-in forecasts ---------------

def _candidates(st: Stages) -> DataFrame:
    inter = st.classes.where(F.col("sb_class") == "Intermittent").select("sku")
    return selection.intermittent_candidates(st.evaluation, st.classes, st.croston(inter))


def hindsight_selector(spark, base):
    """Best candidate per Intermittent product over the whole test year (looks ahead)."""
    return selection.hindsight_selector(_candidates(_st(spark, base)))


def walk_forward_selector(spark, base):
    """Causal method choice per row from errors whose labels were already known."""
    st = _st(spark, base)
    return selection.walk_forward_selector(_candidates(st), st.cfg.selector_error_lag)


def selector_report(spark, base):
    """Share of rows and of products per chosen method."""
    return selection.selector_report(walk_forward_selector(spark, base))


def _hybrid(st: Stages) -> DataFrame:
    rows = st.evaluation.select(*KEY, F.col("y").alias("actual"), F.col("m").alias("pred_ml"), "ma4")
    choices = selection.walk_forward_selector(_candidates(st), st.cfg.selector_error_lag)
    return selection.hybrid_strategy(rows, st.classes, choices)


def hybrid_strategy(spark, base):
    """Per-segment method rule applied to the test year, with error and bias."""
    return _hybrid(_st(spark, base))


def hybrid_report(spark, base):
    """WMAPE of the stand-in model alone and after the hybrid rule, on the same rows."""
    return selection.hybrid_report(_hybrid(_st(spark, base)))


def _validation_residuals(st: Stages, methods: dict) -> DataFrame:
    """Residuals target - forecast on labelled validation-year rows, one row per method."""
    cro = st.croston().select("sku", "t", "croston", "sba")
    val = (st.labelled.where(F.col("iso_year") == st.cfg.validation_year)
           .join(cro, ["sku", "t"], "left")
           .join(st.classes.select("sku", "sb_class"), "sku", "left"))
    stacked = val.select("sb_class", F.explode(F.array(*[
        F.struct(F.lit(name).alias("method"), (F.col("target") - expr).alias("r")) for name, expr in methods.items()
    ])).alias("_m")).select("sb_class", "_m.method", "_m.r")
    return stacked


def residual_intervals(spark, base):
    """P10-P90 around the naive forecast from per-class validation residual quantiles."""
    st = _st(spark, base)
    res = _validation_residuals(st, {"naive": F.col("naive")}).select("sb_class", "r")
    test = st.evaluation.join(st.classes.select("sku", "sb_class"), "sku", "left").select(
        *KEY, "sb_class", F.col("p").alias("pred"))
    return intervals.residual_intervals(test, res, st.cfg)


def approx_residual_quantiles(spark, base):
    """Sketch-based residual quantiles per class and overall."""
    st = _st(spark, base)
    res = _validation_residuals(st, {"naive": F.col("naive")}).select("sb_class", "r")
    return intervals.approx_residual_quantiles(res, st.cfg)


def interval_width(spark, base):
    """Relative interval width (MAPI) overall, by class and by ABC class."""
    st = _st(spark, base)
    ri = residual_intervals(spark, base)
    abc = st.product_dim.select("sku", "abc_class")
    rows = ri.join(abc, "sku", "left").withColumn("abc_class", F.coalesce("abc_class", F.lit("C")))
    return intervals.interval_width(rows)


def product_interval_width(spark, base):
    """Interval width per product beside its forecast error."""
    st = _st(spark, base)
    actual = st.evaluation.select(*KEY, F.col("y").alias("actual"))
    return intervals.product_width(residual_intervals(spark, base).join(actual, KEY))


def interval_recalibration(spark, base):
    """Intervals around the method the hybrid rule chose."""
    st = _st(spark, base)
    h = st.cfg.horizon
    methods = {"ml": F.coalesce(F.col("ewm_12w"), F.lit(0.0)) * h, "naive": F.col("naive"), "ma4": F.col("ma4"),
               "croston": F.coalesce(F.col("croston"), F.lit(0.0)), "sba": F.coalesce(F.col("sba"), F.lit(0.0))}
    res = _validation_residuals(st, methods)
    hyb = _hybrid(st)
    return intervals.recalibrate(hyb.select(*KEY, "sb_class", "method", "pred"), res, st.cfg)


# ---- folds and training-set preparation -------------------------------------

def _folded(st: Stages) -> DataFrame:
    starts = folds.fold_starts(st.calendar, st.cfg)
    return folds.expanding_folds(st.feature_matrix, starts, st.cfg)


def expanding_folds(spark, base):
    """Rows of the feature matrix assigned to expanding yearly folds (purged)."""
    return _folded(_st(spark, base)).select("fold_year", *KEY, "role")


def early_stopping_split(spark, base):
    """Fit, gap and validation weeks of the last fold's training rows."""
    st = _st(spark, base)
    last = max(st.cfg.fold_years)
    train = _folded(st).where((F.col("fold_year") == last) & (F.col("role") == "train")).drop("role")
    return folds.early_stopping_split(train, st.cfg).select(*KEY, "t", "role")


def target_encoding(spark, base):
    """Smoothed mean-target encodings per fold, column and value."""
    st = _st(spark, base)
    return folds.target_encoding(_folded(st), st.cfg)


def outlier_capping(spark, base):
    """Per-fold label caps of the sporadic classes."""
    st = _st(spark, base)
    return folds.outlier_caps(_folded(st), st.classes, st.cfg)


def median_imputation(spark, base):
    """Per-fold fill values of numeric inputs with nulls."""
    st = _st(spark, base)
    return folds.median_fill_values(_folded(st), NUMERIC_FEATURES, st.feature_matrix)


def sku_sample(spark, base):
    """Seeded sample of 35 % of the sporadic products."""
    st = _st(spark, base)
    pop = classify.route(st.classes).where(F.col("route") == "sporadic")
    return folds.sku_sample(pop, st.cfg.sample_fraction, st.cfg.seed)
