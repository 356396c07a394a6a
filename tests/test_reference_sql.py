"""Each deterministic job against its reference SQL run in DuckDB on the same tables."""

import pytest

from tests.compare import assert_same, duck_over
from weekcast.plans import jobs
from weekcast.plans.reference_sql import BY_JOB

JOB_FUNCTIONS = {
    "ingest_delivery_lines": jobs.typed_delivery_lines,
    "parse_spanish_date": jobs.spanish_dates,
    "market_scope": jobs.scoped_lines,
    "weekly_demand": jobs.weekly_demand,
    "weather_rollup": jobs.weather_rollup,
    "event_rollup": jobs.event_rollup,
    "working_days": jobs.working_days,
    "build_weekly_panel": jobs.weekly_panel,
    "forward_target": jobs.forward_target,
    "naive_baselines": jobs.naive_forecasts,
    "lag_features": jobs.lag_features,
    "recency_features": jobs.recency_features,
    "classify_demand": jobs.demand_classes,
    "segment_routing": jobs.segment_routing,
    "global_metrics": jobs.global_metrics,
    "weekly_walk_forward": jobs.weekly_walk_forward,
    "operating_cost": jobs.operating_cost,
    "coverage_pct": jobs.coverage_pct,
    "build_product_dimension": jobs.product_dimension,
    "hygiene_filter": jobs.hygiene_lines,
    "climate_context": jobs.climate_context,
    "rolling_features": jobs.rolling_features,
    "ewm_features": jobs.ewm_features,
    "ratio_features": jobs.ratio_features,
    "lifecycle_features": jobs.lifecycle_features,
    "stockout_proxy": jobs.stockout_features,
    "calendar_features": jobs.calendar_features,
    "normalize_categories": jobs.category_folding,
    "build_feature_matrix": jobs.feature_matrix,
    "demand_statistics": jobs.demand_statistics,
    "class_distribution": jobs.class_distribution,
    "fold_classes": jobs.fold_classes,
    "croston_sba_backtest": jobs.croston_sba_backtest,
    "latest_baselines": jobs.latest_baselines,
    "segment_metrics": jobs.segment_metrics,
    "abc_class_matrix": jobs.abc_class_matrix,
    "error_analysis": jobs.error_analysis,
    "error_concentration": jobs.error_concentration,
    "root_cause_tags": jobs.root_cause_tags,
    "stability_summary": jobs.stability_summary,
    "overfitting_check": jobs.overfitting_check,
    "forecast_value_added": jobs.forecast_value_added,
    "build_customer_dimension": jobs.customer_dimension,
    "enrich_delivery_lines": jobs.enriched_lines,
    "provincial_profile": jobs.provincial_profile,
    "top_down_split": jobs.top_down_split,
    "financial_impact": jobs.financial_impact,
    "confidence_light": jobs.confidence_light,
    "fixed_band_interval": jobs.fixed_band_interval,
    "region_recode": jobs.region_recode,
    "quarantine_report": jobs.quarantine_report,
    "parse_lenient_date": jobs.lenient_dates,
    "fleet_weekly_demand": jobs.fleet_weekly_demand,
    "analysis_star": jobs.analysis_star,
    "market_share_by_country": jobs.market_share_by_country,
    "monthly_seasonality": jobs.monthly_seasonality,
    "fortnightly_channel_demand": jobs.fortnightly_channel_demand,
    "channel_volatility": jobs.channel_volatility,
    "data_quality_profile": jobs.data_quality_profile,
    "hindsight_selector": jobs.hindsight_selector,
    "walk_forward_selector": jobs.walk_forward_selector,
    "selector_report": jobs.selector_report,
    "hybrid_strategy": jobs.hybrid_strategy,
    "residual_intervals": jobs.residual_intervals,
    "interval_width": jobs.interval_width,
    "interval_recalibration": jobs.interval_recalibration,
    "expanding_folds": jobs.expanding_folds,
    "early_stopping_split": jobs.early_stopping_split,
    "target_encoding": jobs.target_encoding,
    "outlier_capping": jobs.outlier_capping,
    "median_imputation": jobs.median_imputation,
    "export_planning_table": jobs.planning_table,
    "fleet_forecast": jobs.fleet_forecast,
    "launch_forecast": jobs.launch_forecast,
}


@pytest.fixture(scope="module")
def duck(sf_small):
    return duck_over(sf_small)


@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_matches_reference_sql(spark, sf_small, duck, name):
    df = JOB_FUNCTIONS[name](spark, sf_small)
    rel = duck.sql(BY_JOB[name])
    assert df.columns == rel.columns
    assert_same(df.collect(), rel.fetchall())
