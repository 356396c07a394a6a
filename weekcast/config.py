"""Run parameters of a forecasting job, fixed on the driver."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ForecastConfig:
    """Parameters shared by every stage.

    horizon      weeks summed by the forward target and by every forecast
    gap          weeks between the last history week and the origin (1: t-1)
    test_year    first ISO year of the test period; earlier years train
    """

    horizon: int = 12
    gap: int = 1
    test_year: int = 2024
    fold_years: tuple[int, ...] = (2022, 2023, 2024)
    validation_year: int = 2023

    # market scope
    home_country: int = 108
    fleet_channel: str = "FLEET"
    min_iso_year: int = 2021
    default_channel: str = "Otros"

    # Syntetos-Boylan classification
    adi_cut: float = 1.32
    cv2_cut: float = 0.49
    stable_min_weeks: int = 52
    stable_min_sales: int = 10
    dead_density: float = 0.05

    # statistical baselines
    croston_alpha: float = 0.1
    croston_min_history: int = 12

    # training-set preparation
    te_smoothing: float = 30.0
    cap_quantile: float = 0.995
    cap_min_positive: int = 10
    sample_fraction: float = 0.35
    seed: int = 42
    validation_weeks: int = 12

    # models
    tweedie_power: float = 1.253
    volume_quantile: float = 0.65
    hurdle_threshold: float = 0.673
    gbt_max_iter: int = 30
    gbt_depth_occurrence: int = 6
    gbt_depth_volume: int = 5
    volume_trees: int = 30
    volume_tree_depth: int = 8
    volume_leaf_rows: int = 20
    selection_trees: int = 200
    selection_min_importance_pct: float = 1.0

    # intervals and reporting
    interval_low: float = 0.10
    interval_high: float = 0.90
    interval_min_residuals: int = 10
    band_low: float = 0.7
    band_high: float = 1.4
    overstock_unit_cost: float = 0.5
    coverage_cap: float = 999.0
    climate_constants: tuple[float, float] = (20.057, 9.257)
    selector_error_lag: int = 12


DEFAULT = ForecastConfig()
