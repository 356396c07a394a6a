"""Written outputs, model invariants, saved models and leakage of test labels."""

import os
import tempfile

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from weekcast.operators import folds
from weekcast.plans import forecasting, outputs
from weekcast.plans.stages import Stages


def test_writers_partition_by_year(spark, sf_small):
    out = tempfile.mkdtemp(prefix="weekcast-out-")
    outputs.write_panel(spark, sf_small, out)
    outputs.write_planning_table(spark, sf_small, out)
    assert any(d.startswith("iso_year=") for d in os.listdir(f"{out}/panel"))
    assert any(d.startswith("iso_year=") for d in os.listdir(f"{out}/planning_table"))
    table = spark.read.parquet(f"{out}/planning_table")
    n_skus = spark.read.parquet(f"{out}/panel").select("sku").distinct().count()
    assert table.count() == n_skus * table.select("iso_year", "iso_week").distinct().count()


def test_backtest_invariants_and_saved_models(spark, sf_small):
    fc = forecasting.backtest_forecast(spark, sf_small)
    bad = fc.where((F.col("pred") < 0) | (F.col("pred_p10") > F.col("pred")) | (F.col("pred") > F.col("pred_p90")))
    assert bad.count() == 0
    assert fc.groupBy("sku", "iso_year", "iso_week").count().where("count > 1").count() == 0
    path = forecasting.run_dir(spark, sf_small, "backtest")
    model = PipelineModel.load(f"{path}/models/regular")
    assert model.stages[-1].coefficients.size > 0


def test_production_horizon(spark, sf_small):
    fc = forecasting.production_forecast(spark, sf_small)
    weeks = fc.select("iso_year", "iso_week").distinct().count()
    assert weeks == 12
    assert fc.where((F.col("pred") < 0) | (F.col("pred_p10") > F.col("pred")) | (F.col("pred") > F.col("pred_p90"))).count() == 0


def _scaled_test_year(spark, sf_small, factor):
    """Delivery lines whose text date is in the test year get their units scaled (a made-up change)."""
    lines = spark.read.parquet(os.path.join(sf_small, "delivery_lines.parquet"))
    in_test = F.col("delivery_date_text").contains("2024")
    return lines.withColumn("units", F.when(in_test, F.col("units") * factor).otherwise(F.col("units")))


def test_test_year_labels_do_not_reach_fold_encodings(spark, sf_small):
    def encodings(lines):
        st = Stages(spark, sf_small, delivery_lines=lines)
        folded = folds.expanding_folds(st.feature_matrix, folds.fold_starts(st.calendar))
        enc = folds.target_encoding(folded.where(F.col("fold_year") == 2024))
        return sorted(tuple(r) for r in enc.collect())

    base = encodings(spark.read.parquet(os.path.join(sf_small, "delivery_lines.parquet")))
    changed = encodings(_scaled_test_year(spark, sf_small, 10.0))
    assert base == changed
