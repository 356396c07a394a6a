"""Model-based jobs: regular and hurdle models, the full backtest and the production forecast.

Long runs write each finished stage under the shared folder
(``spark.checkpoint.dir``) and skip stages already written, so a job restarted
after a lost driver or executor resumes from its last finished stage.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import cached_property
from pathlib import Path

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.config import DEFAULT, ForecastConfig
from weekcast.models import attribution, bundle as bundles, training as tr
from weekcast.models.volume import QuantileForest
from weekcast.operators import baselines, classify, evaluation, folds, intervals, panel, selection, stacking
from weekcast.plans.stages import CATEGORICAL_FEATURES, FEATURE_COLUMNS, NUMERIC_FEATURES, Stages
from weekcast.session import shared_dir
from weekcast.sources.tables import SCHEMAS, table_path

KEY = ["sku", "iso_year", "iso_week"]


def _code_fingerprint() -> str:
    """Hash of this library's source, so stages written by other code are never reused."""
    root = Path(__file__).resolve().parents[1]
    h = hashlib.sha1()
    for f in sorted(root.rglob("*.py")):
        h.update(f.read_bytes())
    return h.hexdigest()


def _input_fingerprint(spark: SparkSession, base: str) -> str:
    """Sizes and modification times of the input files (file-system metadata only)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for name in SCHEMAS:
        path = jvm.org.apache.hadoop.fs.Path(table_path(base, name))
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            continue
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("|".join(sorted(parts)).encode()).hexdigest()


def run_dir(spark: SparkSession, base: str, job: str, cfg: ForecastConfig = DEFAULT) -> str:
    """Folder of one run's stages, keyed by code, input files and configuration."""
    key = hashlib.sha1(f"{base}|{cfg!r}|{_code_fingerprint()}|{_input_fingerprint(spark, base)}".encode())
    return f"{shared_dir(spark)}/weekcast/{job}/{key.hexdigest()[:16]}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def stage(spark: SparkSession, path: str, build) -> DataFrame:
    """Read a finished stage, or build, write and then read it."""
    if not _exists(spark, path):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def labelled_matrix(st: Stages) -> DataFrame:
    """Feature matrix with classes and the naive and MA4 forecasts, computed once per run for all fits."""
    if getattr(st, "_labelled_matrix", None) is None:
        shared_dir(st.spark)
        rows = st.with_features(st.labelled).select(*FEATURE_COLUMNS, "naive", "ma4")
        st._labelled_matrix = rows.join(st.classes.select("sku", "sb_class", "lumpy_subtype", "n_pos"), "sku", "left").checkpoint()
    return st._labelled_matrix


class ModelRun:
    """Feature matrix, classes and the train/validation/test split of one fold."""

    def __init__(self, st: Stages, fold_year: int | None = None, holdout: str = "purged"):
        self.st, self.cfg = st, st.cfg
        self.fold_year = fold_year or st.cfg.test_year
        starts = folds.fold_starts(st.calendar, st.cfg)
        t0 = starts.get(self.fold_year, st.last_t + 1)
        self.train_end = t0 - st.cfg.horizon - 1
        self.matrix = labelled_matrix(st)
        self.split = tr.split_rows(self.matrix, self.train_end, F.col("iso_year") == self.fold_year, st.cfg, holdout)

    @cached_property
    def preparation(self) -> tr.Preparation:
        """Encodings and fill values learned from all fit rows."""
        return tr.learn_preparation(self.split.rows.where(F.col("role") == "fit"), self.cfg)

    @cached_property
    def _regular(self) -> DataFrame:
        return tr.prepared_rows(self.preparation, self.split.rows.where(F.col("sb_class").isin("Smooth", "Erratic")))

    @cached_property
    def _sporadic(self) -> DataFrame:
        return tr.prepared_rows(self.preparation, self.split.rows.where(F.col("sb_class").isin("Intermittent", "Lumpy") & (F.col("n_pos") > 0)))

    def regular_rows(self) -> DataFrame:
        """Prepared rows of Smooth and Erratic products, stored apart as they are few and read often."""
        return self._regular

    def sporadic_rows(self) -> DataFrame:
        return self._sporadic


def input_importance(st: Stages, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Share of each matrix input in a boosted model of the sampled sporadic products, and whether it is kept."""
    run = ModelRun(st, holdout="none")
    sample = folds.sku_sample(classify.route(st.classes).where(F.col("route") == "sporadic"), cfg.sample_fraction, cfg.seed)
    rows = (run.split.rows.where(F.col("role") == "fit").join(sample, "sku", "left_semi")
            .withColumn("label", F.log1p(F.greatest(F.col("target"), F.lit(0.0)))))
    rows = tr.prepared_rows(run.preparation, rows)
    model = tr.gbt_pipeline("volume", cfg, max_iter=cfg.selection_trees, depth=4, with_validation=False,
                            inputs=NUMERIC_FEATURES + CATEGORICAL_FEATURES).fit(rows)
    shares = [(n, n in CATEGORICAL_FEATURES, float(v), bool(v > cfg.selection_min_importance_pct or n in CATEGORICAL_FEATURES))
              for n, v in tr.importances(model, model.transform(rows.limit(0)))]
    return st.spark.createDataFrame(shares, "feature string, is_categorical boolean, importance double, kept boolean")


def feature_selection(spark: SparkSession, base: str, cfg: ForecastConfig = DEFAULT, st: Stages | None = None) -> DataFrame:
    """Rank the inputs of the feature matrix; the sporadic models use those it keeps."""
    path = run_dir(spark, base, "feature_selection", cfg)
    return stage(spark, f"{path}/inputs", lambda: input_importance(st or Stages(spark, base, cfg), cfg).coalesce(1))


def kept_inputs(importance: DataFrame) -> list[str]:
    return sorted(r["feature"] for r in importance.where("kept").collect())


def _regular_scores(run: ModelRun, save_to: str | None = None) -> DataFrame:
    """Adds ``pred`` and its source ``_src``: the model, or the naive forecast where no regular product has fit weeks."""
    rows = run.regular_rows()
    scored_rows = rows.where(F.col("role").isin("validation", "test"))
    if not tr.has_rows(rows.where(F.col("role") == "fit")):
        return scored_rows.withColumns({"pred": F.col("naive"), "_src": F.lit("naive")})
    model = tr.fit_regular(rows, run.cfg)
    if save_to:
        model.write().overwrite().save(save_to)
    return tr.score_regular(model, scored_rows).withColumn("_src", F.lit("ml"))


def _with_intervals(scored: DataFrame, cfg: ForecastConfig) -> DataFrame:
    res = scored.where(F.col("role") == "validation").select("sb_class", (F.col("target") - F.col("pred")).alias("r"))
    test = scored.where(F.col("role") == "test").select(*KEY, "sb_class", "pred", "target")
    iv = intervals.residual_intervals(test.drop("target"), res, cfg)
    return test.select(*KEY, F.col("target").alias("actual")).join(iv.select(*KEY, "pred", "pred_p10", "pred_p90"), KEY)


def regular_demand_model(spark: SparkSession, base: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Tweedie GLM for Smooth and Erratic products; 2024 origins with residual intervals."""
    run = ModelRun(Stages(spark, base, cfg))
    path = run_dir(spark, base, "regular_demand_model", cfg)
    scored = stage(spark, f"{path}/scores", lambda: _regular_scores(run, f"{path}/model").select(
        *KEY, "role", "sb_class", "target", "pred"))
    return _with_intervals(scored, cfg).select(*KEY, "actual", "pred", "pred_p10", "pred_p90")


def _naive_hurdle(rows: DataFrame) -> DataFrame:
    """Occurrence = share of sale weeks among the last 12, volume = naive total / occurrence."""
    p = F.col("sale_freq_12w") / 12.0
    return rows.withColumns({"p_occurrence": p, "volume": F.when(p > 0, F.col("naive") / p).otherwise(F.lit(0.0)),
                             "pred": F.col("naive"), "_src": F.lit("naive")})


def _hurdle_scores(run: ModelRun, inputs: list[str] | None, save_to: str | None = None, hard: bool = False) -> DataFrame:
    rows = run.sporadic_rows()
    scored_rows = rows.where(F.col("role").isin("validation", "test"))
    if not bundles.hurdle_fittable(rows):
        return _naive_hurdle(scored_rows)
    model = tr.fit_hurdle(rows, run.cfg, inputs)
    if save_to:
        model.occurrence.write().overwrite().save(f"{save_to}/occurrence")
        model.volume.save(f"{save_to}/volume", run.st.spark)
    return tr.score_hurdle(model, scored_rows, run.cfg, hard).withColumn("_src", F.lit("hurdle"))


def _scored_hurdle(spark: SparkSession, base: str, cfg: ForecastConfig) -> DataFrame:
    """Scores of the hurdle model on validation and test rows, a finished stage shared by the jobs that read them."""
    path = run_dir(spark, base, "hurdle_model", cfg)

    def build() -> DataFrame:
        st = Stages(spark, base, cfg)
        inputs = kept_inputs(feature_selection(spark, base, cfg, st))
        return _hurdle_scores(ModelRun(st), inputs, f"{path}/model").select(*KEY, "role", "sb_class", "target", "p_occurrence", "volume", "pred")

    return stage(spark, f"{path}/scores", build)


def hurdle_model(spark: SparkSession, base: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Occurrence probability x 0.65-quantile volume for sporadic products with training sales."""
    scored = _scored_hurdle(spark, base, cfg)
    return scored.where(F.col("role") == "test").select(
        *KEY, F.col("target").alias("actual"), "p_occurrence", "volume", "pred")


def explained_sporadic_forecasts(spark: SparkSession, base: str, cfg: ForecastConfig = DEFAULT, draws: int = 8) -> DataFrame:
    """Units that each input adds to or takes from the hurdle model's forecast, both models taken together.

    Where no hurdle model could be fitted the naive forecast is explained, whose only input is the 12-week mean.
    """
    def build() -> DataFrame:
        fitted = f"{run_dir(spark, base, 'hurdle_model', cfg)}/model"
        _scored_hurdle(spark, base, cfg)  # fits and saves the models unless that is done
        st = Stages(spark, base, cfg)
        rows = ModelRun(st).sporadic_rows()
        if _exists(spark, f"{fitted}/occurrence/metadata"):
            model = tr.Hurdle(PipelineModel.load(f"{fitted}/occurrence"), QuantileForest.load(f"{fitted}/volume", spark))
            inputs = sum(tr.model_inputs(kept_inputs(feature_selection(spark, base, cfg, st))), [])
        else:
            model, inputs = None, ["roll_12w"]

        def score(d: DataFrame) -> DataFrame:
            return tr.score_hurdle(model, d, cfg) if model else d.withColumn("pred", tr.naive_equivalent())

        others = attribution.background_rows(rows.where(F.col("role") != "test"), inputs, draws, cfg.seed)
        return attribution.shapley_values(rows.where(F.col("role") == "test"), KEY, inputs, score, others, cfg.seed)

    return stage(spark, f"{run_dir(spark, base, 'explained_sporadic_forecasts', cfg)}/draws={draws}", build)


def sporadic_input_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Mean absolute units that each input moves the forecasts of sporadic products by."""
    return (explained_sporadic_forecasts(spark, base).groupBy("feature")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg(F.abs("contribution")).alias("mean_abs_contribution")))


def hurdle_intervals(spark: SparkSession, base: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Soft and hard gated P10-P90 from residual quantiles of positive validation rows."""
    scored = _scored_hurdle(spark, base, cfg)
    res = (scored.where((F.col("role") == "validation") & (F.col("target") > 0))
           .select("sb_class", (F.col("target") - F.col("volume")).alias("r")))
    q = intervals.residual_quantiles(res, ["sb_class"], cfg)
    test = scored.where(F.col("role") == "test").join(F.broadcast(q.select("sb_class", "q10", "q90")), "sb_class", "left")
    q10, q90 = F.coalesce("q10", F.lit(0.0)), F.coalesce("q90", F.lit(0.0))
    gate = F.col("p_occurrence") >= cfg.hurdle_threshold
    p, v = F.col("p_occurrence"), F.col("volume")
    return test.select(
        *KEY, "sb_class", F.col("target").alias("actual"), "p_occurrence", "volume",
        F.col("pred").alias("pred_soft"),
        F.greatest(p * (v + q10), F.lit(0.0)).alias("p10_soft"),
        F.greatest(p * (v + q90), F.lit(0.0)).alias("p90_soft"),
        F.when(gate, v).otherwise(0.0).alias("pred_hard"),
        F.when(gate, F.greatest(v + q10, F.lit(0.0))).otherwise(0.0).alias("p10_hard"),
        F.when(gate, F.greatest(v + q90, F.lit(0.0))).otherwise(0.0).alias("p90_hard"))


def _croston_candidates(st: Stages) -> DataFrame:
    return baselines.croston_backtest(st.panel, None, st.cfg).select("sku", "t", "croston", "sba")


CANDIDATES = ["learned", "naive", "ma4", "croston", "sba"]


def candidate_forecasts(st: Stages, path: str, fold_year: int | None = None) -> DataFrame:
    """Learned and statistical forecasts of the validation and test rows of one fold, as finished stages under ``path``."""
    run = ModelRun(st, fold_year)
    reg = stage(st.spark, f"{path}/regular", lambda: _regular_scores(run, f"{path}/models/regular").select(*KEY, "t", "pred", "_src"))
    hur = stage(st.spark, f"{path}/hurdle", lambda: _hurdle_scores(run, None, f"{path}/models/hurdle").select(*KEY, "t", "pred", "_src"))

    def candidates() -> DataFrame:
        return (run.split.rows.where(F.col("role").isin("validation", "test"))
                .select(*KEY, "t", "role", "sb_class", "lumpy_subtype", "n_pos", "target", "naive", "ma4")
                .join(reg.unionByName(hur).select("sku", "t", F.col("pred").alias("learned"), "_src"), ["sku", "t"], "left")
                .join(_croston_candidates(st), ["sku", "t"], "left").fillna({"croston": 0.0, "sba": 0.0}))

    return stage(st.spark, f"{path}/candidates", candidates)


def backtest(spark: SparkSession, base: str, cfg: ForecastConfig = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Forecasts per product and test-year origin, and the metrics report, with stage-level resume."""
    path = run_dir(spark, base, "backtest", cfg)
    rows = candidate_forecasts(Stages(spark, base, cfg), path)

    def assemble() -> DataFrame:
        test_rows = rows.where(F.col("role") == "test")
        inter = test_rows.where(F.col("sb_class") == "Intermittent").select(
            *KEY, "t", F.col("target").alias("actual"), F.coalesce("learned", F.lit(0.0)).alias("ml"),
            "naive", "croston", "sba")
        choice = selection.walk_forward_selector(inter, cfg.selector_error_lag).select(
            *KEY, F.col("method").alias("_sel"), F.col("pred").alias("_sel_pred"))
        j = test_rows.join(choice, KEY, "left")
        newborn = F.coalesce(F.col("n_pos"), F.lit(0)) == 0
        method = (F.when(newborn, "zero")
                   .when(F.col("sb_class") == "Intermittent",
                         F.when(F.col("_sel") == "ml", F.col("_src")).otherwise(F.col("_sel")))
                   .when((F.col("sb_class") == "Lumpy") & (F.col("lumpy_subtype") == "dead"), "ma4")
                   .otherwise(F.coalesce(F.col("_src"), F.lit("ml"))))
        pred = (F.when(newborn, 0.0)
                 .when(F.col("sb_class") == "Intermittent", F.col("_sel_pred"))
                 .when(method == "ma4", F.col("ma4"))
                 .otherwise(F.coalesce(F.col("learned"), F.lit(0.0))))
        return j.withColumn("method", method).withColumn("pred", F.greatest(pred, F.lit(0.0)))

    chosen = stage(spark, f"{path}/chosen", lambda: assemble().select(
        *KEY, "role", "sb_class", "lumpy_subtype", "method", "target", "pred"))
    # every method has residuals on the validation weeks, also where it wasn't chosen
    res = bundles.learned_residuals(rows.where(F.col("role") == "validation"), ["naive", "ma4", "croston", "sba"])
    test = chosen
    iv = intervals.recalibrate(test.select(*KEY, "sb_class", "method", "pred"), res, cfg)
    out = (test.select(*KEY, "sb_class", "lumpy_subtype", "method", F.col("target").alias("actual"))
           .join(iv.select(*KEY, "pred", "pred_p10", "pred_p90"), KEY))
    forecasts = stage(spark, f"{path}/forecasts", lambda: out.select(
        *KEY, "sb_class", "lumpy_subtype", "method", "actual", "pred", "pred_p10", "pred_p90"))
    report = stage(spark, f"{path}/metrics", lambda: evaluation.segment_metrics(
        forecasts.withColumn("abc_class", F.lit("ALL")), "actual", "pred").where(F.col("dimension") != "abc"))
    return forecasts, report


def backtest_forecast(spark: SparkSession, base: str) -> DataFrame:
    return backtest(spark, base)[0]


def stacked(spark: SparkSession, base: str, cfg: ForecastConfig = DEFAULT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Blended forecasts of the test year, the weights per class, and the WMAPE of the blend and each candidate.

    The weights come from the origins of the year before whose labels end before
    the test year, with models that knew no label of that year.
    """
    st = Stages(spark, base, cfg)
    path = run_dir(spark, base, "stacked_forecast", cfg)
    earlier = candidate_forecasts(st, f"{path}/earlier", cfg.test_year - 1)
    known = (F.col("role") == "test") & (F.col("t") + cfg.horizon < st.first_test_t) & (F.col("n_pos") > 0)
    weights = stacking.fit_weights(earlier.where(known).checkpoint(), "sb_class", CANDIDATES, "target")
    table = stage(spark, f"{path}/weights", lambda: spark.createDataFrame(
        [(g, *map(float, w)) for g, w in weights.items()], ", ".join(["sb_class string", *(f"{c} double" for c in CANDIDATES)])).coalesce(1))
    test = candidate_forecasts(st, run_dir(spark, base, "backtest", cfg)).where((F.col("role") == "test") & (F.col("n_pos") > 0))
    pred = stacking.blend(weights, F.col("sb_class"), CANDIDATES)
    inside = F.least(F.greatest(pred, F.least(*CANDIDATES)), F.greatest(*CANDIDATES))  # whatever the sum's rounding
    out = stage(spark, f"{path}/forecasts", lambda: test.select(*KEY, "sb_class", *CANDIDATES, inside.alias("pred"), F.col("target").alias("actual")))
    report = stage(spark, f"{path}/metrics", lambda: out.agg(*(evaluation.wmape_agg("actual", c).alias(c) for c in [*CANDIDATES, "pred"])))
    return out, table, report


def stacked_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Learned, naive, moving-average, Croston and SBA forecasts blended per demand class."""
    return stacked(spark, base)[0]


# ---- production ------------------------------------------------------------

def future_rows(st: Stages) -> DataFrame:
    """Each SKU's last panel row repeated for the 12 weeks after the panel, calendar moved forward."""
    lo, hi = st.bounds
    cal = panel.week_calendar(st.spark, lo, hi + dt.timedelta(weeks=st.cfg.horizon))
    future = F.broadcast(cal.where(F.col("t") > st.last_t).select(
        (F.col("t") - st.last_t).alias("step"), "iso_year", "iso_week", "month", "quarter", "week_of_month",
        "month_end", "sem_sin", "sem_cos", "high_season"))
    last = st.with_features(st.panel_windows.where(F.col("t") == st.last_t))
    moved = ["iso_year", "iso_week", "month", "quarter", "week_of_month", "month_end", "sem_sin", "sem_cos",
             "high_season"]
    steps = F.explode(F.sequence(F.lit(1), F.lit(st.cfg.horizon))).alias("step")
    return (last.drop(*moved).select("*", steps).join(future, "step"))


def future_frame(spark: SparkSession, base: str) -> DataFrame:
    st = Stages(spark, base)
    return future_rows(st).select("sku", F.col("step").cast("int"), "iso_year", "iso_week", "month", "quarter",
                                  "sem_sin", "sem_cos", "high_season", "working_days", "temp_mean", "n_races",
                                  "roll_12w", "tsls")


def train_production(st: Stages, folder: str, inputs: list[str], cfg: ForecastConfig = DEFAULT) -> bundles.Bundle:
    """Fit on all labelled history but its last 12 weeks, which calibrate, and save the models."""
    if _exists(st.spark, f"{folder}/report"):
        return bundles.load(st.spark, folder)
    split = tr.split_rows(labelled_matrix(st), st.last_t - cfg.horizon, F.lit(False), cfg, holdout="last")
    return bundles.train(split.rows, inputs, folder, cfg)


def forecast_ahead(st: Stages, models: bundles.Bundle, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Forecasts of every product for the weeks after the panel by fitted models and the routing rule.

    Intermittent products take the latest naive value if it is positive, dead
    lumpy ones the latest MA4, products without training sales 0, all others the
    learned forecast.
    """
    fut = (future_rows(st).join(st.classes.select("sku", "sb_class", "lumpy_subtype", "n_pos"), "sku", "left")
           .withColumns({"role": F.lit("test"), "target": F.lit(None).cast("double")})).checkpoint()
    rows = fut.select(*KEY, "sb_class", "lumpy_subtype", "n_pos", "naive", "ma4").join(models.score(fut, cfg).select(*KEY, "learned", "_src"), KEY, "left")
    method = (F.when(F.coalesce(F.col("n_pos"), F.lit(0)) == 0, "zero")
               .when((F.col("sb_class") == "Intermittent") & (F.col("naive") > 0), "naive")
               .when((F.col("sb_class") == "Lumpy") & (F.col("lumpy_subtype") == "dead"), "ma4")
               .otherwise(F.col("_src")))
    pred = (F.when(F.col("method") == "zero", 0.0).when(F.col("method") == "naive", F.col("naive"))
             .when(F.col("method") == "ma4", F.col("ma4")).otherwise(F.col("learned")))
    chosen = rows.withColumn("method", method).withColumn("pred", F.greatest(pred, F.lit(0.0)))
    iv = intervals.recalibrate(chosen.select(*KEY, "sb_class", "method", "pred"), models.residuals, cfg)
    return (chosen.select(*KEY, "sb_class", "method").join(iv.select(*KEY, "pred", "pred_p10", "pred_p90"), KEY)
            .select(*KEY, "sb_class", "method", "pred", "pred_p10", "pred_p90"))


def _trained(spark: SparkSession, base: str, cfg: ForecastConfig) -> tuple[Stages, str, bundles.Bundle]:
    st, folder = Stages(spark, base, cfg), f"{run_dir(spark, base, 'production_models', cfg)}/models"
    return st, folder, train_production(st, folder, kept_inputs(feature_selection(spark, base, cfg, st)), cfg)


def retrain_models(spark: SparkSession, base: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Train and save the production models; one row per model with what it was trained on."""
    _, folder, _ = _trained(spark, base, cfg)
    return spark.read.parquet(f"{folder}/report")


def production_forecast(spark: SparkSession, base: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Refit on all labelled history (last 12 labelled weeks held out) and forecast the next 12 weeks."""
    st, _, models = _trained(spark, base, cfg)
    return stage(spark, f"{run_dir(spark, base, 'production_forecast', cfg)}/forecast", lambda: forecast_ahead(st, models, cfg))
