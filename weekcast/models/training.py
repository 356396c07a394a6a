"""Model inputs and MLlib fits: the regular-demand Tweedie GLM and the two parts of the hurdle model.

The feature matrix is prepared once per split: target encodings and median
fills are fitted on the split's fit rows only (never on validation or test
labels), categorical inputs are indexed, and the vectors are assembled.  The
prepared frame is checkpointed to the shared folder so every fit reads the same
rows without recomputing the panel windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, GeneralizedLinearRegression, RandomForestRegressor
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.config import DEFAULT, ForecastConfig
from weekcast.functions.quantiles import exact_quantiles
from weekcast.models.volume import QuantileForest
from weekcast.plans.stages import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from weekcast.session import shared_dir

TE_COLUMNS = ("sku", "range_cat", "area_cat")
# inputs on a unit scale; the GLM sees log1p of them so its log link stays near-linear
UNIT_SCALE = {"lag_1w", "lag_5w", "lag_9w", "lag_52w", "roll_4w", "roll_8w", "roll_12w", "roll_std_8w",
              "roll_std_12w", "ewm_4w", "ewm_8w", "ewm_12w", "weekly_plan", "te_sku", "te_range_cat", "te_area_cat"}


KEY_INPUTS = ("iso_year", "iso_week")  # keys as well as inputs; they stay whole numbers


def model_inputs(chosen: list[str] | None = None) -> tuple[list[str], list[str]]:
    """Numeric and categorical inputs: every one with the encodings, or the ``chosen`` ones."""
    numeric = NUMERIC_FEATURES + [f"te_{c}" for c in TE_COLUMNS]
    if chosen is None:
        return numeric, list(CATEGORICAL_FEATURES)
    return [c for c in numeric if c in chosen], [c for c in CATEGORICAL_FEATURES if c in chosen]


@dataclass
class Split:
    """Roles of labelled rows for one fit: 'fit', 'validation', 'test' (others dropped)."""
    rows: DataFrame
    fit_end: int
    validation_start: int


def split_rows(labelled: DataFrame, train_end: int, test_filter, cfg: ForecastConfig = DEFAULT,
               holdout: str = "purged") -> Split:
    """Training rows are t <= train_end.

    ``holdout`` says which of them validate: 'purged' keeps the last
    ``validation_weeks`` for it and drops the ``horizon`` weeks before them, so fit
    labels never overlap validation; 'last' keeps the last ``validation_weeks`` and
    fits on all others; 'none' fits on every training row.
    """
    v = 0 if holdout == "none" else cfg.validation_weeks
    val_start = train_end - v + 1
    fit_end = train_end - v - (cfg.horizon if holdout == "purged" else 0)
    role = (F.when(F.col("t") <= fit_end, "fit")
             .when((F.col("t") >= val_start) & (F.col("t") <= train_end), "validation")
             .when(test_filter, "test"))
    rows = labelled.withColumn("role", role).where(F.col("role").isNotNull())
    return Split(rows, fit_end, val_start)


@dataclass
class Preparation:
    """What scoring needs besides the models: target encodings and fill values, all learned from fit rows."""
    encodings: DataFrame  # column, value, encoding
    mean: float
    fills: dict[str, float]

    def apply(self, rows: DataFrame) -> DataFrame:
        out = rows
        for c in TE_COLUMNS:
            enc = self.encodings.where(F.col("column") == c).select(F.col("value").alias(c), F.col("encoding").alias(f"te_{c}"))
            out = out.join(enc, c, "left").withColumn(f"te_{c}", F.coalesce(F.col(f"te_{c}"), F.lit(self.mean)))
        return out.withColumns({c: F.coalesce(F.col(c).cast("int" if c in KEY_INPUTS else "double"), F.lit(v).cast("int" if c in KEY_INPUTS else "double"))
                                for c, v in self.fills.items()})

    def save(self, path: str) -> None:
        spark = self.encodings.sparkSession
        self.encodings.write.mode("overwrite").parquet(f"{path}/encodings")
        values = [("", self.mean), *self.fills.items()]
        spark.createDataFrame(values, "feature string, value double").coalesce(1).write.mode("overwrite").parquet(f"{path}/fills")

    @classmethod
    def load(cls, path: str, spark: SparkSession) -> Preparation:
        fills = {r["feature"]: r["value"] for r in spark.read.parquet(f"{path}/fills").collect()}
        return cls(spark.read.parquet(f"{path}/encodings"), fills.pop(""), fills)


def learn_preparation(fit: DataFrame, cfg: ForecastConfig = DEFAULT) -> Preparation:
    k = cfg.te_smoothing
    mean = float(fit.agg(F.avg("target").alias("g")).first()["g"] or 0.0)
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in TE_COLUMNS])).alias("v")
    encodings = (fit.select("target", values).groupBy("v.column", "v.value").agg(F.count("target").alias("n"), F.sum("target").alias("s"))
                 .select("column", "value", ((F.col("s") + k * mean) / (F.col("n") + k)).alias("encoding")))
    return Preparation(encodings, mean, typical_values(fit, NUMERIC_FEATURES))


def typical_values(rows: DataFrame, columns: list[str], per_task: int = 3) -> dict[str, float]:
    """Median of each column, 0 where it has none.

    A mergeable sketch (rank error 1e-4) replaces an exact sort.  The sketches of at
    most ``per_task`` columns are merged in one task, as those of all would be too much.
    """
    parts = [columns[i:i + per_task] for i in range(0, len(columns), per_task)]
    slots = [f"v{i}" for i in range(per_task)]
    values = [F.struct(F.lit(k).alias("part"), *(F.col(c).cast("double").alias(v) for c, v in zip(part, slots)),
                       *(F.lit(None).cast("double").alias(v) for v in slots[len(part):])) for k, part in enumerate(parts)]
    medians = (rows.select(F.inline(F.array(*values))).groupBy("part")
               .agg(*(F.percentile_approx(v, 0.5, 10000).alias(v) for v in slots)))
    return {c: 0.0 for c in columns} | {c: float(r[v] or 0.0) for r in medians.collect() for c, v in zip(parts[r["part"]], slots)}


def prepared_rows(preparation: Preparation, rows: DataFrame) -> DataFrame:
    """The rows with encodings and fill values, checkpointed."""
    shared_dir(rows.sparkSession)
    return in_full_tasks(preparation.apply(rows).checkpoint())


def in_full_tasks(rows: DataFrame, least: int = 2_000, most: int = 20_000) -> DataFrame:
    """Stored rows in as few partitions as their number needs: boosting starts tasks for every level of every tree.

    All cores get a share as long as it has ``least`` rows; tasks of more than ``most`` rows are split further.
    """
    n, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(1, min(n // least, cores), -(-n // most)))


def _indexers(cats: list[str]) -> list[StringIndexer]:
    """One indexer for all columns, which counts their values in a single pass."""
    return [StringIndexer(inputCols=cats, outputCols=[f"{c}_idx" for c in cats], handleInvalid="keep")] if cats else []


def regular_pipeline(cfg: ForecastConfig = DEFAULT, variance_power: float | None = None,
                     family: str = "tweedie", reg_param: float = 1e-4, label: str = "target") -> Pipeline:
    """Tweedie GLM with log link on the 12-week target; log1p of unit-scale inputs, one-hot categories."""
    numeric, cats = model_inputs()
    glm_inputs = [f"_l_{c}" if c in UNIT_SCALE else c for c in numeric]
    ohe = OneHotEncoder(inputCols=[f"{c}_idx" for c in cats], outputCols=[f"{c}_ohe" for c in cats],
                        handleInvalid="keep")
    asm = VectorAssembler(inputCols=glm_inputs + [f"{c}_ohe" for c in cats], outputCol="features",
                          handleInvalid="keep")
    if family == "tweedie":
        glm = GeneralizedLinearRegression(family="tweedie", variancePower=variance_power or cfg.tweedie_power,
                                          linkPower=0.0, labelCol=label, maxIter=50, regParam=reg_param)
    else:
        glm = GeneralizedLinearRegression(family="gaussian", link="identity", labelCol=label, maxIter=50,
                                          regParam=reg_param)
    return Pipeline(stages=[*_indexers(cats), ohe, asm, glm])


def with_log_inputs(df: DataFrame) -> DataFrame:
    numeric, _ = model_inputs()
    return df.withColumns({f"_l_{c}": F.log1p(F.greatest(F.col(c), F.lit(0.0))) for c in numeric if c in UNIT_SCALE})


def gbt_pipeline(kind: str, cfg: ForecastConfig = DEFAULT, max_iter: int | None = None, depth: int | None = None,
                 label: str = "label", step: float = 0.1, with_validation: bool = True, inputs: list[str] | None = None) -> Pipeline:
    numeric, cats = model_inputs(inputs)
    asm = VectorAssembler(inputCols=numeric + [f"{c}_idx" for c in cats], outputCol="features", handleInvalid="keep")
    # these trees are shallow: finding a row's node anew costs less than storing it for every row and level
    common = dict(labelCol=label, maxIter=max_iter or cfg.gbt_max_iter, maxBins=256, stepSize=step, seed=cfg.seed,
                  cacheNodeIds=False, checkpointInterval=10)
    if with_validation:
        common["validationIndicatorCol"] = "is_validation"
    if kind == "occurrence":
        est = GBTClassifier(maxDepth=depth or cfg.gbt_depth_occurrence, **common)
    else:
        est = GBTRegressor(maxDepth=depth or cfg.gbt_depth_volume, lossType="squared", **common)
    return Pipeline(stages=[*_indexers(cats), asm, est])


def forest_pipeline(cfg: ForecastConfig = DEFAULT, inputs: list[str] | None = None) -> Pipeline:
    numeric, cats = model_inputs(inputs)
    asm = VectorAssembler(inputCols=numeric + [f"{c}_idx" for c in cats], outputCol="features", handleInvalid="keep")
    forest = RandomForestRegressor(labelCol="label", leafCol="leaf", numTrees=cfg.volume_trees, maxDepth=cfg.volume_tree_depth,
                                   minInstancesPerNode=cfg.volume_leaf_rows, featureSubsetStrategy="onethird", maxBins=256, seed=cfg.seed)
    return Pipeline(stages=[*_indexers(cats), asm, forest])


def has_rows(df: DataFrame) -> bool:
    return df.limit(1).count() > 0


def naive_equivalent() -> F.Column:
    """12 x the trailing 12-week mean: the naive 12-week total, used when a segment cannot be fitted."""
    return F.coalesce(F.col("roll_12w") * 12.0, F.lit(0.0))


@dataclass
class Encoded:
    """Labels and input vectors of fit rows, and the encoders that made the vectors."""
    encoders: PipelineModel
    rows: DataFrame

    def fit(self, pipeline: Pipeline) -> PipelineModel:
        """Fits the last stage of a pipeline whose other stages are the encoders."""
        return PipelineModel([*self.encoders.stages, pipeline.getStages()[-1].fit(self.rows)])


@contextmanager
def encoded(pipeline: Pipeline, fit: DataFrame, *labels: str) -> Iterator[Encoded]:
    """Encodes fit rows once, for any number of models with the same inputs.

    Fits read their rows many times, a GLM in each of up to 50 passes.  So labels and
    vectors alone are kept by the executors until the block ends.
    """
    encoders = Pipeline(stages=pipeline.getStages()[:-1]).fit(fit)
    kept = encoders.transform(fit).select(*labels, "features").persist()
    try:
        yield Encoded(encoders, in_full_tasks(kept))
    finally:
        kept.unpersist()


def fit_regular(prepared: DataFrame, cfg: ForecastConfig = DEFAULT, label: str = "target", **kw) -> PipelineModel:
    pipeline = regular_pipeline(cfg, label=label, **kw)
    with encoded(pipeline, with_log_inputs(prepared.where(F.col("role") == "fit")), label) as inputs:
        return inputs.fit(pipeline)


def score_regular(model: PipelineModel, rows: DataFrame) -> DataFrame:
    out = model.transform(with_log_inputs(rows))
    return out.withColumn("pred", F.greatest(F.col("prediction"), F.lit(0.0)))


@dataclass
class Hurdle:
    """Occurrence model and volume forest of sporadic demand."""
    occurrence: PipelineModel
    volume: QuantileForest


def label_caps(fit: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """(sb_class, cap): a high quantile of the positive labels of each class that has enough of them."""
    q = exact_quantiles(fit.where(F.col("target") > 0), ["sb_class"], "target", {"cap": cfg.cap_quantile})
    return q.where(F.col("n") > cfg.cap_min_positive).select("sb_class", "cap")


def fit_hurdle(prepared: DataFrame, cfg: ForecastConfig = DEFAULT, inputs: list[str] | None = None, caps: DataFrame | None = None) -> Hurdle:
    """Boosted trees for the probability of any demand, a quantile forest for the volume where there is some.

    The volume labels of the fit rows are capped per demand class, so a few
    extraordinary orders do not set the level of all others.
    """
    train = prepared.where(F.col("role").isin("fit", "validation")).withColumn("is_validation", F.col("role") == "validation")
    occ = gbt_pipeline("occurrence", cfg, inputs=inputs).fit(train.withColumn("label", (F.col("target") > 0).cast("double")))
    fit = prepared.where((F.col("role") == "fit") & (F.col("target") > 0))
    capped = fit.join(F.broadcast(label_caps(fit, cfg) if caps is None else caps), "sb_class", "left")
    capped = capped.withColumn("label", F.log1p(F.least("target", "cap")))
    return Hurdle(occ, QuantileForest.fit(forest_pipeline(cfg, inputs), capped.drop("cap")))


def with_occurrence(occ: PipelineModel, rows: DataFrame) -> DataFrame:
    return occ.transform(rows).withColumn("p_occurrence", vector_to_array("probability")[1]).select(*rows.columns, "p_occurrence")


def score_hurdle(model: Hurdle, rows: DataFrame, cfg: ForecastConfig = DEFAULT, hard: bool = False) -> DataFrame:
    """Adds p_occurrence, volume (the quantile ``volume_quantile`` of demand, given some) and pred."""
    v = model.volume.with_quantile(with_occurrence(model.occurrence, rows), cfg.volume_quantile, "volume")
    pred = (F.when(F.col("p_occurrence") >= cfg.hurdle_threshold, F.col("volume")).otherwise(F.lit(0.0))
            if hard else F.col("p_occurrence") * F.col("volume"))
    return v.withColumn("pred", pred)


def slot_inputs(scored: DataFrame, column: str = "features") -> list[str]:
    """Model input behind each slot of an assembled vector, read from its ML metadata.

    One-hot slots map back to their categorical input and log1p inputs to the
    raw input, so per-input sums never depend on counting category levels.
    """
    attrs = scored.schema[column].metadata["ml_attr"]["attrs"]
    slots = sorted((a["idx"], a["name"]) for group in attrs.values() for a in group)
    _, cats = model_inputs()
    out = []
    for _, name in slots:
        cat = next((c for c in cats if name.startswith(f"{c}_ohe") or name.startswith(f"{c}_idx")), None)
        out.append(cat if cat else (name[3:] if name.startswith("_l_") else name))
    return out


def importances(model: PipelineModel, scored: DataFrame) -> list[tuple[str, float]]:
    """Importance share per input (percent); the GLM uses |coefficient| x SD of the input.

    ``scored`` is an output of ``model.transform``: for trees only its schema is
    read, for the GLM the SDs come from its rows.
    """
    last = model.stages[-1]
    if hasattr(last, "featureImportances"):
        vals = list(last.featureImportances.toArray())
    else:
        sd = scored.select(Summarizer.std(F.col("features")).alias("sd")).first()["sd"].toArray()
        vals = [abs(c) * s for c, s in zip(last.coefficients.toArray(), sd)]
    totals: dict[str, float] = {}
    for name, v in zip(slot_inputs(scored), vals):
        totals[name] = totals.get(name, 0.0) + v
    return _share(list(totals.items()))


def _share(pairs):
    tot = sum(v for _, v in pairs) or 1.0
    return [(n, 100.0 * v / tot) for n, v in pairs]


