"""Training-set preparation: expanding yearly folds, purge, early-stopping split,
target encoding, label capping, median imputation and the SKU sample.

Folds are columns (``fold_year``, ``role``) on one DataFrame rather than copies
of it; a row belongs to every fold whose rule it meets.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.config import DEFAULT, ForecastConfig
from weekcast.functions.quantiles import exact_quantiles
from weekcast.operators.evaluation import global_rank


def fold_starts(calendar: DataFrame, cfg: ForecastConfig = DEFAULT) -> dict[int, int]:
    """First week index of each fold year (a handful of numbers on the driver)."""
    rows = (calendar.where(F.col("iso_year").isin(list(cfg.fold_years)))
            .groupBy("iso_year").agg(F.min("t").alias("t0")).collect())
    return {int(r["iso_year"]): int(r["t0"]) for r in rows}


def expanding_folds(matrix: DataFrame, starts: dict[int, int], cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Assign rows to folds: 'train' when iso_year < Y and t <= T(Y) - horizon - 1, 'test' when iso_year = Y.

    Each row is exploded into the (fold, role) pairs it belongs to; folds with
    no train or no test rows are dropped.
    """
    h = cfg.horizon
    entries = []
    for y in cfg.fold_years:
        if y not in starts:
            continue
        t0 = starts[y]
        entries.append(F.when((F.col("iso_year") < y) & (F.col("t") <= t0 - h - 1),
                              F.struct(F.lit(y).alias("fold_year"), F.lit("train").alias("role"))))
        entries.append(F.when(F.col("iso_year") == y,
                              F.struct(F.lit(y).alias("fold_year"), F.lit("test").alias("role"))))
    if not entries:
        return matrix.limit(0).select(F.lit(0).alias("fold_year"), "*", F.lit("").alias("role"))
    assigned = (matrix.withColumn("_f", F.explode(F.array_compact(F.array(*entries))))
                      .select(F.col("_f.fold_year").cast("int").alias("fold_year"), F.col("_f.role").alias("role"), "*")
                      .drop("_f"))
    roles = assigned.groupBy("fold_year").agg(F.count_if(F.col("role") == "train").alias("_ntr"),
                                              F.count_if(F.col("role") == "test").alias("_nte"))
    complete = roles.where((F.col("_ntr") > 0) & (F.col("_nte") > 0)).select("fold_year")
    return assigned.join(F.broadcast(complete), "fold_year", "left_semi")


def early_stopping_split(train: DataFrame, cfg: ForecastConfig = DEFAULT, keep_fit_weeks: int | None = None) -> DataFrame:
    """Roles of one fold's training rows: validation (last 12 weeks), gap, fit (labels end before validation)."""
    m = train.agg(F.max("t").alias("m")).first()["m"]
    if m is None:
        return train.withColumn("role", F.lit(None).cast("string"))
    v = cfg.validation_weeks
    h = cfg.horizon
    role = (F.when(F.col("t") > m - v, "validation")
             .when(F.col("t") <= m - v - h, "fit")
             .otherwise("gap"))
    out = train.withColumn("role", role)
    if keep_fit_weeks is not None:
        out = out.where((F.col("role") != "fit") | (F.col("t") > m - v - h - keep_fit_weeks))
    return out


TE_COLUMNS = ("sku", "range_cat", "area_cat")


def target_encoding(folded: DataFrame, cfg: ForecastConfig = DEFAULT, columns=TE_COLUMNS,
                    target: str = "target") -> DataFrame:
    """Smoothed mean-target encoding per (fold, column, value) from the fold's train rows.

    encoding = (n m + k g) / (n + k), k = ``te_smoothing``; g = the fold's mean target.
    """
    k = cfg.te_smoothing
    train = folded.where(F.col("role") == "train")
    stacked = train.select("fold_year", F.col(target).alias("_y"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])).alias("_c")) \
        .select("fold_year", "_y", "_c.column", "_c.value")
    per = stacked.groupBy("fold_year", "column", "value").agg(F.count(F.lit(1)).alias("n_rows"),
                                                             F.avg("_y").alias("_m"))
    g = train.groupBy("fold_year").agg(F.avg(target).alias("global_mean"))
    return (per.join(F.broadcast(g), "fold_year")
               .select(F.col("fold_year").cast("int"), "column", "value", F.col("n_rows").cast("long"),
                       ((F.col("n_rows") * F.col("_m") + k * F.col("global_mean")) / (F.col("n_rows") + k)).alias("encoding"),
                       "global_mean"))


def outlier_caps(folded: DataFrame, classes: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Per fold and sporadic class: the 99.5th percentile of positive training targets (> 10 positives)."""
    train = (folded.where((F.col("role") == "train") & (F.col("target") > 0))
             .join(classes.select("sku", "sb_class"), "sku")
             .where(F.col("sb_class").isin("Intermittent", "Lumpy")))
    q = exact_quantiles(train, ["fold_year", "sb_class"], "target", {"cap": cfg.cap_quantile})
    fy = folded.select("fold_year").distinct()
    grid = fy.select("fold_year", F.explode(F.array(F.lit("Intermittent"), F.lit("Lumpy"))).alias("sb_class"))
    return (grid.join(q, ["fold_year", "sb_class"], "left")
                .select(F.col("fold_year").cast("int"), "sb_class",
                        F.coalesce("n", F.lit(0)).cast("long").alias("n_positive"),
                        F.when(F.col("n") > cfg.cap_min_positive, F.col("cap")).alias("cap")))


def median_fill_values(folded: DataFrame, numeric: list[str], matrix: DataFrame | None = None) -> DataFrame:
    """Per fold: training median of every numeric input that has a null anywhere in ``matrix``
    (default: the folded rows), else 0."""
    nulls = (matrix if matrix is not None else folded).agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in numeric]).first()
    with_nulls = [c for c in numeric if nulls[c] > 0]
    spark = folded.sparkSession
    if not with_nulls:
        return spark.createDataFrame([], "fold_year int, feature string, fill_value double")
    train = folded.where(F.col("role") == "train")
    stacked = train.select("fold_year", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in with_nulls])).alias("_s")) \
        .select("fold_year", "_s.feature", "_s.v")
    med = exact_quantiles(stacked, ["fold_year", "feature"], "v", {"median": 0.5})
    folds = folded.select("fold_year").distinct()
    grid = folds.select("fold_year", F.explode(F.array(*[F.lit(c) for c in with_nulls])).alias("feature"))
    return (grid.join(med, ["fold_year", "feature"], "left")
                .select(F.col("fold_year").cast("int"), "feature",
                        F.coalesce("median", F.lit(0.0)).alias("fill_value")))


def sku_sample(population: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Exactly floor(fraction x N) distinct SKUs, drawn uniformly without replacement.

    Each SKU gets a seeded hash key; the sample is the SKUs with the smallest
    keys (a random permutation's prefix).  The cut uses a distributed global
    rank, so k may be large without merging k rows in one task; the same seed
    and input always give the same sample.
    """
    skus = population.select("sku").distinct()
    n = skus.count()
    k = int(Fraction(str(fraction)) * n)  # exact, where floats may fall just short
    keyed = skus.withColumn("_k", F.xxhash64(F.lit(seed), F.col("sku")))
    ranked = global_rank(keyed, [F.col("_k").asc(), F.col("sku").asc()], "_r")
    return ranked.where(F.col("_r") <= k).select("sku")
