"""Syntetos-Boylan demand classes, reliability, lumpy subtypes and routing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.config import DEFAULT, ForecastConfig

def _positive_units() -> Column:
    return F.when(F.col("units") > 0, F.col("units"))


def _stat_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n_weeks"),
        F.count(_positive_units()).alias("n_pos"),
        F.avg(_positive_units()).alias("mean_pos"),
        F.stddev_samp(_positive_units()).alias("sd_pos"),
    ]


def _derive(stats: DataFrame) -> DataFrame:
    cv2 = F.coalesce(F.pow(F.col("sd_pos") / F.col("mean_pos"), 2), F.lit(0.0))
    return (stats.withColumn("cv2", F.when(F.col("n_pos") > 0, cv2))
                 .withColumn("adi", F.when(F.col("n_pos") > 0, F.col("n_weeks") / F.col("n_pos"))))


def sb_class(adi: Column, cv2: Column, cfg: ForecastConfig = DEFAULT) -> Column:
    """Smooth / Erratic / Intermittent / Lumpy; a null ADI is Lumpy."""
    short = adi < cfg.adi_cut
    steady = cv2 < cfg.cv2_cut
    return (F.when(adi.isNull(), "Lumpy")
             .when(short & steady, "Smooth")
             .when(short, "Erratic")
             .when(steady, "Intermittent")
             .otherwise("Lumpy"))


def _all_weeks(stats: DataFrame, n_weeks: int | None) -> DataFrame:
    return stats if n_weeks is None else stats.withColumn("n_weeks", F.lit(n_weeks).cast("long"))


def demand_statistics(panel: DataFrame, cfg: ForecastConfig = DEFAULT, n_weeks: int | None = None) -> DataFrame:
    """Statistics of positive training weeks, for SKUs that sold in training.

    With ``n_weeks``, the number of training weeks, the rows need not hold the zero weeks.
    """
    train = panel.where(F.col("iso_year") < cfg.test_year)
    stats = _derive(_all_weeks(train.groupBy("sku").agg(*_stat_aggs()), n_weeks))
    return (stats.where(F.col("n_pos") > 0)
                 .select("sku", "n_weeks", "n_pos", "mean_pos", "sd_pos", "cv2", "adi"))


def classify_demand(panel: DataFrame, cfg: ForecastConfig = DEFAULT, n_weeks: int | None = None) -> DataFrame:
    """Class, reliability and lumpy subtype of every panel SKU from its training weeks.

    With ``n_weeks``, the number of training weeks, the rows need not hold the zero weeks.
    """
    train_flag = F.col("iso_year") < cfg.test_year
    stats = panel.groupBy("sku").agg(
        F.count_if(train_flag).alias("n_weeks"),
        F.count(F.when(train_flag & (F.col("units") > 0), F.col("units"))).alias("n_pos"),
        F.avg(F.when(train_flag & (F.col("units") > 0), F.col("units"))).alias("mean_pos"),
        F.stddev_samp(F.when(train_flag & (F.col("units") > 0), F.col("units"))).alias("sd_pos"),
    )
    stats = _derive(_all_weeks(stats, n_weeks))
    has_sales = F.col("n_pos") > 0
    density = F.when(has_sales, F.col("n_pos") / F.col("n_weeks")).otherwise(F.lit(0.0))
    cls = sb_class(F.col("adi"), F.col("cv2"), cfg)
    reliability = (F.when(~has_sales, "zero_only_or_newborn")
                    .when((F.col("n_weeks") >= cfg.stable_min_weeks) & (F.col("n_pos") >= cfg.stable_min_sales),
                          "stable")
                    .otherwise("unstable"))
    subtype = (F.when(has_sales & (cls == "Lumpy"),
                      F.when(density < cfg.dead_density, "dead").otherwise("sparse"))
                .otherwise("n/a"))
    return stats.select(
        "sku", F.col("n_weeks").cast("long"), F.col("n_pos").cast("long"), "adi", "cv2",
        density.alias("density"), cls.alias("sb_class"), reliability.alias("reliability"),
        subtype.alias("lumpy_subtype"))


def route(classes: DataFrame) -> DataFrame:
    r = (F.when(F.col("n_pos") == 0, "newborn")
          .when(F.col("sb_class").isin("Smooth", "Erratic"), "regular")
          .otherwise("sporadic"))
    return classes.select("sku", "sb_class", r.alias("route"))


def class_distribution(classes: DataFrame) -> DataFrame:
    """SKUs per class, subtype, reliability and route, in one grouped aggregate."""
    routed = classes.join(route(classes).select("sku", "route"), "sku")
    dims = ["sb_class", "lumpy_subtype", "reliability", "route"]
    stacked = routed.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims])).alias("s"))
    return (stacked.groupBy(F.col("s.dimension").alias("dimension"), F.col("s.value").alias("value"))
                   .agg(F.count(F.lit(1)).alias("n_skus")))


def fold_classes(panel: DataFrame, classes: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Class recomputed per expanding fold on the fold's training years.

    Each panel row is exploded into the folds whose training years contain it
    (at most ``len(fold_years)`` copies, no join), then one grouped aggregate
    gives every fold's statistics.
    """
    years = F.array(*[F.lit(y) for y in cfg.fold_years])
    exploded = panel.select("sku", "units",
                            F.explode(F.filter(years, lambda y: F.col("iso_year") < y)).alias("fold_year"))
    stats = _derive(exploded.groupBy("fold_year", "sku").agg(*_stat_aggs()))
    fold_cls = stats.where(F.col("n_pos") > 0).select(
        "fold_year", "sku", sb_class(F.col("adi"), F.col("cv2"), cfg).alias("fold_class"))
    base = classes.select("sku", "sb_class", F.explode(years).alias("fold_year"))
    return (base.join(fold_cls, ["fold_year", "sku"], "left")
                .select(F.col("fold_year").cast("int"), "sku",
                        F.coalesce("fold_class", "sb_class").alias("sb_class"),
                        F.col("fold_class").isNull().alias("from_global")))
