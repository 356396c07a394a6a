"""Forecast accuracy: global and segment metrics, error analysis, walk-forward, FVA, tests.

Inputs are DataFrames with an actual ``y`` and a forecast ``p`` column (names
are parameters).  Every metric is a sum of row expressions, so each report is
one grouped aggregate with partial aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcast.session import shared_dir


def metric_aggs(y: str = "y", p: str = "p", prefix: str = "") -> list[Column]:
    """n_rows, mae, wmape_pct, wmape_pos_pct, r2, bias_mean, bias_pct as aggregates."""
    yc, pc = F.col(y), F.col(p)
    err = F.abs(yc - pc)
    pos = yc > 0
    ss_tot = F.var_pop(yc) * F.count(F.lit(1))
    ss_res = F.sum(F.pow(yc - pc, 2))
    r2 = F.when(ss_tot > 0, 1 - ss_res / ss_tot).otherwise(F.lit(0.0))
    n = prefix
    return [
        F.count(F.lit(1)).alias(f"{n}n_rows"),
        F.avg(err).alias(f"{n}mae"),
        (100.0 * F.sum(err) / F.greatest(F.sum(F.abs(yc)), F.lit(1.0))).alias(f"{n}wmape_pct"),
        F.when(F.count_if(pos) > 0,
               100.0 * F.sum(F.when(pos, err)) / F.greatest(F.sum(F.when(pos, F.abs(yc))), F.lit(1.0))
               ).alias(f"{n}wmape_pos_pct"),
        r2.alias(f"{n}r2"),
        F.avg(pc - yc).alias(f"{n}bias_mean"),
        (100.0 * F.avg(pc - yc) / F.greatest(F.avg(yc), F.lit(1.0))).alias(f"{n}bias_pct"),
    ]


def wmape_agg(y: str = "y", p: str = "p") -> Column:
    return 100.0 * F.sum(F.abs(F.col(y) - F.col(p))) / F.greatest(F.sum(F.abs(F.col(y))), F.lit(1.0))


def accuracy_by_forecast(rows: DataFrame, forecasts: list[str], actual: str = "actual") -> DataFrame:
    """(forecast, n_rows, wmape_pct) of several forecast columns on identical rows, those with an actual."""
    each = F.array(*(F.struct(F.lit(c).alias("forecast"), F.col(c).alias("p")) for c in forecasts))
    return (rows.where(F.col(actual).isNotNull()).select(F.col(actual).alias("y"), F.inline(each))
            .groupBy("forecast").agg(F.count(F.lit(1)).alias("n_rows"), wmape_agg().alias("wmape_pct")))


def global_metrics(rows: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    return rows.agg(*metric_aggs(y, p))


def segment_metrics(rows: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """Metrics overall, by ABC class and by demand class, from one scan (grouping sets)."""
    aggs = [c for c in metric_aggs(y, p)]
    g = rows.groupingSets([["abc_class"], ["sb_class"], []], "abc_class", "sb_class").agg(
        *aggs, F.grouping_id().alias("_gid"))
    dim = F.when(F.col("_gid") == 3, "all").when(F.col("_gid") == 1, "abc").otherwise("sb_class")
    seg = F.when(F.col("_gid") == 3, "ALL").when(F.col("_gid") == 1, F.col("abc_class")).otherwise(F.col("sb_class"))
    return g.select(dim.alias("dimension"), seg.alias("segment"), "n_rows", "mae", "wmape_pct", "r2", "bias_pct")


def abc_class_matrix(rows: DataFrame, classes=("Smooth", "Erratic", "Intermittent", "Lumpy"),
                     y: str = "y", p: str = "p") -> DataFrame:
    """WMAPE and count per ABC x class cell; empty cells give 0 rows and null WMAPE."""
    cells = rows.groupBy("abc_class", "sb_class").agg(F.count(F.lit(1)).alias("n_rows"),
                                                      wmape_agg(y, p).alias("wmape_pct"))
    grid = rows.select("abc_class").distinct().select(
        "abc_class", F.explode(F.array(*[F.lit(c) for c in classes])).alias("sb_class"))
    return (grid.join(cells, ["abc_class", "sb_class"], "left")
                .select("abc_class", "sb_class",
                        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"), "wmape_pct"))


def error_analysis(rows: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """Per-SKU totals ranked by total absolute error (ties by SKU).

    The rank is a global order over one row per SKU; Spark sorts it with a
    range-partitioned exchange.
    """
    yc, pc = F.col(y), F.col(p)
    per = rows.groupBy("sku").agg(
        F.count(F.lit(1)).alias("n_weeks"),
        F.sum(yc).alias("total_actual"),
        F.sum(pc).alias("total_pred"),
        F.sum(F.abs(yc - pc)).alias("total_abs_error"),
        F.sum(pc - yc).alias("total_bias"))
    den = F.greatest(F.col("total_actual"), F.lit(1.0))
    per = (per.withColumn("wmape_pct", 100.0 * F.col("total_abs_error") / den)
              .withColumn("bias_pct", 100.0 * F.col("total_bias") / den)
              .withColumn("direction", F.when(F.col("total_bias") > 0, "over")
                                        .when(F.col("total_bias") < 0, "under").otherwise("exact")))
    ranked = global_rank(per, [F.col("total_abs_error").desc(), F.col("sku").asc()], "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def _range_indexed(df: DataFrame, order: list[Column]) -> tuple[DataFrame, dict[int, int]]:
    """Range-partition and sort ``df``, tag each row with its partition and
    position, and return the rows before each partition.

    The tagged frame is checkpointed to the shared folder, so the partition
    assignment (which depends on sampled range bounds) is fixed before the
    partition sizes are read.  Only one number per partition reaches the driver.
    """
    shared_dir(df.sparkSession)
    tagged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                .withColumn("_mid", F.monotonically_increasing_id())
                .withColumn("_pid", F.shiftright(F.col("_mid"), 33).cast("int"))
                .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
                .drop("_mid")
                .checkpoint())
    return tagged, {}


def _offsets(tagged: DataFrame, value: Column) -> DataFrame:
    sizes = tagged.groupBy("_pid").agg(F.sum(value).alias("_n")).collect()
    rows, acc = [], 0
    for r in sorted(sizes, key=lambda r: r["_pid"]):
        rows.append((r["_pid"], int(acc)))
        acc += r["_n"] or 0
    return tagged.sparkSession.createDataFrame(rows or [(0, 0)], "_pid int, _off long")


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Row number 1..n over a global order without a single-partition window.

    Rows are range partitioned and sorted; each row's rank is its position in
    its partition plus the row count of all earlier partitions.
    """
    tagged, _ = _range_indexed(df, order)
    off = _offsets(tagged, F.lit(1))
    return (tagged.join(F.broadcast(off), "_pid")
                  .withColumn(name, F.col("_pos") + 1 + F.col("_off"))
                  .drop("_pid", "_pos", "_off"))


def error_concentration(errors: DataFrame, ks=(10, 50)) -> DataFrame:
    total = F.sum("total_abs_error")
    aggs = []
    for k in ks:
        aggs += [F.count_if(F.col("rank") <= k).alias(f"n{k}"),
                 F.sum(F.when(F.col("rank") <= k, F.col("total_abs_error"))).alias(f"e{k}")]
    row = errors.agg(total.alias("_tot"), *aggs)
    stacked = row.select("_tot", F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), F.col(f"n{k}").alias("n"), F.col(f"e{k}").alias("e")) for k in ks])).alias("s"))
    return stacked.select(
        F.col("s.k").cast("int").alias("k"), F.col("s.n").cast("long").alias("n_skus"),
        F.when(F.col("_tot") > 0, 100.0 * F.coalesce(F.col("s.e"), F.lit(0.0)) / F.col("_tot")).alias("error_share_pct"))


ROOT_CAUSE_RULES = [
    ("underforecast", lambda: (F.col("bias_pct") < -30) & (F.col("total_actual") > 500)),
    ("lumpy_volume", lambda: (F.col("sb_class") == "Lumpy") & (F.col("total_actual") > 200)),
    ("erratic_bias", lambda: (F.col("sb_class") == "Erratic") & (F.abs(F.col("bias_pct")) > 25)),
    ("class_a", lambda: F.col("abc_class") == "A"),
    ("intermittent_miss", lambda: (F.col("sb_class") == "Intermittent") & (F.col("wmape_pct") > 80)),
    ("overforecast", lambda: F.col("bias_pct") > 30),
]


def root_cause_tags(errors: DataFrame, top: int = 15) -> DataFrame:
    tags = F.array_compact(F.array(*[F.when(rule(), F.lit(name)) for name, rule in ROOT_CAUSE_RULES]))
    return (errors.where(F.col("rank") <= top)
                  .select("sku", "rank", "sb_class", "abc_class",
                          F.when(F.size(tags) > 0, F.concat_ws(", ", tags)).otherwise("within range").alias("tags")))


def weekly_walk_forward(rows: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    yc, pc = F.col(y), F.col(p)
    return (rows.groupBy("iso_year", "iso_week").agg(
        F.count(F.lit(1)).alias("n_skus"),
        F.sum(yc).alias("total_actual"),
        F.sum(pc).alias("total_pred"),
        wmape_agg(y, p).alias("wmape_pct"),
        (100.0 * (F.sum(pc) - F.sum(yc)) / F.greatest(F.sum(yc), F.lit(1.0))).alias("bias_pct"),
        (100.0 * F.avg((pc < yc).cast("double"))).alias("pct_under"),
        (100.0 * F.avg((pc > yc).cast("double"))).alias("pct_over")))


def stability_summary(weekly: DataFrame) -> DataFrame:
    code = F.col("iso_year") * 100 + F.col("iso_week")
    return weekly.agg(
        F.count(F.lit(1)).alias("n_weeks"),
        F.avg("wmape_pct").alias("wmape_mean"),
        F.stddev_samp("wmape_pct").alias("wmape_sd"),
        F.avg("bias_pct").alias("bias_mean"),
        F.count_if(F.col("bias_pct") > 0).alias("weeks_over"),
        F.min_by(code, F.struct(F.col("wmape_pct"), code)).cast("int").alias("best_week"),
        F.max_by(code, F.struct(F.col("wmape_pct"), -code)).cast("int").alias("worst_week"),
        F.avg("pct_under").alias("stockout_rate_mean"))


def overfitting_check(train: DataFrame, test: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """Test minus train WMAPE with a verdict: optimal < 6.5 points, moderate < 15, else alert."""
    both = (train.select(F.col(y).alias("y"), F.col(p).alias("p"), F.lit(False).alias("_test"))
            .unionByName(test.select(F.col(y).alias("y"), F.col(p).alias("p"), F.lit(True).alias("_test"))))
    err, ay = F.abs(F.col("y") - F.col("p")), F.abs(F.col("y"))
    def w(flag):
        return 100.0 * F.coalesce(F.sum(F.when(flag, err)), F.lit(0.0)) / F.greatest(
            F.coalesce(F.sum(F.when(flag, ay)), F.lit(0.0)), F.lit(1.0))
    out = both.agg(w(~F.col("_test")).alias("wmape_train_pct"), w(F.col("_test")).alias("wmape_test_pct"))
    gap = F.col("wmape_test_pct") - F.col("wmape_train_pct")
    return out.select("wmape_train_pct", "wmape_test_pct", gap.alias("gap"),
                      F.when(gap < 6.5, "optimal").when(gap < 15, "moderate").otherwise("alert").alias("verdict"))


def forecast_value_added(rows: DataFrame, y: str = "y", naive: str = "p", model: str = "m") -> DataFrame:
    """Naive minus model WMAPE on identical rows, overall and per demand class."""
    base = rows.rollup("sb_class").agg(
        F.count(F.lit(1)).alias("n_rows"),
        wmape_agg(y, naive).alias("wmape_naive"),
        wmape_agg(y, model).alias("wmape_model"),
        F.avg(F.abs(F.col(y) - F.col(model))).alias("mae_model"),
        F.when(F.var_pop(y) * F.count(F.lit(1)) > 0,
               1 - F.sum(F.pow(F.col(y) - F.col(model), 2)) / (F.var_pop(y) * F.count(F.lit(1))))
         .otherwise(F.lit(0.0)).alias("r2_model"),
        F.grouping("sb_class").alias("_all"))
    fva = F.col("wmape_naive") - F.col("wmape_model")
    verdict = F.when(F.col("_all") == 1,
                     F.when(fva > 10, "high").when(fva > 5, "moderate").when(fva > 0, "marginal").otherwise("none")
                     ).otherwise(F.when(fva > 2, "adds").when(fva > -2, "neutral").otherwise("harms"))
    return base.select(F.when(F.col("_all") == 1, "ALL").otherwise(F.col("sb_class")).alias("segment"),
                       "n_rows", "wmape_naive", "wmape_model", fva.alias("fva"), "mae_model", "r2_model",
                       verdict.alias("verdict"))


def operating_cost(rows: DataFrame, y: str = "y", p: str = "p", unit_cost: float = 0.5) -> DataFrame:
    yc, pc = F.col(y), F.col(p)
    return rows.groupBy("sb_class").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((pc < yc).cast("double")).alias("stockout_rate"),
        (unit_cost * F.sum(F.greatest(pc - yc, F.lit(0.0)))).alias("overstock_cost"))


def wilcoxon_test(per_sku: DataFrame, model: str = "mae_model", naive: str = "mae_naive",
                  min_pairs: int = 10) -> DataFrame:
    """Two-sided Wilcoxon signed-rank test of paired per-SKU errors.

    Mid-ranks come from cumulative counts of each distinct |d| (ties share
    their mean rank); the cumulative count is a global running sum over the
    distinct values, computed with :func:`global_rank`-style partition offsets.
    Only the one-row statistic reaches the driver, where the normal tail is
    evaluated.
    """
    d = (per_sku.select((F.col(model) - F.col(naive)).alias("d")).where(F.col("d") != 0)
         .withColumn("ad", F.abs("d")))
    ties = d.groupBy("ad").agg(F.count(F.lit(1)).alias("c"),
                               F.count_if(F.col("d") > 0).alias("c_pos"),
                               F.count_if(F.col("d") < 0).alias("c_neg"))
    ranked = cumulative_sum(ties, "ad", "c", "_before")
    mid = F.col("_before") + (F.col("c") + 1) / 2.0
    stats = ranked.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("n_pairs"),
        F.coalesce(F.sum(mid * F.col("c_pos")), F.lit(0.0)).alias("w_plus"),
        F.coalesce(F.sum(mid * F.col("c_neg")), F.lit(0.0)).alias("w_minus"),
        F.coalesce(F.sum(F.pow(F.col("c"), 3) - F.col("c")), F.lit(0.0)).alias("tie_term")).first()
    n = int(stats["n_pairs"])
    spark = per_sku.sparkSession
    schema = T.StructType([
        T.StructField("n_pairs", T.LongType()), T.StructField("w_plus", T.DoubleType()),
        T.StructField("w_minus", T.DoubleType()), T.StructField("z", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()), T.StructField("significant", T.BooleanType()),
        T.StructField("better", T.StringType())])
    wp, wm = float(stats["w_plus"]), float(stats["w_minus"])
    better = "model" if wm > wp else ("naive" if wm < wp else "neither")
    if n <= min_pairs:
        return spark.createDataFrame([(n, None, None, None, None, False, "neither")], schema)
    var = n * (n + 1) * (2 * n + 1) / 24.0 - float(stats["tie_term"]) / 48.0
    z = (wp - n * (n + 1) / 4.0) / math.sqrt(var) if var > 0 else 0.0
    p = math.erfc(abs(z) / math.sqrt(2.0))
    return spark.createDataFrame([(n, wp, wm, z, p, p < 0.05, better)], schema)


def cumulative_sum(df: DataFrame, order_col: str | list[Column], value_col: str, out: str) -> DataFrame:
    """Sum of ``value_col`` over all rows before each row in ``order_col`` order.

    Range partitioning keeps the work distributed: each partition computes a
    local running sum, and the totals of earlier partitions (one number per
    partition) are added as an offset.
    """
    tagged, _ = _range_indexed(df, order_col if isinstance(order_col, list) else [F.col(order_col)])
    local = Window.partitionBy("_pid").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    off = _offsets(tagged, F.col(value_col))
    return (tagged.withColumn("_loc", F.coalesce(F.sum(value_col).over(local), F.lit(0)))
                  .join(F.broadcast(off), "_pid")
                  .withColumn(out, F.col("_loc") + F.col("_off"))
                  .drop("_pid", "_pos", "_loc", "_off"))
