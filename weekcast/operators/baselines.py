"""Statistical baselines: naive, MA4, Croston and SBA, rolling-origin and latest.

Croston's recursion runs over sale weeks only:
    first sale:  z = units, p = 1-based position
    later sale:  z += alpha (units - z),  p += alpha (q - p),  q = weeks since the previous sale
The recursion is linear, so after n sales
    z_n = (1-alpha)^(n-1) z_1 + alpha * sum_{i=2..n} (1-alpha)^(n-i) u_i
and the same for p with the intervals q_i.  Both sums are running window sums
of ``x_i * exp(c i)`` (c = -ln(1-alpha)) over the per-SKU window, so every origin
is computed in one sorted pass instead of re-folding its whole history.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.config import DEFAULT, ForecastConfig
from weekcast.operators.features import decayed_sum, history, series_window, units

def sba_factor(alpha: float) -> float:
    """Syntetos-Boylan bias correction of Croston's forecast."""
    return 1.0 - alpha / 2.0


def _croston_terms(panel: DataFrame, alpha: float) -> DataFrame:
    """Per row: sale number, interval and the exponentially scaled terms of a sale."""
    sold = units() > 0
    c = -math.log(1.0 - alpha)
    prev_sale = F.max(F.when(sold, F.col("t"))).over(series_window().rowsBetween(Window.unboundedPreceding, -1))
    n_sale = F.sum(sold.cast("int")).over(series_window().rowsBetween(Window.unboundedPreceding, 0))
    q = F.when(prev_sale.isNull(), F.col("t") + 1).otherwise(F.col("t") - prev_sale)
    return (panel.withColumn("_i", F.when(sold, n_sale))
                 .withColumn("_q", F.when(sold, q).cast("double"))
                 .withColumn("_first_u", F.when(sold & prev_sale.isNull(), units()))
                 .withColumn("_first_q", F.when(sold & prev_sale.isNull(), F.col("_q")))
                 .withColumn("_eu", F.when(sold & prev_sale.isNotNull(), units() * F.exp(F.lit(c) * F.col("_i"))))
                 .withColumn("_eq", F.when(sold & prev_sale.isNotNull(),
                                          F.col("_q") * F.exp(F.lit(c) * F.col("_i")))))


def _croston_from_frame(frame, alpha: float, horizon: int):
    """Croston forecast from the sale terms inside ``frame`` (null without a sale)."""
    c = -math.log(1.0 - alpha)
    n = F.count("_i").over(frame)
    z1 = F.max("_first_u").over(frame)
    p1 = F.max("_first_q").over(frame)
    su = F.coalesce(F.sum("_eu").over(frame), F.lit(0.0))
    sq = F.coalesce(F.sum("_eq").over(frame), F.lit(0.0))
    decay = F.pow(F.lit(1.0 - alpha), n - 1)
    scale = F.lit(alpha) * F.exp(-F.lit(c) * n)
    z = decay * z1 + scale * su
    p = decay * p1 + scale * sq
    return F.when(n > 0, F.lit(float(horizon)) * z / p), z, p


def croston_backtest(panel: DataFrame, skus: DataFrame | None = None, cfg: ForecastConfig = DEFAULT,
                     min_history: int | None = None) -> DataFrame:
    """Rolling-origin Croston and SBA at every panel row from history u(0..t-gap).

    Zero when there is no sale or fewer than ``min_history`` history weeks.
    ``skus`` optionally restricts the products (semi-join before the window).
    """
    a, h = cfg.croston_alpha, cfg.horizon
    mh = cfg.croston_min_history if min_history is None else min_history
    base = panel if skus is None else panel.join(skus.select("sku"), "sku", "left_semi")
    frame = series_window().rowsBetween(Window.unboundedPreceding, -cfg.gap)
    fc, _, _ = _croston_from_frame(frame, a, h)
    enough = (F.col("t") - cfg.gap + 1) >= mh
    croston = F.when(enough, F.coalesce(fc, F.lit(0.0))).otherwise(F.lit(0.0))
    out = (_croston_terms(base, a)
           .withColumn("croston", croston)
           .withColumn("sba", F.col("croston") * sba_factor(a)))
    return out.drop("_i", "_q", "_first_u", "_first_q", "_eu", "_eq")


def tsb_backtest(panel: DataFrame, last_t: int, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Adds ``tsb``, the Teunter-Syntetos-Babai forecast: mean sale size times the chance of a sale, 0 before the first.

    The chance q is updated every week, so the forecast fades when sales stop:
    the first sale, in week f (from 0), sets q = 1 / (f + 1), and every later week
    moves it by ``croston_alpha`` towards 1 or 0.  Hence, after week k,
        q = (1-alpha)^(k-f) (1 / (f+1) - alpha) + alpha * sum over sale weeks j of (1-alpha)^(k-j)
    """
    a = cfg.croston_alpha
    terms = _croston_terms(panel, a)
    _, size, _ = _croston_from_frame(history(cfg.gap), a, cfg.horizon)
    first = F.min(F.when(units() > 0, F.col("t"))).over(history(cfg.gap))
    recent = decayed_sum((units() > 0).cast("double"), 1.0 - a, last_t, cfg.gap)
    chance = F.pow(F.lit(1.0 - a), F.col("t") - cfg.gap - first) * (1 / (first + 1) - a) + a * recent
    return terms.withColumn("tsb", F.coalesce(cfg.horizon * size * chance, F.lit(0.0))).select(*panel.columns, "tsb")


def croston_state(panel: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Smoothed size z, interval p and forecasts per SKU over its whole history."""
    a, h = cfg.croston_alpha, cfg.horizon
    terms = _croston_terms(panel, a)
    return (terms.groupBy("sku").agg(
        F.count("_i").alias("n"), F.max("_first_u").alias("z1"), F.max("_first_q").alias("p1"),
        F.coalesce(F.sum("_eu"), F.lit(0.0)).alias("su"), F.coalesce(F.sum("_eq"), F.lit(0.0)).alias("sq"))
        .withColumn("_decay", F.pow(F.lit(1.0 - a), F.col("n") - 1))
        .withColumn("_scale", F.lit(a) * F.exp(F.lit(math.log(1.0 - a)) * F.col("n")))
        .withColumn("z", F.when(F.col("n") > 0, F.col("_decay") * F.col("z1") + F.col("_scale") * F.col("su")))
        .withColumn("p", F.when(F.col("n") > 0, F.col("_decay") * F.col("p1") + F.col("_scale") * F.col("sq")))
        .withColumn("croston", F.coalesce(F.lit(float(h)) * F.col("z") / F.col("p"), F.lit(0.0)))
        .withColumn("sba", F.col("croston") * sba_factor(a))
        .select("sku", "n", "z", "p", "croston", "sba"))


def latest_baselines(panel: DataFrame, last_t: int, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Baselines from each SKU's full history, held for the 12 weeks after ``last_t``."""
    h = cfg.horizon
    t = F.col("t")
    sums = panel.groupBy("sku").agg(
        F.coalesce(F.sum(F.when(t >= last_t - (h - 1), units())), F.lit(0.0)).alias("naive_last"),
        F.coalesce(F.avg(F.when(t >= last_t - 3, units())) * h, F.lit(0.0)).alias("ma4_last"))
    cro = croston_state(panel, cfg).select("sku", F.col("croston").alias("croston_last"),
                                           F.col("sba").alias("sba_last"))
    return sums.join(cro, "sku").select("sku", "naive_last", "ma4_last", "croston_last", "sba_last")
