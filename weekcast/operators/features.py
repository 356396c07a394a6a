"""Leakage-safe history features and the forward target, all as per-SKU windows.

Every window here uses the same specification (partition by ``sku``, order by
the gap-free week index ``t``), so Spark plans one exchange and one sort for
the whole feature block.  History frames end at ``t - gap``; the target frame
starts at ``t + 1``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.config import DEFAULT, ForecastConfig
from weekcast.functions.exprs import clip

def series_window():
    """The per-SKU window ordered by the gap-free week index."""
    return Window.partitionBy("sku").orderBy("t")


def units() -> Column:
    return F.col("units")

LAGS = (1, 5, 9, 52)
ROLL_MEANS = (4, 8, 12)
ROLL_SDS = (8, 12)
EWM_SPANS = (4, 8, 12)


def past(n: int, gap: int = 1):
    """Frame of the ``n`` weeks ending ``gap`` weeks before the row."""
    return series_window().rowsBetween(-(gap + n - 1), -gap)


def history(gap: int = 1):
    return series_window().rowsBetween(Window.unboundedPreceding, -gap)


def lag_features(panel: DataFrame, gap: int = 1) -> DataFrame:
    lags = sorted({gap, gap + 4, gap + 8, max(52, gap)})
    names = {gap: "lag_1w", gap + 4: "lag_5w", gap + 8: "lag_9w", max(52, gap): "lag_52w"}
    return panel.withColumns({names[k]: F.lag(units(), k).over(series_window()) for k in lags})


def rolling_features(panel: DataFrame, gap: int = 1) -> DataFrame:
    cols = {f"roll_{n}w": F.avg(units()).over(past(n, gap)) for n in ROLL_MEANS}
    cols.update({f"roll_std_{n}w": F.coalesce(F.stddev_samp(units()).over(past(n, gap)), F.lit(0.0))
                 for n in ROLL_SDS})
    return panel.withColumns(cols)


def decayed_sum(value: Column, keep: float, last_t: int, gap: int = 1) -> Column:
    """Sum of value(j) * keep^(k - j) over the weeks j up to k = t - gap, in one pass.

    It is a running sum of value(j) * keep^-j, scaled back by keep^k.  Those powers
    would leave the range of doubles in a long series, so every stretch of weeks
    has a running sum of its own, scaled to the stretch's first week.
    """
    c = -math.log(keep)
    stretch = int(600 / c)
    k, t = F.col("t") - gap, F.col("t")
    total = F.lit(0.0)
    for start in range(0, last_t + 1, stretch):
        own = F.when((t >= start) & (t < start + stretch), value * F.exp(F.lit(c) * (t - start)))
        total += F.when(k >= start, F.exp(-F.lit(c) * (k - start)) * F.coalesce(F.sum(own).over(history(gap)), F.lit(0.0))).otherwise(0.0)
    return total


def ewm_column(span: int, last_t: int, gap: int = 1) -> Column:
    """Exponentially weighted mean s(t - gap), seeded with the first value.

    Closed form of s(k) = a u(k) + (1 - a) s(k-1), s(0) = u(0):
        s(k) = a * sum_j (1-a)^(k-j) u(j) + (1-a)^(k+1) u(0)
    Units are non-negative, so the sum has no cancellation.
    """
    a = 2.0 / (span + 1)
    k = F.col("t") - gap
    u0 = F.first(units()).over(history(gap))
    return F.when(k >= 0, F.lit(a) * decayed_sum(units(), 1.0 - a, last_t, gap) + F.pow(F.lit(1.0 - a), k + 1) * u0)


def ewm_features(panel: DataFrame, last_t: int, gap: int = 1) -> DataFrame:
    return panel.withColumns({f"ewm_{n}w": ewm_column(n, last_t, gap) for n in EWM_SPANS})


def ratio_features(panel: DataFrame, gap: int = 1, compat: bool = False) -> DataFrame:
    """Trend = mean of the last 4 weeks over the mean of the 4 before; year-on-year ratio.

    ``compat`` reproduces the literal denominator mean8 - mean4 (which equals
    half the earlier block's mean and clips rising demand to 0.1).
    """
    recent = F.avg(units()).over(past(4, gap))
    before = F.avg(units()).over(series_window().rowsBetween(-(gap + 7), -(gap + 4)))
    if compat:
        before = F.avg(units()).over(past(8, gap)) - recent
    trend = F.when(recent.isNull() | before.isNull() | (before == 0), F.lit(1.0)).otherwise(recent / before)
    lag1 = F.lag(units(), gap).over(series_window())
    lag52 = F.lag(units(), max(52, gap)).over(series_window())
    return panel.withColumns({
        "trend_4v4": clip(trend, 0.1, 10.0),
        "ratio_yoy": clip(lag1 / (lag52 + 0.1), 0.0, 20.0),
    })


def recency_features(panel: DataFrame, gap: int = 1, compat: bool = False) -> DataFrame:
    """Weeks since the last sale (52 before any, capped at 104) and sale weeks among the last 12.

    ``compat`` reproduces the literal recency that is 52 before the first sale
    and 0 ever after.
    """
    last_sale = F.max(F.when((units() > 0), F.col("t"))).over(history(gap))
    tsls = (F.when(last_sale.isNull(), F.lit(52))
             .otherwise(F.least(F.col("t") - last_sale, F.lit(104)))).cast("int")
    if compat:
        tsls = F.when(last_sale.isNull(), F.lit(52)).otherwise(F.lit(0)).cast("int")
    freq = F.coalesce(F.sum((units() > 0).cast("int")).over(past(12, gap)), F.lit(0)).cast("int")
    return panel.withColumns({"tsls": tsls, "sale_freq_12w": freq})


def lifecycle_features(panel: DataFrame, gap: int = 1) -> DataFrame:
    first_code = F.min(F.when((units() > 0), F.col("iso_year") * 100 + F.col("iso_week"))).over(history(gap))
    fy, fw = F.floor(first_code / 100), F.pmod(first_code, F.lit(100))
    age = F.greatest(52 * (F.col("iso_year") - fy) + F.col("iso_week") - fw, F.lit(0))
    ratio = F.avg(units()).over(past(12, gap)) / (F.avg(units()).over(past(52, gap)) + 0.1)
    return panel.withColumns({
        "age_weeks": F.coalesce(age, F.lit(0)).cast("int"),
        "lifecycle_ratio": F.coalesce(clip(ratio, 0.0, 10.0), F.lit(1.0)),
    })


def stockout_week() -> Column:
    """Whether a week looks like a stock-out: nothing sold after steady demand (>= 4 observed weeks, mean > 2)."""
    prior = past(12, 1)
    return (units() == 0) & (F.count(units()).over(prior) >= 4) & (F.avg(units()).over(prior) > 2)


def stockout_proxy(panel: DataFrame, gap: int = 1, outside_season_only: bool = False) -> DataFrame:
    """Suspected stock-out weeks, counted over 12 weeks."""
    flag = stockout_week()
    if outside_season_only:
        flag = flag & ~F.col("iso_week").between(14, 39)
    flagged = panel.withColumn("_stockout", flag.cast("int"))
    count = F.coalesce(F.sum("_stockout").over(past(12, gap)), F.lit(0)).cast("int")
    return flagged.withColumn("stockout_freq_12w", count).drop("_stockout")


def forward_target(panel: DataFrame, horizon: int = 12) -> DataFrame:
    """Sum of units over t+1..t+horizon; rows without a full horizon are dropped."""
    frame = series_window().rowsBetween(1, horizon)
    return (panel.withColumn("_n_ahead", F.count(units()).over(frame))
                 .withColumn("target", F.sum(units()).over(frame))
                 .where(F.col("_n_ahead") == horizon)
                 .drop("_n_ahead"))


def naive_baselines(panel: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Naive = sum of the last 12 weeks; MA4 = 12 x mean of the last 4 (both 12-week totals)."""
    h, g = cfg.horizon, cfg.gap
    return panel.withColumns({
        "naive": F.coalesce(F.sum(units()).over(past(h, g)), F.lit(0.0)),
        "ma4": F.coalesce(F.avg(units()).over(past(4, g)) * h, F.lit(0.0)),
    })


HISTORY_FEATURES = [
    "lag_1w", "lag_5w", "lag_9w", "lag_52w",
    "roll_4w", "roll_8w", "roll_12w", "roll_std_8w", "roll_std_12w",
    "ewm_4w", "ewm_8w", "ewm_12w",
    "trend_4v4", "ratio_yoy", "tsls", "sale_freq_12w", "age_weeks", "lifecycle_ratio",
    "stockout_freq_12w",
]


def history_features(panel: DataFrame, last_t: int, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """All history features of the panel in one pass over the per-SKU window."""
    g = cfg.gap
    return (panel.transform(lambda d: lag_features(d, g))
                 .transform(lambda d: rolling_features(d, g))
                 .transform(lambda d: ewm_features(d, last_t, g))
                 .transform(lambda d: ratio_features(d, g))
                 .transform(lambda d: recency_features(d, g))
                 .transform(lambda d: lifecycle_features(d, g))
                 .transform(lambda d: stockout_proxy(d, g)))
