"""Demand in weeks with a suspected stock-out, estimated from the product's level and the season.

Demand is modelled as one level per product times one factor per month.  Both are
maximum-likelihood estimates for counts, which give every product and every month
the sum of its observed units.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.operators.features import stockout_week
from weekcast.operators.panel import calendar_features

MONTHS = range(1, 13)
MAX_STEPS = 100
LARGEST_STEP = 2.0


def observed_weeks(panel: DataFrame) -> DataFrame:
    """Panel rows with ``month``, ``suspected`` and ``used``: not suspected and not before the first sale."""
    first_sale = F.min(F.when(F.col("units") > 0, F.col("t"))).over(Window.partitionBy("sku"))
    return (calendar_features(panel.select("sku", "iso_year", "iso_week", "t", "units"))
            .withColumn("suspected", stockout_week())
            .withColumn("used", ~F.col("suspected") & F.coalesce(F.col("t") >= first_sale, F.lit(False)))
            .select("sku", "iso_year", "iso_week", "t", "month", "units", "suspected", "used"))


def month_factors(weeks: DataFrame) -> list[float]:
    """The factor of each month, 1 to 12, by Newton steps on the likelihood with the levels solved for.

    Each step is one aggregate over the products; twelve numbers and their
    12 x 12 curvature reach the driver.  A month whose used weeks sold nothing gets
    0, one without used weeks the mean factor.
    """
    in_month = {m: F.col("month") == m for m in MONTHS}
    products = weeks.where("used").groupBy("sku").agg(
        F.sum("units").alias("units"), *(F.count_if(c).alias(f"w{m}") for m, c in in_month.items()),
        *(F.sum(F.when(c, F.col("units")).otherwise(0.0)).alias(f"u{m}") for m, c in in_month.items())).checkpoint()
    row = products.agg(*(F.sum(f"{kind}{m}").alias(f"{kind}{m}") for kind in "uw" for m in MONTHS)).first()
    units, n_weeks = (np.array([row[f"{kind}{m}"] or 0 for m in MONTHS], dtype=float) for kind in "uw")
    sold = units > 0
    months = [m for m in MONTHS if sold[m - 1]]
    if not months:
        return [0.0] * 12
    target = units[sold]
    sellers = products.where(F.col("units") > 0)

    def measured(logs: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Log-likelihood, expected units per month and curvature."""
        weights = [F.col(f"w{m}") * float(f) for m, f in zip(months, np.exp(logs))]
        total = sum(weights[1:], weights[0])
        shares = sellers.select("units", F.log(total).alias("log"), *((w / total).alias(f"p{i}") for i, w in enumerate(weights)))
        pairs = [(i, j) for i in range(len(months)) for j in range(i + 1)]
        r = shares.agg(F.sum(F.col("units") * F.col("log")), *(F.sum(F.col("units") * F.col(f"p{i}")) for i in range(len(months))),
                       *(F.sum(F.col("units") * F.col(f"p{i}") * F.col(f"p{j}")) for i, j in pairs)).first()
        expected = np.array(r[1:len(months) + 1])
        products_of = np.zeros((len(months), len(months)))
        for (i, j), v in zip(pairs, r[len(months) + 1:]):
            products_of[i, j] = products_of[j, i] = v
        return float(target @ logs) - r[0], expected, np.diag(expected) - products_of

    logs = np.log(target / n_weeks[sold])
    best, expected, curvature = measured(logs)
    for _ in range(MAX_STEPS):
        if np.all(np.abs(expected - target) <= 1e-10 * target.sum()):
            break
        step = np.linalg.lstsq(curvature, target - expected, rcond=1e-12)[0]
        step *= min(1.0, LARGEST_STEP / max(np.abs(step).max(), 1e-300))
        likelihood, expected_new, curvature_new = measured(logs + step)
        while likelihood < best - 1e-9 * abs(best) and np.abs(step).max() > 1e-12:
            step /= 2
            likelihood, expected_new, curvature_new = measured(logs + step)
        logs, best, expected, curvature = logs + step, likelihood, expected_new, curvature_new
    factors = dict(zip(months, np.exp(logs)))
    mean = float(np.mean(list(factors.values())))
    return [float(factors.get(m, 0.0 if n_weeks[m - 1] else mean)) for m in MONTHS]


def estimated(factors: list[float]) -> Column:
    """Level times factor of a row of :func:`observed_weeks`; 0 for products that never sold."""
    factor = F.element_at(F.array(*(F.lit(f) for f in factors)), F.col("month"))
    series = Window.partitionBy("sku")
    level = F.try_divide(F.sum(F.when(F.col("used"), F.col("units"))).over(series), F.sum(F.when(F.col("used"), factor)).over(series))
    return F.coalesce(level, F.lit(0.0)) * factor


def repaired_demand(panel: DataFrame) -> DataFrame:
    """(sku, iso_year, iso_week, units, suspected, demand): units, but the estimate where a stock-out is suspected."""
    weeks = observed_weeks(panel)
    demand = F.when(F.col("suspected"), F.col("estimate")).otherwise(F.col("units"))
    return (weeks.withColumn("estimate", estimated(month_factors(weeks)))
            .select("sku", "iso_year", "iso_week", "units", "suspected", demand.alias("demand")))


def repair_error(panel: DataFrame, one_in: int = 20) -> DataFrame:
    """(estimate, n_weeks, wmape_pct) of the repair and of taking 0, on weeks whose known sales were hidden.

    One in ``one_in`` used weeks with sales is hidden, chosen by a hash of product and week.
    """
    hidden = F.col("used") & (F.col("units") > 0) & (F.pmod(F.xxhash64("sku", "t"), F.lit(one_in)) == 0)
    weeks = observed_weeks(panel).withColumn("hidden", hidden).withColumn("used", F.col("used") & ~F.col("hidden"))
    tried = weeks.withColumn("repair", estimated(month_factors(weeks))).where("hidden")
    both = F.array(F.struct(F.lit("repair").alias("estimate"), F.col("repair").alias("value")), F.struct(F.lit("zero").alias("estimate"), F.lit(0.0).alias("value")))
    return (tried.select("units", F.explode(both).alias("e")).groupBy("e.estimate")
            .agg(F.count(F.lit(1)).alias("n_weeks"), (100 * F.sum(F.abs(F.col("units") - F.col("e.value"))) / F.sum("units")).alias("wmape_pct")))
