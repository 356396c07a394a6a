"""Blends of forecasts: weights on the simplex with the least total absolute error, one set per class."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

EVERY = "ALL"


def _on_simplex(gram: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Minimiser of w'Gw / 2 - b'w over weights that are not negative and sum to 1, trying every support."""
    n, best, least = len(right), None, np.inf
    for size in range(1, n + 1):
        for own in map(list, combinations(range(n), size)):
            system = np.ones((size + 1, size + 1))
            system[:size, :size], system[size, size] = gram[np.ix_(own, own)], 0.0
            part = np.linalg.lstsq(system, np.append(right[own], 1.0), rcond=None)[0][:size]
            if part.min() < 0 or part.sum() <= 0:
                continue
            w = np.zeros(n)
            w[own] = part / part.sum()
            value = w @ gram @ w / 2 - right @ w
            if value < least:
                best, least = w, value
    return best


def blend(weights: dict[str, np.ndarray], group: Column, candidates: list[str]) -> Column:
    """Weighted sum of the candidates; groups without weights of their own take those of all rows."""
    def pick(i: int) -> Column:
        own = F.lit(float(weights[EVERY][i]))
        for name, w in weights.items():
            own = F.when(group == name, F.lit(float(w[i]))).otherwise(own)
        return own

    return sum((pick(i) * F.col(c) for i, c in enumerate(candidates)), F.lit(0.0))


def fit_weights(rows: DataFrame, group: str, candidates: list[str], actual: str, rounds: int = 15) -> dict[str, np.ndarray]:
    """Weights per value of ``group`` and for all rows together.

    Iteratively reweighted least squares: each round is one grouped aggregate of
    the candidates' products, weighted by the inverse of the last absolute error.
    The best weights seen count, and a single candidate counts, too, so no blend
    is worse on these rows than its best part.  ``rows`` should be checkpointed.
    """
    n = len(candidates)
    stacked = rows.withColumn("_g", F.explode(F.array(F.col(group), F.lit(EVERY)))).where("_g is not null")
    scale = F.avg(F.abs(actual)).alias("scale")
    single = stacked.groupBy("_g").agg(scale, *(F.sum(F.abs(F.col(actual) - F.col(c))).alias(f"e{i}") for i, c in enumerate(candidates))).collect()
    best = {r["_g"]: min((r[f"e{i}"], i) for i in range(n)) for r in single}
    best = {g: (e, np.eye(n)[i]) for g, (e, i) in best.items()}
    if not best:
        return {EVERY: np.full(n, 1.0 / n)}
    floor = 1e-4 * max(max(r["scale"] for r in single), 1e-6)
    now = {g: np.full(n, 1.0 / n) for g in best}
    for _ in range(rounds):
        error = F.abs(F.col(actual) - blend(now, F.col("_g"), candidates))
        pull = 1.0 / F.greatest(F.col("_e"), F.lit(floor))
        pairs = [(i, j) for i in range(n) for j in range(i, n)]
        sums = (stacked.withColumn("_e", error).withColumn("_p", pull).groupBy("_g")
                .agg(F.sum("_e").alias("e"), *(F.sum(F.col("_p") * F.col(candidates[i]) * F.col(candidates[j])).alias(f"x{i}_{j}") for i, j in pairs),
                     *(F.sum(F.col("_p") * F.col(c) * F.col(actual)).alias(f"y{i}") for i, c in enumerate(candidates))).collect())
        for r in sums:
            g = r["_g"]
            if r["e"] < best[g][0]:
                best[g] = (r["e"], now[g])
            gram = np.array([[r[f"x{min(i, j)}_{max(i, j)}"] for j in range(n)] for i in range(n)])
            now[g] = _on_simplex(gram, np.array([r[f"y{i}"] for i in range(n)]))
    return {g: w for g, (_, w) in best.items()}
