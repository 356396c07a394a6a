"""Quantile volume model, saved bundles, blends and the incremental panel on made-up data with known answers."""

import tempfile

import numpy as np
from weekcast.operators import stacking


def test_blend_weights(spark):
    """Two noisy views of the truth are blended; a class whose best view is exact takes it alone."""
    rng = np.random.default_rng(4)
    y = rng.uniform(10, 100, 900)
    a, b = y + rng.normal(size=900) * 8, y + rng.normal(size=900) * 8
    rows = [("mixed", float(p), float(q), 0.0, float(t)) for p, q, t in zip(a, b, y)] + [("exact", float(t), float(q), 0.0, float(t)) for q, t in zip(b, y)]
    weights = stacking.fit_weights(spark.createDataFrame(rows, "g string, a double, b double, c double, y double").checkpoint(), "g", ["a", "b", "c"], "y")
    assert all(w.min() >= 0 and abs(w.sum() - 1) < 1e-9 for w in weights.values())
    assert np.allclose(weights["exact"], [1, 0, 0], atol=1e-3)
    error = np.abs(y - np.stack([a, b, 0 * y], 1) @ weights["mixed"]).sum()
    grid = min(np.abs(y - (k * a + (1 - k) * b)).sum() for k in np.linspace(0, 1, 201))
    assert error <= 1.002 * grid and error < np.abs(y - a).sum()
    none = stacking.fit_weights(spark.createDataFrame([], "g string, a double, b double, y double"), "g", ["a", "b"], "y")
    assert np.allclose(none["ALL"], 0.5)


MONTHS = {1: "enero", 2: "febrero", 3: "marzo"}


def _line(i, version, product, day, units):
    """A made-up delivery line; a higher version replaces an earlier one."""
    year, month, date = day
    return (i, "A", i, 1, f"lunes, {date} de {MONTHS[month]} de {year}", product, "c1", float(units), 10.0, 0.0, f"2024-05-{version:02d} 00:00:00")
