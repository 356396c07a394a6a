"""Jobs whose result no SQL statement fixes: checked by brute force, exact properties or held-out accuracy."""

import math

from pyspark.sql import functions as F

from weekcast.plans import forecasting, jobs
from weekcast.plans.stages import Stages


def test_approx_quantiles_within_one_percent_rank(spark, sf_small):
    st = Stages(spark, sf_small)
    res = (st.labelled.where(F.col("iso_year") == 2023)
           .join(st.classes.select("sku", "sb_class"), "sku", "left")
           .select("sb_class", (F.col("target") - F.col("naive")).alias("r")).collect())
    approx = {r["sb_class"]: r for r in jobs.approx_residual_quantiles(spark, sf_small).collect()}
    groups = {}
    for r in res:
        groups.setdefault(r["sb_class"], []).append(r["r"])
    groups["ALL"] = [r["r"] for r in res]
    for cls, values in groups.items():
        values.sort()
        n = len(values)
        row = approx[cls]
        assert row["n_residuals"] == n
        for q, p in (("q10", 0.1), ("q90", 0.9)):
            lo = sum(v < row[q] for v in values)
            hi = sum(v <= row[q] for v in values)
            # some rank of the returned value lies within 1 % of n of the target rank
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_sku_sample_size_population_and_seed(spark, sf_small):
    routes = jobs.segment_routing(spark, sf_small)
    sporadic = {r["sku"] for r in routes.where(F.col("route") == "sporadic").collect()}
    first = sorted(r["sku"] for r in jobs.sku_sample(spark, sf_small).collect())
    again = sorted(r["sku"] for r in jobs.sku_sample(spark, sf_small).collect())
    assert first == again
    assert len(first) == len(set(first)) == math.floor(0.35 * len(sporadic))
    assert set(first) <= sporadic


def test_regular_model_beats_naive_on_held_out_rows(spark, sf_small):
    model = forecasting.regular_demand_model(spark, sf_small)
    naive = jobs.naive_forecasts(spark, sf_small)
    both = model.join(naive, ["sku", "iso_year", "iso_week"])
    err = both.agg(F.sum(F.abs(F.col("actual") - F.col("pred"))).alias("m"),
                   F.sum(F.abs(F.col("actual") - F.col("naive"))).alias("n")).first()
    assert err["m"] < err["n"]


def test_hygiene_drop_counts_cover_the_gap(spark, sf_small):
    dropped = sum(r["n_lines"] for r in jobs.hygiene_drop_counts(spark, sf_small).collect())
    assert dropped == jobs.scoped_lines(spark, sf_small).count() - jobs.hygiene_lines(spark, sf_small).count()


def test_financial_totals_are_row_sums(spark, sf_small):
    rows = jobs.financial_impact(spark, sf_small).agg(F.sum("sales_at_risk").alias("a"),
                                                      F.sum("tied_capital").alias("b")).first()
    tot = jobs.financial_totals(spark, sf_small).first()
    assert math.isclose(tot["total_sales_at_risk"], rows["a"]) and math.isclose(tot["total_tied_capital"], rows["b"])


def test_hybrid_report_matches_rows(spark, sf_small):
    h = jobs.hybrid_strategy(spark, sf_small).collect()
    den = max(sum(abs(r["actual"]) for r in h), 1.0)
    rep = jobs.hybrid_report(spark, sf_small).first()
    assert rep["n_rows"] == len(h)
    assert math.isclose(rep["wmape_after_pct"], 100 * sum(r["abs_error"] for r in h) / den)
    assert math.isclose(rep["wmape_before_pct"], 100 * sum(abs(r["actual"] - r["pred_ml"]) for r in h) / den)
