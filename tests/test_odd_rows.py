"""Jobs over the small copy of the tables with nulls, repeated rows and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from weekcast.plans import jobs

KEYED = [
    (jobs.typed_delivery_lines, ["line_id"]),
    (jobs.product_dimension, ["sku"]),
    (jobs.customer_dimension, ["customer_code"]),
    (jobs.enriched_lines, ["line_id"]),
    (jobs.weekly_demand, ["sku", "iso_year", "iso_week"]),
    (jobs.weekly_panel, ["sku", "iso_year", "iso_week"]),
    (jobs.feature_matrix, ["sku", "iso_year", "iso_week"]),
    (jobs.demand_classes, ["sku"]),
    (jobs.provincial_profile, ["sku"]),
    (jobs.analysis_star, ["line_id"]),
    (jobs.hybrid_strategy, ["sku", "iso_year", "iso_week"]),
    (jobs.planning_table, ["sku", "iso_year", "iso_week"]),
]


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.mark.parametrize("job,key", KEYED, ids=[j.__name__ for j, _ in KEYED])
def test_one_row_per_key(spark, odd, job, key):
    df = job(spark, odd)
    dup = df.groupBy(*key).count().where(F.col("count") > 1).limit(1).collect()
    assert dup == []


def test_enrichment_never_adds_lines(spark, odd):
    assert jobs.enriched_lines(spark, odd).count() == jobs.typed_delivery_lines(spark, odd).count()


def test_quarantine_report_has_all_reasons(spark, odd):
    reasons = {r["reason"] for r in jobs.quarantine_report(spark, odd).collect()}
    assert reasons == {"bad_date", "unknown_product", "unknown_customer", "null_units", "null_amount",
                       "unmapped_series"}


def test_panel_is_dense(spark, odd):
    p = jobs.weekly_panel(spark, odd)
    n_sku = p.select("sku").distinct().count()
    n_week = p.select("t").distinct().count()
    assert p.count() == n_sku * n_week
