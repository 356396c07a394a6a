"""Returns, order sessions, stock-out repair, seasonal groups and reconciled forecasts on made-up rows."""

import datetime as dt
import random

import pytest

from weekcast.operators import censoring, clusters, returns

DAY_ONE = dt.date(2024, 1, 1)
TYPED = "line_id long, customer_code string, sku string, delivery_date date, units double, net_amount double"


def typed_rows(n=600, seed=3):
    """Mostly one busy customer and product, with ties on dates, zero lines and returns before any sale."""
    rnd = random.Random(seed)
    return [(i, rnd.choice("aaab"), rnd.choice(["p", "p", "q"]), DAY_ONE + dt.timedelta(days=rnd.randrange(120)),
             float(rnd.choice([-2, -1, 0, 1, 4])), 1.5) for i in range(n)]


def test_returns_equal_a_search_over_all_sales(spark):
    rows = typed_rows() + [(1000, "z", "p", DAY_ONE, -1.0, 0.0)]
    want = {}
    for i, customer, sku, day, units, _ in rows:
        if units < 0:
            sales = [(d, j, u) for j, c, s, d, u, _ in rows if (c, s) == (customer, sku) and u > 0 and d <= day]
            d, j, u = max(sales, default=(None, None, None), key=lambda x: x[:2])
            want[i] = (j, d, u, None if d is None else (day - d).days)
    got = returns.match_returns(spark.createDataFrame(rows, TYPED)).collect()
    assert len(got) == len(want)
    assert {r["line_id"]: (r["sale_line_id"], r["sale_date"], r["sale_units"], r["days_since"]) for r in got} == want
    assert want[1000] == (None, None, None, None)


def test_factors_give_every_month_and_product_its_sum(spark):
    rows = [("A", 1, 6.0, True), ("B", 1, 3.0, True), ("B", 2, 9.0, True), ("A", 2, 0.0, False)]
    weeks = spark.createDataFrame(rows, "sku string, month int, units double, used boolean")
    got = weeks.withColumn("e", censoring.estimated(censoring.month_factors(weeks))).collect()
    assert {(r["sku"], r["month"]): pytest.approx(r["e"]) for r in got} == {("A", 1): 6, ("B", 1): 3, ("B", 2): 9, ("A", 2): 18}


def planted_panel(spark, n_products=12, weeks=104):
    """Steady products with a common season and a gap of three weeks each; one product that never sold."""
    rows = [("none", 2022 + t // 52, t % 52 + 1, t, 0.0) for t in range(weeks)]
    for p in range(n_products):
        for t in range(weeks):
            month = min((t % 52) // 4 + 1, 12)
            gap = 20 + 5 * p <= t < 23 + 5 * p
            rows.append((f"p{p}", 2022 + t // 52, t % 52 + 1, t, 0.0 if gap else float((5 + p) * month)))
    return spark.createDataFrame(rows, "sku string, iso_year int, iso_week int, t int, units double")


def test_repair_recovers_planted_demand(spark):
    panel = planted_panel(spark)
    found = censoring.repaired_demand(panel).where("suspected").collect()
    assert len(found) == 36
    for r in found:
        assert r["demand"] == pytest.approx((5 + int(r["sku"][1:])) * min((r["iso_week"] - 1) // 4 + 1, 12), rel=1e-6)
    assert censoring.repaired_demand(panel).where("not suspected and demand != units").count() == 0
    errors = {r["estimate"]: r["wmape_pct"] for r in censoring.repair_error(panel).collect()}
    assert errors["repair"] < 1e-3 and errors["zero"] == 100


def test_planted_seasons_are_found_whatever_the_volume(spark):
    def panel(scale):
        rows = []
        for p in range(30):
            rnd = random.Random(p)
            peak = (2, 6, 10)[p % 3 if p < 27 else 0]
            for t in range(104):
                month = min((t % 52) // 4 + 1, 12)
                units = rnd.choice([3, 4, 5]) if month == peak else 0
                rows.append((f"p{p:02}", 2022 + t // 52, t % 52 + 1, t, float(units) * (scale if p % 2 else 1)))
        return spark.createDataFrame(rows, "sku string, iso_year int, iso_week int, t int, units double")

    def groups(weeks):
        found, silhouettes = clusters.cluster(clusters.seasonal_profiles(weeks, weeks.select("sku").distinct()))
        assert [k for k, _ in silhouettes] == list(range(2, 9)) and max(silhouettes, key=lambda s: s[1])[0] == 3
        return {r["sku"]: (r["cluster"], r["peak_month"]) for r in found.collect()}

    first = groups(panel(1))
    assert {v for v in first.values()} == {(0, 2), (1, 6), (2, 10)}
    assert groups(panel(1)) == first
    assert groups(panel(7)) == first


def test_few_profiles_make_one_group(spark):
    weeks = spark.createDataFrame([(s, 2023, w, w, 1.0) for s in "ab" for w in range(1, 9)], "sku string, iso_year int, iso_week int, t int, units double")
    found, silhouettes = clusters.cluster(clusters.seasonal_profiles(weeks, weeks.select("sku").distinct()))
    assert [(r["cluster"], r["peak_month"], r["autocorrelation"]) for r in found.collect()] == [(0, 1, 0.0)] * 2 and silhouettes == []
