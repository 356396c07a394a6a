"""Hand-computed cases for formulas, thresholds and edge cases, on rows built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from weekcast.functions import dates
from weekcast.functions.exprs import fold_ascii
from weekcast.functions.quantiles import exact_quantiles
from weekcast.operators import (analysis, baselines, classify, evaluation, features, lines, panel
                                )

X = [0, 0, 4, 0, 0, 0, 6, 0, 2, 0, 0, 0, 0, 8]


def series(spark, values, sku="X", year=2023):
    rows = [(sku, year, t + 1, t, float(u)) for t, u in enumerate(values)]
    return spark.createDataFrame(rows, "sku string, iso_year int, iso_week int, t int, units double")


def at(df, t, col):
    return df.where(F.col("t") == t).first()[col]


def test_spanish_dates(spark):
    texts = ["viernes, 30 de julio de 2021", "lunes, 31 de febrero de 2021", "30 de julio de 2021", "2021-07-30",
             "#N/D", "", None, "Martes, 21 de JUNIO de 2022", "sábado 3 de abril de 2021", "jueves, 2 de junoi de 2022"]
    df = spark.createDataFrame([(t,) for t in texts], "delivery_date_text string")
    out = df.select(dates.parse_spanish_date(F.col("delivery_date_text")).alias("s"),
                    dates.parse_lenient_date(F.col("delivery_date_text")).alias("l")).collect()
    strict = [r["s"] for r in out]
    lenient = [r["l"] for r in out]
    d = dt.date
    assert strict == [d(2021, 7, 30), None, None, None, None, None, None, d(2022, 6, 21), None, None]
    assert lenient == [d(2021, 7, 30), None, d(2021, 7, 30), d(2021, 7, 30), None, None, None, d(2022, 6, 21),
                       None, None]


def test_dates_in_the_usual_form_are_cut_at_spaces(spark, capsys):
    """Only other texts need the general patterns; both ways read the same dates."""
    day = dt.date(2021, 7, 5)
    texts = {"lunes, 5 de julio de 2021": day, "lunes, 05 de JULIO de 2021": day, "lunes,  5 de julio de 2021": day, "lunes, 5\tde julio de 2021\n": day,
             "lunes 5, 5 de julio de 2021": day, ", 5 de julio de 2021": day, "lunes, 5 of julio in 2021": day, "a, b, 5 de julio de 2021": None,
             "lunes, 5 de julio de 20211": None, "lunes, +5 de julio de 2021": None, "lunes, 32 de julio de 2021": None, "lunes, 5 de nada de 2021": None}
    read = spark.createDataFrame([(t,) for t in texts], "t string").select("t", dates.parse_spanish_date(F.col("t")).alias("d"))
    assert {r["t"]: r["d"] for r in read.collect()} == texts
    capsys.readouterr()
    read.explain()
    plan = capsys.readouterr().out
    assert 0 < plan.index("substring_index") < plan.index("regexp_extract")


def test_date_texts_are_parsed_once_per_line(spark, capsys):
    text = F.concat(F.lit("lunes, "), F.col("id").cast("string"), F.lit(" de junio de 2021"))
    raw = spark.range(1, 4).select(F.col("id").alias("line_id"), text.alias("delivery_date_text"), F.lit("A").alias("note_series"),
                                   F.lit("P").alias("product_code"), F.lit("C").alias("customer_code"), F.lit(1.0).alias("units"),
                                   F.lit(1.0).alias("net_amount"), F.lit(0.0).alias("discount2_pct"), F.lit(0).cast("timestamp").alias("loaded_at"))
    typed = lines.typed_lines(raw).where((F.col("iso_year") >= 2021) & (F.col("iso_week") > 1))
    assert sorted(r["delivery_date"].day for r in typed.collect()) == [1, 2, 3]
    capsys.readouterr()
    typed.explain()
    plan = capsys.readouterr().out
    assert plan.count("regexp_") == 4  # year, day, and the month, which is checked first


def test_iso_keys_and_working_days(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 3),)], "d date")
    r = df.select(dates.iso_year(F.col("d")).alias("y"), dates.iso_week(F.col("d")).alias("w")).first()
    assert (r["y"], r["w"]) == (2020, 53)
    cal = panel.week_calendar(spark, dt.date(2023, 12, 4), dt.date(2024, 3, 25))
    wd = {(r["iso_year"], r["iso_week"]): r["working_days"] for r in cal.collect()}
    assert wd[(2023, 49)] == 3
    assert wd[(2024, 13)] == 4


def test_calendar_features(spark):
    cal = panel.week_calendar(spark, dt.date(2024, 1, 1), dt.date(2024, 12, 23)).collect()
    w16 = [r for r in cal if r["iso_week"] == 16][0]
    assert (w16["month"], w16["quarter"], w16["week_of_month"], w16["month_end"], w16["high_season"]) == (4, 2, 4, 1, 1)
    w52 = [r for r in cal if r["iso_week"] == 52][0]
    assert w52["month"] == 12 and w52["high_season"] == 0
    assert math.isclose(w16["sem_sin"], math.sin(2 * math.pi * 16 / 52.18))


def test_weekly_netting(spark):
    lines = spark.createDataFrame([("A", 2023, 5, 10.0, 100.0, 20.0), ("A", 2023, 5, -30.0, -300.0, 0.0)],
                                  "sku string, iso_year int, iso_week int, units double, net_amount double, discount2_pct double")
    r = panel.weekly_demand(lines).first()
    assert r["units"] == 0.0 and r["net_amount"] == -200.0 and r["discount_wavg"] == 5.0


def test_history_features_on_series(spark):
    df = features.history_features(series(spark, X + [0]), last_t=14)
    assert at(df, 13, "roll_4w") == 0.0
    assert math.isclose(at(df, 13, "roll_std_8w"), 2.138090, abs_tol=1e-6)
    assert math.isclose(at(df, 13, "ewm_4w"), 0.225329, abs_tol=1e-6)
    assert at(df, 13, "tsls") == 5
    assert at(df, 0, "tsls") == 52 and at(df, 0, "ewm_4w") is None and at(df, 0, "roll_4w") is None
    assert at(df, 0, "lifecycle_ratio") == 1.0 and at(df, 0, "age_weeks") == 0


@pytest.mark.parametrize("weeks", [120, 4000])
def test_ewm_closed_form_matches_recursion(spark, weeks):
    import random
    rnd = random.Random(7)
    vals = [rnd.choice([0, 0, 0, 1, 3, 10, 50]) for _ in range(weeks)]
    out = series(spark, vals).select("t", *[features.ewm_column(n, weeks - 1).alias(f"c{n}") for n in (4, 8, 12)]).orderBy("t").collect()
    for n in (4, 8, 12):
        a, mean = 2 / (n + 1), None
        for r, units in zip(out, vals):
            assert r[f"c{n}"] is None if mean is None else math.isclose(r[f"c{n}"], mean, rel_tol=1e-9, abs_tol=1e-9)
            mean = units if mean is None else a * units + (1 - a) * mean


def test_trend_ratio(spark):
    df = features.ratio_features(series(spark, [1, 1, 1, 1, 2, 2, 2, 2, 0]))
    assert at(df, 8, "trend_4v4") == 2.0


def test_forward_target(spark):
    df = features.forward_target(series(spark, X), 12).orderBy("t").collect()
    assert [r["target"] for r in df] == [12.0, 20.0]


def test_croston_latest_and_backtest(spark):
    p = series(spark, X)
    st = baselines.croston_state(p).first()
    assert math.isclose(st["z"], 4.382, abs_tol=1e-9) and math.isclose(st["p"], 3.191, abs_tol=1e-9)
    assert math.isclose(st["croston"], 16.478847, abs_tol=1e-6) and math.isclose(st["sba"], 15.654904, abs_tol=1e-6)
    bt = baselines.croston_backtest(series(spark, X + [0]), min_history=12)
    assert math.isclose(at(bt, 14, "croston"), 16.478847, abs_tol=1e-6)
    assert at(bt, 11, "croston") == 0.0


def test_classification(spark):
    c = classify.classify_demand(series(spark, X)).first()
    assert math.isclose(c["adi"], 3.5) and math.isclose(c["cv2"], 4 / 15)
    assert (c["sb_class"], c["reliability"], c["lumpy_subtype"]) == ("Intermittent", "unstable", "n/a")
    edge = spark.createDataFrame([(1.32, 0.49), (1.0, 0.1), (1.0, 0.6), (2.0, 0.1), (None, None)], "adi double, cv2 double")
    got = [r[0] for r in edge.select(classify.sb_class(F.col("adi"), F.col("cv2"))).collect()]
    assert got == ["Lumpy", "Smooth", "Erratic", "Intermittent", "Lumpy"]


def test_newborn_class(spark):
    c = classify.classify_demand(series(spark, [0] * 10)).first()
    assert (c["sb_class"], c["reliability"], c["lumpy_subtype"], c["density"]) == ("Lumpy", "zero_only_or_newborn", "n/a", 0.0)
    assert c["adi"] is None and c["cv2"] is None


def test_metrics_example(spark):
    rows = spark.createDataFrame([(0.0, 2.0), (10.0, 7.0)], "y double, p double")
    m = evaluation.global_metrics(rows).first()
    assert m["mae"] == 2.5 and m["wmape_pct"] == 50.0 and math.isclose(m["r2"], 0.74)
    assert m["bias_pct"] == -10.0 and m["wmape_pos_pct"] == 30.0


def test_exact_quantiles(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 10.0), ("b", 5.0)], "g string, r double")
    q = {r["g"]: r for r in exact_quantiles(df, ["g"], "r", {"q10": 0.1, "q90": 0.9}).collect()}
    assert math.isclose(q["a"]["q10"], 1.2) and math.isclose(q["a"]["q90"], 8.4)
    assert q["b"]["q10"] == 5.0 and q["b"]["n"] == 1


def test_global_rank_matches_sort(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 113).cast("double").alias("v"), F.col("id").cast("string").alias("k"))
    ranked = evaluation.global_rank(df.repartition(5), [F.col("v").desc(), F.col("k").asc()], "rank").collect()
    expect = sorted([(r["v"], r["k"]) for r in ranked], key=lambda x: (-x[0], x[1]))
    got = sorted(ranked, key=lambda r: r["rank"])
    assert [(r["v"], r["k"]) for r in got] == expect
    assert [r["rank"] for r in got] == list(range(1, 501))


def test_wilcoxon_against_direct_ranks(spark):
    import random
    rnd = random.Random(3)
    pairs = [(rnd.choice([1.0, 2.0, 3.0, 4.0, 5.0]), rnd.choice([1.0, 2.0, 3.0, 4.5])) for _ in range(60)]
    per = spark.createDataFrame(pairs, "mae_model double, mae_naive double")
    r = evaluation.wilcoxon_test(per).first()
    d = [a - b for a, b in pairs if a != b]
    ad = sorted(abs(x) for x in d)
    rank = {}
    i = 0
    while i < len(ad):
        j = i
        while j < len(ad) and ad[j] == ad[i]:
            j += 1
        rank[ad[i]] = (i + 1 + j) / 2.0
        i = j
    wp = sum(rank[abs(x)] for x in d if x > 0)
    wm = sum(rank[abs(x)] for x in d if x < 0)
    assert r["n_pairs"] == len(d) and math.isclose(r["w_plus"], wp) and math.isclose(r["w_minus"], wm)


def test_fortnightly_buckets(spark, capsys):
    days = ["2024-01-03", "2024-01-07", "2024-01-08", "2024-01-21", "2024-02-20"]
    star = spark.createDataFrame([(dt.date.fromisoformat(d), 108, 1.0, "No", "DEALER") for d in days],
                                 "delivery_date date, country_code int, units double, obsolete_flag string, customer_type string")
    buckets = analysis.fortnightly_channel_demand(star)
    got = {r["bucket_end"].isoformat(): r["units"] for r in buckets.collect()}
    assert got == {"2024-01-07": 2.0, "2024-01-21": 2.0, "2024-02-04": 0.0, "2024-02-18": 0.0, "2024-03-03": 1.0}
    capsys.readouterr()
    buckets.explain()
    assert "obsolete_flag" not in capsys.readouterr().out  # the lines are not read again for each use of the buckets


def test_fold_ascii(spark):
    df = spark.createDataFrame([("MONTAÑA",), ("ÉLITE",), ("Plástico",), ("plain",), (None,)], "s string")
    once = df.select(fold_ascii(F.col("s")).alias("f"))
    assert [r["f"] for r in once.collect()] == ["MONTANA", "ELITE", "Plastico", "plain", None]
    twice = once.select(fold_ascii(F.col("f")).alias("g"))
    assert [r["g"] for r in twice.collect()] == ["MONTANA", "ELITE", "Plastico", "plain", None]


@pytest.mark.parametrize("fn", ["roll_4w", "lag_1w"])
def test_history_does_not_see_the_current_week(spark, fn):
    base = features.history_features(series(spark, X + [0, 0]), last_t=15)
    changed = features.history_features(series(spark, X[:10] + [99, 99, 99, 99, 99, 99]), last_t=15)
    assert at(base, 10, fn) == at(changed, 10, fn)


def test_compat_options(spark):
    trend = features.ratio_features(series(spark, [1, 1, 1, 1, 2, 2, 2, 2, 0]), compat=True)
    # literal denominator mean8 - mean4 = 1.5 - 2.0 < 0, so the ratio clips to 0.1
    assert at(trend, 8, "trend_4v4") == 0.1
    rec = features.recency_features(series(spark, X + [0]), compat=True)
    assert at(rec, 14, "tsls") == 0 and at(rec, 0, "tsls") == 52


def test_csv_and_positional_sources(spark, tmp_path):
    from weekcast.sources.tables import MissingColumnError, read_positional, read_table
    # made-up channel rows for the test
    (tmp_path / "channel_map.csv").write_text("code,grp,kind,note\nA,DEALER,B2B,x\n,DEALER,B2B,y\nFL,FLEET,TENDER,z\n")
    with pytest.raises(MissingColumnError):
        read_table(spark, str(tmp_path), "channel_map", fmt="csv")
    pos = read_positional(spark, str(tmp_path / "channel_map.csv"), ["series_code", "channel_group", "group_type"])
    assert sorted(r["series_code"] for r in pos.collect()) == ["A", "FL"]
    (tmp_path / "bad.csv").write_text("a\n1\n")
    with pytest.raises(MissingColumnError):
        read_positional(spark, str(tmp_path / "bad.csv"), ["series_code", "channel_group"])


def test_csv_columns_matched_by_name(spark, tmp_path):
    from weekcast.sources.tables import read_table
    # made-up weather rows, columns deliberately out of order, one unreadable value
    (tmp_path / "weekly_weather.csv").write_text(
        "week,year,station,wind_max,precip_mm,temp_mean\n3,2023,S1,20.5,1.0,9.5\n4,2023,S1,bad,2.0,10.0\n")
    rows = sorted(read_table(spark, str(tmp_path), "weekly_weather", fmt="csv").collect(), key=lambda r: r["week"])
    assert rows[0]["station"] == "S1" and rows[0]["year"] == 2023 and rows[0]["temp_mean"] == 9.5
    assert rows[1]["wind_max"] is None and rows[1]["precip_mm"] == 2.0
