"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Written independently of the Spark code, over the raw tables registered as
views under their own names.  The tests run each statement in DuckDB and
compare with the Spark job of the same name.  Shared steps are CTEs composed
below; each public constant is named for what it computes.
"""

from __future__ import annotations

# Spanish month names, January first.
_MONTHS = "['enero','febrero','marzo','abril','mayo','junio','julio','agosto','septiembre','octubre','noviembre','diciembre']"

_FIVE_TOKENS = """(
  CASE WHEN len(tok) = 5 AND regexp_full_match(tok[1], '[0-9]{1,2}') AND regexp_full_match(tok[5], '[0-9]{4}')
            AND list_position(%(months)s, lower(tok[3])) IS NOT NULL
       THEN try_strptime(tok[5] || '-' || lpad(list_position(%(months)s, lower(tok[3]))::VARCHAR, 2, '0')
                         || '-' || lpad(tok[1], 2, '0'), '%%Y-%%m-%%d')::DATE END)""" % {"months": _MONTHS}


def _tokens(expr: str) -> str:
    return f"regexp_split_to_array(regexp_replace({expr}, '^\\s+|\\s+$', '', 'g'), '\\s+')"


STRICT_DATE = ("(SELECT " + _FIVE_TOKENS + " FROM (SELECT CASE WHEN strpos(delivery_date_text, ', ') > 0 THEN "
               + _tokens("substr(delivery_date_text, strpos(delivery_date_text, ', ') + 2)")
               + " END AS tok))")

CURRENT = """cur AS (
  SELECT * FROM delivery_lines
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1)"""

TYPED = f"""typed_all AS (
  SELECT line_id, {STRICT_DATE} AS delivery_date, trim(product_code, ' ') AS sku, customer_code, note_series,
         coalesce(units, 0) AS units, coalesce(net_amount, 0) AS net_amount,
         coalesce(discount2_pct, 0) AS discount2_pct, loaded_at
  FROM cur),
typed AS (
  SELECT line_id, delivery_date, isoyear(delivery_date)::INT AS iso_year, weekofyear(delivery_date)::INT AS iso_week,
         sku, customer_code, note_series, units, net_amount, discount2_pct, loaded_at
  FROM typed_all WHERE delivery_date IS NOT NULL)"""

SCOPED = """chan AS (
  SELECT series_code, min(channel_group) AS channel_group FROM channel_map
  WHERE series_code IS NOT NULL GROUP BY series_code),
home AS (SELECT DISTINCT customer_code FROM trade_customers WHERE country_code = 108),
with_channel AS (
  SELECT t.*, coalesce(c.channel_group, 'Otros') AS channel_group
  FROM typed t LEFT JOIN chan c ON t.note_series = c.series_code),
scoped AS (
  SELECT line_id, delivery_date, iso_year, iso_week, sku, customer_code, channel_group, units, net_amount,
         discount2_pct
  FROM with_channel WHERE customer_code IN (SELECT customer_code FROM home)
    AND channel_group <> 'FLEET' AND iso_year >= 2021)"""

WEEKLY = """weekly AS (
  SELECT sku, iso_year, iso_week, greatest(sum(units), 0) AS units, sum(net_amount) AS net_amount,
         coalesce(sum(discount2_pct * abs(units)) / nullif(sum(abs(units)), 0), 0) AS discount_wavg
  FROM scoped GROUP BY sku, iso_year, iso_week)"""

_HOLIDAYS = ("[" + ", ".join(
    [f"make_date(y, {m}, {d})" for m, d in [(1, 1), (1, 6), (5, 1), (8, 15), (10, 12), (11, 1), (12, 6), (12, 8),
                                             (12, 25)]]) + "]")

CALENDAR = f"""bounds AS (
  SELECT min(date_trunc('week', delivery_date))::DATE AS lo, max(date_trunc('week', delivery_date))::DATE AS hi
  FROM scoped),
weeks AS (
  SELECT (row_number() OVER (ORDER BY m) - 1)::INT AS t, m::DATE AS monday,
         isoyear(m)::INT AS iso_year, weekofyear(m)::INT AS iso_week
  FROM bounds, generate_series(lo, hi, INTERVAL 7 DAY) g(m)),
holidays AS (
  SELECT unnest({_HOLIDAYS}) AS d FROM range(2015, 2031) r(y)
  UNION SELECT unnest(['2020-04-10','2021-04-02','2022-04-15','2023-04-07','2024-03-29','2025-04-18'])::DATE),
workdays AS (
  SELECT w.t, count(*) FILTER (WHERE h.d IS NULL)::INT AS working_days
  FROM weeks w, range(0, 5) k(i)
  LEFT JOIN holidays h ON h.d = (w.monday + k.i::INT)
  GROUP BY w.t),
weather AS (
  SELECT year AS iso_year, week AS iso_week, avg(temp_mean) AS temp_mean, avg(precip_mm) AS precip_mm,
         avg(wind_max) AS wind_max
  FROM (SELECT DISTINCT * FROM weekly_weather) GROUP BY year, week),
races AS (
  SELECT race_year AS iso_year, race_week AS iso_week, count(*) AS n_races,
         coalesce(sum(duration_days), 0) AS race_days, 1 AS had_race
  FROM race_calendar GROUP BY race_year, race_week)"""

PANEL = """skus AS (SELECT DISTINCT sku FROM scoped),
panel AS (
  SELECT s.sku, w.iso_year, w.iso_week, w.t,
         coalesce(d.units, 0) AS units, coalesce(d.net_amount, 0) AS net_amount,
         coalesce(d.discount_wavg, 0) AS discount_wavg, wd.working_days,
         wx.temp_mean, wx.precip_mm, wx.wind_max,
         coalesce(r.n_races, 0)::BIGINT AS n_races, coalesce(r.race_days, 0) AS race_days,
         coalesce(r.had_race, 0)::INT AS had_race
  FROM skus s CROSS JOIN weeks w
  LEFT JOIN weekly d ON d.sku = s.sku AND d.iso_year = w.iso_year AND d.iso_week = w.iso_week
  JOIN workdays wd ON wd.t = w.t
  LEFT JOIN weather wx ON wx.iso_year = w.iso_year AND wx.iso_week = w.iso_week
  LEFT JOIN races r ON r.iso_year = w.iso_year AND r.iso_week = w.iso_week)"""

WINDOWS = """win AS (
  SELECT *,
    CASE WHEN count(units) OVER (PARTITION BY sku ORDER BY t ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING) = 12
         THEN sum(units) OVER (PARTITION BY sku ORDER BY t ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING) END AS target,
    coalesce(sum(units) OVER (PARTITION BY sku ORDER BY t ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING), 0) AS naive,
    coalesce(12 * avg(units) OVER (PARTITION BY sku ORDER BY t ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING), 0) AS ma4
  FROM panel)"""

CLASSES = """cls_stats AS (
  SELECT sku, count(*) FILTER (WHERE iso_year < 2024) AS n_weeks,
         count(*) FILTER (WHERE iso_year < 2024 AND units > 0) AS n_pos,
         avg(units) FILTER (WHERE iso_year < 2024 AND units > 0) AS mean_pos,
         stddev_samp(units) FILTER (WHERE iso_year < 2024 AND units > 0) AS sd_pos
  FROM panel GROUP BY sku),
cls0 AS (
  SELECT sku, n_weeks, n_pos,
         CASE WHEN n_pos > 0 THEN n_weeks / n_pos END AS adi,
         CASE WHEN n_pos > 0 THEN coalesce(pow(sd_pos / mean_pos, 2), 0) END AS cv2,
         CASE WHEN n_pos > 0 THEN n_pos / n_weeks ELSE 0 END AS density
  FROM cls_stats),
classes AS (
  SELECT sku, n_weeks, n_pos, adi, cv2, density,
         CASE WHEN adi IS NULL THEN 'Lumpy' WHEN adi < 1.32 AND cv2 < 0.49 THEN 'Smooth' WHEN adi < 1.32 THEN 'Erratic'
              WHEN cv2 < 0.49 THEN 'Intermittent' ELSE 'Lumpy' END AS sb_class,
         CASE WHEN n_pos = 0 THEN 'zero_only_or_newborn' WHEN n_weeks >= 52 AND n_pos >= 10 THEN 'stable'
              ELSE 'unstable' END AS reliability
  FROM cls0)"""

EVAL = """ev AS (
  SELECT sku, iso_year, iso_week, t, target AS y, naive AS p FROM win
  WHERE iso_year >= 2024 AND target IS NOT NULL)"""

PRODUCTS = """prod1 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT trim(product_code, ' ') AS sku, * EXCLUDE (product_code),
           row_number() OVER (PARTITION BY trim(product_code, ' ') ORDER BY listing_group NULLS FIRST,
             abc_type NULLS FIRST, competition_area NULLS FIRST, growth_factor NULLS FIRST,
             annual_plan_units NULLS FIRST, list_price NULLS FIRST, sale_price NULLS FIRST, description NULLS FIRST,
             family_code NULLS FIRST, standard_cost NULLS FIRST, obsolete_flag NULLS FIRST) AS rn
    FROM products) WHERE rn = 1),
fam1 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY listing_group ORDER BY range_name NULLS FIRST,
             product_type NULLS FIRST, material_group NULLS FIRST) AS rn FROM product_families
    WHERE listing_group IS NOT NULL) WHERE rn = 1),
pdim AS (
  SELECT p.sku, coalesce(substr(upper(abc_type), 1, 1), 'C') AS abc_class,
         coalesce(growth_factor, 1) AS growth_factor, coalesce(annual_plan_units, 0) AS annual_plan_units,
         coalesce(annual_plan_units, 0) / 52 AS weekly_plan, coalesce(list_price, 0) AS list_price,
         coalesce(sale_price, 0) AS sale_price, standard_cost,
         coalesce(f.range_name, 'DESCONOCIDO') AS range_name, coalesce(f.product_type, 'DESCONOCIDO') AS product_type,
         coalesce(f.material_group, 'DESCONOCIDO') AS material_group,
         coalesce(competition_area, 'SIN_AREA') AS competition_area, description, family_code,
         coalesce(lower(trim(obsolete_flag, ' ')) = 'si', false) AS obsolete
  FROM prod1 p LEFT JOIN fam1 f USING (listing_group))"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_CHAIN = (CURRENT, TYPED, SCOPED)
_PANEL_CHAIN = _CHAIN + (WEEKLY, CALENDAR, PANEL)

INGESTED_LINES_SQL = _with(CURRENT, TYPED) + "SELECT * FROM typed"

STRICT_DATES_SQL = ("SELECT line_id, loaded_at, " + STRICT_DATE + " AS delivery_date FROM "
                    "(SELECT DISTINCT line_id, loaded_at, delivery_date_text FROM delivery_lines)")

SCOPED_LINES_SQL = _with(*_CHAIN) + "SELECT * FROM scoped"

WEEKLY_DEMAND_SQL = _with(*_CHAIN, WEEKLY) + "SELECT * FROM weekly"

WEATHER_ROLLUP_SQL = _with(*_CHAIN, CALENDAR) + "SELECT * FROM weather"

EVENT_ROLLUP_SQL = _with(*_CHAIN, CALENDAR) + "SELECT * FROM races"

WORKING_DAYS_SQL = _with(*_CHAIN, CALENDAR) + (
    "SELECT w.iso_year, w.iso_week, d.working_days FROM weeks w JOIN workdays d USING (t)")

WEEKLY_PANEL_SQL = _with(*_PANEL_CHAIN) + "SELECT * FROM panel"

FORWARD_TARGET_SQL = _with(*_PANEL_CHAIN, WINDOWS) + (
    "SELECT sku, iso_year, iso_week, t, target FROM win WHERE target IS NOT NULL")

NAIVE_FORECASTS_SQL = _with(*_PANEL_CHAIN, WINDOWS) + "SELECT sku, iso_year, iso_week, naive, ma4 FROM win"

LAG_FEATURES_SQL = _with(*_PANEL_CHAIN) + """SELECT sku, iso_year, iso_week,
  lag(units, 1) OVER w AS lag_1w, lag(units, 5) OVER w AS lag_5w, lag(units, 9) OVER w AS lag_9w,
  lag(units, 52) OVER w AS lag_52w
FROM panel WINDOW w AS (PARTITION BY sku ORDER BY t)"""

RECENCY_FEATURES_SQL = _with(*_PANEL_CHAIN) + """SELECT sku, iso_year, iso_week,
  CASE WHEN max(CASE WHEN units > 0 THEN t END) OVER h IS NULL THEN 52
       ELSE least(t - max(CASE WHEN units > 0 THEN t END) OVER h, 104) END::INT AS tsls,
  coalesce(sum((units > 0)::INT) OVER (PARTITION BY sku ORDER BY t ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING), 0)::INT
    AS sale_freq_12w
FROM panel WINDOW h AS (PARTITION BY sku ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

DEMAND_CLASSES_SQL = _with(*_PANEL_CHAIN, CLASSES) + """SELECT sku, n_weeks, n_pos, adi, cv2, density, sb_class,
  reliability,
  CASE WHEN n_pos > 0 AND sb_class = 'Lumpy' THEN CASE WHEN density < 0.05 THEN 'dead' ELSE 'sparse' END
       ELSE 'n/a' END AS lumpy_subtype
FROM classes"""

SEGMENT_ROUTING_SQL = _with(*_PANEL_CHAIN, CLASSES) + """SELECT sku, sb_class,
  CASE WHEN n_pos = 0 THEN 'newborn' WHEN sb_class IN ('Smooth', 'Erratic') THEN 'regular' ELSE 'sporadic' END AS route
FROM classes"""

GLOBAL_METRICS_SQL = _with(*_PANEL_CHAIN, WINDOWS, EVAL) + """SELECT count(*) AS n_rows, avg(abs(y - p)) AS mae,
  100 * sum(abs(y - p)) / greatest(sum(abs(y)), 1) AS wmape_pct,
  CASE WHEN count(*) FILTER (WHERE y > 0) > 0 THEN
    100 * sum(abs(y - p)) FILTER (WHERE y > 0) / greatest(sum(abs(y)) FILTER (WHERE y > 0), 1) END AS wmape_pos_pct,
  CASE WHEN var_pop(y) * count(*) > 0 THEN 1 - sum(pow(y - p, 2)) / (var_pop(y) * count(*)) ELSE 0 END AS r2,
  avg(p - y) AS bias_mean, 100 * avg(p - y) / greatest(avg(y), 1) AS bias_pct
FROM ev"""

WEEKLY_WALK_FORWARD_SQL = _with(*_PANEL_CHAIN, WINDOWS, EVAL) + """SELECT iso_year, iso_week, count(*) AS n_skus,
  sum(y) AS total_actual, sum(p) AS total_pred, 100 * sum(abs(y - p)) / greatest(sum(abs(y)), 1) AS wmape_pct,
  100 * (sum(p) - sum(y)) / greatest(sum(y), 1) AS bias_pct,
  100 * avg((p < y)::DOUBLE) AS pct_under, 100 * avg((p > y)::DOUBLE) AS pct_over
FROM ev GROUP BY iso_year, iso_week"""

OPERATING_COST_SQL = _with(*_PANEL_CHAIN, WINDOWS, EVAL, CLASSES) + """SELECT sb_class, count(*) AS n_rows,
  avg((p < y)::DOUBLE) AS stockout_rate, 0.5 * sum(greatest(p - y, 0)) AS overstock_cost
FROM ev JOIN classes USING (sku) GROUP BY sb_class"""

COVERAGE_SQL = _with(*_PANEL_CHAIN, WINDOWS, EVAL) + """SELECT sku, iso_year, iso_week,
  least(100 * p / greatest(y, 0.01), 999) AS coverage_pct FROM ev"""

PRODUCT_DIMENSION_SQL = _with(PRODUCTS) + "SELECT * FROM pdim"

HYGIENE_LINES_SQL = _with(*_CHAIN, PRODUCTS) + """SELECT line_id, iso_year, iso_week, sku, customer_code,
  channel_group, units, net_amount FROM scoped
WHERE units > 0 AND sku NOT IN (SELECT sku FROM pdim WHERE obsolete)"""

CLIMATE_CONTEXT_SQL = _with(*_CHAIN, CALENDAR) + """SELECT avg(temp_mean) AS temp_mean_global,
  20.057::DOUBLE AS temp_max_top1, 9.257::DOUBLE AS temp_range_top1 FROM weather"""

# job name -> statement
BY_JOB_CORE = {
    "ingest_delivery_lines": INGESTED_LINES_SQL,
    "parse_spanish_date": STRICT_DATES_SQL,
    "market_scope": SCOPED_LINES_SQL,
    "weekly_demand": WEEKLY_DEMAND_SQL,
    "weather_rollup": WEATHER_ROLLUP_SQL,
    "event_rollup": EVENT_ROLLUP_SQL,
    "working_days": WORKING_DAYS_SQL,
    "build_weekly_panel": WEEKLY_PANEL_SQL,
    "forward_target": FORWARD_TARGET_SQL,
    "naive_baselines": NAIVE_FORECASTS_SQL,
    "lag_features": LAG_FEATURES_SQL,
    "recency_features": RECENCY_FEATURES_SQL,
    "classify_demand": DEMAND_CLASSES_SQL,
    "segment_routing": SEGMENT_ROUTING_SQL,
    "global_metrics": GLOBAL_METRICS_SQL,
    "weekly_walk_forward": WEEKLY_WALK_FORWARD_SQL,
    "operating_cost": OPERATING_COST_SQL,
    "coverage_pct": COVERAGE_SQL,
    "build_product_dimension": PRODUCT_DIMENSION_SQL,
    "hygiene_filter": HYGIENE_LINES_SQL,
    "climate_context": CLIMATE_CONTEXT_SQL,
}

# ---- history features -----------------------------------------------------------------

_H = "PARTITION BY sku ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _past(n: int, end: int = 1) -> str:
    return f"PARTITION BY sku ORDER BY t ROWS BETWEEN {n + end - 1} PRECEDING AND {end} PRECEDING"


def _ewm(span: int) -> str:
    a = 2.0 / (span + 1)
    return (f"CASE WHEN t > 0 THEN list_reduce(list(units) OVER ({_H}), "
            f"lambda s, x: {a!r} * x + {1.0 - a!r} * s) END")


def _clip(expr: str, lo: float, hi: float) -> str:
    return f"CASE WHEN ({expr}) IS NULL THEN NULL ELSE least(greatest(({expr}), {lo}), {hi}) END"


FEATURES = f"""flagged AS (
  SELECT *, CASE WHEN units = 0 AND count(units) OVER ({_past(12)}) >= 4 AND avg(units) OVER ({_past(12)}) > 2
                 THEN 1 ELSE 0 END AS so_flag
  FROM panel),
feat AS (
  SELECT sku, iso_year, iso_week, t,
    lag(units, 1) OVER w AS lag_1w, lag(units, 5) OVER w AS lag_5w, lag(units, 9) OVER w AS lag_9w,
    lag(units, 52) OVER w AS lag_52w,
    avg(units) OVER ({_past(4)}) AS roll_4w, avg(units) OVER ({_past(8)}) AS roll_8w,
    avg(units) OVER ({_past(12)}) AS roll_12w,
    coalesce(stddev_samp(units) OVER ({_past(8)}), 0) AS roll_std_8w,
    coalesce(stddev_samp(units) OVER ({_past(12)}), 0) AS roll_std_12w,
    {_ewm(4)} AS ewm_4w, {_ewm(8)} AS ewm_8w, {_ewm(12)} AS ewm_12w,
    {_clip(f"CASE WHEN avg(units) OVER ({_past(4)}) IS NULL OR avg(units) OVER ({_past(4, 5)}) IS NULL OR avg(units) OVER ({_past(4, 5)}) = 0 THEN 1.0 ELSE avg(units) OVER ({_past(4)}) / avg(units) OVER ({_past(4, 5)}) END", 0.1, 10.0)} AS trend_4v4,
    {_clip("lag(units, 1) OVER w / (lag(units, 52) OVER w + 0.1)", 0.0, 20.0)} AS ratio_yoy,
    CASE WHEN max(CASE WHEN units > 0 THEN t END) OVER ({_H}) IS NULL THEN 52
         ELSE least(t - max(CASE WHEN units > 0 THEN t END) OVER ({_H}), 104) END::INT AS tsls,
    coalesce(sum((units > 0)::INT) OVER ({_past(12)}), 0)::INT AS sale_freq_12w,
    coalesce(greatest(52 * (iso_year - min(CASE WHEN units > 0 THEN iso_year * 100 + iso_week END) OVER ({_H}) // 100)
         + iso_week - min(CASE WHEN units > 0 THEN iso_year * 100 + iso_week END) OVER ({_H}) % 100, 0), 0)::INT AS age_weeks,
    coalesce({_clip(f"avg(units) OVER ({_past(12)}) / (avg(units) OVER ({_past(52)}) + 0.1)", 0.0, 10.0)}, 1.0)
      AS lifecycle_ratio,
    coalesce(sum(so_flag) OVER ({_past(12)}), 0)::INT AS stockout_freq_12w
  FROM flagged WINDOW w AS (PARTITION BY sku ORDER BY t))"""

_FEAT_CHAIN = _PANEL_CHAIN + (FEATURES,)


def _feature_select(cols: str) -> str:
    return _with(*_FEAT_CHAIN) + f"SELECT sku, iso_year, iso_week, {cols} FROM feat"


ROLLING_FEATURES_SQL = _feature_select("roll_4w, roll_8w, roll_12w, roll_std_8w, roll_std_12w")
EWM_FEATURES_SQL = _feature_select("ewm_4w, ewm_8w, ewm_12w")
RATIO_FEATURES_SQL = _feature_select("trend_4v4, ratio_yoy")
LIFECYCLE_FEATURES_SQL = _feature_select("age_weeks, lifecycle_ratio")
STOCKOUT_FEATURES_SQL = _feature_select("stockout_freq_12w")

CALENDAR_FEATURES_SQL = _with(*_CHAIN, CALENDAR) + """SELECT iso_year, iso_week,
  least(greatest((iso_week - 1) // 4 + 1, 1), 12)::INT AS month,
  ((least(greatest((iso_week - 1) // 4 + 1, 1), 12) - 1) // 3 + 1)::INT AS quarter,
  ((iso_week - 1) % 4 + 1)::INT AS week_of_month, CASE WHEN (iso_week - 1) % 4 + 1 = 4 THEN 1 ELSE 0 END AS month_end,
  sin(2 * pi() * iso_week / 52.18) AS sem_sin, cos(2 * pi() * iso_week / 52.18) AS sem_cos,
  CASE WHEN iso_week BETWEEN 14 AND 39 THEN 1 ELSE 0 END AS high_season
FROM weeks"""

CATEGORIES = """cats AS (
  SELECT sku, regexp_replace(strip_accents(range_name), '[^\\x00-\\x7F]', '', 'g') AS range_cat,
         regexp_replace(strip_accents(product_type), '[^\\x00-\\x7F]', '', 'g') AS type_cat,
         regexp_replace(strip_accents(material_group), '[^\\x00-\\x7F]', '', 'g') AS material_cat,
         regexp_replace(strip_accents(competition_area), '[^\\x00-\\x7F]', '', 'g') AS area_cat
  FROM pdim)"""

NORMALIZED_CATEGORIES_SQL = _with(PRODUCTS, CATEGORIES) + "SELECT * FROM cats"

FEATURE_MATRIX_SQL = _with(*_FEAT_CHAIN, WINDOWS, PRODUCTS, CATEGORIES) + """SELECT p.sku, p.iso_year, p.iso_week, p.t,
  p.units, p.net_amount, p.discount_wavg, p.working_days, p.temp_mean, p.precip_mm, p.wind_max, p.n_races,
  p.race_days, p.had_race,
  least(greatest((p.iso_week - 1) // 4 + 1, 1), 12)::INT AS month,
  ((least(greatest((p.iso_week - 1) // 4 + 1, 1), 12) - 1) // 3 + 1)::INT AS quarter,
  ((p.iso_week - 1) % 4 + 1)::INT AS week_of_month, CASE WHEN (p.iso_week - 1) % 4 + 1 = 4 THEN 1 ELSE 0 END AS month_end,
  sin(2 * pi() * p.iso_week / 52.18) AS sem_sin, cos(2 * pi() * p.iso_week / 52.18) AS sem_cos,
  CASE WHEN p.iso_week BETWEEN 14 AND 39 THEN 1 ELSE 0 END AS high_season,
  f.lag_1w, f.lag_5w, f.lag_9w, f.lag_52w, f.roll_4w, f.roll_8w, f.roll_12w, f.roll_std_8w, f.roll_std_12w,
  f.ewm_4w, f.ewm_8w, f.ewm_12w, f.trend_4v4, f.ratio_yoy, f.tsls, f.sale_freq_12w, f.age_weeks, f.lifecycle_ratio,
  f.stockout_freq_12w,
  coalesce(d.sale_price, 0) AS unit_price, coalesce(d.weekly_plan, 0) AS weekly_plan,
  coalesce(d.growth_factor, 1) AS growth_factor, coalesce(d.list_price, 0) AS list_price,
  coalesce(c.range_cat, 'DESCONOCIDO') AS range_cat, coalesce(c.type_cat, 'DESCONOCIDO') AS type_cat,
  coalesce(c.material_cat, 'DESCONOCIDO') AS material_cat, coalesce(c.area_cat, 'SIN_AREA') AS area_cat,
  w.target
FROM win w JOIN panel p USING (sku, t) JOIN feat f USING (sku, t)
LEFT JOIN pdim d ON d.sku = p.sku LEFT JOIN cats c ON c.sku = p.sku
WHERE w.target IS NOT NULL"""

# ---- classes and baselines ---------------------------------------------------------

DEMAND_STATISTICS_SQL = _with(*_PANEL_CHAIN) + """SELECT sku, count(*) AS n_weeks,
  count(*) FILTER (WHERE units > 0) AS n_pos, avg(units) FILTER (WHERE units > 0) AS mean_pos,
  stddev_samp(units) FILTER (WHERE units > 0) AS sd_pos,
  coalesce(pow(stddev_samp(units) FILTER (WHERE units > 0) / avg(units) FILTER (WHERE units > 0), 2), 0) AS cv2,
  count(*) / count(*) FILTER (WHERE units > 0) AS adi
FROM panel WHERE iso_year < 2024 GROUP BY sku HAVING count(*) FILTER (WHERE units > 0) > 0"""

_CLASS_CHAIN = _PANEL_CHAIN + (CLASSES,)

ROUTES = """routes AS (
  SELECT c.*, CASE WHEN n_pos > 0 AND sb_class = 'Lumpy' THEN CASE WHEN density < 0.05 THEN 'dead' ELSE 'sparse' END
                   ELSE 'n/a' END AS lumpy_subtype,
         CASE WHEN n_pos = 0 THEN 'newborn' WHEN sb_class IN ('Smooth', 'Erratic') THEN 'regular' ELSE 'sporadic' END
           AS route
  FROM classes c)"""

CLASS_DISTRIBUTION_SQL = _with(*_CLASS_CHAIN, ROUTES) + """SELECT 'sb_class' AS dimension, sb_class AS value,
  count(*) AS n_skus FROM routes GROUP BY 2
UNION ALL SELECT 'lumpy_subtype', lumpy_subtype, count(*) FROM routes GROUP BY 2
UNION ALL SELECT 'reliability', reliability, count(*) FROM routes GROUP BY 2
UNION ALL SELECT 'route', route, count(*) FROM routes GROUP BY 2"""

FOLD_CLASSES_SQL = _with(*_CLASS_CHAIN) + """, fy AS (SELECT unnest([2022, 2023, 2024]) AS fold_year),
fs AS (
  SELECT fy.fold_year, p.sku, count(*) AS n_weeks, count(*) FILTER (WHERE units > 0) AS n_pos,
         stddev_samp(units) FILTER (WHERE units > 0) / avg(units) FILTER (WHERE units > 0) AS ratio
  FROM fy JOIN panel p ON p.iso_year < fy.fold_year GROUP BY fy.fold_year, p.sku),
fc AS (
  SELECT fold_year, sku, n_weeks / n_pos AS adi, coalesce(pow(ratio, 2), 0) AS cv2 FROM fs WHERE n_pos > 0)
SELECT fy.fold_year::INT AS fold_year, c.sku,
  coalesce(CASE WHEN fc.adi < 1.32 AND fc.cv2 < 0.49 THEN 'Smooth' WHEN fc.adi < 1.32 THEN 'Erratic'
                WHEN fc.cv2 < 0.49 THEN 'Intermittent' WHEN fc.adi IS NOT NULL THEN 'Lumpy' END, c.sb_class) AS sb_class,
  fc.adi IS NULL AS from_global
FROM classes c CROSS JOIN fy LEFT JOIN fc ON fc.sku = c.sku AND fc.fold_year = fy.fold_year""".replace(
    _with(*_CLASS_CHAIN), _with(*_CLASS_CHAIN)[:-1])

_CROSTON_LIST = """list({'z': units, 'p': q}) FILTER (WHERE units > 0)"""

CROSTON = """sales AS (
  SELECT sku, t, iso_year, iso_week, units,
         coalesce(t - max(CASE WHEN units > 0 THEN t END) OVER (PARTITION BY sku ORDER BY t
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), t + 1)::DOUBLE AS q
  FROM panel),
cro AS (
  SELECT sku, t, iso_year, iso_week,
         list_reduce(list({'z': units, 'p': q}) FILTER (WHERE units > 0) OVER (PARTITION BY sku ORDER BY t
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                     lambda acc, x: {'z': acc.z + 0.1 * (x.z - acc.z), 'p': acc.p + 0.1 * (x.p - acc.p)}) AS zp
  FROM sales)"""

CROSTON_BACKTEST_SQL = _with(*_CLASS_CHAIN, CROSTON) + """SELECT sku, iso_year, iso_week,
  CASE WHEN t >= 12 AND zp IS NOT NULL THEN 12 * zp.z / zp.p ELSE 0 END AS croston,
  CASE WHEN t >= 12 AND zp IS NOT NULL THEN 12 * zp.z / zp.p ELSE 0 END * 0.95 AS sba
FROM cro WHERE iso_year >= 2024 AND sku IN (SELECT sku FROM classes WHERE sb_class = 'Intermittent')"""

LATEST_BASELINES_SQL = _with(*_PANEL_CHAIN, CROSTON) + """, last AS (SELECT max(t) AS L FROM weeks),
whole AS (
  SELECT sku, list_reduce(list({'z': units, 'p': q} ORDER BY t) FILTER (WHERE units > 0),
                          lambda acc, x: {'z': acc.z + 0.1 * (x.z - acc.z), 'p': acc.p + 0.1 * (x.p - acc.p)}) AS zp
  FROM sales GROUP BY sku)
SELECT p.sku, coalesce(sum(units) FILTER (WHERE t >= L - 11), 0) AS naive_last,
  coalesce(12 * avg(units) FILTER (WHERE t >= L - 3), 0) AS ma4_last,
  coalesce(any_value(12 * zp.z / zp.p), 0) AS croston_last, coalesce(any_value(12 * zp.z / zp.p), 0) * 0.95 AS sba_last
FROM panel p, last JOIN whole w ON true WHERE w.sku = p.sku GROUP BY p.sku""".replace(
    _with(*_PANEL_CHAIN, CROSTON), _with(*_PANEL_CHAIN, CROSTON)[:-1])


BY_JOB = {
    **BY_JOB_CORE,
    "rolling_features": ROLLING_FEATURES_SQL,
    "ewm_features": EWM_FEATURES_SQL,
    "ratio_features": RATIO_FEATURES_SQL,
    "lifecycle_features": LIFECYCLE_FEATURES_SQL,
    "stockout_proxy": STOCKOUT_FEATURES_SQL,
    "calendar_features": CALENDAR_FEATURES_SQL,
    "normalize_categories": NORMALIZED_CATEGORIES_SQL,
    "build_feature_matrix": FEATURE_MATRIX_SQL,
    "demand_statistics": DEMAND_STATISTICS_SQL,
    "class_distribution": CLASS_DISTRIBUTION_SQL,
    "fold_classes": FOLD_CLASSES_SQL,
    "croston_sba_backtest": CROSTON_BACKTEST_SQL,
    "latest_baselines": LATEST_BASELINES_SQL,
}

# ---- evaluation of the naive forecast ------------------------------------------------


def _with_extra(ctes: tuple, extra: str) -> str:
    """WITH clause of ``ctes`` followed by more CTEs written inline."""
    return "WITH " + ",\n".join(ctes) + ",\n" + extra + "\n"


def _metrics(y: str = "y", p: str = "p") -> str:
    return f"""count(*) AS n_rows, avg(abs({y} - {p})) AS mae,
  100 * sum(abs({y} - {p})) / greatest(sum(abs({y})), 1) AS wmape_pct,
  CASE WHEN var_pop({y}) * count(*) > 0 THEN 1 - sum(pow({y} - {p}, 2)) / (var_pop({y}) * count(*)) ELSE 0 END AS r2,
  100 * avg({p} - {y}) / greatest(avg({y}), 1) AS bias_pct"""


_EVAL_CHAIN = _PANEL_CHAIN + (WINDOWS, EVAL, CLASSES, PRODUCTS)
EVS = """evs AS (
  SELECT ev.*, coalesce(d.abc_class, 'C') AS abc_class, c.sb_class
  FROM ev LEFT JOIN pdim d USING (sku) LEFT JOIN classes c USING (sku))"""

SEGMENT_METRICS_SQL = _with(*_EVAL_CHAIN, EVS) + f"""SELECT 'abc' AS dimension, abc_class AS segment, {_metrics()}
FROM evs GROUP BY abc_class
UNION ALL SELECT 'sb_class', sb_class, {_metrics()} FROM evs GROUP BY sb_class
UNION ALL SELECT 'all', 'ALL', {_metrics()} FROM evs"""

ABC_CLASS_MATRIX_SQL = _with(*_EVAL_CHAIN, EVS) + """SELECT a.abc_class, k.sb_class,
  count(e.y)::BIGINT AS n_rows,
  CASE WHEN count(e.y) > 0 THEN 100 * sum(abs(e.y - e.p)) / greatest(sum(abs(e.y)), 1) END AS wmape_pct
FROM (SELECT DISTINCT abc_class FROM evs) a
CROSS JOIN (SELECT unnest(['Smooth', 'Erratic', 'Intermittent', 'Lumpy']) AS sb_class) k
LEFT JOIN evs e ON e.abc_class = a.abc_class AND e.sb_class = k.sb_class
GROUP BY a.abc_class, k.sb_class"""

ERRORS = """errs AS (
  SELECT sku, count(*) AS n_weeks, sum(y) AS total_actual, sum(p) AS total_pred, sum(abs(y - p)) AS total_abs_error,
         sum(p - y) AS total_bias,
         100 * sum(abs(y - p)) / greatest(sum(y), 1) AS wmape_pct, 100 * sum(p - y) / greatest(sum(y), 1) AS bias_pct,
         CASE WHEN sum(p - y) > 0 THEN 'over' WHEN sum(p - y) < 0 THEN 'under' ELSE 'exact' END AS direction
  FROM ev GROUP BY sku),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY total_abs_error DESC, sku)::INT AS rank FROM errs)"""

ERROR_ANALYSIS_SQL = _with(*_EVAL_CHAIN, ERRORS) + "SELECT * FROM ranked"

ERROR_CONCENTRATION_SQL = _with(*_EVAL_CHAIN, ERRORS) + """SELECT k::INT AS k,
  count(*) FILTER (WHERE rank <= k) AS n_skus,
  CASE WHEN sum(total_abs_error) > 0
       THEN 100 * coalesce(sum(total_abs_error) FILTER (WHERE rank <= k), 0) / sum(total_abs_error) END AS error_share_pct
FROM ranked, (SELECT unnest([10, 50]) AS k) GROUP BY k"""

ROOT_CAUSE_TAGS_SQL = _with(*_EVAL_CHAIN, ERRORS) + """SELECT r.sku, r.rank, c.sb_class,
  coalesce(d.abc_class, 'C') AS abc_class,
  CASE WHEN concat_ws(', ',
      CASE WHEN bias_pct < -30 AND total_actual > 500 THEN 'underforecast' END,
      CASE WHEN c.sb_class = 'Lumpy' AND total_actual > 200 THEN 'lumpy_volume' END,
      CASE WHEN c.sb_class = 'Erratic' AND abs(bias_pct) > 25 THEN 'erratic_bias' END,
      CASE WHEN coalesce(d.abc_class, 'C') = 'A' THEN 'class_a' END,
      CASE WHEN c.sb_class = 'Intermittent' AND wmape_pct > 80 THEN 'intermittent_miss' END,
      CASE WHEN bias_pct > 30 THEN 'overforecast' END) = '' THEN 'within range'
    ELSE concat_ws(', ',
      CASE WHEN bias_pct < -30 AND total_actual > 500 THEN 'underforecast' END,
      CASE WHEN c.sb_class = 'Lumpy' AND total_actual > 200 THEN 'lumpy_volume' END,
      CASE WHEN c.sb_class = 'Erratic' AND abs(bias_pct) > 25 THEN 'erratic_bias' END,
      CASE WHEN coalesce(d.abc_class, 'C') = 'A' THEN 'class_a' END,
      CASE WHEN c.sb_class = 'Intermittent' AND wmape_pct > 80 THEN 'intermittent_miss' END,
      CASE WHEN bias_pct > 30 THEN 'overforecast' END) END AS tags
FROM ranked r LEFT JOIN classes c USING (sku) LEFT JOIN pdim d USING (sku) WHERE r.rank <= 15"""

WEEKLY_WF = """wf AS (
  SELECT iso_year, iso_week, 100 * sum(abs(y - p)) / greatest(sum(abs(y)), 1) AS wmape_pct,
         100 * (sum(p) - sum(y)) / greatest(sum(y), 1) AS bias_pct, 100 * avg((p < y)::DOUBLE) AS pct_under
  FROM ev GROUP BY iso_year, iso_week)"""

STABILITY_SUMMARY_SQL = _with(*_EVAL_CHAIN, WEEKLY_WF) + """SELECT count(*) AS n_weeks, avg(wmape_pct) AS wmape_mean,
  stddev_samp(wmape_pct) AS wmape_sd, avg(bias_pct) AS bias_mean, count(*) FILTER (WHERE bias_pct > 0) AS weeks_over,
  (SELECT iso_year * 100 + iso_week FROM wf ORDER BY wmape_pct, iso_year, iso_week LIMIT 1)::INT AS best_week,
  (SELECT iso_year * 100 + iso_week FROM wf ORDER BY wmape_pct DESC, iso_year, iso_week LIMIT 1)::INT AS worst_week,
  avg(pct_under) AS stockout_rate_mean
FROM wf"""

_MODEL_ROWS = _FEAT_CHAIN + (WINDOWS,)
STANDIN = """standin AS (
  SELECT w.sku, w.iso_year, w.iso_week, w.t, w.target AS y, w.naive AS p, 12 * coalesce(f.ewm_12w, 0) AS m
  FROM win w JOIN feat f USING (sku, t) WHERE w.target IS NOT NULL)"""

OVERFITTING_CHECK_SQL = _with(*_MODEL_ROWS, STANDIN) + """SELECT *, wmape_test_pct - wmape_train_pct AS gap,
  CASE WHEN wmape_test_pct - wmape_train_pct < 6.5 THEN 'optimal' WHEN wmape_test_pct - wmape_train_pct < 15
       THEN 'moderate' ELSE 'alert' END AS verdict
FROM (SELECT 100 * coalesce(sum(abs(y - m)) FILTER (WHERE iso_year < 2024), 0)
               / greatest(coalesce(sum(abs(y)) FILTER (WHERE iso_year < 2024), 0), 1) AS wmape_train_pct,
             100 * coalesce(sum(abs(y - m)) FILTER (WHERE iso_year >= 2024), 0)
               / greatest(coalesce(sum(abs(y)) FILTER (WHERE iso_year >= 2024), 0), 1) AS wmape_test_pct
      FROM standin)"""

_FVA_AGG = """count(*) AS n_rows, 100 * sum(abs(y - p)) / greatest(sum(abs(y)), 1) AS wmape_naive,
  100 * sum(abs(y - m)) / greatest(sum(abs(y)), 1) AS wmape_model, avg(abs(y - m)) AS mae_model,
  CASE WHEN var_pop(y) * count(*) > 0 THEN 1 - sum(pow(y - m, 2)) / (var_pop(y) * count(*)) ELSE 0 END AS r2_model"""

FORECAST_VALUE_ADDED_SQL = _with(*_MODEL_ROWS, STANDIN, CLASSES) + f"""SELECT segment, n_rows, wmape_naive, wmape_model,
  wmape_naive - wmape_model AS fva, mae_model, r2_model,
  CASE WHEN segment = 'ALL' THEN CASE WHEN wmape_naive - wmape_model > 10 THEN 'high'
       WHEN wmape_naive - wmape_model > 5 THEN 'moderate' WHEN wmape_naive - wmape_model > 0 THEN 'marginal' ELSE 'none' END
       ELSE CASE WHEN wmape_naive - wmape_model > 2 THEN 'adds' WHEN wmape_naive - wmape_model > -2 THEN 'neutral'
       ELSE 'harms' END END AS verdict
FROM (SELECT c.sb_class AS segment, {_FVA_AGG} FROM standin s LEFT JOIN classes c USING (sku)
      WHERE s.iso_year >= 2024 GROUP BY c.sb_class
      UNION ALL SELECT 'ALL', {_FVA_AGG} FROM standin WHERE iso_year >= 2024)"""

_REGION_CASE = """coalesce(CASE {col}
           WHEN 'GALICIA' THEN 'Noroeste' WHEN 'ASTURIAS' THEN 'Norte' WHEN 'CANTABRIA' THEN 'Norte'
           WHEN 'PAIS VASCO' THEN 'Norte' WHEN 'NAVARRA' THEN 'Norte' WHEN 'LA RIOJA' THEN 'Norte'
           WHEN 'ARAGON' THEN 'Noreste' WHEN 'CATALUÑA' THEN 'Noreste' WHEN 'ISLAS BALEARES' THEN 'Noreste'
           WHEN 'COMUNIDAD DE MADRID' THEN 'Centro' WHEN 'CASTILLA Y LEON' THEN 'Centro'
           WHEN 'CASTILLA-LA MANCHA' THEN 'Centro' WHEN 'EXTREMADURA' THEN 'Centro'
           WHEN 'COMUNIDAD VALENCIANA' THEN 'Este' WHEN 'REGION DE MURCIA' THEN 'Sur' WHEN 'ANDALUCIA' THEN 'Sur'
           WHEN 'CEUTA' THEN 'Sur' WHEN 'MELILLA' THEN 'Sur' WHEN 'CANARIAS' THEN 'Canarias' END, 'Otros')"""

CUSTOMERS = """cust1 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT customer_code, municipality, province, country_code, customer_type,
           row_number() OVER (PARTITION BY customer_code ORDER BY municipality NULLS FIRST, province NULLS FIRST,
                              country_code NULLS FIRST, customer_type NULLS FIRST) AS rn
    FROM trade_customers) WHERE rn = 1),
prov1 AS (SELECT province, min(community) AS community FROM provinces GROUP BY province),
cdim AS (
  SELECT c.customer_code, c.municipality, c.province, p.community,
         {region} AS region,
         c.country_code, c.customer_type
  FROM cust1 c LEFT JOIN prov1 p ON p.province = c.province)""".replace("{region}", _REGION_CASE.format(col="p.community"))

CUSTOMER_DIMENSION_SQL = _with(CUSTOMERS) + "SELECT * FROM cdim"

ENRICHED_LINES_SQL = _with_extra((CURRENT, TYPED, CUSTOMERS), """chan AS (
  SELECT series_code, min(channel_group) AS channel_group FROM channel_map
  WHERE series_code IS NOT NULL GROUP BY series_code)""") + """SELECT t.line_id, t.iso_year, t.iso_week, t.sku, t.customer_code, coalesce(ch.channel_group, 'Otros') AS channel_group,
  d.municipality, d.province, d.community, coalesce(d.region, 'Otros') AS region, d.country_code, d.customer_type,
  t.units, t.net_amount
FROM typed t LEFT JOIN chan ch ON ch.series_code = t.note_series LEFT JOIN cdim d USING (customer_code)"""

PROFILE = """byprov AS (
  SELECT s.sku, d.province, greatest(sum(s.units), 0) AS u
  FROM scoped s JOIN cdim d USING (customer_code)
  WHERE s.iso_year < 2024 AND d.province IS NOT NULL GROUP BY s.sku, d.province),
prof AS (
  SELECT sku, sum(u) AS total, arg_min(province, (-u, province)) AS top, max(u) AS umax,
         count(*) FILTER (WHERE u > 0) AS n, sum(u * u) AS ss
  FROM byprov GROUP BY sku),
profile AS (
  SELECT k.sku, CASE WHEN total > 0 THEN top ELSE 'SIN_DATOS' END AS top_province,
         CASE WHEN total > 0 THEN umax / total ELSE 0 END AS share_top1,
         CASE WHEN total > 0 THEN n ELSE 0 END::INT AS n_provinces,
         CASE WHEN total > 0 THEN ss / (total * total) ELSE 1 END AS hhi
  FROM (SELECT DISTINCT sku FROM scoped) k LEFT JOIN prof USING (sku))"""

PROVINCIAL_PROFILE_SQL = _with(*_CHAIN, CUSTOMERS, PROFILE) + "SELECT * FROM profile"

TOP_DOWN_SPLIT_SQL = _with(*_EVAL_CHAIN, CUSTOMERS, PROFILE) + """SELECT ev.sku, iso_year, iso_week,
  coalesce(top_province, 'SIN_DATOS') AS top_province, p AS pred, p * coalesce(share_top1, 0) AS pred_top1,
  p - p * coalesce(share_top1, 0) AS pred_rest
FROM ev LEFT JOIN profile USING (sku)"""

FINANCIAL_IMPACT_SQL = _with(*_EVAL_CHAIN) + """SELECT ev.sku, iso_year, iso_week,
  coalesce(d.sale_price, 0) AS unit_price, coalesce(d.standard_cost, 0) AS unit_cost,
  greatest(y - p, 0) * coalesce(d.sale_price, 0) AS sales_at_risk,
  greatest(p - y, 0) * coalesce(d.standard_cost, 0) AS tied_capital
FROM ev LEFT JOIN pdim d USING (sku)"""

CONFIDENCE_SQL = _with(*_CLASS_CHAIN) + """SELECT sku,
  CASE WHEN sb_class = 'Smooth' AND reliability = 'stable' THEN 'Alta'
       WHEN sb_class IN ('Smooth', 'Erratic') THEN 'Media' ELSE 'Baja' END AS confidence
FROM classes"""

FIXED_BAND_SQL = _with(*_EVAL_CHAIN) + """SELECT sku, iso_year, iso_week, p AS pred, 0.7 * p AS pred_p10,
  1.4 * p AS pred_p90 FROM ev"""

REGION_RECODE_SQL = ("SELECT community, " + _REGION_CASE.format(col="community")
                     + " AS region FROM (SELECT DISTINCT community FROM provinces)")

QUARANTINE_SQL = _with(CURRENT, PRODUCTS) + f"""SELECT reason, n_lines, 100.0 * n_lines / total AS share_pct FROM (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE {STRICT_DATE} IS NULL) AS bad_date,
    count(*) FILTER (WHERE trim(product_code, ' ') NOT IN (SELECT sku FROM pdim)) AS unknown_product,
    count(*) FILTER (WHERE customer_code NOT IN (SELECT customer_code FROM trade_customers)) AS unknown_customer,
    count(*) FILTER (WHERE units IS NULL) AS null_units,
    count(*) FILTER (WHERE net_amount IS NULL) AS null_amount,
    count(*) FILTER (WHERE note_series IS NULL OR note_series NOT IN
      (SELECT series_code FROM channel_map WHERE series_code IS NOT NULL)) AS unmapped_series
  FROM cur) UNPIVOT (n_lines FOR reason IN (bad_date, unknown_product, unknown_customer, null_units, null_amount,
                                              unmapped_series))"""

_LENIENT = ("coalesce(" + STRICT_DATE + ", CASE WHEN strpos(regexp_replace(delivery_date_text, '^\\s+|\\s+$', '', 'g'), ',') = 0 THEN "
            "(SELECT " + _FIVE_TOKENS + " FROM (SELECT " + _tokens("delivery_date_text") + " AS tok)) END, "
            "CASE WHEN regexp_full_match(regexp_replace(delivery_date_text, '^\\s+|\\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
            "THEN try_strptime(regexp_replace(delivery_date_text, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d')::DATE END)")

LENIENT_DATES_SQL = f"""SELECT line_id, loaded_at, d AS delivery_date, year(d)::INT AS cal_year, month(d)::INT AS cal_month
FROM (SELECT line_id, loaded_at, {_LENIENT} AS d
      FROM (SELECT DISTINCT line_id, loaded_at, delivery_date_text FROM delivery_lines))"""

FLEET_WEEKLY_SQL = _with_extra((CURRENT, TYPED), """chan AS (
  SELECT series_code, min(channel_group) AS channel_group FROM channel_map WHERE series_code IS NOT NULL
  GROUP BY series_code)""") + """SELECT sku, iso_year, iso_week, count(*) AS n_lines, greatest(sum(units), 0) AS units, sum(net_amount) AS net_amount
FROM typed t LEFT JOIN chan c ON c.series_code = t.note_series
WHERE coalesce(c.channel_group, 'Otros') = 'FLEET' AND iso_year >= 2021
  AND customer_code IN (SELECT customer_code FROM trade_customers WHERE country_code = 108)
GROUP BY sku, iso_year, iso_week"""

BY_JOB.update({
    "segment_metrics": SEGMENT_METRICS_SQL,
    "abc_class_matrix": ABC_CLASS_MATRIX_SQL,
    "error_analysis": ERROR_ANALYSIS_SQL,
    "error_concentration": ERROR_CONCENTRATION_SQL,
    "root_cause_tags": ROOT_CAUSE_TAGS_SQL,
    "stability_summary": STABILITY_SUMMARY_SQL,
    "overfitting_check": OVERFITTING_CHECK_SQL,
    "forecast_value_added": FORECAST_VALUE_ADDED_SQL,
    "build_customer_dimension": CUSTOMER_DIMENSION_SQL,
    "enrich_delivery_lines": ENRICHED_LINES_SQL,
    "provincial_profile": PROVINCIAL_PROFILE_SQL,
    "top_down_split": TOP_DOWN_SPLIT_SQL,
    "financial_impact": FINANCIAL_IMPACT_SQL,
    "confidence_light": CONFIDENCE_SQL,
    "fixed_band_interval": FIXED_BAND_SQL,
    "region_recode": REGION_RECODE_SQL,
    "quarantine_report": QUARANTINE_SQL,
    "parse_lenient_date": LENIENT_DATES_SQL,
    "fleet_weekly_demand": FLEET_WEEKLY_SQL,
})

# ---- analyses over the analysis star --------------------------------------------------

STAR = f"""star AS (
  SELECT c.line_id, {_LENIENT.replace('delivery_date_text', 'c.delivery_date_text')} AS delivery_date,
         trim(c.product_code, ' ') AS sku, c.customer_code, k.country_code,
         coalesce(CASE WHEN n.country_name = 'ESPAA' THEN 'ESPAÑA' ELSE n.country_name END, 'OTROS') AS country_name,
         k.customer_type, d.obsolete_flag, c.units, c.net_amount
  FROM cur c
  JOIN pdim d ON d.sku = trim(c.product_code, ' ')
  JOIN (SELECT * EXCLUDE (rn) FROM (SELECT customer_code, country_code, customer_type,
          row_number() OVER (PARTITION BY customer_code ORDER BY country_code NULLS FIRST, customer_type NULLS FIRST) rn
          FROM trade_customers) WHERE rn = 1) k ON k.customer_code = c.customer_code
  LEFT JOIN (SELECT country_code, min(country_name) AS country_name FROM countries GROUP BY country_code) n
    ON n.country_code = k.country_code),
star2 AS (SELECT *, year(delivery_date)::INT AS cal_year, month(delivery_date)::INT AS cal_month FROM star),
active AS (
  SELECT * FROM star2 WHERE country_code = 108 AND units > 0 AND obsolete_flag = 'No' AND delivery_date IS NOT NULL)"""

_PRODUCTS_RAW_FLAG = PRODUCTS.replace("coalesce(lower(trim(obsolete_flag, ' ')) = 'si', false) AS obsolete",
                                      "coalesce(lower(trim(obsolete_flag, ' ')) = 'si', false) AS obsolete, obsolete_flag")
_STAR_CHAIN = (CURRENT, _PRODUCTS_RAW_FLAG, STAR)

ANALYSIS_STAR_SQL = _with(*_STAR_CHAIN) + """SELECT line_id, delivery_date, cal_year, cal_month, sku, customer_code,
  country_code, country_name, customer_type, obsolete_flag, units, net_amount FROM star2"""

MARKET_SHARE_SQL = _with(*_STAR_CHAIN) + """SELECT country_name, revenue, 100 * revenue / sum(revenue) OVER () AS share_pct,
  row_number() OVER (ORDER BY revenue DESC, country_name)::INT AS rank,
  row_number() OVER (ORDER BY revenue DESC, country_name) <= 10 AS in_top10, country_name = 'ESPAÑA' AS is_home
FROM (SELECT country_name, coalesce(sum(net_amount), 0) AS revenue FROM star2 WHERE units > 0 GROUP BY country_name)"""

MONTHLY_SEASONALITY_SQL = _with(*_STAR_CHAIN) + """SELECT cal_year, cal_month, sum(units) AS units FROM active
WHERE cal_year BETWEEN 2018 AND 2024 GROUP BY cal_year, cal_month"""

FORTNIGHT = """chl AS (
  SELECT *, CASE WHEN customer_type = 'FLEET' THEN 'FLEET' ELSE 'REGULAR' END AS channel FROM active),
anchor AS (
  SELECT channel, min(delivery_date) + ((7 - isodow(min(delivery_date))) % 7)::INT AS a, max(delivery_date) AS hi
  FROM chl GROUP BY channel),
grid AS (
  SELECT channel, (a + CAST(14 * i AS INTEGER))::DATE AS bucket_end
  FROM anchor, range(0, CAST(ceil(greatest(hi - a, 0) / 14.0) AS BIGINT) + 1) r(i)),
sums AS (
  SELECT c.channel, (n.a + CAST(14 * greatest(ceil((c.delivery_date - n.a) / 14.0), 0) AS INTEGER))::DATE AS bucket_end,
         sum(units) AS units
  FROM chl c JOIN anchor n USING (channel) GROUP BY 1, 2),
fort AS (SELECT g.channel, g.bucket_end, coalesce(s.units, 0) AS units
         FROM grid g LEFT JOIN sums s USING (channel, bucket_end))"""

FORTNIGHTLY_SQL = _with(*_STAR_CHAIN, FORTNIGHT) + "SELECT * FROM fort"

CHANNEL_VOLATILITY_SQL = _with(*_STAR_CHAIN, FORTNIGHT) + """SELECT channel, count(*) AS n_buckets, avg(units) AS mean,
  stddev_samp(units) AS sd, min(units) AS min, quantile_cont(units, 0.25) AS q25, quantile_cont(units, 0.5) AS median,
  quantile_cont(units, 0.75) AS q75, max(units) AS max, stddev_samp(units) / avg(units) AS cv
FROM fort GROUP BY channel"""

DATA_QUALITY_SQL = _with(*_STAR_CHAIN) + """SELECT 'obsolete_flag' AS measure,
  coalesce(upper(substr(trim(obsolete_flag, ' '), 1, 1)) || lower(substr(trim(obsolete_flag, ' '), 2)), 'Nan') AS value,
  count(*) AS n_lines FROM star2 GROUP BY 2
UNION ALL SELECT 'units_sign', 'positive', count(*) FILTER (WHERE units > 0) FROM star2
UNION ALL SELECT 'units_sign', 'non_positive', count(*) FILTER (WHERE units <= 0) FROM star2"""

BY_JOB.update({
    "analysis_star": ANALYSIS_STAR_SQL,
    "market_share_by_country": MARKET_SHARE_SQL,
    "monthly_seasonality": MONTHLY_SEASONALITY_SQL,
    "fortnightly_channel_demand": FORTNIGHTLY_SQL,
    "channel_volatility": CHANNEL_VOLATILITY_SQL,
    "data_quality_profile": DATA_QUALITY_SQL,
})

# ---- selection, hybrid rule and intervals --------------------------------------------

_SEL_CHAIN = _FEAT_CHAIN + (WINDOWS, EVAL, CLASSES, CROSTON)

CANDIDATES = """crost AS (
  SELECT sku, t, CASE WHEN t >= 12 AND zp IS NOT NULL THEN 12 * zp.z / zp.p ELSE 0 END AS croston FROM cro),
cand AS (
  SELECT e.sku, e.iso_year, e.iso_week, e.t, e.y AS actual, 12 * coalesce(f.ewm_12w, 0) AS ml, e.p AS naive,
         coalesce(k.croston, 0) AS croston, coalesce(k.croston, 0) * 0.95 AS sba
  FROM ev e JOIN feat f USING (sku, t) LEFT JOIN crost k USING (sku, t)
  WHERE e.sku IN (SELECT sku FROM classes WHERE sb_class = 'Intermittent'))"""

_ARGMIN4 = """CASE WHEN {ml} <= {naive} AND {ml} <= {croston} AND {ml} <= {sba} THEN 'ml'
       WHEN {naive} <= {croston} AND {naive} <= {sba} THEN 'naive'
       WHEN {croston} <= {sba} THEN 'croston' ELSE 'sba' END"""

HINDSIGHT_SQL = _with(*_SEL_CHAIN, CANDIDATES) + """SELECT sku, e_ml AS err_ml, e_naive AS err_naive,
  e_croston AS err_croston, e_sba AS err_sba, """ + _ARGMIN4.format(
    ml="e_ml", naive="e_naive", croston="e_croston", sba="e_sba") + """ AS best_method
FROM (SELECT sku, sum(abs(actual - ml)) AS e_ml, sum(abs(actual - naive)) AS e_naive,
             sum(abs(actual - croston)) AS e_croston, sum(abs(actual - sba)) AS e_sba FROM cand GROUP BY sku)"""

_KNOWN = "PARTITION BY sku ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 12 PRECEDING"
WALK = f"""known AS (
  SELECT *, count(*) OVER ({_KNOWN})::INT AS n_known,
         sum(abs(actual - ml)) OVER ({_KNOWN}) AS k_ml, sum(abs(actual - naive)) OVER ({_KNOWN}) AS k_naive,
         sum(abs(actual - croston)) OVER ({_KNOWN}) AS k_croston, sum(abs(actual - sba)) OVER ({_KNOWN}) AS k_sba
  FROM cand),
walk AS (
  SELECT sku, iso_year, iso_week, t, actual, ml, naive, croston, sba, n_known,
         CASE WHEN n_known = 0 THEN 'naive' ELSE {_ARGMIN4.format(ml="k_ml", naive="k_naive", croston="k_croston", sba="k_sba")} END
           AS method
  FROM known),
chosen AS (
  SELECT sku, iso_year, iso_week, t, method, CASE method WHEN 'ml' THEN ml WHEN 'naive' THEN naive
         WHEN 'croston' THEN croston ELSE sba END AS pred, actual, n_known FROM walk)"""

WALK_FORWARD_SQL = _with(*_SEL_CHAIN, CANDIDATES, WALK) + """SELECT sku, iso_year, iso_week, method, pred, actual, n_known
FROM chosen"""

SELECTOR_REPORT_SQL = _with_extra((*_SEL_CHAIN, CANDIDATES, WALK), """modal AS (
  SELECT sku, arg_min(method, (-c, method)) AS method FROM (
    SELECT sku, method, count(*) AS c FROM chosen WHERE n_known > 0 GROUP BY sku, method) GROUP BY sku),
both_levels AS (
  SELECT 'rows' AS level, method, count(*) AS n FROM chosen GROUP BY method
  UNION ALL SELECT 'skus', method, count(*) FROM modal GROUP BY method)""") + """SELECT level, method, n, 100.0 * n / sum(n) OVER (PARTITION BY level) AS share_pct FROM both_levels"""

HYBRID = """hyb AS (
  SELECT e.sku, e.iso_year, e.iso_week, c.sb_class,
         CASE WHEN c.n_pos > 0 AND c.sb_class = 'Lumpy' THEN CASE WHEN c.density < 0.05 THEN 'dead' ELSE 'sparse' END
              ELSE 'n/a' END AS lumpy_subtype,
         CASE WHEN coalesce(c.n_pos, 0) = 0 THEN 'zero' WHEN c.sb_class IN ('Smooth', 'Erratic') THEN 'ml'
              WHEN c.sb_class = 'Lumpy' AND c.density >= 0.05 THEN 'ml'
              WHEN c.sb_class = 'Intermittent' THEN coalesce(ch.method, 'naive')
              WHEN c.sb_class = 'Lumpy' THEN 'ma4' ELSE 'ml' END AS method,
         12 * coalesce(f.ewm_12w, 0) AS pred_ml, w.ma4, ch.pred AS sel_pred, e.y AS actual
  FROM ev e JOIN feat f USING (sku, t) JOIN win w USING (sku, t) LEFT JOIN classes c USING (sku)
  LEFT JOIN chosen ch ON ch.sku = e.sku AND ch.t = e.t),
hyb2 AS (
  SELECT *, CASE WHEN method = 'zero' THEN 0 WHEN method = 'ma4' THEN ma4
                 WHEN sb_class = 'Intermittent' AND sel_pred IS NOT NULL THEN sel_pred ELSE pred_ml END AS pred
  FROM hyb)"""

HYBRID_SQL = _with(*_SEL_CHAIN, CANDIDATES, WALK, HYBRID) + """SELECT sku, iso_year, iso_week, sb_class, lumpy_subtype,
  method, pred_ml, pred, actual, abs(actual - pred) AS abs_error, pred - actual AS bias FROM hyb2"""

RESIDUALS = """val AS (
  SELECT w.sku, c.sb_class, w.target - w.naive AS r FROM win w LEFT JOIN classes c USING (sku)
  WHERE w.iso_year = 2023 AND w.target IS NOT NULL),
pooled AS (SELECT quantile_cont(r, 0.1) AS p10, quantile_cont(r, 0.9) AS p90 FROM val),
perclass AS (
  SELECT sb_class, count(*) AS n, quantile_cont(r, 0.1) AS q10, quantile_cont(r, 0.9) AS q90 FROM val GROUP BY sb_class),
qs AS (
  SELECT k.sb_class, CASE WHEN k.n <= 10 THEN p.p10 ELSE k.q10 END AS q10,
         CASE WHEN k.n <= 10 THEN p.p90 ELSE k.q90 END AS q90 FROM perclass k, pooled p),
ri AS (
  SELECT e.sku, e.iso_year, e.iso_week, c.sb_class, e.p AS pred, coalesce(q.q10, pl.p10) AS q10,
         coalesce(q.q90, pl.p90) AS q90
  FROM ev e LEFT JOIN classes c USING (sku) LEFT JOIN qs q ON q.sb_class = c.sb_class, pooled pl)"""

RESIDUAL_INTERVALS_SQL = _with(*_EVAL_CHAIN, RESIDUALS) + """SELECT sku, iso_year, iso_week, sb_class, pred, q10, q90,
  greatest(pred + q10, 0) AS pred_p10, greatest(pred + q90, 0) AS pred_p90 FROM ri"""

_MAPI_AGG = """count(*) AS n_rows, avg(mapi) AS mapi_mean, quantile_cont(mapi, 0.5) AS mapi_median,
  count(*) FILTER (WHERE mapi <= 50) AS n_le_50, count(*) FILTER (WHERE mapi > 50 AND mapi <= 100) AS n_50_100,
  count(*) FILTER (WHERE mapi > 100 AND mapi <= 200) AS n_100_200, count(*) FILTER (WHERE mapi > 200) AS n_gt_200"""

INTERVAL_WIDTH_SQL = _with_extra((*_EVAL_CHAIN, RESIDUALS), """mp AS (
  SELECT ri.sb_class, coalesce(d.abc_class, 'C') AS abc_class,
         100 * greatest(greatest(pred + q90, 0) - greatest(pred + q10, 0), 0) / greatest(pred, 1) AS mapi
  FROM ri LEFT JOIN pdim d USING (sku))""") + f"""SELECT 'all' AS dimension, 'ALL' AS segment, {_MAPI_AGG} FROM mp
UNION ALL SELECT 'sb_class', sb_class, {_MAPI_AGG} FROM mp GROUP BY sb_class
UNION ALL SELECT 'abc', abc_class, {_MAPI_AGG} FROM mp GROUP BY abc_class"""

RECALIBRATION_SQL = _with_extra((*_SEL_CHAIN, CANDIDATES, WALK, HYBRID), """crost_all AS (
  SELECT sku, t, CASE WHEN t >= 12 AND zp IS NOT NULL THEN 12 * zp.z / zp.p ELSE 0 END AS croston FROM cro),
vrows AS (
  SELECT w.sku, c.sb_class, w.target, 12 * coalesce(f.ewm_12w, 0) AS ml, w.naive, w.ma4,
         coalesce(k.croston, 0) AS croston, coalesce(k.croston, 0) * 0.95 AS sba
  FROM win w JOIN feat f USING (sku, t) LEFT JOIN crost_all k USING (sku, t) LEFT JOIN classes c USING (sku)
  WHERE w.iso_year = 2023 AND w.target IS NOT NULL),
res AS (
  SELECT sb_class, method, target - v AS r FROM vrows
  UNPIVOT (v FOR method IN (ml, naive, ma4, croston, sba))),
pm AS (SELECT method, quantile_cont(r, 0.1) AS m10, quantile_cont(r, 0.9) AS m90 FROM res GROUP BY method),
pc AS (SELECT sb_class, method, count(*) AS n, quantile_cont(r, 0.1) AS q10, quantile_cont(r, 0.9) AS q90
       FROM res GROUP BY sb_class, method),
q AS (SELECT pc.sb_class, pc.method, CASE WHEN n <= 10 THEN m10 ELSE q10 END AS q10,
             CASE WHEN n <= 10 THEN m90 ELSE q90 END AS q90 FROM pc JOIN pm USING (method))""") + """SELECT h.sku, h.iso_year, h.iso_week, h.method, h.pred,
  CASE WHEN h.method = 'zero' THEN 0 ELSE greatest(least(h.pred + coalesce(q.q10, pm.m10, 0), h.pred), 0) END AS pred_p10,
  CASE WHEN h.method = 'zero' THEN 0 ELSE greatest(h.pred + coalesce(q.q90, pm.m90, 0), h.pred) END AS pred_p90
FROM hyb2 h LEFT JOIN q ON q.sb_class = h.sb_class AND q.method = h.method LEFT JOIN pm ON pm.method = h.method"""

BY_JOB.update({
    "hindsight_selector": HINDSIGHT_SQL,
    "walk_forward_selector": WALK_FORWARD_SQL,
    "selector_report": SELECTOR_REPORT_SQL,
    "hybrid_strategy": HYBRID_SQL,
    "residual_intervals": RESIDUAL_INTERVALS_SQL,
    "interval_width": INTERVAL_WIDTH_SQL,
    "interval_recalibration": RECALIBRATION_SQL,
})

# ---- folds and training-set preparation ---------------------------------------------

_FM_CHAIN = _FEAT_CHAIN + (WINDOWS, PRODUCTS, CATEGORIES, CLASSES)
FM = """fm AS (""" + FEATURE_MATRIX_SQL[FEATURE_MATRIX_SQL.index("SELECT p.sku, p.iso_year"):] + """),
starts AS (SELECT iso_year AS fold_year, min(t) AS t0 FROM weeks WHERE iso_year IN (2022, 2023, 2024) GROUP BY iso_year),
assigned AS (
  SELECT s.fold_year::INT AS fold_year, fm.*, 'train' AS role FROM fm JOIN starts s
    ON fm.iso_year < s.fold_year AND fm.t <= s.t0 - 13
  UNION ALL
  SELECT s.fold_year::INT, fm.*, 'test' FROM fm JOIN starts s ON fm.iso_year = s.fold_year),
folded AS (
  SELECT * FROM assigned WHERE fold_year IN (
    SELECT fold_year FROM assigned GROUP BY fold_year
    HAVING count(*) FILTER (WHERE role = 'train') > 0 AND count(*) FILTER (WHERE role = 'test') > 0))"""

EXPANDING_FOLDS_SQL = _with(*_FM_CHAIN, FM) + "SELECT fold_year, sku, iso_year, iso_week, role FROM folded"

EARLY_STOPPING_SQL = _with(*_FM_CHAIN, FM) + """, tr AS (SELECT * FROM folded WHERE fold_year = 2024 AND role = 'train'),
m AS (SELECT max(t) AS m FROM tr)
SELECT sku, iso_year, iso_week, t,
  CASE WHEN t > m - 12 THEN 'validation' WHEN t <= m - 24 THEN 'fit' ELSE 'gap' END AS role
FROM tr, m"""
EARLY_STOPPING_SQL = EARLY_STOPPING_SQL.replace(_with(*_FM_CHAIN, FM) + ",", _with(*_FM_CHAIN, FM)[:-1] + ",")

TARGET_ENCODING_SQL = _with(*_FM_CHAIN, FM) + """, tr AS (SELECT * FROM folded WHERE role = 'train'),
g AS (SELECT fold_year, avg(target) AS global_mean FROM tr GROUP BY fold_year),
per AS (
  SELECT fold_year, 'sku' AS "column", sku AS value, count(*) AS n_rows, avg(target) AS m FROM tr GROUP BY 1, 3
  UNION ALL SELECT fold_year, 'range_cat', range_cat, count(*), avg(target) FROM tr GROUP BY 1, 3
  UNION ALL SELECT fold_year, 'area_cat', area_cat, count(*), avg(target) FROM tr GROUP BY 1, 3)
SELECT per.fold_year, "column", value, n_rows, (n_rows * m + 30 * global_mean) / (n_rows + 30) AS encoding, global_mean
FROM per JOIN g USING (fold_year)"""
TARGET_ENCODING_SQL = TARGET_ENCODING_SQL.replace(_with(*_FM_CHAIN, FM) + ",", _with(*_FM_CHAIN, FM)[:-1] + ",")

OUTLIER_CAPPING_SQL = _with(*_FM_CHAIN, FM) + """, pos AS (
  SELECT f.fold_year, c.sb_class, f.target FROM folded f JOIN classes c USING (sku)
  WHERE f.role = 'train' AND f.target > 0 AND c.sb_class IN ('Intermittent', 'Lumpy')),
q AS (SELECT fold_year, sb_class, count(*) AS n, quantile_cont(target, 0.995) AS cap FROM pos GROUP BY 1, 2)
SELECT g.fold_year, g.sb_class, coalesce(q.n, 0) AS n_positive, CASE WHEN q.n > 10 THEN q.cap END AS cap
FROM (SELECT DISTINCT fold_year FROM folded) y
CROSS JOIN (SELECT unnest(['Intermittent', 'Lumpy']) AS sb_class) k
JOIN (SELECT DISTINCT fold_year FROM folded) g ON g.fold_year = y.fold_year AND true
LEFT JOIN q ON q.fold_year = g.fold_year AND q.sb_class = k.sb_class""".replace(
    "SELECT g.fold_year, g.sb_class", "SELECT g.fold_year, k.sb_class")
OUTLIER_CAPPING_SQL = OUTLIER_CAPPING_SQL.replace(_with(*_FM_CHAIN, FM) + ",", _with(*_FM_CHAIN, FM)[:-1] + ",")

_NUMERIC = ["iso_week", "discount_wavg", "working_days", "temp_mean", "precip_mm", "wind_max", "n_races", "race_days",
            "had_race", "month", "quarter", "week_of_month", "month_end", "sem_sin", "sem_cos", "high_season", "lag_1w",
            "lag_5w", "lag_9w", "lag_52w", "roll_4w", "roll_8w", "roll_12w", "roll_std_8w", "roll_std_12w", "ewm_4w",
            "ewm_8w", "ewm_12w", "trend_4v4", "ratio_yoy", "tsls", "sale_freq_12w", "age_weeks", "lifecycle_ratio",
            "stockout_freq_12w", "unit_price", "weekly_plan", "growth_factor", "list_price"]

MEDIAN_IMPUTATION_SQL = _with(*_FM_CHAIN, FM) + """, longfm AS (
  SELECT * FROM (SELECT {casts} FROM fm) UNPIVOT INCLUDE NULLS (v FOR feature IN ({cols}))),
nullable AS (SELECT feature FROM longfm GROUP BY feature HAVING count(*) FILTER (WHERE v IS NULL) > 0),
longtr AS (
  SELECT * FROM (SELECT fold_year, {casts} FROM folded WHERE role = 'train')
  UNPIVOT INCLUDE NULLS (v FOR feature IN ({cols})))
SELECT y.fold_year, n.feature, coalesce(quantile_cont(l.v, 0.5), 0) AS fill_value
FROM (SELECT DISTINCT fold_year FROM folded) y CROSS JOIN nullable n
LEFT JOIN longtr l ON l.fold_year = y.fold_year AND l.feature = n.feature
GROUP BY y.fold_year, n.feature""".format(
    casts=", ".join(f"{c}::DOUBLE AS {c}" for c in ["iso_year"] + _NUMERIC),
    cols=", ".join(["iso_year"] + _NUMERIC))
MEDIAN_IMPUTATION_SQL = MEDIAN_IMPUTATION_SQL.replace(_with(*_FM_CHAIN, FM) + ",", _with(*_FM_CHAIN, FM)[:-1] + ",")

BY_JOB.update({
    "expanding_folds": EXPANDING_FOLDS_SQL,
    "early_stopping_split": EARLY_STOPPING_SQL,
    "target_encoding": TARGET_ENCODING_SQL,
    "outlier_capping": OUTLIER_CAPPING_SQL,
    "median_imputation": MEDIAN_IMPUTATION_SQL,
})

PLANNING_TABLE_SQL = _with(*_EVAL_CHAIN, CUSTOMERS, PROFILE) + """SELECT e.sku, e.iso_year, e.iso_week,
  coalesce(d.description, '') AS description, coalesce(d.range_name, 'DESCONOCIDO') AS range_name,
  coalesce(d.abc_class, 'C') AS abc_class, c.sb_class, c.reliability,
  CASE WHEN c.sb_class = 'Smooth' AND c.reliability = 'stable' THEN 'Alta'
       WHEN c.sb_class IN ('Smooth', 'Erratic') THEN 'Media' ELSE 'Baja' END AS confidence,
  coalesce(pr.top_province, 'SIN_DATOS') AS top_province, coalesce(pr.n_provinces, 0) AS n_provinces,
  coalesce(pr.hhi, 1) AS hhi, coalesce(pr.share_top1, 0) AS share_top1,
  round(e.y, 2) AS actual, round(e.p, 2) AS pred, round(0.7 * e.p, 2) AS pred_p10, round(1.4 * e.p, 2) AS pred_p90,
  round(least(100 * e.p / greatest(e.y, 0.01), 999), 2) AS coverage_pct,
  round(e.p * coalesce(pr.share_top1, 0), 2) AS pred_top1,
  round(e.p - e.p * coalesce(pr.share_top1, 0), 2) AS pred_rest,
  round(abs(e.y - e.p), 2) AS abs_error, round(e.p - e.y, 2) AS bias,
  round(coalesce(d.sale_price, 0), 2) AS unit_price, round(coalesce(d.standard_cost, 0), 2) AS standard_cost,
  round(greatest(e.y - e.p, 0) * coalesce(d.sale_price, 0), 2) AS sales_at_risk,
  round(greatest(e.p - e.y, 0) * coalesce(d.standard_cost, 0), 2) AS tied_capital,
  round((SELECT avg(temp_mean) FROM weather), 2) AS temp_mean_global
FROM ev e LEFT JOIN classes c USING (sku) LEFT JOIN pdim d USING (sku) LEFT JOIN profile pr USING (sku)"""

BY_JOB["export_planning_table"] = PLANNING_TABLE_SQL

FLEET_FORECAST_SQL = FLEET_WEEKLY_SQL.replace("SELECT sku, iso_year, iso_week, count(*)", ", fleet AS (SELECT sku, iso_year, iso_week, count(*)").rstrip() + """),
edges AS (SELECT min(m) AS lo, max(m) AS hi FROM (
  SELECT strptime(iso_year || '-' || lpad(iso_week::VARCHAR, 2, '0') || '-1', '%G-%V-%u')::DATE AS m FROM fleet)),
weeks AS (
  SELECT (row_number() OVER (ORDER BY m) - 1)::INT AS t, isoyear(m)::INT AS iso_year, weekofyear(m)::INT AS iso_week
  FROM edges, generate_series(lo, hi, INTERVAL 7 DAY) g(m)),
panel AS (
  SELECT s.sku, w.t, w.iso_year, w.iso_week, coalesce(f.units, 0) AS units
  FROM (SELECT DISTINCT sku FROM fleet) s CROSS JOIN weeks w LEFT JOIN fleet f USING (sku, iso_year, iso_week)),
""" + WINDOWS + ", " + CROSTON + """,
chance AS (
  SELECT sku, t, list_reduce(list({'t': t, 'sold': units > 0, 'q': 0.0::DOUBLE}) OVER (PARTITION BY sku ORDER BY t
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         lambda acc, x: {'t': x.t, 'sold': x.sold, 'q': CASE
           WHEN acc.q = 0 AND x.sold THEN 1 / (x.t + 1) WHEN x.sold THEN acc.q + 0.1 * (1 - acc.q) ELSE 0.9 * acc.q END},
         {'t': -1, 'sold': false, 'q': 0.0::DOUBLE}).q AS q
  FROM panel)
SELECT w.sku, w.iso_year, w.iso_week, w.naive, CASE WHEN w.t >= 12 THEN coalesce(12 * zp.z / zp.p, 0) ELSE 0 END AS croston,
  coalesce(12 * zp.z * q, 0) AS tsb, w.target AS actual
FROM win w JOIN cro USING (sku, t) JOIN chance USING (sku, t) WHERE w.iso_year = 2024"""

LAUNCH_FORECAST_SQL = _with(*_PANEL_CHAIN, WINDOWS)[:-1] + """,
first AS (SELECT sku, min(t) FILTER (WHERE units > 0) AS f FROM panel GROUP BY sku),
test AS (SELECT count(*) FILTER (WHERE iso_year < 2024) AS t0 FROM weeks),
means AS (
  SELECT t - f AS age, avg(units) AS m FROM panel JOIN first USING (sku), test
  WHERE f BETWEEN 52 AND t0 - 1 AND t BETWEEN f AND t0 - 1 GROUP BY age),
curve AS (
  SELECT a AS age, coalesce(m, (SELECT arg_max(m, age) FROM means)) AS m FROM range(0, 80) r(a) LEFT JOIN means ON age = a),
so_far AS (
  SELECT p.*, f, sum(units) OVER (PARTITION BY p.sku ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS sold
  FROM win p JOIN first USING (sku))
SELECT sku, iso_year, iso_week, (t - f)::INT AS age_weeks,
  coalesce(sold * (SELECT sum(m) FROM curve WHERE age BETWEEN t - f + 1 AND t - f + 12)
           / (SELECT sum(m) FROM curve WHERE age <= t - f - 1), naive) AS pred, naive, target AS actual
FROM so_far, test WHERE iso_year = 2024 AND f >= t0 AND t > f"""

BY_JOB.update({"fleet_forecast": FLEET_FORECAST_SQL, "launch_forecast": LAUNCH_FORECAST_SQL})
