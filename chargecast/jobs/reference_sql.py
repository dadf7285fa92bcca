"""Reference SQL (DuckDB dialect) stating what the jobs return, over the raw tables
registered as views under their table names. Tests run each statement and compare
it with the Spark job's result.

The region lists name the regions of the delivered feeds; the Spark jobs
discover them from the data instead.
"""

from __future__ import annotations

from ..functions.text import compact_name

# Solar regions of the feeds in sorted order, and wind regions in master order.
SOLAR_REGIONS = (
    "Aldport", "Capital Ward", "East-Harrow", "Fenwick-Brabant", "Haindorf", "Kessel", "Lièvremont",
    "Lusk", "Namberg", "Northvale", "Southmere", "Southmere Brabant", "Veldland", "West-Harrow",
)
WIND_REGIONS = ("Offshore", "Northvale", "Southmere")
# Provinces (solar region, wind region) in rate-column order.
PROVINCES = (
    ("Aldport", "Northvale"), ("Capital Ward", "Northvale"), ("East-Harrow", "Northvale"),
    ("Fenwick-Brabant", "Northvale"), ("Kessel", "Northvale"), ("West-Harrow", "Northvale"),
    ("Haindorf", "Southmere"), ("Lièvremont", "Southmere"), ("Lusk", "Southmere"), ("Namberg", "Southmere"),
    ("Southmere Brabant", "Southmere"),
)
RATE_WIND = ("Northvale", "Southmere")


def _sq(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


HOUR = "date_trunc('hour', ts)"
NUMERIC_OK = r"regexp_full_match(trim(measured), '-?[0-9]+(\.[0-9]+)?')"

HOURLY_IMBALANCE_SQL = f"""
SELECT series_id, {HOUR} AS timestamp,
       avg(imbalance) AS avg_systemimbalance, avg(regulation) AS avg_netregulationvolume,
       avg(positive_price) AS avg_positive_price, avg(negative_price) AS avg_negative_price
FROM imbalance_raw WHERE status IN ('Validated', 'Non-validated')
GROUP BY ALL
"""

HOURLY_LOAD_SQL = f"""
SELECT series_id, {HOUR} AS timestamp, avg(total_load) AS avg_load
FROM demand_raw WHERE total_load IS NOT NULL GROUP BY ALL
"""


def _pv_cols() -> str:
    out = []
    for r in SOLAR_REGIONS:
        n = compact_name(r)
        out.append(f"avg(CASE WHEN region = {_sq(r)} THEN measured END) AS area_{n}_pv_production")
        out.append(f"avg(CASE WHEN region = {_sq(r)} THEN capacity END) AS area_{n}_pv_capacity")
    return ",\n       ".join(out)


def _wind_cols() -> str:
    out = []
    for r in WIND_REGIONS:
        n = compact_name(r)
        out.append(f"avg(CASE WHEN region = {_sq(r)} THEN CAST(trim(measured) AS DOUBLE) END) AS area_{n}_wind_production")
        out.append(f"avg(CASE WHEN region = {_sq(r)} THEN capacity END) AS area_{n}_wind_capacity")
    return ",\n       ".join(out)


SOLAR_REGION_PIVOT_SQL = f"""
SELECT series_id, {HOUR} AS timestamp,
       {_pv_cols()}
FROM solar_raw WHERE measured IS NOT NULL AND NOT isnan(measured)
GROUP BY ALL
"""

WIND_REGION_PIVOT_SQL = f"""
SELECT series_id, {HOUR} AS timestamp,
       {_wind_cols()}
FROM wind_raw WHERE region IS NOT NULL AND coalesce({NUMERIC_OK}, false)
GROUP BY ALL
"""

_PV_NAMES = [f"area_{compact_name(r)}_pv_{m}" for r in SOLAR_REGIONS for m in ("production", "capacity")]
_WIND_NAMES = [f"area_{compact_name(r)}_wind_{m}" for r in WIND_REGIONS for m in ("production", "capacity")]
_IMB_NAMES = ["avg_systemimbalance", "avg_netregulationvolume", "avg_positive_price", "avg_negative_price"]
MEASURES = [*_PV_NAMES, *_WIND_NAMES, "avg_load", *_IMB_NAMES]

ALIGNED_CTE = f"""
s AS ({SOLAR_REGION_PIVOT_SQL}), w AS ({WIND_REGION_PIVOT_SQL}),
l AS ({HOURLY_LOAD_SQL}), i AS ({HOURLY_IMBALANCE_SQL}),
aligned AS (
  SELECT s.series_id, s.timestamp, {", ".join("s." + c for c in _PV_NAMES)},
         {", ".join("w." + c for c in _WIND_NAMES)}, l.avg_load, {", ".join("i." + c for c in _IMB_NAMES)}
  FROM s LEFT JOIN w USING (series_id, timestamp) LEFT JOIN l USING (series_id, timestamp)
         LEFT JOIN i USING (series_id, timestamp)
)"""

ALIGN_HOURLY_FEEDS_SQL = f"WITH {ALIGNED_CTE} SELECT * FROM aligned"

_CAL_SUNDAY = """CAST(year(timestamp) AS INTEGER) AS year, CAST(month(timestamp) AS INTEGER) AS month,
       CAST(dayofweek(timestamp) AS INTEGER) AS weekday, CAST(hour(timestamp) AS INTEGER) AS hour,
       CAST(floor((dayofyear(timestamp) - 1) / 7) + 1 AS INTEGER) AS calendar_week"""

MASTER_CTE = f"""{ALIGNED_CTE},
master AS (SELECT series_id, timestamp, {_CAL_SUNDAY}, {", ".join(MEASURES)} FROM aligned)"""

BUILD_MASTER_TABLE_SQL = f"WITH {MASTER_CTE} SELECT * FROM master"

INGEST_RAW_FEEDS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS feed, count(*) AS row_count, count(*) FILTER (WHERE ts IS NULL) AS null_ts, "
    f"count(DISTINCT series_id) AS series_count FROM {t}"
    for t in ("imbalance_raw", "solar_raw", "wind_raw", "demand_raw")
)

CLEAN_WIND_MEASUREMENT_SQL = f"""
SELECT measured, coalesce({NUMERIC_OK}, false) AS accepted,
       CASE WHEN coalesce({NUMERIC_OK}, false) THEN CAST(trim(measured) AS DOUBLE) END AS value,
       count(*) AS rows
FROM wind_raw GROUP BY measured
"""

_COMPACT = "strip_accents(replace(replace(lower(region), ' ', ''), '-', ''))"
DISTINCT_FEED_REGIONS_SQL = f"""
WITH r AS (
  SELECT DISTINCT 'solar' AS feed, region, 'area_' || {_COMPACT} || '_pv' AS column_name FROM solar_raw WHERE region IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'wind', region, 'area_' || {_COMPACT} || '_wind' FROM wind_raw WHERE region IS NOT NULL
)
SELECT feed, region, column_name,
       CAST(row_number() OVER (PARTITION BY feed ORDER BY region) AS INTEGER) AS position,
       count(*) OVER (PARTITION BY feed, column_name) > 1 AS collision
FROM r
"""

_HOURS = f"(SELECT DISTINCT {HOUR} AS timestamp FROM solar_raw)"
CALENDAR_PARTS_SUNDAY_SQL = f"SELECT timestamp, {_CAL_SUNDAY} FROM {_HOURS}"
CALENDAR_PARTS_ISO_SQL = f"""
SELECT timestamp, CAST(year(timestamp) AS INTEGER) AS year, CAST(month(timestamp) AS INTEGER) AS month,
       CAST(isodow(timestamp) - 1 AS INTEGER) AS weekday, CAST(hour(timestamp) AS INTEGER) AS hour,
       CAST(weekofyear(timestamp) AS INTEGER) AS iso_week,
       CAST(isodow(timestamp) - 1 IN (5, 6) AS INTEGER) AS is_weekend,
       sin(2 * pi() * hour(timestamp) / 24) AS hour_sin, cos(2 * pi() * hour(timestamp) / 24) AS hour_cos,
       sin(2 * pi() * (isodow(timestamp) - 1) / 7) AS weekday_sin, cos(2 * pi() * (isodow(timestamp) - 1) / 7) AS weekday_cos
FROM {_HOURS}
"""

NORMALIZE_REGION_NAMES_SQL = """
WITH n AS (
  SELECT region AS raw_name FROM solar_raw UNION SELECT region FROM wind_raw
  UNION SELECT display_name FROM province_ref
), c AS (SELECT raw_name, replace(replace(lower(raw_name), ' ', '_'), '-', '_') AS code FROM n WHERE raw_name IS NOT NULL)
SELECT raw_name, code, strip_accents(replace(code, '_', '')) AS compact,
       array_to_string(list_transform(string_split(replace(code, '_', ' '), ' '),
                       lambda x: upper(x[1]) || lower(x[2:])), ' ') AS display
FROM c
"""


def _impute_select() -> str:
    parts = [f"coalesce({c}, avg({c}) OVER (PARTITION BY series_id, month, weekday, hour)) AS {c}" for c in MEASURES]
    return ",\n       ".join(parts)


IMPUTED_CTE = f"""{MASTER_CTE},
imputed AS (SELECT series_id, timestamp, year, month, weekday, hour, calendar_week,
       {_impute_select()} FROM master)"""

IMPUTE_GROUP_MEAN_SQL = f"WITH {IMPUTED_CTE} SELECT * FROM imputed"

_PRICE = "CASE WHEN avg_systemimbalance > 0 THEN avg_positive_price ELSE avg_negative_price END"

PRICE_PROXY_SQL = f"WITH {MASTER_CTE} SELECT series_id, timestamp, {_PRICE} AS price_proxy FROM master"

RATE_COLUMNS = [f"area_{compact_name(s)}_pv_utilization_rate" for s, _ in PROVINCES] + [
    f"area_{compact_name(w)}_wind_utilization_rate" for w in RATE_WIND]


def _rates() -> str:
    out = []
    for s, _ in PROVINCES:
        n = compact_name(s)
        out.append(f"CASE WHEN area_{n}_pv_capacity > 0 THEN area_{n}_pv_production / area_{n}_pv_capacity "
                   f"ELSE 0.0 END AS area_{n}_pv_utilization_rate")
    for w in RATE_WIND:
        n = compact_name(w)
        out.append(f"CASE WHEN area_{n}_wind_capacity > 0 THEN area_{n}_wind_production / area_{n}_wind_capacity "
                   f"ELSE 0.0 END AS area_{n}_wind_utilization_rate")
    return ",\n       ".join(out)


UTILIZATION_RATES_SQL = f"WITH {MASTER_CTE} SELECT series_id, timestamp, {_rates()} FROM master"

LAG_NAMES = [f"{c}_lag_{n}h" for c in RATE_COLUMNS for n in (1, 6, 24)]
_W = "OVER (PARTITION BY series_id ORDER BY timestamp)"


def _lags(cols: list[str]) -> str:
    return ", ".join(f"lag({c}, {n}) {_W} AS {c}_lag_{n}h" for c in cols for n in (1, 6, 24))


COVARIATE_LAGS_SQL = f"""WITH {MASTER_CTE}, r AS (SELECT series_id, timestamp, {_rates()} FROM master)
SELECT series_id, timestamp, {_lags(RATE_COLUMNS)} FROM r"""

TARGET_LAGS_SQL = f"""WITH {MASTER_CTE}, p AS (SELECT series_id, timestamp, {_PRICE} AS price_proxy FROM master)
SELECT series_id, timestamp, {_lags(["price_proxy"])} FROM p"""

_OFFSHORE = [f"area_{compact_name(r)}_wind_{m}" for r in WIND_REGIONS if r not in RATE_WIND
             for m in ("production", "capacity")]

FEATURES_CTE = f"""{IMPUTED_CTE},
priced AS (SELECT series_id, timestamp, year, month, weekday, hour, calendar_week, {", ".join(_OFFSHORE)},
       avg_load, {", ".join(_IMB_NAMES)}, {_PRICE} AS price_proxy, {_rates()} FROM imputed),
features AS (SELECT *, {_lags(RATE_COLUMNS)},
       sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
       sin(2 * pi() * weekday / 7) AS weekday_sin, cos(2 * pi() * weekday / 7) AS weekday_cos,
       CAST(weekday IN (5, 6) AS INTEGER) AS is_weekend,
       {_lags(["price_proxy"])}
  FROM priced)"""

MODEL_FEATURES = ["avg_load", "avg_systemimbalance", "avg_netregulationvolume", *RATE_COLUMNS, *LAG_NAMES,
                  "hour_sin", "hour_cos", "weekday_sin", "weekday_cos", "is_weekend", "year", "month",
                  "calendar_week", "price_proxy_lag_1h", "price_proxy_lag_6h", "price_proxy_lag_24h"]

GRID_CTE = f"""{FEATURES_CTE},
bounds AS (SELECT series_id, min(timestamp) AS lo, max(timestamp) AS hi FROM features GROUP BY series_id),
grid AS (SELECT series_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS timestamp FROM bounds),
gridded AS (SELECT g.series_id, g.timestamp, f.timestamp IS NULL AS is_filled, f.* EXCLUDE (series_id, timestamp)
            FROM grid g LEFT JOIN features f USING (series_id, timestamp))"""

REGULAR_HOUR_GRID_SQL = f"WITH {GRID_CTE} SELECT series_id, timestamp, is_filled, price_proxy FROM gridded"

FORWARD_BACKWARD_FILL_SQL = f"""WITH {GRID_CTE}
SELECT series_id, timestamp,
       coalesce(last_value(price_proxy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY timestamp
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(price_proxy IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY timestamp
                    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS filled_price
FROM gridded"""

SERIES_PREVIEW_SQL = f"""WITH {FEATURES_CTE}
SELECT series_id, CAST(rn AS INTEGER) AS row_number, timestamp, price_proxy, avg_load FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY timestamp) AS rn FROM features) WHERE rn <= 5"""

DROP_INCOMPLETE_ROWS_SQL = f"""WITH {FEATURES_CTE}
SELECT series_id, count(*) AS rows_in,
       count(*) FILTER (WHERE {" AND ".join(f"{c} IS NOT NULL" for c in [*MODEL_FEATURES, "price_proxy"])}) AS rows_kept,
       count(*) - count(*) FILTER (WHERE {" AND ".join(f"{c} IS NOT NULL" for c in [*MODEL_FEATURES, "price_proxy"])})
         AS rows_dropped
FROM features GROUP BY series_id"""

LATEST_STATE_SQL = f"""WITH {FEATURES_CTE}
SELECT series_id, max(timestamp) AS last_timestamp, arg_max(price_proxy, timestamp) AS lag_1,
       arg_max(price_proxy_lag_6h, timestamp) AS lag_6, arg_max(price_proxy_lag_24h, timestamp) AS lag_24
FROM features GROUP BY series_id"""

PROFILE_CTE = f"""{FEATURES_CTE},
profile AS (SELECT series_id, CAST(month(timestamp) AS INTEGER) AS month, CAST(isodow(timestamp) - 1 AS INTEGER) AS weekday,
       CAST(hour(timestamp) AS INTEGER) AS hour, count(*) AS n_rows, avg(price_proxy) AS mean_price,
       avg(avg_load) AS mean_load FROM features GROUP BY ALL)"""

SIMILAR_DAY_PROFILE_SQL = f"WITH {PROFILE_CTE} SELECT * FROM profile"

TYPICAL_CHEAPEST_HOURS_SQL = f"""WITH {PROFILE_CTE}
SELECT series_id, month, weekday, CAST(rk AS INTEGER) AS rank, hour, mean_price FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id, month, weekday ORDER BY mean_price, hour) AS rk
  FROM profile WHERE mean_price IS NOT NULL) WHERE rk <= 4"""

_TARGET = """CASE WHEN regexp_full_match(target_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN try_strptime(target_date, '%Y-%m-%d')
                  WHEN regexp_full_match(target_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                  THEN try_strptime(target_date, '%d-%m-%Y') END"""

REQUESTS_CTE = f"""parsed AS (SELECT *, CAST({_TARGET} AS DATE) AS target FROM charge_requests),
valid AS (SELECT * FROM parsed WHERE target IS NOT NULL)"""

PARSE_REQUEST_DATES_SQL = f"""WITH {REQUESTS_CTE}
SELECT request_id, target, target IS NOT NULL AS valid, strftime(target, '%Y-%m-%d') AS iso_text,
       strftime(target, '%d-%m-%Y') AS day_first_text, dayname(target) AS day_name, monthname(target) AS month_name
FROM parsed"""

SIMILAR_DAYS_BY_MONTH_SQL = f"""WITH {FEATURES_CTE}, {REQUESTS_CTE}
SELECT v.request_id, v.series_id, f.timestamp FROM valid v JOIN features f
  ON f.series_id = v.series_id AND month(f.timestamp) = month(v.target) AND isodow(f.timestamp) = isodow(v.target)"""

SIMILAR_DAYS_BY_WEEK_SQL = f"""WITH {FEATURES_CTE}, {REQUESTS_CTE}
SELECT v.request_id, v.series_id, f.timestamp FROM valid v JOIN features f
  ON f.series_id = v.series_id AND f.calendar_week = weekofyear(v.target) AND f.weekday = isodow(v.target) - 1"""

_QUARTILES_SELECT = """
SELECT v.request_id, f.hour, quantile_cont(f.price_proxy, 0.25) AS q1, quantile_cont(f.price_proxy, 0.5) AS median,
       quantile_cont(f.price_proxy, 0.75) AS q3
FROM valid v JOIN features f
  ON f.series_id = v.series_id AND f.calendar_week = weekofyear(v.target) AND f.weekday = isodow(v.target) - 1
WHERE f.price_proxy IS NOT NULL GROUP BY ALL"""

PRICE_QUARTILES_SQL = f"WITH {FEATURES_CTE}, {REQUESTS_CTE} {_QUARTILES_SELECT}"

HISTORICAL_TIERS_SQL = f"""WITH {FEATURES_CTE}, {REQUESTS_CTE}, q AS ({_QUARTILES_SELECT}),
r AS (SELECT request_id, hour, CAST(CASE WHEN median IS NOT NULL THEN row_number() OVER
        (PARTITION BY request_id, median IS NULL ORDER BY median, hour) END AS INTEGER) AS rank FROM q)
SELECT request_id, hour, rank, CASE WHEN rank IS NULL THEN 'uncategorized' WHEN rank <= 4 THEN 'optimal'
       WHEN rank <= 14 THEN 'moderate' ELSE 'avoid' END AS tier FROM r"""

HORIZON_CTE = f"""{REQUESTS_CTE},
horizon AS (SELECT request_id, series_id, target, confidence_level, CAST(step AS INTEGER) AS step,
       CAST(target AS TIMESTAMP) + step * INTERVAL 1 HOUR AS slot, CAST(step AS INTEGER) AS hour,
       CAST(month(target) AS INTEGER) AS month, CAST(isodow(target) - 1 AS INTEGER) AS weekday,
       CAST(weekofyear(target) AS INTEGER) AS iso_week, CAST(isodow(target) - 1 IN (5, 6) AS INTEGER) AS is_weekend
  FROM valid, range(24) t(step))"""

FORECAST_HORIZON_SQL = f"""WITH {HORIZON_CTE}
SELECT request_id, step, slot, hour, month, weekday, iso_week, is_weekend FROM horizon"""

SLOTS_CTE = f"""{PROFILE_CTE}, {HORIZON_CTE},
pday AS (SELECT series_id, month, weekday, avg(mean_price) AS day_mean FROM profile GROUP BY ALL),
slots AS (SELECT h.*, CASE WHEN d.series_id IS NULL THEN 0.0 WHEN p.series_id IS NOT NULL THEN p.mean_price
                          ELSE d.day_mean END AS profile_price,
                 d.series_id IS NOT NULL AS has_history, d.series_id IS NOT NULL AND p.series_id IS NULL AS imputed
          FROM horizon h LEFT JOIN profile p USING (series_id, month, weekday, hour)
                         LEFT JOIN pday d USING (series_id, month, weekday))"""

PROFILE_OR_DEFAULT_SQL = f"""WITH {SLOTS_CTE}
SELECT request_id, hour, profile_price, has_history, imputed FROM slots"""

BLEND_CTE = f"""{SLOTS_CTE},
state AS (SELECT series_id, arg_max(price_proxy, timestamp) AS lag_1, arg_max(price_proxy_lag_6h, timestamp) AS lag_6,
                 arg_max(price_proxy_lag_24h, timestamp) AS lag_24 FROM features GROUP BY series_id),
day AS (SELECT s.*, st.lag_1 AS raw_price FROM slots s LEFT JOIN state st USING (series_id)),
blended AS (SELECT *, avg(raw_price) OVER (PARTITION BY request_id) + profile_price
                      - avg(profile_price) OVER (PARTITION BY request_id) AS predicted_price FROM day),
ranked AS (SELECT *, CAST(CASE WHEN predicted_price IS NOT NULL THEN row_number() OVER
             (PARTITION BY request_id, predicted_price IS NULL ORDER BY predicted_price, hour) END AS INTEGER) AS rank,
             CASE confidence_level WHEN 0.90 THEN 1.645 WHEN 0.99 THEN 2.576 ELSE 1.96 END AS z FROM blended)"""

BLEND_LEVEL_SHAPE_SQL = f"WITH {BLEND_CTE} SELECT request_id, hour, raw_price, predicted_price FROM blended"

FORECAST_TIERS_SQL = f"""WITH {BLEND_CTE}
SELECT request_id, hour, rank, CASE WHEN rank IS NULL THEN 'uncategorized' WHEN rank <= 4 THEN 'optimal'
       WHEN rank <= 14 THEN 'moderate' ELSE 'avoid' END AS tier FROM ranked"""

CHEAPEST_HOURS_SQL = f"""WITH {BLEND_CTE}
SELECT request_id, rank, hour, predicted_price FROM ranked WHERE rank <= 4"""

COSTLIEST_HOURS_SQL = f"""WITH {BLEND_CTE},
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY predicted_price DESC, hour DESC) AS k
        FROM blended WHERE predicted_price IS NOT NULL) WHERE k <= 10)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY predicted_price, hour) AS INTEGER) AS position,
       hour, predicted_price FROM top"""

PREDICTION_INTERVAL_SQL = f"""WITH {BLEND_CTE}
SELECT request_id, hour, z, predicted_price - z * 41.55 AS lower_bound, predicted_price + z * 41.55 AS upper_bound
FROM ranked"""

_INSIGHT = """CASE WHEN month IN (5, 6, 7, 8) AND hour BETWEEN 10 AND 16 THEN 'summer_midday'
     WHEN month IN (5, 6, 7, 8) THEN 'summer_other'
     WHEN month IN (11, 12, 1, 2) AND (hour >= 22 OR hour <= 6) THEN 'winter_night'
     WHEN month IN (11, 12, 1, 2) THEN 'winter_other'
     WHEN month IN (3, 4, 9, 10) AND hour BETWEEN 10 AND 15 THEN 'transition_midday'
     WHEN month IN (3, 4, 9, 10) THEN 'transition_other' ELSE 'default' END"""

SEASON_INSIGHT_SQL = f"""WITH {BLEND_CTE}
SELECT request_id, rank, {_INSIGHT} AS insight FROM ranked WHERE rank <= 4"""

_FMT = "printf('%.2f', round(CAST(CAST(round({x}, 9) AS VARCHAR) AS DECIMAL(38, 10)), 2))"

FORMAT_RECOMMENDATION_SQL = f"""WITH {BLEND_CTE}
SELECT request_id, hour,
       CASE WHEN predicted_price IS NOT NULL THEN strftime(slot, '%H:%M') END AS time_text,
       CASE WHEN predicted_price IS NOT NULL THEN {_FMT.format(x="predicted_price")} END AS price_text,
       CASE WHEN predicted_price IS NOT NULL THEN '[' || {_FMT.format(x="predicted_price - z * 41.55")} || ' - '
            || {_FMT.format(x="predicted_price + z * 41.55")} || ']' END AS interval_text
FROM ranked"""

HOURS_BY_INSIGHT_SQL = f"""WITH {BLEND_CTE},
c AS (SELECT request_id, rank, hour, strftime(slot, '%H:%M') AS t, {_INSIGHT} AS insight FROM ranked WHERE rank <= 4),
a AS (SELECT request_id, string_agg(t, ', ' ORDER BY hour) AS all_times FROM c GROUP BY request_id)
SELECT request_id, insight, CAST(min(rank) AS INTEGER) AS first_rank, string_agg(t, ', ' ORDER BY hour) AS times,
       any_value(all_times) AS all_times
FROM c JOIN a USING (request_id) GROUP BY request_id, insight"""

RECURSIVE_FORECAST_SQL = f"""WITH RECURSIVE {FEATURES_CTE}, {REQUESTS_CTE},
state AS (SELECT series_id, arg_max(price_proxy, timestamp) AS s1, arg_max(price_proxy_lag_6h, timestamp) AS s6,
                 arg_max(price_proxy_lag_24h, timestamp) AS s24 FROM features GROUP BY series_id),
steps AS (
  SELECT v.request_id, 1 AS step, 0.5 * st.s1 + 0.3 * st.s6 + 0.2 * st.s24 AS p, st.s1 AS o1, st.s6 AS o6
  FROM valid v LEFT JOIN state st USING (series_id)
  UNION ALL
  SELECT request_id, step + 1, 0.5 * p + 0.3 * o1 + 0.2 * o6, p, o1 FROM steps WHERE step < 24
)
SELECT request_id, CAST(step AS INTEGER) AS step, p AS prediction FROM steps"""

FORECAST_ERRORS_CTE = f"""{GRID_CTE},
filled AS (SELECT series_id, timestamp, {", ".join(
    f"coalesce(last_value({c} IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY timestamp ROWS BETWEEN UNBOUNDED "
    f"PRECEDING AND CURRENT ROW), first_value({c} IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY timestamp "
    f"ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS {c}"
    for c in [*MODEL_FEATURES, "price_proxy"] if c not in (
        "hour_sin", "hour_cos", "weekday_sin", "weekday_cos", "is_weekend", "year", "month", "calendar_week"))}
  FROM gridded),
training AS (SELECT * FROM filled WHERE {" AND ".join(f"{c} IS NOT NULL" for c in [
    "avg_load", "avg_systemimbalance", "avg_netregulationvolume", *RATE_COLUMNS, *LAG_NAMES,
    "price_proxy_lag_1h", "price_proxy_lag_6h", "price_proxy_lag_24h", "price_proxy"])}),
split AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY timestamp) AS rn,
                 count(*) OVER (PARTITION BY series_id) AS n FROM training)"""

CHRONOLOGICAL_SPLIT_SQL = f"""WITH {FORECAST_ERRORS_CTE}
SELECT series_id, timestamp, rn AS row_number, CASE WHEN rn <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split
FROM split"""

FORECAST_ERRORS_SQL = f"""WITH {FORECAST_ERRORS_CTE},
test AS (SELECT * FROM split WHERE rn > floor(0.8 * n)),
pairs AS (SELECT series_id, 'lag_1' AS model, price_proxy - price_proxy_lag_1h AS e FROM test
          UNION ALL SELECT series_id, 'lag_24', price_proxy - price_proxy_lag_24h FROM test)
SELECT series_id, model, count(*) AS n, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse FROM pairs GROUP BY ALL"""

RESOLVE_REQUEST_PROVINCE_SQL = """
SELECT r.request_id, p.province_code, p.display_name, p.province_code IS NOT NULL AS matched
FROM charge_requests r LEFT JOIN province_ref p
  ON replace(replace(lower(nfc_normalize(trim(r.province))), ' ', '_'), '-', '_') = p.province_code"""

_PROVINCE_CODES = (
    ("aldport", "Aldport"), ("capital_ward", "Capital Ward"), ("east_harrow", "East-Harrow"),
    ("fenwick_brabant", "Fenwick-Brabant"), ("kessel", "Kessel"), ("west_harrow", "West-Harrow"),
    ("haindorf", "Haindorf"), ("lièvremont", "Lièvremont"), ("lusk", "Lusk"), ("namberg", "Namberg"),
    ("southmere_brabant", "Southmere Brabant"),
)
_WIND_OF = dict(PROVINCES)


def _province_rows() -> str:
    parts = []
    for code, solar in _PROVINCE_CODES:
        wind = _WIND_OF[solar]
        parts.append(f"SELECT series_id, timestamp, {_sq(code)} AS province_code, "
                     f"area_{compact_name(solar)}_pv_utilization_rate AS solar_rate, "
                     f"area_{compact_name(wind)}_wind_utilization_rate AS wind_rate FROM features")
    return " UNION ALL ".join(parts)


PROVINCE_WIND_RATES_SQL = f"""WITH {FEATURES_CTE}, pr AS ({_province_rows()})
SELECT series_id, timestamp, province_code, solar_rate, wind_rate, solar_rate + wind_rate AS renewable FROM pr"""

_WEEK_ROWS = f"""{FEATURES_CTE}, {REQUESTS_CTE}, pr AS ({_province_rows()}),
vp AS (SELECT v.*, p.province_code FROM valid v JOIN province_ref p
       ON replace(replace(lower(nfc_normalize(trim(v.province))), ' ', '_'), '-', '_') = p.province_code),
rows AS (SELECT vp.request_id, f.hour, f.price_proxy, pr.solar_rate + pr.wind_rate AS renewable
         FROM vp JOIN features f ON f.series_id = vp.series_id AND f.calendar_week = weekofyear(vp.target)
                                AND f.weekday = isodow(vp.target) - 1
         JOIN pr ON pr.series_id = f.series_id AND pr.timestamp = f.timestamp AND pr.province_code = vp.province_code)"""

RENEWABLE_BAND_SQL = f"""WITH {_WEEK_ROWS}
SELECT request_id, hour, avg(renewable) AS renewable_mean, stddev_samp(renewable) AS renewable_std,
       avg(renewable) - stddev_samp(renewable) AS band_low, avg(renewable) + stddev_samp(renewable) AS band_high
FROM rows GROUP BY ALL"""

EXPLORE_SIMILAR_DAYS_SQL = f"""WITH {_WEEK_ROWS},
agg AS (SELECT request_id, hour, count(*) AS rows_used, avg(renewable) AS renewable_mean,
               stddev_samp(renewable) AS renewable_std, quantile_cont(price_proxy, 0.25) AS price_q1,
               quantile_cont(price_proxy, 0.5) AS price_median, quantile_cont(price_proxy, 0.75) AS price_q3
        FROM rows GROUP BY ALL),
ranked AS (SELECT *, CASE WHEN price_median IS NOT NULL THEN row_number() OVER
             (PARTITION BY request_id, price_median IS NULL ORDER BY price_median, hour) END AS rk FROM agg)
SELECT request_id, hour, rows_used, renewable_mean, renewable_std, renewable_mean - renewable_std AS band_low,
       renewable_mean + renewable_std AS band_high, price_q1, price_median, price_q3,
       CASE WHEN rk <= 4 THEN 'optimal' WHEN rk <= 14 THEN 'moderate' ELSE 'avoid' END AS tier
FROM ranked"""

SELECT_BEST_MODEL_SQL = f"""{FORECAST_ERRORS_SQL.replace(
    "SELECT series_id, model, count(*) AS n, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse FROM pairs GROUP BY ALL",
    "")}, metrics AS (SELECT series_id, model, sqrt(avg(e * e)) AS rmse FROM pairs GROUP BY ALL),
ranked AS (SELECT *, CASE WHEN rmse IS NOT NULL THEN row_number() OVER (PARTITION BY series_id, rmse IS NULL
             ORDER BY rmse, CASE model WHEN 'lag_1' THEN 1 ELSE 2 END) END AS position FROM metrics)
SELECT series_id, model, CAST(position AS INTEGER) AS position, coalesce(position = 1, false) AS is_best FROM ranked"""

NULL_COUNTS_SQL = f"""WITH {IMPUTED_CTE},
b AS (UNPIVOT (SELECT {", ".join(f"count(*) - count({c}) AS {c}" for c in MEASURES)} FROM master)
      ON COLUMNS(*) INTO NAME column_name VALUE missing_before),
a AS (UNPIVOT (SELECT {", ".join(f"count(*) - count({c}) AS {c}" for c in MEASURES)} FROM imputed)
      ON COLUMNS(*) INTO NAME column_name VALUE missing_after)
SELECT column_name, b.missing_before, a.missing_after FROM b JOIN a USING (column_name) WHERE b.missing_before > 0"""

_MASTER_TYPES = [("series_id", "string"), ("timestamp", "timestamp_ntz"), *[(c, "int") for c in (
    "year", "month", "weekday", "hour", "calendar_week")], *[(c, "double") for c in MEASURES]]

TABLE_PROFILE_SQL = f"""WITH {MASTER_CTE},
counts AS (UNPIVOT (SELECT {", ".join(f"count({c}) AS {c}" for c, _ in _MASTER_TYPES)} FROM master)
           ON COLUMNS(*) INTO NAME column_name VALUE non_null),
types AS (SELECT * FROM (VALUES {", ".join(f"('{c}', '{t}')" for c, t in _MASTER_TYPES)}) t(column_name, data_type))
SELECT column_name, data_type, non_null, (SELECT count(*) FROM master) AS rows,
       CAST({len(_MASTER_TYPES)} AS INTEGER) AS columns
FROM counts JOIN types USING (column_name)"""

_TRAINING_CTE = f"""{FORECAST_ERRORS_CTE},
framed AS (SELECT series_id, timestamp AS origin, rn, n,
       list(price_proxy) OVER (PARTITION BY series_id ORDER BY timestamp ROWS BETWEEN 167 PRECEDING AND CURRENT ROW)
         AS history,
       list(price_proxy) OVER (PARTITION BY series_id ORDER BY timestamp ROWS BETWEEN 1 FOLLOWING AND 24 FOLLOWING)
         AS target,
       avg_load AS last_load FROM split)"""

SEQUENCE_SAMPLES_SQL = f"""WITH {_TRAINING_CTE}
SELECT series_id, origin, history, target, last_load FROM framed WHERE rn >= 168 AND rn + 24 <= n"""

_CAL_FROM_TS = {
    "hour_sin": "sin(2 * pi() * hour(timestamp) / 24)", "hour_cos": "cos(2 * pi() * hour(timestamp) / 24)",
    "weekday_sin": "sin(2 * pi() * dayofweek(timestamp) / 7)", "weekday_cos": "cos(2 * pi() * dayofweek(timestamp) / 7)",
    "is_weekend": "CAST(dayofweek(timestamp) IN (5, 6) AS DOUBLE)", "year": "CAST(year(timestamp) AS DOUBLE)",
    "month": "CAST(month(timestamp) AS DOUBLE)",
    "calendar_week": "CAST(floor((dayofyear(timestamp) - 1) / 7) + 1 AS DOUBLE)",
}

ASSEMBLE_FEATURE_VECTORS_SQL = f"""WITH {FORECAST_ERRORS_CTE}
SELECT series_id, timestamp,
       [{", ".join(_CAL_FROM_TS.get(c, f"CAST({c} AS DOUBLE)") for c in MODEL_FEATURES)}] AS features,
       price_proxy AS label
FROM training"""

BACKTEST_RECOMMENDATIONS_SQL = f"""WITH {REQUESTS_CTE},
features AS (SELECT series_id, timestamp, CAST(hour(timestamp) AS INTEGER) AS hour, {_PRICE} AS price_proxy
             FROM ({HOURLY_IMBALANCE_SQL}) WHERE avg_systemimbalance IS NOT NULL),
prior AS (SELECT v.request_id, CAST(hour(f.timestamp) AS INTEGER) AS hour, avg(f.price_proxy) AS profile_price
          FROM valid v JOIN features f ON f.series_id = v.series_id AND month(f.timestamp) = month(v.target)
               AND isodow(f.timestamp) = isodow(v.target) AND f.timestamp < CAST(v.target AS TIMESTAMP)
          GROUP BY ALL),
rec AS (SELECT request_id, hour FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY profile_price, hour)
        AS k FROM prior WHERE profile_price IS NOT NULL) WHERE k <= 4),
day AS (SELECT v.request_id, v.series_id, v.target, f.hour, f.price_proxy FROM valid v JOIN features f
        ON f.series_id = v.series_id AND CAST(f.timestamp AS DATE) = v.target WHERE f.price_proxy IS NOT NULL),
best AS (SELECT request_id, hour FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY price_proxy, hour)
         AS k FROM day) WHERE k <= 4),
scored AS (SELECT d.*, r.hour IS NOT NULL AS is_rec, b.hour IS NOT NULL AS is_best FROM day d
           LEFT JOIN rec r USING (request_id, hour) LEFT JOIN best b USING (request_id, hour))
SELECT request_id, series_id, target AS target_date, count(*) AS hours_known,
       count(*) FILTER (WHERE is_rec) AS recommended_hours, count(*) FILTER (WHERE is_rec AND is_best) AS hits,
       avg(price_proxy) FILTER (WHERE is_rec) AS recommended_mean_price,
       avg(price_proxy) FILTER (WHERE is_best) AS cheapest_mean_price,
       avg(price_proxy) FILTER (WHERE is_rec) - avg(price_proxy) FILTER (WHERE is_best) AS regret
FROM scored GROUP BY ALL"""

FUTURE_FEATURES_SQL = f"""WITH {FEATURES_CTE}, {HORIZON_CTE},
prof AS (SELECT series_id, CAST(month(timestamp) AS INTEGER) AS month, CAST(isodow(timestamp) - 1 AS INTEGER) AS weekday,
                CAST(hour(timestamp) AS INTEGER) AS hour, avg(avg_load) AS mean_load FROM features GROUP BY ALL),
pday AS (SELECT series_id, month, weekday, avg(mean_load) AS day_load FROM prof GROUP BY ALL),
state AS (SELECT series_id, arg_max(price_proxy, timestamp) AS lag_1 FROM features GROUP BY series_id)
SELECT h.request_id, h.hour,
       CASE WHEN d.series_id IS NULL THEN 0.0 WHEN p.series_id IS NOT NULL THEN p.mean_load ELSE d.day_load END AS avg_load,
       sin(2 * pi() * h.hour / 24) AS hour_sin, cos(2 * pi() * h.weekday / 7) AS weekday_cos, h.is_weekend,
       st.lag_1 AS price_proxy_lag_1h
FROM horizon h LEFT JOIN prof p USING (series_id, month, weekday, hour) LEFT JOIN pday d USING (series_id, month, weekday)
     LEFT JOIN state st USING (series_id)"""


def _quality(table: str, key: tuple[str, ...], measures: tuple[str, ...]) -> str:
    order = ", ".join(f"{c} NULLS FIRST" for c in ("received_at", "batch_id", *measures))
    w = f"OVER (PARTITION BY {', '.join(key)} ORDER BY {order})"
    same, same_before = (" AND ".join(f"{m} IS NOT DISTINCT FROM lag({m}, {n}) {w}" for m in measures) for n in (1, 2))
    twice = "coalesce(month(ts) = 10 AND day(ts) > 24 AND dayofweek(ts) = 0 AND hour(ts) = 2, false)"
    return f"""SELECT '{table.removesuffix("_raw")}' AS feed, batch_id, count(*) AS rows,
       count(*) FILTER (WHERE received_at > ts + INTERVAL 24 HOUR) AS late_rows,
       count(*) FILTER (WHERE has_prev AND same) AS repeated_rows,
       count(*) FILTER (WHERE has_prev AND NOT same) AS corrected_rows
FROM (SELECT *, row_number() {w} > CASE WHEN {twice} THEN 2 ELSE 1 END AS has_prev,
             ({same}) OR ({twice} AND {same_before}) AS same FROM {table}) GROUP BY batch_id"""


DELIVERY_QUALITY_SQL = " UNION ALL ".join(_quality(t, k, m) for t, (k, m) in {
    "imbalance_raw": (("series_id", "ts"), ("status", "imbalance", "regulation", "positive_price", "negative_price")),
    "solar_raw": (("series_id", "ts", "region"), ("measured", "capacity")),
    "wind_raw": (("series_id", "ts", "region"), ("measured", "capacity")),
    "demand_raw": (("series_id", "ts"), ("total_load",)),
}.items())

BUILD_FEATURE_TABLE_SQL = f"WITH {FEATURES_CTE} SELECT * FROM features"
