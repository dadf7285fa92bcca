"""Reference statements (DuckDB) for the jobs in ``deliveries``, written without their shortcuts."""

from __future__ import annotations

from .reference_sql import _INSIGHT, _PRICE, HOUR, MASTER_CTE, NUMERIC_OK, RATE_COLUMNS, _rates


def _avg(column: str) -> str:
    return f"avg({column}) FILTER (WHERE NOT isnan({column}))"


_HOUR_PRICE = f"CASE WHEN {_avg('imbalance')} > 0 THEN {_avg('positive_price')} ELSE {_avg('negative_price')} END"
_READINGS = f"SELECT *, {HOUR} AS h FROM imbalance_raw WHERE status IN ('Validated', 'Non-validated')"


def _known(name: str, hour: str) -> str:
    """The price of another hour by the readings that had arrived before the row's day began."""
    return f"""{name} AS (SELECT l.series_id, l.timestamp, {_HOUR_PRICE} AS {name} FROM labelled l
    JOIN readings r ON r.series_id = l.series_id AND r.h = {hour} AND r.received_at < CAST(l.timestamp AS DATE)
    GROUP BY ALL)"""


_KNOWN = {f"price_{n}h": f"CAST(CAST(l.timestamp AS DATE) AS TIMESTAMP) - INTERVAL {n} HOUR" for n in (1, 6, 24)} | {
    "price_day_before": "l.timestamp - INTERVAL 24 HOUR"}

POINT_IN_TIME_TRAINING_SET_SQL = f"""WITH readings AS ({_READINGS}),
labelled AS (SELECT * FROM (SELECT series_id, h AS timestamp, {_HOUR_PRICE} AS label FROM readings GROUP BY ALL)
             WHERE label IS NOT NULL),
{", ".join(_known(name, hour) for name, hour in _KNOWN.items())},
loads AS (SELECT l.series_id, l.timestamp, {_avg("total_load")} AS load_day_before FROM labelled l
          JOIN demand_raw d ON d.series_id = l.series_id AND date_trunc('hour', d.ts) = l.timestamp - INTERVAL 24 HOUR
               AND d.received_at < CAST(l.timestamp AS DATE) GROUP BY ALL)
SELECT series_id, timestamp, label, {", ".join(_KNOWN)}, load_day_before FROM labelled
{" ".join(f"LEFT JOIN {t} USING (series_id, timestamp)" for t in (*_KNOWN, "loads"))}"""

PRICE_SETTLING_SQL = f"""WITH readings AS (
    SELECT *, CAST(datediff('day', CAST(ts AS DATE), CAST(received_at AS DATE)) + 1 AS INTEGER) AS days FROM ({_READINGS})),
final AS (SELECT * FROM (SELECT series_id, h, {_HOUR_PRICE} AS price FROM readings GROUP BY ALL) WHERE price IS NOT NULL),
kept AS (SELECT r.* FROM readings r JOIN final USING (series_id, h)),
steps AS (SELECT DISTINCT series_id, days FROM kept),
known AS (SELECT s.series_id, s.days, k.h, {_HOUR_PRICE} AS price FROM steps s
          JOIN kept k ON k.series_id = s.series_id AND k.days <= s.days GROUP BY ALL),
gaps AS (SELECT k.series_id, k.days, CASE WHEN abs(k.price - f.price) < 1e-9 THEN 0 ELSE abs(k.price - f.price) END AS gap
         FROM known k JOIN final f USING (series_id, h))
SELECT series_id, days, (SELECT count(*) FROM final f WHERE f.series_id = gaps.series_id) AS hours,
       count(gap) AS known_hours, avg(gap) AS mean_gap, max(gap) AS max_gap
FROM gaps GROUP BY series_id, days"""

_USABLE = {
    "imbalance": "status IN ('Validated', 'Non-validated')", "solar": "measured IS NOT NULL AND NOT isnan(measured)",
    "wind": f"region IS NOT NULL AND {NUMERIC_OK}", "demand": "total_load IS NOT NULL AND NOT isnan(total_load)"}
_FEED_ROWS = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, series_id, {HOUR} AS h, coalesce({usable}, false) AS usable FROM {feed}_raw"
    for feed, usable in _USABLE.items())

FEED_OUTAGES_SQL = f"""WITH rows AS ({_FEED_ROWS}),
span AS (SELECT series_id, min(h) AS first, max(h) AS last FROM rows WHERE usable GROUP BY series_id),
hours AS (SELECT series_id, h, row_number() OVER (PARTITION BY series_id ORDER BY h) AS n
          FROM (SELECT series_id, unnest(generate_series(first, last, INTERVAL 1 HOUR)) AS h FROM span)
          WHERE NOT (month(h) = 3 AND day(h) > 24 AND dayofweek(h) = 0 AND hour(h) = 2)),
grid AS (SELECT feed, hours.* FROM hours, (SELECT unnest(['imbalance', 'solar', 'wind', 'demand']) AS feed)),
missing AS (SELECT g.feed, g.series_id, g.h, g.n, count(r.h) AS rows FROM grid g LEFT JOIN rows r USING (feed, series_id, h)
            GROUP BY ALL HAVING count(*) FILTER (WHERE r.usable) = 0),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY feed, series_id ORDER BY n) AS run FROM missing)
SELECT feed, series_id, min(h) AS first_hour, max(h) AS last_hour, count(*) AS hours,
       CAST(sum(rows) AS BIGINT) AS unusable_rows FROM runs GROUP BY feed, series_id, run"""


def _mean(columns: list[str]) -> str:
    return f"list_avg([{', '.join(columns)}])"


def _corr(column: str) -> str:
    both = f"FILTER (WHERE {column} IS NOT NULL)"
    return f"""CASE WHEN min(price) {both} < max(price) {both} AND min({column}) < max({column})
    THEN corr(price, {column}) END AS {column}_corr"""


CHECK_ADVICE_CLAIMS_SQL = f"""WITH {MASTER_CTE},
rates AS (SELECT series_id, timestamp, month, hour, avg_load AS load, {_PRICE} AS price, {_rates()} FROM master),
r AS (SELECT series_id, {_INSIGHT} AS insight, price, load, {_mean([c for c in RATE_COLUMNS if "_pv_" in c])} AS solar,
             {_mean([c for c in RATE_COLUMNS if "_wind_" in c])} AS wind FROM rates WHERE price IS NOT NULL),
found AS (SELECT series_id, insight, count(*) AS hours, avg(price) AS mean_price, {_corr("solar")}, {_corr("wind")},
                 {_corr("load")} FROM r GROUP BY ALL)
SELECT series_id, insight, hours, mean_price,
       (SELECT avg(price) FROM r WHERE r.series_id = found.series_id AND r.insight <> found.insight
        AND split_part(r.insight, '_', 1) = split_part(found.insight, '_', 1)) AS other_mean_price,
       solar_corr, wind_corr, load_corr FROM found"""

_GREEN = ("area_veldland_pv_production", "area_offshore_wind_production", "area_northvale_wind_production",
          "area_southmere_wind_production")

GREEN_VERSUS_CHEAP_HOURS_SQL = f"""WITH {MASTER_CTE},
r AS (SELECT series_id, CAST(timestamp AS DATE) AS day, timestamp, {_PRICE} AS price, ({" + ".join(_GREEN)}) / avg_load AS share
      FROM master WHERE avg_load > 0),
n AS (SELECT *, row_number() OVER (PARTITION BY series_id, day ORDER BY price, timestamp) <= 4 AS cheap,
             row_number() OVER (PARTITION BY series_id, day ORDER BY share DESC, timestamp) <= 4 AS green
      FROM r WHERE price IS NOT NULL AND share IS NOT NULL AND NOT isnan(price) AND NOT isnan(share))
SELECT series_id, day, CAST(count(*) AS INTEGER) AS hours, avg(price) AS day_price, avg(share) AS day_share,
       avg(price) FILTER (WHERE cheap) AS cheap_price, avg(share) FILTER (WHERE cheap) AS cheap_share,
       avg(price) FILTER (WHERE green) AS green_price, avg(share) FILTER (WHERE green) AS green_share,
       CAST(count(*) FILTER (WHERE cheap AND green) AS INTEGER) AS shared_hours FROM n GROUP BY ALL"""
