"""Master table to feature table, and feature table to a gap-free training set.

Feature table (one row per master row): impute measures by group mean, derive
the price target and utilization rates, drop the regional roll-ups, add row
lags and cyclical calendar encodings. Imputation comes before the target and
the rates, so both are computed on filled values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import encodings, sunday_calendar
from ..functions.energy import price_proxy, utilization_rate
from ..functions.text import compact_name
from ..operators.series import add_lags, forward_backward_fill, impute_group_mean, regular_grid
from .master import KEYS, measure_columns

TARGET = "price_proxy"
LAGS = (1, 6, 24)
CALENDAR = ("year", "month", "weekday", "hour", "calendar_week")
ENCODINGS = ("hour_sin", "hour_cos", "weekday_sin", "weekday_cos", "is_weekend")


@dataclass(frozen=True)
class Geography:
    """Provinces with their solar region and the wind region whose rate they use.

    ``provinces`` holds ``(province_code, solar_region, wind_region)`` ordered
    by wind region, then code.
    """

    provinces: tuple[tuple[str, str, str], ...]

    @property
    def solar_names(self) -> list[str]:
        return [compact_name(s) for _, s, _ in self.provinces]

    @property
    def wind_names(self) -> list[str]:
        return sorted({compact_name(w) for _, _, w in self.provinces})

    def solar_rate(self, code: str) -> str:
        for c, s, _ in self.provinces:
            if c == code:
                return f"area_{compact_name(s)}_pv_utilization_rate"
        raise KeyError(code)

    def wind_rate(self, code: str) -> str:
        for c, _, w in self.provinces:
            if c == code:
                return f"area_{compact_name(w)}_wind_utilization_rate"
        raise KeyError(code)

    @property
    def rate_columns(self) -> list[str]:
        return [f"area_{n}_pv_utilization_rate" for n in self.solar_names] + [
            f"area_{n}_wind_utilization_rate" for n in self.wind_names
        ]


def load_geography(province_ref: DataFrame) -> Geography:
    """Collect the province dimension (a fixed, small table) into a :class:`Geography`."""
    rows = province_ref.select("province_code", "solar_region", "wind_region").distinct().collect()
    ordered = sorted((r[0], r[1], r[2]) for r in rows)
    ordered.sort(key=lambda t: t[2])
    return Geography(tuple(ordered))


def rate_lag_columns(geo: Geography, lags: Sequence[int] = LAGS) -> list[str]:
    return [f"{c}_lag_{n}h" for c in geo.rate_columns for n in lags]


def target_lag_columns(lags: Sequence[int] = LAGS) -> list[str]:
    return [f"{TARGET}_lag_{n}h" for n in lags]


def with_price_and_rates(master: DataFrame, geo: Geography, keys: Sequence[str] = KEYS) -> DataFrame:
    """Add the price target and the utilization rates; drop production and capacity
    columns that the rates replace and the solar roll-ups (country and halves).

    Wind regions without a province (offshore) keep their production and capacity.
    """
    cols = set(master.columns)

    def col_or_null(name: str):
        return F.col(name) if name in cols else F.lit(None).cast("double")

    rates = []
    for n in geo.solar_names:
        rates.append(utilization_rate(col_or_null(f"area_{n}_pv_production"), col_or_null(f"area_{n}_pv_capacity"))
                     .alias(f"area_{n}_pv_utilization_rate"))
    for n in geo.wind_names:
        rates.append(utilization_rate(col_or_null(f"area_{n}_wind_production"),
                                      col_or_null(f"area_{n}_wind_capacity")).alias(f"area_{n}_wind_utilization_rate"))
    rated_wind = {f"area_{n}_wind_{m}" for n in geo.wind_names for m in ("production", "capacity")}
    kept = [
        c for c in master.columns
        if c not in (*keys, "timestamp", *CALENDAR) and "_pv_" not in c and c not in rated_wind
    ]
    target = price_proxy(F.col("avg_systemimbalance"), F.col("avg_positive_price"), F.col("avg_negative_price"))
    return master.select(*keys, "timestamp", *CALENDAR, *kept, target.alias(TARGET), *rates)


def build_features(master: DataFrame, geo: Geography, keys: Sequence[str] = KEYS,
                   lags: Sequence[int] = LAGS) -> DataFrame:
    """The feature table: one row per master row, 73 columns besides keys and timestamp.

    The master is hash-partitioned by series once; that partitioning satisfies
    both the imputation window (series, month, weekday, hour) and the lag
    windows (series), so the whole table costs a single shuffle. An hourly
    series is bounded by its time span, so one series per task is safe.
    """
    imputed = impute_group_mean(master.repartition(*keys), measure_columns(master, keys), keys=keys)
    priced = with_price_and_rates(imputed, geo, keys)
    lagged = add_lags(priced, geo.rate_columns, lags, keys)
    enc = encodings(F.col("hour"), F.col("weekday"))
    with_enc = lagged.select("*", *[c.alias(n) for n, c in enc.items()])
    return add_lags(with_enc, [TARGET], lags, keys)


def model_features(geo: Geography, lags: Sequence[int] = LAGS) -> list[str]:
    """The model's feature order, shared by training and scoring."""
    return [
        "avg_load", "avg_systemimbalance", "avg_netregulationvolume",
        *geo.rate_columns,
        *rate_lag_columns(geo, lags),
        *ENCODINGS[:4], "is_weekend",
        "year", "month", "calendar_week",
        *target_lag_columns(lags),
    ]


# Features requested by the model specification that the feature table does not build.
UNBUILT_FEATURES = (
    "avg_load_lag_1h", "avg_load_lag_24h", "avg_systemimbalance_lag_1h", "avg_systemimbalance_lag_24h",
)

CALENDAR_FEATURES = ("hour_sin", "hour_cos", "weekday_sin", "weekday_cos", "is_weekend",
                     "year", "month", "calendar_week")


def wanted_features(geo: Geography) -> list[str]:
    return model_features(geo) + list(UNBUILT_FEATURES)


def feature_groups(columns: Sequence[str], wanted: Sequence[str]) -> list[tuple[str, bool, int | None, str]]:
    """Per wanted name: present, 1-based position among present names, and group
    (calendar, target_lag or covariate). Pure metadata over a schema."""
    present_cols = set(columns)
    out, pos = [], 0
    for name in wanted:
        here = name in present_cols
        if here:
            pos += 1
        group = "calendar" if name in CALENDAR_FEATURES else (
            "target_lag" if name.startswith(f"{TARGET}_lag_") else "covariate")
        out.append((name, here, pos if here else None, group))
    return out


def build_training_set(features: DataFrame, geo: Geography, keys: Sequence[str] = KEYS) -> DataFrame:
    """Gap-free, fully filled training matrix: features, target and ``is_filled``.

    Missing hours are inserted on a regular hourly grid. Calendar features are
    recomputed from the timestamp on inserted rows; measures, lags and the
    target are filled forward, then backward. Rows still missing anything
    (a column empty for the whole series) are dropped.
    """
    names = [c for c in model_features(geo) if c in features.columns]
    grid = regular_grid(features.select(*keys, "timestamp", *names, TARGET), keys)
    cal = sunday_calendar(F.col("timestamp"))
    enc = encodings(cal["hour"], cal["weekday"])
    recomputed = {**{k: v for k, v in cal.items() if k in names}, **{k: v for k, v in enc.items() if k in names}}
    grid = grid.select(
        *[recomputed[c].alias(c) if c in recomputed else F.col(c) for c in grid.columns]
    )
    fill_cols = [c for c in names if c not in recomputed] + [TARGET]
    filled = forward_backward_fill(grid, fill_cols, keys)
    return filled.dropna(subset=[*names, TARGET]).select(*keys, "timestamp", "is_filled", *names, TARGET)
