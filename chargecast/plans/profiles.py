"""Similar-day history: selections, hourly profiles and the request horizon.

A profile is computed once for all requests, grouped by
``(series, month, weekday, hour)`` (at most 2,016 rows per series), then joined
to the requests, instead of filtering history once per request.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import encodings, iso_week, weekday_monday
from ..operators.ranking import cheapest
from ..operators.series import latest_row
from .features import TARGET, Geography, model_features, rate_lag_columns
from .master import KEYS

def similar_days_by_month(features: DataFrame, requests: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per valid request, its series' history rows with the target date's month and weekday (Monday = 0).

    Both are recomputed from the timestamp. All years count, including rows on
    or after the target date.
    """
    hist = features.select(*keys, "timestamp", F.month("timestamp").alias("_m"),
                           weekday_monday(F.col("timestamp")).alias("_wd"))
    req = requests.select("request_id", *keys, F.month("target").alias("_m"),
                          weekday_monday(F.col("target")).alias("_wd"))
    return req.join(hist, [*keys, "_m", "_wd"]).select("request_id", *keys, "timestamp")


def similar_days_by_week(features: DataFrame, requests: DataFrame, keys: Sequence[str] = KEYS,
                         columns: Sequence[str] = (), carry: Sequence[str] = ()) -> DataFrame:
    """Per valid request, history rows whose stored week (7-day blocks) equals the date's ISO week
    and whose stored weekday (Sunday = 0) equals the date's Monday-based weekday.

    This mixes the two calendars as the exploration view always has: a Monday
    request selects Sundays.
    """
    hist = features.select(*keys, "timestamp", F.col("calendar_week").alias("_w"),
                           F.col("weekday").alias("_wd"), *columns)
    req = requests.select("request_id", *keys, *carry, iso_week(F.col("target")).alias("_w"),
                          weekday_monday(F.col("target")).alias("_wd"))
    return req.join(hist, [*keys, "_w", "_wd"]).drop("_w", "_wd")


def profile_columns(geo: Geography) -> list[str]:
    """Covariates averaged into the similar-day profile: the model's covariates and their lags."""
    return ["avg_load", "avg_systemimbalance", "avg_netregulationvolume", *geo.rate_columns,
            *rate_lag_columns(geo)]


def similar_day_profile(features: DataFrame, columns: Sequence[str], keys: Sequence[str] = KEYS) -> DataFrame:
    """Per series, month, weekday (Monday = 0) and hour: row count, mean price and mean of each column.

    Output columns: ``n_rows``, ``mean_price`` and ``mean_<column>``.
    """
    return features.groupBy(
        *keys, F.month("timestamp").cast("int").alias("month"),
        weekday_monday(F.col("timestamp")).alias("weekday"), F.hour("timestamp").cast("int").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(TARGET).alias("mean_price"),
        *[F.avg(c).alias(f"mean_{c}") for c in columns],
    )


def typical_cheapest_hours(profile: DataFrame, k: int = 4, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per series, month and weekday, the ``k`` hours with the lowest mean price (ties to the earlier hour)."""
    return cheapest(profile, "mean_price", [*keys, "month", "weekday"], k).select(
        *keys, "month", "weekday", "rank", "hour", "mean_price"
    )


def forecast_horizon(requests: DataFrame, steps: int = 24, keys: Sequence[str] = KEYS,
                     carry: Sequence[str] = ()) -> DataFrame:
    """Expand each valid request into ``steps`` hourly slots from 00:00 of its date (wall clock)."""
    exploded = requests.select(
        "request_id", *keys, "target", *carry, F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("step")
    )
    t = F.col("target")
    wd = weekday_monday(t)
    return exploded.select(
        "request_id", *keys, "target", *carry,
        F.col("step").cast("int").alias("step"),
        F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.col("step"), F.lit(0), F.lit(0)).alias("slot"),
        F.col("step").cast("int").alias("hour"),
        F.year(t).cast("int").alias("year"),
        F.month(t).cast("int").alias("month"),
        wd.alias("weekday"),
        iso_week(t).alias("iso_week"),
        wd.isin(5, 6).cast("int").alias("is_weekend"),
    )


def profile_or_default(horizon: DataFrame, profile: DataFrame, value_columns: Sequence[str],
                       keys: Sequence[str] = KEYS, default: float = 0.0) -> DataFrame:
    """Attach profile values to each request slot.

    A slot whose hour is in the profile takes that hour's values. When the
    series has profile rows for the month and weekday but not this hour, the
    mean over the existing hours is used and ``imputed`` is true. Without any
    such rows every value is ``default`` and ``has_history`` is false.
    """
    day_keys = [*keys, "month", "weekday"]
    prof = profile.select(*day_keys, "hour", F.lit(True).alias("_hour_hit"),
                          *[F.col(c).alias(f"_p_{c}") for c in value_columns])
    day = profile.groupBy(*day_keys).agg(
        F.lit(True).alias("_has"), *[F.avg(c).alias(f"_d_{c}") for c in value_columns])
    out = horizon.join(prof, [*day_keys, "hour"], "left").join(day, day_keys, "left")
    has = F.col("_has").isNotNull()
    own_hour = F.col("_hour_hit").isNotNull()
    values = [
        F.when(~has, F.lit(default)).when(own_hour, F.col(f"_p_{c}")).otherwise(F.col(f"_d_{c}")).alias(c)
        for c in value_columns
    ]
    return out.select(*horizon.columns, *values, has.alias("has_history"), (has & ~own_hour).alias("imputed"))


def latest_state(features: DataFrame, lags: Sequence[int] = (6, 24), keys: Sequence[str] = KEYS) -> DataFrame:
    """Per series, the last timestamp and the target values that seed a recursive forecast:
    ``lag_1`` = the last price, ``lag_6`` and ``lag_24`` = its stored row lags."""
    cols = [TARGET, *[f"{TARGET}_lag_{n}h" for n in lags]]
    last = latest_row(features, cols, keys)
    return last.select(
        *keys, "last_timestamp", F.col(TARGET).alias("lag_1"),
        *[F.col(f"{TARGET}_lag_{n}h").alias(f"lag_{n}") for n in lags],
    )


def future_features(horizon_with_profile: DataFrame, state: DataFrame, geo: Geography,
                    keys: Sequence[str] = KEYS) -> DataFrame:
    """Model input for each future slot, in the model's feature order.

    Calendar values come from the slot (ISO week as ``calendar_week``, weekday
    encodings Monday-based); covariates and their lags are the profile means;
    the target lags are the series' latest state.
    """
    enc = encodings(F.col("hour"), F.col("weekday"))
    joined = horizon_with_profile.join(state.select(*keys, "lag_1", "lag_6", "lag_24"), list(keys), "left")
    calendar = {**enc, "year": F.col("year"), "month": F.col("month"), "calendar_week": F.col("iso_week")}
    lag_map = {f"{TARGET}_lag_1h": F.col("lag_1"), f"{TARGET}_lag_6h": F.col("lag_6"),
               f"{TARGET}_lag_24h": F.col("lag_24")}
    cols = []
    for name in model_features(geo):
        if name in calendar:
            cols.append(calendar[name].alias(name))
        elif name in lag_map:
            cols.append(lag_map[name].cast("double").alias(name))
        else:
            cols.append(F.col(f"mean_{name}").alias(name))
    return joined.select("request_id", *keys, "slot", "step", "hour", "has_history", *cols)


def prior_similar_profile(prices: DataFrame, requests: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per request and hour, the mean price of the series' earlier days with the target's month
    and weekday (Monday = 0): only history strictly before the target date counts."""
    hist = prices.select(*keys, "timestamp", TARGET, F.month("timestamp").alias("_m"),
                         weekday_monday(F.col("timestamp")).alias("_wd"))
    req = requests.select("request_id", *keys, F.col("target").cast("timestamp_ntz").alias("_from"),
                          F.month("target").alias("_m"), weekday_monday(F.col("target")).alias("_wd"))
    rows = req.join(hist, [*keys, "_m", "_wd"]).where(F.col("timestamp") < F.col("_from"))
    return rows.groupBy("request_id", F.hour("timestamp").cast("int").alias("hour")).agg(
        F.avg(TARGET).alias("profile_price"), F.count(F.lit(1)).alias("profile_rows"))
