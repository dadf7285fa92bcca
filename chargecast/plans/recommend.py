"""Day forecasts to charging advice: blend, bound, tier, label and report.

Each request's day is at most 24 rows, so every window here is partitioned by
request and every group is bounded by the day length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.energy import interval_text, season_insight, two_decimals, z_for_level
from ..operators.ranking import cheapest, costliest, with_tiers

DAY = ("request_id",)

# Forecast error used for intervals when no measured RMSE is supplied (EUR/MWh).
FALLBACK_RMSE = 41.55


def blend_level_shape(df: DataFrame, raw: str = "raw_price", profile: str = "profile_price",
                      day: Sequence[str] = DAY, out: str = "predicted_price") -> DataFrame:
    """Keep the forecast's daily level and take the profile's hourly shape:
    ``mean(raw) + profile[h] - mean(profile)`` within a day, means skipping NULLs."""
    w = Window.partitionBy(*day)
    return df.withColumn(out, F.avg(raw).over(w) + F.col(profile) - F.avg(profile).over(w))


def with_interval(df: DataFrame, price: str = "predicted_price", level: str = "confidence_level",
                  rmse: Column | float = FALLBACK_RMSE) -> DataFrame:
    """Add ``z``, ``lower_bound`` and ``upper_bound`` = price -/+ z * rmse."""
    r = rmse if isinstance(rmse, Column) else F.lit(float(rmse))
    z = z_for_level(F.col(level))
    return df.select("*", z.alias("z"), (F.col(price) - z * r).alias("lower_bound"),
                     (F.col(price) + z * r).alias("upper_bound"))


def with_texts(df: DataFrame, price: str = "predicted_price", slot: str = "slot") -> DataFrame:
    """Add ``time_text`` (HH:mm), ``price_text`` and ``interval_text``; a NULL price gives NULL texts."""
    has = F.col(price).isNotNull()
    return df.select(
        "*",
        # From the wall clock's own parts: formatting would read the slot in the session's time zone.
        F.when(has, F.format_string("%02d:%02d", F.hour(slot), F.minute(slot))).alias("time_text"),
        two_decimals(F.col(price)).alias("price_text"),
        F.when(has, interval_text(F.col("lower_bound"), F.col("upper_bound"))).alias("interval_text"),
    )


def tiers(df: DataFrame, price: str = "predicted_price", day: Sequence[str] = DAY) -> DataFrame:
    """``rank`` by ascending price (ties to the earlier hour) and tier 4 / 10 / rest."""
    return with_tiers(df, price, day)


def cheapest_hours(df: DataFrame, price: str = "predicted_price", k: int = 4, day: Sequence[str] = DAY) -> DataFrame:
    return cheapest(df, price, day, k)


def costliest_hours(df: DataFrame, price: str = "predicted_price", k: int = 10, day: Sequence[str] = DAY) -> DataFrame:
    return costliest(df, price, day, k)


def with_insight(df: DataFrame, month: str = "month", hour: str = "hour") -> DataFrame:
    return df.withColumn("insight", season_insight(F.col(month), F.col(hour)))


def hours_by_insight(cheap: DataFrame, day: Sequence[str] = DAY) -> DataFrame:
    """Group a day's cheapest hours by advice code; list each group's times in clock order.

    ``first_rank`` is the group's lowest rank; ``all_times`` lists every cheap
    hour of the day in clock order. Groups hold at most the k cheap hours.
    """
    by_hour = F.array_sort(F.collect_list(F.struct("hour", "time_text")))
    groups = cheap.groupBy(*day, "insight").agg(
        F.min("rank").cast("int").alias("first_rank"),
        F.array_join(F.transform(by_hour, lambda s: s["time_text"]), ", ").alias("times"),
    )
    whole = cheap.groupBy(*day).agg(
        F.array_join(F.transform(by_hour, lambda s: s["time_text"]), ", ").alias("all_times"))
    return groups.join(whole, list(day))


_ITEM = ("time_text", "price_text", "interval_text", "insight")


def report(hours: DataFrame, day: Sequence[str] = DAY, extra: Sequence[str] = ()) -> DataFrame:
    """One row per day with ``optimal``, ``moderate`` and ``avoid`` lists in ascending price order.

    Each item is ``(time_text, price_text, interval_text, insight)``; only the
    optimal hours carry an insight. ``hours`` needs ``rank``, ``tier``, the
    texts and ``insight``.
    """
    lists = []
    for tier in ("optimal", "moderate", "avoid"):
        item = F.struct(
            F.col("rank").alias("_r"), F.col("time_text"), F.col("price_text"), F.col("interval_text"),
            (F.col("insight") if tier == "optimal" else F.lit(None).cast("string")).alias("insight"),
        )
        picked = F.array_sort(F.collect_list(F.when(F.col("tier") == tier, item)))
        lists.append(F.transform(picked, lambda s: F.struct(*[s[c].alias(c) for c in _ITEM])).alias(tier))
    return hours.groupBy(*day, *extra).agg(*lists)


def register_forecast(state: Column, weights: tuple[float, float, float], steps: int = 24) -> Column:
    """Recursive forecast with a linear model on a three-slot lag register, as one expression.

    ``state`` is a struct ``(s1, s6, s24)``. Each step predicts
    ``w1*s1 + w6*s6 + w24*s24`` and shifts the register to ``(p, s1, s6)``.
    Returns the array of ``steps`` predictions; a NULL propagates onwards.
    """
    w1, w6, w24 = (F.lit(float(w)) for w in weights)
    init = F.struct(
        state["s1"].cast("double").alias("s1"), state["s6"].cast("double").alias("s6"),
        state["s24"].cast("double").alias("s24"), F.array().cast("array<double>").alias("preds"),
    )

    def step(acc, _):
        p = w1 * acc["s1"] + w6 * acc["s6"] + w24 * acc["s24"]
        return F.struct(p.alias("s1"), acc["s1"].alias("s6"), acc["s6"].alias("s24"),
                        F.concat(acc["preds"], F.array(p)).alias("preds"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), init, step)["preds"]
