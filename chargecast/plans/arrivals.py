"""Prices as they were known: feeds on two time axes, when a reading was taken and when it arrived.

A reading counts as known after ``days`` midnights when it had arrived before the ``days``-th midnight
after the start of its own day. Hourly sums by that number hold everything there is to know: running
totals over them give an hour's price as it stood at any midnight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import hour_floor
from ..functions.energy import price_proxy
from .master import ALLOWED_STATUS, KEYS

IMBALANCE = ("imbalance", "positive_price", "negative_price")
# Hours before midnight whose prices are features of the whole next day.
LAGS = (1, 6, 24)


def midnights_until_known(ts: str = "ts", received: str = "received_at") -> Column:
    """How many midnights after the start of a reading's day it was first there; 1 if it came on that day."""
    return (F.datediff(F.to_date(received), F.to_date(ts)) + 1).cast("int")


def sums_by_arrival(feed: DataFrame, measures: Sequence[str], keys: Sequence[str] = KEYS) -> DataFrame:
    """Sum and count of every measure per series, hour and ``days`` until known, without NULLs and NaNs.

    Spark adds up most rows before the shuffle, so a series with many rows costs no more than its hours.
    """
    known = {m: F.when(~F.isnan(m), F.col(m)) for m in measures}
    return feed.groupBy(*keys, hour_floor(F.col("ts")).alias("timestamp"), midnights_until_known().alias("days")).agg(
        *[F.coalesce(F.sum(v), F.lit(0.0)).alias(f"{m}_sum") for m, v in known.items()],
        *[F.count(v).alias(f"{m}_n") for m, v in known.items()])


def known_mean(measure: str, total) -> Column:
    return F.try_divide(total(f"{measure}_sum"), total(f"{measure}_n"))


def until_midnight(column: str) -> Column:
    """What had arrived of an hour by the midnight after it, from the columns of ``sums_by_arrival``."""
    return F.sum(F.when(F.col("days") <= 1, F.col(column)))


def of_next_day(hourly: DataFrame, name: str, keys: Sequence[str] = KEYS) -> DataFrame:
    """The known values of each day, as a map ``name`` by hour, under the date that follows (``_date``)."""
    return hourly.where("value IS NOT NULL").groupBy(*keys, F.date_add(F.to_date("timestamp"), 1).alias("_date")).agg(
        F.map_from_entries(F.collect_list(F.struct(F.hour("timestamp"), "value"))).alias(name))


def hour_price(total) -> Column:
    """An hour's price from the totals that ``total`` gives for the columns of ``sums_by_arrival``."""
    return price_proxy(*[known_mean(m, total) for m in IMBALANCE])


def validated(imbalance: DataFrame) -> DataFrame:
    return imbalance.where(F.col("status").isin(*ALLOWED_STATUS))


def point_in_time_rows(imbalance: DataFrame, demand: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Day-ahead training rows with features from only what had arrived by the midnight before each day.

    One row per series and hour with a price. ``label`` is that price by all readings, corrections
    included. The features are prices of the day before, as known at midnight: of the hours 1, 6 and 24
    hours before it and of the same hour, and that hour's load. What had not arrived is NULL.

    All of these hours lie on the day before, so what is known of one day fits into one row of 24 hours,
    which joins the next day's rows.
    """
    prices = sums_by_arrival(validated(imbalance), IMBALANCE, keys).groupBy(*keys, "timestamp").agg(
        hour_price(F.sum).alias("label"), hour_price(until_midnight).alias("value"))
    loads = sums_by_arrival(demand, ["total_load"], keys).groupBy(*keys, "timestamp").agg(
        known_mean("total_load", until_midnight).alias("value"))

    rows = prices.where("label IS NOT NULL").select(*keys, "timestamp", "label", F.to_date("timestamp").alias("_date"))
    for known, name in ((prices, "_prices"), (loads, "_loads")):
        rows = rows.join(of_next_day(known, name, keys), [*keys, "_date"], "left")
    hour = F.hour("timestamp")
    return rows.select(*keys, "timestamp", "label",
                       *[F.try_element_at("_prices", F.lit(24 - lag)).alias(f"price_{lag}h") for lag in LAGS],
                       F.try_element_at("_prices", hour).alias("price_day_before"),
                       F.try_element_at("_loads", hour).alias("load_day_before"))


def price_settling(imbalance: DataFrame, keys: Sequence[str] = KEYS, same: float = 1e-9) -> DataFrame:
    """How far hourly prices are from their final values after each number of midnights.

    One row per series and ``days`` that occurs in it: its hours with a final price, how many had a price
    by then, and the mean and largest absolute difference from the final one. Differences below ``same``
    come from rounding and count as none.
    """
    arrivals = sums_by_arrival(validated(imbalance), IMBALANCE, keys)
    so_far = Window.partitionBy(*keys, "timestamp").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys, "timestamp")
    states = arrivals.select(
        *keys, "timestamp", "days", F.lead("days").over(Window.partitionBy(*keys, "timestamp").orderBy("days")).alias("_until"),
        hour_price(lambda c: F.sum(c).over(so_far)).alias("_price"), hour_price(lambda c: F.sum(c).over(whole)).alias("_final"))
    states = states.where("_final IS NOT NULL")
    # A price stands from its arrival to the next one, so it counts for all days of the series in between.
    steps = states.groupBy(*keys).agg(F.array_sort(F.collect_set("days")).alias("_days"),
                                      F.count_distinct("timestamp").alias("hours"))
    gap = F.abs(F.col("_price") - F.col("_final"))
    stands = F.filter("_days", lambda d: (d >= F.col("days")) & (F.col("_until").isNull() | (d < F.col("_until"))))
    gaps = states.join(steps, list(keys)).select(*keys, "hours", F.when(gap < same, 0.0).otherwise(gap).alias("_gap"),
                                                 F.explode(stands).alias("days"))
    return gaps.groupBy(*keys, "days").agg(
        F.first("hours").alias("hours"), F.count("_gap").alias("known_hours"), F.avg("_gap").alias("mean_gap"),
        F.max("_gap").alias("max_gap"))
