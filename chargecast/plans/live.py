"""Day-ahead prices from live data: a linear model per series that is renewed every midnight.

Each forecast uses only what the feeds had delivered by the midnight before its day, for the prices the
model learned from as well as for its inputs. A price is learned from once, as it stood at the first
midnight that knew it. Sums over such prices only grow, so running totals hold the model of every midnight.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import tau

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import numeric_text_value
from ..session import cut_lineage
from .arrivals import IMBALANCE, hour_price, known_mean, of_next_day, sums_by_arrival, until_midnight, validated
from .master import KEYS, solar_kept, wind_kept

# The model starts from the mean price; this many hours of prices weigh as much as that start.
PRIOR_HOURS = 168.0
# Inputs with less than this share of their size as spread are taken for constant.
_CONSTANT = 1e-9


def _prices(imbalance: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every hour that ever had a price: its final price (``label``), the price that the next midnight knew
    (``value``), and the price and date of the first midnight that knew one (``learned``, ``_from``)."""
    arrivals = sums_by_arrival(validated(imbalance), IMBALANCE, keys)
    so_far = Window.partitionBy(*keys, "timestamp").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    price = hour_price(lambda c: F.sum(c).over(so_far))
    first = F.min(F.when(F.col("_price").isNotNull(), F.struct("days", "_price")))
    return arrivals.withColumn("_price", price).groupBy(*keys, "timestamp").agg(
        hour_price(F.sum).alias("label"), hour_price(until_midnight).alias("value"), first.alias("_first")).where(
        "_first IS NOT NULL OR label IS NOT NULL").select(
        *keys, "timestamp", "label", "value", F.col("_first._price").alias("learned"),
        # A reading dated ahead is learned from once its own day has begun, as its inputs are.
        F.date_add(F.to_date("timestamp"), F.greatest("_first.days", F.lit(0))).alias("_from"))


def _coming_day(prices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The 24 hours of the day after the last one with a label."""
    start = F.date_add(F.max(F.to_date("timestamp")), 1).cast("timestamp_ntz")
    return prices.where("label IS NOT NULL").groupBy(*keys).agg(start.alias("_start")).select(
        *keys, F.explode(F.sequence("_start", F.col("_start") + F.expr("INTERVAL 23 HOURS"), F.expr("INTERVAL 1 HOUR"))).alias(
            "timestamp"))


def _inputs(feeds: Sequence[str]) -> list[Column]:
    """Model inputs of an hour: the day before by feed, and the calendar.

    A feed's missing hour takes the mean of its day; a feed that was silent all day says so by a flag.
    """
    hour, out = F.hour("timestamp"), []
    for feed in feeds:
        day = F.map_values(feed)
        mean = F.aggregate(day, F.lit(0.0), lambda a, v: a + v) / F.size(day)
        out += [F.coalesce(F.try_element_at(feed, hour), mean, F.lit(0.0)), F.col(feed).isNull().cast("double")]
    last = F.coalesce(F.try_element_at(feeds[0], F.lit(23)), out[0])
    angle = hour * tau / 24
    return [*out, last, F.sin(angle), F.cos(angle), (F.weekday("timestamp") >= 5).cast("double")]


def _fit(sums: pd.Series) -> pd.Series:
    """Intercept and coefficients from the sums of products of (1, inputs, price), all models at once."""
    held = sums.notna().to_numpy()
    out = pd.Series([None] * len(sums), index=sums.index, dtype=object)
    if not held.any():
        return out
    flat = np.stack(sums[held].to_list()).astype(float)
    size = int((np.sqrt(8 * flat.shape[1] + 1) - 1) / 2)
    row, column = np.triu_indices(size)
    products = np.zeros((len(flat), size, size))
    products[:, row, column] = products[:, column, row] = flat
    n = products[:, 0, 0]
    means = products[:, 0, 1:] / n[:, None]
    spread = products[:, 1:, 1:] / n[:, None, None] - means[:, :, None] * means[:, None, :]
    squares = np.diagonal(products[:, 1:, 1:], axis1=1, axis2=2) / n[:, None]
    variance = np.diagonal(spread, axis1=1, axis2=2)
    scale = np.where(variance > _CONSTANT * squares, np.sqrt(np.maximum(variance, 0)), np.inf)
    alike = spread / (scale[:, :, None] * scale[:, None, :])
    start = (PRIOR_HOURS / n)[:, None, None] * np.eye(size - 2)
    weights = np.linalg.solve(alike[:, :-1, :-1] + start, alike[:, :-1, -1:])[:, :, 0]
    price_scale = np.where(np.isfinite(scale[:, -1:]), scale[:, -1:], 0.0)
    weights = weights * price_scale / scale[:, :-1]
    intercept = means[:, -1] - (weights * means[:, :-1]).sum(axis=1)
    out[held] = pd.Series(list(np.column_stack([intercept, weights])), index=sums.index[held])
    return out


def _models(samples: DataFrame, dates: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """The model of every series and date in ``dates``, from the samples known by its midnight; NULL without any."""
    products = [F.get("_z", F.lit(i)) * F.get("_z", F.lit(j)) for i in range(size) for j in range(i, size)]
    names = [f"_s{k}" for k in range(len(products))]
    daily = samples.groupBy(*keys, F.col("_from").alias("_date")).agg(*[F.sum(p).alias(n) for p, n in zip(products, names)])
    known = Window.partitionBy(*keys).orderBy("_date").rowsBetween(Window.unboundedPreceding, 0)
    totals = daily.join(dates.withColumn("_wanted", F.lit(True)), [*keys, "_date"], "full").select(
        *keys, "_date", "_wanted", F.array(*[F.sum(n).over(known) for n in names]).alias("_sums"))
    fit = F.pandas_udf(_fit, "array<double>")
    return totals.where("_wanted").select(*keys, "_date", fit(F.when(F.col("_sums")[0] > 0, F.col("_sums"))).alias("_model"))


def live_forecast(imbalance: DataFrame, demand: DataFrame, solar: DataFrame, wind: DataFrame,
                  keys: Sequence[str] = KEYS) -> DataFrame:
    """Forecast every hour with a price, and the 24 hours of the day after each series' last one.

    Returns the keys, timestamp, ``label`` (the price by all readings; NULL for the coming day) and
    ``prediction``, the price expected at the start of the hour's date. It is NULL where no price of the
    series had arrived by then. Series share nothing, and their models are fitted in parallel for all dates.
    """
    prices = _prices(imbalance, keys)
    feeds = {"_prices": prices.select(*keys, "timestamp", "value")}
    for name, feed, measure in (("_loads", demand, F.col("total_load")), ("_sun", solar_kept(solar), F.col("measured")),
                                ("_wind", wind_kept(wind), numeric_text_value(F.col("measured")))):
        feeds[name] = sums_by_arrival(feed.withColumn("value", measure), ["value"], keys).groupBy(*keys, "timestamp").agg(
            known_mean("value", until_midnight).alias("value"))
    hours = prices.select(*keys, "timestamp", "label", "learned", "_from").unionByName(
        _coming_day(prices, keys), allowMissingColumns=True).withColumn("_date", F.to_date("timestamp"))
    for name, hourly in feeds.items():
        hours = hours.join(of_next_day(hourly, name, keys), [*keys, "_date"], "left")
    inputs = _inputs(list(feeds))
    hours = cut_lineage(hours.select(*keys, "timestamp", "_date", "label", "_from", F.array(
        F.lit(1.0), *inputs, F.col("learned")).alias("_z"), (F.col("label").isNotNull() | F.col("_from").isNull()).alias("_asked")))
    asked = hours.where("_asked")
    models = _models(hours.where("_from IS NOT NULL"), asked.select(*keys, "_date").distinct(), keys, len(inputs) + 2)
    # The last of _z is the price itself, which has no coefficient.
    products = F.zip_with(F.slice("_z", 1, len(inputs) + 1), "_model", lambda x, w: x * w)
    return asked.join(models, [*keys, "_date"], "left").select(
        *keys, "timestamp", "label", F.aggregate(products, F.lit(0.0), lambda a, v: a + v).alias("prediction"))
