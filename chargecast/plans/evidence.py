"""What the master table says about the advice: does sun, wind or low demand mean cheap hours?"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.energy import price_proxy, season_insight
from .features import TARGET, Geography, with_price_and_rates
from .master import KEYS

CHARGING_HOURS = 4


def _mean_of(columns: Sequence[str]) -> Column:
    """Mean over columns of a row, without NULLs."""
    known = F.filter(F.array(*columns), lambda v: v.isNotNull())
    return F.try_divide(F.aggregate(known, F.lit(0.0), lambda a, v: a + v), F.size(known))


def _correlation(a: str, b: str) -> Column:
    """Pearson correlation over the rows that have both; NULL unless both sides vary."""
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    varies = [F.min(F.when(both, F.col(c))) < F.max(F.when(both, F.col(c))) for c in (a, b)]
    return F.when(varies[0] & varies[1], F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr(a, b))))


def advice_claims(master: DataFrame, geo: Geography, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per series and advice code, its price level and how prices move with sun, wind and load.

    ``other_mean_price`` is the mean price of the other rows of the same season. Rows without a price
    are left out; all years count together.
    """
    priced = with_price_and_rates(master, geo, keys)
    rows = priced.where(F.col(TARGET).isNotNull()).select(
        *keys, season_insight(F.col("month"), F.col("hour")).alias("insight"), F.col(TARGET).alias("price"),
        _mean_of([c for c in geo.rate_columns if "_pv_" in c]).alias("solar"),
        _mean_of([c for c in geo.rate_columns if "_wind_" in c]).alias("wind"), F.col("avg_load").alias("load"))
    found = rows.groupBy(*keys, "insight").agg(
        F.count(F.lit(1)).alias("hours"), F.avg("price").alias("mean_price"), F.sum("price").alias("_sum"),
        *[_correlation("price", c).alias(f"{c}_corr") for c in ("solar", "wind", "load")])
    # A season has at most a few codes, so their totals are joined in a window instead of the rows.
    season = Window.partitionBy(*keys, F.substring_index("insight", "_", 1))
    other = F.try_divide(F.sum("_sum").over(season) - F.col("_sum"), F.sum("hours").over(season) - F.col("hours"))
    return found.select(*keys, "insight", "hours", "mean_price", other.alias("other_mean_price"),
                        "solar_corr", "wind_corr", "load_corr")


def green_versus_cheap(master: DataFrame, green: Sequence[str], keys: Sequence[str] = KEYS,
                       k: int = CHARGING_HOURS) -> DataFrame:
    """Per series and day, price and renewable share of its ``k`` cheapest and its ``k`` greenest hours.

    The share is the production in the columns ``green`` per load, unclipped. Hours without a price or one
    of these measures don't count; ties go to the earlier hour.
    """
    price = price_proxy(F.col("avg_systemimbalance"), F.col("avg_positive_price"), F.col("avg_negative_price"))
    whole = price.isNotNull() & ~F.isnan(price) & (F.col("avg_load") > 0) & ~F.isnan("avg_load")
    for column in green:
        whole = whole & F.col(column).isNotNull() & ~F.isnan(column)
    share = sum((F.col(c) for c in green[1:]), F.col(green[0])) / F.col("avg_load")
    hour = F.hour("timestamp")
    days = master.where(whole).groupBy(*keys, F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).cast("int").alias("hours"), F.avg(price).alias("day_price"), F.avg(share).alias("day_share"),
        F.slice(F.array_sort(F.collect_list(F.struct(price.alias("by"), hour.alias("hour"), share.alias("other")))), 1, k
                ).alias("cheap"),
        F.slice(F.array_sort(F.collect_list(F.struct((-share).alias("by"), hour.alias("hour"), price.alias("other")))), 1, k
                ).alias("green"))

    def mean(hours: str, field: str, sign: int = 1) -> Column:
        return F.aggregate(hours, F.lit(0.0), lambda a, h: a + h[field] * sign) / F.size(hours)

    shared = F.size(F.array_intersect(F.transform("cheap", lambda h: h["hour"]), F.transform("green", lambda h: h["hour"])))
    return days.select(*keys, "day", "hours", "day_price", "day_share", mean("cheap", "by").alias("cheap_price"),
                       mean("cheap", "other").alias("cheap_share"), mean("green", "other").alias("green_price"),
                       mean("green", "by", -1).alias("green_share"), shared.cast("int").alias("shared_hours"))
