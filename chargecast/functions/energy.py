"""Domain expressions: price target, utilization, intervals, advice codes, formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def price_proxy(imbalance: Column, positive_price: Column, negative_price: Column) -> Column:
    """Market price target: the positive-imbalance price when imbalance > 0, else the negative one.

    Zero, negative and missing imbalance all take the negative-imbalance price.
    """
    return F.when(imbalance > 0, positive_price).otherwise(negative_price)


def utilization_rate(production: Column, capacity: Column) -> Column:
    """Production over capacity when capacity > 0, else 0. Unclipped.

    Missing capacity gives 0; missing production with positive capacity stays missing.
    """
    return F.when(capacity > 0, production / capacity).otherwise(F.lit(0.0))


# Two-sided normal quantiles for the supported confidence levels; any other
# level falls back to 1.96, as the forecasting service does.
Z_BY_LEVEL = {0.90: 1.645, 0.95: 1.96, 0.99: 2.576}
DEFAULT_Z = 1.96


def z_for_level(level: Column) -> Column:
    """Normal quantile for a confidence level (1.645, 1.96, 2.576; 1.96 otherwise)."""
    expr = F.lit(DEFAULT_Z)
    for lv, z in Z_BY_LEVEL.items():
        expr = F.when(level == F.lit(lv), F.lit(z)).otherwise(expr)
    return expr


def season_insight(month: Column, hour: Column) -> Column:
    """Advice code for a cheap hour from its month and hour; bounds inclusive.

    May-Aug: 10-16 summer_midday else summer_other. Nov-Feb: >= 22 or <= 6
    winter_night else winter_other. Mar, Apr, Sep, Oct: 10-15 transition_midday
    else transition_other. Any other month: default.
    """
    summer = month.isin(5, 6, 7, 8)
    winter = month.isin(11, 12, 1, 2)
    transition = month.isin(3, 4, 9, 10)
    return (
        F.when(summer & hour.between(10, 16), "summer_midday")
        .when(summer, "summer_other")
        .when(winter & ((hour >= 22) | (hour <= 6)), "winter_night")
        .when(winter, "winter_other")
        .when(transition & hour.between(10, 15), "transition_midday")
        .when(transition, "transition_other")
        .otherwise("default")
    )


def two_decimals(x: Column) -> Column:
    """Round half up to two decimals and print exactly two decimals; NULL stays NULL.

    The value is first rounded to nine decimals, so summation noise in the last
    binary digits (88.41499999999999 for 88.415) cannot flip a half-cent tie.
    """
    return F.when(x.isNotNull(), F.format_string("%.2f", F.round(F.round(x, 9), 2)))


def interval_text(lower: Column, upper: Column) -> Column:
    """``[lower - upper]`` with both bounds printed as :func:`two_decimals`."""
    return F.when(
        lower.isNotNull() & upper.isNotNull(),
        F.concat(F.lit("["), two_decimals(lower), F.lit(" - "), two_decimals(upper), F.lit("]")),
    )
