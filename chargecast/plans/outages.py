"""Outages: stretches of hours for which a feed has no usable reading."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import hour_floor
from ..functions.text import numeric_text_accepted
from .master import ALLOWED_STATUS, KEYS

# What makes a row of each feed usable.
USABLE = {
    "imbalance": lambda: F.col("status").isin(*ALLOWED_STATUS),
    "solar": lambda: F.col("measured").isNotNull() & ~F.isnan("measured"),
    "wind": lambda: F.col("region").isNotNull() & numeric_text_accepted(F.col("measured")),
    "demand": lambda: F.col("total_load").isNotNull() & ~F.isnan("total_load"),
}


def skipped_hour(year: Column) -> Column:
    """The hour that the wall clock leaves out in spring: 02:00 on the last Sunday of March."""
    last = F.make_date(year, F.lit(3), F.lit(31))
    return F.make_timestamp_ntz(year, F.lit(3), F.lit(32) - F.dayofweek(last), F.lit(2), F.lit(0), F.lit(0))


def hour_number(ts: Column) -> Column:
    """Consecutive number of an hour on a calendar without the skipped ones."""
    hours = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(ts)
    return hours - (F.year(ts) - 1970) - (ts > skipped_hour(F.year(ts))).cast("int")


def _beside(ts: Column, step: Column) -> Column:
    """The hour next to ``ts`` that the wall clock shows."""
    return F.when(step == skipped_hour(F.year(ts)), step + (step - ts)).otherwise(step)


def feed_outages(feeds: Mapping[str, DataFrame], keys: Sequence[str] = KEYS) -> DataFrame:
    """Every unbroken run of hours without a usable row, per feed and series.

    Each feed should have a usable row for every hour from the series' first to its last hour with one in
    any feed. Returns the run's first and last missing hour, their number, and how many unusable rows the
    feed delivered for them: none if it was silent. The hour that the wall clock skips is never missing.

    Runs are gaps between usable hours, so hours without rows are never made up; a feed is reduced to one
    row an hour first, and only these rows meet in the windows.
    """
    hourly = reduce(DataFrame.unionByName, [
        feeds[name].groupBy(*keys, hour_floor(F.col("ts")).alias("hour")).agg(
            F.count_if(F.coalesce(usable(), F.lit(False))).alias("usable"), F.count(F.lit(1)).alias("rows")).withColumn(
            "feed", F.lit(name)) for name, usable in USABLE.items()])
    span = hourly.where("usable > 0").groupBy(*keys).agg(F.min("hour").alias("start"), F.max("hour").alias("end"))
    inside = hourly.join(span, list(keys)).where("hour BETWEEN start AND end")
    hour, step = F.col("hour"), F.expr("INTERVAL 1 HOUR")
    rows = inside.select("feed", *keys, hour_number(hour).alias("number"), (F.col("usable") > 0).alias("known"),
                         F.when(F.col("usable") == 0, F.col("rows")).otherwise(0).alias("unusable"),
                         _beside(hour, hour - step).alias("before"), _beside(hour, hour + step).alias("after"))
    # The span is closed by a known hour on either side, for every feed.
    none = F.lit(None).cast("timestamp_ntz")
    sides = [(hour_number(F.col("start")) - 1, F.col("start"), none), (hour_number(F.col("end")) + 1, none, F.col("end"))]
    ends = span.select(*keys, F.explode(F.array(*[F.lit(name) for name in USABLE])).alias("feed"), F.array(*[
        F.named_struct(F.lit("number"), number, F.lit("after"), after, F.lit("before"), before)
        for number, after, before in sides]).alias("sides")).select("feed", *keys, F.inline("sides")).withColumns(
        {"known": F.lit(True), "unusable": F.lit(0).cast("long")})
    order = Window.partitionBy("feed", *keys).orderBy("number")
    known = rows.unionByName(ends).withColumn("so_far", F.sum("unusable").over(order)).where("known")
    return known.select(
        "feed", *keys, F.lag("after").over(order).alias("first_hour"), F.col("before").alias("last_hour"),
        (F.col("number") - F.lag("number").over(order) - 1).alias("hours"),
        (F.col("so_far") - F.lag("so_far").over(order)).alias("unusable_rows")).where("hours > 0")
