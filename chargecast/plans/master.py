"""Raw feeds to the hourly master table: clean, roll up, pivot by region, align.

The whole build is one lazy plan. The only earlier actions are the two small
region discoveries (distinct values of one column), skipped when the regions
are passed in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import sunday_calendar
from ..functions.text import numeric_text_accepted, numeric_text_value
from ..operators.resample import distinct_values, hourly_means, order_regions, pivot_region_means

KEYS = ("series_id",)

# Quality statuses that count in the imbalance feed (exact, case-sensitive).
ALLOWED_STATUS = ("Validated", "Non-validated")

# Display order of the wind columns in the master table: the offshore region
# first, then the inland regions. Regions found in the data but not listed
# here follow in sorted order.
WIND_ORDER = ("Offshore", "Northvale", "Southmere")

IMBALANCE_MEASURES = {
    "avg_systemimbalance": "imbalance",
    "avg_netregulationvolume": "regulation",
    "avg_positive_price": "positive_price",
    "avg_negative_price": "negative_price",
}


def hourly_imbalance(imbalance: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Hourly means of imbalance, regulation and both prices from validated quarter-hours."""
    kept = imbalance.where(F.col("status").isin(*ALLOWED_STATUS))
    return hourly_means(kept, IMBALANCE_MEASURES, keys)


def hourly_load(demand: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Hourly mean total load from non-missing readings."""
    return hourly_means(demand.where(F.col("total_load").isNotNull()), {"avg_load": "total_load"}, keys)


def solar_kept(solar: DataFrame) -> DataFrame:
    """Solar rows with a real measurement (neither NULL nor NaN); their capacity goes with them."""
    return solar.where(F.col("measured").isNotNull() & ~F.isnan("measured"))


def wind_kept(wind: DataFrame) -> DataFrame:
    """Wind rows with a region and a measurement text that is a plain decimal number."""
    return wind.where(F.col("region").isNotNull() & numeric_text_accepted(F.col("measured")))


def solar_regions(solar: DataFrame) -> list[str]:
    """Sorted distinct solar regions of the whole feed, before any measurement filter."""
    return distinct_values(solar, "region")


def wind_regions(wind: DataFrame) -> list[str]:
    """Distinct non-NULL wind regions in master-table display order."""
    return order_regions(distinct_values(wind, "region"), WIND_ORDER)


def pivot_solar(solar: DataFrame, regions: Sequence[str] | None = None, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per hour and region, mean production and mean capacity as ``area_<r>_pv_*`` columns."""
    regions = solar_regions(solar) if regions is None else list(regions)
    return pivot_region_means(
        solar_kept(solar), regions, "pv",
        {"production": F.col("measured"), "capacity": F.col("capacity")}, keys=keys,
    )


def pivot_wind(wind: DataFrame, regions: Sequence[str] | None = None, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per hour and region, mean cleaned production and capacity as ``area_<r>_wind_*`` columns."""
    regions = wind_regions(wind) if regions is None else list(regions)
    return pivot_region_means(
        wind_kept(wind), regions, "wind",
        {"production": numeric_text_value(F.col("measured")), "capacity": F.col("capacity")}, keys=keys,
    )


def align_feeds(base: DataFrame, others: Sequence[DataFrame], keys: Sequence[str] = KEYS,
                ts: str = "timestamp") -> DataFrame:
    """Left-join each hourly table onto ``base`` by key and hour; hours missing from ``base`` are lost.

    All inputs come out of aggregations hash-partitioned on the same keys, so
    the joins reuse that partitioning instead of shuffling again.
    """
    out = base
    for other in others:
        out = out.join(other, [*keys, ts], "left")
    return out


def add_sunday_calendar(df: DataFrame, ts: str = "timestamp", keys: Sequence[str] = KEYS) -> DataFrame:
    """Insert the five stored calendar columns right after the key and timestamp."""
    cal = sunday_calendar(F.col(ts))
    rest = [c for c in df.columns if c not in (*keys, ts)]
    return df.select(*keys, ts, *[c.alias(n) for n, c in cal.items()], *rest)


def build_master(
    imbalance: DataFrame,
    solar: DataFrame,
    wind: DataFrame,
    demand: DataFrame,
    solar_region_list: Sequence[str] | None = None,
    wind_region_list: Sequence[str] | None = None,
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """The hourly master table: one row per series and hour with a solar measurement.

    Columns: keys, ``timestamp``, five calendar columns, solar pivot, wind
    pivot, ``avg_load`` and the four imbalance means.
    """
    aligned = align_feeds(
        pivot_solar(solar, solar_region_list, keys),
        [pivot_wind(wind, wind_region_list, keys), hourly_load(demand, keys), hourly_imbalance(imbalance, keys)],
        keys,
    )
    return add_sunday_calendar(aligned, keys=keys)


def measure_columns(master: DataFrame, keys: Sequence[str] = KEYS) -> list[str]:
    """Master columns that hold measurements (everything but keys, time and calendar)."""
    fixed = {*keys, "timestamp", "year", "month", "weekday", "hour", "calendar_week"}
    return [c for c in master.columns if c not in fixed]
