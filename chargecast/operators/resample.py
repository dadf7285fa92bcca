"""Hourly roll-ups and region pivots of quarter-hourly feeds.

Each roll-up is one ``groupBy`` on ``(*keys, hour)``: Spark computes partial
means inside every map task before the shuffle, so a very hot series costs no
more network than its number of distinct hours.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import hour_floor, is_repeated_hour
from ..functions.text import compact_name


def hourly_means(
    df: DataFrame,
    measures: Mapping[str, str],
    keys: Sequence[str] = ("series_id",),
    ts: str = "ts",
    out_ts: str = "timestamp",
) -> DataFrame:
    """Mean of each measure per key and wall-clock hour; each mean skips its own NULLs.

    ``measures`` maps output name to input column. Every row counts, repeated
    rows included.
    """
    return df.groupBy(*keys, hour_floor(F.col(ts)).alias(out_ts)).agg(
        *[F.avg(F.col(src)).alias(out) for out, src in measures.items()]
    )


def distinct_values(df: DataFrame, column: str) -> list[str]:
    """Sorted (by code point) distinct non-NULL values of a low-cardinality column.

    Only the distinct values reach the driver; the scan reads just this column.
    """
    rows = df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column).collect()
    return [r[0] for r in rows]


def order_regions(regions: Iterable[str], preferred: Sequence[str] = ()) -> list[str]:
    """Regions in the preferred order first (those present), then the rest sorted."""
    present = list(regions)
    head = [r for r in preferred if r in present]
    return head + sorted(r for r in present if r not in head)


def region_column_names(regions: Sequence[str], source: str) -> dict[str, str]:
    """Map each raw region to its ``area_<compact>_<source>`` base name.

    Raises when two regions collapse to the same name, since their columns
    would silently overwrite each other.
    """
    names: dict[str, str] = {}
    seen: dict[str, str] = {}
    for region in regions:
        base = f"area_{compact_name(region)}_{source}"
        if base in seen:
            raise ValueError(f"regions {seen[base]!r} and {region!r} both map to column {base!r}")
        seen[base] = region
        names[region] = base
    return names


def pivot_region_means(
    df: DataFrame,
    regions: Sequence[str],
    source: str,
    measures: Mapping[str, Column],
    region_col: str = "region",
    keys: Sequence[str] = ("series_id",),
    ts: str = "ts",
    out_ts: str = "timestamp",
) -> DataFrame:
    """Per key and hour, the mean of each measure for each region, as one column per region and measure.

    Written as conditional means in a single aggregation (one shuffle, partial
    aggregation before it) instead of ``pivot``, which plans two aggregations.
    Several rows of one region and hour are averaged, never summed.
    """
    names = region_column_names(regions, source)
    aggs = []
    for region in regions:
        hit = F.col(region_col) == F.lit(region)
        for suffix, value in measures.items():
            aggs.append(F.avg(F.when(hit, value)).alias(f"{names[region]}_{suffix}"))
    return df.groupBy(*keys, hour_floor(F.col(ts)).alias(out_ts)).agg(*aggs)


def redelivery_flags(df: DataFrame, key: Sequence[str], measures: Sequence[str],
                     order: Sequence[str] = ("received_at", "batch_id"), ts: str = "ts") -> DataFrame:
    """Flag rows delivered again for the same key: ``is_repeat`` when the measures equal the
    previous delivery's (NULL-safe), ``is_correction`` when they differ.

    The wall clock shows one autumn hour twice, so a key in that hour has two readings of its own:
    flags start with its third row, which may repeat either of the two rows before it.

    The window is partitioned by the full row key (series, time, region), so
    a hot series still spreads over its many keys. Deliveries at the same
    moment are ordered by their measures, so the flags never depend on row order.
    """
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_first() for c in (*order, *measures)])
    twice = F.coalesce(is_repeated_hour(F.col(ts)), F.lit(False))

    def equals_row(before: int) -> Column:
        same = F.lit(True)
        for m in measures:
            same = same & F.col(m).eqNullSafe(F.lag(F.col(m), before).over(w))
        return same

    again = F.row_number().over(w) > F.when(twice, 2).otherwise(1)
    same = equals_row(1) | (twice & equals_row(2))
    return df.select("*", (again & same).alias("is_repeat"), (again & ~same).alias("is_correction"))
