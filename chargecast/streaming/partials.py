"""Incremental hourly roll-ups from delivery batches or stream micro-batches.

Each increment (a delivery batch, or a micro-batch of a stream) is reduced to
**partial aggregates**: per series, hour (and region) the sum and count of
every measure. Partials keep the tag that names their increment, so re-applying
an increment replaces its own partials and never double counts. All tables are
stored by month: an increment rewrites the months it touches, and a long history
with late rows in every delivery still has few files.

Means for an hour are ``sum(sums) / sum(counts)`` over all increments, so a
late row or a correction simply adds to its hour. Only the days an increment
touched are finalized again and merged into the stored hourly tables.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import hour_floor, sunday_calendar
from ..functions.text import numeric_text_accepted, numeric_text_value
from ..operators.resample import order_regions, region_column_names
from ..plans.master import ALLOWED_STATUS, IMBALANCE_MEASURES, WIND_ORDER
from ..session import cut_lineage

KEYS = ("series_id",)


def _year_month(ts: str) -> Column:
    """The month of a time as in folder names, such as 202401."""
    return (F.year(ts) * 100 + F.month(ts)).alias("year_month")


# Per feed: row filter, grouping beyond (series, hour), and measures to sum.
FEED_SPECS = {
    "imbalance": {
        "keep": lambda: F.col("status").isin(*ALLOWED_STATUS),
        "by": (),
        "measures": {out: (lambda c=src: F.col(c)) for out, src in IMBALANCE_MEASURES.items()},
    },
    "demand": {
        "keep": lambda: F.col("total_load").isNotNull(),
        "by": (),
        "measures": {"avg_load": lambda: F.col("total_load")},
    },
    "solar": {
        "keep": lambda: F.col("measured").isNotNull() & ~F.isnan("measured"),
        "by": ("region",),
        "measures": {"production": lambda: F.col("measured"), "capacity": lambda: F.col("capacity")},
    },
    "wind": {
        "keep": lambda: F.col("region").isNotNull() & numeric_text_accepted(F.col("measured")),
        "by": ("region",),
        "measures": {"production": lambda: numeric_text_value(F.col("measured")), "capacity": lambda: F.col("capacity")},
    },
}


def partials(rows: DataFrame, feed: str, tag: Column) -> DataFrame:
    """Partial sums and counts per series, hour (and region) of one increment."""
    spec = FEED_SPECS[feed]
    aggs = []
    for name, value in spec["measures"].items():
        v = value()
        aggs += [F.sum(v).alias(f"{name}__sum"), F.count(v).alias(f"{name}__n")]
    hour = hour_floor(F.col("ts")).alias("timestamp")
    kept = rows.where(spec["keep"]()).withColumn("tag", tag.cast("string"))
    out = kept.groupBy(*KEYS, hour, *spec["by"], "tag").agg(*aggs)
    return out.withColumn("day", F.to_date("timestamp")).withColumn("year_month", _year_month("timestamp"))


def _merge(fresh: DataFrame, path: str, key: str) -> None:
    """Store ``fresh`` by month in place of the stored rows that have the same ``key`` in these months.

    Lineage is cut before rows go back to the folder they were read from. The rebalance gives each
    month few files.
    """
    spark = fresh.sparkSession
    if path_exists(spark, path):
        fresh = cut_lineage(fresh)
        months = [r[0] for r in fresh.select("year_month").distinct().collect()]
        stored = spark.read.option("mergeSchema", "true").parquet(path).where(F.col("year_month").isin(months))
        others = stored.join(fresh.select(key).distinct(), key, "left_anti")
        fresh = cut_lineage(fresh.unionByName(others, allowMissingColumns=True))
    (fresh.hint("rebalance", "year_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year_month").parquet(path))


def write_partials(rows: DataFrame, root: str, feed: str, tag: Column) -> None:
    """Store the partials of one or more increments, replacing only their own rows.

    The regions of all rows are listed beside them, those without any valid measurement included.
    """
    _merge(partials(rows, feed, tag), os.path.join(root, "partials", feed), "tag")
    if FEED_SPECS[feed]["by"]:
        regions = rows.where("region IS NOT NULL").select("region", tag.cast("string").alias("tag"), _year_month("ts")).distinct()
        _merge(regions, os.path.join(root, "regions", feed), "tag")


def _partial_schema(feed: str) -> str:
    spec = FEED_SPECS[feed]
    cols = ["series_id string", "timestamp timestamp_ntz", *[f"{b} string" for b in spec["by"]]]
    for name in spec["measures"]:
        cols += [f"{name}__sum double", f"{name}__n bigint"]
    return ", ".join(cols + ["tag string", "day date", "year_month int"])


def read_partials(spark: SparkSession, root: str, feed: str) -> DataFrame | None:
    path = os.path.join(root, "partials", feed)
    if not path_exists(spark, path):
        return None
    return spark.read.schema(_partial_schema(feed)).parquet(path)


def of_days(parts: DataFrame, days: Sequence[date]) -> DataFrame:
    """Partials of the given days; only folders of their months are read."""
    months = sorted({100 * d.year + d.month for d in days})
    return parts.where(F.col("year_month").isin(months) & F.col("day").isin(list(days)))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _mean(name: str, by_region: str | None = None) -> Column:
    cond = (lambda c: F.when(F.col("region") == F.lit(by_region), F.col(c))) if by_region else F.col
    return F.sum(cond(f"{name}__sum")) / F.sum(cond(f"{name}__n"))


def hourly_from_partials(parts: DataFrame, feed: str, regions: Sequence[str] = ()) -> DataFrame:
    """Final hourly means of a feed from its partials (pivoted by region for solar and wind)."""
    spec = FEED_SPECS[feed]
    if not spec["by"]:
        aggs = [_mean(name).alias(name) for name in spec["measures"]]
    else:
        source = "pv" if feed == "solar" else "wind"
        names = region_column_names(regions, source)
        aggs = [_mean(m, r).alias(f"{names[r]}_{m}") for r in regions for m in spec["measures"]]
    if not aggs:
        return parts.select(*KEYS, "timestamp").distinct()
    return parts.groupBy(*KEYS, "timestamp").agg(*aggs)


def feed_regions(spark: SparkSession, root: str, feed: str) -> list[str]:
    """Regions delivered so far, in column order, from the short lists kept with the partials."""
    path = os.path.join(root, "regions", feed)
    if not path_exists(spark, path):
        return []
    found = [r[0] for r in spark.read.schema("region string").parquet(path).select("region").distinct().collect()]
    return order_regions(found, WIND_ORDER) if feed == "wind" else sorted(found)


def master_for_days(spark: SparkSession, root: str, days: DataFrame | None,
                    solar_regions: Sequence[str], wind_regions: Sequence[str]) -> DataFrame:
    """Master rows of the given days (all days when ``days`` is None), rebuilt from stored partials.

    The touched days (a handful per increment) are collected and applied as a
    filter, so only partitions of their months are read.
    """
    day_list = None if days is None else [r[0] for r in days.distinct().collect()]

    def scoped(feed: str) -> DataFrame:
        p = read_partials(spark, root, feed)
        if p is None:
            p = spark.createDataFrame([], _partial_schema(feed))
        return p if day_list is None else of_days(p, day_list)

    solar = hourly_from_partials(scoped("solar"), "solar", solar_regions)
    others = [hourly_from_partials(scoped("wind"), "wind", wind_regions), hourly_from_partials(scoped("demand"), "demand"),
              hourly_from_partials(scoped("imbalance"), "imbalance")]
    out = solar
    for o in others:
        out = out.join(o, [*KEYS, "timestamp"], "left")
    cal = sunday_calendar(F.col("timestamp"))
    rest = [c for c in out.columns if c not in (*KEYS, "timestamp")]
    return out.select(*KEYS, "timestamp", *[c.alias(n) for n, c in cal.items()], *rest)


def merge_days(fresh: DataFrame, table: str) -> None:
    """Replace the stored rows of every day present in ``fresh``, which must hold complete days."""
    _merge(fresh.withColumn("day", F.to_date("timestamp")).withColumn("year_month", _year_month("timestamp")), table, "day")
