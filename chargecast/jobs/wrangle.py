"""Jobs over the raw feeds: ingest, hourly roll-ups, pivots, alignment, master table, calendars, names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import hour_floor, iso_calendar, sunday_calendar
from ..functions.text import display_form, numeric_text_accepted, numeric_text_value, region_code, region_compact
from ..operators.resample import redelivery_flags
from ..plans import master as M
from ..session import input_key, store_path
from ..sources.feeds import FEEDS, read_feeds, read_table, replace_table
from . import common


def ingest_raw_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each raw feed as a typed table (replaced on every run) and report its counts.

    Read with declared schemas; nothing is filtered, trimmed, deduplicated or
    recast. The counts come from the stored tables, so they prove the copy.
    """
    stats = []
    for name in FEEDS:
        target = store_path(spark, "raw", input_key(data_dir), name)
        replace_table(read_table(spark, data_dir, name), target)
        stored = spark.read.schema(read_table(spark, data_dir, name).schema).parquet(target)
        stats.append(stored.agg(
            F.lit(name).alias("feed"), F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("ts").isNull()).alias("null_ts"),
            F.count_distinct("series_id").alias("series_count"),
        ))
    out = stats[0]
    for s in stats[1:]:
        out = out.unionByName(s)
    return out


def hourly_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.hourly_imbalance(read_table(spark, data_dir, "imbalance_raw"))


def hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.hourly_load(read_table(spark, data_dir, "demand_raw"))


def solar_region_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.pivot_solar(read_table(spark, data_dir, "solar_raw"))


def wind_region_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.pivot_wind(read_table(spark, data_dir, "wind_raw"))


def clean_wind_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct wind measurement text (NULL included) with its verdict, value and row count."""
    wind = read_table(spark, data_dir, "wind_raw")
    m = F.col("measured")
    return wind.groupBy("measured").agg(F.count(F.lit(1)).alias("rows")).select(
        "measured", numeric_text_accepted(m).alias("accepted"), numeric_text_value(m).alias("value"), "rows")


def distinct_feed_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw regions of the solar and wind feeds, the column each becomes, and collisions."""
    parts = []
    for feed, table, source in (("solar", "solar_raw", "pv"), ("wind", "wind_raw", "wind")):
        regions = read_table(spark, data_dir, table).select("region").where(F.col("region").isNotNull()).distinct()
        col_name = F.concat(F.lit("area_"), region_compact(F.col("region")), F.lit(f"_{source}"))
        parts.append(regions.select(F.lit(feed).alias("feed"), "region", col_name.alias("column_name")))
    both = parts[0].unionByName(parts[1])
    return both.select(
        "feed", "region", "column_name",
        F.expr("row_number() OVER (PARTITION BY feed ORDER BY region)").cast("int").alias("position"),
        (F.expr("count(*) OVER (PARTITION BY feed, column_name)") > 1).alias("collision"),
    )


def align_hourly_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    f = read_feeds(spark, data_dir)
    return M.align_feeds(
        M.pivot_solar(f["solar_raw"]),
        [M.pivot_wind(f["wind_raw"]), M.hourly_load(f["demand_raw"]), M.hourly_imbalance(f["imbalance_raw"])],
    )


def build_master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly master table and store it (replaced on each run); returns the stored table."""
    built = common.master(spark, data_dir)
    target = store_path(spark, "master", input_key(data_dir))
    replace_table(built, target)
    return spark.read.schema(built.schema).parquet(target)


def _distinct_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "solar_raw").select(hour_floor(F.col("ts")).alias("timestamp")).distinct()


def calendar_parts_sunday(spark: SparkSession, data_dir: str) -> DataFrame:
    hours = _distinct_hours(spark, data_dir)
    return hours.select("timestamp", *[c.alias(n) for n, c in sunday_calendar(F.col("timestamp")).items()])


def calendar_parts_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    hours = _distinct_hours(spark, data_dir)
    return hours.select("timestamp", *[c.alias(n) for n, c in iso_calendar(F.col("timestamp")).items()])


def normalize_region_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw region or province spelling with its code, compact and display forms."""
    names = (
        read_table(spark, data_dir, "solar_raw").select(F.col("region").alias("raw_name"))
        .unionByName(read_table(spark, data_dir, "wind_raw").select(F.col("region").alias("raw_name")))
        .unionByName(read_table(spark, data_dir, "province_ref").select(F.col("display_name").alias("raw_name")))
        .where(F.col("raw_name").isNotNull()).distinct()
    )
    code = region_code(F.col("raw_name"))
    return names.select("raw_name", code.alias("code"), region_compact(F.col("raw_name")).alias("compact"),
                        display_form(code).alias("display"))



# Row key and measures of each feed, for telling re-sent rows from corrections.
FEED_KEYS = {
    "imbalance_raw": (("series_id", "ts"), ("status", "imbalance", "regulation", "positive_price", "negative_price")),
    "solar_raw": (("series_id", "ts", "region"), ("measured", "capacity")),
    "wind_raw": (("series_id", "ts", "region"), ("measured", "capacity")),
    "demand_raw": (("series_id", "ts"), ("total_load",)),
}
LATE_AFTER_HOURS = 24


def delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and delivery batch: rows, rows arriving more than a day after their time,
    exact re-sends of an earlier delivery, and corrections (same key, changed measure)."""
    parts = []
    for table, (key, measures) in FEED_KEYS.items():
        flagged = redelivery_flags(read_table(spark, data_dir, table), key, measures)
        late = (F.col("received_at") > F.col("ts") + F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS"))
        parts.append(flagged.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"),
            F.count_if("is_repeat").alias("repeated_rows"), F.count_if("is_correction").alias("corrected_rows"),
        ).select(F.lit(table.removesuffix("_raw")).alias("feed"), "batch_id", "rows", "late_rows",
                 "repeated_rows", "corrected_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
