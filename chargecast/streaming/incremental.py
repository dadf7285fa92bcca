"""Keeping hourly tables current from delivery batches and from streams.

* :func:`apply_batches` merges newly delivered batches (a batch job, rerun as
  often as deliveries come). A log of applied batch ids lets a stopped run
  resume; re-applying a batch is harmless because its partials are replaced.
* :func:`run_feed_stream` reads a feed's landing folder as a Structured
  Streaming source and runs ``foreachBatch`` with a checkpoint, so a restart
  neither loses nor repeats micro-batches; each micro-batch is merged the same
  way, tagged by its epoch.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import numeric_text_accepted
from ..operators.resample import region_column_names
from ..sources.feeds import SCHEMAS
from . import partials as P

FEED_TABLES = {"imbalance": "imbalance_raw", "solar": "solar_raw", "wind": "wind_raw", "demand": "demand_raw"}


def master_path(root: str) -> str:
    return os.path.join(root, "master")


def _log_path(root: str) -> str:
    return os.path.join(root, "applied_batches")


def applied_batches(spark: SparkSession, root: str) -> set[int]:
    if not P.path_exists(spark, _log_path(root)):
        return set()
    return {r[0] for r in spark.read.schema("batch_id bigint").parquet(_log_path(root)).distinct().collect()}


def pending_batches(spark: SparkSession, feeds: Mapping[str, DataFrame], root: str) -> list[int]:
    """Delivered batch ids not yet applied, in batch order (one small distinct per feed)."""
    ids = None
    for df in feeds.values():
        b = df.select("batch_id").distinct()
        ids = b if ids is None else ids.union(b)
    done = applied_batches(spark, root)
    return sorted(r[0] for r in ids.distinct().collect() if r[0] not in done)


def _refresh_master(spark: SparkSession, root: str, days: DataFrame) -> None:
    """Rebuild the master rows of ``days``; hours exist only once their solar rows have arrived."""
    if P.read_partials(spark, root, "solar") is None:
        return
    solar = P.feed_regions(spark, root, "solar")
    wind = P.feed_regions(spark, root, "wind")
    P.merge_days(P.master_for_days(spark, root, days, solar, wind), master_path(root))


def apply_batches(spark: SparkSession, feeds: Mapping[str, DataFrame], root: str, batch_ids: Sequence[int]) -> None:
    """Merge the given delivery batches into the stored master table and log them.

    ``feeds`` maps feed name (imbalance, solar, wind, demand) to its raw rows.
    Only days holding a row of these batches are rebuilt. Each feed is read
    once, and of a feed stored by delivery only the given batches.
    """
    if not batch_ids:
        return
    days = None
    for feed, rows in feeds.items():
        P.write_partials(rows.where(F.col("batch_id").isin([int(b) for b in batch_ids])), root, feed, F.col("batch_id"))
        d = P.read_partials(spark, root, feed).where(F.col("tag").isin([str(b) for b in batch_ids])).select("day").distinct()
        days = d if days is None else days.union(d)
    _refresh_master(spark, root, days.distinct())
    spark.createDataFrame([(int(b),) for b in batch_ids], "batch_id bigint").write.mode("append").parquet(_log_path(root))


def read_master(spark: SparkSession, root: str) -> DataFrame:
    """The stored master table in master column order (columns of regions first seen late are NULL before)."""
    df = spark.read.option("mergeSchema", "true").parquet(master_path(root))
    fixed = ["series_id", "timestamp", "year", "month", "weekday", "hour", "calendar_week"]
    solar = P.feed_regions(spark, root, "solar")
    wind_regions = P.feed_regions(spark, root, "wind")
    pv_names = region_column_names(solar, "pv")
    wind_names = region_column_names(wind_regions, "wind")
    pv = [f"{pv_names[r]}_{m}" for r in solar for m in ("production", "capacity")]
    wind = [f"{wind_names[r]}_{m}" for r in wind_regions for m in ("production", "capacity")]
    tail = ["avg_load", "avg_systemimbalance", "avg_netregulationvolume", "avg_positive_price", "avg_negative_price"]
    cols = [c if c in df.columns else F.lit(None).cast("double").alias(c) for c in [*pv, *wind]]
    return df.select(*fixed, *cols, *tail)


def run_feed_stream(spark: SparkSession, table: str, landing: str, checkpoint: str,
                    on_batch: Callable[[DataFrame, int], None], bytes_per_batch: int = 1 << 30) -> None:
    """Process everything in ``landing`` as micro-batches (available-now trigger), then stop.

    The checkpoint records offsets, so the next run continues with new files only. Micro-batches are
    bounded by the size of their files: a backlog of many small deliveries takes few of them.
    """
    stream = (spark.readStream.schema(SCHEMAS[table]).option("maxBytesPerTrigger", bytes_per_batch)
              .parquet(landing))
    query = (stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def master_stream_handler(spark: SparkSession, feed: str, root: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` body: store the micro-batch's partials under its epoch, then rebuild touched days."""
    def handle(batch: DataFrame, epoch: int) -> None:
        P.write_partials(batch, root, feed, F.lit(f"{feed}-{epoch}"))
        _refresh_master(spark, root, batch.select(F.to_date("ts").alias("day")).distinct())
    return handle


def imbalance_stream_handler(spark: SparkSession, root: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` body for the hourly imbalance table alone."""
    table = os.path.join(root, "hourly_imbalance")

    def handle(batch: DataFrame, epoch: int) -> None:
        P.write_partials(batch, root, "imbalance", F.lit(f"imbalance-{epoch}"))
        days = [r[0] for r in batch.select(F.to_date("ts").alias("day")).distinct().collect()]
        scoped = P.of_days(P.read_partials(spark, root, "imbalance"), days)
        P.merge_days(P.hourly_from_partials(scoped, "imbalance"), table)
    return handle


def read_hourly_imbalance(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "hourly_imbalance")).select(
        "series_id", "timestamp", "avg_systemimbalance", "avg_netregulationvolume", "avg_positive_price",
        "avg_negative_price")


def reject_reason():
    """Why a wind row is quarantined, or NULL when it is kept."""
    return (
        F.when(F.col("region").isNull(), "missing region")
        .when(F.col("measured").isNull(), "missing measurement")
        .when(~numeric_text_accepted(F.col("measured")), "measurement is not a plain decimal number")
    )


def quarantine_stream_handler(root: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` body: rejected wind rows (with reason) to the quarantine table and
    per-delivery-batch counts as partials, both replaced if the epoch is replayed."""
    def handle(batch: DataFrame, epoch: int) -> None:
        tagged = batch.withColumn("reason", reject_reason()).withColumn("tag", F.lit(f"wind-{epoch}"))
        (tagged.where(F.col("reason").isNotNull()).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("tag").parquet(os.path.join(root, "quarantine")))
        counts = tagged.groupBy("batch_id", "tag").agg(
            F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col("reason").isNotNull()).alias("rejected_rows"),
            F.count_if(F.col("region").isNull()).alias("null_region_rows"),
            F.count_if(F.col("measured").isNull()).alias("null_measured_rows"))
        (counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("tag")
         .parquet(os.path.join(root, "quarantine_counts")))
    return handle


def read_quarantine_counts(spark: SparkSession, root: str) -> DataFrame:
    parts = spark.read.parquet(os.path.join(root, "quarantine_counts"))
    return parts.groupBy("batch_id").agg(*[F.sum(c).cast("bigint").alias(c) for c in (
        "total_rows", "rejected_rows", "null_region_rows", "null_measured_rows")])
