"""Declared schemas and readers for the raw grid feeds and their dimensions.

Schemas are declared, never inferred: every reader passes its ``StructType``
so a file with a drifted type fails loudly instead of silently changing the
plan. Wind measurements stay text; they are cleaned by the wind pivot.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _L, _TS = T.StringType(), T.DoubleType(), T.LongType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_DELIVERY = (("received_at", _TS), ("batch_id", _L))

SCHEMAS: dict[str, T.StructType] = {
    "imbalance_raw": _schema(
        ("series_id", _S), ("ts", _TS), ("status", _S), ("imbalance", _D), ("regulation", _D),
        ("positive_price", _D), ("negative_price", _D), *_DELIVERY,
    ),
    "solar_raw": _schema(
        ("series_id", _S), ("ts", _TS), ("region", _S), ("measured", _D), ("capacity", _D), *_DELIVERY,
    ),
    "wind_raw": _schema(
        ("series_id", _S), ("ts", _TS), ("region", _S), ("measured", _S), ("capacity", _D), *_DELIVERY,
    ),
    "demand_raw": _schema(("series_id", _S), ("ts", _TS), ("total_load", _D), *_DELIVERY),
    "province_ref": _schema(
        ("province_code", _S), ("display_name", _S), ("solar_region", _S), ("wind_region", _S),
    ),
    "charge_requests": _schema(
        ("request_id", _L), ("series_id", _S), ("province", _S), ("target_date", _S),
        ("confidence_level", _D), ("requested_at", _TS),
    ),
}

FEEDS = ("imbalance_raw", "solar_raw", "wind_raw", "demand_raw")


def table_path(data_dir: str, name: str) -> str:
    """Location of a table stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from Parquet with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_csv_feed(spark: SparkSession, path: str, name: str, sep: str = ",") -> DataFrame:
    """Read a raw feed delivered as CSV with a header row, using its declared schema."""
    return (
        spark.read.schema(SCHEMAS[name])
        .option("header", True)
        .option("sep", sep)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


def read_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four raw feeds, keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in FEEDS}


def replace_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Store ``df`` as Parquet at ``path``, replacing whatever was there.

    Overwrite makes reruns idempotent: a run stopped half-way is fully
    replaced by the next one, and rows are never appended twice.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def store_deliveries(df: DataFrame, path: str) -> None:
    """Store rows of a raw feed with a folder for each delivery (``batch_id``).

    Deliveries already stored at ``path`` stay, but for those that ``df`` holds: these are replaced,
    so storing a delivery twice keeps one copy. Large deliveries are written by several tasks.
    """
    (df.hint("rebalance", "batch_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def read_deliveries(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A feed stored by :func:`store_deliveries`, with its declared columns.

    A filter on ``batch_id`` is settled by folder names: other deliveries aren't read.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(path).select(SCHEMAS[name].names)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: str,
    upper_bound: str,
    num_partitions: int,
    properties: dict[str, str] | None = None,
    timestamp_column: str = "timestamp",
) -> DataFrame:
    """Read a whole table from a relational database in parallel ranges.

    ``partition_column`` (numeric, date or timestamp) is split into
    ``num_partitions`` ranges between the bounds, one query per task; rows
    outside the bounds still land in the first or last range. The time key is
    typed as a zoneless timestamp.
    """
    from pyspark.sql import functions as F

    df = spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )
    if timestamp_column in df.columns:
        df = df.withColumn(timestamp_column, F.col(timestamp_column).cast("timestamp_ntz"))
    return df
