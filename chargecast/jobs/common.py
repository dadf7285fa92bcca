"""Shared inputs of the jobs: every job reads the raw tables from a data folder
(``<data_dir>/<table>.parquet``) and derives what it needs with Spark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.energy import price_proxy
from ..plans.features import TARGET, Geography, build_features, build_training_set, load_geography
from ..plans.master import KEYS, build_master, hourly_imbalance
from ..plans.requests import resolve_province, valid_requests
from ..session import cut_lineage
from ..sources.feeds import read_feeds, read_table


def master(spark: SparkSession, data_dir: str) -> DataFrame:
    f = read_feeds(spark, data_dir)
    return build_master(f["imbalance_raw"], f["solar_raw"], f["wind_raw"], f["demand_raw"])


def geography(spark: SparkSession, data_dir: str) -> Geography:
    return load_geography(read_table(spark, data_dir, "province_ref"))


def features(spark: SparkSession, data_dir: str, geo: Geography | None = None) -> DataFrame:
    return build_features(master(spark, data_dir), geo or geography(spark, data_dir))


def features_once(spark: SparkSession, data_dir: str, geo: Geography | None = None,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """The feature table, or some of its columns, materialized once (reliable checkpoint in the shared
    work folder), for jobs that read it in several branches: the raw feeds are then rolled up once."""
    feats = features(spark, data_dir, geo)
    return cut_lineage(feats if columns is None else feats.select(*columns))


def known_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly prices as delivered: hours without an imbalance or a price are missing, not imputed."""
    hourly = hourly_imbalance(read_table(spark, data_dir, "imbalance_raw")).where(
        F.col("avg_systemimbalance").isNotNull())
    price = price_proxy(F.col("avg_systemimbalance"), F.col("avg_positive_price"), F.col("avg_negative_price"))
    return hourly.select(*KEYS, "timestamp", price.alias(TARGET)).where(F.col(TARGET).isNotNull())


def training_set(spark: SparkSession, data_dir: str, geo: Geography | None = None) -> DataFrame:
    geo = geo or geography(spark, data_dir)
    return build_training_set(features(spark, data_dir, geo), geo)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "charge_requests")


def valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_requests(requests(spark, data_dir))


def valid_with_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests with their resolved province (NULL when unknown)."""
    return resolve_province(valid(spark, data_dir), read_table(spark, data_dir, "province_ref"))
