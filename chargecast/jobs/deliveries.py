"""Jobs about how the feeds were delivered, and what their history says about the advice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import arrivals, evidence, live, outages
from ..sources.feeds import read_feeds, read_table
from . import common

# The country's solar production and the wind production of its three regions.
GREEN_COLUMNS = ("area_veldland_pv_production", "area_offshore_wind_production", "area_northvale_wind_production",
                 "area_southmere_wind_production")


def point_in_time_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-ahead training rows from only what had arrived by each midnight, as serving will have it."""
    return arrivals.point_in_time_rows(read_table(spark, data_dir, "imbalance_raw"), read_table(spark, data_dir, "demand_raw"))


def live_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-ahead prices of every past day and the coming one, from what had arrived by each midnight."""
    f = read_feeds(spark, data_dir)
    return live.live_forecast(f["imbalance_raw"], f["demand_raw"], f["solar_raw"], f["wind_raw"])


def price_settling(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days hourly prices need until late and corrected readings no longer move them."""
    return arrivals.price_settling(read_table(spark, data_dir, "imbalance_raw"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours to ask the four feeds for again, and whether they were silent or unusable."""
    feeds = read_feeds(spark, data_dir)
    return outages.feed_outages({name: feeds[f"{name}_raw"] for name in outages.USABLE})


def check_advice_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether sun, wind and low demand went with low prices in the seasons and hours that advice texts name."""
    return evidence.advice_claims(common.master(spark, data_dir), common.geography(spark, data_dir))


def green_versus_cheap_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """What charging in the greenest hours of each day costs, and how green the cheapest ones are."""
    return evidence.green_versus_cheap(common.master(spark, data_dir), GREEN_COLUMNS)
