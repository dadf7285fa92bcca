"""Exploration of similar past days: renewable-share bands, price quartiles, model-free tiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import iso_week, weekday_monday
from ..operators.ranking import TIER_NAMES, with_tiers
from ..operators.stats import exact_quantiles
from .features import TARGET, Geography
from .master import KEYS
from .profiles import similar_days_by_week


def _pick_by_code(code: Column, mapping: dict[str, str]) -> Column:
    """The column named for the row's province code (NULL for an unknown code)."""
    expr = None
    for c, col in mapping.items():
        expr = (F.when(code == F.lit(c), F.col(col)) if expr is None
                else expr.when(code == F.lit(c), F.col(col)))
    return expr


def province_rates(features: DataFrame, geo: Geography, keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per feature row and province: its solar rate, its wind region's rate and their sum."""
    items = [
        F.struct(F.lit(code).alias("province_code"), F.col(geo.solar_rate(code)).alias("solar_rate"),
                 F.col(geo.wind_rate(code)).alias("wind_rate"))
        for code, _, _ in geo.provinces
    ]
    return features.select(*keys, "timestamp", F.inline(F.array(*items))).withColumn(
        "renewable", F.col("solar_rate") + F.col("wind_rate"))


def similar_week_rows(features: DataFrame, requests: DataFrame, geo: Geography,
                      keys: Sequence[str] = KEYS) -> DataFrame:
    """Similar-week history rows per request with the hour, the price and the request province's
    renewable share (its solar rate plus its wind region's rate).

    The province picks its two rate columns per row, so history is never
    multiplied by the number of provinces.
    """
    rate_cols = sorted(set(geo.rate_columns))
    rows = similar_days_by_week(features, requests, keys, columns=["hour", TARGET, *rate_cols],
                                carry=["province_code"])
    code = F.col("province_code")
    solar = _pick_by_code(code, {c: geo.solar_rate(c) for c, _, _ in geo.provinces})
    wind = _pick_by_code(code, {c: geo.wind_rate(c) for c, _, _ in geo.provinces})
    return rows.select("request_id", *keys, "timestamp", "hour", TARGET, (solar + wind).alias("renewable"))


def shared_cases(requests: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Add ``case_id``: the smallest id of the requests that ask for the same history.

    These share series, province, week and weekday. History is then read and summed up once for
    each case, however many requests there are.
    """
    asked = requests.withColumns({"_province": F.coalesce("province_code", F.lit("")), "_week": iso_week(F.col("target")),
                                  "_weekday": weekday_monday(F.col("target"))})
    case = [*keys, "_province", "_week", "_weekday"]
    return asked.join(asked.groupBy(*case).agg(F.min("request_id").alias("case_id")), case).select(*requests.columns, "case_id")


def answer_requests(answers: DataFrame, requests: DataFrame) -> DataFrame:
    """Give every request the rows found for its case (``request_id`` of ``answers``)."""
    return requests.select("request_id", "case_id").join(
        answers.withColumnRenamed("request_id", "case_id"), "case_id").drop("case_id")


def renewable_band(rows: DataFrame) -> DataFrame:
    """Per request and hour: mean renewable share, sample deviation (NULL for one value) and mean -/+ one deviation."""
    return rows.groupBy("request_id", "hour").agg(
        F.avg("renewable").alias("renewable_mean"), F.stddev_samp("renewable").alias("renewable_std"),
    ).select("*", (F.col("renewable_mean") - F.col("renewable_std")).alias("band_low"),
             (F.col("renewable_mean") + F.col("renewable_std")).alias("band_high"))


def price_quartiles(rows: DataFrame, price: str = TARGET) -> DataFrame:
    """Per request and hour with a known price: exact first quartile, median and third quartile.

    Each group is one hour of one weekday over the years of history, so it is
    small and exact percentiles are safe.
    """
    q = exact_quantiles(F.col(price))
    return rows.where(F.col(price).isNotNull()).groupBy("request_id", "hour").agg(q.alias("_q")).select(
        "request_id", "hour", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"))


def historical_tiers(quartiles: DataFrame) -> DataFrame:
    """Tier each request's hours by similar-day median price, without any model."""
    return with_tiers(quartiles, "median", ["request_id"])


def explore(rows: DataFrame) -> DataFrame:
    """Per request and hour: rows used, renewable band, price quartiles and the median-price tier.

    Hours without a known price are to be avoided.
    """
    q = exact_quantiles(F.col(TARGET))
    agg = rows.groupBy("request_id", "hour").agg(
        F.count(F.lit(1)).alias("rows_used"),
        F.avg("renewable").alias("renewable_mean"),
        F.stddev_samp("renewable").alias("renewable_std"),
        q.alias("_q"),
    ).select(
        "request_id", "hour", "rows_used", "renewable_mean", "renewable_std",
        (F.col("renewable_mean") - F.col("renewable_std")).alias("band_low"),
        (F.col("renewable_mean") + F.col("renewable_std")).alias("band_high"),
        F.col("_q")[0].alias("price_q1"), F.col("_q")[1].alias("price_median"), F.col("_q")[2].alias("price_q3"),
    )
    tiers = with_tiers(agg, "price_median", ["request_id"])
    return tiers.withColumn("tier", F.when(F.col("rank").isNull(), TIER_NAMES[2]).otherwise(F.col("tier"))).drop("rank")
