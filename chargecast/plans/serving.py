"""Day forecasts with the saved winner of each series.

For trees each request is one row with its 24 future covariate vectors and the three past prices that
the next hour sees. The other models know only the series, so all its requests share one forecast: the
24 hours after the last known price, which may begin at any hour of the day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..models import arima as AR
from ..models import sequence as SQ
from ..models.nodes import forecast_days
from ..operators.sequences import sequence_samples
from .features import TARGET
from .modeling import FEATURE_MODELS


def request_rows(future: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """One row per request: ``covariates`` = 24 arrays of the non-target features in step order,
    and the starting register ``(s1, s6, s24)``."""
    lag_names = {f"{TARGET}_lag_1h", f"{TARGET}_lag_6h", f"{TARGET}_lag_24h"}
    cov = [c for c in feature_names if c not in lag_names]
    nan = F.lit(float("nan"))
    item = F.struct(F.col("step"), F.array(*[F.coalesce(F.col(c).cast("double"), nan) for c in cov]).alias("x"))
    return future.groupBy("request_id", "series_id").agg(
        F.array_sort(F.collect_list(item)).alias("_items"),
        F.first(f"{TARGET}_lag_1h").alias("s1"), F.first(f"{TARGET}_lag_6h").alias("s6"),
        F.first(f"{TARGET}_lag_24h").alias("s24"),
    ).select("request_id", "series_id", F.transform("_items", lambda s: s["x"]).alias("covariates"),
             "s1", "s6", "s24", F.array().cast("array<double>").alias("preds"))


def arima_next_day(features: DataFrame, saved: DataFrame) -> DataFrame:
    """``series_id, first_hour, preds``: the 24 prices after the last known one, by each series' saved ARIMA model."""
    prices = features.where(F.col(TARGET).isNotNull()).select("series_id", "timestamp", F.col(TARGET).alias("label"))
    return prices.join(saved, "series_id").groupBy("series_id").applyInPandas(
        AR.next_day, "series_id string, first_hour int, preds array<double>")


def sequence_next_day(features: DataFrame, models, lookback: int = 168) -> DataFrame:
    """``series_id, first_hour, preds``: the 24 prices after each series' last known week, by the saved sequence model."""
    latest = Window.partitionBy("series_id").orderBy(F.col("timestamp").desc())
    week = features.where(F.col(TARGET).isNotNull()).withColumn("_n", F.row_number().over(latest)).where(
        F.col("_n") <= lookback)
    samples = sequence_samples(week, lookback=lookback, complete=False, covariates=SQ.past_covariates(features.columns))
    return samples.select("series_id", ((F.hour("origin") + 1) % 24).alias("first_hour"),
                          SQ.predict_multi_horizon(samples, models).alias("preds"))


def winner_forecasts(rows: DataFrame, features: DataFrame, winners: DataFrame, nodes: DataFrame, arima: DataFrame,
                     sequence) -> DataFrame:
    """``request_id, first_hour, preds``: the day forecast of each request by its series' winner.

    One job serves all series. ``preds`` begins at the hour of the day ``first_hour``.
    """
    trees = forecast_days(rows.join(winners.where(F.col("model").isin(*FEATURE_MODELS)).select("series_id", "model"),
                                    "series_id"), nodes).select("request_id", F.lit(0).alias("first_hour"), "preds")

    def won_by(model: str) -> DataFrame:
        return features.join(winners.where(F.col("model") == model).select("series_id"), "series_id", "left_semi")

    shared = arima_next_day(won_by("arima"), arima).unionByName(sequence_next_day(won_by("sequence_model"), sequence))
    return trees.unionByName(rows.select("request_id", "series_id").join(shared, "series_id").drop("series_id"))
