"""Day-ahead backtest: every held-out day forecast as the service would have met it at its midnight."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..models import arima as AR
from ..models import sequence as SQ
from ..models import store as ST
from ..models.nodes import forecast_days
from ..operators.sequences import sequence_samples
from ..session import cut_lineage
from .features import ENCODINGS, TARGET
from .modeling import CANDIDATES, FEATURE_MODELS
from .recommend import blend_level_shape

Z = 1.96
_CALENDAR = (*ENCODINGS, "year", "month", "calendar_week")
_LAGS = tuple(f"{TARGET}_lag_{n}h" for n in (1, 6, 24))


def held_out_hours(split: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """The hours of all days that are test rows from midnight to midnight, with what was known before.

    Covariates take their mean over earlier rows of the same month, weekday and hour, or of the same hour
    where there are none. ``profile_price`` is that mean of the price, 0 without such rows, ``naive`` the
    price 24 rows earlier. The rows at midnight hold the latest past prices (s1, s6, s24).
    """
    ts = F.col("timestamp")
    order = Window.partitionBy("series_id").orderBy("timestamp")
    day = Window.partitionBy("series_id", F.to_date(ts))
    before = [Window.partitionBy("series_id", *by, F.hour(ts)).orderBy("timestamp").rowsBetween(Window.unboundedPreceding, -1)
              for by in ([F.month(ts), F.dayofweek(ts)], [])]
    inputs = [F.col(c).cast("double") if c in _CALENDAR else F.coalesce(
        *[F.avg(c).over(w) for w in before], F.lit(float("nan"))) for c in feature_names if c not in _LAGS]
    rows = split.select(
        "series_id", "timestamp", F.hour(ts).alias("hour"), F.array(*inputs).alias("x"),
        F.coalesce(F.avg(TARGET).over(before[0]), F.lit(0.0)).alias("profile_price"),
        F.lag(TARGET, 24).over(order).alias("naive"), F.lag("timestamp").over(order).alias("origin"),
        *[F.lag(c).over(order).cast("double").alias(s) for c, s in zip((TARGET, *_LAGS[1:]), ("s1", "s6", "s24"))],
        (F.count_if(F.col("split") == "test").over(day) == 24).alias("_whole"))
    return rows.where("_whole").drop("_whole").withColumn(
        "request_id", F.concat_ws("|", "series_id", F.to_date(ts).cast("string")))


def day_ahead_forecasts(spark: SparkSession, split: DataFrame, hours: DataFrame, root: str) -> DataFrame:
    """Forecasts by every kind of saved model for the days in ``hours``: request_id, model and 24 prices.

    A forecast uses rows before its day alone. Models that can't forecast a day have no row or NULL.
    """
    days = hours.groupBy("request_id", "series_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("hour", "x"))), lambda h: h["x"]).alias("covariates"),
        *[F.min_by(c, "hour").alias(c) for c in ("s1", "s6", "s24", "origin", "timestamp")])
    kinds = F.explode(F.array(*[F.lit(m) for m in FEATURE_MODELS])).alias("model")
    trees = forecast_days(days.select("request_id", "series_id", "covariates", "s1", "s6", "s24", kinds),
                          ST.read_nodes(spark, root))
    starts = days.select("series_id", "timestamp", "request_id", F.lit(True).alias("starts"))
    prices = split.select("series_id", "timestamp", F.col(TARGET).alias("label")).join(
        starts, ["series_id", "timestamp"], "left").withColumn("starts", F.coalesce("starts", F.lit(False)))
    arima = prices.join(ST.read_arima(spark, root), "series_id").groupBy("series_id").applyInPandas(
        AR.day_starts, "request_id string, preds array<double>")
    samples = sequence_samples(split, complete=False, covariates=SQ.past_covariates(split.columns)).join(
        days.select("series_id", "origin", "request_id"), ["series_id", "origin"])
    sequence = samples.select("request_id", SQ.predict_multi_horizon(samples, ST.read_sequence(spark, root)).alias("preds"))
    return trees.unionByName(arima.withColumn("model", F.lit("arima"))).unionByName(
        sequence.withColumn("model", F.lit("sequence_model")))


def day_ahead_errors(hours: DataFrame, forecasts: DataFrame, actual: DataFrame, rmse: DataFrame) -> DataFrame:
    """Errors per series, model and hour of the day.

    ``actual`` has the prices as delivered, ``rmse`` each model's error in training, which makes the
    interval whose coverage is measured. Hours without an actual price don't count.
    """
    grid = hours.drop("x").withColumn("model", F.explode(F.array(*[F.lit(m) for m in CANDIDATES])))
    rows = grid.join(forecasts, ["request_id", "model"], "left").withColumn("raw_price", F.get("preds", "hour"))
    shown = blend_level_shape(rows, day=("request_id", "model")).withColumn(
        "shown", F.when(F.col("raw_price").isNotNull(), F.col("predicted_price")))
    scored = shown.join(actual.select("series_id", "timestamp", F.col(TARGET).alias("actual")), ["series_id", "timestamp"], "left")
    scored = scored.join(rmse.select("series_id", "model", F.col("rmse").alias("_rmse")), ["series_id", "model"], "left")
    error, off = F.col("actual") - F.col("raw_price"), F.col("actual") - F.col("shown")

    def root_mean_square(e):
        return F.sqrt(F.avg(e * e))

    return scored.groupBy("series_id", "model", "hour").agg(
        F.count("actual").alias("n"), F.avg(F.abs(error)).alias("mae"), root_mean_square(error).alias("rmse"),
        root_mean_square(off).alias("shown_rmse"), root_mean_square(F.col("actual") - F.col("naive")).alias("naive_rmse"),
        F.avg((F.abs(off) <= Z * F.col("_rmse")).cast("double")).alias("coverage"))


def backtest(spark: SparkSession, split: DataFrame, feature_names: Sequence[str], actual: DataFrame, root: str,
             rmse: DataFrame) -> DataFrame:
    """Errors of all saved models over the held-out days of ``split``."""
    split = cut_lineage(split)
    hours = cut_lineage(held_out_hours(split, feature_names))
    return day_ahead_errors(hours, day_ahead_forecasts(spark, split, hours, root), actual, rmse)
