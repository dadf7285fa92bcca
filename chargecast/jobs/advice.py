"""Jobs over charging requests: dates, provinces, similar days, profiles, horizon, blending,
tiers, intervals, texts, insights, report, recursive forecast and exploration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import explore as EX
from ..plans import profiles as PR
from ..plans import recommend as RC
from ..plans.features import TARGET
from ..plans.master import KEYS
from ..plans.requests import parse_requests, resolve_province
from ..session import cut_lineage
from ..sources.feeds import read_table
from . import common

# Weights of the linear stand-in predictor on the lag register (lag 1, 6, 24).
STAND_IN_WEIGHTS = (0.5, 0.3, 0.2)

# What price profiles and the latest state of a series need of the feature table.
PRICE_HISTORY = (*KEYS, "timestamp", TARGET, f"{TARGET}_lag_6h", f"{TARGET}_lag_24h")


def parse_request_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_requests(common.requests(spark, data_dir))
    t = F.col("target")
    return parsed.select(
        "request_id", "target", "valid",
        F.date_format(t, "yyyy-MM-dd").alias("iso_text"), F.date_format(t, "dd-MM-yyyy").alias("day_first_text"),
        F.date_format(t, "EEEE").alias("day_name"), F.date_format(t, "MMMM").alias("month_name"),
    )


def resolve_request_province(spark: SparkSession, data_dir: str) -> DataFrame:
    resolved = resolve_province(common.requests(spark, data_dir), read_table(spark, data_dir, "province_ref"))
    return resolved.select("request_id", "province_code", "display_name", "matched")


def similar_days_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.similar_days_by_month(common.features(spark, data_dir), common.valid(spark, data_dir))


def similar_days_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = PR.similar_days_by_week(common.features(spark, data_dir), common.valid(spark, data_dir))
    return rows.select("request_id", *KEYS, "timestamp")


def _profile(spark: SparkSession, data_dir: str, geo=None) -> DataFrame:
    geo = geo or common.geography(spark, data_dir)
    return PR.similar_day_profile(common.features(spark, data_dir, geo), PR.profile_columns(geo))


def similar_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profile(spark, data_dir).select(*KEYS, "month", "weekday", "hour", "n_rows", "mean_price",
                                            F.col("mean_avg_load").alias("mean_load"))


def typical_cheapest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    geo = common.geography(spark, data_dir)
    profile = PR.similar_day_profile(common.features(spark, data_dir, geo), ["avg_load"])
    return PR.typical_cheapest_hours(profile)


def province_wind_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    geo = common.geography(spark, data_dir)
    return EX.province_rates(common.features(spark, data_dir, geo), geo)


def _week_rows(spark: SparkSession, data_dir: str, need_province: bool) -> DataFrame:
    geo = common.geography(spark, data_dir)
    reqs = common.valid_with_province(spark, data_dir)
    if need_province:
        reqs = reqs.where("matched")
    return EX.similar_week_rows(common.features(spark, data_dir, geo), reqs, geo)


def renewable_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return EX.renewable_band(_week_rows(spark, data_dir, True))


def price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return EX.price_quartiles(_week_rows(spark, data_dir, False))


def historical_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return EX.historical_tiers(price_quartiles(spark, data_dir)).select("request_id", "hour", "rank", "tier")


def explore_similar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    geo = common.geography(spark, data_dir)
    reqs = EX.shared_cases(common.valid_with_province(spark, data_dir).where("matched"))
    rows = EX.similar_week_rows(common.features(spark, data_dir, geo), reqs.where("request_id = case_id"), geo)
    return EX.answer_requests(EX.explore(rows), reqs)


def forecast_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    h = PR.forecast_horizon(common.valid(spark, data_dir))
    return h.select("request_id", "step", "slot", "hour", "month", "weekday", "iso_week", "is_weekend")


def _slots_with_profile(spark: SparkSession, data_dir: str, columns=("mean_price",),
                        feats: DataFrame | None = None) -> DataFrame:
    feats = feats if feats is not None else common.features(spark, data_dir)
    horizon = PR.forecast_horizon(common.valid(spark, data_dir), carry=["confidence_level"])
    profile = PR.similar_day_profile(feats, [c.removeprefix("mean_") for c in columns if c != "mean_price"])
    return PR.profile_or_default(horizon, profile, list(columns))


def profile_or_default(spark: SparkSession, data_dir: str) -> DataFrame:
    slots = _slots_with_profile(spark, data_dir)
    return slots.select("request_id", "hour", F.col("mean_price").alias("profile_price"), "has_history", "imputed")


def latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.latest_state(common.features(spark, data_dir))


def future_features(spark: SparkSession, data_dir: str) -> DataFrame:
    geo = common.geography(spark, data_dir)
    cols = ["mean_price", *[f"mean_{c}" for c in PR.profile_columns(geo)]]
    feats = common.features_once(spark, data_dir, geo)
    slots = _slots_with_profile(spark, data_dir, cols, feats)
    fut = PR.future_features(slots, PR.latest_state(feats), geo)
    return fut.select("request_id", "hour", "avg_load", "hour_sin", "weekday_cos", "is_weekend",
                      f"{TARGET}_lag_1h")


def _blended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in day forecast (the series' last known price for every slot), blended with the profile."""
    feats = common.features_once(spark, data_dir, columns=PRICE_HISTORY)
    slots = _slots_with_profile(spark, data_dir, feats=feats)
    state = PR.latest_state(feats)
    day = slots.join(state.select(*KEYS, F.col("lag_1").alias("raw_price")), list(KEYS), "left")
    day = day.withColumnRenamed("mean_price", "profile_price")
    return RC.blend_level_shape(day)


def blend_level_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return _blended(spark, data_dir).select("request_id", "hour", "raw_price", "predicted_price")


def forecast_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return RC.tiers(_blended(spark, data_dir)).select("request_id", "hour", "rank", "tier")


def cheapest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return RC.cheapest_hours(_blended(spark, data_dir)).select("request_id", "rank", "hour", "predicted_price")


def costliest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return RC.costliest_hours(_blended(spark, data_dir)).select("request_id", "position", "hour", "predicted_price")


def prediction_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return RC.with_interval(_blended(spark, data_dir)).select("request_id", "hour", "z", "lower_bound", "upper_bound")


def season_insight(spark: SparkSession, data_dir: str) -> DataFrame:
    cheap = RC.cheapest_hours(_blended(spark, data_dir))
    return RC.with_insight(cheap).select("request_id", "rank", "insight")


def format_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = RC.with_texts(RC.with_interval(_blended(spark, data_dir)))
    return texts.select("request_id", "hour", "time_text", "price_text", "interval_text")


def hours_by_insight(spark: SparkSession, data_dir: str) -> DataFrame:
    cheap = RC.with_insight(RC.cheapest_hours(RC.with_texts(RC.with_interval(_blended(spark, data_dir)))))
    return RC.hours_by_insight(cheap).select("request_id", "insight", "first_rank", "times", "all_times")


def recommendation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    hours = RC.with_insight(RC.tiers(RC.with_texts(RC.with_interval(_blended(spark, data_dir)))))
    rep = RC.report(hours, extra=["target"])
    prov = common.valid_with_province(spark, data_dir).select("request_id", "province_code")
    return rep.join(prov, "request_id").select(
        "request_id", F.date_format("target", "yyyy-MM-dd").alias("target_date"), "province_code",
        "optimal", "moderate", "avoid")


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """24 recursive steps of the linear stand-in predictor on each valid request's lag register."""
    state = PR.latest_state(common.features(spark, data_dir))
    reqs = common.valid(spark, data_dir).select("request_id", *KEYS)
    seeded = reqs.join(state, list(KEYS), "left")
    reg = F.struct(F.col("lag_1").alias("s1"), F.col("lag_6").alias("s6"), F.col("lag_24").alias("s24"))
    preds = RC.register_forecast(reg, STAND_IN_WEIGHTS)
    return seeded.select("request_id", F.posexplode(preds).alias("_i", "prediction")).select(
        "request_id", (F.col("_i") + 1).cast("int").alias("step"), "prediction")


def backtest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each valid request whose target day lies in the history: recommend the four cheapest
    hours from earlier similar days only, and compare them with the day's actual cheapest hours.
    Only prices that were delivered count, on both sides.

    One row per replayed request: how many of the four recommended hours were
    among the actual four cheapest, the mean actual price of the recommended
    hours, the mean of the actual cheapest four, and the difference (regret).
    """
    prices = cut_lineage(common.known_prices(spark, data_dir))
    reqs = common.valid(spark, data_dir).select("request_id", *KEYS, "target")
    actual = prices.select(*KEYS, F.to_date("timestamp").alias("target"),
                           F.hour("timestamp").cast("int").alias("hour"), TARGET)
    day = reqs.join(actual, [*KEYS, "target"])
    recommended = RC.cheapest_hours(PR.prior_similar_profile(prices, reqs), "profile_price").select(
        "request_id", "hour", F.lit(True).alias("_recommended"))
    best = RC.cheapest_hours(day, TARGET).select("request_id", "hour", F.lit(True).alias("_best"))
    scored = day.join(recommended, ["request_id", "hour"], "left").join(best, ["request_id", "hour"], "left")
    return scored.groupBy("request_id", *KEYS, "target").agg(
        F.count(F.lit(1)).alias("hours_known"),
        F.count_if(F.col("_recommended").isNotNull()).alias("recommended_hours"),
        F.count_if(F.col("_recommended").isNotNull() & F.col("_best").isNotNull()).alias("hits"),
        F.avg(F.when(F.col("_recommended").isNotNull(), F.col(TARGET))).alias("recommended_mean_price"),
        F.avg(F.when(F.col("_best").isNotNull(), F.col(TARGET))).alias("cheapest_mean_price"),
    ).withColumn("regret", F.col("recommended_mean_price") - F.col("cheapest_mean_price")).withColumnRenamed(
        "target", "target_date")
