"""Jobs that score, fit, select and save forecasters."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..models import sequence as SQ
from ..models import store as ST
from ..models.nodes import predict_rows
from ..operators.sequences import sequence_samples
from ..operators.series import chronological_split
from ..plans import backtest as BT
from ..plans import explain as EX
from ..plans import modeling as MD
from ..plans import profiles as PR
from ..plans import recommend as RC
from ..plans import serving as SV
from ..plans.requests import quarantined_requests
from ..plans import training as TR
from ..plans.features import TARGET, feature_groups, model_features, with_price_and_rates
from ..plans.master import KEYS
from ..session import cut_lineage, fresh_path, store_path
from ..sources.feeds import FEEDS, table_path
from ..streaming import partials as P
from . import common

# Stand-in predictors scored by the error jobs, in candidate order: each predicts
# the price with one of its stored lags.
LAG_PREDICTORS = (("lag_1", f"{TARGET}_lag_1h"), ("lag_24", f"{TARGET}_lag_24h"))


def _test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    split = chronological_split(common.training_set(spark, data_dir))
    return split.where(F.col("split") == "test")


def lag_predictions(test: DataFrame) -> DataFrame:
    """Long table of stand-in predictions: one row per test row and lag predictor."""
    items = F.array(*[F.struct(F.lit(name).alias("model"), F.col(col).alias("prediction"))
                      for name, col in LAG_PREDICTORS])
    return test.select(*KEYS, "timestamp", F.col(TARGET).alias("label"), F.inline(items))


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.forecast_errors(lag_predictions(_test_rows(spark, data_dir)))


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = forecast_errors(spark, data_dir)
    board = TR.leaderboard(metrics, [name for name, _ in LAG_PREDICTORS])
    return board.select(*KEYS, "model", "position", "is_best")


def _split(spark: SparkSession, data_dir: str):
    geo = common.geography(spark, data_dir)
    names = model_features(geo)
    split = MD.split_with_label(common.training_set(spark, data_dir, geo))
    return split, names


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: a 100-tree forest fitted on the training hours, predicting the test hours."""
    split, names = _split(spark, data_dir)
    preds, _ = MD.forest_predictions(spark, cut_lineage(split), names)
    return preds


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: boosted trees with the round count chosen inside the training hours."""
    split, names = _split(spark, data_dir)
    preds, _ = MD.boosted_predictions(spark, cut_lineage(split), names)
    return preds


def arima_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    split, _ = _split(spark, data_dir)
    return MD.arima_predictions(split).drop("coef")


def multi_horizon_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One multi-horizon model for all series, fitted on train-part samples, scoring test-part samples."""
    split, _ = _split(spark, data_dir)
    past = SQ.past_covariates(split.columns)
    split = cut_lineage(split.select("series_id", "timestamp", "split", TARGET, *past))
    samples = sequence_samples(split, covariates=past)
    part = split.select("series_id", F.col("timestamp").alias("origin"), F.col("split").alias("_part"))
    samples = samples.join(part, ["series_id", "origin"])
    models = SQ.fit_multi_horizon(samples.where(F.col("_part") == "train"))
    test = samples.where(F.col("_part") == "test")
    scored = test.select("series_id", "origin", F.posexplode(F.arrays_zip(
        F.col("target").alias("label"), SQ.predict_multi_horizon(test, models).alias("prediction"))).alias("_h", "_v"))
    return scored.select("series_id", "origin", (F.col("_h") + 1).cast("int").alias("horizon"),
                         F.col("_v.label").alias("label"), F.col("_v.prediction").alias("prediction"))


def _fit_all(spark: SparkSession, data_dir: str, root: str):
    split, names = _split(spark, data_dir)
    split = cut_lineage(split)
    forest, forest_nodes = MD.forest_predictions(spark, split, names)
    boosted, boosted_nodes = MD.boosted_predictions(spark, split, names)
    arima = cut_lineage(MD.arima_predictions(split))
    sequence = MD.sequence_models(split)
    preds = {
        "random_forest": forest,
        "boosted_trees": boosted,
        "arima": arima,
        "sequence_model": MD.sequence_predictions(split, sequence),
    }
    board = cut_lineage(MD.full_leaderboard(MD.score_candidates(preds), split))
    MD.save_models(spark, board, {}, arima, sequence, SQ.past_covariates(split.columns), names, root,
                   nodes=[forest_nodes, boosted_nodes])
    return board


def model_store(spark: SparkSession, data_dir: str) -> str:
    """Where the winners fitted on this data are saved: one folder per input fingerprint
    (paths, sizes and modification times of the four feeds), so new deliveries get new models."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for table in FEEDS:
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, table))
        fs = path.getFileSystem(conf)
        for st in fs.listStatus(path) if fs.getFileStatus(path).isDirectory() else [fs.getFileStatus(path)]:
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    digest = hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:16]
    return store_path(spark, "winners", digest)


def _saved(spark: SparkSession, root: str) -> bool:
    return P.path_exists(spark, f"{root}/metadata/_SUCCESS")


def trained_store(spark: SparkSession, data_dir: str) -> str:
    """The model store of this input; an error if its models haven't been trained yet."""
    root = model_store(spark, data_dir)
    if not _saved(spark, root):
        raise RuntimeError(f"no saved models for {data_dir}: run train_and_select_model first")
    return root


def train_and_select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the four candidates per series, score the test hours, mark the winner and save it
    (with its feature order and measured RMSE) in the model store of this input."""
    root = model_store(spark, data_dir)
    board = _fit_all(spark, data_dir, root)
    board.write.mode("overwrite").parquet(f"{root}/leaderboard")
    return spark.read.schema(board.schema).parquet(f"{root}/leaderboard").select(
        "series_id", "model", "test_rows", "mae", "rmse", "is_best")


def save_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each series' forest with its feature order and test RMSE, reload it, and compare predictions."""
    split, names = _split(spark, data_dir)
    split = cut_lineage(split)
    preds, nodes = MD.forest_predictions(spark, split, names)
    preds = cut_lineage(preds)
    metrics = TR.forecast_errors(preds.withColumn("model", F.lit("random_forest"))).collect()
    root = fresh_path(spark, "saved_forests")
    ST.save_table(nodes, root, ST.NODES)
    ST.save_metadata(spark, [(r["series_id"], "random_forest", list(names), r["rmse"], None) for r in metrics], root)
    again = predict_rows(split.where("split = 'test'"), names, ST.read_nodes(spark, root)).select(
        "series_id", "timestamp", F.col("prediction").alias("_again"))
    differences = again.join(preds, ["series_id", "timestamp"]).groupBy("series_id").agg(
        F.max(F.abs(F.col("prediction") - F.col("_again"))).alias("max_abs_diff"))
    return ST.read_metadata(spark, root).join(differences, "series_id").select(
        "series_id", F.size("features").alias("n_features"),
        (F.col("features") == F.array(*[F.lit(n) for n in names])).alias("feature_order_same"),
        F.col("rmse").alias("rmse_saved"), "max_abs_diff")


def recommend_charging_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid request and hour: the saved model's recursive forecast, blended with the
    similar-day profile, bounded with the saved RMSE and tiered.

    The saved winners of this input are read from the model store, which ``train_and_select_model``
    fills; serving never fits. Invalid request dates are written to a
    quarantine table with their reason, and one report row per request (three
    price-ordered hour lists) is written beside the hourly result.
    """
    geo = common.geography(spark, data_dir)
    root = trained_store(spark, data_dir)

    reqs = common.requests(spark, data_dir)
    run = fresh_path(spark, "recommendations")
    quarantined_requests(reqs).write.mode("overwrite").parquet(f"{run}/quarantine")
    feats = common.features_once(spark, data_dir, geo)
    cols = ["mean_price", *[f"mean_{c}" for c in PR.profile_columns(geo)]]
    horizon = PR.forecast_horizon(common.valid(spark, data_dir), carry=["confidence_level"])
    slots = PR.profile_or_default(horizon, PR.similar_day_profile(feats, PR.profile_columns(geo)), cols)
    state = PR.latest_state(feats)
    future = PR.future_features(slots, state, geo)
    rows = cut_lineage(SV.request_rows(future, model_features(geo)))

    winners = ST.read_metadata(spark, root)
    forecasts = SV.winner_forecasts(rows, feats, winners, ST.read_nodes(spark, root), ST.read_arima(spark, root),
                                    ST.read_sequence(spark, root))
    rmse = winners.select("series_id", "rmse")

    day = slots.select("request_id", "series_id", "target", "slot", "hour", "month", "confidence_level",
                       F.when(F.col("imputed"), 0.0).otherwise(F.col("mean_price")).alias("profile_price"))
    day = day.join(forecasts, "request_id", "left").join(rmse, "series_id", "left")
    day = day.withColumn("raw_price", F.get("preds", F.pmod(F.col("hour") - F.col("first_hour"), F.lit(24))))
    hourly = RC.tiers(RC.with_interval(RC.blend_level_shape(day), rmse=F.coalesce(
        F.col("rmse"), F.lit(RC.FALLBACK_RMSE))))
    hourly = cut_lineage(hourly)
    report = RC.report(RC.with_insight(RC.with_texts(hourly)), extra=["target"])
    report.write.mode("overwrite").parquet(f"{run}/report")
    return hourly.select("request_id", "hour", "slot", "raw_price", "predicted_price", "lower_bound",
                         "upper_bound", "rank", "tier")


def backtest_day_ahead_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of every kind of saved model, forecasting each held-out day from its midnight.

    Reads the models that ``train_and_select_model`` saved for this input.
    """
    root = trained_store(spark, data_dir)
    split, names = _split(spark, data_dir)
    actual = with_price_and_rates(common.master(spark, data_dir), common.geography(spark, data_dir))
    return BT.backtest(spark, split, names, actual, root, spark.read.parquet(f"{root}/leaderboard"))


def explain_price_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much worse each series' forest forecasts without a feature, or without a whole group of them.

    Reads the forests that ``train_and_select_model`` saved for this input.
    """
    root = trained_store(spark, data_dir)
    split, names = _split(spark, data_dir)
    groups: dict[str, list[str]] = {}
    for name, _, _, group in feature_groups(names, names):
        groups.setdefault(group, []).append(name)
    columns = split.select("series_id", "timestamp", "split", "label", *names)
    return EX.without_features(cut_lineage(columns), ST.read_nodes(spark, root).where("model = 'random_forest'"), names, groups)
