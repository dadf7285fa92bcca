"""Fitting the candidate forecasters per series on the chronological split and scoring the holdout.

Every candidate yields the same long table
``(series_id, timestamp, label, prediction)`` over the test rows, so one
aggregation scores them all. Trees of all series are grown in one job, however
many series there are.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..models import arima as AR
from ..models import sequence as SQ
from ..models import store as ST
from ..models.grow import fit_trees
from ..models.nodes import NODES, node_table, predict_rows
from ..operators.sequences import sequence_samples
from ..operators.series import chronological_split
from ..session import fresh_path
from .features import TARGET
from .training import forecast_errors, leaderboard

CANDIDATES = ("random_forest", "boosted_trees", "arima", "sequence_model")
PRED_COLS = ("series_id", "timestamp", "label", "prediction")


def split_with_label(training: DataFrame) -> DataFrame:
    """Chronological 80/20 split of the training set, with the target copied to ``label``."""
    return chronological_split(training).withColumn("label", F.col(TARGET))


def _tree_predictions(spark: SparkSession, split: DataFrame, feature_names: Sequence[str], model: str):
    """Predictions of the test rows, and the nodes that gave them: stored, so that trees are grown once."""
    path = fresh_path(spark, f"{model}_nodes")
    fit_trees(split.where("split = 'train'"), feature_names, model).write.parquet(path)
    nodes = spark.read.schema(NODES).parquet(path)
    return predict_rows(split.where("split = 'test'"), feature_names, nodes), nodes


def forest_predictions(spark: SparkSession, split: DataFrame, feature_names: Sequence[str]):
    return _tree_predictions(spark, split, feature_names, "random_forest")


def boosted_predictions(spark: SparkSession, split: DataFrame, feature_names: Sequence[str]):
    """As ``forest_predictions``, with the number of ``rounds`` kept for each series."""
    preds, nodes = _tree_predictions(spark, split, feature_names, "boosted_trees")
    rounds = nodes.groupBy("series_id").agg((F.max("tree") + 1).alias("rounds"))
    return preds.join(rounds, "series_id"), nodes


def arima_predictions(split: DataFrame) -> DataFrame:
    """One ARIMA per series, fitted and forecast inside its own task."""
    rows = split.select("series_id", "timestamp", "label", "split")
    return rows.groupBy("series_id").applyInPandas(AR.arima_group, AR.ARIMA_SCHEMA)


def sequence_models(split: DataFrame, lookback: int = 168, horizon: int = 24):
    """Fit the multi-horizon model on the training rows alone: no target window reaches into the test part."""
    return SQ.fit_multi_horizon(sequence_samples(split.where("split = 'train'"), lookback=lookback, horizon=horizon,
                                                 covariates=SQ.past_covariates(split.columns)), horizon)


def sequence_predictions(split: DataFrame, models, lookback: int = 168, horizon: int = 24) -> DataFrame:
    """Multi-horizon linear forecasts of every test row with daily forecast origins.

    Each test row is predicted from the origin at the end of training or a
    whole number of days later (the latest such origin before it), at the
    matching horizon: each day is forecast from the history known at its start.
    Series whose training part is shorter than ``lookback`` get no prediction
    at all, so that models never compete on different rows.
    """
    n_train = split.groupBy("series_id").agg(F.count_if(F.col("split") == "train").alias("_n_train"))
    samples = sequence_samples(split, lookback=lookback, horizon=horizon, complete=False, carry=("avg_load", "row_number"),
                               covariates=SQ.past_covariates(split.columns)).join(n_train, "series_id")
    # Only the origins of test days are scored: one sample a day.
    past_training = F.col("last_row_number") - F.col("_n_train")
    samples = samples.where((past_training >= 0) & (past_training % horizon == 0)).withColumn(
        "_origin_row", F.col("last_row_number").cast("long"))
    test = split.where(F.col("split") == "test").join(n_train, "series_id").select(
        "series_id", "timestamp", "label", "row_number", "_n_train")
    offset = F.col("row_number") - F.col("_n_train") - 1
    test = test.withColumn("_origin_row", F.col("_n_train") + F.floor(offset / horizon) * horizon).withColumn(
        "_h", (offset % horizon).cast("int"))
    scored = samples.select("series_id", "_origin_row", SQ.predict_multi_horizon(samples, models).alias("_preds"))
    joined = test.join(scored, ["series_id", "_origin_row"], "left")
    known = F.col("_n_train") >= lookback
    return joined.select("series_id", "timestamp", "label",
                         F.when(known, F.col("_preds")[F.col("_h")]).alias("prediction"))


def score_candidates(predictions: dict[str, DataFrame]) -> DataFrame:
    """Union every candidate's holdout predictions and compute MAE and RMSE per series and model."""
    long = None
    for name, df in predictions.items():
        part = df.select(*PRED_COLS).withColumn("model", F.lit(name))
        long = part if long is None else long.unionByName(part)
    return forecast_errors(long)


def full_leaderboard(metrics: DataFrame, split: DataFrame, candidates: Sequence[str] = CANDIDATES) -> DataFrame:
    """One row per series and candidate (a missing candidate gets NULL errors) with ``is_best``."""
    series = split.where(F.col("split") == "test").groupBy("series_id").agg(F.count(F.lit(1)).alias("test_rows"))
    grid = series.select("series_id", "test_rows", F.explode(F.array(*[F.lit(c) for c in candidates])).alias("model"))
    full = grid.join(metrics.select("series_id", "model", "mae", "rmse"), ["series_id", "model"], "left")
    return leaderboard(full, list(candidates))


FEATURE_MODELS = ("random_forest", "boosted_trees")


def save_models(spark: SparkSession, board: DataFrame, trees: dict[str, dict], arima: DataFrame, sequence,
                covariates: Sequence[str], feature_names: Sequence[str], root: str, nodes: Sequence[DataFrame] = ()) -> None:
    """Save every fitted candidate, and for each series the winner with its ordered feature list and RMSE.

    Trees are saved as one table of nodes for all series. It takes tables of ``nodes`` as they are;
    MLlib pipelines, given in ``trees`` by model and series, are saved as such besides. ARIMA
    models as a table of coefficients (from ``arima``, the predictions of ``arima_predictions``); the
    sequence model, which all series share, as one table of coefficients.
    """
    orders = arima.groupBy("series_id").agg(*[F.first(c).alias(c) for c in ("p", "d", "q")],
                                            F.first("coef", ignorenulls=True).alias("coef"))
    ST.save_table(orders, root, ST.ARIMA)
    ST.save_table(spark.createDataFrame([(h, *model) for h, model in enumerate(sequence or [])], ST.SEQUENCE_SCHEMA),
                  root, ST.SEQUENCE)
    paths = {}
    for kind, fitted in trees.items():
        for sid in sorted(fitted):
            paths[sid, kind] = ST.model_path(root, len(paths))
            ST.save_winner(fitted[sid][0], paths[sid, kind])
    saved = node_table(spark, os.path.join(root, "models"), [(os.path.basename(path), *key) for key, path in paths.items()])
    ST.save_table(reduce(DataFrame.unionByName, nodes, saved), root, ST.NODES)
    names = {"sequence_model": [TARGET, *covariates], "arima": [TARGET]}
    ST.save_metadata(spark, [
        (sid, model, names.get(model, list(feature_names)), rmse, paths.get((sid, model)))
        for sid, model, rmse in board.where("is_best").select("series_id", "model", "rmse").orderBy("series_id").collect()], root)
