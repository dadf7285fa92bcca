"""Saving and reloading a fitted winner with its ordered feature list and measured RMSE.

Trees are MLlib ``PipelineModel``s written with overwrite; ARIMA and sequence
models are tables of coefficients. The metadata (series, model name, feature
order, RMSE) is a small Parquet table beside them.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from . import nodes

META_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("model_path", T.StringType()),
])
# Tables of coefficients beside the saved trees.
ARIMA = "arima"
NODES = "nodes"
SEQUENCE = "sequence"
ARIMA_SCHEMA = "series_id string, p int, d int, q int, coef array<double>"
SEQUENCE_SCHEMA = "horizon int, intercept double, coef array<double>"


def model_path(root: str, index: int) -> str:
    return os.path.join(root, "models", f"m{index:06d}")


def save_winner(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def save_metadata(spark: SparkSession, rows: Sequence[tuple], root: str) -> None:
    """One metadata row per series: (series_id, model, features, rmse, model_path).

    ``model_path`` is null for models kept as coefficients.
    """
    spark.createDataFrame(list(rows), META_SCHEMA).write.mode("overwrite").parquet(os.path.join(root, "metadata"))


def read_metadata(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(META_SCHEMA).parquet(os.path.join(root, "metadata"))


def save_table(df: DataFrame, root: str, name: str) -> None:
    df.write.mode("overwrite").parquet(os.path.join(root, name))


def read_arima(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(ARIMA_SCHEMA).parquet(os.path.join(root, ARIMA))


def read_nodes(spark: SparkSession, root: str) -> DataFrame:
    """The nodes of all saved tree ensembles."""
    return spark.read.schema(nodes.NODES).parquet(os.path.join(root, NODES))


def read_sequence(spark: SparkSession, root: str) -> list[tuple[float, list[float]]] | None:
    """The sequence model's (intercept, coefficients) per horizon; None when none could be fitted."""
    rows = spark.read.schema(SEQUENCE_SCHEMA).parquet(os.path.join(root, SEQUENCE)).orderBy("horizon").collect()
    return [(r["intercept"], r["coef"]) for r in rows] or None


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
