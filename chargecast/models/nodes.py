"""Tree ensembles of all series as one table of nodes, so that one job forecasts for every series.

Saved ensembles keep their nodes in Parquet. Read together they form a table keyed by series and model.
Requests meet the trees of their series in a task, which runs the recursion of all 24 hours.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Requests that a task handles at once; more requests of a series are spread over several tasks.
REQUESTS = 2048

NODES = ("series_id string, model string, tree int, weight double, node int, feature int, threshold double, left int, "
         "right int, value double")


def node_table(spark: SparkSession, root: str, saved: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Nodes of the ensembles saved in folders ``root``/<name>, given as (name, series_id, model).

    Leaves have no children (-1). ``weight`` is the tree's part in the ensemble's prediction.
    """
    saved = list(saved)
    if not saved:
        return spark.createDataFrame([], NODES)
    name = F.regexp_extract("_metadata.file_path", r"/([^/]+)/stages/[^/]+/(data|treesMetadata)/[^/]+$", 1).alias("name")
    names = spark.createDataFrame(saved, "name string, series_id string, model string")
    nodes = spark.read.parquet(f"{root}/*/stages/*/data").select(name, F.col("treeID").alias("tree"), "nodeData.*")
    trees = spark.read.parquet(f"{root}/*/stages/*/treesMetadata").select(name, F.col("_1").alias("tree"), F.col("_3").alias("w"))
    # A forest predicts the mean of its trees, boosted trees add up by their weights.
    count = names.join(trees, "name").groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    weight = F.when(F.col("model") == "random_forest", 1 / F.col("n")).otherwise(F.col("w")).alias("weight")
    return nodes.join(trees, ["name", "tree"]).join(names, "name").join(count, "name").select(
        "series_id", "model", "tree", weight, F.col("id").alias("node"), F.col("split.featureIndex").alias("feature"),
        F.get("split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"), F.col("leftChild").alias("left"),
        F.col("rightChild").alias("right"), F.col("prediction").alias("value"))


class Ensemble:
    """The trees of one series and model, scored for many rows at once."""

    def __init__(self, nodes: pd.DataFrame) -> None:
        nodes = nodes.sort_values(["tree", "node"])
        sizes = nodes.groupby("tree").size().to_numpy()
        self.roots = np.cumsum(sizes) - sizes
        first = np.repeat(self.roots, sizes)
        self.inner = nodes["left"].to_numpy() >= 0
        self.children = np.stack([first + nodes[c].to_numpy() for c in ("right", "left")])
        self.features = np.where(self.inner, nodes["feature"].fillna(0), 0).astype(int)
        self.thresholds, self.values = nodes["threshold"].to_numpy(float), nodes["value"].to_numpy(float)
        self.weights = nodes["weight"].to_numpy(float)[self.roots]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        trees, width = len(self.roots), rows.shape[1]
        at, x = np.tile(self.roots, len(rows)), np.ravel(rows)
        # Only pairs of a row and a tree that haven't reached a leaf yet are followed further.
        pair = np.flatnonzero(self.inner[at])
        node, first = at[pair], pair // trees * width
        while len(pair):
            goes_left = x[first + self.features[node]] <= self.thresholds[node]
            node = self.children[goes_left.astype(int), node]
            at[pair] = node
            inner = self.inner[node]
            pair, node, first = pair[inner], node[inner], first[inner]
        return self.values[at.reshape(len(rows), trees)] @ self.weights


def predict_rows(rows: DataFrame, feature_names: Sequence[str], nodes: DataFrame) -> DataFrame:
    """series_id, timestamp, label and prediction of ``rows`` by the trees of their series; ``nodes`` has one
    ensemble for each series. Rows of series without trees are left out."""
    def score(own: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
        if own.empty or trees.empty:
            return pd.DataFrame({"series_id": [], "timestamp": [], "label": [], "prediction": []})
        return own[["series_id", "timestamp", "label"]].assign(prediction=Ensemble(trees).predict(np.stack(own["x"])))

    x = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in feature_names]).alias("x")
    return rows.select("series_id", "timestamp", "label", x).groupBy("series_id").cogroup(nodes.groupBy("series_id")).applyInPandas(
        score, "series_id string, timestamp timestamp_ntz, label double, prediction double")


def _forecast(rows: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
    """Hour after hour: each price becomes the latest of the three past prices that the next hour sees."""
    if rows.empty or nodes.empty:
        return pd.DataFrame({"request_id": rows["request_id"], "model": rows["model"], "preds": pd.Series([None] * len(rows), dtype=object)})
    trees = Ensemble(nodes)
    covariates = np.array([np.stack(hours) for hours in rows["covariates"]], dtype=float)
    past = rows[["s1", "s6", "s24"]].to_numpy(float)
    out = []
    for hour in range(covariates.shape[1]):
        price = trees.predict(np.hstack([covariates[:, hour], past]))
        past = np.column_stack([price, past[:, :2]])
        out.append(price)
    return pd.DataFrame({"request_id": rows["request_id"], "model": rows["model"], "preds": list(np.stack(out, axis=1))})


def forecast_days(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """The 24 prices of every request by the trees of its series and model: request_id, model, preds.

    ``rows`` has request_id, series_id, model, covariates (an array for each hour) and the past prices s1,
    s6 and s24. Requests without such trees get NULL. The number of jobs is the same for any number of
    series, and the requests of a popular one are spread over tasks, each with its trees.
    """
    keys = ["series_id", "model"]
    parts = rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / REQUESTS).cast("int").alias("parts"))
    asked = rows.join(parts, keys).withColumn("part", F.pmod(F.xxhash64("request_id"), "parts").cast("int")).drop("parts")
    trees = nodes.join(parts, keys).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    schema = f"request_id {rows.schema['request_id'].dataType.simpleString()}, model string, preds array<double>"
    return asked.groupBy(*keys, "part").cogroup(trees.groupBy(*keys, "part")).applyInPandas(_forecast, schema)
