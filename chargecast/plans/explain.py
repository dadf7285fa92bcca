"""What each model feature adds to a forest's accuracy, measured on the test hours without refitting.

A feature is taken away by giving it its training mean in every test row. The trees of a series score its
rows once for each feature inside a task, so rows are never multiplied in a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..models.nodes import Ensemble

# Test rows that a task scores at once.
ROWS = 512


def without_features(split: DataFrame, nodes: DataFrame, names: Sequence[str],
                     groups: Mapping[str, Sequence[str]]) -> DataFrame:
    """Errors of each series' trees with and without every feature and every group of features.

    ``split`` has series_id, ``split`` (train or test), ``label`` and the features ``names``, in the order
    of the trees' feature numbers; ``nodes`` is a table of nodes with one ensemble for each series.
    Returns series_id, feature (a name or a group), test_rows, rmse and rmse_without. Series without
    train rows, test rows or trees give no rows.
    """
    names = list(names)
    taken = {**{name: [i] for i, name in enumerate(names)}, **{g: [names.index(m) for m in members] for g, members in groups.items()}}

    def score(rows: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or trees.empty:
            return pd.DataFrame({"series_id": [], "feature": [], "n": [], "error": [], "error_without": []})
        forest = Ensemble(trees)
        used = set(forest.features[forest.inner].tolist())
        x, label, means = np.stack(rows["x"]), rows["label"].to_numpy(float), rows["means"].iloc[0]
        error = float(((forest.predict(x) - label) ** 2).sum())
        out = []
        for name, columns in taken.items():
            without = error
            if used.intersection(columns):
                changed = x.copy()
                changed[:, columns] = means[columns]
                without = float(((forest.predict(changed) - label) ** 2).sum())
            out.append((rows["series_id"].iloc[0], name, len(rows), error, without))
        return pd.DataFrame(out, columns=["series_id", "feature", "n", "error", "error_without"])

    means = split.where("split = 'train'").groupBy("series_id").agg(F.array(*[F.avg(c) for c in names]).alias("means"))
    test = split.where("split = 'test'")
    parts = test.groupBy("series_id").agg(F.ceil(F.count(F.lit(1)) / ROWS).cast("int").alias("parts")).join(means, "series_id")
    rows = test.select("series_id", "timestamp", "label", F.array(*[F.col(c).cast("double") for c in names]).alias("x")).join(
        parts, "series_id").withColumn("part", F.pmod(F.xxhash64("timestamp"), "parts").cast("int")).drop("parts")
    trees = nodes.join(parts.select("series_id", "parts"), "series_id").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    keys = ["series_id", "part"]
    errors = rows.groupBy(*keys).cogroup(trees.groupBy(*keys)).applyInPandas(
        score, "series_id string, feature string, n long, error double, error_without double")
    return errors.groupBy("series_id", "feature").agg(
        F.sum("n").alias("test_rows"), F.sqrt(F.sum("error") / F.sum("n")).alias("rmse"),
        F.sqrt(F.sum("error_without") / F.sum("n")).alias("rmse_without"))
