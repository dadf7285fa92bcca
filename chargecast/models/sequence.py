"""Multi-horizon forecaster: one linear model per horizon over a week of history.

Inputs are sequence samples: 168 past target values, the latest load, and the means of past covariates
over each day of that week. All series and horizons share one pass over the samples, which adds up the
products of all inputs and targets; the normal equations of every horizon are solved from these sums.
Scoring needs no Python: the fitted coefficients become a native array expression.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON = 24
# Small ridge penalty on standardized inputs, so a flat or collinear history still has a unique solution.
RIDGE = 1e-3

MEASURES = ("avg_load", "avg_netregulationvolume", "avg_systemimbalance")


def past_covariates(columns: Sequence[str]) -> list[str]:
    """The measures and utilization rates among ``columns``, in a fixed order."""
    return sorted(c for c in columns if c in MEASURES or c.endswith("_utilization_rate"))


def sample_inputs(samples: DataFrame, carry: Sequence[str] = ("last_load",)) -> Column:
    """Model input array: the history, the carried values and the past covariates, if there are any."""
    parts = [F.col("history"), F.array(*[F.coalesce(F.col(c), F.lit(0.0)) for c in carry])]
    return F.concat(*parts, *[F.col("covariates")] * ("covariates" in samples.columns))


def solve_horizons(sums: np.ndarray, horizon: int, ridge: float = RIDGE) -> list[tuple[float, list[float]]]:
    """Ridge regressions of the last ``horizon`` columns on the others, from the products of all columns.

    The first column is constantly one. Inputs are standardized; those that never vary get no weight.
    """
    n, means = sums[0, 0], sums[0, 1:] / sums[0, 0]
    spread = sums[1:, 1:] / n - np.outer(means, means)
    p = len(means) - horizon
    scale = np.sqrt(np.maximum(np.diag(spread)[:p], 0))
    used = np.flatnonzero(scale > 1e-7 * (1 + np.abs(means[:p])))
    weights = np.zeros((p, horizon))
    if len(used):
        related = spread[np.ix_(used, used)] / np.outer(scale[used], scale[used])
        weights[used] = np.linalg.solve(related + ridge * np.eye(len(used)), spread[used, p:] / scale[used, None]
                                        ) / scale[used, None]
    return [(float(b), w.tolist()) for b, w in zip(means[p:] - means[:p] @ weights, weights.T)]


def fit_multi_horizon(train: DataFrame, horizon: int = HORIZON) -> list[tuple[float, list[float]]] | None:
    """Fit one linear model per horizon; returns ``(intercept, coefficients)`` per horizon,
    or None when there is no training sample (every series shorter than one window).

    The driver receives one matrix, whose size depends on the number of inputs alone.
    """
    row = F.concat(F.array(F.lit(1.0)), sample_inputs(train), F.slice("target", 1, horizon))
    data = MLUtils.convertVectorColumnsFromML(train.select(array_to_vector(row).alias("row")), "row").persist()
    try:
        if data.isEmpty():
            return None
        return solve_horizons(RowMatrix(data).computeGramianMatrix().toArray(), horizon)
    finally:
        data.unpersist()


def predict_multi_horizon(samples: DataFrame, models: Sequence[tuple[float, Sequence[float]]] | None,
                          horizon: int = HORIZON) -> Column:
    """Array of predictions (one per horizon) from the fitted coefficients, as one expression.
    Without fitted models every prediction is NULL."""
    if models is None:
        return F.array_repeat(F.lit(None).cast("double"), horizon)
    x = sample_inputs(samples)
    preds = []
    for intercept, coefs in models:
        # One text literal for all coefficients, which Spark folds into an array when it plans the query.
        c = F.split(F.lit(",".join(map(repr, map(float, coefs)))), ",").cast("array<double>")
        dot = F.aggregate(F.zip_with(x, c, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
        preds.append(F.lit(float(intercept)) + dot)
    return F.array(*preds)
