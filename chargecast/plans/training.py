"""Scoring and choosing forecasters: errors per series and model, leaderboard, winner.

All candidates' holdout predictions are unioned into one long table
``(*keys, model, timestamp, label, prediction)`` so one aggregation scores
every candidate of every series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .master import KEYS


def forecast_errors(scored: DataFrame, keys: Sequence[str] = KEYS, model: str = "model",
                    label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per series and model: scored rows ``n``, ``mae`` and ``rmse``.

    Rows without a prediction count in ``n`` but not in the errors, so a model
    that could not score gets NULL errors.
    """
    e = F.col(label) - F.col(prediction)
    return scored.groupBy(*keys, model).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
    )


def leaderboard(metrics: DataFrame, candidates: Sequence[str], keys: Sequence[str] = KEYS,
                model: str = "model", score: str = "rmse") -> DataFrame:
    """Add ``position`` (ascending score, ties to the earlier candidate; NULL scores unranked)
    and ``is_best`` (position 1 only)."""
    order = F.array_position(F.array(*[F.lit(c) for c in candidates]), F.col(model))
    known = F.col(score).isNotNull()
    w = Window.partitionBy(*keys, known).orderBy(F.col(score).asc(), order.asc())
    pos = F.when(known, F.row_number().over(w)).cast("int")
    return metrics.withColumn("position", pos).withColumn("is_best", F.coalesce(F.col("position") == 1, F.lit(False)))
