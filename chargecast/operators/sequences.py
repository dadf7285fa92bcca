"""Sliding sequence samples for multi-horizon forecasting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sequence_samples(
    df: DataFrame,
    target: str = "price_proxy",
    lookback: int = 168,
    horizon: int = 24,
    carry: Sequence[str] = ("avg_load",),
    keys: Sequence[str] = ("series_id",),
    ts: str = "timestamp",
    complete: bool = True,
    covariates: Sequence[str] = (),
) -> DataFrame:
    """One sample per position with ``lookback - 1`` earlier and ``horizon`` later rows.

    ``history`` holds the target at rows ``t-lookback+1 .. t`` in time order,
    ``target`` the values at ``t+1 .. t+horizon``; ``last_<c>`` carries each
    ``carry`` column at ``t``. Both arrays are bounded window frames over the
    series' time order; positions without a full window give no sample. With
    ``complete`` false, the last positions of a series stay, with shorter targets.

    Where ``covariates`` are named, the array column ``covariates`` holds their means over each of the
    last days (24 rows) of the history, latest first, one covariate after the other; unknown values count as 0.
    """
    order = Window.partitionBy(*keys).orderBy(ts)
    past = order.rowsBetween(-(lookback - 1), 0)
    future = order.rowsBetween(1, horizon)
    day = order.rowsBetween(-23, 0)
    pos = F.row_number().over(order)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    framed = df.select(
        *keys, F.col(ts).alias("origin"),
        F.collect_list(F.col(target).cast("double")).over(past).alias("history"),
        F.collect_list(F.col(target).cast("double")).over(future).alias("target"),
        *[F.col(c).cast("double").alias(f"last_{c.removeprefix('avg_')}") for c in carry],
        pos.alias("_pos"), n.alias("_n"),
        *[F.array(*[F.sum(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).over(day) / 24 for c in covariates]).alias(
            "_day")] * bool(covariates),
    )
    if covariates:
        # Each row has the means of its own last day; those of the days before stand in earlier rows.
        days = F.array(*[F.lag("_day", 24 * k).over(Window.partitionBy(*keys).orderBy("origin")) for k in range(lookback // 24)])
        framed = framed.withColumn("_days", days).withColumn("covariates", F.flatten(F.transform(
            F.sequence(F.lit(0), F.lit(len(covariates) - 1)), lambda c: F.transform("_days", lambda means: F.get(means, c))))
        ).drop("_day", "_days")
    full = (F.col("_pos") >= lookback) & (F.size("history") == lookback)
    if complete:
        full &= (F.col("_pos") + horizon <= F.col("_n")) & (F.size("target") == horizon)
    return framed.where(full).drop("_pos", "_n")
