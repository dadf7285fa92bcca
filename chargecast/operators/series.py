"""Per-series time operators: imputation, lags, gap grid, fills, splits, positions.

Hourly series are bounded by their time span (a year is 8,760 rows), so a
window over one whole series fits comfortably in one task even when that
series carries a large share of the raw rows. All columns of one operator go
into a single ``select`` so Spark plans one Window node per ordering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def impute_group_mean(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = ("month", "weekday", "hour"),
    keys: Sequence[str] = ("series_id",),
) -> DataFrame:
    """Fill a NULL with its column's mean over rows of the same key and ``by`` group.

    Means are taken over input values only, so the result does not depend on
    column order. A group without any value stays NULL. Known values never change.
    """
    w = Window.partitionBy(*keys, *by)
    wanted = set(columns)
    return df.select(
        *[
            F.coalesce(F.col(c), F.avg(F.col(c)).over(w)).alias(c) if c in wanted else F.col(c)
            for c in df.columns
        ]
    )


def add_lags(
    df: DataFrame,
    columns: Sequence[str],
    lags: Sequence[int] = (1, 6, 24),
    keys: Sequence[str] = ("series_id",),
    ts: str = "timestamp",
    name: str = "{col}_lag_{n}h",
) -> DataFrame:
    """Append ``lag(col, n)`` per series in time order; lags count rows, not hours."""
    w = Window.partitionBy(*keys).orderBy(ts)
    return df.select(
        "*", *[F.lag(c, n).over(w).alias(name.format(col=c, n=n)) for c in columns for n in lags]
    )


def regular_grid(
    df: DataFrame,
    keys: Sequence[str] = ("series_id",),
    ts: str = "timestamp",
    step: str = "1 hour",
    flag: str = "is_filled",
) -> DataFrame:
    """Insert an all-NULL row for every missing step between each series' first and last timestamp.

    Each row expands into itself plus the empty steps up to the next row of
    its series (``lead`` over the time order), so the grid needs no bounds
    aggregate and no join, and keeps the series partitioning. Existing rows
    keep their values with ``flag`` false; inserted rows get ``flag`` true.
    Steps are wall-clock, so a skipped daylight-saving hour is inserted.
    """
    w = Window.partitionBy(*keys).orderBy(ts)
    gap = F.expr(f"INTERVAL {step}")
    with_next = df.select("*", F.lead(ts).over(w).alias("_next"))
    upto = F.coalesce(F.col("_next") - gap, F.col(ts))
    expanded = with_next.select("*", F.posexplode(F.sequence(F.col(ts), upto, gap)).alias("_k", "_slot"))
    own = F.col("_k") == 0
    rest = [c for c in df.columns if c not in (*keys, ts)]
    return expanded.select(
        *keys, F.col("_slot").alias(ts), (~own).alias(flag),
        *[F.when(own, F.col(c)).alias(c) for c in rest],
    )


def forward_backward_fill(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = ("series_id",),
    ts: str = "timestamp",
) -> DataFrame:
    """Carry the last known value forward without limit, then fill leading gaps from the first known value.

    The back-fill is the same running ``last`` over descending time, which is
    linear, instead of ``first`` over a frame to the end, which rescans it.
    Both windows share the partitioning, so the second needs no new shuffle.
    """
    fwd = Window.partitionBy(*keys).orderBy(F.col(ts).asc()).rowsBetween(Window.unboundedPreceding, 0)
    bwd = Window.partitionBy(*keys).orderBy(F.col(ts).desc()).rowsBetween(Window.unboundedPreceding, 0)
    wanted = set(columns)
    step1 = df.select(
        *[F.last(F.col(c), True).over(fwd).alias(c) if c in wanted else F.col(c) for c in df.columns]
    )
    return step1.select(
        *[F.last(F.col(c), True).over(bwd).alias(c) if c in wanted else F.col(c) for c in df.columns]
    )


def chronological_split(
    df: DataFrame,
    fraction: float = 0.8,
    keys: Sequence[str] = ("series_id",),
    ts: str = "timestamp",
) -> DataFrame:
    """Add ``row_number`` (1-based time position) and ``split``: the first ``floor(fraction * n)`` rows train."""
    w = Window.partitionBy(*keys).orderBy(ts)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    pos = F.row_number().over(w)
    return df.select(
        "*",
        pos.alias("row_number"),
        F.when(pos <= F.floor(n * F.lit(fraction)), "train").otherwise("test").alias("split"),
    )


def time_position(df: DataFrame, keys: Sequence[str] = ("series_id",), ts: str = "timestamp") -> DataFrame:
    """Add ``row_number``, the 1-based position of each row in its series' time order."""
    return df.withColumn("row_number", F.row_number().over(Window.partitionBy(*keys).orderBy(ts)))


def preview(
    df: DataFrame, n: int = 5, keys: Sequence[str] = ("series_id",), ts: str = "timestamp"
) -> DataFrame:
    """The first ``n`` rows of each series in time order (planned as a per-group limit)."""
    return time_position(df, keys, ts).where(F.col("row_number") <= n)


def latest_row(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("series_id",), ts: str = "timestamp"
) -> DataFrame:
    """Per series, the latest timestamp and the given columns at that row.

    ``max_by`` over a struct is a plain aggregate with partial aggregation, so
    no per-series sort is needed.
    """
    picked = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(ts)).alias("_last")
    return df.groupBy(*keys).agg(F.max(ts).alias("last_timestamp"), picked).select(
        *keys, "last_timestamp", *[F.col(f"_last.{c}").alias(c) for c in columns]
    )


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Append the test rows to the training rows by column name, keeping duplicates."""
    return train.unionByName(test)
