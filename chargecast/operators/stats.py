"""Table profiles, missing-value counts and quantiles.

Profiles are one aggregation over the whole table (one pass, partial
aggregation), unpivoted afterwards into one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _unpivot(counts: DataFrame, names: Sequence[str], value: str) -> DataFrame:
    """Turn a one-row frame with one count per column into ``(column_name, value)`` rows."""
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"`{n}`").alias(value)) for n in names])
    return counts.select(F.inline(pairs))


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: name, Spark type, non-NULL count, plus total rows and columns (NaN counts as a value)."""
    names = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(f"`{n}`")).alias(n) for n in names])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    items = [
        F.struct(F.lit(n).alias("column_name"), F.lit(types[n]).alias("data_type"), F.col(f"`{n}`").alias("non_null"))
        for n in names
    ]
    return counts.select(F.col("__rows").alias("rows"), F.inline(F.array(*items))).select(
        "column_name", "data_type", "non_null", "rows", F.lit(len(names)).cast("int").alias("columns"),
    )


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, missing)`` for each column, in one pass."""
    names = list(columns or df.columns)
    counts = df.agg(*[F.count_if(F.col(f"`{n}`").isNull()).alias(n) for n in names])
    return _unpivot(counts, names, "missing")


def exact_quantiles(value: Column, probs: Sequence[float] = (0.25, 0.5, 0.75)) -> Column:
    """Exact quantiles by linear interpolation between order statistics (position p * (n - 1)).

    Holds the group's values in memory, so use it on bounded groups.
    """
    return F.percentile(value, F.array(*[F.lit(p) for p in probs]))


def approx_quantiles(value: Column, probs: Sequence[float] = (0.25, 0.5, 0.75), accuracy: int = 10_000) -> Column:
    """Mergeable-sketch quantiles: each result is a value of the group whose rank is within
    ``n / accuracy`` of the exact rank. Constant memory per group, for unbounded groups."""
    return F.percentile_approx(value, [float(p) for p in probs], accuracy)
