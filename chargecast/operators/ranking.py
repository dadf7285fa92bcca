"""Ranking hours within a day: tiers, cheapest and costliest hours.

Every ranking is a ``row_number`` over a window per day (at most 24 rows), and
a ``row_number() <= k`` filter plans as a per-group limit, not a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rank cut-offs: ranks 1-4 are optimal, 5-14 moderate, the rest avoid.
TIER_CUTS = (4, 14)
TIER_NAMES = ("optimal", "moderate", "avoid")
UNRANKED = "uncategorized"


def rank_by_price(
    price: str, day: Sequence[str], hour: str = "hour", descending: bool = False
) -> Column:
    """``row_number`` of non-NULL prices within a day; ties go to the earlier hour (later when descending).

    NULL prices get a NULL rank instead of sorting first.
    """
    known = F.col(price).isNotNull()
    if descending:
        order = [F.col(price).desc(), F.col(hour).desc()]
    else:
        order = [F.col(price).asc(), F.col(hour).asc()]
    w = Window.partitionBy(*day, known.alias("_known")).orderBy(*order)
    return F.when(known, F.row_number().over(w))


def tier_of(rank: Column, cuts: Sequence[int] = TIER_CUTS) -> Column:
    """Tier name from a rank: optimal up to ``cuts[0]``, moderate up to ``cuts[1]``, else avoid."""
    return (
        F.when(rank.isNull(), F.lit(UNRANKED))
        .when(rank <= cuts[0], F.lit(TIER_NAMES[0]))
        .when(rank <= cuts[1], F.lit(TIER_NAMES[1]))
        .otherwise(F.lit(TIER_NAMES[2]))
    )


def with_tiers(
    df: DataFrame, price: str, day: Sequence[str], hour: str = "hour", cuts: Sequence[int] = TIER_CUTS
) -> DataFrame:
    """Add ``rank`` (ascending price, ties to the earlier hour) and ``tier``."""
    ranked = df.withColumn("rank", rank_by_price(price, day, hour).cast("int"))
    return ranked.withColumn("tier", tier_of(F.col("rank"), cuts))


def cheapest(df: DataFrame, price: str, day: Sequence[str], k: int = 4, hour: str = "hour") -> DataFrame:
    """The ``k`` lowest non-NULL prices of each day with ``rank`` 1..k (ties to the earlier hour)."""
    w = Window.partitionBy(*day).orderBy(F.col(price).asc(), F.col(hour).asc())
    return (
        df.where(F.col(price).isNotNull())
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
    )


def costliest(df: DataFrame, price: str, day: Sequence[str], k: int = 10, hour: str = "hour") -> DataFrame:
    """The ``k`` highest non-NULL prices of each day (ties to the later hour), with ``position``
    1..k in ascending price then hour order."""
    pick = Window.partitionBy(*day).orderBy(F.col(price).desc(), F.col(hour).desc())
    show = Window.partitionBy(*day).orderBy(F.col(price).asc(), F.col(hour).asc())
    top = df.where(F.col(price).isNotNull()).withColumn("_pick", F.row_number().over(pick)).where(
        F.col("_pick") <= k
    )
    return top.withColumn("position", F.row_number().over(show).cast("int")).drop("_pick")
