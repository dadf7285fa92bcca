"""Connected components of large graphs, and joins that survive hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_path

# Added to a key by exclusive or before a join, see rekeyed().
_KEY_MASK = 0x5DEECE66D


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and read it back.

    Cuts the lineage: a lost executor never repeats the work before this point.
    """
    path = fresh_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rekeyed(df: DataFrame, key: str) -> DataFrame:
    """Replace a 64-bit key by a one-to-one image of it.

    An aggregate leaves its rows partitioned by the key. A join on that key would keep this
    partitioning, and adaptive execution splits the rows of a hot key only where both sides are
    shuffled for the join. The new key has to be shuffled, so hot keys are split. A second call
    restores the key.
    """
    return df.withColumn(key, F.col(key).bitwiseXOR(F.lit(_KEY_MASK)))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def _towards(pairs: DataFrame) -> DataFrame:
    """``pairs`` (u, v) with m, the smallest v of each u, where smaller than u."""
    least = rekeyed(pairs.groupBy("u").agg(F.min("v").alias("m")), "u")
    return rekeyed(rekeyed(pairs, "u").join(least, "u"), "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id for every node of an undirected graph.

    ``edges`` has two long columns, ``a`` and ``b``; edges with a null end and loops are ignored.
    Returns (id, component) for each node with an edge. Alternates the large-star and small-star
    steps of Kiveris et al. (2014): every step only moves edges towards smaller ids, until each
    component is a star around its smallest id. Edges never grow in number, and hubs are split by
    adaptive execution.
    """
    e = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
               "edges")
    before = _fingerprint(e)
    while before[0]:
        both = e.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
            e.select(F.col("b").alias("u"), F.col("a").alias("v")))
        large = _towards(both).where("v > u").select(
            F.col("v").alias("a"), F.least("m", "u").alias("b")).where("a != b").distinct()
        down = _towards(large.select(F.col("a").alias("u"), F.col("b").alias("v")))
        small = down.select(F.col("v").alias("a"), F.col("m").alias("b")).union(
            down.select(F.col("u").alias("a"), F.col("m").alias("b")))
        e = stored(small.where("a != b").distinct(), "edges")
        after = _fingerprint(e)
        if after == before:
            break
        before = after
    return e.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        e.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
