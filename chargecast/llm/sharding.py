"""Even, stable placement of documents on shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a table of prime size. In turn, every
shard claims the next free slot of its order until the table is full, so all shards get equally
many slots, give or take one, and adding or removing a shard moves few other slots (Eisenbud et
al., 2016). A document's slot is the hash of its id modulo the table size.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A prime, at least a hundred times the number of shards.
TABLE_SIZE = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n ** 0.5) + 1))


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """For every slot, the position in ``shards`` of the shard that claimed it."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct names, at least one and no more than slots")
    if not _is_prime(size):
        raise ValueError("the table size must be prime, so that every shard's order reaches all slots")
    places, steps = [], []
    for name in shards:
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        places.append(int.from_bytes(digest[:8], "big") % size)
        steps.append(int.from_bytes(digest[8:], "big") % (size - 1) + 1)
    table, free = [-1] * size, size
    while free:
        for shard, step in enumerate(steps):
            place = places[shard]
            while table[place] >= 0:
                place = (place + step) % size
            table[place] = shard
            places[shard] = (place + step) % size
            free -= 1
            if not free:
                break
    return table


def _key(docs: DataFrame) -> Column:
    """Hash of the id; rows without one are spread by their text."""
    text = F.col("text") if "text" in docs.columns else F.lit(None)
    return F.when(F.col("doc_id").isNull(), F.xxhash64(text)).otherwise(F.xxhash64("doc_id"))


def place_on_shards(docs: DataFrame, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """Add ``slot``, ``shard_number`` and ``shard`` (its name) to every row of ``docs``.

    Rows with equal ids share a shard; rows with a null id are placed by their text. Columns of the
    added names are replaced. The lookup table has ``size`` rows and is broadcast.
    """
    spark: SparkSession = docs.sparkSession
    table = spark.createDataFrame(
        [(slot, shard, shards[shard]) for slot, shard in enumerate(lookup_table(shards, size))],
        "slot int, shard_number int, shard string")
    docs = docs.drop("slot", "shard_number", "shard")
    return docs.withColumn("slot", F.pmod(_key(docs), F.lit(size)).cast("int")).join(F.broadcast(table), "slot")


def write_shards(docs: DataFrame, path: str, shards: list[str], files: int = 1, size: int = TABLE_SIZE) -> None:
    """Write ``docs`` as Parquet under ``path``, a folder ``shard=<name>`` of ``files`` files for each shard."""
    placed = place_on_shards(docs, shards, size)
    part = F.col("shard_number") * files + F.pmod(F.xxhash64(_key(docs), F.lit(1)), F.lit(files)).cast("int")
    placed.repartitionById(len(shards) * files, part).drop("shard_number").write.partitionBy("shard").parquet(path)
