"""Incremental master maintenance from delivery batches."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ..session import fresh_path
from ..sources.feeds import read_deliveries, read_table, store_deliveries
from ..streaming import incremental as INC


def upsert_master_from_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all delivered batches that a stored master table lacks, and return the table.

    The feeds are stored by delivery first, so that an update reads only the deliveries it applies.
    One pass over these reduces the whole backlog; every batch keeps partial sums of its own,
    so a run that stops half-way, or a batch applied twice, counts nothing twice. The result
    equals a full rebuild over all delivered rows.
    """
    root = fresh_path(spark, "incremental_master")

    def stored(feed: str, table: str) -> DataFrame:
        store_deliveries(read_table(spark, data_dir, table), f"{root}/deliveries/{feed}")
        return read_deliveries(spark, f"{root}/deliveries/{feed}", table)

    # Moving thousands of finished folders into place takes longer than writing them, so feeds overlap.
    with ThreadPoolExecutor(len(INC.FEED_TABLES)) as pool:
        feeds = dict(zip(INC.FEED_TABLES, pool.map(stored, INC.FEED_TABLES.keys(), INC.FEED_TABLES.values())))
    INC.apply_batches(spark, feeds, root, INC.pending_batches(spark, feeds, root))
    return INC.read_master(spark, root)
