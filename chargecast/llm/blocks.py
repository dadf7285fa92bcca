"""Grouped Python work on bounded blocks of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_groups(df: DataFrame, keys: list[str], work: Callable[[pa.Table], pa.RecordBatch | None],
               schema: str) -> DataFrame:
    """Call ``work`` with the rows of every key, and gather the batches it returns.

    Many small groups share a task and its Arrow batches, so a group costs microseconds rather
    than a call of its own through Spark. Every group has to fit in memory: see ``block_cells``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            new = np.zeros(batch.num_rows, dtype=bool)
            for key in keys:
                values = batch.column(key).to_numpy(zero_copy_only=False)
                new[1:] |= values[1:] != values[:-1]
                if held and held[-1].column(key)[-1].as_py() != values[0]:
                    new[0] = True
            cuts = [0, *np.flatnonzero(new), batch.num_rows]
            for low, high in zip(cuts, cuts[1:]):
                if held and low < batch.num_rows and new[low]:
                    if (out := work(pa.Table.from_batches(held))) is not None:
                        yield out
                    held = []
                if high > low:
                    held.append(batch.slice(low, high - low))
        if held and (out := work(pa.Table.from_batches(held))) is not None:
            yield out

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def block_cells(df: DataFrame, blocks: Column, row_id: str) -> DataFrame:
    """Deal the rows of each group to cells in which every pair of the group meets.

    A group is cut into ``blocks`` random blocks; cell (i, j) holds the blocks i and j. A row goes
    to one cell for each block of its group, so a group of any size becomes many cells of bounded
    size, spread over tasks. Adds the columns cell_i, cell_j and block.
    """
    return (
        df.withColumn("_blocks", blocks.cast("int"))
        .withColumn("block", F.pmod(F.xxhash64(F.col(row_id), F.lit(17)), F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("cell_i", F.least("block", "_other"))
        .withColumn("cell_j", F.greatest("block", "_other"))
        .drop("_blocks", "_other")
    )


def pairs_of_cell(table: pa.Table) -> np.ndarray:
    """Which pairs (row, column) of a cell's rows are to be compared in it.

    The pairs within a block belong to the cell (i, i) alone, so each pair is compared once.
    """
    block = table.column("block").to_numpy()
    n = len(block)
    upper = np.triu(np.ones((n, n), dtype=bool), 1)
    if table.column("cell_i")[0].as_py() == table.column("cell_j")[0].as_py():
        return upper
    return upper & (block[:, None] != block[None, :])


def spanning_edges(linked: np.ndarray) -> list[tuple[int, int]]:
    """Edges of a spanning forest of the graph with the adjacency matrix ``linked`` (either half).

    Enough to keep the components, and fewer than there are rows.
    """
    linked = linked | linked.T
    edges, unseen = [], np.ones(len(linked), dtype=bool)
    for root in range(len(linked)):
        if not unseen[root]:
            continue
        unseen[root] = False
        stack = [root]
        while stack:
            a = stack.pop()
            for b in np.flatnonzero(linked[a] & unseen):
                unseen[b] = False
                edges.append((a, int(b)))
                stack.append(int(b))
    return edges
