"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

The rows are dealt to blocks of bounded size, and each block is packed into an R-tree: sorted by label
and then by one coordinate after the other, tiled into leaves, with the bounding box of every node.
The sides of a box bound each product of coordinates, so their sums bound the score of all rows in it.
A search opens the box with the highest possible score first. It leaves out boxes that lie outside the
wanted scores, and those strictly below the k-th best row found; on equal scores smaller ids count.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .graph import stored

POSITIVES = 5
NEGATIVES = 10
# Scores of negatives, in percent of their positive's score.
LOW_PERCENT, HIGH_PERCENT = 30, 90
# Components are scaled by this and rounded down, so that scores are integers.
SCALE = 256

LEAF_ROWS = 256
FANOUT = 16
# A task compares up to so many anchors with up to so many rows; both are dealt to cells by hash.
BLOCK_ROWS = 32_768

_FOUND = "anchor_id long, window int, vec_id long, score long"


class PackedTree:
    """An R-tree over the rows of a block, packed by sorting and tiling."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        order = np.lexsort((ids, labels))
        spread = np.argsort(-vectors.var(axis=0), kind="stable")
        # Labels with a leaf's worth of rows get leaves of their own, the others share some.
        changes = np.flatnonzero(np.diff(labels[order])) + 1
        runs, low = [], 0
        for change in changes.tolist():
            if change - low >= LEAF_ROWS:
                runs.append(order[low:change])
                low = change
        runs.append(order[low:])
        leaves: list[np.ndarray] = []
        for run in runs:
            self._tile(vectors, run, spread, leaves)
        order = np.concatenate(leaves)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        starts = np.concatenate([[0], np.cumsum([len(leaf) for leaf in leaves])])
        # Levels from the leaves up: first child of every node, and its box; the label is one more side.
        sides = np.column_stack([self.labels.astype(np.float64), self.vectors])
        low, high = np.minimum.reduceat(sides, starts[:-1]), np.maximum.reduceat(sides, starts[:-1])
        self.levels = [(starts, low, high)]
        while len(low) > 1:
            starts = np.append(np.arange(0, len(low), FANOUT), len(low))
            low, high = np.minimum.reduceat(low, starts[:-1]), np.maximum.reduceat(high, starts[:-1])
            self.levels.append((starts, low, high))

    def _tile(self, vectors: np.ndarray, rows: np.ndarray, coordinates: np.ndarray, leaves: list[np.ndarray]) -> None:
        """Cut rows into slabs of whole leaves along the first coordinate, and these along the next ones."""
        n = ceil(len(rows) / LEAF_ROWS)
        if n == 1 or not len(coordinates):
            leaves += [rows[at:at + LEAF_ROWS] for at in range(0, len(rows), LEAF_ROWS)]
            return
        slabs = max(2, ceil(n ** (1 / len(coordinates))))
        rows = rows[np.argsort(vectors[rows, coordinates[0]], kind="stable")]
        size = ceil(n / slabs) * LEAF_ROWS
        for at in range(0, len(rows), size):
            self._tile(vectors, rows[at:at + size], coordinates[1:], leaves)

    def search(self, anchor: int, label: int, vector: np.ndarray, same: bool, low: np.ndarray, high: np.ndarray,
               k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ``k`` best rows for every window of scores, as (ids, scores), best first.

        ``same`` asks for rows of the anchor's label, without itself, otherwise for those of other labels.
        """
        up, down = np.maximum(vector, 0), np.minimum(vector, 0)
        # What a row needs to score to enter each window's list; nothing enters an empty window.
        floor = np.where(low <= high, low, np.inf)
        ids, scores = np.zeros(0, dtype=np.int64), np.zeros(0)
        order = 0
        queue: list[tuple] = [(-np.inf, order, len(self.levels), 0, -np.inf)]
        while queue:
            negative, _, level, node, least = heappop(queue)
            if not ((floor <= -negative) & (high >= least)).any():
                continue
            if level:
                # The box above the root holds it alone.
                first, last = self.levels[level][0][node:node + 2] if level < len(self.levels) else (0, 1)
                lows, highs = (side[first:last] for side in self.levels[level - 1][1:])
                most = highs[:, 1:] @ up + lows[:, 1:] @ down
                least = lows[:, 1:] @ up + highs[:, 1:] @ down
                if same:
                    fits = (lows[:, 0] <= label) & (highs[:, 0] >= label)
                else:
                    fits = (lows[:, 0] != label) | (highs[:, 0] != label)
                fits &= ((most[:, None] >= floor) & (least[:, None] <= high)).any(axis=1)
                for child in np.flatnonzero(fits).tolist():
                    order += 1
                    heappush(queue, (-most[child], order, level - 1, first + child, least[child]))
                continue
            first, last = self.levels[0][0][node:node + 2]
            found = self.vectors[first:last] @ vector
            fits = (found >= floor.min()) & (found <= high.max())
            if same:
                fits &= (self.labels[first:last] == label) & (self.ids[first:last] != anchor)
            else:
                fits &= self.labels[first:last] != label
            fits = np.flatnonzero(fits)
            if len(fits):
                ids = np.concatenate([ids, self.ids[first:last][fits]])
                scores = np.concatenate([scores, found[fits]])
                best = np.lexsort((ids, -scores))
                ids, scores = ids[best], scores[best]
                kept = np.zeros(len(ids), dtype=bool)
                for w, (start, end) in enumerate(self._ranges(scores, low, high, k)):
                    kept[start:end] = True
                    if end - start == k:
                        floor[w] = scores[end - 1]
                ids, scores = ids[kept], scores[kept]
        return [(ids[a:b], scores[a:b]) for a, b in self._ranges(scores, low, high, k)]

    @staticmethod
    def _ranges(scores: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> list[tuple[int, int]]:
        """Where the first ``k`` scores of each window lie in ``scores``, which fall."""
        starts = np.searchsorted(-scores, -high, side="left")
        ends = np.minimum(np.searchsorted(-scores, -low, side="right"), starts + k)
        return list(zip(starts.tolist(), np.maximum(starts, ends).tolist()))


def _matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows; missing components at the end are zero."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    width = max(int(lengths.max(initial=0)), 1) if width is None else width
    if (lengths == width).all():
        return values.reshape(-1, width)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    at = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(lengths), width))
    out[rows[at < width], at[at < width]] = values[at < width]
    return out


def _search_cells(same: bool, k: int):
    """Build the tree of each cell's rows, and look up the anchors that follow them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, rows, tree = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "pack", "is_anchor")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for low, high in zip(cuts, cuts[1:]):
                part, key = batch.slice(low, high - low), tuple(keys[:2, low])
                if key != cell:
                    cell, rows, tree = key, [], None
                if not keys[2, low]:
                    rows.append(part)
                    continue
                if tree is None and rows:
                    held = pa.Table.from_batches(rows).combine_chunks()
                    tree = PackedTree(held.column("vec_id").to_numpy(), held.column("label").to_numpy(),
                                      _matrix(held.column("vector").chunk(0)))
                    rows = []
                if tree is not None:
                    yield _look_up(tree, part, same, k)

    return run


def _look_up(tree: PackedTree, anchors: pa.RecordBatch, same: bool, k: int) -> pa.RecordBatch:
    vectors = _matrix(anchors.column("vector"), tree.vectors.shape[1])
    found: list[list[np.ndarray]] = [[np.zeros(0, dtype=np.int64)] for _ in range(4)]
    for row, (anchor, label, low, high) in enumerate(zip(*(anchors.column(c).to_pylist() for c in (
            "vec_id", "label", "low", "high")))):
        windows = tree.search(anchor, label, vectors[row], same, np.array(low, float), np.array(high, float), k)
        for window, (ids, scores) in enumerate(windows):
            for column, values in zip(found, (np.full(len(ids), anchor), np.full(len(ids), window), ids, scores)):
                column.append(values)
    columns = [np.concatenate(column).astype(np.int64) for column in found]
    return pa.RecordBatch.from_arrays([pa.array(columns[0]), pa.array(columns[1], pa.int32()), pa.array(columns[2]),
                                       pa.array(columns[3])], ["anchor_id", "window", "vec_id", "score"])


def _best(rows: DataFrame, anchors: DataFrame, sizes: tuple[int, int], same: bool, k: int) -> DataFrame:
    """The ``k`` best rows of every anchor and window: anchor_id, window, vec_id, score and rank."""
    blocks, packs = (max(1, ceil(n / BLOCK_ROWS)) for n in sizes)

    def dealt(to: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(to)).cast("int")

    none = F.array().cast("array<double>")
    sides = [
        rows.select(dealt(blocks, 3).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(packs - 1))).alias("pack"),
                    F.lit(False).alias("is_anchor"), "vec_id", "label", "vector", none.alias("low"), none.alias("high")),
        anchors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), dealt(packs, 4).alias("pack"),
                       F.lit(True).alias("is_anchor"), "vec_id", "label", "vector", "low", "high")]
    cells = sides[0].union(sides[1]).repartition(blocks * packs, "block", "pack").sortWithinPartitions(
        "block", "pack", "is_anchor")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return cells.mapInArrow(_search_cells(same, k), _FOUND).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        low_percent: int = LOW_PERCENT, high_percent: int = HIGH_PERCENT) -> DataFrame:
    """Find hard negatives for the anchors among ``rows``.

    ``rows`` needs ``vec_id`` (long), ``embedding`` (array of numbers) and ``label`` (integer); other
    columns are for ``is_anchor`` only, which tells the anchors. A row's score is its inner product with
    the anchor, after scaling each component by SCALE and rounding it down; it is exact below 2**53.
    Higher scores come first, ties by smaller vec_id. An anchor's positives are its first ``positives``
    other rows of the same label. For each of them the first ``negatives`` rows of other labels are
    returned whose score lies between ``low_percent`` and ``high_percent`` of the positive's: anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score. Anchors without a
    positive, and positives without such rows, are left out.

    Rows with a null id, label or vector, or with any null or non-finite component, take no part. Of rows
    with the same id one counts, the least by label and vector. Of vectors of unequal length the shorter
    one is filled up with zeros.
    """
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    valid = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.struct(
            F.col("label").cast("long").alias("label"), F.transform(value, lambda x: F.floor(x * SCALE).cast("double")).alias(
                "vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).alias("row"))
    valid = stored(valid.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "vectors")
    sizes = tuple(valid.agg(F.count(F.lit(1)), F.count_if("is_anchor")).first())
    anchors = valid.where("is_anchor")

    everything = [F.array(F.lit(sign * float("inf"))).alias(name) for sign, name in ((-1, "low"), (1, "high"))]
    nearest = _best(valid, anchors.select("vec_id", "label", "vector", *everything), sizes, True, positives)
    pairs = stored(nearest.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                                  (F.col("rank") - 1).alias("window")), "positives")
    # A window of scores for each positive, in the order of their ranks.
    scores = F.transform(F.array_sort(F.collect_list(F.struct("window", "positive_score"))), lambda p: p["positive_score"])
    windows = pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(scores.alias("scores")).select(
        "vec_id", F.transform("scores", lambda s: F.ceil(s * low_percent / 100).cast("double")).alias("low"),
        F.transform("scores", lambda s: F.floor(s * high_percent / 100).cast("double")).alias("high"))
    asked = anchors.join(windows, "vec_id").select("vec_id", "label", "vector", "low", "high")
    return _best(valid, asked, sizes, False, negatives).withColumnsRenamed(
        {"vec_id": "negative_id", "score": "negative_score"}).join(pairs, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
