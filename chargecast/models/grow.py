"""Tree ensembles of all series, grown in one job.

MLlib fits one data frame at a time, in hundreds of small jobs for each series. Here the training hours
of a series are binned once, and tasks grow its trees from the bins: the trees of a forest are spread over
tasks, boosted trees of a series follow one another in one. An hourly series is bounded by its time span
(a year is 8,760 rows of one byte for each feature). The result is a table of nodes (see ``nodes``).
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import trees as TR
from .nodes import NODES

BINS = 32
# Trees of a forest that one task grows.
TREES_PER_TASK = 5
# Numbers that one NumPy call handles while trees grow: few enough for a core's cache.
AT_ONCE = 1 << 16


def cut_points(values: np.ndarray) -> np.ndarray:
    """Up to 31 thresholds half-way between neighbouring values, with about as many rows between them."""
    distinct, counts = np.unique(values[np.isfinite(values)], return_counts=True)
    if len(distinct) < 2:
        return np.empty(0)
    after = np.arange(len(distinct) - 1)
    if len(after) >= BINS:
        below = np.cumsum(counts)[:-1]
        wanted = np.arange(1, BINS) * counts.sum() / BINS
        right = np.clip(np.searchsorted(below, wanted), 1, len(below) - 1)
        after = np.unique(np.where(wanted - below[right - 1] < below[right] - wanted, right - 1, right))
    return (distinct[after] + distinct[after + 1]) / 2


def grow_trees(bins: np.ndarray, y: np.ndarray, weights: np.ndarray, depth: int, leaf_rows: int) -> list[np.ndarray]:
    """Regression trees, one for each row of ``weights``: rows of (feature, bin, left, right, value), feature -1 in leaves.

    ``bins`` has a row for each feature. Rows whose bin is at most the node's go left. All trees grow level
    by level together, and several features are tried at once, so that few NumPy calls do the work.
    """
    at, rows = np.nonzero(weights)
    w = weights[at, rows].astype(float)
    wy = w * y[rows]
    ends = np.bincount(at).cumsum()[:-1]
    # Columns of a level: tree, feature, bin, left, right, value. ``ids`` are the nodes that may be split.
    ids = np.arange(len(weights))
    level = np.full((len(ids), 6), [0, -1, 0, -1, -1, 0.0])
    level[:, 0] = ids
    level[:, 5] = [t.sum() / m.sum() for t, m in zip(np.split(wy, ends), np.split(w, ends))]
    levels, count = [level], len(level)
    # No row lies above a feature's last bin, so cuts end below it.
    last = bins.max(axis=1, initial=1)
    for _ in range(depth):
        k = len(ids)
        n, s = np.bincount(at, w, k), np.bincount(at, wy, k)
        none = s ** 2 / n
        best = none + 1e-9 * (1 + np.abs(none))
        feature, cut = np.full(k, -1), np.zeros(k, dtype=int)
        sums = np.zeros((2, k))
        step = min(len(bins), max(1, AT_ONCE // max(BINS * k, len(rows))))
        node, ws, wys = at + k * np.arange(step)[:, None], np.tile(w, step), np.tile(wy, step)
        for f in range(0, len(bins), step):
            own = bins[f:f + step].take(rows, axis=1)
            tried, cuts = len(own), int(last[f:f + step].max())
            cell = (np.multiply(own, tried * k, dtype=np.int64) + node[:tried]).ravel()
            left, total = (np.bincount(cell, v[:len(cell)], BINS * tried * k).reshape(BINS, tried, k)[:cuts] for v in (ws, wys))
            for b in range(1, cuts):
                left[b] += left[b - 1]
                total[b] += total[b - 1]
            right = n - left
            with np.errstate(divide="ignore", invalid="ignore"):
                score = total ** 2 / left + (s - total) ** 2 / right
            score[np.minimum(left, right) < leaf_rows] = -np.inf
            tops = score.max(axis=0)
            top = tops.max(axis=0)
            better = np.flatnonzero(top > best)
            i = tops[:, better].argmax(axis=0)
            b = score[:, i, better].argmax(axis=0)
            best[better], feature[better], cut[better] = top[better], f + i, b
            sums[:, better] = left[b, i, better], total[b, i, better]
        split = np.flatnonzero(feature >= 0)
        if not len(split):
            break
        first = count + 2 * np.arange(len(split))
        level[ids[split], 1:5] = np.column_stack([feature[split], cut[split], first, first + 1])
        m, t = sums[:, split]
        children = np.full((len(split), 2, 6), [0, -1, 0, -1, -1, 0.0])
        children[:, :, 0] = level[ids[split], :1]
        children[:, :, 5] = np.column_stack([t / m, (s[split] - t) / (n[split] - m)])
        level = children.reshape(-1, 6)
        levels.append(level)
        count += len(level)
        place = np.full(k, -1)
        place[split] = 2 * np.arange(len(split))
        inner = place[at] >= 0
        rows, w, wy, at = rows[inner], w[inner], wy[inner], at[inner]
        at = place[at] + (bins[feature[at], rows] > cut[at])
        # Nodes too small to be split again leave with their rows.
        large = np.bincount(at, w, len(level)) >= 2 * leaf_rows
        keep = large[at]
        rows, w, wy, at = rows[keep], w[keep], wy[keep], (np.cumsum(large) - 1)[at[keep]]
        ids = np.flatnonzero(large)
        if not len(ids):
            break
    nodes, trees = np.concatenate(levels), []
    for tree in range(len(weights)):
        own = np.flatnonzero(nodes[:, 0] == tree)
        grown = nodes[own, 1:]
        inner = grown[:, 0] >= 0
        grown[inner, 2:4] = np.searchsorted(own, grown[inner, 2:4])
        trees.append(grown)
    return trees


def tree_values(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    feature, cut, left, right = tree[:, :4].T.astype(int)
    at, rows = np.zeros(bins.shape[1], dtype=int), np.arange(bins.shape[1])
    while (inner := feature[at] >= 0).any():
        at = np.where(inner, np.where(bins[feature[at], rows] <= cut[at], left[at], right[at]), at)
    return tree[at, 4]


def boost(bins: np.ndarray, y: np.ndarray, rounds: int, held_out: tuple[np.ndarray, np.ndarray] | None = None):
    """Trees with their weights, the first one whole, and the squared error over ``held_out`` after each.

    Stops early once the held-out error has stopped falling.
    """
    trees, errors, fitted = [], [], np.zeros(len(y))
    predicted = np.zeros(len(held_out[1])) if held_out else None
    for i in range(rounds):
        # As in MLlib, later trees follow the gradient of the squared error, twice the residual.
        weight = TR.BOOST_RATE if i else 1.0
        tree = grow_trees(bins, 2 * (y - fitted) if i else y, np.ones((1, len(y))), TR.BOOST_DEPTH, 1)[0]
        fitted += weight * tree_values(tree, bins)
        trees.append((weight, tree))
        if held_out:
            predicted += weight * tree_values(tree, held_out[0])
            errors.append(float(np.mean((predicted - held_out[1]) ** 2)))
            if i + 1 - TR.best_round(errors) >= TR.BOOST_PATIENCE:
                break
    return trees, errors


def _binned(rows: pd.DataFrame) -> pd.DataFrame:
    """One series in one row: a byte for each feature and training row, the labels and the thresholds."""
    rows = rows.sort_values("row_number")
    x = np.stack(rows["x"]).astype(float).T
    cuts = [cut_points(column) for column in x]
    bins = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x)]).astype(np.uint8)
    return pd.DataFrame({"series_id": rows["series_id"].iloc[:1].to_numpy(), "bins": [bins.tobytes()],
                         "label": pd.Series([rows["label"].to_numpy(float)], dtype=object), "cuts": pd.Series([cuts], dtype=object)})


def _grown(rows: pd.DataFrame, model: str) -> pd.DataFrame:
    series, cuts, y, first = *rows[["series_id", "cuts", "label"]].iloc[0], 0
    bins = np.frombuffer(rows["bins"].iloc[0], dtype=np.uint8).reshape(-1, len(y))
    if model == "random_forest":
        first, drawn = int(rows["part"].iloc[0]) * TREES_PER_TASK, []
        for tree in range(first, min(first + TREES_PER_TASK, TR.FOREST_TREES)):
            rng = np.random.default_rng([TR.SEED, zlib.crc32(series.encode()), tree])
            drawn.append(np.bincount(rng.integers(0, len(y), len(y)), minlength=len(y)))
        trees = [(1 / TR.FOREST_TREES, tree) for tree in grow_trees(bins, y, np.stack(drawn), TR.FOREST_DEPTH, TR.FOREST_LEAF_ROWS)]
    else:
        cut, rounds = max(1, int(len(y) * TR.BOOST_FIT_SHARE)), 1
        if cut < len(y):
            rounds = TR.best_round(boost(bins[:, :cut], y[:cut], TR.BOOST_ROUNDS, (bins[:, cut:], y[cut:]))[1])
        trees = boost(bins, y, rounds)[0]
    out = []
    for number, (weight, tree) in enumerate(trees, first):
        feature, cut, left, right = tree[:, :4].T.astype(int)
        threshold = [cuts[f][c] if f >= 0 else np.nan for f, c in zip(feature, cut)]
        out.append(pd.DataFrame({"series_id": series, "model": model, "tree": number, "weight": weight, "node": np.arange(len(tree)),
                                 "feature": feature, "threshold": threshold, "left": left, "right": right, "value": tree[:, 4]}))
    return pd.concat(out)


def fit_trees(train: DataFrame, feature_names: Sequence[str], model: str) -> DataFrame:
    """The nodes of each series' ``random_forest`` or ``boosted_trees``, fitted on its rows in ``train``
    (series_id, row_number, label and the features)."""
    x = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in feature_names]).alias("x")
    rows = train.select("series_id", "row_number", "label", x).groupBy("series_id").applyInPandas(
        _binned, "series_id string, bins binary, label array<double>, cuts array<array<double>>")
    parts = -(-TR.FOREST_TREES // TREES_PER_TASK) if model == "random_forest" else 1
    rows = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    # Few bytes make long work here, so tasks are counted by groups and not merged by size.
    return rows.repartition(max(200, parts), "series_id", "part").groupBy("series_id", "part").applyInPandas(
        lambda group: _grown(group, model), NODES)
