"""Trees of all series grown in one job, on small series made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from chargecast.models import grow as GR
from chargecast.models import trees as TR
from chargecast.plans import modeling as MD
from test_models import FEATURES, planted


def test_forest_predicts_every_test_row_the_same_again(spark):
    split = planted(spark).persist()
    preds, nodes = MD.forest_predictions(spark, split, FEATURES)
    rows = preds.orderBy("series_id", "timestamp").toPandas()
    assert len(rows) == split.where("split = 'test'").count()
    assert nodes.select("series_id", "tree").distinct().count() == 2 * TR.FOREST_TREES
    known = split.where("split = 'train'").groupBy("series_id").agg(F.min("label"), F.max("label"), F.avg("label")).collect()
    for series, low, high, mean in known:
        own = rows[rows["series_id"] == series]
        assert own["prediction"].between(low, high).all()
        assert ((own["prediction"] - own["label"]) ** 2).mean() < 0.1 * ((own["label"] - mean) ** 2).mean()
    again = MD.forest_predictions(spark, split.repartition(5), FEATURES)[0].orderBy("series_id", "timestamp").toPandas()
    assert rows.equals(again)


def test_boosted_trees_follow_mllib(spark):
    rows = planted(spark).where("series_id = 'b' AND split = 'train'").orderBy("row_number")
    frame = rows.toPandas()
    x, y = frame[FEATURES].to_numpy(), frame["label"].to_numpy()
    bins = np.column_stack([np.searchsorted(GR.cut_points(c), c) for c in x.T]).astype(np.uint8).T
    errors = GR.boost(bins, y, 5, (bins, y))[1]
    fitted = Pipeline(stages=[TR.assembler(FEATURES), TR._boost(5)]).fit(rows)
    want = fitted.stages[-1].evaluateEachIteration(TR.assembler(FEATURES).transform(rows), "squared")
    assert errors == pytest.approx(want, rel=0.2)


def test_thresholds_lie_between_values():
    assert GR.cut_points(np.array([1.0, 1, 2, 4, np.nan])).tolist() == [1.5, 3]
    assert len(GR.cut_points(np.ones(5))) == 0
    cuts = GR.cut_points(np.arange(6400.0))
    assert len(cuts) == 31 and np.ptp(np.diff(cuts)) <= 1


def test_trees_of_a_task_grow_together(monkeypatch):
    rng = np.random.default_rng(3)
    bins = rng.integers(0, GR.BINS, (66, 200)).astype(np.uint8)
    y = 3.0 * (bins[7] > 12) + (bins[40] > 20) + 0.01 * rng.random(200)
    drawn = np.stack([np.bincount(rng.integers(0, 200, 200), minlength=200) for _ in range(5)])
    alone = [GR.grow_trees(bins, y, own[None], 4, 5)[0] for own in drawn]
    calls, count = [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda *args, **kwargs: calls.append(1) or count(*args, **kwargs))
    together = GR.grow_trees(bins, y, drawn, 4, 5)
    # Fewer passes than features, though every tree tries all of them on four levels.
    assert len(calls) < len(bins)
    for tree, same, weight in zip(together, alone, drawn):
        assert np.array_equal(tree, same)
        assert tree[0, :2].tolist() == [7, 12]
        rows = np.repeat(np.arange(200), weight)
        for node, above in ((int(tree[0, 2]), False), (int(tree[0, 3]), True)):
            assert tree[node, 4] == pytest.approx(y[rows][(bins[7, rows] > 12) == above].mean())
