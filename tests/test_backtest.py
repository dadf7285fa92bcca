"""Day-ahead backtest, node tables and the sequence model's solution, on small series made up for the tests."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from chargecast.models import sequence as SQ
from chargecast.models import store as ST
from chargecast.models import trees as TR
from chargecast.models.nodes import Ensemble, forecast_days, node_table
from chargecast.operators.sequences import sequence_samples
from chargecast.operators.series import chronological_split
from chargecast.plans import backtest as BT
from chargecast.plans import explain as EX
from chargecast.plans import modeling as MD

NAMES = ["avg_load", "hour_sin", "hour_cos", "price_proxy_lag_1h", "price_proxy_lag_6h", "price_proxy_lag_24h"]


def _series(days: int, changed: dict[int, float] = {}) -> pd.DataFrame:
    """Hourly prices of two zones that follow the load of the day before; some rows may be changed."""
    out = []
    for series, level in (("a", 50.0), ("b", 80.0)):
        rng = np.random.default_rng(int(level))
        load = np.repeat(rng.uniform(0, 40, size=days + 1), 24)
        hours = np.arange(24 * days)
        price = level + load[hours] + 10 * np.sin(hours * math.pi / 12) + rng.normal(size=len(hours))
        for row, value in changed.items():
            price[row] = value
        frame = pd.DataFrame({"series_id": series, "timestamp": [datetime(2024, 1, 1) + timedelta(hours=int(h)) for h in hours],
                              "avg_load": load[hours + 24], "hour_sin": np.sin(hours * math.pi / 12),
                              "hour_cos": np.cos(hours * math.pi / 12), "price_proxy": price})
        for lag in (1, 6, 24):
            frame[f"price_proxy_lag_{lag}h"] = frame["price_proxy"].shift(lag)
        out.append(frame.iloc[24:])
    return pd.concat(out)


def _split(spark, changed: dict[int, float] = {}):
    frame = spark.createDataFrame(_series(40, changed)).withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz"))
    return chronological_split(frame).withColumn("label", F.col("price_proxy"))


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    """Every kind of model, fitted on the training rows and saved."""
    root = str(tmp_path_factory.mktemp("models"))
    split = _split(spark).persist()
    trees = {"random_forest": {}, "boosted_trees": {}}
    for series in ("a", "b"):
        train = split.where(F.col("series_id") == series).where("split = 'train'")
        trees["random_forest"][series] = (TR.fit_forest(train, NAMES, depth=5), None)
        trees["boosted_trees"][series] = (Pipeline(stages=[TR.assembler(NAMES), TR._boost(5)]).fit(train), 5)
    board = spark.createDataFrame([("a", "random_forest", 1.0, True), ("b", "boosted_trees", 2.0, True)],
                                  "series_id string, model string, rmse double, is_best boolean")
    MD.save_models(spark, board, trees, MD.arima_predictions(split), MD.sequence_models(split), ["avg_load"], NAMES, root)
    return root, split, trees


def test_node_tables_predict_as_the_fitted_trees(spark, saved):
    root, split, trees = saved
    nodes = ST.read_nodes(spark, root).toPandas()
    for model, fitted in trees.items():
        for series, (pipeline, _) in fitted.items():
            test = pipeline.transform(split.where(F.col("series_id") == series)).toPandas()
            own = Ensemble(nodes[(nodes["series_id"] == series) & (nodes["model"] == model)])
            assert np.allclose(own.predict(test[NAMES].to_numpy()), test["prediction"], rtol=1e-12)


def test_rows_in_a_leaf_are_not_followed_further():
    looked = []

    class Counted(np.ndarray):
        def __getitem__(self, key):
            looked.append(np.size(key))
            return np.asarray(self)[key]

    # A chain of 50 splits, each with a leaf on its left.
    inner = np.arange(101) % 2 == 0
    inner[100] = False
    node = np.arange(101)
    chain = Ensemble(pd.DataFrame({"tree": 0, "node": node, "weight": 1.0, "feature": np.where(inner, 0, -1), "threshold": node / 2,
                                   "left": np.where(inner, node + 1, -1), "right": np.where(inner, node + 2, -1), "value": node * 1.0}))
    chain.inner = chain.inner.view(Counted)
    rows = np.zeros((100, 1))
    rows[7] = 99
    assert chain.predict(rows).tolist() == [1.0] * 7 + [100.0] + [1.0] * 92
    assert sum(looked) < 300


def test_all_series_are_forecast_hour_after_hour(spark, saved):
    root, _, trees = saved
    x = [[[float(r + h), math.sin(h), math.cos(h)] for h in range(24)] for r in range(3)]
    asked = [("r0", "a", "random_forest", x[0]), ("r1", "b", "boosted_trees", x[1]), ("r2", "none", "random_forest", x[2])]
    rows = spark.createDataFrame([(*r, 50.0, 60.0, 70.0) for r in asked],
                                 "request_id string, series_id string, model string, covariates array<array<double>>, "
                                 "s1 double, s6 double, s24 double")
    got = {r["request_id"]: r["preds"] for r in forecast_days(rows, ST.read_nodes(spark, root)).collect()}
    assert got["r2"] is None
    for request, series, model, covariates in asked[:2]:
        past = [50.0, 60.0, 70.0]
        for hour in range(3):
            row = spark.createDataFrame([tuple(covariates[hour] + past)], NAMES)
            price = trees[model][series][0].transform(row).first()["prediction"]
            assert got[request][hour] == pytest.approx(price)
            past = [price, *past[:2]]
    assert node_table(spark, root, []).count() == 0


def test_errors_without_features_equal_those_of_changed_rows(spark, saved):
    root, split, trees = saved
    groups = {"past": NAMES[3:]}
    nodes = ST.read_nodes(spark, root).where("model = 'random_forest'")
    got = {(r["series_id"], r["feature"]): r for r in EX.without_features(split, nodes, NAMES, groups).collect()}
    assert len(got) == 2 * (len(NAMES) + 1)
    rows = split.toPandas()
    for series in ("a", "b"):
        own = rows[rows["series_id"] == series]
        test, means = own[own["split"] == "test"], own[own["split"] == "train"][NAMES].mean()
        for feature, changed in {"": [], "avg_load": ["avg_load"], "past": NAMES[3:]}.items():
            frame = spark.createDataFrame(test[[*NAMES, "label"]].assign(**{c: means[c] for c in changed}))
            scored = trees["random_forest"][series][0].transform(frame).toPandas()
            rmse = ((scored["prediction"] - scored["label"]) ** 2).mean() ** 0.5
            row = got[series, feature or "avg_load"]
            assert row["test_rows"] == len(test)
            assert row["rmse_without" if feature else "rmse"] == pytest.approx(rmse, rel=1e-9)
    no_training = EX.without_features(split.where("series_id = 'b' OR split = 'test'"), nodes, NAMES, groups)
    assert {r["series_id"] for r in no_training.select("series_id").distinct().collect()} == {"b"}


def test_no_forecast_sees_its_own_or_later_days(spark, saved):
    root, split, _ = saved
    start = datetime(2024, 1, 1)
    changed = 24 * 36 + 23  # the last hour of 6 February, a test day
    found = []
    for rows in (split, _split(spark, {changed: 999.0})):
        hours = BT.held_out_hours(rows, NAMES).persist()
        found.append({(r["request_id"], r["model"]): r["preds"] for r in BT.day_ahead_forecasts(spark, rows, hours, root).collect()})
    before, after = found
    assert before.keys() == after.keys() and len(before) == 2 * 4 * 7
    day = str((start + timedelta(hours=changed)).date())
    for key, preds in before.items():
        same = np.allclose(preds, after[key])
        assert same or key[0].split("|")[1] > day
    assert {key[1] for key, preds in before.items() if not np.allclose(preds, after[key])} == set(MD.CANDIDATES)


def test_series_without_a_whole_held_out_day_have_no_forecasts(spark, saved):
    root, _, _ = saved
    short = chronological_split(_split(spark).drop("row_number", "split").where("series_id = 'a' OR timestamp < '2024-01-05 12:00:00'"))
    hours = BT.held_out_hours(short, NAMES)
    found = BT.day_ahead_forecasts(spark, short, hours, root).select("request_id", "preds").collect()
    assert found and {r["request_id"][0] for r in found} == {"a"}


def test_errors_match_a_direct_computation(spark, saved):
    root, split, _ = saved
    rmse = spark.createDataFrame([("a", "arima", 4.0)], "series_id string, model string, rmse double")
    actual = split.where("hour(timestamp) <> 3").select("series_id", "timestamp", "price_proxy")
    got = {(r["series_id"], r["model"], r["hour"]): r for r in BT.backtest(spark, split, NAMES, actual, root, rmse).collect()}
    assert len(got) == 2 * 4 * 24
    hours = BT.held_out_hours(split, NAMES).toPandas().sort_values(["series_id", "timestamp"])
    preds = {(r["request_id"], r["model"]): r["preds"] for r in BT.day_ahead_forecasts(
        spark, split, BT.held_out_hours(split, NAMES), root).collect()}
    prices = {(r["series_id"], r["timestamp"]): r["price_proxy"] for r in split.collect()}
    errors, shown, naive = [], [], []
    for day, rows in hours[hours["series_id"] == "a"].groupby("request_id"):
        forecast, row = np.array(preds[day, "arima"]), rows.iloc[7]
        similar = [v for (s, t), v in prices.items() if s == "a" and t < rows.iloc[0]["timestamp"] and t.hour == 7
                   and (t.month, t.weekday()) == (row["timestamp"].month, row["timestamp"].weekday())]
        assert row["profile_price"] == pytest.approx(np.mean(similar) if similar else 0)
        price = prices["a", row["timestamp"].to_pydatetime()]
        errors.append(price - forecast[7])
        shown.append(price - (forecast.mean() + row["profile_price"] - rows["profile_price"].mean()))
        naive.append(price - prices["a", row["timestamp"].to_pydatetime() - timedelta(hours=24)])
    row = got["a", "arima", 7]
    root_mean_square = [math.sqrt(np.mean(np.square(e))) for e in (errors, shown, naive)]
    assert (row["n"], row["mae"]) == (7, pytest.approx(np.mean(np.abs(errors))))
    assert [row["rmse"], row["shown_rmse"], row["naive_rmse"]] == pytest.approx(root_mean_square)
    assert row["coverage"] == pytest.approx(np.mean(np.abs(shown) <= 1.96 * 4))
    assert got["b", "arima", 7]["coverage"] is None
    assert tuple(got["a", "arima", 3])[3:] == (0, None, None, None, None, None)


def test_horizons_share_one_pass_and_equal_direct_solutions(spark):
    samples = sequence_samples(_split(spark).where("split = 'train'"), covariates=["avg_load"])
    models = SQ.fit_multi_horizon(samples)
    rows = samples.select(SQ.sample_inputs(samples).alias("x"), "target").toPandas()
    x, y = np.stack(rows["x"]), np.stack(rows["target"])
    scale = x.std(axis=0)
    z = (x - x.mean(axis=0)) / scale
    # Ridge as least squares with one more row for each input.
    ridge = np.vstack([z, math.sqrt(SQ.RIDGE * len(z)) * np.eye(z.shape[1])])
    for horizon in (0, 11, 23):
        target = np.concatenate([y[:, horizon] - y[:, horizon].mean(), np.zeros(z.shape[1])])
        want = np.linalg.lstsq(ridge, target, rcond=None)[0] / scale
        assert np.allclose(models[horizon][1], want, rtol=1e-5, atol=1e-7)
        assert models[horizon][0] == pytest.approx(y[:, horizon].mean() - x.mean(axis=0) @ want, rel=1e-5)
    assert len(models[0][1]) == 168 + 1 + 7
    other = samples.withColumn("covariates", F.transform("covariates", lambda v: v + 10))
    preds = [s.orderBy("series_id", "origin").select(SQ.predict_multi_horizon(s, models)).first()[0] for s in (samples, other)]
    assert not np.allclose(*preds)
    assert SQ.fit_multi_horizon(samples.limit(0)) is None
