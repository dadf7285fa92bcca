"""Live forecasts, on readings made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest

from chargecast.plans.arrivals import point_in_time_rows
from chargecast.plans.live import PRIOR_HOURS, _fit, live_forecast

START = datetime(2024, 3, 4)
DAYS = 30


def _feeds(spark, late: list[tuple] = []):
    """Prices of zone a follow the load of the day before; zone b has one price, which arrives two days late."""
    rng = np.random.default_rng(5)
    load = np.repeat(rng.uniform(10, 50, DAYS + 1), 24)
    hours = [START + timedelta(hours=h) for h in range(24 * DAYS)]
    soon = timedelta(minutes=20)
    prices = [("a", "Validated", t, t + soon, 1.0, float(2 * load[i] + rng.normal()), 0.0) for i, t in enumerate(hours)]
    prices.append(("b", "Validated", hours[30], hours[30] + timedelta(days=2), 1.0, 7.0, 0.0))
    imbalance = spark.createDataFrame(prices + late, "series_id string, status string, ts timestamp_ntz, received_at "
                                      "timestamp_ntz, imbalance double, positive_price double, negative_price double")
    demand = spark.createDataFrame([("a", t, t + soon, float(load[i + 24])) for i, t in enumerate(hours)],
                                   "series_id string, ts timestamp_ntz, received_at timestamp_ntz, total_load double")
    schema = "series_id string, region string, ts timestamp_ntz, received_at timestamp_ntz, measured {}"
    solar = spark.createDataFrame([("a", "Lusk", hours[0], hours[0] + soon, 1.0)], schema.format("double"))
    wind = spark.createDataFrame([("a", "Offshore", hours[0], hours[0] + soon, "n/a")], schema.format("string"))
    return imbalance, demand, solar, wind


def _forecasts(feeds):
    return {(r["series_id"], r["timestamp"]): (r["label"], r["prediction"]) for r in live_forecast(*feeds).collect()}


def test_forecasts_cover_all_labels_and_the_coming_day_and_learn(spark):
    feeds = _feeds(spark)
    got = _forecasts(feeds)
    labels = {(r["series_id"], r["timestamp"]): r["label"] for r in point_in_time_rows(*feeds[:2]).collect()}
    assert {k: v[0] for k, v in got.items() if v[0] is not None} == pytest.approx(labels)
    coming = sorted(k for k, v in got.items() if v[0] is None)
    assert coming == [("a", START + timedelta(days=DAYS, hours=h)) for h in range(24)] + [
        ("b", START + timedelta(days=2, hours=h)) for h in range(24)]
    known = {k for k, v in got.items() if v[1] is not None}
    assert known == {k for k in got if k[0] == "a" and k[1] >= START + timedelta(days=1)}
    last = [(label, guess) for (s, t), (label, guess) in got.items() if s == "a" and label and t >= START + timedelta(days=20)]
    error = np.mean([(label - guess) ** 2 for label, guess in last]) ** 0.5
    assert error < 0.7 * np.std([label for label, _ in last])


def test_readings_from_midnight_on_change_no_forecast_of_that_date(spark):
    noon, midnight = START + timedelta(days=5, hours=12), START + timedelta(days=7)
    before, after = _forecasts(_feeds(spark)), _forecasts(_feeds(spark, [
        ("a", "Validated", noon, midnight, 1.0, 900.0, 0.0),
        ("a", "Validated", midnight + timedelta(hours=1), midnight + timedelta(hours=2), 1.0, 900.0, 0.0)]))
    changed = {k for k in before if before[k][1] is not None and before[k][1] != pytest.approx(after[k][1], rel=1e-9)}
    assert changed and min(t for _, t in changed) == midnight + timedelta(days=1)


def test_models_equal_direct_solutions():
    import pandas as pd

    rng = np.random.default_rng(1)
    x = np.column_stack([rng.normal(size=(300, 3)) * [1, 50, 0] + [0, 10, 4]])
    y = x @ [3.0, 0.1, 0.0] + 20 + rng.normal(size=300)
    z = np.column_stack([np.ones(300), x, y])
    sums = (z.T @ z)[np.triu_indices(5)]
    got = _fit(pd.Series([None, sums.tolist()]))
    assert got[0] is None and got[1][3] == 0
    scaled = (x[:, :2] - x[:, :2].mean(0)) / x[:, :2].std(0)
    want = np.linalg.solve(scaled.T @ scaled + PRIOR_HOURS * np.eye(2), scaled.T @ (y - y.mean())) / x[:, :2].std(0)
    assert got[1][1:3] == pytest.approx(want)
    assert got[1][0] + got[1][1:] @ x.mean(0) == pytest.approx(y.mean())
