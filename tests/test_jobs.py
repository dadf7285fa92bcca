"""Jobs without an exact SQL statement, checked against exact computations or their stated properties."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from chargecast.jobs import common, features, models
from chargecast.plans.features import TARGET
from chargecast.sources.feeds import read_table
from table_checks import data_dir


def test_approx_quartiles_within_rank_error(spark):
    d = data_dir("odd")
    approx = {(r["series_id"], r["hour"]): r for r in features.approx_price_quartiles(spark, d).collect()}
    feats = common.features(spark, d).where(F.col(TARGET).isNotNull())
    groups = feats.groupBy("series_id", "hour").agg(F.sort_array(F.collect_list(TARGET)).alias("v")).collect()
    assert len(groups) == len(approx)
    for g in groups:
        vals, a = g["v"], approx[(g["series_id"], g["hour"])]
        n = len(vals)
        assert a["n"] == n and a["q1"] <= a["median"] <= a["q3"]
        for p, got in ((0.25, a["q1"]), (0.5, a["median"]), (0.75, a["q3"])):
            ranks = [i for i, v in enumerate(vals) if v == got]
            assert ranks, "reported value must occur in the group"
            assert min(abs(i + 1 - p * n) for i in ranks) <= max(1.0, 0.01 * n) + 1


def test_approx_coverage_close_to_exact(spark):
    d = data_dir("odd")
    out = features.approx_series_coverage(spark, d).collect()
    for r in out:
        table = {"imbalance": "imbalance_raw", "solar": "solar_raw", "wind": "wind_raw", "demand": "demand_raw"}[r["feed"]]
        rows = read_table(spark, d, table).where(F.col("series_id") == r["series_id"])
        exact = rows.select(F.date_trunc("hour", "ts")).distinct().count()
        assert r["rows"] == rows.count()
        assert abs(r["approx_hours"] - exact) <= 0.05 * exact


def test_snapshot_round_trip_is_exact(spark):
    out = features.feature_snapshot_roundtrip(spark, data_dir("odd")).collect()
    assert out and all(r["checksum_equal"] and r["rows_written"] == r["rows_read"] for r in out)
    assert sum(r["rows_read"] for r in out) == common.features(spark, data_dir("odd")).count()


def test_train_select_and_serve(spark):
    d = data_dir("sf0.001")
    board = models.train_and_select_model(spark, d).collect()
    by_series: dict[str, list] = {}
    for r in board:
        by_series.setdefault(r["series_id"], []).append(r)
    for rows in by_series.values():
        assert sorted(r["model"] for r in rows) == sorted(["random_forest", "boosted_trees", "arima", "sequence_model"])
        assert sum(r["is_best"] for r in rows) == 1
        for r in rows:
            if r["rmse"] is not None:
                assert r["rmse"] >= r["mae"] >= 0
        best = next(r for r in rows if r["is_best"])
        scored = [r["rmse"] for r in rows if r["rmse"] is not None]
        assert best["rmse"] == min(scored)
    hours = models.recommend_charging_hours(spark, d)
    per_request = hours.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("tier") == "optimal").alias("opt"),
        F.avg("raw_price").alias("raw_mean"), F.avg("predicted_price").alias("pred_mean")).collect()
    valid = common.valid(spark, d).count()
    assert len(per_request) == valid
    for r in per_request:
        assert r["n"] == 24
        if r["raw_mean"] is not None:
            assert r["opt"] == 4 and math.isclose(r["raw_mean"], r["pred_mean"], rel_tol=1e-9, abs_tol=1e-9)
