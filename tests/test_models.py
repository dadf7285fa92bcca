"""Models on a planted daily signal: each beats the training mean; a saved model reloads and
predicts the same; the sequence model's samples come from training origins only."""

from __future__ import annotations

import numpy as np

import math
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from chargecast.models import sequence as SQ
from chargecast.models import store as ST
from chargecast.models import trees as TR
from chargecast.operators.sequences import sequence_samples
from chargecast.operators.series import chronological_split
from chargecast.plans import modeling as MD
from chargecast.plans import serving as SV

FEATURES = ["hour_sin", "hour_cos", "lag_24"]


def planted(spark, hours: int = 480):
    """Two series: level + daily sine + small bounded noise hashed from the row id."""
    base = spark.range(hours).select(
        F.col("id").alias("i"),
        F.expr("timestamp_ntz'2024-01-01 00:00:00' + make_interval(0, 0, 0, 0, CAST(id AS INT), 0, 0)").alias("timestamp"),
    )
    zones = F.array(F.struct(F.lit("a").alias("series_id"), F.lit(50.0).alias("level")),
                    F.struct(F.lit("b").alias("series_id"), F.lit(80.0).alias("level")))
    rows = base.select("*", F.inline(zones))
    angle = 2 * math.pi / 24
    rows = rows.select(
        "series_id", "timestamp", "i",
        (F.col("level") + 20 * F.sin(F.col("i") * angle) + (F.abs(F.hash("i", "series_id")) % 100) / 100.0)
        .alias("label"),
        F.sin(F.col("i") * angle).alias("hour_sin"), F.cos(F.col("i") * angle).alias("hour_cos"),
    )
    rows = rows.withColumn("lag_24", F.lag("label", 24).over(
        Window.partitionBy("series_id").orderBy("timestamp")))
    rows = rows.where(F.col("lag_24").isNotNull())
    rows = rows.withColumn("price_proxy", F.col("label")).withColumn("avg_load", F.lit(1.0))
    return chronological_split(rows)


def _rmse(df, pred="prediction"):
    return df.select(F.sqrt(F.avg((F.col("label") - F.col(pred)) ** 2))).collect()[0][0]


def test_forest_beats_mean_and_reloads(spark):
    split = planted(spark).where("series_id = 'a'")
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    model = TR.fit_forest(train, FEATURES, depth=6)
    scored = model.transform(test)
    mean = train.agg(F.avg("label")).collect()[0][0]
    assert _rmse(scored) < _rmse(test.withColumn("m", F.lit(mean)), "m")
    lo, hi = train.agg(F.min("label"), F.max("label")).collect()[0]
    assert scored.where((F.col("prediction") < lo) | (F.col("prediction") > hi)).count() == 0
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "m")
    ST.save_winner(model, path)
    again = ST.load_model(path).transform(test).select("timestamp", F.col("prediction").alias("p2"))
    diff = scored.join(again, "timestamp").select(F.max(F.abs(F.col("prediction") - F.col("p2")))).collect()[0][0]
    assert diff == 0.0


def test_sequence_model_beats_mean(spark):
    split = planted(spark, 600)
    samples = sequence_samples(split).join(
        split.select("series_id", F.col("timestamp").alias("origin"), "split"), ["series_id", "origin"])
    models = SQ.fit_multi_horizon(samples.where("split = 'train'"))
    test = samples.where("split = 'test'")
    scored = test.select(F.posexplode(F.arrays_zip(F.col("target").alias("label"),
                                                   SQ.predict_multi_horizon(test, models).alias("prediction"))))
    scored = scored.select(F.col("col.label").alias("label"), F.col("col.prediction").alias("prediction"))
    mean = split.where("split = 'train'").agg(F.avg("label")).collect()[0][0]
    assert len(models) == 24 and _rmse(scored) < 0.5 * _rmse(scored.withColumn("m", F.lit(mean)), "m")


def test_sequence_model_predicts_every_test_row_and_never_learns_from_them(spark):
    split = planted(spark, 530).where("series_id = 'a'")
    models = MD.sequence_models(split)
    rows = MD.sequence_predictions(split, models).collect()
    assert len(rows) == split.where("split = 'test'").count() and len(rows) % 24
    assert all(r["prediction"] is not None for r in rows)
    changed = split.withColumn("price_proxy", F.when(F.col("split") == "test", -999.0).otherwise(F.col("price_proxy")))
    assert np.allclose([m[0] for m in MD.sequence_models(changed)], [m[0] for m in models], rtol=1e-6)


def test_sequence_model_scores_one_sample_for_each_test_day(spark, monkeypatch):
    split = planted(spark, 530).where("series_id = 'a'")
    models, scored, predict = MD.sequence_models(split), [], SQ.predict_multi_horizon
    monkeypatch.setattr(SQ, "predict_multi_horizon", lambda samples, *args: scored.append(samples) or predict(samples, *args))
    rows = MD.sequence_predictions(split, models).count()
    assert rows % 24 and scored[0].count() == -(-rows // 24)


def test_saved_coefficients_forecast_the_next_day_as_the_fitted_models_do(spark, tmp_path):
    split = planted(spark, 530)
    history = split.where("split = 'train'")
    fitted = MD.arima_predictions(split)
    sequence = MD.sequence_models(split)
    board = spark.createDataFrame([("a", "arima", 1.5, True), ("b", "sequence_model", 2.5, True), ("b", "arima", 3.5, False)],
                                  "series_id string, model string, rmse double, is_best boolean")
    MD.save_models(spark, board, {}, fitted, sequence, ["avg_load"], FEATURES, str(tmp_path))
    meta = {r["series_id"]: r for r in ST.read_metadata(spark, str(tmp_path)).collect()}
    assert (meta["a"]["model"], meta["a"]["rmse"], meta["b"]["model"], meta["b"]["rmse"]) == (
        "arima", 1.5, "sequence_model", 2.5)
    requests = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "request_id long, series_id string").withColumns(
        {"covariates": F.array(F.array(F.lit(0.0)))} | {s: F.lit(0.0) for s in ("s1", "s6", "s24")})
    served = SV.winner_forecasts(requests, history, ST.read_metadata(spark, str(tmp_path)), ST.read_nodes(spark, str(tmp_path)),
                                 ST.read_arima(spark, str(tmp_path)), ST.read_sequence(spark, str(tmp_path))).collect()
    assert sorted(r["request_id"] for r in served) == [1, 2, 3]
    last = history.agg(F.max("timestamp")).first()[0]
    assert last.hour != 23 and {r["first_hour"] for r in served} == {last.hour + 1}
    got = {"ab"[r["request_id"] == 2]: r["preds"] for r in served}
    for series, predictions in (("a", fitted), ("b", MD.sequence_predictions(split, sequence))):
        want = [r["prediction"] for r in predictions.where(F.col("series_id") == series).orderBy("timestamp").take(24)]
        assert np.allclose(got[series], want)


def test_boosting_prefix_is_deterministic(spark):
    """A shorter boosting fit equals the first rounds of a longer one, which the staged
    round search relies on."""
    split = planted(spark).where("series_id = 'b' AND split = 'train'")
    asm = TR.assembler(FEATURES)
    data = asm.transform(split)
    short = TR._boost(4).fit(data).evaluateEachIteration(data, "squared")
    long = TR._boost(8).fit(data).evaluateEachIteration(data, "squared")
    assert list(short) == list(long)[:4]


def test_boosted_fit_reports_rounds(spark):
    split = planted(spark).where("series_id = 'a' AND split = 'train'")
    model, rounds = TR.fit_boosted(split, FEATURES)
    assert 1 <= rounds <= TR.BOOST_ROUNDS
    assert model.stages[-1].getNumTrees == rounds


def test_arima_order_does_not_depend_on_the_scale_of_prices():
    from chargecast.models.arima import auto_arima

    for seed in range(8):
        noise = np.random.default_rng(seed).normal(size=600)
        y = np.zeros(600)
        for t in range(1, 600):
            y[t] = 0.7 * y[t - 1] + noise[t]
        orders = {auto_arima(y * scale, 24)[1:4] for scale in (0.1, 1.0, 300.0)}
        assert len(orders) == 1


def test_arima_forecasts_of_trending_series_do_not_explode():
    from chargecast.models.arima import auto_arima

    t = np.arange(500.0)
    for seed in range(6):
        y = 0.002 * t ** 2 + np.random.default_rng(seed).normal(size=500)
        forecast = auto_arima(y, 200)[0]
        assert np.abs(forecast).max() < 20 * np.abs(y).max()
