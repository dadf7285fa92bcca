"""Hand-computed cases for the operators, on small rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from chargecast.functions.calendar import hour_floor, iso_calendar, parse_date_text, sunday_calendar
from chargecast.functions.energy import interval_text, price_proxy, season_insight, two_decimals, utilization_rate
from chargecast.functions.text import numeric_text_accepted, numeric_text_value, province_key, region_compact
from chargecast.models.arima import auto_arima
from chargecast.models.trees import best_round
from chargecast.operators.ranking import cheapest, costliest, with_tiers
from chargecast.operators.resample import redelivery_flags
from chargecast.operators.sequences import sequence_samples
from chargecast.operators.series import (
    add_lags, chronological_split, forward_backward_fill, impute_group_mean, regular_grid,
)
from chargecast.operators.stats import exact_quantiles
from chargecast.plans import master as M
from chargecast.plans.explore import renewable_band
from chargecast.plans.recommend import blend_level_shape, register_forecast, with_interval
from chargecast.plans.training import forecast_errors, leaderboard

T0 = dt.datetime(2024, 1, 1, 0, 0)


def ts(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def test_hourly_imbalance_keeps_validated_only(spark):
    rows = [("s", ts(0), "Validated", 10.0), ("s", ts(0.25), "Non-validated", 20.0),
            ("s", ts(0.5), "Validated", None), ("s", ts(0.75), "Rejected", 90.0),
            ("s", ts(1), None, 5.0), ("s", ts(1.25), "validated", 7.0)]
    df = spark.createDataFrame(rows, "series_id string, ts timestamp_ntz, status string, imbalance double")
    df = df.select("*", *[F.lit(1.0).alias(c) for c in ("regulation", "positive_price", "negative_price")])
    out = {r["timestamp"]: r["avg_systemimbalance"] for r in M.hourly_imbalance(df).collect()}
    assert out == {ts(0): 15.0}


def test_numeric_text_rule(spark):
    cases = [" 12.5 ", "-3", "1e3", "+4", ".5", "5.", "1,5", "", "NaN", None, "7\n", "  ", "-", "007"]
    df = spark.createDataFrame([(c,) for c in cases], "m string")
    got = {r["m"]: (r["ok"], r["v"]) for r in df.select(
        "m", numeric_text_accepted(F.col("m")).alias("ok"), numeric_text_value(F.col("m")).alias("v")).collect()}
    assert got[" 12.5 "] == (True, 12.5) and got["-3"] == (True, -3.0) and got["007"] == (True, 7.0)
    for bad in ["1e3", "+4", ".5", "5.", "1,5", "", "NaN", None, "7\n", "  ", "-"]:
        assert got[bad] == (False, None), bad


def test_solar_pivot_averages_and_drops_missing(spark):
    rows = [("s", ts(0), "East-Harrow", 10.0, 100.0), ("s", ts(0.25), "East-Harrow", None, 900.0),
            ("s", ts(0.5), "East-Harrow", 30.0, 200.0), ("s", ts(0.75), "East-Harrow", float("nan"), 5.0),
            ("s", ts(0), "Lièvremont", 1.0, None)]
    df = spark.createDataFrame(rows, "series_id string, ts timestamp_ntz, region string, measured double, capacity double")
    r = M.pivot_solar(df).collect()[0]
    assert r["area_eastharrow_pv_production"] == 20.0 and r["area_eastharrow_pv_capacity"] == 150.0
    assert r["area_lievremont_pv_production"] == 1.0 and r["area_lievremont_pv_capacity"] is None


def test_region_collision_raises(spark):
    df = spark.createDataFrame([("s", ts(0), "East Harrow", 1.0, 1.0), ("s", ts(0), "East-Harrow", 1.0, 1.0)],
                               "series_id string, ts timestamp_ntz, region string, measured double, capacity double")
    try:
        M.pivot_solar(df)
    except ValueError as e:
        assert "eastharrow" in str(e)
    else:
        raise AssertionError("colliding regions must raise")


def test_align_keeps_solar_hours(spark):
    solar = spark.createDataFrame([("s", ts(0), 1.0), ("s", ts(1), 2.0)], "series_id string, timestamp timestamp_ntz, p double")
    load = spark.createDataFrame([("s", ts(1), 5.0), ("s", ts(2), 6.0)], "series_id string, timestamp timestamp_ntz, avg_load double")
    out = {r["timestamp"]: r["avg_load"] for r in M.align_feeds(solar, [load]).collect()}
    assert out == {ts(0): None, ts(1): 5.0}


def test_hour_floor_merges_repeated_autumn_hour(spark):
    # The same wall-clock quarter-hour delivered twice (the two 02:15 of the switch day).
    t = dt.datetime(2024, 10, 27, 2, 15)
    df = spark.createDataFrame([(t,), (t,), (dt.datetime(2024, 10, 27, 2, 59, 59),)], "ts timestamp_ntz")
    assert {r[0] for r in df.select(hour_floor(F.col("ts"))).collect()} == {dt.datetime(2024, 10, 27, 2, 0)}


def test_calendars(spark):
    days = [dt.datetime(2025, 9, 15), dt.datetime(2023, 1, 1), dt.datetime(2024, 12, 30),
            dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 7)]
    df = spark.createDataFrame([(d,) for d in days], "ts timestamp_ntz")
    sun = df.select(*[c.alias(n) for n, c in sunday_calendar(F.col("ts")).items()]).collect()
    iso = df.select(*[c.alias(n) for n, c in iso_calendar(F.col("ts")).items()]).collect()
    assert [(r["weekday"], r["calendar_week"]) for r in sun[:3]] == [(1, 37), (0, 1), (1, 53)]
    assert [(r["weekday"], r["iso_week"]) for r in iso[:3]] == [(0, 38), (6, 52), (0, 1)]
    assert [r["is_weekend"] for r in iso[3:]] == [0, 1]
    assert math.isclose(iso[0]["hour_cos"], 1.0) and math.isclose(iso[0]["weekday_sin"], 0.0, abs_tol=1e-12)


def test_price_proxy_and_rates(spark):
    df = spark.createDataFrame([(5.0,), (0.0,), (-5.0,), (None,)], "imb double")
    got = [r[0] for r in df.select(price_proxy(F.col("imb"), F.lit(10.0), F.lit(20.0))).collect()]
    assert got == [10.0, 20.0, 20.0, 20.0]
    pc = spark.createDataFrame([(5.0, 10.0), (1.0, 0.0), (1.0, None), (None, 2.0), (-1.0, 2.0), (1.0, -3.0)],
                               "p double, c double")
    assert [r[0] for r in pc.select(utilization_rate(F.col("p"), F.col("c"))).collect()] == [0.5, 0.0, 0.0, None, -0.5, 0.0]


def test_impute_group_mean(spark):
    rows = [("s", 1, 10.0), ("s", 1, None), ("s", 1, 30.0), ("s", 2, None), ("t", 1, None)]
    df = spark.createDataFrame(rows, "series_id string, g int, v double")
    out = sorted((r["series_id"], r["g"], r["v"]) for r in impute_group_mean(df, ["v"], by=["g"]).collect())
    assert out == [("s", 1, 10.0), ("s", 1, 20.0), ("s", 1, 30.0), ("s", 2, None), ("t", 1, None)]


def test_lags_count_rows(spark):
    df = spark.createDataFrame([("s", ts(0), 10.0), ("s", ts(1), 20.0), ("s", ts(3), 40.0), ("t", ts(0), 1.0)],
                               "series_id string, timestamp timestamp_ntz, v double")
    out = {(r["series_id"], r["timestamp"]): r["v_lag_1h"] for r in add_lags(df, ["v"], [1]).collect()}
    assert out[("s", ts(3))] == 20.0 and out[("s", ts(0))] is None and out[("t", ts(0))] is None


def test_grid_inserts_missing_and_spring_hour(spark):
    spring = dt.datetime(2024, 3, 31, 1, 0)
    rows = [("s", ts(0), 1.0), ("s", ts(1), None), ("s", ts(3), 3.0),
            ("d", spring, 1.0), ("d", spring + dt.timedelta(hours=2), 2.0), ("e", ts(5), 9.0)]
    df = spark.createDataFrame(rows, "series_id string, timestamp timestamp_ntz, v double")
    out = {(r["series_id"], r["timestamp"]): (r["is_filled"], r["v"]) for r in regular_grid(df).collect()}
    assert out[("s", ts(2))] == (True, None) and out[("s", ts(1))] == (False, None)
    assert out[("d", dt.datetime(2024, 3, 31, 2, 0))] == (True, None)
    assert len(out) == 4 + 3 + 1


def test_forward_then_backward_fill(spark):
    vals = [None, 2.0, None, 5.0, None]
    df = spark.createDataFrame([("s", ts(i), v) for i, v in enumerate(vals)] + [("z", ts(0), None)],
                               "series_id string, timestamp timestamp_ntz, v double")
    out = forward_backward_fill(df, ["v"]).collect()
    s = [r["v"] for r in sorted(out, key=lambda r: r["timestamp"]) if r["series_id"] == "s"]
    assert s == [2.0, 2.0, 2.0, 5.0, 5.0]
    assert [r["v"] for r in out if r["series_id"] == "z"] == [None]


def test_chronological_split_counts(spark):
    rows = [(f"n{n}", ts(i)) for n in (1, 9, 10) for i in range(n)]
    df = spark.createDataFrame(rows, "series_id string, timestamp timestamp_ntz")
    out = chronological_split(df).groupBy("series_id").agg(F.count_if(F.col("split") == "train").alias("t")).collect()
    assert {r[0]: r[1] for r in out} == {"n1": 0, "n9": 7, "n10": 8}
    last_train = chronological_split(df).where("split = 'train'").groupBy("series_id").agg(F.max("timestamp").alias("m"))
    first_test = chronological_split(df).where("split = 'test'").groupBy("series_id").agg(F.min("timestamp").alias("m"))
    for a, b in zip(sorted(last_train.collect()), sorted(first_test.where("series_id != 'n1'").collect())):
        assert a["m"] < b["m"]


def test_band_and_quartiles(spark):
    df = spark.createDataFrame([(1, 0, 1.0), (1, 0, 2.0), (1, 0, 3.0), (1, 1, 7.0)], "request_id bigint, hour int, renewable double")
    out = {r["hour"]: r for r in renewable_band(df).collect()}
    assert (out[0]["renewable_mean"], out[0]["band_low"], out[0]["band_high"]) == (2.0, 1.0, 3.0)
    assert out[1]["renewable_std"] is None and out[1]["band_low"] is None
    q = spark.createDataFrame([(v,) for v in (1.0, 2.0, 4.0, 10.0)], "x double").agg(exact_quantiles(F.col("x"))).collect()[0][0]
    assert q == [1.75, 3.0, 5.5]


def test_errors_and_leaderboard(spark):
    scored = spark.createDataFrame([("s", "a", 1.0, 2.0), ("s", "a", 2.0, 2.0), ("s", "a", 3.0, 5.0),
                                    ("s", "b", 1.0, 2.0), ("s", "c", 1.0, None)],
                                   "series_id string, model string, label double, prediction double")
    m = {r["model"]: r for r in forecast_errors(scored).collect()}
    assert m["a"]["mae"] == 1.0 and math.isclose(m["a"]["rmse"], 1.290994, rel_tol=1e-6)
    assert m["c"]["rmse"] is None and m["c"]["n"] == 1
    tie = spark.createDataFrame([("s", "b", 1.0), ("s", "a", 1.0), ("s", "c", None)], "series_id string, model string, rmse double")
    board = {r["model"]: (r["position"], r["is_best"]) for r in leaderboard(tie, ["a", "b", "c"]).collect()}
    assert board == {"a": (1, True), "b": (2, False), "c": (None, False)}


def test_register_forecast(spark):
    df = spark.createDataFrame([(24.0, 18.0, 0.0)], "s1 double, s6 double, s24 double")
    state = F.struct(F.col("s1").alias("s1"), F.col("s6").alias("s6"), F.col("s24").alias("s24"))
    preds = df.select(register_forecast(state, (0.0, 1.0, 0.0), steps=4)).collect()[0][0]
    assert preds == [18.0, 24.0, 18.0, 24.0]
    nulls = spark.createDataFrame([(None, 1.0, 1.0)], "s1 double, s6 double, s24 double").select(
        register_forecast(F.struct(F.col("s1").alias("s1"), F.col("s6").alias("s6"), F.col("s24").alias("s24")),
                          (0.5, 0.3, 0.2), steps=3)).collect()[0][0]
    assert nulls == [None, None, None]


def test_blend_keeps_daily_mean(spark):
    df = spark.createDataFrame([(1, 0, 50.0, 30.0), (1, 1, 60.0, 10.0), (1, 2, 70.0, 20.0)],
                               "request_id bigint, hour int, raw_price double, profile_price double")
    out = [r["predicted_price"] for r in blend_level_shape(df).orderBy("hour").collect()]
    assert out == [70.0, 50.0, 60.0]


def test_tiers_on_equal_prices_and_nulls(spark):
    rows = [(1, h, 5.0) for h in range(24)] + [(2, 0, None), (2, 1, 3.0)]
    df = spark.createDataFrame(rows, "request_id bigint, hour int, p double")
    out = {(r["request_id"], r["hour"]): (r["rank"], r["tier"]) for r in with_tiers(df, "p", ["request_id"]).collect()}
    assert [out[(1, h)][1] for h in range(24)] == ["optimal"] * 4 + ["moderate"] * 10 + ["avoid"] * 10
    assert out[(2, 0)] == (None, "uncategorized") and out[(2, 1)] == (1, "optimal")
    cheap = sorted((r["rank"], r["hour"]) for r in cheapest(df, "p", ["request_id"]).where("request_id = 1").collect())
    assert cheap == [(1, 0), (2, 1), (3, 2), (4, 3)]
    top = sorted((r["position"], r["hour"]) for r in costliest(df, "p", ["request_id"]).where("request_id = 1").collect())
    assert [h for _, h in top] == list(range(14, 24))


def test_interval_texts_and_insight(spark):
    df = spark.createDataFrame([(100.0, 0.95), (100.0, 0.9), (100.0, 0.99), (100.0, 0.8), (100.0, None), (None, 0.95)],
                               "predicted_price double, confidence_level double")
    out = with_interval(df).collect()
    assert math.isclose(out[0]["lower_bound"], 18.562) and math.isclose(out[0]["upper_bound"], 181.438)
    assert [r["z"] for r in out] == [1.96, 1.645, 2.576, 1.96, 1.96, 1.96]
    assert out[5]["lower_bound"] is None
    t = spark.createDataFrame([(2.675, 1.0, 2.0), (-1.005, None, 1.0)], "x double, lo double, hi double").select(
        two_decimals(F.col("x")), interval_text(F.col("lo"), F.col("hi"))).collect()
    assert t[0][0] == "2.68" and t[0][1] == "[1.00 - 2.00]" and t[1][1] is None
    cases = [(7, 16), (7, 17), (1, 6), (1, 7), (4, 15), (4, 16), (13, 0)]
    mh = spark.createDataFrame(cases, "m int, h int").select(season_insight(F.col("m"), F.col("h"))).collect()
    assert [r[0] for r in mh] == ["summer_midday", "summer_other", "winter_night", "winter_other",
                                  "transition_midday", "transition_other", "default"]


def test_dates_and_provinces(spark):
    texts = ["2025-02-30", "tomorrow", "", None, "05-11-2023", "2023-11-05", " 2023-11-05", "2023-1-05", "2024-02-29"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_date_text(F.col("t"))).collect()]
    assert got == [None, None, None, None, dt.date(2023, 11, 5), dt.date(2023, 11, 5), None, None, dt.date(2024, 2, 29)]
    # Made-up user input: a decomposed accent, padding, capitals and a hyphen.
    names = spark.createDataFrame([("  LIÈVREMONT ",), ("southmere-brabant",), (None,)], "p string")
    keys = [r[0] for r in names.select(province_key(F.col("p"))).collect()]
    assert keys == ["lièvremont", "southmere_brabant", None]
    assert spark.createDataFrame([("Lièvremont",)], "r string").select(region_compact(F.col("r"))).collect()[0][0] == "lievremont"


def test_sequence_samples_need_full_windows(spark):
    rows = [("s", ts(i), float(i), 1.0) for i in range(200)] + [("short", ts(i), 1.0, 1.0) for i in range(100)]
    df = spark.createDataFrame(rows, "series_id string, timestamp timestamp_ntz, price_proxy double, avg_load double")
    out = sequence_samples(df).collect()
    assert len(out) == 200 - 192 + 1 and all(r["series_id"] == "s" for r in out)
    first = min(out, key=lambda r: r["origin"])
    assert first["history"] == [float(i) for i in range(168)] and first["target"] == [float(i) for i in range(168, 192)]


def test_best_round_patience():
    errors = [5, 4, 3, 3.5, 3.2, 3.1, 3.3, 3.4, 3.6, 3.7, 3.8, 3.9, 4.0, 2.0]
    assert best_round(errors) == 3
    assert best_round([1.0]) == 1


def test_arima_beats_mean_on_ar1_and_falls_back():
    rng = np.random.default_rng(42)
    y = np.zeros(600)
    for t in range(1, 600):
        y[t] = 0.7 * y[t - 1] + rng.normal()
    train, test = y[:500], y[500:503]
    fc, p, d, q, fallback, _ = auto_arima(train, 3)
    assert not fallback and d == 0
    assert abs(fc[0] - 0.7 * train[-1]) < 0.35
    const = auto_arima(np.full(50, 3.0), 4)
    assert const[4] and list(const[0]) == [3.0] * 4
    short = auto_arima(np.array([1.0, 2.0, 3.0]), 2)
    assert short[4] and list(short[0]) == [3.0, 3.0]
    del test


def test_csv_feed_reads_with_declared_types(spark, tmp_path):
    from chargecast.sources.feeds import read_csv_feed

    # Made-up delivery rows for the test, one with a missing total and one with a blank.
    path = tmp_path / "demand.csv"
    path.write_text("series_id,ts,total_load,received_at,batch_id\n"
                    "zn-a,2024-01-01 00:15:00,8123.5,2024-01-02 06:00:00,7\n"
                    "zn-a,2024-01-01 00:30:00,,2024-01-02 06:00:00,7\n")
    df = read_csv_feed(spark, str(path), "demand_raw")
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string", "timestamp_ntz", "double",
                                                                     "timestamp_ntz", "bigint"]
    rows = df.orderBy("ts").collect()
    assert rows[0]["total_load"] == 8123.5 and rows[1]["total_load"] is None
    assert rows[0]["ts"] == dt.datetime(2024, 1, 1, 0, 15)


def test_clock_text_ignores_the_session_time_zone(spark):
    from chargecast.plans.recommend import with_texts

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Brussels")
    try:
        # 02:00 doesn't exist on this day in that zone.
        row = spark.sql("SELECT TIMESTAMP_NTZ'2025-03-30 02:00:00' AS slot, 1.0D AS predicted_price, "
                        "0.0D AS lower_bound, 2.0D AS upper_bound")
        assert with_texts(row).first()["time_text"] == "02:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_redelivery_flags_allow_two_readings_in_the_repeated_autumn_hour(spark):
    def row(when: dt.datetime, minute: int, measured: float):
        return ("s", when, measured, when + dt.timedelta(minutes=minute), 1)

    autumn, usual = dt.datetime(2024, 10, 27, 2), dt.datetime(2024, 10, 27, 4)
    rows = [row(autumn, 10, 1.0), row(autumn, 70, 2.0), row(autumn, 200, 1.0), row(autumn, 300, 9.0),
            row(usual, 10, 1.0), row(usual, 70, 2.0), row(usual, 200, 2.0)]
    df = spark.createDataFrame(rows, "series_id string, ts timestamp_ntz, measured double, received_at timestamp_ntz, batch_id long")
    flags = [(r["is_repeat"], r["is_correction"]) for r in redelivery_flags(df, ("series_id", "ts"), ("measured",)).orderBy(
        "ts", "received_at").collect()]
    new, repeat, correction = (False, False), (True, False), (False, True)
    assert flags == [new, new, repeat, correction, new, correction, repeat]
