"""Properties checked against brute-force Python on generated series (odd values included)."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chargecast.functions.text import coerce_int
from chargecast.operators.series import chronological_split, forward_backward_fill, impute_group_mean, union_splits

T0 = dt.datetime(2024, 3, 30, 22, 0)
values = st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=30)


def brute_fill(xs):
    out, last = [], None
    for x in xs:
        last = x if x is not None else last
        out.append(last)
    first = next((x for x in xs if x is not None), None)
    return [first if v is None else v for v in out]


@settings(max_examples=15, deadline=None)
@given(a=values, b=values)
def test_fill_matches_brute_force_and_series_do_not_mix(spark, a, b):
    rows = [("a", T0 + dt.timedelta(hours=i), v) for i, v in enumerate(a)] + [
        ("b", T0 + dt.timedelta(hours=i), v) for i, v in enumerate(b)]
    df = spark.createDataFrame(rows, "series_id string, timestamp timestamp_ntz, v double").repartition(3)
    out = forward_backward_fill(df, ["v"]).collect()
    for key, xs in (("a", a), ("b", b)):
        got = [r["v"] for r in sorted((r for r in out if r["series_id"] == key), key=lambda r: r["timestamp"])]
        assert got == brute_fill(xs)


@settings(max_examples=10, deadline=None)
@given(a=values)
def test_imputation_keeps_known_values_and_split_is_whole(spark, a):
    rows = [("s", T0 + dt.timedelta(hours=i), i % 3, v) for i, v in enumerate(a)]
    df = spark.createDataFrame(rows, "series_id string, timestamp timestamp_ntz, g int, v double")
    out = {r["timestamp"]: r["v"] for r in impute_group_mean(df, ["v"], by=["g"]).collect()}
    for i, v in enumerate(a):
        t = T0 + dt.timedelta(hours=i)
        group = [x for j, x in enumerate(a) if j % 3 == i % 3 and x is not None]
        want = v if v is not None else (sum(group) / len(group) if group else None)
        assert (out[t] is None and want is None) or abs(out[t] - want) <= 1e-9 * max(1.0, abs(want))
    split = chronological_split(df)
    whole = union_splits(split.where("split = 'train'"), split.where("split = 'test'"))
    assert whole.count() == len(a) and split.where("split = 'train'").count() == (len(a) * 4) // 5


def test_coerce_int(spark):
    texts = ["7", "7.0", " 8 ", "7.5", "x", "", None, "1e2", "-3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(coerce_int(F.col("t"))).collect()] == [7, 7, 8, None, None, None, None, 100, -3]


quarter_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 11), st.sampled_from(["North Side", "Lièvremont"]),
              st.one_of(st.none(), st.floats(-100, 100, allow_nan=False))),
    min_size=1, max_size=40)


@settings(max_examples=10, deadline=None)
@given(rows=quarter_rows)
def test_pivot_matches_brute_force_under_any_partitioning(spark, rows):
    from chargecast.plans.master import pivot_solar

    data = [(s, T0 + dt.timedelta(minutes=15 * q), r, v, 1.0) for s, q, r, v in rows]
    df = spark.createDataFrame(data, "series_id string, ts timestamp_ntz, region string, measured double, "
                                     "capacity double").repartition(4)
    got = {(r["series_id"], r["timestamp"]): r for r in pivot_solar(df).collect()}
    want: dict = {}
    for s, q, r, v in rows:
        if v is not None:
            hour = (T0 + dt.timedelta(minutes=15 * q)).replace(minute=0)
            want.setdefault((s, hour), {}).setdefault(r, []).append(v)
    assert set(got) == set(want)
    for k, by_region in want.items():
        for region, col in (("North Side", "area_northside_pv_production"), ("Lièvremont", "area_lievremont_pv_production")):
            vals = by_region.get(region)
            if vals is None:
                assert col not in got[k].asDict() or got[k][col] is None
            else:
                assert abs(got[k][col] - sum(vals) / len(vals)) <= 1e-9 * max(1.0, abs(sum(vals)))
