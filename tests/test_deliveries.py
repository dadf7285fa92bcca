"""Jobs on delivery times, outages and the evidence for advice, against reference SQL and made-up rows."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from chargecast.jobs import deliveries as D
from chargecast.jobs import deliveries_sql as R
from chargecast.plans.arrivals import point_in_time_rows, price_settling
from chargecast.plans.outages import feed_outages
from table_checks import assert_same_rows, data_dir

CASES = [
    (D.point_in_time_training_set, R.POINT_IN_TIME_TRAINING_SET_SQL, ["series_id", "timestamp"]),
    (D.price_settling, R.PRICE_SETTLING_SQL, ["series_id", "days"]),
    (D.feed_outages, R.FEED_OUTAGES_SQL, ["feed", "series_id", "first_hour"]),
    (D.check_advice_claims, R.CHECK_ADVICE_CLAIMS_SQL, ["series_id", "insight"]),
    (D.green_versus_cheap_hours, R.GREEN_VERSUS_CHEAP_HOURS_SQL, ["series_id", "day"]),
]
FOLDERS = os.environ.get("REFERENCE_SQL_FOLDERS", "sf0.001,odd").split(",")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql, key):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), sql, d, key)


def _imbalance(spark, rows):
    """Made-up readings: time, arrival, imbalance and both prices."""
    return spark.createDataFrame([("a", "Validated", *r) for r in rows],
                                 "series_id string, status string, ts timestamp_ntz, received_at timestamp_ntz, "
                                 "imbalance double, positive_price double, negative_price double")


def test_late_rows_change_labels_but_no_feature_of_that_date(spark):
    start = datetime(2024, 5, 9)
    rows = [(start + timedelta(hours=h), start + timedelta(hours=h, minutes=20), 1.0, 10.0 + h, 0.0) for h in range(72)]
    noon = start + timedelta(hours=12)
    late = [(noon, start + timedelta(days=1), 1.0, 500.0, 0.0)]  # arrives at midnight sharp
    demand = spark.createDataFrame([("a", noon, start + timedelta(days=2), 7.0), ("a", noon, noon, 5.0)],
                                   "series_id string, ts timestamp_ntz, received_at timestamp_ntz, total_load double")
    before, after = ({r["timestamp"]: r for r in point_in_time_rows(_imbalance(spark, r), demand).collect()}
                     for r in (rows, rows + late))
    assert before[noon]["label"] == 22 and after[noon]["label"] == 261
    assert {t: r[3:] for t, r in before.items()} == {t: r[3:] for t, r in after.items()}
    row = after[noon + timedelta(days=1)]
    assert tuple(row)[3:] == (33.0, 28.0, 10.0, 22.0, 5.0)
    settling = [tuple(r)[1:] for r in price_settling(_imbalance(spark, rows + late)).orderBy("days").collect()]
    assert settling == [(1, 72, 72, 239 / 72, 239.0), (2, 72, 72, 0.0, 0.0)]


def test_outages_span_the_skipped_hour(spark):
    """The clock goes from 01:59 to 03:00 on 31 March 2024."""
    hours = [datetime(2024, 3, 30, 22) + timedelta(hours=h) for h in range(10)]
    real = [h for h in hours if h != datetime(2024, 3, 31, 2)]

    def feed(at: list[datetime], columns: str, value: tuple, unusable: tuple, bad: list[datetime] = ()):
        return spark.createDataFrame([("a", h, *value) for h in at] + [("a", h, *unusable) for h in bad],
                                     f"series_id string, ts timestamp_ntz, {columns}")

    feeds = {
        "imbalance": feed(real, "status string", ("Validated",), ("Rejected",), [hours[0] - timedelta(hours=3)]),
        "solar": feed([h for h in real if h.hour not in (1, 3)], "measured double", (1.0,), (float("nan"),), [hours[3]] * 2),
        "wind": feed(real[3:-1], "region string, measured string", ("Offshore", "1.5"), ("Offshore", "n/a"), real[:1]),
        "demand": feed([], "total_load double", (1.0,), (None,)),
    }
    got = sorted(tuple(r) for r in feed_outages(feeds).collect())
    at = {h.hour: h for h in hours}
    assert got == [("demand", "a", at[22], at[7], 9, 0), ("solar", "a", at[1], at[3], 2, 2),
                   ("wind", "a", at[22], at[0], 3, 1), ("wind", "a", at[7], at[7], 1, 0)]
