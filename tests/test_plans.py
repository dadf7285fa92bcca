"""Physical plans: pruned scans with pushed filters, no row-at-a-time Python, no cartesian
products, no windows without a partition key, one shuffle for the feature table."""

from __future__ import annotations

import re

import pytest

from chargecast.jobs import advice, common, features, models, wrangle
from table_checks import data_dir

LIGHT_JOBS = [
    wrangle.hourly_imbalance, wrangle.hourly_load, wrangle.solar_region_pivot, wrangle.wind_region_pivot,
    wrangle.align_hourly_feeds, features.impute_group_mean_job, features.covariate_lags, features.regular_hour_grid,
    features.chronological_split, features.sequence_samples, advice.similar_day_profile, advice.explore_similar_days,
    advice.recommendation_report, advice.recursive_forecast, advice.backtest_recommendations, models.forecast_errors,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns_and_pushes_filter(spark):
    plan = plan_of(wrangle.hourly_load(spark, data_dir("sf0.001")))
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "IsNotNull(total_load)" in scan
    schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["series_id", "total_load", "ts"]


def test_wind_scan_skips_delivery_columns(spark):
    plan = plan_of(wrangle.wind_region_pivot(spark, data_dir("sf0.001")))
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "received_at" not in scan and "batch_id" not in scan and "IsNotNull(region)" in scan


@pytest.mark.parametrize("job", LIGHT_JOBS, ids=[j.__name__ for j in LIGHT_JOBS])
def test_plan_shape(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\], \[", line), line


def test_feature_table_needs_one_shuffle_after_the_master(spark):
    d = data_dir("sf0.001")
    geo = common.geography(spark, d)
    master_plan = plan_of(common.master(spark, d))
    feature_plan = plan_of(common.features(spark, d, geo))
    assert feature_plan.count("Exchange hashpartitioning") - master_plan.count("Exchange hashpartitioning") == 1
