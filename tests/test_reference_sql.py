"""Each job against its reference SQL on the small tables and on the odd tables
(nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import os

import pytest

from chargecast.jobs import advice, features, models, wrangle
from chargecast.jobs import reference_sql as R
from table_checks import assert_same_rows, data_dir

CASES = [
    ("ingest_raw_feeds", wrangle.ingest_raw_feeds, R.INGEST_RAW_FEEDS_SQL, ["feed"]),
    ("hourly_imbalance", wrangle.hourly_imbalance, R.HOURLY_IMBALANCE_SQL, ["series_id", "timestamp"]),
    ("hourly_load", wrangle.hourly_load, R.HOURLY_LOAD_SQL, ["series_id", "timestamp"]),
    ("solar_region_pivot", wrangle.solar_region_pivot, R.SOLAR_REGION_PIVOT_SQL, ["series_id", "timestamp"]),
    ("wind_region_pivot", wrangle.wind_region_pivot, R.WIND_REGION_PIVOT_SQL, ["series_id", "timestamp"]),
    ("clean_wind_measurement", wrangle.clean_wind_measurement, R.CLEAN_WIND_MEASUREMENT_SQL, ["measured"]),
    ("distinct_feed_regions", wrangle.distinct_feed_regions, R.DISTINCT_FEED_REGIONS_SQL, ["feed", "region"]),
    ("align_hourly_feeds", wrangle.align_hourly_feeds, R.ALIGN_HOURLY_FEEDS_SQL, ["series_id", "timestamp"]),
    ("build_master_table", wrangle.build_master_table, R.BUILD_MASTER_TABLE_SQL, ["series_id", "timestamp"]),
    ("calendar_parts_sunday", wrangle.calendar_parts_sunday, R.CALENDAR_PARTS_SUNDAY_SQL, ["timestamp"]),
    ("calendar_parts_iso", wrangle.calendar_parts_iso, R.CALENDAR_PARTS_ISO_SQL, ["timestamp"]),
    ("normalize_region_names", wrangle.normalize_region_names, R.NORMALIZE_REGION_NAMES_SQL, ["raw_name"]),
    ("impute_group_mean", features.impute_group_mean_job, R.IMPUTE_GROUP_MEAN_SQL, ["series_id", "timestamp"]),
    ("price_proxy", features.price_proxy, R.PRICE_PROXY_SQL, ["series_id", "timestamp"]),
    ("utilization_rates", features.utilization_rates, R.UTILIZATION_RATES_SQL, ["series_id", "timestamp"]),
    ("covariate_lags", features.covariate_lags, R.COVARIATE_LAGS_SQL, ["series_id", "timestamp"]),
    ("target_lags", features.target_lags, R.TARGET_LAGS_SQL, ["series_id", "timestamp"]),
    ("regular_hour_grid", features.regular_hour_grid, R.REGULAR_HOUR_GRID_SQL, ["series_id", "timestamp"]),
    ("forward_backward_fill", features.forward_backward_fill_job, R.FORWARD_BACKWARD_FILL_SQL,
     ["series_id", "timestamp"]),
    ("chronological_split", features.chronological_split, R.CHRONOLOGICAL_SPLIT_SQL, ["series_id", "timestamp"]),
    ("series_preview", features.series_preview, R.SERIES_PREVIEW_SQL, ["series_id", "row_number"]),
    ("drop_incomplete_rows", features.drop_incomplete_rows, R.DROP_INCOMPLETE_ROWS_SQL, ["series_id"]),
    ("latest_state", advice.latest_state, R.LATEST_STATE_SQL, ["series_id"]),
    ("similar_day_profile", advice.similar_day_profile, R.SIMILAR_DAY_PROFILE_SQL,
     ["series_id", "month", "weekday", "hour"]),
    ("typical_cheapest_hours", advice.typical_cheapest_hours, R.TYPICAL_CHEAPEST_HOURS_SQL,
     ["series_id", "month", "weekday", "rank"]),
    ("parse_request_dates", advice.parse_request_dates, R.PARSE_REQUEST_DATES_SQL, ["request_id"]),
    ("similar_days_by_month", advice.similar_days_by_month, R.SIMILAR_DAYS_BY_MONTH_SQL, ["request_id", "timestamp"]),
    ("similar_days_by_week", advice.similar_days_by_week, R.SIMILAR_DAYS_BY_WEEK_SQL, ["request_id", "timestamp"]),
    ("price_quartiles", advice.price_quartiles, R.PRICE_QUARTILES_SQL, ["request_id", "hour"]),
    ("historical_tiers", advice.historical_tiers, R.HISTORICAL_TIERS_SQL, ["request_id", "hour"]),
    ("forecast_horizon", advice.forecast_horizon, R.FORECAST_HORIZON_SQL, ["request_id", "step"]),
    ("profile_or_default", advice.profile_or_default, R.PROFILE_OR_DEFAULT_SQL, ["request_id", "hour"]),
    ("blend_level_shape", advice.blend_level_shape, R.BLEND_LEVEL_SHAPE_SQL, ["request_id", "hour"]),
    ("forecast_tiers", advice.forecast_tiers, R.FORECAST_TIERS_SQL, ["request_id", "hour"]),
    ("cheapest_hours", advice.cheapest_hours, R.CHEAPEST_HOURS_SQL, ["request_id", "rank"]),
    ("costliest_hours", advice.costliest_hours, R.COSTLIEST_HOURS_SQL, ["request_id", "position"]),
    ("prediction_interval", advice.prediction_interval, R.PREDICTION_INTERVAL_SQL, ["request_id", "hour"]),
    ("season_insight", advice.season_insight, R.SEASON_INSIGHT_SQL, ["request_id", "rank"]),
    ("format_recommendation", advice.format_recommendation, R.FORMAT_RECOMMENDATION_SQL, ["request_id", "hour"]),
    ("hours_by_insight", advice.hours_by_insight, R.HOURS_BY_INSIGHT_SQL, ["request_id", "insight"]),
    ("recursive_forecast", advice.recursive_forecast, R.RECURSIVE_FORECAST_SQL, ["request_id", "step"]),
    ("forecast_errors", models.forecast_errors, R.FORECAST_ERRORS_SQL, ["series_id", "model"]),
    ("select_best_model", models.select_best_model, R.SELECT_BEST_MODEL_SQL, ["series_id", "model"]),
    ("resolve_request_province", advice.resolve_request_province, R.RESOLVE_REQUEST_PROVINCE_SQL, ["request_id"]),
    ("province_wind_rates", advice.province_wind_rates, R.PROVINCE_WIND_RATES_SQL,
     ["series_id", "timestamp", "province_code"]),
    ("renewable_band", advice.renewable_band, R.RENEWABLE_BAND_SQL, ["request_id", "hour"]),
    ("explore_similar_days", advice.explore_similar_days, R.EXPLORE_SIMILAR_DAYS_SQL, ["request_id", "hour"]),
    ("null_counts", features.null_counts, R.NULL_COUNTS_SQL, ["column_name"]),
    ("table_profile", features.table_profile, R.TABLE_PROFILE_SQL, ["column_name"]),
    ("sequence_samples", features.sequence_samples, R.SEQUENCE_SAMPLES_SQL, ["series_id", "origin"]),
    ("assemble_feature_vectors", features.assemble_feature_vectors, R.ASSEMBLE_FEATURE_VECTORS_SQL,
     ["series_id", "timestamp"]),
    ("backtest_recommendations", advice.backtest_recommendations, R.BACKTEST_RECOMMENDATIONS_SQL, ["request_id"]),
    ("future_features", advice.future_features, R.FUTURE_FEATURES_SQL, ["request_id", "hour"]),
    ("delivery_quality", wrangle.delivery_quality, R.DELIVERY_QUALITY_SQL, ["feed", "batch_id"]),
    ("build_feature_table", features.build_feature_table, R.BUILD_FEATURE_TABLE_SQL, ["series_id", "timestamp"]),
]


# Folders under TEST_DATA_DIR to compare on; REFERENCE_SQL_FOLDERS widens the run (e.g. "sf0.01").
FOLDERS = os.environ.get("REFERENCE_SQL_FOLDERS", "sf0.001,odd").split(",")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder, name, job, sql, key):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), sql, d, key)
