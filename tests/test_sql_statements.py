"""Every query that has a SQL statement of its result agrees with it at sf0.01."""

import pytest

from tests.sqlcheck import compare, duck
from wattline import queries as Q
from wattline.plans import exports, jobs, metric_store, readings, shared, submissions
from wattline.sources import delimited

CASES = {
    "csv_scan": delimited.CSV_SCAN_SQL,
    "csv_header_names": delimited.HEADER_NAMES_SQL,
    "csv_drop_malformed": delimited.DROP_MALFORMED_SQL,
    "csv_permissive_scan": delimited.PERMISSIVE_SQL,
    "csv_failfast_check": delimited.FAILFAST_SQL,
    "csv_dialect_scan": delimited.DIALECT_SCAN_SQL,
    "csv_typed_scan": delimited.TYPED_SCAN_SQL,
    "csv_inferred_types": delimited.INFERRED_TYPES_SQL,
    "upload_series_check": exports.SERIES_CHECK_SQL,
    "validate_submissions": submissions.VALIDATE_SUBMISSIONS_SQL,
    "position_check": submissions.POSITION_CHECK_SQL,
    "select_by_position": submissions.SELECT_BY_POSITION_SQL,
    "cast_label": submissions.CAST_LABEL_SQL,
    "assemble_features": submissions.ASSEMBLE_FEATURES_SQL,
    "prepare_dataset": submissions.PREPARE_DATASET_SQL,
    "validate_rows": submissions.VALIDATE_ROWS_SQL,
    "quarantine_rows": submissions.QUARANTINE_SQL,
    "model_feature_check": submissions.MODEL_FEATURE_CHECK_SQL,
    "submission_status": submissions.SUBMISSION_STATUS_SQL,
    "model_load": jobs.MODEL_LOAD_SQL,
    "lineitem_price_fit": shared.PRICE_FIT_SQL,
    "lineitem_price_scored": shared.PRICE_SCORED_SQL,
    "lineitem_price_mllib_fit": shared.PRICE_FIT_SQL,
    "events_daily_sum": shared.EVENTS_DAILY_SUM_SQL,
    "events_lag_features": shared.EVENTS_LAGS_SQL,
    "events_trailing_window": shared.EVENTS_WINDOW_SQL,
    "readings_upsert": readings.MERGED_READINGS_SQL,
    "validate_readings": readings.USABLE_READINGS_SQL,
    "quarantine_readings": readings.REJECTED_READINGS_SQL,
    "reading_minute_of_day": readings.READING_MINUTES_SQL,
    "lag_features": readings.READING_LAGS_SQL,
    "trailing_window": readings.TRAILING_WINDOW_SQL,
    "per_meter_profile_fit": readings.PROFILE_FIT_SQL,
    "autoregression_fit": readings.AUTOREGRESSION_SQL,
    "trailing_window_fit": readings.TRAILING_WINDOW_FIT_SQL,
    "per_meter_elastic_net": readings.PROFILE_ELASTIC_NET_SQL,
    "score_readings_per_meter": readings.SCORED_READINGS_SQL,
    "per_meter_metrics": readings.METER_METRICS_SQL,
    "energy_by_kind_hour": readings.ENERGY_BY_KIND_HOUR_SQL,
    "metric_sum": metric_store.PV_HOURLY_SUM_SQL,
    "approx_series_count": metric_store.SERIES_PER_DAY_SQL,
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, sf001, con, name):
    ok, msg = compare(getattr(Q, name)(spark, sf001), con, CASES[name])
    assert ok, msg
