"""Jobs against independent DuckDB statements of the same results, on the sf0.01 tables."""

import pytest

from jamcast.plans import features, forecasts, ingest, legacy, models, monitoring, reports, streams

from .compare import assert_same

CASES = [
    ("decode_readings", ingest.decode_readings, ingest.DECODE_READINGS_SQL),
    ("quarantine_messages", ingest.quarantine_messages, ingest.QUARANTINE_MESSAGES_SQL),
    ("message_quality_daily", ingest.message_quality_daily, ingest.MESSAGE_QUALITY_DAILY_SQL),
    ("duplicate_delivery_report", ingest.duplicate_delivery_report, ingest.DUPLICATE_DELIVERY_REPORT_SQL),
    ("late_reading_report", ingest.late_reading_report, ingest.LATE_READING_REPORT_SQL),
    ("clock_skew_report", ingest.clock_skew_report, ingest.CLOCK_SKEW_REPORT_SQL),
    ("backfill_minute_buckets", ingest.backfill_minute_buckets, ingest.BACKFILL_MINUTE_BUCKETS_SQL),
    ("bucket_revisions", ingest.bucket_revisions, ingest.BUCKET_REVISIONS_SQL),
    ("hourly_speed_summary", ingest.hourly_speed_summary, ingest.HOURLY_SPEED_SUMMARY_SQL),
    ("minute_congestion_map", ingest.minute_congestion_map, ingest.MINUTE_CONGESTION_MAP_SQL),
    ("congestion_episodes", ingest.congestion_episodes, ingest.CONGESTION_EPISODES_SQL),
    ("sensor_silence_gaps", ingest.sensor_silence_gaps, ingest.SENSOR_SILENCE_GAPS_SQL),
    ("congestion_share_by_hour", ingest.congestion_share_by_hour, ingest.CONGESTION_SHARE_BY_HOUR_SQL),
    ("sliding_window_speeds", ingest.sliding_window_speeds, ingest.SLIDING_WINDOW_SPEEDS_SQL),
    ("reference_window_buckets", ingest.reference_window_buckets, ingest.REFERENCE_WINDOW_BUCKETS_SQL),
    ("daily_monitor_activity", reports.daily_monitor_activity, reports.DAILY_MONITOR_ACTIVITY_SQL),
    ("network_minute_speed", reports.network_minute_speed, reports.NETWORK_MINUTE_SPEED_SQL),
    ("busiest_monitors", reports.busiest_monitors, reports.BUSIEST_MONITORS_SQL),
    ("speed_distribution_daily", reports.speed_distribution_daily, reports.SPEED_DISTRIBUTION_DAILY_SQL),
    ("unconfigured_monitors", reports.unconfigured_monitors, reports.UNCONFIGURED_MONITORS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


CASES_MORE = [
    ("neighbor_table", features.neighbor_table, features.NEIGHBOR_TABLE_SQL),
    ("neighbor_list_issues", features.neighbor_list_issues, features.NEIGHBOR_LIST_ISSUES_SQL),
    ("radius_neighbor_table", features.radius_neighbor_table, features.RADIUS_NEIGHBOR_TABLE_SQL),
    ("history_samples", features.history_samples, features.HISTORY_SAMPLES_SQL),
    ("training_samples", features.training_samples, features.TRAINING_SAMPLES_SQL),
    ("hourly_history_samples", features.hourly_history_samples, features.HOURLY_HISTORY_SAMPLES_SQL),
    ("legacy_training_samples", features.legacy_training_samples, features.LEGACY_TRAINING_SAMPLES_SQL),
    ("neighbor_series", features.neighbor_series, features.NEIGHBOR_SERIES_SQL),
    ("lag_slots", features.lag_slots, features.LAG_SLOTS_SQL),
    ("minute_labels", features.minute_labels, features.MINUTE_LABELS_SQL),
    ("own_lag_frames", features.own_lag_frames, features.OWN_LAG_FRAMES_SQL),
    ("feature_coverage", features.feature_coverage, features.FEATURE_COVERAGE_SQL),
    ("label_class_counts", features.label_class_counts, features.LABEL_CLASS_COUNTS_SQL),
    ("persistence_baseline_accuracy", features.persistence_baseline_accuracy, features.PERSISTENCE_BASELINE_ACCURACY_SQL),
    ("corridor_minute_speed", features.corridor_minute_speed, features.CORRIDOR_MINUTE_SPEED_SQL),
    ("class_transition_counts", features.class_transition_counts, features.CLASS_TRANSITION_COUNTS_SQL),
    ("pack_speed_buckets", legacy.pack_speed_buckets, legacy.PACK_SPEED_BUCKETS_SQL),
    ("unpack_legacy_buckets", legacy.unpack_legacy_buckets, legacy.UNPACK_LEGACY_BUCKETS_SQL),
    ("legacy_bucket_rejects", legacy.legacy_bucket_rejects, legacy.LEGACY_BUCKET_REJECTS_SQL),
    ("merge_legacy_buckets", legacy.merge_legacy_buckets, legacy.MERGE_LEGACY_BUCKETS_SQL),
    ("scan_day_series", legacy.scan_day_series, legacy.SCAN_DAY_SERIES_SQL),
    ("accuracy_gate", models.accuracy_gate, models.ACCURACY_GATE_SQL),
    ("latest_models", models.latest_models, models.LATEST_MODELS_SQL),
    ("model_history_report", models.model_history_report, models.MODEL_HISTORY_REPORT_SQL),
    ("model_run_issues", models.model_run_issues, models.MODEL_RUN_ISSUES_SQL),
    ("stale_model_layouts", models.stale_model_layouts, models.STALE_MODEL_LAYOUTS_SQL),
    ("score_samples", models.score_samples, models.SCORE_SAMPLES_SQL),
    ("model_accuracy", models.model_accuracy, models.MODEL_ACCURACY_SQL),
    ("model_confusion", models.model_confusion, models.MODEL_CONFUSION_SQL),
    ("train_test_split", models.train_test_split, models.TRAIN_TEST_SPLIT_SQL),
    ("trainable_monitors", models.trainable_monitors, models.TRAINABLE_MONITORS_SQL),
    ("parse_requests", forecasts.parse_requests, forecasts.PARSE_REQUESTS_SQL),
    ("request_features", forecasts.request_features, forecasts.REQUEST_FEATURES_SQL),
    ("predict_congestion", forecasts.predict_congestion, forecasts.PREDICT_CONGESTION_SQL),
    ("network_forecast", forecasts.network_forecast, forecasts.NETWORK_FORECAST_SQL),
    ("forecast_verification", forecasts.forecast_verification, forecasts.FORECAST_VERIFICATION_SQL),
    ("speed_against_history", monitoring.speed_against_history, monitoring.SPEED_AGAINST_HISTORY_SQL),
    ("suggest_neighbor_lists", monitoring.suggest_neighbor_lists, monitoring.SUGGEST_NEIGHBOR_LISTS_SQL),
    ("estimate_silent_minutes", monitoring.estimate_silent_minutes, monitoring.ESTIMATE_SILENT_MINUTES_SQL),
    ("model_drift_report", monitoring.model_drift_report, monitoring.MODEL_DRIFT_REPORT_SQL),
    ("request_latency_report", monitoring.request_latency_report, monitoring.REQUEST_LATENCY_REPORT_SQL),
    ("stream_reference_windows", streams.stream_reference_windows, streams.STREAM_REFERENCE_WINDOWS_SQL),
    ("answer_live_requests", streams.answer_live_requests, streams.ANSWER_LIVE_REQUESTS_SQL),
    ("replay_live_forecasts", streams.replay_live_forecasts, streams.REPLAY_LIVE_FORECASTS_SQL),
    ("select_champion_models", models.select_champion_models, models.SELECT_CHAMPION_MODELS_SQL),
    ("console_verdict_report", forecasts.console_verdict_report, forecasts.CONSOLE_VERDICT_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES_MORE, ids=[c[0] for c in CASES_MORE])
def test_matches_reference_sql_more(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)
