"""Stored tables: a run replaces its own rows, keeps all others and adds none when repeated."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jamcast.operators import forecast
from jamcast.plans import ingest
from jamcast.session import run_folder
from jamcast.sources import store

from .helpers import raw_df, raw_rows, ts

DAY = dt.date(2019, 1, 26)
KEY = ["bucket_day", "monitor_id", "bucket_ts"]


def _rows(spark, rows):
    schema = "monitor_id string, bucket_ts timestamp, speed_sum long, bucket_day date, origin string"
    return spark.createDataFrame([(m, ts(t), s, DAY, o) for m, t, s, o in rows], schema)


def test_upsert_keeps_other_minutes_and_prefers_messages(spark):
    path = run_folder(spark, "upsert")
    first = _rows(spark, [("a", "2019-01-26 10:00:00", 1, "messages"), ("a", "2019-01-26 10:01:00", 2, "legacy")])
    second = _rows(spark, [("a", "2019-01-26 10:00:00", 9, "legacy"), ("a", "2019-01-26 10:01:00", 3, "legacy"), ("b", "2019-01-26 10:01:00", 4, "legacy")])
    for run in (first, second, second):
        store.upsert(run, path, ["bucket_day"])
    found = store.read_upserted(spark, path, KEY, F.col("origin") == "messages")
    assert sorted((r["monitor_id"], r["bucket_ts"].minute, r["speed_sum"]) for r in found.collect()) == [("a", 0, 1), ("a", 1, 3), ("b", 1, 4)]


def test_corrected_message_leaves_the_quarantine(spark):
    root = run_folder(spark, "corrected")
    good = raw_rows([("0005", 50, "2019-01-26 10:00:05"), ("0005", 40, "2019-01-26 10:00:09")])
    bad = [good[0], (*good[1][:4], "{broken", good[1][5])]
    for rows, rejected, total in ((bad, 1, 50), (good, 0, 90), (good, 0, 90)):
        paths = ingest.ingest_messages(raw_df(spark, rows), root)
        assert ingest.read_quarantine(spark, paths["messages"]).count() == rejected
        assert [r["speed_sum"] for r in store.read_buckets(spark, paths["speed_buckets"]).collect()] == [total]


@pytest.mark.parametrize("slots", [5, 30])
def test_prediction_uses_the_newest_model_of_any_width(spark, slots):
    """Made-up models of 15 and 90 slots that always choose one class."""
    path = run_folder(spark, "registry")
    columns = ("run_id long, monitor_id string, model_version string, trained_at timestamp, neighbor_ids array<string>, lags int, "
               "bucket_seconds int, default_speed double, num_classes int, weights array<array<double>>, intercepts array<double>, "
               "n_train int, n_test int, accuracy double")

    def register(run_id, chosen):
        bias = [5.0 if c == chosen else 0.0 for c in range(1, 11)]
        row = (run_id, "0005", f"v{run_id}", ts(f"2019-01-0{run_id} 00:00:00"), [f"{i:04d}" for i in range(slots)], 3, 60, 60.0, 11,
               [[0.0] * 3 * slots] * 10, bias, 5, 5, 0.9)
        spark.createDataFrame([row], columns).write.mode("append").parquet(path)

    buckets = spark.createDataFrame([("0001", ts("2019-01-26 09:59:00"), 50, 1)], "monitor_id string, bucket_ts timestamp, speed_sum long, vehicle_count long")
    asked = spark.createDataFrame([("0005", ts("2019-01-26 10:00:00"))], "monitor_id string, target_ts timestamp")
    for run_id, chosen in ((1, 7), (2, 3)):
        register(run_id, chosen)
        found = forecast.predict(buckets, spark.read.parquet(path), asked).collect()
        assert [(r["model_version"], r["predicted_class"]) for r in found] == [(f"v{run_id}", chosen)]
