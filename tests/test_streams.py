"""Continuous ingest: equality with batch, restarts, replays and the watermark."""

import datetime
import os
import tempfile

from jamcast.operators import buckets as B
from jamcast.operators import decode as D
from jamcast.plans import streams
from jamcast.sources.topic import archive_stream
from jamcast.streaming import derived
from jamcast.streaming import ingest as SI

from .helpers import raw_df, raw_rows

# Made-up readings, fed one file per micro-batch.
BATCHES = [
    [("0005", 80, "2019-01-26 20:59:05"), ("0005", 58, "2019-01-26 20:59:15"), ("0006", 50, "2019-01-26 20:59:05")],
    [("0005", 40, "2019-01-26 20:59:35"), ("0005", 30, "2019-01-26 20:59:45")],
    [("0005", 10, "2019-01-26 20:59:55"), ("0006", 45, "2019-01-26 21:00:30")],
]


def _write_batches(spark, folder, batches, first_offset=0):
    offset = first_offset
    for i, batch in enumerate(batches):
        rows = raw_rows(batch, first_offset=offset)
        offset += len(rows)
        raw_df(spark, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"batch-{offset:06d}"))
    return offset


def _run(spark, src, store, checkpoints):
    raw = archive_stream(spark, src + "/*", max_files_per_trigger=1)
    for q in SI.start_bucket_ingest(raw, store, checkpoints, {"availableNow": True}):
        q.awaitTermination()
    return {
        (r.monitor_id, r.bucket_ts.strftime("%H:%M")): (r.speed_sum, r.vehicle_count)
        for r in SI.read_bucket_log(spark, f"{store}/bucket_log").collect()
    }


def _batch_result(spark, batches):
    rows = raw_rows([r for b in batches for r in b])
    return {
        (r.monitor_id, r.bucket_ts.strftime("%H:%M")): (r.speed_sum, r.vehicle_count)
        for r in B.speed_buckets(D.decode_readings(raw_df(spark, rows)), 60).collect()
    }


def test_stream_equals_batch_and_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    src, store, ck = f"{root}/src", f"{root}/store", f"{root}/ck"
    nxt = _write_batches(spark, src, BATCHES[:2])
    first = _run(spark, src, store, ck)
    assert first == _batch_result(spark, BATCHES[:2])
    _write_batches(spark, src, BATCHES[2:], first_offset=nxt)
    again = _run(spark, src, store, ck)
    assert again == _batch_result(spark, BATCHES)
    assert again[("0005", "20:59")] == (218, 5)


def test_replayed_micro_batch_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="replay-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    b = B.speed_buckets(D.decode_readings(raw_df(spark, raw_rows(BATCHES[0]))), 60)
    SI.write_bucket_batch(b, 0, f"{root}/log")
    before = sorted(SI.read_bucket_log(spark, f"{root}/log").collect())
    SI.write_bucket_batch(b, 0, f"{root}/log")
    assert sorted(SI.read_bucket_log(spark, f"{root}/log").collect()) == before


def test_watermark_keeps_recent_and_drops_stale_readings(spark):
    root = tempfile.mkdtemp(prefix="late-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    batches = [
        [("0005", 50, "2019-01-26 21:10:00")],
        [("0005", 40, "2019-01-26 21:09:30"), ("0006", 60, "2019-01-26 21:10:05")],
        [("0005", 30, "2019-01-26 20:59:00")],
    ]
    _write_batches(spark, f"{root}/src", batches)
    got = _run(spark, f"{root}/src", f"{root}/store", f"{root}/ck")
    assert got[("0005", "21:09")] == (40, 1)
    assert ("0005", "20:59") not in got


def test_copies_in_the_stream_count_once(spark):
    root = tempfile.mkdtemp(prefix="copies-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    rows = raw_rows(BATCHES[0])
    raw_df(spark, rows).coalesce(1).write.parquet(f"{root}/src/a")
    raw_df(spark, rows[:1]).coalesce(1).write.parquet(f"{root}/src/b")
    got = _run(spark, f"{root}/src", f"{root}/store", f"{root}/ck")
    assert got[("0005", "20:59")] == (138, 2)


def test_archive_lands_each_record_once(spark):
    root = tempfile.mkdtemp(prefix="archive-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    rows = raw_rows(BATCHES[0] + BATCHES[1])
    raw_df(spark, rows).coalesce(1).write.parquet(f"{root}/src/a")
    raw_df(spark, rows[:2]).coalesce(1).write.parquet(f"{root}/src/b")
    raw = archive_stream(spark, f"{root}/src/*", max_files_per_trigger=1)
    SI.start_archive(raw, f"{root}/archive", f"{root}/ck", {"availableNow": True}).awaitTermination()
    landed = SI.read_archive(spark, f"{root}/archive")
    assert landed.count() == len(rows)
    assert landed.select("topic", "topic_partition", "record_offset").distinct().count() == len(rows)
    batch = spark.read.parquet(f"{root}/src/b")
    SI.archive_batch(batch, 1, f"{root}/archive")
    assert SI.read_archive(spark, f"{root}/archive").count() == len(rows)


def test_a_table_of_part_files_streams_like_one_file(spark):
    root = tempfile.mkdtemp(prefix="parts-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    rows = raw_df(spark, raw_rows([r for b in BATCHES for r in b]))
    rows.repartition(3).write.parquet(f"{root}/many/sensor_messages.parquet")
    rows.coalesce(1).write.parquet(f"{root}/one/part")
    os.makedirs(f"{root}/single")
    part = next(f for f in os.listdir(f"{root}/one/part") if f.endswith(".parquet"))
    os.link(f"{root}/one/part/{part}", f"{root}/single/sensor_messages.parquet")
    many, single = (sorted(streams.stream_minute_buckets(spark, f"{root}/{d}").collect()) for d in ("many", "single"))
    assert many == single and len(many) == 3


def test_a_stale_reading_in_the_next_batch_is_dropped(spark):
    root = tempfile.mkdtemp(prefix="next-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    _write_batches(spark, f"{root}/src", [[("0005", 50, "2019-01-26 21:10:00")], [("0005", 30, "2019-01-26 20:59:00"), ("0005", 40, "2019-01-26 21:09:30")]])
    got = _run(spark, f"{root}/src", f"{root}/store", f"{root}/ck")
    assert got == {("0005", "21:10"): (50, 1), ("0005", "21:09"): (40, 1)}


def test_each_alert_is_stored_once(spark):
    root = tempfile.mkdtemp(prefix="alerts-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    schema = "monitor_id string, alert_ts timestamp, prev_avg_speed double, avg_speed double, active boolean"
    at = datetime.datetime(2019, 1, 26, 21, 0)
    alert, none = [("0005", at, 60.0, 20.0, True)], [("0005", at, None, None, False)]
    for batch_id, rows in enumerate([none, alert, alert, alert]):
        derived.write_alert_changes(spark.createDataFrame(rows, schema), batch_id, f"{root}/alerts")
    derived.write_alert_changes(spark.createDataFrame(alert, schema), 1, f"{root}/alerts")
    assert spark.read.parquet(f"{root}/alerts").count() == 1 == derived.read_alerts(spark, f"{root}/alerts").count()
    derived.write_alert_changes(spark.createDataFrame(none, schema), 4, f"{root}/alerts")
    assert derived.read_alerts(spark, f"{root}/alerts").count() == 0


def test_merged_hours_change_nothing_and_bound_the_files(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="merge-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    hours = [[("0005", 10 * h + i, f"2019-01-26 {8 + h:02}:{10 * i:02}:05") for i in range(6)] for h in range(4)]
    batches = [hour[i:i + 2] for hour in hours for i in (0, 2, 4)]
    monkeypatch.setattr(SI.write_bucket_batch, "__defaults__", (3,))
    _write_batches(spark, f"{root}/src", batches)
    assert _run(spark, f"{root}/src", f"{root}/store", f"{root}/ck") == _batch_result(spark, batches)
    before = sorted(SI.read_bucket_log(spark, f"{root}/store/bucket_log").collect())
    # Made-up rows in the folders of the merged hours: they must not be read any more.
    log = spark.read.parquet(f"{root}/store/bucket_log").where("bucket_hour < 11").selectExpr("* EXCEPT (speed_sum, batch_id)", "-1L AS speed_sum", "99L AS batch_id")
    assert log.count() >= 18
    log.select(*spark.read.parquet(f"{root}/store/bucket_log").columns).write.mode("append").partitionBy("bucket_day", "bucket_hour").parquet(f"{root}/store/bucket_log")
    assert sorted(SI.read_bucket_log(spark, f"{root}/store/bucket_log").collect()) == before
    plan = SI.read_bucket_log(spark, f"{root}/store/bucket_log")._jdf.queryExecution().executedPlan().toString()
    assert any("PartitionFilters" in line and "bucket_hour" in line.split("PartitionFilters")[1].split("]")[0] for line in plan.splitlines())


def test_a_rejected_record_is_quarantined_once(spark):
    root = tempfile.mkdtemp(prefix="rejects-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    good, bad = raw_rows(BATCHES[0])[:2]
    bad = (*bad[:4], "{broken", bad[5])  # corrupted on purpose, for the test
    raw_df(spark, [good, bad]).coalesce(1).write.parquet(f"{root}/src/a")
    raw_df(spark, [bad]).coalesce(1).write.parquet(f"{root}/src/b")
    _run(spark, f"{root}/src", f"{root}/store", f"{root}/ck")
    assert [r.reason for r in spark.read.parquet(f"{root}/store/quarantine").collect()] == ["not_json"]


def test_an_archive_read_in_parts_equals_the_batch_result(spark):
    """Readings trail by up to two hours; state and micro-batches stay bounded."""
    root = tempfile.mkdtemp(prefix="first-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    batches = [[("0005", 40 + h, f"2019-01-26 {8 + h:02}:30:05"), ("0006", 50, f"2019-01-26 {max(8, 6 + h):02}:45:05")] for h in range(5)]
    _write_batches(spark, f"{root}/src", batches)
    raw = archive_stream(spark, f"{root}/src/*", max_bytes_per_trigger=1)
    (query,) = SI.start_bucket_ingest(raw, f"{root}/store", f"{root}/ck", {"availableNow": True}, with_quarantine=False, delay="3 hours")
    query.awaitTermination()
    assert len([p for p in query.recentProgress if p["numInputRows"]]) == len(batches)
    found = {(r.monitor_id, r.bucket_ts.strftime("%H:%M")): (r.speed_sum, r.vehicle_count) for r in SI.read_bucket_log(spark, f"{root}/store/bucket_log").collect()}
    assert found == _batch_result(spark, batches)


def test_sliding_windows_remember_a_record_once(spark):
    root = tempfile.mkdtemp(prefix="windows-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    # The first file moves the watermark to 20:59:05, so 20:59:01 is late for the window that ends at 20:59:00 but not for the next two.
    batches = [[("0005", 80, "2019-01-26 21:00:05")], [("0005", 30, "2019-01-26 20:59:01"), ("0006", 50, "2019-01-26 20:58:44")]]
    _write_batches(spark, f"{root}/src", batches)
    raw = archive_stream(spark, f"{root}/src/*", max_files_per_trigger=1)
    query = SI.start_window_ingest(raw, root, f"{root}/ck", {"availableNow": True})
    query.awaitTermination()
    progress = [p for p in query.recentProgress if p.stateOperators]
    remembered = [op.numRowsUpdated for p in progress for op in p.stateOperators if op.operatorName == "dedupe"]
    assert remembered == [1, 1]
    rows = {(r.monitor_id, r.window_end.strftime("%H:%M:%S"), r.speed_sum) for r in SI.read_window_log(spark, f"{root}/window_log").collect()}
    assert rows == {("0005", "21:00:20", 80), ("0005", "20:59:20", 30)}
