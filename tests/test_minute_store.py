"""The minute store: what a run replaces, what it leaves alone, and how the table looked earlier."""

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from jamcast.operators import buckets as B
from jamcast.plans import forecasts, ingest
from jamcast.session import run_folder
from jamcast.sources import minutes, store

from .compare import assert_same
from .helpers import raw_df, ts


def _raw(spark, readings):
    """Raw records of made-up (monitor, speed, event time, arrival time); a speed of None makes a message that is corrupted on purpose."""
    rows = []
    for offset, (monitor, speed, event, arrival) in enumerate(readings):
        payload = f'{{"monitorId":"{monitor}","speed":{speed},"eventTime":"{event.replace(" ", "T")}.000Z"}}' if speed is not None else "{broken"
        rows.append(("road", 0, offset, None, payload, ts(arrival)))
    return raw_df(spark, rows)


def _buckets(spark, root):
    return sorted((r.monitor_id, r.bucket_ts.strftime("%d %H:%M"), r.speed_sum, r.vehicle_count)
                  for r in store.read_buckets(spark, f"{root}/speed_buckets").collect())


LATE = [("0005", 50, "2019-01-25 23:59:10", "2019-01-25 23:59:20"), ("0005", 30, "2019-01-25 23:59:40", "2019-01-26 00:10:00"),
        ("0006", 70, "2019-01-26 08:00:00", "2019-01-26 08:00:01")]


def test_a_day_without_readings_disappears(spark):
    root = run_folder(spark, "corrected-day")
    ingest.ingest_messages(_raw(spark, LATE[:1]), root)
    assert _buckets(spark, root) == [("0005", "25 23:59", 50, 1)]
    for _ in range(2):
        ingest.ingest_messages(_raw(spark, [("0005", None, *LATE[0][2:])]), root)
        assert _buckets(spark, root) == []
    ingest.ingest_messages(_raw(spark, LATE[:1]), root)
    assert _buckets(spark, root) == [("0005", "25 23:59", 50, 1)]


def test_a_run_reads_only_its_own_arrival_days(spark):
    root = run_folder(spark, "own-days")
    ingest.ingest_messages(_raw(spark, LATE[:1]), root)
    # Made-up change of a stored message of the 25th: a run for the 26th must not notice it.
    stored = spark.read.parquet(f"{root}/messages").withColumn("speed", F.lit(999))
    store.overwrite_partitions(spark.createDataFrame(stored.collect(), stored.schema), f"{root}/messages", ["arrival_day"])
    late = _raw(spark, LATE).where("record_offset > 0")
    for _ in range(2):
        ingest.ingest_messages(late, root)
        assert _buckets(spark, root) == [("0005", "25 23:59", 80, 2), ("0006", "26 08:00", 70, 1)]


def test_files_of_a_day_hold_ranges_of_monitors(spark):
    root = run_folder(spark, "ranges")
    readings = [(f"{m:04d}", 40, f"2019-01-26 08:{i:02d}:00", f"2019-01-26 08:{i:02d}:05") for m in range(200) for i in range(3)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ingest.ingest_messages(_raw(spark, readings), root)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ranges = []
    for file in store.read_buckets(spark, f"{root}/speed_buckets").inputFiles():
        monitors = [m for m in pq.read_table(file.removeprefix("file:"), columns=["monitor_id"])["monitor_id"].to_pylist() if m]
        assert monitors == sorted(monitors)
        ranges.append((monitors[0], monitors[-1]))
    ranges.sort()
    assert len(ranges) > 2 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_revisions_give_back_the_table_of_any_minute(spark, sf0001):
    root = run_folder(spark, "revisions")
    assert_same(ingest.bucket_revisions(spark, sf0001, root), sf0001, ingest.BUCKET_REVISIONS_SQL)
    before = sorted(minutes.read_revisions(spark, f"{root}/bucket_revisions").collect())
    assert sorted(ingest.bucket_revisions(spark, sf0001, root).collect()) == sorted(r[:-1] for r in before)
    for moment in (dt.datetime(2019, 1, 25, 7, 31), dt.datetime(2019, 1, 26, 18, 2)):
        known = ingest.readings(spark, sf0001).where(F.col("arrival_ts") < F.lit(moment))
        expected = Counter(map(tuple, B.speed_buckets(known).select("monitor_id", "bucket_ts", "speed_sum", "vehicle_count").collect()))
        found = minutes.read_revisions(spark, f"{root}/bucket_revisions", moment).select("monitor_id", "bucket_ts", "speed_sum", "vehicle_count")
        assert Counter(map(tuple, found.collect())) == expected and expected


@pytest.mark.parametrize("job", [forecasts.network_forecast, forecasts.request_features, forecasts.forecast_verification, forecasts.forecasts_now])
def test_other_minutes_never_reach_a_shuffle(spark, sf0001, job):
    """In the plan, the filter by minute stands between reading the messages and removing their copies."""
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString().splitlines()
    scans = [i for i, line in enumerate(plan) if "payload" in line and "Scan parquet" in line]
    assert scans
    for scan in scans:
        above = next(line for line in reversed(plan[:scan]) if "Exchange hash" in line or "LeftSemi" in line)
        assert "LeftSemi" in above
