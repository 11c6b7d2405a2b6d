"""Tumbling buckets, sliding windows and the last-window-per-minute mode."""

from jamcast.operators import buckets as B
from jamcast.operators import decode as D

from .helpers import raw_df, raw_rows

# Made-up readings: one monitor through 20:59, another with a single vehicle.
READINGS = [
    ("0005", 80, "2019-01-26 20:59:05"),
    ("0005", 58, "2019-01-26 20:59:15"),
    ("0005", 40, "2019-01-26 20:59:35"),
    ("0005", 30, "2019-01-26 20:59:45"),
    ("0005", 10, "2019-01-26 20:59:55"),
    ("0006", 50, "2019-01-26 20:59:05"),
]


def _readings(spark):
    return D.decode_readings(raw_df(spark, raw_rows(READINGS)))


def test_sliding_windows(spark):
    w = B.sliding_windows(_readings(spark), 20, 10)
    got = {(r.monitor_id, r.window_end.strftime("%H:%M:%S")): (r.speed_sum, r.vehicle_count) for r in w.collect()}
    assert got == {
        ("0005", "20:59:10"): (80, 1), ("0005", "20:59:20"): (138, 2), ("0005", "20:59:30"): (58, 1),
        ("0005", "20:59:40"): (40, 1), ("0005", "20:59:50"): (70, 2), ("0005", "21:00:00"): (40, 2),
        ("0005", "21:00:10"): (10, 1), ("0006", "20:59:10"): (50, 1), ("0006", "20:59:20"): (50, 1),
    }
    assert sum(v[1] for v in got.values()) == 2 * len(READINGS)


def test_tumbling_and_last_window_modes_disagree_as_expected(spark):
    r = _readings(spark)
    tumbling = {(x.monitor_id, x.bucket_ts.strftime("%H:%M")): (x.speed_sum, x.vehicle_count)
                for x in B.speed_buckets(r, 60).collect()}
    assert tumbling == {("0005", "20:59"): (218, 5), ("0006", "20:59"): (50, 1)}
    last = {(x.monitor_id, x.bucket_ts.strftime("%H:%M")): (x.speed_sum, x.vehicle_count)
            for x in B.last_window_per_minute(B.sliding_windows(r, 20, 10)).collect()}
    assert last == {("0005", "20:59"): (70, 2), ("0005", "21:00"): (10, 1), ("0006", "20:59"): (50, 1)}
    verdicts = {(x.monitor_id, x.speed_class, x.is_clear) for x in B.congestion_map(B.speed_buckets(r, 60)).collect()}
    assert verdicts == {("0005", 4, True), ("0006", 5, True)}


def test_class_edges(spark):
    from pyspark.sql import functions as F

    from jamcast.functions.speed import is_clear, speed_class

    avgs = [0.0, 9.99, 10.0, 39.9, 40.0, 99.9, 100.0, 189.0, None]
    df = spark.createDataFrame([(a,) for a in avgs], "a double")
    got = [(r.c, r.k) for r in df.select(speed_class(F.col("a")).alias("c"), is_clear(speed_class(F.col("a"))).alias("k")).collect()]
    assert got == [(0, False), (0, False), (1, False), (3, False), (4, True), (9, True), (10, True), (10, True), (None, None)]


def test_episodes_and_gaps(spark):
    from .helpers import buckets_df

    b = buckets_df(spark, [
        ("0005", "2019-01-26 10:00", 30, 1), ("0005", "2019-01-26 10:01", 20, 1), ("0005", "2019-01-26 10:02", 90, 1),
        ("0005", "2019-01-26 10:03", 10, 1), ("0005", "2019-01-26 10:05", 10, 1), ("0005", "2019-01-26 10:30", 10, 3),
    ])
    eps = sorted((r.start_ts.strftime("%H:%M"), r.minutes, r.vehicles) for r in B.congestion_episodes(B.congestion_map(b)).collect())
    assert eps == [("10:00", 2, 2), ("10:03", 1, 1), ("10:05", 1, 1), ("10:30", 1, 3)]
    gaps = [(r.last_seen.strftime("%H:%M"), r.silent_minutes) for r in B.sensor_silence_gaps(b, 15).collect()]
    assert gaps == [("10:05", 24)]
    onsets = sorted(r.alert_ts.strftime("%H:%M") for r in B.congestion_onsets(B.congestion_map(b)).collect())
    assert onsets == ["10:03"]


def test_episodes_and_gaps_across_midnight(spark):
    from .helpers import buckets_df

    # Made-up buckets: a jam from 23:58 through 00:01 and a silence spanning midnight.
    b = buckets_df(spark, [
        ("0005", "2019-01-25 23:58", 10, 1), ("0005", "2019-01-25 23:59", 20, 2), ("0005", "2019-01-26 00:00", 30, 1),
        ("0005", "2019-01-26 00:01", 5, 1), ("0005", "2019-01-26 00:02", 90, 1),
        ("0006", "2019-01-25 23:50", 10, 1), ("0006", "2019-01-27 00:10", 10, 1),
        ("0007", "2019-01-25 23:59", 10, 1), ("0007", "2019-01-26 00:00", 10, 1), ("0007", "2019-01-26 23:59", 10, 1),
        ("0007", "2019-01-27 00:00", 10, 1),
    ])
    eps = sorted((r.monitor_id, r.start_ts.strftime("%d %H:%M"), r.end_ts.strftime("%d %H:%M"), r.minutes, r.vehicles)
                 for r in B.congestion_episodes(B.congestion_map(b)).collect())
    assert eps == [
        ("0005", "25 23:58", "26 00:01", 4, 5), ("0006", "25 23:50", "25 23:50", 1, 1), ("0006", "27 00:10", "27 00:10", 1, 1),
        ("0007", "25 23:59", "26 00:00", 2, 2), ("0007", "26 23:59", "27 00:00", 2, 2),
    ]
    gaps = sorted((r.monitor_id, r.last_seen.strftime("%d %H:%M"), r.silent_minutes) for r in B.sensor_silence_gaps(b, 15).collect())
    assert gaps == [("0006", "25 23:50", 1459), ("0007", "26 00:00", 1438)]
