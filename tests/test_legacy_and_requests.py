"""Old key-value store exchange and forecast request parsing."""

from jamcast import schemas
from jamcast.operators import legacy as LG
from jamcast.operators import requests as RQ

from .helpers import buckets_df, ts

# Made-up export rows: valid ones, each rejection reason, and a row exported twice.
EXPORT = [
    ("20190126_0005", "2100", "79_2"),
    ("20190126_0005", "2100", "79_2"),
    ("20190126_0006", "0905", "5670_30"),
    ("20190230_0005", "2100", "79_2"),
    ("2019012_0005", "2100", "79_2"),
    ("20190126_", "2100", "79_2"),
    ("20190126_0005", "905", "79_2"),
    ("20190126_0005", "2460", "79_2"),
    ("20190126_0007", "2101", "93_"),
    ("20190126_0007", "2102", "_2"),
    ("20190126_0007", "2103", "93_2.0"),
    ("20190126_0007", "2104", None),
    ("20190126_0007", "2105", "99999999999999999999_2"),
    ("20190126_0007", "2106", "0_0"),
    ("20190126_0007", "2107", "12_0"),
]


def test_unpack_and_rejects_partition_the_export(spark):
    export = spark.createDataFrame(EXPORT, schemas.LEGACY_BUCKETS)
    ok = {(r.monitor_id, r.bucket_ts, r.speed_sum, r.vehicle_count) for r in LG.unpack_legacy_buckets(export).collect()}
    assert ok == {("0005", ts("2019-01-26 21:00:00").replace(tzinfo=None), 79, 2),
                  ("0006", ts("2019-01-26 09:05:00").replace(tzinfo=None), 5670, 30)}
    rejects = {(r.hash_key, r.hash_field): r.reason for r in LG.legacy_bucket_rejects(export).collect()}
    assert rejects == {
        ("20190230_0005", "2100"): "bad_key", ("2019012_0005", "2100"): "bad_key", ("20190126_", "2100"): "bad_key",
        ("20190126_0005", "905"): "bad_field", ("20190126_0005", "2460"): "bad_field",
        ("20190126_0007", "2101"): "bad_value", ("20190126_0007", "2102"): "bad_value",
        ("20190126_0007", "2103"): "bad_value", ("20190126_0007", "2104"): "bad_value",
        ("20190126_0007", "2105"): "bad_value", ("20190126_0007", "2106"): "zero_count",
        ("20190126_0007", "2107"): "zero_count",
    }


def test_pack_then_unpack_round_trip(spark):
    b = buckets_df(spark, [("0005", "2019-01-26 20:57", 190, 2), ("0005", "2019-01-26 00:03", 7, 1), ("12345", "2019-01-01 23:59", 1, 1)])
    packed = LG.pack_speed_buckets(b)
    assert ("20190126_0005", "2057", "190_2") in {tuple(r) for r in packed.collect()}
    back = LG.unpack_legacy_buckets(packed)
    assert sorted(back.collect()) == sorted(b.collect())


def test_merge_prefers_messages_and_is_idempotent(spark):
    msgs = buckets_df(spark, [("0005", "2019-01-26 21:00", 80, 2)])
    old = buckets_df(spark, [("0005", "2019-01-26 21:00", 10, 1), ("0005", "2019-01-26 20:00", 30, 1)])
    merged = LG.merge_buckets(msgs, old)
    got = {r.bucket_ts.strftime("%H:%M"): (r.speed_sum, r.origin) for r in merged.collect()}
    assert got == {"21:00": (80, "messages"), "20:00": (30, "legacy")}
    twice = LG.merge_buckets(msgs, old.unionByName(old))
    assert sorted(twice.collect()) == sorted(merged.collect())


def test_request_times(spark):
    rows = [
        (1, "0005", "2019-1-26 21:00:00"), (2, "0005", "2019-01-26 21:00:30"), (3, "0005", "26/01/2019 21:00"),
        (4, "0005", "2019-01-26T21:00:00"), (5, "0005", ""), (6, None, "2019-01-26 21:00:00"), (7, "", None),
        (8, "0016", "2019-02-30 21:00:00"), (9, "0016", "2019-01-26 24:00:00"), (10, "0016", "2019-01-26 9:05:00"),
        (11, "0016", "2019-01-26 21:00:60"), (1, "0005", "2019-1-26 21:00:00"),
    ]
    req = spark.createDataFrame([(i, m, t, ts("2019-01-25 00:00:00")) for i, m, t in rows], schemas.FORECAST_REQUESTS)
    got = {r.request_id: (r.target_ts.strftime("%d %H:%M") if r.target_ts else None, r.reason)
           for r in RQ.parse_requests(req).collect()}
    assert got == {
        1: ("26 21:00", None), 2: ("26 21:00", None), 3: (None, "bad_time"), 4: (None, "bad_time"), 5: (None, "bad_time"),
        6: ("26 21:00", "no_monitor"), 7: (None, "no_monitor"), 8: (None, "bad_time"), 9: (None, "bad_time"),
        10: ("26 09:05", None), 11: (None, "bad_time"),
    }
    assert RQ.parse_requests(req).count() == 11
