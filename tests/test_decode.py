"""Decoding and quarantine of raw speed messages."""

import datetime as dt

from pyspark.sql import functions as F

from jamcast import schemas
from jamcast.functions.messages import parsed_fields
from jamcast.operators import decode as D

from .helpers import ts

# Made-up payloads covering every validity rule, oldest unit format first.
CASES = [
    ('{"monitorId":"0015","speed":"035"}', "0015", 35, None),
    ('{"monitorId":"0005","speed":35,"lane":"2"}', "0005", 35, None),
    ('{"monitorId":"0005","speed":"000"}', "0005", 0, None),
    ('{"monitorId":"0005"}', None, None, "no_speed"),
    ('{"speed":"035"}', None, None, "no_monitor"),
    ('{"monitorId":"0005","speed":"35.5"}', None, None, "bad_speed"),
    ('{"monitorId":"0005","speed":35.5}', None, None, "bad_speed"),
    ('{"monitorId":"0005","speed":"-5"}', None, None, "negative_speed"),
    ('{"monitorId":"0005","speed":-5}', None, None, "negative_speed"),
    ("{bad", None, None, "not_json"),
    ("", None, None, "not_json"),
    (None, None, None, "not_json"),
    ("[1,2]", None, None, "not_json"),
    ('{"monitorId":"0005","speed": 35}{"a":1}', None, None, "not_json"),
    ('{"monitorId":"0005","speed": 35}}', None, None, "not_json"),
    ('{"monitorId":"0005","speed": 35},{"a":1}', None, None, "not_json"),
    ('{"monitorId":"0005","speed":"fast"}', None, None, "bad_speed"),
    ('{"monitorId":"0005","speed":"035 km/h"}', None, None, "bad_speed"),
    ('{"monitorId":"0005","speed":""}', None, None, "bad_speed"),
    ('{"monitorId":"0005","speed":null}', None, None, "no_speed"),
    ('{"monitorId":null,"speed":50}', None, None, "no_monitor"),
    ('{"monitorId":"","speed":50}', None, None, "no_monitor"),
    ('{"monitorid":"0006","speed":"057"}', None, None, "no_monitor"),
    ('{"monitorId":6,"speed":"057"}', None, None, "no_monitor"),
    ('{"monitorId":"0005","speed":"2147483648"}', None, None, "bad_speed"),
    ('{"monitorId":"0005","speed":2147483647}', "0005", 2147483647, None),
    ('{"monitorId":"0005","speed":999}', "0005", 999, None),
    ('{"monitorId":"0005","speed":"35\\n"}', None, None, "bad_speed"),
    ('{"monitorId":" 0005","speed":7}', " 0005", 7, None),
    ('{"monitorId":"0016","type":"heartbeat","uptime":4895179}', None, None, "no_speed"),
]


def _raw(spark, payloads, arrival="2019-01-26 21:00:00"):
    rows = [("t", 0, i, None, p, ts(arrival)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.RAW_MESSAGES)


def test_every_message_gets_one_outcome(spark):
    raw = _raw(spark, [c[0] for c in CASES])
    got = {r.record_offset: r for r in D.classified_messages(raw).collect()}
    assert len(got) == len(CASES)
    for i, (_, monitor, speed, reason) in enumerate(CASES):
        r = got[i]
        assert r.reason == reason, (CASES[i], r)
        if reason is None:
            assert (r.monitor_id, r.speed) == (monitor, speed), (CASES[i], r)


def test_readings_and_quarantine_partition_the_messages(spark):
    raw = _raw(spark, [c[0] for c in CASES])
    both = raw.unionByName(raw)  # every record archived twice
    n_valid = D.decode_readings(both).count()
    n_bad = D.quarantine_messages(both).count()
    assert n_valid + n_bad == len(CASES)
    assert n_valid == sum(1 for c in CASES if c[3] is None)


def test_event_time_comes_from_a_valid_payload_time_only(spark):
    payloads = [
        '{"monitorId":"0005","speed":7,"eventTime":"2019-01-26T20:59:05.123Z"}',
        '{"monitorId":"0005","speed":7,"eventTime":"2019-01-26T20:59:05Z"}',
        '{"monitorId":"0005","speed":7,"eventTime":"2019-01-26T20:59:05.123456Z"}',
        '{"monitorId":"0005","speed":7,"eventTime":"2019-01-26T20:59:05.1234567Z"}',
        '{"monitorId":"0005","speed":7,"eventTime":"2019-02-30T20:59:05Z"}',
        '{"monitorId":"0005","speed":7,"eventTime":"2019-01-26 20:59:05"}',
        '{"monitorId":"0005","speed":7,"eventTime":1548536345}',
    ]
    got = {r.record_offset: r.event_ts for r in D.decode_readings(_raw(spark, payloads)).collect()}
    arrival = dt.datetime(2019, 1, 26, 21, 0, 0)
    assert got[0] == dt.datetime(2019, 1, 26, 20, 59, 5, 123000)
    assert got[1] == dt.datetime(2019, 1, 26, 20, 59, 5)
    assert got[2] == dt.datetime(2019, 1, 26, 20, 59, 5, 123456)
    assert [got[i] for i in range(3, 7)] == [arrival] * 4


def test_payloads_repeated_at_other_offsets_stay_separate(spark):
    raw = _raw(spark, ['{"monitorId":"0005","speed":"050"}'] * 3)
    assert D.decode_readings(raw).count() == 3
    assert D.duplicate_delivery_report(raw).count() == 0
    copies = D.duplicate_delivery_report(raw.unionByName(raw.where("record_offset = 1"))).collect()
    assert [(r.record_offset, r.copies) for r in copies] == [(1, 2)]


def test_late_readings_against_running_maximum(spark):
    rows = [
        ("t", 0, 10, None, '{"monitorId":"0005","speed":1,"eventTime":"2019-01-26T21:00:00Z"}', ts("2019-01-26 21:00:00")),
        ("t", 0, 11, None, '{"monitorId":"0005","speed":1,"eventTime":"2019-01-26T20:59:30Z"}', ts("2019-01-26 21:00:01")),
        ("t", 0, 12, None, '{"monitorId":"0005","speed":1,"eventTime":"2019-01-26T20:58:59.5Z"}', ts("2019-01-26 21:00:02")),
        ("t", 1, 5, None, '{"monitorId":"0006","speed":1,"eventTime":"2019-01-26T10:00:00Z"}', ts("2019-01-26 21:00:03")),
    ]
    raw = spark.createDataFrame(rows, schemas.RAW_MESSAGES)
    late = D.late_reading_report(D.decode_readings(raw), 60, offsets_per_chunk=2).collect()
    assert [(r.record_offset, r.lateness_seconds) for r in late] == [(12, 60.5)]


def test_pattern_path_equals_json_path(spark):
    # Made-up messages in the units' exact shapes, and the same with spaces, which forces a JSON parse.
    exact = [
        '{"monitorId":"0015","speed":"035"}',
        '{"monitorId":"0006","speed":44,"lane":"1","eventTime":"2019-01-26T02:04:03.343Z"}',
        '{"eventTime":"2019-01-26T19:12:10.170Z","speed":0,"monitorId":"0014","lane":"3"}',
        '{"eventTime":"2019-13-26T19:12:10.170Z","speed":50,"monitorId":"0014","lane":"3"}',
        '{"monitorId":"0006","speed":999,"lane":"","eventTime":"2019-01-26T02:04:03Z"}',
    ]
    spaced = [p.replace(",", ", ").replace(":", ": ", 1) for p in exact]
    a = sorted((r.record_offset, r.monitor_id, r.speed, r.event_ts, r.reason)
               for r in D.classified_messages(_raw(spark, exact)).collect())
    b = sorted((r.record_offset, r.monitor_id, r.speed, r.event_ts, r.reason)
               for r in D.classified_messages(_raw(spark, spaced)).collect())
    assert a == b
    assert [x[4] for x in a] == [None] * 5
    assert a[3][3] == dt.datetime(2019, 1, 26, 21, 0)


def test_usual_messages_are_matched_once(spark):
    # Made-up payloads: the units' three shapes, and one that has to be parsed.
    payloads = [
        '{"monitorId":"0015","speed":"035"}',
        '{"monitorId":"0005","speed":35,"lane":"2","eventTime":"2019-01-26T20:59:05.123Z"}',
        '{"eventTime":"2019-01-26T20:59:05Z","speed":0,"monitorId":"0006","lane":""}',
        '{"monitorId":"0007","speed":7,"lane":"2","eventTime":"yesterday"}',
    ]
    parsed = parsed_fields(spark.createDataFrame([(p,) for p in payloads], "payload string"))
    rows = {r.monitor_id: (r.speed, r.at, r.reason) for r in parsed.withColumn("at", F.date_format("payload_event_ts", "HH:mm:ss.SSS")).collect()}
    assert rows == {"0015": (35, None, None), "0005": (35, "20:59:05.123", None), "0006": (0, "20:59:05.000", None), "0007": (7, None, None)}
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("eventTime") and plan.count("RLIKE(payload") + plan.count("regexp_extract(payload") <= 2
