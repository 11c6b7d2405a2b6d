"""Feature layout, labels and the two plans that build vectors."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jamcast import schemas
from jamcast.operators import features as FT
from jamcast.operators import legacy as LG
from jamcast.operators import neighbors as NB

from .helpers import links_df, ts

# Made-up export of the old store around 21:00 for target 0005 and its neighbours.
EXPORT = [
    ("20190126_0003", "2057", "93_2"),
    ("20190126_0005", "2057", "190_2"),
    ("20190126_0004", "2058", "63_1"),
    ("20190126_0005", "2059", "70_2"),
    ("20190126_0007", "2059", "100_3"),
    ("20190126_0005", "2100", "79_2"),
]
LISTS = {"0005": ["0003", "0004", "0005", "0006", "0007"]}


def _buckets(spark, shift_hours=0):
    export = spark.createDataFrame(EXPORT, schemas.LEGACY_BUCKETS)
    b = LG.unpack_legacy_buckets(export)
    if shift_hours:
        b = b.withColumn("bucket_ts", F.timestamp_add("HOUR", F.lit(shift_hours), "bucket_ts")).withColumn(
            "bucket_day", F.to_date("bucket_ts")
        )
    return b


def _samples(spark, shift_hours=0):
    nb = NB.neighbor_table(links_df(spark, LISTS))
    rows = FT.history_samples(_buckets(spark, shift_hours), nb).collect()
    return {r.bucket_ts - dt.timedelta(hours=shift_hours): (list(r.features), r.speed_class) for r in rows}


EXPECTED_2100 = [46.5, 60, 95, 60, 60, 60, 63, 60, 60, 60, 60, 60, 35, 60, 100 / 3]


def test_vector_layout_and_label(spark):
    got = _samples(spark)
    feats, label = got[dt.datetime(2019, 1, 26, 21, 0)]
    assert label == 3
    assert feats == pytest.approx(EXPECTED_2100)
    assert got[dt.datetime(2019, 1, 26, 20, 57)] == ([60.0] * 15, 9)
    assert dt.datetime(2019, 1, 26, 20, 58) not in got


def test_lags_cross_midnight(spark):
    assert _samples(spark, shift_hours=3) == _samples(spark)


def test_training_window_and_request_vectors_agree(spark):
    nb = NB.neighbor_table(links_df(spark, LISTS))
    b = _buckets(spark)
    train = FT.training_samples(b, nb, "2019-01-26 21:00:00")
    assert sorted(r.bucket_ts.strftime("%H:%M") for r in train.collect()) == ["20:57", "20:59", "21:00"]
    anchors = spark.createDataFrame(
        [("0005", ts("2019-01-26 21:00:00")), ("0005", ts("2019-01-27 08:00:00"))], "owner_id string, anchor_ts timestamp"
    )
    from jamcast.operators.buckets import bucket_averages

    vec = {r.anchor_ts.strftime("%d %H:%M"): list(r.features)
           for r in FT.anchored_features(anchors, FT.target_layout(nb), bucket_averages(b)).collect()}
    assert vec["26 21:00"] == pytest.approx(EXPECTED_2100)
    assert vec["27 08:00"] == [60.0] * 15


def test_lag_slots_rebuild_the_vector(spark):
    nb = NB.neighbor_table(links_df(spark, LISTS))
    rows = FT.lag_slots(_buckets(spark), nb).where(F.col("bucket_ts") == ts("2019-01-26 21:00:00")).collect()
    assert len(rows) == 15
    rebuilt = [0.0] * 15
    for r in rows:
        rebuilt[(3 - r.lag_minutes) * 5 + r.pos] = 60.0 if r.avg_speed is None else r.avg_speed
    assert rebuilt == pytest.approx(EXPECTED_2100)


def test_neighbor_list_validation(spark):
    links = links_df(spark, {
        "0001": ["0001", "0002", "0003"],
        "0005": ["0007", "0006", "0005", "0004", "0003"],
        "0008": ["0006", None, "0008"],
        "0009": ["0009", "0010", "0009"],
        "0011": ["0009", "0010", "0012"],
        "0012": [],
    })
    issues = {r.target_id: r.reason for r in NB.neighbor_list_issues(links).collect()}
    assert issues == {"0008": "null_entry", "0009": "repeated_id", "0011": "missing_target", "0012": "missing_target"}
    table = NB.neighbor_table(links).where("target_id = '0005'").orderBy("pos").collect()
    assert [r.neighbor_id for r in table] == ["0007", "0006", "0005", "0004", "0003"]
    assert {r.n_neighbors for r in table} == {5}


def test_radius_table(spark):
    readings = spark.createDataFrame([("0001",), ("0005",), ("9998",), ("abcd",), ("0000",), ("05",)], "monitor_id string")
    got = {}
    for r in NB.radius_neighbor_table(readings).orderBy("target_id", "pos").collect():
        got.setdefault(r.target_id, []).append(r.neighbor_id)
    assert got == {
        "0001": ["0001", "0002", "0003"],
        "0005": ["0003", "0004", "0005", "0006", "0007"],
        "9998": ["9996", "9997", "9998", "9999", "10000"],
    }


def test_vectors_reach_back_over_hours_and_move_few_rows(spark):
    start = ts("2019-01-26 00:00:00")
    rows = [(m, start + dt.timedelta(minutes=i), float(i + v)) for v, m in ((0, "0001"), (1000, "0002")) for i in range(180) if i % 7]
    avgs = spark.createDataFrame(rows, "monitor_id string, bucket_ts timestamp, avg_speed double")
    layout = FT.target_layout(NB.neighbor_table(links_df(spark, {"0001": ["0002", "0001"]})), lags=70)
    owners = spark.createDataFrame([("0001",)], "owner_id string")
    vectors = FT.forward_features(avgs, layout, owners)
    known = {(m, t): v for m, t, v in rows}
    got = {r.anchor_ts.replace(tzinfo=dt.timezone.utc): r for r in vectors.collect()}
    assert set(got) == {t for m, t, _ in rows if m == "0001"}
    for t, r in got.items():
        seen = [known.get((m, t - dt.timedelta(minutes=k))) for k in range(70, 0, -1) for m in ("0002", "0001")]
        assert r.features == [60.0 if v is None else v for v in seen]
        assert r.observed_slots == sum(v is not None for v in seen)
    # Buckets travel by the hour, not once for every place in a vector.
    assert "timestampadd" not in str(vectors._jdf.queryExecution().optimizedPlan()).lower()
