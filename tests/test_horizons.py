"""Models for several horizons: what they may read, and how they do beside a constant guess."""

from collections import Counter

from pyspark.sql import functions as F

from jamcast.operators import features as FT
from jamcast.operators import horizons as HZ
from jamcast.operators import models as M
from jamcast.operators import neighbors as NB
from jamcast.plans import features, ingest, legacy, runs

from .helpers import buckets_df, links_df, ts


def test_features_end_with_the_horizon(spark):
    links = NB.neighbor_table(links_df(spark, {"0002": ["0001", "0002"]}))
    made = buckets_df(spark, [("0002", "2019-01-25 10:59", 11, 1), ("0002", "2019-01-26 08:30", 22, 1), ("0001", "2019-01-26 09:49", 33, 1), ("0002", "2019-01-26 09:50", 99, 1)])
    anchors = spark.createDataFrame([("0002", ts("2019-01-26 10:00:00"), h) for h in (1, 5, 15, 60, 240)], "monitor_id string, bucket_ts timestamp, horizon_minutes int")
    found = {r.horizon_minutes: r.features[:6] for r in HZ.with_horizon_features(anchors, made, links).collect()}
    assert found == {1: [60, 33, 22, 22, 11, 11], 5: [60, 33, 22, 22, 11, 11], 15: [60, 60, 22, 22, 11, 11], 60: [60, 60, 22, 22, 11, 11], 240: [60, 60, 60, 60, 11, 11]}


def test_rows_taken_at_every_horizon_have_the_same_features(spark):
    links = NB.neighbor_table(links_df(spark, {"0002": ["0001", "0002"]}))
    made = buckets_df(spark, [(m, f"2019-01-{d} {h:02}:{i:02}", 10 * h + i + d, 1) for m in ("0001", "0002") for d in (25, 26) for h in (8, 9, 21, 22) for i in (5, 25, 59)])
    labels = made.where("monitor_id = '0002'").select("monitor_id", "bucket_ts")
    single = labels.withColumn("horizon_minutes", F.explode(F.array(*map(F.lit, HZ.HORIZONS))))
    together, apart = (sorted(map(tuple, f.select("monitor_id", "bucket_ts", "horizon_minutes", "features").collect())) for f in (
        HZ.with_horizon_features(labels, made, links, HZ.HORIZONS), HZ.with_horizon_features(single, made, links)))
    assert together == apart and len(together) == labels.count() * len(HZ.HORIZONS)


def test_counts_and_baseline(spark, sf0001, tmp_path):
    found = runs.train_horizon_models(spark, sf0001, str(tmp_path)).collect()
    history = legacy.stored_history(spark, sf0001, str(tmp_path))
    split = M.train_test_split(FT.minute_labels(history, features.neighbors(spark, sf0001))).collect()
    expected = {}
    for monitor in {r.monitor_id for r in split}:
        train, test = ([r.speed_class for r in split if r.monitor_id == monitor and r.in_train == side] for side in (True, False))
        if train:
            guess = min(Counter(train).items(), key=lambda c: (-c[1], c[0]))[0]
            expected[monitor] = (len(train), len(test), test.count(guess) / len(test) if test else None)
    assert {(r.monitor_id, r.horizon_minutes): (r.n_train, r.n_test, r.baseline_accuracy) for r in found} == {
        (m, h): v for m, v in expected.items() for h in HZ.HORIZONS}
    stored = spark.read.parquet(f"{tmp_path}/horizon_models")
    assert stored.select("monitor_id", "horizon_minutes").distinct().count() == len(found) == stored.count()
    assert spark.read.parquet(f"{tmp_path}/horizon_evaluations").where(F.col("accuracy").between(0, 1) | F.col("accuracy").isNull()).count() == len(found)


def test_features_as_known_grow_with_what_has_arrived(spark):
    links = NB.neighbor_table(links_df(spark, {"0002": ["0001", "0002"]}))
    day = "2019-01-26"
    readings = spark.createDataFrame(
        [("0002", 40, ts(f"{day} 09:45:10"), ts(f"{day} 09:45:12")), ("0002", 80, ts(f"{day} 09:45:20"), ts(f"{day} 09:58:00")), ("0001", 10, ts(f"{day} 09:41:00"), ts(f"{day} 11:00:00"))],
        "monitor_id string, speed int, event_ts timestamp, arrival_ts timestamp")
    legacy = buckets_df(spark, [("0002", f"{day} 09:45", 900, 9), ("0001", f"{day} 09:41", 60, 2)])
    known = [ts(f"{day} {t}") for t in ("09:30:00", "09:50:00", "09:58:00", "12:00:00")]
    anchors = spark.createDataFrame([("0002", ts(f"{day} 10:00:00"), 1, k) for k in known], "monitor_id string, bucket_ts timestamp, horizon_minutes int, known_at timestamp")
    found = {r.known_at.timestamp(): r.features[:2] for r in HZ.with_features_as_known(anchors, HZ.arrivals(readings, legacy), links).collect()}
    # A message takes the place of the legacy minute, and counts for lookups from its arrival on.
    assert [found[k.timestamp()] for k in known] == [[60, 60], [40, 100 / 3], [60, 45], [60, 130 / 3]]


def test_answers_ahead(spark, sf0001, tmp_path):
    found = runs.answer_requests_ahead(spark, sf0001, str(tmp_path)).collect()
    assert len({(r.source, r.request_id) for r in found}) == len(found) > 0
    assert all((r.predicted_class is None) == (r.horizon_minutes is None) == (r.is_clear is None) for r in found)
    assert all(r.is_clear == (r.predicted_class >= 4) for r in found if r.predicted_class is not None)
    assert {r.horizon_minutes for r in found} > {1} and {r.reason for r in spark.read.parquet(f"{tmp_path}/rejected_ahead").collect()} <= {"no_monitor", "bad_time"}
    # Once everything has arrived, the features are those that the models were trained on.
    nb, history = features.neighbors(spark, sf0001), legacy.stored_history(spark, sf0001, str(tmp_path))
    anchors = FT.minute_labels(history, nb).sample(0.02, 1).select("monitor_id", "bucket_ts", F.explode(F.array(*map(F.lit, HZ.HORIZONS))).alias("horizon_minutes")).cache()
    arrived = HZ.arrivals(ingest.stored_readings(spark, f"{tmp_path}/messages"), legacy.unpack_legacy_buckets(spark, sf0001))
    late = HZ.with_features_as_known(anchors.withColumn("known_at", F.lit("2100-01-01").cast("timestamp")), arrived, nb)
    plain = {tuple(r[:3]): r.features for r in HZ.with_horizon_features(anchors, history, nb).select("monitor_id", "bucket_ts", "horizon_minutes", "features").collect()}
    assert {(r.monitor_id, r.bucket_ts, r.horizon_minutes): r.features for r in late.collect()} == plain and plain
