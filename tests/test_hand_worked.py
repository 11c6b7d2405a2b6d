"""Reports on a few made-up rows whose results can be worked out by hand."""

import datetime as dt

import pytest

from jamcast import schemas
from jamcast.operators import buckets as B
from jamcast.operators import decode as D
from jamcast.operators import features as FT
from jamcast.operators import forecast as FC
from jamcast.operators import models as M
from jamcast.operators import neighbors as NB
from jamcast.operators import requests as RQ
from jamcast.streaming import answers

from .helpers import buckets_df, links_df, raw_df, raw_rows, ts


def rows(frame, *columns):
    return sorted(tuple(r[c] for c in columns) for r in frame.collect())


def model(run_id, monitor, chosen, trained_at, accuracy=0.9):
    """A model that always answers one class."""
    bias = [5.0 if c == chosen else 0.0 for c in range(1, 11)]
    return (run_id, monitor, f"v{run_id}", ts(trained_at), [monitor], 1, 60, 60.0, 11, [[0.0]] * 10, bias, 5, 5, accuracy)


def runs_df(spark, *models):
    return spark.createDataFrame(list(models), schemas.MODEL_RUNS)


def test_speed_against_history(spark):
    history = buckets_df(spark, [("a", "2019-01-20 08:10", 100, 2), ("a", "2019-01-21 08:20", 30, 1), ("a", "2019-01-21 09:00", 70, 1), ("a", "2019-01-22 08:59", 20, 1)])
    found = rows(B.speed_against_history(history), "hour_ts", "avg_speed", "earlier_days", "typical_speed", "speed_ratio")
    assert [(h.day, *r) for h, *r in found] == [(21, 30.0, 1, 50.0, 0.6), (22, 20.0, 2, pytest.approx(130 / 3), pytest.approx(60 / 130))]


def test_clock_skew_report(spark):
    raw = raw_rows([("a", 40, "2019-01-26 10:00:00"), ("a", 41, "2019-01-26 10:00:10"), ("a", 42, "2019-01-26 10:00:20")])
    arrival = [dt.timedelta(seconds=s) for s in (-2, 0, 90)]
    raw = [(*r[:5], r[5] + d) for r, d in zip(raw, arrival, strict=True)]
    found = D.clock_skew_report(D.decode_readings(raw_df(spark, raw), with_timed_flag=True))
    assert [tuple(r) for r in found.collect()] == [("a", 3, 1, 2.0, 90.0)]


def test_corridor_minute_speed(spark):
    links = NB.neighbor_table(links_df(spark, {"0002": ["0001", "0002", "0003"]}))
    found = FT.corridor_minute_speed(buckets_df(spark, [("0001", "2019-01-26 10:00", 90, 3), ("0003", "2019-01-26 10:00", 10, 1), ("0009", "2019-01-26 10:00", 9, 9)]), links)
    assert rows(found, "target_id", "reporting_monitors", "vehicles", "avg_speed") == [("0002", 2, 4, 25.0)]


def test_suggested_neighbors(spark):
    """0002 goes as 0001 did a minute before; 0003 does the opposite; 0004 never changes."""
    speeds = [20 + 10 * (i * i % 7) for i in range(41)]
    made = [(m, f"2019-01-26 10:{i:02}", v, 1) for i in range(40) for m, v in (
        ("0001", speeds[i]), ("0002", speeds[i - 1] if i else 50), ("0003", 100 - speeds[i]), ("0004", 50))]
    found = [r for r in NB.suggest_neighbor_lists(buckets_df(spark, made)).collect() if r.monitor_id == "0002"]
    by_place = {r.place: (r.neighbor_id, r.observations, round(r.correlation, 6)) for r in found}
    assert by_place == {1: ("0001", 39, 1.0), 2: ("0003", 39, -1.0)}


def test_pairs_are_added_up_over_midnight_and_block_borders(spark):
    """Each pair has one row however many minutes it shares, and the last minute of a day counts for the next."""
    day = 1440
    made = [(9, day - 1, 3.0), (9, day, 5.0), (9, 2 * day - 1, 1.0), (10, day, 2.0), (10, day + 1, 4.0), (10, 2 * day, -1.0), (25, day, 9.0)]
    found = NB.speeds_a_minute_apart(spark.createDataFrame(made, "number long, minute long, speed double"), 10)
    assert sorted(rows(found, "monitor", "near", "observations", "own", "neighbor", "products", "own_low", "neighbor_high")) == [
        (10, 9, 3, 5.0, 9.0, 3 * 2 + 5 * 4 - 1, -1.0, 5.0)]


def test_confusion_drift_and_verification(spark):
    runs = runs_df(spark, model(1, "a", 4, "2019-01-26 10:00:30", 0.5))
    buckets = buckets_df(spark, [("a", "2019-01-26 10:00", 45, 1), ("a", "2019-01-26 10:01", 42, 1), ("a", "2019-01-26 10:02", 75, 1), ("a", "2019-01-26 10:03", 5, 1)])
    scored = M.score_samples(buckets, runs)
    assert rows(M.model_confusion(scored), "speed_class", "predicted_class", "samples") == [(0, 4, 1), (4, 4, 2), (7, 4, 1)]
    drift = M.model_drift_report(M.latest_models(runs), scored)
    assert rows(drift, "new_minutes", "correct", "recent_accuracy", "needs_retraining") == [(3, 1, pytest.approx(1 / 3), True)]
    asked = spark.createDataFrame([("a", ts(f"2019-01-26 10:0{m}:00")) for m in (1, 2, 3, 9)], "monitor_id string, target_ts timestamp")
    checked = FC.forecast_verification(FC.predict(buckets, runs, asked), B.congestion_map(buckets))
    assert rows(checked, "forecasts", "class_hits", "verdict_hits", "accuracy") == [(3, 1, 2, pytest.approx(1 / 3))]


def test_request_latency_report(spark):
    links = NB.neighbor_table(links_df(spark, {"0002": ["0001", "0002", "0003"]}))
    readings = D.decode_readings(raw_df(spark, raw_rows([("0001", 50, "2019-01-26 10:00:05")])))
    asked = [("live", 1, "0002", "10:02:00", "10:01:00"), ("live", 2, "0002", "10:02:00", "10:00:00"), ("live", 3, "0002", "10:09:00", "10:08:30")]
    frame = spark.createDataFrame([(s, i, m, ts(f"2019-01-26 {t}"), ts(f"2019-01-26 {at}")) for s, i, m, t, at in asked],
                                  "source string, request_id long, monitor_id string, target_ts timestamp, submitted_at timestamp")
    found = RQ.request_latency_report(frame, links, readings)
    assert rows(found, "source", "requests", "min_lead_seconds", "median_lead_seconds", "max_lead_seconds", "answerable") == [("live", 3, 30.0, 60.0, 120.0, 1)]


def test_the_champion_is_right_most_often(spark):
    """Minutes before a training are no test for any of the monitor's models."""
    runs = runs_df(spark, model(1, "a", 4, "2019-01-26 08:00:00"), model(2, "a", 7, "2019-01-26 09:00:00"), model(3, "a", 9, "2019-01-26 09:00:00", 0.0))
    made = [("a", "2019-01-26 08:30", 75, 1), ("a", "2019-01-26 10:00", 45, 1), ("a", "2019-01-26 10:01", 41, 1), ("a", "2019-01-26 10:02", 71, 1)]
    found = M.champion_models(buckets_df(spark, made), runs)
    assert rows(found, "run_id", "minutes", "correct", "is_champion") == [(1, 3, 2, True), (2, 3, 1, False)]
    untested = M.champion_models(buckets_df(spark, made[:1]), runs)
    assert rows(untested, "run_id", "minutes", "accuracy", "is_champion") == [(1, 0, None, False), (2, 0, None, True)]


def test_replay_knows_only_what_had_arrived(spark):
    readings = D.decode_readings(raw_df(spark, raw_rows([("a", 45, "2019-01-26 10:00:05"), ("a", 15, "2019-01-26 10:01:05"), ("a", 48, "2019-01-26 10:02:05")])))
    runs = runs_df(spark, model(1, "a", 4, "2019-01-26 10:00:30"))
    found = answers.replay_forecasts(B.congestion_map(B.speed_buckets(readings)), readings, runs)
    assert rows(found, "minutes", "forecasts", "class_hits", "missed_jams", "false_alarms", "accuracy") == [(3, 2, 1, 1, 0, 0.5)]


def test_silent_minutes_follow_the_neighbours(spark):
    """0002 is twice as fast as its neighbour; the error code 999 is no speed."""
    made = [("0001", 30, "2019-01-26 10:00:05"), ("0002", 60, "2019-01-26 10:00:05"), ("0001", 20, "2019-01-26 10:05:05"), ("0001", 999, "2019-01-26 10:06:05"),
            ("0002", 70, "2019-01-26 10:17:05")]
    links = NB.neighbor_table(links_df(spark, {"0002": ["0001", "0002", "0003"]}))
    found = rows(FT.estimate_silent_minutes(D.decode_readings(raw_df(spark, raw_rows(made))), links), "bucket_ts", "neighbors", "estimated_speed")
    assert [(t.minute, n, v) for t, n, v in found] == [(m, int(m == 5), 40.0 if m == 5 else None) for m in range(1, 17)]
