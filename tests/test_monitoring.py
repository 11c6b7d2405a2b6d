"""Incidents, live answers and streamed windows on small made-up roads."""

import os
import tempfile

from jamcast import schemas
from jamcast.operators import buckets as B
from jamcast.operators import neighbors as NB
from jamcast.operators.decode import decode_readings
from jamcast.operators.incidents import congestion_incidents
from jamcast.sources.topic import archive_stream
from jamcast.streaming import answers
from jamcast.streaming import ingest as SI

from .helpers import buckets_df, links_df, raw_df, raw_rows, ts


def _incidents(spark, rows, lists):
    found = congestion_incidents(B.congestion_map(buckets_df(spark, rows)), NB.neighbor_table(links_df(spark, lists)))
    return sorted((r.start_ts.strftime("%d %H:%M"), r.first_monitor, r.end_ts.strftime("%d %H:%M"), r.monitors, r.monitor_minutes, r.vehicles, r.avg_speed)
                  for r in found.collect())


def test_congestion_spreads_along_lists_and_over_midnight(spark):
    rows = [
        ("0005", "2019-01-26 23:58", 20, 1), ("0005", "2019-01-26 23:59", 20, 1), ("0005", "2019-01-27 00:00", 40, 2),
        ("0006", "2019-01-27 00:01", 30, 1),  # one minute later on the list of 0005
        ("0007", "2019-01-27 00:01", 10, 1),  # on no list
        ("0006", "2019-01-27 00:03", 30, 1),  # two minutes after the last
        ("0005", "2019-01-27 00:02", 90, 1),  # clear
    ]
    assert _incidents(spark, rows, {"0005": ["0005", "0006"], "0007": ["0006"]}) == [
        ("26 23:58", "0005", "27 00:01", 2, 4, 5, 22.0),
        ("27 00:01", "0007", "27 00:01", 1, 1, 1, 10.0),
        ("27 00:03", "0006", "27 00:03", 1, 1, 1, 30.0),
    ]
    assert _incidents(spark, rows[-1:], {"0005": ["0005"]}) == []


def _model(run_id, trained_at, weight):
    """A model of 0005 that reads its own last minute: class 1 if weight * speed is positive, else class 0."""
    weights = [[weight]] + [[-9.0]] * 9
    return (run_id, "0005", f"v{run_id}", ts(trained_at), ["0005"], 1, 60, 60.0, 11, weights, [0.0] * 10, 5, 5, 0.9)


def test_live_requests_are_answered_from_what_was_known(spark):
    path = tempfile.mkdtemp(prefix="answers-", dir=spark.sparkContext.getCheckpointDir().replace("file:", "")) + "/answers"
    runs = [_model(1, "2019-01-26 20:00:00", 1.0), _model(2, "2019-01-26 21:00:00", -1.0)]
    readings = decode_readings(raw_df(spark, raw_rows([("0005", 50, "2019-01-26 20:59:05")])))
    requests = [
        (1, "0005", ts("2019-01-26 21:00:30"), ts("2019-01-26 20:59:30")),
        (2, "0005", ts("2019-01-26 21:00:00"), ts("2019-01-26 21:00:00")),
        (3, "0005", ts("2019-01-26 21:00:00"), ts("2019-01-26 19:00:00")),
        (4, "0005", None, ts("2019-01-26 21:00:00")),
        (5, None, ts("2019-01-26 21:00:00"), ts("2019-01-26 21:00:00")),
    ]
    first = spark.createDataFrame(requests[:1] * 2, schemas.LIVE_REQUESTS)
    models = spark.createDataFrame(runs[:1], schemas.MODEL_RUNS)
    answers.answer_batch(first, 0, readings, models, path)
    every = spark.createDataFrame(requests, schemas.LIVE_REQUESTS)
    for _ in range(2):  # a batch may be written twice
        answers.answer_batch(every, 1, readings, spark.createDataFrame(runs, schemas.MODEL_RUNS), path)
    got = sorted((r.request_id, r.model_version, r.predicted_class) for r in answers.read_answers(spark, path).collect())
    assert got == [(1, "v1", 1), (2, "v2", 0), (3, None, None), (4, "v2", None), (5, None, None)]


def test_streamed_windows_keep_the_last_of_each_minute_across_a_restart(spark):
    root = tempfile.mkdtemp(prefix="windows-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    batches = [[("0005", 40, "2019-01-26 20:59:35"), ("0005", 30, "2019-01-26 20:59:45")], [("0005", 10, "2019-01-26 20:59:55")],
               [("0005", 70, "2019-01-26 20:59:12")]]  # late, but within the delay
    offset = 0
    for i, batch in enumerate(batches):
        raw_df(spark, raw_rows(batch, first_offset=offset)).coalesce(1).write.parquet(os.path.join(root, "src", f"{i}"))
        offset += len(batch)
        raw = archive_stream(spark, f"{root}/src/*", max_files_per_trigger=1)
        SI.start_window_ingest(raw, root, f"{root}/ck", {"availableNow": True}).awaitTermination()
    got = {r.bucket_ts.strftime("%H:%M"): (r.speed_sum, r.vehicle_count, r.window_end.strftime("%H:%M:%S"))
           for r in SI.read_window_log(spark, f"{root}/window_log").collect()}
    assert got == {"20:59": (70, 2, "20:59:50"), "21:00": (10, 1, "21:00:10")}
