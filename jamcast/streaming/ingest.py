"""Continuous ingest of the speed topic into the minute bucket table, and the raw archive."""

from __future__ import annotations

import datetime as dt
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jamcast.functions.messages import parsed_fields
from jamcast.functions.timekeys import utc_date
from jamcast.operators.decode import MESSAGE_KEY
from jamcast.sources import store

WATERMARK_DELAY = "60 seconds"
TRIGGER_INTERVAL = "5 seconds"
BUCKET_KEY = ["bucket_day", "monitor_id", "bucket_ts"]
# With several stateful steps Spark otherwise drops late rows by the watermark of the batch before.
ONE_WATERMARK = "spark.sql.streaming.statefulOperator.allowMultiple"
# Settings of a stream with state.  The state holds a key per message until the watermark
# passes it, so it lives on the executors' disks and only its changes are checkpointed.
STREAM_SETTINGS = {
    ONE_WATERMARK: "false",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the keys of the state would look up each key once more when it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # What the watermark has passed leaves the state with the next records, not in a micro-batch of its own.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
# Micro-batches between two merges of a log, and how far a bucket must lie behind the newest to be final.
MERGE_EVERY = 100
FINAL_AFTER = "10 MINUTES"


def decoded_stream(raw: DataFrame, with_rejects: bool = False) -> DataFrame:
    """Typed readings (and, if asked, rejected messages with reasons) of a raw-record stream."""
    parsed = parsed_fields(raw.select(*MESSAGE_KEY, "payload", "arrival_ts"))
    cols = [*MESSAGE_KEY, "monitor_id", "speed", F.coalesce("payload_event_ts", "arrival_ts").alias("event_ts"), "arrival_ts"]
    if with_rejects:
        return parsed.select(*cols, "payload", "reason")
    return parsed.where(F.col("reason").isNull()).select(*cols)


def _window_sums(raw: DataFrame, delay: str, size: str, slide: str | None = None) -> DataFrame:
    """Running (speed_sum, vehicle_count) per monitor and event-time window `w`.

    The watermark is the greatest event time of earlier micro-batches minus `delay`; a
    reading is left out of each window that ends at or before it.  Copies of a record (same
    message key, hence the same windows) are removed by a watermark-bounded dedup, so state
    never grows with the length of the stream.  A record is remembered once, until the last
    of its windows ends.
    """
    windows = F.window("event_ts", size, slide)
    is_last = F.col("event_ts") < F.col("last.start") + F.expr(f"INTERVAL {slide or size}")
    readings = decoded_stream(raw).withWatermark("event_ts", delay).withColumn("last", windows).where(is_last)
    # Spark tells late rows by the first event-time column, which has to be the last window.
    unique = readings.select("last", *MESSAGE_KEY, "monitor_id", "speed", "event_ts").dropDuplicates([*MESSAGE_KEY, "last"])
    return unique.select("monitor_id", "speed", windows.alias("w")).groupBy("monitor_id", "w").agg(F.sum("speed").cast("long").alias("speed_sum"), F.count(F.lit(1)).alias("vehicle_count"))


def bucket_stream(raw: DataFrame, bucket: str = "1 minute", delay: str = WATERMARK_DELAY) -> DataFrame:
    """Running buckets of each monitor, as rows of the bucket table."""
    return _window_sums(raw, delay, bucket).select(
        "monitor_id",
        F.col("w.start").alias("bucket_ts"),
        "speed_sum",
        "vehicle_count",
        utc_date(F.col("w.start")).alias("bucket_day"),
    )


def window_stream(raw: DataFrame, size: str = "20 seconds", slide: str = "10 seconds", delay: str = WATERMARK_DELAY) -> DataFrame:
    """Running sliding windows of each monitor, each under the minute in which it ends."""
    minute = F.date_trunc("minute", "w.end")
    return _window_sums(raw, delay, size, slide).select(
        "monitor_id", minute.alias("bucket_ts"), F.col("w.end").alias("window_end"), "speed_sum", "vehicle_count", utc_date(minute).alias("bucket_day")
    )


def write_bucket_batch(batch: DataFrame, batch_id: int, log_path: str, merge_every: int = MERGE_EVERY) -> None:
    """Append one micro-batch of updated buckets, tagged with its batch id (replays are harmless).

    Now and then the hours that the watermark has closed are merged (see merge_final_hours),
    so that readers never open more than the files of some hundred micro-batches.
    """
    rows = batch.withColumns({"bucket_hour": F.hour("bucket_ts"), "batch_id": F.lit(batch_id).cast("long")})
    store.append(rows, log_path, ["bucket_day", "bucket_hour"])
    if batch_id % merge_every == merge_every - 1:
        merge_final_hours(batch.sparkSession, log_path)


def _final_until(spark: SparkSession, log_path: str) -> dt.datetime | None:
    """Buckets before this hour are merged."""
    path = f"{log_path}_final_until"
    return spark.read.parquet(path).agg(F.max("until")).first()[0] if store.path_exists(spark, path) else None


def _from_hour(log: DataFrame, hour: dt.datetime | None) -> DataFrame:
    """The log from an hour on; only its folders are read."""
    if hour is None:
        return log
    day, start = F.lit(hour).cast("date"), F.hour(F.lit(hour))
    return log.where((F.col("bucket_day") > day) | (F.col("bucket_day") == day) & (F.col("bucket_hour") >= start))


def _last_states(log: DataFrame) -> DataFrame:
    """The row of each monitor and minute that holds: the latest window, if there are several, of the latest micro-batch."""
    values = [c for c in log.columns if c not in (*BUCKET_KEY, "bucket_hour", "batch_id")]
    order = [c for c in ("window_end", "batch_id") if c in log.columns]
    newest = F.max_by(F.struct(*values), F.struct(*order)).alias("newest")
    return log.groupBy(*BUCKET_KEY, "bucket_hour").agg(newest).select(*BUCKET_KEY, "bucket_hour", "newest.*")


def merge_final_hours(spark: SparkSession, log_path: str) -> None:
    """Store the last state of every bucket that can't change any more in `<log>_final`, one set of files per hour.

    Later micro-batches drop what lies behind the watermark, so hours well before the newest
    bucket are final.  Readers use the merged hours as soon as all of them are written.
    """
    merged = _final_until(spark, log_path)
    log = _from_hour(spark.read.parquet(log_path), merged)
    until = log.agg(F.date_trunc("hour", F.max("bucket_ts") - F.expr(f"INTERVAL {FINAL_AFTER}"))).first()[0]
    if until is None or merged is not None and until <= merged:
        return
    final = _last_states(log.where(F.col("bucket_ts") < F.lit(until)))
    store.overwrite_partitions(final.hint("rebalance", "bucket_day", "bucket_hour"), f"{log_path}_final", ["bucket_day", "bucket_hour"])
    store.append(spark.createDataFrame([(until,)], "until timestamp"), f"{log_path}_final_until")


def _read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The merged hours, and the last states of the open ones."""
    until = _final_until(spark, log_path)
    open_hours = _last_states(_from_hour(spark.read.parquet(log_path), until))
    if until is None:
        return open_hours
    final = spark.read.parquet(f"{log_path}_final").where(F.col("bucket_ts") < F.lit(until))
    return final.unionByName(open_hours)


def read_bucket_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The bucket table: for each (monitor_id, bucket_ts) the values of its latest micro-batch.

    The day is part of the key, so a filter on it reaches the day folders.
    """
    return _read_log(spark, log_path).select("monitor_id", "bucket_ts", "speed_sum", "vehicle_count", "bucket_day")


def write_rejects_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Store the rejected messages of a micro-batch that no earlier one brought."""
    land_once(batch.where(F.col("reason").isNotNull()).select(*MESSAGE_KEY, "payload", "arrival_ts", "reason"), batch_id, path)


def _start(sums: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict) -> StreamingQuery:
    conf = sums.sparkSession.conf
    before = {name: conf.get(name, None) for name in STREAM_SETTINGS}
    for name, value in STREAM_SETTINGS.items():
        conf.set(name, value)
    try:
        return sums.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(**trigger).start()
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)


def start_window_ingest(raw: DataFrame, store_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the sliding-window ingest into `<store>/window_log`."""
    return _start(window_stream(raw), lambda batch, i: write_bucket_batch(batch, i, f"{store_dir}/window_log"),
                  f"{checkpoint_dir}/windows", trigger or {"processingTime": TRIGGER_INTERVAL})


def read_window_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The last window of each monitor and minute, with the values of its latest micro-batch."""
    return _read_log(spark, log_path).select("monitor_id", "bucket_ts", "window_end", "speed_sum", "vehicle_count", "bucket_day")


def start_bucket_ingest(raw: DataFrame, store_dir: str, checkpoint_dir: str, trigger: dict | None = None,
                        on_batch: Callable[[DataFrame, int], None] | None = None,
                        with_quarantine: bool = True, delay: str = WATERMARK_DELAY) -> list[StreamingQuery]:
    """Start the ingest: buckets upserted into `<store>/bucket_log`, rejects into `<store>/quarantine`.

    A first run over an archive takes several micro-batches; with a delay as long as the
    latest readings trail, none of them is dropped.

    on_batch, if given, runs after each bucket micro-batch is stored (alerts, forecasts).
    """
    trig = trigger or {"processingTime": TRIGGER_INTERVAL}
    log_path = f"{store_dir}/bucket_log"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_bucket_batch(batch, batch_id, log_path)
        if on_batch is not None:
            on_batch(batch, batch_id)
        batch.unpersist()

    buckets = _start(bucket_stream(raw, delay=delay), handle, f"{checkpoint_dir}/buckets", trig)
    if not with_quarantine:
        return [buckets]
    rejects = (
        decoded_stream(raw, with_rejects=True).writeStream.foreachBatch(
            lambda b, i: write_rejects_batch(b, i, f"{store_dir}/quarantine")
        ).option("checkpointLocation", f"{checkpoint_dir}/quarantine").trigger(**trig).start()
    )
    return [buckets, rejects]


# ---------------------------------------------------------------- raw archive


def land_once(records: DataFrame, batch_id: int, path: str) -> None:
    """Store the records of one micro-batch exactly once, by day of arrival.

    Copies inside the batch collapse on the message key; records already stored by an
    earlier batch are removed with an anti-join that reads only the arrival days and
    offset ranges this batch touches.  The batch is written to its own
    (arrival_day, batch_id) partitions with dynamic overwrite, so replaying it rewrites
    the same rows instead of adding them.
    """
    spark = records.sparkSession
    rows = records.withColumn("arrival_day", utc_date(F.col("arrival_ts"))).dropDuplicates(MESSAGE_KEY).persist()
    days = [r["arrival_day"] for r in rows.select("arrival_day").distinct().collect()]
    if not days:
        rows.unpersist()
        return
    fresh = rows
    if store.path_exists(spark, path):
        ranges = rows.groupBy("topic", "topic_partition").agg(
            F.min("record_offset").alias("_lo"), F.max("record_offset").alias("_hi")
        )
        seen = (
            spark.read.parquet(path)
            .where(F.col("arrival_day").isin(days) & (F.col("batch_id") != batch_id))
            .select(*MESSAGE_KEY)
            .join(F.broadcast(ranges), ["topic", "topic_partition"])
            .where(F.col("record_offset").between(F.col("_lo"), F.col("_hi")))
            .select(*MESSAGE_KEY)
        )
        fresh = rows.join(seen, MESSAGE_KEY, "left_anti")
    store.overwrite_partitions(fresh.withColumn("batch_id", F.lit(batch_id).cast("long")), path, ["arrival_day", "batch_id"])
    rows.unpersist()


def archive_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Land one micro-batch of raw records."""
    land_once(batch.select(*MESSAGE_KEY, "record_key", "payload", "arrival_ts"), batch_id, path)


def start_archive(raw: DataFrame, archive_path: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    trig = trigger or {"processingTime": TRIGGER_INTERVAL}
    return (
        raw.writeStream.foreachBatch(lambda b, i: archive_batch(b, i, archive_path))
        .option("checkpointLocation", f"{checkpoint_dir}/archive").trigger(**trig).start()
    )


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    return spark.read.parquet(archive_path).select(
        *MESSAGE_KEY, "record_key", "payload", "arrival_ts", "arrival_day"
    )
