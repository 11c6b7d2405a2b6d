"""Streaming jobs run to completion over the archived topic (one availableNow run).

Each job keeps its checkpoint and output under a fresh folder below spark.checkpoint.dir
(or under `store_dir` when given) and returns the stored result as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcast import schemas
from jamcast.functions.messages import encode_legacy_payload
from jamcast.functions.timekeys import utc_date
from jamcast.operators import models as M
from jamcast.operators.buckets import congestion_map
from jamcast.plans.forecasts import NEXT_MINUTE_FORECAST_SQL
from jamcast.plans.ingest import (
    BACKFILL_MINUTE_BUCKETS_SQL, MINUTE_BUCKETS_CTE, READINGS_CTE, REFERENCE_WINDOW_BUCKETS_SQL, ingest_messages, readings, stored_buckets,
    stored_readings,
)
from jamcast.plans.models import REGISTRY_CTE
from jamcast.session import run_folder
from jamcast.sources import minutes, store
from jamcast.sources.tables import model_runs, sensor_messages
from jamcast.sources.topic import archive_stream, table_stream
from jamcast.streaming import answers, derived
from jamcast.streaming import ingest as SI

ONCE = {"availableNow": True}


def _await(queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def stream_minute_buckets(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    root = store_dir or run_folder(spark, "stream-buckets")
    _await(SI.start_bucket_ingest(table_stream(spark, data_dir), root, f"{root}/_checkpoints", ONCE))
    return SI.read_bucket_log(spark, f"{root}/bucket_log")


def stream_reference_windows(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Sliding windows from the live topic; the last one of each minute is the minute's bucket."""
    root = store_dir or run_folder(spark, "stream-windows")
    _await([SI.start_window_ingest(table_stream(spark, data_dir), root, f"{root}/_checkpoints", ONCE)])
    return SI.read_window_log(spark, f"{root}/window_log")


def archive_raw_messages(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    root = store_dir or run_folder(spark, "archive")
    _await([SI.start_archive(table_stream(spark, data_dir), f"{root}/archive", f"{root}/_checkpoints", ONCE)])
    return SI.read_archive(spark, f"{root}/archive")


def congestion_onset_alerts(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    root = store_dir or run_folder(spark, "alerts")
    log_path, alerts_path = f"{root}/bucket_log", f"{root}/alerts"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = derived.alerts_for_batch(batch, SI.read_bucket_log(spark, log_path))
        if rows is not None:
            derived.write_alert_changes(rows, batch_id, alerts_path)

    _await(SI.start_bucket_ingest(table_stream(spark, data_dir), root, f"{root}/_checkpoints", ONCE, on_batch, False))
    return derived.read_alerts(spark, alerts_path)


def stream_next_minute_forecast(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    root = store_dir or run_folder(spark, "stream-forecast")
    log_path, out_path = f"{root}/bucket_log", f"{root}/forecasts"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Read anew, so a model registered while the stream runs is used from the next batch on.
        runs = model_runs(spark, data_dir)
        registry = M.registered_runs(runs)
        max_lags = registry.agg(F.max("lags")).first()[0] or 1
        rows = derived.forecasts_for_batch(batch, SI.read_bucket_log(spark, log_path), runs, registry, max_lags)
        if rows is not None:
            # A batch that is written again replaces its forecasts, whatever model made them.
            store.overwrite_partitions(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), out_path, ["batch_id"])

    _await(SI.start_bucket_ingest(table_stream(spark, data_dir), root, f"{root}/_checkpoints", ONCE, on_batch, False))
    return derived.read_stream_forecasts(spark, out_path)


def answer_live_requests(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Each live request answered once, from the models and readings known when it was submitted.

    Readings come from the minute store in store_dir, which an ingest keeps up to date; the
    archived topic is only ingested here when the store is still empty.
    """
    root = store_dir or run_folder(spark, "answers")
    schema, path = schemas.LIVE_REQUESTS, f"{root}/answers"
    if not store.path_exists(spark, f"{root}/minute_parts"):
        ingest_messages(sensor_messages(spark, data_dir), root)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # All tables are read anew, so a model registered while the stream runs is used from then on.
        days = minutes.days_of(batch, utc_date(F.col("submitted_at")))
        arrived = stored_readings(spark, f"{root}/messages").where(F.col("arrival_day").isin(days))
        parts = minutes.read_parts(spark, f"{root}/minute_parts").where("vehicle_count > 0")
        answers.answer_batch(batch, batch_id, arrived, model_runs(spark, data_dir), path, parts)

    requests = archive_stream(spark, f"{data_dir}/live_requests.parque[t]", schema=schema)
    _await([requests.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{root}/_checkpoints/answers").trigger(**ONCE).start()])
    return answers.read_answers(spark, path)


def replay_live_forecasts(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """How the running forecaster would have done over the whole history, from the minute store."""
    root = store_dir or run_folder(spark, "replay")
    cmap = congestion_map(stored_buckets(spark, data_dir, root))
    parts = minutes.read_parts(spark, f"{root}/minute_parts").where("vehicle_count > 0")
    return answers.replay_forecasts(cmap, stored_readings(spark, f"{root}/messages"), model_runs(spark, data_dir), parts)


def publish(readings_df: DataFrame) -> DataFrame:
    """(source_topic, source_partition, source_offset, payload, event_ts) in the older units' message format."""
    return readings_df.select(
        F.col("topic").alias("source_topic"),
        F.col("topic_partition").alias("source_partition"),
        F.col("record_offset").alias("source_offset"),
        encode_legacy_payload(F.col("monitor_id"), F.col("speed")).alias("payload"),
        "event_ts",
    )


def write_messages(messages: DataFrame, text_dir: str | None = None, kafka_servers: str | None = None,
                   topic: str | None = None) -> None:
    """Publish unkeyed payloads to a Kafka topic, or as text lines to a folder."""
    if kafka_servers:
        messages.select(F.col("payload").alias("value")).write.format("kafka").option(
            "kafka.bootstrap.servers", kafka_servers
        ).option("topic", topic).save()
    else:
        messages.select("payload").write.mode("overwrite").text(text_dir)


def publish_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Re-encode valid readings as old-format messages and write them as a text folder."""
    out = publish(readings(spark, data_dir))
    write_messages(out, text_dir=f"{out_dir or run_folder(spark, 'publish')}/messages")
    return out


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Read in one micro-batch, the streamed bucket table equals the batch one.
STREAM_MINUTE_BUCKETS_SQL = BACKFILL_MINUTE_BUCKETS_SQL

STREAM_REFERENCE_WINDOWS_SQL = REFERENCE_WINDOW_BUCKETS_SQL

ARCHIVE_RAW_MESSAGES_SQL = r"""
SELECT DISTINCT topic, topic_partition, record_offset, record_key, payload, arrival_ts,
  CAST(timezone('UTC', arrival_ts) AS DATE) AS arrival_day
FROM sensor_messages"""

PUBLISH_READINGS_SQL = "WITH" + READINGS_CTE + r"""
SELECT topic AS source_topic, topic_partition AS source_partition, record_offset AS source_offset,
  '{"monitorId":' || to_json(monitor_id) || ',"speed":"' || printf('%03d', speed) || '"}' AS payload,
  timezone('UTC', event_utc) AS event_ts
FROM readings"""

# Read in one micro-batch, the streamed forecasts equal the batch forecasts of every touched minute.
STREAM_NEXT_MINUTE_FORECAST_SQL = NEXT_MINUTE_FORECAST_SQL

CONGESTION_ONSET_ALERTS_SQL = "WITH" + MINUTE_BUCKETS_CTE + r"""
SELECT a.monitor_id, timezone('UTC', a.bucket_utc) AS alert_ts, b.avg_speed AS prev_avg_speed, a.avg_speed
FROM cmap a JOIN cmap b ON b.monitor_id = a.monitor_id AND b.bucket_utc = a.bucket_utc - INTERVAL 1 MINUTE
WHERE b.speed_class >= 4 AND a.speed_class < 4"""

# Answers to the requests in `live` (request_id, monitor_id, target_utc, submitted_at): `known` with the models, `scored` with the classes.
LIVE_ANSWERS_CTE = r""",
known AS (
  SELECT l.*, r.model_version, r.neighbor_ids, r.lags, r.default_speed, r.weights, r.intercepts, r.issue
  FROM live l LEFT JOIN runs_checked r ON r.monitor_id = l.monitor_id AND r.accepted AND r.trained_at <= l.submitted_at
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY r.trained_at DESC NULLS LAST, r.run_id DESC) = 1
),
places AS (
  SELECT request_id, target_utc, timezone('UTC', submitted_at) AS sent_utc, default_speed, lags, len(neighbor_ids) AS n,
    unnest(neighbor_ids) AS neighbor_id, unnest(range(len(neighbor_ids))) AS pos
  FROM known WHERE issue IS NULL AND model_version IS NOT NULL AND target_utc IS NOT NULL
),
slots AS (SELECT *, unnest(range(1, lags + 1)) AS k FROM places),
filled AS (
  SELECT s.request_id, (s.lags - s.k) * s.n + s.pos AS slot, coalesce(sum(r.speed) / count(r.speed), any_value(s.default_speed)) AS v
  FROM slots s LEFT JOIN readings r ON r.monitor_id = s.neighbor_id AND r.arrival_utc <= s.sent_utc
    AND date_trunc('minute', r.event_utc) = s.target_utc - INTERVAL (s.k) MINUTE
  GROUP BY ALL
),
vectors AS (SELECT request_id, list(v ORDER BY slot) AS x FROM filled GROUP BY request_id),
margins AS (
  SELECT request_id,
    list_concat([0.0], list_transform(range(1, 11), lambda c: list_inner_product(k.weights[c], v.x) + k.intercepts[c])) AS m
  FROM vectors v JOIN known k USING (request_id)
),
scored AS (
  SELECT request_id, CAST(list_position(list_transform(m, lambda z: z >= list_max(m) - 1e-9), true) - 1 AS INTEGER) AS predicted_class
  FROM margins
)"""

ANSWER_LIVE_REQUESTS_SQL = "WITH" + READINGS_CTE + REGISTRY_CTE + r""",
live AS (
  SELECT DISTINCT request_id, monitor_id, date_trunc('minute', timezone('UTC', target_ts)) AS target_utc, submitted_at
  FROM live_requests
)""" + LIVE_ANSWERS_CTE + r"""
SELECT request_id, monitor_id, timezone('UTC', target_utc) AS target_ts, model_version, predicted_class, predicted_class >= 4 AS is_clear
FROM known LEFT JOIN scored USING (request_id)"""

REPLAY_LIVE_FORECASTS_SQL = "WITH" + MINUTE_BUCKETS_CTE + REGISTRY_CTE + r""",
live AS (
  SELECT row_number() OVER () AS request_id, monitor_id, bucket_utc AS target_utc, timezone('UTC', bucket_utc) AS submitted_at, speed_class AS observed
  FROM cmap
)""" + LIVE_ANSWERS_CTE + r"""
SELECT monitor_id, CAST(target_utc AS DATE) AS forecast_day, count(*) AS minutes, count(predicted_class) AS forecasts,
  count(*) FILTER (WHERE predicted_class = observed) AS class_hits,
  count(*) FILTER (WHERE predicted_class >= 4 AND observed < 4) AS missed_jams,
  count(*) FILTER (WHERE predicted_class < 4 AND observed >= 4) AS false_alarms,
  count(*) FILTER (WHERE predicted_class = observed) / nullif(count(predicted_class), 0) AS accuracy
FROM known LEFT JOIN scored USING (request_id) GROUP BY ALL"""
