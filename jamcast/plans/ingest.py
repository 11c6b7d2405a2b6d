"""Ingest and message-audit jobs over the archived speed topic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcast.functions.messages import VALID
from jamcast.functions.timekeys import utc_date
from jamcast.operators import buckets as B
from jamcast.operators import decode as D
from jamcast.operators.features import at_minutes
from jamcast.session import run_folder
from jamcast.sources import minutes, store
from jamcast.sources.tables import sensor_messages


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings of the archived topic (one row per distinct message)."""
    return D.decode_readings(sensor_messages(spark, data_dir))


def minute_buckets(spark: SparkSession, data_dir: str, store_dir: str | None = None, only: DataFrame | None = None) -> DataFrame:
    """Per-monitor, per-minute buckets, all or those of some minutes (see features.needed_minutes).

    They are read from the store if an ingest has filled it, else computed from the archived topic.
    """
    path = f"{store_dir}/speed_buckets"
    if store_dir and store.path_exists(spark, path):
        stored = store.read_buckets(spark, path)
        return stored if only is None else at_minutes(stored, "bucket_ts", only)
    known = readings(spark, data_dir)
    # Spark moves this filter below the removal of copies, so other minutes are never shuffled.
    return B.speed_buckets(known if only is None else at_minutes(known, "event_ts", only), 60)


def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings(spark, data_dir)


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.quarantine_messages(sensor_messages(spark, data_dir))


def message_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.message_quality_daily(sensor_messages(spark, data_dir))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.duplicate_delivery_report(sensor_messages(spark, data_dir))


def late_reading_report(spark: SparkSession, data_dir: str, delay_seconds: int = 60) -> DataFrame:
    return D.late_reading_report(readings(spark, data_dir), delay_seconds)


def clock_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.clock_skew_report(D.decode_readings(sensor_messages(spark, data_dir), with_timed_flag=True))


def ingest_messages(raw: DataFrame, store_dir: str) -> dict[str, str]:
    """Batch ingest into a store folder: one parse and one dedup shuffle for all outputs.

    1. Every distinct message is classified once and written to `messages` partitioned by
       arrival_day; rejected messages keep their payload (the quarantine), valid ones keep
       only the typed fields.
    2. What the run's arrival days add to each minute replaces what they added before, in
       `minute_parts`; messages of other days are not read.
    3. The buckets of the days this touches are added up anew in `speed_buckets`.
    Re-running an arrival day replaces all its messages, whatever their outcome was before,
    and never adds to them.  A bucket that loses its last reading goes.
    """
    _ingest(raw, store_dir)
    return {"messages": f"{store_dir}/messages", "speed_buckets": f"{store_dir}/speed_buckets", "minute_parts": f"{store_dir}/minute_parts"}


def _ingest(raw: DataFrame, store_dir: str) -> list[dt.date]:
    """Ingest and return the bucket days that changed."""
    classified = D.classified_messages(raw, keep_payload="rejects")
    staged = classified.select(
        *D.MESSAGE_KEY,
        "monitor_id",
        "speed",
        "event_ts",
        "arrival_ts",
        "timed",
        "payload",
        utc_date(F.col("arrival_ts")).alias("arrival_day"),
        F.coalesce(F.col("reason"), F.lit(VALID)).alias("outcome"),
    )
    spark, parts_path = raw.sparkSession, f"{store_dir}/minute_parts"
    arrival_days = minutes.write_days(staged, f"{store_dir}/messages", ["arrival_day"], "arrival_day")
    arrived = stored_readings(spark, f"{store_dir}/messages").where(F.col("arrival_day").isin(arrival_days))
    touched = minutes.replace_parts(arrived, arrival_days, parts_path)
    minutes.replace_buckets(minutes.read_parts(spark, parts_path), touched, f"{store_dir}/speed_buckets")
    return touched


def stored_readings(spark: SparkSession, messages_path: str) -> DataFrame:
    """Valid readings of the stored messages, typed and without copies."""
    return spark.read.parquet(messages_path).where(F.col("outcome") == VALID).drop("outcome", "payload")


def bucket_revisions(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Every state the stored minutes went through as readings arrived.

    The revisions of the days that this run's messages touch are stored anew; a re-run changes nothing.
    """
    root = store_dir or run_folder(spark, "revisions")
    touched = _ingest(sensor_messages(spark, data_dir), root)
    minutes.replace_revisions(minutes.read_parts(spark, f"{root}/minute_parts"), touched, f"{root}/bucket_revisions")
    return minutes.read_revisions(spark, f"{root}/bucket_revisions").drop("bucket_day")


def read_quarantine(spark: SparkSession, messages_path: str) -> DataFrame:
    return (
        spark.read.parquet(messages_path)
        .where(F.col("outcome") != VALID)
        .select(*D.MESSAGE_KEY, "payload", "arrival_ts", F.col("outcome").alias("reason"))
    )


def backfill_minute_buckets(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Ingest the archived topic into the day-partitioned bucket table and read it back."""
    root = store_dir or run_folder(spark, "backfill")
    paths = ingest_messages(sensor_messages(spark, data_dir), root)
    return store.read_buckets(spark, paths["speed_buckets"])


def stored_buckets(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The bucket table kept in store_dir; the archived topic is ingested first if it isn't there yet."""
    path = f"{store_dir}/speed_buckets"
    return store.read_buckets(spark, path) if store_dir and store.path_exists(spark, path) else backfill_minute_buckets(spark, data_dir, store_dir)


def hourly_speed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.hourly_speed_summary(readings(spark, data_dir))


def minute_congestion_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.congestion_map(minute_buckets(spark, data_dir)).select(
        "monitor_id", "bucket_ts", "vehicle_count", "avg_speed", "speed_class", "is_clear"
    )


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.congestion_episodes(B.congestion_map(minute_buckets(spark, data_dir)))


def sensor_silence_gaps(spark: SparkSession, data_dir: str, min_gap_minutes: int = 15) -> DataFrame:
    return B.sensor_silence_gaps(minute_buckets(spark, data_dir), min_gap_minutes)


def congestion_share_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.congestion_share_by_hour(B.congestion_map(minute_buckets(spark, data_dir)))


def sliding_window_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.sliding_windows(readings(spark, data_dir), 20, 10)


def reference_window_buckets(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Last non-empty 20 s / 10 s window ending in each minute, per monitor.

    Upserted into a bucket table partitioned by day and read back; a re-run replaces its own minutes.
    """
    path = f"{store_dir or run_folder(spark, 'window-buckets')}/window_buckets"
    buckets = B.last_window_per_minute(B.sliding_windows(readings(spark, data_dir), 20, 10))
    store.upsert(buckets, path, ["bucket_day"])
    return store.read_upserted(spark, path, ["bucket_day", "monitor_id", "bucket_ts"]).select(
        "monitor_id", "bucket_ts", "window_end", "speed_sum", "vehicle_count", "bucket_day"
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what the jobs above return, over the input tables registered
# as views under their own names.  Times are handled as naive UTC and returned as
# TIMESTAMPTZ, so the result does not depend on the DuckDB session time zone.

# Every distinct message with its outcome; valid rows carry monitor_id, speed and event time.
CLASSIFIED_MESSAGES_CTE = r"""
msg AS (
  SELECT DISTINCT topic, topic_partition, record_offset, payload, arrival_ts FROM sensor_messages
),
parsed AS (
  SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
  FROM msg
),
fields AS (
  SELECT *,
    json_type(doc, '$.monitorId') AS m_type, json_extract_string(doc, '$.monitorId') AS m_text,
    json_type(doc, '$.speed') AS s_type, json_extract_string(doc, '$.speed') AS s_text,
    CASE WHEN json_type(doc, '$.eventTime') = 'VARCHAR' THEN json_extract_string(doc, '$.eventTime') END AS t_text
  FROM parsed
),
typed AS (
  SELECT *,
    CASE WHEN s_type IN ('UBIGINT', 'BIGINT', 'VARCHAR') AND regexp_full_match(s_text, '-?[0-9]+') THEN s_text END AS int_text
  FROM fields
),
digits AS (
  SELECT *, ltrim(ltrim(int_text, '-'), '0') AS mag, (int_text LIKE '-%' AND ltrim(ltrim(int_text, '-'), '0') <> '') AS neg
  FROM typed
),
classified AS (
  SELECT topic, topic_partition, record_offset, payload, arrival_ts,
    CASE
      WHEN doc IS NULL THEN 'not_json'
      WHEN m_type IS DISTINCT FROM 'VARCHAR' OR m_text = '' THEN 'no_monitor'
      WHEN s_type IS NULL OR s_type = 'NULL' THEN 'no_speed'
      WHEN int_text IS NULL OR length(mag) > 18 OR (NOT neg AND mag <> '' AND TRY_CAST(mag AS BIGINT) > 2147483647) THEN 'bad_speed'
      WHEN neg THEN 'negative_speed'
    END AS reason,
    m_text AS monitor_id,
    CAST(CASE WHEN mag = '' THEN 0 ELSE TRY_CAST(mag AS BIGINT) END AS INTEGER) AS speed_value,
    CASE WHEN regexp_full_match(t_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z')
      THEN try_strptime(left(t_text, 19), '%Y-%m-%dT%H:%M:%S')
           + to_microseconds(CAST(rpad(regexp_extract(t_text, '\.([0-9]+)Z', 1), 6, '0') AS BIGINT))
    END AS payload_utc,
    timezone('UTC', arrival_ts) AS arrival_utc
  FROM digits
)"""

READINGS_CTE = CLASSIFIED_MESSAGES_CTE + r""",
readings AS (
  SELECT topic, topic_partition, record_offset, monitor_id, speed_value AS speed,
    coalesce(payload_utc, arrival_utc) AS event_utc, arrival_utc, payload_utc IS NOT NULL AS timed
  FROM classified WHERE reason IS NULL
)"""

MINUTE_BUCKETS_CTE = READINGS_CTE + r""",
buckets AS (
  SELECT monitor_id, date_trunc('minute', event_utc) AS bucket_utc,
    CAST(sum(speed) AS BIGINT) AS speed_sum, count(*) AS vehicle_count
  FROM readings GROUP BY ALL
),
cmap AS (
  SELECT *, speed_sum / vehicle_count AS avg_speed,
    CAST(least(floor(speed_sum / vehicle_count / 10.0), 10) AS INTEGER) AS speed_class
  FROM buckets
)"""

DECODE_READINGS_SQL = "WITH" + READINGS_CTE + r"""
SELECT topic, topic_partition, record_offset, monitor_id, speed,
  timezone('UTC', event_utc) AS event_ts, timezone('UTC', arrival_utc) AS arrival_ts
FROM readings"""

QUARANTINE_MESSAGES_SQL = "WITH" + CLASSIFIED_MESSAGES_CTE + r"""
SELECT topic, topic_partition, record_offset, payload, arrival_ts, reason FROM classified WHERE reason IS NOT NULL"""

MESSAGE_QUALITY_DAILY_SQL = "WITH" + CLASSIFIED_MESSAGES_CTE + r"""
SELECT CAST(arrival_utc AS DATE) AS arrival_day, coalesce(reason, 'valid') AS outcome, count(*) AS messages
FROM classified GROUP BY ALL"""

DUPLICATE_DELIVERY_REPORT_SQL = r"""
SELECT topic, topic_partition, record_offset, count(*) AS copies,
  CAST(timezone('UTC', min(arrival_ts)) AS DATE) AS arrival_day
FROM sensor_messages GROUP BY ALL HAVING count(*) > 1"""

LATE_READING_REPORT_SQL = "WITH" + READINGS_CTE + r""",
scan AS (
  SELECT *, max(event_utc) OVER (PARTITION BY topic, topic_partition ORDER BY record_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_utc
  FROM readings
)
SELECT topic, topic_partition, record_offset, monitor_id, timezone('UTC', event_utc) AS event_ts,
  timezone('UTC', prior_utc) AS prior_max,
  (epoch_us(prior_utc) - epoch_us(event_utc)) / 1e6 AS lateness_seconds
FROM scan WHERE prior_utc IS NOT NULL AND event_utc < prior_utc - INTERVAL 60 SECOND"""

CLOCK_SKEW_REPORT_SQL = "WITH" + READINGS_CTE + r"""
SELECT monitor_id, count(*) AS timed_readings,
  count(*) FILTER (WHERE event_utc > arrival_utc) AS ahead_readings,
  greatest(max(epoch_us(event_utc) - epoch_us(arrival_utc)) / 1e6, 0.0) AS max_ahead_seconds,
  greatest(max(epoch_us(arrival_utc) - epoch_us(event_utc)) / 1e6, 0.0) AS max_behind_seconds
FROM readings WHERE timed GROUP BY monitor_id"""

BACKFILL_MINUTE_BUCKETS_SQL = "WITH" + MINUTE_BUCKETS_CTE + r"""
SELECT monitor_id, timezone('UTC', bucket_utc) AS bucket_ts, speed_sum, vehicle_count,
  CAST(bucket_utc AS DATE) AS bucket_day
FROM buckets"""

HOURLY_SPEED_SUMMARY_SQL = "WITH" + READINGS_CTE + r""",
hourly AS (
  SELECT monitor_id, date_trunc('hour', event_utc) AS hour_utc, CAST(sum(speed) AS BIGINT) AS speed_sum,
    count(*) AS vehicle_count
  FROM readings GROUP BY ALL
)
SELECT monitor_id, timezone('UTC', hour_utc) AS hour_ts, speed_sum, vehicle_count,
  speed_sum / vehicle_count AS avg_speed,
  CAST(least(floor(speed_sum / vehicle_count / 10.0), 10) AS INTEGER) AS speed_class,
  least(floor(speed_sum / vehicle_count / 10.0), 10) >= 4 AS is_clear
FROM hourly"""

MINUTE_CONGESTION_MAP_SQL = "WITH" + MINUTE_BUCKETS_CTE + r"""
SELECT monitor_id, timezone('UTC', bucket_utc) AS bucket_ts, vehicle_count, avg_speed, speed_class,
  speed_class >= 4 AS is_clear
FROM cmap"""

CONGESTION_EPISODES_SQL = "WITH" + MINUTE_BUCKETS_CTE + r""",
jammed AS (
  SELECT *, epoch(bucket_utc) // 60 - row_number() OVER (PARTITION BY monitor_id ORDER BY bucket_utc) AS grp
  FROM cmap WHERE speed_class < 4
)
SELECT monitor_id, timezone('UTC', min(bucket_utc)) AS start_ts, timezone('UTC', max(bucket_utc)) AS end_ts,
  count(*) AS minutes, CAST(sum(vehicle_count) AS BIGINT) AS vehicles, sum(speed_sum) / sum(vehicle_count) AS avg_speed
FROM jammed GROUP BY monitor_id, grp"""

SENSOR_SILENCE_GAPS_SQL = "WITH" + MINUTE_BUCKETS_CTE + r""",
framed AS (
  SELECT monitor_id, bucket_utc, lag(bucket_utc) OVER (PARTITION BY monitor_id ORDER BY bucket_utc) AS prev_utc
  FROM buckets
)
SELECT monitor_id, timezone('UTC', prev_utc) AS last_seen, timezone('UTC', bucket_utc) AS next_seen,
  CAST((epoch(bucket_utc) - epoch(prev_utc)) // 60 - 1 AS BIGINT) AS silent_minutes
FROM framed WHERE prev_utc IS NOT NULL AND bucket_utc - prev_utc > INTERVAL 15 MINUTE"""

CONGESTION_SHARE_BY_HOUR_SQL = "WITH" + MINUTE_BUCKETS_CTE + r"""
SELECT monitor_id, CAST(hour(bucket_utc) AS INTEGER) AS hour_of_day, count(*) AS observed_minutes,
  count(*) FILTER (WHERE speed_class < 4) AS congested_minutes,
  count(*) FILTER (WHERE speed_class < 4) / count(*) AS congested_share
FROM cmap GROUP BY ALL"""

SLIDING_WINDOW_SPEEDS_SQL = "WITH" + READINGS_CTE + r""",
starts AS (
  SELECT monitor_id, speed, unnest([0, -10]) + (epoch_us(event_utc) // 10000000) * 10 AS start_s FROM readings
)
SELECT monitor_id, timezone('UTC', make_timestamp(start_s * 1000000)) AS window_start,
  timezone('UTC', make_timestamp((start_s + 20) * 1000000)) AS window_end,
  CAST(sum(speed) AS BIGINT) AS speed_sum, count(*) AS vehicle_count
FROM starts GROUP BY monitor_id, start_s"""

REFERENCE_WINDOW_BUCKETS_SQL = "WITH" + READINGS_CTE + r""",
starts AS (
  SELECT monitor_id, speed, unnest([0, -10]) + (epoch_us(event_utc) // 10000000) * 10 AS start_s FROM readings
),
windows AS (
  SELECT monitor_id, start_s + 20 AS end_s, CAST(sum(speed) AS BIGINT) AS speed_sum, count(*) AS vehicle_count
  FROM starts GROUP BY monitor_id, start_s
),
ranked AS (
  SELECT *, (end_s // 60) * 60 AS minute_s,
    row_number() OVER (PARTITION BY monitor_id, end_s // 60 ORDER BY end_s DESC) AS rk
  FROM windows
)
SELECT monitor_id, timezone('UTC', make_timestamp(minute_s * 1000000)) AS bucket_ts,
  timezone('UTC', make_timestamp(end_s * 1000000)) AS window_end, speed_sum, vehicle_count,
  CAST(make_timestamp(minute_s * 1000000) AS DATE) AS bucket_day
FROM ranked WHERE rk = 1"""

BUCKET_REVISIONS_SQL = "WITH" + READINGS_CTE + r""",
parts AS (
  SELECT monitor_id, date_trunc('minute', event_utc) AS bucket_utc, date_trunc('minute', arrival_utc) + INTERVAL 1 MINUTE AS known_utc
  FROM readings GROUP BY ALL
)
SELECT p.monitor_id, timezone('UTC', p.bucket_utc) AS bucket_ts, timezone('UTC', known_utc) AS known_from,
  timezone('UTC', (SELECT min(q.known_utc) FROM parts q
    WHERE q.monitor_id = p.monitor_id AND q.bucket_utc = p.bucket_utc AND q.known_utc > p.known_utc)) AS known_until,
  CAST(sum(r.speed) AS BIGINT) AS speed_sum, count(*) AS vehicle_count
FROM parts p JOIN readings r ON r.monitor_id = p.monitor_id AND date_trunc('minute', r.event_utc) = p.bucket_utc AND r.arrival_utc < p.known_utc
GROUP BY p.monitor_id, p.bucket_utc, p.known_utc"""
