"""Jobs that exchange buckets with the old key-value store, and day-series scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcast.operators import legacy as LG
from jamcast.plans import defaults
from jamcast.plans.ingest import MINUTE_BUCKETS_CTE, minute_buckets, stored_buckets
from jamcast.session import run_folder
from jamcast.sources import store
from jamcast.sources.tables import legacy_buckets


def pack_speed_buckets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the minute buckets in the old store's layout, written as a Parquet folder."""
    path = f"{out_dir or run_folder(spark, 'pack')}/packed_buckets"
    LG.pack_speed_buckets(minute_buckets(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def unpack_legacy_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.unpack_legacy_buckets(legacy_buckets(spark, data_dir))


def legacy_bucket_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.legacy_bucket_rejects(legacy_buckets(spark, data_dir))


def merge_legacy_buckets(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge legacy and message buckets into one day-partitioned history and read it back.

    Minutes that this input lacks stay as stored; values from messages win over legacy ones.
    """
    path = f"{store_dir or run_folder(spark, 'merge')}/bucket_history"
    merged = LG.merge_buckets(minute_buckets(spark, data_dir, store_dir), LG.unpack_legacy_buckets(legacy_buckets(spark, data_dir)))
    store.upsert(merged, path, ["bucket_day"])
    return read_history(spark, path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    history = store.read_upserted(spark, path, ["bucket_day", "monitor_id", "bucket_ts"], F.col("origin") == "messages")
    return history.select("monitor_id", "bucket_ts", "speed_sum", "vehicle_count", "bucket_day", "origin")


def stored_history(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The merged bucket history kept in store_dir; merged now if it isn't there yet."""
    path = f"{store_dir}/bucket_history"
    return read_history(spark, path) if store_dir and store.path_exists(spark, path) else merge_legacy_buckets(spark, data_dir, store_dir)


def scan_day_series(spark: SparkSession, data_dir: str, day: str = defaults.SERIES_DAY,
                    monitor_ids=defaults.SERIES_MONITORS, store_dir: str | None = None) -> DataFrame:
    """One day of some monitors from the stored bucket table, which is filled first if it isn't there yet."""
    return LG.day_series(stored_buckets(spark, data_dir, store_dir), day, list(monitor_ids))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Every distinct export row with its reason (null when valid) and, when valid, its typed bucket.
LEGACY_PARSED_CTE = r"""
legacy AS (SELECT DISTINCT hash_key, hash_field, hash_value FROM legacy_buckets),
checked AS (
  SELECT *,
    coalesce(regexp_matches(hash_key, '^[0-9]{8}_') AND length(hash_key) > 9
             AND try_strptime(left(hash_key, 8), '%Y%m%d') IS NOT NULL, false) AS key_ok,
    coalesce(regexp_full_match(hash_field, '[0-9]{4}') AND CAST(left(hash_field, 2) AS INTEGER) <= 23
             AND CAST(right(hash_field, 2) AS INTEGER) <= 59, false) AS field_ok,
    CASE WHEN regexp_full_match(hash_value, '[0-9]+_[0-9]+')
         THEN TRY_CAST(split_part(hash_value, '_', 1) AS BIGINT) END AS total,
    CASE WHEN regexp_full_match(hash_value, '[0-9]+_[0-9]+')
         THEN TRY_CAST(split_part(hash_value, '_', 2) AS BIGINT) END AS cnt
  FROM legacy
),
reasons AS (
  SELECT *,
    CASE WHEN NOT key_ok THEN 'bad_key' WHEN NOT field_ok THEN 'bad_field'
         WHEN total IS NULL OR cnt IS NULL THEN 'bad_value' WHEN cnt < 1 THEN 'zero_count' END AS reason
  FROM checked
)"""

LEGACY_UNPACK_CTE = LEGACY_PARSED_CTE + r""",
unpacked AS (
  SELECT substr(hash_key, 10) AS monitor_id,
    strptime(left(hash_key, 8), '%Y%m%d') + to_hours(CAST(left(hash_field, 2) AS INTEGER))
      + to_minutes(CAST(right(hash_field, 2) AS INTEGER)) AS bucket_utc,
    total AS speed_sum, cnt AS vehicle_count
  FROM reasons WHERE reason IS NULL
)"""

UNPACK_LEGACY_BUCKETS_SQL = "WITH" + LEGACY_UNPACK_CTE + r"""
SELECT monitor_id, timezone('UTC', bucket_utc) AS bucket_ts, speed_sum, vehicle_count, CAST(bucket_utc AS DATE) AS bucket_day
FROM unpacked"""

LEGACY_BUCKET_REJECTS_SQL = "WITH" + LEGACY_PARSED_CTE + r"""
SELECT hash_key, hash_field, hash_value, reason FROM reasons WHERE reason IS NOT NULL"""

PACK_SPEED_BUCKETS_SQL = "WITH" + MINUTE_BUCKETS_CTE + r"""
SELECT strftime(bucket_utc, '%Y%m%d') || '_' || monitor_id AS hash_key, strftime(bucket_utc, '%H%M') AS hash_field,
  CAST(speed_sum AS VARCHAR) || '_' || CAST(vehicle_count AS VARCHAR) AS hash_value
FROM buckets"""

MERGE_LEGACY_BUCKETS_SQL = "WITH" + MINUTE_BUCKETS_CTE + "," + LEGACY_UNPACK_CTE + r""",
both_sources AS (
  SELECT monitor_id, bucket_utc, speed_sum, vehicle_count, 'messages' AS origin, 1 AS rnk FROM buckets
  UNION ALL
  SELECT monitor_id, bucket_utc, speed_sum, vehicle_count, 'legacy' AS origin, 0 AS rnk FROM unpacked
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY monitor_id, bucket_utc ORDER BY rnk DESC) AS rk FROM both_sources)
SELECT monitor_id, timezone('UTC', bucket_utc) AS bucket_ts, speed_sum, vehicle_count, CAST(bucket_utc AS DATE) AS bucket_day, origin
FROM ranked WHERE rk = 1"""

# bucket_day 2019-01-26, monitors of target 0005's list.
SCAN_DAY_SERIES_SQL = "WITH" + MINUTE_BUCKETS_CTE + r"""
SELECT monitor_id, timezone('UTC', bucket_utc) AS bucket_ts, speed_sum, vehicle_count, CAST(bucket_utc AS DATE) AS bucket_day
FROM buckets
WHERE CAST(bucket_utc AS DATE) = DATE '2019-01-26' AND monitor_id IN ('0003', '0004', '0005', '0006', '0007')"""
