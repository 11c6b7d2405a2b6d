"""Traffic and activity report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jamcast.operators import reports as R
from jamcast.plans.ingest import READINGS_CTE, readings
from jamcast.sources.tables import monitor_links


def daily_monitor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_monitor_activity(readings(spark, data_dir))


def network_minute_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.network_minute_speed(readings(spark, data_dir))


def busiest_monitors(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    return R.busiest_monitors(readings(spark, data_dir), top_n)


def speed_percentiles_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.speed_percentiles_hourly(readings(spark, data_dir))


def speed_distribution_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.speed_distribution_daily(readings(spark, data_dir))


def unconfigured_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.unconfigured_monitors(readings(spark, data_dir), monitor_links(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

DAILY_MONITOR_ACTIVITY_SQL = "WITH" + READINGS_CTE + r"""
SELECT monitor_id, CAST(event_utc AS DATE) AS event_day, count(*) AS readings, avg(speed) AS avg_speed,
  min(speed) AS min_speed, max(speed) AS max_speed,
  count(DISTINCT date_trunc('minute', event_utc)) AS observed_minutes,
  timezone('UTC', min(event_utc)) AS first_ts, timezone('UTC', max(event_utc)) AS last_ts
FROM readings GROUP BY ALL"""

NETWORK_MINUTE_SPEED_SQL = "WITH" + READINGS_CTE + r"""
SELECT timezone('UTC', date_trunc('minute', event_utc)) AS minute_ts, count(DISTINCT monitor_id) AS monitors,
  count(*) AS vehicles, avg(speed) AS avg_speed
FROM readings GROUP BY ALL"""

BUSIEST_MONITORS_SQL = "WITH" + READINGS_CTE + r""",
counts AS (SELECT monitor_id, count(*) AS readings FROM readings GROUP BY monitor_id)
SELECT CAST(row_number() OVER (ORDER BY readings DESC, monitor_id) AS INTEGER) AS place, monitor_id, readings
FROM counts ORDER BY readings DESC, monitor_id LIMIT 10"""

SPEED_DISTRIBUTION_DAILY_SQL = "WITH" + READINGS_CTE + r"""
SELECT monitor_id, CAST(event_utc AS DATE) AS event_day, CAST(least(floor(speed / 10), 10) AS INTEGER) AS speed_class,
  count(*) AS readings
FROM readings GROUP BY ALL"""

UNCONFIGURED_MONITORS_SQL = "WITH" + READINGS_CTE + r""",
configured AS (
  SELECT target_id AS monitor_id FROM monitor_links
  UNION SELECT unnest(neighbor_ids) FROM monitor_links
)
SELECT monitor_id, count(*) AS readings, timezone('UTC', min(event_utc)) AS first_ts, timezone('UTC', max(event_utc)) AS last_ts
FROM readings WHERE monitor_id NOT IN (SELECT monitor_id FROM configured WHERE monitor_id IS NOT NULL)
GROUP BY monitor_id"""
