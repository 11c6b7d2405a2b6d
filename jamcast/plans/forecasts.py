"""Forecast jobs: requests, request features, the prediction job and its checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcast.operators import buckets as B
from jamcast.operators import features as FT
from jamcast.operators import forecast as FC
from jamcast.operators import models as M
from jamcast.operators import requests as RQ
from jamcast.operators.buckets import bucket_averages
from jamcast.plans import defaults
from jamcast.plans.features import neighbors
from jamcast.plans.features import VALID_LISTS_CTE
from jamcast.plans.ingest import MINUTE_BUCKETS_CTE, minute_buckets
from jamcast.plans.models import REGISTRY_CTE, scored_sql
from jamcast.session import run_folder
from jamcast.sources import store
from jamcast.sources.tables import forecast_requests, model_runs


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return RQ.parse_requests(forecast_requests(spark, data_dir))


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-layout vectors for each valid requested (monitor, minute) of a valid target."""
    minutes = RQ.valid_request_minutes(parse_requests(spark, data_dir))
    layout = FT.target_layout(neighbors(spark, data_dir))
    anchors = minutes.select(F.col("monitor_id").alias("owner_id"), F.col("target_ts").alias("anchor_ts"))
    buckets = minute_buckets(spark, data_dir, only=FT.needed_minutes(anchors, layout))
    vectors = FT.anchored_features(anchors, layout, bucket_averages(buckets))
    return vectors.select(F.col("owner_id").alias("monitor_id"), F.col("anchor_ts").alias("target_ts"), "features")


def run_predictions(buckets: DataFrame, runs: DataFrame, requests: DataFrame, store_dir: str) -> DataFrame:
    """The prediction job: parse requests, keep the rejected ones, score, upsert and read back.

    Rejected requests go to `<store>/rejected_requests` under the run's id; forecasts are appended to
    `<store>/forecasts` under a new run id and read back as the latest run per
    (monitor_id, target_ts), so a later run replaces an earlier one.
    """
    spark = buckets.sparkSession
    parsed = RQ.parse_requests(requests)
    run_id = store.new_run_id()
    rejected = parsed.where(F.col("reason").isNotNull()).withColumn("run_id", F.lit(run_id).cast("long"))
    store.overwrite_partitions(rejected, f"{store_dir}/rejected_requests", ["run_id"])
    forecasts = FC.predict(buckets, runs, RQ.valid_request_minutes(parsed))
    store.upsert_forecasts(forecasts, f"{store_dir}/forecasts", run_id)
    return store.read_forecasts(spark, f"{store_dir}/forecasts").select(*FC.FORECAST_COLUMNS)


def requested_buckets(spark: SparkSession, data_dir: str, anchors: DataFrame, runs: DataFrame, store_dir: str | None = None,
                      nearest_lag: int = 1) -> DataFrame:
    """The buckets that the registered models read for these (monitor_id, target_ts) anchors."""
    owners = anchors.select(F.col("monitor_id").alias("owner_id"), F.col("target_ts").alias("anchor_ts"))
    needed = FT.needed_minutes(owners, M.model_layout(M.usable_registry(runs)), nearest_lag)
    return minute_buckets(spark, data_dir, store_dir, needed)


def predict_congestion(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The prediction job; with a store_dir that an ingest has filled, it reads the buckets stored there."""
    root = store_dir or run_folder(spark, "predict")
    runs, requests = model_runs(spark, data_dir), forecast_requests(spark, data_dir)
    minutes = RQ.valid_request_minutes(RQ.parse_requests(requests))
    return run_predictions(requested_buckets(spark, data_dir, minutes, runs, root), runs, requests, root)


def forecasts_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts for the valid requests, computed without storing them."""
    minutes, runs = RQ.valid_request_minutes(parse_requests(spark, data_dir)), model_runs(spark, data_dir)
    return FC.predict(requested_buckets(spark, data_dir, minutes, runs), runs, minutes)


def network_forecast(spark: SparkSession, data_dir: str, target_ts: str = defaults.TARGET_MINUTE) -> DataFrame:
    runs = model_runs(spark, data_dir)
    anchors = FC.network_anchors(runs, target_ts)
    return FC.predict(requested_buckets(spark, data_dir, anchors, runs), runs, anchors)


def forecast_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    minutes, runs = RQ.valid_request_minutes(parse_requests(spark, data_dir)), model_runs(spark, data_dir)
    buckets = requested_buckets(spark, data_dir, minutes, runs, nearest_lag=0)
    return FC.forecast_verification(FC.predict(buckets, runs, minutes), B.congestion_map(buckets))


def console_verdict_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Verdict lines of the forecasts, also written as a text folder (one line per forecast)."""
    lines = FC.verdict_lines(forecasts_now(spark, data_dir))
    path = f"{out_dir or run_folder(spark, 'verdicts')}/verdict_lines"
    lines.select("verdict_line").write.mode("overwrite").text(path)
    return lines


# ---------------------------------------------------------------- reference SQL (DuckDB)

PARSED_REQUESTS_CTE = r""",
req AS (SELECT DISTINCT * FROM forecast_requests),
req_parsed AS (
  SELECT request_id, monitor_id,
    CASE WHEN regexp_full_match(target_time, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')
         THEN date_trunc('minute', try_strptime(target_time, '%Y-%m-%d %H:%M:%S')) END AS target_utc
  FROM req
),
requests_checked AS (
  SELECT *, CASE WHEN monitor_id IS NULL OR monitor_id = '' THEN 'no_monitor' WHEN target_utc IS NULL THEN 'bad_time' END AS reason
  FROM req_parsed
),
request_minutes AS (
  SELECT DISTINCT monitor_id, target_utc AS bucket_utc FROM requests_checked WHERE reason IS NULL
)"""

PARSE_REQUESTS_SQL = "WITH x AS (SELECT 1)" + PARSED_REQUESTS_CTE + r"""
SELECT request_id, monitor_id, timezone('UTC', target_utc) AS target_ts, reason FROM requests_checked"""

REQUEST_FEATURES_SQL = "WITH" + MINUTE_BUCKETS_CTE + VALID_LISTS_CTE + PARSED_REQUESTS_CTE + r""",
slots AS (
  SELECT a.monitor_id, a.bucket_utc, nb.pos, nb.neighbor_id, nb.n, unnest([1, 2, 3]) AS k
  FROM request_minutes a JOIN nb ON nb.target_id = a.monitor_id
),
filled AS (
  SELECT s.*, coalesce(c.avg_speed, 60.0) AS v, (3 - s.k) * s.n + s.pos AS slot
  FROM slots s LEFT JOIN cmap c ON c.monitor_id = s.neighbor_id AND c.bucket_utc = s.bucket_utc - INTERVAL (s.k) MINUTE
)
SELECT monitor_id, timezone('UTC', bucket_utc) AS target_ts, list(v ORDER BY slot) AS features
FROM filled GROUP BY monitor_id, bucket_utc"""

FORECASTS_CTE = MINUTE_BUCKETS_CTE + REGISTRY_CTE + PARSED_REQUESTS_CTE + scored_sql("request_minutes") + r""",
forecasts AS (
  SELECT a.monitor_id, a.bucket_utc, r.model_version, s.predicted_class
  FROM request_minutes a LEFT JOIN registry r ON r.monitor_id = a.monitor_id
  LEFT JOIN scored s ON s.monitor_id = a.monitor_id AND s.bucket_utc = a.bucket_utc
)"""

PREDICT_CONGESTION_SQL = "WITH" + FORECASTS_CTE + r"""
SELECT monitor_id, timezone('UTC', bucket_utc) AS target_ts, model_version, predicted_class,
  predicted_class >= 4 AS is_clear
FROM forecasts"""

# target minute 2019-01-26 21:00 UTC for every registered monitor.
NETWORK_FORECAST_SQL = "WITH" + MINUTE_BUCKETS_CTE + REGISTRY_CTE + r""",
net AS (SELECT monitor_id, TIMESTAMP '2019-01-26 21:00:00' AS bucket_utc FROM registry)""" + scored_sql("net") + r"""
SELECT n.monitor_id, timezone('UTC', n.bucket_utc) AS target_ts, r.model_version, s.predicted_class,
  s.predicted_class >= 4 AS is_clear
FROM net n JOIN registry r USING (monitor_id) LEFT JOIN scored s USING (monitor_id, bucket_utc)"""

FORECAST_VERIFICATION_SQL = "WITH" + FORECASTS_CTE + r"""
SELECT f.monitor_id, count(*) AS forecasts, count(*) FILTER (WHERE f.predicted_class = c.speed_class) AS class_hits,
  count(*) FILTER (WHERE (f.predicted_class >= 4) = (c.speed_class >= 4)) AS verdict_hits,
  count(*) FILTER (WHERE f.predicted_class = c.speed_class) / count(*) AS accuracy
FROM forecasts f JOIN cmap c ON c.monitor_id = f.monitor_id AND c.bucket_utc = f.bucket_utc
WHERE f.predicted_class IS NOT NULL GROUP BY f.monitor_id"""

CONSOLE_VERDICT_REPORT_SQL = "WITH" + FORECASTS_CTE + r"""
SELECT monitor_id, timezone('UTC', bucket_utc) AS target_ts,
  CASE WHEN predicted_class IS NULL THEN monitor_id || ' ' || strftime(bucket_utc, '%Y-%m-%d %H:%M') || ' no model'
       ELSE monitor_id || ' ' || strftime(bucket_utc, '%Y-%m-%d %H:%M') || ' class ' || predicted_class
            || CASE WHEN predicted_class >= 4 THEN ' clear' ELSE ' congested' END END AS verdict_line
FROM forecasts"""

# Batch twin of the streaming next-minute forecasts.
NEXT_MINUTE_FORECAST_SQL = "WITH" + MINUTE_BUCKETS_CTE + REGISTRY_CTE + r""",
reads AS (
  SELECT monitor_id, unnest(neighbor_ids) AS neighbor_id, lags FROM registry WHERE lags >= 1
),
targets AS (
  SELECT DISTINCT monitor_id, bucket_utc + INTERVAL (k) MINUTE AS bucket_utc FROM (
    SELECT r.monitor_id, c.bucket_utc, unnest(range(1, r.lags + 1)) AS k
    FROM reads r JOIN cmap c ON c.monitor_id = r.neighbor_id
  )
)""" + scored_sql("targets") + r"""
SELECT t.monitor_id, timezone('UTC', t.bucket_utc) AS target_ts, r.model_version, s.predicted_class,
  s.predicted_class >= 4 AS is_clear
FROM targets t JOIN registry r USING (monitor_id) LEFT JOIN scored s USING (monitor_id, bucket_utc)"""
