"""Jobs that watch the road, the models and the requests: incidents, unusual speeds, drift and lead times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jamcast.operators import buckets as B
from jamcast.operators import features as FT
from jamcast.operators import incidents as IN
from jamcast.operators import models as M
from jamcast.operators import neighbors as NB
from jamcast.operators import requests as RQ
from jamcast.plans.features import VALID_LISTS_CTE, neighbors
from jamcast.plans.forecasts import PARSED_REQUESTS_CTE
from jamcast.plans.ingest import MINUTE_BUCKETS_CTE, minute_buckets, readings, stored_buckets
from jamcast.plans.legacy import MERGE_LEGACY_BUCKETS_SQL, stored_history
from jamcast.plans.models import SCORE_SAMPLES_CTE, latest_models, score_samples
from jamcast.session import run_folder
from jamcast.sources.tables import forecast_requests, live_requests


def congestion_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and when congestion began, how far it spread and how long it lasted."""
    return IN.congestion_incidents(B.congestion_map(minute_buckets(spark, data_dir)), neighbors(spark, data_dir))


def speed_against_history(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Hourly speeds beside the usual ones, read from the stored bucket history."""
    return B.speed_against_history(stored_history(spark, data_dir, store_dir))


def suggest_neighbor_lists(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Neighbour lists proposed from the stored minute buckets."""
    return NB.suggest_neighbor_lists(stored_buckets(spark, data_dir, store_dir))


def estimate_silent_minutes(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Estimated speeds of silent sensors, kept in `<store>/speed_estimates`, apart from the observed buckets."""
    path = f"{store_dir or run_folder(spark, 'estimates')}/speed_estimates"
    FT.estimate_silent_minutes(readings(spark, data_dir), neighbors(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def model_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.model_drift_report(latest_models(spark, data_dir), score_samples(spark, data_dir))


def request_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead times of the typed and the live requests."""
    requests, _ = RQ.submitted_requests(forecast_requests(spark, data_dir), live_requests(spark, data_dir))
    return RQ.request_latency_report(requests, neighbors(spark, data_dir), readings(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

SPEED_AGAINST_HISTORY_SQL = "WITH history AS (" + MERGE_LEGACY_BUCKETS_SQL + r"""),
hourly AS (
  SELECT monitor_id, date_trunc('hour', timezone('UTC', bucket_ts)) AS h, sum(speed_sum) AS s, sum(vehicle_count) AS n
  FROM history GROUP BY ALL
)
SELECT a.monitor_id, timezone('UTC', a.h) AS hour_ts, any_value(a.s / a.n) AS avg_speed, count(*) AS earlier_days,
  sum(b.s) / sum(b.n) AS typical_speed, any_value(a.s / a.n) / nullif(sum(b.s) / sum(b.n), 0) AS speed_ratio
FROM hourly a JOIN hourly b ON b.monitor_id = a.monitor_id AND hour(b.h) = hour(a.h) AND b.h < a.h
GROUP BY a.monitor_id, a.h"""

SUGGEST_NEIGHBOR_LISTS_SQL = "WITH" + MINUTE_BUCKETS_CTE + r""",
known AS (SELECT *, CAST(monitor_id AS INTEGER) AS v FROM cmap WHERE regexp_full_match(monitor_id, '[0-9]{4}')),
pairs AS (
  SELECT m.monitor_id, n.monitor_id AS neighbor_id, count(*) AS observations, corr(m.avg_speed, n.avg_speed) AS correlation
  FROM known m JOIN known n ON n.bucket_utc = m.bucket_utc - INTERVAL 1 MINUTE AND abs(n.v - m.v) BETWEEN 1 AND 10
  GROUP BY ALL
  HAVING count(*) >= 30 AND min(m.avg_speed) < max(m.avg_speed) AND min(n.avg_speed) < max(n.avg_speed)
)
SELECT monitor_id, CAST(row_number() OVER (PARTITION BY monitor_id ORDER BY round(correlation, 9) DESC, neighbor_id) AS INTEGER) AS place,
  neighbor_id, observations, correlation
FROM pairs QUALIFY place <= 4"""

MODEL_DRIFT_REPORT_SQL = "WITH" + SCORE_SAMPLES_CTE + r""",
recent AS (
  SELECT r.monitor_id, count(s.monitor_id) AS new_minutes, count(*) FILTER (WHERE s.predicted_class = s.speed_class) AS correct
  FROM registry r LEFT JOIN score_rows s ON s.monitor_id = r.monitor_id AND s.bucket_utc > timezone('UTC', r.trained_at)
  GROUP BY r.monitor_id
)
SELECT monitor_id, r.model_version, r.accuracy AS training_accuracy, new_minutes, correct,
  CASE WHEN new_minutes > 0 THEN correct / new_minutes END AS recent_accuracy,
  CASE WHEN new_minutes > 0 THEN r.accuracy - correct / new_minutes > 0.000001 END AS needs_retraining
FROM registry r JOIN recent USING (monitor_id)"""

REQUEST_LATENCY_REPORT_SQL = "WITH" + MINUTE_BUCKETS_CTE + VALID_LISTS_CTE + PARSED_REQUESTS_CTE + r""",
asked AS (
  SELECT DISTINCT 'typed' AS source, c.request_id, c.monitor_id, c.target_utc, timezone('UTC', f.submitted_at) AS sent_utc
  FROM requests_checked c JOIN forecast_requests f USING (request_id) WHERE c.reason IS NULL
  UNION ALL
  SELECT DISTINCT 'live', request_id, monitor_id, date_trunc('minute', timezone('UTC', target_ts)), timezone('UTC', submitted_at)
  FROM live_requests WHERE monitor_id <> '' AND target_ts IS NOT NULL
),
leads AS (
  SELECT *, (epoch_us(target_utc) - epoch_us(sent_utc)) / 1e6 AS lead_s,
    EXISTS (SELECT 1 FROM nb JOIN readings r ON r.monitor_id = nb.neighbor_id
            WHERE nb.target_id = asked.monitor_id AND r.event_utc < asked.target_utc
              AND r.event_utc >= asked.target_utc - INTERVAL 3 MINUTE AND r.arrival_utc <= asked.sent_utc) AS ok
  FROM asked
)
SELECT CAST(sent_utc AS DATE) AS request_day, source, count(*) AS requests, min(lead_s) AS min_lead_seconds,
  quantile_disc(lead_s, 0.5) AS median_lead_seconds, max(lead_s) AS max_lead_seconds, count(*) FILTER (WHERE ok) AS answerable
FROM leads GROUP BY ALL"""

ESTIMATE_SILENT_MINUTES_SQL = "WITH" + MINUTE_BUCKETS_CTE + VALID_LISTS_CTE + r""",
measured AS (
  SELECT monitor_id, date_trunc('minute', event_utc) AS bucket_utc, sum(speed) AS s, count(*) AS n FROM readings WHERE speed <> 999 GROUP BY ALL
),
around AS (
  SELECT nb.target_id, m.bucket_utc, count(*) AS neighbors, sum(m.s) / sum(m.n) AS speed
  FROM measured m JOIN nb ON nb.neighbor_id = m.monitor_id AND nb.neighbor_id <> nb.target_id GROUP BY ALL
),
levels AS (
  SELECT a.target_id, avg(m.s / m.n) / nullif(avg(a.speed), 0) AS level
  FROM around a JOIN measured m ON m.monitor_id = a.target_id AND m.bucket_utc = a.bucket_utc GROUP BY a.target_id
),
seen AS (SELECT monitor_id, bucket_utc, lag(bucket_utc) OVER (PARTITION BY monitor_id ORDER BY bucket_utc) AS last_utc FROM buckets),
silent AS (
  SELECT monitor_id, unnest(generate_series(last_utc + INTERVAL 1 MINUTE, bucket_utc - INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)) AS bucket_utc
  FROM seen WHERE bucket_utc - last_utc > INTERVAL 15 MINUTE AND monitor_id IN (SELECT target_id FROM nb)
)
SELECT s.monitor_id, timezone('UTC', s.bucket_utc) AS bucket_ts, coalesce(a.neighbors, 0) AS neighbors, a.speed * l.level AS estimated_speed
FROM silent s LEFT JOIN around a ON a.target_id = s.monitor_id AND a.bucket_utc = s.bucket_utc LEFT JOIN levels l ON l.target_id = s.monitor_id"""
