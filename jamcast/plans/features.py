"""Feature and label jobs: neighbour tables, labelled samples and their diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jamcast.operators import features as FT
from jamcast.operators import legacy as LG
from jamcast.operators import neighbors as NB
from jamcast.operators.buckets import speed_buckets
from jamcast.plans import defaults
from jamcast.plans.ingest import MINUTE_BUCKETS_CTE, READINGS_CTE, minute_buckets, readings
from jamcast.plans.legacy import LEGACY_UNPACK_CTE
from jamcast.sources.tables import legacy_buckets, monitor_links


def neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    return NB.neighbor_table(monitor_links(spark, data_dir))


def neighbor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbors(spark, data_dir)


def neighbor_list_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return NB.neighbor_list_issues(monitor_links(spark, data_dir))


def radius_neighbor_table(spark: SparkSession, data_dir: str, radius: int = 2) -> DataFrame:
    return NB.radius_neighbor_table(readings(spark, data_dir), radius)


def history_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.history_samples(minute_buckets(spark, data_dir), neighbors(spark, data_dir))


def hourly_history_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    hourly = speed_buckets(readings(spark, data_dir), 3600)
    return FT.history_samples(hourly, neighbors(spark, data_dir), bucket_seconds=3600)


def legacy_training_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    legacy = LG.unpack_legacy_buckets(legacy_buckets(spark, data_dir))
    return FT.history_samples(legacy, neighbors(spark, data_dir))


def training_samples(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF,
                     lookback_minutes: int = defaults.LOOKBACK_MINUTES) -> DataFrame:
    return FT.training_samples(minute_buckets(spark, data_dir), neighbors(spark, data_dir), as_of, lookback_minutes)


def neighbor_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.neighbor_series(minute_buckets(spark, data_dir), neighbors(spark, data_dir))


def lag_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.lag_slots(minute_buckets(spark, data_dir), neighbors(spark, data_dir))


def minute_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.minute_labels(minute_buckets(spark, data_dir), neighbors(spark, data_dir))


def own_lag_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.own_lag_frames(minute_buckets(spark, data_dir))


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.feature_coverage(minute_buckets(spark, data_dir), neighbors(spark, data_dir))


def label_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.label_class_counts(minute_labels(spark, data_dir))


def persistence_baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.persistence_baseline(minute_labels(spark, data_dir))


def class_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.class_transition_counts(minute_labels(spark, data_dir))


def corridor_minute_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.corridor_minute_speed(minute_buckets(spark, data_dir), neighbors(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# A dense statement of the same vectors: every (target, T, lag, position) slot is looked up
# with a left join, unlike the jobs above, which push observed buckets forward.

VALID_LISTS_CTE = r""",
valid_lists AS (
  SELECT target_id, neighbor_ids, len(neighbor_ids) AS n FROM monitor_links
  WHERE len(list_filter(neighbor_ids, lambda x: x IS NULL)) = 0
    AND len(list_distinct(neighbor_ids)) = len(neighbor_ids)
    AND list_contains(neighbor_ids, target_id)
),
nb AS (
  SELECT target_id, unnest(neighbor_ids) AS neighbor_id, CAST(unnest(range(len(neighbor_ids))) AS INTEGER) AS pos,
    CAST(n AS INTEGER) AS n
  FROM valid_lists
)"""


def _samples_sql(buckets_cte: str, unit: str, anchors: str = "labels") -> str:
    """Vectors of every anchor (monitor_id, bucket_utc) over a bucket table `cmap` in `unit` steps."""
    return buckets_cte + VALID_LISTS_CTE + rf""",
labels AS (
  SELECT c.monitor_id, c.bucket_utc, c.avg_speed AS label_avg, c.speed_class
  FROM cmap c JOIN valid_lists v ON c.monitor_id = v.target_id
),
slots AS (
  SELECT a.*, nb.pos, nb.neighbor_id, nb.n, unnest([1, 2, 3]) AS k
  FROM {anchors} a JOIN nb ON nb.target_id = a.monitor_id
),
filled AS (
  SELECT s.*, c.avg_speed AS observed, (3 - s.k) * s.n + s.pos AS slot
  FROM slots s LEFT JOIN cmap c ON c.monitor_id = s.neighbor_id AND c.bucket_utc = s.bucket_utc - INTERVAL (s.k) {unit}
),
samples AS (
  SELECT monitor_id, bucket_utc, list(coalesce(observed, 60.0) ORDER BY slot) AS features,
    any_value(n) AS n, count(observed) AS observed_slots
  FROM filled GROUP BY monitor_id, bucket_utc
)"""


HOURLY_BUCKETS_CTE = READINGS_CTE + r""",
cmap AS (
  SELECT monitor_id, date_trunc('hour', event_utc) AS bucket_utc, sum(speed) / count(*) AS avg_speed,
    CAST(least(floor(sum(speed) / count(*) / 10.0), 10) AS INTEGER) AS speed_class
  FROM readings GROUP BY ALL
)"""

LEGACY_BUCKETS_CTE = LEGACY_UNPACK_CTE + r""",
cmap AS (
  SELECT monitor_id, bucket_utc, speed_sum / vehicle_count AS avg_speed,
    CAST(least(floor(speed_sum / vehicle_count / 10.0), 10) AS INTEGER) AS speed_class
  FROM unpacked
)"""

_SAMPLES_SELECT = r"""
SELECT s.monitor_id, timezone('UTC', s.bucket_utc) AS bucket_ts, s.features, l.speed_class
FROM samples s JOIN labels l USING (monitor_id, bucket_utc)"""

HISTORY_SAMPLES_SQL = "WITH" + _samples_sql(MINUTE_BUCKETS_CTE, "MINUTE") + _SAMPLES_SELECT
HOURLY_HISTORY_SAMPLES_SQL = "WITH" + _samples_sql(HOURLY_BUCKETS_CTE, "HOUR") + _SAMPLES_SELECT
LEGACY_TRAINING_SAMPLES_SQL = "WITH" + _samples_sql(LEGACY_BUCKETS_CTE, "MINUTE") + _SAMPLES_SELECT

# as_of 2019-01-26 21:00 UTC, lookback 60 minutes, 3 lags: label minutes from as_of - 57 to as_of.
TRAINING_SAMPLES_SQL = HISTORY_SAMPLES_SQL + r"""
WHERE s.bucket_utc BETWEEN TIMESTAMP '2019-01-26 20:03:00' AND TIMESTAMP '2019-01-26 21:00:00'"""

FEATURE_COVERAGE_SQL = "WITH" + _samples_sql(MINUTE_BUCKETS_CTE, "MINUTE") + r"""
SELECT monitor_id, count(*) AS samples, CAST(sum(3 * n) AS BIGINT) AS total_slots,
  CAST(sum(observed_slots) AS BIGINT) AS observed_slots, sum(observed_slots) / sum(3 * n) AS observed_share
FROM samples GROUP BY monitor_id"""

LAG_SLOTS_SQL = "WITH" + _samples_sql(MINUTE_BUCKETS_CTE, "MINUTE") + r"""
SELECT monitor_id, timezone('UTC', bucket_utc) AS bucket_ts, CAST(k AS INTEGER) AS lag_minutes, pos, neighbor_id,
  observed AS avg_speed
FROM filled"""

NEIGHBOR_TABLE_SQL = "WITH x AS (SELECT 1)" + VALID_LISTS_CTE + r"""
SELECT target_id, neighbor_id, pos, n AS n_neighbors FROM nb"""

NEIGHBOR_LIST_ISSUES_SQL = r"""
SELECT * FROM (
  SELECT target_id, neighbor_ids,
    CASE WHEN len(list_filter(neighbor_ids, lambda x: x IS NULL)) > 0 THEN 'null_entry'
         WHEN len(list_distinct(neighbor_ids)) < len(neighbor_ids) THEN 'repeated_id'
         WHEN NOT list_contains(neighbor_ids, target_id) THEN 'missing_target' END AS reason
  FROM monitor_links
) WHERE reason IS NOT NULL"""

RADIUS_NEIGHBOR_TABLE_SQL = "WITH" + READINGS_CTE + r""",
targets AS (
  SELECT DISTINCT monitor_id AS target_id, CAST(monitor_id AS INTEGER) AS v FROM readings
  WHERE regexp_full_match(monitor_id, '[0-9]{4}') AND CAST(monitor_id AS INTEGER) >= 1
),
around AS (SELECT target_id, range(greatest(v - 2, 1), v + 3) AS ids FROM targets)
SELECT target_id, printf('%04d', unnest(ids)) AS neighbor_id, CAST(unnest(range(len(ids))) AS INTEGER) AS pos,
  CAST(len(ids) AS INTEGER) AS n_neighbors
FROM around"""

NEIGHBOR_SERIES_SQL = "WITH" + MINUTE_BUCKETS_CTE + VALID_LISTS_CTE + r"""
SELECT nb.target_id, nb.pos, nb.neighbor_id, timezone('UTC', c.bucket_utc) AS bucket_ts, c.avg_speed
FROM nb JOIN cmap c ON c.monitor_id = nb.neighbor_id"""

MINUTE_LABELS_SQL = "WITH" + MINUTE_BUCKETS_CTE + VALID_LISTS_CTE + r"""
SELECT c.monitor_id, timezone('UTC', c.bucket_utc) AS bucket_ts, c.avg_speed AS label_avg, c.speed_class
FROM cmap c JOIN valid_lists v ON c.monitor_id = v.target_id"""

OWN_LAG_FRAMES_SQL = "WITH" + MINUTE_BUCKETS_CTE + r"""
SELECT c.monitor_id, timezone('UTC', c.bucket_utc) AS bucket_ts, c.avg_speed,
  l1.avg_speed AS avg_lag1, l2.avg_speed AS avg_lag2, l3.avg_speed AS avg_lag3
FROM cmap c
LEFT JOIN cmap l1 ON l1.monitor_id = c.monitor_id AND l1.bucket_utc = c.bucket_utc - INTERVAL 1 MINUTE
LEFT JOIN cmap l2 ON l2.monitor_id = c.monitor_id AND l2.bucket_utc = c.bucket_utc - INTERVAL 2 MINUTE
LEFT JOIN cmap l3 ON l3.monitor_id = c.monitor_id AND l3.bucket_utc = c.bucket_utc - INTERVAL 3 MINUTE"""

LABEL_CLASS_COUNTS_SQL = "WITH" + MINUTE_BUCKETS_CTE + VALID_LISTS_CTE + r"""
SELECT c.monitor_id, c.speed_class, count(*) AS samples
FROM cmap c JOIN valid_lists v ON c.monitor_id = v.target_id GROUP BY ALL"""

PERSISTENCE_BASELINE_ACCURACY_SQL = "WITH" + MINUTE_BUCKETS_CTE + VALID_LISTS_CTE + r""",
lab AS (SELECT c.* FROM cmap c JOIN valid_lists v ON c.monitor_id = v.target_id)
SELECT a.monitor_id, count(*) AS pairs, count(*) FILTER (WHERE a.speed_class = b.speed_class) AS hits,
  count(*) FILTER (WHERE a.speed_class = b.speed_class) / count(*) AS accuracy
FROM lab a JOIN lab b ON a.monitor_id = b.monitor_id AND b.bucket_utc = a.bucket_utc - INTERVAL 1 MINUTE
GROUP BY a.monitor_id"""

CORRIDOR_MINUTE_SPEED_SQL = "WITH" + MINUTE_BUCKETS_CTE + VALID_LISTS_CTE + r"""
SELECT nb.target_id, timezone('UTC', b.bucket_utc) AS bucket_ts, CAST(count(*) AS INTEGER) AS reporting_monitors,
  CAST(sum(b.vehicle_count) AS BIGINT) AS vehicles, sum(b.speed_sum) / sum(b.vehicle_count) AS avg_speed
FROM nb JOIN buckets b ON b.monitor_id = nb.neighbor_id GROUP BY nb.target_id, b.bucket_utc"""

CLASS_TRANSITION_COUNTS_SQL = "WITH" + MINUTE_BUCKETS_CTE + VALID_LISTS_CTE + r""",
lab AS (SELECT c.* FROM cmap c JOIN valid_lists v ON c.monitor_id = v.target_id)
SELECT a.monitor_id, b.speed_class AS from_class, a.speed_class AS to_class, count(*) AS transitions
FROM lab a JOIN lab b ON a.monitor_id = b.monitor_id AND b.bucket_utc = a.bucket_utc - INTERVAL 1 MINUTE
GROUP BY ALL"""
