"""Outputs derived from the bucket stream: congestion-onset alerts and next-minute forecasts.

After each micro-batch of buckets is stored, only the keys that batch can change are
recomputed from the stored bucket table and upserted:

* an updated bucket (m, T) can change the alerts of m at T and T + 1 minute;
* an updated bucket (n, T) can change the forecasts of every monitor whose model reads n,
  at T + 1 .. T + lags minutes.

Recomputation reads only the bucket days around the touched minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcast.operators import buckets as B
from jamcast.operators.forecast import FORECAST_COLUMNS, next_minute_anchors, predict
from jamcast.session import settled
from jamcast.sources import store
from jamcast.sources.store import path_exists


def _touched_range(batch: DataFrame, before_minutes: int, after_minutes: int):
    r = batch.agg(F.min("bucket_ts").alias("lo"), F.max("bucket_ts").alias("hi")).first()
    if r is None or r["lo"] is None:
        return None
    return (
        F.timestamp_add("MINUTE", F.lit(-before_minutes), F.lit(r["lo"])),
        F.timestamp_add("MINUTE", F.lit(after_minutes), F.lit(r["hi"])),
    )


def _buckets_between(buckets: DataFrame, lo, hi) -> DataFrame:
    return buckets.where(
        (F.col("bucket_day") >= F.to_date(lo)) & (F.col("bucket_day") <= F.to_date(hi))
        & (F.col("bucket_ts") >= lo) & (F.col("bucket_ts") <= hi)
    )


def alerts_for_batch(batch: DataFrame, buckets: DataFrame) -> DataFrame:
    """Alert state of every (monitor, minute) the batch can affect; `active` false retracts an alert."""
    rng = _touched_range(batch, 1, 1)
    if rng is None:
        return None
    near = B.congestion_map(_buckets_between(buckets, *rng))
    alerts = B.congestion_onsets(near)
    touched = batch.select("monitor_id", F.col("bucket_ts").alias("alert_ts")).unionByName(
        batch.select("monitor_id", F.timestamp_add("MINUTE", F.lit(1), F.col("bucket_ts")).alias("alert_ts"))
    ).distinct()
    return touched.join(alerts, ["monitor_id", "alert_ts"], "left").select(
        "monitor_id", "alert_ts", "prev_avg_speed", "avg_speed", F.col("avg_speed").isNotNull().alias("active")
    )


def write_alert_changes(rows: DataFrame, batch_id: int, path: str) -> None:
    """Store the alerts of a micro-batch that are new, and withdrawals of stored ones that no longer hold.

    The batch's own rows are replaced, not added to, when it is written again.
    """
    spark = rows.sparkSession
    schema = "monitor_id string, alert_ts timestamp, prev_avg_speed double, avg_speed double, active boolean, batch_id long"
    if path_exists(spark, path):
        stored = spark.read.schema(schema).parquet(path).where(F.col("batch_id") < batch_id)
    else:
        stored = spark.createDataFrame([], schema)
    keys = ["monitor_id", "alert_ts"]
    standing = store.latest_per_key(stored, keys, "batch_id").select(*keys, F.col("active").alias("_was"))
    changed = rows.join(standing, keys, "left").where(F.col("active") != F.coalesce("_was", F.lit(False))).drop("_was")
    store.overwrite_partitions(settled(changed).withColumn("batch_id", F.lit(batch_id).cast("long")), path, ["batch_id"])


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    latest = store.latest_per_key(spark.read.parquet(path), ["monitor_id", "alert_ts"], "batch_id")
    return latest.where(F.col("active")).dropDuplicates(["monitor_id", "alert_ts"]).select(
        "monitor_id", "alert_ts", "prev_avg_speed", "avg_speed"
    )


def forecast_anchors(batch: DataFrame, registry: DataFrame) -> DataFrame:
    """(monitor_id, target_ts) of every registered monitor whose inputs the batch touched."""
    return next_minute_anchors(batch, registry)


def forecasts_for_batch(batch: DataFrame, buckets: DataFrame, runs: DataFrame, registry: DataFrame,
                        max_lags: int) -> DataFrame:
    rng = _touched_range(batch, max_lags, max_lags)
    if rng is None:
        return None
    anchors = forecast_anchors(batch, registry)
    return predict(_buckets_between(buckets, *rng), runs, anchors).select(*FORECAST_COLUMNS)


def read_stream_forecasts(spark: SparkSession, path: str) -> DataFrame:
    latest = store.latest_per_key(spark.read.parquet(path), ["monitor_id", "target_ts"], "batch_id")
    return latest.dropDuplicates(["monitor_id", "target_ts"]).select(*FORECAST_COLUMNS)
