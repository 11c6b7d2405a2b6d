"""Tables the jobs keep: day-partitioned buckets, the decoded-message table, model history,
evaluation log and forecasts.

Parquet has no MERGE, so upserts are expressed as
* dynamic partition overwrite, for tables whose rows are fully determined by a partition
  (a re-run of a day replaces that day), or
* append with a monotonically increasing run id, and "latest run per key" on read
  (forecasts), which makes a replayed write harmless.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jamcast import schemas


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace exactly the partitions present in df; other partitions stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def append(df: DataFrame, path: str, partition_cols: list[str] | None = None) -> None:
    w = df.write.mode("append")
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    w.parquet(path)


def read_buckets(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Read a day-partitioned bucket table, pruning day folders when a time range is given."""
    df = spark.read.schema(schemas.SPEED_BUCKETS).parquet(path).where("vehicle_count > 0")
    if start is not None:
        s = F.lit(start).cast("timestamp")
        df = df.where((F.col("bucket_day") >= F.to_date(s)) & (F.col("bucket_ts") >= s))
    if end is not None:
        e = F.lit(end).cast("timestamp")
        df = df.where((F.col("bucket_day") <= F.to_date(e)) & (F.col("bucket_ts") <= e))
    return df.select("monitor_id", "bucket_ts", "speed_sum", "vehicle_count", "bucket_day")


def new_run_id() -> int:
    """Run ids rise with wall-clock time (milliseconds), so 'latest run' is well defined."""
    return int(time.time() * 1000)


def latest_per_key(df: DataFrame, keys: list[str], run_col: str = "run_id") -> DataFrame:
    """Rows of the greatest run per key: the read side of an append-only upsert."""
    latest = F.max(run_col).over(Window.partitionBy(*keys))
    return df.withColumn("_latest", latest).where(F.col(run_col) == F.col("_latest")).drop("_latest")


def upsert(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Append a run of rows; read_upserted keeps one row per key."""
    append(df.withColumn("run_id", F.lit(new_run_id()).cast("long")), path, partition_cols)


def read_upserted(spark: SparkSession, path: str, keys: list[str], prefer: Column | None = None) -> DataFrame:
    """One row per key: the one that `prefer` ranks highest, then that of the latest run."""
    rows = spark.read.parquet(path)
    values = [c for c in rows.columns if c not in (*keys, "run_id")]
    rank = F.struct(*([prefer.alias("prefer")] if prefer is not None else []), "run_id")
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), rank).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in values])


def upsert_forecasts(forecasts: DataFrame, path: str, run_id: int | None = None) -> int:
    """Append a run of forecasts keyed by (monitor_id, target_ts); readers keep the latest run."""
    rid = new_run_id() if run_id is None else run_id
    overwrite_partitions(forecasts.withColumn("run_id", F.lit(rid).cast("long")), path, ["run_id"])
    return rid


def read_forecasts(spark: SparkSession, path: str) -> DataFrame:
    return latest_per_key(spark.read.parquet(path), ["monitor_id", "target_ts"]).drop("run_id")
