"""The minute store: speed sums by arrival, and the bucket table made from them.

`minute_parts` holds, for every monitor and minute, what arrived in each single minute.  It
is partitioned by the day of the bucket and the day of arrival, so a run replaces what its
own arrival days contributed and reads no other messages.  `speed_buckets` adds the parts
up, day by day, for the days a run touched.

A partition can only be replaced by rows, so where nothing is left of a day, a mark with a
vehicle count of 0 takes its place.  Readers leave marks out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from jamcast.functions.timekeys import utc_date
from jamcast.operators.buckets import minute_parts
from jamcast.sources import store

PARTS = "monitor_id string, bucket_ts timestamp, arrival_minute timestamp, speed_sum long, vehicle_count long, bucket_day date, arrival_day date"
REVISIONS = "monitor_id string, bucket_ts timestamp, known_from timestamp, known_until timestamp, speed_sum long, vehicle_count long, bucket_day date"


def days_of(frame: DataFrame, day: Column) -> list[dt.date]:
    """The different days of a frame, a handful per run."""
    return sorted(r[0] for r in frame.select(day).where(day.isNotNull()).distinct().collect())


def write_days(frame: DataFrame, path: str, partition_cols: list[str], day: str) -> list[dt.date]:
    """Replace the partitions present in the frame; returns its different values of `day`, seen while writing."""
    seen = Observation()
    store.overwrite_partitions(frame.observe(seen, F.collect_set(day).alias("days")), path, partition_cols)
    return sorted(seen.get["days"])


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PARTS).parquet(path)


def _with_marks(frame: DataFrame, kept: dict[str, list]) -> DataFrame:
    """The frame and one mark for each combination of partition values in `kept`."""
    if not kept or not next(iter(kept.values())):
        return frame
    marks = frame.sparkSession.createDataFrame(list(zip(*kept.values(), strict=True)), ", ".join(f"{c} date" for c in kept))
    marks = marks.withColumn("vehicle_count", F.lit(0).cast("long"))
    return frame.unionByName(marks, allowMissingColumns=True)


def replace_parts(readings: DataFrame, arrival_days: list[dt.date], path: str) -> list[dt.date]:
    """Replace what these arrival days contributed; returns the bucket days that changed.

    readings: the valid readings that arrived on those days, and no others.
    """
    spark, before = readings.sparkSession, []
    if store.path_exists(spark, path):
        stored = read_parts(spark, path).where(F.col("arrival_day").isin(arrival_days))
        before = stored.select("bucket_day", "arrival_day").distinct().collect()
    parts = minute_parts(readings).withColumns({"bucket_day": utc_date(F.col("bucket_ts")), "arrival_day": utc_date(F.col("arrival_minute"))})
    parts = _with_marks(parts, {c: [r[c] for r in before] for c in ("bucket_day", "arrival_day")})
    return write_days(parts.hint("rebalance", "bucket_day", "arrival_day"), path, ["bucket_day", "arrival_day"], "bucket_day")


def replace_buckets(parts: DataFrame, bucket_days: list[dt.date], path: str) -> None:
    """Add up the parts of these bucket days anew.

    Each file holds a range of monitors of one day, in order, so a reader of some monitors
    skips the other files and pages by their statistics.
    """
    order = ["bucket_day", "monitor_id", "bucket_ts"]
    known = _with_marks(parts.where(F.col("bucket_day").isin(bucket_days)), {"bucket_day": bucket_days})
    sums = known.repartitionByRange("bucket_day", "monitor_id").groupBy(*order).agg(F.sum("speed_sum").alias("speed_sum"), F.sum("vehicle_count").alias("vehicle_count"))
    store.overwrite_partitions(sums.sortWithinPartitions(*order), path, ["bucket_day"])


def revisions(parts: DataFrame) -> DataFrame:
    """Every state a bucket went through: one row per arrival minute that added readings to it.

    A state holds from known_from, the minute after the arrivals, until known_until.  The
    newest has no known_until.
    """
    bucket = Window.partitionBy("bucket_day", "monitor_id", "bucket_ts").orderBy("arrival_minute")
    known = F.timestamp_add("MINUTE", F.lit(1), F.col("arrival_minute"))
    return parts.where("vehicle_count > 0").select(
        "monitor_id", "bucket_ts", known.alias("known_from"), F.lead(known).over(bucket).alias("known_until"),
        F.sum("speed_sum").over(bucket).alias("speed_sum"), F.sum("vehicle_count").over(bucket).alias("vehicle_count"), "bucket_day")


def replace_revisions(parts: DataFrame, bucket_days: list[dt.date], path: str) -> None:
    """Store the revisions of these bucket days."""
    rows = _with_marks(revisions(parts.where(F.col("bucket_day").isin(bucket_days))), {"bucket_day": bucket_days})
    store.overwrite_partitions(rows.hint("rebalance", "bucket_day"), path, ["bucket_day"])


def read_revisions(spark: SparkSession, path: str, at: dt.datetime | None = None) -> DataFrame:
    """All revisions, or the bucket table as it stood at a whole minute."""
    rows = spark.read.schema(REVISIONS).parquet(path).where("vehicle_count > 0")
    if at is not None:
        moment = F.lit(at).cast("timestamp")
        rows = rows.where((F.col("known_from") <= moment) & (F.col("known_until").isNull() | (F.col("known_until") > moment)))
    return rows
