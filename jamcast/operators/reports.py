"""Activity and traffic reports over decoded readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jamcast.functions.speed import speed_class
from jamcast.functions.timekeys import utc_date


def daily_monitor_activity(readings: DataFrame) -> DataFrame:
    """Readings, speed statistics, observed minutes and first/last times per monitor and day."""
    return readings.groupBy("monitor_id", utc_date(F.col("event_ts")).alias("event_day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("speed").cast("double").alias("avg_speed"),
        F.min("speed").alias("min_speed"),
        F.max("speed").alias("max_speed"),
        F.count_distinct(F.date_trunc("minute", "event_ts")).alias("observed_minutes"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )


def network_minute_speed(readings: DataFrame) -> DataFrame:
    """Monitors reporting, vehicles and mean speed over the whole network per minute."""
    return readings.groupBy(F.date_trunc("minute", "event_ts").alias("minute_ts")).agg(
        F.count_distinct("monitor_id").alias("monitors"),
        F.count(F.lit(1)).alias("vehicles"),
        F.avg("speed").cast("double").alias("avg_speed"),
    )


def busiest_monitors(readings: DataFrame, top_n: int = 10) -> DataFrame:
    """The top_n monitors by valid readings; ties go to the smaller id.

    The aggregate is per monitor and the sort is a distributed top-k (TakeOrderedAndProject),
    so only top_n rows ever meet in one task.
    """
    counts = readings.groupBy("monitor_id").agg(F.count(F.lit(1)).alias("readings"))
    top = counts.orderBy(F.desc("readings"), F.asc("monitor_id")).limit(top_n)
    place = F.row_number().over(Window.orderBy(F.desc("readings"), F.asc("monitor_id")))
    return top.select(place.cast("int").alias("place"), "monitor_id", "readings")


def speed_percentiles_hourly(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 85th percentile speed per monitor and hour (GK sketch, rank error 1/accuracy)."""
    q = F.percentile_approx("speed", [0.5, 0.85], accuracy)
    return (
        readings.groupBy("monitor_id", F.date_trunc("hour", "event_ts").alias("hour_ts"))
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select(
            "monitor_id",
            "hour_ts",
            "readings",
            F.col("_q")[0].cast("int").alias("p50_speed"),
            F.col("_q")[1].cast("int").alias("p85_speed"),
        )
    )


def speed_distribution_daily(readings: DataFrame) -> DataFrame:
    """Readings per monitor, day and individual-vehicle speed class."""
    return readings.groupBy(
        "monitor_id", utc_date(F.col("event_ts")).alias("event_day"), speed_class(F.col("speed")).alias("speed_class")
    ).agg(F.count(F.lit(1)).alias("readings"))


def unconfigured_monitors(readings: DataFrame, links: DataFrame) -> DataFrame:
    """Monitors that report but appear in no neighbour configuration, as target or neighbour.

    Readings are reduced to one row per monitor before the anti-join, so the join sees
    two tables of monitor cardinality.
    """
    per_monitor = readings.groupBy("monitor_id").agg(
        F.count(F.lit(1)).alias("readings"), F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts")
    )
    configured = (
        links.select(F.col("target_id").alias("monitor_id"))
        .unionByName(links.select(F.explode("neighbor_ids").alias("monitor_id")))
        .where(F.col("monitor_id").isNotNull())
        .distinct()
    )
    return per_monitor.join(configured, "monitor_id", "left_anti")
