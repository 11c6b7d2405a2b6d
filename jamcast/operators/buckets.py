"""Readings -> per-monitor speed buckets, sliding windows and the verdicts drawn from them.

Buckets keep the mergeable pair (speed_sum, vehicle_count), never an average, so
partial aggregates from map tasks, micro-batches or the legacy store combine exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jamcast.functions.speed import average_speed, is_clear, speed_class
from jamcast.functions.timekeys import bucket_start, utc_date
from jamcast.session import settled

BUCKET_COLUMNS = ["monitor_id", "bucket_ts", "speed_sum", "vehicle_count", "bucket_day"]


def speed_buckets(readings: DataFrame, bucket_seconds: int = 60, ts_col: str = "event_ts") -> DataFrame:
    """Sum and count of speeds per monitor and fixed bucket of event time (tumbling windows)."""
    return (
        readings.groupBy("monitor_id", bucket_start(F.col(ts_col), bucket_seconds).alias("bucket_ts"))
        .agg(F.sum("speed").cast("long").alias("speed_sum"), F.count(F.lit(1)).alias("vehicle_count"))
        .withColumn("bucket_day", utc_date(F.col("bucket_ts")))
    )


def minute_parts(readings: DataFrame) -> DataFrame:
    """Speed sum and vehicle count per monitor, minute of the event and minute of arrival."""
    minute, arrival = F.date_trunc("minute", "event_ts").alias("bucket_ts"), F.date_trunc("minute", "arrival_ts").alias("arrival_minute")
    return readings.groupBy("monitor_id", minute, arrival).agg(F.sum("speed").cast("long").alias("speed_sum"), F.count(F.lit(1)).alias("vehicle_count"))


def bucket_averages(buckets: DataFrame) -> DataFrame:
    """(monitor_id, bucket_ts, avg_speed) for non-empty buckets."""
    return buckets.where(F.col("vehicle_count") > 0).select(
        "monitor_id", "bucket_ts", average_speed("speed_sum", "vehicle_count").alias("avg_speed")
    )


def with_exact_lags(df: DataFrame, values: list[str], lags: list[int], bucket_seconds: int = 60,
                    key: str = "monitor_id", ts: str = "bucket_ts") -> DataFrame:
    """Each row with the same key's values exactly k buckets earlier (`<value>_lag<k>`, null when absent).

    Every row sends its values to itself and forward to the buckets that look back at it,
    and one aggregate keyed by (key, bucket) collects them.  The key includes the bucket,
    so one busy monitor spreads over many tasks, and map-side combining keeps the
    shuffle small.  Earlier rows at other distances are never used.
    """
    ks = [0] + list(lags)
    fanned = df.select(key, ts, *values, F.explode(F.array(*[F.lit(k) for k in ks])).alias("_k")).select(
        key,
        F.timestamp_add("SECOND", F.col("_k") * F.lit(bucket_seconds), F.col(ts)).alias(ts),
        "_k",
        *values,
    )
    aggs = [F.max(F.when(F.col("_k") == 0, F.lit(1))).alias("_own")]
    for k in ks:
        suffix = "" if k == 0 else f"_lag{k}"
        aggs += [F.max(F.when(F.col("_k") == k, F.col(v))).alias(f"{v}{suffix}") for v in values]
    return fanned.groupBy(key, ts).agg(*aggs).where(F.col("_own").isNotNull()).drop("_own")


def congestion_map(buckets: DataFrame) -> DataFrame:
    """Average speed, class and verdict for every observed bucket."""
    avg = average_speed("speed_sum", "vehicle_count")
    return (
        buckets.where(F.col("vehicle_count") > 0)
        .select("monitor_id", "bucket_ts", "speed_sum", "vehicle_count", avg.alias("avg_speed"))
        .withColumn("speed_class", speed_class("avg_speed"))
        .withColumn("is_clear", is_clear("speed_class"))
    )


def hourly_speed_summary(readings: DataFrame) -> DataFrame:
    """Average speed, class and verdict per monitor and hour: the minimal end-to-end slice."""
    hourly = speed_buckets(readings, 3600)
    return congestion_map(hourly).select(
        "monitor_id",
        F.col("bucket_ts").alias("hour_ts"),
        "speed_sum",
        "vehicle_count",
        "avg_speed",
        "speed_class",
        "is_clear",
    )


def sliding_windows(readings: DataFrame, size_seconds: int = 20, slide_seconds: int = 10) -> DataFrame:
    """Speed sum and count per monitor over event-time windows [s, s + size) for s on the slide grid."""
    w = F.window("event_ts", f"{size_seconds} seconds", f"{slide_seconds} seconds")
    return (
        readings.groupBy("monitor_id", w.alias("w"))
        .agg(F.sum("speed").cast("long").alias("speed_sum"), F.count(F.lit(1)).alias("vehicle_count"))
        .select(
            "monitor_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "speed_sum",
            "vehicle_count",
        )
    )


def last_window_per_minute(windows: DataFrame) -> DataFrame:
    """For each monitor and minute, the non-empty window with the latest end inside that minute.

    A window ending exactly on the minute belongs to the new minute; the minute is read
    from window_end itself, never from a second window() (which dates a window by its
    end minus one microsecond).
    """
    minute = F.date_trunc("minute", F.col("window_end"))
    best = F.max_by(F.struct("window_end", "speed_sum", "vehicle_count"), F.col("window_end"))
    return (
        windows.where(F.col("vehicle_count") > 0)
        .groupBy("monitor_id", minute.alias("bucket_ts"))
        .agg(best.alias("b"))
        .select(
            "monitor_id",
            "bucket_ts",
            F.col("b.window_end").alias("window_end"),
            F.col("b.speed_sum").alias("speed_sum"),
            F.col("b.vehicle_count").alias("vehicle_count"),
            utc_date(F.col("bucket_ts")).alias("bucket_day"),
        )
    )


def congestion_episodes(cmap: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Maximal runs of consecutive congested buckets per monitor (gaps-and-islands).

    Islands are found inside each (monitor, day) with one window pass (bucket index minus
    row number), so no task holds more than one day of one monitor.  Only islands that touch
    a day boundary can continue into the next day; those few are chained with a second
    gaps-and-islands over island rows and merged.
    """
    per_day = 86400 // bucket_seconds
    congested = cmap.where(~F.col("is_clear")).select(
        "monitor_id",
        F.floor(F.unix_seconds("bucket_ts") / F.lit(bucket_seconds)).cast("long").alias("_idx"),
        "vehicle_count",
        "speed_sum",
    ).withColumn("_day", F.floor(F.col("_idx") / F.lit(per_day)))
    in_day = Window.partitionBy("monitor_id", "_day").orderBy("_idx")
    islands = (
        congested.withColumn("_grp", F.col("_idx") - F.row_number().over(in_day))
        .groupBy("monitor_id", "_day", "_grp")
        .agg(
            F.min("_idx").alias("_start"),
            F.max("_idx").alias("_end"),
            F.count(F.lit(1)).alias("minutes"),
            F.sum("vehicle_count").cast("long").alias("vehicles"),
            F.sum("speed_sum").cast("long").alias("_speed_sum"),
        )
    )
    edge = (F.pmod(F.col("_start"), F.lit(per_day)) == 0) | (F.pmod(F.col("_end"), F.lit(per_day)) == per_day - 1)
    chain_order = Window.partitionBy("monitor_id").orderBy("_start")
    edges = islands.where(edge).withColumn(
        "_new", F.coalesce(F.lag("_end").over(chain_order) + 1 != F.col("_start"), F.lit(True)).cast("int")
    ).withColumn("_chain", F.sum("_new").over(chain_order.rowsBetween(Window.unboundedPreceding, 0)))
    stitched = edges.groupBy("monitor_id", "_chain").agg(
        F.min("_start").alias("_start"),
        F.max("_end").alias("_end"),
        F.sum("minutes").alias("minutes"),
        F.sum("vehicles").alias("vehicles"),
        F.sum("_speed_sum").alias("_speed_sum"),
    )
    cols = ["monitor_id", "_start", "_end", "minutes", "vehicles", "_speed_sum"]
    every = islands.where(~edge).select(*cols).unionByName(stitched.select(*cols))
    return every.select(
        "monitor_id",
        F.timestamp_seconds(F.col("_start") * F.lit(bucket_seconds)).alias("start_ts"),
        F.timestamp_seconds(F.col("_end") * F.lit(bucket_seconds)).alias("end_ts"),
        F.col("minutes").cast("long").alias("minutes"),
        F.col("vehicles").cast("long").alias("vehicles"),
        (F.col("_speed_sum") / F.col("vehicles")).cast("double").alias("avg_speed"),
    )


def sensor_silence_gaps(buckets: DataFrame, min_gap_minutes: int = 15) -> DataFrame:
    """Stretches longer than min_gap_minutes between consecutive buckets of a monitor.

    Consecutive pairs inside a day come from a window over (monitor, day); pairs that span
    days link a day's first bucket to the last bucket of the monitor's previous reporting
    day, found on a one-row-per-monitor-day summary.  No task holds a monitor's whole
    history.
    """
    # Stored once, as the pairs inside days and those across them both need it.
    b = settled(buckets.select("monitor_id", "bucket_ts", utc_date(F.col("bucket_ts")).alias("_day")))
    in_day = Window.partitionBy("monitor_id", "_day").orderBy("bucket_ts")
    within = b.select("monitor_id", F.lag("bucket_ts").over(in_day).alias("last_seen"), "bucket_ts")
    days = b.groupBy("monitor_id", "_day").agg(F.min("bucket_ts").alias("_first"), F.max("bucket_ts").alias("_last"))
    by_day = Window.partitionBy("monitor_id").orderBy("_day")
    across = days.select("monitor_id", F.lag("_last").over(by_day).alias("last_seen"), F.col("_first").alias("bucket_ts"))
    pairs = within.unionByName(across).where(F.col("last_seen").isNotNull())
    gap_minutes = (F.unix_seconds("bucket_ts") - F.unix_seconds("last_seen")) / F.lit(60)
    return pairs.where(gap_minutes > min_gap_minutes).select(
        "monitor_id",
        "last_seen",
        F.col("bucket_ts").alias("next_seen"),
        (F.floor(gap_minutes) - 1).cast("long").alias("silent_minutes"),
    )


def congestion_share_by_hour(cmap: DataFrame) -> DataFrame:
    """Share of observed minutes that were congested, per monitor and UTC hour of day."""
    return (
        cmap.groupBy("monitor_id", F.hour("bucket_ts").alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("observed_minutes"),
            F.count(F.when(~F.col("is_clear"), 1)).alias("congested_minutes"),
        )
        .withColumn("congested_share", (F.col("congested_minutes") / F.col("observed_minutes")).cast("double"))
    )


def congestion_onsets(cmap: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Minutes where a monitor turns from clear (the bucket exactly one minute before) to congested."""
    framed = with_exact_lags(cmap.select("monitor_id", "bucket_ts", "avg_speed", "is_clear"),
                             ["avg_speed", "is_clear"], [1], bucket_seconds)
    return framed.where(F.col("is_clear_lag1") & ~F.col("is_clear")).select(
        "monitor_id", F.col("bucket_ts").alias("alert_ts"), F.col("avg_speed_lag1").alias("prev_avg_speed"), "avg_speed"
    )


def speed_against_history(buckets: DataFrame) -> DataFrame:
    """Each monitor's speed in an hour beside its speed at that hour of day on all earlier dates.

    Hours without an earlier date have no row.  A window holds one row per day of one
    monitor's hour.
    """
    hourly = buckets.groupBy("monitor_id", F.date_trunc("hour", "bucket_ts").alias("hour_ts")).agg(
        F.sum("speed_sum").alias("speeds"), F.sum("vehicle_count").alias("vehicles"))
    earlier = Window.partitionBy("monitor_id", F.hour("hour_ts")).orderBy("hour_ts").rowsBetween(Window.unboundedPreceding, -1)
    compared = hourly.select(
        "monitor_id", "hour_ts", average_speed("speeds", "vehicles").alias("avg_speed"), F.count("*").over(earlier).alias("earlier_days"),
        average_speed(F.sum("speeds").over(earlier), F.sum("vehicles").over(earlier)).alias("typical_speed"))
    return compared.where("earlier_days > 0").withColumn("speed_ratio", F.try_divide("avg_speed", "typical_speed"))
