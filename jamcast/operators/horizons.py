"""Models that forecast a monitor's speed class minutes to hours ahead.

A model for horizon h knows nothing later than h minutes before its minute.  It reads the
monitor's and its group's average speed in the last full ten minutes and the last full hour
before that, in the same hour of the day before, and the time of day.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jamcast.functions.speed import FREE_FLOW_SPEED, is_clear
from jamcast.functions.timekeys import bucket_start
from jamcast.operators import models as M
from jamcast.operators.features import corridor_minute_speed
from jamcast.session import settled

HORIZONS = (1, 5, 15, 60, 240, 720)
DAY_MINUTES = 24 * 60
# Lengths in seconds of the periods whose average speeds a model reads.
PERIODS = (600, 3600)


def period_speeds(buckets: DataFrame, neighbors: DataFrame, seconds: int) -> DataFrame:
    """Average speed of each valid target and of its whole group per period: monitor_id, period_ts, own_speed, group_speed."""
    period = bucket_start(F.col("bucket_ts"), seconds).alias("bucket_ts")
    sums = buckets.groupBy("monitor_id", period).agg(F.sum("speed_sum").alias("speed_sum"), F.sum("vehicle_count").alias("vehicle_count"))
    group = corridor_minute_speed(sums, neighbors).select(F.col("target_id").alias("monitor_id"), "bucket_ts", F.col("avg_speed").alias("group_speed"))
    own = sums.select("monitor_id", "bucket_ts", F.try_divide("speed_sum", "vehicle_count").alias("own_speed"))
    return group.join(own, ["monitor_id", "bucket_ts"], "left").withColumnRenamed("bucket_ts", "period_ts")


def _periods_read() -> list[tuple[str, int, Column]]:
    """Name, length and start of each period read for a row of bucket_ts and horizon_minutes."""
    known_until = F.timestamp_add("MINUTE", -F.col("horizon_minutes"), F.col("bucket_ts"))
    return [
        ("recent", 600, F.timestamp_add("MINUTE", F.lit(-10), bucket_start(known_until, 600))),
        ("hour", 3600, F.timestamp_add("HOUR", F.lit(-1), bucket_start(known_until, 3600))),
        ("yesterday", 3600, F.timestamp_add("MINUTE", F.lit(-DAY_MINUTES), bucket_start(F.col("bucket_ts"), 3600))),
    ]


def _vector(speeds: list[str]) -> Column:
    """The speeds, free flow where unknown, and the time of day of bucket_ts."""
    hours = F.hour("bucket_ts") + F.minute("bucket_ts") / 60.0
    turns = [50 * wave(hours * (n * math.pi / 12)) for n in (1, 2, 3) for wave in (F.sin, F.cos)]
    return F.array(*(F.coalesce(s, F.lit(FREE_FLOW_SPEED)) for s in speeds), *turns)


def _speeds_around(buckets: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Per monitor and hour, the speeds of all periods from one hour before it to one hour after.

    They are a map from length in seconds and start in minutes after the hour.
    """
    periods = reduce(DataFrame.unionByName, (period_speeds(buckets, neighbors, s).withColumn("seconds", F.lit(s)) for s in PERIODS))
    sent = periods.withColumn("hour", F.explode(F.array(*(F.timestamp_add("HOUR", F.lit(k), F.date_trunc("hour", "period_ts")) for k in (-1, 0, 1)))))
    entry = F.struct(_place("seconds", "period_ts", "hour").alias("place"), F.struct("own_speed", "group_speed").alias("speeds"))
    return sent.groupBy("monitor_id", "hour").agg(F.map_from_entries(F.collect_list(entry)).alias("around"))


def _place(seconds: Column | str, period: Column | str, hour: Column | str) -> Column:
    return F.struct(F.col(seconds) if isinstance(seconds, str) else seconds, F.timestamp_diff("MINUTE", hour, period).alias("minutes"))


def with_horizon_features(anchors: DataFrame, buckets: DataFrame, neighbors: DataFrame, horizons: Sequence[int] | None = None) -> DataFrame:
    """Adds features to rows of monitor_id, bucket_ts and horizon_minutes; speeds not known by then count as free flow.

    With `horizons`, rows come without a horizon and are taken once for each.  All minutes of
    a monitor's hour look up their speeds together, so the joins handle hours, not minutes.
    """
    key = ["monitor_id", "asked_hour"] + ([] if horizons else ["horizon_minutes"])
    rest = [c for c in anchors.columns if c not in key]
    hours = anchors.withColumn("asked_hour", F.date_trunc("hour", "bucket_ts")).groupBy(*key).agg(F.collect_list(F.struct(*rest)).alias("rows"))
    if horizons:
        hours = hours.withColumn("horizon_minutes", F.explode(F.array(*map(F.lit, horizons))))
    around = _speeds_around(buckets, neighbors)
    known_hour = F.date_trunc("hour", F.timestamp_add("MINUTE", -F.col("horizon_minutes"), F.col("asked_hour")))
    day_before = F.timestamp_add("MINUTE", F.lit(-DAY_MINUTES), F.col("asked_hour"))
    joined = hours.withColumns({"known_hour": known_hour, "day_before": day_before})
    for hour in ("known_hour", "day_before"):
        joined = joined.join(around.select("monitor_id", F.col("hour").alias(hour), F.col("around").alias(f"{hour}_speeds")), ["monitor_id", hour], "left")
    out, speeds = joined.select("*", F.inline("rows")), []
    for name, seconds, period in _periods_read():
        hour = "day_before" if name == "yesterday" else "known_hour"
        out = out.withColumn(name, F.try_element_at(f"{hour}_speeds", _place(F.lit(seconds).alias("seconds"), period, hour)))
        speeds += [f"{name}.own_speed", f"{name}.group_speed"]
    return out.withColumn("features", _vector(speeds)).select(*anchors.columns, *(["horizon_minutes"] if horizons else []), "features")


def horizon_models(labels: DataFrame, buckets: DataFrame, neighbors: DataFrame, horizons: Sequence[int] = HORIZONS,
                   reg_param: float = 0.0001) -> tuple[DataFrame, DataFrame]:
    """Fit a model per target and horizon; returns the models and their accuracy beside a constant guess.

    labels: monitor_id, bucket_ts, speed_class, in_train.  The constant guess is the class
    that is most frequent in the target's training rows, the lowest on ties.
    """
    key = ["monitor_id", "horizon_minutes"]
    samples = with_horizon_features(labels, buckets, neighbors, horizons)
    tested = settled(M.fit_and_test(samples, key, [(True, reg_param)]))
    fitted, scores = tested.select(*key, "weights", "intercepts", "n_train"), tested.select(*key, "correct")
    classes = labels.groupBy("monitor_id", "speed_class").agg(F.count_if("in_train").alias("train"), F.count_if(~F.col("in_train")).alias("test"))
    all_classes = Window.partitionBy("monitor_id")
    guess = F.max_by("test", F.struct("train", -F.col("speed_class"))).over(all_classes)
    constant = classes.select("monitor_id", guess.alias("guessed"), F.sum("train").over(all_classes).alias("train"), F.sum("test").over(all_classes).alias("test")).distinct()
    return fitted, fitted.select(*key).join(constant, "monitor_id").join(scores, key, "left").select(
        *key, F.col("train").alias("n_train"), F.col("test").alias("n_test"), F.try_divide(F.coalesce("correct", F.lit(0)), "test").alias("accuracy"),
        F.try_divide("guessed", "test").alias("baseline_accuracy"))


def arrivals(readings: DataFrame, legacy: DataFrame) -> DataFrame:
    """How the merged bucket history came about: monitor_id, bucket_ts, at, speed_sum and vehicle_count to add then.

    A legacy minute is known when it has ended.  The first reading of the same minute takes
    its place, so the legacy sums are taken off again at that moment.
    """
    minute = ["monitor_id", "bucket_ts"]
    single = readings.select("monitor_id", F.date_trunc("minute", "event_ts").alias("bucket_ts"), F.col("arrival_ts").alias("at"),
                             F.col("speed").cast("long").alias("speed_sum"), F.lit(1).cast("long").alias("vehicle_count"))
    old = legacy.select(*minute, F.timestamp_add("MINUTE", F.lit(1), F.col("bucket_ts")).alias("at"), "speed_sum", "vehicle_count")
    first = single.groupBy(*minute).agg(F.min("at").alias("first"))
    replaced = old.join(first, minute).select(*minute, F.greatest("at", "first").alias("at"), (-F.col("speed_sum")).alias("speed_sum"), (-F.col("vehicle_count")).alias("vehicle_count"))
    return single.unionByName(old).unionByName(replaced)


def with_features_as_known(anchors: DataFrame, arrived: DataFrame, neighbors: DataFrame) -> DataFrame:
    """The features of with_horizon_features as they stood at each row's known_at.

    anchors: monitor_id, bucket_ts, horizon_minutes and known_at, each combination once;
    arrived: see arrivals.  Lookups and arrivals of one monitor and period are put in order of
    time, and a running sum gives each lookup the period as it stood then.
    """
    reads = F.explode(F.array(*(F.struct(F.lit(name).alias("name"), F.lit(seconds).alias("seconds"), period.alias("period"))
                                for name, seconds, period in _periods_read()))).alias("read")
    wanted = anchors.select(F.struct("monitor_id", "bucket_ts", "horizon_minutes", "known_at").alias("anchor"), reads)
    listed = neighbors.select(F.col("target_id").alias("owner"), F.col("neighbor_id").alias("monitor_id"), F.lit(True).alias("listed"))
    lookups = wanted.select("anchor", "read", F.col("anchor.monitor_id").alias("owner")).join(listed, "owner").drop("owner").unionByName(
        wanted.select("anchor", "read", F.col("anchor.monitor_id").alias("monitor_id"), F.lit(False).alias("listed")))
    place = ["monitor_id", "seconds", "period"]
    lookups = lookups.select("monitor_id", "read.seconds", "read.period", F.col("anchor.known_at").alias("at"), "anchor", "read.name", "listed")
    periods = F.inline(F.array(*(F.struct(F.lit(s).alias("seconds"), bucket_start(F.col("bucket_ts"), s).alias("period")) for s in PERIODS)))
    sums = arrived.select("monitor_id", "at", "speed_sum", "vehicle_count", periods).join(lookups.select(*place).distinct(), place, "left_semi")
    so_far = Window.partitionBy(*place).orderBy("at")  # takes in arrivals of the same instant
    found = sums.unionByName(lookups, allowMissingColumns=True).withColumns(
        {c: F.sum(c).over(so_far) for c in ("speed_sum", "vehicle_count")}).where("anchor IS NOT NULL")

    def speed(name: str, group: bool) -> Column:
        mine = (F.col("name") == name) & (F.col("listed") == group)
        return F.try_divide(F.sum(F.when(mine, F.col("speed_sum"))), F.sum(F.when(mine, F.col("vehicle_count"))))

    names = [name for name, _, _ in _periods_read()]
    speeds = [f"{name}_{part}" for name in names for part in ("own", "group")]
    known = found.groupBy("anchor").agg(*(speed(name, part == "group").alias(f"{name}_{part}") for name in names for part in ("own", "group")))
    # As in period_speeds, a monitor's own speed counts only beside one of its group.
    own = {f"{name}_own": F.when(F.col(f"{name}_group").isNotNull(), F.col(f"{name}_own")) for name in names}
    return known.withColumns(own).select("anchor.*", *speeds).withColumn("features", _vector(speeds)).drop(*speeds)


def answer_ahead(requests: DataFrame, fitted: DataFrame, arrived: DataFrame, neighbors: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Answer each request with the model of the smallest horizon that reaches from its submission to its target.

    requests: source, request_id, monitor_id, target_ts, submitted_at; fitted: one model per
    monitor_id and horizon_minutes.  Horizon, class and verdict are null without such a model.
    """
    lead = F.unix_micros("target_ts") - F.unix_micros("submitted_at")
    horizon = F.coalesce(*(F.when(lead <= h * 60_000_000, F.lit(h)) for h in sorted(horizons)))
    key = ["monitor_id", "horizon_minutes"]
    asked = requests.withColumn("horizon_minutes", horizon).withColumnsRenamed({"target_ts": "bucket_ts", "submitted_at": "known_at"})
    anchors = asked.select(*key, "bucket_ts", "known_at").distinct().join(fitted.select(*key), key, "left_semi")
    vectors = with_features_as_known(anchors, arrived, neighbors).join(fitted.select(*key, "weights", "intercepts"), key)
    classes = M.with_predicted_class(vectors, "features", "weights", "intercepts").select(*key, "bucket_ts", "known_at", "predicted_class")
    answered = asked.join(classes, [*key, "bucket_ts", "known_at"], "left")
    return answered.select("source", "request_id", "monitor_id", F.col("bucket_ts").alias("target_ts"),
                           F.when(F.col("predicted_class").isNotNull(), F.col("horizon_minutes")).alias("horizon_minutes"),
                           "predicted_class", is_clear("predicted_class").alias("is_clear"))
