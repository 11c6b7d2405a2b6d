"""Feature vectors from neighbours' recent buckets, and the labels they predict.

For an owner (a target, or a monitor scored by a model) with an ordered list N of length L,
`lags` buckets of history and anchor bucket T, the vector is

    x[(lags - k) * L + pos] = average of N[pos]'s bucket at T - k, for k = lags .. 1,
                              or default_speed when that bucket is absent,

oldest bucket first and list order within a bucket.  A gap takes the default, never an
earlier value, and nothing at or after T is read.

Two plans build the same vectors:

* forward_features: each monitor's buckets are packed into rows of an hour, which go to the
  owners that read them and are grouped by (owner, hour).  One join with the (small) layout,
  and few rows to shuffle; used when anchors are the owners' own buckets (training history,
  scoring).
* anchored_features: every anchor looks up its lags x L buckets with an equi-join.  Used
  when anchors are few and arbitrary (forecast requests); anchors without any data still
  get a full vector of defaults.

Neither uses a dense monitor-by-time grid, a range join or a pivot on ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jamcast.functions.speed import ERROR_SPEED, FREE_FLOW_SPEED, average_speed, speed_class
from jamcast.operators.buckets import bucket_averages, minute_parts, sensor_silence_gaps
from jamcast.session import settled

DEFAULT_LAGS = 3
# Buckets of a monitor that travel together in one row.
SERIES_SPAN = 60
SAMPLE_COLUMNS = ["monitor_id", "bucket_ts", "features", "speed_class"]


def target_layout(neighbors: DataFrame, lags: int = DEFAULT_LAGS, default_speed: float = FREE_FLOW_SPEED) -> DataFrame:
    """Layout rows (owner_id, neighbor_id, pos, n_neighbors, lags, default_speed) from the neighbour table."""
    return neighbors.select(
        F.col("target_id").alias("owner_id"),
        "neighbor_id",
        "pos",
        "n_neighbors",
        F.lit(lags).cast("int").alias("lags"),
        F.lit(float(default_speed)).alias("default_speed"),
    )


def owner_params(layout: DataFrame) -> DataFrame:
    """One row per owner: (owner_id, n_neighbors, lags, default_speed)."""
    return layout.select("owner_id", "n_neighbors", "lags", "default_speed").dropDuplicates(["owner_id"])


def _slot(lags, k, n, pos):
    return (lags - k) * n + pos


def _observed_slots() -> Column:
    """The observed (slot, average) pairs of one anchor as a map; a slot has at most one value."""
    return F.map_from_entries(F.collect_list(F.when(F.col("slot").isNotNull(), F.struct("slot", "avg_speed")))).alias("_slots")


def _assemble(grouped: DataFrame, params: DataFrame) -> DataFrame:
    """Dense vector per anchor, gaps filled with the owner's default speed."""
    vec = F.transform(
        F.sequence(F.lit(0), F.col("lags") * F.col("n_neighbors") - 1),
        lambda i: F.coalesce(F.try_element_at(F.col("_slots"), i), F.col("default_speed")),
    )
    observed = F.coalesce(F.size(F.col("_slots")), F.lit(0)).cast("long")
    return grouped.join(params, "owner_id").withColumns({"features": vec, "observed_slots": observed}).drop("_slots")


def forward_features(avgs: DataFrame, layout: DataFrame, label_owners: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Vectors for every owner's own buckets, from the packed series of the monitors they read.

    avgs: (monitor_id, bucket_ts, avg_speed); layout: owner layout rows; label_owners:
    (owner_id) whose own buckets are the anchors; where owners are no monitors, role_monitor
    names the monitor.  One join against a small role table sends every block of buckets
    both to the owners whose features it fills, in its own and the following blocks, and to
    the owner it labels, so the bucket table is read once.
    Returns (owner_id, anchor_ts, label_avg, features, observed_slots, n_neighbors, lags).
    """
    roles = layout.select(
        "owner_id", F.col("neighbor_id").alias("role_monitor"), "pos", "n_neighbors", "lags", F.lit(False).alias("is_label")
    ).unionByName(
        label_owners.select(
            "owner_id",
            F.col("role_monitor" if "role_monitor" in label_owners.columns else "owner_id").alias("role_monitor"),
            F.lit(None).cast("int").alias("pos"),
            F.lit(None).cast("int").alias("n_neighbors"),
            F.lit(0).alias("lags"),
            F.lit(True).alias("is_label"),
        )
    )
    span = F.lit(SERIES_SPAN)
    number = F.floor(F.unix_seconds("bucket_ts") / F.lit(bucket_seconds))
    entry = F.struct(F.pmod(number, span).cast("int").alias("place"), "avg_speed")
    series = avgs.groupBy("monitor_id", F.floor(number / span).alias("block")).agg(F.map_from_entries(F.collect_list(entry)).alias("seen")).select(
        "monitor_id", "block", F.transform(F.sequence(F.lit(0), span - 1), lambda i: F.try_element_at(F.col("seen"), i)).alias("speeds"))
    later = F.explode(F.sequence(F.lit(0), F.ceil(F.col("lags") / span).cast("int"))).alias("later")
    sent = series.join(roles, F.col("monitor_id") == F.col("role_monitor")).select("owner_id", "block", "pos", "n_neighbors", "is_label", "speeds", later)
    part = F.struct((F.col("later") * F.col("n_neighbors") + F.col("pos")).alias("part"), "speeds")
    blocks = sent.groupBy("owner_id", (F.col("block") + F.col("later")).alias("block")).agg(
        F.any_value(F.when(F.col("is_label"), F.col("speeds")), F.lit(True)).alias("own"),
        F.map_from_entries(F.collect_list(F.when(~F.col("is_label"), part))).alias("parts"))
    anchors = blocks.where("own IS NOT NULL").join(owner_params(layout), "owner_id").select(
        "owner_id", "block", "parts", "n_neighbors", "lags", "default_speed", F.posexplode("own").alias("place", "label_avg")).where("label_avg IS NOT NULL")

    def observed(slot: Column) -> Column:
        at = F.col("place") - F.col("lags") + F.floor(slot / F.col("n_neighbors")).cast("int")
        earlier = -F.floor(at / span).cast("int")
        return F.get(F.try_element_at(F.col("parts"), earlier * F.col("n_neighbors") + F.pmod(slot, F.col("n_neighbors"))), at + earlier * span)

    found = F.transform(F.sequence(F.lit(0), F.col("lags") * F.col("n_neighbors") - 1), observed)
    return anchors.select(
        "owner_id",
        F.timestamp_seconds((F.col("block") * span + F.col("place")) * F.lit(bucket_seconds)).alias("anchor_ts"),
        "label_avg",
        F.transform(found, lambda v: F.coalesce(v, F.col("default_speed"))).alias("features"),
        F.size(F.array_compact(found)).cast("long").alias("observed_slots"),
        "n_neighbors",
        "lags",
    )


def anchored_features(anchors: DataFrame, layout: DataFrame, avgs: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Vectors for arbitrary anchors (owner_id, anchor_ts) by looking up each slot's bucket.

    Every anchor whose owner has a layout gets a row, even with no data at all.
    Returns (owner_id, anchor_ts, features, observed_slots, n_neighbors, lags).
    """
    k = F.explode(F.sequence(F.lit(1), F.col("lags"))).alias("k")
    lookups = (
        anchors.select("owner_id", "anchor_ts")
        .join(layout, "owner_id")
        .select("owner_id", "anchor_ts", "neighbor_id", "pos", "n_neighbors", "lags", k)
        .select(
            "owner_id",
            "anchor_ts",
            F.col("neighbor_id").alias("monitor_id"),
            F.timestamp_add("SECOND", -F.col("k") * F.lit(bucket_seconds), F.col("anchor_ts")).alias("bucket_ts"),
            _slot(F.col("lags"), F.col("k"), F.col("n_neighbors"), F.col("pos")).alias("slot"),
        )
    )
    found = lookups.join(avgs, ["monitor_id", "bucket_ts"], "inner")
    grouped = found.groupBy("owner_id", "anchor_ts").agg(_observed_slots())
    with_all = anchors.select("owner_id", "anchor_ts").join(grouped, ["owner_id", "anchor_ts"], "left")
    return _assemble(with_all, owner_params(layout)).select(
        "owner_id", "anchor_ts", "features", "observed_slots", "n_neighbors", "lags"
    )


# Minutes this far apart share a number, so a set of numbers has at most a million members.
MINUTE_NUMBERS = 1 << 20


def _minute_number(ts: Column | str) -> Column:
    return F.pmod(F.floor(F.unix_seconds(ts) / F.lit(60)), F.lit(MINUTE_NUMBERS)).cast("int")


def needed_minutes(anchors: DataFrame, layout: DataFrame, nearest_lag: int = 1) -> DataFrame:
    """Numbers of the minutes that the vectors of these anchors (owner_id, anchor_ts) read.

    nearest_lag=0 adds the anchors' own minutes.  Two years apart, minutes share a number:
    the set is for filtering, and its size is bounded whatever is asked for.
    """
    lags = F.explode(F.sequence(F.lit(nearest_lag), F.greatest("lags", F.lit(nearest_lag)))).alias("k")
    read = anchors.join(owner_params(layout), "owner_id").select("anchor_ts", lags)
    return read.select(_minute_number(F.timestamp_add("MINUTE", -F.col("k"), F.col("anchor_ts"))).alias("needed")).distinct()


def at_minutes(frame: DataFrame, ts: str, minutes: DataFrame) -> DataFrame:
    """Rows whose time lies in one of the needed minutes, and some two years before or after."""
    return frame.join(F.broadcast(minutes), _minute_number(ts) == F.col("needed"), "left_semi")


def features_as_known(anchors: DataFrame, layout: DataFrame, readings: DataFrame, parts: DataFrame | None = None) -> DataFrame:
    """Vectors for anchors (owner_id, anchor_ts, known_at) from the readings that had arrived by known_at.

    parts are the readings summed by minute of arrival (see sources.minutes), by default
    computed here.  Single readings are only needed from the minutes in which a lookup was
    made.  Lookups and arrivals of one monitor and minute are put in order of time, and a
    running sum gives each lookup the bucket as it stood then; no arrival is paired with a lookup.
    Every anchor whose owner has a layout gets a row.  Returns (owner_id, features).
    """
    k = F.explode(F.sequence(F.lit(1), F.col("lags"))).alias("k")
    lookups = anchors.join(layout, "owner_id").select("*", k).select(
        F.col("neighbor_id").alias("monitor_id"), F.timestamp_add("MINUTE", -F.col("k"), F.col("anchor_ts")).alias("bucket_ts"),
        F.col("known_at").alias("at"), F.lit(None).cast("long").alias("speed_sum"), F.lit(None).cast("long").alias("vehicle_count"), "owner_id",
        _slot(F.col("lags"), F.col("k"), F.col("n_neighbors"), F.col("pos")).alias("slot"))
    bucket = ["monitor_id", "bucket_ts"]
    asked = lookups.select(*bucket, F.date_trunc("minute", "at").alias("arrival_minute")).distinct()
    whole = (minute_parts(readings) if parts is None else parts).join(asked.select(*bucket).distinct(), bucket, "left_semi").join(
        asked, [*bucket, "arrival_minute"], "left_anti").select(*bucket, F.col("arrival_minute").alias("at"), "speed_sum", "vehicle_count")
    single = readings.select("monitor_id", F.date_trunc("minute", "event_ts").alias("bucket_ts"), F.date_trunc("minute", "arrival_ts").alias("arrival_minute"),
                             F.col("arrival_ts").alias("at"), F.col("speed").cast("long").alias("speed_sum"), F.lit(1).cast("long").alias("vehicle_count"))
    single = single.join(asked, [*bucket, "arrival_minute"], "left_semi").drop("arrival_minute")
    so_far = Window.partitionBy(*bucket).orderBy("at")  # takes in readings of the same instant
    average = average_speed(F.sum("speed_sum").over(so_far), F.sum("vehicle_count").over(so_far))
    found = lookups.unionByName(whole.unionByName(single), allowMissingColumns=True).withColumn("avg_speed", average)
    grouped = found.where("slot IS NOT NULL AND avg_speed IS NOT NULL").groupBy("owner_id").agg(_observed_slots())
    return _assemble(anchors.select("owner_id").join(grouped, "owner_id", "left"), owner_params(layout)).select("owner_id", "features")


def target_owners(neighbors: DataFrame) -> DataFrame:
    """(owner_id) of every valid target."""
    return neighbors.select(F.col("target_id").alias("owner_id")).distinct()


def target_labels(avgs: DataFrame, targets: DataFrame) -> DataFrame:
    """(owner_id, anchor_ts, label_avg): each valid target's own buckets."""
    t = targets.select(F.col("target_id").alias("monitor_id")).distinct()
    return avgs.join(t, "monitor_id").select(
        F.col("monitor_id").alias("owner_id"), F.col("bucket_ts").alias("anchor_ts"), F.col("avg_speed").alias("label_avg")
    )


def history_features(
    buckets: DataFrame,
    neighbors: DataFrame,
    lags: int = DEFAULT_LAGS,
    default_speed: float = FREE_FLOW_SPEED,
    bucket_seconds: int = 60,
) -> DataFrame:
    """Labelled vectors for every valid target and every bucket it has, plus bookkeeping columns."""
    avgs = bucket_averages(buckets)
    layout = target_layout(neighbors, lags, default_speed)
    return forward_features(avgs, layout, target_owners(neighbors), bucket_seconds)


def history_samples(buckets: DataFrame, neighbors: DataFrame, lags: int = DEFAULT_LAGS,
                    default_speed: float = FREE_FLOW_SPEED, bucket_seconds: int = 60) -> DataFrame:
    """(monitor_id, bucket_ts, features, speed_class) for every valid target and observed bucket."""
    return history_features(buckets, neighbors, lags, default_speed, bucket_seconds).select(
        F.col("owner_id").alias("monitor_id"),
        F.col("anchor_ts").alias("bucket_ts"),
        "features",
        speed_class("label_avg").alias("speed_class"),
    )


def lookback_filter(samples: DataFrame, as_of, lookback_minutes: int = 60, lags: int = DEFAULT_LAGS,
                    ts_col: str = "bucket_ts") -> DataFrame:
    """Samples whose label bucket lies from as_of - (lookback - lags) minutes to as_of, inclusive."""
    start = F.timestamp_add("MINUTE", F.lit(-(lookback_minutes - lags)), F.lit(as_of).cast("timestamp"))
    return samples.where((F.col(ts_col) >= start) & (F.col(ts_col) <= F.lit(as_of).cast("timestamp")))


def training_samples(buckets: DataFrame, neighbors: DataFrame, as_of, lookback_minutes: int = 60,
                     lags: int = DEFAULT_LAGS, default_speed: float = FREE_FLOW_SPEED) -> DataFrame:
    """History samples over the lookback before as_of.  Only buckets from as_of - lookback are read."""
    start = F.timestamp_add("MINUTE", F.lit(-lookback_minutes), F.lit(as_of).cast("timestamp"))
    window = buckets.where(
        (F.col("bucket_ts") >= start) & (F.col("bucket_ts") <= F.lit(as_of).cast("timestamp"))
    )
    return lookback_filter(history_samples(window, neighbors, lags, default_speed), as_of, lookback_minutes, lags)


def lag_slots(buckets: DataFrame, neighbors: DataFrame, lags: int = DEFAULT_LAGS, bucket_seconds: int = 60) -> DataFrame:
    """Long form of the lookup: one row per sample, lag and list position, null when the bucket is absent."""
    hist = history_features(buckets, neighbors, lags, float("nan"), bucket_seconds)
    exploded = hist.select(
        F.col("owner_id").alias("monitor_id"),
        F.col("anchor_ts").alias("bucket_ts"),
        "n_neighbors",
        "lags",
        F.posexplode("features").alias("slot", "value"),
    )
    long_form = exploded.select(
        "monitor_id",
        "bucket_ts",
        (F.col("lags") - F.floor(F.col("slot") / F.col("n_neighbors"))).cast("int").alias("lag_minutes"),
        F.pmod(F.col("slot"), F.col("n_neighbors")).cast("int").alias("pos"),
        F.when(~F.isnan("value"), F.col("value")).alias("avg_speed"),
    )
    names = neighbors.select(F.col("target_id").alias("monitor_id"), "pos", "neighbor_id")
    return long_form.join(names, ["monitor_id", "pos"]).select(
        "monitor_id", "bucket_ts", "lag_minutes", "pos", "neighbor_id", "avg_speed"
    )


def feature_coverage(buckets: DataFrame, neighbors: DataFrame, lags: int = DEFAULT_LAGS) -> DataFrame:
    """Per target: samples, slots and the share of slots filled from real buckets."""
    hist = history_features(buckets, neighbors, lags)
    return (
        hist.groupBy(F.col("owner_id").alias("monitor_id"))
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.sum((F.col("lags") * F.col("n_neighbors")).cast("long")).alias("total_slots"),
            F.sum("observed_slots").cast("long").alias("observed_slots"),
        )
        .withColumn("observed_share", (F.col("observed_slots") / F.col("total_slots")).cast("double"))
    )


def neighbor_series(buckets: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Each valid target's neighbours' bucket series, with the neighbour's list position."""
    avgs = bucket_averages(buckets)
    lay = neighbors.select("target_id", "pos", "neighbor_id")
    return avgs.join(lay, avgs["monitor_id"] == lay["neighbor_id"]).select(
        "target_id", "pos", "neighbor_id", "bucket_ts", "avg_speed"
    )


def minute_labels(buckets: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Each valid target's own average and speed class in every bucket it has."""
    avgs = bucket_averages(buckets)
    return target_labels(avgs, neighbors).select(
        F.col("owner_id").alias("monitor_id"),
        F.col("anchor_ts").alias("bucket_ts"),
        F.col("label_avg"),
        speed_class("label_avg").alias("speed_class"),
    )


def label_class_counts(labels: DataFrame) -> DataFrame:
    """Samples per target and speed class (history samples have exactly the targets' labelled buckets)."""
    return labels.groupBy("monitor_id", "speed_class").agg(F.count(F.lit(1)).alias("samples"))


def own_lag_frames(buckets: DataFrame, lags: int = DEFAULT_LAGS, bucket_seconds: int = 60) -> DataFrame:
    """A monitor's average in each bucket beside its averages exactly 1..lags buckets earlier."""
    from jamcast.operators.buckets import with_exact_lags

    framed = with_exact_lags(bucket_averages(buckets), ["avg_speed"], list(range(1, lags + 1)), bucket_seconds)
    return framed.select(
        "monitor_id", "bucket_ts", "avg_speed",
        *[F.col(f"avg_speed_lag{k}").alias(f"avg_lag{k}") for k in range(1, lags + 1)],
    )


def persistence_baseline(labels: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """How often a target's class equals its class exactly one bucket earlier."""
    from jamcast.operators.buckets import with_exact_lags

    pairs = with_exact_lags(labels.select("monitor_id", "bucket_ts", "speed_class"), ["speed_class"], [1], bucket_seconds)
    pairs = pairs.where(F.col("speed_class_lag1").isNotNull())
    return (
        pairs.groupBy("monitor_id")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.count(F.when(F.col("speed_class") == F.col("speed_class_lag1"), 1)).alias("hits"),
        )
        .withColumn("accuracy", (F.col("hits") / F.col("pairs")).cast("double"))
    )


def class_transition_counts(labels: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Per target, how often its class moves from one value to another between adjacent buckets.

    Only buckets exactly one bucket apart form a transition; a gap breaks the chain.  This
    is the transition table behind persistence and Markov-chain baselines.
    """
    from jamcast.operators.buckets import with_exact_lags

    pairs = with_exact_lags(labels.select("monitor_id", "bucket_ts", "speed_class"), ["speed_class"], [1], bucket_seconds)
    return (
        pairs.where(F.col("speed_class_lag1").isNotNull())
        .groupBy("monitor_id", F.col("speed_class_lag1").alias("from_class"), F.col("speed_class").alias("to_class"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def corridor_minute_speed(buckets: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Traffic per valid target and bucket over every listed monitor that has a bucket."""
    lay = neighbors.select("target_id", "neighbor_id")
    b = buckets.where(F.col("vehicle_count") > 0).select("monitor_id", "bucket_ts", "speed_sum", "vehicle_count")
    return (
        b.join(lay, b["monitor_id"] == lay["neighbor_id"])
        .groupBy("target_id", "bucket_ts")
        .agg(
            F.count(F.lit(1)).cast("int").alias("reporting_monitors"),
            F.sum("vehicle_count").cast("long").alias("vehicles"),
            (F.sum("speed_sum") / F.sum("vehicle_count")).cast("double").alias("avg_speed"),
        )
    )


def estimate_silent_minutes(readings: DataFrame, neighbors: DataFrame, min_gap_minutes: int = 15) -> DataFrame:
    """Speed at valid targets in the minutes they were silent, from the other monitors on their list.

    The neighbours' joint speed is scaled by how fast the target usually is beside them, in
    minutes that both observed.  Readings of the sensors' error code count as a sign of life,
    not as speeds.  Without neighbours in a minute, or without a common minute, the estimate is null.
    """
    measured = F.col("speed") != ERROR_SPEED
    seen = settled(readings.groupBy("monitor_id", F.date_trunc("minute", "event_ts").alias("bucket_ts")).agg(
        F.sum(F.when(measured, F.col("speed"))).cast("long").alias("speed_sum"), F.count_if(measured).alias("vehicle_count")))
    around = corridor_minute_speed(seen, neighbors.where("neighbor_id != target_id")).select(
        F.col("target_id").alias("monitor_id"), "bucket_ts", F.col("reporting_monitors").cast("long").alias("neighbors"), F.col("avg_speed").alias("around"))
    level = bucket_averages(seen).join(around, ["monitor_id", "bucket_ts"]).groupBy("monitor_id").agg(
        F.try_divide(F.avg("avg_speed"), F.avg("around")).alias("level"))
    minute = F.expr("INTERVAL 1 MINUTE")
    silent = sensor_silence_gaps(seen, min_gap_minutes).join(target_owners(neighbors), F.col("monitor_id") == F.col("owner_id")).select(
        "monitor_id", F.explode(F.sequence(F.col("last_seen") + minute, F.col("next_seen") - minute, minute)).alias("bucket_ts"))
    return silent.join(around, ["monitor_id", "bucket_ts"], "left").join(level, "monitor_id", "left").select(
        "monitor_id", "bucket_ts", F.coalesce("neighbors", F.lit(0)).cast("long").alias("neighbors"), (F.col("around") * F.col("level")).alias("estimated_speed"))
