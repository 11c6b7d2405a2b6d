"""Forecasts: each requested (monitor, minute) scored with the monitor's registered model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamcast.functions.speed import is_clear
from jamcast.operators.buckets import bucket_averages
from jamcast.operators.features import anchored_features
from jamcast.operators.models import model_layout, score_vectors, usable_registry

FORECAST_COLUMNS = ["monitor_id", "target_ts", "model_version", "predicted_class", "is_clear"]


def predict(buckets: DataFrame, runs: DataFrame, anchors: DataFrame, min_accuracy: float = 0.0,
            bucket_seconds: int = 60) -> DataFrame:
    """Class and verdict for each distinct (monitor_id, target_ts) anchor.

    The layout (list, lags, default) comes from the registered model itself; class and
    verdict are null when the monitor has no registered model or its model cannot score.
    Only buckets in the lags before each target minute are read.
    """
    registry = usable_registry(runs, min_accuracy)
    keys = anchors.select("monitor_id", "target_ts").distinct()
    reg = registry.select("monitor_id", "model_version")
    with_model = keys.join(reg, "monitor_id", "left")
    vectors = anchored_features(
        keys.select(F.col("monitor_id").alias("owner_id"), F.col("target_ts").alias("anchor_ts")),
        model_layout(registry),
        bucket_averages(buckets),
        bucket_seconds,
    )
    scored = score_vectors(vectors, registry).select(
        F.col("owner_id").alias("monitor_id"), F.col("anchor_ts").alias("target_ts"), "predicted_class"
    )
    return with_model.join(scored, ["monitor_id", "target_ts"], "left").select(
        "monitor_id", "target_ts", "model_version", "predicted_class", is_clear("predicted_class").alias("is_clear")
    )


def network_anchors(runs: DataFrame, target_ts, min_accuracy: float = 0.0) -> DataFrame:
    """(monitor_id, target_ts) for every monitor with a registered model."""
    from jamcast.operators.models import latest_models

    return latest_models(runs, min_accuracy).select("monitor_id", F.lit(target_ts).cast("timestamp").alias("target_ts"))


def forecast_verification(forecasts: DataFrame, cmap: DataFrame) -> DataFrame:
    """Per monitor: forecasts with an observed bucket at their minute, and how many were right."""
    actual = cmap.select(
        "monitor_id", F.col("bucket_ts").alias("target_ts"), F.col("speed_class").alias("_cls"), F.col("is_clear").alias("_clear")
    )
    checked = forecasts.where(F.col("predicted_class").isNotNull()).join(actual, ["monitor_id", "target_ts"])
    return (
        checked.groupBy("monitor_id")
        .agg(
            F.count(F.lit(1)).alias("forecasts"),
            F.count(F.when(F.col("predicted_class") == F.col("_cls"), 1)).alias("class_hits"),
            F.count(F.when(F.col("is_clear") == F.col("_clear"), 1)).alias("verdict_hits"),
        )
        .withColumn("accuracy", (F.col("class_hits") / F.col("forecasts")).cast("double"))
    )


def verdict_lines(forecasts: DataFrame) -> DataFrame:
    """'<monitor> <yyyy-MM-dd HH:mm> class <c> clear|congested', or '... no model' without a class."""
    when_txt = F.date_format("target_ts", "yyyy-MM-dd HH:mm")
    line = F.when(
        F.col("predicted_class").isNull(), F.concat_ws(" ", F.col("monitor_id"), when_txt, F.lit("no model"))
    ).otherwise(
        F.concat_ws(
            " ",
            F.col("monitor_id"),
            when_txt,
            F.lit("class"),
            F.col("predicted_class").cast("string"),
            F.when(F.col("is_clear"), F.lit("clear")).otherwise(F.lit("congested")),
        )
    )
    return forecasts.select("monitor_id", "target_ts", line.alias("verdict_line"))


def next_minute_anchors(buckets: DataFrame, registry: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """(monitor_id, target_ts) of every registered monitor and minute whose model reads at least one bucket."""
    layout = registry.select(
        F.col("monitor_id").alias("owner_id"), F.explode("neighbor_ids").alias("neighbor_id"), F.col("lags")
    ).where(F.col("neighbor_id").isNotNull() & (F.col("lags") >= 1))
    k = F.explode(F.sequence(F.lit(1), F.col("lags"))).alias("k")
    return (
        buckets.select("monitor_id", "bucket_ts")
        .join(layout, F.col("monitor_id") == F.col("neighbor_id"))
        .select("owner_id", "bucket_ts", k)
        .select(
            F.col("owner_id").alias("monitor_id"),
            F.timestamp_add("SECOND", F.col("k") * F.lit(bucket_seconds), F.col("bucket_ts")).alias("target_ts"),
        )
        .distinct()
    )
