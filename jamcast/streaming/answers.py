"""The running forecaster: live requests answered from what was known when they were submitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcast.functions.speed import is_clear
from jamcast.functions.timekeys import utc_date
from jamcast.operators.features import features_as_known
from jamcast.operators.models import accepted, model_layout, run_issue, with_predicted_class
from jamcast.session import settled
from jamcast.sources import store

ANSWERS = "request_id long, monitor_id string, target_ts timestamp, model_version string, predicted_class int, is_clear boolean"


def models_as_known(requests: DataFrame, runs: DataFrame, min_accuracy: float = 0.0) -> DataFrame:
    """The requests, each with the run_id of its monitor's newest model accepted by submitted_at, or null.

    A monitor's training times are one small array, so a request is joined with one row.
    """
    history = runs.where(accepted(F.col("accuracy"), min_accuracy)).groupBy("monitor_id").agg(
        F.collect_list(F.struct("trained_at", "run_id")).alias("history"))
    newest = F.array_max(F.filter("history", lambda run: run.trained_at <= F.col("submitted_at")))
    return requests.join(history, "monitor_id", "left").withColumn("run_id", newest.run_id).drop("history")


def answer_requests(requests: DataFrame, readings: DataFrame, runs: DataFrame, parts: DataFrame | None = None) -> DataFrame:
    """One answer per row of requests (request_id once each).

    Class and verdict are null without a target minute, without a model, or with a model
    that cannot score.  Later models and later messages never change an answer.  With the
    stored parts of all readings, readings need only hold the days of submission.
    """
    asked = requests.withColumn("target_ts", F.date_trunc("minute", "target_ts"))
    known = settled(models_as_known(asked, runs))
    models = runs.withColumn("usable", run_issue().isNull()).drop("monitor_id")
    answerable = known.where("target_ts IS NOT NULL").select(F.col("request_id").alias("monitor_id"), "run_id", "target_ts", "submitted_at").join(models, "run_id")
    anchors = answerable.select(F.col("monitor_id").alias("owner_id"), F.col("target_ts").alias("anchor_ts"), F.col("submitted_at").alias("known_at"))
    vectors = features_as_known(anchors, model_layout(answerable), readings, parts).withColumnRenamed("owner_id", "request_id")
    weights = runs.select("run_id", "weights", "intercepts")
    scored = with_predicted_class(vectors.join(known.select("request_id", "run_id"), "request_id").join(weights, "run_id"), "features", "weights", "intercepts")
    versions = known.join(runs.select("run_id", "model_version"), "run_id", "left")
    return versions.join(scored.select("request_id", "predicted_class"), "request_id", "left").select(
        "request_id", "monitor_id", "target_ts", "model_version", "predicted_class", is_clear("predicted_class").alias("is_clear"))


def answer_batch(batch: DataFrame, batch_id: int, readings: DataFrame, runs: DataFrame, path: str,
                 parts: DataFrame | None = None) -> None:
    """Answer a micro-batch's requests that no earlier one answered.

    The batch has its own partition, which is replaced when the batch is written again.
    """
    requests = batch.dropDuplicates(["request_id"])
    if store.path_exists(batch.sparkSession, path):
        earlier = batch.sparkSession.read.schema(f"{ANSWERS}, batch_id long").parquet(path).where(F.col("batch_id") < batch_id)
        requests = requests.join(earlier.select("request_id"), "request_id", "left_anti")
    answers = answer_requests(requests, readings, runs, parts)
    store.overwrite_partitions(answers.withColumn("batch_id", F.lit(batch_id).cast("long")), path, ["batch_id"])


def read_answers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{ANSWERS}, batch_id long").parquet(path).drop("batch_id")


def replay_forecasts(cmap: DataFrame, readings: DataFrame, runs: DataFrame, parts: DataFrame | None = None) -> DataFrame:
    """The running forecaster's record per monitor and day, had it been asked for every observed minute as it began.

    cmap: the congestion map, which rests on all readings.  Forecasts only use what was known at their minute.
    """
    minutes = cmap.select(F.concat_ws("|", F.unix_seconds("bucket_ts"), "monitor_id").alias("request_id"), "monitor_id", F.col("bucket_ts").alias("target_ts"),
                          F.col("bucket_ts").alias("submitted_at"))
    answered = answer_requests(minutes, readings, runs, parts).select("monitor_id", F.col("target_ts").alias("bucket_ts"), "predicted_class", F.col("is_clear").alias("clear_forecast"))
    known = F.col("predicted_class").isNotNull()
    return cmap.join(answered, ["monitor_id", "bucket_ts"], "left").groupBy("monitor_id", utc_date(F.col("bucket_ts")).alias("forecast_day")).agg(
        F.count("*").alias("minutes"), F.count_if(known).alias("forecasts"), F.count_if(F.col("predicted_class") == F.col("speed_class")).alias("class_hits"),
        F.count_if(F.col("clear_forecast") & ~F.col("is_clear")).alias("missed_jams"), F.count_if(~F.col("clear_forecast") & F.col("is_clear")).alias("false_alarms"),
    ).withColumn("accuracy", F.try_divide("class_hits", "forecasts"))
