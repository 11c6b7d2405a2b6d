"""End-to-end runs: walk-forward evaluation of the per-monitor models and the daily run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcast.operators import features as FT
from jamcast.operators import models as M
from jamcast.operators import horizons as HZ
from jamcast.operators import shared as SH
from jamcast.operators.buckets import bucket_averages
from jamcast.operators.requests import parse_requests, submitted_requests, valid_request_minutes
from jamcast.plans import defaults
from jamcast.plans.features import neighbors
from jamcast.plans.forecasts import run_predictions
from jamcast.plans.ingest import ingest_messages, minute_buckets, stored_readings
from jamcast.plans.legacy import stored_history, unpack_legacy_buckets
from jamcast.plans.models import train_and_register
from jamcast.session import run_folder, settled
from jamcast.sources import store
from jamcast.sources.tables import forecast_requests, live_requests, model_runs, monitor_links, sensor_messages


def walk_forward_backtest(spark: SparkSession, data_dir: str, fit_intercept: bool = False,
                          reg_param: float = 0.0) -> DataFrame:
    """Each hour, fit every target on the preceding hour's samples and score the following hour.

    All (target, hour) models are fitted in one grouped job; each group holds at most one
    hour of one target's samples.  Returns one row per target and scored hour:
    (monitor_id, test_hour, train_hour, n_train, n_test, correct, accuracy).
    """
    nb = neighbors(spark, data_dir)
    samples = FT.history_samples(minute_buckets(spark, data_dir), nb)
    hourly = samples.withColumn("hour", F.date_trunc("hour", "bucket_ts"))
    hourly = settled(hourly)
    train = hourly.withColumnRenamed("hour", "train_hour")
    fitted = settled(M.fit_models(train, M.NUM_CLASSES, fit_intercept, reg_param, group_cols=("monitor_id", "train_hour")))
    test = hourly.select(
        "monitor_id", F.timestamp_add("HOUR", F.lit(-1), F.col("hour")).alias("train_hour"), "features", "speed_class"
    )
    scores = M.evaluate(test, fitted, ["monitor_id", "train_hour"])
    return (
        fitted.select("monitor_id", "train_hour", F.col("n_train").cast("long").alias("n_train"))
        .join(scores, ["monitor_id", "train_hour"])
        .select(
            "monitor_id",
            F.timestamp_add("HOUR", F.lit(1), F.col("train_hour")).alias("test_hour"),
            "train_hour",
            "n_train",
            "n_test",
            "correct",
            (F.col("correct") / F.col("n_test")).cast("double").alias("accuracy"),
        )
    )


def daily_forecast_run(spark: SparkSession, data_dir: str, day: str = defaults.SERIES_DAY,
                       cutoff: str = defaults.AS_OF, store_dir: str | None = None,
                       trained_at: dt.datetime | None = None) -> DataFrame:
    """One day's run, in three steps sharing one store folder:

    1. ingest the messages that arrived on `day` into the day-partitioned bucket table
       (and the quarantine);
    2. train every target at `cutoff` from the stored buckets and register accepted models
       on top of the existing model history;
    3. answer the requests whose target minute falls on `day` with the registry that
       results, and store the forecasts.
    Returns the stored forecasts (monitor_id, target_ts, model_version, predicted_class, is_clear).
    """
    root = store_dir or run_folder(spark, "daily")
    when = trained_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    start = F.lit(day).cast("timestamp")
    raw = sensor_messages(spark, data_dir).where(
        (F.col("arrival_ts") >= start) & (F.col("arrival_ts") < F.timestamp_add("DAY", F.lit(1), start))
    )
    paths = ingest_messages(raw, root)
    buckets = store.read_buckets(spark, paths["speed_buckets"])
    train_and_register(spark, buckets, monitor_links(spark, data_dir), model_runs(spark, data_dir), root, cutoff, when)
    history = spark.read.parquet(f"{root}/model_runs")
    day_start = F.lit(day).cast("timestamp")
    requests = forecast_requests(spark, data_dir)
    parsed = parse_requests(requests)
    todays = parsed.where(
        (F.col("target_ts") >= day_start) & (F.col("target_ts") < F.timestamp_add("DAY", F.lit(1), day_start))
    ).select("request_id")
    return run_predictions(buckets, history, requests.join(todays, "request_id", "left_semi"), root)


def train_shared_model(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Fit one classifier on the samples of all monitors, and use it where a monitor has no usable model.

    The model is stored in `<store>/shared_model`.  Valid requests that the prediction job
    leaves without a class are forecast with it, in `<store>/shared_forecasts`.  Returns its
    accuracy per monitor beside that of the monitor's own model.
    """
    root, nb, runs = store_dir or run_folder(spark, "shared"), neighbors(spark, data_dir), model_runs(spark, data_dir)
    buckets = settled(minute_buckets(spark, data_dir, root))
    samples = settled(SH.with_summary(M.train_test_split(FT.history_samples(buckets, nb)), nb, "bucket_ts").drop("features"))
    SH.fit_shared_model(samples).write.mode("overwrite").parquet(f"{root}/shared_model")
    model = spark.read.schema(SH.SHARED_MODEL).parquet(f"{root}/shared_model")
    usable = M.usable_registry(runs).where("usable")
    asked = valid_request_minutes(parse_requests(forecast_requests(spark, data_dir))).join(usable, "monitor_id", "left_anti")
    SH.forecast_shared(asked, nb, bucket_averages(buckets), model).write.mode("overwrite").parquet(f"{root}/shared_forecasts")
    return SH.evaluate_shared(samples, model, M.model_accuracy(M.score_samples(buckets, runs)), usable)


def train_horizon_models(spark: SparkSession, data_dir: str, store_dir: str | None = None, trained_at: dt.datetime | None = None) -> DataFrame:
    """Fit models that forecast up to twelve hours ahead, from the stored bucket history.

    Models are stored in `<store>/horizon_models` with their horizon; the accuracies of every
    run are added to `<store>/horizon_evaluations`.  Returns those of this run.
    """
    root, nb = store_dir or run_folder(spark, "horizons"), neighbors(spark, data_dir)
    when = F.lit(trained_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)).cast("timestamp")
    history = settled(stored_history(spark, data_dir, root))
    labels = M.train_test_split(FT.minute_labels(history, nb).drop("label_avg"))
    fitted, scores = HZ.horizon_models(labels, history, nb)
    run = F.date_format(when, "yyyyMMddHHmmss")
    for frame, name in ((fitted, "horizon_models"), (settled(scores), "horizon_evaluations")):
        store.overwrite_partitions(frame.withColumns({"trained_at": when, "run": run}), f"{root}/{name}", ["run"])
    return spark.read.parquet(f"{root}/horizon_evaluations").where(F.col("trained_at") == when).select(*scores.columns)


def answer_requests_ahead(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Answer typed and live requests as of their submission, up to twelve hours before the target minute.

    Uses the messages and horizon models in store_dir; what is missing there is ingested or
    trained first.  Answers go to `<store>/answers_ahead`, rejected requests with their reason
    to `<store>/rejected_ahead`.
    """
    root, nb = store_dir or run_folder(spark, "ahead"), neighbors(spark, data_dir)
    if not store.path_exists(spark, f"{root}/messages"):
        ingest_messages(sensor_messages(spark, data_dir), root)
    if not store.path_exists(spark, f"{root}/horizon_models"):
        train_horizon_models(spark, data_dir, root)
    trained = spark.read.parquet(f"{root}/horizon_models").groupBy("monitor_id", "horizon_minutes")
    fitted = settled(trained.agg(F.max_by(F.struct("weights", "intercepts"), "trained_at").alias("model")).select("monitor_id", "horizon_minutes", "model.*"))
    requests, rejected = submitted_requests(forecast_requests(spark, data_dir), live_requests(spark, data_dir))
    arrived = HZ.arrivals(stored_readings(spark, f"{root}/messages"), unpack_legacy_buckets(spark, data_dir))
    rejected.write.mode("overwrite").parquet(f"{root}/rejected_ahead")
    HZ.answer_ahead(settled(requests), fitted, arrived, nb).write.mode("overwrite").parquet(f"{root}/answers_ahead")
    return spark.read.parquet(f"{root}/answers_ahead")
