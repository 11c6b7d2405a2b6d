"""Forecast requests: validation and parsing of typed target times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jamcast.functions.timekeys import parse_request_time

NO_MONITOR = "no_monitor"
BAD_TIME = "bad_time"


def parse_requests(requests: DataFrame) -> DataFrame:
    """(request_id, monitor_id, target_ts, reason): target minute of each request, reason null when valid."""
    ts = parse_request_time(F.col("target_time"))
    reason = F.when(F.col("monitor_id").isNull() | (F.col("monitor_id") == ""), F.lit(NO_MONITOR)).when(
        ts.isNull(), F.lit(BAD_TIME)
    )
    return requests.distinct().select(
        "request_id", "monitor_id", F.date_trunc("minute", ts).alias("target_ts"), reason.alias("reason")
    )


def submitted_requests(typed: DataFrame, live: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The valid requests of both sources, each request_id of a source once, and the rejected ones with their reason.

    Valid: source, request_id, monitor_id, target_ts (a minute) and submitted_at.
    """
    submitted = typed.select("request_id", "submitted_at").dropDuplicates(["request_id"])
    parsed = parse_requests(typed)
    reason = F.when(F.coalesce("monitor_id", F.lit("")) == "", F.lit(NO_MONITOR)).when(F.col("target_ts").isNull(), F.lit(BAD_TIME))
    checked = live.withColumn("reason", reason)
    columns = ["request_id", "monitor_id", F.date_trunc("minute", "target_ts").alias("target_ts")]
    valid = [frame.where("reason IS NULL").dropDuplicates(["request_id"]) for frame in (parsed, checked)]
    requests = valid[0].join(submitted, "request_id").select(F.lit("typed").alias("source"), *columns, "submitted_at").union(
        valid[1].select(F.lit("live").alias("source"), *columns, "submitted_at"))
    rejected = parsed.select(F.lit("typed").alias("source"), *columns, "reason").union(checked.select(F.lit("live").alias("source"), *columns, "reason"))
    return requests, rejected.where("reason IS NOT NULL").distinct()


def valid_request_minutes(parsed: DataFrame) -> DataFrame:
    """Distinct (monitor_id, target_ts) of valid requests: requests for one monitor and minute share a row."""
    return parsed.where(F.col("reason").isNull()).select("monitor_id", "target_ts").distinct()


def answerable_requests(requests: DataFrame, neighbors: DataFrame, readings: DataFrame, lags: int = 3) -> DataFrame:
    """Distinct (source, request_id) with a reading of the target's list in the minutes before, arrived by submission."""
    minute = F.date_trunc("minute", "event_ts").alias("minute")
    arrived = readings.groupBy("monitor_id", minute).agg(F.min("arrival_ts").alias("first_arrival"))
    before = F.explode(F.sequence(F.lit(1), F.lit(lags))).alias("k")
    wanted = requests.join(neighbors, F.col("monitor_id") == F.col("target_id")).select("source", "request_id", "target_ts", "submitted_at", "neighbor_id", before)
    minutes = wanted.select("source", "request_id", "submitted_at", F.col("neighbor_id").alias("monitor_id"),
                            F.timestamp_add("MINUTE", -F.col("k"), F.col("target_ts")).alias("minute"))
    return minutes.join(arrived, ["monitor_id", "minute"]).where("first_arrival <= submitted_at").select("source", "request_id").distinct()


def request_latency_report(requests: DataFrame, neighbors: DataFrame, readings: DataFrame) -> DataFrame:
    """Lead times of forecast requests per day and source, and how many had data to answer from.

    requests: source, request_id, monitor_id, target_ts and submitted_at, once each.  The
    median is the smallest lead that at least half of the requests do not exceed.  It is
    looked for in the minute of leads that holds it, so no task sorts a whole day.
    """
    day = ["request_day", "source"]
    lead = (F.unix_micros("target_ts") - F.unix_micros("submitted_at")) / 1e6
    answered = answerable_requests(requests, neighbors, readings).withColumn("answered", F.lit(1))
    leads = requests.join(answered, ["source", "request_id"], "left").select(
        F.to_date("submitted_at").alias("request_day"), "source", lead.alias("lead"), F.floor(lead / 60).alias("minute"), "answered")
    summary = leads.groupBy(*day).agg(
        F.count("*").alias("requests"), F.min("lead").alias("min_lead_seconds"), F.max("lead").alias("max_lead_seconds"), F.count("answered").alias("answerable"))
    counts = leads.groupBy(*day, "minute").agg(F.count("*").alias("n"))
    up_to = F.sum("n").over(Window.partitionBy(*day).orderBy("minute"))
    middle = counts.withColumn("up_to", up_to).join(summary.select(*day, "requests"), day).where(
        (2 * F.col("up_to") >= F.col("requests")) & (2 * (F.col("up_to") - F.col("n")) < F.col("requests")))
    rank = F.col("up_to") - F.col("n") + F.row_number().over(Window.partitionBy(*day).orderBy("lead"))
    median = leads.select(*day, "minute", "lead").join(middle, [*day, "minute"]).withColumn("rank", rank).where(
        2 * F.col("rank") >= F.col("requests")).groupBy(*day).agg(F.min("lead").alias("median_lead_seconds"))
    return summary.join(median, day).select(*day, "requests", "min_lead_seconds", "median_lead_seconds", "max_lead_seconds", "answerable")
