"""Raw topic records -> typed readings, quarantined messages and delivery audits.

A message is one (topic, topic_partition, record_offset).  The archive may hold a
record more than once; those copies are identical, so they are collapsed after the
payload has been reduced to a few small columns, which keeps the dedup shuffle narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jamcast.functions.messages import VALID, parsed_fields
from jamcast.functions.timekeys import seconds_between, utc_date
from jamcast.session import settled

MESSAGE_KEY = ["topic", "topic_partition", "record_offset"]

READING_COLUMNS = ["topic", "topic_partition", "record_offset", "monitor_id", "speed", "event_ts", "arrival_ts"]


def classified_messages(raw: DataFrame, keep_payload: bool | str = False, only: str | None = None,
                        columns: list[str] | None = None) -> DataFrame:
    """One row per distinct message with its parsed fields and reason (null when valid).

    Columns: message key, monitor_id, speed, event_ts, arrival_ts, timed (event_ts came
    from the payload), reason, and payload when keep_payload is set.  With
    keep_payload="rejects" only rejected messages carry their payload through the dedup
    shuffle; valid ones, the vast majority, travel as a few typed columns.  only="valid"
    or only="rejects" filters before the dedup (copies are identical, so the result is
    the same and the shuffle smaller).
    """
    cols = raw.select(*MESSAGE_KEY, "payload", "arrival_ts")
    parsed = parsed_fields(cols)
    out = [
        *MESSAGE_KEY,
        "monitor_id",
        "speed",
        F.coalesce("payload_event_ts", "arrival_ts").alias("event_ts"),
        "arrival_ts",
        F.col("payload_event_ts").isNotNull().alias("timed"),
        "reason",
    ]
    if keep_payload == "rejects":
        out.append(F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload"))
    elif keep_payload:
        out.append("payload")
    if only == "valid":
        parsed = parsed.where(F.col("reason").isNull())
    elif only == "rejects":
        parsed = parsed.where(F.col("reason").isNotNull())
    # Copies of a record are identical rows, so every derived column is identical too and
    # a distinct over the projected row equals a dedup on the message key.  Unlike a
    # key-only dedup (first() of string columns, a sort-based aggregate), this is a plain
    # hash aggregate with map-side combining.
    projected = parsed.select(*out)
    if columns is not None:
        projected = projected.select(*columns)
    return projected.distinct()


def decode_readings(raw: DataFrame, with_timed_flag: bool = False) -> DataFrame:
    """Valid readings, one row per distinct message, event time from the payload when valid."""
    cols = READING_COLUMNS + (["timed"] if with_timed_flag else [])
    return classified_messages(raw, only="valid", columns=cols)


def quarantine_messages(raw: DataFrame) -> DataFrame:
    """Every distinct message that yields no reading, kept byte for byte with one reason."""
    return classified_messages(
        raw, keep_payload=True, only="rejects", columns=[*MESSAGE_KEY, "payload", "arrival_ts", "reason"]
    )


def message_quality_daily(raw: DataFrame) -> DataFrame:
    """Distinct messages per arrival day and outcome ('valid' or the rejection reason)."""
    outcome = F.coalesce(F.col("reason"), F.lit(VALID))
    return (
        classified_messages(raw, columns=[*MESSAGE_KEY, "arrival_ts", "reason"])
        .groupBy(utc_date(F.col("arrival_ts")).alias("arrival_day"), outcome.alias("outcome"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def duplicate_delivery_report(raw: DataFrame) -> DataFrame:
    """Records the archive holds more than once, with the number of copies."""
    return (
        raw.groupBy(*MESSAGE_KEY)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("arrival_ts").alias("_arrival"))
        .where(F.col("copies") > 1)
        .select(*MESSAGE_KEY, "copies", utc_date(F.col("_arrival")).alias("arrival_day"))
    )


def late_reading_report(readings: DataFrame, delay_seconds: int = 60, offsets_per_chunk: int = 1_000_000) -> DataFrame:
    """Readings whose event time trails the running maximum of earlier offsets by more than the delay.

    The running maximum per topic partition is a segmented prefix scan: offsets are cut
    into fixed chunks, each chunk's maximum is combined with the maxima of earlier chunks
    (a small table), and rows only need a running maximum inside their own chunk.  No
    task ever holds a whole topic partition, however large or hot it is.
    """
    part = ["topic", "topic_partition"]
    # Stored once: both the chunks and their maxima are made from these narrow rows.
    base = settled(readings.select(*part, "record_offset", "monitor_id", "event_ts").withColumn(
        "_chunk", F.floor(F.col("record_offset") / F.lit(offsets_per_chunk))
    ))
    chunk_max = base.groupBy(*part, "_chunk").agg(F.max("event_ts").alias("_chunk_max"))
    earlier_chunks = Window.partitionBy(*part).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunk_max.select(*part, "_chunk", F.max("_chunk_max").over(earlier_chunks).alias("_carry"))
    within = Window.partitionBy(*part, "_chunk").orderBy("record_offset").rowsBetween(Window.unboundedPreceding, -1)
    scanned = base.withColumn("_local", F.max("event_ts").over(within)).join(carried, [*part, "_chunk"], "left")
    prior_max = F.greatest(F.col("_local"), F.col("_carry"))
    flagged = scanned.withColumn("prior_max", prior_max).where(
        F.col("prior_max").isNotNull()
        & (F.unix_micros("event_ts") < F.unix_micros("prior_max") - F.lit(delay_seconds * 1_000_000))
    )
    return flagged.select(
        *part,
        "record_offset",
        "monitor_id",
        "event_ts",
        "prior_max",
        seconds_between(F.col("prior_max"), F.col("event_ts")).alias("lateness_seconds"),
    )


def clock_skew_report(readings_with_flag: DataFrame) -> DataFrame:
    """Per monitor, how far payload event times run ahead of or behind broker arrival."""
    timed = readings_with_flag.where(F.col("timed"))
    diff = seconds_between(F.col("event_ts"), F.col("arrival_ts"))
    return timed.groupBy("monitor_id").agg(
        F.count(F.lit(1)).alias("timed_readings"),
        F.count(F.when(diff > 0, 1)).alias("ahead_readings"),
        F.greatest(F.max(diff), F.lit(0.0)).alias("max_ahead_seconds"),
        F.greatest(F.max(-diff), F.lit(0.0)).alias("max_behind_seconds"),
    )
