"""Time handling: bucket starts, day keys, model versions and typed request times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_SECONDS = 60
HOUR_SECONDS = 3600


def bucket_start(ts: Column, bucket_seconds: int = MINUTE_SECONDS) -> Column:
    """Start of the fixed bucket holding ts, aligned to the epoch (UTC)."""
    if bucket_seconds == MINUTE_SECONDS:
        return F.date_trunc("minute", ts)
    if bucket_seconds == HOUR_SECONDS:
        return F.date_trunc("hour", ts)
    micros = F.unix_micros(ts)
    size = F.lit(bucket_seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, size))


def shift_seconds(ts: Column, seconds: Column | int) -> Column:
    """ts moved by a whole number of seconds (negative moves back)."""
    s = seconds if isinstance(seconds, Column) else F.lit(int(seconds))
    return F.timestamp_micros(F.unix_micros(ts) + s.cast("long") * F.lit(1_000_000))


def utc_date(ts: Column) -> Column:
    """Calendar date of ts in UTC (the session time zone is pinned to UTC)."""
    return F.to_date(ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, with microsecond fractions."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1_000_000.0)


def model_version(monitor_id: Column, trained_at: Column) -> Column:
    """<monitor id>_<yyyyMMddHHmmss of trained_at>."""
    return F.concat(monitor_id, F.lit("_"), F.date_format(trained_at, "yyyyMMddHHmmss"))


# A typed request time: yyyy-M-d H:mm:ss, month, day and hour with one or two digits.
REQUEST_TIME_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})\z"


def parse_request_time(text: Column) -> Column:
    """Timestamp named by a typed request time, or null when the text or the date is not valid."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, REQUEST_TIME_PATTERN, i).cast("int")

    ok = F.coalesce(F.regexp_like(text, F.lit(REQUEST_TIME_PATTERN)), F.lit(False))
    in_range = (part(4) <= 23) & (part(5) <= 59) & (part(6) <= 59)
    return F.when(ok & in_range, F.try_make_timestamp(part(1), part(2), part(3), part(4), part(5), part(6), F.lit("UTC")))
