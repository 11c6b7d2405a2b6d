"""Exchange with the old per-minute key-value store.

Layout: key `yyyyMMdd_<monitor id>`, field `HHmm`, value `<speed sum>_<vehicle count>`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamcast.functions.timekeys import utc_date

BAD_KEY = "bad_key"
BAD_FIELD = "bad_field"
BAD_VALUE = "bad_value"
ZERO_COUNT = "zero_count"

_KEY_PREFIX = r"^[0-9]{8}_"
_FIELD = r"^[0-9]{4}\z"
_VALUE = r"^([0-9]+)_([0-9]+)\z"


def pack_speed_buckets(buckets: DataFrame) -> DataFrame:
    """Buckets -> (hash_key, hash_field, hash_value) rows of the old store."""
    return buckets.select(
        F.concat(F.date_format("bucket_ts", "yyyyMMdd"), F.lit("_"), F.col("monitor_id")).alias("hash_key"),
        F.date_format("bucket_ts", "HHmm").alias("hash_field"),
        F.concat(F.col("speed_sum").cast("string"), F.lit("_"), F.col("vehicle_count").cast("string")).alias("hash_value"),
    )


def _parsed(export: DataFrame) -> DataFrame:
    key, field, value = F.col("hash_key"), F.col("hash_field"), F.col("hash_value")
    day = F.try_to_date(F.substring(key, 1, 8), "yyyyMMdd")
    key_ok = F.coalesce(F.regexp_like(key, F.lit(_KEY_PREFIX)) & (F.length(key) > 9) & day.isNotNull(), F.lit(False))
    hh = F.substring(field, 1, 2).cast("int")
    mm = F.substring(field, 3, 2).cast("int")
    field_ok = F.coalesce(F.regexp_like(field, F.lit(_FIELD)) & (hh <= 23) & (mm <= 59), F.lit(False))
    total = F.when(F.regexp_like(value, F.lit(_VALUE)), F.regexp_extract(value, _VALUE, 1)).try_cast("long")
    count = F.when(F.regexp_like(value, F.lit(_VALUE)), F.regexp_extract(value, _VALUE, 2)).try_cast("long")
    value_ok = total.isNotNull() & count.isNotNull()
    reason = (
        F.when(~key_ok, F.lit(BAD_KEY))
        .when(~field_ok, F.lit(BAD_FIELD))
        .when(~value_ok, F.lit(BAD_VALUE))
        .when(count < 1, F.lit(ZERO_COUNT))
    )
    bucket_ts = F.when(
        key_ok & field_ok, F.make_timestamp(F.year(day), F.month(day), F.dayofmonth(day), hh, mm, F.lit(0), F.lit("UTC"))
    )
    return export.distinct().select(
        "hash_key",
        "hash_field",
        "hash_value",
        F.substring(key, 10, 1 << 30).alias("monitor_id"),
        bucket_ts.alias("bucket_ts"),
        total.alias("speed_sum"),
        count.alias("vehicle_count"),
        reason.alias("reason"),
    )


def unpack_legacy_buckets(export: DataFrame) -> DataFrame:
    """Valid export rows as typed buckets (monitor_id, bucket_ts, speed_sum, vehicle_count, bucket_day)."""
    ok = _parsed(export).where(F.col("reason").isNull())
    return ok.select("monitor_id", "bucket_ts", "speed_sum", "vehicle_count", utc_date(F.col("bucket_ts")).alias("bucket_day"))


def legacy_bucket_rejects(export: DataFrame) -> DataFrame:
    """Distinct export rows that cannot become buckets, with the first reason that applies."""
    return _parsed(export).where(F.col("reason").isNotNull()).select("hash_key", "hash_field", "hash_value", "reason")


def merge_buckets(from_messages: DataFrame, from_legacy: DataFrame) -> DataFrame:
    """One bucket per (monitor_id, bucket_ts) from either source; message values win.

    A single keyed aggregate (max_by on a source rank) instead of a full outer join, so
    re-merging the same rows is a no-op and the plan has one shuffle.
    """
    cols = ["monitor_id", "bucket_ts", "speed_sum", "vehicle_count", "bucket_day"]
    both = from_messages.select(*cols, F.lit("messages").alias("origin"), F.lit(1).alias("_rank")).unionByName(
        from_legacy.select(*cols, F.lit("legacy").alias("origin"), F.lit(0).alias("_rank"))
    )
    best = F.max_by(F.struct("speed_sum", "vehicle_count", "bucket_day", "origin"), F.col("_rank"))
    return both.groupBy("monitor_id", "bucket_ts").agg(best.alias("b")).select(
        "monitor_id", "bucket_ts", "b.speed_sum", "b.vehicle_count", "b.bucket_day", "b.origin"
    )


def day_series(buckets: DataFrame, day, monitor_ids: list[str]) -> DataFrame:
    """One day's buckets for a set of monitors; the day predicate prunes a day-partitioned table."""
    return buckets.where((F.col("bucket_day") == F.lit(day).cast("date")) & F.col("monitor_id").isin(list(monitor_ids)))
