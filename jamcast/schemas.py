"""Declared schemas of the input tables and of the tables the jobs write."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw records of the speed topic, as landed by a topic reader or an archive.
RAW_MESSAGES = StructType(
    [
        StructField("topic", StringType()),
        StructField("topic_partition", IntegerType()),
        StructField("record_offset", LongType()),
        StructField("record_key", StringType()),
        StructField("payload", StringType()),
        StructField("arrival_ts", TimestampType()),
    ]
)

# Fields of a speed message payload.  Older units send speed as zero-padded text and no
# eventTime; newer ones send an integer speed and an ISO-8601 UTC eventTime.  Types are
# checked on the parsed JSON value, so speed is declared as text here and validated after.
SPEED_PAYLOAD = StructType(
    [
        StructField("monitorId", StringType()),
        StructField("speed", StringType()),
        StructField("eventTime", StringType()),
    ]
)

MONITOR_LINKS = StructType(
    [
        StructField("target_id", StringType()),
        StructField("neighbor_ids", ArrayType(StringType())),
        StructField("updated_at", TimestampType()),
    ]
)

LEGACY_BUCKETS = StructType(
    [
        StructField("hash_key", StringType()),
        StructField("hash_field", StringType()),
        StructField("hash_value", StringType()),
    ]
)

# One trained speed-class model per row, with the feature layout it reads.
MODEL_RUNS = StructType(
    [
        StructField("run_id", LongType()),
        StructField("monitor_id", StringType()),
        StructField("model_version", StringType()),
        StructField("trained_at", TimestampType()),
        StructField("neighbor_ids", ArrayType(StringType())),
        StructField("lags", IntegerType()),
        StructField("bucket_seconds", IntegerType()),
        StructField("default_speed", DoubleType()),
        StructField("num_classes", IntegerType()),
        StructField("weights", ArrayType(ArrayType(DoubleType()))),
        StructField("intercepts", ArrayType(DoubleType())),
        StructField("n_train", IntegerType()),
        StructField("n_test", IntegerType()),
        StructField("accuracy", DoubleType()),
    ]
)

FORECAST_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("monitor_id", StringType()),
        StructField("target_time", StringType()),
        StructField("submitted_at", TimestampType()),
    ]
)

# Requests sent by programs, which name their minute as a timestamp.
LIVE_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("monitor_id", StringType()),
        StructField("target_ts", TimestampType()),
        StructField("submitted_at", TimestampType()),
    ]
)

# Per-monitor, per-bucket speed sums and vehicle counts: the mergeable core table.
SPEED_BUCKETS = StructType(
    [
        StructField("monitor_id", StringType()),
        StructField("bucket_ts", TimestampType()),
        StructField("speed_sum", LongType()),
        StructField("vehicle_count", LongType()),
        StructField("bucket_day", DateType()),
    ]
)
