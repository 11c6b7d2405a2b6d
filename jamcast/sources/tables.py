"""Batch readers of the input tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jamcast import schemas
from jamcast.session import configure

_SCHEMAS = {
    "sensor_messages": schemas.RAW_MESSAGES,
    "monitor_links": schemas.MONITOR_LINKS,
    "legacy_buckets": schemas.LEGACY_BUCKETS,
    "model_runs": schemas.MODEL_RUNS,
    "forecast_requests": schemas.FORECAST_REQUESTS,
    "live_requests": schemas.LIVE_REQUESTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference on large folders)."""
    configure(spark)
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def sensor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_messages")


def monitor_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "monitor_links")


def legacy_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "legacy_buckets")


def model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs")


def forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_requests")


def live_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "live_requests")
