"""The speed topic as a stream of raw records.

Production reads Kafka; offline runs (and tests) read an archive folder of Parquet files
with the same raw-record schema.  Either way the rest of the job sees
(topic, topic_partition, record_offset, record_key, payload, arrival_ts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jamcast import schemas
from jamcast.session import configure

# Files read in one micro-batch, so that a first run over a large archive stays within the cluster's memory.
BATCH_BYTES = 64 << 30


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Raw records from a Kafka topic (needs the spark-sql-kafka package on the classpath)."""
    configure(spark)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        F.col("topic"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("record_offset"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("arrival_ts"),
    )


def archive_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None, schema: StructType = schemas.RAW_MESSAGES,
                   max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Records, raw ones by default, from Parquet files landing in a folder (declared schema, no inference).

    A micro-batch takes whole files, in order of time, up to a number of bytes.
    """
    configure(spark)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if not max_files_per_trigger:  # the source takes only one of the two limits
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, data_dir: str, table: str = "sensor_messages") -> DataFrame:
    """The archived topic table under data_dir, one file or a folder of part files, as a stream.

    The path is written as a pattern, since a stream takes a single file only through one.
    """
    return archive_stream(spark, f"{data_dir}/{table}.parque[t]")
