"""Session helpers: the settings every job relies on, and where jobs keep state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# All bucket, day and hour arithmetic is defined in UTC.
SESSION_TIME_ZONE = "UTC"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings that results depend on; everything else is left to the cluster."""
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "jamcast",
                  checkpoint_dir: str | None = None, driver_memory: str = "12g") -> SparkSession:
    """A session for local runs and tests.  Clusters bring their own session and call configure()."""
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = (
        builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", SESSION_TIME_ZONE)
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def state_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job output, taken from spark.checkpoint.dir.

    On a cluster the setting must name shared storage.  Only a local-mode session
    without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stateful jobs")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="jamcast-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared state root for one run of a job; its writers create it."""
    return f"{state_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def settled(frame: DataFrame) -> DataFrame:
    """Compute a frame once and keep it in the shared checkpoint folder, free of its lineage."""
    state_root(frame.sparkSession)
    return frame.checkpoint()
