"""Spark session settings for the jobs, and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for. AQE re-plans joins and coalesces
# partitions from runtime sizes and splits skewed join partitions; the
# broadcast threshold bounds what the planner may broadcast.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "storepulse",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`, plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, which on a cluster must be a shared
    file system path (``spark.checkpoint.dir``).

    When no folder is configured and Spark runs in local mode, a fresh
    temporary folder is used; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="storepulse-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` inside the checkpoint
    folder, for tables that the run writes and reads back."""
    return f"{checkpoint_root(spark).rstrip('/')}/storepulse/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """``df``, written as a new table and read back.

    Spark keeps the shuffle files of a finished write until the driver next collects its
    garbage. Over large tables they would take up the disk beside the files of later steps,
    so that they are dropped here as soon as the table is there (from Spark 4.1 on)."""
    spark = df.sparkSession
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        df.write.parquet(path, compression=compression)
    finally:
        spark.conf.set(setting, before)
    return spark.read.parquet(path)
