"""Spark session settings and the shared scratch location.

All time arithmetic assumes a UTC session zone: bar times, session dates and
look-back windows are defined in UTC.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every candela job relies on.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
}

# Settings that suit the workload (many small sessions, some hot tickers).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str | None = None, app_name: str = "candela",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for candela jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **REQUIRED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings candela needs to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    Only a local-mode session without one gets a fresh temporary folder; a
    cluster session must name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster job needs a shared "
                "folder for checkpoints and staged tables")
        root = tempfile.mkdtemp(prefix="candela-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root."""
    root = checkpoint_root(spark)
    path = os.path.join(root, "candela", f"{label}-{uuid.uuid4().hex[:12]}")
    return path


def sizing_conf(input_bytes: int, total_cores: int, partition_bytes: int = 256 * 1024 * 1024) -> dict:
    """Shuffle and scan sizing for an input of ``input_bytes`` on ``total_cores`` cores.

    Scans split files at ``partition_bytes``. Shuffles start with enough
    partitions that each holds about that much (at least two waves of the
    cluster), and AQE coalesces small ones and splits skewed join partitions
    at run time. At 100 TB and 256 MB this is about 400,000 shuffle partitions
    before coalescing.
    """
    partitions = max(2 * total_cores, -(-int(input_bytes) // int(partition_bytes)))
    size = f"{int(partition_bytes) // (1024 * 1024)}m"
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": f"{4 * int(partition_bytes) // (1024 * 1024)}m",
    }
