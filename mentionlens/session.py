"""Session construction and the shared scratch folder.

Jobs that must cut lineage or stage a batch before writing it use the folder
named by ``spark.checkpoint.dir``.  On a cluster that folder must be shared
storage (HDFS, S3, ...); the session provides it and we only read it.  Only a
local-mode session without the setting gets a private folder made here.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RUN_TS = "2026-08-02 02:00:00"
"""Default run time of the daily load, as wall-clock UTC."""


def build_session(
    master: str | None = None,
    app_name: str = "mentionlens",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured for these jobs.

    AQE is on so joins and partition counts are re-planned from runtime sizes
    and skewed join partitions are split; the session zone is UTC because all
    timestamps are wall-clock UTC values; streaming state uses RocksDB so the
    distinct-video state of the streaming reach jobs can exceed memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged batches.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local-mode session without one gets a fresh private folder; any other
    session without one is a configuration error, since executors on other
    machines could not see a machine-local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="mentionlens-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the scratch root for one job run."""
    return f"{scratch_root(spark)}/mentionlens-runs/{label}-{uuid.uuid4().hex[:12]}"
