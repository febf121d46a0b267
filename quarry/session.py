"""Session settings and the shared work folder.

Jobs that write (sinks, quarantines, streaming checkpoints) put their files
under the folder the cluster names in ``spark.checkpoint.dir``. That folder is
shared by all executors, so a job that loses an executor can still read what
was written. Only a local session without that setting gets a fresh folder of
its own under the system temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "quarry", shuffle_partitions: int = 8,
                  driver_memory: str = "16g", extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings every quarry job relies on.

    UTC session time zone (timestamps are zone-less), adaptive execution with
    skew-join splitting, Arrow for pandas UDFs and no web UI. In local mode
    the driver's memory is the executors' memory too.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. A local session without
    it gets a new private folder, which is then set as the checkpoint folder.
    A cluster session without it is an error: a machine-local folder would be
    lost with its executor.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="quarry-")
    spark.conf.set(CHECKPOINT_DIR_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run has used, under the shared folder."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
