"""Session settings and the shared checkpoint folder.

``build_session`` gives the settings the jobs are tuned for: adaptive query
execution with partition coalescing and skew-join splitting, UTC session time,
and no web UI.  On a cluster the caller usually already has a session; the jobs
only rely on ``checkpoint_root`` to find the shared folder named by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job benefits from; applied by ``build_session``.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (per-key running totals) can outgrow executor memory;
    # RocksDB keeps it on local disk and checkpoints only the changes.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "kestrel",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with ``DEFAULT_CONF`` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master and master.startswith("local"):
        # In local mode the driver JVM is the only executor.
        settings.setdefault("spark.driver.memory", "8g")
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``SparkContext.getCheckpointDir()`` or the ``spark.checkpoint.dir``
    setting.  Jobs that cut lineage or keep streaming state need it; it must
    be on storage every executor can reach.  Only a ``local`` master, whose one
    process is every executor, gets a temporary folder when none is set.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
            folder = spark.sparkContext.getCheckpointDir() or folder
    if not folder and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared folder"
        )
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, kind: str) -> str:
    """A fresh, unused folder name under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{kind}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count (default parallelism when not a number)."""
    value = spark.conf.get("spark.sql.shuffle.partitions", None)
    try:
        return max(int(value), 1)
    except (TypeError, ValueError):
        return max(spark.sparkContext.defaultParallelism, 1)
