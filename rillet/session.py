"""Spark session settings that the jobs rely on."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job expects: UTC wall time, adaptive execution with skew
# splitting, Arrow for the few pandas steps, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "rillet", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    On a cluster, leave ``master`` unset so that spark-submit decides, and
    size ``shuffle_partitions`` so one shuffle partition is about 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Lineage cuts and streaming checkpoints go below it. It must be set (at
    session start, as it is a core setting): a machine-local folder would not
    survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = root.get() if root.isDefined() else None
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; point it at shared storage")
    return root


def checkpoint_location(spark: SparkSession, root: str | None, name: str) -> str:
    """Checkpoint folder of query ``name``: below ``root``, or below the session's
    ``spark.checkpoint.dir`` when no root is given."""
    return os.path.join(root or checkpoint_root(spark), name)
