"""Session-level settings the jobs rely on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """Shared folder for job state (snapshots, exports, stream checkpoints).

    This is the cluster's ``spark.checkpoint.dir``.  Only a local-mode
    session without that setting gets a fresh temporary folder, which is
    then also registered as the checkpoint folder.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not (conf.get("spark.master", "") or "").startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
    root = tempfile.mkdtemp(prefix="lendlake-")
    spark.sparkContext.setCheckpointDir(root)
    return root


# Settings the jobs are designed for: adaptive execution (runtime broadcast
# decisions, partition coalescing and skewed-join splitting), Parquet
# aggregate pushdown (the stored maximum id read from file footers when new
# ids are allocated), the RocksDB state store for streams, and UTC as the
# session zone for displaying timestamps.  Results do not depend on the zone.
RECOMMENDED_CONF = {
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(builder):
    """Apply ``RECOMMENDED_CONF`` to a ``SparkSession.builder``."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder
