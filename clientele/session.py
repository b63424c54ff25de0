"""Spark session settings and the shared folder jobs write to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings the analyses are written for: adaptive execution (runtime
# coalescing of shuffle partitions, skew-join splitting, broadcast conversion of
# small join sides) and UTC session time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


# Starting points for large inputs on a cluster.  Scans split files into 256 MiB
# partitions; adaptive execution targets 256 MiB shuffle partitions and splits skewed
# ones; the initial shuffle partition count is high so AQE can coalesce it down rather
# than spill; small sides are broadcast only up to 64 MiB (checked from statistics at
# planning and again from runtime sizes by AQE).
LARGE_DATA_CONF = {
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8000",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
}


def build_session(master: str | None = None, app_name: str = "clientele", conf: dict | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` (plus ``conf``) applied."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``, else by the warehouse.

    Outputs and streaming checkpoints go below it, never to a folder
    local to one machine.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        # The warehouse is shared as well and always set.
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_jobs")
    return root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df``, computed once and stored in the shared folder, without its earlier plan."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_root(spark), "clientele", job, uuid.uuid4().hex)
