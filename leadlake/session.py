"""Session construction and the shared work folder.

Jobs that write (snapshots, Bronze runs, stream checkpoints) put their output
under a root the caller names.  When a caller has no root, ``work_root`` takes
one below the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
never below a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Session settings every job relies on: UTC session clock (all source times are
#: zoneless UTC), adaptive execution with skew-join splitting and partition
#: coalescing, and Arrow for the few pandas hand-offs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "leadlake",
                  shuffle_partitions: int | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    # Runtime-settable options also apply to a session that already existed.
    for k in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled",
              "spark.sql.adaptive.skewJoin.enabled",
              "spark.sql.sources.partitionOverwriteMode"):
        spark.conf.set(k, settings[k])
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir for the session")
    return path


def work_root(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job run below the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/leadlake/{label}-{uuid.uuid4().hex[:12]}"
