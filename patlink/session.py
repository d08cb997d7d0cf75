"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# Settings every job of the library relies on: UTC timestamps (decisions and
# loads are compared in UTC), adaptive execution for runtime re-planning and
# skew splitting, and no web UI.  The name tables are small in bytes but costly
# per row (trigrams, sorting, edit distances), so coalescing may shrink a
# shuffle only down to 16 KiB partitions; large shuffles keep their advisory
# partition size.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16KB",
    # Broadcast only what is measured small: no broadcast from plan-time size
    # estimates (checkpointed and exploded tables are often far larger than
    # estimated); adaptive execution still turns a join into a broadcast join
    # once the shuffle has measured one side below this size.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state (one entry per result key) lives in RocksDB on local disk
    # rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# The settings above that jobs need whatever session they are given: they are
# runtime SQL settings, so applying them to an existing session is allowed.
JOB_CONF_KEYS = (
    "spark.sql.session.timeZone",
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
    "spark.sql.autoBroadcastJoinThreshold",
    "spark.sql.adaptive.autoBroadcastJoinThreshold",
    "spark.sql.adaptive.skewJoin.enabled",
)


def apply_job_settings(spark: SparkSession) -> SparkSession:
    """Set on ``spark`` the SQL settings the jobs rely on (UTC times, broadcast policy, adaptive execution)."""
    for key in JOB_CONF_KEYS:
        spark.conf.set(key, DEFAULT_CONF[key])
    return spark


def build_session(master: str | None = None, app_name: str = "patlink",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stage outputs.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  Only
    when the setting is absent and Spark runs in local mode does the library
    pick a fresh folder of its own and record it in the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="patlink-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "lineage"))
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, under the shared root, for one job run."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return os.path.join(shared_root(spark), "runs", job, f"{stamp}-{uuid.uuid4().hex[:8]}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the shared folder.

    Used for small hub tables (distinct names with their keys) that several
    joins read: the name cleaning then runs once per distinct name, and no
    filter from a later join can be pushed back below the per-name
    aggregation onto every input row.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
