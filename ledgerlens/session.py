"""Session settings the jobs rely on, and where they may write."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: adaptive execution for runtime re-planning and
# skew splitting, UTC session time so timestamps without zone read as stored,
# a RocksDB state store, since streaming state without a watermark grows
# with the number of orders and must not live on the JVM heap, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}

# Sales rows are narrow, and a megabyte of them in a file or a shuffle takes some thirty in a
# task's memory. With Spark's own sizes (128 and 64 MB) a task would hold gigabytes.
# Shuffles start with many partitions, since adaptive execution joins small ones but doesn't
# split large ones: with a fixed few, tasks would grow with the tables.
TASK_CONF = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


def small_task_session(spark: SparkSession) -> SparkSession:
    """A session like ``spark`` whose tasks take less data each, unless ``spark`` sets their size.

    The settings of ``spark`` itself stay as they are.
    """
    own = spark.newSession()
    known = own.conf.getAll
    for key, value in {**TASK_CONF, **spark.conf.getAll}.items():
        if known.get(key) != value:
            own.conf.set(key, value)
    return own


def build_session(app_name: str = "ledgerlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It comes from the session: the SparkContext checkpoint folder, else the
    ``spark.checkpoint.dir`` setting. Jobs that cut lineage or write tables
    need one that every executor can reach, so on a cluster a missing setting
    is an error rather than a silent fall-back to a machine-local folder. A
    local-mode session, whose executors share one disk, gets a fresh folder.
    """
    sc = spark.sparkContext
    path = sc._jsc.sc().getCheckpointDir()
    if path.isDefined():
        return path.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if sc.master.startswith("local"):
        # a single-machine session: its local disk is the shared storage
        local = tempfile.mkdtemp(prefix="ledgerlens-checkpoint-")
        sc.setCheckpointDir(local)
        return sc._jsc.sc().getCheckpointDir().get()
    raise RuntimeError(
        "no checkpoint folder: set spark.checkpoint.dir to a shared location")


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut ``df``'s lineage with an eager checkpoint, its shared folder made sure of first."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
