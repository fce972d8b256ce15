"""Spark session settings and the shared work folder of the ledger and payroll jobs."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on. Adaptive execution coalesces the shuffle partitions of small
# report tables (to the advisory size rather than to the core count, so small reports do not
# become many tiny tasks) and splits skewed join partitions of large ones, so one
# ``spark.sql.shuffle.partitions`` value serves both. Stream state lives in RocksDB, off the
# JVM heap, with changelog checkpoints so each batch uploads only what changed.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerline",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings (and any overrides)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. When it is unset, a single-machine session (master
    ``local``) gets a fresh folder of its own; any other session must name shared storage,
    because a folder local to the driver is invisible to executors and lost with the machine.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage visible to all executors")
    local = tempfile.mkdtemp(prefix="ledgerline-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, root: str, name: str) -> str:
    """A stable folder under the checkpoint folder for one output of one input folder.

    The same input folder and output name always give the same folder, so rerunning a job after
    a stop overwrites its earlier attempt instead of adding a second copy.
    """
    digest = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_dir(spark)}/ledgerline/{digest}/{name}"
