"""Session helpers: a session suited to the operators, and shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # scan splits and post-shuffle partitions of about 256 MiB: large enough to
    # keep the task count of a 100 TB scan manageable, small enough to sort
    # and aggregate in executor memory without heavy spilling
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "kestrel",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution on and the UI off.

    ``spark.sql.shuffle.partitions`` is left to the caller: set it to the
    largest shuffle's input over the advisory partition size (about 4000
    per TB shuffled); adaptive execution coalesces small partitions and
    splits skewed join partitions at run time."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    ``DataFrame.checkpoint`` needs a folder every executor can reach; the
    cluster names it in ``spark.checkpoint.dir``.  Jobs on a cluster never
    pick a machine-local folder themselves; only a local-mode session
    without the setting gets a fresh folder of its own.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints")
        # a single-machine session: its own disk is shared by every task
        configured = tempfile.mkdtemp(prefix="kestrel-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``kestrel.output.dir`` when set, otherwise a ``kestrel-tables`` folder
    beside the checkpoints.
    """
    configured = spark.conf.get("kestrel.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/kestrel-tables"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share or reuse one."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex}"
