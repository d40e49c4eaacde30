"""Session settings and the shared folders jobs write to."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "tooltally.warehouse.dir"


def build_session(app_name: str = "tooltally", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Time zone is pinned to UTC so that timestamp arithmetic never depends on
    the machine; adaptive execution re-plans joins and coalesces or splits
    partitions at runtime; the web UI stays off. ``checkpoint_dir`` sets
    ``spark.checkpoint.dir`` (a folder every executor can reach); ``conf``
    adds or overrides settings (memory, parallelism) for the deployment.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    if shuffle_partitions is None and master and master.startswith("local"):
        # A local run gets a few shuffle partitions per core. On a cluster the
        # deployment's setting stands, and adaptive execution coalesces small
        # partitions and splits skewed ones at runtime.
        shuffle_partitions = max(2 * (os.cpu_count() or 4), 8)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must point at storage every executor can reach.
    Only a local session without the setting gets a fresh temporary folder,
    registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tooltally-"))
    return sc.getCheckpointDir().rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Folder holding the typed tables; ``tooltally.warehouse.dir`` or a
    ``warehouse`` folder below the checkpoint root."""
    conf = spark.conf.get(WAREHOUSE_CONF, None)
    if conf:
        return conf.rstrip("/")
    return checkpoint_root(spark) + "/warehouse"
