"""Writing typed tables so that readers never see a half-written table.

Each replacement of a table writes a new version folder next to the older
ones, and only after that write has committed appends one row to the
warehouse's commit log. Readers take the newest logged version, so a stopped
or failed run leaves the previous version readable, and rerunning simply logs
another identical version. Old versions are left in place for time travel
and audits; removing them is an operations task.

The log is kept in numbered epochs, the first in ``_commits``. After ``COMMITS_PER_EPOCH`` commits a new
epoch begins with the current version of every table, so reading takes the
newest epoch, plus the one before for commits that were under way when the new
one began, however long the warehouse has been in use.
"""

from __future__ import annotations

import datetime as dt
import functools
import re
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG, LATER_EPOCHS = "_commits", "_commit_epochs"
LOG_COLUMNS = "table string, version string, path string"
COMMITS_PER_EPOCH = 100


def new_version(root: str, name: str) -> str:
    """A folder for a new version of ``name``; later versions sort after earlier ones."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/{name}/version={stamp}-{uuid.uuid4().hex[:8]}"


def _epoch_folder(root: str, epoch: int) -> str:
    return f"{root.rstrip('/')}/" + (f"{LATER_EPOCHS}/epoch={epoch}" if epoch else LOG)


def _read_log(spark: SparkSession, folder: str) -> DataFrame | None:
    """Log rows below ``folder``, or None if there is none; other errors are raised."""
    try:
        return spark.read.schema(LOG_COLUMNS).parquet(folder)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _newest_epoch(spark: SparkSession, root: str) -> tuple[int, int]:
    """The newest epoch and its number of log files, found by listing names only."""
    later = _read_log(spark, f"{root.rstrip('/')}/{LATER_EPOCHS}")
    epochs = [int(re.search(r"/epoch=(\d+)/[^/]*$", f)[1]) for f in later.inputFiles()] if later else []
    if epochs:
        return max(epochs), epochs.count(max(epochs))
    first = _read_log(spark, _epoch_folder(root, 0))
    return 0, len(first.inputFiles()) if first else 0


def _log(spark: SparkSession, root: str) -> DataFrame | None:
    """The part of the commit log that tells every table's current version, or None before the first commit."""
    newest, _ = _newest_epoch(spark, root)
    parts = [_read_log(spark, _epoch_folder(root, n)) for n in range(max(newest - 1, 0), newest + 1)]
    found = [p for p in parts if p is not None]
    return functools.reduce(DataFrame.union, found) if found else None


def write_version(df: DataFrame, root: str, name: str, partition_by: Sequence[str] | None = None) -> str:
    """Write ``df`` as a new version of table ``name``, which a commit can make current; return its path."""
    path = new_version(root, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def replace_table(df: DataFrame, root: str, name: str,
                  partition_by: Sequence[str] | None = None) -> str:
    """Write ``df`` as the new current version of table ``name``; return its path."""
    path = write_version(df, root, name, partition_by)
    commit(df.sparkSession, root, name, path)
    return path


def commit(spark: SparkSession, root: str, name: str, path: str) -> None:
    """Make the fully written version at ``path`` the current one of ``name``."""
    commit_all(spark, root, {name: path})


def commit_all(spark: SparkSession, root: str, paths: dict[str, str]) -> None:
    """As :func:`commit` for several tables, which become current together."""
    entries = [(name, path.rpartition("version=")[2], path) for name, path in paths.items()]
    epoch, commits = _newest_epoch(spark, root)
    log = spark.createDataFrame(entries, LOG_COLUMNS)
    log.coalesce(1).write.mode("append").parquet(_epoch_folder(root, epoch))
    if commits + 1 >= COMMITS_PER_EPOCH:
        current = _log(spark, root).groupBy("table").agg(F.max("version").alias("version"), F.max_by("path", "version").alias("path"))
        current.coalesce(1).write.mode("append").parquet(_epoch_folder(root, epoch + 1))


def current_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the newest committed version of ``name``, or None."""
    log = _log(spark, root)
    if log is None:
        return None
    row = (log.filter(F.col("table") == name)
           .orderBy(F.col("version").desc()).select("path").limit(1).collect())
    return row[0]["path"] if row else None


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    path = current_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"table {name!r} has no committed version under {root}")
    return spark.read.parquet(path)


def current_tables(spark: SparkSession, root: str, prefix: str, after: str = "") -> dict[str, str]:
    """Path of the newest committed version of every table whose name starts
    with ``prefix`` and sorts behind ``after``, in the order of names."""
    log = _log(spark, root)
    if log is None:
        return {}
    rows = (log.filter(F.col("table").startswith(prefix) & (F.col("table") > after))
            .groupBy("table").agg(F.max_by("path", "version").alias("path")).collect())
    return {r["table"]: r["path"] for r in sorted(rows)}
