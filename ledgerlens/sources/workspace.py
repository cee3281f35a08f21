"""Where jobs keep the tables and checkpoints they write.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
so that every executor (and a restarted driver) sees the same files.  Only a
local session without that setting gets a fresh temporary folder, which is then
registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (set for local sessions that lack one)."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    base = tempfile.mkdtemp(prefix="ledgerlens-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared root (created by the first write)."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def finished_writes(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` whose write ended, so that nothing of a stopped one is read."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(status.getPath().getParent().toString() for status in found)


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder this run created itself (never a path taken from an argument or setting)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
