"""Working folders in the cluster's shared checkpoint folder.

Jobs that must write before they can return a result (a table merge, a
written output read back) take their folder from `spark.checkpoint.dir`,
the shared folder every executor can reach.  A local temporary folder would
not be visible to the other machines of a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, or the SparkContext's checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, below the checkpoint folder; Spark creates it on write."""
    return f"{checkpoint_root(spark)}/basketpairs/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext at `spark.checkpoint.dir` so `DataFrame.checkpoint()` can be used."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` exists, checked through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside `path` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath))


def full_path(spark: SparkSession, path: str) -> str:
    """`path` from the root of its file system, also when it is given relative to the working folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(hpath).toUri().getPath())


def hidden_folders(spark: SparkSession, path: str) -> list[str]:
    """All folders below `path`, at any depth, whose names start with `_` or `.`."""
    top = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, waiting = [], [top] if fs.exists(top) else []
    while waiting:
        for status in fs.listStatus(waiting.pop()):
            if status.isDirectory():
                folder = status.getPath()
                waiting.append(folder)
                if str(folder.getName())[0] in "_.":
                    found.append(str(folder.toString()))
    return found
