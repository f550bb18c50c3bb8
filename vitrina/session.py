"""Session helpers: table loading and a shared scratch location.

Jobs that must cut lineage or stage files write under the folder the cluster
names in ``spark.checkpoint.dir``.  A session that names none gets a folder of
its own on the default file system, which driver and executors share.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``.

    Column pruning and filter pushdown happen when the caller selects and
    filters, so no projection is forced here.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Uses ``spark.checkpoint.dir`` (or the SparkContext's checkpoint dir).  When
    neither is set, it registers a new folder under ``/tmp`` of the cluster's
    default file system (``fs.defaultFS``), so every executor can read it.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        jvm = context._jvm
        folder = jvm.org.apache.hadoop.fs.Path(f"/tmp/vitrina-checkpoints-{uuid.uuid4().hex}")
        root = folder.getFileSystem(context._jsc.hadoopConfiguration()).makeQualified(folder).toString()
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/vitrina-{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code on a worker can open the path.

    Python-side writers (workbooks, JSON senders) need a folder mounted on
    every worker; Hadoop-style URIs other than ``file:`` are passed through.
    """
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) through Hadoop's file system if it is
    missing, e.g. a landing folder a stream starts watching before the first
    file arrives.  Existing content is left untouched."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        fs.mkdirs(hpath)
