"""Session settings and the shared working folder.

Jobs that store tables (loads, exports, quarantines, stream checkpoints) write
below one shared folder.  On a cluster that is the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach.  Only a local
session without that setting gets a fresh folder of its own under the system
temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_SETTING = "pagelake.work.dir"


# Pages per Arrow batch handed to an extractor: bodies run to tens of KB, so a
# batch of this many pages stays within a few tens of MB in a Python worker.
PAGES_PER_BATCH = 1000


def local_session(app: str = "pagelake", cores: str = "*") -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, no UI, page-sized Arrow batches)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", str(PAGES_PER_BATCH))
        .getOrCreate()
    )
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a new one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="pagelake-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def work_dir(spark: SparkSession) -> str:
    """Root folder for stored tables of this session."""
    explicit = spark.conf.get(WORK_SETTING, None)
    if explicit:
        return explicit
    root = checkpoint_dir(spark).rstrip("/")
    folder = f"{root}/pagelake-work"
    spark.conf.set(WORK_SETTING, folder)
    return folder


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a storing job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def ensure_local_parent(path: str) -> None:
    if "://" not in path or path.startswith("file:"):
        os.makedirs(os.path.dirname(local_path(path)), exist_ok=True)
