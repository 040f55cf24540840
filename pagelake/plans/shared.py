"""Intermediate results shared by several jobs of one session.

Several jobs start from the same expensive intermediate (the shop link
graph, the pages a crawl reached, the records parsed from pages).  The first
job to need one computes it once and writes it as a Parquet table below the
session's checkpoint folder (a folder every executor can reach); later jobs
and later branches of the same job read that table instead of parsing pages
again.  The written table cuts lineage, survives the loss of the executors
that computed it, and is read with column pruning and filter pushdown.

A shared result holds for the input files from which it was computed.  When files
are added to the folder of input tables or replaced, it is computed anew, so a
repeated load sees new captures.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pagelake import session
from pagelake.sources.tables import table_path

# Tables on which shared results depend.
INPUTS = ("captures", "crawl_runs", "sites", "searches", "images", "vacancy_store")

_SHARED: dict[tuple, DataFrame] = {}

# Folders written by ``materialize`` in each session (by application id).
_WRITTEN: dict[str, list[str]] = {}


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder below the checkpoint folder, for an intermediate table."""
    folder = f"{session.checkpoint_dir(spark).rstrip('/')}/pagelake-shared/{name}-{uuid.uuid4().hex}"
    _WRITTEN.setdefault(spark.sparkContext.applicationId, []).append(folder)
    return folder


def written(df: DataFrame, name: str = "stage") -> str:
    """The path of a new table below the checkpoint folder that holds the rows of ``df``."""
    folder = new_folder(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(folder)
    return folder


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """``df`` computed once, written below the checkpoint folder and read back."""
    return df.sparkSession.read.schema(df.schema).parquet(written(df, name))


def _input_state(spark: SparkSession, root: str) -> tuple:
    """Size, number of files and time of change of each input table in a folder."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    state = []
    for name in INPUTS:
        if isinstance(root, dict) and name not in root:
            continue
        path = jvm.org.apache.hadoop.fs.Path(table_path(root, name))
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            summary = fs.getContentSummary(path)
            state.append((name, summary.getLength(), summary.getFileCount(), fs.getFileStatus(path).getModificationTime()))
    return tuple(state)


def _full_key(spark: SparkSession, key: tuple) -> tuple | None:
    """The key with the session and the state of its input tables; None if the inputs can't be told apart."""
    root = key[1]
    key = tuple(tuple(sorted(k.items())) if isinstance(k, dict) and all(isinstance(v, str) for v in k.values()) else k for k in key)
    if not all(k is None or isinstance(k, (str, int, tuple)) for k in key):
        return None
    return (spark.sparkContext.applicationId, *key, _input_state(spark, root))


def cached(spark: SparkSession, key: tuple) -> DataFrame | None:
    """The shared result for ``key`` if this session already computed it from the same files, else None."""
    full_key = _full_key(spark, key)
    return None if full_key is None else _SHARED.get(full_key)


def forget(root: dict) -> None:
    """Drop the shared results for a mapping of tables that no job asks for again; their files stay until ``release``."""
    tables = tuple(sorted(root.items()))
    for key in [k for k in _SHARED if k[2] == tables]:
        del _SHARED[key]


def release(spark: SparkSession) -> int:
    """Delete the intermediate tables this session wrote; returns how many were removed.

    Call it when the session's jobs are done.  Only folders that
    ``materialize`` created in this session are touched.
    """
    app = spark.sparkContext.applicationId
    folders = _WRITTEN.pop(app, [])
    for key in [k for k in _SHARED if k[0] == app]:
        del _SHARED[key]
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    for folder in folders:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            fs.delete(path, True)
            removed += 1
    return removed


def shared(spark: SparkSession, key: tuple, build) -> DataFrame:
    """The materialised result of ``build()`` for ``key`` in this session.

    Keys holding anything but plain values and mappings of tables to paths (such as a
    mapping with DataFrames, as streaming jobs pass) are built and materialised afresh
    each time.
    """
    name = str(key[0])
    full_key = _full_key(spark, key)
    if full_key is None:
        return materialize(build(), name)
    if full_key not in _SHARED:
        _SHARED[full_key] = materialize(build(), name)
    return _SHARED[full_key]
