"""Scans of the input tables.

Inputs are Parquet tables in one folder, one ``<name>.parquet`` each:

* ``captures``: fetched pages, API responses and page snapshots;
* ``images``: fetched photo bytes by URL;
* ``crawl_runs``, ``sites``, ``searches``: crawl, site and search constants;
* ``crawl_ends``: a mark for each crawl that has ended;
* ``vacancy_store``: vacancies stored by an earlier load.

A job's ``root`` is the folder of tables, or a mapping from table name to a
path or a DataFrame; streaming jobs use the mapping to run batch plans over
the pages of one micro-batch.

Scans are lazy, so filters on ``site``/``kind`` and the columns a job uses
reach the Parquet reader (``PushedFilters`` / ``ReadSchema`` in the plan).
Fetching is replaced by these scans: a crawl's request becomes a lookup of
its capture.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CAPTURE_KINDS = ("api", "listing", "detail", "snapshot")

# Columns that identify a capture; rows equal in them are re-delivered copies.
CAPTURE_KEY = ("crawl_id", "fetched_at", "url")


def table_path(root, name: str) -> str:
    if isinstance(root, dict):
        return root[name]
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root, name: str) -> DataFrame:
    if isinstance(root, dict) and isinstance(root.get(name), DataFrame):
        return root[name]
    return spark.read.parquet(table_path(root, name))


def with_tables(root, **frames) -> dict:
    """A table mapping equal to ``root`` with some tables replaced by DataFrames."""
    base = dict(root) if isinstance(root, dict) else {
        n: table_path(root, n) for n in ("captures", "images", "crawl_runs", "crawl_ends", "sites", "searches", "vacancy_store")
    }
    base.update(frames)
    return base


def capture_stream(spark: SparkSession, root, max_files_per_trigger: int | None = None) -> DataFrame:
    """Captures read as a stream of appended files."""
    return table_stream(spark, root, "captures", max_files_per_trigger)


def table_stream(spark: SparkSession, root, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """An input table read as a stream of appended files.

    A folder is streamed as it is; a single file is streamed from its parent
    folder with a file-name filter.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", jpath.getName()).parquet(jpath.getParent().toString())


def scan_captures(
    spark: SparkSession,
    root: str,
    sites=None,
    kinds=None,
) -> DataFrame:
    """Captured pages, optionally limited to some sites and kinds."""
    df = read_table(spark, root, "captures")
    if sites is not None:
        df = df.filter(F.col("site").isin(list(_as_tuple(sites))))
    if kinds is not None:
        df = df.filter(F.col("kind").isin(list(_as_tuple(kinds))))
    return df


def scan_snapshots(spark: SparkSession, root: str, sites) -> DataFrame:
    """Saved successive states of a scrolled or clicked page."""
    return scan_captures(spark, root, sites, "snapshot")


def scan_images(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "images")


def sites(spark: SparkSession, root: str) -> DataFrame:
    """Site constants: a fixed, small table (one row per site label)."""
    return read_table(spark, root, "sites")


def crawl_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crawl_runs")


def searches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "searches")


def vacancy_store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vacancy_store")


def site_constant(spark: SparkSession, root: str, site: str, column: str) -> DataFrame:
    """One-row frame holding a site constant, for a broadcast cross join of one row."""
    return sites(spark, root).filter(F.col("site") == site).select(F.col(column))


def _as_tuple(v):
    if isinstance(v, str):
        return (v,)
    return tuple(v)
