"""File sinks: JSON Lines exports.

An export is written beside its folder first and then takes the folder's place, so a plain
read of the folder gives the last export, whole, whatever fails on the way.  Nothing is deleted: the export
that it replaces moves to ``<folder>.replaced/<time>``, where its owner can remove it.
Each line is one record's JSON text as it was extracted, so nested and unknown fields, explicit nulls
and long numbers survive the round trip.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def replace_json_lines(df: DataFrame, column: str, path: str) -> str:
    """Write one JSON document per line from string column ``column`` as the folder ``path``; returns the path."""
    path, spark = path.rstrip("/"), df.sparkSession
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    draft = f"{path}.draft-{stamp}"
    df.select(F.col(column).alias("value")).write.option("compression", "none").text(draft)
    replace_folder(spark, draft, path, f"{path}.replaced/{stamp}")
    return path


def replace_folder(spark: SparkSession, new: str, path: str, aside: str) -> None:
    """Let the folder ``new`` take the place of ``path``, whose folder, if any, moves to ``aside``."""
    jvm = spark.sparkContext._jvm
    new, path, aside = (jvm.org.apache.hadoop.fs.Path(p) for p in (new, path, aside))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    replaced = fs.exists(path)
    if replaced:
        fs.mkdirs(aside.getParent())
        if not fs.rename(path, aside):
            raise OSError(f"cannot move {path} aside")
    if not fs.rename(new, path):
        if replaced:
            fs.rename(aside, path)
        raise OSError(f"cannot put {new} in the place of {path}")


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a JSON Lines folder as column ``record``."""
    return spark.read.text(path).select(F.col("value").alias("record"))
