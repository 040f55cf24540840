"""Tables and files that the jobs of this package write for themselves.

Everything goes below the session's shared folder (``spark.checkpoint.dir``),
so tasks on any executor can read it and a lost executor costs no more than
the stage that follows the written table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.session import new_output_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, "documents.parquet"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new shared folder and return it as read from there."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_rows(df: DataFrame, order: list[Column], size: Column | None = None, partitions: int | None = None) -> DataFrame:
    """Number all rows in the given order, without ever sorting them in one task.

    Adds ``row_number`` (from 0) and, when ``size`` is given, ``size_before``:
    the sum of the sizes of all earlier rows.  Rows are dealt by range, sorted
    within each range and written; only one row per range is then summed up.
    """
    spark = df.sparkSession
    count = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(count, *order).sortWithinPartitions(*order)
    ranged = stored(ranged.withColumn("_at", F.monotonically_increasing_id()), "ordered-rows")
    # The id holds the range in its upper bits and the place in the range in the lower 33.
    ranged = ranged.withColumns({"_range": F.shiftright("_at", 33), "_place": F.col("_at").bitwiseAND((1 << 33) - 1)})
    sizes = {"_rows": F.count(F.lit(1))}
    if size is not None:
        sizes["_size"] = F.sum(size)
    ranges = ranged.groupBy("_range").agg(*(v.alias(k) for k, v in sizes.items())).collect()
    starts, rows, total = [], 0, 0
    for r in sorted(ranges):  # one entry for each range, whatever the number of rows
        starts.append((r["_range"], rows, total))
        rows += r["_rows"]
        total += (r["_size"] or 0) if size is not None else 0
    starts = spark.createDataFrame(starts, "_range long, _first long, _total long")
    out = ranged.join(F.broadcast(starts), "_range").withColumn("row_number", F.col("_first") + F.col("_place"))
    if size is not None:
        from pyspark.sql import Window

        running = Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
        out = out.withColumn("size_before", F.col("_total") + F.coalesce(F.sum(size).over(running), F.lit(0)))
    return out.drop("_at", "_range", "_place", "_first", "_total")


def filesystem(path: str):
    """The Arrow file system and the path in it, for files that tasks write and read themselves."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)


class NewFile:
    """A file that appears under its name only once it is complete, so a repeated or lost task does no harm."""

    def __init__(self, path: str):
        import uuid

        self.system, self.path = filesystem(path)
        self.system.create_dir(os.path.dirname(self.path), recursive=True)
        self.draft = f"{self.path}.{uuid.uuid4().hex}.part"

    def __enter__(self):
        self.stream = self.system.open_output_stream(self.draft, compression=None)
        return self.stream

    def __exit__(self, failed, *_):
        self.stream.close()
        if failed:
            self.system.delete_file(self.draft)
        else:
            self.system.move(self.draft, self.path)
