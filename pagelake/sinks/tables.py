"""Stored tables: replace, append and read back, on plain Parquet.

A stored table is a folder of versions.  Replacing the table writes a new
version folder; the table's current version is the newest one whose write
committed (Spark writes ``_SUCCESS`` when the job commits).  So a replace is
atomic for readers (a failed write never becomes current), an empty batch
still replaces the table with an empty version, and nothing is ever deleted:
old versions stay until their owner removes them.  Appending adds new files
to the current version without touching existing ones.

Collections split by a value (one book table per shop, one product table per
search) are stored tables side by side under one parent folder.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


class StoredTable:
    """A replaceable, appendable Parquet table at ``path``."""

    BASE = "_BASE"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[str]:
        names = [n for n in list_dirs(self.spark, self.path) if n.startswith(VERSION_PREFIX)]
        return [n for n in names if exists(self.spark, f"{self.path}/{n}/_SUCCESS")]

    def current(self) -> str | None:
        v = self.versions()
        return f"{self.path}/{v[-1]}" if v else None

    def replace(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the table's new current version."""
        name = f"{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        target = f"{self.path}/{name}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        _write_text(self.spark, f"{target}/_schema.json", df.schema.json())
        return target

    def link(self, base: str, schema) -> str:
        """Make the table's new current version the rows of the Parquet table at ``base``, without copying.

        The base stays where it is and is only read; later appends add files
        beside the link, so a load into a store that starts from an existing
        table never rewrites that table's rows.
        """
        name = f"{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        target = f"{self.path}/{name}"
        _write_text(self.spark, f"{target}/{self.BASE}", base)
        _write_text(self.spark, f"{target}/_schema.json", schema.json())
        _write_text(self.spark, f"{target}/_SUCCESS", "")
        return target

    def append(self, df: DataFrame) -> str:
        """Add ``df``'s rows to the current version (a first append creates it)."""
        target = self.current()
        if target is None:
            return self.replace(df)
        df.write.mode("append").parquet(target)
        return target

    def read(self) -> DataFrame:
        """Rows of the current version: its own files, after the rows of a linked base table if any."""
        from pyspark.sql import functions as F
        from pyspark.sql.types import StructType

        target = self.current()
        if target is None:
            raise FileNotFoundError(f"no committed version in {self.path}")
        if not exists(self.spark, f"{target}/_schema.json"):
            return self.spark.read.parquet(target)
        schema = StructType.fromJson(json.loads(_read_text(self.spark, f"{target}/_schema.json")))
        own = self.spark.read.schema(schema).parquet(target)
        if not exists(self.spark, f"{target}/{self.BASE}"):
            return own
        base = self.spark.read.parquet(_read_text(self.spark, f"{target}/{self.BASE}"))
        filled = [F.col(f.name) if f.name in base.columns else F.lit(None).cast(f.dataType).alias(f.name)
                  for f in schema.fields]
        return base.select(*filled).unionByName(own)


class Collections:
    """Stored tables split by the value of column ``by``, written in batches.

    ``replace(df, names)`` writes all rows of one batch in a single job under
    ``rows/pagelake_batch=<batch>/<by>=<name>``, and the names it replaces (a list, or a
    one-column DataFrame for batches naming very many) under
    ``replaced/pagelake_batch=<batch>``; a marker file commits the batch.  A name's current
    rows are its rows of the newest committed batch that replaced it, so every
    named collection is replaced, also when the batch holds no row for it, and
    collections not named keep their earlier rows.  Which batch is current
    per name is a grouped maximum and a semi-join, so no name list ever
    passes through the driver.
    """

    COMMITS = "_commits"
    BATCH = "pagelake_batch"

    def __init__(self, spark: SparkSession, parent: str, by: str):
        self.spark = spark
        self.parent = parent.rstrip("/")
        self.by = by

    def replace(self, df: DataFrame, names) -> str:
        from pyspark.sql import functions as F

        stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").partitionBy(self.by).parquet(f"{self.parent}/rows/{self.BATCH}={stamp}")
        if isinstance(names, DataFrame):
            named = names.select(F.col(self.by).cast("string").alias(self.by)).distinct()
        else:
            named = self.spark.createDataFrame([(str(n),) for n in sorted(set(names))], f"`{self.by}` string")
        named.write.mode("errorifexists").parquet(f"{self.parent}/replaced/{self.BATCH}={stamp}")
        _write_text(self.spark, f"{self.parent}/{self.COMMITS}/{stamp}.json", df.schema.json())
        return f"{self.parent}/rows/{self.BATCH}={stamp}"

    def _committed(self) -> list[str]:
        fs, p = _fs(self.spark, f"{self.parent}/{self.COMMITS}")
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName()[: -len(".json")] for s in fs.listStatus(p)
                      if s.getPath().getName().endswith(".json"))

    def read(self, names=None) -> DataFrame:
        """Current rows of the named collections (all known names by default)."""
        from pyspark.sql import functions as F
        from pyspark.sql.types import StringType, StructField, StructType

        stamps = self._committed()
        if not stamps:
            raise FileNotFoundError(f"no committed batch in {self.parent}")
        schema = StructType.fromJson(json.loads(_read_text(self.spark, f"{self.parent}/{self.COMMITS}/{stamps[-1]}.json")))
        by_type = next((f.dataType for f in schema.fields if f.name == self.by), StringType())
        replaced_schema = StructType([StructField(self.by, StringType()), StructField(self.BATCH, StringType())])
        replaced = self.spark.read.schema(replaced_schema).option("basePath", f"{self.parent}/replaced").parquet(
            *[f"{self.parent}/replaced/{self.BATCH}={s}" for s in stamps]
        )
        current = replaced.groupBy(self.by).agg(F.max(self.BATCH).alias(self.BATCH))
        if names is not None:
            wanted = names if isinstance(names, DataFrame) else self.spark.createDataFrame(
                [(str(n),) for n in sorted(set(names))], f"`{self.by}` string")
            current = current.join(wanted.select(F.col(self.by).cast("string").alias(self.by)), self.by, "left_semi")
        row_fields = [f for f in schema.fields if f.name != self.by]
        row_schema = StructType(row_fields + [StructField(self.by, StringType()), StructField(self.BATCH, StringType())])
        committed_rows = [f"{self.parent}/rows/{self.BATCH}={s}" for s in stamps if exists(self.spark, f"{self.parent}/rows/{self.BATCH}={s}")]
        rows = self.spark.read.schema(row_schema).option("basePath", f"{self.parent}/rows").parquet(*committed_rows)
        rows = rows.join(current, [self.by, self.BATCH], "left_semi")
        return rows.select(*[F.col(f.name).cast(by_type).alias(f.name) if f.name == self.by else F.col(f.name)
                             for f in schema.fields])


class BatchLog:
    """One committed write per micro-batch id, for exactly-once stream sinks.

    ``write(batch_id, df)`` stores ``df`` as the batch's table unless that
    batch already committed, so a batch replayed after a failure or a
    restart is written once.  ``read()`` is the union of all committed batches.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _table(self, batch_id: int) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/batch={batch_id:012d}")

    def committed(self, batch_id: int) -> bool:
        return self._table(batch_id).current() is not None

    def write(self, batch_id: int, df: DataFrame, partition_by: list[str] | None = None) -> bool:
        if self.committed(batch_id):
            return False
        self._table(batch_id).replace(df, partition_by)
        return True

    def versions(self, before: int | None = None) -> list[str]:
        names = [n for n in list_dirs(self.spark, self.path) if n.startswith("batch=")]
        if before is not None:
            names = [n for n in names if int(n[len("batch="):]) < before]
        current = [StoredTable(self.spark, f"{self.path}/{n}").current() for n in names]
        return [c for c in current if c is not None]

    def read(self, schema=None, before: int | None = None) -> DataFrame:
        """Union of committed batches (only those with an id below ``before`` if given)."""
        from pyspark.sql.types import StructType

        paths = self.versions(before)
        if schema is None:
            if not paths:
                raise FileNotFoundError(f"no committed batch in {self.path}")
            schema = StructType.fromJson(json.loads(_read_text(self.spark, f"{paths[0]}/_schema.json")))
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    stream = fs.create(p, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def _read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")
