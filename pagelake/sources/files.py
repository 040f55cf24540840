"""Saved pages and photos in a folder, loaded into the tables that all other jobs read.

A manifest says what each file is: one row per capture or photo with its columns and the
name of its file.  The task that holds a manifest row opens the row's file, so nothing lists the folder
and no content is shuffled; files are passed on a few at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelake.sinks.tables import StoredTable

MANIFEST = (
    "record string, crawl_id string, site string, kind string, seq int, url string, status int, "
    "fetched_at timestamp, file string"
)
CAPTURE_COLUMNS = ["crawl_id", "site", "kind", "seq", "url", "status", "body", "fetched_at"]
IMAGE_COLUMNS = ["url", "status", "content", "fetched_at"]

#: Bytes of files that a task passes on at a time.
BATCH_BYTES = 16 << 20


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def saved_files(manifest: DataFrame, folder: str, read: bool = True) -> DataFrame:
    """Manifest rows with ``content`` (the file's bytes, NULL without a file) and ``missing``.

    ``missing`` marks a row that names a file which isn't there.  Without ``read`` files are only looked for.
    """

    def open_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)

        def part(rows: pa.RecordBatch, contents: list, missing: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*rows.columns, pa.array(contents, pa.binary()), pa.array(missing, pa.bool_())], [*rows.schema.names, "content", "missing"])

        for batch in batches:
            first, size, contents, missing = 0, 0, [], []
            for row, name in enumerate(batch.column("file").to_pylist()):
                path = f"{root}/{name}"
                there = name is not None and system.get_file_info(path).type == fs.FileType.File
                content = None
                if there and read:
                    with system.open_input_stream(path, compression=None) as stream:
                        content = stream.read()
                contents.append(content)
                missing.append(name is not None and not there)
                size += len(content or b"")
                if size > BATCH_BYTES:
                    yield part(batch.slice(first, row + 1 - first), contents, missing)
                    first, size, contents, missing = row + 1, 0, [], []
            yield part(batch.slice(first), contents, missing)

    return manifest.mapInArrow(open_files, f"{MANIFEST}, content binary, missing boolean")


def import_saved_files(manifest: DataFrame, folder: str, out: str) -> DataFrame:
    """Load a folder of saved files into the tables ``captures`` and ``images`` below ``out``.

    Pages keep their exact bytes.  Rows whose file is missing go to ``missing`` instead.  Returns a row for
    each page and photo loaded, with the size and MD5 checksum of its file (NULL without one).
    """
    spark = manifest.sparkSession
    manifest = manifest.select(*(F.col(c.split()[0]).cast(c.split()[1]) for c in MANIFEST.split(", ")))
    captures, images, missing = (StoredTable(spark, f"{out}/{name}") for name in ("captures", "images", "missing"))
    pages = saved_files(manifest.filter("record = 'page'"), folder).filter("not missing")
    captures.replace(pages.withColumn("body", F.col("content").cast("string")).select(*CAPTURE_COLUMNS))
    images.replace(saved_files(manifest.filter("record = 'photo'"), folder).filter("not missing").select(*IMAGE_COLUMNS))
    missing.replace(saved_files(manifest, folder, read=False).filter("missing").drop("content", "missing"))

    def loaded(record: str, table: DataFrame, content: str) -> DataFrame:
        columns = [F.col(c) if c in table.columns else F.lit(None).alias(c) for c in ("crawl_id", "site", "kind", "seq")]
        data = F.col(content).cast("binary")
        return table.select(
            F.lit(record).alias("record"), *columns, "url", "status", "fetched_at",
            F.octet_length(data).cast("long").alias("size"), F.md5(data).alias("checksum"),
        )

    return loaded("page", captures.read(), "body").unionByName(loaded("photo", images.read(), "content"))
