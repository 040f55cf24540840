"""WARC archives of web pages: a writer with revisit records and a splittable reader.

Each page becomes one gzip member.  Of pages with equal payloads of at least
``SHORTEST`` bytes, the one with the largest id is stored as a response and the
others as revisits that refer to it and hold no payload.

The reader cuts archives into byte ranges.  A task looks for the gzip magic from
the start of its range, decodes the beginning of each candidate to tell record
starts from bytes that only look like one, and owns the records that start
inside its range, reading past the end for the last.  So one large archive is
read by many tasks, and no record is read twice or lost.

NULL html counts as an empty payload, a NULL url is left out of the record.  A page
listed twice with the same id and payload is written as often, each as the other
pages with its id.  A record cut off by the end of its file is no record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.llm.storage import NewFile, filesystem
from pagelake.session import new_output_dir
from pagelake.sources.tables import read_table

SHORTEST = 1000
SPLIT_BYTES = 4 << 20
CHUNK = 1 << 18
MAGIC = b"\x1f\x8b\x08"
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str = DATE) -> bytes:
    """One gzip member: a response, or a revisit if it refers to another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _urn(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else "".join(c if c.isprintable() else "%{:02X}".format(ord(c)) for c in url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Refers-To": None if refers_to is None else _urn(refers_to),
        "WARC-Profile": None if refers_to is None else PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return gzip.compress(f"WARC/1.0\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 5, mtime=0)


def parse(data: bytes) -> dict:
    """Headers and payload of a decoded record; the size and digest of a revisit are those of the page it stands for."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    sizes = [int(line[15:]) for line in http.decode("latin-1").split("\r\n") if line.lower().startswith("content-length:")]
    revisit = headers["WARC-Type"] == "revisit"
    return {
        "page_id": _page(headers.get("WARC-Record-ID")),
        "url": headers.get("WARC-Target-URI"),
        "record_type": headers["WARC-Type"],
        "refers_to": _page(headers.get("WARC-Refers-To")),
        "payload_bytes": sizes[0] if revisit and sizes else len(payload),
        "payload_digest": base64.b32decode(headers["WARC-Payload-Digest"][5:]).hex() if revisit else hashlib.sha1(payload).hexdigest(),
        "payload": None if revisit else payload,
    }


def write_archives(pages: DataFrame, folder: str) -> int:
    """Write ``pages`` (page_id, url, html) as archives below ``folder``; returns the number of records."""
    html = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    pages = pages.select("page_id", "url", html.alias("payload"), F.sha1(html).alias("digest"))
    copies = pages.filter(F.octet_length("payload") >= SHORTEST).groupBy("digest").agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n"))
    pages = pages.join(copies.filter("n > 1").drop("n"), "digest", "left")
    pages = pages.withColumn("refers_to", F.when(F.col("page_id").isNull() | (F.col("page_id") != F.col("response")), F.col("response")))

    def write(batches):
        count = 0
        with NewFile(f"{folder}/part-{TaskContext.get().partitionId():05d}.warc.gz") as stream:
            for batch in batches:
                for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "digest", "refers_to")), strict=True):
                    stream.write(record(*row))
                    count += 1
        yield pa.RecordBatch.from_pydict({"records": [count]})

    written = pages.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, "records long")
    return written.agg(F.sum("records")).first()[0] or 0


def _decoded(file, size: int, at: int) -> tuple[bytes, int] | None:
    """The record whose gzip member begins at a byte and the member's length; None if none begins there."""
    decoder, parts, read, begun = zlib.decompressobj(31), [], at, b""
    try:
        while not decoder.eof:
            if read >= size:
                return None
            chunk = file.read_at(min(CHUNK if read > at else CHUNK // 16, size - read), read)
            read += len(chunk)
            parts.append(decoder.decompress(chunk))
            if len(begun) < 5:
                begun += parts[-1][:5]
                if not b"WARC/".startswith(begun[:5]):
                    return None
    except zlib.error:
        return None
    return (b"".join(parts), read - len(decoder.unused_data) - at) if begun[:5] == b"WARC/" else None


def records(file, size: int, start: int, end: int):
    """Decoded records that begin in a range of bytes."""
    at = start
    while at < end:
        chunk = file.read_at(min(CHUNK // 16, end - at + len(MAGIC) - 1, size - at), at)
        found = chunk.find(MAGIC)
        if found < 0:
            at += max(1, len(chunk) - len(MAGIC) + 1)
            continue
        at += found
        whole = _decoded(file, size, at) if at < end else None
        if whole:
            yield whole[0]
        at += whole[1] if whole else 1


def read_archives(spark: SparkSession, folder: str, payloads: bool = True, split: int = SPLIT_BYTES) -> DataFrame:
    """All records of the archives in a folder, read by ranges of ``split`` bytes."""
    from pyarrow import fs

    system, path = filesystem(folder)
    scheme = folder[:folder.index(path)] if path in folder else ""
    files = [(f"{scheme}{f.path}", f.size) for f in system.get_file_info(fs.FileSelector(path)) if f.path.endswith(".warc.gz") and f.size]
    ranges = spark.createDataFrame(files, "path string, size long").select("path", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(split).cast("long"))).alias("start"))
    count = sum(-(-size // split) for _, size in files)
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", *["payload"] * payloads]
    kinds = {"page_id": pa.int64(), "refers_to": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
    schema = pa.schema([(n, kinds.get(n, pa.string())) for n in names])

    def read(batches):
        for batch in batches:
            for part in batch.to_pylist():
                system, path = filesystem(part["path"])
                rows, held = [], 0
                with system.open_input_file(path) as file:
                    for data in records(file, part["size"], part["start"], min(part["start"] + split, part["size"])):
                        rows.append({n: v for n, v in parse(data).items() if n in names})
                        held += len(data) * payloads + 200
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    spread = ranges.repartition(max(1, min(count, 10_000)))
    return spread.mapInArrow(read, ", ".join(f"{n} {({pa.int64(): 'long', pa.binary(): 'binary'}).get(schema.field(n).type, 'string')}" for n in names))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to new archives and return what their records say."""
    archives = new_output_dir(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), archives)
    found = read_archives(spark, archives, payloads=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
