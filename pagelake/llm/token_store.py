"""Token ids in raw binary shards with a minimal perfect hash index.

A store is a folder.  Each shard holds a range of document keys in ascending order:

* ``shard-00000.ids``: the ids of its documents one after the other, as
  little-endian unsigned integers of 2 bytes, or 4 if the vocabulary needs them;
* ``shard-00000.index``: where each document's ids begin, and a minimal perfect
  hash over the shard's distinct keys.  The hash gives each key a slot of its own,
  which holds the key's first document, its number of documents and a fingerprint
  that tells foreign keys apart.

``manifest`` lists each shard's first and last key and sizes.  Looking up a key takes
a search among shards and then constant time, and reads the wanted ids alone.

A repeated key finds all its documents.  A NULL key is stored as the smallest
long.  NULL texts count as empty and have the end id alone.
"""

from __future__ import annotations

import io
import json
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.llm.storage import NewFile, documents, filesystem
from pagelake.llm.tokens import definition, encoder
from pagelake.llm.words import BASE, mix
from pagelake.session import new_output_dir

TOKENIZER = "byte_bpe_50k.json"
NO_KEY = np.iinfo(np.int64).min
READ_BYTES = 8 << 20


class PerfectHash:
    """A minimal perfect hash of distinct 64-bit keys.

    Each level is a bit field.  Keys that fall on a bit alone set it; the others go
    on to the next level.  A key's slot is the number of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray], fingerprints: np.ndarray):
        self.levels, self.fingerprints = levels, fingerprints
        self.bits = [np.unpackbits(level, bitorder="little").view(bool) for level in levels]
        before = np.cumsum([0, *(b.sum() for b in self.bits)])
        self.ranks = [np.cumsum(b, dtype=np.int64) - 1 + n for b, n in zip(self.bits, before[:-1], strict=True)]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64((BASE * (level + 1)) % 2**64)) % np.uint64(size)).astype(np.int64)

    @staticmethod
    def _mark(keys: np.ndarray) -> np.ndarray:
        return (mix(keys ^ np.uint64(BASE)) >> np.uint64(32)).astype(np.uint32)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        keys, rest, levels = keys.view(np.uint64), keys.view(np.uint64), []
        while len(rest):
            size = -(-2 * len(rest) // 8) * 8
            place = cls._place(rest, len(levels), size)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little"))
            rest = rest[~alone[place]]
        out = cls(levels, np.zeros(len(keys), np.uint32))
        out.fingerprints[out._slots(keys)] = cls._mark(keys)
        return out

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots, rest = np.full(len(keys), -1), np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.bits, self.ranks, strict=True)):
            place = self._place(keys[rest], level, len(bits))
            found = bits[place]
            slots[rest[found]] = ranks[place[found]]
            rest = rest[~found]
        return slots

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot, or -1 if the fingerprint shows that it isn't a member."""
        keys = keys.view(np.uint64)
        slots = self._slots(keys)
        known = slots >= 0
        known[known] = self.fingerprints[slots[known]] == self._mark(keys[known])
        return np.where(known, slots, -1)


def _save(stream, arrays: list[np.ndarray]) -> None:
    for array in arrays:
        buffer = io.BytesIO()
        np.save(buffer, array)
        stream.write(buffer.getvalue())


def _load(path: str) -> list[np.ndarray]:
    system, path = filesystem(path)
    with system.open_input_stream(path, compression=None) as stream:
        data = io.BytesIO(stream.read())
    arrays = []
    while data.tell() < data.getbuffer().nbytes:
        arrays.append(np.load(data))
    return arrays


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, shards: int) -> None:
    """Encode all rows of ``docs`` (doc_id long, text) into a new store of at most ``shards`` shards."""
    model = json.loads(tokenizer)
    wide = max([*model["model"]["vocab"].values(), *(t["id"] for t in model["added_tokens"])]) >= 1 << 16
    kind = np.dtype("<u4" if wide else "<u2")
    text = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def write(batches):
        encode, keys, sizes, number, stream = encoder(text), [], [], None, None
        with ExitStack() as stack:
            for batch in batches:
                if not batch.num_rows:
                    continue
                if stream is None:
                    number = batch.column("shard")[0].as_py()
                    stream = stack.enter_context(NewFile(f"{folder}/shard-{number:05d}.ids"))
                keys.append(batch.column("key").to_numpy())
                for ids in encode(batch.column("text")):
                    stream.write(np.frombuffer(ids, np.uint32).astype(kind).tobytes())
                    sizes.append(len(ids) // 4)
        if stream is None:
            return
        keys = np.concatenate(keys)
        first = np.flatnonzero(np.concatenate(([True], np.diff(keys) != 0)))
        index = PerfectHash.build(keys[first])
        entries = np.zeros((len(first), 2), np.int64)
        entries[index.slots(keys[first])] = np.stack((first, np.diff(np.append(first, len(keys)))), 1)
        starts = np.concatenate(([0], np.cumsum(sizes)))
        with NewFile(f"{folder}/shard-{number:05d}.index") as stream:
            _save(stream, [starts, entries, index.fingerprints, *index.levels])
        yield pa.RecordBatch.from_pydict({"shard": [number], "first": [int(keys[0])], "last": [int(keys[-1])], "ids": [int(starts[-1])]})

    keyed = docs.select(F.coalesce("doc_id", F.lit(int(NO_KEY))).alias("key"), "text")
    order = [F.col("key"), F.xxhash64("text")]
    ranged = keyed.repartitionByRange(shards, *order).sortWithinPartitions(*order).withColumn("shard", F.spark_partition_id())
    written = sorted(ranged.mapInArrow(write, "shard long, first long, last long, ids long").collect())  # a row for each shard
    with NewFile(f"{folder}/manifest") as stream:
        _save(stream, [np.array([tuple(r) for r in written], np.int64).reshape(-1, 4), np.array([kind.itemsize])])


def read_tokens(keys: DataFrame, folder: str) -> DataFrame:
    """Look up distinct keys (column doc_id): for each of their documents, doc_id, start, n_tokens and ids.

    ``start`` is the number of ids of all documents before it in the store, ``ids`` its
    ids as little-endian unsigned 32-bit integers.  Unknown keys give no row.
    """
    shards, (width,) = _load(f"{folder}/manifest")
    base = dict(zip(shards[:, 0].tolist(), (np.cumsum(shards[:, 3]) - shards[:, 3]).tolist(), strict=True))

    def find(batches):
        for batch in batches:
            key = batch.column("key").to_numpy()
            # a repeated key may lie in several shards
            low, high = np.searchsorted(shards[:, 2], key), np.searchsorted(shards[:, 1], key, "right")
            times = np.maximum(high - low, 0)
            at = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
            yield pa.RecordBatch.from_arrays([pa.array(shards[at, 0].astype(np.int32)), pa.array(np.repeat(key, times))], ["shard", "key"])

    def read(batches):
        opened = None
        for batch in batches:
            number, keys = batch.column("shard").to_numpy(), batch.column("key").to_numpy()
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(number)) + 1, [len(number)])) if len(number) else [0]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if opened != number[a]:
                    opened = number[a]
                    starts, entries, fingerprints, *levels = _load(f"{folder}/shard-{opened:05d}.index")
                    index = PerfectHash(levels, fingerprints)
                    system, path = filesystem(f"{folder}/shard-{opened:05d}.ids")
                    payload = system.open_input_file(path)
                slots = index.slots(keys[a:b])
                found, (first, count) = keys[a:b][slots >= 0], entries[slots[slots >= 0]].T
                rows = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                yield from _read_rows(payload, np.repeat(found, count), rows, starts, int(width), base[int(opened)])

    found = keys.select(F.coalesce("doc_id", F.lit(int(NO_KEY))).alias("key")).mapInArrow(find, "shard int, key long")
    found = found.repartition("shard").sortWithinPartitions("shard", "key").mapInArrow(read, "key long, start long, n_tokens long, ids binary")
    return found.select(F.nullif("key", F.lit(int(NO_KEY))).alias("doc_id"), "start", "n_tokens", "ids")


def _read_rows(payload, keys, rows, starts, width, base):
    """Read documents in runs of neighbours, a bounded number of bytes at a time."""
    at = 0
    while at < len(rows):
        stop = at + 1
        while stop < len(rows) and rows[stop] == rows[stop - 1] + 1 and (starts[rows[stop] + 1] - starts[rows[at]]) * width <= READ_BYTES:
            stop += 1
        begin, end = starts[rows[at]], starts[rows[stop - 1] + 1]
        ids = np.frombuffer(payload.read_at(int((end - begin) * width), int(begin * width)), f"<u{width}").astype("<u4").tobytes()
        own = starts[rows[at:stop]], starts[rows[at:stop] + 1]
        values = [ids[4 * (a - begin):4 * (b - begin)] for a, b in zip(*(x.tolist() for x in own), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(keys[at:stop]), pa.array(base + own[0]), pa.array(own[1] - own[0]), pa.array(values, pa.binary())], ["key", "start", "n_tokens", "ids"])
        at = stop


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids to a new store, then look up every document in it."""
    docs, store = documents(spark, folder), new_output_dir(spark, "tokens")
    write_tokens(docs.select("doc_id", "text"), store, definition(TOKENIZER), int(spark.conf.get("spark.sql.shuffle.partitions")))
    found = read_tokens(docs.select("doc_id").distinct(), store)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
