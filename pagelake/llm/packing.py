"""Packing of tokenised documents into training sequences by a grouping genetic algorithm.

Documents are encoded, each is closed by an end id, and only those longer than a
sequence are cut.  Pieces that fill a sequence stand alone; the others are dealt
by hash into blocks of about ``BLOCK_PIECES``.  Several islands evolve packings
of each block.  A child takes over whole well-filled sequences of another
packing, drops its own sequences that hold the same pieces, and puts the pieces
set free into the fullest sequence they fit in, longest first.  Between epochs
each island's best packing moves on to the next island; the best one wins.

The work of a block is bounded and blocks are independent, so the cost grows
with the corpus and a lost executor costs one epoch of its blocks.  Each block
leaves about one sequence partly filled.

NULL and empty texts are pieces of one id, the end id.  Repeated rows are packed
each.  An empty table gives an empty result.
"""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.llm.storage import documents, stored
from pagelake.llm.tokens import definition, encoder

LENGTH = 2048
TOKENIZER = "word_bpe_49k.json"
BLOCK_PIECES = 8000
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 2, 2, 6, 4


def pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Cut every document of ``docs`` (doc_id, text) into pieces of at most ``length`` ids, with their checksums."""
    text = docs.sparkSession.sparkContext.broadcast(tokenizer)
    kind = dict(docs.dtypes)["doc_id"]

    def cut(batches):
        encode = encoder(text)
        for batch in batches:
            rows, numbers, starts, lengths, sums = [], [], [], [], []
            for row, ids in enumerate(encode(batch.column("text"))):
                for k, at in enumerate(range(0, len(ids), 4 * length)):
                    piece = ids[at:at + 4 * length]
                    rows.append(row)
                    numbers.append(k)
                    starts.append(at // 4)
                    lengths.append(len(piece) // 4)
                    sums.append(zlib.crc32(piece))
            columns = [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


class Packing:
    """Pieces in sequences; finds the fullest sequence with room for a piece in constant time."""

    def __init__(self, lengths: list[int], room: int, sequences: list[list[int]] = ()):
        self.lengths, self.room = lengths, room
        self.free = [[] for _ in range(room + 1)]
        self.mask = 0
        self.sequences: list[list[int]] = []
        for s in sequences:
            self._open(s, room - sum(lengths[k] for k in s))

    def _open(self, sequence: list[int], free: int) -> None:
        self.sequences.append(sequence)
        self.free[free].append(len(self.sequences) - 1)
        self.mask |= 1 << free

    def add(self, items) -> Packing:
        for k in items:
            size = self.lengths[k]
            fits = self.mask >> size
            if not fits:
                self._open([k], self.room - size)
                continue
            free = size + (fits & -fits).bit_length() - 1
            at = self.free[free].pop()
            if not self.free[free]:
                self.mask ^= 1 << free
            self.sequences[at].append(k)
            self.free[free - size].append(at)
            self.mask |= 1 << (free - size)
        return self

    def cost(self) -> tuple[int, float]:
        """Fewer sequences are better; among equals, unevenly filled ones, which leave room together."""
        return len(self.sequences), sum(free * (2 * self.room - free) * len(at) for free, at in enumerate(self.free) if at) / self.room**2

    def fill(self, sequence: list[int]) -> float:
        return sum(self.lengths[k] for k in sequence) / self.room


def cross(own: Packing, other: Packing, chance: random.Random) -> Packing:
    """A child of ``own`` with whole well-filled sequences of ``other``."""
    taken = [s for s in other.sequences if chance.random() < 0.3 and other.fill(s) >= 0.999]
    inside = {k for s in taken for k in s}
    # the least filled of the others are broken up too
    rest = [s for s in own.sequences if inside.isdisjoint(s)]
    kept = [s for s in rest if own.fill(s) >= 0.995 or chance.random() < 0.5]
    held = inside.union(*kept)
    child = Packing(own.lengths, own.room, [list(s) for s in taken + kept])
    return child.add(k for k in range(len(own.lengths)) if k not in held)


def evolve(lengths: np.ndarray, room: int, guests: list[np.ndarray], seed: int) -> Packing:
    """Improve packings of pieces given longest first; ``guests`` are packings to start from, as a sequence number for each piece."""
    chance, sizes = random.Random(seed), lengths.tolist()
    population = []
    for guest in guests:
        order = np.argsort(guest, kind="stable")
        cuts = np.flatnonzero(np.diff(guest[order])) + 1
        population.append(Packing(sizes, room, [s.tolist() for s in np.split(order, cuts)]))
    if not population:
        population.append(Packing(sizes, room).add(range(len(sizes))))
    least = -(-int(lengths.sum()) // room)
    while len(population) < POPULATION:
        order = sorted(range(len(sizes)), key=lambda k: -sizes[k] * chance.uniform(0.9, 1.1))
        population.append(Packing(sizes, room).add(order))
    for _ in range(GENERATIONS):
        population.sort(key=Packing.cost)
        if len(population[0].sequences) == least:
            break
        mother, father = population[0], chance.choice(population[1:])
        population[-2:] = [cross(mother, father, chance), cross(father, mother, chance)]
    return min(population, key=Packing.cost)


_STATE = "block long, island int, lengths binary, rows binary, packing binary, sequences int, cost double"


def _epoch(room: int, seed: int):
    def run(batches):
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                lengths = np.frombuffer(row["lengths"], np.int32)
                guests = [np.frombuffer(g, np.int32) for g in row["guests"] if g is not None]
                best = evolve(lengths, room, guests, hash((seed, row["block"], row["island"])))
                places = np.empty(len(lengths), np.int32)
                for number, sequence in enumerate(best.sequences):
                    places[sequence] = number
                count, cost = best.cost()
                out.append({k: row[k] for k in ("block", "island", "lengths", "rows")} | {"packing": places.tobytes(), "sequences": count, "cost": cost})
            yield pa.RecordBatch.from_pylist(out, pa.schema([("block", pa.int64()), ("island", pa.int32()), ("lengths", pa.binary()), ("rows", pa.binary()), ("packing", pa.binary()), ("sequences", pa.int32()), ("cost", pa.float64())]))

    return run


def _gathered(batches):
    """One block's pieces, longest first, as two arrays."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            lengths, rows = (np.array([p[k] for p in row["pieces"]], kind) for k, kind in (("length", np.int32), ("row", np.int64)))
            order = np.lexsort((rows, -lengths))
            out.append({"block": row["block"], "lengths": lengths[order].tobytes(), "rows": rows[order].tobytes()})
        yield pa.RecordBatch.from_pylist(out, pa.schema([("block", pa.int64()), ("lengths", pa.binary()), ("rows", pa.binary())]))


def _placed(batches):
    """Where each piece lies: its sequence and the place in it."""
    for batch in batches:
        for row in batch.to_pylist():
            lengths, rows, places = (np.frombuffer(row[k], kind) for k, kind in (("lengths", np.int32), ("rows", np.int64), ("packing", np.int32)))
            order = np.argsort(places, kind="stable")
            before = np.cumsum(lengths[order], dtype=np.int64) - lengths[order]
            first = np.concatenate(([True], np.diff(places[order]) != 0))
            offset = before - np.maximum.accumulate(np.where(first, before, 0))
            yield pa.RecordBatch.from_arrays([pa.array(rows[order]), pa.array((row["block"] << 32) + places[order].astype(np.int64)), pa.array(offset)], ["_row", "sequence_id", "offset"])


def pack(parts: DataFrame, room: int = LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most ``room``; all columns pass through."""
    parts = stored(parts.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    short = parts.filter(F.col("length") < room)
    blocks = -(-short.count() // BLOCK_PIECES) or 1
    grouped = short.groupBy(F.pmod(F.xxhash64("_row"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("length", F.col("_row").alias("row"))).alias("pieces"))
    state = grouped.mapInArrow(_gathered, "block long, lengths binary, rows binary")
    state = state.withColumns({"island": F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))), "guests": F.expr("cast(array() as array<binary>)")})
    for epoch in range(EPOCHS):
        spread = state.repartition(F.col("block"), F.col("island"))
        state = stored(spread.mapInArrow(_epoch(room, epoch), _STATE), "islands")
        elite = state.select("block", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("packing").alias("guest"))
        if epoch < EPOCHS - 1:
            state = state.join(elite, ["block", "island"]).withColumn("guests", F.array("packing", "guest"))
    best = state.groupBy("block").agg(F.min(F.struct("sequences", "cost", "island")).alias("best")).select("block", "best.island")
    placed = state.join(best, ["block", "island"]).mapInArrow(_placed, "_row long, sequence_id long, offset long")
    full = parts.filter(F.col("length") >= room).withColumns({"sequence_id": -1 - F.col("_row"), "offset": F.lit(0).cast("long")})
    return short.join(placed, "_row").unionByName(full).drop("_row")


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every piece of the given documents with its sequence and place."""
    return pack(pieces(docs, definition(TOKENIZER)))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its sequence and place."""
    return pack_documents(spark, documents(spark, folder), folder)
