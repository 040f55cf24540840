"""Language-model scores from a log-frequency Bloom filter of word pairs.

Counts of all words and word pairs of the training texts are gathered by Spark.
A pair's count is rounded down to a power of ``STEP``; the filter holds the pair
once for each power up to its own.  A reader probes for the first power, the
second and so on until one is missing, and so gets the rounded count from a few
bits a pair.  Word counts are kept exactly.

A word's probability after another mixes both counts::

    P(w | v) = (count(v w) + WEIGHT * P(w)) / (count(v) + WEIGHT),  P(w) = (count(w) + 1) / (N + V + 1)

with N tokens, V of them distinct.  Words are runs without white space, A-Z in small
letters; each text is closed by an end token, which also stands before its first word.

Pairs and words are divided by their (second) word into ``PARTS`` parts, and parts
into models of at most ``MODEL_BYTES``.  Each model is sent to the tasks for one pass over the texts,
and a text's score is the sum over models: what a task holds is bounded whatever
the size of the corpus.  NULL and empty texts have the end token alone.  Without
training texts all counts are 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.llm.storage import documents, stored
from pagelake.llm.words import BASE, by_text, mix, text_blocks, word_hashes

STEP = 1.5
WEIGHT = 100.0
PROBES = 4
PART_BITS = 12
PARTS = 1 << PART_BITS
MODEL_BYTES = 96 << 20
#: Tokens that a task counts before it hands them on.
COUNTED = 2_000_000
END = np.uint64(0x5851F42D4C957F2D)
_PAIR = np.uint64(1 << (63 - PART_BITS))


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end token, and where each text's begin."""
    words, bounds = word_hashes(data, offsets)
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all tokens, and of all pairs of a token and the one before it.

    Both begin with the part of the (second) token; one bit after it marks pairs.
    """
    before = np.concatenate((np.array([END]), words[:-1]))
    part = words & ~np.uint64(2**64 - 1 >> PART_BITS)
    rest = _PAIR - np.uint64(1)
    return part | (words & rest), part | _PAIR | (mix(words + before * np.uint64(BASE)) & rest)


def _counted(batches):
    held, size = [], 0

    def summed():
        found, times = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["key", "n"])

    for batch in batches:
        for _, _, data, offsets in text_blocks(batch.column("text")):
            held += keys(tokens(data, offsets)[0])
            size += len(held[-1])
            if size >= COUNTED:
                yield summed()
                held, size = [], 0
    if held:
        yield summed()


def _levels(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(counts) / np.log(STEP) + 1e-9).astype(np.int64)


def _probes(pairs: np.ndarray, level: int, bits: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Bit places of a pair's entry for a level, one column for each probe; ``bits`` and ``first`` are those of its part."""
    one, two = mix(pairs + np.uint64(level * BASE % 2**64)), mix(pairs ^ np.uint64((level + 1) * BASE % 2**64)) | np.uint64(1)
    return np.stack([((one + np.uint64(k) * two) % bits).astype(np.int64) + first for k in range(PROBES)], 1)


def _built(batches):
    """Word counts and filter bits of each whole part."""
    found = [(b.column("key").to_numpy(), b.column("n").to_numpy()) for b in batches]
    if not found:
        return
    key, count = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(key.view(np.uint64))
    key, count = key.view(np.uint64)[order], count[order]
    part = (key >> np.uint64(64 - PART_BITS)).astype(np.int64)
    for number in np.unique(part):
        a, b = np.searchsorted(part, [number, number + 1])
        middle = a + int(np.searchsorted(key[a:b], (np.uint64(number) << np.uint64(64 - PART_BITS)) | _PAIR))
        levels = _levels(count[middle:b])
        size = max(64, int(np.ceil(levels.sum() * PROBES / np.log(2) / 64)) * 64)
        bits = np.zeros(size, np.uint8)
        for level in range(1, int(levels.max(initial=0)) + 1):
            bits[_probes(key[middle:b][levels >= level], level, np.uint64(size), 0)] = 1
        yield pa.RecordBatch.from_pydict({"part": [int(number)], "words": [key[a:middle].tobytes()], "counts": [count[a:middle].astype(np.int64).tobytes()], "bits": [np.packbits(bits, bitorder="little").tobytes()], "n_words": [middle - a], "n_tokens": [int(count[a:middle].sum())]})


class Model:
    """Word counts and pair filter of a run of parts."""

    def __init__(self, rows: list, first: int, last: int, total: int, distinct: int):
        self.first, self.last, self.total, self.smoothed = first, last, total, total + distinct + 1
        self.words = np.frombuffer(b"".join(r.words for r in rows), np.uint64)
        self.counts = np.frombuffer(b"".join(r.counts for r in rows), np.int64).astype(np.uint32 if total < 1 << 32 else np.int64)
        self.bits = np.frombuffer(b"".join(r.bits for r in rows), np.uint8)
        self.sizes, self.starts = np.full(PARTS, 0, np.uint64), np.zeros(PARTS, np.int64)
        at = 0
        for r in rows:
            self.sizes[r.part], self.starts[r.part] = 8 * len(r.bits), at
            at += 8 * len(r.bits)

    def count(self, words: np.ndarray) -> np.ndarray:
        """Exact counts of words by key."""
        if not len(self.words):
            return np.zeros(len(words), np.int64)
        order = np.argsort(words)
        at = np.minimum(np.searchsorted(self.words, words[order]), len(self.words) - 1)
        out = np.empty(len(words), np.int64)
        out[order] = np.where(self.words[at] == words[order], self.counts[at], 0)
        return out

    def pair_count(self, pairs: np.ndarray) -> np.ndarray:
        """Rounded counts of pairs by key: the highest level up to which all entries are in the filter."""
        part, out = (pairs >> np.uint64(64 - PART_BITS)).astype(np.int64), np.zeros(len(pairs))
        at, level = np.flatnonzero(self.sizes[part]), 1
        while len(at):
            places = _probes(pairs[at], level, self.sizes[part[at]], self.starts[part[at]])
            at = at[((self.bits[places >> 3] >> (places & 7)) & 1).all(1)]
            out[at] = STEP ** (level - 1)
            level += 1
        return out

    def score(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """For each text: tokens, known tokens, base and model score, as far as this model's parts go."""
        words, bounds = tokens(data, offsets)
        single, pairs = keys(words)
        part = single >> np.uint64(64 - PART_BITS)
        own = np.flatnonzero((part >= self.first) & (part < self.last))
        count = self.count(single[own])
        single_chance = (count + 1) / self.smoothed
        # A token's own count divides the chance of the token after it; the end token stands before the first word.
        score = np.log10(self.pair_count(pairs[own]) + WEIGHT * single_chance) - np.log10(count + WEIGHT)
        at = np.searchsorted(own, bounds)
        return [np.diff(at), by_text(np.add, (count > 0).astype(np.int64), at, 0), by_text(np.add, np.log10(single_chance), at, 0), by_text(np.add, score, at, 0)]


def train(docs: DataFrame) -> DataFrame:
    """Counts and filters of all texts, one row for each part."""
    counted = docs.select("text").mapInArrow(_counted, "key long, n long").withColumn("part", F.shiftrightunsigned("key", 64 - PART_BITS))
    summed = counted.repartition("part").groupBy("part", "key").agg(F.sum("n").alias("n")).select("key", "n")
    return stored(summed.mapInArrow(_built, "part long, words binary, counts binary, bits binary, n_words long, n_tokens long"), "language-model")


def score(docs: DataFrame, trained: DataFrame) -> DataFrame:
    """Add n_tokens, n_known, train_tokens, base_score and score (log10 probabilities of the whole text) to ``docs``."""
    sizes = trained.select("part", (F.octet_length("words") * 3 / 2 + F.octet_length("bits")).alias("bytes"), "n_words", "n_tokens").orderBy("part").collect()
    total, distinct = sum(r.n_tokens for r in sizes), sum(r.n_words for r in sizes)
    cuts, held = [0], 0
    for r in sizes:  # at most PARTS rows
        if held and held + r.bytes > MODEL_BYTES:
            cuts.append(r.part)
            held = 0
        held += r.bytes
    fields = ", ".join(f"`{name.replace('`', '``')}` {kind}" for name, kind in docs.dtypes)
    sums = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"), "text")
    passes = []
    for first, last in zip(cuts, [*cuts[1:], PARTS], strict=True):
        parts = trained.filter((F.col("part") >= first) & (F.col("part") < last)).orderBy("part").toLocalIterator()
        shared = docs.sparkSession.sparkContext.broadcast(Model(list(parts), first, last, total, distinct))

        def scored(batches, shared=shared):
            for batch in batches:
                found = [shared.value.score(data, offsets) for _, _, data, offsets in text_blocks(batch.column("text"))]
                columns = [pa.array(np.concatenate(x)) for x in zip(*found, strict=True)] if found else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64())]
                yield pa.RecordBatch.from_arrays([batch.column("_row"), *columns], ["_row", *sums])

        passes.append(rows.mapInArrow(scored, f"_row struct<{fields}>, " + ", ".join(f"{k} {v}" for k, v in sums.items())))
    out = passes[0]
    if len(passes) > 1:
        for more in passes[1:]:
            out = out.union(more)
        # repeated rows have equal sums: they are added up together, then told apart again
        out = out.groupBy("_row").agg(*(F.sum(k).alias(k) for k in sums), (F.count(F.lit(1)) / len(passes)).cast("int").alias("_copies"))
        out = out.select("_row", *((F.col(k) / F.col("_copies")).cast(v).alias(k) for k, v in sums.items()), F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    return out.select("_row.*", *sums, F.lit(total).cast("long").alias("train_tokens"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of those not held out (about a seventh are)."""
    docs = documents(spark, folder).select("doc_id", "text", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False)).alias("held_out"))
    found = score(docs, train(docs.filter(~F.col("held_out"))))
    return found.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
