"""Benchmark decontamination by spaced-seed hashing.

A mask names word places; the words there are hashed together and the ones in
between are ignored, so a hash stays the same when an ignored word is replaced.
Hashes of the benchmark's items are looked up for every place of every text.
Around each hit, item and text are laid side by side and compared word by word:
they overlap if some run of ``WINDOW`` places has at most ``SUBSTITUTED``
differing words.  The masks hit every such run.  An item shorter than the run
must lie in the text as a whole, with the same share of differing words.

Words are compared without the case of A-Z.  NULL and empty texts have no
overlap, nor have items of fewer than ``SHORTEST`` words, which say too little.
Repeated items are reported each; repeated documents each get the same result.

Items are sent to the tasks in blocks of at most ``BLOCK_WORDS`` words, each
with a pass over the texts in the same stage, so texts are never shuffled and
what is sent has a fixed bound.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.llm.storage import documents
from pagelake.llm.words import BASE, mix, text_blocks, word_hashes

WINDOW = 13
SUBSTITUTED = 2
MASKS = ((0, 2, 4, 5, 7, 8), (0, 1, 2, 5, 6, 8), (0, 1, 2, 6, 7, 8))
#: For items shorter than the window.
SHORT_MASK = (0, 1, 2, 3)
SHORTEST = 8
BLOCK_WORDS = 2_000_000
FILTER_BITS = 22
#: Seeds in common that are held at once.
PAIRS = 1 << 20

OVERLAP = "struct<item_id: bigint, first_word: int, words: int, matched: int>"
_TYPE = pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int32()), ("words", pa.int32()), ("matched", pa.int32())]))


def seeds(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """Hash of the masked words from each place on, as far as the mask fits."""
    count = max(0, len(words) - mask[-1])
    out = np.zeros(count, np.uint64)
    for k, at in enumerate(mask):
        out += (words[at:at + count] + np.uint64(k)) * np.uint64(BASE + 2 * k)
    return mix(out)


class Items:
    """Benchmark items of one block, indexed by the seeds of their words."""

    def __init__(self, ids: list[int | None], texts: list[str | None]):
        words, bounds = [], [0]
        for _, _, data, offsets in text_blocks(pa.array(texts, pa.string())):
            found, at = word_hashes(data, offsets)
            words.append(found)
            bounds.extend(at[1:] + bounds[-1])
        self.ids, self.words, self.bounds = ids, np.concatenate(words), np.array(bounds)
        self.item = np.repeat(np.arange(len(ids)), np.diff(self.bounds))
        length = np.diff(self.bounds)
        self.tables = []
        for mask, wanted in (*((mask, length >= WINDOW) for mask in MASKS), (SHORT_MASK, (length >= SHORTEST) & (length < WINDOW))):
            hashes = seeds(self.words, mask)
            at = np.flatnonzero((self.item[:len(hashes)] == self.item[mask[-1]:]) & wanted[self.item[:len(hashes)]]) if len(hashes) else np.zeros(0, int)
            order = np.argsort(hashes[at], kind="stable")
            present = np.zeros(1 << FILTER_BITS, bool)
            present[hashes[at] >> np.uint64(64 - FILTER_BITS)] = True
            self.tables.append((mask, present, hashes[at][order], at[order]))

    def hits(self, words: np.ndarray) -> np.ndarray:
        """Distinct (item, word of the block at which the item would begin) of all seeds in common."""
        longest = int(np.diff(self.bounds).max(initial=0))
        span = len(words) + longest + 1
        pairs = [np.zeros(0, np.int64)]  # item and begin in one number
        for mask, present, hashes, places in self.tables:
            own = seeds(words, mask)
            at = np.flatnonzero(present[own >> np.uint64(64 - FILTER_BITS)])
            low, high = np.searchsorted(hashes, own[at]), np.searchsorted(hashes, own[at], "right")
            upto = np.cumsum(high - low)
            # Repeated words have very many seeds in common, but few places; so pairs are reduced in parts.
            cuts = np.unique(np.searchsorted(upto, np.arange(0, upto[-1] if len(upto) else 0, PAIRS)))
            for first, last in zip(cuts, [*cuts[1:], len(at)]):
                start, times = low[first:last], (high - low)[first:last]
                found = places[np.repeat(start - np.cumsum(times) + times, times) + np.arange(times.sum())]
                item = self.item[found]
                pairs.append(np.unique(item * span + np.repeat(at[first:last], times) - found + self.bounds[item] + longest))
        item, begin = np.divmod(np.unique(np.concatenate(pairs)), span)
        return np.stack((item, begin - longest), 1)

    def overlap(self, item: int, text: np.ndarray, begin: int) -> tuple[int, int, int] | None:
        """Longest run (first word, words, equal words) of windows that match, with the item laid at ``begin`` of the text."""
        words = self.words[self.bounds[item]:self.bounds[item + 1]]
        first, last = max(0, begin), min(len(text), begin + len(words))
        window = min(WINDOW, len(words))
        if last - first < window:
            return None
        same = np.concatenate(([0], np.cumsum(text[first:last] == words[first - begin:last - begin])))
        good = np.flatnonzero(same[window:] - same[:-window] >= window - SUBSTITUTED * window // WINDOW)
        if not len(good):
            return None
        breaks = np.flatnonzero(np.diff(good) > window)
        runs = zip(good[np.concatenate(([0], breaks + 1))], good[np.concatenate((breaks, [len(good) - 1]))] + window, strict=True)
        start, stop = max(runs, key=lambda r: r[1] - r[0])
        return int(first + start), int(stop - start), int(same[stop] - same[start])


def overlaps(texts, items: Items) -> list[list[dict]]:
    """For each text, its longest overlap with every item, by item."""
    out: list[list[dict]] = []
    for first, last, data, offsets in text_blocks(texts):
        words, bounds = word_hashes(data, offsets)
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for item, begin in items.hits(words):
            # A hit's item may begin before its text does; the text is the one that holds the middle of their common part.
            length = items.bounds[item + 1] - items.bounds[item]
            for k in range(int(np.searchsorted(bounds, begin, "right")) - 1, len(bounds) - 1):
                if k < 0:
                    continue
                if bounds[k] >= begin + length:
                    break
                if best.get((k, item), (0, 0, 0))[1:] == (length, length):
                    continue  # the whole item is found already, as in texts that repeat one word
                run = items.overlap(item, words[bounds[k]:bounds[k + 1]], int(begin - bounds[k]))
                if run and run[1:] > best.get((k, item), (0, 0, 0))[1:]:
                    best[k, item] = run
        found: list[list[dict]] = [[] for _ in range(last - first)]
        for (k, item), (at, count, equal) in sorted(best.items()):
            found[k].append({"item_id": items.ids[item], "first_word": at, "words": count, "matched": equal})
        out.extend(found)
    return out


def _blocks(benchmark: DataFrame):
    ids, texts, words = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        count = len((row.text or "").split())
        if ids and words + count > BLOCK_WORDS:
            yield Items(ids, texts)
            ids, texts, words = [], [], 0
        ids.append(row.item_id)
        texts.append(row.text)
        words += count
    if ids:
        yield Items(ids, texts)


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document, as the struct ``_row``, with ``overlaps``: one entry for each benchmark item that it repeats.

    ``docs`` needs a column ``text``, ``benchmark`` the columns item_id and text.
    """
    fields = ", ".join(f"`{name.replace('`', '``')}` {kind}" for name, kind in docs.dtypes)
    out = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"), "text", F.expr(f"cast(array() as array<{OVERLAP}>)").alias("overlaps"))
    for items in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def searched(batches, shared=shared):
            for batch in batches:
                found = pa.array(overlaps(batch.column("text"), shared.value), _TYPE)
                yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "more"])

        out = out.mapInArrow(searched, f"_row struct<{fields}>, text string, overlaps array<{OVERLAP}>, more array<{OVERLAP}>")
        out = out.select("_row", "text", F.concat("overlaps", "more").alias("overlaps"))
    return out.select("_row", "overlaps")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document and benchmark item that it repeats, with the place of the overlap."""
    benchmark = spark.read.parquet(os.path.join(folder, "benchmark.parquet"))
    found = find_overlaps(documents(spark, folder).select("doc_id", "text"), benchmark)
    return found.select("_row.doc_id", F.explode("overlaps").alias("leak")).select("doc_id", "leak.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    found = find_overlaps(docs, spark.read.parquet(os.path.join(folder, "benchmark.parquet")))
    return found.filter(F.size("overlaps") == 0).select("_row.*")
