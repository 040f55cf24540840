"""Similarity join of whole texts on word n-grams, with Bayesian pruning of MinHash candidates.

Two texts are linked if the Jaccard similarity of their sets of five-word
shingles is at least 0.8.  The join finds every link in four steps:

1. Texts with the same words become one *text class*, so copies are joined once.
2. Classes that agree on a band of MinHash values are candidates.  Their values
   are compared a few at a time; a pair is dropped as soon as the posterior
   probability that it reaches the threshold falls below ``TOLERANCE``.
3. Candidates left are gathered into connected groups, and the texts of a group
   come together once, whatever the number of bands they share.
4. Within each group, pairs that survive the same pruning are verified exactly.

Large bands and groups are cut into blocks, and each pair of blocks is a unit of
work of its own: no task sees an unbounded group.  Pairs stay inside the tasks;
what leaves them is one row for each text and block, with its number of links.

Words are compared without the case of A-Z; white space only separates them.
Texts without words (NULL, empty, blank) form one class and have no other links.
A text of one to four words has one shingle, the whole text.  Repeated rows are
copies like any other.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.llm.components import components
from pagelake.llm.storage import documents, stored
from pagelake.llm.words import by_text, mix, shingles, text_blocks, word_hashes

WORDS = 5
THRESHOLD = 0.8
#: Bands of four values: a pair at the threshold agrees on none of them once in about 500,000 times.
BANDS, ROWS = 25, 4
HASHES = BANDS * ROWS
TOLERANCE = 1e-6
STEPS = (8, 16, 32, 64, HASHES)
BLOCK = 512

_random = np.random.default_rng(11)
_FLIPS = _random.integers(0, 1 << 32, HASHES, np.uint32)
_FACTORS = _random.integers(0, 1 << 32, HASHES, np.uint32) | np.uint32(1)


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """MinHash values of each text's shingles, 16 bits of each."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(bounds) - 1, HASHES), np.uint16)
    for k in range(HASHES):
        least = by_text(np.minimum, (short ^ _FLIPS[k]) * _FACTORS[k], bounds, 0)
        # The smallest values all begin with zeros, so their bits are spread before 16 of them are kept.
        out[:, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return out


def fewest_matches(steps: tuple[int, ...], threshold: float, tolerance: float) -> list[int]:
    """For each number of compared values, the fewest matches with which a pair stays.

    With a uniform prior, the similarity after m matches among n values follows
    Beta(m + 1, n - m + 1); its probability above t is a binomial sum.
    """
    def reaches(m: int, n: int) -> float:
        return sum(comb(n + 1, j) * threshold**j * (1 - threshold) ** (n + 1 - j) for j in range(m + 1))

    return [next(m for m in range(n + 1) if reaches(m, n) >= tolerance) for n in steps]


NEEDED = fewest_matches(STEPS, THRESHOLD, TOLERANCE)


def surviving(values: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that are not ruled out by comparing more and more of their values."""
    matches, done = np.zeros(len(a), np.int32), 0
    for n, needed in zip(STEPS, NEEDED, strict=True):
        matches = matches + (values[a, done:n] == values[b, done:n]).sum(1)
        kept = matches >= needed
        a, b, matches, done = a[kept], b[kept], matches[kept], n
    return a, b


def pairs_within(bounds: np.ndarray, part: np.ndarray, across: np.ndarray, values: np.ndarray):
    """Surviving pairs of rows of the same group; in a group of two blocks, only those across them."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    a, k = np.arange(len(ends)), 1
    found = [(a[:0], a[:0])]
    while len(a := a[a + k < ends[a]]):
        wanted = a[~across[a] | (part[a] != part[a + k])]
        for first in range(0, len(wanted), 1 << 18):
            some = wanted[first:first + (1 << 18)]
            found.append(surviving(values, some, some + k))
        k += 1
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row connected to each of n rows by the given pairs."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def whole_groups(batches):
    """Re-cut a stream sorted by ``unit`` so that no group is divided: (table, where its groups begin)."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table]).combine_chunks()
        if not len(table):
            continue
        unit = table.column("unit").to_numpy()
        starts = np.concatenate(([0], np.flatnonzero(np.diff(unit)) + 1))
        if starts[-1]:
            yield table.slice(0, starts[-1]), starts
        rest = table.slice(starts[-1])
    if rest is not None and len(rest):
        yield rest, np.array([0, len(rest)])


def _signed(batches):
    for batch in batches:
        parts = []
        for _, _, data, offsets in text_blocks(batch.column("text")):
            hashes, bounds = shingles(*word_hashes(data, offsets), WORDS)
            sums = [by_text(np.add, x, bounds, 0).astype(np.int64) for x in (hashes, mix(hashes + np.uint64(1)))]
            parts.append((*sums, np.diff(bounds), signatures(hashes, bounds)))
        if parts:
            one, two, count, values = (np.concatenate(x) for x in zip(*parts, strict=True))
            binary = pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * HASHES), len(values), [None, pa.py_buffer(values.tobytes())]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_key"), pa.array(one), pa.array(two), pa.array(count), binary], ["doc_id", "row_key", "words_a", "words_b", "shingles", "signature"])


def _values(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(-1, HASHES)


def _candidates(batches):
    for table, bounds in whole_groups(batches):
        row, part, across = (table.column(c).to_numpy() for c in ("row", "part", "across"))
        top = roots(len(row), *pairs_within(bounds, part, across, _values(table)))
        linked = top != np.arange(len(row))
        yield pa.RecordBatch.from_arrays([pa.array(row[linked]), pa.array(row[top[linked]])], ["a", "b"])


def _verified(batches):
    for table, bounds in whole_groups(batches):
        row = table.column("row").to_numpy()
        fresh = np.concatenate(([True], np.diff(row) != 0))  # repeated rows of the input come once for each copy
        fresh[bounds[:-1]] = True
        table, bounds = table.filter(pa.array(fresh)), np.concatenate(([0], np.cumsum(fresh)))[bounds]
        row, part, across, copies = (table.column(c).to_numpy() for c in ("row", "part", "across", "copies"))
        sets, values = [], []
        for _, _, data, offsets in text_blocks(table.column("text")):
            hashes, at = shingles(*word_hashes(data, offsets), WORDS)
            values.append(signatures(hashes, at))
            sets += [np.unique(hashes[at[k]:at[k + 1]]) for k in range(len(at) - 1)]
        a, b = pairs_within(bounds, part, across, np.concatenate(values))
        kept = row[a] != row[b]
        a, b = similar_pairs(sets, a[kept], b[kept])
        links, texts = np.zeros(len(row), np.int64), np.zeros(len(row), np.int64)
        for x, y in ((a, b), (b, a)):
            np.add.at(links, x, copies[y])
            np.add.at(texts, x, 1)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(row[roots(len(row), a, b)]), pa.array(links), pa.array(texts)], ["row", "root", "links", "texts"])


def similar_pairs(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs whose sets have a Jaccard similarity of at least the threshold."""
    order = np.argsort(a, kind="stable")
    a, b = a[order], b[order]
    kept = np.zeros(len(a), bool)
    starts = np.concatenate(([0], np.flatnonzero(np.diff(a)) + 1, [len(a)])) if len(a) else [0]
    for first, last in zip(starts[:-1], starts[1:], strict=True):
        own, others = sets[a[first]], [sets[k] for k in b[first:last]]
        sizes = np.array([len(x) for x in others])
        joined = np.concatenate(others)
        at = np.minimum(np.searchsorted(own, joined), len(own) - 1)
        common = np.add.reduceat(own[at] == joined, np.concatenate(([0], np.cumsum(sizes)[:-1])), dtype=np.int64)
        kept[first:last] = common >= THRESHOLD * (len(own) + sizes - common) - 1e-9
    return a[kept], b[kept]


def _in_blocks(members: DataFrame, group: str) -> DataFrame:
    """Deal each group's rows to units of at most about two blocks, one for every pair of the group's blocks.

    ``members`` has the group's size in ``size``.  Units come sorted, whole, in one partition each.
    """
    blocks = members.withColumn("_blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
    blocks = blocks.withColumn("part", F.pmod(F.xxhash64("row", F.lit("block")), "_blocks").cast("int"))
    blocks = blocks.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    unit = F.xxhash64(group, F.least("part", "_other"), F.greatest("part", "_other"))
    blocks = blocks.withColumns({"unit": unit, "across": F.col("part") != F.col("_other")}).drop("_blocks", "_other", "size", group)
    return blocks.repartition("unit").sortWithinPartitions("unit", "row")


def _row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Equal for rows with the same id and text, however often they are repeated."""
    return F.xxhash64(F.coalesce(F.col(doc_id).cast("string"), F.lit("null")), text)


def similarity_classes(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text), with what it is linked to.

    * ``class_row``: the row that stands for all rows linked to this one, directly or through others;
    * ``links``: the number of other rows with a similar text, copies included;
    * ``linked_texts``: the number of other texts among them;
    * ``row``, ``row_key``: this row's number, and a hash of its id and text.
    """
    keyed = docs.select("doc_id", _row_key().alias("row_key"), "text")
    kind = dict(docs.dtypes)["doc_id"]
    signed = keyed.mapInArrow(_signed, f"doc_id {kind}, row_key long, words_a long, words_b long, shingles long, signature binary")
    signed = stored(signed.withColumn("row", F.monotonically_increasing_id()), "signatures")

    classes = signed.groupBy("words_a", "words_b", "shingles").agg(F.min("row").alias("text_row"), F.count(F.lit(1)).alias("copies"))
    classes = stored(classes, "text-classes")
    texts = classes.filter("shingles > 0").select(F.col("text_row").alias("row"), "copies").join(signed.select("row", "row_key", "signature"), "row")
    texts = stored(texts, "texts")

    band = F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(k, F.substring("signature", k * (2 * ROWS) + 1, F.lit(2 * ROWS)))))
    bands = texts.select("row", band.alias("band"))
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    members = bands.join(shared, "band").join(texts.select("row", "signature"), "row")
    near = components(_in_blocks(members, "band").select("unit", "row", "part", "across", "signature").mapInArrow(_candidates, "a long, b long"))
    near = stored(near.withColumnRenamed("node", "row"), "candidate-groups")

    sizes = near.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    members = near.join(sizes, "component").join(texts.select("row", "row_key", "copies"), "row")
    members = keyed.select("row_key", "text").join(members, "row_key")
    checked = _in_blocks(members, "component").select("unit", "row", "part", "across", "copies", "text")
    checked = stored(checked.mapInArrow(_verified, "row long, root long, links long, texts long"), "links")

    linked = components(checked.select(F.col("row").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "text_row")
    counts = checked.groupBy(F.col("row").alias("text_row")).agg(F.sum("links").alias("links"), F.sum("texts").alias("linked_texts"))
    found = classes.join(linked, "text_row", "left").join(counts, "text_row", "left")
    found = found.select("words_a", "words_b", "shingles", F.coalesce("component", "text_row").alias("class_row"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("linked_texts", F.lit(0)).alias("linked_texts"))
    return signed.drop("signature").join(found, ["words_a", "words_b", "shingles"]).drop("words_a", "words_b", "shingles")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class (the smallest id among documents linked to it) and its number of links."""
    rows = stored(similarity_classes(documents(spark, folder).select("doc_id", "text")), "similar")
    named = rows.groupBy("class_row").agg(F.min("doc_id").alias("class_id"))
    return rows.join(named, "class_row").select("doc_id", "class_id", F.col("links").alias("n_links"), F.col("linked_texts").alias("n_linked_texts"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of all documents linked to each other, the one with the smallest id."""
    rows = similarity_classes(docs.select("doc_id", "text"))
    kept = rows.groupBy("class_row").agg(F.min(F.struct("doc_id", "row_key")).alias("first")).select(F.col("first.row_key").alias("_key"))
    whole = docs.select(_row_key().alias("_key"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"))
    return whole.join(kept, "_key").dropDuplicates(["_key"]).select("_row.*")
