"""Tokens, packing, fingerprints, shards and archives: round trips and rules on small made-up rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagelake.llm import fingerprints, packing, sharding, token_store, tokens, warc
from pagelake.llm.ranges import range_number, text_edges

ROWS = [(5, "a few words, don't  lose 12 of them"), (3, None), (4, ""), (None, "x\n y"), (7, "same text"), (7, "same text"), (7, "other"), (1, "wörd ñ " * 3000), (9, "<|endoftext|> it's \1 odd")]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(*r, "x", "y") for r in ROWS], "doc_id long, text string, shard string, _row string")


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer(request):
    return tokens.definition(request.param)


def plain_ids(tokenizer: str, text: str | None) -> bytes:
    from tokenizers import Tokenizer

    return np.array([*Tokenizer.from_str(tokenizer).encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()


def test_tokens_read_back_by_key(spark, docs, tokenizer, out_dir):
    token_store.write_tokens(docs, f"{out_dir}/store", tokenizer, 3)
    keys = spark.createDataFrame([(k,) for k in {r[0] for r in ROWS} | {1000}], "doc_id long")
    found = sorted(token_store.read_tokens(keys, f"{out_dir}/store").collect(), key=lambda r: r.start)
    key = lambda k: (k is not None, k)
    assert sorted(((r.doc_id, r.ids) for r in found), key=lambda r: (key(r[0]), r[1])) == sorted(((i, plain_ids(tokenizer, t)) for i, t in ROWS), key=lambda r: (key(r[0]), r[1]))
    assert [key(r.doc_id) for r in found] == sorted(key(r.doc_id) for r in found)
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    token_store.write_tokens(docs.limit(0), f"{out_dir}/empty", tokenizer, 3)
    assert token_store.read_tokens(keys, f"{out_dir}/empty").count() == 0


def test_perfect_hash_gives_each_key_a_slot_of_its_own():
    keys = np.unique(np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 50_000))
    index = token_store.PerfectHash.build(keys)
    assert np.array_equal(np.sort(index.slots(keys)), np.arange(len(keys)))
    assert (index.slots(keys + 1) >= 0).mean() < 0.001


def test_packing_is_whole_and_gapless(spark, docs):
    word = tokens.definition("word_bpe_49k.json")
    rows = packing.pack(packing.pieces(docs, word, 100), 100).collect()
    expected = sorted((len(plain_ids(word, t)) // 4 for _, t in ROWS))
    by_start = {}
    for r in rows:
        by_start.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(expected)
    for sequence in by_start.values():
        at = 0
        for offset, length in sorted(sequence):
            assert offset == at
            at += length
        assert at <= 100
    assert packing.pack(packing.pieces(docs.limit(0), word)).count() == 0


def test_packing_comes_close_to_the_bound():
    lengths = np.array(sorted(random.Random(2).choices(range(20, 900), k=600), reverse=True), np.int32)
    best = packing.evolve(lengths, 1000, [], 1)
    assert sorted(k for s in best.sequences for k in s) == list(range(600))
    assert len(best.sequences) <= -(-int(lengths.sum()) // 1000) + 1


def test_fingerprints_follow_order_and_edits(spark):
    words = [f"w{k}" for k in range(300)]
    texts = [" ".join(words), " ".join(words[:290] + ["new"] * 10), " ".join(words[::-1]), "", None, "two words", "of of " * 400]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = fingerprints.with_next(fingerprints.with_fingerprint(rows, "text", "own"), ["own", "doc_id"], 3)
    found = found.withColumn("near", fingerprints.likeness("own", "next_own")).collect()
    assert {r.doc_id: r.next_doc_id for r in found} == {k: (k - 1) % len(texts) for k in range(len(texts))}
    near = {(r.doc_id, r.next_doc_id): r.near for r in found}
    assert near[1, 0] > 0.7 and near[2, 1] < 0.2 and near[4, 3] == 1


def test_fingerprints_of_short_texts_follow_order(spark):
    rows = []
    for k in range(30):
        words = [f"w{k}x{j}" for j in range(40)]
        rows.append((" ".join(words), " ".join(words[20:] + words[:20])))
    rows += [("one", "one"), ("one two three four", "one two three four")]
    found = fingerprints.with_fingerprint(spark.createDataFrame(rows, "text string, swapped string"), "text", "a")
    found = fingerprints.with_fingerprint(found, "swapped", "b").withColumn("near", fingerprints.likeness("a", "b")).collect()
    assert all([x >> 26 for x in r.a] == list(range(fingerprints.BINS)) for r in found)
    assert 0.3 < sum(r.near for r in found[:30]) / 30 < 0.55 and found[30].near == found[31].near == 1


def test_hilbert_curve_moves_one_step_at_a_time(spark):
    grid = spark.range(8).selectExpr("cast(id as int) a").crossJoin(spark.range(8).selectExpr("cast(id as int) b")).crossJoin(spark.range(8).selectExpr("cast(id as int) c"))
    cells = [tuple(r)[1:] for r in sorted(map(tuple, grid.select(sharding.curve_index([grid.a, grid.b, grid.c], 3), "a", "b", "c").collect()))]
    assert {sum(abs(x - y) for x, y in zip(a, b, strict=True)) for a, b in zip(cells, cells[1:])} == {1}


def test_shards_are_even(spark, docs):
    rows = docs.drop("shard").selectExpr("doc_id", "_row as source", "xxhash64(text) as same")
    found = sharding.hilbert_shards(rows, ["source", "doc_id"], 4, "same", "doc_id").collect()
    sizes = [sorted(r.slot for r in found if r.shard == k) for k in range(4)]
    assert all(s == list(range(len(s))) for s in sizes) and sorted(map(len, sizes)) == [2, 2, 2, 3]
    assert sharding.hilbert_shards(rows.limit(0), ["source"], 4, "same", "doc_id").count() == 0


def test_sources_that_begin_alike_are_told_apart(spark):
    """Sixty-four sources with a long common beginning; one holds a third of the rows, some rows have none."""
    rows = [(f"https://host.example/source_{k % 64:02d}",) for k in range(6400)] + [("https://host.example/source_09",)] * 3200 + [(None,)] * 5
    table = spark.createDataFrame(rows, "source string").repartition(5)
    cuts = text_edges(table, "source", 32)
    assert cuts == sorted(set(cuts)) and 16 <= len(cuts) <= 32
    steps = {r.source: r.step for r in table.distinct().withColumn("step", range_number(F.col("source"), cuts)).collect()}
    named = sorted(s for s in steps if s)
    assert steps[None] == 0 and [steps[s] for s in named] == [sum(c < s for c in cuts) for s in named]
    assert len(set(steps.values())) > 16 and text_edges(table.limit(0), "source", 32) == []


def test_archives_round_trip_in_any_split(spark, out_dir):
    pages = [(1, "http://a.example/\n", "x" * 1500), (2, None, "x" * 1500), (3, "u", "x" * 1500), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (None, "u", "é"), *((k, "u", hashlib.sha256(b"%d" % k).hexdigest() * 50) for k in range(10, 60))]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{out_dir}/warc")
    key = lambda r: (r[0] is not None, r[0])
    expected = sorted((((i, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(), *(("revisit", 3) if i in (1, 2) else ("response", None))) for i, _, h in pages)), key=key)
    for split in (700, 1 << 20):
        found = warc.read_archives(spark, f"{out_dir}/warc", split=split)
        rows = found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
        assert sorted(map(tuple, rows), key=key) == expected
    assert {r.payload.decode() for r in found.filter("page_id = 4 or page_id is null").collect()} == {"short", "é"}
