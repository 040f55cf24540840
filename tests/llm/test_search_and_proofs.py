"""Merkle manifest, ranked search and toxicity against plain versions, on small rows made up for each test."""

from __future__ import annotations

import hashlib
import random
import string

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pagelake.llm import merkle, search, toxicity

SYLLABLES = ["ba", "ko", "mi", "tu", "re", "sol", "ven", "dar", "pli", "non"]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_manifest(rows: list[tuple], fanout: int) -> dict[int, tuple]:
    """(leaf, subroot, root, proof) of each (id, group, text) row, from whole lists of nodes."""

    def tree(nodes):
        steps, place = [[] for _ in nodes], list(range(len(nodes)))
        while len(nodes) > 1:
            for k, at in enumerate(place):
                first = at - at % fanout
                steps[k].append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + fanout])))
                place[k] = at // fanout
            nodes = [digest("".join(nodes[k:k + fanout])) for k in range(0, len(nodes), fanout)]
        return nodes[0], steps

    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0], digest(str(r[2])))):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([digest(str(r[2])) for r in groups[g]]) for g in order]
    root, tops = tree([subroot for subroot, _ in trees])
    return {
        (row[0], row[2]): (digest(str(row[2])), subroot, root, step + top)
        for g, (subroot, steps), top in zip(order, trees, tops, strict=True) for row, step in zip(groups[g], steps, strict=True)
    }


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_equals_plain_trees(spark, fanout):
    rows = [(k, "en", f"text {k}") for k in range(300)] + [(k, "dé", f"text {k}") for k in range(400, 417)]
    rows += [(500, None, "alone"), (None, "", "no id"), (7, "en", "same id"), (7, "en", "third of that id")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, lang string, text string, digest string").repartition(5)
    found = merkle.manifest(docs, F.col("lang"), F.col("doc_id"), F.sha2("text", 256), F.struct("doc_id", "text"), fanout)
    found = found.withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))).collect()
    expected = plain_manifest(rows, fanout)
    assert len(found) == len(rows)
    for row in found:
        assert (row.leaf, row.subroot, row.root, [tuple(s) for s in row.proof]) == expected[row.item.doc_id, row.item.text]
        assert row.folded == row.root


def test_repeated_rows_have_proofs_of_their_own(spark):
    docs = spark.createDataFrame([(1, "a", "same")] * 40, "doc_id long, lang string, text string")
    found = merkle.manifest(docs, F.col("lang"), F.col("doc_id"), F.sha2("text", 256), F.struct("doc_id"))
    found = found.withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))).collect()
    assert len(found) == 40 and len({str(r.proof) for r in found}) > 5 and all(r.folded == r.root for r in found)


def test_leaves_tell_fields_apart(spark):
    rows = [("a", "bc"), ("ab", "c"), (None, "-"), ("-", None), ("", None), ("é", "")]
    leaves = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(merkle.leaf(F.col("a"), F.col("b"))).collect()]
    assert len(set(leaves)) == len(rows) and leaves[5] == digest("2:é0:") and leaves[2] == digest("-1:-")


def test_tampered_documents_fail(spark, small_tables):
    rows = merkle.verified_documents(spark, small_tables).collect()
    changed = {r.doc_id for r in rows if not r.verified}
    assert changed == {r.doc_id for r in spark.read.parquet(f"{small_tables}/documents.parquet").filter("crc32(string(doc_id)) % 7 = 0").collect()}
    assert len({r.root for r in rows}) == 1 and all(r.folded_root == r.root for r in rows if r.verified)


@pytest.mark.parametrize("chunk", [30, search.CHUNK_TERMS])
def test_search_equals_sql(spark, monkeypatch, chunk):
    """With small chunks, most documents meet a bar that earlier ones have set."""
    monkeypatch.setattr(search, "CHUNK_TERMS", chunk)
    monkeypatch.setattr(search, "PART_QUESTIONS", 3 if chunk == 30 else 5000)
    chance = random.Random(5)
    prose = lambda n: " ".join(chance.choice(SYLLABLES) + chance.choice(["", "", "x", "Ä", "7"]) for _ in range(n))
    texts = [(k, prose(chance.randrange(1, 60))) for k in range(300)]
    texts += [(1000 + k, texts[0][1]) for k in range(30)] + [(2000, None), (2001, ""), (2002, " .,\0"), (2003, "ba " * 5000)]
    questions = [(k, prose(12)) for k in range(8)] + [(20, "unknown words"), (21, None), (22, "BA-ba ko"), (None, "ko mi")]
    docs = spark.createDataFrame([(*r, 1) for r in texts], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame(questions, "item_id long, text string")
    found = search.search(docs, asked.withColumnRenamed("item_id", "id"))
    plain = duckdb.connect()
    plain.register("documents", docs.toArrow())
    plain.register("benchmark", asked.toArrow())
    key = lambda r: (r[0] is None, r[0], r[1])
    assert sorted((tuple(r) for r in found.collect()), key=key) == sorted(plain.sql(search.RANKED_DOCUMENTS_SQL).fetchall(), key=key)


def test_search_of_empty_tables(spark):
    docs, asked = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "id long, text string")
    assert search.search(docs, asked).count() == 0
    assert search.search(asked.withColumnRenamed("id", "doc_id"), docs.withColumnRenamed("doc_id", "id")).count() == 0


# Made-up insults and harmless words; no real text.
INSULTS = ["blorgface", "snorkwit", "grubnose"]


def labelled(n: int, chance: random.Random) -> list[tuple]:
    rows = []
    for k in range(n):
        words = ["".join(chance.choice(SYLLABLES) for _ in range(chance.randrange(1, 4))) for _ in range(30)]
        if k % 3 == 0:
            for _ in range(2):
                words[chance.randrange(30)] = chance.choice(INSULTS)
        rows.append((k, " ".join(words), int(k % 3 == 0)))
    return rows


def test_insults_are_found_with_gaps_and_inserted_characters(spark):
    rows = labelled(300, random.Random(1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit(docs, docs.select("doc_id", "label"))
    plain = "tumi bako resol miven dar plinon ko"
    tests = [
        (1, f"{plain} blorgface {plain}", 1), (2, f"{plain} b.l.o.r.g.f.a.c.e {plain}", 1), (3, f"{plain} s n o r k w i t {plain}", 1),
        (4, f"{plain} SNORKxWIT {plain}", 1), (5, f"{plain} grubbnose! {plain}", 1), (6, plain, 0), (7, f"{plain} {plain} vendar", 0),
        (8, None, 0), (9, "", 0), (10, " \n.. ", 0), (11, f"{plain} " * 20_000, 0), (12, "solmi" * 50_000, 0), (None, plain, 0), (6, plain, 0),
    ]
    found = toxicity.score(spark.createDataFrame(tests, "doc_id long, text string, score int"), model, ["doc_id", "score"]).collect()
    assert [(r.doc_id, int(r.score >= 0.7)) for r in found] == [(k, label) for k, _, label in tests]


def test_toxicity_is_learned_from_permitted_labels_only(spark, tmp_path):
    rows = labelled(200, random.Random(2))
    spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    scores = []
    for flip in (0, 1):
        labels = spark.createDataFrame([(k, label) for k, _, label in rows], "doc_id long, toxic int")
        flipped = F.when(toxicity.held_out(), (F.col("toxic") + flip) % 2).otherwise(F.col("toxic"))
        labels.withColumn("toxic", flipped).write.mode("overwrite").parquet(f"{tmp_path}/labels.parquet")
        found = toxicity.toxicity_scores(spark, str(tmp_path)).collect()
        scores.append([(r.doc_id, r.score) for r in found])
    assert scores[0] == scores[1]
    held_out = [r.predicted == rows[r.doc_id][2] for r in found if r.held_out]
    assert sum(held_out) >= 0.97 * len(held_out) > 50


@pytest.mark.parametrize("labels", [[], [0, 0], [1, 1], [0, 1]])
def test_toxicity_with_few_labels(labels):
    weights, line = toxicity.train(pa.array(["", None][:len(labels)], pa.string()), np.array(labels, int))
    found = toxicity.probability(toxicity.evidence(np.zeros(0, np.uint8), np.zeros(2, np.int64), weights, line[0]), line[1:])
    assert found.shape == (1,) and 0 <= found[0] <= 1 and (found[0] > 0.9) == (labels == [1, 1])


def test_subsequences_count_what_a_plain_loop_counts():
    word = "".join(random.Random(3).choice(string.ascii_lowercase) for _ in range(12))
    weights = np.random.default_rng(1).random(toxicity.LETTERS**3).astype(np.float32)
    letters = [0, *(ord(c) - 96 for c in word)]
    total = sum(
        toxicity.DECAY ** (k - i - 2) * weights[(letters[i] * 64 + letters[j]) * 64 + letters[k]]
        for i in range(13) for j in range(i + 1, 13) for k in range(j + 1, min(i + toxicity.SPAN, 13))
    )
    data = np.frombuffer(word.encode(), np.uint8)
    best, _ = toxicity.evidence(data, np.array([0, 12]), weights, 0.0)[0]
    assert best == pytest.approx(min(total / toxicity.OWN[13], 3), rel=1e-5)
