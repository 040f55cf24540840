"""Quality classifier on learned subword embeddings.

A text is the average of learned vectors, one for each of its words, word pairs
and 3- and 4-byte n-grams, found by hashing; a softmax layer turns the average
into class probabilities.  A word followed by itself is one and the same pair
whatever the word, so texts that repeat words are known by it.  Vectors and softmax weights are trained together by
stochastic gradient descent in numpy, on a bounded sample of labelled texts.
Every text is then scored in full where it is read.

Because the softmax inputs are linear in the average, each hashed feature's
vector is multiplied with the softmax weights once, before scoring: the model
sent to the tasks is one number for each feature, ``4 * BUCKETS`` bytes.

NULL and empty texts have no features and get the model's bias alone.  A label
other than 0 or 1 is left out of training, as is an id with both labels; if
only one class is labelled, every text gets that class.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.llm.storage import documents
from pagelake.llm.words import BASE, Hasher, mix, text_blocks, word_spans

BITS = 18
BUCKETS = 1 << BITS
GRAMS = (3, 4)
#: Labelled texts of each class that training reads at most.
SAMPLE = 2000
#: Features without evidence that every text counts besides its own, so that a few words alone decide little.
NEUTRAL = 30


def _buckets(hashes: np.ndarray, kind: int) -> np.ndarray:
    return ((hashes * np.uint64(BASE + 2 * kind)) >> np.uint64(64 - BITS)).astype(np.int32)


def features(data: np.ndarray, offsets: np.ndarray):
    """Feature numbers of a block of texts, by kind: (numbers, where each text's begin)."""
    hasher = Hasher(data)
    starts, stops, bounds = word_spans(data, offsets)
    words = mix(hasher.runs(starts, stops))
    yield _buckets(words, 0), bounds
    inner = np.ones(len(words), bool)
    inner[bounds[:-1][bounds[:-1] < len(words)]] = False  # a text's first word follows none
    yield _buckets(mix(words[inner] - words[np.flatnonzero(inner) - 1]), 1), np.concatenate(([0], np.cumsum(inner)))[bounds]
    for n in GRAMS:
        if len(data) < n:
            continue
        numbers = _buckets(hasher.grams(n), n)
        # n-grams that reach into the next text belong to none
        crossing = (offsets[1:-1, None] - np.arange(1, n)).ravel()
        crossing = np.unique(crossing[(crossing >= 0) & (crossing < len(numbers))])
        numbers = np.delete(numbers, crossing)
        yield numbers, np.minimum(offsets - np.searchsorted(crossing, offsets), len(numbers))


@dataclass
class Model:
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def folded(self) -> tuple[np.ndarray, float]:
        """What each feature and the bias add to the evidence for class 1."""
        return (self.vectors @ (self.weights[:, 1] - self.weights[:, 0])).astype(np.float32), float(self.bias[1] - self.bias[0])


def train(samples: list[tuple[np.ndarray, np.ndarray, int]], width: int = 8, epochs: int = 6, rate: float = 1.0, seed: int = 7) -> Model:
    """Fit vectors and softmax weights to (feature numbers, counts, class) samples."""
    random = np.random.default_rng(seed)
    model = Model(random.uniform(-1, 1, (BUCKETS, width)).astype(np.float32) / width, np.zeros((width, 2), np.float32), np.zeros(2, np.float32))
    classes = np.bincount([label for *_, label in samples], minlength=2)
    if not classes.all():
        model.bias[:] = (0, 0) if not classes.any() else (classes > 0) * 8.0 - 4.0
        return model
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for k in random.permutation(len(samples)):
            numbers, counts, label = samples[k]
            share = (counts / (counts.sum() + NEUTRAL)).astype(np.float32)
            hidden = share @ model.vectors[numbers]
            logits = hidden @ model.weights + model.bias
            odds = np.exp(logits - logits.max())
            error = -odds / odds.sum()
            error[label] += 1
            pull = model.weights @ error
            model.weights += step * np.outer(hidden, error)
            model.bias += 0.1 * step * error
            # scaled by the root of the shares' squares, so long texts move their vectors as much as short ones
            model.vectors[numbers] += step * np.outer(share / max(np.sqrt(share @ share), 1e-6), pull)
    return model


def _samples(batches):
    """Training samples of labelled texts."""
    for batch in batches:
        labels = batch.column("label").to_pylist()
        for first, _, data, offsets in text_blocks(batch.column("text"), limit=1):
            numbers, counts = np.unique(np.concatenate([n for n, _ in features(data, offsets)]), return_counts=True)
            yield numbers.astype(np.int32), counts.astype(np.int32), labels[first]


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, float]:
    """Train on at most ``sample`` texts of each class, chosen by a hash of their ids.

    ``docs``: doc_id, text.  ``labels``: doc_id, label (0 or 1).  Training runs in one task; only the
    folded model comes back.
    """
    one = labels.filter("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("_other"))
    one = one.filter("label = _other").select("doc_id", "label")
    chosen = [one.filter(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for k in (0, 1)]
    chosen = F.broadcast(chosen[0].union(chosen[1]))  # 2 * sample rows of two numbers
    texts = docs.select("doc_id", "text").join(chosen, "doc_id").orderBy(F.xxhash64("doc_id"), F.xxhash64("text")).limit(2 * sample)
    # Training sees the classes in other shares than they have among the labels.
    labelled = {r.label: r["count"] for r in one.groupBy("label").count().collect()}

    def learn(batches):
        model = train(list(_samples(batches)))
        if len(labelled) == 2:
            model.bias += np.log([labelled[k] / min(labelled[k], sample) for k in (0, 1)])
        table, bias = model.folded()
        yield pa.RecordBatch.from_pydict({"table": [table.tobytes()], "bias": [bias]})

    model = texts.select("text", "label").repartition(1).mapInArrow(learn, "table binary, bias double").collect()
    return (np.frombuffer(model[0].table, np.float32), model[0].bias) if model else train([]).folded()


def score(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """Add ``score``, the probability of class 1, to every row; all columns pass through."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches):
        table, bias = shared.value
        for batch in batches:
            out = np.empty(batch.num_rows)
            for first, last, data, offsets in text_blocks(batch.column("text")):
                evidence, total = np.zeros(last - first), np.zeros(last - first)
                for numbers, bounds in features(data, offsets):
                    sums = np.concatenate(([0.0], np.cumsum(table[numbers], dtype=np.float64)))
                    evidence += sums[bounds[1:]] - sums[bounds[:-1]]
                    total += np.diff(bounds)
                out[first:last] = 1 / (1 + np.exp(-np.clip(evidence / (total + NEUTRAL) + bias, -500, 500)))
            kept = [c for c in batch.schema.names if c != "_text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(out)], [*kept, "_score"])

    fields = ", ".join(f"`{name.replace('`', '``')}` {kind}" for name, kind in docs.dtypes)
    return docs.mapInArrow(scored, f"{fields}, _score double").withColumnRenamed("_score", "score")


def held_out(share: int = 3, rest: int = 1) -> Column:
    """Whether a document is kept back from training: by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % share == rest, F.lit(False))


def _trained(spark: SparkSession, folder: str) -> tuple[np.ndarray, float]:
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", F.col("quality").alias("label"))
    return fit(documents(spark, folder).filter(~held_out()), labels.filter(~held_out()))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a third of the labelled ones is held out for measuring accuracy."""
    docs = documents(spark, folder).select("doc_id", "text", held_out().alias("held_out"))
    return score(docs, _trained(spark, folder)).select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier takes for good ones."""
    scored = score(docs.select(F.struct(*docs.columns).alias("_row"), "text"), _trained(spark, folder))
    return scored.filter("score >= 0.5").select("_row.*")
