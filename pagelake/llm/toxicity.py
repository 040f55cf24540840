"""Toxic texts, found by a support vector machine on gap-tolerant string similarity.

Two words are alike if they share subsequences: three characters in the same
order, with up to ``SPAN - 3`` others between them, which count the less the wider
they are spread.  So an insult stays close to itself with characters inserted,
left out or replaced, and to other endings of the same stem.  Marks inside words are
skipped, and single letters that stand apart are read as one word.

Training compares words with ``LANDMARKS`` chosen ones only (Nyström's
approximation of the whole similarity matrix) and fits a support vector machine on
these similarities.  Labels belong to texts, but one insult makes a text toxic.  So
training first weighs every word by the texts of each class that hold it, then lets
each toxic text stand for its most toxic word, and fits again.

A text's evidence is that of its most toxic word, as a probability.  All similarities
to landmarks are sums over subsequences, so they are folded into one weight for each
subsequence, 1 MB in all, whatever the corpus.

NULL and blank texts, and those without letters, have no evidence: their score is
that of a text whose words are all harmless.  A label other than 0 or 1 is left out of
training, as is an id with both.  Without labels of both classes every text gets that of the
only class, or 0 without any.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.llm.quality import held_out
from pagelake.llm.storage import documents
from pagelake.llm.words import by_text, text_blocks

#: Characters within which a subsequence lies, and what each of them takes from its weight.
SPAN, DECAY = 6, 0.6
LANDMARKS = 160
#: Words of clean texts that a round of training compares at first; those it takes for insults join them.
COMPARED = 20_000
#: Labelled texts of each class that training reads at most, and the longest of them in characters.
SAMPLE, LONGEST = 3000, 10_000
#: A word is compared in stretches of this many characters that overlap by half.
STRETCH = 24
#: How strongly training holds the second word's say in a text's score down.
SECOND = 3.0
#: Evidence of a text without words.
HARMLESS = -1.0

LETTERS = 64
SPACE, MARK = 0, 255
GAPS = [(a, b, DECAY ** (b - 2)) for b in range(2, SPAN) for a in range(1, b)]


def _letter_table(size: int = 0x3000) -> np.ndarray:
    """The number of each character: a-z have one each, other letters and digits share the rest."""
    out = np.full(size, MARK, np.uint8)
    for point in range(size):
        c = chr(point).lower()[0]
        if c.isalnum():
            out[point] = ord(c) - 96 if "a" <= c <= "z" else 27 + ord(c) % (LETTERS - 27)
        elif c.isspace():
            out[point] = SPACE
    return out


TABLE = _letter_table()


def stretches(data: np.ndarray, offsets: np.ndarray):
    """The words of a block of texts as numbered letters, each led by a space.

    Returns (letters, letters left in the word from each place on, where stretches
    start, where they end, where each text's stretches begin).
    """
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    begins = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
    letters = TABLE[np.minimum(points, len(TABLE) - 1)]
    far = np.flatnonzero(points >= len(TABLE))
    letters[far] = 27 + points[far] % (LETTERS - 27)

    def keep(letters, begins, kept):
        return letters[kept], np.concatenate(([0], np.cumsum(kept)))[begins]

    letters = np.insert(letters, begins[:-1], SPACE)
    begins = begins + np.arange(len(begins))
    letters, begins = keep(letters, begins, letters != MARK)
    space = letters == SPACE
    kept = ~space
    kept[:-1] |= ~space[1:]  # the last of several spaces
    last = begins[1:] - 1
    kept[last[space[last]]] = False  # a text's last space leads no word
    letters, begins = keep(letters, begins, kept)
    # Single letters that stand apart are one word.
    at = np.flatnonzero(letters == SPACE)
    single = np.diff(np.append(at, len(letters))) == 2
    glued = at[1:][single[1:] & single[:-1]]
    kept = np.ones(len(letters), bool)
    kept[np.setdiff1d(glued, begins)] = False
    letters, begins = keep(letters, begins, kept)

    at = np.flatnonzero(letters == SPACE)
    sizes = np.diff(np.append(at, len(letters)))
    place = np.arange(len(letters)) - np.repeat(at, sizes)
    left = np.repeat(sizes, sizes) - place
    starts = np.flatnonzero((place % (STRETCH // 2) == 0) & ((place == 0) | (left > STRETCH // 2)))
    return letters, left, starts, starts + np.minimum(left[starts], STRETCH), np.searchsorted(starts, begins)


#: The similarity of a stretch to itself, by its length, if no subsequence repeats in it.
OWN = np.array([max(sum(w * w * max(n - b, 0) for _, b, w in GAPS), 1.0) ** 0.5 for n in range(STRETCH + 1)])


def subsequences(letters: np.ndarray, left: np.ndarray):
    """For each gap pattern: the subsequence that starts at each place, whether it lies in one word, and its weight."""
    wide = letters.astype(np.int32)
    for a, b, weight in GAPS:
        size = len(wide) - b
        if size > 0:
            yield (wide[:size] * LETTERS + wide[a:a + size]) * LETTERS + wide[b:], left[:size] > b, np.float32(weight)


def _found(letters, left, starts, ends, weights: np.ndarray, bias: float) -> np.ndarray:
    """Evidence of each stretch."""
    total = np.zeros(len(letters) + 1)
    for number, inside, weight in subsequences(letters, left):
        total[1:len(number) + 1] += weights[number] * inside * weight
    np.cumsum(total, out=total)
    return (total[ends] - total[starts]) / OWN[ends - starts] + bias


def evidence(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray, bias: float) -> np.ndarray:
    """Evidence of the two most toxic words of each text, the higher first."""
    letters, left, starts, ends, bounds = stretches(data, offsets)
    found = _found(letters, left, starts, ends, weights, bias)
    first = by_text(np.maximum, found, bounds, HARMLESS)
    top = np.flatnonzero(found == np.repeat(first, np.diff(bounds)))
    # One word holds the first place, even if others equal it.
    text = np.searchsorted(bounds, top, "right") - 1
    found[top[np.concatenate(([True], text[1:] != text[:-1]))] if len(top) else top] = -np.inf
    second = by_text(np.maximum, found, bounds, HARMLESS)
    return np.clip(np.column_stack((first, np.where(np.isinf(second), HARMLESS, second))), -3, 3)


def _joined(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches end to end: (letters, letters left in each one's own stretch, lengths)."""
    sizes = np.array([len(w) for w in words])
    letters = np.frombuffer(b"".join(words), np.uint8)
    return letters, np.repeat(np.cumsum(sizes), sizes) - np.arange(len(letters)), sizes


class Landmarks:
    """Similarities to chosen words."""

    def __init__(self, words: list[bytes]):
        letters, left, sizes = _joined(words)
        row = np.repeat(np.arange(len(words)), sizes)
        numbers, rows, weights = [], [], []
        for number, inside, weight in subsequences(letters, left):
            numbers.append(number[inside])
            rows.append(row[:len(number)][inside])
            weights.append(weight / OWN[sizes[rows[-1]]])
        self.known, at = np.unique(np.concatenate(numbers), return_inverse=True)
        self.places = np.full(LETTERS**3, len(self.known), np.int32)
        self.places[self.known] = np.arange(len(self.known))
        self.table = np.zeros((len(self.known) + 1, len(words)), np.float32)
        np.add.at(self.table, (at, np.concatenate(rows)), np.concatenate(weights))
        values, vectors = np.linalg.eigh(self._compared(words).astype(np.float64))
        self.scale = vectors / np.sqrt(np.maximum(values, 1e-3))

    def _compared(self, words: list[bytes]) -> np.ndarray:
        letters, left, sizes = _joined(words)
        total = np.zeros((len(letters), self.table.shape[1]), np.float32)
        for number, inside, weight in subsequences(letters, left):
            place = self.places[number]
            hit = np.flatnonzero(inside & (place < len(self.known)))
            total[hit] += self.table[place[hit]] * weight
        return np.add.reduceat(total, np.cumsum(sizes) - sizes) / OWN[sizes][:, None]

    def __call__(self, words: list[bytes]) -> np.ndarray:
        """Words as points whose inner products approximate their similarity."""
        parts = [self._compared(words[k:k + 5000]) @ self.scale for k in range(0, len(words), 5000)]
        return np.concatenate(parts).astype(np.float32)

    def folded(self, direction: np.ndarray) -> np.ndarray:
        """The weight of every subsequence along a direction in that space."""
        out = np.zeros(LETTERS**3, np.float32)
        out[self.known] = self.table[:-1] @ (self.scale @ direction)
        return out


def separate(points: np.ndarray, labels: np.ndarray, costs: np.ndarray, rounds: int = 20) -> tuple[np.ndarray, float]:
    """Support vector machine with squared hinge loss, solved by Newton steps: (direction, bias)."""
    points = np.column_stack((points, np.ones(len(points), np.float32)))
    ridge = np.eye(points.shape[1])
    ridge[-1, -1] = 1e-6
    plane, inside = np.zeros(points.shape[1]), np.ones(len(points), bool)
    for _ in range(rounds):
        near = points[inside]
        cost = costs[inside, None] * near
        plane = np.linalg.solve(ridge + near.T @ cost, cost.T @ labels[inside])
        now = labels * (points @ plane) < 1
        if (now == inside).all():
            break
        inside = now
    return plane[:-1], float(plane[-1])


def train(texts: pa.Array, labels: np.ndarray, rounds: int = 3, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Fit on texts labelled 1 (toxic) or 0: (weight of each subsequence, bias and the line from evidence to odds)."""
    toxic, weights = labels.astype(bool), np.zeros(LETTERS**3, np.float32)
    if not toxic.any() or toxic.all():
        return weights, np.array([HARMLESS, 0.0, 0.0, 10.0 if toxic.any() else -10.0])
    numbers: dict[bytes, int] = {}
    held = []
    for _, _, data, offsets in text_blocks(texts):
        letters, _, starts, ends, bounds = stretches(data, offsets)
        raw = letters.tobytes()
        words = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        held += [np.array([numbers.setdefault(w, len(numbers)) for w in set(words[a:b])], np.int64) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    words = list(numbers)
    if not words:
        return weights, np.array([HARMLESS, 0.0, 0.0, np.log(toxic.mean() / (1 - toxic.mean()))])
    sizes = np.array([len(h) for h in held])
    flat, owner = np.concatenate(held), np.repeat(np.arange(len(held)), sizes)
    clean, bad = (np.bincount(flat[toxic[owner] == k], minlength=len(words)) for k in (False, True))
    chances = clean / (~toxic).sum(), bad / toxic.sum()
    # At first every word counts by how much more common it is in toxic texts.
    insults, random = np.maximum(chances[1] - chances[0], 0) * 100, np.random.default_rng(seed)
    harmless = np.flatnonzero(clean)
    common = harmless[np.argsort(-clean[harmless], kind="stable")[:COMPARED // 4]]
    harmless = np.union1d(common, random.permutation(harmless)[:COMPARED])
    for _ in range(rounds):
        chosen = np.argsort(-insults, kind="stable")[:LANDMARKS * 3 // 4]
        chosen = chosen[insults[chosen] > 0]
        others = random.permutation(np.setdiff1d(harmless, chosen))[:LANDMARKS - len(chosen)]
        landmarks = Landmarks([words[k] for k in np.concatenate((chosen, others))])
        named = np.flatnonzero(insults)
        rows = np.concatenate((harmless, named))
        signs = np.where(np.arange(len(rows)) < len(harmless), -1.0, 1.0)
        costs = np.concatenate((chances[0][harmless] * 300, insults[named]))
        direction, bias = separate(landmarks([words[k] for k in rows]), signs, costs)
        weights = landmarks.folded(direction)
        letters, left, lengths = _joined(words)
        ends = np.cumsum(lengths)
        found = _found(letters, left, ends - lengths, ends, weights, bias)
        # From now on each toxic text stands for its words that look toxic, or for the one that does so most.
        best = np.full(len(held), -np.inf)
        np.maximum.at(best, owner, found[flat])
        named = flat[toxic[owner] & (found[flat] >= np.minimum(best, 0)[owner])]
        insults = np.bincount(named, minlength=len(words)) * (100 / toxic.sum())
        # Words of clean texts that look toxic are compared too.
        harmless = np.union1d(harmless, np.flatnonzero((clean > 0) & (found > -0.5)))
    found = np.concatenate([evidence(data, offsets, weights, bias) for _, _, data, offsets in text_blocks(texts)])
    return weights, np.array([bias, *_calibrated(found, toxic)])


def _calibrated(found: np.ndarray, toxic: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The line that turns evidence into the log-odds of a toxic text, by logistic regression."""
    inputs = np.column_stack((found, np.ones(len(found))))
    # Aims short of 0 and 1 keep the line finite when evidence separates the classes.
    aims = np.where(toxic, 1 - 1 / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    # One insult is enough, so the second word decides only where much speaks for it.
    line, ridge = np.zeros(3), np.array([1e-3, SECOND, 1e-3])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ line, -30, 30)))
        spread = inputs * (chance * (1 - chance) + 1e-6)[:, None]
        line = line + np.linalg.solve(inputs.T @ spread + np.diag(ridge), inputs.T @ (aims - chance) - ridge * line)
    return line


def probability(found: np.ndarray, line: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(found @ line[:-1] + line[-1], -500, 500)))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, np.ndarray]:
    """Train on at most ``sample`` texts of each class, chosen by a hash of their ids.

    ``docs``: doc_id, text.  ``labels``: doc_id, label (0 or 1).  Training runs in one task.
    """
    one = labels.filter("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("other"))
    one = one.filter("label = other").select("doc_id", "label")
    chosen = [one.filter(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for k in (0, 1)]
    chosen = F.broadcast(chosen[0].union(chosen[1]))  # 2 * sample rows of two numbers
    texts = docs.select("doc_id", "text").filter(F.length("text") <= LONGEST).join(chosen, "doc_id")
    texts = texts.orderBy(F.xxhash64("doc_id"), F.xxhash64("text")).limit(2 * sample).select("text", F.col("label").cast("int"))

    def learn(batches):
        batches = list(batches)
        if batches:
            table = pa.Table.from_batches(batches)
            weights, line = train(table.column("text").combine_chunks(), table.column("label").to_numpy())
            yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()], "line": [line.tolist()]})

    model = texts.repartition(1).mapInArrow(learn, "weights binary, line array<double>").collect()
    if not model:
        return np.zeros(LETTERS**3, np.float32), np.array([HARMLESS, 0.0, 0.0, -10.0])
    return np.frombuffer(model[0].weights, np.float32), np.array(model[0].line)


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row and ``score``, the chance that its text is toxic.

    A kept column of that name gives way to the score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches):
        weights, line = shared.value
        for batch in batches:
            found = [probability(evidence(data, offsets, weights, line[0]), line[1:]) for _, _, data, offsets in text_blocks(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(np.concatenate([np.zeros(0), *found]))], ["row", "score"])

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep if c != "score")).alias("row"), "text")
    return rows.mapInArrow(scored, f"row {rows.schema['row'].dataType.simpleString()}, score double").select("row.*", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labelled ones is held out for measuring accuracy."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", F.col("toxic").alias("label"))
    model = fit(docs.filter(~held_out()), labels.filter(~held_out()))
    scored = score(docs.select("doc_id", "text", held_out().alias("held_out")), model, ["doc_id", "held_out"])
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
