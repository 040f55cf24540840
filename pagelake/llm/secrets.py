"""Secrets in texts: fixed patterns, and random strings found by character Markov models.

Three patterns give the base spans: values assigned to a secret's name, cloud
access keys and long hexadecimal numbers.  Besides, two first-order Markov
models of characters, one of random strings and one of ordinary identifiers,
score every long unbroken token.  A token is a secret if its log-likelihood
under the first exceeds that under the second by ``EVIDENCE``.

The models are trained from labelled strings; ``samples`` derives them from the
corpus, where the base patterns mark the random ones, and teaches ordinary words in
capitals too, which few texts have.  Characters that join words (``JOINTS``) count for
neither model, so paths and compounds are judged by their words.  Everything runs as Spark
column expressions.  Positions count code points, from 0, end exclusive.

NULL and empty texts have no spans.  Without any labelled random string the
random model is uniform.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.llm.storage import documents

#: kind: pattern, group that holds the secret itself, its shortest length.
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
JOINTS = "+/_-="
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789" + JOINTS
#: Unbroken tokens long enough to judge that have a letter.
TOKEN = r"(?<![\p{L}\p{N}+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}(?![\p{L}\p{N}])"
ORDINARY = r"[A-Za-z][A-Za-z0-9_-]+"
EVIDENCE = 15.0
#: Different texts with a base secret from which the models learn at most.
SAMPLE = 2000

#: Matches that are placed in a text at a time.
PART = 200

_SPANS = "array<struct<start: int, end: int, value: string>>"


def matches(text: Column, pattern: str, group: int, shortest: int = 0) -> Column:
    """Leftmost non-overlapping matches: array of (start, end, value of the group)."""
    whole = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    between = F.transform(F.split(text, pattern, -1), F.length)
    # Zipped, each list is worked out once for the text.  The stretch after the last match belongs to none.
    steps = F.slice(F.arrays_zip(between.alias("gap"), whole.alias("size"), values.alias("value")), F.lit(1), F.size(values))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        span = F.struct(start.alias("start"), (start + step["size"]).alias("end"), step["value"].alias("value"))
        return F.struct((start + step["size"]).alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    none = F.expr(f"cast(array() as {_SPANS})")

    def place(steps: Column) -> Column:
        """Growing a list copies it, so long ones grow in parts: first where each part begins, then the spans within each."""
        firsts = F.when(F.size(steps) > 0, F.sequence(F.lit(1), F.size(steps), F.lit(PART))).otherwise(F.expr("cast(array() as array<int>)"))
        parts = F.transform(firsts, lambda first: F.slice(steps, first, F.lit(PART)))
        sizes = F.transform(parts, lambda part: F.aggregate(part, F.lit(0), lambda total, step: total + step["gap"] + step["size"]))
        begins = F.aggregate(sizes, F.array(F.lit(0)), lambda ends, size: F.concat(ends, F.array(F.element_at(ends, -1) + size)))
        begun = F.slice(F.arrays_zip(parts.alias("part"), begins.alias("begin")), F.lit(1), F.size(parts))
        return F.flatten(F.transform(begun, lambda p: F.aggregate(p["part"], F.struct(p["begin"].alias("at"), none.alias("found")), add, lambda state: state["found"])))

    # As the element of a list, the steps are worked out once and not again for each part.
    found = F.flatten(F.transform(F.array(steps), place))
    return F.when(text.rlike(pattern), F.filter(found, lambda s: F.length(s["value"]) >= shortest)).otherwise(none)


def base_spans(docs: DataFrame) -> DataFrame:
    """Add ``base_<kind>`` for each pattern to rows with a column ``text`` without NULLs."""
    return docs.withColumns({f"base_{kind}": matches(F.col("text"), *rule) for kind, rule in PATTERNS.items()})


def samples(docs: DataFrame, limit: int = SAMPLE) -> DataFrame:
    """Labelled strings (value, random) from at most ``limit`` different texts that hold a secret, chosen by hash."""
    any_secret = "|".join(pattern for pattern, *_ in PATTERNS.values())
    chosen = docs.select(F.coalesce("text", F.lit("")).alias("text")).filter(F.col("text").rlike(any_secret))
    found = base_spans(chosen.distinct().orderBy(F.xxhash64("text")).limit(limit))
    secrets = F.array_distinct(F.transform(F.concat(*(f"base_{kind}" for kind in PATTERNS)), lambda s: s["value"]))
    rest = F.regexp_replace("text", any_secret, " ")
    both_cases = F.flatten(F.transform(F.regexp_extract_all(rest, F.lit(ORDINARY), F.lit(0)), lambda word: F.array(word, F.upper(word))))
    words = found.select(F.explode(both_cases).alias("value"), F.lit(0).alias("random"))
    return found.select(F.explode(secrets).alias("value"), F.lit(1).alias("random")).union(words)


def _letter(value: Column, at: Column) -> Column:
    return F.instr(F.lit(ALPHABET), F.substring(value, at, F.lit(1)))


def _steps(value: Column) -> Column:
    """The number of each pair of neighbouring characters."""
    places = F.when(F.length(value) > 1, F.sequence(F.lit(1), F.length(value) - 1)).otherwise(F.expr("cast(array() as array<int>)"))
    return F.transform(places, lambda k: _letter(value, k) * (len(ALPHABET) + 1) + _letter(value, k + 1))


def train(labelled: DataFrame) -> list[float]:
    """For each pair of characters, the log-ratio of its probability in random strings to that in identifiers.

    ``labelled``: value (string), random (1 or 0).  Pairs seen seldom or never take their
    chance from all characters alike in random strings, and from how often the
    second character occurs at all in identifiers.  Pairs with one of ``JOINTS`` have ratio 0.
    """
    size = len(ALPHABET) + 1
    counts = [[0] * size**2 for _ in range(2)]
    pairs = labelled.select("random", F.explode(_steps(F.col("value"))).alias("pair")).groupBy("random", "pair").count()
    for row in pairs.collect():  # at most two rows for each pair of the alphabet
        counts[row["random"]][row["pair"]] += row["count"]
    chances = []
    for table, general in zip(counts, (0.1, 0.5), strict=True):
        letters = [1] * size if table is counts[1] else [sum(table[k::size]) + 1 for k in range(size)]
        chance = []
        for first in range(size):
            row = table[first * size:(first + 1) * size]
            own = (1 - general) / sum(row) if any(row) else 0
            chance += [log(c * own + (general if own else 1) * letter / sum(letters)) for c, letter in zip(row, letters, strict=True)]
        chances.append(chance)
    joints = {ALPHABET.index(c) + 1 for c in JOINTS}
    return [0.0 if joints & {*divmod(pair, size)} else b - a for pair, (a, b) in enumerate(zip(*chances, strict=True))]


def evidence(value: Column, ratios: list[float]) -> Column:
    """Log-likelihood ratio of a string: above 0, it looks random."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    return F.aggregate(_steps(value), F.lit(0.0), lambda total, pair: total + F.get(table, pair))


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """Add ``secrets``, all spans as (start, rank, end, kind, value) in order, to rows with a column ``text``."""
    found = base_spans(docs.withColumn("text", F.coalesce("text", F.lit(""))))
    found = found.withColumn("_tokens", matches(F.col("text"), TOKEN, 0))
    found = found.withColumn("_base", F.concat(*(f"base_{kind}" for kind in PATTERNS)))
    found = found.withColumn("_tokens", F.filter("_tokens", lambda t: ~F.exists("_base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"]))))
    found = found.withColumn("base_random", F.filter("_tokens", lambda t: evidence(t["value"], ratios) >= EVIDENCE))

    def named(rank: int, kind: str) -> Column:
        return F.transform(f"base_{kind}", lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["value"].alias("value")))

    kinds = [*PATTERNS, "random"]
    found = found.withColumn("secrets", F.sort_array(F.concat(*(named(rank, kind) for rank, kind in enumerate(kinds)))))
    return found.drop("_tokens", "_base", *(f"base_{kind}" for kind in kinds))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the base spans, and all spans."""
    docs = documents(spark, folder).select("doc_id", "text")
    found = find_secrets(docs, train(samples(docs)))
    base = F.filter("secrets", lambda s: s["kind"] != "random")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in [*PATTERNS, "random"]]
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"))


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with every character of a secret replaced by an asterisk, so lengths and positions stay."""
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"), "text")
    found = find_secrets(whole, train(samples(docs)))

    def mask(text: Column, s: Column) -> Column:
        size = F.length(s["value"])
        return F.overlay(text, F.repeat(F.lit("*"), size), s["end"] - size + 1, size)

    masked = F.when(F.size("secrets") > 0, F.aggregate("secrets", F.col("text"), mask)).otherwise(F.col("_row.text"))
    return found.select("_row", masked.alias("text")).select(*(F.col("text") if c == "text" else F.col(f"_row.`{c}`") for c in docs.columns))
