"""Sharding along a Hilbert curve through several metadata columns.

Each column is quantised to equal-frequency steps.  Rows are sorted by their
place on the Hilbert curve through the grid of all steps, and the order is cut
into shards whose row counts differ by one at most.  Neighbours on the curve are
neighbours in every column, so each shard covers a small range of each, and a
reader that filters on any of them can skip most shards.

Rows with equal texts take the place of the copy with the smallest id, so they
lie side by side and share a shard unless a cut runs through them; a group
of copies larger than a shard is spread over as many as it needs.

NULLs take a column's lowest step.  Ties are ordered by text and id; repeated rows
each get a slot of their own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.llm.ranges import edges, range_number, text_edges
from pagelake.llm.storage import documents, number_rows, stored

BITS = 5


def curve_table(n: int) -> list[int]:
    """Walk of a Hilbert curve in ``n`` dimensions: for each state and corner, the next state and the corner's turn.

    A state is the corner at which a cube is entered and the direction in which
    it is left; both follow from the Gray code.
    """
    size = 1 << n
    gray = [k ^ (k >> 1) for k in range(size)]
    turn = {g: k for k, g in enumerate(gray)}
    ones = lambda k: (~k & (k + 1)).bit_length() - 1  # trailing ones
    rotate = lambda x, by: ((x >> by % n) | (x << (n - by % n))) & (size - 1)
    enter = [0 if k == 0 else gray[2 * ((k - 1) // 2)] for k in range(size)]
    leave = [0 if k == 0 else ones(k - 1 if k % 2 == 0 else k) % n for k in range(size)]
    table = []
    for state in range(n * size):
        entry, direction = state % size, state // size
        for corner in range(size):
            k = turn[rotate(corner ^ entry, direction + 1)]
            after = entry ^ rotate(enter[k], n - (direction + 1) % n)
            table.append((((direction + leave[k] + 1) % n * size + after) << n) | k)
    return table


def curve_index(steps: list[Column], bits: int = BITS) -> Column:
    """Place on the Hilbert curve of a cell given by one step number for each dimension."""
    n = len(steps)
    table = F.split(F.lit(",".join(map(str, curve_table(n)))), ",").cast("array<int>")

    def walk(at: Column, level: Column) -> Column:
        corner = reduce(Column.bitwiseOR, (F.call_function("shiftleft", F.call_function("shiftright", step, level).bitwiseAND(1), F.lit(k)) for k, step in enumerate(steps)))
        found = F.get(table, F.shiftleft(at["state"], n).bitwiseOR(corner))
        return F.struct(F.shiftright(found, n).alias("state"), F.shiftleft(at["index"], n).bitwiseOR(found.bitwiseAND((1 << n) - 1).cast("long")).alias("index"))

    start = F.struct(F.lit(0).alias("state"), F.lit(0).cast("long").alias("index"))
    return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0), F.lit(-1)), start, walk, lambda at: at["index"])


def hilbert_shards(docs: DataFrame, dimensions: list[str], shards: int, same: str, first: str) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row; all columns pass through.

    Rows equal in column ``same`` stay together, at the place of the one lowest in ``first``.
    """
    docs = stored(docs, "to-shard")
    kinds = dict(docs.dtypes)
    texts = [name for name in dimensions if kinds[name] == "string"]
    values = {name: F.col(name) if name in texts else F.col(name).cast("double") for name in dimensions}
    cuts = edges(docs, {name: value for name, value in values.items() if name not in texts}, 1 << BITS) if len(texts) < len(dimensions) else {}
    cuts |= {name: text_edges(docs, name, 1 << BITS) for name in texts}
    steps = [range_number(values[name], cuts[name]) for name in dimensions]
    places = docs.groupBy(same).agg(F.min(F.struct(first, curve_index(steps).alias("curve"))).alias("_first")).select(F.col(same).alias("_same"), F.col("_first.curve").alias("_curve"))
    placed = docs.join(places, F.col(same).eqNullSafe(F.col("_same"))).drop("_same")
    ordered = number_rows(placed, [F.col("_curve"), F.col(same), F.col(first)])
    total = max(docs.count(), 1)
    # in whole numbers, so that counts differ by one at most
    shard = F.expr(f"(row_number * {shards}L) div {total}L")
    start = F.expr(f"(shard * {total}L + {shards - 1}L) div {shards}L")
    return ordered.withColumn("shard", shard).withColumn("slot", F.col("row_number") - start).withColumn("shard", F.col("shard").cast("int")).drop("_curve", "row_number")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot among 24, ordered by source, language, size and id."""
    docs = documents(spark, folder)
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", "source", "lang", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("_text"))
    found = hilbert_shards(docs, ["source", "lang", "size", "doc_id"], 24, "_text", "doc_id")
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
