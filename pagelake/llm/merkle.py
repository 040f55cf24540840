"""Merkle manifest of a table: one digest for all rows, and a short proof for each of them.

Every row is hashed to a leaf.  Within a group, leaves stand in order of their key,
and each run of ``fanout`` neighbours is hashed to their parent until one node is left,
the group's subroot.  Subroots are joined to the table's root in the same way.

The tree is built by pivoting.  A page is a subtree of a few levels: conditional
aggregates spread its lowest nodes into one column for each slot, concatenated columns
hash to the next level up to the page's top, and the tops are the nodes of the next
pages.  So a shuffle serves several levels, and moves digests only.  On the way back,
each node's siblings are the other slots of its run, and a page hands the siblings of its
top down to all slots.

A row with a changed value no longer folds up to the root with the siblings of its proof.

NULL values hash as ``-``, so they differ from empty texts.  NULL is a group of its own, the
first; other groups stand in the order of their UTF-8 bytes.  NULL keys come first.  Rows with
equal keys are ordered by their leaves; rows equal in all fields have equal leaves, and proofs of
their own.  An empty table has no rows and no root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagelake.llm.storage import documents, stored

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
#: Nodes at the lowest level of a page.
SLOTS = 16

_STEPS = "array<struct<left: string, right: string>>"


def digest(*inputs: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the inputs, one after the other."""
    return F.sha2(F.concat(*inputs), 256)


def leaf(*fields: Column) -> Column:
    """Digest of a row's fields, each led by its number of bytes, so that values can't run into each other."""
    written = [F.concat_ws(":", F.octet_length(f.cast("string")).cast("string"), f.cast("string")) for f in fields]
    return digest(*(F.when(f.isNull(), "-").otherwise(w) for f, w in zip(fields, written, strict=True)))


def fold(start: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, start, lambda node, step: digest(step["left"], node, step["right"]))


def siblings(proof: Column) -> Column:
    """All digests of a proof, one after the other, from the leaf's own run up to the root's."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def _placed(nodes: DataFrame) -> DataFrame:
    """Give each node its place in its group and the group's size, without sorting a group in one task.

    ``nodes``: grp, key, digest, item.  Rows are dealt by range, so a large group lies in many
    ranges; only one row for each group in each range is summed up.
    """
    # Rows equal in all else differ in their number, so no value is too common to be split.
    nodes = stored(nodes.withColumn("row", F.monotonically_increasing_id()), "nodes")
    order = ["grp", "key", "digest", "row"]
    count = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = nodes.repartitionByRange(count, *order).sortWithinPartitions(*order)
    ranged = stored(ranged.withColumn("at", F.monotonically_increasing_id()), "ordered-nodes")
    # The number holds the range in its upper bits.
    ranged = ranged.withColumn("part", F.shiftright("at", 33))
    parts = ranged.groupBy("grp", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy("grp")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("grp", "part", "first", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"), F.sum("rows").over(whole).alias("size"))
    return ranged.join(parts, ["grp", "part"]).select("grp", "size", (F.col("at") - F.col("first") + F.col("before")).alias("place"), "digest", "item")


class Tree:
    """The trees of all groups, as pages of a few levels each.

    ``pages`` holds a table for each layer of pages, the lowest first, with the digests of a
    page's levels in ``level_0`` (its slots) to ``level_<levels>`` (its top).
    ``roots`` has each group's last node (grp, digest).
    """

    def __init__(self, nodes: DataFrame, fanout: int):
        self.fanout, self.levels = fanout, 1
        while fanout ** (self.levels + 1) <= SLOTS:
            self.levels += 1
        self.width = fanout**self.levels
        nodes, self.pages = _placed(nodes), []
        largest = nodes.agg(F.max("size")).first()[0] or 0
        while largest > 1 or not self.pages:
            pages = stored(self._gathered(nodes), "pages")
            self.pages.append(pages)
            size = F.ceil(F.col("size") / self.width)
            nodes = pages.select("grp", size.alias("size"), F.col("page").alias("place"), F.get(f"level_{self.levels}", F.lit(0)).alias("digest"))
            largest = -(-largest // self.width)
        self.roots = nodes.select("grp", "digest")

    def _gathered(self, nodes: DataFrame) -> DataFrame:
        """Spread the children of each page into a column for each slot, and hash them level by level."""
        slot, values = F.col("place") % self.width, [c for c in ("digest", "item") if c in nodes.columns]
        spread = [F.first(F.when(slot == k, F.col(v)), ignorenulls=True).alias(f"{v}_{k}") for v in values for k in range(self.width)]
        pages = nodes.groupBy("grp", "size", F.expr(f"place div {self.width}").alias("page")).agg(*spread)
        arrays = [F.array_compact(F.array(*(f"{v}_{k}" for k in range(self.width)))) for v in values]
        pages = pages.select("grp", "size", "page", *(a.alias(n) for a, n in zip(arrays, ("level_0", "items"), strict=False)))
        for level in range(self.levels):
            below = F.col(f"level_{level}")
            # A group with one node left is done, and the node stays as it is.
            pages = pages.withColumn(f"level_{level + 1}", F.when(F.col("size") > self.fanout**level, self._parents(below)).otherwise(below))
        return pages

    def _parents(self, nodes: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(nodes), F.lit(self.fanout))
        return F.transform(firsts, lambda first: F.sha2(F.array_join(F.slice(nodes, first, F.lit(self.fanout)), ""), 256))

    def _steps(self, slot: Column) -> Column:
        """The siblings that a slot and the nodes above it have within their page: all of the run but their own."""
        steps = []
        for level in range(self.levels):
            own = F.floor(slot / self.fanout**level).cast("int")
            place, nodes = own % self.fanout, F.col(f"level_{level}")
            left = F.array_join(F.slice(nodes, own - place + 1, place), "")
            right = F.array_join(F.slice(nodes, own + 2, self.fanout - 1 - place), "")
            steps.append(F.when(F.col("size") > self.fanout**level, F.struct(left.alias("left"), right.alias("right"))))
        return F.array_compact(F.array(*steps))

    def proofs(self, tops: DataFrame) -> DataFrame:
        """All nodes of the lowest level, with ``proof`` from there up.

        ``tops``: grp, the proof of each group's root and any other columns, which its nodes inherit.
        """
        rows = tops.withColumn("page", F.lit(0).cast("long"))
        for pages in reversed(self.pages):
            found = F.transform("level_0", lambda digest, slot: F.struct(slot.alias("slot"), digest.alias("digest"), self._steps(slot).alias("steps")))
            rows = rows.join(pages, ["grp", "page"]).withColumn("node", F.explode(found))
            items = [F.get("items", F.col("node.slot")).alias("item")] if "items" in pages.columns else []
            inherited = [c for c in tops.columns if c not in ("grp", "proof")]
            place = (F.col("page") * self.width + F.col("node.slot")).alias("page")
            rows = rows.select("grp", place, F.concat("node.steps", "proof").alias("proof"), *inherited, F.col("node.digest").alias("digest"), *items)
        return rows.drop("page")


def manifest(rows: DataFrame, group: Column, key: Column, digest: Column, item: Column, fanout: int = 2) -> DataFrame:
    """The leaf, the proof and the roots of every row: item, leaf, subroot, root, proof.

    ``group``, ``key`` and ``digest`` say how rows are grouped, ordered and hashed; ``item`` is what
    the result shall keep of a row.  ``proof`` lists, from the row's own run of nodes up to the root's, the
    digests to the left and to the right of the node on the way.
    """
    named = F.when(group.isNull(), "-").otherwise(F.concat(F.lit("="), group.cast("string")))  # "-" sorts before "="
    leaves = Tree(rows.select(named.alias("grp"), key.alias("key"), digest.alias("digest"), item.alias("item")), fanout)
    subroots = leaves.roots.select(F.lit("").alias("grp"), F.col("grp").alias("key"), "digest", F.col("grp").alias("item"))
    table = Tree(subroots, fanout)
    root = table.roots.select("grp", F.col("digest").alias("root"), F.expr(f"cast(array() as {_STEPS})").alias("proof"))
    tops = table.proofs(root).select(F.col("item").alias("grp"), "proof", "root", F.col("digest").alias("subroot"))
    return leaves.proofs(tops).select("item", F.col("digest").alias("leaf"), "subroot", "root", "proof")


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the manifest, checked after tampering with one in seven of them.

    Tampering adds 1 to ``n_chars``, so these documents must not fold up to the root.
    """
    docs = documents(spark, folder).select(*FIELDS)
    changed = leaf(*(F.col(f).cast("long") + 1 if f == "n_chars" else F.col(f) for f in FIELDS))
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, changed)
    found = manifest(docs, F.col("lang"), F.col("doc_id"), leaf(*(F.col(f) for f in FIELDS)), F.struct("doc_id", tampered.alias("tampered")))
    found = found.withColumn("folded_root", fold(F.coalesce("item.tampered", "leaf"), F.col("proof")))
    proof = F.sha2(siblings(F.col("proof")), 256).alias("proof_sha256")
    return found.select("item.doc_id", "leaf", "subroot", "root", proof, "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
