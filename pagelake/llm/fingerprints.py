"""Order MinHash: document fingerprints that follow the edit distance of texts.

A text's k-mers are its runs of ``WORDS`` words, numbered by occurrence, so a
repeated run counts as often as it occurs.  The range of the k-mers' hashes is a
circle cut into ``BINS`` bins.  From the start of each bin on, the next ``CHOSEN``
k-mers are taken in the order in which they stand in the text, and hashed as a
tuple.  A bin with too few k-mers is thus filled from those after it, and
short texts show their order as long ones do.  Two
texts agree on a bin if they share these k-mers in the same order; unlike plain
MinHash, moving passages around lowers the likeness.

All steps are Spark column expressions of linear or sorting cost, whatever the
number of repeated k-mers.  Words are divided by white space, and case counts.
A text of one or two words has one k-mer, all its words.  NULL and empty texts
have an empty fingerprint; two empty ones have likeness 1.  Positions are exact up
to 16 million words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagelake.llm.ranges import edges, range_number
from pagelake.llm.storage import documents

WORDS = 3
BINS_BITS = 6
BINS = 1 << BINS_BITS
CHOSEN = 2
PLACE_BITS = 24
PLACE = (1 << PLACE_BITS) - 1


def _placed(hashed: Column, place: Column) -> Column:
    """A hash whose lower bits are replaced by a place in the text: sorting keeps equal hashes together, in text order."""
    return hashed.bitwiseAND(~PLACE).bitwiseOR(place.cast("long").bitwiseAND(PLACE))


def _starts(values: Column, part) -> Column:
    """Places at which a sorted array's part changes."""
    places = F.sequence(F.lit(0), F.size(values) - 1)
    return F.filter(places, lambda k: (k == 0) | (part(F.get(values, k)) != part(F.get(values, k - 1))))


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the array ``name``: one number for each bin, led by the bin's number; none for a text without words."""
    bin_of = lambda x: F.shiftright(x, 64 - BINS_BITS)  # from -BINS / 2, in the order of the sorted hashes
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), "[ \\t\\n\\x0B\\f\\r]+"), "")
    df = df.withColumn("_words", words)
    places = F.sequence(F.lit(0), F.greatest(F.size("_words") - WORDS, F.lit(0)))
    mers = F.transform(places, lambda k: _placed(F.xxhash64(*(F.get("_words", k + j) for j in range(WORDS))), k))
    df = df.withColumn("_mers", F.when(F.size("_words") > 0, F.sort_array(mers)))
    df = df.withColumn("_runs", _starts(F.col("_mers"), lambda x: F.shiftright(x, PLACE_BITS)))

    def counted(at: Column, occurrence: Column) -> Column:
        return _placed(F.xxhash64(F.shiftright(F.get("_mers", at), PLACE_BITS), occurrence), F.get("_mers", at))

    def numbered(start: Column, k: Column) -> Column:
        stop = F.coalesce(F.get("_runs", k + 1), F.size("_mers"))
        return F.when(stop - start == 1, F.array(counted(start, F.lit(0)))).otherwise(F.transform(F.sequence(start, stop - 1), lambda at: counted(at, at - start)))

    df = df.withColumn("_mers", F.sort_array(F.flatten(F.transform("_runs", numbered))))
    df = df.withColumn("_runs", _starts(F.col("_mers"), bin_of))

    def tuples(start: Column) -> Column:
        # the bins after the previous k-mer's, empty but for the last, all begin with the same k-mers
        before = F.when(start > 0, bin_of(F.get("_mers", start - 1))).otherwise(bin_of(F.element_at("_mers", -1)) - BINS)
        bins = (bin_of(F.get("_mers", start)) - before).cast("int")
        following = F.array(*(F.get("_mers", (start + k) % F.size("_mers")) for k in range(CHOSEN)))
        ordered = F.sort_array(F.transform(following, lambda x: F.struct(x.bitwiseAND(PLACE).alias("place"), F.shiftright(x, PLACE_BITS).alias("mer"))))
        hashed = F.xxhash64(F.transform(ordered, lambda x: x["mer"]))
        return F.transform(F.array_repeat(hashed.bitwiseAND((1 << 26) - 1), bins), lambda x, k: F.shiftleft((before + 1 + k).bitwiseAND(BINS - 1), 26).bitwiseOR(x))

    return df.withColumn(name, F.coalesce(F.sort_array(F.flatten(F.transform("_runs", tuples))), F.expr("cast(array() as array<bigint>)"))).drop("_words", "_mers", "_runs")


def likeness(a: str, b: str) -> Column:
    """Share of bins on which two fingerprints agree."""
    either = F.greatest(F.size(a), F.size(b))
    return F.when(either == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / either)


def as_text(name: str) -> Column:
    return F.array_join(F.transform(name, lambda x: F.lpad(F.hex(x), 8, "0")), "")


def with_next(docs: DataFrame, columns: list[str], partitions: int, prepare=lambda rows: rows) -> DataFrame:
    """Add ``next_<column>`` of the row that follows in descending doc_id; the first follows the last.

    Rows are dealt to ranges of ids.  Each range also gets a copy of the row
    that begins the next one, so no range waits for another.  Rows with the same id
    are ordered by their text's hash.  ``prepare`` may add columns to all rows first.
    """
    cuts = edges(docs, {"doc_id": F.col("doc_id")}, partitions)["doc_id"]
    docs = docs.withColumns({"_range": range_number(F.col("doc_id"), cuts), "_text": F.xxhash64("text"), "_guest": F.lit(False)})
    first = docs.groupBy("_range").agg(F.max(F.struct("doc_id", "_text")).alias("first")).orderBy(F.desc("_range")).collect()
    if not first:
        return prepare(docs).select("*", *(F.col(c).alias(f"next_{c}") for c in columns)).drop("_range", "_text", "_guest")
    guests = docs.sparkSession.createDataFrame(
        [(r["_range"], r["first"]["doc_id"], r["first"]["_text"], first[k - 1]["_range"]) for k, r in enumerate(first)],
        "_range int, _id long, _hash long, _to int",
    )
    found = docs.join(F.broadcast(guests.drop("_range")), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_hash")))
    found = found.dropDuplicates(["_to"]).withColumns({"_range": F.col("_to"), "_guest": F.lit(True)}).select(docs.columns)
    order = Window.partitionBy("_range").orderBy("_guest", F.desc_nulls_last("doc_id"), F.desc("_text"))
    both = prepare(docs.union(found)).withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return both.filter(~F.col("_guest")).drop("_range", "_text", "_guest")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose second half comes from the next document."""
    docs = documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = with_next(docs, ["text", "own"], partitions, lambda rows: with_fingerprint(rows, "text", "own"))
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half))
    docs = with_fingerprint(docs.withColumn("edited", edited).drop("text", "next_text"), "edited", "changed")
    return docs.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text("own").alias("fingerprint"), as_text("changed").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"), likeness("own", "next_own").alias("near_next"),
    )
