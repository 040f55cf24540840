"""Deduplication by key with an explicit order.

``dropDuplicates`` keeps an arbitrary row; the jobs need "first sighting
wins" or "latest capture wins", so they aggregate with ``min_by``/``max_by``
over an ordering struct.  Both are partially aggregated before the shuffle:
a key that holds a large share of the rows costs one row per task, not one
task holding all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelake.operators.extract import extract
from pagelake.plans.shared import materialize
from pagelake.sources.tables import CAPTURE_KEY


def _pick(df: DataFrame, keys: list[str], order: Column, how: str) -> DataFrame:
    values = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in values])
    agg = F.min_by(packed, order) if how == "first" else F.max_by(packed, order)
    return df.groupBy(*keys).agg(agg.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def first_by(df: DataFrame, keys: list[str], order: Column) -> DataFrame:
    """One row per key: the row with the least ``order``."""
    return _pick(df, keys, order, "first")


def last_by(df: DataFrame, keys: list[str], order: Column) -> DataFrame:
    """One row per key: the row with the greatest ``order``."""
    return _pick(df, keys, order, "last")


def latest_extracted(captures: DataFrame, fn, fields: str) -> DataFrame:
    """What ``fn`` extracts from the latest capture of each url with status 200 and a body (ties: greatest crawl_id).

    ``fn`` gives one record for every page.  Pages are read where they lie and only their records
    are shuffled, so a page with several good captures is parsed several times but never moved.
    """
    ok = captures.filter((F.col("status") == 200) & F.col("body").isNotNull())
    records = extract(ok, fn, fields, ["url", "fetched_at", "crawl_id"]).drop("pos")
    return last_by(records, ["url"], F.struct("fetched_at", "crawl_id")).drop("fetched_at", "crawl_id")


def drop_copies(records: DataFrame) -> DataFrame:
    """The records of a stored table, numbered by ``pos`` in their capture, with each capture counted once.

    Few captures are delivered again.  These are found among the captures' first records, and only
    their records are shuffled; all others stay where they are read.
    """
    key = list(CAPTURE_KEY)
    counts = records.filter("pos = 0").groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    copied = materialize(counts.filter("n > 1").select(*key), "copied-captures")
    same = [records[k].eqNullSafe(copied[k]) for k in key]
    copies = records.join(copied, same, "left_semi").dropDuplicates([*key, "pos"])
    return records.join(copied, same, "left_anti").unionByName(copies)
