"""Estimates of salaries that vacancies leave out.

A vacancy's estimate is the median salary of the most specific group of other vacancies that is
large enough: same name, place and board first, then the name alone, a word of the name, the
place, and at last all vacancies.  Medians come from counts of each salary in each group, so no
group is ever gathered, and leaving a vacancy out of its own median takes two neighbouring
values only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagelake.functions import columns as C
from pagelake.operators.dedup import last_by
from pagelake.plans.shared import materialize
from pagelake.plans.vacancies import card_rows, identified

# Other vacancies that a group needs before its median counts.
MIN_OTHERS = 19

# A group may hold a large share of all vacancies, so its median is looked up in this many places.
SPREAD = 16

ALL = 9


def _groups() -> Column:
    """The groups of a vacancy as (level, key), the lowest level being the most specific."""
    name, place = F.lower(C.collapse_spaces(F.coalesce("name", F.lit("")))), F.coalesce("location", F.lit(""))
    def group(level, *parts):
        return F.struct(F.lit(level).alias("level"), F.to_json(F.array(*parts)).alias("key"))
    words = F.array_distinct(F.filter(F.split(name, r"[^\p{L}\p{N}+#]+"), lambda word: word != ""))
    named = F.array(group(0, name, place, "source"), group(1, name, "source"), group(2, name))
    placed = F.array(group(4, place, "source"), group(5, place), group(ALL, F.lit("")))
    return F.concat(named, F.transform(words, lambda word: group(3, word)), placed)


def group_medians(members: DataFrame) -> DataFrame:
    """Size and the two middle salaries of each group of ``members`` (level, key, actual).

    Of n salaries in order, ``low`` is number n div 2 and ``high`` the next.  One of both is the lower
    median, with or without any one member.
    """
    counts = members.groupBy("level", "key", "actual").agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy("level", "key")
    summed = counts.withColumns({"size": F.sum("_n").over(group), "_upto": F.sum("_n").over(group.orderBy("actual"))})
    middle = F.floor(F.col("size") / 2)
    return summed.groupBy("level", "key", "size").agg(
        F.min(F.when((middle > 0) & (F.col("_upto") >= middle), F.col("actual"))).alias("low"),
        F.min(F.when(F.col("_upto") > middle, F.col("actual"))).alias("high"),
    )


def salary_estimates(spark: SparkSession, root: str, currency: str = "руб.") -> DataFrame:
    """Estimated minimum salary of each vacancy that names none, and of those that name one in ``currency``.

    For the latter the estimate comes from other vacancies only, so both can be compared.
    """
    columns = ["name", "location", "min_compensation", "max_compensation", "compensation_currency"]
    cards = identified(card_rows(spark, root)).withColumn("source", F.col("site"))
    latest = last_by(cards.select("source", "id", "fetched_at", "crawl_id", "seq", "pos", "url", *columns),
                     ["source", "id"], F.struct("fetched_at", "crawl_id", "seq", "pos", "url"))
    same_currency = C.strip_spaces("compensation_currency") == currency
    known = F.when(F.col("min_compensation").isNotNull() & same_currency, True).when(
        F.col("min_compensation").isNull() & F.col("max_compensation").isNull(), False
    )
    rows = latest.select("source", "id", "name", "location", known.alias("known"), F.col("min_compensation").alias("actual"))
    rows = materialize(rows.filter("known is not null"), "salaries")

    members = rows.select("source", "id", "known", "actual", F.explode(_groups()).alias("_g")).select("*", "_g.*").drop("_g")
    medians = group_medians(members.filter("known")).filter((F.col("size") >= MIN_OTHERS) | (F.col("level") == ALL))
    medians = medians.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    placed = members.withColumn("_part", F.pmod(F.xxhash64("source", "id"), F.lit(SPREAD)).cast("int"))
    others = F.col("size") - F.col("known").cast("int")
    found = placed.join(medians, ["level", "key", "_part"]).filter(
        (others >= MIN_OTHERS) | ((F.col("level") == ALL) & (others > 0))
    )
    without_own = F.when(F.col("actual") > F.col("low"), F.col("low")).otherwise(F.col("high"))
    median = F.when(F.col("known"), without_own).when(F.col("size") % 2 == 0, F.col("low")).otherwise(F.col("high"))
    estimates = found.groupBy("source", "id").agg(F.min_by(median, F.struct("level", "size", "key")).cast("double").alias("estimate"))
    return rows.join(estimates, ["source", "id"], "left").select("source", "id", "name", "location", "known", "actual", "estimate")
