"""Numbering values by equal-frequency ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelake.llm.storage import number_rows


def edges(df: DataFrame, values: dict[str, Column], count: int) -> dict[str, list[float]]:
    """For each named numeric column, up to ``count - 1`` distinct values that cut its rows into about equal ranges."""
    shares = F.array(*(F.lit(k / count) for k in range(1, count)))
    if count < 2:
        return {name: [] for name in values}
    row = df.agg(*(F.percentile_approx(value, shares, F.lit(20 * count)).alias(name) for name, value in values.items())).first()
    return {name: sorted(set(row[name] or ())) for name in values}


def text_edges(df: DataFrame, name: str, count: int) -> list[str]:
    """Like ``edges`` for a text column: values, compared whole, that cut its rows into about equal ranges."""
    values = df.groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("rows")).filter("value is not null")
    placed = number_rows(values, [F.col("value")], F.col("rows"))
    total = placed.agg(F.sum("rows")).first()[0]
    if not total:
        return []
    ranges = lambda rows: F.floor(rows * count / total)  # complete ranges up to a row
    ends = placed.filter(ranges(F.col("size_before")) < ranges(F.col("size_before") + F.col("rows")))
    return sorted((r.value for r in ends.select("value").collect()), key=str.encode)  # one for each range at most


def range_number(value: Column, cuts: list) -> Column:
    """The number of cuts below a value: its range, from 0.  NULL is in the first range."""
    if not cuts:
        return F.lit(0)
    if isinstance(cuts[0], str):
        return F.when(value.isNull(), 0).otherwise(F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < value)))
    table = F.split(F.lit(",".join(map(str, cuts))), ",").cast(f"array<{'double' if isinstance(cuts[0], float) else 'bigint'}>")
    return F.size(F.filter(table, lambda cut: cut < value))
