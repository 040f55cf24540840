"""Jobs compared with reference SQL run in DuckDB over the same input tables."""

from __future__ import annotations

import json
import os

import duckdb
import pytest

from pagelake.plans import  vacancies

TABLES = ("captures", "crawl_runs", "sites", "searches", "vacancy_store", "images")


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    return con


# The small scale factor and the copy with nulls, repeated rows and repeated keys.
@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_salary_search_by_maximum_and_bad_bound(spark, small_tables):
    rel = _duck(small_tables).sql(
        "SELECT * FROM vacancy_store WHERE max_compensation > 150000"
    )
    df = vacancies.vacancy_salary_search(spark, small_tables, amount=150000, bound="max")
    assert _rows(df.collect()) == _rows(rel.fetchall())
    with pytest.raises(ValueError):
        vacancies.vacancy_salary_search(spark, small_tables, bound="avg")
