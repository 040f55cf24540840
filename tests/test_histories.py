"""Runs of equal values, vacancy histories and vacancies of finished crawls against plain loops."""

from __future__ import annotations

import os
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pagelake.plans import vacancies
from pagelake.sources import tables as S
from pagelake.streaming import finished


def test_vacancy_history_equals_a_plain_loop(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    sightings = {}
    for r in vacancies.card_rows(spark, root).collect():
        if r.id not in (0, 10**15):
            at = (r.site, r.id), (r.fetched_at, r.crawl_id, r.seq, r.url)
            sightings.setdefault(at[0], {}).setdefault(at[1], []).append((r.pos, tuple(r[c] for c in vacancies.OFFER)))
    expected = []
    for (source, key), seen in sightings.items():
        offers = [(at[0], min(cards, key=lambda c: c[0])[1]) for at, cards in sorted(seen.items(), key=lambda s: s[0])]
        runs = [(value, [at for at, _ in run]) for value, run in groupby(offers, key=lambda o: o[1])]
        expected += [(source, key, k + 1, *value, at[0], at[-1], len(at), k + 1 == len(runs)) for k, (value, at) in enumerate(runs)]
    found = [tuple(r) for r in vacancies.vacancy_history(spark, root).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert max(r[2] for r in found) > 1


def test_late_pages_and_end_marks_correct_finished_crawls(spark, small_tables, tmp_path):
    """Page 1 of crawl A comes after its end mark; crawl B ends last; crawl C never ends."""
    captures = S.scan_captures(spark, small_tables).schema
    root = S.with_tables(small_tables, captures=f"{tmp_path}/captures", crawl_ends=f"{tmp_path}/ends")
    good = S.scan_captures(spark, small_tables, "hh", "listing").filter("status = 200 and seq = 0 and body is not null").first().body

    def arrive(pages, ends):
        rows = [(c, "hh", "listing", seq, f"https://x.example/{c}{seq}", status, good if status == 200 else None, None) for c, seq, status in pages]
        table = spark.createDataFrame(rows, captures).withColumn("fetched_at", F.lit("2024-01-01").cast("timestamp"))
        table.coalesce(1).write.mode("append").parquet(f"{tmp_path}/captures")
        marks = spark.createDataFrame([(c,) for c in ends], "crawl_id string").withColumn("ended_at", F.lit("2024-01-02").cast("timestamp"))
        marks.coalesce(1).write.mode("append").parquet(f"{tmp_path}/ends")
        table = finished.stream_finished_vacancies(spark, root, out=f"{tmp_path}/out")
        assert table.groupBy("crawl_id", "seq", "pos").count().filter("count > 1").count() == 0
        return {(r.crawl_id, r.seq) for r in table.select("crawl_id", "seq").distinct().collect()}

    assert arrive([("A", 0, 200), ("A", 2, 200), ("B", 0, 200)], ["A"]) == {("A", 0)}
    assert arrive([("B", 1, 500), ("B", 2, 200), ("C", 0, 200)], []) == {("A", 0)}
    assert arrive([("A", 1, 200), ("A", 1, 200)], ["B", "B"]) == {("A", 0), ("A", 1), ("A", 2), ("B", 0)}
    assert arrive([("B", 1, 200)], []) == {("A", 0), ("A", 1), ("A", 2), ("B", 0), ("B", 1), ("B", 2)}


@pytest.mark.parametrize("files", [1, None])
def test_finished_vacancies_equal_the_batch_table(spark, data_dir, tmp_path, files):
    source = os.path.join(data_dir, "odd")
    root = S.with_tables(source, captures=f"{tmp_path}/captures", crawl_ends=f"{tmp_path}/ends")
    for name, path in (("captures", "captures"), ("crawl_ends", "ends")):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{path}")
    found = finished.stream_finished_vacancies(spark, root, max_files_per_trigger=files).drop("id")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan  # only repeated captures are shuffled to drop copies
    ended = spark.read.parquet(f"{source}/crawl_ends.parquet").select("crawl_id").distinct()
    expected = vacancies.vacancy_table(spark, source).join(ended, "crawl_id", "left_semi")
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
