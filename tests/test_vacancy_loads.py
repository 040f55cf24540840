"""Vacancy loads and their report against the tables that they load."""

from __future__ import annotations

from pyspark.sql import functions as F

from pagelake.plans import vacancies
from pagelake.sources import tables as S


def test_full_load_holds_the_first_page_of_each_crawl(spark, small_tables, out_dir):
    expected = sorted(map(str, vacancies.vacancy_table(spark, small_tables, max_pages=1).collect()))
    for _ in range(2):  # a second load replaces the first
        found = vacancies.vacancy_full_load(spark, small_tables, store=out_dir + "/v")
        assert sorted(map(str, found.drop("id").collect())) == expected and expected


def test_load_report_counts_what_was_added(spark, small_tables, out_dir):
    stored = S.vacancy_store(spark, small_tables)
    new = vacancies.new_vacancies(spark, small_tables)
    found = vacancies.vacancy_table(spark, small_tables, max_pages=2).count()
    added = new.select(F.count_distinct("id")).first()[0]
    report = vacancies.vacancy_load_report(spark, small_tables, store=out_dir + "/v").collect()
    assert [tuple(r) for r in report] == [(found, added, stored.count(), stored.count() + added)]
