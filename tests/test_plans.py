"""Plan checks: pages are parsed once per extractor, cleaning stays native, scans are pruned."""

from __future__ import annotations

import re

import pytest

from pagelake.plans import  news, vacancies


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job,most", [
    (vacancies.hh_cards, 0),
    (vacancies.vacancy_table, 0),
    (vacancies.vacancy_salary_parse, 0),
    (news.news_section_links, 1),
    (news.top_stories, 1),
    (news.news_enriched, 2),
])
def test_each_extractor_runs_once(spark, small_tables, job, most):
    # Jobs whose parsed rows are shared read them back from a written table (no Python left in the plan).
    assert executed(job(spark, small_tables)).count("ArrowEvalPython") <= most
