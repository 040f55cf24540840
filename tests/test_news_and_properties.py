"""News extractors on hand-written pages, and properties of loads and validation."""

from __future__ import annotations

import os

from pagelake.operators import news
from pagelake.plans import vacancies

FRONT_PAGE = (
    "<div><div><div>"
    '<a class="hdr__text" href="https://news.example/section/sport/">Спорт</a>'
    "</div></div>"
    '<a class="link link_flex" href="/sport/2"><span>Матч</span></a>'
    "</div>"
    "<section><div><div>"
    '<a class="hdr__text" href="https://news.example/section/politics/">Политика</a>'
    "</div></div>"
    '<a class="link link_flex" href="/politics/3"><span>Третья</span></a>'
    '<a class="newsitem__title link-holder" href="/politics/1"><span>Первая</span></a>'
    '<a class="newsitem__title link-holder extra" href="/politics/x"><span>Не та</span></a>'
    '<a class="link link_flex" href="/politics/4"><span><b>без текста</b></span></a>'
    "</section>"
)


def test_section_headlines_lead_first_then_rest():
    rows = news.section_headlines("politics")(FRONT_PAGE, "https://news.example/")
    assert [(r[1], r[2], r[3]) for r in rows] == [
        ("/politics/1", "Первая", True), ("/politics/3", "Третья", True), ("/politics/4", None, False),
    ]
    every = news.section_headlines(None)(FRONT_PAGE, "https://news.example/")
    assert {r[0] for r in every} == {"sport", "politics"}
    assert news.section_headlines("economy")(FRONT_PAGE, "https://news.example/") == []


def test_top_stories_need_the_whole_chain():
    page = (
        '<section class="b-top js-top-seven"><div class="span4 x"><div class="first-item">'
        '<a href="/news/1">Заголовок с пробелом<time datetime="2024-01-01T10:00">10:00</time></a>'
        '<a href="/news/2">Без времени</a></div></div>'
        '<div class="item"><a href="/news/3">Вне span4<time datetime="t">t</time></a></div></section>'
    )
    assert news.top_stories(page, "https://top.example/") == [
        ("/news/1", "Заголовок с пробелом", "2024-01-01T10:00")
    ]


def test_rubric_items_keep_position_of_skipped_items():
    page = (
        '<div class="stories-set"><a class="rubric-label" href="/politics">Политика</a>'
        '<div class="stories-set__item"><h2 class="story__title"><a href="/s/1">Первая<i>!</i></a></h2>'
        '<div class="story__date">ТАСС 9:07</div></div>'
        '<div class="stories-set__item"><h2 class="story__title">нет ссылки</h2><div class="story__date">x</div></div>'
        '<div class="stories-set__item"><h2 class="story__title"><a href="/s/3">Третья</a></h2></div>'
        "</div>"
        '<div class="stories-set"><a class="rubric-label" href="/sport">Спорт</a>'
        '<div class="stories-set__item"><h2 class="story__title"><a href="/s/9">Спорт</a></h2>'
        '<div class="story__date">Агентство 10:00</div></div></div>'
    )
    rows = news.rubric_items("politics")(page, "https://rubric.example/")
    assert rows == [("/s/1", "Первая", "ТАСС 9:07", True, True), (None, None, "x", False, False), ("/s/3", "Третья", None, False, True)]


def test_incremental_load_twice_adds_nothing(spark, small_tables, out_dir):
    _, _, first = vacancies.incremental_load(spark, small_tables, store=out_dir + "/store")
    _, _, second = vacancies.incremental_load(spark, small_tables, store=out_dir + "/store")
    assert first["added"] > 0
    assert second["added"] == 0
    assert second["before"] == second["total"] == first["total"]
