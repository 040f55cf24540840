"""Loads of one search, price and news rejects, the worklist and saved files against plain loops."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from pagelake.plans import books, news, vacancies, worklist
from pagelake.sinks.tables import StoredTable
from pagelake.sources import tables as S
from pagelake.sources.files import import_saved_files


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.mark.parametrize("key, boards, pages", [("id", None, 1), ("link", "hh", 2)])
def test_search_load_adds_unseen_vacancies_in_order(spark, odd, out_dir, key, boards, pages):
    starts = {r.crawl_id: r.started_at for r in S.crawl_runs(spark, odd).filter("search = 'python'").collect()}
    columns = [*vacancies.TABLE_COLUMNS[:6], "id", *vacancies.TABLE_COLUMNS[6:]]
    rows = {n: [r for r in vacancies.vacancy_rows(spark, odd, boards, n).select(*columns).collect() if r.crawl_id in starts] for n in (pages, pages + 1)}
    expected = [(*r, False) for r in rows[pages]]
    seen = {r[key] for r in rows[pages]}
    for r in sorted(rows[pages + 1], key=lambda r: (r.source, starts[r.crawl_id], r.crawl_id, r.seq, r.pos)):
        if r[key] not in seen:
            seen.add(r[key])
            expected.append((*r, True))
    for _ in range(2):  # a second run replaces the first
        found = vacancies.vacancy_search_load(spark, odd, boards=boards, max_pages=pages, key=key, store=f"{out_dir}/v").collect()
        assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    report = {r.load: (r.found, r.added, r.total) for r in StoredTable(spark, f"{out_dir}/v-reports").read().collect()}
    assert report == {1: (len(rows[pages]),) * 3, 2: (len(rows[pages + 1]), len(expected) - len(rows[pages]), len(expected))}


def test_search_load_without_crawls_and_with_bad_arguments(spark, odd, out_dir):
    assert vacancies.vacancy_search_load(spark, odd, search=" Python", store=out_dir + "/v").count() == 0
    for wrong in ({"boards": "monster"}, {"key": "name"}):
        with pytest.raises(ValueError):
            vacancies.vacancy_search_load(spark, odd, **wrong)


def test_price_rejects_are_the_lost_prices(spark, odd):
    expected = set()
    for shop in books.BOOK_SHOPS:
        for r in books.book_details(spark, odd, shop).collect():
            expected |= {(shop, r.crawl_id, r.link, c) for c in ("price", "discount_price") if r[c] == "" or (c == "price" and r[c] is None)}
    found = books.book_price_rejects(spark, odd).collect()
    assert {tuple(r[:4]) for r in found} == expected and len(found) == len(expected) > 0
    assert all((r.reason == "no_text") == (r.price_text is None) for r in found)


def test_books_of_both_shops_are_compared(spark, monkeypatch):
    offers = {  # made-up books: title, authors, price, discount
        "books_a": [("The  Book ", ["B b", "A"], "100", None), ("the book", ["a", "b B", "A"], "90", "80"), ("Other", [], "5", None), (" ", [], "1", None), ("Free", ["x"], "", None)],
        "books_b": [("THE BOOK", ["a", "B b"], "85", None), ("other", [], "5", ""), ("OTHER", [], "5", None), ("", [], "1", None), ("free", ["X"], "3", None)],
    }
    schema = "title string, authors array<string>, price string, discount_price string"
    monkeypatch.setattr(books, "book_details", lambda spark, root, shop: spark.createDataFrame(offers[shop], schema))
    found = sorted(tuple(r) for r in books.book_price_comparison(spark, "").collect())
    assert found == [("other", "", 5, 5, None), ("the book", "a; b b", 80, 85, "books_a")]


def test_news_rejects_of_all_sites(spark, odd):
    found = news.news_rejects_all_sites(spark, odd)
    titles = news.news_title_rejects(spark, odd).select("crawl_id", "fetched_at", "pos", "link")
    assert sorted(map(str, found.filter("site = 'mailnews'").select(*titles.columns).collect())) == sorted(map(str, titles.collect()))
    assert found.filter("site = 'topnews'").count() == news.top_stories(spark, odd).filter("title is null").count()
    assert {r.reason for r in found.filter("site = 'rubricnews'").collect()} <= {"no_anchor", "no_byline"}


def test_saved_files_keep_their_bytes_and_missing_ones_are_set_aside(spark, tmp_path):
    contents = {"a": b"<p>\r\n caf\xc3\xa9\xc2\xa0</p>\n", "b": b"", "c": b"\xff\xfe not UTF-8", "d": b"\x89PNG\r\n"}
    (tmp_path / "files").mkdir()
    for name, content in contents.items():
        (tmp_path / "files" / name).write_bytes(content)
    rows = [("photo" if name == "d" else "page", f"https://x.example/{name}", name) for name in [*contents, "lost", None]]
    manifest = spark.createDataFrame(rows, "record string, url string, file string").withColumns(
        {c: F.lit(None) for c in ("crawl_id", "site", "kind", "seq", "fetched_at")} | {"status": F.lit(200), "content": F.lit("clash")}
    )
    found = {r.url[-1]: (r.record, r.size, r.checksum) for r in import_saved_files(manifest, f"{tmp_path}/files", f"{tmp_path}/out").collect()}
    expected = {name: ("photo" if name == "d" else "page", len(c), hashlib.md5(c).hexdigest()) for name, c in contents.items()}
    assert found == expected | {"e": ("page", None, None)}  # the address without a file ends in None
    assert [r.file for r in StoredTable(spark, f"{tmp_path}/out/missing").read().collect()] == ["lost"]
    page = StoredTable(spark, f"{tmp_path}/out/captures").read().filter("url like '%/a'").first()
    assert page.body.encode() == contents["a"]
