"""The HTML tree and the page extractors on small hand-written pages."""

from __future__ import annotations

import pyarrow as pa

from pagelake.functions import dom
from pagelake.operators import extract, news, shops, vacancies


def test_broken_markup_is_repaired():
    root = dom.parse(
        "<div class=box><p>one<p>two<ul><li>a<li>b</ul><br><img src=x>"
        "<script>if (a</p>b) {}</script><b>bold</div>tail</i>"
    )
    box = dom.find_first(root, dom.has_class_exact("box"))
    assert [p.tag for p in box.elements()][:2] == ["p", "p"]
    items = dom.find_all(root, dom.is_tag("li"))
    assert [dom.full_text(li) for li in items] == ["a", "b"]
    assert dom.find_first(root, dom.is_tag("img")).children == []
    script = dom.find_first(root, dom.is_tag("script"))
    assert dom.full_text(script) == "if (a</p>b) {}"


def test_text_helpers_and_inner_html():
    page = '<div id="x"> lead <span>inner</span> tail &amp; more</div>'
    root = dom.parse(page)
    div = dom.find_first(root, lambda e: e.get("id") == "x")
    assert dom.own_text(div) == " lead "
    assert dom.full_text(div) == " lead inner tail & more"
    assert dom.text_nodes(div) == [" lead ", " tail & more"]
    assert dom.inner_html(page, div) == " lead <span>inner</span> tail &amp; more"


def test_class_match_modes():
    root = dom.parse('<a class="link link_flex x">1</a><a class="link link_flex">2</a><a class="pre-link">3</a>')
    assert [dom.full_text(a) for a in dom.find_all(root, dom.has_class_token("link"))] == ["1", "2"]
    assert [dom.full_text(a) for a in dom.find_all(root, dom.has_class_exact("link link_flex"))] == ["2"]
    assert [dom.full_text(a) for a in dom.find_all(root, dom.has_class_containing("link"))] == ["1", "2", "3"]


HH_PAGE = (
    '<div class="vacancy-serp-item extra-token">'
    '<span class="resume-search-item__name"><a href="https://jobs.example.com/vacancy/12345?from=x">Python '
    "<b>dev</b></a></span>"
    '<span data-qa="vacancy-serp__vacancy-compensation">от 100&nbsp;000 руб.</span>'
    '<span data-qa="vacancy-serp__vacancy-address">Москва</span></div>'
    '<div class="vacancy-serp-item"><span class="resume-search-item__name">No anchor</span></div>'
    '<div class="vacancy-serp-item-other"><span class="resume-search-item__name"><a href="/x">no card</a></span></div>'
)


def test_hh_cards():
    rows = vacancies.hh_cards(HH_PAGE, "https://jobs.example.com/search?page=0")
    assert len(rows) == 2
    has_anchor, name, href, salary, location, _ = rows[0]
    assert (has_anchor, name, href, salary, location) == (
        True, "Python dev", "https://jobs.example.com/vacancy/12345?from=x", "от 100 000 руб.", "Москва"
    )
    assert rows[1][:3] == (False, None, None)


SUPERJOB_PAGE = (
    '<div class="f-test-vacancy-item"><a href="/vakansii/analyst-34000001.html">Analyst</a>'
    '<span class="f-test-text-company-item-salary"><span>до 50 000 руб.</span></span>'
    '<span class="f-test-text-company-item-location"><span>Company</span><span><span>Москва</span></span></span></div>'
    '<div class="f-test-vacancy-item"><a href="/vakansii/qa-34000002.html">QA</a>'
    '<span class="f-test-text-company-item-location"><span>Company</span><span>Город</span></span></div>'
    '<div class="f-test-vacancy-item">no anchor</div>'
)


def test_superjob_cards():
    rows = vacancies.superjob_cards(SUPERJOB_PAGE, "https://sj.example.com/vacancy/search/?page=1")
    assert [r[0] for r in rows] == [True, True, False]
    assert rows[0][1:5] == ("Analyst", "/vakansii/analyst-34000001.html", "до 50 000 руб.", "Москва")
    assert rows[1][3:5] == (None, None)


def test_book_layouts():
    a = (
        '<h1 class="item-detail__title">Книга</h1>'
        '<div class="item-actions__price"><b>990</b> р.</div><div class="item-actions__price-old">1 200 р.</div>'
        '<div><span class="item-tab__chars-key">Автор:</span><a href="/a1">Иванов</a><a href="/a2">Петров</a></div>'
        '<span class="rating__rate-value">4.5</span>'
    )
    assert shops.book_a(a, "https://books-a.example/p/1") == [("Книга", ["Иванов", "Петров"], "1 200 р.", "990", "4.5")]
    b = (
        '<div id="product-info" data-name="Book B"></div>'
        '<div class="x"><div class="authors"><a>One</a><a>Two</a></div><div class="authors"><a>Skip</a></div></div>'
        '<span class="buying-pricenew-val-number">500</span><div id="rate">3.9</div>'
    )
    assert shops.book_b(b, "https://books-b.example/p/2") == [("Book B", ["One", "Two"], None, "500", "3.9")]


def test_product_page():
    page = (
        "<h1>  </h1><h1>Плитка <b>x</b></h1>"
        '<uc-pdp-media-carousel><img slot="thumbs" src="//img.example.com/a_82.jpg">'
        '<img slot="main" src="//img.example.com/skip.jpg"><img slot="thumbs" src="//img.example.com/b_82.jpg">'
        "</uc-pdp-media-carousel>"
        '<uc-pdp-price-view slot="primary-price"><meta itemprop="price" content="1299.50"></uc-pdp-price-view>'
        '<dl class="def-list"><div class="def-list__group"><dt class="def-list__term">Цвет</dt>'
        '<dd class="def-list__definition">\n  белый\n</dd></div>'
        '<div class="def-list__group"><dt class="def-list__term">Вес</dt></div></dl>'
    )
    h1_texts, photos, price, attributes = shops.product(page, "https://diy.example/p/1")[0]
    assert h1_texts == ["  ", "Плитка "]
    assert photos == ["//img.example.com/a_82.jpg", "//img.example.com/b_82.jpg"]
    assert price == "1299.50"
    assert attributes == [{"term": "Цвет", "value": "\n  белый\n"}]


def test_listing_links_resolve_against_page():
    page = (
        '<a class="book__image-link" href="/book/1#reviews">1</a><a class="book__image-link x" href="book/2">2</a>'
        '<a href="?page=2">Далее</a><a href="?page=3">Далее</a>'
    )
    rows = shops.any_listing_links(page, "https://books-a.example/catalog/?page=1", "books_a")
    by_kind = {}
    for kind, idx, dst, host in rows:
        by_kind.setdefault(kind, []).append(dst)
    assert by_kind["next"] == ["https://books-a.example/catalog/?page=2"]
    assert by_kind["detail"] == ["https://books-a.example/book/1#reviews", "https://books-a.example/catalog/book/2"]


def test_article_meta_optional_parts():
    page = (
        '<div class="article js-article js-module"><span datetime="2024-01-02T10:00:00+03:00">x</span>'
        '<a href="https://src.example"><span>Источник</span></a></div>'
    )
    assert news.article_meta(page, "https://news.example/a/1") == [("2024-01-02T10:00:00+03:00", "Источник")]
    assert news.article_meta("<div>nothing</div>", "https://news.example/a/2") in ([], [(None, None)])


def test_records_leave_the_worker_in_pieces(spark):
    """Records of the first pages are handed on before the last page of the batch is parsed."""
    parsed = []

    def letters(body, url):
        parsed.append(url)
        return [(body[0], len(url)), {"letter": body[-1], "size": None}]

    bodies = [None, *(f"{n % 10}{'x' * 10_000}" for n in range(1000)), None]
    urls = [f"https://a.example/{n}" for n in range(len(bodies))]
    pieces = extract.page_udf(letters, "letter string, size int").func(iter([(pa.array(bodies), pa.array(urls))]))
    first = next(pieces)
    assert len(first) == len(parsed) + 1 < 200
    found = first.to_pylist() + [page for piece in pieces for page in piece.to_pylist()]
    assert found == [[{"letter": b[0], "size": len(u)}, {"letter": "x", "size": None}] if b else [] for b, u in zip(bodies, urls)]


def test_records_may_hold_numbers_for_text_fields(spark):
    pieces = extract.page_udf(lambda body, url: [(len(body),)], "size string").func(iter([(pa.array(["ab"]), pa.array(["u"]))]))
    assert [p.to_pylist() for p in pieces] == [[[{"size": "2"}]]]
