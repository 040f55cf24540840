"""Column-cleaning expressions on small hand-made values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pagelake.functions import columns as C
from pagelake.plans.books import price_fallback

NBSP = " "

# (salary text, minimum, maximum, currency) by the boards' fixed pattern.
SALARY_CASES = [
    ("от 100 000 руб.", 100000, None, "руб."),
    ("до 2 000 USD", None, 2000, "USD"),
    ("100 000-150 000 руб.", 100000, 150000, "руб."),
    ("100 000 - 150 000 руб.", 100000, 150000, "руб."),
    ("50 000 руб.", None, None, "руб."),
    ("По договорённости", None, None, None),
    ("от 100 000", 10000, None, ""),
    ("от 100 000 до 150 000 руб.", 100000, None, "до 150 000 руб."),
    ("100 000 — 150 000 руб.", None, None, ""),
    ("От 100 000 руб.", None, None, "руб."),
    ("от 1 000 €", 1000, None, ""),
]


def one(spark, expr, *values, schema="a string"):
    rows = spark.createDataFrame([tuple(values)], schema).select(expr.alias("r")).collect()
    return rows[0]["r"]


@pytest.mark.parametrize("nbsp", [False, True])
@pytest.mark.parametrize("text,lo,hi,currency", SALARY_CASES)
def test_parse_salary(spark, text, lo, hi, currency, nbsp):
    if nbsp:
        text = text.replace("0 0", "0" + NBSP + "0")
        currency = currency.replace("0 0", "0" + NBSP + "0") if currency else currency
    r = one(spark, C.parse_salary("a"), text)
    assert (r["min_compensation"], r["max_compensation"], r["compensation_currency"]) == (lo, hi, currency)


def test_parse_salary_null(spark):
    r = one(spark, C.parse_salary("a"), None)
    assert (r["min_compensation"], r["max_compensation"], r["compensation_currency"]) == (None, None, None)


@pytest.mark.parametrize("link,expected", [
    ("/v/38012345?x=99999", 38012345),
    ("/v/0012345", 12345),
    ("/v/1234", 0),
    ("https://jobs.example.com/vacancy/98765", 98765),
    (None, 0),
])
def test_id_from_link(spark, link, expected):
    assert one(spark, C.id_from_link("a"), link) == expected


def test_namespace_id(spark):
    df = spark.createDataFrame([(34000001, "superjob"), (34000001, "hh")], "id long, site string")
    got = [r[0] for r in df.select(C.namespace_id("id", "site")).collect()]
    assert got == [1000000034000001, 34000001]


@pytest.mark.parametrize("text,expected", [("100", 100), ("нет", 0), ("1 200 р.", 1200), (None, None)])
def test_digits_to_long(spark, text, expected):
    assert one(spark, C.digits_to_long("a"), text) == expected


@pytest.mark.parametrize("href,expected", [
    ("https://a.example.com/x", "a.example.com"),
    ("https://a-b.example.com/x", None),
    ("https://a.example.com", None),
    ("/politics/1", "own.example"),
])
def test_source_from_link(spark, href, expected):
    assert one(spark, C.source_from_link("a", F.lit("own.example")), href) == expected


def test_prefix_relative(spark):
    df = spark.createDataFrame([("/a",), ("https://x.example/b",), ("//cdn.example/c",)], "a string")
    got = [r[0] for r in df.select(C.prefix_relative("a", F.lit("https://base.example"))).collect()]
    assert got == ["https://base.example/a", "https://x.example/b", "https://base.example//cdn.example/c"]


def test_split_byline(spark):
    df = spark.createDataFrame(
        [("Агентство вчера в 9:07", "2020-08-05 23:59:00"), ("Агентство без времени", "2020-08-05 10:00:00")],
        "b string, t string",
    ).withColumn("t", F.to_timestamp("t"))
    got = [tuple(r[0]) for r in df.select(C.split_byline("b", "t")).collect()]
    assert got == [("Агентство вчера в", "2020-Aug-05 9:07"), (None, None)]


def test_spaces(spark):
    text = f"\n {NBSP}a{NBSP}\tb  \n"
    assert one(spark, C.normalize_spaces("a"), text) == "   a  b   "
    assert one(spark, C.strip_spaces("a"), text) == f"a{NBSP}\tb"
    assert one(spark, C.collapse_spaces("a"), text) == "a b"


def test_price_fallback_and_digits(spark):
    df = spark.createDataFrame(
        [("1 200 р.", "990"), (None, "990"), ("нет", "990"), ("1 299,50", None)], "p string, d string"
    )
    price, discount = price_fallback(F.col("p"), F.col("d"))
    got = [tuple(r) for r in df.select(C.digits_only(price), C.digits_only(discount)).collect()]
    assert got == [("1200", "990"), ("990", None), ("", "990"), ("129950", None)]


@pytest.mark.parametrize("url,expected", [
    ("//img.example.com/a_82.jpg", "http://img.example.com/a_1200.jpg"),
    ("/a_820.jpg", "/a_12000.jpg"),
    ("https://img.example.com/b.jpg", "https://img.example.com/b.jpg"),
])
def test_photo_url(spark, url, expected):
    assert one(spark, C.photo_url("a"), url) == expected


@pytest.mark.parametrize("text,expected", [
    ("1 299.50", 1299.5), ("1299,50", None), ("нет", None), ("12 990", 12990.0), (".5", 0.5),
])
def test_price_to_double(spark, text, expected):
    assert one(spark, C.price_to_double("a"), text) == expected


def test_slugs_and_image_path(spark):
    assert one(spark, C.slug("a"), "Стол, 2 м² (дуб)") == "Стол_2_м²_дуб_"
    assert one(spark, C.slug("a", lower=True), "Red Tile") == "red_tile"
    df = spark.createDataFrame([("Red Tile", "Tile A", "http://img.example.com/a_1200.jpg")], "s string, t string, u string")
    path = df.select(C.image_path(C.slug("s", lower=True), C.slug("t"), "u")).first()[0]
    assert path == "full/red_tile/Tile_A_7032d226ae2623912ed781d9d8cf906cb0fd6db8.jpg"


def test_take_first(spark):
    df = spark.createDataFrame([([None, "", " ", "x"],), ([],), ([None],)], "a array<string>")
    assert [r[0] for r in df.select(C.take_first("a")).collect()] == [" ", None, None]


def test_canonical_url(spark):
    df = spark.createDataFrame(
        [("HTTPS://Shop.Example.com/Item?b=2&a=1#top",), ("https://shop.example.com/item?",), ("/rel#x",)], "a string"
    )
    got = [r[0] for r in df.select(C.canonical_url("a")).collect()]
    assert got == ["https://shop.example.com/Item?a=1&b=2", "https://shop.example.com/item", "/rel"]
