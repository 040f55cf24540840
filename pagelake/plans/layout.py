"""A watch on page layouts: how often good pages lack the values that loads take from them.

When a site changes its pages, extraction goes on without errors but finds nothing.  A field
whose share of missing values rises above that of earlier days shows it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagelake.functions import columns as C
from pagelake.functions.fields import field
from pagelake.operators import news as N
from pagelake.operators import shops as SH
from pagelake.operators.extract import extract_one
from pagelake.plans.books import BOOK_SHOPS, price_fallback
from pagelake.plans.vacancies import BOARDS, card_rows
from pagelake.sources import tables as S

PAGE = ["site", "crawl_id", "fetched_at", "url"]


def _blank(text) -> Column:
    return text.isNull() | (C.strip_spaces(text) == "")


def _none(values) -> Column:
    return values.isNull() | F.forall(values, _blank)


def _book_fields() -> dict[str, Column]:
    price, _ = price_fallback(F.col("price"), F.col("discount_price"))
    return {"title": _blank(F.col("title")), "authors": _none(F.col("authors")), "price": _blank(C.digits_only(price)), "rate": _blank(F.col("rate"))}


def _product_fields() -> dict[str, Column]:
    title, photos = field("h1_texts", reduce=C.take_first), field("photo_srcs", C.photo_url)
    return {"title": _blank(title), "photo_urls": _none(photos), "price_text": _blank(F.col("price_text"))}


def _text_fields(*names: str) -> dict[str, Column]:
    return {name: _blank(F.col(name)) for name in names}


def _details() -> dict[str, tuple]:
    """Site -> its page extractor, the columns that gives, and whether each field is missing."""
    books = {shop: (extractor, SH.BOOK_FIELDS, _book_fields()) for shop, extractor in BOOK_SHOPS.items()}
    return books | {
        "diyshop": (SH.product, SH.PRODUCT_FIELDS, _product_fields()),
        "mailnews": (N.article_meta, N.ARTICLE_FIELDS, _text_fields("date", "source")),
    }


def _good(spark: SparkSession, root: str, sites, kind: str) -> DataFrame:
    return S.scan_captures(spark, root, sites, kind).filter((F.col("status") == 200) & F.col("body").isNotNull())


def _by_page(records: DataFrame, missing: dict[str, Column]) -> DataFrame:
    """Per page: number of records and, for each field, of missing values."""
    counts = records.groupBy(*PAGE).agg(F.count(F.lit(1)).alias("records"), *(F.count_if(lacks).alias(f"_{name}") for name, lacks in missing.items()))
    fields = F.array(*(F.struct(F.lit(name).alias("field"), F.col(f"_{name}").alias("missing")) for name in missing))
    return counts.select(*PAGE, "records", fields.alias("fields"))


def layout_watch(spark: SparkSession, root: str) -> DataFrame:
    """Per site, day and field: pages, blank pages, records, and how many lack the value, beside earlier days.

    A page is blank when no field of any record on it has a value.
    """
    offer = _text_fields("name", "salary_text", "location")
    none = F.array(*(F.struct(F.lit(name).alias("field"), F.lit(0).cast("long").alias("missing")) for name in offer))
    listings = _good(spark, root, BOARDS, "listing").select(*PAGE).distinct()
    cards = listings.join(_by_page(card_rows(spark, root), offer), PAGE, "left")  # a listing may hold no card
    pages = [cards.select(*PAGE, F.coalesce("records", F.lit(0)).alias("records"), F.coalesce("fields", none).alias("fields"))]
    for site, (extractor, columns, missing) in _details().items():
        records = extract_one(_good(spark, root, site, "detail"), extractor, columns, PAGE)
        pages.append(_by_page(records.dropDuplicates(PAGE), missing))

    blank = F.forall("fields", lambda f: f["missing"] == F.col("records"))
    counted = reduce(DataFrame.unionByName, pages).select("site", C.utc_date("fetched_at").alias("day"), "records", blank.alias("_blank"), F.explode("fields").alias("_f"))
    days = counted.groupBy("site", "day", F.col("_f.field").alias("field")).agg(
        F.count(F.lit(1)).alias("pages"), F.count_if("_blank").alias("blank_pages"),
        F.sum("records").alias("records"), F.sum("_f.missing").alias("missing"),
    )
    earlier = Window.partitionBy("site", "field").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return days.select(
        "*", F.try_divide("missing", "records").alias("share"),
        F.try_divide(F.sum("missing").over(earlier), F.sum("records").over(earlier)).alias("earlier_share"),
    )
