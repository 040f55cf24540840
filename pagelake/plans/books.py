"""Book jobs: followed book pages of two shop layouts to one table per shop.

Detail pages are extracted where they are read (every successful detail
capture of the shop), the latest capture of each (crawl, URL) is kept among
the small extracted records, and only pages the crawl followed survive a
semi-join.  Prices fall back to the current price when there is no old one,
then keep only their ASCII digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake import session
from pagelake.functions import columns as C
from pagelake.operators import shops as SH
from pagelake.operators.dedup import last_by
from pagelake.operators.extract import extract_one
from pagelake.plans import links as L
from pagelake.plans.shared import shared
from pagelake.sinks.tables import Collections
from pagelake.sources import tables as S
from pagelake.sources.constants import site_constants

BOOK_SHOPS = {"books_a": SH.book_a, "books_b": SH.book_b}

BOOK_COLUMNS = ["crawl_id", "link", "title", "authors", "price", "discount_price", "rate"]


def latest_detail_records(spark: SparkSession, root: str, site: str, fn, fields: str) -> DataFrame:
    """Records of the latest successful detail capture per (crawl, url) of ``site``."""
    return shared(spark, ("detail_records", root, site), lambda: _detail_records(spark, root, site, fn, fields))


def _detail_records(spark: SparkSession, root: str, site: str, fn, fields: str) -> DataFrame:
    pages = S.scan_captures(spark, root, site, "detail").filter(
        (F.col("status") == 200) & F.col("body").isNotNull()
    )
    rows = extract_one(pages, fn, fields, ["crawl_id", "url", "fetched_at"])
    return last_by(rows, ["crawl_id", "url"], F.struct("fetched_at"))


def price_fallback(price, discount):
    """(price, discount) after the fallback: no old price means the current price is the price."""
    return (
        F.coalesce(price, discount),
        F.when(price.isNotNull(), discount),
    )


def _book_rows(spark: SparkSession, root: str, site: str) -> DataFrame:
    """Followed book pages of one shop, with price texts after the fallback."""
    followed = L.followed_details(spark, root, (site,)).select("crawl_id", "url")
    rows = latest_detail_records(spark, root, site, BOOK_SHOPS[site], SH.BOOK_FIELDS)
    rows = rows.join(followed, ["crawl_id", "url"], "left_semi")
    price, discount = price_fallback(F.col("price"), F.col("discount_price"))
    return rows.select("crawl_id", F.col("url").alias("link"), "title", "authors", price.alias("price"), discount.alias("discount_price"), "rate")


def book_details(spark: SparkSession, root: str, site: str) -> DataFrame:
    return _book_rows(spark, root, site).withColumns({c: C.digits_only(F.col(c)) for c in ("price", "discount_price")})


def book_details_a(spark: SparkSession, root: str) -> DataFrame:
    """Title, authors, prices and rating of followed pages of the first book shop."""
    return book_details(spark, root, "books_a")


def book_details_b(spark: SparkSession, root: str) -> DataFrame:
    """Title, authors, prices and rating of followed pages of the second book shop."""
    return book_details(spark, root, "books_b")


def books_crawl(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Replace one stored book collection per shop (emptied also when a shop yields nothing)."""
    consts = site_constants(spark, root)
    frames = [book_details(spark, root, s).withColumn("shop", F.lit(s)) for s in BOOK_SHOPS]
    books = frames[0].unionByName(frames[1])
    collection = F.create_map(*[x for s in BOOK_SHOPS for x in (F.lit(s), F.lit(consts[s]["collection"]))])
    books = books.withColumn("collection", collection[F.col("shop")])
    target = Collections(spark, store or session.new_output_dir(spark, "books"), "collection")
    names = [consts[s]["collection"] for s in BOOK_SHOPS]
    target.replace(books, names)
    return target.read(names).select("shop", *BOOK_COLUMNS)


def book_price_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Price fields of followed book pages that hold no digit, and so no price.

    A page without any price text is one too; a missing discount is normal.
    """
    found = []
    for shop in BOOK_SHOPS:
        rows = _book_rows(spark, root, shop)
        fields = F.array(*(F.struct(F.lit(c).alias("field"), F.col(c).alias("price_text")) for c in ("price", "discount_price")))
        rows = rows.select(F.lit(shop).alias("shop"), "crawl_id", "link", F.explode(fields).alias("f")).select("shop", "crawl_id", "link", "f.*")
        reason = F.when(F.col("price_text").isNull() & (F.col("field") == "price"), "no_text").when(~F.col("price_text").rlike("[0-9]"), "no_digit")
        found.append(rows.withColumn("reason", reason).filter("reason is not null"))
    return found[0].unionByName(found[1]).select("shop", "crawl_id", "link", "field", "reason", "price_text")


def book_price_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Books that both shops offer, with each shop's lowest current price and the cheaper shop.

    A book is known by its title and set of authors, whatever their case, spaces and order.
    """
    tidy = lambda text: F.lower(C.collapse_spaces(text))
    lowest = []
    for shop, price in zip(BOOK_SHOPS, ("price_a", "price_b"), strict=True):
        rows = book_details(spark, root, shop).select(
            tidy(F.col("title")).alias("title"),
            F.array_join(F.array_sort(F.array_distinct(F.transform("authors", tidy))), "; ").alias("authors"),
            F.coalesce("discount_price", "price").try_cast("long").alias("price"),
        )
        lowest.append(rows.filter("title != '' and price is not null").groupBy("title", "authors").agg(F.min("price").alias(price)))
    shop_a, shop_b = BOOK_SHOPS
    cheaper = F.when(F.col("price_a") < F.col("price_b"), shop_a).when(F.col("price_b") < F.col("price_a"), shop_b)
    return lowest[0].join(lowest[1], ["title", "authors"]).withColumn("cheaper", cheaper)
