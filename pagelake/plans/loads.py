"""Batch loads of every output collection and their row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.plans import api, books, mail, news, products, vacancies


def collection_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows read back from each output collection after running its batch load."""
    loads = {
        "vacancies": lambda: vacancies.vacancy_full_load(spark, root),
        "news": lambda: news.news_load(spark, root),
        "emails": lambda: mail.inbox_load(spark, root),
        "hits": lambda: mail.bestsellers_load(spark, root),
        "products": lambda: products.products_crawl(spark, root),
        "repositories": lambda: api.repositories_export(spark, root),
        "datasets": lambda: api.datasets_export(spark, root),
    }
    counts = [(name, load().count()) for name, load in loads.items()]
    shelves = books.books_crawl(spark, root).groupBy("shop").count().collect()
    per_shop = {r["shop"]: r["count"] for r in shelves}
    counts += [("books_a", per_shop.get("books_a", 0)), ("books_b", per_shop.get("books_b", 0))]
    return spark.createDataFrame(counts, "collection string, rows bigint").orderBy(F.col("collection"))
