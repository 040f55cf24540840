"""What the fetcher should fetch next: addresses that the loads need but have no good capture of."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.plans import links as L
from pagelake.plans import mail as M
from pagelake.plans import news as N
from pagelake.plans import products as P
from pagelake.sources import tables as S


def needed(spark: SparkSession, root: str) -> DataFrame:
    """Addresses that the loads look up: kind, url and the crawl that needs it."""
    wanted = {
        "article": N.article_links(spark, root).select("crawl_id", F.col("_article").alias("url")),
        "message": M.inbox_links(spark, root).select("crawl_id", F.col("link").alias("url")),
        "item": L.detail_links(spark, root).select("crawl_id", "url"),
        "photo": P.photo_paths(spark, root).select("crawl_id", "url"),
    }
    rows = [frame.select(F.lit(kind).alias("kind"), "url", "crawl_id") for kind, frame in wanted.items()]
    return rows[0].unionByName(rows[1]).unionByName(rows[2]).unionByName(rows[3]).filter("url != ''")


def fetch_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Each needed page or photo without a good capture, with the attempts so far and the number of crawls that need it.

    Only addresses and flags are shuffled, counted per task first, so an address that very many
    crawls need or that was captured very often is no burden.
    """
    pages = S.scan_captures(spark, root, kinds="detail").select(
        F.lit(False).alias("photo"), "url", "crawl_id", "fetched_at", ((F.col("status") == 200) & F.col("body").isNotNull()).alias("ok")
    ).distinct()
    photos = S.scan_images(spark, root).select(
        F.lit(True).alias("photo"), "url", F.lit(None).cast("string").alias("crawl_id"), "fetched_at",
        ((F.col("status") == 200) & F.col("content").isNotNull()).alias("ok"),
    )
    fetched = pages.unionByName(photos).groupBy("photo", "url").agg(F.count(F.lit(1)).alias("attempts"), F.bool_or("ok").alias("ok"))
    asked = needed(spark, root).groupBy("kind", "url").agg(F.count_distinct("crawl_id").alias("crawls"))
    open_ = asked.withColumn("photo", F.col("kind") == "photo").join(fetched, ["photo", "url"], "left").filter("not coalesce(ok, false)")
    attempts = F.coalesce("attempts", F.lit(0)).cast("long")
    return open_.select("kind", "url", F.when(attempts == 0, "never_fetched").otherwise("failed").alias("reason"), attempts.alias("attempts"), "crawls")
