"""Shop crawl link jobs: edges, canonical links, reachable pages, followed details.

Crawling is re-expressed on captured pages: listing pages yield next and
detail edges; pages reachable from each crawl's start URL come from a
frontier search over next edges; detail links of reachable pages are
canonicalised so each page is processed once, then paired with their
captured detail pages.  Links never captured, and captured pages never
linked, are reported beside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.functions import columns as C
from pagelake.operators import graph
from pagelake.operators import shops as SH
from pagelake.operators.extract import extract
from pagelake.plans.shared import shared
from pagelake.sources import tables as S
from pagelake.sources.constants import site_constants

SHOPS = ("books_a", "books_b", "diyshop")


def _edges(spark: SparkSession, root: str, shops=SHOPS) -> DataFrame:
    """Link edges of the shops' listing pages.

    The edges of all shops are extracted once per session and shared by
    every link job; a job about some shops filters them by site.
    """
    edges = shared(spark, ("shop_edges", root), lambda: _extract_edges(spark, root, SHOPS))
    return edges if tuple(shops) == SHOPS else edges.filter(F.col("site").isin(list(shops)))


def _extract_edges(spark: SparkSession, root: str, shops) -> DataFrame:
    consts = site_constants(spark, root)
    pages = S.scan_captures(spark, root, shops, "listing").filter(
        (F.col("status") == 200) & F.col("body").isNotNull()
    )
    rows = extract(pages, SH.any_listing_links, SH.LINK_FIELDS,
                   ["site", "crawl_id", "seq", "fetched_at", F.col("url").alias("src")], extra=["site"])
    domain = F.create_map(*[x for s in shops for x in (F.lit(s), F.lit(consts[s]["domain"]))])[F.col("site")]
    host = F.lower(F.col("host"))
    allowed = (host == domain) | host.endswith(F.concat(F.lit("."), domain))
    out = rows.withColumn("allowed", F.coalesce(allowed, F.lit(False)))
    out = out.dropDuplicates(["crawl_id", "fetched_at", "src", "kind", "idx"])
    return out.select("site", "crawl_id", "seq", "fetched_at", "src", "kind", F.col("idx").alias("pos"), "dst", "allowed")


def listing_links(spark: SparkSession, root: str) -> DataFrame:
    """Next-page and detail-page edges of every shop listing page, resolved and domain-checked."""
    return _edges(spark, root).select("site", "crawl_id", "src", "kind", "pos", "dst", "allowed")


def _detail_edges(spark: SparkSession, root: str, shops=SHOPS) -> DataFrame:
    return (
        _edges(spark, root, shops)
        .filter((F.col("kind") == "detail") & F.col("allowed"))
        .withColumn("canonical", C.canonical_url("dst"))
    )


def canonical_links(spark: SparkSession, root: str) -> DataFrame:
    """Distinct canonical detail URLs per crawl with their first occurrence and link count."""
    edges = _detail_edges(spark, root)
    return edges.groupBy("crawl_id", "canonical").agg(
        F.min_by(F.struct("src", "pos"), F.struct("seq", "pos")).alias("_first"),
        F.count(F.lit(1)).alias("links"),
    ).select("crawl_id", "canonical", F.col("_first.src").alias("first_src"),
             F.col("_first.pos").alias("first_pos"), "links")


def _reachable(spark: SparkSession, root: str, shops=SHOPS) -> DataFrame:
    """Reachable listing pages; one search for all shops per session, filtered by site on request."""
    reached = shared(spark, ("reachable", root), lambda: _search_reachable(spark, root, SHOPS))
    if tuple(shops) == SHOPS:
        return reached
    crawls = S.crawl_runs(spark, root).filter(F.col("site").isin(list(shops))).select("crawl_id")
    return reached.join(crawls, "crawl_id", "left_semi")


def _search_reachable(spark: SparkSession, root: str, shops) -> DataFrame:
    runs = S.crawl_runs(spark, root).filter(F.col("site").isin(list(shops)) & F.col("start_url").isNotNull())
    starts = runs.select("crawl_id", F.col("start_url").alias("url"))
    nexts = _edges(spark, root, shops).filter((F.col("kind") == "next") & F.col("allowed")).select(
        "crawl_id", C.drop_fragment("src").alias("src"), "dst"
    )
    reached = graph.reachable(starts, nexts, visit_key=C.drop_fragment)
    captured = (
        S.scan_captures(spark, root, shops, "listing").filter(F.col("status") == 200)
        .select("crawl_id", F.col("url").alias("_visit")).distinct().withColumn("captured", F.lit(True))
    )
    reached = reached.withColumn("_visit", C.drop_fragment("url"))
    return reached.join(captured, ["crawl_id", "_visit"], "left").select(
        "crawl_id", "url", F.col("depth").cast("int").alias("depth"),
        F.coalesce("captured", F.lit(False)).alias("captured"),
    )


def reachable_pages(spark: SparkSession, root: str) -> DataFrame:
    """Listing pages reachable from each crawl's start URL by next links, with depth."""
    return _reachable(spark, root)


def listing_chain_depth(spark: SparkSession, root: str) -> DataFrame:
    """Reachable listing pages numbered along the chain, with cycle flag and chain length."""
    reached = _reachable(spark, root)
    nexts = _edges(spark, root).filter((F.col("kind") == "next") & F.col("allowed")).select(
        "crawl_id", C.drop_fragment("src").alias("src"), "dst"
    )
    src = reached.filter("captured").select(
        "crawl_id", C.drop_fragment("url").alias("src"), F.col("depth").alias("src_depth")
    )
    dst = reached.select("crawl_id", F.col("url").alias("dst"), F.col("depth").alias("dst_depth"))
    back = (
        nexts.join(src, ["crawl_id", "src"]).join(dst, ["crawl_id", "dst"])
        .filter(F.col("dst_depth") <= F.col("src_depth"))
        .select("crawl_id").distinct().withColumn("cycle", F.lit(True))
    )
    lengths = reached.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("chain_length"))
    return reached.join(back, "crawl_id", "left").join(lengths, "crawl_id").select(
        "crawl_id", "url", (F.col("depth") + 1).cast("int").alias("position"),
        F.coalesce("cycle", F.lit(False)).alias("cycle"), "chain_length",
    )


def detail_links(spark: SparkSession, root: str, shops=SHOPS) -> DataFrame:
    """Distinct canonical detail links per crawl found on reachable, captured listing pages."""
    pages = _reachable(spark, root, shops).filter("captured").select("crawl_id", C.drop_fragment("url").alias("src"))
    edges = _detail_edges(spark, root, shops).join(pages, ["crawl_id", "src"], "left_semi")
    return edges.select("site", "crawl_id", F.col("canonical").alias("url")).distinct()


def detail_captures(spark: SparkSession, root: str, shops=SHOPS) -> DataFrame:
    return S.scan_captures(spark, root, shops, "detail")


def _detail_attempts(spark: SparkSession, root: str, shops=SHOPS) -> DataFrame:
    """Per (crawl, url): distinct detail captures and whether any succeeded.

    Only the capture key and a success flag leave the scan; page bodies are
    never shuffled.
    """
    ok = (F.col("status") == 200) & F.col("body").isNotNull()
    keys = detail_captures(spark, root, shops).select("crawl_id", "url", "fetched_at", ok.alias("ok")).distinct()
    return keys.groupBy("crawl_id", "url").agg(F.count(F.lit(1)).alias("captures"), F.bool_or("ok").alias("ok"))


def followed_details(spark: SparkSession, root: str, shops=SHOPS) -> DataFrame:
    """Detail links of reachable pages with their latest successful capture and the crawl's search."""
    links = detail_links(spark, root, shops)
    ok = detail_captures(spark, root, shops).filter((F.col("status") == 200) & F.col("body").isNotNull())
    latest = ok.groupBy("crawl_id", "url").agg(F.max("fetched_at").alias("fetched_at"))
    runs = S.crawl_runs(spark, root).select("crawl_id", "search")
    return links.join(latest, ["crawl_id", "url"]).join(runs, "crawl_id", "left").select(
        "crawl_id", "url", "search", "fetched_at"
    )


def missing_detail_pages(spark: SparkSession, root: str) -> DataFrame:
    """Reached detail links without a successful capture: never fetched or failed."""
    links = detail_links(spark, root)
    caps = _detail_attempts(spark, root).withColumnRenamed("captures", "attempts")
    joined = links.join(caps, ["crawl_id", "url"], "left").filter(~F.coalesce("ok", F.lit(False)))
    return joined.select(
        "crawl_id", "url",
        F.when(F.col("attempts").isNull(), "never_fetched").otherwise("failed").alias("reason"),
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
    )


def orphan_detail_pages(spark: SparkSession, root: str) -> DataFrame:
    """Captured detail pages that no reachable listing of their crawl links to."""
    links = detail_links(spark, root)
    caps = _detail_attempts(spark, root)
    return caps.join(links.select("crawl_id", "url"), ["crawl_id", "url"], "left_anti").select(
        "crawl_id", "url", "captures", "ok"
    )


def distinct_links_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct allowed detail links per shop and UTC day, with exact edge counts."""
    edges = _edges(spark, root).filter((F.col("kind") == "detail") & F.col("allowed"))
    return edges.groupBy("site", C.utc_date("fetched_at").alias("day")).agg(
        F.approx_count_distinct(C.drop_fragment("dst"), 0.01).alias("est_links"),
        F.count(F.lit(1)).alias("edges"),
    )
