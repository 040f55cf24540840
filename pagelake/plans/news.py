"""News jobs: three front pages and their articles to one news table.

Headlines of the sectioned site gain date and source from their article
pages through a left join (a missing article keeps the headline); the
top-stories site gets absolute links and source names from its links; rubric
stories split their byline into agency and a time stamped with the capture
date.  The three feeds are unioned by column name into the stored news table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake import session
from pagelake.functions import columns as C
from pagelake.operators import news as N
from pagelake.operators.dedup import latest_extracted
from pagelake.operators.extract import extract
from pagelake.sinks.tables import StoredTable
from pagelake.sources import tables as S
from pagelake.sources.constants import site_constants

SECTIONED, TOP, RUBRIC = "mailnews", "topnews", "rubricnews"
DEFAULT_SECTION = "politics"

NEWS_COLUMNS = ["feed", "crawl_id", "fetched_at", "pos", "link", "title", "date", "source"]


def front_pages(spark: SparkSession, root: str, site: str) -> DataFrame:
    """Front-page captures a browser would render: status below 400 with a body."""
    pages = S.scan_captures(spark, root, site, "listing")
    return pages.filter((F.col("status") < 400) & F.col("body").isNotNull())


def _section_anchors(spark: SparkSession, root: str, section: str | None) -> DataFrame:
    pages = front_pages(spark, root, SECTIONED)
    rows = extract(pages, N.section_headlines(section), N.SECTION_FIELDS,
                   ["crawl_id", "seq", "fetched_at", "url"])
    return rows.dropDuplicates(["crawl_id", "fetched_at", "url", "pos"]).withColumn(
        "pos", F.col("pos").cast("int")
    )


def news_section_links(spark: SparkSession, root: str, section: str = DEFAULT_SECTION) -> DataFrame:
    """Headline links and titles of one section on every captured front page."""
    rows = _section_anchors(spark, root, section).filter("has_title")
    return rows.select("crawl_id", "seq", "fetched_at", "pos", "link", "title")


def news_title_rejects(spark: SparkSession, root: str, section: str = DEFAULT_SECTION) -> DataFrame:
    """Section headlines without title text, kept aside instead of failing the run."""
    rows = _section_anchors(spark, root, section).filter(~F.col("has_title"))
    return rows.select("crawl_id", "seq", "fetched_at", "pos", "link", F.lit("no_title").alias("reason"))


def news_rejects_all_sites(spark: SparkSession, root: str, section: str = DEFAULT_SECTION) -> DataFrame:
    """Headlines and stories of all three sites that lack an anchor, a title or a byline, with the first reason that applies."""
    headlines = _section_anchors(spark, root, section).filter("not has_title").withColumn("reason", F.lit("no_title"))
    top = _top_rows(spark, root).filter("title is null").withColumns({"link": F.col("href"), "reason": F.lit("no_title")})
    stories = _rubric_rows(spark, root, section).filter("not kept").withColumns(
        {"link": F.col("href"), "reason": F.when(F.col("has_anchor"), "no_byline").otherwise("no_anchor")}
    )
    sites = {SECTIONED: headlines, TOP: top, RUBRIC: stories}
    columns = ["crawl_id", "url", "fetched_at", "pos", "link", "reason"]
    found = [rows.select(F.lit(site).alias("site"), *columns) for site, rows in sites.items()]
    return found[0].unionByName(found[1]).unionByName(found[2])


def article_meta(spark: SparkSession, root: str) -> DataFrame:
    """Publication datetime and source of each article URL, from its latest good capture."""
    return latest_extracted(S.scan_captures(spark, root, SECTIONED, "detail"), N.article_meta, N.ARTICLE_FIELDS)


def article_links(spark: SparkSession, root: str, section: str = DEFAULT_SECTION) -> DataFrame:
    """Section headlines with the address of their article in ``_article``."""
    return news_section_links(spark, root, section).withColumn("_article", _article_address(spark, root))


def _article_address(spark: SparkSession, root: str) -> Column:
    """A headline's ``link`` as an absolute address."""
    base = site_constants(spark, root)[SECTIONED]["base_url"]
    return F.when(F.col("link").startswith("//"), F.concat(F.lit("https:"), F.col("link"))).otherwise(C.prefix_relative("link", F.lit(base)))


def news_enriched(spark: SparkSession, root: str, section: str = DEFAULT_SECTION) -> DataFrame:
    """Each section headline with its article's date and source (NULL when no article)."""
    meta = article_meta(spark, root).withColumnRenamed("url", "_article")
    return article_links(spark, root, section).join(meta, "_article", "left").select(
        "crawl_id", "seq", "fetched_at", "pos", "link", "title", "date", "source"
    )


def _top_rows(spark: SparkSession, root: str) -> DataFrame:
    rows = extract(front_pages(spark, root, TOP), N.top_stories, N.TOP_FIELDS,
                   ["crawl_id", "fetched_at", "url"])
    return rows.dropDuplicates(["crawl_id", "fetched_at", "url", "pos"]).withColumn(
        "pos", F.col("pos").cast("int")
    )


def top_stories(spark: SparkSession, root: str) -> DataFrame:
    """Top stories with absolute link, title (whitespace made spaces), time and source."""
    site = site_constants(spark, root)[TOP]
    rows = _top_rows(spark, root)
    return rows.select(
        "crawl_id", "fetched_at", "pos",
        C.prefix_relative("href", F.lit(site["base_url"])).alias("link"),
        C.normalize_spaces("title").alias("title"),
        "date",
        C.source_from_link("href", F.lit(site["source_name"])).alias("source"),
    )


def news_link_sources(spark: SparkSession, root: str) -> DataFrame:
    """Absolute link and source name of every distinct top-story href."""
    site = site_constants(spark, root)[TOP]
    hrefs = _top_rows(spark, root).select("href").filter(F.col("href").isNotNull()).distinct()
    return hrefs.select(
        "href",
        C.prefix_relative("href", F.lit(site["base_url"])).alias("link"),
        C.source_from_link("href", F.lit(site["source_name"])).alias("source"),
    )


def _rubric_rows(spark: SparkSession, root: str, section: str | None) -> DataFrame:
    rows = extract(front_pages(spark, root, RUBRIC), N.rubric_items(section), N.RUBRIC_FIELDS,
                   ["crawl_id", "fetched_at", "url"])
    return rows.dropDuplicates(["crawl_id", "fetched_at", "url", "pos"]).withColumn(
        "pos", F.col("pos").cast("int")
    )


def rubric_stories(spark: SparkSession, root: str, section: str = DEFAULT_SECTION) -> DataFrame:
    """Stories of one rubric with link, title, agency and stamped time."""
    base = site_constants(spark, root)[RUBRIC]["base_url"]
    rows = _rubric_rows(spark, root, section).filter("kept")
    parts = C.split_byline("byline", "fetched_at")
    return rows.select(
        "crawl_id", "fetched_at", "pos",
        F.concat(F.lit(base), F.col("href")).alias("link"),
        "title",
        parts["source"].alias("source"),
        parts["stamp"].alias("date"),
    )


def byline_parts(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct (byline, capture date) of rubric stories split into agency and stamp."""
    rows = _rubric_rows(spark, root, None).filter("kept")
    pairs = rows.select("byline", C.utc_date("fetched_at").alias("capture_date")).distinct()
    parts = C.split_byline("byline", F.col("capture_date").cast("timestamp"))
    stamp = F.when(
        parts["stamp"].isNotNull(),
        F.concat(F.date_format("capture_date", "yyyy-MMM-dd"), F.lit(" "),
                 F.regexp_extract("byline", C.BYLINE_PATTERN, 2)),
    )
    return pairs.select("byline", "capture_date", parts["source"].alias("source"), stamp.alias("stamp"))


def news_rows(spark: SparkSession, root: str, section: str = DEFAULT_SECTION) -> DataFrame:
    feeds = [
        news_enriched(spark, root, section).drop("seq").withColumn("feed", F.lit(SECTIONED)),
        top_stories(spark, root).withColumn("feed", F.lit(TOP)),
        rubric_stories(spark, root, section).withColumn("feed", F.lit(RUBRIC)),
    ]
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.select(*NEWS_COLUMNS)


def news_load(spark: SparkSession, root: str, section: str = DEFAULT_SECTION, store: str | None = None) -> DataFrame:
    """Replace the stored news table with all three feeds; headlines without title go to rejects."""
    folder = store or session.new_output_dir(spark, "news")
    table = StoredTable(spark, folder)
    table.replace(news_rows(spark, root, section))
    StoredTable(spark, folder + "-rejects").replace(news_title_rejects(spark, root, section))
    return table.read()


def headline_history(spark: SparkSession, root: str) -> DataFrame:
    """Per headline link over all sections: first and last sighting, sightings and titles."""
    rows = _section_anchors(spark, root, None).filter("has_title")
    first_key = F.struct("fetched_at", "pos")
    last_key = F.struct("fetched_at", (-F.col("pos")).alias("p"))
    return rows.groupBy("link").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count_distinct("crawl_id", "fetched_at").alias("sightings"),
        F.count_distinct("title").alias("titles"),
        F.min_by("title", first_key).alias("first_title"),
        F.max_by("title", last_key).alias("last_title"),
    )


# How each feed writes its dates; the zone is added to those without one.
DATE_FORMS = {SECTIONED: "yyyy-MM-dd'T'HH:mm:ssXXX", TOP: "H:mm, d MMMM yyyy VV", RUBRIC: "yyyy-MMM-d H:mm VV"}


def published_at(feed: str, timezone: str) -> Column:
    """The column ``date`` of a feed as a moment; NULL if it can't be read."""
    text = F.col("date") if feed == SECTIONED else F.concat("date", F.lit(f" {timezone}"))
    return F.try_to_timestamp(text, F.lit(DATE_FORMS[feed]))


def news_timeline(spark: SparkSession, root: str, section: str = DEFAULT_SECTION, timezone: str = "UTC") -> DataFrame:
    """One row per story of the three news sites, with the moment of its publication.

    The earliest readable date counts; title and source are those of the latest sighting.  Dates
    without an offset are read in ``timezone``.
    """
    moment = F.coalesce(*(F.when(F.col("feed") == feed, published_at(feed, timezone)) for feed in DATE_FORMS))
    link = F.when(F.col("feed") == SECTIONED, _article_address(spark, root)).otherwise(F.col("link"))
    stories = news_rows(spark, root, section).filter("link != ''").withColumns({"link": link, "_published": moment})
    latest = F.max_by(F.struct("title", "source"), F.struct("fetched_at", "crawl_id", -F.col("pos"))).alias("_latest")
    return stories.groupBy("feed", "link").agg(
        F.min("_published").alias("published_at"), latest,
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
        F.count_distinct("crawl_id", "fetched_at").alias("sightings"),
    ).select("feed", "link", "published_at", "_latest.*", "first_seen", "last_seen", "sightings")
