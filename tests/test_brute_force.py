"""Whole jobs against brute-force Python over the same small tables.

The brute force walks each crawl's pages in order as a crawler would, with
the page extractors of the library but none of its Spark plan, and parses
salaries with Python's own regular expressions.
"""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
import pytest

from pagelake.operators import vacancies as V
from pagelake.plans import vacancies

SALARY = re.compile(r"(от|до)?\s*([\d\s]+)(-?)([\d\s]+)\s*([\w$\s.]*)")


def number(text):
    digits = "".join(ch for ch in text if "0" <= ch <= "9")
    return int(digits) if digits else 0


def salary(text):
    if text is None:
        return None, None, None
    m = SALARY.search(text)
    if m is None:
        return None, None, None
    prefix, first, hyphen, second, currency = m.groups()
    lo = hi = None
    if prefix == "от":
        lo = number(first)
    elif prefix == "до":
        hi = number(first)
    elif hyphen == "-":
        lo, hi = number(first), number(second)
    return lo, hi, currency


def brute_vacancy_table(root, max_pages):
    caps = pq.read_table(os.path.join(root, "captures.parquet")).to_pylist()
    sites = {r["site"]: r for r in pq.read_table(os.path.join(root, "sites.parquet")).to_pylist()}
    pages = {}
    seen = set()
    for c in caps:
        if c["site"] not in ("hh", "superjob") or c["kind"] != "listing":
            continue
        key = (c["crawl_id"], c["fetched_at"], c["url"])
        if key in seen:
            continue
        seen.add(key)
        pages.setdefault((c["site"], c["crawl_id"]), {}).setdefault(c["seq"], []).append(c)
    out = []
    for (site, crawl_id), by_seq in pages.items():
        first = 0 if site == "hh" else 1
        seq = first
        while seq < first + max_pages and seq in by_seq:
            good = [c for c in by_seq[seq] if c["status"] == 200 and c["body"] is not None]
            if not good:
                break
            cards = V.BOARD_EXTRACTORS[site](good[0]["body"], good[0]["url"])
            if not cards:
                break
            for pos, (has_anchor, name, href, salary_text, location, _) in enumerate(cards):
                if not has_anchor:
                    continue
                link = sites["superjob"]["base_url"] + href if site == "superjob" else href
                out.append((crawl_id, seq, pos, site, name, link, *salary(salary_text), location))
            seq += 1
    return sorted(out, key=repr)


@pytest.mark.parametrize("max_pages", [1, 10000])
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_vacancy_table_equals_page_walk(spark, data_dir, tables, max_pages):
    root = os.path.join(data_dir, tables)
    got = vacancies.vacancy_table(spark, root, max_pages=max_pages).collect()
    assert sorted((tuple(r) for r in got), key=repr) == brute_vacancy_table(root, max_pages)


def test_unknown_board_fails_before_running(spark, small_tables):
    with pytest.raises(ValueError):
        vacancies.vacancy_table(spark, small_tables, boards="zz")


def _distinct_captures(root, site, kind):
    seen, out = set(), []
    for c in pq.read_table(os.path.join(root, "captures.parquet")).to_pylist():
        key = (c["crawl_id"], c["fetched_at"], c["url"])
        if c["site"] == site and c["kind"] == kind and key not in seen:
            seen.add(key)
            out.append(c)
    return out


def _kept_snapshots(snaps, extract, stops_early=None):
    """Per crawl: (seq, rows) of snapshots up to and including the first adding no new link."""
    crawls = {}
    for c in snaps:
        crawls.setdefault(c["crawl_id"], []).append(c)
    kept = {}
    for crawl_id, caps in crawls.items():
        links = set()
        for c in sorted(caps, key=lambda c: c["seq"]):
            rows = extract(c["body"], c["url"]) if c["body"] is not None else []
            new = {r[0] for r in rows if r[0] is not None} - links
            links |= new
            kept.setdefault(crawl_id, []).append((c, rows))
            if not new or (stops_early is not None and stops_early(rows)):
                break
    return kept


def _canonical(url):
    from urllib.parse import urlsplit

    url = url.split("#", 1)[0]
    base, _, query = url.partition("?")
    parts = urlsplit(base)
    authority = f"{parts.scheme}://{parts.netloc}".lower() if parts.scheme else ""
    rest = base[len(authority):] if authority else base
    out = authority + rest
    return out + "?" + "&".join(sorted(query.split("&"))) if query else out


def _followed_pages(root, shop):
    """Per (crawl, canonical detail link) the latest good detail capture a crawler walk would follow."""
    from collections import deque
    from urllib.parse import urlsplit

    from pagelake.operators import shops

    sites = {r["site"]: r for r in pq.read_table(os.path.join(root, "sites.parquet")).to_pylist()}
    runs = [r for r in pq.read_table(os.path.join(root, "crawl_runs.parquet")).to_pylist()
            if r["site"] == shop and r["start_url"] is not None]
    listings = [c for c in _distinct_captures(root, shop, "listing") if c["status"] == 200 and c["body"] is not None]
    details = [c for c in _distinct_captures(root, shop, "detail") if c["status"] == 200 and c["body"] is not None]
    domain = sites[shop]["domain"]

    def allowed(url):
        host = (urlsplit(url).hostname or "").lower()
        return host == domain or host.endswith("." + domain)

    followed = {}
    for run in runs:
        crawl = run["crawl_id"]
        reached, queue, links = {run["start_url"]}, deque([run["start_url"]]), set()
        while queue:
            page = queue.popleft().split("#", 1)[0]
            for cap in (c for c in listings if c["crawl_id"] == crawl and c["url"] == page):
                for kind, _, dst, _ in shops.any_listing_links(cap["body"], cap["url"], shop):
                    if dst is None or not allowed(dst):
                        continue
                    if kind == "next" and dst not in reached:
                        reached.add(dst)
                        queue.append(dst)
                    elif kind == "detail":
                        links.add(_canonical(dst))
        for link in links:
            caps = [c for c in details if c["crawl_id"] == crawl and c["url"] == link]
            if caps:
                followed[(crawl, link)] = (run, max(caps, key=lambda c: c["fetched_at"]))
    return followed


def test_books_crawl_equals_crawler_walk(spark, data_dir, out_dir):
    from pagelake.plans import books

    root = os.path.join(data_dir, "odd")
    expected = []
    for shop in books.BOOK_SHOPS:
        for (crawl, link), (_, page) in _followed_pages(root, shop).items():
            title, authors, price, discount, rate = books.BOOK_SHOPS[shop](page["body"], link)[0]
            if price is None:
                price, discount = discount, None
            digits = [None if v is None else "".join(ch for ch in v if "0" <= ch <= "9") for v in (price, discount)]
            expected.append((shop, crawl, link, title, tuple(authors), *digits, rate))
    got = books.books_crawl(spark, root, store=out_dir + "/books").collect()
    rows = sorted(((r.shop, r.crawl_id, r.link, r.title, tuple(r.authors), r.price, r.discount_price, r.rate)
                   for r in got), key=repr)
    assert rows == sorted(expected, key=repr)
    assert len(rows) > 0


def _slug(text, lower):
    out = re.sub(r"[^\w]+", "_", text)
    return out.lower() if lower else out


def test_news_load_equals_feed_walk(spark, data_dir, out_dir):
    from datetime import timezone

    from pagelake.operators import news as N
    from pagelake.plans import news

    root = os.path.join(data_dir, "odd")
    sites = {r["site"]: r for r in pq.read_table(os.path.join(root, "sites.parquet")).to_pylist()}

    def fronts(site):
        return [c for c in _distinct_captures(root, site, "listing") if c["status"] < 400 and c["body"] is not None]

    def utc(ts):
        return ts.replace(tzinfo=None) if ts.tzinfo is None else ts.astimezone(timezone.utc).replace(tzinfo=None)

    articles = {}
    for c in _distinct_captures(root, "mailnews", "detail"):
        if c["status"] == 200 and c["body"] is not None:
            best = articles.get(c["url"])
            if best is None or (c["fetched_at"], c["crawl_id"]) > (best["fetched_at"], best["crawl_id"]):
                articles[c["url"]] = c
    meta = {url: N.article_meta(c["body"], url)[0] for url, c in articles.items()}
    expected = []
    base = sites["mailnews"]["base_url"]
    for c in fronts("mailnews"):
        for pos, (_, link, title, ok) in enumerate(N.section_headlines("politics")(c["body"], c["url"])):
            if ok:
                date, source = meta.get(base + link if link.startswith("/") else link, (None, None))
                expected.append(("mailnews", c["crawl_id"], utc(c["fetched_at"]), pos, link, title, date, source))
    top = sites["topnews"]
    for c in fronts("topnews"):
        for pos, (href, title, date) in enumerate(N.top_stories(c["body"], c["url"])):
            if href is not None and href.startswith("/"):
                link, source = top["base_url"] + href, top["source_name"]
            else:
                host = re.match(r"https?://([\w.]+)/", href or "")
                link, source = href, host.group(1) if host else None
            clean = re.sub(r"\s", " ", title) if title is not None else None
            expected.append(("topnews", c["crawl_id"], utc(c["fetched_at"]), pos, link, clean, date, source))
    rubric = sites["rubricnews"]
    for c in fronts("rubricnews"):
        for pos, (href, title, byline, ok, _) in enumerate(N.rubric_items("politics")(c["body"], c["url"])):
            if not ok:
                continue
            m = re.search(r"(.+)\s+(\d+:\d+)", byline)
            source = m.group(1) if m else None
            date = f"{utc(c['fetched_at']).strftime('%Y-%b-%d')} {m.group(2)}" if m else None
            expected.append(("rubricnews", c["crawl_id"], utc(c["fetched_at"]), pos, rubric["base_url"] + href,
                             title, date, source))
    got = news.news_load(spark, root, store=out_dir + "/news").collect()
    rows = [(r.feed, r.crawl_id, utc(r.fetched_at), r.pos, r.link, r.title, r.date, r.source) for r in got]
    assert sorted(rows, key=repr) == sorted(expected, key=repr)


STORE = ["id", "source", "name", "link", "min_compensation", "max_compensation", "compensation_currency", "location"]


def test_vacancy_upsert_and_incremental_load_by_hand(spark, data_dir, out_dir):
    root = os.path.join(data_dir, "odd")
    stored = [tuple(r[c] for c in STORE) for r in pq.read_table(os.path.join(root, "vacancy_store.parquet")).to_pylist()]
    runs = {r["crawl_id"]: r for r in pq.read_table(os.path.join(root, "crawl_runs.parquet")).to_pylist()}

    every = vacancies.vacancy_rows(spark, root, None, 10000).collect()
    latest = {}
    for r in every:
        order = (r.fetched_at, r.crawl_id, r.seq, r.pos)
        if r.id not in latest or order > latest[r.id][0]:
            latest[r.id] = (order, tuple(r[c] for c in STORE))
    expected = [v + (True,) for _, v in latest.values()] + [s + (False,) for s in stored if s[0] not in latest]
    got = vacancies.vacancy_upsert(spark, root, store=out_dir + "/upsert").collect()
    assert sorted((tuple(r) for r in got), key=repr) == sorted(expected, key=repr)

    two = vacancies.vacancy_rows(spark, root, None, 2).collect()
    known = {s[0] for s in stored}
    first = {}
    for r in two:
        order = (0 if r.source == "hh" else 1, runs[r.crawl_id]["started_at"], r.crawl_id, r.seq, r.pos)
        if r.id not in known and (r.id not in first or order < first[r.id][0]):
            first[r.id] = (order, tuple(r[c] for c in STORE))
    expected = [s + (False,) for s in stored] + [v + (True,) for _, v in first.values()]
    got = vacancies.vacancy_incremental_load(spark, root, store=out_dir + "/incremental").collect()
    assert sorted((tuple(r) for r in got), key=repr) == sorted(expected, key=repr)


def _crawl_walk(root, shop):
    """Per crawl: reached urls with depth, visited pages' next edges, and canonical detail links."""
    from collections import deque
    from urllib.parse import urlsplit

    from pagelake.operators import shops

    sites = {r["site"]: r for r in pq.read_table(os.path.join(root, "sites.parquet")).to_pylist()}
    domain = sites[shop]["domain"]
    listings = [c for c in _distinct_captures(root, shop, "listing") if c["status"] == 200 and c["body"] is not None]
    out = {}
    for run in pq.read_table(os.path.join(root, "crawl_runs.parquet")).to_pylist():
        if run["site"] != shop or run["start_url"] is None:
            continue
        crawl = run["crawl_id"]
        depth, queue, links, nexts = {run["start_url"]: 0}, deque([run["start_url"]]), set(), []
        while queue:
            url = queue.popleft()
            for cap in (c for c in listings if c["crawl_id"] == crawl and c["url"] == url.split("#", 1)[0]):
                for kind, _, dst, _ in shops.any_listing_links(cap["body"], cap["url"], shop):
                    host = (urlsplit(dst).hostname or "").lower() if dst else ""
                    if dst is None or not (host == domain or host.endswith("." + domain)):
                        continue
                    if kind == "next":
                        nexts.append((url, dst))
                        if dst not in depth:
                            depth[dst] = depth[url] + 1
                            queue.append(dst)
                    else:
                        links.add(_canonical(dst))
        captured = {c["url"] for c in _distinct_captures(root, shop, "listing")
                    if c["crawl_id"] == crawl and c["status"] == 200}
        out[crawl] = (run, depth, captured, nexts, links)
    return out


def test_link_reports_equal_crawler_walk(spark, data_dir):
    from pagelake.plans import links as L

    root = os.path.join(data_dir, "odd")
    reach, chain, followed, missing, orphan = [], [], [], [], []
    for shop in L.SHOPS:
        details = _distinct_captures(root, shop, "detail")
        for crawl, (run, depth, captured, nexts, links) in _crawl_walk(root, shop).items():
            for url, d in depth.items():
                reach.append((crawl, url, d, url.split("#", 1)[0] in captured))
            cycle = any(depth[dst] <= depth[src] for src, dst in nexts if src.split("#", 1)[0] in captured)
            chain += [(crawl, url, d + 1, cycle, len(depth)) for url, d in depth.items()]
            mine = [c for c in details if c["crawl_id"] == crawl]
            for link in links:
                caps = [c for c in mine if c["url"] == link]
                ok = [c for c in caps if c["status"] == 200 and c["body"] is not None]
                if ok:
                    followed.append((crawl, link, run["search"], max(c["fetched_at"] for c in ok)))
                else:
                    missing.append((crawl, link, "failed" if caps else "never_fetched", len(caps)))
            for url in {c["url"] for c in mine} - links:
                caps = [c for c in mine if c["url"] == url]
                orphan.append((crawl, url, len(caps), any(c["status"] == 200 and c["body"] is not None for c in caps)))

    def rows(df):
        return sorted((tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v for v in r)
                       for r in df.collect()), key=repr)

    def plain(values):
        return sorted((tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v for v in r)
                       for r in values), key=repr)

    assert rows(L.reachable_pages(spark, root)) == plain(reach)
    assert rows(L.listing_chain_depth(spark, root)) == plain(chain)
    assert rows(L.followed_details(spark, root)) == plain(followed)
    assert rows(L.missing_detail_pages(spark, root)) == plain(missing)
    assert rows(L.orphan_detail_pages(spark, root)) == plain(orphan)


def test_headline_history_and_bylines_by_hand(spark, data_dir):
    from datetime import timezone

    from pagelake.operators import news as N
    from pagelake.plans import news

    root = os.path.join(data_dir, "odd")

    def utc(ts):
        return ts.astimezone(timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts

    def fronts(site):
        return [c for c in _distinct_captures(root, site, "listing") if c["status"] < 400 and c["body"] is not None]

    per_link = {}
    for c in fronts("mailnews"):
        for pos, (_, link, title, ok) in enumerate(N.section_headlines(None)(c["body"], c["url"])):
            if ok:
                per_link.setdefault(link, []).append((utc(c["fetched_at"]), pos, c["crawl_id"], title))
    expected = []
    for link, seen in per_link.items():
        first = min(seen, key=lambda s: (s[0], s[1]))
        last_at = max(s[0] for s in seen)
        last = min((s for s in seen if s[0] == last_at), key=lambda s: s[1])
        expected.append((link, first[0], last_at, len({(s[2], s[0]) for s in seen}), len({s[3] for s in seen}),
                         first[3], last[3]))
    got = [(r.link, utc(r.first_seen), utc(r.last_seen), r.sightings, r.titles, r.first_title, r.last_title)
           for r in news.headline_history(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)

    pairs = set()
    for c in fronts("rubricnews"):
        for _, _, byline, ok, _ in N.rubric_items(None)(c["body"], c["url"]):
            if ok:
                pairs.add((byline, utc(c["fetched_at"]).date()))
    expected = []
    for byline, day in pairs:
        m = re.search(r"(.+)\s+(\d+:\d+)", byline)
        expected.append((byline, day, m.group(1) if m else None, f"{day.strftime('%Y-%b-%d')} {m.group(2)}" if m else None))
    got = [tuple(r) for r in news.byline_parts(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_canonical_links_by_hand(spark, data_dir):
    from urllib.parse import urlsplit

    from pagelake.operators import shops
    from pagelake.plans import links as L

    root = os.path.join(data_dir, "odd")
    sites = {r["site"]: r for r in pq.read_table(os.path.join(root, "sites.parquet")).to_pylist()}
    groups = {}
    for shop in L.SHOPS:
        domain = sites[shop]["domain"]
        for c in _distinct_captures(root, shop, "listing"):
            if c["status"] != 200 or c["body"] is None:
                continue
            for kind, pos, dst, _ in shops.any_listing_links(c["body"], c["url"], shop):
                host = (urlsplit(dst).hostname or "").lower() if dst else ""
                if kind != "detail" or not (host == domain or host.endswith("." + domain)):
                    continue
                key = (c["crawl_id"], _canonical(dst))
                first, n = groups.get(key, (None, 0))
                here = ((c["seq"], pos), (c["url"], pos))
                groups[key] = (min(first, here) if first else here, n + 1)
    expected = [(crawl, url, first[1][0], first[1][1], n) for (crawl, url), (first, n) in groups.items()]
    got = [tuple(r) for r in L.canonical_links(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_distinct_links_estimate_within_bounds(spark, data_dir):
    from pyspark.sql import functions as F

    from pagelake.plans import links as L

    root = os.path.join(data_dir, "sf0.01")
    edges = L.listing_links(spark, root).filter((F.col("kind") == "detail") & F.col("allowed"))
    stamped = edges.join(L._edges(spark, root).select("crawl_id", "src", "kind", "pos", "fetched_at"),
                         ["crawl_id", "src", "kind", "pos"])
    exact = {(r.site, r.day): (r.n, r.edges) for r in stamped.groupBy("site", F.to_date("fetched_at").alias("day")).agg(
        F.count_distinct(F.regexp_replace("dst", "#.*$", "")).alias("n"), F.count(F.lit(1)).alias("edges")).collect()}
    got = {(r.site, r.day): (r.est_links, r.edges) for r in L.distinct_links_approx(spark, root).collect()}
    assert set(got) == set(exact)
    for key, (n, edges_count) in exact.items():
        assert got[key][1] == edges_count
        assert abs(got[key][0] - n) <= 0.05 * n
