"""Page extractors of the three news sites.

* sectioned front page: headline anchors of one section block;
* article page: publication datetime and source name;
* top-stories front page: anchors with a time child inside the top block;
* rubric page: story items of rubric blocks with their byline.

Each returns raw strings; links, sources and dates are finished in columns.
"""

from __future__ import annotations

import re

from pagelake.functions import dom

SECTION_HREF = re.compile(r"/section/([^/]+)/")

SECTION_FIELDS = "section string, link string, title string, has_title boolean"
ARTICLE_FIELDS = "date string, source string"
TOP_FIELDS = "href string, title string, date string"
RUBRIC_FIELDS = "href string, title string, byline string, kept boolean, has_anchor boolean"

LEAD_CLASS = "newsitem__title link-holder"
REST_CLASS = "link link_flex"
ARTICLE_CLASS = "article js-article js-module"


def _section_names(root) -> list[str]:
    names = []
    for a in dom.find_all(root, dom.is_tag("a", dom.has_class_exact("hdr__text"))):
        for name in SECTION_HREF.findall(a.get("href") or ""):
            if name not in names:
                names.append(name)
    return names


def section_headlines(section: str | None):
    """Extractor of headline anchors of ``section`` (every linked section when None).

    Anchors are numbered per section: lead anchors first, then the rest.
    """

    def run(body: str, url: str) -> list[tuple]:
        root = dom.parse(body)
        headers = dom.find_all(root, dom.is_tag("a", dom.has_class_exact("hdr__text")))
        rows = []
        for name in ([section] if section is not None else _section_names(root)):
            needle = f"/{name}/"
            header = next((a for a in headers if needle in (a.get("href") or "")), None)
            if header is None:
                continue
            up = list(dom.ancestors(header))
            if len(up) < 3:
                continue
            block = up[2]
            anchors = dom.find_all(block, dom.is_tag("a", dom.has_class_exact(LEAD_CLASS)))
            anchors += dom.find_all(block, dom.is_tag("a", dom.has_class_exact(REST_CLASS)))
            for a in anchors:
                span = next((c for c in a.elements() if c.tag == "span"), None)
                title = dom.own_text(span) if span is not None else None
                rows.append((name, a.get("href"), title, title is not None))
        return rows

    return run


def article_meta(body: str, url: str) -> list[tuple]:
    root = dom.parse(body)
    box = dom.find_first(root, dom.is_tag("div", dom.has_class_exact(ARTICLE_CLASS)))
    if box is None:
        return [(None, None)]
    dated = dom.find_first(box, lambda e: e.tag == "span" and "datetime" in e.attrs)
    source = None
    for e in dom.iter_elements(box):
        if e.tag == "span" and e.parent is not None and e.parent.tag == "a":
            text = dom.own_text(e)
            if text is not None:
                source = text
                break
    return [(dated.get("datetime") if dated is not None else None, source)]


def _has_ancestor_chain(node, preds) -> bool:
    """True when ancestors of ``node`` match ``preds`` in order, innermost first."""
    current = node.parent
    for pred in preds:
        while current is not None and current.tag != "#document" and not pred(current):
            current = current.parent
        if current is None or current.tag == "#document":
            return False
        current = current.parent
    return True


def top_stories(body: str, url: str) -> list[tuple]:
    root = dom.parse(body)
    chain = [
        dom.is_tag("div", dom.has_class_containing("item")),
        dom.is_tag("div", dom.has_class_containing("span4")),
        dom.is_tag("section", dom.has_class_containing("js-top-seven")),
    ]
    rows = []
    for a in dom.find_all(root, dom.is_tag("a")):
        time_el = next((c for c in a.elements() if c.tag == "time"), None)
        if time_el is None or not _has_ancestor_chain(a, chain):
            continue
        rows.append((a.get("href"), dom.own_text(a), time_el.get("datetime")))
    return rows


def rubric_items(section: str | None):
    """Extractor of story items in rubric blocks of ``section`` (any rubric when None)."""
    needle = "/" + section if section is not None else ""

    def qualifies(div) -> bool:
        if div.tag != "div" or "stories-set" not in (div.get("class") or ""):
            return False
        return any(
            e.tag == "a" and "rubric-label" in (e.get("class") or "") and needle in (e.get("href") or "")
            for e in dom.iter_elements(div)
        )

    def run(body: str, url: str) -> list[tuple]:
        root = dom.parse(body)
        items, seen = [], set()
        for div in dom.find_all(root, qualifies):
            for item in dom.find_all(div, dom.has_class_exact("stories-set__item")):
                if id(item) not in seen:
                    seen.add(id(item))
                    items.append(item)
        order = {id(e): i for i, e in enumerate(dom.iter_elements(root))}
        items.sort(key=lambda e: order[id(e)])
        rows = []
        for item in items:
            titles = dom.find_all(item, dom.has_class_exact("story__title"))
            anchor = next((a for t in titles if (a := dom.find_first(t, dom.is_tag("a"))) is not None), None)
            dates = dom.find_all(item, dom.has_class_exact("story__date"))
            byline = next((text for d in dates if (text := dom.own_text(d)) is not None), None)
            kept = anchor is not None and byline is not None
            rows.append((
                anchor.get("href") if anchor is not None else None,
                dom.text_before_first_child(anchor) if anchor is not None else None,
                byline,
                kept,
                anchor is not None,
            ))
        return rows

    return run
