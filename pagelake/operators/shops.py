"""Page extractors of the shop crawls: listing links, book pages, product pages.

Listing pages give at most one ``next`` edge and all ``detail`` edges, each
resolved against the page URL by standard URL rules (fragment kept) with
the resolved host beside it for the allowed-domain check.  Detail pages give
one record each with raw strings; prices, photo URLs and attribute maps are
finished in columns.
"""

from __future__ import annotations

from urllib.parse import urljoin, urlsplit

from pagelake.functions import dom

LINK_FIELDS = "kind string, idx int, dst string, host string"
BOOK_FIELDS = "title string, authors array<string>, price string, discount_price string, rate string"
PRODUCT_FIELDS = (
    "h1_texts array<string>, photo_srcs array<string>, price_text string, "
    "attributes array<struct<term:string,value:string>>"
)

BOOKS_A_NEXT_TEXT = "Далее"
BOOKS_A_AUTHOR_KEY = "Автор:"


def resolve(base: str, href):
    if href is None:
        return None, None
    try:
        dst = urljoin(base or "", href)
        host = urlsplit(dst).hostname
    except ValueError:
        return href, None
    return dst, host


def _books_a_next(root):
    return dom.find_first(root, lambda e: e.tag == "a" and BOOKS_A_NEXT_TEXT in dom.text_nodes(e))


def _books_a_details(root):
    return [a.get("href") for a in dom.find_all(root, dom.is_tag("a", dom.has_class_token("book__image-link")))]


def _books_b_next(root):
    return dom.find_first(root, dom.is_tag("a", dom.has_class_containing("pagination-next__text")))


def _books_b_details(root):
    return [a.get("href") for a in dom.find_all(root, dom.is_tag("a", dom.has_class_token("cover")))]


def _diy_next(root):
    wrappers = dom.find_all(root, dom.is_tag("div", dom.has_class_exact("next-paginator-button-wrapper")))
    return next((a for w in wrappers if (a := dom.find_first(w, dom.is_tag("a"))) is not None), None)


def _diy_details(root):
    return [e.get("data-product-url") for e in dom.find_all(root, dom.is_tag("product-card"))]


LISTING_RULES = {
    "books_a": (_books_a_next, _books_a_details),
    "books_b": (_books_b_next, _books_b_details),
    "diyshop": (_diy_next, _diy_details),
}


def listing_links(site: str):
    """Extractor of (kind, idx, dst, host) edges of one shop's listing page."""
    find_next, find_details = LISTING_RULES[site]

    def run(body: str, url: str) -> list[tuple]:
        root = dom.parse(body)
        rows = []
        nxt = find_next(root)
        if nxt is not None and nxt.get("href") is not None:
            rows.append(("next", 0) + resolve(url, nxt.get("href")))
        for i, href in enumerate(find_details(root)):
            if href is not None:
                rows.append(("detail", i) + resolve(url, href))
            else:
                rows.append(("detail", i, None, None))
        return rows

    return run


def any_listing_links(body: str, url: str, site: str) -> list[tuple]:
    """Edges of a listing page of any shop, chosen by the page's site."""
    return listing_links(site)(body, url) if site in LISTING_RULES else []


def _own_text_of_first(root, class_value):
    e = dom.find_first(root, dom.has_class_exact(class_value))
    return dom.own_text(e) if e is not None else None


def book_a(body: str, url: str) -> list[tuple]:
    root = dom.parse(body)
    price_box = dom.find_first(root, dom.has_class_exact("item-actions__price"))
    bold = dom.find_first(price_box, dom.is_tag("b")) if price_box is not None else None
    authors = []
    for key in dom.find_all(root, dom.is_tag("span", dom.has_class_exact("item-tab__chars-key"))):
        if dom.full_text(key) == BOOKS_A_AUTHOR_KEY and key.parent is not None:
            authors.extend(dom.full_text(a) for a in dom.find_all(key.parent, dom.is_tag("a")))
    return [(
        _own_text_of_first(root, "item-detail__title"),
        authors,
        _own_text_of_first(root, "item-actions__price-old"),
        dom.own_text(bold) if bold is not None else None,
        _own_text_of_first(root, "rating__rate-value"),
    )]


def _by_id(root, value):
    return dom.find_first(root, lambda e: e.get("id") == value)


def book_b(body: str, url: str) -> list[tuple]:
    root = dom.parse(body)
    info = _by_id(root, "product-info")
    authors = []
    for div in dom.find_all(root, dom.is_tag("div", dom.has_class_token("authors"))):
        siblings = div.parent.elements() if div.parent is not None else []
        if siblings and siblings[0] is div:
            authors.extend(dom.full_text(a) for a in div.elements() if a.tag == "a")
    rate = _by_id(root, "rate")
    return [(
        info.get("data-name") if info is not None else None,
        authors,
        _own_text_of_first(root, "buying-priceold-val-number"),
        _own_text_of_first(root, "buying-pricenew-val-number"),
        dom.own_text(rate) if rate is not None else None,
    )]


def product(body: str, url: str) -> list[tuple]:
    root = dom.parse(body)
    h1_texts = [t for h1 in dom.find_all(root, dom.is_tag("h1")) for t in dom.text_nodes(h1)]
    photos = []
    for carousel in dom.find_all(root, dom.is_tag("uc-pdp-media-carousel")):
        photos.extend(
            img.get("src") for img in carousel.elements() if img.tag == "img" and img.get("slot") == "thumbs"
        )
    price_text = None
    for view in dom.find_all(root, lambda e: e.tag == "uc-pdp-price-view" and e.get("slot") == "primary-price"):
        meta = next((m for m in view.elements() if m.tag == "meta" and m.get("itemprop") == "price"), None)
        if meta is not None:
            price_text = meta.get("content")
            break
    attributes = []
    for dl in dom.find_all(root, dom.is_tag("dl", dom.has_class_exact("def-list"))):
        for group in dl.elements():
            if group.tag != "div" or group.get("class") != "def-list__group":
                continue
            dt = next((c for c in group.elements() if c.tag == "dt" and c.get("class") == "def-list__term"), None)
            dd = next((c for c in group.elements() if c.tag == "dd" and c.get("class") == "def-list__definition"), None)
            term = dom.own_text(dt) if dt is not None else None
            value = dom.own_text(dd) if dd is not None else None
            if term is not None and value is not None:
                attributes.append({"term": term, "value": value})
    return [(h1_texts, photos, price_text, attributes)]
