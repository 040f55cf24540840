"""Vacancy cards of the two job boards, and their cleaning into typed rows.

Extraction returns raw strings per card (name, href, salary text, location,
whether the card has its anchor); typing and cleaning are native columns:
salary bounds by the boards' pattern, id from the link, superjob ids moved
into their own range and superjob links made absolute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelake.functions import columns as C
from pagelake.functions import dom
from pagelake.operators.extract import extract

CARD_FIELDS = (
    "has_anchor boolean, name string, href string, salary_text string, "
    "location string, card_text string"
)

HH_CARD_CLASS = "vacancy-serp-item"
HH_NAME_CLASS = "resume-search-item__name"
HH_SALARY_QA = "vacancy-serp__vacancy-compensation"
HH_ADDRESS_QA = "vacancy-serp__vacancy-address"

SUPERJOB_CARD_CLASS = "f-test-vacancy-item"
SUPERJOB_SALARY_CLASS = "f-test-text-company-item-salary"
SUPERJOB_LOCATION_CLASS = "f-test-text-company-item-location"


def _qa(value):
    return lambda e: e.attrs.get("data-qa") == value


def hh_cards(body: str, url: str) -> list[tuple]:
    root = dom.parse(body)
    rows = []
    for card in dom.find_all(root, dom.is_tag("div", dom.has_class_token(HH_CARD_CLASS))):
        name_span = dom.find_first(card, dom.is_tag("span", dom.has_class_token(HH_NAME_CLASS)))
        anchor = dom.find_first(name_span, dom.is_tag("a")) if name_span is not None else None
        salary = dom.find_first(card, dom.is_tag("span", _qa(HH_SALARY_QA)))
        address = dom.find_first(card, dom.is_tag("span", _qa(HH_ADDRESS_QA)))
        rows.append((
            anchor is not None,
            dom.full_text(anchor) if anchor is not None else None,
            anchor.get("href") if anchor is not None else None,
            dom.full_text(salary) if salary is not None else None,
            dom.full_text(address) if address is not None else None,
            dom.full_text(card),
        ))
    return rows


def superjob_cards(body: str, url: str) -> list[tuple]:
    root = dom.parse(body)
    rows = []
    for card in dom.find_all(root, dom.is_tag("div", dom.has_class_token(SUPERJOB_CARD_CLASS))):
        anchor = dom.find_first(card, dom.is_tag("a"))
        salary_box = dom.find_first(card, dom.is_tag("span", dom.has_class_token(SUPERJOB_SALARY_CLASS)))
        salary = dom.find_first(salary_box, dom.is_tag("span")) if salary_box is not None else None
        location_box = dom.find_first(
            card, dom.is_tag("span", dom.has_class_token(SUPERJOB_LOCATION_CLASS))
        )
        location = None
        if location_box is not None:
            spans = dom.find_all(location_box, dom.is_tag("span"))
            if len(spans) >= 3:
                location = dom.full_text(spans[2])
        rows.append((
            anchor is not None,
            dom.full_text(anchor) if anchor is not None else None,
            anchor.get("href") if anchor is not None else None,
            dom.full_text(salary) if salary is not None else None,
            location,
            dom.full_text(card),
        ))
    return rows


BOARD_EXTRACTORS = {"hh": hh_cards, "superjob": superjob_cards}

# Page numbering of each board: the first page's seq.
FIRST_PAGE = {"hh": 0, "superjob": 1}


def board_cards(body: str, url: str, site: str) -> list[tuple]:
    """Cards of a listing page of either board, by the page's site."""
    fn = BOARD_EXTRACTORS.get(site)
    return fn(body, url) if fn is not None else []


def extract_cards(pages: DataFrame) -> DataFrame:
    """All cards (with or without anchor) of the boards' listing pages.

    Keys kept: crawl_id, seq, fetched_at, url, site; ``pos`` is the card's
    position among all cards of the page.
    """
    return extract(
        pages, board_cards, CARD_FIELDS,
        ["site", "crawl_id", "seq", "fetched_at", "url"], extra=["site"],
    )


def clean_cards(cards: DataFrame, superjob_base) -> DataFrame:
    """Typed vacancy columns from raw card strings of either board.

    ``superjob_base`` is a Column holding the superjob site's base URL.
    """
    link = F.when(F.col("site") == "superjob", F.concat(superjob_base, F.col("href"))).otherwise(
        F.col("href")
    )
    salary = C.parse_salary("salary_text")
    return (
        cards.withColumn("link", link)
        .withColumn("_salary", salary)
        .select(
            "*",
            C.namespace_id(C.id_from_link("link"), "site").alias("id"),
            F.col("_salary.min_compensation").alias("min_compensation"),
            F.col("_salary.max_compensation").alias("max_compensation"),
            F.col("_salary.compensation_currency").alias("compensation_currency"),
        )
        .drop("_salary")
    )
