"""Vacancy jobs: job-board listing pages to a typed vacancy table and store.

Flow: scan listing captures of the chosen boards (page cap pushed to the
scan) -> extract cards per page -> stop each crawl at its first bad page ->
clean salary, id and link -> union both boards.  Loads then replace, append
to or merge into a stored vacancy table, and a salary search filters it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pagelake import session
from pagelake.functions.columns import SUPERJOB_ID_OFFSET
from pagelake.operators import paging
from pagelake.operators import vacancies as V
from pagelake.operators.dedup import drop_copies, first_by
from pagelake.operators.runs import value_runs, with_previous
from pagelake.plans.shared import cached, materialize, shared
from pagelake.sinks.tables import StoredTable
from pagelake.sources import tables as S
from pagelake.sources.constants import site_constants

BOARDS = ("hh", "superjob")

# Rank of each board in the order of sighting: hh before superjob.
BOARD_RANK = {"hh": 0, "superjob": 1}

STORE_COLUMNS = [
    "id", "source", "name", "link", "min_compensation", "max_compensation",
    "compensation_currency", "location",
]

TABLE_COLUMNS = [
    "crawl_id", "seq", "pos", "source", "name", "link", "min_compensation",
    "max_compensation", "compensation_currency", "location",
]


def choose_boards(boards=None) -> tuple[str, ...]:
    """Boards named by their first two characters (hh, su); none means both.

    Raises ValueError for anything else, before any job starts.
    """
    if boards is None:
        return BOARDS
    names = [boards] if isinstance(boards, str) else list(boards)
    chosen = []
    for name in names:
        key = (name or "")[:2]
        if key == "hh":
            chosen.append("hh")
        elif key == "su":
            chosen.append("superjob")
        else:
            raise ValueError(f"unknown board {name!r}: expected hh or superjob")
    return tuple(b for b in BOARDS if b in chosen)


def _first_page(site_col="site"):
    return F.when(F.col(site_col) == "hh", F.lit(V.FIRST_PAGE["hh"])).otherwise(
        F.lit(V.FIRST_PAGE["superjob"])
    )


def _page_cap(boards, max_pages: int):
    """True for pages within the first ``max_pages`` of their board's numbering."""
    cap = F.lit(False)
    for b in boards:
        cap = cap | ((F.col("site") == b) & (F.col("seq") < V.FIRST_PAGE[b] + max_pages))
    return cap


def listing_pages(spark: SparkSession, root: str, boards, max_pages: int | None = None) -> DataFrame:
    pages = S.scan_captures(spark, root, boards, "listing")
    return pages if max_pages is None else pages.filter(_page_cap(boards, max_pages))


def all_cards(
    spark: SparkSession, root: str, boards=BOARDS, pages: DataFrame | None = None, max_pages: int | None = None
) -> DataFrame:
    """Raw cards of successful listing pages of the boards, copies removed.

    Pages of both boards are parsed in one pass (one Python evaluation per
    page, dispatching on the site).  Without explicit ``pages`` the cards of
    the listing table (under the page cap) are checkpointed once per session,
    so jobs that use them in several branches never parse a page twice.
    """
    boards = tuple(boards)
    if pages is not None:
        return _extract_cards(pages).dropDuplicates(["crawl_id", "fetched_at", "url", "pos"])
    for wider in (None, 10000):
        if max_pages is not None and (wider is None or wider >= max_pages):
            found = cached(spark, ("board_cards", root, boards, wider))
            if found is not None:
                return found.filter(_page_cap(boards, max_pages))
    return shared(
        spark, ("board_cards", root, boards, max_pages),
        lambda: drop_copies(materialize(_extract_cards(listing_pages(spark, root, boards, max_pages)), "page-cards")),
    )


def _extract_cards(pages: DataFrame) -> DataFrame:
    good = pages.filter((F.col("status") == 200) & F.col("body").isNotNull())
    return V.extract_cards(good)


def cleaned_cards(spark: SparkSession, root: str, cards: DataFrame) -> DataFrame:
    base = site_constants(spark, root)["superjob"]["base_url"]
    return V.clean_cards(cards, F.lit(base))


def vacancy_rows(spark: SparkSession, root: str, boards=None, max_pages: int = 10000) -> DataFrame:
    """Cleaned anchored cards of pages kept by the page cap and the stop rule.

    Carries site, fetched_at and id beside the vacancy columns.
    """
    boards = choose_boards(boards)
    pages = listing_pages(spark, root, boards, max_pages)
    cards = all_cards(spark, root, boards, max_pages=max_pages)
    with_cards = cards.select("crawl_id", "seq").distinct().withColumn("good", F.lit(True))
    page_list = pages.select("site", "crawl_id", "seq").distinct()
    flagged = page_list.join(with_cards, ["crawl_id", "seq"], "left").select(
        "site", "crawl_id", "seq", F.coalesce(F.col("good"), F.lit(False)).alias("good")
    )
    # As a table of its own: with one small row for each crawl, its size decides whether cards must be shuffled to join it.
    stops = materialize(paging.stop_seq(flagged, _first_page()), "crawl-stops")
    kept = paging.keep_prefix(cards.filter("has_anchor"), stops)
    return cleaned_cards(spark, root, kept).withColumn("source", F.col("site"))


def vacancy_table(spark: SparkSession, root: str, boards=None, max_pages: int = 10000) -> DataFrame:
    """One typed vacancy row per anchored card of both boards, duplicates kept."""
    return vacancy_rows(spark, root, boards, max_pages).select(*TABLE_COLUMNS)


def _board_cards(spark: SparkSession, root: str, site: str) -> DataFrame:
    cards = all_cards(spark, root, BOARDS).filter(F.col("site") == site)
    return cleaned_cards(spark, root, cards.filter("has_anchor"))


CARD_COLUMNS = [
    "crawl_id", "seq", "pos", "name", "link", "id", "salary_text", "min_compensation",
    "max_compensation", "compensation_currency", "location",
]


def hh_cards(spark: SparkSession, root: str) -> DataFrame:
    """Vacancy cards of every successful hh listing page (no stop rule)."""
    return _board_cards(spark, root, "hh").select(*CARD_COLUMNS)


def superjob_cards(spark: SparkSession, root: str) -> DataFrame:
    """Vacancy cards of every successful superjob listing page, links absolute, ids namespaced."""
    return _board_cards(spark, root, "superjob").select(*CARD_COLUMNS)


def card_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned anchored cards of both boards with site and fetched_at (no stop rule)."""
    cards = all_cards(spark, root, BOARDS)
    return cleaned_cards(spark, root, cards.filter("has_anchor"))


def vacancy_salary_parse(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct salary text of both boards split into minimum, maximum and currency."""
    from pagelake.functions.columns import parse_salary

    texts = card_rows(spark, root).select("salary_text").filter(F.col("salary_text").isNotNull()).distinct()
    parsed = texts.withColumn("_s", parse_salary("salary_text"))
    return parsed.select(
        "salary_text", "_s.min_compensation", "_s.max_compensation", "_s.compensation_currency"
    )


def vacancy_card_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Cards dropped for lacking their anchor, with their text, so losses are visible."""
    from pagelake.functions.columns import collapse_spaces

    cards = all_cards(spark, root, BOARDS).filter(~F.col("has_anchor"))
    return cards.select(
        "site", "crawl_id", "seq", "pos", F.lit("no_anchor").alias("reason"),
        collapse_spaces("card_text").alias("text"),
    )


def incoming(spark: SparkSession, root: str, max_pages: int) -> DataFrame:
    """Vacancy rows of both boards with id, as a load receives them."""
    return vacancy_rows(spark, root, None, max_pages)


def vacancy_full_load(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Replace the vacancy table with the first page of each crawl, then read it back."""
    target = StoredTable(spark, store or session.new_output_dir(spark, "vacancies"))
    rows = incoming(spark, root, 1).select(*TABLE_COLUMNS[:6], "id", *TABLE_COLUMNS[6:])
    target.replace(rows)
    return target.read()


def new_vacancies(spark: SparkSession, root: str) -> DataFrame:
    """Incoming rows (two pages per crawl) whose id the vacancy store does not hold."""
    stored = S.vacancy_store(spark, root).select("id").distinct()
    rows = incoming(spark, root, 2).select(*TABLE_COLUMNS[:6], "id", *TABLE_COLUMNS[6:])
    return rows.join(stored, "id", "left_anti").select(*TABLE_COLUMNS[:6], "id", *TABLE_COLUMNS[6:])


def seed_store(spark: SparkSession, root: str, store: str | None) -> StoredTable:
    """The vacancy store to load into: ``store`` if it holds a table, else one starting from vacancy_store.

    A new store links to the vacancy_store table instead of copying it, so
    loads append only their new rows and never rewrite stored ones.
    """
    target = StoredTable(spark, store or session.new_output_dir(spark, "vacancy-store"))
    if target.current() is None:
        stored = S.vacancy_store(spark, root).select(*STORE_COLUMNS).withColumn("load_id", F.lit(None).cast("string"))
        base = S.table_path(root, "vacancy_store") if not _is_frame(root, "vacancy_store") else None
        if base is not None:
            target.link(base, stored.schema)
        else:
            target.replace(stored)
    return target


def _is_frame(root, name: str) -> bool:
    return isinstance(root, dict) and isinstance(root.get(name), DataFrame)


def first_sightings(batch: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per id: its first sighting by board, crawl start, crawl, page and position.

    ``min_by`` is partially aggregated before the shuffle, so a hot id (such as
    0 for links without one) costs one row per task.
    """
    rank = F.when(F.col("source") == "hh", 0).otherwise(1)
    ordered = batch.join(runs.select("crawl_id", "started_at"), "crawl_id", "left").withColumn(
        "_ord", F.struct(rank.alias("r"), "started_at", "crawl_id", "seq", "pos")
    )
    values = F.struct(*[F.col(c) for c in STORE_COLUMNS if c != "id"])
    return ordered.groupBy("id").agg(F.min_by(values, F.col("_ord")).alias("_v")).select("id", "_v.*")


def incremental_load(spark: SparkSession, root: str, store: str | None = None, max_pages: int = 2):
    """Append to the store only vacancies with an unseen id, first sighting winning.

    Returns (store table, load id, report dict).  Counts are observed on the
    write itself, so they describe this load whatever happens later.
    """
    target = seed_store(spark, root, store)
    before = target.read().count()
    load_id = uuid.uuid4().hex
    found_obs, added_obs = Observation("found"), Observation("added")
    batch = incoming(spark, root, max_pages).observe(found_obs, F.count(F.lit(1)).alias("n"))
    stored_ids = target.read().select("id").distinct()
    new = first_sightings(batch, S.crawl_runs(spark, root)).join(stored_ids, "id", "left_anti")
    new = new.select(*STORE_COLUMNS).withColumn("load_id", F.lit(load_id))
    target.append(new.observe(added_obs, F.count(F.lit(1)).alias("n")))
    found, added = found_obs.get["n"], added_obs.get["n"]
    report = {"found": found, "added": added, "before": before, "total": before + added}
    reports = StoredTable(spark, target.path + "-reports")
    reports.append(
        spark.createDataFrame([(load_id, found, added, before, before + added)],
                              "load_id string, found bigint, added bigint, before bigint, total bigint")
    )
    return target, load_id, report


def vacancy_incremental_load(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The whole store after appending unseen ids, with is_new for appended rows."""
    target, load_id, _ = incremental_load(spark, root, store)
    return target.read().select(*STORE_COLUMNS, F.col("load_id").eqNullSafe(F.lit(load_id)).alias("is_new"))


def vacancy_load_report(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Rows found, added, stored before and total after the incremental load."""
    target, load_id, _ = incremental_load(spark, root, store)
    reports = StoredTable(spark, target.path + "-reports").read()
    return reports.filter(F.col("load_id") == load_id).select("found", "added", "before", "total")


def vacancy_salary_search(
    spark: SparkSession, root: str, amount: int = 100000, bound: str = "min", store: str | None = None
) -> DataFrame:
    """Stored vacancies whose minimum (or maximum) salary is strictly above ``amount``."""
    if bound not in ("min", "max"):
        raise ValueError("bound must be 'min' or 'max'")
    table = StoredTable(spark, store).read() if store else S.vacancy_store(spark, root)
    column = "min_compensation" if bound == "min" else "max_compensation"
    return table.filter(F.col(column) > F.lit(amount)).select(*STORE_COLUMNS)


def vacancy_upsert(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge all extracted vacancies into the store by id, latest capture winning.

    The merged table is written as a new version of the store, so readers see
    either the old or the new table, never a mix.
    """
    target = seed_store(spark, root, store)
    batch = vacancy_rows(spark, root, None, None)
    values = F.struct(*[F.col(c) for c in STORE_COLUMNS if c != "id"])
    order = F.struct("fetched_at", "crawl_id", "seq", "pos")
    latest = batch.groupBy("id").agg(F.max_by(values, order).alias("_v")).select(
        "id", "_v.*", F.lit(True).alias("updated")
    )
    kept = (
        target.read().join(latest.select("id"), "id", "left_anti")
        .select(*STORE_COLUMNS, F.lit(False).alias("updated"))
    )
    merged = latest.select(*STORE_COLUMNS, "updated").unionByName(kept)
    target.replace(merged.withColumn("load_id", F.lit(uuid.uuid4().hex)))
    return target.read().select(*STORE_COLUMNS, "updated")


def vacancy_search_load(
    spark: SparkSession, root: str, search: str = "python", boards=None, max_pages: int = 1, key: str = "id", store: str | None = None
) -> DataFrame:
    """Load the vacancies of one search afresh, then add unseen ones from one page more.

    The search text counts as typed; ``key`` (id or link) tells which vacancies are the same.  The second load
    adds the first sighting of each key that the table doesn't hold.  Found, added and total
    rows of both loads go to ``<store>-reports``.
    """
    boards = choose_boards(boards)
    if key not in ("id", "link"):
        raise ValueError("key must be 'id' or 'link'")
    target = StoredTable(spark, store or session.new_output_dir(spark, "vacancy-search"))
    runs = S.crawl_runs(spark, root).filter(F.col("search") == search).select("crawl_id", "started_at")
    pages = S.scan_captures(spark, root, boards, "listing").join(runs, "crawl_id", "left_semi")
    rows = vacancy_rows(spark, S.with_tables(root, captures=pages), boards, max_pages + 1)
    columns = [*TABLE_COLUMNS[:6], "id", *TABLE_COLUMNS[6:]]
    rows = materialize(rows.select("site", *columns), "search-vacancies")

    first = rows.filter(_page_cap(boards, max_pages))
    target.replace(first.select(*columns, F.lit(False).alias("added")))
    rank = F.when(F.col("source") == "hh", 0).otherwise(1)
    order = F.struct(rank.alias("rank"), "started_at", "crawl_id", "seq", "pos")
    sightings = rows.join(runs, "crawl_id").groupBy(F.col(key).alias("_key")).agg(F.min_by(F.struct(*columns), order).alias("_v"))
    stored = target.read().select(F.col(key).alias("_stored")).distinct()
    new = sightings.join(stored, F.col("_key").eqNullSafe(F.col("_stored")), "left_anti").select("_v.*", F.lit(True).alias("added"))
    observed = Observation("added")
    target.append(new.observe(observed, F.count(F.lit(1)).alias("n")))

    counts = rows.agg(F.count_if(_page_cap(boards, max_pages)).alias("first"), F.count(F.lit(1)).alias("second")).first()
    added = observed.get["n"]
    reports = [(1, counts["first"], counts["first"], counts["first"]), (2, counts["second"], added, counts["first"] + added)]
    StoredTable(spark, target.path + "-reports").replace(spark.createDataFrame(reports, "load int, found long, added long, total long"))
    return target.read()


def identified(cards: DataFrame) -> DataFrame:
    """Cards whose link holds a vacancy id."""
    return cards.filter(F.col("id") != F.when(F.col("site") == "superjob", SUPERJOB_ID_OFFSET).otherwise(0))


OFFER = ["name", "min_compensation", "max_compensation", "compensation_currency", "location"]


def vacancy_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per period in which a vacancy was offered with the same name, salary and location.

    A sighting is one id in one capture, at its first position there.  Links without an id can't be
    told apart and are left out.
    """
    cards = identified(card_rows(spark, root))
    sightings = first_by(
        cards.select(F.col("site").alias("source"), "id", "crawl_id", "fetched_at", "url", "seq", "pos", *OFFER),
        ["source", "id", "crawl_id", "fetched_at", "url"], F.struct("pos"),
    )
    runs = value_runs(sightings, ["source", "id"], ["fetched_at", "crawl_id", "seq", "url"], OFFER)
    periods = runs.groupBy("source", "id", F.col("run").cast("int").alias("version"), "runs").agg(
        *(F.first(c).alias(c) for c in OFFER),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"), F.count(F.lit(1)).alias("sightings"),
    )
    return periods.select("source", "id", "version", *OFFER, "first_seen", "last_seen", "sightings", (F.col("version") == F.col("runs")).alias("current"))


def whole_crawls(spark: SparkSession, root: str) -> DataFrame:
    """Crawls of the boards that have ended and miss no page, each with the one before of the same search."""
    from pagelake.plans.captures import crawl_health

    whole = crawl_health(spark, root).filter("pages > 0 and failed = 0 and gaps = 0").select("crawl_id")
    ended = S.read_table(spark, root, "crawl_ends").select("crawl_id")
    runs = S.crawl_runs(spark, root).filter(F.col("site").isin(*BOARDS) & F.col("search").isNotNull())
    runs = runs.join(whole, "crawl_id", "left_semi").join(ended, "crawl_id", "left_semi")
    runs = runs.select(F.col("site").alias("source"), "search", "started_at", "crawl_id")
    return with_previous(runs, ["source", "search"], ["started_at", "crawl_id"], {"previous_crawl_id": "crawl_id"})


def vacancy_search_changes(spark: SparkSession, root: str) -> DataFrame:
    """Vacancies that are new, gone or offered differently in a search since its crawl before.

    Only ended crawls without a failed or missing page are compared, so a page that could not be
    read never makes a vacancy vanish.  A gone vacancy shows its last offer.
    """
    pairs = materialize(whole_crawls(spark, root).filter("previous_crawl_id is not null").drop("started_at"), "crawl-pairs")
    cards = identified(card_rows(spark, root)).select("crawl_id", "id", F.struct("fetched_at", "seq", "pos", "url").alias("_at"), F.struct(*OFFER).alias("offer"))
    offers = cards.groupBy("crawl_id", "id").agg(F.min_by("offer", "_at").alias("offer"))
    later = offers.join(pairs.select("crawl_id"), "crawl_id", "left_semi").withColumnRenamed("offer", "_new")
    earlier = offers.select(F.col("crawl_id").alias("previous_crawl_id"), "id", F.col("offer").alias("_old"))
    earlier = earlier.join(pairs.select("crawl_id", "previous_crawl_id"), "previous_crawl_id").drop("previous_crawl_id")
    change = F.when(F.col("_old").isNull(), "new").when(F.col("_new").isNull(), "gone").when(F.col("_old") != F.col("_new"), "changed")
    changes = later.join(earlier, ["crawl_id", "id"], "full").withColumn("change", change).filter("change is not null")
    shown = F.coalesce("_new", "_old")
    return changes.join(pairs, "crawl_id").select(
        "source", "search", "crawl_id", "previous_crawl_id", "id", "change", *(shown[c].alias(c) for c in OFFER),
        F.col("_old.min_compensation").alias("old_min"), F.col("_old.max_compensation").alias("old_max"),
    )


# Reference SQL (DuckDB dialect, input tables as views under their names):
# the default salary search, straight from the stored table.
VACANCY_SALARY_SEARCH_SQL = """
SELECT id, source, name, link, min_compensation, max_compensation, compensation_currency, location
FROM vacancy_store WHERE min_compensation > 100000
"""
