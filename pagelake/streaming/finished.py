"""Vacancies of finished crawls, published as pages and end marks arrive.

A crawl's vacancies count up to its first page that is missing or bad.  While a crawl is
running, a page that is still to come looks just like a missing one, so nothing of it is
published before its end mark.

Two streaming queries share the work, each with a checkpoint of its own:

* the first reads captures, extracts the vacancy cards of each page once and appends them
  to the stored cards;
* the second joins the pages that have cards to the end marks in state kept for each
  crawl: the first page not seen yet, good pages beyond it, and whether the crawl has
  ended.  It appends the crawl's stop, the first page that doesn't count, whenever the stop of an
  ended crawl moves.

Good pages only ever become more, so a stop only moves up.  The table is the stored cards
before the highest stop of their crawl: a late page that fills a gap corrects it by a single
new stop, and no card is written twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pagelake import session
from pagelake.operators import vacancies as V
from pagelake.operators.dedup import drop_copies
from pagelake.plans import vacancies as P
from pagelake.sources import tables as S

COLUMNS = [*P.TABLE_COLUMNS[:6], "id", *P.TABLE_COLUMNS[6:]]
STOPS = "crawl_id string, stop int"
STATE = "stop int, ended boolean, published int, ahead array<int>"


def move_stop(key: tuple, events: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in a crawl's new pages and end marks; give its stop if it has ended and the stop is new.

    Events have ``first`` (the number of the crawl's first page) and ``seq`` for a page with
    cards, and neither for an end mark.
    """
    stop, ended, published, ahead = state.get if state.exists else (None, False, None, [])
    ahead = set(ahead)
    for chunk in events:
        pages = chunk["seq"].dropna()
        ended = bool(ended) or len(pages) < len(chunk)
        if len(pages):
            stop = int(chunk["first"][pages.index[0]]) if stop is None else stop
            ahead.update(int(seq) for seq in pages.tolist() if seq >= stop)
    while stop in ahead:
        ahead.remove(stop)
        stop += 1
    if ended and stop is not None and stop != published:
        published = stop
        yield pd.DataFrame({"crawl_id": [key[0]], "stop": [stop]})
    state.update((stop, ended, published, sorted(ahead)))


def append_stream(rows: DataFrame, folder: str) -> None:
    """Append a stream's new rows to a Parquet folder, each once whatever fails or restarts."""
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", folder + "-checkpoint")
    writer.trigger(availableNow=True).start(folder).awaitTermination()


def stream_finished_vacancies(
    spark: SparkSession, root: str, out: str | None = None, max_pages: int = 10000, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Vacancies of the crawls that have an end mark, equal to ``vacancy_table`` for these crawls.

    Call it again with the same ``out`` to take in what has arrived since.
    """
    folder = out or session.new_output_dir(spark, "finished-vacancies")
    captures = S.table_stream(spark, root, "captures", max_files_per_trigger)
    pages = P.listing_pages(spark, {"captures": captures}, P.BOARDS, max_pages)
    cards = V.extract_cards(pages.filter("status = 200 and body is not null"))
    append_stream(cards, folder + "/cards")

    arrived = spark.readStream.schema(cards.schema).parquet(folder + "/cards")
    # A page's first card stands for the page.
    events = arrived.filter("pos = 0").select("crawl_id", P._first_page().alias("first"), "seq")
    ends = S.table_stream(spark, root, "crawl_ends", max_files_per_trigger)
    none = F.lit(None).cast("int")
    events = events.unionByName(ends.select("crawl_id", none.alias("first"), none.alias("seq")))
    stops = events.groupBy("crawl_id").applyInPandasWithState(move_stop, STOPS, STATE, "append", GroupStateTimeout.NoTimeout)
    append_stream(stops, folder + "/stops")

    stops = spark.read.schema(STOPS).parquet(folder + "/stops").groupBy("crawl_id").agg(F.max("stop").alias("stop"))
    stored = spark.read.schema(cards.schema).parquet(folder + "/cards")
    kept = drop_copies(stored).filter("has_anchor").join(stops, "crawl_id").filter("seq < stop")
    return P.cleaned_cards(spark, root, kept).withColumn("source", F.col("site")).select(*COLUMNS)
