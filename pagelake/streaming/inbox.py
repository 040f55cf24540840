"""The message table, kept current as inbox snapshots and letters arrive in any order.

Letters and inbox rows are extracted once and appended to tables of their own.  A new snapshot can
change any message of its crawl, since it may move the point where the inbox stopped
growing; so each batch works out the messages of the crawls it touched again and appends them
as these crawls' new version.  A new letter changes no stored message: letters are
joined when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake import session
from pagelake.functions import columns as C
from pagelake.operators import mail as M
from pagelake.operators.dedup import last_by
from pagelake.operators.extract import extract
from pagelake.plans import mail as P
from pagelake.plans.shared import materialize
from pagelake.sinks.tables import BatchLog
from pagelake.sources import tables as S
from pagelake.streaming.finished import append_stream

ROWS = "crawl_id string, seq int, fetched_at timestamp, url string, pos int, link string, sender string, subject string, date string"
MESSAGES = "crawl_id string, version long, link string, first_seq int, first_pos int, sender string, subject string, date string"


def stream_inbox_load(spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per crawl and message link with the letter's text, equal to ``inbox_load`` on all rows so far.

    Call it again with the same ``out`` to take in what has arrived since.
    """
    folder = out or session.new_output_dir(spark, "stream-inbox")
    captures = S.capture_stream(spark, root, max_files_per_trigger).filter(F.col("site") == P.MAIL_SITE)

    pages = captures.filter("kind = 'detail' and status = 200 and body is not null")
    letters = extract(pages, M.message_body, M.BODY_FIELDS, ["url", "fetched_at", "crawl_id"]).drop("pos")
    append_stream(letters, folder + "/letters")

    rows, messages = BatchLog(spark, folder + "/rows"), BatchLog(spark, folder + "/messages")

    def each(batch: DataFrame, batch_id: int) -> None:
        """Store the batch's inbox rows, then the messages of its crawls.  Both are written once for each batch."""
        tables = S.with_tables(root, captures=batch)
        found = P._extract_inbox(spark, tables).filter("valid").select(*(c.split()[0] for c in ROWS.split(", ")))
        # A snapshot without rows counts too, so each has a row without position.
        every = P._snapshots(spark, tables, P.MAIL_SITE).select("crawl_id", "seq", "fetched_at", "url")
        rows.write(batch_id, found.unionByName(every, allowMissingColumns=True))
        touched = materialize(batch.filter("kind = 'snapshot'").select("crawl_id").distinct(), "touched-crawls")
        own = rows.read(ROWS).join(touched, "crawl_id", "left_semi").dropDuplicates(["crawl_id", "fetched_at", "url", "pos"])
        links = P.links_until_no_growth(own.filter("pos is not null"), own.select("crawl_id", "seq"))
        # A crawl left without messages gets a row without link, which replaces its earlier ones.
        links = touched.join(links, "crawl_id", "left").withColumn("version", F.lit(batch_id).cast("long"))
        messages.write(batch_id, links.select(*(c.split()[0] for c in MESSAGES.split(", "))))

    snapshots = captures.filter("kind = 'snapshot'").writeStream.foreachBatch(each)
    snapshots.option("checkpointLocation", folder + "/rows-checkpoint").trigger(availableNow=True).start().awaitTermination()

    stored = messages.read(MESSAGES)
    current = stored.groupBy("crawl_id").agg(F.max("version").alias("version"))
    stored = stored.join(current, ["crawl_id", "version"], "left_semi").filter("link is not null")
    texts = last_by(spark.read.schema(letters.schema).parquet(folder + "/letters"), ["url"], F.struct("fetched_at", "crawl_id"))
    texts = texts.filter("body_html is not null").select(F.col("url").alias("link"), C.collapse_spaces("body_text").alias("body_text"), "body_html")
    return stored.join(texts, "link", "left").select(*P.MESSAGE_COLUMNS)
