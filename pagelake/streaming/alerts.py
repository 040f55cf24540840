"""Alerts about newly posted, well paid vacancies, each sent once.

The ids already reported are state of the query and the alerts go to an append-only
table that commits with the stream's progress.  So a restart repeats and loses nothing,
and no batch reads earlier alerts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake import session
from pagelake.operators import vacancies as V
from pagelake.plans.vacancies import BOARDS, STORE_COLUMNS, cleaned_cards, identified
from pagelake.sources import tables as S

ALERT_COLUMNS = [*STORE_COLUMNS, "crawl_id", "fetched_at"]


def stream_vacancy_alerts(
    spark: SparkSession, root: str, amount: int = 100000, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One alert per vacancy that the store lacks and that was seen with a minimum salary above ``amount``.

    A vacancy first seen with a lower salary is reported once a higher one arrives.
    """
    folder = out or session.new_output_dir(spark, "vacancy-alerts")
    pages = S.capture_stream(spark, root, max_files_per_trigger).filter(
        F.col("site").isin(*BOARDS) & (F.col("kind") == "listing") & (F.col("status") == 200) & F.col("body").isNotNull()
    )
    cards = identified(cleaned_cards(spark, root, V.extract_cards(pages).filter("has_anchor")))
    paid = cards.filter(F.col("min_compensation") > amount).withColumn("source", F.col("site")).select(*ALERT_COLUMNS)
    new = paid.join(S.vacancy_store(spark, root).select("id"), "id", "left_anti").dropDuplicates(["id"])
    alerts = new.select(*ALERT_COLUMNS[:-1], F.col("fetched_at").alias("seen_at"))
    query = alerts.writeStream.format("parquet").option("checkpointLocation", f"{folder}/_checkpoint").trigger(availableNow=True)
    query.start(f"{folder}/alerts").awaitTermination()
    return spark.read.schema(alerts.schema).parquet(f"{folder}/alerts")
