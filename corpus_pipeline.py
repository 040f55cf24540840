"""Clean a document corpus for training: good, distinct, uncontaminated, without secrets, packed.

Each stage is a function (spark, docs, folder of tables) -> DataFrame that works
on all rows its predecessor kept.  ``run`` applies them in order to the table
``documents``, writing each stage's result below the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagelake.llm import decontaminate, near_duplicates, packing, quality, secrets
from pagelake.llm.storage import documents, stored

STAGES = [
    ("quality", quality.keep_good),
    ("near_duplicates", near_duplicates.keep_one_of_each),
    ("benchmark_leaks", decontaminate.drop_contaminated),
    ("secrets", secrets.redact),
    ("packing", packing.pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
