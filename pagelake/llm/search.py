"""Ranked search: the documents that match the words of each question best.

Every task searches its own documents, a bounded number at a time, question by
question and term by term, the rarest first.  A document gets an accumulator when a
term finds it.  Once all terms still to come together could not lift a new document to the
k-th best score so far, no accumulators are added; those that exist are brought to
their exact scores.  So the long lists of frequent words are hardly touched.  The k-th
best score of a task's earlier documents counts too.

The best of all tasks are then ranked for each question; texts are never shuffled.  Questions lie
in a shared folder, in parts of bounded size that tasks read one after the other, so there may be
any number of them.  Terms are compared by 64-bit hashes.

Terms are runs of letters and digits, and of any characters beyond ASCII; A-Z count as a-z.  NULL
texts have none.  Rows of one question id, NULL included, are one question with all their terms;
without terms that occur it has no answers.  Among equal scores the lower document id ranks first, NULL
before all.  Repeated documents are ranked each.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagelake.llm.storage import documents, filesystem
from pagelake.llm.words import text_blocks, word_hashes
from pagelake.session import new_output_dir

#: Bytes that belong to no term.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Terms of documents that a task searches at a time, and most questions or terms in a part.
CHUNK_TERMS, PART_QUESTIONS, PART_TERMS = 4_000_000, 5000, 1_000_000
NO_ID = np.iinfo(np.int64).min

#: The same search written out: each question's ten best documents.
RANKED_DOCUMENTS_SQL = r"""
with words as (
    select doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from documents),
asked as (
    select distinct item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from benchmark),
sizes as (select doc_id, count(*) as n from words group by doc_id),
whole as (select count(*) as docs, sum(n)::bigint as terms from sizes),
found as (select doc_id, term, count(*) as tf from words where term in (select term from asked) group by doc_id, term),
weights as (
    select term, floor(1000 * ln((2 * any_value(docs) + 2)::double / (2 * count(*) + 1)))::bigint as w
    from found, whole group by term),
scores as (
    select item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // terms))))::bigint as score
    from asked join found using (term) join weights using (term) join sizes using (doc_id), whole
    group by item_id, doc_id),
ranked as (select item_id, row_number() over (partition by item_id order by score desc, doc_id) as rank, doc_id, score from scores where score > 0)
select item_id, rank::int as rank, doc_id, score from ranked where rank <= 10
"""


class Parts:
    """Parquet files of bounded size in a shared folder, which tasks read one at a time."""

    def __init__(self, rows: DataFrame, name: str, size: int):
        self.path = new_output_dir(rows.sparkSession, name)
        rows.write.option("maxRecordsPerFile", size).parquet(self.path)
        self.name = self.table = None

    def __iter__(self):
        system, path = filesystem(self.path)
        for name in sorted(f.path for f in system.get_file_info(fs.FileSelector(path)) if f.base_name.startswith("part-")):
            if name != self.name:  # a single part is read once for all documents of a task
                self.name, self.table = name, pq.read_table(name, filesystem=system)
            yield name, self.table


def _terms(texts):
    """Hashes of all terms, a block of texts at a time: (first row, hashes, where each text's begin)."""
    for first, _, data, offsets in text_blocks(texts):
        yield first, *word_hashes(data, offsets, between=BETWEEN)


def asked_terms(questions: DataFrame) -> DataFrame:
    """The distinct terms of each question (columns id, text): id, term."""

    def split(batches):
        for batch in batches:
            for first, hashes, bounds in _terms(batch.column("text")):
                rows = np.repeat(np.arange(len(bounds) - 1) + first, np.diff(bounds))
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows)), pa.array(hashes.view(np.int64))], ["id", "term"])

    kind = questions.schema["id"].dataType.simpleString()
    return questions.select("id", "text").mapInArrow(split, f"id {kind}, term long").distinct()


def _members(hashes: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are among the sorted terms, and the places of those."""
    at = np.searchsorted(terms, hashes)
    at[at == len(terms)] = 0
    hit = np.flatnonzero(terms[at] == hashes) if len(terms) else at[:0]
    return hit, at[hit]


def statistics(docs: DataFrame, terms: Parts) -> DataFrame:
    """For each of the given terms the number of documents that hold it: term, docs, terms.

    The row without a term counts the documents that have any, and all their terms.
    """

    def count(batches):
        for batch in batches:
            for _, hashes, bounds in _terms(batch.column("text")):
                found, counts = [None], [int((np.diff(bounds) > 0).sum())]
                owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                for _, part in terms:
                    known = np.sort(part.column("term").to_numpy().view(np.uint64))
                    hit, at = _members(hashes, known)
                    once = np.unique(at * np.int64(len(bounds)) + owner[hit]) // len(bounds)
                    own, times = np.unique(once, return_counts=True)
                    found += known[own].view(np.int64).tolist()
                    counts += times.tolist()
                sizes = [len(hashes)] + [0] * (len(found) - 1)
                yield pa.RecordBatch.from_pydict({"term": pa.array(found, pa.int64()), "docs": counts, "terms": sizes})

    counted = docs.select("text").mapInArrow(count, "term long, docs long, terms long")
    return counted.groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("terms").alias("terms"))


class Index:
    """The documents of one chunk that hold each of some terms, with what the term adds to their scores."""

    def __init__(self, hashes: np.ndarray, owner: np.ndarray, lengths: np.ndarray, terms: np.ndarray, weights: np.ndarray):
        hit, at = _members(hashes, terms)
        size = len(lengths)
        pairs, times = np.unique(at * np.int64(size) + owner[hit], return_counts=True)
        term, self.docs = pairs // size, pairs % size
        self.gains = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * lengths[self.docs]))
        self.starts = np.searchsorted(term, np.arange(len(terms) + 1))
        self.most = np.zeros(len(terms), np.int64)
        np.maximum.at(self.most, term, self.gains)
        self.size = size

    def best(self, terms: np.ndarray, k: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the k best for these terms, the rarest first, with exact scores.

        Documents below ``bar`` needn't be found.
        """
        totals, held = np.zeros(self.size, np.int64), None
        bounds = self.most[terms]
        rest = np.cumsum(bounds[::-1])[::-1] - bounds
        for term, left in zip(terms.tolist(), rest.tolist(), strict=True):
            own = slice(self.starts[term], self.starts[term + 1])
            docs, gains = self.docs[own], self.gains[own]
            if held is None:
                totals[docs] += gains
                if self.size > k:
                    bar = max(bar, int(np.partition(totals, -k)[-k]))
                if left < bar:  # a document without an accumulator can't get there any more
                    held = np.flatnonzero(totals)
            elif len(docs):
                at = np.minimum(np.searchsorted(docs, held), len(docs) - 1)
                same = docs[at] == held
                totals[held[same]] += gains[at[same]]
        held = np.flatnonzero(totals) if held is None else held
        held = held[totals[held] >= max(bar, 1)]
        return held, totals[held]


def _chunks(batches, most: int = CHUNK_TERMS):
    """Documents of several batches, up to about ``most`` terms: (ids, hashes, owners, number of terms of each document)."""
    ids, hashes, sizes, held = [], [], [], 0

    def chunk():
        lengths = np.concatenate(sizes)
        return np.concatenate(ids), np.concatenate(hashes), np.repeat(np.arange(len(lengths)), lengths), lengths

    for batch in batches:
        keys = batch.column("id").fill_null(int(NO_ID)).to_numpy()
        for first, found, bounds in _terms(batch.column("text")):
            ids.append(keys[first:first + len(bounds) - 1])
            hashes.append(found)
            sizes.append(np.diff(bounds))
            held += len(found)
            if held > most:
                yield chunk()
                ids, hashes, sizes, held = [], [], [], 0
    if ids:
        yield chunk()


def search(docs: DataFrame, questions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each question: id, rank (from 1), doc_id, score.

    ``docs``: doc_id (long), text.  ``questions``: id, text.  A term weighs the more the fewer
    documents hold it, and adds the less the more often a document repeats it and the longer
    the document is.  Scores are whole numbers above 0.
    """
    asked = asked_terms(questions)
    counted = statistics(docs, Parts(asked.select("term").distinct(), "asked-terms", PART_TERMS))
    path = new_output_dir(docs.sparkSession, "term-counts")
    counted.write.parquet(path)
    counted = docs.sparkSession.read.schema(counted.schema).parquet(path)
    whole = counted.filter("term is null").first()
    n_docs, n_terms = (whole.docs, max(whole.terms, 1)) if whole else (0, 1)
    weight = F.floor(F.lit(1000.0) * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("docs") + 1)))
    known = counted.filter("term is not null").select("term", "docs", weight.alias("weight")).filter("weight > 0")
    terms = F.sort_array(F.collect_list(F.struct("docs", "term", "weight")))  # the rarest first
    parts = Parts(asked.join(known, "term").groupBy("id").agg(terms.alias("terms")), "questions", PART_QUESTIONS)

    def find(batches):
        bars: dict[str, np.ndarray] = {}
        for ids, hashes, owner, lengths in _chunks(batches):
            scaled = 10 + 90 * lengths * n_docs // n_terms
            for name, part in parts:
                bounds = part.column("terms").combine_chunks().offsets.to_numpy()
                flat = part.column("terms").combine_chunks().flatten()
                own, first, place = np.unique(flat.field("term").to_numpy().view(np.uint64), return_index=True, return_inverse=True)
                index = Index(hashes, owner, scaled, own, flat.field("weight").to_numpy()[first])
                bar = bars.setdefault(name, np.zeros(part.num_rows, np.int64))
                rows, found, scores = [], [], []
                for row in range(part.num_rows):
                    held, totals = index.best(place[bounds[row]:bounds[row + 1]], k, int(bar[row]))
                    top = np.lexsort((ids[held], -totals))[:k]
                    if len(top) == k:
                        bar[row] = max(bar[row], totals[top[-1]])
                    rows.append(np.full(len(top), row))
                    found.append(ids[held[top]])
                    scores.append(totals[top])
                if rows:
                    columns = [part.column("id").combine_chunks().take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(found)), pa.array(np.concatenate(scores))]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "doc_id", "score"])

    kind = questions.schema["id"].dataType.simpleString()
    found = docs.select(F.col("doc_id").cast("long").alias("id"), "text").mapInArrow(find, f"id {kind}, doc_id long, score long")
    order = Window.partitionBy("id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("id", "rank", F.nullif("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents most like each benchmark item."""
    items = spark.read.parquet(os.path.join(folder, "benchmark.parquet")).select(F.col("item_id").alias("id"), "text")
    return search(documents(spark, folder).select("doc_id", "text"), items).withColumnRenamed("id", "item_id")
