"""Extraction jobs: a table of pages in, a table of records out.

A page extractor is a plain Python function ``(body, url) -> list[dict]``
that walks one page's tree.  ``page_udf`` wraps it as a vectorised Arrow UDF
(one call per page), and ``extract`` runs it as
``select(keys, posexplode(udf(body, url)))`` so that:

* the UDF is evaluated once per page (one ``ArrowEvalPython`` node),
* records leave the Python worker piece by piece, so its memory doesn't grow
  with the number of pages in a batch,
* filters and column pruning on the input still reach the Parquet scan,
* the page body is parsed where it was read and never shuffled.

A page that makes an extractor raise fails the job and names the page, so no
page is lost in silence.

Pages are parsed where they are read.  If a table comes as a few large splits,
set ``pagelake.parse.partitions`` to the number of partitions over which its
pages are to be spread first.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


# Characters of page bodies whose records are handed on together.
PIECE_CHARS = 1 << 20


def page_udf(fn, fields: str):
    """Vectorised UDF ``(body, url, ...) -> array<struct<fields>>`` around ``fn``."""
    element = T._parse_datatype_string(f"struct<{fields}>")
    names = [f.name for f in element.fields]
    result_type = T.ArrayType(element)
    arrow_type = to_arrow_type(result_type)

    def records(values: tuple) -> list[dict]:
        try:
            rows = fn(*values)
        except Exception as error:
            raise RuntimeError(f"cannot extract records from page {values[1:]}") from error
        return [r if isinstance(r, dict) else dict(zip(names, r)) for r in rows]

    def column(pages: list[list[dict]]) -> pa.Array:
        try:
            return pa.array(pages, arrow_type, from_pandas=True)
        except (TypeError, pa.ArrowInvalid):
            return pa.array(pages, from_pandas=True).cast(arrow_type)  # such as numbers for a text field

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for inputs in batches:
            out, chars = [], 0
            # Identical inputs (copies of one capture) in a piece are parsed once.
            done: dict[tuple, list] = {}
            for scalars in zip(*inputs):
                values = tuple(v.as_py() for v in scalars)
                if values[0] is None:
                    out.append([])
                    continue
                if values not in done:
                    done[values] = records(values)
                out.append(done[values])
                chars += len(values[0])
                if chars >= PIECE_CHARS:
                    yield column(out)
                    out, chars, done = [], 0, {}
            if out:
                yield column(out)

    return F.arrow_udf(run, result_type)


PARTITIONS_SETTING = "pagelake.parse.partitions"


def spread(pages: DataFrame, keys=("crawl_id", "url", "fetched_at")) -> DataFrame:
    """``pages`` spread by capture over the number of partitions that the session asks for, if it does."""
    count = pages.sparkSession.conf.get(PARTITIONS_SETTING, None)
    if pages.isStreaming or not count:
        return pages
    return pages.repartition(int(count), *[k for k in keys if k in pages.columns])


def extract(
    pages: DataFrame,
    fn,
    fields: str,
    keys: list,
    pos: str = "pos",
    body: str = "body",
    url: str = "url",
    extra: list[str] = (),
) -> DataFrame:
    """One row per record ``fn`` finds on each page, numbered by ``pos`` from 0.

    ``fn`` is called as ``fn(body, url, *extra)`` with the values of the
    ``extra`` columns, so one pass can serve pages of several sites.
    """
    inputs = [body, url, *extra]
    udf = page_udf(fn, fields)
    pages = spread(pages)
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    exploded = pages.select(*key_cols, F.posexplode(udf(*[F.col(c) for c in inputs])).alias(pos, "_r"))
    return exploded.select(*[c for c in exploded.columns if c != "_r"], "_r.*")


def extract_one(pages: DataFrame, fn, fields: str, keys: list, **kw) -> DataFrame:
    """At most one record per page: ``fn`` returns a list of zero or one rows."""
    out = extract(pages, fn, fields, keys, pos="_pos", **kw)
    return out.drop("_pos")

