"""Late reading of chosen rows, and long page graphs that are no simple chains."""

from __future__ import annotations

import random

import pytest

from pagelake.operators import graph


def test_search_of_a_long_graph_scans_the_reached_pages_once(spark):
    """A chain of 41 pages with links back and ahead, searched with the same plan in each round."""
    links = [(k, k + 1) for k in range(40)] + [(k, k // 2) for k in range(40)] + [(3, 5), (50, 51)]
    edges = spark.createDataFrame([("c", f"p{a}", f"p{b}") for a, b in links], "crawl_id string, src string, dst string")
    starts = spark.createDataFrame([("c", "p0"), ("empty", "p0")], "crawl_id string, url string")
    found = graph.breadth_first(starts, edges, lambda url: url)
    expected = {("c", f"p{k}"): k if k < 5 else k - 1 for k in range(41)} | {("empty", "p0"): 0}
    assert {(r.crawl_id, r.url): r.depth for r in found.collect()} == expected
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
