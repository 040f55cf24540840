"""Page-sequence, snapshot, deduplication and reachability rules against brute force."""

from __future__ import annotations

import random
from collections import deque
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagelake.operators import graph
from pagelake.operators.dedup import drop_copies, first_by, last_by
from pagelake.plans import vacancies


def brute_stop(pages: dict[int, bool], first: int, bounded: bool):
    s = first
    while s in pages and pages[s]:
        s += 1
    if bounded and pages and s > max(pages):
        return None
    return s


crawl = st.dictionaries(st.integers(0, 12), st.booleans(), min_size=1, max_size=10)


def test_drop_copies_keeps_each_capture_once(spark):
    rows = [(c, at, url, pos, f"{c}{at}{url}{pos}") for c, at, url, pos in [
        ("a", 1, "u", 0), ("a", 1, "u", 1),
        ("a", 2, "u", 0),
        ("b", 1, "u", 0), ("b", 1, "u", 1), ("b", 1, "u", 0), ("b", 1, "u", 1),
        ("c", None, None, 0), ("c", None, None, 1), ("c", None, None, 0),
    ]]
    records = spark.createDataFrame(rows, "crawl_id string, fetched_at int, url string, pos int, name string")
    assert sorted(r.name for r in drop_copies(records).collect()) == sorted({r[4] for r in rows})
    assert drop_copies(records.filter("crawl_id = 'none'")).count() == 0


def test_vacancy_table_does_not_shuffle_cards_to_apply_stops(spark, small_tables):
    plan = vacancies.vacancy_table(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan


def test_first_and_last_by_with_a_hot_key(spark):
    rnd = random.Random(7)
    rows = [("hot" if rnd.random() < 0.4 else f"k{rnd.randrange(30)}", rnd.randrange(1000), rnd.randrange(10**6), f"v{i}")
            for i in range(3000)]
    df = spark.createDataFrame(rows, "key string, t int, tie int, v string").repartition(7)
    first = {r.key: r.v for r in first_by(df, ["key"], F.struct("t", "tie", "v")).collect()}
    last = {r.key: r.v for r in last_by(df, ["key"], F.struct("t", "tie", "v")).collect()}
    for key in {r[0] for r in rows}:
        group = sorted((t, tie, v) for k, t, tie, v in rows if k == key)
        assert first[key] == group[0][2]
        assert last[key] == group[-1][2]


def brute_reach(starts, edges):
    out = {}
    for crawl_id, start in starts:
        depth = {start: 0}
        queue = deque([start])
        while queue:
            u = queue.popleft()
            for c, s, d in edges:
                if c == crawl_id and s == u and d not in depth:
                    depth[d] = depth[u] + 1
                    queue.append(d)
        for url, k in depth.items():
            out[(crawl_id, url)] = k
    return out


def test_reachability_with_cycles_matches_bfs(spark):
    rnd = random.Random(3)
    edges, starts = [], []
    for c in range(6):
        n = rnd.randint(1, 9)
        starts.append((f"c{c}", "p0"))
        for _ in range(rnd.randint(0, 14)):
            edges.append((f"c{c}", f"p{rnd.randrange(n)}", f"p{rnd.randrange(n + 2)}"))
    edges.append(("c0", "p0", "p1"))
    edges.append(("c0", "p1", "p0"))
    sdf = spark.createDataFrame(starts, "crawl_id string, url string")
    edf = spark.createDataFrame(edges, "crawl_id string, src string, dst string")
    got = {(r.crawl_id, r.url): r.depth for r in graph.reachable(sdf, edf).collect()}
    assert got == brute_reach(starts, edges)


def test_reachability_fixture(spark):
    starts = spark.createDataFrame([("c", "p1")], "crawl_id string, url string")
    edges = spark.createDataFrame(
        [("c", "p1", "p2"), ("c", "p2", "p1"), ("c", "p3", "p4")], "crawl_id string, src string, dst string"
    )
    assert sorted(r.url for r in graph.reachable(starts, edges).collect()) == ["p1", "p2"]


def test_reachability_on_long_chains_matches_bfs(spark):
    rnd = random.Random(5)
    edges, starts = [], []
    for c in range(12):
        crawl = f"k{c}"
        n = rnd.randint(1, 70) if c not in (7, 9) else 4
        starts.append((crawl, "p0"))
        edges += [(crawl, f"p{i}", f"p{i + 1}") for i in range(n)]
        if c % 3 == 0:
            edges.append((crawl, f"p{n}", "p0"))
        if c % 4 == 1:
            edges += [(crawl, "q0", "q1"), (crawl, "q1", "q2"), (crawl, "q2", "q0")]
        if c % 5 == 2:
            edges += [(crawl, "o0", "o1"), (crawl, "o1", "o2")]
        if c == 7:
            edges.append((crawl, "p3", "p1"))
        if c == 9:
            edges.append((crawl, "p2", "x#frag"))
    sdf = spark.createDataFrame(starts, "crawl_id string, url string")
    edf = spark.createDataFrame(edges, "crawl_id string, src string, dst string")
    drop = lambda c: F.regexp_replace(c, "#.*$", "")
    got = {(r.crawl_id, r.url): r.depth for r in graph.reachable(sdf, edf, visit_key=drop).collect()}
    assert got == brute_reach(starts, edges)
    chains = {r.crawl_id for r in graph.chain_crawls(sdf, edf, drop).collect()}
    assert "k7" not in chains and "k9" not in chains and "k0" in chains and "k1" in chains
