"""Reachability over a captured link graph.

A crawl follows ``next`` links from its start URL; on captured pages this is
reachability from the start over the crawl's edge table, for all crawls at
once.  Two exact methods share the work:

* Chain-shaped crawls (after dropping links back to the start, every page
  has at most one next page and at most one predecessor, and every link is
  written the way its page is visited) are solved by pointer jumping over
  predecessor links: each round every page jumps twice as far back, so a
  chain of L pages needs about log2(L) rounds.  A page is reachable when its
  chain head is the crawl's start, at a depth equal to its distance from it;
  pages on a loop with no way in are not reachable.
* Every other crawl is searched breadth first, a few link steps per round: the
  frontier joins the edges and new (crawl, url) pairs are kept by an
  anti-join against those already reached.  Cycles end the search because
  reached pages are never added twice.  All rounds are partitions of one
  table, so a late round has the same plan as an early one, with one scan of
  the reached pages.

Each round's result is written in the session's checkpoint folder (counted
while it is written, so a round is one job), which keeps lineage one round
deep.  Round limits guard against mistakes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pagelake.plans.shared import materialize, new_folder


def reachable(starts: DataFrame, edges: DataFrame, visit_key=None) -> DataFrame:
    """All (crawl_id, url, depth) reachable from ``starts`` (crawl_id, url) over ``edges``.

    ``edges`` has (crawl_id, src, dst); depth is the fewest steps from the start.
    A reached url leaves by the edges whose src equals ``visit_key(url)``
    (the url itself by default), so urls that differ only in a part the key
    drops (such as a fragment) are distinct results visiting the same page.
    """
    key = (lambda c: c) if visit_key is None else visit_key
    edges = materialize(
        edges.select("crawl_id", "src", "dst").filter(F.col("dst").isNotNull()).distinct(), "edges"
    )
    starts = materialize(starts.select("crawl_id", "url").distinct(), "starts")
    chains = materialize(chain_crawls(starts, edges, key), "chain-crawls")
    on_chains = jump_to_heads(starts.join(chains, "crawl_id", "left_semi"), edges.join(chains, "crawl_id", "left_semi"))
    other_starts = starts.join(chains, "crawl_id", "left_anti")
    if other_starts.isEmpty():
        return on_chains
    rest = breadth_first(other_starts, edges.join(chains, "crawl_id", "left_anti"), key)
    return on_chains.unionByName(rest)


def chain_crawls(starts: DataFrame, edges: DataFrame, key) -> DataFrame:
    """Crawls (crawl_id) whose links, without those back to the start, form simple chains."""
    into_start = edges.join(starts.withColumnRenamed("url", "dst"), ["crawl_id", "dst"], "left_semi")
    cut = edges.join(into_start, ["crawl_id", "src", "dst"], "left_anti")
    out_degree = cut.groupBy("crawl_id", "src").agg(F.count(F.lit(1)).alias("n"))
    in_degree = cut.groupBy("crawl_id", "dst").agg(F.count(F.lit(1)).alias("n"))
    rewritten = edges.filter(key(F.col("dst")) != F.col("dst")).select("crawl_id")
    start_rewritten = starts.filter(key(F.col("url")) != F.col("url")).select("crawl_id")
    broken = (
        out_degree.filter("n > 1").select("crawl_id")
        .unionByName(in_degree.filter("n > 1").select("crawl_id"))
        .unionByName(rewritten).unionByName(start_rewritten)
    )
    return starts.select("crawl_id").distinct().join(broken, "crawl_id", "left_anti")


def jump_to_heads(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Reachable pages of chain-shaped crawls by pointer jumping over predecessor links."""
    into_start = edges.join(starts.withColumnRenamed("url", "dst"), ["crawl_id", "dst"], "left_semi")
    cut = edges.join(into_start, ["crawl_id", "src", "dst"], "left_anti")
    # One row per page with a predecessor: the page, how far back it points and to what.
    state = materialize(
        cut.select("crawl_id", F.col("dst").alias("url"), F.col("src").alias("ptr"), F.lit(1).cast("long").alias("dist")),
        "jumps",
    )
    active = state.count()
    limit = 2 + max(active, 1).bit_length()
    rounds = 0
    while active:
        rounds += 1
        if rounds > limit + 64:
            raise RuntimeError("pointer jumping did not converge within the round limit")
        target = state.select(
            "crawl_id", F.col("url").alias("ptr"), F.col("ptr").alias("_ptr"), F.col("dist").alias("_dist")
        )
        moved = Observation(f"jump-{rounds}")
        jumped = state.join(target, ["crawl_id", "ptr"], "left").select(
            "crawl_id", "url",
            F.coalesce("_ptr", "ptr").alias("ptr"),
            (F.col("dist") + F.coalesce("_dist", F.lit(0))).alias("dist"),
            F.col("_ptr").isNotNull().alias("_moved"),
        )
        state = materialize(
            jumped.observe(moved, F.count_if("_moved").alias("n")).drop("_moved"), "jumps"
        )
        still = moved.get["n"]
        if still == active:
            # Every page still moving sits on a loop with no way in; nothing else moves again.
            break
        active = still
    heads = starts.select("crawl_id", F.col("url").alias("ptr"))
    reached = state.join(heads, ["crawl_id", "ptr"], "left_semi").select("crawl_id", "url", F.col("dist").alias("depth"))
    return starts.withColumn("depth", F.lit(0).cast("long")).unionByName(reached)


# Link steps that one round of the breadth-first search takes.
STEPS = 4


def breadth_first(starts: DataFrame, edges: DataFrame, key) -> DataFrame:
    """Reachable pages by breadth-first search, ``STEPS`` link steps a round.

    A page's least depth within a round is its depth: the frontier holds every page
    whose depth is that of the round's start.
    """
    spark = starts.sparkSession
    folder = new_folder(spark, "reached")
    limit = edges.select("crawl_id", "src").distinct().count() + 1
    first = starts.select("crawl_id", "url", F.lit(0).cast("long").alias("depth"))
    first.write.parquet(f"{folder}/from_depth=0")
    columns = "crawl_id string, url string, depth long"
    depth = 0
    while depth <= limit:
        reached = spark.read.schema(columns).parquet(folder).select("crawl_id", "url")
        frontier = spark.read.schema(columns).parquet(f"{folder}/from_depth={depth}").filter(F.col("depth") == depth)
        steps = []
        for step in range(1, STEPS + 1):
            sources = frontier.select("crawl_id", key(F.col("url")).alias("src")).distinct()
            frontier = sources.join(edges, ["crawl_id", "src"]).select("crawl_id", F.col("dst").alias("url")).distinct()
            steps.append(frontier.withColumn("depth", F.lit(depth + step).cast("long")))
        found = reduce(DataFrame.unionByName, steps).groupBy("crawl_id", "url").agg(F.min("depth").alias("depth"))
        new = found.join(reached, ["crawl_id", "url"], "left_anti")
        depth += STEPS
        last = Observation(f"depth-{depth}")
        new.observe(last, F.count_if(F.col("depth") == depth).alias("n")).write.parquet(f"{folder}/from_depth={depth}")
        if last.get["n"] == 0:
            return spark.read.schema(columns).parquet(folder).select("crawl_id", "url", "depth")
    raise RuntimeError("reachability did not converge within the round limit")
