"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.store import Workspace


def connected_components(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """Return ``node, component`` for every node of ``links (a, b)``; component = smallest node.

    Alternating star rounds: first every node passes its larger neighbours on to the smallest
    node it knows, then its smaller ones. Each round halves long paths, keeps at most as many
    links as before, and only takes minimums per node, so a node with very many links is
    combined before the shuffle. The links are stored after each round.
    """
    edges = work.keep(links.selectExpr("greatest(a, b) AS u", "least(a, b) AS v").filter("u <> v").distinct(), f"{name}-0")
    state, round_no = None, 0
    while True:
        both = edges.unionByName(edges.selectExpr("v AS u", "u AS v"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.filter("v > u").join(lowest, "u").selectExpr("v AS u", "m AS v").filter("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").selectExpr("inline(array(struct(u, m AS v), struct(v AS u, m AS v)))")
        round_no += 1
        edges = work.keep(small.filter("u <> v").distinct(), f"{name}-{round_no}")
        work.drop(f"{name}-{round_no - 1}")
        now = edges.selectExpr("count(*)", "sum(CAST(xxhash64(u, v) AS DECIMAL(38, 0)))").first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("v").alias("node")).distinct().selectExpr("node", "node AS component")
    return edges.selectExpr("u AS node", "v AS component").unionByName(roots)
