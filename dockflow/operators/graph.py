"""Graph views of the station network: PageRank, linked components and communities.

The graph has one node per station and one edge per used station pair, so it is bounded by
the station count, not by trips; the iterative algorithms below keep it distributed as
DataFrames and take one small action per round to test convergence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.operators.common import small_side
from dockflow.session import checkpoint_root

def trip_edges(trips: DataFrame) -> DataFrame:
    """Directed edge weights: trips from ``src`` to ``dst`` (round trips included)."""
    return trips.groupBy(F.col("start_station").alias("src"), F.col("end_station").alias("dst")).agg(
        F.count(F.lit(1)).alias("w")
    )


def edge_nodes(edges: DataFrame) -> DataFrame:
    """Every station id at either end of an edge (that is, of some trip)."""
    return edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()


def _keep(df: DataFrame) -> DataFrame:
    """Materialise one round's state into the checkpoint folder.

    Checkpointing every round keeps each round's plan the same small size (a persisted
    chain would carry the whole lineage in its plan) and lets a lost executor's work be
    read back rather than recomputed from the first round.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


# Rounds chained lazily between two checkpoints of PageRank's state.
PAGERANK_ROUNDS_PER_CHECKPOINT = 10


def station_pagerank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-10, max_rounds: int = 10_000
) -> DataFrame:
    """PageRank of stations over trip-weighted edges, iterated to a fixed point.

    r(b) = (1 - d)/N + d * (sum over a of r(a) w(a,b)/out(a) + D/N), D the rank held by
    stations with no outgoing trips. With uniform teleport and dangling mass spread uniformly,
    r is proportional to the fixed point of x = (1 - d)/N + d * P'x in which dangling
    stations pass nothing on; so no global value is needed per round. Each round reads the
    previous ranks once (an outer join with the normalised edges, exploded into a self row and
    one contribution per edge, then summed), rounds are chained lazily and checkpointed every
    ``PAGERANK_ROUNDS_PER_CHECKPOINT`` rounds, and the largest change relative to the total
    is tested at each checkpoint. The result is normalised to sum to 1.
    """
    spark = trips.sparkSession
    edges = _keep(trip_edges(trips))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    norm = _keep(edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")))
    # The edges are bounded by station pairs; broadcast them when the count allows.
    norm = small_side(norm)
    nodes = _keep(edge_nodes(edges))
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "station bigint, rank double")
    teleport = (1.0 - damping) / n

    def step(x: DataFrame) -> DataFrame:
        spread = x.join(norm, x.node == norm.src, "left").selectExpr(
            "inline(array(named_struct('node', node, 'c', 0D, 'old', rank), "
            "named_struct('node', dst, 'c', rank * p, 'old', CAST(NULL AS DOUBLE))))"
        ).filter("node IS NOT NULL")
        return spread.groupBy("node").agg(F.expr("max(old) AS old"), F.expr("sum(c) AS c")).selectExpr(
            "node", "old", f"{teleport!r}D + {damping!r}D * c AS rank"
        )

    x = _keep(nodes.selectExpr("node", f"{1.0 / n!r}D AS rank"))
    done = 0
    while done < max_rounds:
        for _ in range(min(PAGERANK_ROUNDS_PER_CHECKPOINT, max_rounds - done)):
            x = step(x.select("node", "rank"))
            done += 1
        x = _keep(x)
        stats = x.agg(F.expr("max(abs(rank - old)) AS delta"), F.expr("sum(rank) AS total")).first()
        if stats["delta"] / stats["total"] < tolerance:
            break
    else:
        raise RuntimeError(f"the ranks still change after {max_rounds} rounds")
    total = x.agg(F.sum("rank")).scalar()
    return x.select(F.col("node").alias("station"), (F.col("rank") / total).alias("rank"))


def station_links(edges: DataFrame, min_trips: int = 5) -> DataFrame:
    """Undirected links between two different stations with at least ``min_trips`` trips
    between them, both directions summed (from :func:`trip_edges`)."""
    pairs = (
        edges.filter("src <> dst")
        .groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .agg(F.sum("w").alias("w"))
    )
    return pairs.filter(F.col("w") >= min_trips)


def station_components(trips: DataFrame, min_trips: int = 5) -> DataFrame:
    """Connected sets of stations linked by regular trips; component = smallest id in it.

    Minimum-label propagation: every round each station takes the smallest label among
    itself and its linked neighbours, until no label changes (at most the diameter).
    """
    edges = _keep(trip_edges(trips))
    links = station_links(edges, min_trips)
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = _keep(both)
    labels = _keep(edge_nodes(edges).select("node", F.col("node").alias("label")))
    round_no = 1
    while True:
        round_no += 1
        offered = labels.join(both, labels.node == both.a).groupBy(F.col("b").alias("node")).agg(
            F.min("label").alias("offer")
        )
        new = labels.join(offered, "node", "left").select(
            "node", F.least("label", F.coalesce("offer", F.col("label"))).alias("label"),
            (F.col("offer") < F.col("label")).alias("changed"),
        )
        new = _keep(new)
        changed = new.filter(F.col("changed")).limit(1).count()
        labels = new.drop("changed")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("station"), F.col("label").alias("component"), "size"
    )


def station_communities(trips: DataFrame, min_trips: int = 5) -> DataFrame:
    """Communities of stations that exchange more trips than their traffic alone explains.

    Every station starts alone. In each round every community picks the linked community whose
    merger raises modularity most (ties to the smallest ids). Pairs that pick each other merge,
    and so does whoever picks one of them. Each round leaves fewer communities, so the rounds end
    by themselves, when no merger raises modularity. Stations without links of ``min_trips`` trips stay alone.
    Output ``station, community, size``; a community is named by its smallest station.
    """
    edges = _keep(trip_edges(trips))
    links = _keep(station_links(edges, min_trips))
    traffic = links.select(F.explode(F.array("a", "b")).alias("node"), "w").groupBy("node").agg(F.sum("w").alias("w"))
    labels = _keep(
        edge_nodes(edges).join(traffic, "node", "left")
        .selectExpr("node", "node AS label", "coalesce(w, 0) AS w", "true AS changed")
    )
    total = links.agg(F.sum("w")).scalar()
    while labels.filter("changed").limit(1).count():
        ends = labels.select("node", "label")
        pairs = (
            links.join(ends.toDF("a", "la"), "a").join(ends.toDF("b", "lb"), "b").filter("la <> lb")
            .groupBy(F.least("la", "lb").alias("low"), F.greatest("la", "lb").alias("high")).agg(F.sum("w").alias("w"))
        )
        weights = labels.groupBy("label").agg(F.sum("w").cast("double").alias("d"))
        gains = (
            pairs.join(weights.toDF("low", "d_low"), "low").join(weights.toDF("high", "d_high"), "high")
            .select("low", "high", (2 * total * F.col("w") - F.col("d_low") * F.col("d_high")).alias("gain"))
            .filter("gain > 0")
        )
        picks = gains.select(F.explode(F.array("low", "high")).alias("label"), F.struct(-F.col("gain"), "low", "high").alias("pick"))
        best = picks.groupBy("label").agg(F.min("pick").alias("pick"))
        mutual = best.groupBy("pick.low", "pick.high").agg(F.count(F.lit(1)).alias("n")).filter("n = 2")
        roots = mutual.selectExpr("explode(array(low, high)) AS partner", "low AS root")
        mergers = best.selectExpr("label AS old", "IF(label = pick.low, pick.high, pick.low) AS partner").join(roots, "partner")
        labels = _keep(
            labels.join(mergers, labels.label == mergers.old, "left")
            .selectExpr("node", "coalesce(root, label) AS label", "w", "coalesce(root <> label, false) AS changed")
        )
    sizes = labels.groupBy("label").agg(F.min("node").alias("community"), F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias("station"), "community", "size")


def _components_sql() -> str:
    from dockflow.sources.parse import VALID_TRIPS_SQL

    return f"""
WITH RECURSIVE t AS ({VALID_TRIPS_SQL}),
nodes AS (SELECT start_station AS node FROM t UNION SELECT end_station FROM t),
links AS (SELECT least(start_station, end_station) AS a, greatest(start_station, end_station) AS b
          FROM t WHERE start_station <> end_station GROUP BY 1, 2 HAVING count(*) >= 5),
adj AS (SELECT a, b FROM links UNION ALL SELECT b, a FROM links),
reach(node, comp) AS (SELECT node, node FROM nodes
                      UNION SELECT adj.b, reach.comp FROM reach JOIN adj ON adj.a = reach.node),
c AS (SELECT node, min(comp) AS component FROM reach GROUP BY node)
SELECT node AS station, component, count(*) OVER (PARTITION BY component) AS size FROM c
"""


STATION_COMPONENTS_SQL = _components_sql()
