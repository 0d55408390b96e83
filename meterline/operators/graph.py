"""Zone graphs built from trip flows: PageRank and connected components.

The trips are aggregated once into weighted edges between zone ids (one row
per directed zone pair, partial aggregation before the shuffle).  Iterations
then run as DataFrame joins and aggregations over the edge and node tables,
which are bounded by the number of zone pairs, not by the trips.  Lineage is
cut with checkpoints in the shared checkpoint folder, so a lost executor
recomputes at most a few iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.session import bounded_broadcast, cut_lineage

DAMPING = 0.85
# Stop when the ranks change in total (L1) by less than this share of the
# smallest possible rank, however many zones there are.
PAGERANK_TOLERANCE = 1e-6
MAX_ITERATIONS = 500
# Iterations between lineage cuts and convergence checks.
CHECK_EVERY = 5
# Trips (both directions together) that make two zones linked.
MIN_LINK_TRIPS = 50


def trip_edges(trips: DataFrame) -> DataFrame:
    """Directed edges ``src -> dst`` weighted by trip count (self-loops kept)."""
    return trips.groupBy(
        F.col("pickup_location_id").alias("src"), F.col("dropoff_location_id").alias("dst")
    ).agg(F.count("*").cast("double").alias("w"))


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Every id that appears at either end of an edge."""
    return (
        edges.select(F.col("src").alias("id"))
        .union(edges.select(F.col("dst").alias("id")))
        .distinct()
    )


def pagerank(
    trips: DataFrame,
    damping: float = DAMPING,
    tol: float = PAGERANK_TOLERANCE,
    max_iter: int = MAX_ITERATIONS,
) -> DataFrame:
    """PageRank of zones in the trip-flow graph; ranks sum to 1.

    rank(v) = (1 - d)/N + d * (sum_u rank(u) w(u,v)/out(u) + sum_{dangling x} rank(x)/N).

    The dangling and teleport terms add the same amount to every node, so
    the ranks are proportional to the solution of x = (1 - d)/N + d * P'x
    (no dangling term); that iteration reads the previous vector once per
    step, and the ranks are x normalised to sum 1 at the end.
    """
    edges = cut_lineage(trip_edges(trips))
    out = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = bounded_broadcast(
        cut_lineage(
            edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
        )
    )
    nodes = cut_lineage(graph_nodes(edges))
    n = nodes.count()
    base = F.lit((1.0 - damping) / n)
    x = cut_lineage(nodes.select("id", F.lit(1.0 / n).alias("x")))
    checked = x
    for i in range(1, max_iter + 1):
        contrib = (
            links.join(x.withColumnRenamed("id", "src"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("x") * F.col("p")).alias("c"))
        )
        x = nodes.join(contrib, "id", "left").select(
            "id", (base + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("x")
        )
        if i % CHECK_EVERY == 0 or i == max_iter:
            x = cut_lineage(x)
            # Change over the last CHECK_EVERY steps bounds the change per step.
            delta = (
                x.join(checked.withColumnRenamed("x", "prev"), "id")
                .agg(F.sum(F.abs(F.col("x") - F.col("prev"))))
                .first()[0]
            )
            checked = x
            if delta < tol * (1.0 - damping) / n:
                break
    else:
        raise RuntimeError(f"the ranks still change after {max_iter} steps")
    total = x.agg(F.sum("x")).first()[0]
    return x.select(F.col("id").alias("location_id"), (F.col("x") / F.lit(total)).alias("rank"))


def route_components(trips: DataFrame, min_trips: int = MIN_LINK_TRIPS, max_iter: int = MAX_ITERATIONS) -> DataFrame:
    """Label every zone id with the smallest id reachable through links
    (pairs of distinct ids with at least ``min_trips`` trips between them,
    both directions together)."""
    edges = cut_lineage(trip_edges(trips))
    nodes = graph_nodes(edges)
    pair = edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), "w"
    )
    links = pair.groupBy("a", "b").agg(F.sum("w").alias("w")).where(F.col("w") >= min_trips)
    both = cut_lineage(
        links.select(F.col("a").alias("u"), F.col("b").alias("v"))
        .union(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    )
    labels = cut_lineage(nodes.select("id", F.col("id").alias("label")))
    for _ in range(max_iter):
        offered = (
            both.join(labels.select(F.col("id").alias("u"), "label"), "u")
            .groupBy(F.col("v").alias("id"))
            .agg(F.min("label").alias("offer"))
        )
        new = cut_lineage(
            labels.join(offered, "id", "left").select(
                "id",
                F.least("label", F.coalesce("offer", F.col("label"))).alias("label"),
                (F.col("offer") < F.col("label")).alias("changed"),
            )
        )
        labels = new.select("id", "label")
        if new.where("changed").isEmpty():
            break
    else:
        raise RuntimeError(f"the components still change after {max_iter} steps")
    return labels.select(F.col("id").alias("location_id"), F.col("label").alias("component_id"))
