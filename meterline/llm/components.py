"""Connected components of a graph too large for one machine.

Distributed union-find by alternating stars: every node hands its larger
neighbours the smallest node it knows, then its smaller ones, until each
component is one star around its smallest node.  The number of rounds grows
with the logarithm of the component size, not with its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.corpus import rekeyed
from meterline.session import cut_lineage

LINKS_PER_TASK = 1_000_000


def _lowest(edges: DataFrame) -> DataFrame:
    """``node, low``: each node's smallest neighbour, or itself if smaller."""
    return edges.groupBy("a").agg(F.min("b").alias("low")).select(
        rekeyed(F.col("a")).alias("node"), F.least("a", "low").alias("low")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    return (
        both.join(_lowest(both), F.col("a") == F.col("node"))
        .where(F.col("b") > F.col("a"))
        .select(F.col("b").alias("a"), F.col("low").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    low = _lowest(edges)
    moved = edges.join(low, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    kept = low.select(F.col("node").alias("a"), F.col("low").alias("b"))
    return moved.union(kept).where(F.col("a") > F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node; ``root`` is the smallest node reachable.

    ``links`` has the columns ``a`` and ``b`` (long).  Repeated, reversed and
    self links and links with a NULL end are harmless; without links the
    result is empty.
    """
    edges = cut_lineage(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    print_of = [F.count("*"), F.bit_xor(F.xxhash64("a", "b"))]
    seen = tuple(edges.agg(*print_of).first())
    while seen[0]:
        # Few links fit one task, which then needs no shuffle.
        tasks = -(-seen[0] // LINKS_PER_TASK)
        edges = cut_lineage(_small_star(_large_star(edges.coalesce(tasks)).coalesce(tasks)).coalesce(tasks))
        now = tuple(edges.agg(*print_of).first())
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
