"""Joins of trips to the zone lookup.

The lookup is a dimension of a few hundred rows that does not grow with the
trips.  It is broadcast after a row-count check, so the trip side is never
shuffled for enrichment; a lookup above the bound falls back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.session import DEFAULT_BROADCAST_MAX_ROWS, bounded_broadcast

JOIN_STRATEGIES = ("broadcast", "merge", "shuffle_hash")


def zone_role(zones: DataFrame, role: str) -> DataFrame:
    """The lookup projected for one role ("pickup" or "dropoff")."""
    return zones.select(
        F.col("location_id").alias(f"_{role}_zone_id"),
        F.col("borough").alias(f"{role}_borough"),
        F.col("zone").alias(f"{role}_zone"),
    )


def enrich_with_zones(
    trips: DataFrame, zones: DataFrame, broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS
) -> DataFrame:
    """Attach pickup and dropoff borough and zone names.

    Two left joins on the zone id: every trip is kept exactly once and an id
    missing from the lookup gives NULL names.  The lookup is reduced to one
    row per id first, which guarantees the trip count never changes and lets
    Catalyst drop a join entirely when no name of that role is used later.
    """
    small = bounded_broadcast(zones.dropDuplicates(["location_id"]), broadcast_max_rows)
    out = trips
    for role in ("pickup", "dropoff"):
        side = zone_role(small, role)
        out = out.join(
            side, out[f"{role}_location_id"] == side[f"_{role}_zone_id"], "left"
        ).drop(f"_{role}_zone_id")
    return out


def join_pickup_zone(trips: DataFrame, zones: DataFrame, strategy: str = "broadcast") -> DataFrame:
    """Inner join of trips to the lookup on the pickup zone, both sides' columns kept.

    ``strategy`` chooses the physical join: "broadcast" (lookup shipped to
    every task, after a size check), "merge" (sort-merge, both sides shuffled)
    or "shuffle_hash".  The rows are the same for every strategy.
    """
    if strategy not in JOIN_STRATEGIES:
        raise ValueError(f"unknown join strategy {strategy!r}; use one of {JOIN_STRATEGIES}")
    if strategy == "broadcast":
        side = bounded_broadcast(zones)
    else:
        side = zones.hint(strategy)
    return trips.join(side, trips["pickup_location_id"] == side["location_id"], "inner")
