"""Reference SQL (DuckDB dialect) stating what each deterministic query returns.

These independent formulations test the Spark jobs: each ``<query>.sql``
file selects from the trip CTE chain in ``trip_chain.sql`` (raw -> canonical
-> cleaned -> derived -> enriched), evaluated over the Parquet tables
registered as views under their own names (``taxi_trips``, ``taxi_zones``,
``taxi_trips_legacy``, ``trip_feed``).
"""

from __future__ import annotations

from importlib import resources

# The first copy of each feed message, with the surcharge columns a feed
# message lacks added as NULL.
FEED_FIRST = """feed_first AS (
  SELECT * EXCLUDE (_rn),
    CAST(NULL AS DOUBLE) AS extra, CAST(NULL AS DOUBLE) AS mta_tax,
    CAST(NULL AS DOUBLE) AS improvement_surcharge, CAST(NULL AS DOUBLE) AS congestion_surcharge,
    CAST(NULL AS DOUBLE) AS airport_fee
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY received_at, feed_offset) AS _rn
        FROM trip_feed)
  WHERE _rn = 1
)"""

# CTE name prefix -> (raw trip relation, spelling of its airport surcharge,
# columns passed through ahead of the trip columns).
TRIP_CHAINS = {
    "": ("taxi_trips", "airport_fee", ""),
    "legacy_": ("taxi_trips_legacy", "Airport_fee", ""),
    "job_": ("(SELECT * FROM taxi_trips UNION ALL SELECT * FROM taxi_trips_legacy)", "airport_fee", ""),
    "feed_": ("feed_first", "airport_fee", "feed_offset, msg_id, received_at,"),
}


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _chain(prefix: str) -> str:
    table, airport_fee, passthrough = TRIP_CHAINS[prefix]
    text = "\n".join(line for line in _read("trip_chain").splitlines() if not line.startswith("--"))
    chain = text.format(prefix=prefix, trips_table=table, airport_fee=airport_fee, passthrough=passthrough)
    return (FEED_FIRST + ",\n" + chain.strip()) if prefix == "feed_" else chain.strip()


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != "trip_chain.sql"
    )


def reference_sql(name: str) -> str:
    """Complete DuckDB statement for query ``name``."""
    return statement(_read(name))


def statement(body: str) -> str:
    """``body`` with the trip tables it selects from."""
    body = body.strip()
    ctes = [_chain("")]
    ctes += [_chain(p) for p in ("legacy_", "job_", "feed_") if p in body]
    if body[:15].upper() == "WITH RECURSIVE ":
        return "WITH RECURSIVE " + ",\n".join(ctes) + ",\n" + body[15:]
    if body[:5].upper() == "WITH ":
        return "WITH " + ",\n".join(ctes) + ",\n" + body[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + body
