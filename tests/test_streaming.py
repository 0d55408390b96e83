"""The feed streams: results do not depend on how the feed is cut into
micro-batches, and a stopped or replayed stream ends in the same tables."""

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from meterline.plans import runs
from meterline.sources.trips import read_feed, read_feed_stream
from meterline.streaming import feed, feed_stats
from support import normalise, sf_dir

CHUNKS = 5


@pytest.fixture(scope="module")
def feed_chunks(spark):
    """The odd-row feed cut into files by arrival time, written one after the
    other so the stream sees them in arrival order."""
    root = tempfile.mkdtemp(prefix="feed-chunks-")
    raw = spark.read.parquet(os.path.join(sf_dir("odd"), "trip_feed.parquet"))
    bounds = raw.approxQuantile("feed_offset", [i / CHUNKS for i in range(1, CHUNKS)], 0.0)
    edges = [None, *bounds, None]
    for i in range(CHUNKS):
        part = raw
        if edges[i] is not None:
            part = part.where(F.col("feed_offset") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("feed_offset") <= edges[i + 1])
        part.orderBy("received_at", "feed_offset").coalesce(1).write.parquet(f"{root}/chunk_{i}")
    return root


def chunk_glob(root, upto=CHUNKS):
    names = ",".join(f"chunk_{i}" for i in range(upto))
    return f"{root}/{{{names}}}/*.parquet"


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


def lose_last_commit(root):
    """The next start replays the last micro-batch, as after a failure before its commit."""
    commits = os.path.join(root, "_checkpoint", "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_dedup_does_not_depend_on_batches(spark, feed_chunks):
    out_one = tempfile.mkdtemp(prefix="dedup-one-")
    out_many = tempfile.mkdtemp(prefix="dedup-many-")
    feed.start_feed_dedup(spark, chunk_glob(feed_chunks), out_one).awaitTermination()
    feed.start_feed_dedup(spark, chunk_glob(feed_chunks), out_many, max_files_per_trigger=1).awaitTermination()
    one = rows(feed.read_deduped(spark, out_one))
    many = rows(feed.read_deduped(spark, out_many))
    batch = rows(feed.first_copies(read_feed(spark, chunk_glob(feed_chunks))))
    assert one == many == batch
    assert sum(one.values()) == read_feed(spark, chunk_glob(feed_chunks)).select("msg_id").distinct().count()


def test_ingest_survives_stop_and_replay(spark, feed_chunks):
    zones = runs.zones(spark, sf_dir("odd"))
    clean_root = tempfile.mkdtemp(prefix="ingest-clean-")
    feed.start_feed_ingest(spark, chunk_glob(feed_chunks), zones, clean_root, max_files_per_trigger=2).awaitTermination()
    want = rows(feed.read_ingested_trips(spark, clean_root))

    # Stopped after the first files arrived, restarted when the rest came in.
    root = tempfile.mkdtemp(prefix="ingest-restart-")
    feed.start_feed_ingest(spark, chunk_glob(feed_chunks, 2), zones, root, max_files_per_trigger=1).awaitTermination()
    feed.start_feed_ingest(spark, chunk_glob(feed_chunks), zones, root, max_files_per_trigger=1).awaitTermination()
    assert rows(feed.read_ingested_trips(spark, root)) == want

    lose_last_commit(root)
    feed.start_feed_ingest(spark, chunk_glob(feed_chunks), zones, root, max_files_per_trigger=1).awaitTermination()
    assert rows(feed.read_ingested_trips(spark, root)) == want

    # Accepted trips are those a batch computation keeps; one row per message.
    kept, rejected = feed.route_feed_trips(feed.first_copies(read_feed(spark, chunk_glob(feed_chunks))), zones)
    assert rows(kept) == want
    ingested = feed.read_ingested_trips(spark, root)
    assert ingested.count() == ingested.select("msg_id").distinct().count()
    assert feed.read_quarantine(spark, root).count() == rejected.count()


def test_merged_delay_sketches(spark, feed_chunks):
    root = tempfile.mkdtemp(prefix="latency-")

    def totals():
        stream = read_feed_stream(spark, chunk_glob(feed_chunks), max_files_per_trigger=1)
        feed_stats.start_parts(stream, feed_stats.latency_parts, root).awaitTermination()
        parts = feed_stats.read_started_parts(spark, root, feed_stats.LATENCY_PARTS)
        return {r.arrival_hour: r for r in feed_stats.latency_totals(parts).collect()}

    delays = {}
    for r in read_feed(spark, chunk_glob(feed_chunks)).select("received_at", "dropoff_ts").collect():
        hour = r.received_at.replace(minute=0, second=0, microsecond=0)
        delays.setdefault(hour, []).append((r.received_at - r.dropoff_ts).total_seconds())
    for _ in range(2):
        got = totals()
        assert {hour: r.message_count for hour, r in got.items()} == {hour: len(d) for hour, d in delays.items()}
        for hour, found in delays.items():
            found.sort()
            for q, name in feed_stats.DELAY_PERCENTILES:
                want, slack = math.ceil(q * len(found)), 0.01 * len(found) + 1
                ranks = [k + 1 for k, d in enumerate(found) if d == got[hour][name]]
                assert ranks and ranks[0] - slack <= want <= ranks[-1] + slack
        lose_last_commit(root)


def test_partial_results_add_up_also_after_a_replay(spark, feed_chunks):
    zones = runs.zones(spark, sf_dir("odd"))
    root = tempfile.mkdtemp(prefix="ingest-parts-")
    parts = {"hourly": feed_stats.hourly_parts, "demand": feed_stats.demand_parts}

    def ingest():
        feed.start_feed_ingest(
            spark, chunk_glob(feed_chunks), zones, root, max_files_per_trigger=2, parts=parts
        ).awaitTermination()
        hourly = feed_stats.hourly_totals(feed.read_parts(spark, root, "hourly", feed_stats.HOURLY_PARTS))
        demand = feed_stats.demand_totals(feed.read_parts(spark, root, "demand", feed_stats.DEMAND_PARTS))
        return rows(hourly), rows(demand)

    first = ingest()
    trips = feed.read_ingested_trips(spark, root)
    assert first[0] == rows(feed_stats.hourly_totals(feed_stats.hourly_parts(trips)))
    assert first[1] == rows(feed_stats.demand_parts(trips))
    lose_last_commit(root)
    assert ingest() == first


def test_sessions_split_on_ten_minute_silences(spark):
    # made-up arrival times for one vendor
    times = ["2023-07-01 00:00:00", "2023-07-01 00:09:59", "2023-07-01 00:19:59", "2023-07-01 00:30:00"]
    df = spark.createDataFrame([(1, t) for t in times], "vendor_id bigint, received_at string").select(
        "vendor_id", F.to_timestamp_ntz("received_at").alias("received_at")
    )
    got = [(str(r.session_start), str(r.session_end), r.message_count)
           for r in feed_stats.session_totals(feed_stats.session_parts(df)).orderBy("session_start").collect()]
    # 9:59 joins the session; exactly 10:00 and 10:01 of silence start new ones
    assert got == [
        ("2023-07-01 00:00:00", "2023-07-01 00:19:59", 2),
        ("2023-07-01 00:19:59", "2023-07-01 00:29:59", 1),
        ("2023-07-01 00:30:00", "2023-07-01 00:40:00", 1),
    ]


def plain_sessions(messages, gap):
    """Sessions found by going through each vendor's sorted arrival times."""
    times = {}
    for r in messages.select("vendor_id", "received_at").collect():
        times.setdefault(r.vendor_id, []).append(r.received_at)
    found = []
    for vendor, arrivals in times.items():
        arrivals.sort()
        runs_ = [[arrivals[0]]]
        for before, at in zip(arrivals, arrivals[1:]):
            if at - before >= gap:
                runs_.append([])
            runs_[-1].append(at)
        found += [(vendor, run[0], run[-1] + gap, len(run)) for run in runs_]
    return normalise(found)


@pytest.mark.parametrize("gap", [7, 600, 90_000])
def test_sessions_match_a_plain_search(spark, gap):
    messages = read_feed(spark, os.path.join(sf_dir("odd"), "trip_feed.parquet"))
    sessions = feed_stats.session_totals(feed_stats.session_parts(messages, gap), gap)
    assert rows(sessions) == plain_sessions(messages, dt.timedelta(seconds=gap))


def test_streamed_sessions_are_whole_also_after_a_replay(spark, feed_chunks):
    root = tempfile.mkdtemp(prefix="sessions-")
    want = plain_sessions(read_feed(spark, chunk_glob(feed_chunks)), dt.timedelta(minutes=10))
    for _ in range(2):
        stream = read_feed_stream(spark, chunk_glob(feed_chunks), max_files_per_trigger=1)
        feed_stats.start_parts(stream, feed_stats.session_parts, root).awaitTermination()
        parts = feed_stats.read_started_parts(spark, root, feed_stats.SESSION_PARTS)
        assert rows(feed_stats.session_totals(parts)) == want
        lose_last_commit(root)


def test_dedup_keeps_only_ids_as_state(spark, feed_chunks):
    out = tempfile.mkdtemp(prefix="dedup-state-")
    feed.start_feed_dedup(spark, chunk_glob(feed_chunks), out, max_files_per_trigger=1).awaitTermination()
    state = spark.read.format("statestore").load(f"{out}/_checkpoint")
    assert state.select("key.*").columns == ["msg_id"]
    assert all(value is None or not any(value) for (value,) in state.select("value").distinct().collect())
    assert state.count() == feed.read_deduped(spark, out).count()
