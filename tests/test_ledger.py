"""The ledger of vendors' takings: every entry is written once, in any split of the feed."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from meterline.plans import runs
from meterline.sources.trips import read_feed
from meterline.streaming import feed
from meterline.streaming.ledger import Ledger, entries, entry_parts
from support import normalise, sf_dir
from test_streaming import chunk_glob, feed_chunks, lose_last_commit


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_entries_are_final_when_posted(spark, feed_chunks):
    zones = runs.zones(spark, sf_dir("odd"))
    root = tempfile.mkdtemp(prefix="ledger-")
    ledger = Ledger(spark, f"{root}/ledger")

    def ingest(upto):
        feed.start_feed_ingest(
            spark, chunk_glob(feed_chunks, upto), zones, root, max_files_per_trigger=1, consumers=[ledger.post]
        ).awaitTermination()
        return rows(ledger.read())

    kept, _ = feed.route_feed_trips(feed.first_copies(read_feed(spark, chunk_glob(feed_chunks))), zones)
    want = rows(entries(entry_parts(kept)))
    # Posted after part of the feed: already as they will be in the end.
    early = ingest(3)
    assert early and not early - want
    lose_last_commit(root)
    assert ingest(3) == early
    late = ingest(5)
    assert not early - late and not late - want and late != want
    ledger.close()
    assert rows(ledger.read()) == want
    ledger.close()
    assert rows(ledger.read()) == want


def test_a_message_at_the_closing_moment_belongs_to_the_day(spark):
    # made-up trips of 1 July; the second and third arrive in one moment, in two batches
    times = [["2023-07-01 12:00:00", "2023-07-02 02:00:00"], ["2023-07-02 02:00:00", "2023-07-02 02:00:01"], ["2023-07-03 00:00:00"]]
    ledger = Ledger(spark, tempfile.mkdtemp(prefix="ledger-") + "/ledger")
    posted = []
    for batch, arrivals in enumerate([*times, []]):
        trips = spark.createDataFrame([(t,) for t in arrivals], "t string").select(
            F.lit(1).cast("long").alias("vendor_id"), F.lit(dt.date(2023, 7, 1)).alias("pickup_date"),
            F.to_timestamp_ntz("t").alias("received_at"), F.lit(2.0).alias("fare_amount"),
            F.lit(None).cast("double").alias("tip_amount"), F.lit(3.0).alias("total_amount_with_tip"),
        )
        ledger.post(trips, batch)
        posted.append(sorted((r.posted_on.day, r.trip_count, r.tip_total) for r in ledger.read().collect()))
    assert posted == [[], [(1, 3, 0.0)], [(1, 3, 0.0), (2, 1, 0.0)], [(1, 3, 0.0), (2, 1, 0.0)]]
    ledger.close()
    assert sorted((r.posted_on.day, r.trip_count) for r in ledger.read().collect()) == [(1, 3), (2, 1), (3, 1)]
