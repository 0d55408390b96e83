"""Compaction of the feed's trips: no reader misses a trip or finds one twice."""

import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from meterline.plans import runs
from meterline.sources.trips import read_feed
from meterline.streaming import feed
from meterline.streaming.trips_table import SCHEMA, TripsTable
from support import normalise, sf_dir
from test_streaming import chunk_glob, feed_chunks, lose_last_commit


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


class Failing(TripsTable):
    """Its compactions fail when they come to the last date."""

    def trips_of(self, index, batches):
        trips = super().trips_of(index, batches)
        last = trips.agg(F.max("pickup_date")).first()[0]
        stop = F.when(F.col("pickup_date") == last, F.raise_error(F.lit("made to fail"))).otherwise(F.col("fare_amount"))
        return trips.withColumn("fare_amount", stop)


def test_readers_notice_no_compaction(spark, feed_chunks):
    zones = runs.zones(spark, sf_dir("odd"))
    root = tempfile.mkdtemp(prefix="compact-")
    table, failing = TripsTable(spark, f"{root}/table", trips_per_file=500), Failing(spark, f"{root}/table")
    assert table.read().count() == 0 and not table.compact()

    def ingest(upto):
        feed.start_feed_ingest(
            spark, chunk_glob(feed_chunks, upto), zones, root, max_files_per_trigger=1, write_trips=table.append
        ).awaitTermination()
        kept, _ = feed.route_feed_trips(feed.first_copies(read_feed(spark, chunk_glob(feed_chunks, upto))), zones)
        return rows(kept)

    want = ingest(2)
    assert rows(table.read()) == want
    opened = table.read()
    with pytest.raises(PySparkException):
        failing.compact()
    assert rows(table.read()) == want
    assert table.compact() and not table.compact()
    assert rows(table.read()) == want == rows(opened)
    # The last micro-batch comes again after it has been compacted.
    lose_last_commit(root)
    assert ingest(2) == rows(table.read())
    want = ingest(5)
    assert rows(table.read()) == want
    lose_last_commit(root)
    ingest(5)
    assert rows(table.read()) == want
    assert table.compact()
    assert rows(table.read()) == want
    trips = {r.pickup_date: r["count"] for r in table.read().groupBy("pickup_date").count().collect()}
    assert {r.pickup_date: r.file_count for r in table.files_by_date().collect()} == {d: -(-n // 500) for d, n in trips.items()}


def test_micro_batch_adds_one_file_to_a_date(spark):
    table = TripsTable(spark, tempfile.mkdtemp(prefix="append-") + "/table")
    values = {c: F.lit(None).cast(SCHEMA[c].dataType) for c in feed.INGESTED_COLUMNS}
    values |= {"msg_id": F.col("id"), "pickup_date": F.date_add(F.lit("2023-01-01").cast("date"), F.pmod("id", F.lit(3)).cast("int"))}
    trips = spark.range(0, 900, 1, 8).select(*[value.alias(name) for name, value in values.items()])
    table.append(trips, 0)
    assert [r.file_count for r in table.files_by_date().collect()] == [1, 1, 1]
    table.append(trips.where("id < 0"), 1)
    assert table.read().count() == 900
