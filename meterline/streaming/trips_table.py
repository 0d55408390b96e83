"""The feed's trips as a table by pickup date that stays fast to read.

Every micro-batch appends a small file to each date it has trips of, or several if they are many.
Compaction joins the files of a date into few.  Readers notice neither: every
write goes to a folder of its own, and counts only once an empty file named
after it exists, which is created in one step when the write is complete.

    <root>/data/write=<name>/pickup_date=<date>/   trips
    <root>/index/<name>                            for each compaction, the write that holds each date
    <root>/done/<name>                             one empty file for each complete write

A reader takes the dates from the newest complete compaction and adds the
micro-batches after it.  A compaction that breaks off leaves no trace but unused
files, and a replayed micro-batch takes the place of its first attempt.  Files
that readers no longer need can be removed from outside.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from meterline.session import create_marker, names_in
from meterline.streaming.feed import INGESTED_COLUMNS, INGESTED_TABLE_SCHEMA

TRIPS_PER_FILE = 1_000_000
SCHEMA = StructType([*(INGESTED_TABLE_SCHEMA[c] for c in INGESTED_COLUMNS), StructField("write", StringType())])
INDEX = "pickup_date date, write string"


class TripsTable:
    """The table at ``root``.  ``append`` takes the accepted trips of each micro-batch of an ingestion."""

    def __init__(self, spark: SparkSession, root: str, trips_per_file: int = TRIPS_PER_FILE):
        self.spark, self.root, self.trips_per_file = spark, root.rstrip("/"), trips_per_file

    def append(self, trips: DataFrame, batch_id: int) -> None:
        self._write(self._dealt_by_file(trips.select(*INGESTED_COLUMNS)), self._name("batch", batch_id))

    def read(self) -> DataFrame:
        """Every trip appended so far, once."""
        return self._read(*self._current()).select(*INGESTED_COLUMNS)

    def files_by_date(self) -> DataFrame:
        """``pickup_date, file_count``: the files that a reader of each date opens."""
        files = self._read(*self._current()).select("pickup_date", F.col("_metadata.file_path").alias("file"))
        return files.distinct().groupBy("pickup_date").agg(F.count("*").alias("file_count"))

    def compact(self) -> bool:
        """Join the files of every date that got trips since the last compaction.

        A date gets one file for each started ``trips_per_file`` trips.  Micro-batches
        may be appended meanwhile.  Returns whether there was anything to do."""
        index, batches = self._current()
        if not batches:
            return False
        new = self._read({}, batches).groupBy("pickup_date").count().collect()
        touched = sorted(row.pickup_date for row in new)
        last = max(map(_number, batches))
        name = self._name("compact", last)
        if touched:
            rows = self.trips_of({d: w for d, w in index.items() if d in touched}, batches)
            self._write(self._dealt_by_file(rows), name, finished=False)
        self.spark.createDataFrame(list((index | dict.fromkeys(touched, name)).items()), INDEX).coalesce(1).write.parquet(f"{self.root}/index/{name}")
        create_marker(self.spark, f"{self.root}/done/{name}")
        return True

    def trips_of(self, index: dict, batches: Sequence[str]) -> DataFrame:
        """The trips that a compaction joins."""
        return self._read(index, batches).select(*INGESTED_COLUMNS)

    def _dealt_by_file(self, trips: DataFrame) -> DataFrame:
        """The trips with one task for each file to be written."""
        files, first = [], 0
        for date, count in trips.groupBy("pickup_date").count().orderBy("pickup_date").collect():
            number = -(-count // self.trips_per_file)
            files.append((date, first, number))
            first += number
        places = self.spark.createDataFrame(files, "pickup_date date, first int, number int")
        # One row for each date.
        placed = trips.join(F.broadcast(places), "pickup_date")
        file = F.col("first") + F.pmod(F.xxhash64("msg_id"), F.col("number")).cast("int")
        return placed.withColumn("file", file).repartitionById(max(first, 1), F.col("file")).select(*INGESTED_COLUMNS)

    def _name(self, kind: str, batch_id: int) -> str:
        return f"{kind}-{batch_id:012d}-{uuid.uuid4().hex}"

    def _write(self, rows: DataFrame, name: str, finished: bool = True) -> None:
        rows.write.partitionBy("pickup_date").parquet(f"{self.root}/data/write={name}")
        if finished:
            create_marker(self.spark, f"{self.root}/done/{name}")

    def _current(self) -> tuple[dict, list[str]]:
        """The write that holds each compacted date, and the micro-batches after the compaction."""
        done = names_in(self.spark, f"{self.root}/done")
        compactions = [name for name in done if name.startswith("compact")]
        index, last = {}, -1
        if compactions:
            last = _number(compactions[-1])
            rows = self.spark.read.schema(INDEX).parquet(f"{self.root}/index/{compactions[-1]}")
            index = {row.pickup_date: row.write for row in rows.collect()}
        attempts = {_number(name): name for name in done if name.startswith("batch")}
        return index, [name for number, name in attempts.items() if number > last]

    def _read(self, index: dict, batches: Sequence[str]) -> DataFrame:
        data = f"{self.root}/data"
        paths = [f"{data}/write={write}/pickup_date={date.isoformat()}" for date, write in index.items()]
        paths += [f"{data}/write={name}" for name in batches]
        if not paths:
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.schema(SCHEMA).option("basePath", data).parquet(*paths)


def _number(name: str) -> int:
    """The micro-batch that a write holds, or up to which it joins them."""
    return int(name.split("-")[1])
