"""Loads a folder of monthly trip files in mixed layouts, leaving out damaged ones.

The footers of all files are checked before any trip is read, so that a file
with a missing column or a wrong type neither stops the load midway nor fills a
column with NULL.  Accepted files are read with the types they store, files
with the same types together, and written as one table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, StructField, StructType, TimestampNTZType, TimestampType

from meterline.functions.features import instant_to_ntz
from meterline.schema import TRIP_COLUMNS, TRIP_SCHEMA, canonical_name
from meterline.sources.sinks import write_partitioned
from meterline.sources.trips import to_canonical

# Footers read at the same time.  Each is a small job of its own.
FOOTERS_AT_ONCE = 32
FILE_COLUMN = "file_name"
LOADED_SCHEMA = StructType([*TRIP_SCHEMA.fields, StructField(FILE_COLUMN, StringType())])


@dataclass(frozen=True)
class TripFile:
    """A delivered file and what is wrong with its columns (canonical names)."""

    path: str
    stored: StructType
    missing: tuple[str, ...]
    mistyped: tuple[str, ...]

    @property
    def name(self) -> str:
        """The file's name without folder and extension."""
        return self.path.rsplit("/", 1)[-1].removesuffix(".parquet")

    @property
    def accepted(self) -> bool:
        return not self.missing and not self.mistyped


def fits(stored: DataType, declared: DataType) -> bool:
    """Whether values of a stored type can be read as the declared one: times
    as times, text as text, and numbers of any width as numbers."""
    if isinstance(declared, TimestampNTZType):
        return isinstance(stored, (TimestampNTZType, TimestampType))
    if isinstance(declared, StringType):
        return isinstance(stored, StringType)
    return isinstance(stored, NumericType)


def check_file(spark: SparkSession, path: str) -> TripFile:
    """Compare the footer of one file with the trip record.  A file whose footer
    can't be read lacks every column."""
    try:
        stored = spark.read.parquet(path).schema
    except (PySparkException, Py4JJavaError):
        stored = StructType([])
    types = {canonical_name(f.name): f.dataType for f in stored}
    missing = sorted(c for c in TRIP_COLUMNS if c not in types)
    mistyped = sorted(f.name for f in TRIP_SCHEMA if f.name in types and not fits(types[f.name], f.dataType))
    return TripFile(path, stored, tuple(missing), tuple(mistyped))


def check_folder(spark: SparkSession, folder: str) -> list[TripFile]:
    """Every Parquet file in ``folder``, checked.  Reads footers only."""
    # Only the paths are asked for, so no file is opened to list them.
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folder).select("path")
    paths = sorted(row.path for row in listed.collect())
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        return list(pool.map(lambda path: check_file(spark, path), paths))


def read_files(spark: SparkSession, files: list[TripFile]) -> DataFrame:
    """The trips of accepted files as one table, with the name of their file."""
    layouts: dict[str, list[TripFile]] = {}
    for file in files:
        layouts.setdefault(file.stored.json(), []).append(file)
    trips = spark.createDataFrame([], LOADED_SCHEMA)
    for same in layouts.values():
        raw = spark.read.schema(same[0].stored).parquet(*[file.path for file in same])
        instants = [f.name for f in raw.schema if isinstance(f.dataType, TimestampType)]
        # Spark gives the name as part of a URL.
        name = F.url_decode(F.regexp_replace(F.regexp_replace("_metadata.file_name", r"\.parquet$", ""), r"\+", "%2B"))
        named = raw.withColumns({FILE_COLUMN: name, **{c: instant_to_ntz(c) for c in instants}})
        trips = trips.unionByName(to_canonical(named, LOADED_SCHEMA))
    return trips


def load_monthly_folder(spark: SparkSession, folder: str, location: str) -> DataFrame:
    """Write the trips of all sound files in ``folder`` as one table at ``location``.

    Returns one row per file: ``file_name``, ``accepted``, ``row_count`` (rows
    loaded), ``missing_columns`` and ``mistyped_columns``.  The table has a
    partition for each file, so a month that is delivered again can be replaced.
    """
    files = check_folder(spark, folder)
    # A task reads rows of few files, so they can stay where they are.
    write_partitioned(read_files(spark, [f for f in files if f.accepted]), location, [FILE_COLUMN], rebalance=False)
    report = spark.createDataFrame(
        [(f.name, f.accepted, list(f.missing), list(f.mistyped)) for f in files],
        f"{FILE_COLUMN} string, accepted boolean, missing_columns array<string>, mistyped_columns array<string>",
    )
    loaded = read_monthly_trips(spark, location, with_file=True).groupBy(FILE_COLUMN).agg(F.count("*").alias("row_count"))
    return report.join(F.broadcast(loaded), FILE_COLUMN, "left").select(
        FILE_COLUMN, "accepted", F.coalesce("row_count", F.lit(0)).alias("row_count"), "missing_columns", "mistyped_columns"
    )


def read_monthly_trips(spark: SparkSession, location: str, with_file: bool = False) -> DataFrame:
    """The table written by ``load_monthly_folder``."""
    return spark.read.schema(LOADED_SCHEMA).parquet(location).select(*TRIP_COLUMNS, *[FILE_COLUMN] * with_file)
