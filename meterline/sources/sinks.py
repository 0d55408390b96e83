"""Table sinks: whole-table overwrite, date-partitioned tables and
partition-level replacement.

A repeated write replaces the table.  A whole-table overwrite removes the old
files before it writes the new ones: if it fails, the table is incomplete
until the write is repeated.  Readers that must always find a complete table
need a new location for each write.  The format is a
parameter (Parquet by default); other connectors take their options through
``options`` (for example ``fmt="bigquery"`` with ``table`` and
``temporaryGcsBucket`` when that connector is on the classpath).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(
    df: DataFrame,
    location: str | None,
    fmt: str = "parquet",
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    options: dict[str, str] | None = None,
) -> None:
    """Write ``df`` as a table.  ``mode="overwrite"`` replaces the whole table."""
    writer = df.write.format(fmt).mode(mode).options(**(options or {}))
    if partition_by:
        # Static mode: an overwrite replaces every partition, whatever the
        # session default is.
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "static")
    if location is None:
        writer.save()
    else:
        writer.save(location)


def rebalanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows regrouped by the partition columns before a partitioned write.

    The ``rebalance`` hint shuffles rows so each partition value is written by
    few tasks (few, large files per folder instead of one file per input task
    and value), and adaptive execution splits any value holding a large share
    of the rows over several tasks and merges small ones.
    """
    return df.hint("rebalance", *partition_by)


def write_partitioned(
    df: DataFrame,
    location: str,
    partition_by: Sequence[str] = ("pickup_date",),
    fmt: str = "parquet",
    rebalance: bool = True,
) -> None:
    """Overwrite a table partitioned by ``partition_by``, one folder per value.

    With ``rebalance`` off no shuffle is added: each task writes a file for
    every value it holds, which suits inputs already laid out by that value.
    """
    out = rebalanced(df, partition_by) if rebalance else df
    write_table(out, location, fmt=fmt, mode="overwrite", partition_by=partition_by)


def replace_partitions(
    df: DataFrame, location: str, partition_by: Sequence[str] = ("pickup_date",), fmt: str = "parquet"
) -> None:
    """Replace only the partitions present in ``df``; all others stay as they are.

    Repeating the write with the same rows leaves the same table.
    """
    (
        rebalanced(df, partition_by)
        .write.format(fmt)
        .mode("overwrite")
        .partitionBy(*partition_by)
        .option("partitionOverwriteMode", "dynamic")
        .save(location)
    )


def read_table(
    spark: SparkSession,
    location: str,
    schema: StructType | None = None,
    fmt: str = "parquet",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a table written by these sinks, optionally with a declared schema
    (partition columns included) and in a given column order."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(location)
    if columns is not None:
        df = df.select(*columns)
    elif schema is not None:
        df = df.select(*schema.fieldNames())
    return df
