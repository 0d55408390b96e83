"""Helpers that depend on the running session: shared work folders and
size-checked broadcasts.

Nothing here changes session settings.  Work folders live under the shared
folder the cluster names in ``spark.checkpoint.dir``, so every executor sees
them and they survive the loss of any single machine.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped whole to every task.  A zone or
# route lookup is far below this; anything larger is joined by shuffling.
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set: configure a folder shared by all executors"
        )
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run's output."""
    return f"{shared_root(spark)}/meterline/{name}-{uuid.uuid4().hex}"


def file_system(spark: SparkSession, location: str):
    """The Hadoop file system that ``location`` lies in, and its path there."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty file, in one step that other readers see whole."""
    files, path = file_system(spark, location)
    files.create(path, False).close()


def names_in(spark: SparkSession, location: str) -> list[str]:
    """Names of the files and folders in a folder, sorted; none if it doesn't exist."""
    files, folder = file_system(spark, location)
    return sorted(status.getPath().getName() for status in files.listStatus(folder)) if files.exists(folder) else []


@contextmanager
def scratch_location(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder under the shared root that is removed at the end of the block."""
    location = fresh_location(spark, name)
    try:
        yield location
    finally:
        files, path = file_system(spark, location)
        files.delete(path, True)


def table_path(data_dir: str, table: str) -> str:
    """Location of a Parquet table ``table`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it is proven small.

    Counts the rows (one cheap job over a lookup-sized input) and returns
    ``broadcast(df)`` when there are at most ``max_rows``; otherwise returns
    ``df`` unchanged so the planner falls back to a shuffle join.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Used by iterative jobs so that a lost executor recomputes from the last
    checkpoint instead of replaying every earlier iteration.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint(eager=True)
