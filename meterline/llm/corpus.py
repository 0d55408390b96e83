"""Shared pieces of the corpus operators: table access, the two word
definitions, and slicing Arrow batches by the size of their texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.session import fresh_location, table_path

# White space that separates words: space, tab, line feed, vertical tab, form
# feed and carriage return.
SPACE_PATTERN = r"[ \x09-\x0D]+"
# Text handled at a time inside a task, in characters or bytes.
SLICE_BYTES = 2_000_000


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def words_of(text: Column) -> Column:
    """Array of the words of a text (none for NULL)."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_PATTERN), "")


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Identifies a document by id and text together.

    Tables may repeat an id, with the same or another text, or lack it; rows
    that agree in both are the same document and get the same result.
    """
    return F.xxhash64(F.lit("document"), F.col(doc_id), F.col(text))


def stored(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then read finished files, whichever executors have been lost
    since, and prune columns that they don't use.  Tasks hold many rows of a file
    at once, so tables with rows of megabytes need a limit (0: none).
    """
    location = fresh_location(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def rekeyed(column: Column) -> Column:
    """The same number under an expression the planner takes for a new key.

    A table grouped by a key is already dealt out by it, and a join on that
    key would then be unable to split a hot one; behind this expression the
    join deals out both sides itself and adaptive execution can split them.
    """
    return column.bitwiseXOR(F.lit(0).cast("long"))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about ``limit`` characters of text;
    a longer text comes alone and whole."""
    for batch in batches:
        start, size = 0, 0
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        for i, length in enumerate(lengths):
            if size and size + length > limit:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += length
        if start < batch.num_rows:
            yield batch.slice(start)


def row_batches(rows: Iterable[tuple[int, tuple]], schema: pa.Schema, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Batches of rows, each given with its size, that hold about ``limit`` together."""
    held, size = [], 0
    for weight, row in rows:
        held.append(row)
        size += weight
        if size > limit or len(held) >= 10_000:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*rows), schema)], schema=schema)
