"""Trip, feed and zone readers.

Each physical layout is read with its declared schema, so no file is scanned
for inference, and then mapped by name to the canonical record and cast.
Reading several layouts as one table is a ``unionByName`` of those mapped
reads, which Catalyst prunes and filters per branch.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterline.schema import (
    CURRENT_LAYOUT,
    FEED_LAYOUT,
    FEED_SCHEMA,
    LEGACY_LAYOUT,
    TRIP_SCHEMA,
    ZONE_LAYOUT,
    ZONE_SCHEMA,
    canonical_name,
)

log = logging.getLogger(__name__)

LAYOUTS = {"current": CURRENT_LAYOUT, "legacy": LEGACY_LAYOUT}


def _as_list(paths: str | Iterable[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def to_canonical(df: DataFrame, target: StructType = TRIP_SCHEMA) -> DataFrame:
    """Rename delivered columns to canonical names (ignoring case) and cast
    them to the target types.  Target columns the input lacks become NULL."""
    by_name = {canonical_name(c): c for c in df.columns}
    cols: list[Column] = []
    for field in target:
        source = by_name.get(field.name)
        value = F.col(f"`{source}`") if source is not None else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def layout_casts(layout: StructType, target: StructType = TRIP_SCHEMA) -> list[tuple[str, str, str]]:
    """Columns whose stored type in ``layout`` differs from the declared
    canonical type: ``(canonical name, stored type, declared type)``."""
    declared = {f.name: f.dataType for f in target}
    out = []
    for field in layout:
        name = canonical_name(field.name)
        if name in declared and declared[name] != field.dataType:
            out.append((name, field.dataType.simpleString(), declared[name].simpleString()))
    return out


def read_layout(spark: SparkSession, paths: str | Sequence[str], layout: StructType) -> DataFrame:
    """Read trip files of one physical layout as canonical trips."""
    casts = layout_casts(layout)
    if casts:
        log.info("casting stored types to declared types: %s", casts)
    raw = spark.read.schema(layout).parquet(*_as_list(paths))
    return to_canonical(raw)


def scan_trip_files(
    spark: SparkSession,
    current: str | Sequence[str] = (),
    legacy: str | Sequence[str] = (),
    verify: bool = True,
) -> DataFrame:
    """One canonical trip table over files of both layouts.

    Every input row appears once; nothing is filtered or deduplicated.  With
    ``verify`` the files' footers are checked against each layout's
    declaration first (a mismatch raises) and the columns that are cast from
    their stored type are logged.
    """
    if verify:
        given = {name: files for name, files in (("current", current), ("legacy", legacy)) if _as_list(files)}
        for layout_name, column, stored_type, declared in layout_type_rows(spark, given):
            log.info("%s layout: %s stored as %s, read as %s", layout_name, column, stored_type, declared)
    parts = []
    if _as_list(current):
        parts.append(read_layout(spark, current, CURRENT_LAYOUT))
    if _as_list(legacy):
        parts.append(read_layout(spark, legacy, LEGACY_LAYOUT))
    if not parts:
        raise ValueError("no trip files given")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def layout_type_report(spark: SparkSession, paths: dict[str, str | Sequence[str]]) -> DataFrame:
    """Per layout, the columns whose stored type differs from the declared
    canonical type.  ``paths`` maps a layout name ("current", "legacy") to its
    files; the footers are checked against the layout's declaration."""
    return spark.createDataFrame(
        layout_type_rows(spark, paths),
        "layout string, column_name string, stored_type string, declared_type string",
    )


def layout_type_rows(
    spark: SparkSession, paths: dict[str, str | Sequence[str]]
) -> list[tuple[str, str, str, str]]:
    """``layout_type_report`` as plain rows (file metadata only, no job)."""
    rows = []
    for layout_name, files in paths.items():
        layout = LAYOUTS[layout_name]
        stored = spark.read.parquet(*_as_list(files)).schema
        stored_types = {f.name.lower(): f.dataType for f in stored}
        for field in layout:
            found = stored_types.get(field.name.lower())
            if found is not None and found != field.dataType:
                raise ValueError(
                    f"{layout_name} files store {field.name} as {found.simpleString()}, "
                    f"layout declares {field.dataType.simpleString()}"
                )
        for name, stored_type, declared in layout_casts(layout):
            rows.append((layout_name, name, stored_type, declared))
    return rows


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup from Parquet, under canonical names."""
    raw = spark.read.schema(ZONE_LAYOUT).parquet(path)
    return _zones_canonical(raw)


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup from UTF-8 CSV with a header row.

    The schema is declared, so the file is read once and values such as the
    string "N/A" stay strings.  Unquoted empty fields are NULL; leading and
    trailing blanks are kept.
    """
    raw = (
        spark.read.schema(ZONE_LAYOUT)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return _zones_canonical(raw)


def _zones_canonical(raw: DataFrame) -> DataFrame:
    return raw.select(
        *[
            F.col(src.name).cast(dst.dataType).alias(dst.name)
            for src, dst in zip(ZONE_LAYOUT, ZONE_SCHEMA)
        ]
    )


def read_feed(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Feed messages as a batch table under canonical names."""
    raw = spark.read.schema(FEED_LAYOUT).parquet(*_as_list(paths))
    return to_canonical(raw, FEED_SCHEMA)


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path``.  The streaming file source lists a
    folder or a glob; a single file is given as a one-name glob."""
    head, _, name = path.rstrip("/").rpartition("/")
    if not name or any(ch in name for ch in "*?[{"):
        return path
    return f"{head}/[{name[0]}]{name[1:]}"


def read_feed_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Feed messages as a stream over a folder or glob of Parquet files, read
    in file order (``maxFilesPerTrigger`` bounds each micro-batch)."""
    reader = spark.readStream.schema(FEED_LAYOUT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return to_canonical(reader.parquet(path), FEED_SCHEMA)
