"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; texts that share most of their word shingles
differ in few of them.  To find all fingerprints within a few bits of each
other without comparing every pair, each one is embedded as its bit counts
over 32 segments of two bits.  The Manhattan distance of two such vectors
never exceeds the number of differing bits, so near fingerprints lie in the
same or in adjacent cells of a grid over half of the segments.  Only rows that
meet in a cell are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.components import connected_components
from meterline.llm.corpus import document_key, rekeyed, stored, text_slices

SHINGLE_WORDS = 3
HASH_SEED = 42
# The grid halves the segments, and of two halves one differs by at most 1
# when the whole differs by at most 3.
MAX_BITS = 3
SEGMENTS_PER_HALF = 16
# Rows of a cell compared in one task; larger cells are dealt out in blocks.
CELL_BLOCK = 20_000
# Cells up to this size are compared pair by pair in one sweep.
SMALL_CELL = 32
_PIECE = 1 << 20


def _pieces(data: bytes) -> Iterator[bytes]:
    """The text in pieces of about a megabyte, cut at white space."""
    at = 0
    while len(data) - at > 2 * _PIECE:
        cuts = [c for c in (data.find(s, at + _PIECE, at + 2 * _PIECE) for s in (b" ", b"\n", b"\t")) if c >= 0]
        if not cuts:
            break
        yield data[at : min(cuts)]
        at = min(cuts)
    yield data[at:]


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS, seed: int = HASH_SEED) -> int:
    """The 64-bit SimHash of a text's word shingles, each counted as often as it occurs.

    A-Z are lower-cased.  A text of fewer words than a shingle has one
    shingle of all its words; one without words, or NULL, has fingerprint 0.
    """
    ones, total, carried = np.zeros(64, np.int64), 0, []
    for piece in _pieces((text or "").encode("utf-8", "surrogatepass").lower()):
        words = carried + piece.split()
        hashes = [
            xxhash.xxh64_intdigest(b" ".join(run), seed)
            for run in zip(*(islice(words, k, None) for k in range(shingle)))
        ]
        if hashes:
            table = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
            ones += np.unpackbits(table, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            total += len(hashes)
        carried = words[-(shingle - 1) :] if shingle > 1 else []
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(carried), seed) if carried else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS, text: str = "text") -> DataFrame:
    """``doc_key, doc_id, fingerprint`` (long) for each document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            prints = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_key"), batch.column("doc_id"), pa.array(prints.view(np.int64))],
                ["doc_key", "doc_id", "fingerprint"],
            )

    rows = docs.select(document_key("doc_id", text).alias("doc_key"), F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(scan, "doc_key long, doc_id long, fingerprint long")


def _cells(half: int) -> Column:
    """The grid cells of one half: its own, and for even bit counts the adjacent ones.

    Vectors at distance 1 have bit counts of different parity, so it is
    enough that the even one visits the cells around it.
    """
    bits = F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF)) if half == 0 else F.shiftrightunsigned("fingerprint", 32)
    pairs = F.lit(0x55555555)
    # Two-bit fields, each holding the number of set bits of its segment.
    counts = bits - F.shiftright(bits, 1).bitwiseAND(pairs)
    even = F.bit_count(bits) % 2 == 0
    visits = []
    for k in range(SEGMENTS_PER_HALF):
        field = F.shiftright(counts, 2 * k).bitwiseAND(F.lit(3))
        visits.append(F.when(even & (field < 2), counts + (1 << 2 * k)))
        visits.append(F.when(even & (field > 0), counts - (1 << 2 * k)))
    cell = lambda c: c.bitwiseOR(F.lit(half << 32))
    return F.array_compact(F.array(
        F.struct(cell(counts).alias("cell"), F.lit(True).alias("home")),
        *(F.when(v.isNotNull(), F.struct(cell(v).alias("cell"), F.lit(False).alias("home"))) for v in visits),
    ))


def _near(a: np.ndarray, b: np.ndarray, bits: int) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= bits


def _links_of_large(prints: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected among the fingerprints.

    Each one reached takes along all that are near it and not yet reached, so
    a dense group costs a few sweeps and yields one link per member.
    """
    rest, queue = np.unique(prints), []
    while len(rest):
        at = queue.pop() if queue else rest[0]
        near = _near(rest, at, bits)
        found = rest[near]
        found = found[found != at]
        if len(found):
            yield np.full(len(found), at), found
            queue.extend(found.tolist())
        rest = rest[~near]


def _links(cells: np.ndarray, prints: np.ndarray, home: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links among rows sorted by cell, those at home first."""
    edge = np.flatnonzero(np.diff(cells, prepend=cells[:1] - 1))
    sizes = np.diff(np.append(edge, len(cells)))
    large = sizes > SMALL_CELL
    for start, size in zip(edge[large], sizes[large]):
        if home[start]:
            yield from _links_of_large(prints[start : start + size], bits)
    keep = np.repeat(~large, sizes)
    cells, prints, home = cells[keep], prints[keep], home[keep]
    step = 1
    rows = np.flatnonzero(home)
    while len(rows := rows[rows + step < len(cells)]) and len(rows := rows[cells[rows] == cells[rows + step]]):
        near = rows[_near(prints[rows], prints[rows + step], bits)]
        if len(near):
            yield prints[near], prints[near + step]
        step += 1


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints, enough to connect all that
    a chain of steps of at most ``max_bits`` differing bits connects.

    ``max_bits`` may be 0 to 3; the grid would miss wider links.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be between 0 and {MAX_BITS}")
    visits = prints.select("fingerprint").distinct().select(
        "fingerprint", F.explode(F.concat(_cells(0), _cells(1))).alias("at")
    ).select("fingerprint", "at.cell", "at.home")
    # A cell that more fingerprints share than one task should compare is
    # split into blocks, and every two blocks meet in a task.
    crowded = (
        visits.groupBy("cell").count().where(F.col("count") > CELL_BLOCK)
        .select(rekeyed(F.col("cell")).alias("crowd"), F.ceil(F.col("count") / CELL_BLOCK).alias("blocks"))
    )
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    dealt = (
        visits.join(crowded, F.col("cell") == F.col("crowd"), "left")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select(
            "fingerprint", "home",
            F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
        )
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = [np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool)]

        def found(parts):
            for a, b in _links(*parts, max_bits):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x.astype(np.uint64).view(np.int64)) for x in (a, b)], ["a", "b"]
                )

        for batch in batches:
            new = (
                batch.column("cell").to_numpy(),
                batch.column("fingerprint").to_numpy().view(np.uint64),
                batch.column("home").to_numpy(zero_copy_only=False),
            )
            held = [np.concatenate(x) for x in zip(held, new)]
            # The last cell may go on in the next batch.
            last = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            yield from found([x[:last] for x in held])
            held = [x[last:] for x in held]
        yield from found(held)

    return (
        dealt.repartition("cell")
        .sortWithinPartitions("cell", F.desc("home"))
        .mapInArrow(compare, "a long, b long")
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, text: str = "text") -> DataFrame:
    """``doc_key, doc_id, fingerprint, component_id`` for each document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest id reachable over links.  A NULL
    or blank text has fingerprint 0 and is linked like any other.  Repeated
    rows keep their number; a row without id belongs to a component but never
    names it.  An empty table gives no rows.
    """
    prints = stored(fingerprints(docs, shingle, text), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    roots = connected_components(near_fingerprints(prints, max_bits))
    classes = (
        classes.join(roots, F.col("fingerprint") == F.col("node"), "left")
        .select("fingerprint", F.coalesce("root", "fingerprint").alias("root"), "least_id")
    )
    named = classes.groupBy("root").agg(F.min("least_id").alias("component_id")).withColumn("root", rekeyed(F.col("root")))
    named = (
        classes.join(named, "root")
        .select(rekeyed(F.col("fingerprint")).alias("fingerprint"), "component_id")
    )
    return prints.join(named, "fingerprint").select("doc_key", "doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, **options) -> DataFrame:
    """The documents without their near-duplicates: of each component the one with the smallest id.

    Of several texts under that id the one with the smallest key stays; rows
    without id stay only where their whole component lacks one.
    """
    groups = near_duplicates(docs, **options)
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "doc_key")
    group = F.struct("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")))
    kept = groups.groupBy(group.alias("g")).agg(F.min(rank).alias("first")).select(F.col("first.doc_key").alias("doc_key"))
    keyed = docs.withColumn("_doc_key", document_key())
    return (
        keyed.join(kept.distinct(), F.col("_doc_key") == F.col("doc_key"), "left_semi")
        .dropDuplicates(["_doc_key"])
        .drop("_doc_key")
    )
