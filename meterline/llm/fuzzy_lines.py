"""Near-equal lines across a corpus, by MinHash over character shingles.

The hashes of all shingles of a line are dealt into bins, and the smallest of
each bin form its signature.  Lines that agree in all bins of a band are
compared exactly, by their sets of shingles.  A band with many lines is cut into
blocks, and every two blocks are compared in a task of their own, so that no
pair is left out and no task holds more than two blocks.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from meterline.llm.components import connected_components
from meterline.llm.corpus import document_key, rekeyed, row_batches, stored, text_slices
from meterline.llm.textbytes import BYTE_STEP, WORD_STEP, mixed
from meterline.session import bounded_broadcast

SHINGLE_CHARS = 5
# Of two lines at the threshold, 97 in 100 share a band (1 - (1 - 0.8 ** 5) ** 9).
BANDS, BINS_PER_BAND = 9, 5
MIN_PERCENT = 80
# Lines of a band compared with each other, or with as many others, in one task.
BLOCK_LINES = 256
# More lines than this are compared all at once, counting so many shingles at a time.
CROWD_LINES = 16
SHINGLES_AT_ONCE = 4096

_EMPTY = np.uint64((1 << 64) - 1)


def shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the characters at every position of each line, ignoring case, and where each line's begin.

    A line shorter than a shingle is one shingle.  No line holds a line feed.
    """
    # Without lines there is nothing to hash.
    if not lines:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    text = "\n".join(line.ljust(SHINGLE_CHARS, "\0") for line in lines).lower() + "\n"
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    ends = np.flatnonzero(codes == 10)
    n = len(codes) - SHINGLE_CHARS + 1
    hashes = np.zeros(n, np.uint64)
    for k in range(SHINGLE_CHARS):
        hashes *= np.uint64(BYTE_STEP)
        hashes += codes[k : k + n]
    whole = np.ones(len(codes), bool)
    for k in range(SHINGLE_CHARS):
        whole[ends - k] = False
    lengths = np.diff(ends, prepend=-1) - SHINGLE_CHARS
    return mixed(hashes[whole[:n]]), np.concatenate([[0], np.cumsum(lengths)])


def band_keys(lines: list[str]) -> np.ndarray:
    """One number for each line (rows) and band (columns)."""
    hashes, first = shingle_hashes(lines)
    bins = BANDS * BINS_PER_BAND
    low = np.full(len(lines) * bins, _EMPTY)
    of_line = np.repeat(np.arange(len(lines)) * bins, np.diff(first))
    np.minimum.at(low, of_line + ((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64), hashes)
    low = low.reshape(-1, bins)
    # A bin without a shingle borrows from the next that has one, marked by the distance.
    for k in [*range(bins - 1, -1, -1)] * 2:
        following = low[:, (k + 1) % bins]
        borrows = (low[:, k] == _EMPTY) & (following != _EMPTY)
        low[borrows, k] = following[borrows] + np.uint64(WORD_STEP)
    keys = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None], len(lines), 0)
    for k in range(BINS_PER_BAND):
        keys = mixed(keys * np.uint64(BYTE_STEP) + low[:, k::BINS_PER_BAND])
    return keys.view(np.int64)


def with_bands(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """The rows with ``bands``, an array of the keys of their ``line``, in its place or beside it."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "line"):
            keys = band_keys(batch.column("line").to_pylist())
            bands = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), bands], [*others, "bands"])

    others = [c for c in lines.columns if c != "line" or keep_line]
    kept = lines.select(*others).schema
    return lines.mapInArrow(sign, kept.add("bands", ArrayType(LongType())))


class _Line:
    """A line to be compared, with what it has been linked to so far."""

    def __init__(self, key: int, bands: list[int], hashes: np.ndarray):
        self.key, self.bands, self.hashes, self.linked_to = key, bands, hashes, None

    @cached_property
    def shingles(self) -> np.ndarray:
        # Sorting so few numbers takes a tenth of the time of np.unique.
        hashes = np.sort(self.hashes)
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def root(self) -> _Line:
        line = self
        while line.linked_to:
            if line.linked_to.linked_to:
                line.linked_to = line.linked_to.linked_to
            line = line.linked_to
        return line

    def near(self, other: _Line, min_percent: int) -> bool:
        x, y = len(self.shingles), len(other.shingles)
        if 100 * min(x, y) < min_percent * max(x, y):
            return False
        both = np.sort(np.concatenate([self.shingles, other.shingles]))
        common = int(np.count_nonzero(both[1:] == both[:-1]))
        return 100 * common >= min_percent * (x + y - common)


def crowd_links(lines: list[_Line], min_percent: int) -> Iterator[tuple[_Line, _Line]]:
    """As many pairs of near lines as it takes to connect all that are near.

    The shingles that two lines share are counted for all pairs together, as
    the product of a table of lines and shingles with itself.
    """
    # Tasks that see the same lines then mostly find the same pairs.
    lines = sorted(lines, key=lambda line: line.key)
    sizes = np.array([len(line.shingles) for line in lines])
    _, shingles, uses = np.unique(np.concatenate([line.shingles for line in lines]), return_inverse=True, return_counts=True)
    order = np.argsort(shingles, kind="stable")
    # What only one line has is shared by no pair.
    order = order[uses[shingles[order]] > 1]
    owners, numbers = np.repeat(np.arange(len(lines)), sizes)[order], (np.cumsum(uses > 1) - 1)[shingles[order]]
    common = np.zeros((len(lines), len(lines)), np.int64)
    for start in range(0, int(np.count_nonzero(uses > 1)), SHINGLES_AT_ONCE):
        low, high = np.searchsorted(numbers, [start, start + SHINGLES_AT_ONCE])
        has = np.zeros((len(lines), numbers[high - 1] - start + 1), np.float32)
        has[owners[low:high], numbers[low:high] - start] = 1
        common += (has @ has.T).astype(np.int64)
    near = 100 * common >= min_percent * (sizes[:, None] + sizes - common)
    left = np.ones(len(lines), bool)
    for first in range(len(lines)):
        reached = [first] if left[first] else []
        left[first] = False
        for line in reached:
            found = np.flatnonzero(near[line] & left)
            left[found] = False
            reached.extend(found.tolist())
            yield from ((lines[line], lines[other]) for other in found)


def without_repeated_sets(shared: DataFrame) -> DataFrame:
    """The rows (``band, number, line_key`` and others) without bands that hold
    the same lines as a band with a lower number.

    Near-equal lines mostly share several bands, but need only one comparison.
    """
    sets = shared.groupBy("band", "number").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("line_key")).alias("members"))
    firsts = sets.groupBy("members", "size").agg(F.min(F.struct("number", "band")).alias("first"))
    return shared.join(firsts.select(F.col("first.band").alias("b")), F.col("band") == F.col("b"), "left_semi")


def near_lines(signed: DataFrame, lines: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Links ``a, b`` between lines whose shingle sets have a Jaccard similarity
    of at least ``min_percent`` percent.

    Where several such lines share a band, there are only as many links as it
    takes to connect them.
    ``signed`` has each distinct line once (``line_key, bands``); ``lines``
    gives the texts (``line_key, line``), repeated or not.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in text_slices(batches, "line"):
                hashes, first = shingle_hashes(batch.column("line").to_pylist())
                lines = (_Line(*keys, hashes[a:b]) for *keys, a, b in zip(*(batch.column(c).to_pylist() for c in ("line_key", "bands")), first, first[1:]))
                yield from zip(*(batch.column(c).to_pylist() for c in ("band", "low", "high", "block")), lines)

        def links() -> Iterator[tuple[int, tuple]]:
            for (band, low, high), group in itertools.groupby(rows(), lambda row: row[:3]):
                blocks = {low: [], high: []}
                for *_, block, line in group:
                    blocks[block].append(line)
                crowd = [line for lines in blocks.values() for line in lines]
                if len(crowd) > CROWD_LINES:
                    yield from ((1, (a.key, b.key)) for a, b in crowd_links(crowd, min_percent))
                    continue
                for a, b in itertools.combinations(blocks[low], 2) if low == high else itertools.product(blocks[low], blocks[high]):
                    # Lines that share several bands are compared in the first, and linked ones not at all.
                    if band == next(p for p, q in zip(a.bands, b.bands) if p == q) and a.root() is not b.root() and a.near(b, min_percent):
                        a.root().linked_to = b.root()
                        yield 1, (a.key, b.key)

        return row_batches(links(), pa.schema({"a": pa.int64(), "b": pa.int64()}))

    each = signed.select("line_key", F.posexplode("bands").alias("number", "band"))
    sizes = stored(each.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"), "shared_bands")
    shared = stored(each.join(sizes.select(rekeyed(F.col("band")).alias("b"), "size"), F.col("band") == F.col("b")).drop("b"), "lines_in_shared_bands")
    shared = stored(without_repeated_sets(shared), "compared_bands")
    keys = stored(shared.select(F.col("line_key").alias("k")).distinct(), "compared_lines")
    # As long as the keys fit every task, only the texts to be compared are shuffled.
    texts = lines.join(bounded_broadcast(keys), F.col("line_key") == F.col("k"), "left_semi").dropDuplicates(["line_key"])
    n_blocks = F.ceil(F.col("size") / BLOCK_LINES)
    placed = shared.withColumn("block", F.pmod(F.xxhash64("line_key"), n_blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1)))
    return (
        placed.join(with_bands(texts.select(F.col("line_key").alias("k"), "line"), keep_line=True), F.col("line_key") == F.col("k"))
        .select("band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "line_key", "bands", "line")
        .repartition("band", "low", "high").sortWithinPartitions("band", "low", "high")
        .mapInArrow(compare, "a long, b long")
    )


def deduplicate_lines(docs: DataFrame, min_percent: int = MIN_PERCENT, text: str = "text") -> DataFrame:
    """``doc_id, n_lines, n_removed, kept_text`` for each document.

    Of each group of equal or near-equal lines only the first stays: the one in
    the document with the smallest id, there the topmost.  Blank lines always
    stay.  A NULL text has no lines and stays NULL; rows without id come after
    all others; repeated rows count as one document; an empty table gives no rows.
    """
    rows = docs.select(document_key("doc_id", text).alias("doc_key"), F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    each = rows.select("doc_key", "doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line")).where(F.col("line").rlike(r"\S")).withColumn("line_key", F.xxhash64("line"))
    places = stored(with_bands(each.select("line_key", "doc_id", "doc_key", "place", "line")), "line_places")
    order = F.struct(F.col("doc_id").isNull().alias("late"), "doc_id", "doc_key", "place")
    placed = stored(places.groupBy("line_key").agg(F.min(order).alias("first"), F.count("*").alias("uses"), F.first("bands").alias("bands")), "lines")
    groups = stored(connected_components(near_lines(placed.select("line_key", "bands"), each.select("line_key", "line"), min_percent)), "line_groups")
    rooted = placed.select(rekeyed(F.col("line_key")).alias("line_key"), "first", "uses").join(groups, F.col("line_key") == F.col("node"), "left").withColumn("root", F.coalesce("root", "line_key"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("kept"), F.sum("uses").alias("total")).where("total > 1").select(rekeyed(F.col("root")).alias("r"), "kept")
    repeated = stored(rooted.join(firsts, F.col("root") == F.col("r")).select(F.col("line_key").alias("k"), F.col("kept.doc_key").alias("kept_doc"), F.col("kept.place").alias("kept_place")), "repeated_lines")
    gone = (
        places.select("doc_key", "place", "line_key").join(repeated, F.col("line_key") == F.col("k"))
        .where("doc_key != kept_doc or place != kept_place").groupBy(F.col("doc_key").alias("key")).agg(F.collect_set("place").alias("gone"))
    )
    lines = F.split("text", "\n")
    left = F.filter(F.transform(lines, lambda x, i: F.when(~F.array_contains("gone", i), x)), lambda x: x.isNotNull())
    return rows.join(gone, F.col("doc_key") == F.col("key"), "left").select(
        "doc_id", F.coalesce(F.size(F.filter(lines, lambda x: x.rlike(r"\S"))), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"),
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("kept_text"),
    )
