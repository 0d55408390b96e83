"""Compresses vectors to a few bytes: each is cut into parts, and each part is
replaced by the number of the nearest entry of a codebook learned for it.

Learning alternates between assigning the parts and moving every entry to the
mean of its parts.  A part keeps the exact distance to its entry.  While that
entry stays where it is, only entries that moved can be nearer, so the part is
compared with those alone; a part whose own entry moved looks at all of them.

All arithmetic is on whole numbers, so results do not depend on how the vectors
are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.corpus import stored, text_slices
from meterline.session import scratch_location

PARTS = 16
ENTRIES = 64
ROUNDS = 2
# A component is stored as the whole number of steps of 1/256 below it.
STEPS = 256
# Components beyond this many steps count as that many, so that distances fit in 64 bits.
LARGEST = 1 << 26

# Parts as 32-bit numbers, their entries as 16-bit and distances as 64-bit numbers.
# Rows with sums have nothing else.
STATE = "vec_id long, label string, steps binary, code binary, distances binary, sums binary"
CODES = "vec_id long, label string, code binary, error long"


def whole_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is there and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector).isNotNull() & finite)


def to_steps(components: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(components.astype(np.float64) * STEPS), -LARGEST, LARGEST).astype(np.int32)


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of every point (rows) to every entry (columns)."""
    reach = int(max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0)))
    # Floating-point products are faster, and exact while all sums stay below 2**53.
    if 4 * points.shape[1] * reach**2 < 1 << 53:
        points, entries = points.astype(np.float64), entries.astype(np.float64)
    return ((points**2).sum(1)[:, None] - 2 * (points @ entries.T) + (entries**2).sum(1)).astype(np.int64)


def assign(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, the first of equally near ones, and its distance."""
    distances = squared_distances(points, entries)
    code = distances.argmin(1)
    return code, distances[np.arange(len(points)), code]


def reassign(
    points: np.ndarray, entries: np.ndarray, moved: np.ndarray, code: np.ndarray, distance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The same as ``assign``, for points assigned before the entries marked in ``moved`` moved."""
    code, distance = code.copy(), distance.copy()
    lost, active = moved[code], np.flatnonzero(moved)
    kept = np.flatnonzero(~lost)
    code[lost], distance[lost] = assign(points[lost], entries)
    if len(active) and len(kept):
        rival, away = assign(points[kept], entries[active])
        rival = active[rival]
        nearer = (away < distance[kept]) | ((away == distance[kept]) & (rival < code[kept]))
        code[kept[nearer]], distance[kept[nearer]] = rival[nearer], away[nearer]
    return code, distance


def _numbers(column: pa.Array, kind: type, *shape: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), *shape)


def _packed(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _assigned(batch: pa.RecordBatch, codebooks: np.ndarray, moved: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts, nearest entries and distances of a batch of stored vectors."""
    parts, _, width = codebooks.shape
    points = _numbers(batch.column("steps"), np.int32, parts, width).astype(np.int64)
    if moved is None:
        found = [assign(points[:, p], codebooks[p]) for p in range(parts)]
    else:
        code, distance = _numbers(batch.column("code"), np.uint16, parts), _numbers(batch.column("distances"), np.int64, parts)
        found = [reassign(points[:, p], codebooks[p], moved[p], code[:, p], distance[:, p]) for p in range(parts)]
    return points, np.stack([c for c, _ in found], 1).astype(np.uint16), np.stack([d for _, d in found], 1)


def _sum_up(state: DataFrame, codebooks: np.ndarray, moved: np.ndarray | None) -> DataFrame:
    """The state with every part assigned, and a row from each task with the sums and counts of its parts by entry."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in text_slices(batches, "steps"):
            points, code, distance = _assigned(batch, codebooks, moved)
            for p in range(parts):
                order = np.argsort(code[:, p], kind="stable")
                used, first = np.unique(code[order, p], return_index=True)
                sums[p, used, :width] += np.add.reduceat(points[order, p], first)
                sums[p, used, width] += np.diff([*first, len(order)])
            columns = [*(batch.column(c) for c in names[:3]), _packed(code), _packed(distance), pa.nulls(len(code), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names)
        nothing = [pa.nulls(1, kind) for kind in (pa.int64(), pa.string(), *[pa.binary()] * 3)]
        yield pa.RecordBatch.from_arrays([*nothing, _packed(sums[None])], names)

    names = [field.split()[0] for field in STATE.split(", ")]
    return state.mapInArrow(run, STATE)


def _means(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry at the mean of its parts, rounded down."""
    parts, entries, width = codebooks.shape
    sums = np.zeros(parts * entries * (width + 1), np.int64)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(sums)
        for batch in batches:
            total += _numbers(batch.column("sums"), np.int64, len(total)).sum(0)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(total[at], pa.int64())], ["at", "total"])

    added = state.where(F.col("sums").isNotNull()).select("sums").mapInArrow(add, "at long, total long")
    # As many rows as the codebooks have numbers.
    for at, total in added.groupBy("at").agg(F.sum("total")).collect():
        sums[at] = total
    sums = sums.reshape(parts, entries, width + 1)
    count = sums[..., width:]
    return np.where(count > 0, sums[..., :width] // np.maximum(count, 1), codebooks)


def compress_vectors(
    vectors: DataFrame, vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, code, error`` for each vector, and the codebooks.

    ``code`` has one byte for each part (two, the higher first, if there are
    more than 256 entries); ``error`` is the squared distance between the vector
    and its entries, in steps of 1/256.  The axes of the codebooks are part,
    entry and component.  They start from the vectors with the smallest ids; an
    entry that no part uses stays.

    Vectors that are NULL or hold a NULL or non-finite component are left out.
    Shorter vectors are filled up with zeros, and so is the last part if the
    parts don't divide the length.  Repeated rows count each, a NULL id comes
    last, other columns are ignored.  Without vectors the result is empty.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(
        vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col(vector).cast("array<double>").alias("v")), "v"
    )
    width = -(-(rows.agg(F.max(F.size("v"))).first()[0] or 1) // parts)
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "v").limit(entries).collect()
    codebooks = np.zeros((len(first), parts * width), np.int64)
    for entry, row in zip(codebooks, first):
        entry[: len(row.v)] = to_steps(np.array(row.v))
    codebooks = codebooks.reshape(-1, parts, width).transpose(1, 0, 2)
    if not first:
        return spark.createDataFrame([], CODES), codebooks

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("v")
            steps = np.zeros((len(lists), parts * width), np.int32)
            steps[np.arange(parts * width) < lists.value_lengths().to_numpy()[:, None]] = to_steps(lists.flatten().to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), _packed(steps)], ["vec_id", "label", "steps"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "steps"):
            _, code, distance = _assigned(batch, codebooks, moved)
            code = code.astype(np.uint8 if len(first) <= 256 else ">u2")
            columns = [batch.column("vec_id"), batch.column("label"), _packed(code), pa.array(distance.sum(1), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    moved = None
    state = rows.mapInArrow(quantise, "vec_id long, label string, steps binary")
    with scratch_location(spark, "vector_codes") as folder:
        for number in range(rounds):
            _sum_up(state, codebooks, moved).write.parquet(f"{folder}/{number}")
            written = spark.read.schema(STATE).parquet(f"{folder}/{number}")
            means = _means(written, codebooks)
            moved, codebooks = (means != codebooks).any(2), means
            state = written.where(F.col("sums").isNull())
        return stored(state.mapInArrow(finish, CODES), "vector_codes"), codebooks
