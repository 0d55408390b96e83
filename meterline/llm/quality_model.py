"""A quality classifier that reads the bytes of a text.

A small convolutional network in numpy: learned filters slide over the bytes
of overlapping chunks that cover the whole document, each filter keeps its
strongest answer in a chunk, and the answers, averaged over the chunks, are
combined into the probability of a good text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.corpus import document_key, text_slices
from meterline.llm.textbytes import buffer_of

# Bytes of a chunk, and how many of them the next chunk repeats.
CHUNK, OVERLAP = 1_024, 64
# Network: numbers per byte, bytes per filter, filters, hidden units.
BYTE_SIZE, WIDTH, FILTERS, HIDDEN = 4, 8, 32, 16
# Labelled documents of each class to learn from, chunks taken of each at a time, and steps of learning.
LEARN_DOCUMENTS = 1_000
LEARN_CHUNKS = 4
STEPS = 700
BATCH_DOCUMENTS = 32
RATE = 0.01
KEEP_SCORE = 0.7
# Chunks answered at a time.
SWEEP = 32
_FOLDS, _HELD_FOLD = 4, 2


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for measuring: a fourth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % _FOLDS == _HELD_FOLD, F.lit(False))


def chunks_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every chunk and the number of its text; an empty text has one empty chunk."""
    lengths = np.diff(offsets)
    counts = np.maximum(1, -(-(lengths - OVERLAP) // (CHUNK - OVERLAP)))
    owner = np.repeat(np.arange(len(lengths)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return offsets[owner] + within * (CHUNK - OVERLAP), owner


class Network:
    """Parameters and their use; ``learn`` changes them, ``scores`` does not."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1 / math.sqrt(shape[0]), shape).astype(np.float32)
        self.bytes = rng.normal(0, 1, (257, BYTE_SIZE)).astype(np.float32)
        self.filters, self.bias = draw(WIDTH * BYTE_SIZE, FILTERS), np.zeros(FILTERS, np.float32)
        self.hidden, self.hidden_bias = draw(FILTERS + 1, HIDDEN), np.zeros(HIDDEN, np.float32)
        self.out, self.out_bias = draw(HIDDEN), np.zeros(1, np.float32)
        # Added to the answer: the classes' shares among all labelled documents.
        self.prior = 0.0

    def parameters(self) -> list[np.ndarray]:
        return [self.bytes, self.filters, self.bias, self.hidden, self.hidden_bias, self.out, self.out_bias]

    @staticmethod
    def cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The chunks as rows of byte codes; 256 stands behind the end of a text."""
        at = starts[:, None] + np.arange(CHUNK)
        inside = at < ends[:, None]
        codes = data[np.minimum(at, max(len(data) - 1, 0))] if len(data) else np.zeros(at.shape, np.uint8)
        return np.where(inside, codes, 256).astype(np.int16)

    def pooled(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest answer in each chunk, and where it was given."""
        best, where = [], []
        for k in range(0, len(chunks), SWEEP):
            x = self.bytes[chunks[k : k + SWEEP]]
            runs = np.lib.stride_tricks.sliding_window_view(x.reshape(len(x), -1), WIDTH * BYTE_SIZE, axis=1)[:, ::BYTE_SIZE]
            answers = np.ascontiguousarray(runs).reshape(-1, WIDTH * BYTE_SIZE) @ self.filters
            answers = answers.reshape(len(x), -1, FILTERS)
            where.append(answers.argmax(axis=1) if self.learning else None)
            best.append(answers.max(axis=1))
        pooled = np.maximum(np.concatenate(best) + self.bias, 0)
        return pooled, np.concatenate(where) if self.learning else pooled

    learning = False

    def _combined(self, pooled: np.ndarray, owner: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        counts = np.bincount(owner, minlength=len(sizes))[:, None]
        sums = np.zeros((len(sizes), FILTERS), np.float32)
        np.add.at(sums, owner, pooled)
        # Short texts answer fewer filters; their size tells them from monotonous ones.
        size = np.log1p(np.minimum(sizes, CHUNK))[:, None] / 7
        features = np.hstack([sums / counts, size]).astype(np.float32)
        hidden = np.tanh(features @ self.hidden + self.hidden_bias)
        return features, hidden, hidden @ self.out + self.out_bias[0], counts

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability of a good text for each text in the buffer."""
        starts, owner = chunks_of(data, offsets)
        pooled = [np.zeros((0, FILTERS), np.float32)]
        for k in range(0, len(starts), SWEEP):
            rows = slice(k, k + SWEEP)
            pooled.append(self.pooled(self.cut(data, starts[rows], offsets[owner[rows] + 1]))[0])
        answer = self._combined(np.concatenate(pooled), owner, np.diff(offsets))[2]
        return 1 / (1 + np.exp(-(answer.astype(np.float64) + self.prior)))

    def gradients(self, chunks: np.ndarray, owner: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        pooled, where = self.pooled(chunks)
        features, hidden, answer, counts = self._combined(pooled, owner, sizes)
        error = ((1 / (1 + np.exp(-answer)) - labels) / len(labels)).astype(np.float32)
        back = np.outer(error, self.out) * (1 - hidden**2)
        each = ((back @ self.hidden.T)[:, :FILTERS] / counts)[owner] * (pooled > 0)
        # Only the bytes under a filter's strongest answer have a share in it.
        spots = where[:, :, None] + np.arange(WIDTH)
        codes = np.take_along_axis(chunks[:, None, :], spots, axis=2)
        seen = self.bytes[codes].reshape(len(chunks), FILTERS, -1)
        filters = np.einsum("nf,nfk->kf", each, seen)
        to_bytes = (each[:, :, None] * self.filters.T[None]).reshape(-1, BYTE_SIZE)
        bytes_ = np.stack([np.bincount(codes.ravel(), to_bytes[:, d], 257) for d in range(BYTE_SIZE)], axis=1)
        return [bytes_, filters, each.sum(axis=0), features.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]

    def learn(self, texts: list[bytes], labels: np.ndarray, seed: int = 2) -> None:
        """Fit to whole texts, each seen through a few chunks from all over it."""
        rng, self.learning = np.random.default_rng(seed), True
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in self.parameters()]
        step = 0
        while step < STEPS:
            order = rng.permutation(len(texts))
            for k in range(0, len(order), BATCH_DOCUMENTS):
                chosen = order[k : k + BATCH_DOCUMENTS]
                data = np.frombuffer(b"".join(texts[i] for i in chosen), np.uint8)
                offsets = np.cumsum([0, *(len(texts[i]) for i in chosen)])
                starts, owner = chunks_of(data, offsets)
                mixed = rng.permutation(len(starts))
                mixed = mixed[np.argsort(owner[mixed], kind="stable")]
                place = np.arange(len(owner)) - np.searchsorted(owner, owner)
                rows = mixed[place < LEARN_CHUNKS]
                chunks = self.cut(data, starts[rows], offsets[owner[rows] + 1])
                step += 1
                rate = RATE * max(0.05, 1 - step / STEPS)
                for p, g, (m, v) in zip(self.parameters(), self.gradients(chunks, owner[rows], np.diff(offsets), labels[chosen]), moments):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
        self.learning = False


def train(docs: DataFrame, labels: DataFrame, documents: int = LEARN_DOCUMENTS) -> Network | float:
    """A network fitted to at most ``documents`` labelled documents of each class.

    They are chosen by a hash of their ids among those not held out.  Labels
    other than 0 and 1 are ignored.  Without documents of both classes the
    answer is a constant: the share of label 1, or 0.5 without any label.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & ~held_out()).select("doc_id", F.col("quality").cast("int").alias("quality")).distinct()
    counts = {r.quality: r["count"] for r in usable.groupBy("quality").count().collect()}
    chosen = None
    for label in (0, 1):
        some = usable.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
        chosen = some if chosen is None else chosen.union(some)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "quality", F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    found = sorted((r.doc_id, r.quality, bytes(r.text)) for r in rows.collect())
    answers = np.array([q for _, q, _ in found], np.float32)
    if len(set(answers.tolist())) < 2:
        return counts.get(1, 0) / sum(counts.values()) if counts else 0.5
    network = Network()
    network.learn([t for *_, t in found], answers)
    shown = answers.mean() / (1 - answers.mean())
    network.prior = math.log(counts[1] / counts[0] / shown)
    return network


def quality_scores(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """``doc_key, doc_id, held_out, score`` for each document.

    The score is the probability of label 1, from the bytes of the whole
    text alone.  NULL and empty texts are scored as empty texts; repeated
    rows get equal scores but for rounding; an empty table gives no rows.
    """
    network = train(docs.select("doc_id", F.col(text).alias("text")), labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = np.full(batch.num_rows, network) if isinstance(network, float) else network.scores(*buffer_of(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_key", "doc_id", "held_out")), pa.array(found, pa.float64())], ["doc_key", "doc_id", "held_out", "score"]
            )

    rows = docs.select(
        document_key("doc_id", text).alias("doc_key"), F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), F.col(text).alias("text")
    )
    return rows.mapInArrow(score, "doc_key long, doc_id long, held_out boolean, score double")


def keep_good(docs: DataFrame, labels: DataFrame, least: float = KEEP_SCORE) -> DataFrame:
    """The documents that score at least ``least``, with all their columns, in one scan.

    NULL and empty texts are scored as empty texts, repeated rows are judged
    alike, and an empty table gives no rows.
    """
    network = train(docs, labels)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = np.full(batch.num_rows, network) if isinstance(network, float) else network.scores(*buffer_of(batch.column("text")))
            yield batch.filter(pa.array(found >= least))

    return docs.mapInArrow(judge, docs.schema)
