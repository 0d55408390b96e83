"""Token ids of a corpus in a compressed table that gives quick access to single documents.

Each document's ids are compressed on their own with one Zstandard dictionary
that all documents share, so that even a short text compresses well and can be
read without its neighbours.  The documents lie in ascending id order in
blocks; a block keeps the ids, token counts and byte offsets of its documents
beside their compressed frames.

A stored corpus is a folder with two Parquet tables:

``blocks``
    part, block, start (tokens of the part before the block), n_tokens,
    doc_ids, counts, ends (byte offset after each frame), frames.
``dictionary``
    one row: hash and bytes of the dictionary, bytes per id, end id.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import string
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from tokenizers import Tokenizer

from meterline.llm.corpus import text_slices

END_ID = 2
# Documents that the compression dictionary is trained on, ids taken from each, and its size.
SAMPLE_DOCUMENTS = 1_000
SAMPLE_IDS = 4_000
DICTIONARY_BYTES = 64 << 10
# Words, without signs at their end, whose ids a worker remembers.  It keeps them for later tasks of any kind, so they must leave room for those.
REMEMBERED_WORDS = 300_000
SIGNS = string.punctuation
LETTERS_AND_DIGITS = np.array([chr(code).lower().isalnum() for code in range(0x800)])
# The documents are dealt into at most so many runs of neighbouring ids.
MAX_PARTS = 4_096
DOCUMENTS_PER_PART = 5_000
BLOCK_TOKENS = 1 << 20

BLOCKS = (
    "part int, block int, start long, n_tokens long, "
    "doc_ids array<long>, counts array<long>, ends array<long>, frames binary"
)


class WordEncoder:
    """Encodes texts word by word, each different word of a batch only once.

    Only for tokenizers that drop white space, ignore case, never join tokens
    across white space, keep letters and digits apart from other signs and hand
    a run of the letters a-z to their model as it is: then a text's ids are those
    of its words, one after the other, and a word's ids are those of its
    lower-case stem and of the signs behind it.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.id_bytes = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.known: dict[bytes, bytes] = {}

    def __call__(self, text: str) -> bytes:
        """The text's ids, little-endian, in ``id_bytes`` bytes each."""
        return self.batch(pa.array([text.encode("utf-8", "surrogatepass")], pa.binary()).view(pa.string()))[0]

    def batch(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; a NULL has none."""
        words = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        each = words.flatten().dictionary_encode()
        parts = stems_and_signs(each.dictionary).dictionary_encode()
        ids = pa.array(self._ids(parts.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
        in_order = ids.take(pa.array(parts.indices.to_numpy().reshape(-1, 2)[each.indices.to_numpy()].ravel()))
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(in_order).to_numpy())])[2 * words.offsets.to_numpy()].tolist()
        joined = memoryview(in_order.buffers()[2] or b"")
        return [bytes(joined[start:end]) for start, end in zip(ends, ends[1:])]

    def _ids(self, parts: list[bytes]) -> list[bytes]:
        """The ids of each of these different parts of words."""
        found = list(map(self.known.get, parts))
        new = [part for part, ids in zip(parts, found) if ids is None]
        if not new:
            return found
        learned = self._learn(new)
        # The parts met first are the frequent ones; they stay.
        self.known.update(itertools.islice(learned.items(), max(0, REMEMBERED_WORDS - len(self.known))))
        return [learned[part] if ids is None else ids for part, ids in zip(parts, found)]

    def _learn(self, parts: list[bytes]) -> dict[bytes, bytes]:
        kind = "H" if self.id_bytes == 2 else "I"
        learned, others = {}, []
        for part in parts:
            # True for ASCII letters only, which need neither normalizing nor splitting.
            if part.isalpha():
                ids = [token.id for token in self.model.tokenize(part.decode())]
                learned[part] = struct.pack(f"<{len(ids)}{kind}", *ids)
            else:
                others.append(part)
        plain = [part.decode("utf-8", "replace") for part in others]
        for part, found in zip(others, self.tokenizer.encode_batch_fast(plain, add_special_tokens=False)):
            ids = found.ids
            learned[part] = struct.pack(f"<{len(ids)}{kind}", *ids)
        return learned


def stems_and_signs(words: pa.Array) -> pa.Array:
    """Two parts of each word, one after the other: the word in lower case (A-Z)
    up to the ASCII signs at its end, and these signs.

    The first part is the whole word where the signs don't follow a letter or
    digit, as they could then belong to one token with what is before them, and
    where it may hold a special token such as ``<|endoftext|>``.
    """
    special = pc.match_substring(words, "<|")
    words = pc.if_else(special, words, pc.ascii_lower(words))
    sizes, stems = (pc.binary_length(w).to_numpy().astype(np.int64) for w in (words, pc.ascii_rtrim(words, SIGNS)))
    ends = np.cumsum(sizes)
    starts = ends - sizes
    text = words.buffers()[2] or pa.py_buffer(b"")
    codes = np.concatenate([np.zeros(2, np.uint8), np.frombuffer(text, np.uint8)]).astype(np.int64)
    before, last = codes[starts + stems], codes[starts + stems + 1]
    # Two bytes hold any Latin, Greek or Cyrillic letter.
    letter = np.where(last < 0x80, last, np.where(before >> 5 == 0b110, (before & 0x1F) << 6 | last & 0x3F, 0))
    parted = (stems > 0) & LETTERS_AND_DIGITS[letter] & ~special.to_numpy(zero_copy_only=False)
    offsets = np.zeros(2 * len(words) + 1, np.int32)
    offsets[1::2] = np.where(parted, starts + stems, ends)
    offsets[2::2] = ends
    return pa.Array.from_buffers(pa.binary(), 2 * len(words), [None, pa.py_buffer(offsets), text])


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This process's encoder for a tokenizer file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def _trained_dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """A dictionary from about ``SAMPLE_DOCUMENTS`` documents, chosen by a hash of their ids.

    With too few to train on, their ids themselves serve; it affects only the
    compression, never what is read back.
    """
    every = max(1, docs.count() // SAMPLE_DOCUMENTS)
    picked = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).limit(2 * SAMPLE_DOCUMENTS)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in text_slices(batches):
            cut = [ids[: SAMPLE_IDS * encode.id_bytes] for ids in encode.batch(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(cut, pa.binary())], ["ids"])

    samples = sorted(bytes(r.ids) for r in picked.select("text").mapInArrow(sample, "ids binary").collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def _dictionary(raw: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(raw) if len(raw) >= 8 else None


def write_tokens(docs: DataFrame, location: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode the texts of ``docs`` and store them at ``location``, a new folder.

    ``tokenizer`` is a tokenizers file that every executor can read.  Each
    document gets ``end_id`` at its end; a NULL text has only that.  Rows that
    repeat an id are stored one after the other, rows without id first.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    raw = _trained_dictionary(docs, tokenizer)
    parts = int(min(MAX_PARTS, max(1, docs.count() // DOCUMENTS_PER_PART)))
    quantiles = docs.approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.1 / parts) if parts > 1 else []
    bounds = np.unique(np.array(quantiles, np.float64))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        pack = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(raw), write_content_size=True).compress
        end = int(end_id).to_bytes(encode.id_bytes, "little")
        for batch in text_slices(batches):
            ids = [ids + end for ids in encode.batch(batch.column("text"))]
            numbers = batch.column("doc_id").to_pylist()
            part = [0 if n is None else int(np.searchsorted(bounds, n, side="left")) for n in numbers]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int32()), batch.column("doc_id"), pa.array([len(x) // encode.id_bytes for x in ids], pa.int64()),
                 pa.array([pack(x) for x in ids], pa.binary())],
                ["part", "doc_id", "n_tokens", "frame"],
            )

    frames = docs.mapInArrow(compress, "part int, doc_id long, n_tokens long, frame binary")
    (
        frames.repartitionById(parts, F.col("part"))
        .sortWithinPartitions("part", F.asc_nulls_first("doc_id"), "n_tokens", "frame")
        .mapInArrow(_blocks, BLOCKS)
        .write.option("compression", "none").parquet(f"{location}/blocks")
    )
    about = [(hashlib.sha256(raw).hexdigest(), bytearray(raw), encoder(tokenizer).id_bytes, end_id)]
    docs.sparkSession.createDataFrame(about, "hash string, dictionary binary, id_bytes int, end_id int").coalesce(1).write.parquet(
        f"{location}/dictionary"
    )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gathers frames, sorted by part and id, into blocks of about ``BLOCK_TOKENS`` tokens."""
    part, block, start, held = None, 0, 0, []

    def full() -> pa.RecordBatch:
        ids, counts, frames = zip(*held)
        row = {
            "part": part, "block": block, "start": start, "n_tokens": sum(counts), "doc_ids": list(ids),
            "counts": list(counts), "ends": np.cumsum([len(f) for f in frames]).tolist(), "frames": b"".join(frames),
        }
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], list(row))

    for batch in batches:
        for p, i, n, frame in zip(*(batch.column(c).to_pylist() for c in range(4))):
            if held and (p != part or sum_held + n > BLOCK_TOKENS):
                yield full()
                block, start, held = (block + 1, start + sum_held, []) if p == part else (0, 0, [])
            if not held:
                part, sum_held = p, 0
            held.append((i, n, frame))
            sum_held += n
    if held:
        yield full()


def read_blocks(spark: SparkSession, location: str) -> DataFrame:
    """The blocks with ``base``: the number of tokens in all parts before."""
    blocks = spark.read.schema(BLOCKS).parquet(f"{location}/blocks")
    # At most MAX_PARTS rows, so that every task can have them all.
    totals = blocks.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    return blocks.join(F.broadcast(bases), "part")


def read_tokens(spark: SparkSession, location: str, with_ids: bool = True) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` and, if asked for, ``ids`` of every stored document.

    ``start`` counts the ids of all documents before it; the checksum is over
    the ids as little-endian unsigned 32-bit numbers.
    """
    about = spark.read.parquet(f"{location}/dictionary").first()
    raw, id_bytes = bytes(about.dictionary), about.id_bytes
    if hashlib.sha256(raw).hexdigest() != about.hash:
        raise ValueError(f"the dictionary in {location} is damaged")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor(dict_data=_dictionary(raw)).decompress
        for batch in batches:
            for row in batch.to_pylist():
                frames, starts = memoryview(row["frames"]), [0, *row["ends"]]
                at = row["base"] + row["start"] + np.cumsum([0, *row["counts"][:-1]])
                ids = (np.frombuffer(unpack(frames[a:b]), f"<u{id_bytes}").astype("<u4") for a, b in zip(starts, row["ends"]))
                sums, lists = [], []
                for x in ids:
                    sums.append(zlib.crc32(x))
                    if with_ids:
                        lists.append(x.astype(np.int64))
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(at, pa.int64()), pa.array(row["counts"], pa.int64()), pa.array(sums, pa.int64())]
                if with_ids:
                    columns.append(pa.array(lists, pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    return read_blocks(spark, location).mapInArrow(expand, schema)


def read_document(spark: SparkSession, location: str, doc_id: int) -> list[list[int]]:
    """The ids of the documents stored under one id, reading only their frames' blocks."""
    about = spark.read.parquet(f"{location}/dictionary").first()
    blocks = spark.read.schema(BLOCKS).parquet(f"{location}/blocks").where(F.array_contains("doc_ids", F.lit(doc_id).cast("long")))
    one = blocks.select(F.explode(F.arrays_zip("doc_ids", "ends", F.concat(F.array(F.lit(0).cast("long")), "ends").alias("starts"))).alias("d"), "frames")
    frames = one.where(F.col("d.doc_ids") == doc_id).select(
        F.expr("substring(frames, cast(d.starts as int) + 1, cast(d.ends - d.starts as int))").alias("frame")
    )
    unpack = zstandard.ZstdDecompressor(dict_data=_dictionary(bytes(about.dictionary))).decompress
    return [np.frombuffer(unpack(bytes(r.frame)), f"<u{about.id_bytes}").tolist() for r in frames.collect()]
