"""Removal of long passages that an earlier document has already.

Documents are indexed by fixed blocks of words that do not overlap, and every
rolling window of a block's length probes that index.  A window is looked up
by its anchor, the word sequence in it with the smallest hash: equal windows
have equal anchors, and neighbouring windows mostly share theirs, so a text
sends one probe for about ten words.  Hits are extended over neighbouring
shared anchors, and only there are whole passages compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.corpus import document_key, rekeyed, stored, text_slices
from meterline.llm.textbytes import find_words, sequence_hashes

PASSAGE_WORDS = 50
ANCHOR_WORDS = 5
# Stands for a missing id: after all others.
NO_ID = (1 << 63) - 1


def block_words(passage: int) -> int:
    """The longest block of which every passage holds a whole one, wherever it starts."""
    return (passage + 1) // 2


def _anchors(hashes: np.ndarray, first: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all rolling blocks: hash, word number, and whether a fixed block has it."""
    grams = sequence_hashes(hashes, ANCHOR_WORDS)
    span = block - ANCHOR_WORDS + 1
    if len(grams) < span:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool)
    starts = np.arange(len(grams) - span + 1)
    text = np.searchsorted(first, starts, side="right") - 1
    starts, text = (x[starts + block <= first[text + 1]] for x in (starts, text))
    windows = np.lib.stride_tricks.sliding_window_view(grams, span)
    places = np.concatenate([np.zeros(0, np.int64), *(s + windows[s].argmin(axis=1) for s in np.array_split(starts, len(starts) // 100_000 + 1))])
    found, where = np.unique(places, return_inverse=True)
    fixed = np.zeros(len(found), bool)
    fixed[where[(starts - first[text]) % block == 0]] = True
    return grams[found], found, fixed


def _outlines(docs: DataFrame, passage: int) -> DataFrame:
    """Per document its number of words, a hash of them all, and its anchors."""
    block = block_words(passage)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = find_words(batch.column("text"))
            hashes, places, fixed = _anchors(words.hashes, words.first, block)
            cuts = np.searchsorted(places, words.first).astype(np.int32)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(cuts))
            lists = [pa.ListArray.from_arrays(pa.array(cuts), pa.array(v)) for v in (hashes.view(np.int64), (places - words.first[owner]).astype(np.int32), fixed)]
            whole = [int(sequence_hashes(words.hashes[a:b], b - a)[0]) if b > a else 0 for a, b in zip(words.first[:-1], words.first[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_key"), batch.column("doc_id"), pa.array(np.diff(words.first), pa.int64()), pa.array(np.array(whole, np.uint64).view(np.int64)), *lists],
                ["doc_key", "doc_id", "n_words", "content", "anchors", "places", "fixed"],
            )

    schema = "doc_key long, doc_id long, n_words long, content long, anchors array<long>, places array<int>, fixed array<boolean>"
    return docs.mapInArrow(scan, schema)


def _hits(outlines: DataFrame) -> DataFrame:
    """``key, hits``: the anchors of each document that another document has
    too, as (number in the document, word number, whether a fixed block has it)."""
    each = outlines.select("doc_key", "doc_id", F.posexplode(F.arrays_zip("anchors", "places", "fixed")).alias("turn", "a")).select(
        "doc_key", "doc_id", "turn", F.col("a.anchors").alias("anchor"), F.col("a.places").alias("place"), F.col("a.fixed").alias("fixed")
    )
    shared = (
        each.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.max("fixed").alias("indexed"))
        .where("low < high").select(rekeyed(F.col("anchor")).alias("found"), "indexed")
    )
    return each.join(shared, F.col("anchor") == F.col("found")).groupBy(F.col("doc_key").alias("key")).agg(
        F.sort_array(F.collect_set(F.struct("turn", "place", "indexed"))).alias("hits")
    )


def _stretches(hits: list[dict], n_words: int, passage: int) -> Iterator[tuple[int, int]]:
    """Word ranges that hold every passage shared with another document.

    Neighbouring hits form a run, which counts if the index has one of them;
    it may reach as far as blocks with these anchors do.
    """
    block = block_words(passage)
    turns, places, indexed = (np.array([h[c] for h in hits]) for c in ("turn", "place", "indexed"))
    for run in np.split(np.arange(len(turns)), np.flatnonzero(np.diff(turns) != 1) + 1):
        low = max(0, places[run[0]] + ANCHOR_WORDS - block)
        high = min(n_words, places[run[-1]] + block)
        if indexed[run].any() and high - low >= passage:
            yield int(low), int(high)


def _kept(words: list[bytes], starts: list[int], passage: int) -> tuple[int, str, str]:
    """Number of words removed, and hash and text of the others."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, np.array(starts, np.int64), 1)
    np.add.at(edges, np.array(starts, np.int64) + passage, -1)
    gone = np.cumsum(edges[:-1]) > 0
    left = b" ".join(w for w, g in zip(words, gone.tolist()) if not g) if starts else b" ".join(words)
    return int(gone.sum()), hashlib.sha256(left).hexdigest(), left.decode("utf-8", "replace")


def remove_repeated_passages(docs: DataFrame, passage: int = PASSAGE_WORDS, text: str = "text", with_text: bool = True) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` and, if asked for, ``kept_text``.

    A passage is ``passage`` consecutive words; each word is removed that lies
    in one which also starts in a document with a smaller id.  Passages are
    judged on the input, not on what is left.  The kept words are joined by
    single spaces.  A NULL or blank text has no words; rows without id come
    after all others; rows that share an id don't affect each other; an empty
    table gives no rows.
    """
    if passage < 2 * ANCHOR_WORDS:
        raise ValueError(f"a passage needs at least {2 * ANCHOR_WORDS} words")
    rows = docs.select(
        document_key("doc_id", text).alias("doc_key"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col(text).alias("text")
    )
    outlines = stored(_outlines(rows, passage), "outlines")
    # Of documents with the same words only the first can have anything new.
    firsts = outlines.groupBy("content", "n_words").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    copies = stored(
        outlines.select("doc_key", "doc_id", "content", "n_words").join(
            firsts.select(rekeyed(F.col("content")).alias("c"), F.col("n_words").alias("n"), "first_id"), (F.col("content") == F.col("c")) & (F.col("n_words") == F.col("n"))
        ).where("doc_id > first_id").select(F.col("doc_key").alias("copy")).distinct(),
        "copies",
    )
    hits = _hits(outlines.join(copies, F.col("doc_key") == F.col("copy"), "left_anti"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = find_words(batch.column("text"))
            out = []
            for k, (key, doc_id, body, copy, hits_) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("doc_key", "doc_id", "text", "is_copy", "hits")))):
                own = words.hashes[words.first[k] : words.first[k + 1]]
                stretches = [] if copy or not hits_ else list(_stretches(hits_, len(own), passage))
                starts = np.unique(np.concatenate([np.zeros(0, np.int64), *(np.arange(a, b - passage + 1) for a, b in stretches)]))
                if len(starts):
                    found = sequence_hashes(own, passage)[starts].view(np.int64)
                    out.append((key, doc_id, len(own), None, None, body, starts.tolist(), found.tolist()))
                    continue
                split = (body or "").encode("utf-8", "surrogatepass").split()
                gone = list(range(len(split) - passage + 1)) if copy else []
                removed, digest, left = _kept(split, gone, passage)
                out.append((key, doc_id, len(own), removed, digest, left if with_text else None, None, None))
            columns = zip(*out) if out else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names)

    names = ["doc_key", "doc_id", "n_words", "n_removed", "kept_sha256", "text", "starts", "passages"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int64())]
    judged = stored(
        rows.join(hits, F.col("doc_key") == F.col("key"), "left").join(copies, F.col("doc_key") == F.col("copy"), "left")
        .select("doc_key", "doc_id", "text", F.col("copy").isNotNull().alias("is_copy"), "hits")
        .mapInArrow(compare, "doc_key long, doc_id long, n_words long, n_removed long, kept_sha256 string, text string, starts array<int>, passages array<long>"),
        "compared",
    )
    each = judged.select("doc_key", "doc_id", F.explode(F.arrays_zip("starts", "passages")).alias("p")).select(
        "doc_key", "doc_id", F.col("p.starts").alias("at"), F.col("p.passages").alias("passage")
    )
    earliest = each.groupBy("passage").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    repeated = (
        each.join(earliest.select(rekeyed(F.col("passage")).alias("p"), "low"), F.col("passage") == F.col("p")).where("doc_id > low")
        .groupBy(F.col("doc_key").alias("key")).agg(F.collect_set("at").alias("gone"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            done = [_kept((t or "").encode("utf-8", "surrogatepass").split(), g or [], passage) for t, g in zip(batch.column("text").to_pylist(), batch.column("gone").to_pylist())]
            removed, digests, left = zip(*done) if done else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(removed, pa.int64()), pa.array(digests, pa.string()), pa.array(left if with_text else [None] * len(left), pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
            )

    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    open_ = judged.where("kept_sha256 is null").select("doc_key", "doc_id", "n_words", "text")
    finished = judged.where("kept_sha256 is not null").select("doc_id", "n_words", "n_removed", "kept_sha256", F.col("text").alias("kept_text"))
    result = finished.union(open_.join(repeated, F.col("doc_key") == F.col("key"), "left").select("doc_id", "n_words", "text", "gone").mapInArrow(cut, schema))
    result = result.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))
    return result if with_text else result.drop("kept_text")
