"""Benchmark passages in training documents, found through a positional inverted index.

The index lies in the shared folder in segments, each holding the word
positions of a few thousand documents by word.  A benchmark phrase is looked
up in every segment: the position lists of its words, shifted by their place
in the phrase, are intersected from the rarest word on, so that nearly all
phrases end after one or two short lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.corpus import document_key, stored, text_slices
from meterline.llm.textbytes import ASCII_MARK, find_words, sequence_hashes

PHRASE_WORDS = 13
# A document is contaminated when at least so many of 100 words are hit.
MIN_PERCENT = 5
# Text of one segment, and benchmark text looked up at a time.
SEGMENT_BYTES = 4_000_000
BLOCK_CHARS = 4_000_000
# A segment is one row of megabytes, and a task holds those of a whole file.
SEGMENTS_PER_FILE = 8

SEGMENTS = (
    "segment string, doc_keys array<long>, doc_ids array<long>, first array<int>, "
    "terms array<long>, term_first array<int>, positions array<int>"
)


def index_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The stored index of ``docs``: per segment its documents with the number
    of their first word, and per word (by hash) its ascending positions."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, batch in enumerate(text_slices(batches, limit=SEGMENT_BYTES)):
            words = find_words(batch.column("text"), ASCII_MARK, lower=True)
            order = np.argsort(words.hashes, kind="stable").astype(np.int32)
            terms, first = np.unique(words.hashes[order], return_index=True)
            columns = {
                "doc_keys": batch.column("doc_key").to_numpy(zero_copy_only=False),
                "doc_ids": batch.column("doc_id"),
                "first": words.first.astype(np.int32),
                "terms": terms.view(np.int64),
                "term_first": np.append(first, len(order)).astype(np.int32),
                "positions": order,
            }
            name = f"{TaskContext.get().partitionId()}-{k}"
            lists = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v if isinstance(v, pa.Array) else pa.array(v)) for v in columns.values()]
            yield pa.RecordBatch.from_arrays([pa.array([name]), *lists], ["segment", *columns])

    rows = docs.select(document_key("doc_id", text).alias("doc_key"), F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    return stored(rows.mapInArrow(build, SEGMENTS), "postings", SEGMENTS_PER_FILE)


class Phrases:
    """The phrases of some benchmark items: every run of ``length`` words, or the whole of a shorter item."""

    def __init__(self, items: list[tuple[str, str]], length: int):
        words = find_words(pa.array([t for _, t in items], pa.string()), ASCII_MARK, lower=True)
        found: dict[tuple[int, int], tuple[np.ndarray, set[str]]] = {}
        for k, (item, _) in enumerate(items):
            own = words.hashes[words.first[k] : words.first[k + 1]]
            size = min(length, len(own))
            if size:
                for at, key in enumerate(sequence_hashes(own, size).tolist()):
                    found.setdefault((size, key), (own[at : at + size], set()))[1].add(item)
        self.items = [sorted(names) for _, names in found.values()]
        self.sizes = np.array([len(w) for w, _ in found.values()], np.int64)
        self.terms, places = np.unique(np.concatenate([w for w, _ in found.values()] or [np.zeros(0, np.uint64)]), return_inverse=True)
        self.first = np.concatenate([[0], np.cumsum(self.sizes)])
        self.places = places


def _occurrences(phrases: Phrases, terms: np.ndarray, term_first: np.ndarray, positions: np.ndarray, slack: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each phrase that occurs, with the positions where it starts.

    With ``slack`` its words may each stand up to so many places away from
    where the phrase, placed by its rarest word, has them.
    """
    if not len(terms) or not len(phrases.terms):
        return
    at = np.minimum(np.searchsorted(terms, phrases.terms), len(terms) - 1)
    there = terms[at] == phrases.terms
    counts = np.where(there, term_first[at + 1] - term_first[at], 0)[phrases.places]
    for k in np.flatnonzero(np.minimum.reduceat(counts, phrases.first[:-1]) > 0):
        low, high = phrases.first[k], phrases.first[k + 1]
        starts = None
        for place in np.argsort(counts[low:high], kind="stable"):
            term = at[phrases.places[low + place]]
            shifted = positions[term_first[term] : term_first[term + 1]] - place
            if starts is None:
                starts = shifted
            else:
                near = np.searchsorted(shifted, starts - slack)
                starts = starts[(near < len(shifted)) & (shifted[np.minimum(near, len(shifted) - 1)] <= starts + slack)]
            if not len(starts):
                break
        else:
            yield int(k), starts


def find_phrases(index: DataFrame, benchmark: DataFrame, length: int = PHRASE_WORDS, slack: int = 0) -> DataFrame:
    """Matches by document: ``doc_key, items`` (ids as strings) and ``hits``, ranges
    ``(start, end)`` of word numbers in the document.

    ``slack = 0`` gives exact phrases, a larger one proximity matches.  The
    benchmark is a set of questions put to the whole index; it is looked up in
    blocks of bounded size, however large it is.
    """
    questions = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text")).where("item_id is not null and text is not null")
    total = questions.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(total / BLOCK_CHARS) or 1
    found = None
    for block in range(blocks):
        part = questions.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        matches = _find(index, Phrases([(r.item_id, r.text) for r in part.collect()], length), slack)
        found = matches if found is None else found.union(matches)
    return found.groupBy("doc_key").agg(
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"), F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits")
    )


def _find(index: DataFrame, phrases: Phrases, slack: int) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys, first, terms, term_first, positions = (
                    batch.column(c)[row].values.to_numpy(zero_copy_only=False) for c in ("doc_keys", "first", "terms", "term_first", "positions")
                )
                items: dict[int, set[str]] = {}
                hits: dict[int, set[tuple[int, int]]] = {}
                for k, starts in _occurrences(phrases, terms.view(np.uint64), term_first, positions, slack):
                    size = int(phrases.sizes[k])
                    starts = starts[starts >= 0]
                    docs = np.searchsorted(first, starts, side="right") - 1
                    whole = starts + size <= first[docs + 1]
                    for doc, start in zip(docs[whole].tolist(), (starts - first[docs])[whole].tolist()):
                        items.setdefault(doc, set()).update(phrases.items[k])
                        hits.setdefault(doc, set()).add((start, start + size))
                ranges = [[{"start": a, "end": b} for a, b in _merged(hits[d])] for d in items]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[list(items)], pa.int64()), pa.array([sorted(v) for v in items.values()], pa.list_(pa.string())),
                     pa.array(ranges, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                    ["doc_key", "items", "hits"],
                )

    return index.select("doc_keys", "first", "terms", "term_first", "positions").mapInArrow(
        search, "doc_key long, items array<string>, hits array<struct<start:long,end:long>>"
    )


def _merged(ranges: set[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def contamination(docs: DataFrame, benchmark: DataFrame, length: int = PHRASE_WORDS, min_percent: int = MIN_PERCENT, text: str = "text") -> DataFrame:
    """``doc_key, doc_id, n_words, n_hit, items, contaminated`` for each document.

    Words are runs of letters, digits and non-ASCII characters, A-Z
    lower-cased.  A word is hit when it lies in an occurrence of ``length``
    consecutive words of an item, or of all words of a shorter item.  A
    document is contaminated when at least ``min_percent`` of 100 words are hit.
    NULL texts have no words; items without words or id match nothing;
    repeated rows each get their result; empty tables give no matches.
    """
    index = index_documents(docs, text)
    sizes = index.select(F.explode(F.arrays_zip(
        "doc_keys", "doc_ids", F.slice("first", 1, F.size("doc_keys")).alias("low"), F.slice("first", 2, F.size("doc_keys")).alias("high")
    )).alias("d")).select(
        F.col("d.doc_keys").alias("doc_key"), F.col("d.doc_ids").alias("doc_id"), (F.col("d.high") - F.col("d.low")).cast("long").alias("n_words")
    )
    # Ranges of several blocks may overlap: count each one beyond the furthest end before it.
    ordered = F.sort_array("hits")
    n_hit = F.aggregate(
        ordered, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda s, h: F.struct((s["n"] + F.greatest(F.lit(0), h["end"] - F.greatest(s["end"], h["start"]))).alias("n"), F.greatest(s["end"], h["end"]).alias("end")),
        lambda s: s["n"],
    )
    matches = find_phrases(index, benchmark, length).select("doc_key", F.sort_array("items").alias("items"), n_hit.alias("n_hit"))
    return sizes.join(matches, "doc_key", "left").select(
        "doc_key", "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words")), F.lit(False)).alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    bad = contamination(docs, benchmark, **options).where("contaminated").select(F.col("doc_key").alias("_bad")).distinct()
    return docs.join(bad, document_key() == F.col("_bad"), "left_anti")
