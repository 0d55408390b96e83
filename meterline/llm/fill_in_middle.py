"""Rearranges texts so that a model learns to fill in a missing middle.

A text is cut at two places into prefix, middle and suffix, and the middle moves
to the end.  Cuts are counted in words or characters but made in UTF-8 bytes.
To convert between the two, only the characters of several bytes are recorded,
with the bytes they take beyond one; everything between them is arithmetic.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.corpus import text_slices
from meterline.llm.textbytes import buffer_of

# Each stands before its part of the text.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Texts in a hundred that are rearranged, and how many of those begin with the suffix.
REARRANGED_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20

ARRANGED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])


class CharacterIndex:
    """Converts between byte and character positions in UTF-8 data."""

    def __init__(self, data: np.ndarray):
        self.starts = np.flatnonzero(data >= 0xC0).astype(np.int32)
        lead = data[self.starts]
        extra = 1 + (lead >= 0xE0).astype(np.int32) + (lead >= 0xF0)
        # Bytes beyond one for each character, up to each recorded one.
        self.excess = np.concatenate([np.zeros(1, np.int32), np.cumsum(extra, dtype=np.int32)])

    def to_characters(self, at: int) -> int:
        """Characters before byte ``at``, where a character begins."""
        return at - int(self.excess[np.searchsorted(self.starts, at)])

    def to_bytes(self, at: int) -> int:
        """The byte at which character number ``at`` begins."""
        return at + int(self.excess[np.searchsorted(self.starts - self.excess[:-1], at)])


class Marks:
    """Finds the marked bytes before a position and the position of a marked byte, block by block."""

    BLOCK = 4096

    def __init__(self, marked: np.ndarray):
        self.marked = marked
        blocks = np.arange(0, len(marked), self.BLOCK)
        self.before = np.concatenate([[0], np.cumsum(np.add.reduceat(marked, blocks, dtype=np.int64))]) if len(marked) else np.zeros(1, np.int64)

    def count(self, at: int) -> int:
        block = at // self.BLOCK
        return int(self.before[block]) + int(np.count_nonzero(self.marked[block * self.BLOCK : at]))

    def find(self, number: int) -> int:
        block = int(np.searchsorted(self.before, number, side="right")) - 1
        start = block * self.BLOCK
        return start + int(np.flatnonzero(self.marked[start : start + self.BLOCK])[number - self.before[block]])


def unit_starts(data: np.ndarray, offsets: np.ndarray, words: bool) -> np.ndarray:
    """Marks the first byte of each unit: a run of A-Z and a-z (if ``words``), or any single character."""
    starts = (data & 0xC0) != 0x80
    if words:
        letter = _LETTER[data]
        starts[1:] &= ~(letter[1:] & letter[:-1])
        starts[offsets[:-1][np.diff(offsets) > 0]] = True
    return starts


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers below 2**32 that depend on nothing but the seed and the id (NULL: no digits)."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return np.frombuffer(digest, ">u4", 4).tolist()


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    words: bool = True,
    rearranged_percent: int = REARRANGED_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for each document.

    ``n`` counts the units between which a text may be cut: runs of A-Z and a-z
    and single other characters, or all single characters without ``words``.
    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``: the text as it is, as are all empty texts and those that hold a
    marker; their lengths are NULL.  A NULL text is empty.  Rows that repeat an
    id are cut by the same draws; other columns are ignored, an empty table
    gives no rows.
    """
    markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = buffer_of(batch.column("text"))
            units, characters = Marks(unit_starts(data, offsets, words)), CharacterIndex(data)
            rows = []
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                low, high = int(offsets[i]), int(offsets[i + 1])
                first = units.count(low)
                n = units.count(high) - first
                h1, h2, h3, h4 = draws(seed, doc_id)
                text = data[low:high].tobytes()
                if not text or h3 % 100 >= rearranged_percent or any(m in text for m in markers):
                    rows.append((n, "plain", None, None, text))
                    continue
                a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
                if words:
                    a, b = (units.find(first + cut) if cut < n else high for cut in (a, b))
                else:
                    start = characters.to_characters(low)
                    a, b = (characters.to_bytes(start + cut) for cut in (a, b))
                start, one, two = (characters.to_characters(at) for at in (low, a, b))
                prefix, middle, suffix = text[: a - low], text[a - low : b - low], text[b - low :]
                if h4 % 100 < suffix_first_percent:
                    form, pieces = "spm", (markers[1], suffix, markers[0], prefix, markers[2], middle)
                else:
                    form, pieces = "psm", (markers[0], prefix, markers[1], suffix, markers[2], middle)
                rows.append((n, form, one - start, two - one, b"".join(pieces)))
            columns = zip(zip(*rows), (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(values, kind) for values, kind in columns)], names)

    names = [field.split()[0] for field in ARRANGED.split(", ")]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(arrange, ARRANGED)


def original_text(output: str = "output", form: str = "form") -> Column:
    """The text that ``fill_in_middle`` was given, rebuilt from its output."""

    def between(after: str, before: str) -> Column:
        return F.substring_index(F.substring_index(output, before, 1), after, -1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (
        F.when(F.col(form) == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .when(F.col(form) == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(F.col(output))
    )
