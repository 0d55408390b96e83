"""Words and word sequences of many texts at once, as numpy arrays.

The texts of an Arrow batch lie one behind the other in a single buffer.
Words are found there by their separator bytes and hashed by prefix sums, so
that no Python object is made per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes hashed at a time; bounds the memory that a long text takes, and what a worker keeps of it.
BLOCK = 1 << 17
# Odd multipliers of the rolling hashes over bytes and over words.
BYTE_STEP = 0x9E3779B97F4A7C15
WORD_STEP = 0xD1B54A32D192ED03


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BYTE_STEP))


class _Powers:
    """Powers of an odd number and of its inverse, modulo 2**64."""

    def __init__(self, step: int):
        self.steps = (step, pow(step, -1, 1 << 64))
        self.tables = [np.ones(1, np.uint64)] * 2

    def upto(self, n: int) -> list[np.ndarray]:
        if len(self.tables[0]) < n:
            for k, step in enumerate(self.steps):
                table = np.full(-(-n // BLOCK) * BLOCK, step, np.uint64)
                table[0] = 1
                self.tables[k] = np.cumprod(table, dtype=np.uint64)
        return self.tables


_BYTE_POWERS, _WORD_POWERS = _Powers(BYTE_STEP), _Powers(WORD_STEP)


def _is_space() -> np.ndarray:
    table = np.zeros(256, bool)
    table[[32, *range(9, 14)]] = True
    return table


def _is_ascii_mark() -> np.ndarray:
    """Every ASCII character that is neither a letter nor a digit."""
    return np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


SPACE, ASCII_MARK = _is_space(), _is_ascii_mark()
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


@dataclass
class Words:
    """Words of consecutive texts: byte ranges, hashes, and where each text's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # first[i]:first[i + 1] are the words of text i

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of the texts and their offsets; NULL counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    if data is None or not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, separators: np.ndarray = SPACE, lower: bool = False) -> Words:
    """The words of each text: the longest runs without a separator byte."""
    data, offsets = buffer_of(texts)
    if lower:
        data = _LOWER[data]
    inside = ~separators[data]
    before = np.empty_like(inside)
    before[:1], before[1:] = False, inside[:-1]
    edge = offsets[:-1][offsets[:-1] < len(data)]
    before[edge] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:], after[:-1] = False, inside[1:]
    edge = offsets[1:][offsets[1:] > 0]
    after[edge - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, starts, ends, _word_hashes(data, starts, ends), np.searchsorted(starts, offsets))


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + BLOCK, side="right")))
        high = ends[to - 1]
        powers, inverse = _BYTE_POWERS.upto(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(BYTE_CODES[data[low:high]] * powers[: high - low], out=sums[1:])
        begin = starts[at:to] - low
        out[at:to] = (sums[ends[at:to] - low] - sums[begin]) * inverse[begin]
        at = to
    return mixed(out)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words, by its first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    powers, inverse = _WORD_POWERS.upto(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[: len(hashes)], out=sums[1:])
    return mixed((sums[length:] - sums[:-length]) * inverse[:n])
