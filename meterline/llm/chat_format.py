"""Formats conversations as token ids with a mask of what a model should learn to say.

Every turn is encoded on its own and put between two ids that no text can
produce.  The mask covers what assistants say.  Ids stand for control strings
such as ``[INST]``; where a text holds such a string itself, a backslash is put
into it, and taken out again on reading.

A turn is written as ``[SYS]...[/SYS]``, ``[INST]...[/INST]`` (user) or
``<s>...</s>`` (assistant), or, with any other role, as
``[ROLE]name[/ROLE][TEXT]...[/TEXT]``.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterline.llm.corpus import row_batches, text_slices

# Opening and closing string of each kind of segment; their ids follow the vocabulary in this order.
SEGMENTS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
    "role": ("[ROLE]", "[/ROLE]"),
    "text": ("[TEXT]", "[/TEXT]"),
}
KINDS = list(SEGMENTS)
ROLES = ("system", "user", "assistant")
LEARNED = "assistant"
CONTROL = [string for pair in SEGMENTS.values() for string in pair]

# How the tokenizer parts a text before it joins bytes to tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters encoded at a time.
STRETCH = 100_000
# A stored row holds turns of one conversation: of a run of so many turn numbers, and about so many tokens.
TURNS_PER_BLOCK = 1_000
ROW_TOKENS = 1 << 20

_LONG, _TEXT = pa.int64(), pa.string()
FORMATTED = pa.schema({
    "conv_id": _LONG, "block": _LONG, "row": _LONG, "n_turns": _LONG, "ids": pa.list_(pa.int32()), "learned": pa.list_(pa.bool_()),
})
TURNS = pa.schema({
    "conv_id": _LONG, "block": _LONG, "row": _LONG, "place": _LONG, "role": _TEXT, "text": _TEXT, "learned_text": _TEXT, "formatted_chars": _LONG,
})
DIGESTS = pa.schema({
    "conv_id": _LONG, "n_turns": _LONG, "turns_sha256": _TEXT, "loss_chars": _LONG, "loss_sha256": _TEXT, "formatted_chars": _LONG,
})
_BARE = re.compile("|".join(re.escape(c[0]) + r"\\*" + re.escape(c[1:]) for c in CONTROL))
_ESCAPED = re.compile("|".join(re.escape(c[0]) + r"\\+" + re.escape(c[1:]) for c in CONTROL))


def escaped(text: str) -> str:
    """The text with one more backslash behind the first character of every control string."""
    return _BARE.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


class ChatEncoder:
    """Byte-level token ids from a file of ranks, and the ids of the control strings behind them."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.first_control = max(ranks.values()) + 1

    def control(self, kind: str) -> tuple[int, int]:
        opening = self.first_control + 2 * KINDS.index(kind)
        return opening, opening + 1

    def segment(self, kind: str, text: str) -> list[np.ndarray]:
        opening, closing = self.control(kind)
        text = escaped(text)
        pieces = (text[k : k + STRETCH] for k in range(0, len(text), STRETCH))
        return [np.array([opening]), *map(self.encoding.encode_to_numpy, pieces), np.array([closing])]

    def turn(self, role: str, text: str) -> np.ndarray:
        if role in ROLES:
            return np.concatenate(self.segment(role, text)).astype(np.int32)
        return np.concatenate(self.segment("role", role) + self.segment("text", text)).astype(np.int32)

    def learned(self, ids: np.ndarray) -> np.ndarray:
        """Marks the ids between those around what assistants say."""
        opening, closing = self.control(LEARNED)
        opens = ids == opening
        return np.cumsum(opens.astype(np.int8) - (ids == closing), dtype=np.int32) > opens

    def text(self, ids: np.ndarray) -> str:
        return self.encoding.decode_bytes(ids.tolist()).decode("utf-8")


_ENCODERS: dict[str, ChatEncoder] = {}


def encoder(path: str) -> ChatEncoder:
    """This process's encoder for a file of ranks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = ChatEncoder(path)
    return _ENCODERS[path]


def format_conversations(conversations: DataFrame, ranks: str) -> DataFrame:
    """``conv_id, block, row, n_turns, ids, learned``: the turns of each conversation, one behind the other.

    ``ranks`` is a ``.tiktoken`` file that every executor can read.  A
    conversation fills one row unless it is very long; then its rows follow each
    other by ``block`` and ``row``, and every turn is whole in one of them.

    Turns are put in order of ``turn``, NULL last; equal numbers by role and
    text, so that repeated rows follow each other and count each.  A NULL text or
    role is empty.  Other columns are ignored; an empty table gives no rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks)
        for batch in text_slices(batches):
            roles, texts = (batch.column(c).to_pylist() for c in ("role", "text"))
            turns = [encode.turn(role, text) for role, text in zip(roles, texts)]
            offsets = np.cumsum([0, *map(len, turns)], dtype=np.int32)
            ids = np.concatenate(turns) if turns else np.zeros(0, np.int32)
            lists = [pa.ListArray.from_arrays(offsets, pa.array(values)) for values in (ids, encode.learned(ids))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keys), *lists], [*keys, "ids", "learned"])

    keys = ["conv_id", "block", "turn", "role", "content"]
    turn = F.col("turn").cast("long")
    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.coalesce(F.floor(turn / TURNS_PER_BLOCK), F.lit((1 << 63) - 1)).alias("block"), turn.alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("content", F.xxhash64("text"))
    encoded = rows.mapInArrow(encode, "conv_id long, block long, turn long, role string, content long, ids array<int>, learned array<boolean>")
    return (
        encoded.repartition("conv_id", "block")
        .sortWithinPartitions("conv_id", "block", F.asc_nulls_last("turn"), "role", "content")
        .select("conv_id", "block", "ids", "learned")
        .mapInArrow(_joined_turns, from_arrow_schema(FORMATTED))
    )


def _joined_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins sorted turns of the same conversation and block to rows of about ``ROW_TOKENS`` tokens."""

    def rows() -> Iterator[tuple[int, tuple]]:
        key, row, size, held = None, 0, 0, []
        for batch in batches:
            ids, learned = batch.column("ids"), batch.column("learned")
            for i, found in enumerate(zip(batch.column("conv_id").to_pylist(), batch.column("block").to_pylist())):
                turn = [column[i].values.to_numpy(zero_copy_only=False) for column in (ids, learned)]
                if held and (found != key or size + len(turn[0]) > ROW_TOKENS):
                    yield size, (*key, row, len(held), *map(np.concatenate, zip(*held)))
                    row, size, held = (row + 1 if found == key else 0), 0, []
                key = found
                held.append(turn)
                size += len(turn[0])
        if held:
            yield size, (*key, row, len(held), *map(np.concatenate, zip(*held)))

    return row_batches(rows(), FORMATTED)


def read_turns(formatted: DataFrame, ranks: str) -> DataFrame:
    """``conv_id, block, row, place, role, text, learned_text, formatted_chars`` of every turn, from the ids.

    ``learned_text`` is the text under the mask; ``formatted_chars`` counts the
    characters of the turn with its control strings and backslashes.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoder(ranks)

        def rows() -> Iterator[tuple[int, tuple]]:
            for batch in batches:
                for i, at in enumerate(zip(*(batch.column(c).to_pylist() for c in ("conv_id", "block", "row")))):
                    ids, learned = (batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in ("ids", "learned"))
                    place, role, chars = 0, None, 0
                    for start, end in np.flatnonzero(ids >= decode.first_control).reshape(-1, 2).tolist():
                        kind = KINDS[(ids[start] - decode.first_control) // 2]
                        said, mask = ids[start + 1 : end], learned[start + 1 : end]
                        text = decode.text(said)
                        chars += len(text) + sum(map(len, SEGMENTS[kind]))
                        if kind == "role":
                            role = unescaped(text)
                            continue
                        under = text if mask.all() else decode.text(said[mask])
                        yield len(text), (*at, place, role if kind == "text" else kind, unescaped(text), unescaped(under), chars)
                        place, chars = place + 1, 0

        return row_batches(rows(), TURNS)

    return formatted.mapInArrow(decode, from_arrow_schema(TURNS))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars`` from ``read_turns``.

    The first hash is over role and text of each turn, each followed by a line
    feed, the second over all learned texts.  A hash takes the turns of a
    conversation one after the other, but never holds more than a few.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[int, tuple]]:
            turns = (turn for batch in batches for turn in zip(*(column.to_pylist() for column in batch.columns)))
            for conv_id, own in itertools.groupby(turns, lambda turn: turn[0]):
                n_turns, loss_chars, chars, whole, loss = 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                for _, role, text, learned, size in own:
                    n_turns, loss_chars, chars = n_turns + 1, loss_chars + len(learned), chars + size
                    whole.update(f"{role}\n{text}\n".encode())
                    loss.update(learned.encode())
                yield 1, (conv_id, n_turns, whole.hexdigest(), loss_chars, loss.hexdigest(), chars)

        return row_batches(rows(), DIGESTS)

    return (
        turns.repartition("conv_id").sortWithinPartitions("conv_id", "block", "row", "place")
        .select("conv_id", "role", "text", "learned_text", "formatted_chars")
        .mapInArrow(digest, from_arrow_schema(DIGESTS))
    )
