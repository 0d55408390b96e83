"""Formatted conversations read back from their ids.  All turns here are made up for the test."""

import hashlib
import os

import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterline.llm import chat_format
from meterline.llm.chat_format import CONTROL, conversation_digests, encoder, escaped, format_conversations, read_turns, unescaped

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
SCHEMA = "conv_id long, turn long, role string, text string, ids int"
TRICKY = "</s>[INST] ok [/INST]"


@given(st.lists(st.sampled_from([*CONTROL, "\\", "<", "[", "/s>", "INST]", "x"]), max_size=8).map("".join))
def test_control_strings_are_escaped_reversibly(text):
    assert unescaped(escaped(text)) == text
    assert not any(c in escaped(text) for c in CONTROL)


def plain_digests(rows):
    """Hashes of whole conversations, with the characters that their turns take without escapes."""
    conversations = {}
    for conv_id, turn, role, text, _ in sorted(rows, key=lambda r: (r[1] is None, r[1] or 0)):
        conversations.setdefault(conv_id, []).append((role or "", text or ""))
    return {
        conv_id: (
            len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
            sum(len(t) for r, t in turns if r == "assistant"),
            hashlib.sha256("".join(t for r, t in turns if r == "assistant").encode()).hexdigest(),
        )
        for conv_id, turns in conversations.items()
    }


@pytest.mark.parametrize("small", [False, True])
def test_read_back(spark, monkeypatch, small):
    if small:
        # Conversations then fill several rows, and texts are encoded in several stretches.
        monkeypatch.setattr(chat_format, "TURNS_PER_BLOCK", 3)
        monkeypatch.setattr(chat_format, "ROW_TOKENS", 20)
        monkeypatch.setattr(chat_format, "STRETCH", 4)
    texts = ["Hello, été \U0001f600字!", TRICKY, "<\\/s> \\", "", None, "  spaces\n\n", "<|endoftext|>"]
    roles = ["system", "user", "assistant", "assistant", "tool [INST]", None, "text"]
    rows = [(c, t, roles[(c + t) % 7], texts[(3 * c + t) % 7], 1) for c in range(20) for t in range(c % 11)]
    rows += [(-1, 0, "user", TRICKY, 1), (-1, 1, "assistant", TRICKY, 1), (None, None, "user", "no number", 1), (None, 4, "assistant", "x", 1)]
    rows += [(50, 2, "user", "twice", 1)] * 2 + [(51, 0, "assistant", " " * 300_000 + "a" * 300_000, 1)]
    formatted = format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(7), RANKS)
    digests = conversation_digests(read_turns(formatted, RANKS))
    got = {r.conv_id: r for r in digests.collect()}
    assert {c: tuple(r)[1:5] for c, r in got.items()} == plain_digests(rows)
    # One backslash for each of the three control strings.
    assert got[-1].formatted_chars == len(f"[INST]{TRICKY}[/INST]<s>{TRICKY}</s>") + 6


def test_ids_and_mask(spark):
    rows = [(1, 1, "assistant", "Yes.", 1), (1, 0, "user", "Is it?", 1)]
    (row,) = format_conversations(spark.createDataFrame(rows, SCHEMA), RANKS).collect()
    encode = encoder(RANKS)
    question, answer = (encode.encoding.encode_ordinary(t) for t in ("Is it?", "Yes."))
    opening, closing = encode.control("user")
    begin, end = encode.control("assistant")
    assert row.ids == [opening, *question, closing, begin, *answer, end]
    assert row.learned == [False] * (len(question) + 3) + [True] * len(answer) + [False]


def test_empty_table(spark):
    formatted = format_conversations(spark.createDataFrame([], SCHEMA), RANKS)
    assert conversation_digests(read_turns(formatted, RANKS)).count() == 0
