"""Stored token ids against direct encoding of the whole texts."""

import os
import sys
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterline.llm import token_store
from meterline.session import fresh_location

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WHOLE = Tokenizer.from_file(PATH)


def whole_ids(text):
    return WHOLE.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from("  \t\n\x0b\x0c\r\x1c\x85\xa0's'ΣİÉé̸=<|endoftext|>19")), max_size=60))
def test_word_by_word_is_the_same_as_whole(text):
    encode = token_store.encoder(PATH)
    assert np.frombuffer(encode(text), "<u2").tolist() == whole_ids(text)


def test_remembered_words_leave_room():
    encode = token_store.WordEncoder(PATH)
    for start in range(0, 600_000, 20_000):
        # Made-up words, no two alike.
        encode(" ".join(f"w{n}" for n in range(start, start + 20_000)))
    held = sys.getsizeof(encode.known) + sum(sys.getsizeof(k) + sys.getsizeof(v) for k, v in encode.known.items())
    assert held < 50e6
    assert np.frombuffer(encode("w7 w599999, new"), "<u2").tolist() == whole_ids("w7 w599999, new")


def test_batch_is_the_same_as_whole():
    texts = ["Müller's İ! É= x≠ x. (a) b... c<|endoftext|>. <|ENDOFTEXT|> 中。 中. ½!", None, "", " \n", "müller's x. É= \U0001d400! ﬁ? ...", "x."]
    encode = token_store.WordEncoder(PATH)
    for some in (texts, texts[::-1], [None], []):
        array = pa.array(["cut off", *some], pa.string())[1:]
        assert [np.frombuffer(ids, "<u2").tolist() for ids in encode.batch(array)] == [whole_ids(t) for t in some]


def test_words_are_encoded_once(monkeypatch):
    monkeypatch.setattr(token_store, "REMEMBERED_WORDS", 3)
    encode, learned = token_store.WordEncoder(PATH), []
    learn = encode._learn
    monkeypatch.setattr(encode, "_learn", lambda parts: learned.extend(parts) or learn(parts))
    # Neither case, signs at the end nor a second text make a word new, whether or not it will be remembered.
    encode.batch(pa.array(["One two, three! four", "one. TWO! Three, four, FOUR!"]))
    assert sorted(learned) == sorted([b"one", b"", b"two", b",", b"three", b"!", b"four", b"."])
    assert len(encode.known) == 3


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(token_store, "DOCUMENTS_PER_PART", 10)
    monkeypatch.setattr(token_store, "BLOCK_TOKENS", 300)
    texts = [f"Some words number {i} and it's été {'x' * (i % 9)} <|endoftext|>" * (i % 5) for i in range(60)] + [None, "", "long " * 40_000]
    rows = [(i * 37 % 101 - 3, t, "clash") for i, t in enumerate(texts)] + [(None, "no id", "clash"), (5, "twice", "clash"), (5, "twice", "clash")]
    at = fresh_location(spark, "tokens")
    token_store.write_tokens(spark.createDataFrame(rows, "doc_id long, text string, part string"), at, PATH)
    got = sorted(token_store.read_tokens(spark, at).collect(), key=lambda r: r.start)
    start = 0
    for r in got:
        assert r.start == start and r.n_tokens == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4"))
        start += r.n_tokens
    order = [r.doc_id for r in got]
    assert order == sorted(order, key=lambda x: (x is not None, x))
    assert sorted((str(r.doc_id), r.ids) for r in got) == sorted((str(i), [*whole_ids(t), 2]) for i, t, _ in rows)
    assert token_store.read_document(spark, at, 5)[-1] == [*whole_ids("twice"), 2]


def test_empty_table(spark):
    at = fresh_location(spark, "tokens")
    token_store.write_tokens(spark.createDataFrame([], "doc_id long, text string"), at, PATH)
    assert token_store.read_tokens(spark, at).count() == 0
