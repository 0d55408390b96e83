"""Cuts, rearranged texts and rebuilt texts against a plain version on Python strings."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterline.llm.fill_in_middle import CharacterIndex, fill_in_middle, original_text

SCHEMA = "doc_id long, text string, n long, form string"


def plain_row(doc_id, text, words):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]" if words else r"(?s).", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return (doc_id, len(units), "plain", None, None, text, text)
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    form = "spm" if h4 % 100 < 20 else "psm"
    out = f"<P>{prefix}<S>{suffix}<M>{middle}" if form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}"
    return (doc_id, len(units), form, len(prefix), len(middle), out, text)


@given(st.text(st.sampled_from("ab é字\U0001f600\n"), max_size=40))
def test_positions_in_bytes_and_characters(text):
    index = CharacterIndex(np.frombuffer(text.encode(), np.uint8))
    for k in range(len(text) + 1):
        at = len(text[:k].encode())
        assert (index.to_characters(at), index.to_bytes(k)) == (k, at)


@pytest.mark.parametrize("words", [True, False])
def test_rearranged_texts(spark, words):
    samples = ["plain words, and été 字字\U0001f600 mixed\r\n in", "x", "é", "<", "<P", "letters" * 3, "a<S>b", "S><<M", "\x00  end", None, ""]
    rows = [(i, samples[i % len(samples)], 1, "clash") for i in range(150)]
    rows += [(200, "ab é " * 60_000, 1, ""), (201, "字" * 50_000, 1, ""), rows[0], rows[0], (0, "another text", 1, ""), (None, "no id here", 1, "")]
    found = fill_in_middle(spark.createDataFrame(rows, SCHEMA), seed=7, words=words)
    got = [tuple(r) for r in found.withColumn("original", original_text()).collect()]
    assert sorted(got, key=repr) == sorted((plain_row(i, t, words) for i, t, *_ in rows), key=repr)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0
