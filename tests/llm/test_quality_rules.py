"""Measures of the quality rules against a plain count in Python."""

import collections
import re

from meterline.llm.quality_rules import apply_quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    runs = list(zip(words, words[1:], words[2:]))
    counts = collections.Counter(runs)
    covered = {i + k for i, r in enumerate(runs) if counts[r] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_and_verdicts(spark):
    # Texts made up for the test: prose, shouting, tables, repetition and odd white space.
    prose = " ".join(f"the wörd{i} of text{i * 7 % 61}" for i in range(40))
    texts = [
        prose, None, "", " \x0b\x0c\r\n", "a b a b a b", "a b c a b c d", "x y z \U0001f600 q", prose.upper().replace(" ", "!! "),
        prose.replace(" ", " | "), "same line of words\n" * 60, "one two three\n\n \none two three\n", "w " * 30_000, prose,
    ]
    rows = [(i, t, 5, "clash") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, n_words int, _words string")).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        want = plain(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, i
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
    assert [i for i in got if got[i].kept] == [0, 12]
    assert "noise_ratio" in got[8].broken


def test_empty_table(spark):
    assert apply_quality_rules(spark.createDataFrame([], "doc_id long, text string")).count() == 0
