"""Kept lines against plain comparison of every pair of lines.  All lines are made up for the test."""

import random

import numpy as np
import pytest

from meterline.llm import fuzzy_lines
from meterline.llm.fuzzy_lines import deduplicate_lines, near_lines, with_bands, without_repeated_sets

SCHEMA = "doc_id long, text string, line string, place int"


def shingles(line):
    low = line.lower()
    return {low[i : i + 5] for i in range(max(1, len(low) - 4))}


def similarity(a, b):
    return len(a & b) / len(a | b)


def changed(rng, line, marks="#*+~"):
    """The line with single characters replaced, near its threshold of similarity."""
    own, chars = shingles(line), list(line)
    while True:
        at = rng.randrange(len(chars))
        before, chars[at] = chars[at], rng.choice(marks)
        if similarity(own, shingles("".join(chars))) < 0.8:
            chars[at] = before
            return "".join(chars)


def made_up_lines(kind, rng):
    word = lambda: "".join(rng.choice("abcdefghijklmnoprstuvwz") for _ in range(rng.randrange(2, 10)))
    if kind == "unspaced":
        return ["".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(rng.randrange(40, 80))) for _ in range(150)]
    if kind == "short":
        return [" ".join(word() for _ in range(rng.randrange(8, 16))) for _ in range(150)]
    shared = " ".join(word() for _ in range(18))
    return [f"{shared} {' '.join(word() for _ in range(10))}" for _ in range(150)]


@pytest.mark.parametrize("kind", ["unspaced", "short", "boilerplate"])
def test_links_are_those_of_plain_comparison(spark, monkeypatch, kind):
    # Bands then are cut into several blocks.
    monkeypatch.setattr(fuzzy_lines, "BLOCK_LINES", 16)
    rng = random.Random(6)
    lines = made_up_lines(kind, rng)
    lines += [changed(rng, line) for line in lines]
    rows = spark.createDataFrame(list(enumerate(lines)), "line_key long, line string")
    links = [(r.a, r.b) for r in near_lines(with_bands(rows), rows).collect()]
    sets = [shingles(line) for line in lines]
    want = {(i, k) for i in range(len(lines)) for k in range(i + 1, len(lines)) if similarity(sets[i], sets[k]) >= 0.8}
    assert len(want) >= 150 and {(min(pair), max(pair)) for pair in links} <= want
    group = list(range(len(lines)))
    for a, b in links:
        group = [group[b] if g == group[a] else g for g in group]
    assert sum(group[i] == group[k] for i, k in want) >= 0.9 * len(want)


def test_crowded_band_is_not_compared_pair_by_pair(monkeypatch):
    def one_by_one(*_):
        raise AssertionError("compared one by one")

    monkeypatch.setattr(fuzzy_lines._Line, "near", one_by_one)
    # Counted in several steps.
    monkeypatch.setattr(fuzzy_lines, "SHINGLES_AT_ONCE", 50)
    rng = random.Random(4)
    base, *others = made_up_lines("short", rng)[:20]
    lines = [*{changed(rng, base) for _ in range(200)}, base, *others]
    links = [(a.key, b.key) for a, b in fuzzy_lines.crowd_links(
        [fuzzy_lines._Line(i, [], fuzzy_lines.shingle_hashes([line])[0]) for i, line in enumerate(lines)], 80
    )]
    # All changed lines hang together through the first, and the others stay alone.
    assert len(links) == len(lines) - len(others) - 1
    assert all(similarity(shingles(lines[a]), shingles(lines[b])) >= 0.8 for a, b in links)


def test_two_lines_are_compared_as_sets():
    dice = random.Random(5)
    for _ in range(300):
        x, y = ([dice.randrange(12) for _ in range(dice.randrange(1, 40))] for _ in range(2))
        one, other = (fuzzy_lines._Line(0, [], np.array(hashes, np.uint64)) for hashes in (x, y))
        assert one.shingles.tolist() == sorted(set(x))
        assert one.near(other, 80) == (100 * len({*x} & {*y}) >= 80 * len({*x, *y}))


def test_same_lines_in_several_bands_are_compared_once(spark):
    bands = {(1, 50): [1, 2], (2, 40): [1, 2], (3, 30): [1, 2, 3], (4, 20): [2, 3], (5, 10): [1, 2, 3]}
    rows = [(line, number, band) for (number, band), lines in bands.items() for line in lines]
    left = without_repeated_sets(spark.createDataFrame(rows, "line_key long, number int, band long"))
    assert sorted(map(tuple, left.collect())) == sorted(row for row in rows if row[1] not in (2, 5))


def test_kept_lines(spark):
    rng = random.Random(2)
    base = made_up_lines("short", rng)[:40]
    copies = [changed(rng, line) for line in base for _ in range(3)]
    lines = base + copies + ["short", "Short", "shorter", "x", "", "   "]
    rows = [(i, "\n".join(rng.sample(lines, 6)), "clash", 1) for i in range(60)] + [(80, None, "clash", 1), (81, "", "clash", 1), (None, base[0], "clash", 1)]
    rows += [rows[7], (90, base[0], "clash", 1), (91, "字" * 50_000, "clash", 1)]
    got = {r.doc_id: r for r in deduplicate_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    # Groups of lines that are linked, directly or through others.
    group = {line: line for line in lines}
    for a in lines:
        for b in lines:
            if a.strip() and b.strip() and similarity(shingles(a), shingles(b)) >= 0.8:
                old, new = group[a], group[b]
                group = {line: new if g == old else g for line, g in group.items()}
    seen, missed, repeated = set(), 0, 0
    for i, text, *_ in sorted(rows[:60]):
        left = got[i].kept_text.split("\n")
        assert got[i].n_lines == sum(bool(line.strip()) for line in text.split("\n"))
        for line in text.split("\n"):
            if not line.strip() or group[line] not in seen:
                assert line in left
            else:
                repeated += 1
                missed += line in left
            seen.add(group[line])
    # A pair at the threshold is missed now and then.
    assert repeated > 100 and missed <= 0.05 * repeated
    assert got[80].kept_text is None and got[81].kept_text == "" and got[None].n_removed == 1 and got[91].n_removed == 0


def test_different_lines_stay(spark):
    different = [
        "https://example.com/docs/page-one", "https://example.com/news/other",
        "今天的天气非常好我们一起去公园里散步吧然后回家吃晚饭", "今天的天气非常好我们一起去公园里散步但是忘记带上雨伞和帽子",
        "QUJDREVGR0hJSktMTU5PUFFSU1RVVldYWVo", "QUJDREVGR0hJSktMmFhYWFhYmJiYmJjY2Nj",
    ]
    near = ["the committee will publish its annual report on water quality before summer", "the committee will publish its annual report on water quality before summers"]
    rows = [(i, line, line, 1) for i, line in enumerate(different + near)]
    got = {r.doc_id: r.n_removed for r in deduplicate_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: int(i == len(rows) - 1) for i in range(len(rows))}


def test_empty_table(spark):
    assert deduplicate_lines(spark.createDataFrame([], SCHEMA)).count() == 0
