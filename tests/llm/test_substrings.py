"""Removed passages against a brute-force search."""

import hashlib
import random

from meterline.llm.substrings import remove_repeated_passages

SCHEMA = "doc_id long, text string, content string"


def plain(rows, size):
    key = lambda i: (i is None, i or 0)
    first = {}
    split = [(i, (t or "").encode().split()) for i, t, _ in rows]
    for i, w in split:
        for k in range(len(w) - size + 1):
            run = tuple(w[k : k + size])
            first[run] = min(first.get(run, key(i)), key(i))
    for i, w in split:
        gone = {k + d for k in range(len(w) - size + 1) if first[tuple(w[k : k + size])] < key(i) for d in range(size)}
        left = b" ".join(x for k, x in enumerate(w) if k not in gone)
        yield str(i), len(w), len(gone), hashlib.sha256(left).hexdigest()


def test_passages(spark):
    rng = random.Random(4)
    some = lambda n: " ".join(rng.choice(["der", "die", "été", "x", "y"]) + str(rng.randrange(40)) for _ in range(n))
    shared = [some(n) for n in (49, 50, 51, 75, 130, 400)]
    rows = [(None, shared[5], "clash"), (3, None, "clash"), (4, " \n ", "clash")]
    for i in range(10, 90):
        parts = [some(rng.choice([0, 3, 30, 200]))]
        for _ in range(rng.randrange(4)):
            piece = rng.choice(shared).split()
            low = rng.choice([0, 0, 7])
            parts += [" \t".join(piece[low : len(piece) - rng.choice([0, 0, 11])]), some(rng.choice([0, 1, 60]))]
        rows.append((i, "\n".join(parts), "clash"))
    rows += [(200, rows[20][1], "clash"), (201, rows[20][1], "clash"), (201, rows[20][1], "clash"), (201, some(80), "clash"), (202, "a b " * 3000, "clash"), (203, "b a " * 200, "clash")]
    docs = spark.createDataFrame(rows, SCHEMA)
    for size in (50, 21):
        got = remove_repeated_passages(docs, size).collect()
        assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_sha256) for r in got) == sorted(plain(rows, size))
        assert all(hashlib.sha256(r.kept_text.encode()).hexdigest() == r.kept_sha256 for r in got)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
