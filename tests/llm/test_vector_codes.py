"""Vector codes against a plain version that compares every part with every entry."""

import math
import random

import numpy as np
import pytest

from meterline.llm.vector_codes import assign, compress_vectors, reassign

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(vectors, parts, entries, rounds):
    """Codes and errors by id, and the codebooks; ``vectors`` maps ids to lists of one length."""
    width = len(next(iter(vectors.values()))) // parts
    points = {i: [[math.floor(256 * x) for x in v[p * width : (p + 1) * width]] for p in range(parts)] for i, v in sorted(vectors.items())}
    books = [[x[p] for x in list(points.values())[:entries]] for p in range(parts)]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            users = {}
            for x in points.values():
                users.setdefault(nearest(x[p], book)[1], []).append(x[p])
            books[p] = [[sum(c) // len(c) for c in zip(*users[k])] if k in users else e for k, e in enumerate(book)]
    found = {i: [nearest(x[p], books[p]) for p in range(parts)] for i, x in points.items()}
    return {i: (bytes(k for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("coarse", [True, False])
def test_codes(spark, coarse):
    rng = random.Random(3)
    # Coarse components give many equal distances.
    component = (lambda: rng.randrange(-3, 4) / 256) if coarse else (lambda: float(np.float32(rng.gauss(0, 0.2))))
    good = {3 * i - 50: [component() for _ in range(12)] for i in range(400)}
    odd = [(-99, None, 1, ""), (-98, [None] + [0.0] * 11, 1, ""), (-97, [math.nan] * 12, 1, ""), (-96, [0.0] * 11 + [-math.inf], None, "")]
    rows = [(i, v, i % 3 or None, "extra") for i, v in good.items()] + odd
    rng.shuffle(rows)
    codes, books = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), parts=4, entries=9, rounds=3)
    want, want_books = plain_codes(good, 4, 9, 3)
    assert {r.vec_id: (bytes(r.code), r.error) for r in codes.collect()} == want
    assert books.tolist() == want_books


def test_moved_entries_alone_suffice():
    rng = np.random.default_rng(4)
    for _ in range(200):
        points, before = rng.integers(-4, 5, (60, 2)), rng.integers(-4, 5, (7, 2))
        after = np.where(rng.random((7, 1)) < 0.4, rng.integers(-4, 5, (7, 2)), before)
        got = reassign(points, after, (after != before).any(1), *assign(points, before))
        assert all(np.array_equal(a, b) for a, b in zip(got, assign(points, after)))


def test_odd_shapes(spark):
    rows = [(1, [1.0, 2.0, 3.0], 1, ""), (1, [1.0, 2.0, 3.0], 1, ""), (None, [], 1, ""), (2, [3e38, -3e38], 1, "")]
    codes, books = compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=2)
    assert books.shape == (2, 4, 2)
    assert sorted((r.vec_id or 0, r.error) for r in codes.collect()) == [(0, 0), (1, 0), (1, 0), (2, 0)]
    for empty in ([], [(1, None, 1, "")]):
        codes, books = compress_vectors(spark.createDataFrame(empty, SCHEMA))
        assert codes.columns == ["vec_id", "label", "code", "error"] and codes.count() == 0
