"""Targets, permutations and taken words of a mixture against plain versions."""

import random

import pytest
from pyspark.sql import functions as F

from meterline.llm.mixing import mix, mixed_documents, permuted, source_targets


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    targets, open_, left = {}, list(names), 1.5 * sum(sizes.values())
    while open_:
        share = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        over = [s for s in open_ if share[s] > 2 * sizes[s]]
        if not over:
            return targets | share
        for s in over:
            targets[s] = 2 * sizes[s]
            left -= targets[s]
            open_.remove(s)
    return targets


@pytest.mark.parametrize("seed", range(4))
def test_targets(spark, seed):
    rng = random.Random(seed)
    sizes = {s: rng.choice([0, 3, 50, 900, 20_000]) + rng.randrange(9) for s in ["b", "a", "Z", "é", "src10", "src2", None]}
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    want = plain_targets(sizes)
    assert {r.source: r.target for r in got} == pytest.approx(want)


def test_permutation(spark):
    for size in (1, 2, 7, 1000):
        rows = spark.range(size).select(permuted(F.col("id"), F.lit(size).cast("long"), F.lit(3)).alias("p")).collect()
        assert sorted(r.p for r in rows) == list(range(size))


def test_mixture(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(rng.choice([0, 1, 5, 90, 700]))), rng.choice(["a", "a", "a", "b", "c", None]), i % 7) for i in range(150)]
    rows += [(500, None, "a", 1), rows[3], rows[3], (None, "no id here", "b", 1), (9, "same id", "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, block int")
    totals, pieces = mix(docs, block_words=64)
    got = totals.collect()
    assert len(got) == len(rows)
    by = {}
    for r in got:
        assert r.taken <= 2 * r.size
        by.setdefault((r.source_size, r.target), []).append(r.taken)
    for (size, target), taken in by.items():
        assert abs(sum(taken) - target) <= 1
    again = mix(docs.repartition(5), block_words=64)[0]
    assert sorted(map(str, again.collect())) == sorted(map(str, got))
    mixed = mixed_documents(docs, block_words=64)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(r.taken for r in got)


def test_empty_table(spark):
    totals, pieces = mix(spark.createDataFrame([], "doc_id long, text string, source string"))
    assert totals.count() == 0 and pieces.count() == 0
