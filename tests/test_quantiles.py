"""Exact per-group order statistics against a brute-force computation,
including a group holding most of the rows, ties, NULLs and tiny groups."""

import math
import random

import pandas as pd
import pytest

from meterline.operators.quantiles import exact_group_quantile


def brute(rows, q):
    df = pd.DataFrame(rows, columns=["g", "v"]).dropna(subset=["v"])
    out = {}
    for g, part in df.groupby("g", dropna=False):
        vals = sorted(part["v"])
        k = max(1, math.ceil(q * len(vals)))
        out[None if pd.isna(g) else g] = (len(vals), vals[k - 1])
    return out


def make_rows(seed=3):
    rnd = random.Random(seed)
    rows = [("hot", float(rnd.randint(0, 500))) for _ in range(20000)]  # one group with most rows, many ties
    rows += [(f"g{i}", rnd.random()) for i in range(200) for _ in range(rnd.randint(1, 30))]
    rows += [("nulls", None), ("nulls", 2.0), ("nulls", None), (None, 5.0), (None, 1.0)]
    rows += [("one", 7.0)]
    return rows


@pytest.mark.parametrize("q", [0.5, 0.1, 0.9, 1.0])
@pytest.mark.parametrize("accuracy,max_ranked", [(10_000, 200_000), (20, 200_000), (10_000, 50), (20, 7)])
def test_matches_brute_force(spark, q, accuracy, max_ranked):
    # small max_ranked forces the histogram refinement, down to one-value bins
    rows = make_rows()
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {
        r.g: (r.n, r.quantile)
        for r in exact_group_quantile(df, ["g"], "v", q, accuracy=accuracy, max_ranked=max_ranked, bins=16).collect()
    }
    assert got == brute(rows, q)


def test_min_count_filters_groups(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, "g string, v double")
    got = exact_group_quantile(df, ["g"], "v", 0.5, min_count=20).collect()
    want = {g for g, (n, _) in brute(rows, 0.5).items() if n >= 20}
    assert {r.g for r in got} == want
