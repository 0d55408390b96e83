"""Fingerprints and components against a brute-force version."""

import re

import numpy as np
import xxhash

from meterline.llm.components import connected_components
from meterline.llm.simhash import _links_of_large, keep_one_per_group, near_duplicates, near_fingerprints

SCHEMA = "doc_id long, text string, node string, fingerprint int"


def plain_fingerprint(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    runs = [words[i : i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    parent = {p: p for p in prints}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    each = sorted(parent)
    for i, a in enumerate(each):
        for b in each[i + 1 :]:
            if (a ^ b).bit_count() <= 3:
                parent[root(a)] = root(b)
    return {p: root(p) for p in each}


def test_documents_with_odd_rows(spark):
    base = " ".join(f"wort{i % 37}é{i * i % 91}" for i in range(400))
    near = [base.replace(f"wort{k}é", f"WORT{k}X", 1) for k in range(30)]
    texts = [None, "", " \n\t", "One", "one two", "ONE two", "a b c", base, base, *near, "x " * 5000]
    rows = [(i if i != 8 else None, t, "clash", 1) for i, t in enumerate(texts)]
    rows.append(rows[3])
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = [plain_fingerprint(r[1]) for r in rows]
    roots = plain_components(prints)
    least = {}
    for (i, *_), p in zip(rows, prints):
        if i is not None:
            least[roots[p]] = min(i, least.get(roots[p], i))
    want = sorted((str(i), p, least[roots[p]]) for (i, *_), p in zip(rows, prints))
    assert sorted((str(r.doc_id), r.fingerprint % 2**64, r.component_id) for r in got) == want
    kept = keep_one_per_group(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "node", "fingerprint"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(least.values()))


def test_grid_finds_every_link(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 60, dtype=np.int64).tolist()
    prints = {c ^ sum(1 << int(b) for b in rng.choice(63, k, replace=False)) for c in centres for k in (0, 1, 2, 3, 3, 4, 5)}
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    roots = {r.node: r.root for r in connected_components(near_fingerprints(table)).collect()}
    plain = plain_components(prints)
    groups = lambda of: sorted(sorted(p for p in prints if of(p) == r) for r in {of(p) for p in prints})
    assert groups(lambda p: roots.get(p, p)) == groups(plain.get)


def test_dense_cell_is_connected_with_one_link_each():
    rng = np.random.default_rng(6)
    prints = np.unique((np.uint64(7) ^ (np.uint64(1) << rng.integers(0, 12, (3000, 3), dtype=np.uint64))).sum(axis=1))
    links = [(int(a), int(b)) for x, y in _links_of_large(prints, 3) for a, b in zip(x, y)]
    plain = plain_components([int(p) for p in prints])
    assert len(links) == len(prints) - len(set(plain.values()))
    assert all((a ^ b).bit_count() <= 3 for a, b in links)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
