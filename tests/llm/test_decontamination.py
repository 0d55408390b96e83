"""Phrase matches against a brute-force search."""

import random
import re

from pyspark.sql import functions as F

from meterline.llm import decontamination as dc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(text, items):
    own, hit, found = words(text), set(), set()
    for item, question in items:
        asked = words(question)
        size = min(13, len(asked))
        for i in range(len(asked) - size + 1 if size else 0):
            for j in range(len(own) - size + 1):
                if own[j : j + size] == asked[i : i + size]:
                    hit |= set(range(j, j + size))
                    found.add(str(item))
    return len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)


def make_rows():
    rng = random.Random(3)
    some = lambda n: " ".join(rng.choice(["The", "été,", "a1", "of", "x-y", "Zoo", "über", "nine"]) for _ in range(n))
    items = [(1, some(40)), (2, some(13)), (3, "Short one"), (4, "..."), (5, None), (None, "nameless item"), (10, some(20)), (3, "Short one")]
    texts = [None, "", "short ONE", "a short, one", some(400) + " " + items[0][1], items[0][1][10:], some(30) + " " + items[1][1].upper(),
             some(2000) + items[6][1], "x " * 30_000, some(50)]
    return [(i, t, 1, "clash") for i, t in enumerate(texts)] + [(2, "short ONE", 1, "clash"), (2, "other", 1, "clash"), (None, "short one", 1, "clash")], items


def test_contamination(spark, monkeypatch):
    rows, items = make_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int, items string")
    asked = spark.createDataFrame(items, "item_id long, text string")
    want = sorted((str(i), *plain(t, [x for x in items if x[0]])) for i, t, *_ in rows)
    for block in (dc.BLOCK_CHARS, 60):
        monkeypatch.setattr(dc, "BLOCK_CHARS", block)
        got = dc.contamination(docs, asked).collect()
        assert sorted((str(r.doc_id), r.n_words, r.n_hit, r.items, r.contaminated) for r in got) == want
    kept = dc.without_contaminated(docs, asked)
    assert kept.columns == docs.columns
    assert kept.count() == sum(not w[-1] for w in want)


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "red green blue"), (2, "red big green blue"), (3, "blue red")], "doc_id long, text string")
    asked = spark.createDataFrame([(7, "red green blue")], "item_id long, text string")
    index = dc.index_documents(docs)
    assert dc.find_phrases(index, asked).count() == 1
    assert dc.find_phrases(index, asked, slack=1).count() == 2


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    asked = spark.createDataFrame([], "item_id long, text string")
    assert dc.contamination(docs, asked).count() == 0
    assert dc.contamination(spark.createDataFrame([(1, "a b")], docs.schema), asked).first().n_hit == 0


def test_large_index_lies_in_small_files(spark):
    docs = spark.range(10).coalesce(1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 900_000).alias("text"))
    index = dc.index_documents(docs)
    files = [r["count"] for r in index.groupBy("_metadata.file_path").count().collect()]
    assert sum(files) == 10 and max(files) <= dc.SEGMENTS_PER_FILE
