"""The classifier on texts made up for the test: prose against junk."""

import random

import pytest
from pyspark.sql import functions as F

from meterline.llm import quality_model
from meterline.llm.quality_model import keep_good, quality_scores

SCHEMA = "doc_id long, text string, score string, doc_key string"


def made_up(i):
    rng = random.Random(i)
    if i % 2:
        return " ".join(rng.choice("the river runs past old houses and people walk along it every day".split()) for _ in range(80))
    return "".join(rng.choice("#$%&*<>|0123456789xqz ") for _ in range(400))


@pytest.fixture(scope="module")
def tables(spark):
    long_text = " ".join(made_up(2 * k + 1) for k in range(400))
    rows = [(i, made_up(i), "clash", "clash") for i in range(240)]
    rows += [(1_001, long_text, None, None), (1_002, None, None, None), (1_003, "", None, None), (None, made_up(7), None, None), (7, made_up(7), None, None)]
    labels = [(i, i % 2) for i in range(240)] + [(1_001, 1), (1_001, 1), (5, None), (9_999, 1), (6, 7)]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int")


def test_held_out_labels_are_predicted(tables):
    docs, labels = tables
    found = quality_scores(docs, labels).collect()
    assert len(found) == docs.count()
    assert all(0 <= r.score <= 1 for r in found)
    unseen = [r for r in found if r.held_out and r.doc_id < 240]
    assert len(unseen) > 30
    assert sum((r.score >= 0.5) == bool(r.doc_id % 2) for r in unseen) >= 0.95 * len(unseen)
    # A repeated text scores the same, with or without an id; NULL scores like an empty text.
    assert len({round(r.score, 6) for r in found if r.doc_id in (7, None)}) == 1
    assert len({round(r.score, 6) for r in found if r.doc_id in (1_002, 1_003)}) == 1


def test_learns_from_whole_texts(tables, monkeypatch):
    docs, labels = tables
    seen = []
    monkeypatch.setattr(quality_model.Network, "learn", lambda self, texts, answers: seen.extend(texts))
    quality_model.train(docs, labels)
    whole = {(r.text or "").encode() for r in docs.collect()}
    assert seen and set(seen) <= whole
    assert max(map(len, seen)) == max(map(len, whole))


def test_kept_documents_have_their_columns(tables):
    docs, labels = tables
    kept = keep_good(docs, labels)
    assert kept.schema == docs.schema
    ids = {r.doc_id for r in kept.where(F.col("doc_id") < 240).collect()}
    assert len(ids) > 100 and all(i % 2 for i in ids)


def test_without_labels_or_documents(spark, tables):
    docs, labels = tables
    assert {r.score for r in quality_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert quality_scores(docs.limit(0), labels).count() == 0
