"""From raw documents to training tokens in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is
written before the next stage reads it.  All but the last return documents
with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.llm.corpus import read_table, stored
from meterline.llm.decontamination import without_contaminated
from meterline.llm.mixing import mixed_documents
from meterline.llm.quality_model import keep_good
from meterline.llm.queries import default_tokenizer
from meterline.llm.simhash import keep_one_per_group
from meterline.llm.token_store import read_tokens, write_tokens
from meterline.session import fresh_location


def drop_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep what the classifier, learned from the ``labels`` table, takes for good text."""
    return keep_good(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_per_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the ``benchmark`` table."""
    return without_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or cut the documents so that each source meets its target share."""
    return mixed_documents(docs)


def store_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token ids and return what is read back for each document."""
    location = fresh_location(spark, "tokens")
    write_tokens(docs, location, default_tokenizer())
    return read_tokens(spark, location, with_ids=False)


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_sources),
    ("token output", store_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written before the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
