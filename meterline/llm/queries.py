"""The corpus operators applied to whole tables of a data folder.

Each function takes the session and the folder that holds ``documents.parquet``
and its companions, and returns one row per document (or vector).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.corpus import read_table
from meterline.llm.decontamination import contamination
from meterline.llm.fill_in_middle import fill_in_middle, original_text
from meterline.llm.fuzzy_lines import deduplicate_lines
from meterline.llm.mixing import mix
from meterline.llm.quality_model import KEEP_SCORE, quality_scores
from meterline.llm.quality_rules import apply_quality_rules
from meterline.llm.secret_scan import scan_secrets
from meterline.llm.simhash import near_duplicates
from meterline.llm.substrings import remove_repeated_passages
from meterline.llm.token_store import read_tokens, write_tokens
from meterline.llm.vector_codes import compress_vectors
from meterline.session import bounded_broadcast, fresh_location


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return apply_quality_rules(read_table(spark, data_dir, "documents"))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    groups = near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def run_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )


def run_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    location = fresh_location(spark, "tokens")
    write_tokens(read_table(spark, data_dir, "documents"), location, default_tokenizer())
    return read_tokens(spark, location, with_ids=False)


def default_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def run_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    totals, _ = mix(read_table(spark, data_dir, "documents"))
    return totals.drop("doc_key")


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scores.select("doc_id", "held_out", "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return remove_repeated_passages(read_table(spark, data_dir, "documents"), with_text=False)


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_secrets(read_table(spark, data_dir, "documents"))


def run_fuzzy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_lines(read_table(spark, data_dir, "documents"))


def run_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every rearranged text and of the text rebuilt from it."""
    return fill_in_middle(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(original_text().cast("binary"), 256).alias("restored_sha256"),
    )


def run_vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the ``embeddings``, with the error of each vector and of all with its label."""
    codes, codebooks = compress_vectors(read_table(spark, data_dir, "embeddings"))
    by_label = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    numbers = ",".join(map(str, codebooks.ravel().tolist()))
    return codes.join(bounded_broadcast(by_label), F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )
