"""Mixing sources to target weights.

The words of each source form one stream, cut into blocks of fixed length.  A
source's slots in the mixture take these blocks in the order of a
pseudorandom permutation, pass after pass, until its target is met to the
word.  Every slot goes to a pseudorandom output shard, so that a shard's
numbers of blocks by source are a multinomial draw.  All steps are DataFrame
operations; equal input gives an equal mixture.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.corpus import document_key, rekeyed, stored, words_of
from meterline.session import bounded_broadcast

# Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
# Words of the mixture per 100 words of input, and how often a text may be used.
VOLUME_PERCENT = 150
MAX_PASSES = 2
BLOCK_WORDS = 1_024
SEED = 17
PERMUTATION_ROUNDS = 16
# Slots made from one row, so that a large source is spread over tasks.
SLOTS_PER_ROW = 10_000
SHARD_WORDS = 100_000_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``source, source_rank, source_size, target`` from ``source, size`` rows.

    The targets share the volume by weight.  None exceeds ``MAX_PASSES`` times
    its source; what is above goes to the others by weight, until none is.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = totals.withColumn("source_rank", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    weight = F.get(F.array(*map(F.lit, weights)), (F.col("source_rank") % len(weights)).cast("int"))
    ranked = ranked.withColumns({"weight": weight, "most": MAX_PASSES * F.col("source_size")})
    # Sources reach their limit in the order of limit by weight.  With the
    # first ones held at theirs, the rest of the volume spreads over the rest;
    # the highest such level that the next source stays below is the answer.
    order = Window.orderBy(F.col("most") / F.col("weight"), "source_rank")
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    volume = F.sum("source_size").over(everything) * VOLUME_PERCENT / 100
    level = (volume - F.coalesce(F.sum("most").over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    levelled = ranked.withColumn("level", level)
    fits = F.when(F.col("level") <= F.col("most") / F.col("weight"), F.col("level"))
    levelled = levelled.withColumn("level", F.max(fits).over(everything))
    target = F.least(F.col("most").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.col("most")).cast("double"))
    return levelled.select("source", "source_rank", "source_size", target.alias("target"))


def permuted(index: Column, size: Column, *salt: Column) -> Column:
    """Position of ``index`` in a pseudorandom permutation of ``0 .. size - 1``.

    Each round pairs every number with one other and swaps the two or not by
    a hash of the pair, which keeps it a permutation for any size.
    """
    def swap(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(F.lit(SEED), turn, *salt), size) - x + size, size)
        return F.when(F.xxhash64(turn, F.greatest(x, partner), *salt).bitwiseAND(F.lit(1)) == 1, partner).otherwise(x)

    return F.aggregate(F.array(*map(F.lit, range(PERMUTATION_ROUNDS))), index, swap)


def _placed(docs: DataFrame, count: int) -> DataFrame:
    """``docs`` with ``start``, the number of words before each one in its source's stream.

    The stream's order is pseudorandom.  Sums run within small runs of it and
    then over the runs, so that no task orders a whole source.
    """
    runs = math.isqrt(count) + 1
    docs = docs.withColumn("order", F.xxhash64(F.lit(SEED), "doc_key")).withColumn("run", F.pmod("order", F.lit(runs)))
    totals = docs.groupBy("source_rank", "run").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source_rank").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(
        F.col("source_rank").alias("r"), rekeyed(F.col("run")).alias("u"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base")
    )
    within = Window.partitionBy("source_rank", "run").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, -1)
    return (
        docs.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(bases, (F.col("source_rank") == F.col("r")) & (F.col("run") == F.col("u")))
        .withColumn("start", F.col("base") + F.col("within"))
        .drop("r", "u", "base", "within", "run", "order")
    )


def mixture_slots(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mixture: ``shard, source_rank, slot, pass, block, words``.

    A slot takes the first ``words`` words of a block: all of them but for the
    last slot of a source.
    """
    length = F.lit(block_words).cast("long")
    size, goal = F.col("source_size"), F.round("target").cast("long")
    blocks = F.ceil(size / length)
    passes = F.floor(goal / size)
    spread = targets.where("source_size > 0").select(
        "source_rank", size, blocks.alias("blocks"), passes.alias("passes"), (goal - passes * size).alias("rest")
    ).withColumn("slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / length)).where("slots > 0")
    rows = spread.withColumn("row", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / SLOTS_PER_ROW)))).repartition("source_rank", "row")
    last = F.least((F.col("row") + 1) * SLOTS_PER_ROW, "slots") - 1
    slots = rows.withColumn("slot", F.explode(F.sequence(F.col("row") * SLOTS_PER_ROW, last)))
    at = F.col("slot") % F.col("blocks")
    # The last block of a source may be short; it keeps its place at the end of each pass.
    full = F.floor(size / length)
    slots = slots.withColumns({"pass": F.floor(F.col("slot") / F.col("blocks")), "at": at, "full": full})
    block = F.when(F.col("at") < F.col("full"), permuted(F.col("at"), F.col("full"), F.col("source_rank"), F.col("pass"))).otherwise(F.col("at"))
    left = F.when(F.col("pass") < F.col("passes"), size).otherwise(F.col("rest")) - F.col("at") * length
    shards = F.greatest(F.lit(1), F.ceil(F.col("volume") / SHARD_WORDS))
    volume = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0)).alias("volume"))
    return slots.join(F.broadcast(volume)).select(
        F.pmod(F.xxhash64(F.lit(SEED), "source_rank", "slot"), shards).alias("shard"),
        "source_rank", "slot", "pass", block.alias("block"), F.least(length, left).alias("words"),
    )


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, block_words: int = BLOCK_WORDS, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The documents with what the mixture takes of each, and the pieces it takes.

    First table: ``doc_key, doc_id, size, source_size, target, taken`` (in
    words) for each document.  Second: ``doc_key, copy, shard, slot, pass, first,
    end`` for each piece, a range of word numbers in the document.

    A NULL source is a source of its own, after all others.  Texts without
    words, NULL included, take part with size 0.  Repeated rows each count
    and are told apart by ``copy``.  An empty table gives an empty mixture.
    """
    sized = stored(
        docs.select(
            document_key("doc_id", text).alias("doc_key"), "doc_id", F.col("source").cast("string").alias("source"),
            F.size(words_of(F.col(text))).cast("long").alias("size"),
        ),
        "sizes",
    )
    targets = stored(source_targets(sized, weights), "targets")
    named = targets.withColumnRenamed("source", "name")
    placed = stored(
        _placed(sized.join(bounded_broadcast(named), F.col("source").eqNullSafe(F.col("name"))).drop("name"), sized.count()), "streams"
    )
    length = F.lit(block_words).cast("long")
    parts = placed.where("size > 0").select(
        "doc_key", "source_rank", "start", "size",
        F.explode(F.sequence(F.floor(F.col("start") / length), F.floor((F.col("start") + F.col("size") - 1) / length))).alias("block"),
    )
    low = F.greatest(F.col("block") * length, "start") - F.col("start")
    high = F.least(F.col("block") * length + F.col("words"), F.col("start") + F.col("size")) - F.col("start")
    pieces = (
        # The planner takes the slots for few, as it sees them before they are spread out.
        mixture_slots(targets, block_words).hint("merge").join(parts, ["source_rank", "block"])
        .select("doc_key", "source_rank", F.col("start").alias("copy"), "shard", "slot", "pass", low.alias("first"), high.alias("end"))
        .where("end > first")
    )
    taken = pieces.groupBy(F.col("source_rank").alias("r"), F.col("copy").alias("c")).agg(F.sum(F.col("end") - F.col("first")).alias("taken"))
    totals = placed.join(
        taken, (F.col("source_rank") == F.col("r")) & (F.when(F.col("size") > 0, F.col("start")) == F.col("c")), "left"
    ).select("doc_key", "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"))
    return totals, pieces


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixture as documents, with the columns of ``docs``.

    Each pass over a document gives one row: the text as it is where all of it
    is taken, else its taken words with single spaces.  ``n_chars``, where
    there is one, is counted anew.  Documents without words are left out.
    """
    _, pieces = mix(docs, **options)
    runs = (
        pieces.groupBy("doc_key", "source_rank", "copy", "pass").agg(F.sort_array(F.collect_list(F.struct("first", "end"))).alias("_runs"))
        .select(rekeyed(F.col("doc_key")).alias("_key"), "_runs", F.dense_rank().over(Window.partitionBy("doc_key", "pass").orderBy("source_rank", "copy")).alias("_copy"))
    )
    # Rows that repeat a document are numbered, and each is matched with its own copy.
    same = Window.partitionBy("_doc_key").orderBy(F.asc_nulls_last("source"))
    numbered = docs.withColumn("_doc_key", document_key()).withColumn("_number", F.row_number().over(same))
    joined = numbered.join(runs, (F.col("_doc_key") == F.col("_key")) & (F.col("_number") == F.col("_copy")))
    words = words_of(F.col("text"))
    n_taken = F.aggregate("_runs", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["first"])
    joined = joined.withColumns({"_words": words, "_taken": n_taken})
    cut = F.array_join(F.flatten(F.transform("_runs", lambda r: F.slice("_words", (r["first"] + 1).cast("int"), (r["end"] - r["first"]).cast("int")))), " ")
    mixed = joined.withColumn("text", F.when(F.col("_taken") == F.size("_words"), F.col("text")).otherwise(cut))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*docs.columns)
