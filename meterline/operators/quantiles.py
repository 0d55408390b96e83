"""Exact per-group order statistics that stay balanced under skew.

Collecting a group's values into one task (a sort window over the group, or
an exact percentile aggregate) fails when one group holds a large share of
the data.  Instead the wanted rank is narrowed down by passes that only
count:

1. One pass finds each group's size and range.  Groups of at most
   ``max_ranked`` values are ranked whole (step 3).  For larger groups a
   mergeable quantile sketch (``percentile_approx``, partial aggregation in
   every map task) gives a value bracket [lo, hi] that should hold the rank,
   and a pass counts the values below and inside it.  A group whose bracket
   misses the rank (sketch error) starts from its whole range.
2. While a bracket still holds more than ``max_ranked`` values, it is cut
   into equal-width bins; a count per (group, bin) -- again combined map-side
   -- shows which bin holds the rank, and that bin becomes the bracket.  A bin
   whose values are all equal is the answer itself.
3. Only the values inside the final, bounded brackets are ranked exactly.

Every pass is a scan with partial aggregation, so no task ever receives more
than ``max_ranked`` values of one group, whatever the skew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.session import bounded_broadcast, cut_lineage

# Sketch accuracy; the first bracket's half-width is 3 / accuracy of the rank.
BRACKET_ACCURACY = 10_000
# Largest number of values of one group that is ranked in one task.
MAX_RANKED = 200_000
# Bins per refinement pass.
REFINE_BINS = 1024
MAX_REFINE_PASSES = 64


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str], prefix: str):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[f"{prefix}{k}"])
        cond = c if cond is None else cond & c
    return cond


def _join_keys(left: DataFrame, right: DataFrame, kcols: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on the group key columns, NULL matching NULL (a NULL key is a group)."""
    renamed = right.select(*[F.col(c).alias(f"_r{c}") for c in kcols], *[c for c in right.columns if c not in kcols])
    cond = None
    for c in kcols:
        m = left[c].eqNullSafe(renamed[f"_r{c}"])
        cond = m if cond is None else cond & m
    return left.join(renamed, cond, how).drop(*[f"_r{c}" for c in kcols])


def exact_group_quantile(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    q: float = 0.5,
    accuracy: int = BRACKET_ACCURACY,
    min_count: int = 1,
    max_ranked: int = MAX_RANKED,
    bins: int = REFINE_BINS,
) -> DataFrame:
    """Per group of ``keys``: ``n`` (non-null values) and ``quantile``, the
    ``ceil(q * n)``-th smallest value (1-based; the lower median for q=0.5).

    Only groups with at least ``min_count`` values are returned.
    """
    keys = list(keys)
    kcols = [f"_k_{k}" for k in keys]
    vals = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    margin = 3.0 / accuracy
    q_lo, q_hi = max(0.0, q - margin), min(1.0, q + margin)

    # Pass 1: size, target rank and range of every group.
    stats = cut_lineage(
        vals.groupBy(*keys)
        .agg(F.count("*").alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"))
        .where(F.col("_n") >= min_count)
        .select(
            *[F.col(k).alias(c) for k, c in zip(keys, kcols)],
            "_n",
            F.greatest(F.lit(1), F.ceil(F.col("_n") * F.lit(q))).cast("bigint").alias("_rank"),
            "_min",
            "_max",
        )
    )

    def with_bracket(brackets: DataFrame) -> DataFrame:
        small = bounded_broadcast(brackets)
        return vals.join(small, _key_match(vals, small, keys, "_k_"), "inner")

    # Groups small enough to rank whole start from their full range.
    whole = F.col("_n") <= max_ranked
    brackets = stats.where(whole).select(
        *kcols, "_n", "_rank",
        F.col("_min").alias("_lo"), F.col("_max").alias("_hi"),
        F.lit(0).cast("bigint").alias("_below"), F.col("_n").alias("_inside"),
    )
    large = stats.where(~whole)
    if not large.isEmpty():
        # Pass 2 (large groups only): a sketch bracket around the rank, then
        # the values below and inside it.
        sketched = cut_lineage(
            with_bracket(large)
            .groupBy(*kcols, "_n", "_rank", "_min", "_max")
            .agg(F.percentile_approx("_v", [q_lo, q_hi], accuracy).alias("_b"))
            .select(*kcols, "_n", "_rank", "_min", "_max",
                    F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
        )
        counted = with_bracket(sketched).groupBy(*kcols).agg(
            F.count_if(F.col("_v") < F.col("_lo")).alias("_below"),
            F.count_if(F.col("_v").between(F.col("_lo"), F.col("_hi"))).alias("_inside"),
        )
        hit = (F.col("_below") < F.col("_rank")) & (F.col("_rank") <= F.col("_below") + F.col("_inside"))
        brackets = brackets.unionByName(
            _join_keys(sketched, counted, kcols).select(
                *kcols,
                "_n",
                "_rank",
                F.when(hit, F.col("_lo")).otherwise(F.col("_min")).alias("_lo"),
                F.when(hit, F.col("_hi")).otherwise(F.col("_max")).alias("_hi"),
                F.when(hit, F.col("_below")).otherwise(F.lit(0)).cast("bigint").alias("_below"),
                F.when(hit, F.col("_inside")).otherwise(F.col("_n")).alias("_inside"),
            )
        )
    brackets = cut_lineage(brackets)

    # Passes 3..: narrow brackets that are still too large.
    for _ in range(MAX_REFINE_PASSES):
        wide = brackets.where((F.col("_inside") > max_ranked) & (F.col("_lo") < F.col("_hi")))
        if wide.isEmpty():
            break
        width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
        binned = (
            with_bracket(wide)
            .where(F.col("_v").between(F.col("_lo"), F.col("_hi")))
            .withColumn(
                "_bin",
                F.least(F.lit(bins - 1), F.floor((F.col("_v") - F.col("_lo")) / width)).cast("int"),
            )
        )
        hist = binned.groupBy(*kcols, "_bin").agg(
            F.count("*").alias("_c"), F.min("_v").alias("_bmin"), F.max("_v").alias("_bmax")
        )
        order = Window.partitionBy(*kcols).orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
        cum = hist.withColumn("_through", F.sum("_c").over(order))
        chosen = (
            _join_keys(cum, wide.select(*kcols, "_below", "_rank"), kcols)
            .where(
                (F.col("_below") + F.col("_through") - F.col("_c") < F.col("_rank"))
                & (F.col("_rank") <= F.col("_below") + F.col("_through"))
            )
            .select(
                *kcols,
                F.col("_bmin").alias("_lo2"),
                F.col("_bmax").alias("_hi2"),
                (F.col("_below") + F.col("_through") - F.col("_c")).alias("_below2"),
                F.col("_c").alias("_inside2"),
            )
        )
        brackets = cut_lineage(
            _join_keys(brackets, chosen, kcols, "left").select(
                *kcols,
                "_n",
                "_rank",
                F.coalesce("_lo2", "_lo").alias("_lo"),
                F.coalesce("_hi2", "_hi").alias("_hi"),
                F.coalesce("_below2", "_below").alias("_below"),
                F.coalesce("_inside2", "_inside").alias("_inside"),
            )
        )

    # A bracket of one distinct value is its own answer; the rest are ranked.
    settled = brackets.where(F.col("_lo") == F.col("_hi")).select(*kcols, "_n", F.col("_lo").alias("_q"))
    open_ = brackets.where(F.col("_lo") < F.col("_hi"))
    cand = with_bracket(open_).where(F.col("_v").between(F.col("_lo"), F.col("_hi")))
    order = Window.partitionBy(*kcols).orderBy("_v")
    ranked = (
        cand.withColumn("_pos", F.row_number().over(order) + F.col("_below"))
        .where(F.col("_pos") == F.col("_rank"))
        .select(*kcols, "_n", F.col("_v").alias("_q"))
    )
    return settled.unionByName(ranked).select(
        *[F.col(c).alias(k) for k, c in zip(keys, kcols)],
        F.col("_n").alias("n"),
        F.col("_q").alias("quantile"),
    )


def rank_of(q: float, n: int) -> int:
    """The 1-based rank ``exact_group_quantile`` selects for ``n`` values."""
    return max(1, math.ceil(q * n))
