"""Quality rules: a threshold table compiled into one projection.

Each rule names a measure of the text (length, symbols, stop words, lines)
and the range a good document keeps to.  The measures are built-in
expressions, so a corpus is judged in one scan without shuffles or user
functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.corpus import words_of

SYMBOLS = "#*$%&|<>"
# Marks of shouting; with the symbols above they make up the noise of a text.
SHOUTS = "!"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW = 3
# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for on with as was be by this are or from an at which not "
    "le la les un une des du de et en est que qui pour dans sur par avec au ne pas ce il "
    "der die das und ist ein eine zu den von mit sich auf für im dem nicht als auch es "
    "el los las y del se por con para su al lo como más no "
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes when ``low <= measure <= high`` (a missing bound always holds)."""

    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("n_words", low=MIN_WORDS),
    Rule("repeat_ratio", high=MAX_REPEAT_PERCENT / 100),
    Rule("mean_word_length", low=2, high=15),
    Rule("noise_ratio", high=0.06),
    Rule("stop_word_ratio", low=0.02),
    Rule("dup_line_ratio", high=0.5),
)


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts and ratios that the rules use.

    A NULL or blank text has no words, and its ratios are 0.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^ \x09-\x0D]"))
    marks = F.regexp_replace(body, f"[^{SYMBOLS}{SHOUTS}]+", "")
    staged = docs.withColumns({"_words": words_of(F.col(text)), "_lines": lines, "_marks": marks})
    # Every window of three words as its hash and position; sorting brings equal windows side by side.
    staged = staged.withColumn(
        "_grams",
        F.sort_array(
            F.transform(
                F.slice(F.col("_words"), 1, F.greatest(F.size("_words") - (WINDOW - 1), F.lit(0))),
                lambda w, i: F.struct(F.xxhash64(w, *(F.get("_words", i + k) for k in range(1, WINDOW))).alias("hash"), i.alias("at")),
            )
        ),
    )
    same_as = lambda g, i: g["hash"] == F.get("_grams", i)["hash"]
    staged = staged.withColumn("_followed", F.filter("_grams", lambda g, i: same_as(g, i + 1)))
    # Most texts repeat nothing; only the others need the second search.
    either = F.filter("_grams", lambda g, i: same_as(g, i + 1) | same_as(g, i - 1))
    twice = F.when(F.size("_followed") > 0, either).otherwise(F.col("_followed"))
    staged = staged.withColumn("_twice", F.sort_array(F.transform(twice, lambda g: g["at"])))
    # A window adds its own words, less those that the next one covers as well.
    covered = F.aggregate(
        F.transform("_twice", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_twice", i + 1) - p, F.lit(WINDOW)))),
        F.lit(0).cast("long"),
        lambda total, x: total + x,
    )
    staged = staged.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.length(F.translate("_marks", SHOUTS, "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": covered,
        "n_lines": F.size("_lines").cast("long"),
        "n_shouts": F.length(F.translate("_marks", SYMBOLS, "")).cast("long"),
        "n_stop_words": F.size(F.filter("_words", lambda w: w.isin(STOP_WORDS))).cast("long"),
    }).drop("_words", "_lines", "_grams", "_followed", "_twice", "_marks")
    share = lambda part, whole: F.coalesce(F.try_divide(part, F.col(whole)), F.lit(0.0))
    return staged.withColumns({
        "repeat_ratio": share(F.col("n_repeat_words"), "n_words"),
        "mean_word_length": share(F.col("word_chars"), "n_words"),
        "noise_ratio": share(F.col("n_symbols") + F.col("n_shouts"), "word_chars"),
        "stop_word_ratio": share(F.col("n_stop_words"), "n_words"),
        "dup_line_ratio": share(F.col("n_dup_lines"), "n_lines"),
    })


def _passes(rule: Rule) -> Column:
    value = F.col(rule.measure)
    held = F.lit(True)
    if rule.low is not None:
        held = held & (value >= rule.low)
    if rule.high is not None:
        held = held & (value <= rule.high)
    return held


def apply_quality_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, the measures, ``base_failed``, ``kept``
    and ``broken``, the names of the measures out of range.

    ``base_failed`` marks texts under 50 words, or with more than half of
    their words in repeated three-word windows.  A NULL or empty text fails;
    repeated rows are judged each on their own; an empty table gives no rows.
    """
    rows = measured(docs.select("doc_id", F.col(text).alias("_text")), "_text").drop("_text")
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    broken = F.array_compact(F.array(*(F.when(~_passes(r), F.lit(r.measure)) for r in rules)))
    judged = rows.withColumns({"base_failed": base, "broken": broken})
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select(
        *first,
        (~F.col("base_failed") & (F.size("broken") == 0)).alias("kept"),
        *(c for c in judged.columns if c not in first),
    )
