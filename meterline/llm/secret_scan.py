"""Secrets in texts, judged by who else has them.

Patterns find candidates; the corpus then tells how many owners and how many of
their repositories hold each value.  A value that is spread over many of both is
an example from some manual; any other that looks random may be live, also if
it has been mirrored.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.corpus import document_key, rekeyed, stored, text_slices

# Kind, pattern, group that holds the value, least length of the value.
BASE_PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)
# Further credentials.
MORE_PATTERNS = (
    ("key_block", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]*"), 0, 40),
    ("web_token", re.compile(r"eyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]{8,}", re.ASCII), 0, 30),
    ("prefixed", re.compile(r"\b(?:gh[opsur]|sk|pk|rk|xox[abprs]|glpat|hf)[_-][A-Za-z0-9_-]{16,}", re.ASCII), 0, 20),
)
KINDS = [kind for kind, *_ in BASE_PATTERNS + MORE_PATTERNS]
# A value that more owners and more repositories have is an example, however random it looks.
MAX_OWNERS = 2
MAX_REPOSITORIES = 5
MIN_ENTROPY = 3.0


def _entropy(value: str) -> float:
    """Bits per character."""
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """Start, number of the kind, end and value of every match that is long enough.

    The matches of a kind don't overlap and are found from left to right; one
    with too short a value is dropped with all it covers.
    """
    found = []
    for number, (_, pattern, group, least) in enumerate(BASE_PATTERNS + MORE_PATTERNS):
        found += [(m.start(), number, m.end(), m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(found)


def scan_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str | None = None,
    max_owners: int = MAX_OWNERS,
    max_repositories: int = MAX_REPOSITORIES,
) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans, verdicts, n_live, n_copied`` for each document.

    ``spans`` lists ``kind:start:end`` (code points, end exclusive) of all
    matches, ``base_sha256`` is the hash of the base ones alone.  ``verdicts``
    says of each span whether its value is ``copied`` (more than ``max_owners``
    owners and ``max_repositories`` repositories have it), ``live`` (it looks
    random) or ``weak``.  Without a column ``repository`` each document is one.

    A NULL owner or repository counts as one more.  A NULL text is empty;
    repeated rows get the same result and count as one document; an empty
    table gives no rows.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [
                [{"start": a, "kind": k, "end": b, "value": hashlib.sha256(v.encode()).digest()[:16], "random": _entropy(v) >= MIN_ENTROPY} for a, k, b, v in candidates(t or "")]
                for t in batch.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keys), pa.array(found, kind)], [*keys, "found"])

    keys = ["doc_key", "doc_id", "owner", "repository"]
    kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.binary()), ("random", pa.bool_())]))
    schema = "doc_key long, doc_id long, owner long, repository long, found array<struct<start:long,kind:int,end:long,value:binary,random:boolean>>"
    rows = docs.select(
        document_key().alias("doc_key"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(owner).alias("owner"),
        (F.xxhash64(repository) if repository else document_key()).alias("repository"), F.col("text").alias("text"),
    )
    scanned = stored(rows.mapInArrow(scan, schema), "secrets")
    each = scanned.select("doc_key", "owner", "repository", F.explode("found").alias("f")).select("doc_key", "owner", "repository", "f.*").withColumn("value", F.xxhash64("value"))
    # A repository belongs to one owner, so the owners' counts add up.
    spread = (
        each.select("value", "owner", "repository").distinct()
        .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
        .select(rekeyed(F.col("value")).alias("v"), ((F.col("owners") > max_owners) & (F.col("repositories") > max_repositories)).alias("copied"))
    )
    verdict = F.when(F.col("copied"), "copied").when(F.col("random"), "live").otherwise("weak")
    judged = each.join(spread, F.col("value") == F.col("v")).select(
        F.col("doc_key").alias("key"), F.struct("start", "kind", "end", verdict.alias("verdict")).alias("span")
    )
    by_document = judged.groupBy("key").agg(F.sort_array(F.collect_set("span")).alias("all"))
    joined = scanned.select("doc_key", "doc_id").join(by_document, F.col("doc_key") == F.col("key"), "left").withColumn(
        "all", F.coalesce("all", F.expr("cast(array() as array<struct<start:bigint,kind:int,end:bigint,verdict:string>>)"))
    )
    return joined.select(
        "doc_id",
        *(_count("kind", k).alias(f"n_{base}") for k, (base, *_) in enumerate(BASE_PATTERNS)),
        F.sha2(_listed(F.filter("all", lambda s: s["kind"] < len(BASE_PATTERNS))).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("all")).alias("spans"),
        F.array_join(F.transform("all", lambda s: s["verdict"]), ",").alias("verdicts"),
        _count("verdict", "live").alias("n_live"), _count("verdict", "copied").alias("n_copied"),
    )


def _count(field: str, value: int | str) -> Column:
    """The number of spans with a value in a field."""
    return F.size(F.filter("all", lambda s: s[field] == value)).cast("long")


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
