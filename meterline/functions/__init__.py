"""Column expressions: validity rules, calendar features and trip metrics.

All are built-in Spark expressions, so they run inside whole-stage codegen.
Building an expression costs a round trip to the JVM per node, so the fixed
rule and metric expressions are built once per JVM and reused by every job
(an expression is an unresolved tree; each DataFrame resolves its own copy).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

T = TypeVar("T")


def _jvm_key() -> int:
    from pyspark import SparkContext

    return id(SparkContext._gateway)


def built_once(fn: Callable[..., T]) -> Callable[..., T]:
    """Cache an expression builder per JVM and arguments."""
    cached = lru_cache(maxsize=None)(lambda key, *args: fn(*args))

    @wraps(fn)
    def wrapper(*args):
        return cached(_jvm_key(), *args)

    return wrapper
