"""Tables that are released together: readers find all of one release or all of
the one before.

Every release is written to a folder of its own.  Once it is complete, one
empty file named after it is created; that single step makes it the current
release.  A run that fails before leaves no such file, so readers go on with
the complete previous set.  Tables that somebody is reading are never touched;
releases that nobody needs any more can be removed from outside.

    <root>/data/<release>/<table>   the tables
    <root>/released/<release>       one empty file for each complete release
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from meterline.session import create_marker, names_in


def releases(spark: SparkSession, root: str) -> list[str]:
    """Names of the complete releases at ``root``, oldest first."""
    return names_in(spark, f"{root.rstrip('/')}/released")


@contextmanager
def new_release(spark: SparkSession, root: str) -> Iterator[str]:
    """Gives the folder to write the tables of the next release to, and
    releases them at the end of the block unless it raised."""
    root = root.rstrip("/")
    before = releases(spark, root)
    number = int(before[-1].partition("-")[0]) + 1 if before else 1
    # Two runs at the same time get different names; the last in order counts.
    name = f"{number:012d}-{uuid.uuid4().hex}"
    yield f"{root}/data/{name}"
    create_marker(spark, f"{root}/released/{name}")


def current_release(spark: SparkSession, root: str) -> str:
    """The folder that holds the tables of the current release.

    A reader asks once and opens all tables there, so that they belong together
    even if another release follows meanwhile."""
    found = releases(spark, root)
    if not found:
        raise FileNotFoundError(f"nothing has been released at {root}")
    return f"{root.rstrip('/')}/data/{found[-1]}"
