"""Tables released together: a failed run leaves the complete previous set."""

import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from meterline.plans import job, runs
from meterline.sources.releases import current_release, new_release, releases
from support import normalise, sf_dir


def contents(spark, root):
    return {name: normalise([tuple(r) for r in table.collect()]) for name, table in job.released_tables(spark, root).items()}


def test_failed_run_keeps_the_previous_release(spark):
    root = tempfile.mkdtemp(prefix="releases-")
    with pytest.raises(FileNotFoundError):
        current_release(spark, root)
    enriched = runs.enriched_trips(spark, sf_dir("sf0.001"))
    first_half, all_trips = enriched.where(F.col("vendor_id") == 1), enriched
    job.release_tables(first_half, root)
    first = contents(spark, root)
    opened = job.released_tables(spark, root)

    # One task of the third table fails after the others have written theirs.
    def broken(trips):
        rows = job.zone_revenue(trips, min_trips=1).repartition(4)
        return rows.withColumn("trip_count", F.when(F.spark_partition_id() == 3, F.raise_error(F.lit("made to fail"))).otherwise(1))

    with pytest.raises(PySparkException):
        job.release_tables(all_trips, root, reports=job.REPORTS | {"zone_revenue": broken})
    assert contents(spark, root) == first

    counts = job.release_tables(all_trips, root)
    second = contents(spark, root)
    assert second != first and {name: sum(rows.values()) for name, rows in second.items()} == counts
    # Tables opened before still show the release they were opened from.
    assert normalise([tuple(r) for r in opened["hourly_stats"].collect()]) == first["hourly_stats"]
    job.release_tables(all_trips, root)
    assert contents(spark, root) == second


def test_only_finished_blocks_release(spark):
    root = tempfile.mkdtemp(prefix="releases-")
    for fail in (False, True, False):
        try:
            with new_release(spark, root) as folder:
                spark.range(1).write.parquet(f"{folder}/t")
                if fail:
                    raise RuntimeError("stopped")
        except RuntimeError:
            assert fail
            assert current_release(spark, root) != folder
        else:
            assert current_release(spark, root) == folder
    assert len(releases(spark, root)) == 2
