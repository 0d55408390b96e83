"""Approximate summaries stay inside their stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from meterline.operators import approx
from meterline.plans import runs
from support import sf_dir


@pytest.fixture(scope="module")
def enriched(spark):
    df = runs.enriched_trips(spark, sf_dir("sf0.01")).cache()
    yield df
    df.unpersist()


def test_fare_quantiles_within_rank_bound(spark, enriched):
    got = {r.pickup_borough: r for r in approx.approx_fare_quantiles(enriched).collect()}
    fares = enriched.groupBy("pickup_borough").agg(F.sort_array(F.collect_list("fare_amount")).alias("f")).collect()
    for row in fares:
        vals, r = row.f, got[row.pickup_borough]
        n = len(vals)
        assert r.trip_count == n
        qs = [r.p10, r.p25, r.p50, r.p75, r.p90]
        assert qs == sorted(qs) and vals[0] <= qs[0] and qs[-1] <= vals[-1]
        for (q, _), value in zip(approx.FARE_QUANTILES, qs):
            target = math.ceil(q * n)
            lo = sum(1 for v in vals if v < value) + 1
            hi = sum(1 for v in vals if v <= value)
            assert lo - (0.001 * n + 1) <= target <= hi + (0.001 * n + 1)


def test_distinct_zones_within_five_percent(enriched):
    got = approx.approx_daily_distinct_pickup_zones(enriched).collect()
    exact = {
        r.pickup_date: r.n
        for r in enriched.groupBy("pickup_date").agg(F.countDistinct("pickup_location_id").alias("n")).collect()
    }
    for r in got:
        assert abs(r.approx_pickup_zones - exact[r.pickup_date]) <= 0.05 * exact[r.pickup_date]


def test_top_routes_bounds(enriched):
    n_total = enriched.count()
    got = approx.approx_top_routes(enriched).collect()
    counts = {
        (r.pickup_location_id, r.dropoff_location_id): r.n
        for r in enriched.groupBy("pickup_location_id", "dropoff_location_id").agg(F.count("*").alias("n")).collect()
    }
    ranked = sorted(counts.values(), reverse=True)
    twentieth = ranked[19]
    assert len(got) == 20
    for r in got:
        true = counts[(r.pickup_location_id, r.dropoff_location_id)]
        assert abs(r.approx_trips - true) <= 0.001 * n_total
        assert true >= twentieth - 0.002 * n_total
    returned = {(r.pickup_location_id, r.dropoff_location_id) for r in got}
    for key, true in counts.items():
        if true > twentieth + 0.002 * n_total:
            assert key in returned


def test_sample_is_reproducible_and_scaled(spark):
    data = sf_dir("sf0.01")
    a = sorted(runs.run_sampled_borough_fare(spark, data, seed=5).collect())
    b = sorted(runs.run_sampled_borough_fare(spark, data, seed=5).collect())
    assert a == b
    assert all(r.est_trips % 100 == 0 for r in a)
