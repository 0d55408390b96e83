"""Graph and model jobs against brute-force computations on the same trips."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterline.operators import graph, models, predictions
from meterline.plans import runs
from support import sf_dir


@pytest.fixture(scope="module")
def enriched(spark):
    df = runs.enriched_trips(spark, sf_dir("sf0.01")).cache()
    yield df
    df.unpersist()


def edge_counts(enriched):
    return [
        tuple(r)
        for r in enriched.groupBy("pickup_location_id", "dropoff_location_id").count().collect()
    ]


def test_pagerank_matches_power_iteration(enriched):
    got = {r.location_id: r.rank for r in graph.pagerank(enriched).collect()}
    edges = edge_counts(enriched)
    ids = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    ix = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[ix[a], ix[b]] += c
    out = w.sum(1)
    r = np.full(n, 1 / n)
    for _ in range(2000):
        contrib = (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(0)
        r = 0.15 / n + 0.85 * (contrib + r[out == 0].sum() / n)
    assert set(got) == set(ids)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[v] - r[ix[v]]) / r[ix[v]] for v in ids) < 1e-4


def test_pagerank_with_dangling_node(spark):
    # zone 3 only receives trips, so its rank is spread over every zone
    trips = spark.createDataFrame(
        [(1, 2), (2, 1), (1, 3), (2, 3), (1, 1)], "pickup_location_id bigint, dropoff_location_id bigint"
    )
    got = {r.location_id: r.rank for r in graph.pagerank(trips).collect()}
    w = np.array([[1, 1, 1], [1, 0, 1], [0, 0, 0]], dtype=float)
    r = np.full(3, 1 / 3)
    for _ in range(2000):
        contrib = (r[:2, None] * w[:2] / w[:2].sum(1)[:, None]).sum(0)
        r = 0.05 + 0.85 * (contrib + r[2] / 3)
    assert np.allclose([got[1], got[2], got[3]], r, rtol=1e-6)


def test_components_match_union_find(enriched):
    got = {r.location_id: r.component_id for r in graph.route_components(enriched).collect()}
    edges = edge_counts(enriched)
    ids = {a for a, _, _ in edges} | {b for _, b, _ in edges}
    parent = {v: v for v in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    pairs = {}
    for a, b, c in edges:
        if a != b:
            key = (min(a, b), max(a, b))
            pairs[key] = pairs.get(key, 0) + c
    for (a, b), c in pairs.items():
        if c >= graph.MIN_LINK_TRIPS:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in ids:
        members.setdefault(find(v), []).append(v)
    want = {v: min(m) for m in members.values() for v in m}
    assert got == want


def test_linear_fit_matches_least_squares(enriched):
    got = {r.pickup_borough: r for r in models.fare_linear_fit(enriched).collect()}
    pdf = enriched.select("pickup_borough", "fare_amount", "trip_distance", "trip_duration_min").toPandas()
    seen = 0
    for b, g in pdf.dropna(subset=["pickup_borough"]).groupby("pickup_borough"):
        if len(g) < 3:
            continue
        x = np.column_stack([np.ones(len(g)), g.trip_distance, g.trip_duration_min])
        coef, *_ = np.linalg.lstsq(x, g.fare_amount.values, rcond=None)
        r = got[b]
        assert r.n == len(g)
        assert np.allclose([r.intercept, r.per_mile, r.per_minute], coef, rtol=1e-6, atol=1e-8)
        seen += 1
    assert seen == len(got)


def test_linear_fit_skips_degenerate_groups(spark):
    rows = [("A", 10.0, 1.0, 2.0), ("A", 12.0, 2.0, 4.0), ("A", 14.0, 3.0, 6.0),  # collinear
            ("B", 5.0, 1.0, 1.0), ("B", 6.0, 2.0, 1.0),  # too few
            ("C", 5.0, 1.0, 3.0), ("C", 7.0, 2.0, 1.0), ("C", 9.0, 3.0, 4.0), ("C", 12.0, 4.0, 2.0)]
    df = spark.createDataFrame(rows, "pickup_borough string, fare_amount double, trip_distance double, trip_duration_min double")
    got = models.fare_linear_fit(df).collect()
    assert [r.pickup_borough for r in got] == ["C"]


def test_fare_model_beats_mean_on_held_out(enriched):
    p = predictions.fare_prediction(enriched).toPandas()
    rmse = np.sqrt(((p.fare_amount - p.predicted_fare) ** 2).mean())
    assert len(p) > 0 and rmse < p.fare_amount.std()


def test_tip_model_is_calibrated_on_held_out(enriched):
    # In these tables tipping does not depend on any trip feature, so the
    # best a model can do is predict the base rate: its held-out probabilities
    # must be calibrated and score no worse than the constant base rate.
    p = predictions.tip_prediction(enriched).toPandas()
    rate = p.tipped.mean()
    brier = ((p.tip_probability - p.tipped) ** 2).mean()
    base = ((rate - p.tipped) ** 2).mean()
    assert abs(p.tip_probability.mean() - rate) < 0.02
    assert brier <= base * 1.01


def test_duration_model_beats_mean_on_held_out(enriched):
    p = predictions.trip_duration_prediction(enriched).toPandas()
    rmse = np.sqrt(((p.trip_duration_min - p.predicted_duration_min) ** 2).mean())
    assert rmse < p.trip_duration_min.std()


def test_forecast_matches_trailing_mean(enriched):
    got = predictions.hourly_demand_forecast(enriched).toPandas()
    got["pickup_borough"] = got.pickup_borough.fillna("<unknown zone>")
    pdf = enriched.select("pickup_borough", "pickup_date", "pickup_hour").toPandas()
    pdf["pickup_borough"] = pdf.pickup_borough.fillna("<unknown zone>")
    daily = pdf.groupby("pickup_date").size()
    busy = daily[daily >= daily.median() / 2].index
    pdf = pdf[(pdf.pickup_date >= min(busy)) & (pdf.pickup_date <= max(busy))]
    days = (max(busy) - min(busy)).days + 2 - 7
    assert len(got) == pdf.pickup_borough.nunique() * days * 24
    counts = pdf.groupby(["pickup_borough", "pickup_date", "pickup_hour"], dropna=False).size()
    sample = got.sample(200, random_state=1) if len(got) > 200 else got
    for r in sample.itertuples():
        hist = sum(
            counts.get((r.pickup_borough, r.forecast_date - dt.timedelta(days=k), r.pickup_hour), 0)
            for k in range(1, 8)
        )
        assert r.forecast_trips == pytest.approx(hist / 7)
        if r.forecast_date > max(busy):
            assert np.isnan(r.actual_trips)
        else:
            assert r.actual_trips == counts.get((r.pickup_borough, r.forecast_date, r.pickup_hour), 0)


def test_clusters_assign_nearest_centre(enriched):
    got = predictions.zone_demand_clusters(enriched).toPandas()
    profiles = np.array(got.profile.tolist())
    assert np.allclose(profiles.sum(1), 1.0)
    centres = np.array([profiles[got.cluster.values == c].mean(0) for c in sorted(got.cluster.unique())])
    labels = sorted(got.cluster.unique())
    nearest = np.array([labels[i] for i in ((profiles[:, None, :] - centres[None]) ** 2).sum(2).argmin(1)])
    assert (nearest == got.cluster.values).mean() > 0.95
    assert set(got.peak_hour) <= set(range(24))
