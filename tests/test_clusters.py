"""Density clusters against a comparison of all rows."""

from __future__ import annotations

import numpy as np
import pytest

from trestle.operators.clusters import _in_cells, density_clusters
from trestle.plans import risk
from trestle.plans.layers import current_gold


def all_pairs(rows, radius, least):
    """Cluster and core mark by key, straight from the definition."""
    rows = sorted(rows)
    keys = [r[0] for r in rows]
    lat, lon = np.radians(np.array([r[1:3] for r in rows], float).reshape(-1, 2).T)
    half = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    far = 2 * 6371 * np.arcsin(np.minimum(1, np.sqrt(half)))
    near = far <= radius
    core = near.sum(axis=1) >= least
    found = {}
    for start in np.flatnonzero(core).tolist():
        waiting = [start] if keys[start] not in found else []
        while waiting:
            one = waiting.pop()
            if keys[one] not in found:
                found[keys[one]] = (keys[start], True)
                waiting += np.flatnonzero(near[one] & core).tolist()
    for one in np.flatnonzero(~core & (near & core).any(axis=1)).tolist():
        nearest = min((round(far[one, o], 9), keys[o]) for o in np.flatnonzero(near[one] & core).tolist())
        found[keys[one]] = (found[nearest[1]][0], False)
    return found


def made_up_places():
    """Crowds, chains, repeated spots, a pole and both sides of 180 degrees."""
    rng = np.random.default_rng(5)
    spots = [rng.normal((40, -100), 0.02, (150, 2)), rng.normal((40.12, -100), 0.02, (150, 2)), rng.uniform((39, -101), (41, -99), (300, 2))]
    chain = np.stack([np.full(12, 10.0), 20 + 0.04 * np.arange(12)], axis=1)
    same = np.repeat([[0.0, 0.0]], 30, axis=0)
    edge = np.array([[0, 179.99], [0, -179.99], [0.01, 180], [89.99, 0], [89.99, 180], [89.99, 90], [-50, 7]])
    places = np.concatenate([*spots, chain, same, edge])
    return [(int(k), float(a), float(b)) for k, (a, b) in zip(rng.permutation(len(places)), places, strict=True)]


@pytest.mark.parametrize(("radius", "least"), [(5, 3), (2, 6), (5, 1)])
def test_clusters_equal_all_pairs(spark, radius, least):
    rows = made_up_places()
    points = spark.createDataFrame(rows, "id long, latitude double, longitude double")
    got = {r.id: (r.cluster_id, r.is_core) for r in density_clusters(points, "id", radius, least).collect()}
    assert got == all_pairs(rows, radius, least)


def test_no_places(spark):
    points = spark.createDataFrame([], "id long, latitude double, longitude double")
    assert density_clusters(points, "id", 5, 3).count() == 0


def test_stored_high_risk_bridges(spark, sf001):
    risky = {r.bridge_id: r for r in current_gold(spark, sf001, ["state_code"]).where("risk >= 8").collect()}
    places = spark.read.parquet(f"{sf001}/bridge_inventory.parquet").toPandas()
    places = places.sort_values("submitted_at").drop_duplicates("bridge_id", keep="last")
    places = places[places.bridge_id.isin(risky)].dropna(subset=["latitude", "longitude"])
    want = all_pairs([(r.bridge_id, float(r.latitude), float(r.longitude)) for r in places.itertuples()], 40, 3)
    got = risk.risk_clusters(spark, sf001, high_risk=8, radius_km=40).collect()
    assert want and {r.bridge_id: (r.cluster_id, r.is_core) for r in got} == want
    assert all((r.risk, r.state_code) == (risky[r.bridge_id].risk, risky[r.bridge_id].state_code) for r in got)


def test_rows_are_sent_to_few_cells(spark):
    rows = [(i, 6371 * np.cos(i), 6371 * np.sin(i), 0.0) for i in range(200)]
    placed = spark.createDataFrame([tuple(map(float, r)) for r in rows], "first double, x double, y double, z double")
    assert 200 <= _in_cells(placed, 5.0).count() <= 8 * 200
