"""Inspection tours: every bridge once, and no reversal of stops makes a tour shorter."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np

from trestle.functions.lenient import degrees
from trestle.plans import layers, tours, workforce


def km(a, b):
    (lat1, lon1), (lat2, lon2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def check(stops, places):
    """``stops`` are rows of one tour; returns how many have coordinates."""
    stops = sorted(stops, key=lambda r: r.stop)
    assert [r.stop for r in stops] == [*range(1, len(stops) + 1)]
    path = [places[r.bridge_id] for r in stops]
    n = next((i for i, p in enumerate(path) if None in p), len(path))
    assert all(None in p for p in path[n:]) and all(r.leg_km is None for r in stops[n:])
    assert [r.bridge_id for r in stops[n:]] == sorted(r.bridge_id for r in stops[n:])
    path = path[:n]
    legs = [0, *map(km, path, path[1:])][:n]
    assert all(abs(r.leg_km - leg) < 1e-6 for r, leg in zip(stops, legs, strict=False))
    for i in range(n):
        for j in range(i + 1, n):
            turned = path[:i] + path[i : j + 1][::-1] + path[j + 1 :]
            assert sum(map(km, turned, turned[1:])) > sum(legs) - 0.001
    return n


def test_tours_of_assigned_bridges(spark, sf0001):
    current = layers.latest_bridge_records(spark, sf0001)
    places = {r[0]: (r[1], r[2]) for r in current.select("bridge_id", degrees("latitude", 90), degrees("longitude", 180)).collect()}
    assigned = {r.bridge_id: r.inspector_id for r in workforce.inspection_assignments(spark, sf0001).where("assigned").collect()}
    rows = tours.inspection_tours(spark, sf0001).collect()
    assert {r.bridge_id: r.inspector_id for r in rows} == assigned and len(rows) == len(assigned)
    by_inspector = defaultdict(list)
    for r in rows:
        by_inspector[r.inspector_id].append(r)
    assert max(check(stops, places) for stops in by_inspector.values()) > 5


def test_unplaced_and_repeated_places(spark):
    # Coordinates made up for the test.
    places = {1: (None, 5.0), 2: (10.0, 5.0), 3: (10.0, 5.0), 4: (-10.0, 179.0), 5: (-10.0, -179.0), 6: (None, None), 7: (9.0, 6.0)}
    rows = [(b, 1, 1 if b > 1 else 2, *p) for b, p in places.items()]
    df = spark.createDataFrame(rows, "bridge_id long, state_code int, inspector_id long, latitude double, longitude double")
    got = tours.inspection_tours_of(df).collect()
    assert check([r for r in got if r.inspector_id == 1], places) == 5
    assert [(r.bridge_id, r.stop, r.leg_km) for r in got if r.inspector_id == 2] == [(1, 1, None)]
    assert tours.inspection_tours_of(df.where("false")).count() == 0


def test_distances_are_worked_out_once(monkeypatch):
    pick = np.random.default_rng(3)
    points = tours._on_sphere(pick.uniform(30, 32, 80), pick.uniform(-90, -88, 80))
    km_of, sizes = tours._km, []

    def counted(a, b):
        found = km_of(a, b)
        sizes.append(found.size)
        return found

    monkeypatch.setattr(tours, "_km", counted)
    order = tours.short_tour(points)
    assert sorted(order) == [*range(80)] and sum(sizes) < 2 * 80 * 80
    monkeypatch.setattr(tours, "KEPT_PLACES", 10)
    assert tours.short_tour(points).tolist() == order.tolist()
