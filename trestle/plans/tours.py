"""The order in which inspectors visit the bridges assigned to them."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.functions.lenient import degrees
from trestle.plans.inspection import DEFAULT_AS_OF
from trestle.plans.layers import current_records_of, inventory
from trestle.plans.workforce import inspection_assignments

EARTH_RADIUS_KM = 6371.0
# A change of the order must save more than this.
LEAST_GAIN_KM = 0.0005
# Distances between so many places are worked out once and kept (32 MB), those of longer tours each time.
KEPT_PLACES = 2000


def _km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Great-circle distance between unit vectors."""
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(np.linalg.norm(a - b, axis=-1) / 2, 1))


def _on_sphere(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(latitude), np.radians(longitude)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)


def short_tour(points: np.ndarray) -> np.ndarray:
    """Places (unit vectors) in an order that no reversal of consecutive stops shortens noticeably.

    Starts at the edge, always goes on to the nearest place left, then reverses
    runs of stops while that saves ``LEAST_GAIN_KM``.  The tour is open: it
    need not return.  Memory grows with the number of places beyond a fixed
    table of distances, time with its square.
    """
    n = len(points)
    table = np.array([_km(points, point) for point in points]) if n <= KEPT_PLACES else None
    km = lambda place, others: _km(points[others], points[place]) if table is None else table[place, others]
    order, left = [], np.arange(n)
    here = int(np.argmax(np.linalg.norm(points - points.mean(axis=0), axis=1))) if n else 0
    while len(left):
        nearest = int(np.argmin(km(here, left))) if order else here
        here = int(left[nearest])
        order.append(here)
        left = np.delete(left, nearest)
    order = np.array(order, int)

    legs = _km(points[order[:-1]], points[order[1:]])
    improved = n > 2
    while improved:
        improved = False
        for first in range(n - 1):
            # Reversing first..last replaces the legs before first and after last; an open end has none.
            gain = legs[first - 1] - km(order[first - 1], order[first + 1 :]) if first else np.zeros(n - 1)
            gain[:-1] += legs[first + 1 :] - km(order[first], order[first + 2 :])
            best = int(gain.argmax())
            if gain[best] > LEAST_GAIN_KM:
                last = first + 1 + best
                order[first : last + 1] = order[first : last + 1][::-1].copy()
                changed = slice(max(first - 1, 0), last + 1)
                stops = points[order[changed.start : last + 2]]
                legs[changed] = _km(stops[:-1], stops[1:])
                improved = True
    return order


def _visits(bridges: pd.DataFrame) -> pd.DataFrame:
    bridges = bridges.sort_values("bridge_id", ignore_index=True)
    placed = bridges["latitude"].notna() & bridges["longitude"].notna()
    known = bridges[placed].reset_index(drop=True)
    points = _on_sphere(*(known[c].to_numpy(float) for c in ("latitude", "longitude")))
    order = short_tour(points)
    points = points[order]
    known = known.iloc[order].assign(leg_km=np.concatenate([np.zeros(min(len(order), 1)), _km(points[:-1], points[1:])]))
    stops = pd.concat([known, bridges[~placed].assign(leg_km=np.nan)], ignore_index=True)
    stops["stop"] = np.arange(1, len(stops) + 1)
    return stops[["bridge_id", "state_code", "inspector_id", "stop", "leg_km"]]


def inspection_tours_of(assigned: DataFrame) -> DataFrame:
    """Stops of each inspector's tour through ``assigned`` bridges.

    ``assigned`` has one row per bridge with its inspector, ``latitude`` and
    ``longitude`` in degrees.  An inspector has no more bridges than they can
    inspect in a year, so each tour is planned whole in one task.  Bridges
    without coordinates come last, without a distance.
    """
    columns = assigned.select("bridge_id", "state_code", "inspector_id", "latitude", "longitude")
    # Tours take long for their few bytes; a stated count keeps Spark from merging them into one task.
    tasks = int(assigned.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tours = columns.repartition(tasks, "inspector_id").groupBy("inspector_id").applyInPandas(
        _visits, "bridge_id long, state_code int, inspector_id long, stop int, leg_km double"
    )
    # Pandas has no null of its own for distances.
    return tours.withColumn("leg_km", F.when(~F.isnan("leg_km"), F.col("leg_km")))


def inspection_tours(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """A short visiting order for every inspector's bridges that are overdue or due within a year."""
    assigned = inspection_assignments(spark, source_dir, as_of).where("assigned").select("bridge_id", "state_code", "inspector_id")
    places = current_records_of(inventory(spark, source_dir), ["latitude", "longitude"]).drop("submitted_at")
    placed = assigned.join(places, "bridge_id")
    return inspection_tours_of(placed.withColumns({"latitude": degrees("latitude", 90), "longitude": degrees("longitude", 180)}))
