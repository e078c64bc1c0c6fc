"""Density clusters of places on the globe, exact at any crowding.

A row is *core* if enough rows, itself included, lie within a radius of it.
Core rows linked by a chain of near core rows form a cluster, and other rows
near a core one join the cluster of the nearest.

Places are points on a sphere in three dimensions, so nothing special happens
at the poles or at 180 degrees.  They are dealt to cubes so small that all rows
of a cube are near each other:

* a cube with enough rows is core as a whole, and only rows of emptier cubes
  are compared with their surroundings;
* core rows of one cube belong together, so only cubes have to be linked.  Two
  cubes are compared by the boxes around their rows.  Where these don't settle
  whether two rows are near, both are cut into smaller cubes, so that crowded
  cubes are never compared row by row.
"""

from __future__ import annotations

from itertools import count, product
from math import pi, sin, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trestle.operators.graph import connected_components
from trestle.session import reliable_checkpoint

EARTH_KM = 6371.0
AXES = ("x", "y", "z")
CELLS = ["x_cell", "y_cell", "z_cell"]
# Cubes up to two steps away may hold near rows; one direction of each pair is enough.
STEPS = [list(step) for step in product(range(-2, 3), repeat=3) if step > (0, 0, 0)]
# Each refinement cuts a cube's edge into so many parts.
PARTS = 4


def _places(points: DataFrame, key: str) -> DataFrame:
    """``key`` and position in km from the earth's centre."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    spots = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return points.select(F.col(key).alias("key"), *[(s * EARTH_KM).alias(a) for s, a in zip(spots, AXES, strict=True)])


def _cube(side: float) -> Column:
    return F.array(*[F.floor(F.col(a) / side) for a in AXES])


def _on_surface(cube: list[Column], side: float) -> Column:
    """Whether the earth's surface may cross the cube."""
    return F.abs(F.sqrt(sum(((c + 0.5) * side) ** 2 for c in cube)) - EARTH_KM) <= side


def _around(cubes: DataFrame, side: float) -> DataFrame:
    """Each cube with those ``beside`` it, each pair once."""
    beside = F.zip_with("cube", F.col("step"), lambda c, s: c + s)
    cubes = cubes.select("*", F.explode(F.lit(STEPS)).alias("step")).withColumn("beside", beside).drop("step")
    return cubes.where(_on_surface([F.col("beside")[i] for i in range(3)], side))


def _distance(other: str) -> Column:
    return F.sqrt(sum((F.col(a) - F.col(f"{other}.{a}")) ** 2 for a in AXES))


def _in_cells(rows: DataFrame, reach: float) -> DataFrame:
    """Each row once for every cell, twice as wide as ``reach``, that may hold something near it: two along each axis."""
    wide, margin = 2 * reach, reach * (1 + 1e-9)
    for a, c in zip(AXES, CELLS, strict=True):
        rows = rows.select("*", F.explode(F.sequence(F.floor((F.col(a) - margin) / wide), F.floor((F.col(a) + margin) / wide))).alias(c))
    return rows.where(_on_surface([F.col(c) for c in CELLS], wide))


def _near(rows: DataFrame, others: DataFrame, reach: float) -> DataFrame:
    """Rows with each of the ``others`` (a struct) near them and its ``distance``."""
    cells = [F.floor(F.col(a) / (2 * reach)).alias(c) for a, c in zip(AXES, CELLS, strict=True)]
    others = others.select(*cells, F.struct(*others.columns).alias("other"))
    met = _in_cells(rows.select("first", *AXES), reach).join(others, CELLS).withColumn("distance", _distance("other"))
    return met.where(F.col("distance") <= reach)


def _linked_cubes(core: DataFrame, side: float, reach: float) -> DataFrame:
    """Pairs ``a``, ``b`` of cubes, named by their smallest key, that hold two near core rows."""
    cubes = core.select("cube", "node").distinct()
    around = _around(cubes, side).select(F.col("node").alias("a"), "beside")
    pairs = around.join(cubes.select(F.col("cube").alias("beside"), F.col("node").alias("b")), "beside")
    open_pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.lit(0).alias("a_part"), F.lit(0).alias("b_part"))
    part, links = F.lit(0), None
    for level in count():
        finer = F.xxhash64(_cube(side / PARTS**level))
        edges = [f(c).alias(f"{name}_{c}") for c in AXES for f, name in ((F.min, "low"), (F.max, "high"))]
        boxes = core.groupBy("node", part.alias("part"), finer.alias("finer")).agg(F.struct(*edges, F.min(F.struct(*AXES)).alias("one")).alias("box"))
        left, right = (boxes.select(*[F.col(c).alias(n) for c, n in (("node", k), ("part", f"{k}_part"), ("finer", f"{k}_finer"), ("box", f"{k}_box"))]) for k in "ab")
        met = open_pairs.join(left, ["a", "a_part"]).join(right, ["b", "b_part"])
        at = lambda k, name: F.col(f"{k}_box.{name}")
        least = sum(F.greatest(F.lit(0.0), at("a", f"low_{c}") - at("b", f"high_{c}"), at("b", f"low_{c}") - at("a", f"high_{c}")) ** 2 for c in AXES)
        most = sum(F.greatest(at("a", f"high_{c}") - at("b", f"low_{c}"), at("b", f"high_{c}") - at("a", f"low_{c}")) ** 2 for c in AXES)
        apart = sum((at("a", f"one.{c}") - at("b", f"one.{c}")) ** 2 for c in AXES)
        near = (F.sqrt(most) <= reach) | (F.sqrt(apart) <= reach)
        met = met.where(F.sqrt(least) <= reach).select(
            "a", "b", F.col("a_finer").alias("a_part"), F.col("b_finer").alias("b_part"), near.alias("near")
        )
        met = reliable_checkpoint(met)
        found = met.where("near").select("a", "b").distinct()
        links = found if links is None else links.union(found)
        open_pairs = met.where("not near").drop("near").join(found, ["a", "b"], "left_anti")
        if open_pairs.isEmpty():
            return links
        part = finer


def density_clusters(points: DataFrame, key: str, radius_km: float, least: int) -> DataFrame:
    """``key``, ``cluster_id`` (the smallest key of its core rows) and ``is_core`` of every row in a cluster.

    ``points`` has a unique integer ``key`` and ``latitude`` and ``longitude``
    in degrees.  Rows are near if the great circle between them is at most
    ``radius_km`` long; a row with ``least`` rows near it is core.  On equal
    distances the core row with the smallest key decides.
    """
    reach = 2 * EARTH_KM * sin(min(radius_km / EARTH_KM, pi) / 2)
    side = reach / sqrt(3) * (1 - 1e-9)
    members = reliable_checkpoint(_places(points, key))
    # Rows at one spot, however many, are compared as one.
    spots = members.groupBy(*AXES).agg(F.count(F.lit(1)).alias("rows"), F.min("key").alias("first")).withColumn("cube", _cube(side))
    spots = reliable_checkpoint(spots)
    sizes = spots.groupBy("cube").agg(F.sum("rows").alias("together"))
    sized = spots.join(sizes, "cube")
    sparse = sized.where(F.col("together") < least).drop("together")
    counted = _near(sparse, spots.drop("cube"), reach).groupBy("first").agg(F.sum("other.rows").alias("near"))
    dense = counted.where(F.col("near") >= least).select("first")
    core = sized.where(F.col("together") >= least).drop("together").unionByName(sparse.join(dense, "first", "left_semi"))
    nodes = core.groupBy("cube").agg(F.min("first").alias("node"))
    core = reliable_checkpoint(core.join(nodes, "cube"))
    roots = connected_components(_linked_cubes(core, side, reach))
    core = core.join(roots, "node", "left").select("cube", "first", *AXES, F.coalesce("root", "node").alias("cluster_id"))
    core = reliable_checkpoint(core)
    edge = _near(sparse.join(core.select("first"), "first", "left_anti"), core.drop("cube"), reach)
    nearest = F.min(F.struct(F.round("distance", 9).alias("distance"), "other.first", "other.cluster_id")).alias("nearest")
    edge = edge.groupBy(*AXES).agg(nearest).select(*AXES, "nearest.cluster_id", F.lit(False).alias("is_core"))
    placed = core.select(*AXES, "cluster_id", F.lit(True).alias("is_core")).union(edge)
    return members.join(placed, list(AXES)).select(F.col("key").alias(key), "cluster_id", "is_core")
