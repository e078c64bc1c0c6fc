"""Inspectors against the inspections that current bridges need."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.operators.aggregates import exact_sum, yearly_inspections
from trestle.operators.lookup import broadcast_if_small
from trestle.operators.ordering import running_total_within
from trestle.plans.inspection import DEFAULT_AS_OF, due_sql, with_due_dates
from trestle.plans.layers import CURRENT_SILVER_SQL, current_silver
from trestle.session import reliable_checkpoint
from trestle.sources.tables import read_table

# Positions in a state's queue are matched with inspectors in blocks of this many.
QUEUE_BLOCK = 1000


def inspection_capacity_of(current: DataFrame, inspectors: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    m = F.col("inspection_months")
    per_interval = current.groupBy("state_code", F.when(m > 0, m).alias("months")).agg(F.count(F.lit(1)).alias("n"))
    load = yearly_inspections(F.col("n"), F.col("months"))
    needs = per_interval.groupBy("state_code").agg(F.sum("n").alias("bridges"), F.sum(load).alias("load"))
    certified = inspectors.where(F.col("certified_until") >= F.lit(as_of)).groupBy("state_code")
    offers = certified.agg(
        F.count(F.lit(1)).alias("inspectors"), F.sum(F.greatest("inspections_per_year", F.lit(0))).alias("capacity")
    )
    # A state may have bridges only or inspectors only; a union needs no join on a state that can be NULL.
    states = needs.unionByName(offers, allowMissingColumns=True).groupBy("state_code")
    figures = states.agg(
        exact_sum("bridges").alias("bridges"),
        F.coalesce(F.max("load"), F.lit(0)).alias("load"),
        exact_sum("inspectors").alias("inspectors"),
        exact_sum("capacity").alias("capacity"),
    )
    # Twelve places drop the last digits' rounding, so a whole difference stays whole.
    missing = F.ceil(F.round(F.col("load") - F.col("capacity"), 12)).cast("long")
    return figures.select(
        "state_code",
        "bridges",
        F.col("load").cast("double").alias("inspections_needed"),
        "inspectors",
        "capacity",
        F.greatest(missing, F.lit(0).cast("long")).alias("shortfall"),
    )


def inspection_capacity(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per state, inspections needed a year against what its certified inspectors can do."""
    current = current_silver(spark, source_dir, ["state_code", "inspection_months"])
    return inspection_capacity_of(current, read_table(spark, source_dir, "inspectors"), as_of)


INSPECTION_CAPACITY_SQL = f"""
WITH b AS (
    SELECT state_code, count(*) AS bridges,
           coalesce(sum(CASE WHEN inspection_months > 0 THEN 12.0 / inspection_months END), 0) AS need
    FROM ({CURRENT_SILVER_SQL}) GROUP BY state_code
), i AS (
    SELECT state_code, count(*) AS inspectors, coalesce(sum(greatest(inspections_per_year, 0)), 0) AS capacity
    FROM inspectors WHERE certified_until >= DATE '2025-01-01' GROUP BY state_code
)
SELECT coalesce(b.state_code, i.state_code) AS state_code, coalesce(bridges, 0) AS bridges,
       CAST(coalesce(need, 0) AS DOUBLE) AS inspections_needed, coalesce(inspectors, 0) AS inspectors,
       CAST(coalesce(capacity, 0) AS BIGINT) AS capacity,
       CAST(greatest(ceil(round(coalesce(need, 0) - coalesce(capacity, 0), 8)), 0) AS BIGINT) AS shortfall
FROM b FULL JOIN i ON b.state_code IS NOT DISTINCT FROM i.state_code
"""


def inspection_assignments_of(current: DataFrame, inspectors: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Give each state's inspections, in order of urgency, to its inspectors one after the other.

    Every inspector takes the next stretch of the queue, as long as their
    yearly capacity.  Positions and stretches meet by an equi-join on blocks
    of the queue, so neither a large state nor a large capacity fills one task.
    """
    within_year = F.col("due_date") < F.add_months(F.lit(as_of), 12)
    due = with_due_dates(current, as_of).where(within_year).select("bridge_id", "state_code", "due_date")
    queue = running_total_within(
        due.withColumn("one", F.lit(1)), ["state_code"], [F.col("due_date"), F.col("bridge_id")], "one", "position", "row"
    )
    queue = reliable_checkpoint(queue.select("bridge_id", "state_code", "due_date", "position", "group_total"))
    lengths = queue.groupBy("state_code").agg(F.max("group_total").alias("length"))

    able = (F.col("certified_until") >= F.lit(as_of)) & (F.col("inspections_per_year") > 0) & F.col("state_code").isNotNull()
    able = inspectors.where(able).select("inspector_id", "state_code", "inspections_per_year")
    able = running_total_within(able, ["state_code"], [F.col("inspector_id")], "inspections_per_year", "last", "row")
    able = able.withColumn("first", F.col("last") - F.col("inspections_per_year") + 1)
    able = able.join(broadcast_if_small(lengths), "state_code").where(F.col("first") <= F.col("length"))
    block = lambda position: F.floor(position / QUEUE_BLOCK)
    blocks = F.sequence(block(F.col("first")), block(F.least("last", "length")))
    stretches = able.select(
        "inspector_id", F.col("state_code").alias("state"), "first", "last", F.explode(blocks).alias("block")
    )
    mine = (
        (F.col("state_code") == F.col("state"))
        & (block(F.col("position")) == F.col("block"))
        & F.col("position").between(F.col("first"), F.col("last"))
    )
    return queue.join(stretches, mine, "left").select(
        "bridge_id", "state_code", "due_date", "position", F.col("inspector_id").isNotNull().alias("assigned"), "inspector_id"
    )


def inspection_assignments(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """An inspector of the bridge's state for each inspection overdue or due within a year."""
    current = current_silver(spark, source_dir, ["state_code", "inspection_months"])
    return inspection_assignments_of(current, read_table(spark, source_dir, "inspectors"), as_of)


INSPECTION_ASSIGNMENTS_SQL = f"""
WITH q AS (
    SELECT bridge_id, state_code, {due_sql(DEFAULT_AS_OF)} AS due_date FROM ({CURRENT_SILVER_SQL})
), p AS (
    SELECT *, row_number() OVER (PARTITION BY state_code ORDER BY due_date, bridge_id) AS position
    FROM q WHERE due_date < DATE '2026-01-01'
), i AS (
    SELECT inspector_id, state_code, inspections_per_year AS n,
           sum(inspections_per_year) OVER (PARTITION BY state_code ORDER BY inspector_id) AS last
    FROM inspectors
    WHERE certified_until >= DATE '2025-01-01' AND inspections_per_year > 0 AND state_code IS NOT NULL
)
SELECT p.*, inspector_id IS NOT NULL AS assigned, inspector_id
FROM p LEFT JOIN i ON p.state_code = i.state_code AND position > last - n AND position <= last
"""
