"""Submission history: copies, corrections, late arrivals and snapshots.

Copies are collapsed by aggregations that combine rows map-side before any
shuffle, so even a record repeated millions of times costs one row per map
task downstream.  Predecessors of a submission come from
``successive_pairs`` and the earliest newer arrival from ``newer_minimum``;
both split an oversized bridge over many tasks instead of one window task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.functions.calendar import local_timestamp
from trestle.operators.records import (
    DEFAULT_MAX_KEY_ROWS,
    changed_columns,
    distinct_records,
    newer_minimum,
    successive_pairs,
)
from trestle.plans import spec
from trestle.plans.layers import inventory

UNCOMPARED = (spec.KEY, spec.EVENT_TIME, spec.ARRIVAL_TIME)


def deduplicate_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inventory without exact repeated rows; corrections (differing rows) stay."""
    return distinct_records(inventory(spark, source_dir))


DEDUPLICATE_INVENTORY_SQL = "SELECT DISTINCT * FROM bridge_inventory"
LATEST_BRIDGE_RECORDS_SQL = (
    "SELECT * FROM bridge_inventory QUALIFY row_number() OVER (PARTITION BY bridge_id ORDER BY submitted_at DESC) = 1"
)


def submission_changes_of(inv: DataFrame, max_key_rows: int = DEFAULT_MAX_KEY_ROWS) -> DataFrame:
    compared = [c for c in inv.columns if c not in UNCOMPARED]
    pairs = successive_pairs(inv, spec.KEY, spec.EVENT_TIME, compared, max_key_rows)
    return pairs.select(
        spec.KEY,
        F.col(f"prev_{spec.EVENT_TIME}").alias("prev_submitted_at"),
        spec.EVENT_TIME,
        changed_columns(compared).alias("changed_columns"),
    )


def submission_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per bridge, the columns that changed between consecutive distinct submissions."""
    return submission_changes_of(inventory(spark, source_dir))


def snapshot_diff_of(inv: DataFrame, as_of: dt.datetime) -> DataFrame:
    t = F.col(spec.EVENT_TIME)
    known_then = F.col(spec.ARRIVAL_TIME) < local_timestamp(as_of)
    # One aggregation computes both snapshots' current submission per bridge;
    # (bridge, submitted_at) identifies a record, so comparing times suffices.
    both = inv.groupBy(spec.KEY).agg(
        F.max(F.when(known_then, t)).alias("a_submitted_at"), F.max(t).alias("b_submitted_at")
    )
    change = F.when(F.col("a_submitted_at").isNull(), "added").when(
        F.col("a_submitted_at") != F.col("b_submitted_at"), "changed"
    )
    return both.select(spec.KEY, change.alias("change"), "a_submitted_at", "b_submitted_at").where(
        F.col("change").isNotNull()
    )


def snapshot_diff(
    spark: SparkSession, source_dir: str, as_of: dt.datetime = dt.datetime(2024, 1, 1)
) -> DataFrame:
    """Bridges added or changed between the inventory as known at ``as_of`` and now."""
    return snapshot_diff_of(inventory(spark, source_dir), as_of)


SNAPSHOT_DIFF_SQL = (
    "WITH s AS (SELECT bridge_id, max(submitted_at) FILTER (WHERE received_at < TIMESTAMP '2024-01-01 00:00:00') "
    "AS a_submitted_at, max(submitted_at) AS b_submitted_at FROM bridge_inventory GROUP BY bridge_id) "
    "SELECT bridge_id, CASE WHEN a_submitted_at IS NULL THEN 'added' ELSE 'changed' END AS change, "
    "a_submitted_at, b_submitted_at FROM s WHERE a_submitted_at IS NULL OR a_submitted_at <> b_submitted_at"
)


def late_submission_report_of(
    inv: DataFrame, lateness: dt.timedelta = dt.timedelta(days=7), max_key_rows: int = DEFAULT_MAX_KEY_ROWS
) -> DataFrame:
    key, t, r = spec.KEY, spec.EVENT_TIME, spec.ARRIVAL_TIME
    # Copies share every column, so one row per (bridge, submission) with its
    # multiplicity carries everything the report needs.
    records = inv.groupBy(key, t).agg(
        F.count(F.lit(1)).alias("copies"), F.min(r).alias(r), F.min("state_code").alias("state_code")
    )
    records = newer_minimum(records, key, t, r, "__newer_arrival", max_key_rows, sizing=inv.select(key))
    # Differences of the stored (zone-free) timestamps: no session time zone
    # enters, and lateness is compared exactly, not on truncated seconds.
    delay = F.expr(f"timestampdiff(SECOND, {t}, {r})")
    late = F.expr(f"{r} > {t} + make_dt_interval(0, 0, 0, {lateness.total_seconds()})")
    flagged = records.select(
        "state_code",
        "copies",
        late.alias("late"),
        (F.col(r) > F.col("__newer_arrival")).alias("out_of_order"),
        delay.alias("delay"),
    )
    return flagged.groupBy("state_code").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("copies"))), F.lit(0)).cast("long").alias("late_rows"),
        F.coalesce(F.sum(F.when(F.col("out_of_order"), F.col("copies"))), F.lit(0))
        .cast("long")
        .alias("out_of_order_rows"),
        F.max("delay").cast("long").alias("max_delay_seconds"),
    )


def late_submission_report(
    spark: SparkSession, source_dir: str, lateness: dt.timedelta = dt.timedelta(days=7)
) -> DataFrame:
    """Per state: rows, late rows, rows arriving after newer submissions, longest delay."""
    return late_submission_report_of(inventory(spark, source_dir), lateness)


LATE_SUBMISSION_REPORT_SQL = (
    "WITH f AS (SELECT a.state_code, epoch(a.received_at) - epoch(a.submitted_at) AS delay, "
    "EXISTS (SELECT 1 FROM bridge_inventory b WHERE b.bridge_id = a.bridge_id AND b.submitted_at > a.submitted_at "
    "AND b.received_at < a.received_at) AS ooo FROM bridge_inventory a) "
    "SELECT state_code, count(*) AS rows, count(*) FILTER (WHERE delay > 604800) AS late_rows, "
    "count(*) FILTER (WHERE ooo) AS out_of_order_rows, CAST(max(floor(delay)) AS BIGINT) AS max_delay_seconds "
    "FROM f GROUP BY state_code"
)

