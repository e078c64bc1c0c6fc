"""Stored layers: full refresh, incremental refresh, publication and manifests.

Storage roots are caller-given URIs on shared storage.  When a caller gives
none, a fresh folder under the session's ``spark.checkpoint.dir`` is used.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.operators.columns import sanitize_names
from trestle.operators.records import latest_records
from trestle.plans import spec
from trestle.operators.lookup import broadcast_if_small, sized_tables
from trestle.plans.layers import build_gold, gold_of, inventory, read_code_tables, silver_of, validated_code_tables
from trestle.session import new_shared_folder, reliable_checkpoint
from trestle.sources.files import read_lookups
from trestle.sources.layers import layer_manifest as manifest_of
from trestle.sources.layers import (
    publish_table,
    read_batches,
    read_layer,
    stored_batches,
    stored_schema,
    write_batches,
    write_layer,
)
from trestle.sources.tables import read_catalog_table


def gold_code_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The five code tables gold joins, checked for repeated codes first."""
    return validated_code_tables(spark, source_dir)


def refresh_layers_at(spark: SparkSession, source_dir: str, root: str, fmt: str = "parquet") -> DataFrame:
    """Validate code tables, store silver then gold under ``root``, return gold read back.

    Nothing is written when a code repeats.  A stop at any point leaves each
    layer complete, with its earlier or its new rows, and a rerun stores the
    same rows again.  Gold is built from the stored silver layer, so the
    cleaning plan runs once and lineage is cut at the layer boundary.
    """
    tables = gold_code_tables(spark, source_dir)
    root = root.rstrip("/")
    write_layer(silver_of(inventory(spark, source_dir)), f"{root}/silver", fmt)
    silver = read_layer(spark, f"{root}/silver", fmt)
    write_layer(gold_of(silver, tables), f"{root}/gold", fmt)
    return read_layer(spark, f"{root}/gold", fmt)


def refresh_layers(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Full refresh of silver and gold; returns gold as stored."""
    return refresh_layers_at(spark, source_dir, root or new_shared_folder(spark, "layers"))


def layer_manifest(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Data files of the stored gold layer with their sizes and row counts."""
    root = root or new_shared_folder(spark, "layers")
    refresh_layers_at(spark, source_dir, root)
    return manifest_of(spark, f"{root.rstrip('/')}/gold")


def store_silver(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write the silver layer, replacing its earlier rows; returns it as stored."""
    return _stored(silver_of(inventory(spark, source_dir)), root or new_shared_folder(spark, "layers"), "silver")


def store_gold(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write the gold layer of every submission, replacing its earlier rows; returns it as stored."""
    return _stored(build_gold(spark, source_dir), root or new_shared_folder(spark, "layers"), "gold")


def store_current_records(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Upsert submissions into the stored table of current records; later ones replace earlier ones."""
    root = (root or new_shared_folder(spark, "layers")).rstrip("/")
    rows = inventory(spark, source_dir)
    if stored_schema(spark, f"{root}/current_records") is not None:
        rows = read_layer(spark, f"{root}/current_records").unionByName(rows, allowMissingColumns=True)
    return _stored(latest_by_bridge(rows), root, "current_records")


# Bridges whose record is withdrawn are sent to all tasks up to this many (some 50 bytes each), so that
# submissions of other bridges are left out where they are read.
MAX_SENT_BRIDGES = 5_000_000


def withdraw_load_at(
    spark: SparkSession, source_dir: str, root: str, load_from: str = "2023-10-01", load_to: str = "2023-11-01"
) -> DataFrame:
    """Take submissions received from ``load_from`` until before ``load_to`` out of the stored current records.

    Each bridge whose stored record belongs to the load falls back to its
    newest submission outside it, or goes if it has none; these changes are
    returned.  The table is replaced as a whole, so after a stop it is as
    before, and withdrawing a load again changes nothing.
    """
    path = f"{root.rstrip('/')}/current_records"
    rows, stored = inventory(spark, source_dir), read_layer(spark, path)
    arrived = F.col(spec.ARRIVAL_TIME)
    since, until = (F.lit(day).cast(stored.schema[spec.ARRIVAL_TIME].dataType) for day in (load_from, load_to))
    in_load = F.coalesce((arrived >= since) & (arrived < until), F.lit(False))
    taken = reliable_checkpoint(stored.where(in_load).select(F.col(spec.KEY).alias("key"), F.col(spec.EVENT_TIME).alias("withdrawn_submitted_at")))
    same = F.col(spec.KEY).eqNullSafe(F.col("key"))
    withdrawn = broadcast_if_small(taken.select("key"), MAX_SENT_BRIDGES)
    newest = reliable_checkpoint(latest_by_bridge(rows.where(~in_load).join(withdrawn, same, "left_semi")))
    restored = newest.select(spec.KEY, F.col(spec.EVENT_TIME).alias("restored_submitted_at"), F.lit("restored").alias("change"))
    changes = taken.join(restored, same, "left").select(
        F.col("key").alias(spec.KEY), F.coalesce("change", F.lit("removed")).alias("change"), "withdrawn_submitted_at", "restored_submitted_at"
    )
    write_layer(stored.where(~in_load).unionByName(newest, allowMissingColumns=True), path)
    return changes


def withdraw_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store the current records, take one month's load back out, and return what changed."""
    root = root or new_shared_folder(spark, "layers")
    store_current_records(spark, source_dir, root)
    return withdraw_load_at(spark, source_dir, root)


def _stored(df: DataFrame, root: str, layer: str) -> DataFrame:
    path = f"{root.rstrip('/')}/{layer}"
    write_layer(df, path)
    return read_layer(df.sparkSession, path)


def store_gold_from_sources(
    spark: SparkSession, inventory_table: str, code_files: Mapping[str, str], root: str | None = None
) -> DataFrame:
    """Store silver and gold of a catalog table and semicolon-separated code files; returns gold as stored.

    The table's column names may hold spaces or punctuation that storage
    formats refuse; they are made safe first.  ``code_files`` maps each name
    in ``spec.CODE_SCHEMAS`` to its file or folder.
    """
    root = root or new_shared_folder(spark, "layers")
    silver = _stored(silver_of(sanitize_names(read_catalog_table(spark, inventory_table))), root, "silver")
    return _stored(gold_of(silver, read_lookups(spark, code_files, schemas=spec.CODE_SCHEMAS)), root, "gold")


DATABASE = "bridge"
GOLD_TABLE = "bridge_gold"


def publish_gold_table(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Publish gold as catalog table ``bridge.bridge_gold`` stored at ``path``; returns it read back."""
    path = path or new_shared_folder(spark, "published")
    return publish_table(build_gold(spark, source_dir), DATABASE, GOLD_TABLE, path)


def latest_by_bridge(rows: DataFrame) -> DataFrame:
    return latest_records(rows, spec.KEY, spec.EVENT_TIME)


# Column and format of the arrival periods by which current gold is stored.
PERIODS = {"year": "yyyy", "month": "yyyy-MM"}


def incremental_gold_refresh_at(
    spark: SparkSession, source_dir: str, root: str, period: str = "year", stop_after: int | None = None
) -> DataFrame:
    """Merge submissions into stored current gold by arrival period; resumable and idempotent.

    Each period's latest record per bridge is cleaned, scored and stored as a
    partition of its own; readers see each bridge's record with the latest
    ``submitted_at`` of all periods.  The partitions are the job's progress: a
    later run reads the arrivals from the last stored period on, which may have
    grown since, and replaces it.  Rows without an arrival time are read by
    every run.  All periods of a run are written in one job, from one scan.
    ``stop_after`` ends the run after that many periods (to resume later).
    """
    tables = sized_tables(read_code_tables(spark, source_dir))
    table = f"{root.rstrip('/')}/current_gold_by_{period}"
    arrived = F.coalesce(F.date_format(spec.ARRIVAL_TIME, PERIODS[period]), F.lit(""))
    rows = inventory(spark, source_dir)
    known = [b for b in stored_batches(spark, table, period) if b[:1].isdigit()]
    if known:
        since = F.lit(f"{known[-1]}-01-01"[:10]).cast("timestamp_ntz")
        rows = rows.where((F.col(spec.ARRIVAL_TIME) >= since) | F.col(spec.ARRIVAL_TIME).isNull())
    rows = rows.withColumn(period, arrived)
    if stop_after is not None:
        first = [r[0] for r in rows.select(period).distinct().orderBy(period).limit(stop_after).collect()]
        rows = rows.where(F.col(period).isin(first))
    fresh = gold_of(silver_of(latest_records(rows, [spec.KEY, period], spec.EVENT_TIME)), tables, presized=True)
    write_batches(fresh, table, period)
    return latest_by_bridge(read_batches(spark, table, fresh.drop(period), period))


def incremental_gold_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Current gold built batch by batch in arrival order; one row per bridge."""
    return incremental_gold_refresh_at(spark, source_dir, root or new_shared_folder(spark, "current-gold"))


WITHDRAW_LOAD_SQL = """
WITH rows AS (SELECT *, coalesce(received_at >= '2023-10-01' AND received_at < '2023-11-01', false) AS taken FROM bridge_inventory),
cur AS (SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY bridge_id ORDER BY submitted_at DESC) = 1),
rest AS (SELECT bridge_id, max(submitted_at) AS newest FROM rows WHERE NOT taken GROUP BY bridge_id)
SELECT cur.bridge_id, CASE WHEN rest.bridge_id IS NULL THEN 'removed' ELSE 'restored' END AS change,
       submitted_at AS withdrawn_submitted_at, newest AS restored_submitted_at
FROM cur LEFT JOIN rest USING (bridge_id) WHERE taken
"""
