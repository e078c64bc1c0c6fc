"""Unknown values of current records, recovered from the raw export files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.functions.lenient import lenient_int
from trestle.plans import spec
from trestle.plans.layers import latest_bridge_records
from trestle.plans.raw import ingest_raw_inventory, normalized_number
from trestle.session import new_shared_folder, reliable_checkpoint
from trestle.sources.layers import read_layer, write_layer

# Inventory column and the export item that holds the same value.
RECOVERED = {"year_built": "ITEM27", "material_code": "ITEM43A", "inspection_date": "ITEM90", "cost": "ITEM94"}


def _known(value: Column) -> Column:
    """Whether the value of the row's column says something: 0 stands for unknown, except as a material."""
    return F.coalesce((value > 0) | ((value == 0) & (F.col("column_name") == "material_code")), F.lit(False))


def gap_fills_of(current: DataFrame, exports: DataFrame) -> DataFrame:
    """One row per bridge and unknown column for which the exports agree on one known value.

    Export rows belong to the bridges of their state and structure number.
    They are reduced to one row per structure and item before the join, so
    structures that are exported many times cost no more there.
    """
    values = [F.struct(F.lit(c).alias("column_name"), F.col(i).alias("text")) for c, i in RECOVERED.items()]
    exported = exports.select(lenient_int("ITEM1").alias("state_code"), normalized_number(F.col("ITEM8")).alias("number"), F.array(*values).alias("values"))
    exported = exported.where("number <> ''").select("state_code", "number", F.inline("values"))
    exported = exported.select("state_code", "number", "column_name", lenient_int("text").alias("value"))
    exported = exported.where(_known(F.col("value"))).groupBy("state_code", "number", "column_name")
    agreed = exported.agg(F.min("value").alias("new_value"), F.max("value").alias("largest")).where("new_value = largest")

    recorded = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("old_value")) for c in RECOVERED]
    gaps = current.select(spec.KEY, "state_code", "structure_number", F.inline(F.array(*recorded))).where(~_known(lenient_int("old_value")))
    gaps = gaps.withColumn("number", normalized_number(F.col("structure_number")))
    filled = gaps.join(agreed, ["state_code", "number", "column_name"])
    return filled.select(spec.KEY, "column_name", "old_value", "new_value")


def with_gaps_filled(current: DataFrame, fills: DataFrame) -> DataFrame:
    """Current records with the recovered values in place; columns and types stay."""
    new = [F.max(F.when(F.col("column_name") == c, F.col("new_value"))).alias(f"new_{c}") for c in RECOVERED]
    joined = current.join(fills.groupBy(spec.KEY).agg(*new), spec.KEY, "left")
    types = dict(current.dtypes)
    value = lambda c: F.coalesce(F.col(f"new_{c}").cast(types[c]), F.col(c)).alias(c) if c in RECOVERED else F.col(c)
    return joined.select(*map(value, current.columns))


def fill_gaps_from_exports(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store current records completed from the raw exports under ``root``; returns what was filled in."""
    root = (root or new_shared_folder(spark, "completed")).rstrip("/")
    current = reliable_checkpoint(latest_bridge_records(spark, source_dir))
    write_layer(gap_fills_of(current, ingest_raw_inventory(spark, source_dir)), f"{root}/fills")
    fills = read_layer(spark, f"{root}/fills")
    write_layer(with_gaps_filled(current, fills), f"{root}/current_records")
    return fills
