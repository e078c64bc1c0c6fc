"""Reading the inventory tables and code tables by name from a folder of Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Scan ``<source_dir>/<name>.parquet`` (a file or a folder of files).

    The scan is lazy; Catalyst prunes columns and pushes filters into it.
    With ``spread``, a scan that yields fewer splits than the cluster has
    cores is spread over all cores first (see ``spread_narrow``).
    """
    df = spark.read.parquet(table_path(source_dir, name))
    return spread_narrow(df) if spread else df


# Inputs of at most this many splits (about 2 GB at the default split size)
# may be spread over all cores; larger ones are never reshuffled.
MAX_SPREAD_SPLITS = 16


def spread_narrow(df: DataFrame, max_splits: int = MAX_SPREAD_SPLITS) -> DataFrame:
    """Round-robin a small scan over the cluster's cores.

    Parquet splits follow row groups, so a small table written as one row
    group is read by one task, and CPU-heavy parsing after it would run on a
    single core.  Only scans with fewer splits than cores and at most
    ``max_splits`` splits are spread: their data is small, so the extra
    shuffle is cheap.  Large inputs pass through untouched.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits < cores and splits <= max_splits:
        return df.repartition(cores)
    return df


def read_tables(spark: SparkSession, source_dir: str, names: Sequence[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, source_dir, n) for n in names}


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Every row and column of a catalog table given by a (multi-part) name."""
    return spark.table(name)
