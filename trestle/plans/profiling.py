"""Profiles and views of the gold layer: summaries, correlations, counts, previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trestle.operators.profile import category_counts, correlation_matrix, describe_columns
from trestle.plans import spec
from trestle.plans.layers import WITH_GOLD, build_gold
from trestle.sources.layers import register_view


def describe_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """count, mean, stddev, min and max of every integer and text column of gold."""
    return describe_columns(build_gold(spark, source_dir))


def correlated_columns(gold: DataFrame) -> list[str]:
    """Integer columns of gold except the bridge key."""
    return [c for c, t in gold.dtypes if t in ("int", "bigint") and c != spec.KEY]


def gold_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of gold's integer columns (heatmap data)."""
    gold = build_gold(spark, source_dir)
    return correlation_matrix(gold, correlated_columns(gold))


def bridges_per_material(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bridge count per known material name (code misses left out)."""
    counts = category_counts(build_gold(spark, source_dir), "material_name", dropna=True)
    return counts.withColumnRenamed("rows", "bridges")


BRIDGES_PER_MATERIAL_SQL = (
    WITH_GOLD + "SELECT material_name, count(*) AS bridges FROM gold WHERE material_name IS NOT NULL GROUP BY 1"
)


def preview_of(df: DataFrame, order: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position.

    The limit is the feature here: a per-partition top-n then a merge of at
    most n rows per partition, never a full sort.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)))


def preview_layer(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """A repeatable preview of the first gold rows in bridge and submission order."""
    return preview_of(build_gold(spark, source_dir), [spec.KEY, spec.EVENT_TIME], n)


PREVIEW_LAYER_SQL = (
    WITH_GOLD + "SELECT *, CAST(row_number() OVER (ORDER BY bridge_id, submitted_at) AS INTEGER) AS position "
    "FROM gold ORDER BY bridge_id, submitted_at LIMIT 20"
)

GOLD_VIEW = "bridge_gold"
OWNER_INVESTMENT_SQL = (
    "SELECT owner_name, count(*) AS bridges, CAST(sum(cost_local) AS BIGINT) AS total_cost_local "
    f"FROM {GOLD_VIEW} GROUP BY owner_name"
)


def query_gold_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register gold as session view ``bridge_gold`` and ask it, in SQL, for investment per owner."""
    register_view(build_gold(spark, source_dir), GOLD_VIEW)
    return spark.sql(OWNER_INVESTMENT_SQL)


QUERY_GOLD_VIEW_SQL = (
    WITH_GOLD + "SELECT owner_name, count(*) AS bridges, CAST(sum(cost_local) AS BIGINT) AS total_cost_local "
    "FROM gold GROUP BY owner_name"
)
