"""Structural-risk questions over gold and current gold.

Risk statistics are ``bridges`` (rows), ``scored`` (rows with a risk),
``avg_risk`` and ``max_risk``.  Groups with NULL keys are kept.  Every query
is one hash aggregation with map-side partial aggregation, so hot groups (a
state holding a tenth of the rows, say) are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trestle.functions.lenient import degrees
from trestle.operators.aggregates import risk_statistics
from trestle.operators.clusters import density_clusters
from trestle.operators.lookup import broadcast_if_small
from trestle.plans.layers import (
    GOLD_INPUTS,
    WITH_CURRENT,
    WITH_GOLD,
    build_gold,
    current_gold,
    current_records_of,
    gold_of,
    inventory,
    read_code_tables,
    silver_of,
    state_names,
)
from trestle.session import reliable_checkpoint
from trestle.sources.tables import read_table


def risk_by_material_of(gold: DataFrame) -> DataFrame:
    return gold.groupBy("material_name").agg(*risk_statistics())


def risk_by_material(spark: SparkSession, source_dir: str) -> DataFrame:
    """Risk statistics per main span material name (NULL for code misses)."""
    return risk_by_material_of(build_gold(spark, source_dir))


def risk_by_age_of(gold: DataFrame, bucket_years: int = 10) -> DataFrame:
    y = F.col("year_built")
    decade = F.when(y > 0, (F.floor(y / bucket_years) * bucket_years).cast("int"))
    return gold.groupBy(decade.alias("decade")).agg(*risk_statistics())


def risk_by_age(spark: SparkSession, source_dir: str, bucket_years: int = 10) -> DataFrame:
    """Risk statistics per construction decade; unknown years form a NULL group."""
    return risk_by_age_of(build_gold(spark, source_dir), bucket_years)


def risk_by_inspection_interval_of(gold: DataFrame) -> DataFrame:
    m = F.col("inspection_months")
    return gold.groupBy(F.when(m != 0, m).alias("inspection_months")).agg(*risk_statistics())


def risk_by_inspection_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Risk statistics per inspection interval; unknown (0) intervals form a NULL group."""
    return risk_by_inspection_interval_of(build_gold(spark, source_dir))


def risk_by_state_of(current: DataFrame, states: DataFrame) -> DataFrame:
    per_state = current.groupBy("state_code").agg(*risk_statistics())
    named = per_state.join(broadcast_if_small(state_names(states)), "state_code", "left")
    return named.select("state_code", "state_name", "bridges", "scored", "avg_risk", "max_risk")


def risk_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Risk statistics of current bridges per state, with the state's name.

    States are aggregated first and named afterwards, so the name lookup joins
    one row per state, whatever the size of the inventory.
    """
    current = current_gold(spark, source_dir, ["state_code"])
    return risk_by_state_of(current, read_table(spark, source_dir, "state_codes"))


def risk_by_owner_of(current: DataFrame) -> DataFrame:
    return current.groupBy("owner_code", "owner_name").agg(*risk_statistics())


def risk_by_owner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Risk statistics of current bridges per owner code and name."""
    return risk_by_owner_of(current_gold(spark, source_dir, []))


def risk_distribution_of(current: DataFrame) -> DataFrame:
    per_value = current.groupBy("risk").agg(F.count(F.lit(1)).alias("bridges"))
    # One row per distinct score: the window below spans that small table only.
    total = F.sum("bridges").over(Window.partitionBy(F.lit(0)))
    return per_value.select("risk", "bridges", (F.col("bridges") / total).alias("share"))


def risk_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and share of current bridges per risk value (NULL = unscored)."""
    return risk_distribution_of(current_gold(spark, source_dir, []))


def ranking() -> list:
    """Highest risk first, then highest cost, then lowest bridge id."""
    return [F.col("risk").desc(), F.col("cost_local").desc(), F.col("bridge_id").asc()]


RANKED_COLUMNS = ("rank", "bridge_id", "structure_number", "state_code", "material_name", "risk", "cost_local")


def riskiest_bridges_of(current: DataFrame, k: int = 100) -> DataFrame:
    scored = current.where(F.col("risk").isNotNull())
    # Per-partition top-k then a merge of k rows per partition (TakeOrderedAndProject).
    top = scored.orderBy(*ranking()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*ranking())))
    return ranked.select(*RANKED_COLUMNS)


def riskiest_bridges(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    """The k current bridges with the highest risk (ties: cost, then id)."""
    return riskiest_bridges_of(current_gold(spark, source_dir, ["structure_number", "state_code"]), k)


def riskiest_per_state_of(current: DataFrame, k: int = 10) -> DataFrame:
    scored = current.where(F.col("risk").isNotNull())
    w = Window.partitionBy("state_code").orderBy(*ranking())
    # row_number() <= k lets Spark insert a partial per-partition group limit
    # before the shuffle, so a large state ships only k candidates per task.
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(*RANKED_COLUMNS)


def riskiest_per_state(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k highest-risk current bridges within each state."""
    return riskiest_per_state_of(current_gold(spark, source_dir, ["structure_number", "state_code"]), k)


# Reference SQL (DuckDB dialect) for the questions above.
_STATS_SQL = "count(*) AS bridges, count(risk) AS scored, avg(risk) AS avg_risk, max(risk) AS max_risk"
RISK_BY_MATERIAL_SQL = WITH_GOLD + f"SELECT material_name, {_STATS_SQL} FROM gold GROUP BY 1"
RISK_BY_AGE_SQL = (
    WITH_GOLD + "SELECT CASE WHEN year_built > 0 THEN CAST(floor(year_built / 10) * 10 AS INTEGER) END AS decade, "
    f"{_STATS_SQL} FROM gold GROUP BY 1"
)
RISK_BY_INSPECTION_INTERVAL_SQL = (
    WITH_GOLD + "SELECT CASE WHEN inspection_months <> 0 THEN inspection_months END AS inspection_months, "
    f"{_STATS_SQL} FROM gold GROUP BY 1"
)
RISK_BY_STATE_SQL = (
    WITH_CURRENT + ", names AS (SELECT code, min(name) AS name FROM state_codes GROUP BY code) "
    f"SELECT state_code, n.name AS state_name, {_STATS_SQL} FROM cur LEFT JOIN names n ON cur.state_code = n.code "
    "GROUP BY state_code, n.name"
)
RISK_BY_OWNER_SQL = WITH_CURRENT + f"SELECT owner_code, owner_name, {_STATS_SQL} FROM cur GROUP BY 1, 2"
RISK_DISTRIBUTION_SQL = (
    WITH_CURRENT + "SELECT risk, count(*) AS bridges, count(*) / sum(count(*)) OVER () AS share FROM cur GROUP BY 1"
)
_RANK_SQL = "row_number() OVER ({part}ORDER BY risk DESC, cost_local DESC, bridge_id)"
RISKIEST_BRIDGES_SQL = (
    WITH_CURRENT + f"SELECT CAST({_RANK_SQL.format(part='')} AS INTEGER) AS rank, bridge_id, structure_number, "
    "state_code, material_name, risk, cost_local FROM cur WHERE risk IS NOT NULL QUALIFY rank <= 100"
)
RISKIEST_PER_STATE_SQL = (
    WITH_CURRENT + f"SELECT CAST({_RANK_SQL.format(part='PARTITION BY state_code ')} AS INTEGER) AS rank, "
    "bridge_id, structure_number, state_code, material_name, risk, cost_local FROM cur WHERE risk IS NOT NULL "
    "QUALIFY rank <= 10"
)


def risk_clusters(
    spark: SparkSession, source_dir: str, high_risk: int = 12, radius_km: float = 5, min_bridges: int = 3
) -> DataFrame:
    """Current high-risk bridges that lie close together, so that one crew or project can deal with them.

    Clusters grow through bridges with ``min_bridges`` such bridges within
    ``radius_km`` (``is_core``), also across state borders; lone bridges have no row.
    """
    # Silver leaves coordinates out under their own names.
    needed = [*GOLD_INPUTS, "state_code", "latitude", "longitude"]
    current = current_records_of(inventory(spark, source_dir), needed).withColumns(
        {"__latitude": degrees("latitude", 90), "__longitude": degrees("longitude", 180)}
    )
    gold = gold_of(silver_of(current, report=False), read_code_tables(spark, source_dir), validate=True)
    risky = gold.where((F.col("risk") >= high_risk) & F.col("__latitude").isNotNull() & F.col("__longitude").isNotNull())
    risky = risky.select("bridge_id", "state_code", "risk", F.col("__latitude").alias("latitude"), F.col("__longitude").alias("longitude"))
    risky = reliable_checkpoint(risky)
    clusters = density_clusters(risky, "bridge_id", radius_km, min_bridges)
    return clusters.join(risky, "bridge_id").select("bridge_id", "cluster_id", "is_core", "state_code", "risk")
