"""Approximate answers and repeatable samples.

* distinct bridges per state: HyperLogLog++ sketches (``approx_count_distinct``)
  merged per state; relative standard error 1%, so 5% is five deviations.
* cost quantiles: Greenwald-Khanna summaries (``percentile_approx``) with a
  rank error of 1/10000 of the group, well inside one percent.
* audit sample: a Bernoulli draw per bridge decided by a seeded hash of the
  bridge id, so the sample depends only on the seed and the bridge, never on
  partitioning or task retries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.plans import spec
from trestle.plans.layers import current_gold, current_records_of, inventory

HASH_SPACE = 1 << 53


def approx_bridges_per_state_of(inv: DataFrame, rsd: float = 0.01) -> DataFrame:
    return inv.groupBy("state_code").agg(
        F.approx_count_distinct(spec.KEY, rsd).cast("double").alias("approx_bridges")
    )


def approx_bridges_per_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct bridges per state (within a few percent)."""
    return approx_bridges_per_state_of(inventory(spark, source_dir))


APPROX_BRIDGES_PER_STATE_SQL = (
    "SELECT state_code, CAST(count(DISTINCT bridge_id) AS DOUBLE) AS approx_bridges FROM bridge_inventory GROUP BY 1"
)


def approx_cost_quantiles_of(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    c = F.col("cost_local")
    q = F.percentile_approx(c, [0.5, 0.9, 0.99], accuracy)
    per_state = current.where(c > 0).groupBy("state_code").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per_state.select(
        "state_code",
        "n",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def approx_cost_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of positive cost per state."""
    return approx_cost_quantiles_of(current_gold(spark, source_dir, ["state_code"]))


def sample_draw(key: str, seed: int) -> F.Column:
    """A uniform number in [0, 1) determined by the seed and the key only."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(HASH_SPACE)) / F.lit(float(HASH_SPACE))


def audit_sample_of(current: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    return current.where(sample_draw(spec.KEY, seed) < fraction).select(spec.KEY, "state_code", "structure_number")


def audit_sample(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Repeatable random sample of current bridges (each drawn with probability ``fraction``)."""
    current = current_records_of(inventory(spark, source_dir), ["state_code", "structure_number"])
    return audit_sample_of(current, fraction, seed)
