"""Investment questions: totals, per state and owner, roll-ups, pivots, budgets.

Sums of ``cost_local`` are exact 64-bit integers (Spark's ``sum`` of a bigint
is a bigint and fails loudly on overflow rather than wrapping).
"""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trestle.functions.calendar import inspection_full_year
from trestle.operators.aggregates import exact_sum
from trestle.operators.lookup import broadcast_if_small
from trestle.operators.ordering import running_total, running_total_within
from trestle.plans.layers import (
    CURRENT_SILVER_SQL,
    WITH_CURRENT,
    WITH_GOLD,
    build_gold,
    current_gold,
    current_silver,
    state_names,
)
from trestle.session import reliable_checkpoint
from trestle.sources.tables import read_table

COST = "cost_local"


def total_investment_of(gold: DataFrame) -> DataFrame:
    c = F.col(COST)
    return gold.agg(
        F.count(F.lit(1)).alias("bridges"),
        exact_sum(c).alias("total_cost_local"),
        exact_sum(F.when(c >= 0, c)).alias("nonnegative_cost_local"),
        F.count_if(c < 0).alias("negative_rows"),
    )


def total_investment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total improvement investment, with and without negative costs."""
    return total_investment_of(build_gold(spark, source_dir))


TOTAL_INVESTMENT_SQL = (
    WITH_GOLD + "SELECT count(*) AS bridges, CAST(coalesce(sum(cost_local), 0) AS BIGINT) AS total_cost_local, "
    "CAST(coalesce(sum(cost_local) FILTER (WHERE cost_local >= 0), 0) AS BIGINT) AS nonnegative_cost_local, "
    "count(*) FILTER (WHERE cost_local < 0) AS negative_rows FROM gold"
)


def investment_by_state_of(gold: DataFrame, states: DataFrame, years: int = 5) -> DataFrame:
    per_state = gold.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("bridges"), exact_sum(COST).alias("total_cost_local")
    )
    named = per_state.join(broadcast_if_small(state_names(states)), "state_code", "left")
    return named.select(
        "state_code",
        "state_name",
        "bridges",
        "total_cost_local",
        (F.col("total_cost_local") / F.lit(years)).cast("double").alias("yearly_cost_local"),
    )


def investment_by_state(spark: SparkSession, source_dir: str, years: int = 5) -> DataFrame:
    """Investment per state and its equal yearly instalment over ``years``."""
    return investment_by_state_of(build_gold(spark, source_dir), read_table(spark, source_dir, "state_codes"), years)


INVESTMENT_BY_STATE_SQL = (
    WITH_GOLD + ", names AS (SELECT code, min(name) AS name FROM state_codes GROUP BY code) "
    "SELECT g.state_code, n.name AS state_name, count(*) AS bridges, "
    "CAST(sum(cost_local) AS BIGINT) AS total_cost_local, sum(cost_local) / 5.0 AS yearly_cost_local "
    "FROM gold g LEFT JOIN names n ON g.state_code = n.code GROUP BY g.state_code, n.name"
)


def investment_by_owner_of(current: DataFrame) -> DataFrame:
    c = F.col(COST)
    return current.groupBy("owner_code", "owner_name").agg(
        F.count(F.lit(1)).alias("bridges"),
        exact_sum(c).alias("total_cost_local"),
        exact_sum(F.when(c >= 0, c)).alias("nonnegative_cost_local"),
    )


def investment_by_owner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Investment per owner for current bridges, with and without negative costs."""
    return investment_by_owner_of(current_gold(spark, source_dir, []))


INVESTMENT_BY_OWNER_SQL = (
    WITH_CURRENT + "SELECT owner_code, owner_name, count(*) AS bridges, CAST(sum(cost_local) AS BIGINT) "
    "AS total_cost_local, CAST(coalesce(sum(cost_local) FILTER (WHERE cost_local >= 0), 0) AS BIGINT) "
    "AS nonnegative_cost_local FROM cur GROUP BY 1, 2"
)


def investment_rollup_of(current: DataFrame) -> DataFrame:
    rolled = current.rollup("state_code", "owner_code").agg(
        F.grouping_id().alias("__g"), F.count(F.lit(1)).alias("bridges"), exact_sum(COST).alias("total_cost_local")
    )
    level = F.when(F.col("__g") == 0, "state_owner").when(F.col("__g") == 1, "state").otherwise("total")
    return rolled.select(level.alias("level"), "state_code", "owner_code", "bridges", "total_cost_local")


def investment_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Investment by (state, owner), by state and in total, in one grouping-sets pass."""
    return investment_rollup_of(current_gold(spark, source_dir, ["state_code"]))


INVESTMENT_ROLLUP_SQL = (
    WITH_CURRENT + "SELECT CASE grouping(state_code, owner_code) WHEN 0 THEN 'state_owner' WHEN 1 THEN 'state' "
    "ELSE 'total' END AS level, state_code, owner_code, count(*) AS bridges, "
    "CAST(sum(cost_local) AS BIGINT) AS total_cost_local FROM cur GROUP BY ROLLUP (state_code, owner_code)"
)

PIVOT_YEARS = tuple(range(2016, 2025))


def investment_by_inspection_year_of(
    current: DataFrame, as_of: dt.date = dt.date(2025, 1, 1), years: tuple[int, ...] = PIVOT_YEARS
) -> DataFrame:
    year = inspection_full_year("inspection_date", as_of)
    c = F.col(COST)
    in_pivot = year.isin(*years)
    cells = [F.sum(F.when(year == y, c)).alias(f"y{y}") for y in years]
    other = F.sum(F.when(year.isNull() | ~in_pivot, c)).alias("other_years")
    return current.groupBy("state_code").agg(*cells, other)


def investment_by_inspection_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pivot: one row per state, one investment column per year of last inspection."""
    return investment_by_inspection_year_of(current_gold(spark, source_dir, ["state_code"]))


def _year_sql() -> str:
    return (
        "CASE WHEN inspection_date > 0 AND inspection_date // 100 BETWEEN 1 AND 12 THEN "
        "CASE WHEN 2000 + inspection_date % 100 <= 2025 THEN 2000 + inspection_date % 100 "
        "ELSE 1900 + inspection_date % 100 END END"
    )


INVESTMENT_BY_INSPECTION_YEAR_SQL = (
    WITH_CURRENT + f", y AS (SELECT state_code, cost_local, {_year_sql()} AS yr FROM cur) SELECT state_code, "
    + ", ".join(f"CAST(sum(cost_local) FILTER (WHERE yr = {y}) AS BIGINT) AS y{y}" for y in PIVOT_YEARS)
    + ", CAST(sum(cost_local) FILTER (WHERE yr IS NULL OR yr NOT BETWEEN 2016 AND 2024) AS BIGINT) AS other_years "
    "FROM y GROUP BY state_code"
)


def _budget(positive: DataFrame, share: float) -> int:
    """The share of all costs, rounded down; an exact rational product, so that it matches decimal arithmetic."""
    return math.floor(Fraction(str(share)) * int(positive.agg(exact_sum(COST)).first()[0]))


def budget_priority_list_of(current: DataFrame, budget_share: float = 0.1) -> DataFrame:
    c = F.col(COST)
    # The four needed columns of the positive-cost bridges, materialized once
    # on shared storage: both the budget total and the ranking read them.
    positive = reliable_checkpoint(current.where(c > 0).select("bridge_id", "state_code", "risk", COST))
    budget = _budget(positive, budget_share)
    # Only rows down to the risk at which the money ends are put in order.
    dearer = Window.partitionBy(F.lit(0)).orderBy(F.col("risk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    per_risk = positive.where(F.col("risk").isNotNull()).groupBy("risk").agg(exact_sum(c).alias("cost"))
    per_risk = per_risk.select("risk", F.coalesce(F.sum("cost").over(dearer), F.lit(0)).alias("before"))
    lowest = per_risk.where(F.col("before") < F.lit(budget)).agg(F.min("risk")).first()[0]
    candidates = positive.where(F.col("risk") >= F.lit(lowest))
    ranked = running_total(
        candidates,
        order=[F.col("risk").desc(), F.col(COST).asc(), F.col("bridge_id").asc()],
        value=COST,
        total_name="cumulative_cost",
        index_name="priority",
    )
    # Costs are positive, so the running total grows strictly along the order
    # and the funded prefix is exactly the rows whose running total fits.
    return ranked.where(F.col("cumulative_cost") <= F.lit(budget)).select(
        "priority", "bridge_id", "state_code", "risk", COST, "cumulative_cost"
    )


def budget_priority_list(spark: SparkSession, source_dir: str, budget_share: float = 0.1) -> DataFrame:
    """Highest-risk current bridges funded in priority order until the budget runs out."""
    return budget_priority_list_of(current_gold(spark, source_dir, ["state_code"]), budget_share)


BUDGET_PRIORITY_LIST_SQL = (
    WITH_CURRENT + ", b AS (SELECT CAST(floor(0.1 * sum(cost_local) FILTER (WHERE cost_local > 0)) AS BIGINT) "
    "AS budget "
    "FROM cur), r AS (SELECT row_number() OVER w AS priority, bridge_id, state_code, risk, cost_local, "
    "CAST(sum(cost_local) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_cost "
    "FROM cur WHERE risk IS NOT NULL AND cost_local > 0 "
    "WINDOW w AS (ORDER BY risk DESC, cost_local ASC, bridge_id ASC)) "
    "SELECT r.* FROM r, b WHERE r.cumulative_cost <= b.budget"
)


def multi_year_plan_of(current: DataFrame, years: int = 5) -> DataFrame:
    funded = current.where(F.col(COST) > 0).select("state_code", "bridge_id", "risk", COST)
    order = [F.col("risk").desc_nulls_last(), F.col(COST), F.col("bridge_id")]
    ranked = running_total_within(funded, ["state_code"], order, COST, "cumulative_cost", "priority", "state_total")
    # The smallest year whose instalments cover the running cost, in whole numbers.
    year = F.expr(f"CAST((CAST(cumulative_cost AS DECIMAL(28, 0)) * {int(years)} + state_total - 1) DIV state_total AS INT)")
    return ranked.select("state_code", "priority", "bridge_id", "risk", COST, "cumulative_cost", year.alias("budget_year"))


def multi_year_plan(spark: SparkSession, source_dir: str, years: int = 5) -> DataFrame:
    """The year in which each bridge is paid for when its state spends equal yearly budgets, highest risk first."""
    return multi_year_plan_of(current_gold(spark, source_dir, ["state_code"]), years)


MULTI_YEAR_PLAN_SQL = f"""
{WITH_CURRENT}, r AS (
    SELECT state_code, row_number() OVER w AS priority, bridge_id, risk, cost_local,
           CAST(sum(cost_local) OVER (w ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative_cost,
           sum(cost_local) OVER (PARTITION BY state_code) AS total
    FROM cur WHERE cost_local > 0
    WINDOW w AS (PARTITION BY state_code ORDER BY risk DESC NULLS LAST, cost_local, bridge_id)
)
SELECT * EXCLUDE total, CAST((cumulative_cost * 5 + total - 1) // total AS INTEGER) AS budget_year FROM r
"""


def cost_outliers_of(current: DataFrame, reach: float = 3) -> DataFrame:
    """Rows whose cost lies further outside the quartiles of state and material than ``reach`` quartile ratios.

    Quartiles are exact: equal costs are counted first, and running counts over
    the distinct costs are spread over tasks however many bridges a peer group has.
    """
    peers = ["state_code", "material_code"]
    known = reliable_checkpoint(current.where(F.col(COST) > 0).select("bridge_id", *peers, COST))
    counts = known.groupBy(*peers, COST).agg(F.count(F.lit(1)).alias("n"))
    ranked = running_total_within(counts, peers, [F.col(COST)], "n", "up_to", "row", "peers")
    quartile = lambda q: F.min(F.when(F.col("up_to") * 4 >= F.col("peers") * q, F.col(COST)))
    bounds = ranked.groupBy(*[F.col(c).alias(f"peer_{c}") for c in peers]).agg(
        F.max("peers").alias("peers"), quartile(1).alias("lower_quartile"), quartile(3).alias("upper_quartile")
    )
    same = [F.col(c).eqNullSafe(F.col(f"peer_{c}")) for c in peers]
    lower, upper, cost = F.col("lower_quartile"), F.col("upper_quartile"), F.col(COST)
    limit = F.pow(upper / lower, F.lit(float(reach)))
    side = F.when(cost / upper > limit, "high").when(lower / cost > limit, "low")
    judged = known.join(broadcast_if_small(bounds), same).withColumn("side", side).where("side IS NOT NULL")
    return judged.select("bridge_id", *peers, COST, "side", "peers", "lower_quartile", "upper_quartile")


def cost_outliers(spark: SparkSession, source_dir: str, reach: float = 3) -> DataFrame:
    """Current bridges whose cost lies far outside that of their peers, for checking entry errors."""
    return cost_outliers_of(current_silver(spark, source_dir, ["state_code", "material_code"]), reach)


COST_OUTLIERS_SQL = f"""
WITH c AS (SELECT bridge_id, state_code, material_code, cost_local FROM ({CURRENT_SILVER_SQL}) WHERE cost_local > 0),
q AS (
    SELECT state_code, material_code, count(*) AS peers, quantile_disc(cost_local, 0.25) AS lower_quartile,
           quantile_disc(cost_local, 0.75) AS upper_quartile FROM c GROUP BY state_code, material_code
), s AS (
    SELECT *, CASE WHEN cost_local / upper_quartile > pow(upper_quartile / lower_quartile, 3) THEN 'high'
                   WHEN lower_quartile / cost_local > pow(upper_quartile / lower_quartile, 3) THEN 'low' END AS side
    FROM c JOIN q USING (state_code, material_code)
)
SELECT bridge_id, state_code, material_code, cost_local, side, peers, lower_quartile, upper_quartile
FROM s WHERE side IS NOT NULL
"""


# Classes of risk per money, as powers of this; only the class in which the money ends is put in order.
PRICE_STEP = 1.01


def best_risk_reduction_of(current: DataFrame, budget_share: float = 0.01) -> DataFrame:
    positive = reliable_checkpoint(current.where(F.col(COST) > 0).select("bridge_id", "state_code", "risk", COST))
    budget = _budget(positive, budget_share)
    worth = F.col("risk") / F.col(COST)
    priced = positive.where("risk > 0").withColumn("__class", F.floor(F.log(worth) / math.log(PRICE_STEP)))
    better = Window.partitionBy(F.lit(0)).orderBy(F.col("__class").desc()).rowsBetween(Window.unboundedPreceding, 0)
    spent = priced.groupBy("__class").agg(exact_sum(COST).alias("cost")).withColumn("spent", F.sum("cost").over(better))
    # The best class that can't be paid for as a whole; without one, everything is affordable.
    last = spent.where(F.col("spent") > budget).orderBy(F.col("__class").desc()).first()
    if last is None:
        return priced.drop("__class")
    left = budget - int(last["spent"] - last["cost"])
    chosen = priced.where(F.col("__class") > last["__class"]).drop("__class")
    ranked = running_total(
        priced.where(F.col("__class") == last["__class"]).drop("__class"), [worth.desc(), F.col(COST), F.col("bridge_id")], COST, "__paid", "__place"
    )
    ranked = reliable_checkpoint(ranked)
    best, rest = ranked.where(F.col("__paid") <= left).select(positive.columns), ranked.where(F.col("__paid") > left).select(positive.columns)
    left -= int(best.agg(exact_sum(COST)).first()[0])
    # What remains buys the cheapest others: once one doesn't fit, none does.
    others = priced.where(F.col("__class") < last["__class"]).drop("__class").union(rest).where(F.col(COST) <= left)
    filled = running_total(others, [F.col(COST), F.col("risk").desc(), F.col("bridge_id")], COST, "__paid", "__place")
    return chosen.union(best).union(filled.where(F.col("__paid") <= left).select(positive.columns))


def best_risk_reduction(spark: SparkSession, source_dir: str, budget_share: float = 0.01) -> DataFrame:
    """Bridges to pay for so that a share of all costs removes as much risk as possible.

    Bridges are taken by risk per money until one doesn't fit, then the cheapest
    ones for the rest.  The total falls short of the best possible one by less
    than the risk of a single bridge.
    """
    return best_risk_reduction_of(current_gold(spark, source_dir, ["state_code"]), budget_share)
