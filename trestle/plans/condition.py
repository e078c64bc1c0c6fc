"""Condition, deterioration, maintenance and traffic questions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.functions.lenient import lenient_int, rating
from trestle.operators.aggregates import exact_sum, inspectors_needed, yearly_inspections
from trestle.operators.lookup import broadcast_if_small
from trestle.operators.records import DEFAULT_MAX_KEY_ROWS, distinct_records, successive_pairs
from trestle.plans import spec
from trestle.sources.tables import read_table
from trestle.plans.inspection import DEFAULT_AS_OF, due_sql, overdue_flag, with_due_dates
from trestle.plans.layers import (
    CURRENT_GOLD_SQL,
    CURRENT_RECORDS_SQL,
    GOLD_INPUTS,
    WITH_CURRENT,
    WITH_GOLD,
    build_gold,
    current_gold,
    current_records_of,
    gold_of,
    inventory,
    lenient_sql,
    read_code_tables,
    silver_of,
    state_names,
)

POOR_AT = 4


def with_ratings(records: DataFrame) -> DataFrame:
    """Add ``super_rating``, ``sub_rating`` (known digits or NULL) and ``lowest_rating``."""
    return (
        records.withColumn("super_rating", rating("superstructure"))
        .withColumn("sub_rating", rating("substructure"))
        .withColumn("lowest_rating", F.least("super_rating", "sub_rating"))
    )


def rated_current_gold(
    spark: SparkSession, source_dir: str, columns: list[str] | None = None, built: bool = False
) -> DataFrame:
    """Current gold plus the known ratings of the same current records.

    ``columns`` names the raw columns needed beyond gold's inputs and the two
    ratings; None keeps every column.  ``built`` adds ``__built``, the year
    built where it is known (silver shows 0 for unknown ones).
    """
    needed = None if columns is None else [*GOLD_INPUTS, "superstructure", "substructure", *columns]
    current = with_ratings(current_records_of(inventory(spark, source_dir), needed))
    if built:
        current = current.withColumn("__built", lenient_int("year_built"))
    return gold_of(silver_of(current, report=columns is None), read_code_tables(spark, source_dir), validate=True)


def poor_condition_bridges_of(current: DataFrame, poor_at: int = POOR_AT) -> DataFrame:
    rated = with_ratings(current)
    return rated.where(F.col("lowest_rating") <= poor_at).select(
        spec.KEY,
        "state_code",
        F.col("super_rating").alias("superstructure"),
        F.col("sub_rating").alias("substructure"),
        "lowest_rating",
    )


def poor_condition_bridges(spark: SparkSession, source_dir: str, poor_at: int = POOR_AT) -> DataFrame:
    """Current bridges whose superstructure or substructure is rated ``poor_at`` or worse."""
    return poor_condition_bridges_of(
        current_records_of(inventory(spark, source_dir), ["state_code", "superstructure", "substructure"]), poor_at
    )


def rating_sql(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '^\\s*[0-9]\\s*$') THEN CAST(trim({c}) AS INTEGER) END"


POOR_CONDITION_BRIDGES_SQL = (
    "WITH cur AS (SELECT * FROM bridge_inventory QUALIFY row_number() OVER (PARTITION BY bridge_id "
    f"ORDER BY submitted_at DESC) = 1), r AS (SELECT bridge_id, state_code, {rating_sql('superstructure')} AS sp, "
    f"{rating_sql('substructure')} AS sb FROM cur) SELECT bridge_id, state_code, sp AS superstructure, "
    "sb AS substructure, least(sp, sb) AS lowest_rating FROM r WHERE least(sp, sb) <= 4"
)


def condition_by_material_of(rated_gold: DataFrame, poor_at: int = POOR_AT) -> DataFrame:
    low = F.col("lowest_rating")
    rated = rated_gold.groupBy("material_name").agg(
        F.count(F.lit(1)).alias("bridges"),
        F.count(low).alias("rated"),
        F.count_if(low <= poor_at).alias("poor"),
        F.avg("super_rating").alias("avg_superstructure"),
    )
    share = F.when(F.col("rated") > 0, F.col("poor") / F.col("rated"))
    return rated.select("material_name", "bridges", "rated", "poor", share.alias("poor_share"), "avg_superstructure")


def condition_by_material(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per material: bridges, rated bridges, poor ones, poor share and mean superstructure rating."""
    return condition_by_material_of(rated_current_gold(spark, source_dir, []))


CONDITION_BY_MATERIAL_SQL = (
    "WITH c AS (SELECT * FROM bridge_inventory QUALIFY row_number() OVER (PARTITION BY bridge_id "
    f"ORDER BY submitted_at DESC) = 1), r AS (SELECT bridge_id, {rating_sql('superstructure')} AS sp, "
    f"{rating_sql('substructure')} AS sb FROM c), " + WITH_CURRENT[len("WITH "):]
    + "SELECT material_name, count(*) AS bridges, count(least(sp, sb)) AS rated, "
    "count(*) FILTER (WHERE least(sp, sb) <= 4) AS poor, "
    "CASE WHEN count(least(sp, sb)) > 0 THEN (count(*) FILTER (WHERE least(sp, sb) <= 4)) / count(least(sp, sb)) END "
    "AS poor_share, avg(sp) AS avg_superstructure FROM cur JOIN r USING (bridge_id) GROUP BY material_name"
)


def condition_drops_of(inv: DataFrame, threshold: int = 2, max_key_rows: int = DEFAULT_MAX_KEY_ROWS) -> DataFrame:
    ratings = ["superstructure", "substructure"]
    inv = inv.select(spec.KEY, spec.EVENT_TIME, *ratings)
    pairs = successive_pairs(inv, spec.KEY, spec.EVENT_TIME, ratings, max_key_rows)
    drop_super = (rating("prev_superstructure") - rating("superstructure")).alias("superstructure_drop")
    drop_sub = (rating("prev_substructure") - rating("substructure")).alias("substructure_drop")
    out = pairs.select(
        spec.KEY, F.col("prev_submitted_at"), spec.EVENT_TIME, drop_super, drop_sub
    )
    return out.where((F.col("superstructure_drop") >= threshold) | (F.col("substructure_drop") >= threshold))


def condition_drops(spark: SparkSession, source_dir: str, threshold: int = 2) -> DataFrame:
    """Consecutive distinct submissions where a condition rating fell by ``threshold`` or more."""
    return condition_drops_of(inventory(spark, source_dir), threshold)


CONDITION_DROPS_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM bridge_inventory), p AS (SELECT bridge_id, submitted_at, "
    "lag(submitted_at) OVER w AS prev_submitted_at, "
    f"lag({rating_sql('superstructure')}) OVER w - {rating_sql('superstructure')} AS superstructure_drop, "
    f"lag({rating_sql('substructure')}) OVER w - {rating_sql('substructure')} AS substructure_drop "
    "FROM d WINDOW w AS (PARTITION BY bridge_id ORDER BY submitted_at)) "
    "SELECT bridge_id, prev_submitted_at, submitted_at, superstructure_drop, substructure_drop FROM p "
    "WHERE prev_submitted_at IS NOT NULL AND (superstructure_drop >= 2 OR substructure_drop >= 2)"
)


def _exact(c: Column) -> Column:
    return F.sum(c.cast("long")).cast("decimal(38,0)")


def deterioration_rate_by_material_of(rated_gold_raw: DataFrame) -> DataFrame:
    """OLS of superstructure rating on age per material, from exact integer sums.

    Ages and ratings are small integers, so n, Sx, Sy, Sxx, Sxy are exact
    64-bit sums; the centred products are formed in 38-digit decimals.  This
    avoids the cancellation of floating-point moment updates, and a constant
    age gives exactly zero spread (slope and intercept NULL).
    """
    year = F.year(spec.EVENT_TIME)
    built = F.col("__built")
    usable = built.isNotNull() & (built >= 1800) & (built <= year) & F.col("super_rating").isNotNull()
    pts = rated_gold_raw.where(usable).select(
        "material_name", (year - built).alias("x"), F.col("super_rating").alias("y")
    )
    sums = pts.groupBy("material_name").agg(
        F.count(F.lit(1)).alias("n"),
        _exact(F.col("x")).alias("sx"),
        _exact(F.col("y")).alias("sy"),
        _exact(F.col("x") * F.col("x")).alias("sxx"),
        _exact(F.col("x") * F.col("y")).alias("sxy"),
    )
    n = F.col("n").cast("decimal(38,0)")
    cxx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    cxy = n * F.col("sxy") - F.col("sx") * F.col("sy")
    slope = F.when(cxx != 0, cxy.cast("double") / cxx.cast("double"))
    intercept = (F.col("sy").cast("double") - slope * F.col("sx").cast("double")) / F.col("n")
    return sums.where(F.col("n") >= 2).select("material_name", "n", slope.alias("slope"), intercept.alias("intercept"))


def deterioration_rate_by_material(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares fall of superstructure condition per year of age, per material."""
    return deterioration_rate_by_material_of(rated_current_gold(spark, source_dir, ["year_built"], built=True))


DETERIORATION_RATE_BY_MATERIAL_SQL = f"""
SELECT material_name, n, CASE WHEN spread > 0 THEN slope END AS slope, CASE WHEN spread > 0 THEN level END AS intercept
FROM (
    SELECT material_name, count(*) AS n, max(age) - min(age) AS spread,
           regr_slope(rating, age) AS slope, regr_intercept(rating, age) AS level
    FROM (
        SELECT material_name, rating, year(submitted_at) - built AS age
        FROM ({CURRENT_GOLD_SQL}) g JOIN (
            SELECT bridge_id, {lenient_sql('year_built')} AS built, {rating_sql('superstructure')} AS rating
            FROM ({CURRENT_RECORDS_SQL})
        ) USING (bridge_id)
        WHERE built BETWEEN 1800 AND year(submitted_at) AND rating IS NOT NULL
    ) GROUP BY material_name
) WHERE n >= 2
"""


def maintenance_backlog_of(current: DataFrame, as_of_year: int = 2025, min_years: int = 50) -> DataFrame:
    def work(c: str) -> Column:
        return F.when((F.col(c) > 0) & (F.col(c) <= as_of_year), F.col(c))

    last_work = F.greatest(work("year_built"), work("maintenance_year"))
    out = current.select(
        spec.KEY, "state_code", "year_built", "maintenance_year", last_work.alias("last_work_year")
    ).withColumn("years_since", F.lit(as_of_year) - F.col("last_work_year"))
    return out.where(F.col("last_work_year").isNotNull() & (F.col("years_since") >= min_years))


def maintenance_backlog(
    spark: SparkSession, source_dir: str, as_of_year: int = 2025, min_years: int = 50
) -> DataFrame:
    """Current bridges with no construction or reconstruction work for ``min_years`` years."""
    current = current_gold(spark, source_dir, ["state_code", "year_built", "maintenance_year"])
    return maintenance_backlog_of(current, as_of_year, min_years)


MAINTENANCE_BACKLOG_SQL = (
    WITH_CURRENT + ", w AS (SELECT bridge_id, state_code, year_built, maintenance_year, "
    "greatest(CASE WHEN year_built > 0 AND year_built <= 2025 THEN year_built END, "
    "CASE WHEN maintenance_year > 0 AND maintenance_year <= 2025 THEN maintenance_year END) AS last_work_year "
    "FROM cur) SELECT *, 2025 - last_work_year AS years_since FROM w "
    "WHERE last_work_year IS NOT NULL AND 2025 - last_work_year >= 50"
)


def traffic_growth_by_state_of(current: DataFrame) -> DataFrame:
    counted = (F.col("daily_traffic") > 0) & (F.col("future_traffic") > 0)
    sums = current.groupBy("state_code").agg(
        F.count_if(counted).alias("counted"),
        exact_sum(F.when(counted, F.col("daily_traffic"))).alias("sum_daily"),
        exact_sum(F.when(counted, F.col("future_traffic"))).alias("sum_future"),
    )
    growth = F.when(F.col("counted") > 0, F.col("sum_future") / F.col("sum_daily") - 1)
    return sums.select("state_code", "counted", "sum_daily", "sum_future", growth.alias("growth"))


def traffic_growth_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast growth of daily traffic per state, from current and future traffic."""
    current = current_gold(spark, source_dir, ["state_code", "daily_traffic", "future_traffic"])
    return traffic_growth_by_state_of(current)


TRAFFIC_GROWTH_BY_STATE_SQL = (
    WITH_CURRENT + ", t AS (SELECT state_code, daily_traffic > 0 AND future_traffic > 0 AS ok, daily_traffic, "
    "future_traffic FROM cur) SELECT state_code, count(*) FILTER (WHERE ok) AS counted, "
    "CAST(coalesce(sum(daily_traffic) FILTER (WHERE ok), 0) AS BIGINT) AS sum_daily, "
    "CAST(coalesce(sum(future_traffic) FILTER (WHERE ok), 0) AS BIGINT) AS sum_future, "
    "CASE WHEN count(*) FILTER (WHERE ok) > 0 THEN sum(future_traffic) FILTER (WHERE ok) / "
    "sum(daily_traffic) FILTER (WHERE ok) - 1 END AS growth FROM t GROUP BY state_code"
)


def traffic_by_structure_of(gold: DataFrame) -> DataFrame:
    t = F.col("daily_traffic")
    return gold.groupBy("material_name", "design_code").agg(
        F.count(F.lit(1)).alias("bridges"),
        F.count_if(t > 0).alias("traffic_counted"),
        F.avg(F.when(t > 0, t)).alias("avg_daily_traffic"),
    )


def traffic_by_structure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bridge count and mean known daily traffic per material and design."""
    return traffic_by_structure_of(build_gold(spark, source_dir))


TRAFFIC_BY_STRUCTURE_SQL = (
    WITH_GOLD + "SELECT material_name, design_code, count(*) AS bridges, "
    "count(*) FILTER (WHERE daily_traffic > 0) AS traffic_counted, "
    "avg(daily_traffic) FILTER (WHERE daily_traffic > 0) AS avg_daily_traffic FROM gold GROUP BY 1, 2"
)


def state_scorecard_of(
    rated_gold: DataFrame,
    states: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    poor_at: int = POOR_AT,
    per_inspector: int = 400,
) -> DataFrame:
    dated = with_due_dates(rated_gold, as_of)
    m = F.col("inspection_months")
    # Stage 1 (the only pass over the bridges): per (state, interval) partial
    # figures, combined map-side; stage 2 folds the small result per state.
    per_interval = dated.groupBy("state_code", F.when(m > 0, m).alias("__months")).agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum("risk").alias("__risk_sum"),
        F.count("risk").alias("__risk_n"),
        F.sum("cost_local").alias("__cost"),
        F.count_if(F.col("lowest_rating") <= poor_at).alias("__poor"),
        F.count_if(overdue_flag(as_of)).alias("__overdue"),
    )
    load = F.sum(F.when(F.col("__months").isNotNull(), yearly_inspections(F.col("__n"), F.col("__months"))))
    figures = per_interval.groupBy("state_code").agg(
        F.sum("__n").cast("long").alias("bridges"),
        F.try_divide(F.sum("__risk_sum"), F.sum("__risk_n")).cast("double").alias("avg_risk"),
        exact_sum("__cost").alias("total_cost_local"),
        F.sum("__poor").cast("long").alias("poor"),
        F.sum("__overdue").cast("long").alias("overdue"),
        inspectors_needed(F.coalesce(load, F.lit(0).cast("decimal(38,18)")), per_inspector).alias("inspectors"),
    )
    # One row per state on each side of the name lookup.
    joined = figures.join(broadcast_if_small(state_names(states)), "state_code", "left")
    return joined.select(
        "state_code", "state_name", "bridges", "avg_risk", "total_cost_local", "poor", "overdue", "inspectors"
    )


def state_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row of key figures per state for current bridges."""
    return state_scorecard_of(
        rated_current_gold(spark, source_dir, ["state_code", "inspection_months"]),
        read_table(spark, source_dir, "state_codes"),
    )


def condition_trend_by_state_of(inv: DataFrame) -> DataFrame:
    rated = with_ratings(distinct_records(inv.select(spec.KEY, spec.EVENT_TIME, "state_code", "superstructure",
                                                      "substructure")))
    return rated.groupBy("state_code", F.year(spec.EVENT_TIME).alias("year")).agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("super_rating").alias("avg_superstructure"),
        F.avg("sub_rating").alias("avg_substructure"),
        F.count_if(F.col("lowest_rating") <= POOR_AT).alias("poor_records"),
    )


def condition_trend_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean condition ratings per state and submission year over distinct submissions."""
    return condition_trend_by_state_of(inventory(spark, source_dir))


CONDITION_TREND_BY_STATE_SQL = (
    "WITH d AS (SELECT DISTINCT bridge_id, submitted_at, state_code, superstructure, substructure "
    f"FROM bridge_inventory), r AS (SELECT state_code, year(submitted_at) AS year, {rating_sql('superstructure')} "
    f"AS sp, {rating_sql('substructure')} AS sb FROM d) SELECT state_code, CAST(year AS INTEGER) AS year, "
    "count(*) AS records, avg(sp) AS avg_superstructure, avg(sb) AS avg_substructure, "
    "count(*) FILTER (WHERE least(sp, sb) <= 4) AS poor_records FROM r GROUP BY 1, 2"
)


def _scorecard_sql() -> str:
    return (
        "WITH c AS (SELECT * FROM bridge_inventory QUALIFY row_number() OVER (PARTITION BY bridge_id "
        f"ORDER BY submitted_at DESC) = 1), r AS (SELECT bridge_id, least({rating_sql('superstructure')}, "
        f"{rating_sql('substructure')}) AS low FROM c), " + WITH_CURRENT[len("WITH "):]
        + ", names AS (SELECT code, min(name) AS name FROM state_codes GROUP BY code), "
        f"f AS (SELECT cur.*, r.low, {due_sql(DEFAULT_AS_OF)} AS due FROM cur JOIN r USING (bridge_id)) "
        "SELECT f.state_code, n.name AS state_name, count(*) AS bridges, avg(risk) AS avg_risk, "
        "CAST(sum(cost_local) AS BIGINT) AS total_cost_local, count(*) FILTER (WHERE low <= 4) AS poor, "
        "count(*) FILTER (WHERE due < DATE '2025-01-01') AS overdue, "
        "CAST(ceil(round(coalesce(sum(CASE WHEN inspection_months > 0 THEN 12.0 / inspection_months END), 0) "
        "/ 400, 9)) AS BIGINT) AS inspectors FROM f LEFT JOIN names n ON f.state_code = n.code "
        "GROUP BY f.state_code, n.name"
    )


STATE_SCORECARD_SQL = _scorecard_sql()
