"""How long bridges last before poor condition, and what that means for the coming years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trestle.functions.lenient import lenient_int
from trestle.operators.lookup import broadcast_if_small
from trestle.plans import spec
from trestle.plans.condition import POOR_AT, rating_sql, with_ratings
from trestle.plans.layers import CURRENT_RECORDS_SQL, current_records_of, inventory, lenient_sql
from trestle.session import reliable_checkpoint

EARLIEST_YEAR = 1800


def aged_bridges(spark: SparkSession, source_dir: str, poor_at: int = POOR_AT) -> DataFrame:
    """Current bridges with a known rating and a plausible year built, counted.

    One row per ``state_code``, ``material_code``, ``year_built`` and ``age``
    (at the time of the submission): ``bridges`` and how many are ``poor``.
    """
    needed = ["state_code", "material_code", "year_built", "superstructure", "substructure"]
    rated = with_ratings(current_records_of(inventory(spark, source_dir), needed)).where(F.col("lowest_rating").isNotNull())
    submitted, built = F.year(spec.EVENT_TIME), lenient_int("year_built")
    aged = rated.select(
        "state_code",
        F.coalesce(lenient_int("material_code"), F.lit(0)).alias("material_code"),
        built.alias("year_built"),
        (submitted - built).alias("age"),
        (F.col("lowest_rating") <= poor_at).alias("is_poor"),
    ).where((F.col("year_built") >= EARLIEST_YEAR) & (F.col("age") >= 0))
    counts = [F.count(F.lit(1)).alias("bridges"), F.count_if("is_poor").alias("poor")]
    return aged.groupBy("state_code", "material_code", "year_built", "age").agg(*counts)


def time_to_poor_of(aged: DataFrame) -> DataFrame:
    """The likeliest share poor by each age, given that it never falls with age.

    That is the largest, over all first ages, of the smallest, over all last
    ages, share of poor bridges between the two.  A material has at most some
    two hundred ages, so their pairs are few however many bridges there are.
    """
    ages = aged.groupBy("material_code", "age").agg(F.sum("bridges").alias("bridges"), F.sum("poor").alias("poor"))
    before = Window.partitionBy("material_code").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    ages = ages.withColumns({"__bridges": F.sum("bridges").over(before), "__poor": F.sum("poor").over(before)})
    first = ages.select(
        "material_code",
        F.col("age").alias("__first"),
        (F.col("__bridges") - F.col("bridges")).alias("__bridges_before"),
        (F.col("__poor") - F.col("poor")).alias("__poor_before"),
    )
    spans = ages.join(first, "material_code").where("__first <= age")
    share = (F.col("__poor") - F.col("__poor_before")) / (F.col("__bridges") - F.col("__bridges_before"))
    onwards = Window.partitionBy("material_code", "__first").orderBy(F.col("age").desc()).rowsBetween(Window.unboundedPreceding, 0)
    spans = spans.withColumn("__least", F.min(share).over(onwards))
    return spans.groupBy("material_code", "age").agg(
        F.first("bridges").alias("bridges"), F.first("poor").alias("poor"), F.max("__least").alias("poor_by_age")
    )


def time_to_poor(spark: SparkSession, source_dir: str, poor_at: int = POOR_AT) -> DataFrame:
    """Per material and age: bridges, poor ones, and the share that has become poor by then."""
    return time_to_poor_of(aged_bridges(spark, source_dir, poor_at))


def condition_forecast_of(aged: DataFrame, as_of_year: int = 2025, years: int = 10) -> DataFrame:
    """Expected poor bridges; each sound one follows its material's curve from its age on."""
    aged = reliable_checkpoint(aged)
    curve = time_to_poor_of(aged).select("material_code", "age", "poor_by_age")
    # Ages without bridges have the share of the next lower age.
    following = F.lead("age").over(Window.partitionBy("material_code").orderBy("age"))
    last = F.coalesce(following - 1, F.greatest("age", F.lit(as_of_year + years - EARLIEST_YEAR)))
    curve = curve.withColumn("__last", last)
    curve = reliable_checkpoint(curve.select("material_code", F.explode(F.sequence("age", "__last")).alias("age"), "poor_by_age"))
    now, then = (curve.select("material_code", F.col("age").alias(a), F.col("poor_by_age").alias(p)) for a, p in (("age", "__now"), ("__then_age", "__then")))
    ahead = aged.join(broadcast_if_small(now), ["material_code", "age"])
    ahead = ahead.withColumn("year", F.explode(F.sequence(F.lit(as_of_year), F.lit(as_of_year + years))))
    ahead = ahead.withColumn("__then_age", F.greatest("age", F.col("year") - F.col("year_built")))
    ahead = ahead.join(broadcast_if_small(then), ["material_code", "__then_age"])
    sound = F.col("bridges") - F.col("poor")
    turned = F.when(sound > 0, sound * (F.col("__then") - F.col("__now")) / (1 - F.col("__now"))).otherwise(0)
    states = ahead.groupBy("state_code", "year").agg(F.sum("bridges").alias("bridges"), F.sum(F.col("poor") + turned).alias("expected_poor"))
    return states.withColumn("expected_poor_share", F.col("expected_poor") / F.col("bridges"))


def condition_forecast(spark: SparkSession, source_dir: str, as_of_year: int = 2025, years: int = 10) -> DataFrame:
    """Bridges of each state expected to be poor in each coming year if none is repaired."""
    return condition_forecast_of(aged_bridges(spark, source_dir), as_of_year, years)


_AGED_SQL = f"""
WITH cur AS ({CURRENT_RECORDS_SQL}), rated AS (
    SELECT state_code, coalesce({lenient_sql('material_code')}, 0) AS material_code, {lenient_sql('year_built')} AS year_built,
           CAST(year(submitted_at) AS INTEGER) - {lenient_sql('year_built')} AS age,
           least({rating_sql('superstructure')}, {rating_sql('substructure')}) AS lowest
    FROM cur
), aged AS (SELECT *, lowest <= 4 AS is_poor FROM rated WHERE lowest IS NOT NULL AND year_built >= 1800 AND age >= 0),
ages AS (SELECT material_code, age, count(*) AS bridges, count(*) FILTER (WHERE is_poor) AS poor FROM aged GROUP BY ALL),
shares AS (
    SELECT s.material_code, s.age AS s, e.age AS e, sum(x.poor) / sum(x.bridges) AS share
    FROM ages s JOIN ages e ON s.material_code = e.material_code AND s.age <= e.age
    JOIN ages x ON x.material_code = s.material_code AND x.age BETWEEN s.age AND e.age GROUP BY ALL
), least_shares AS (
    SELECT a.material_code, a.age, s, min(share) AS share FROM ages a JOIN shares ON a.material_code = shares.material_code AND s <= age AND e >= age GROUP BY ALL
), curve AS (
    SELECT a.material_code, a.age, bridges, poor, max(share) AS poor_by_age
    FROM ages a JOIN least_shares l ON a.material_code = l.material_code AND a.age = l.age GROUP BY ALL
)
"""
TIME_TO_POOR_SQL = _AGED_SQL + "SELECT * FROM curve"
CONDITION_FORECAST_SQL = _AGED_SQL + """
, ahead AS (
    SELECT aged.*, year, greatest(age, year - year_built) AS then_age FROM aged, (SELECT CAST(unnest(range(2025, 2036)) AS INTEGER) AS year)
), chances AS (
    SELECT state_code, year, CASE WHEN is_poor THEN 1 ELSE (later.poor_by_age - now.poor_by_age) / (1 - now.poor_by_age) END AS chance
    FROM ahead JOIN curve now ON now.material_code = ahead.material_code AND now.age = ahead.age
    ASOF JOIN curve later ON later.material_code = ahead.material_code AND later.age <= ahead.then_age
)
SELECT state_code, year, count(*) AS bridges, sum(chance) AS expected_poor, avg(chance) AS expected_poor_share FROM chances GROUP BY ALL
"""
