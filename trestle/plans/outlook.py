"""Risk and condition over time, and whether the risk score means what it should."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trestle.functions.lenient import lenient_int
from trestle.operators.lookup import broadcast_all_if_small, broadcast_if_small
from trestle.operators.records import distinct_records, newer_minimum
from trestle.plans import spec
from trestle.plans.condition import (
    DETERIORATION_RATE_BY_MATERIAL_SQL,
    POOR_AT,
    deterioration_rate_by_material_of,
    rated_current_gold,
    rating_sql,
)
from trestle.plans.layers import CURRENT_RECORDS_SQL, WITH_CURRENT, inventory, lenient_sql
from trestle.session import reliable_checkpoint
from trestle.sources.tables import read_table

# Slopes above this (rating points a year) are no measurable decline.
LEAST_DECLINE = -0.000001


def years_until_poor(spark: SparkSession, source_dir: str, poor_at: int = POOR_AT) -> DataFrame:
    """Years each current bridge has left before poor condition, ageing at its material's rate.

    0 for bridges that are poor already; NULL where the material shows no decline.
    """
    current = rated_current_gold(spark, source_dir, ["state_code", "year_built"], built=True)
    # Slopes and bridges both come from these few columns, so they are computed once.
    narrow = current.select("bridge_id", "state_code", "material_name", "super_rating", "__built", spec.EVENT_TIME)
    current = reliable_checkpoint(narrow.where(F.col("super_rating").isNotNull()))
    slopes = deterioration_rate_by_material_of(current).select(F.col("material_name").alias("material"), "slope")
    above = F.col("super_rating") - poor_at
    left = F.when(above <= 0, F.lit(0.0)).when(F.col("slope") <= LEAST_DECLINE, above / -F.col("slope"))
    rated = current.join(broadcast_if_small(slopes), F.col("material_name").eqNullSafe(F.col("material")), "left")
    return rated.select(
        "bridge_id", "state_code", "material_name", F.col("super_rating").alias("superstructure"), left.alias("years_until_poor")
    )


YEARS_UNTIL_POOR_SQL = f"""
WITH rated AS (SELECT bridge_id, {rating_sql('superstructure')} AS rating FROM ({CURRENT_RECORDS_SQL})),
slopes AS ({DETERIORATION_RATE_BY_MATERIAL_SQL}), {WITH_CURRENT[len("WITH "):]}
SELECT bridge_id, state_code, cur.material_name, rating AS superstructure,
       CASE WHEN rating <= 4 THEN 0.0 WHEN slope <= -0.000001 THEN (rating - 4) / -slope END AS years_until_poor
FROM cur JOIN rated USING (bridge_id) LEFT JOIN slopes ON cur.material_name IS NOT DISTINCT FROM slopes.material_name
WHERE rating IS NOT NULL
"""

MEASURES = ("risk", "historic_code", "fracture_weight", "material_weight", "restriction_weight")


def risk_score_validation_of(rated_gold: DataFrame, poor_at: int = POOR_AT) -> DataFrame:
    """Per measure, how often a poor bridge has a larger value than a sound one.

    Bridges are first counted per combination of values, so everything after
    the first aggregation is as small as the code tables.
    """
    low = F.col("lowest_rating")
    counted = rated_gold.where(low.isNotNull()).groupBy(*MEASURES).agg(
        F.count_if(low <= poor_at).alias("poor"), F.count_if(low > poor_at).alias("sound")
    )
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("long").alias("value")) for m in MEASURES]))
    values = counted.select(pairs.alias("p"), "poor", "sound").select("p.*", "poor", "sound").where("value IS NOT NULL")
    values = values.groupBy("measure", "value").agg(F.sum("poor").alias("poor"), F.sum("sound").alias("sound"))
    below = Window.partitionBy("measure").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("sound").over(below), F.lit(0))
    # Twice the pairs won, so that equal values count one instead of a half.
    won = F.col("poor").cast("decimal(19,0)") * (2 * below + F.col("sound")).cast("decimal(19,0)")
    sums = values.withColumn("won", won).groupBy("measure").agg(*[F.sum(c).alias(c) for c in ("poor", "sound", "won")])
    every = rated_gold.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, MEASURES))).alias("measure"))
    poor, sound = (F.coalesce(c, F.lit(0)).cast("long") for c in ("poor", "sound"))
    share = F.col("won").cast("double") / (2.0 * F.col("poor") * F.col("sound"))
    return every.join(sums, "measure", "left").select(
        "measure", poor.alias("poor"), sound.alias("sound"), F.when((poor > 0) & (sound > 0), share).alias("poor_higher")
    )


def risk_score_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the risk score and each of its terms are higher for bridges in poor condition."""
    return risk_score_validation_of(rated_current_gold(spark, source_dir, []))


RISK_SCORE_VALIDATION_SQL = f"""
WITH rated AS (
    SELECT bridge_id, least({rating_sql('superstructure')}, {rating_sql('substructure')}) AS low
    FROM ({CURRENT_RECORDS_SQL})
), {WITH_CURRENT[len("WITH "):]}, long AS (
    {" UNION ALL ".join(f"SELECT '{m}' AS measure, {m} AS v, low <= 4 AS bad FROM cur JOIN rated USING (bridge_id) WHERE low IS NOT NULL" for m in MEASURES)}
), n AS (SELECT measure, v, bad, count(*) AS n FROM long WHERE v IS NOT NULL GROUP BY ALL),
won AS (
    SELECT a.measure, sum(a.n * b.n * CASE WHEN a.v > b.v THEN 1.0 WHEN a.v = b.v THEN 0.5 ELSE 0 END) AS won
    FROM n a JOIN n b ON a.measure = b.measure AND a.bad AND NOT b.bad GROUP BY a.measure
)
SELECT measure, CAST(coalesce(sum(n) FILTER (WHERE bad), 0) AS BIGINT) AS poor,
       CAST(coalesce(sum(n) FILTER (WHERE NOT bad), 0) AS BIGINT) AS sound,
       any_value(won) / (sum(n) FILTER (WHERE bad) * sum(n) FILTER (WHERE NOT bad)) AS poor_higher
FROM n LEFT JOIN won USING (measure) GROUP BY measure
"""

# Raw code column of each weight, and the revisions' name for it.
WEIGHTED = {"fracture_code": "fracture", "material_code": "material", "restriction_code": "restriction"}


def risk_history_of(inv: DataFrame, revisions: DataFrame) -> DataFrame:
    """Periods of equal risk per bridge and standing record.

    A code's revisions travel with the record as a short array, so the moments
    at which its risk can change are found row by row, without a range join.
    """
    t = spec.EVENT_TIME
    records = distinct_records(inv.select(spec.KEY, t, "historic_code", *WEIGHTED))
    records = newer_minimum(records.withColumn("at", F.col(t)), spec.KEY, t, "at", "until", sizing=inv.select(spec.KEY))
    whole = lambda c: F.coalesce(lenient_int(c), F.lit(0))
    records = records.withColumn("historic", whole("historic_code")).withColumn("material_code", whole("material_code").cast("string"))

    start = F.col("valid_from").cast(inv.schema[t].dataType).alias("start")
    steps = F.array_sort(F.collect_set(F.struct(start, "weight")))
    by_code = revisions.groupBy("lookup", "code").agg(steps.alias("steps"))
    tables = [by_code.where(F.col("lookup") == name).select(F.col("code").alias(c), F.col("steps").alias(name)) for c, name in WEIGHTED.items()]
    for c, table in zip(WEIGHTED, broadcast_all_if_small(tables), strict=True):
        records = records.join(table, c, "left")

    def weight(steps: str) -> str:
        return f"try_element_at(filter({steps}, s -> s.start <= x), -1).weight"

    names = list(WEIGHTED.values())
    changes = "concat(" + ", ".join(f"coalesce({n}.start, array())" for n in names) + ")"
    moments = f"array_sort(array_distinct(concat(array({t}), filter({changes}, x -> x > {t} AND (until IS NULL OR x < until)))))"
    risk = " + ".join(["historic", *map(weight, names)])
    scored = f"transform(moments, x -> named_struct('valid_from', x, 'risk', {risk}))"
    changed = "filter(scored, (p, i) -> i = 0 OR NOT p.risk <=> try_element_at(scored, i).risk)"
    periods = (
        "transform(changed, (p, i) -> named_struct('valid_from', p.valid_from, "
        "'valid_to', coalesce(try_element_at(changed, i + 2).valid_from, until), 'risk', p.risk))"
    )
    for name, step in (("moments", moments), ("scored", scored), ("changed", changed)):
        records = records.withColumn(name, F.expr(step))
    return records.select(spec.KEY, t, F.explode(F.expr(periods)).alias("p")).select(spec.KEY, t, "p.*")


def risk_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every bridge's risk score over time, with the code weights in force at each moment."""
    return risk_history_of(inventory(spark, source_dir), read_table(spark, source_dir, "weight_revisions"))


def _weight_at(lookup: str, code: str) -> str:
    return (
        f"(SELECT arg_max(weight, valid_from) FROM weight_revisions r WHERE r.lookup = '{lookup}' "
        f"AND r.code = cuts.{code} AND r.valid_from <= cuts.moment)"
    )


RISK_HISTORY_SQL = f"""
WITH d AS (
    SELECT DISTINCT bridge_id, submitted_at, coalesce({lenient_sql('historic_code')}, 0) AS historic, fracture_code,
           CAST(coalesce({lenient_sql('material_code')}, 0) AS VARCHAR) AS material_code, restriction_code
    FROM bridge_inventory
), s AS (SELECT *, lead(submitted_at) OVER (PARTITION BY bridge_id ORDER BY submitted_at) AS until FROM d),
cuts AS (
    SELECT *, submitted_at AS moment FROM s
    UNION
    SELECT s.*, CAST(v.valid_from AS TIMESTAMP) FROM s JOIN (SELECT DISTINCT valid_from FROM weight_revisions) v
    ON v.valid_from > submitted_at AND (until IS NULL OR v.valid_from < until)
), r AS (
    SELECT *, historic + {_weight_at('fracture', 'fracture_code')} + {_weight_at('material', 'material_code')}
           + {_weight_at('restriction', 'restriction_code')} AS risk FROM cuts
), c AS (
    SELECT * FROM r WINDOW w AS (PARTITION BY bridge_id, submitted_at ORDER BY moment)
    QUALIFY row_number() OVER w = 1 OR risk IS DISTINCT FROM lag(risk) OVER w
)
SELECT bridge_id, submitted_at, moment AS valid_from,
       coalesce(lead(moment) OVER (PARTITION BY bridge_id, submitted_at ORDER BY moment), until) AS valid_to, risk FROM c
"""
