"""Inspection frequency and workload questions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.functions.calendar import due_date, last_inspection, month_index
from trestle.operators.aggregates import inspection_load, inspectors_needed, yearly_inspections
from trestle.plans.layers import WITH_CURRENT, WITH_GOLD, build_gold, current_gold

DEFAULT_AS_OF = dt.date(2025, 1, 1)


def modal_inspection_interval_of(gold: DataFrame) -> DataFrame:
    m = F.col("inspection_months")
    counts = gold.where(m > 0).groupBy(m.alias("inspection_months")).agg(F.count(F.lit(1)).alias("bridges"))
    # One row per distinct interval; the top-1 ordering runs over that small table.
    return counts.orderBy(F.col("bridges").desc(), F.col("inspection_months").asc()).limit(1)


def modal_inspection_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most common positive inspection interval; ties go to the shorter one."""
    return modal_inspection_interval_of(build_gold(spark, source_dir))


MODAL_INSPECTION_INTERVAL_SQL = (
    WITH_GOLD + "SELECT inspection_months, count(*) AS bridges FROM gold WHERE inspection_months > 0 "
    "GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1"
)

BANDS = ("high", "other", "unscored")


def inspection_demand_of(gold: DataFrame, high_risk: int = 12, per_inspector: int = 400) -> DataFrame:
    risk = F.col("risk")
    band = F.when(risk.isNull(), "unscored").when(risk >= high_risk, "high").otherwise("other")
    m = F.col("inspection_months")
    per_interval = gold.groupBy(band.alias("band"), F.when(m > 0, m).alias("__m")).agg(
        F.count(F.lit(1)).alias("__n")
    )
    # One global aggregation over the small (band, interval) table yields
    # exactly one row, so all three bands are present even when one is empty.
    cols = []
    for b in BANDS:
        is_b = F.col("band") == b
        cols.append(F.coalesce(F.sum(F.when(is_b, F.col("__n"))), F.lit(0)).cast("long").alias(f"{b}_n"))
        load = F.sum(F.when(is_b & F.col("__m").isNotNull(), yearly_inspections(F.col("__n"), F.col("__m"))))
        cols.append(F.coalesce(load, F.lit(0).cast("decimal(38,18)")).alias(f"{b}_load"))
    wide = per_interval.agg(*cols)
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(b).alias("band"), F.col(f"{b}_n").alias("bridges"), F.col(f"{b}_load").alias("load"))
                for b in BANDS
            ]
        )
    )
    long = wide.select(rows.alias("r")).select("r.*")
    return long.select(
        "band",
        "bridges",
        F.col("load").cast("double").alias("inspections_per_year"),
        inspectors_needed(F.col("load"), per_inspector).alias("inspectors"),
    )


def inspection_demand(
    spark: SparkSession, source_dir: str, high_risk: int = 12, per_inspector: int = 400
) -> DataFrame:
    """Bridges, inspections a year and inspectors needed per risk band."""
    return inspection_demand_of(build_gold(spark, source_dir), high_risk, per_inspector)


INSPECTION_DEMAND_SQL = (
    WITH_GOLD + ", b AS (SELECT CASE WHEN risk IS NULL THEN 'unscored' WHEN risk >= 12 THEN 'high' "
    "ELSE 'other' END AS band, inspection_months AS m FROM gold), "
    "bands AS (SELECT unnest(['high', 'other', 'unscored']) AS band) "
    "SELECT bands.band, count(b.band) AS bridges, "
    "coalesce(sum(CASE WHEN b.m > 0 THEN 12.0 / b.m END), 0)::DOUBLE AS inspections_per_year, "
    "CAST(ceil(round(coalesce(sum(CASE WHEN b.m > 0 THEN 12.0 / b.m END), 0) / 400, 9)) AS BIGINT) AS inspectors "
    "FROM bands LEFT JOIN b ON b.band = bands.band GROUP BY bands.band"
)


def inspector_demand_by_state_of(current: DataFrame, per_inspector: int = 400) -> DataFrame:
    return inspection_load(current, ["state_code"], "inspection_months", per_inspector)


def inspector_demand_by_state(spark: SparkSession, source_dir: str, per_inspector: int = 400) -> DataFrame:
    """Inspections a year and inspectors needed per state, for current bridges."""
    current = current_gold(spark, source_dir, ["state_code", "inspection_months"])
    return inspector_demand_by_state_of(current, per_inspector)


INSPECTOR_DEMAND_BY_STATE_SQL = (
    WITH_CURRENT + "SELECT state_code, count(*) AS bridges, "
    "coalesce(sum(CASE WHEN inspection_months > 0 THEN 12.0 / inspection_months END), 0)::DOUBLE "
    "AS inspections_per_year, CAST(ceil(round(coalesce(sum(CASE WHEN inspection_months > 0 "
    "THEN 12.0 / inspection_months END), 0) / 400, 9)) AS BIGINT) AS inspectors FROM cur GROUP BY 1"
)


def with_due_dates(current: DataFrame, as_of: dt.date) -> DataFrame:
    """Add ``last_inspection`` and ``due_date`` (NULL when unknown)."""
    return current.withColumn("last_inspection", last_inspection("inspection_date", as_of)).withColumn(
        "due_date", due_date("inspection_date", "inspection_months", as_of)
    )


def overdue_flag(as_of: dt.date):
    return F.col("due_date").isNotNull() & (F.col("due_date") < F.lit(as_of))


def overdue_inspections_of(current: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    dated = with_due_dates(current, as_of).where(overdue_flag(as_of))
    months_overdue = (F.lit(as_of.year * 12 + as_of.month) - month_index(F.col("due_date"))).cast("int")
    return dated.select(
        "bridge_id",
        "state_code",
        "last_inspection",
        "inspection_months",
        "due_date",
        months_overdue.alias("months_overdue"),
    )


def overdue_inspections(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Current bridges whose next inspection fell due before ``as_of``."""
    return overdue_inspections_of(current_gold(spark, source_dir, ["state_code", "inspection_months"]), as_of)


def last_sql(as_of: dt.date) -> str:
    """SQL: first day of the last inspection month, NULL when the date is invalid."""
    y = as_of.year
    return (
        "CASE WHEN inspection_date > 0 AND inspection_date // 100 BETWEEN 1 AND 12 "
        f"THEN make_date(CASE WHEN 2000 + inspection_date % 100 <= {y} THEN 2000 + inspection_date % 100 "
        "ELSE 1900 + inspection_date % 100 END, inspection_date // 100, 1) END"
    )


def due_sql(as_of: dt.date) -> str:
    return f"CASE WHEN inspection_months > 0 THEN CAST({last_sql(as_of)} + to_months(inspection_months) AS DATE) END"


OVERDUE_INSPECTIONS_SQL = (
    WITH_CURRENT + f", d AS (SELECT *, {due_sql(DEFAULT_AS_OF)} AS due_date, "
    f"CAST({last_sql(DEFAULT_AS_OF)} AS DATE) AS li FROM cur) "
    "SELECT bridge_id, state_code, li AS last_inspection, inspection_months, due_date, "
    "CAST((2025 * 12 + 1) - (year(due_date) * 12 + month(due_date)) AS INTEGER) AS months_overdue "
    "FROM d WHERE due_date < DATE '2025-01-01'"
)


def inspections_due_by_month_of(current: DataFrame, as_of: dt.date = DEFAULT_AS_OF, months: int = 24) -> DataFrame:
    spark = current.sparkSession
    start = dt.date(as_of.year, as_of.month, 1)
    due_month = F.trunc(F.col("due_date"), "month")
    counts = (
        with_due_dates(current, as_of)
        .where(due_month.isNotNull())
        .select(due_month.alias("due_month"))
        .where((F.col("due_month") >= F.lit(start)) & (F.col("due_month") < F.add_months(F.lit(start), months)))
        .groupBy("due_month")
        .agg(F.count(F.lit(1)).alias("inspections"))
    )
    calendar = spark.range(months).select(F.add_months(F.lit(start), F.col("id").cast("int")).alias("due_month"))
    # Both sides hold at most ``months`` rows.
    return calendar.join(F.broadcast(counts), "due_month", "left").select(
        "due_month", F.coalesce(F.col("inspections"), F.lit(0)).cast("long").alias("inspections")
    )


def inspections_due_by_month(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, months: int = 24
) -> DataFrame:
    """Number of current bridges falling due in each of the next ``months`` months."""
    return inspections_due_by_month_of(current_gold(spark, source_dir, ["inspection_months"]), as_of, months)


INSPECTIONS_DUE_BY_MONTH_SQL = (
    WITH_CURRENT + f", d AS (SELECT CAST(date_trunc('month', {due_sql(DEFAULT_AS_OF)}) AS DATE) AS m FROM cur), "
    "cal AS (SELECT CAST(DATE '2025-01-01' + to_months(i) AS DATE) AS due_month FROM range(24) t(i)) "
    "SELECT cal.due_month, count(d.m) AS inspections FROM cal LEFT JOIN d ON d.m = cal.due_month GROUP BY 1"
)


def overdue_by_owner(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Overdue current bridges per owner, with mean and longest months overdue, to assign crews."""
    current = current_gold(spark, source_dir, ["state_code", "inspection_months"])
    dated = with_due_dates(current, as_of).where(overdue_flag(as_of))
    months = (F.lit(as_of.year * 12 + as_of.month) - month_index(F.col("due_date"))).cast("int")
    return dated.groupBy("owner_code", "owner_name").agg(
        F.count(F.lit(1)).alias("overdue"),
        F.avg(months).alias("avg_months_overdue"),
        F.max(months).alias("max_months_overdue"),
    )


OVERDUE_BY_OWNER_SQL = (
    WITH_CURRENT + f", d AS (SELECT owner_code, owner_name, {due_sql(DEFAULT_AS_OF)} AS due_date FROM cur) "
    "SELECT owner_code, owner_name, count(*) AS overdue, "
    "avg((2025 * 12 + 1) - (year(due_date) * 12 + month(due_date))) AS avg_months_overdue, "
    "CAST(max((2025 * 12 + 1) - (year(due_date) * 12 + month(due_date))) AS INTEGER) AS max_months_overdue "
    "FROM d WHERE due_date < DATE '2025-01-01' GROUP BY 1, 2"
)
