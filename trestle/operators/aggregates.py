"""Reusable aggregate blocks: risk statistics, inspection load, exact sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def risk_statistics(score: str = "risk") -> list[Column]:
    """bridges (rows), scored (non-NULL scores), avg and max of the score."""
    return [
        F.count(F.lit(1)).alias("bridges"),
        F.count(score).alias("scored"),
        F.avg(score).alias("avg_risk"),
        F.max(score).alias("max_risk"),
    ]


def exact_sum(c: Column | str) -> Column:
    """64-bit sum that is 0, not NULL, over no rows."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0)).cast("long")


def yearly_inspections(count: Column, months: Column) -> Column:
    """12 / months inspections a year for each of ``count`` bridges, to 25 decimal places."""
    return count.cast("decimal(28,18)") * F.lit(12) / months.cast("decimal(10,0)")


def inspection_load(df: DataFrame, group: Sequence[str], months: str, per_inspector: int) -> DataFrame:
    """Per group: bridges, inspections a year and inspectors needed.

    Rows are first counted per (group, interval) with map-side partial
    aggregation, so the exact rational sum of ``12 / months`` becomes a sum of
    few terms computed in 18-digit decimals.  The inspector count is the
    ceiling of that sum over ``per_inspector``; the quotient is rounded to 9
    places first so that an exactly whole quotient is not pushed up by the
    last decimal digit.
    """
    positive = F.when(F.col(months) > 0, F.col(months))
    per_interval = df.groupBy(*group, positive.alias("__months")).agg(F.count(F.lit(1)).alias("__n"))
    return load_from_intervals(per_interval, group, per_inspector)


def load_from_intervals(per_interval: DataFrame, group: Sequence[str], per_inspector: int) -> DataFrame:
    """Second step of ``inspection_load`` over (group, __months, __n) rows."""
    load = F.sum(F.when(F.col("__months").isNotNull(), yearly_inspections(F.col("__n"), F.col("__months"))))
    out = per_interval.groupBy(*group).agg(
        F.sum("__n").cast("long").alias("bridges"),
        F.coalesce(load, F.lit(0).cast("decimal(38,18)")).alias("__load"),
    )
    return out.select(
        *group,
        "bridges",
        F.col("__load").cast("double").alias("inspections_per_year"),
        inspectors_needed(F.col("__load"), per_inspector).alias("inspectors"),
    )


def inspectors_needed(load: Column, per_inspector: int) -> Column:
    return F.ceil(F.round(load / F.lit(per_inspector), 9)).cast("long")
