"""Columns that an operator only carries along, out of the way of its own names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CARRIED = "_carried"


def _column(name: str) -> Column:
    return F.col(f"`{name}`")


def carry(df: DataFrame, *needed: str) -> DataFrame:
    """The ``needed`` columns, and all others together in one, so that their names can't clash with any."""
    others = [_column(name) for name in df.columns if name not in needed]
    return df.select(*needed, F.struct(*others or [F.lit(True).alias("none")]).alias(CARRIED))


def restored(df: DataFrame, like: DataFrame, *new: str) -> DataFrame:
    """The columns of ``like`` in their order, then the ``new`` ones, which take the place of others of their name."""
    plain = [name for name in df.columns if name != CARRIED]
    back = [_column(n) if n in plain else F.col(CARRIED).getField(n).alias(n) for n in like.columns if n not in new]
    return df.select(*back, *new)
