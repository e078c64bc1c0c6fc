"""Derived measures of the bridge pipeline: inspection year, local cost, risk."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_two_characters(c: Column | str) -> Column:
    """Last two characters of a value written as text (``715`` -> ``'15'``)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.substring(col.cast("string"), -2, 2)


def local_cost(c: Column | str, factor: int) -> Column:
    """Cost times a currency factor, widened to 64 bits before multiplying."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("long") * F.lit(factor).cast("long")


def additive_score(terms: Sequence[str]) -> Column:
    """Sum of the terms; NULL as soon as any term is NULL."""
    return reduce(lambda acc, t: acc + F.col(t), terms[1:], F.col(terms[0]))
