"""Code-table lookups: checked broadcast joins, star enrichment, validation.

Code tables are small, but "small" is checked rather than assumed: a lookup
is broadcast only after counting that it holds at most ``max_broadcast_rows``
rows (all lookups are counted in one job, from Parquet metadata).  Beyond
the bound the join is left to Spark's planner, which shuffles both sides on
the key; adaptive execution can still split skewed keys there.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trestle.functions.lenient import lenient_int

DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows."""
    return broadcast_all_if_small([df], max_rows)[0]


def broadcast_all_if_small(tables: Sequence[DataFrame], max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> list[DataFrame]:
    """Check the row counts of several small tables in one job; broadcast those within bound.

    A table beyond the bound is left to a shuffle join.
    """
    if not tables:
        return []
    tagged = None
    for i, t in enumerate(tables):
        part = t.select(F.lit(i).alias("i"))
        tagged = part if tagged is None else tagged.unionByName(part)
    # One aggregation over all tables; counting Parquet rows reads no columns.
    sizes = {r.i: r.n for r in tagged.groupBy("i").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [F.broadcast(t) if sizes.get(i, 0) <= max_rows else t for i, t in enumerate(tables)]


@dataclass(frozen=True)
class Lookup:
    """One left join of a fact table to a code table.

    ``fact_key`` names the fact column, ``key`` the code-table column, and
    ``columns`` maps code-table columns to the names they take in the result.
    """

    name: str
    table: DataFrame
    fact_key: str
    key: str = "code"
    columns: Mapping[str, str] = field(default_factory=dict)


def _comparable(fact_type: str, key_type: str, fact: Column, key: Column) -> tuple[Column, Column]:
    """Align key types: text against a number compares as a lenient integer."""
    if fact_type == key_type:
        return fact, key
    if fact_type == "string":
        return lenient_int(fact), key
    if key_type == "string":
        return fact, lenient_int(key)
    return fact, key


def enrich(
    df: DataFrame,
    lookups: Sequence[Lookup],
    max_broadcast_rows: int | None = DEFAULT_MAX_BROADCAST_ROWS,
    validate: bool = False,
) -> DataFrame:
    """Left-join every lookup in turn (a star join keyed from the fact table).

    A NULL or unknown key keeps the fact row with NULL lookup columns; a code
    repeated in a lookup repeats the fact row, as a plain left join does.
    With ``validate`` the lookups are checked first and a repeated code raises
    ``RepeatedCodeError`` before any row is joined.
    """
    out = df
    fact_types = dict(df.dtypes)
    sides = [
        lk.table.select(F.col(lk.key).alias(f"__{lk.name}_key"), *[F.col(s).alias(d) for s, d in lk.columns.items()])
        for lk in lookups
    ]
    if max_broadcast_rows is None:
        # The caller already sized the lookups (see ``sized_tables``).
        checked = sides
    elif validate:
        # One job both proves the codes unique and measures each lookup.
        facts = lookup_facts({lk.name: lk.table.select(F.col(lk.key).alias("code")) for lk in lookups})
        repeated = sorted((name, code) for name, (_, code) in facts.items() if code is not None)
        if repeated:
            raise RepeatedCodeError(f"code {repeated[0][1]!r} repeats in code table {repeated[0][0]!r}")
        checked = [F.broadcast(sd) if facts[lk.name][0] <= max_broadcast_rows else sd for lk, sd in zip(lookups, sides)]
    else:
        checked = broadcast_all_if_small(sides, max_broadcast_rows)
    for lk, side in zip(lookups, checked):
        key_alias = f"__{lk.name}_key"
        table_types = dict(lk.table.dtypes)
        fact_col, key_col = _comparable(
            fact_types[lk.fact_key], table_types[lk.key], out[lk.fact_key], side[key_alias]
        )
        out = out.join(side, fact_col == key_col, "left").drop(key_alias)
    return out


def code_report(tables: Mapping[str, DataFrame], key: str = "code") -> DataFrame:
    """Per code table: rows, distinct codes, repeated codes and NULL codes.

    Codes compare exactly in their own type (text is case- and space-sensitive).
    """
    parts = []
    for name, table in tables.items():
        per_code = table.groupBy(F.col(key).alias("code")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_code.agg(
                F.lit(name).alias("lookup"),
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
                F.count("code").alias("distinct_codes"),
                F.count_if(F.col("code").isNotNull() & (F.col("n") > 1)).alias("repeated_codes"),
                F.coalesce(F.sum(F.when(F.col("code").isNull(), F.col("n"))), F.lit(0))
                .cast("long")
                .alias("null_codes"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lookup_facts(tables: Mapping[str, DataFrame], key: str = "code") -> dict[str, tuple[int, str | None]]:
    """Per table, in one job: its row count and one repeated code (None if none repeats)."""
    parts = None
    for name, table in tables.items():
        per_code = table.groupBy(F.col(key).alias("code")).agg(F.count(F.lit(1)).alias("n"))
        part = per_code.agg(
            F.lit(name).alias("lookup"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
            F.min(F.when(F.col("code").isNotNull() & (F.col("n") > 1), F.col("code").cast("string"))).alias("dup"),
        )
        parts = part if parts is None else parts.unionByName(part)
    return {r.lookup: (r.rows, r.dup) for r in parts.collect()} if parts is not None else {}


def sized_tables(
    tables: Mapping[str, DataFrame], max_rows: int = DEFAULT_MAX_BROADCAST_ROWS, key: str = "code"
) -> dict[str, DataFrame]:
    """Validate code tables and mark those within ``max_rows`` for broadcast, in one job.

    For jobs that join the same lookups many times (batch loops): pass the
    result with ``max_broadcast_rows=None`` to skip re-checking.
    """
    facts = lookup_facts({n: t.select(F.col(key).alias("code")) for n, t in tables.items()})
    repeated = sorted((name, code) for name, (_, code) in facts.items() if code is not None)
    if repeated:
        raise RepeatedCodeError(f"code {repeated[0][1]!r} repeats in code table {repeated[0][0]!r}")
    return {n: F.broadcast(t) if facts[n][0] <= max_rows else t for n, t in tables.items()}


class RepeatedCodeError(ValueError):
    """A join code occurs more than once in a code table."""


def assert_unique_codes(tables: Mapping[str, DataFrame], key: str = "code") -> None:
    """Fail, naming the table and code, when any code repeats in a table.

    One job checks every table: per table, codes are counted (combined
    map-side) and at most one repeated code per table reaches the driver.
    """
    found = None
    for name, table in tables.items():
        repeated = (
            table.where(F.col(key).isNotNull())
            .groupBy(F.col(key).cast("string").alias("code"))
            .count()
            .where(F.col("count") > 1)
            .agg(F.min("code").alias("code"))
            .where(F.col("code").isNotNull())
            .select(F.lit(name).alias("lookup"), "code")
        )
        found = repeated if found is None else found.unionByName(repeated)
    if found is None:
        return
    hits = found.collect()
    if hits:
        first = sorted(hits)[0]
        raise RepeatedCodeError(f"code {first.code!r} repeats in code table {first.lookup!r}")
