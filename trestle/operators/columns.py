"""Column-level cleaning operators.

Each operator is one projection, so a chain of them collapses into a single
``Project`` over the scan and column pruning still reaches the reader.
Names are matched exactly (case-sensitive), whatever the session's case
setting, and names that are asked for but absent are reported, not fatal.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trestle.functions.lenient import lenient_int

log = logging.getLogger(__name__)

# Characters that table formats reject in column names; each becomes '_'.
UNSAFE_NAME_CHARACTERS = " ,;{}()\n\t="


def quoted(name: str) -> Column:
    """Column reference that survives dots and other special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def absent_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    present = set(df.columns)
    return [n for n in names if n not in present]


def report_absent(df: DataFrame, names: Iterable[str], purpose: str) -> list[str]:
    missing = absent_columns(df, names)
    for name in missing:
        log.warning("column %s does not exist; skipped for %s", name, purpose)
    return missing


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns that exist; report the others."""
    report_absent(df, names, "drop")
    unwanted = set(names)
    return df.select(*[quoted(c) for c in df.columns if c not in unwanted])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns all at once (no chained renames); absent names are ignored."""
    return df.toDF(*[mapping.get(c, c) for c in df.columns])


def sanitize_names(df: DataFrame, characters: str = UNSAFE_NAME_CHARACTERS) -> DataFrame:
    """Replace each unsafe character in column names by ``_``.

    Raises ``ValueError`` naming the columns when two names collide after
    sanitizing (compared without case, as Spark resolves names), instead of
    silently producing ambiguous columns.
    """
    table = str.maketrans({ch: "_" for ch in characters})
    new_names = [c.translate(table) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, new_names):
        key = new.casefold()
        if key in seen:
            raise ValueError(f"columns {seen[key]!r} and {old!r} collide as {new!r}")
        seen[key] = old
    return df.toDF(*new_names)


def cast_integers(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Cast the named columns to int leniently (see ``lenient_int``).

    Text goes through the lenient rule; numeric columns are cast with
    ``try_cast`` so that out-of-range values become NULL instead of failing.
    """
    report_absent(df, names, "integer cast")
    targets = set(names)
    types = dict(df.dtypes)

    def convert(c: str) -> Column:
        if types[c] == "string":
            return lenient_int(quoted(c)).alias(c)
        if types[c] == "int":
            return quoted(c)
        return quoted(c).try_cast("int").alias(c)

    return df.select(*[convert(c) if c in targets else quoted(c) for c in df.columns])


def cleaned_integer(df: DataFrame, name: str, fill: int | None = 0) -> Column:
    """Expression for column ``name`` cast leniently to int and, unless ``fill`` is None, NULL-filled."""
    t = dict(df.dtypes)[name]
    value = lenient_int(name) if t == "string" else quoted(name) if t == "int" else quoted(name).try_cast("int")
    return value if fill is None else F.coalesce(value, F.lit(fill))


def clean_projection(
    df: DataFrame,
    drop: Sequence[str] = (),
    integers: Sequence[str] = (),
    fill: int | None = 0,
    report: bool = True,
) -> list[Column]:
    """One projection doing ``drop_columns``, ``cast_integers`` and ``fill_nulls`` at once.

    A single ``select`` is analyzed once, however many columns it cleans.
    Absent names are reported unless ``report`` is off (for pruned inputs).
    """
    if report:
        report_absent(df, drop, "drop")
        report_absent(df, integers, "integer cast")
    unwanted, targets = set(drop), set(integers)
    types = dict(df.dtypes)

    def cleaned(c: str) -> Column:
        t = types[c]
        value = lenient_int(c) if t == "string" else quoted(c) if t == "int" else quoted(c).try_cast("int")
        return value if fill is None else F.coalesce(value, F.lit(fill))

    return [
        cleaned(c).alias(c) if c in targets else quoted(c)
        for c in df.columns
        if c not in unwanted
    ]


def fill_nulls(df: DataFrame, names: Sequence[str], value: int = 0) -> DataFrame:
    """Replace NULL by ``value`` in the named columns that exist."""
    targets = set(names)
    return df.select(
        *[F.coalesce(quoted(c), F.lit(value)).alias(c) if c in targets else quoted(c) for c in df.columns]
    )


def apply_dictionary(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Give coded columns readable names from a code -> label dictionary.

    Labels shared by several present codes get the code appended, so names stay
    unique; columns without a label pass through unchanged.  The original code
    is kept in the column metadata.
    """
    present = [c for c in df.columns if c in labels]
    counts: dict[str, int] = {}
    for c in present:
        counts[labels[c]] = counts.get(labels[c], 0) + 1

    def name_for(c: str) -> str:
        if c not in labels:
            return c
        label = labels[c]
        return f"{label} ({c})" if counts[label] > 1 else label

    return df.select(*[quoted(c).alias(name_for(c), metadata={"code": c}) for c in df.columns])


def conform_layout(
    df: DataFrame,
    layout: Sequence[str],
    keep: Sequence[str] = (),
    by_position: bool = False,
) -> DataFrame:
    """Arrange a table into an ordered record layout.

    By name: ``keep`` columns first, then every layout column in order; layout
    columns the table lacks become NULL text, and columns outside the layout
    are dropped.  By position: the table's columns are renamed to the layout
    (for header-less files).
    """
    if by_position:
        if len(df.columns) != len(layout):
            raise ValueError(f"{len(df.columns)} columns cannot take a layout of {len(layout)}")
        return df.toDF(*layout)
    present = set(df.columns)
    return df.select(
        *[quoted(c) for c in keep],
        *[quoted(c) if c in present else F.lit(None).cast(T.StringType()).alias(c) for c in layout],
    )
