"""Lenient parsing of integer codes and measures that arrive as text.

Agencies export numbers as free text: ``'24'``, ``' 12 '``, ``'32.7'``,
``'N'``, ``''``, ``'1,5'``.  The pipeline treats a value as a *lenient
integer* when, after surrounding white space, it is an optional sign and
digits, optionally followed by ``'.'`` and more digits.  Its value is the
integer part, truncated toward zero.  A bare fraction (``'.5'``, ``'-.'``)
counts as 0.  Anything else, and anything outside the 32-bit range, is NULL.

Everything here is a native Spark expression, so it runs inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sign and digits, then an optional fraction, with white space around.
LENIENT_INT_PATTERN = r"^\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*$"
# A bare fraction: optional sign, '.', optional digits.
BARE_FRACTION_PATTERN = r"^\s*[+-]?\.[0-9]*\s*$"

# A condition rating is known when it is a single digit once trimmed.
RATING_PATTERN = r"^\s*([0-9])\s*$"


# The same rules as SQL text for named columns: one expression parsed in the
# JVM instead of many client calls.  Literal white-space characters and "[.]"
# keep backslashes out of the SQL string, so the text means the same whatever
# the session's string-literal escaping setting.
_WS = "[ \t\n\x0b\f\r]*"
_SQL_INT = f"^{_WS}([+-]?[0-9]+)(?:[.][0-9]*)?{_WS}$"
_SQL_FRACTION = f"^{_WS}[+-]?[.][0-9]*{_WS}$"
_SQL_RATING = f"^{_WS}([0-9]){_WS}$"


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def lenient_int_sql(text_sql: str) -> str:
    """SQL expression text of ``lenient_int`` over the text expression ``text_sql``."""
    whole = f"regexp_extract({text_sql}, '{_SQL_INT}', 1)"
    return (
        f"CASE WHEN {whole} != '' THEN try_cast({whole} AS INT) "
        f"WHEN {text_sql} RLIKE '{_SQL_FRACTION}' THEN 0 ELSE CAST(NULL AS INT) END"
    )


def _as_text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def lenient_int(c: Column | str) -> Column:
    """Integer value of a text column under the lenient rule, else NULL.

    The common case (digits with an optional fraction) costs one regular
    expression; the bare-fraction test runs only for values that fail it.
    """
    if isinstance(c, str):
        return F.expr(lenient_int_sql(f"CAST({_ident(c)} AS STRING)"))
    text = _as_text(c)
    whole = F.regexp_extract(text, LENIENT_INT_PATTERN, 1)
    return (
        F.when(whole != "", whole.try_cast("int"))
        .when(text.rlike(BARE_FRACTION_PATTERN), F.lit(0))
        .otherwise(F.lit(None).cast("int"))
    )


def is_unparsable(c: Column | str) -> Column:
    """True where a value is present but is not a lenient integer."""
    if isinstance(c, str):
        return F.expr(f"{_ident(c)} IS NOT NULL AND ({lenient_int_sql(f'CAST({_ident(c)} AS STRING)')}) IS NULL")
    col = c
    return col.isNotNull() & lenient_int(col).isNull()


def rating(c: Column | str) -> Column:
    """Condition rating 0-9 when the trimmed text is one digit, else NULL."""
    if isinstance(c, str):
        digit = f"regexp_extract(CAST({_ident(c)} AS STRING), '{_SQL_RATING}', 1)"
        return F.expr(f"CASE WHEN {digit} != '' THEN CAST({digit} AS INT) END")
    text = _as_text(c)
    digit = F.regexp_extract(text, RATING_PATTERN, 1)
    return F.when(digit != "", digit.cast("int"))


def is_blank(c: Column | str) -> Column:
    """True for text that is empty or white space only (NULL stays NULL)."""
    return F.regexp_like(_as_text(c), F.lit(r"^\s*$"))


# Degrees written as a plain decimal number.
DEGREES = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def degrees(column: str, limit: int) -> Column:
    """Degrees within ``limit`` either way when the trimmed text is a plain decimal number, else NULL."""
    text = F.regexp_replace(column, r"^\s+|\s+$", "")
    value = F.when(text.rlike(DEGREES), text.cast("double"))
    return F.when(F.abs(value) <= limit, value)
