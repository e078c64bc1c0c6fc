"""Record history of keyed submissions: copies, current records, successions.

Inventories receive several submissions per asset: exact repeats, later
corrections, and late arrivals that follow newer rows.  These operators keep
the semantics independent of arrival order.

Scale notes:

* ``distinct_records`` and ``latest_records`` are aggregations with map-side
  partial aggregation, so repeated copies and hot keys collapse inside each
  map task before the shuffle; no key ever sends all its rows to one task.
* ``successive_pairs`` needs each key's records in order and passes over copies
  there, so rows are shuffled once.  It measures the largest key first: ordinary
  keys use a window partitioned by key; when a key could exceed a row budget, a
  range-partitioned, numbered layout splits it over many tasks instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trestle.operators.columns import quoted


def distinct_records(df: DataFrame) -> DataFrame:
    """Collapse rows equal in every column (NULL equals NULL) to one."""
    return df.distinct()


def latest_records(df: DataFrame, key: str | Sequence[str], order: str) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    Implemented as ``max(struct(order, *others))`` per key: a single
    aggregation whose partial step runs before the shuffle.  Ties on ``order``
    are broken by the remaining columns, so the result is deterministic.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys and c != order]
    packed = F.struct(quoted(order).alias(order), *[quoted(c).alias(c) for c in others])
    best = df.groupBy(*[quoted(k) for k in keys]).agg(F.max(packed).alias("__best"))
    return best.select(*[quoted(k) for k in keys], "__best.*").select(*[quoted(c) for c in df.columns])


def earliest_records(df: DataFrame, key: str | Sequence[str], order: str) -> DataFrame:
    """One row per key: the row with the smallest ``order`` value."""
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys and c != order]
    packed = F.struct(quoted(order).alias(order), *[quoted(c).alias(c) for c in others])
    best = df.groupBy(*[quoted(k) for k in keys]).agg(F.min(packed).alias("__best"))
    return best.select(*[quoted(k) for k in keys], "__best.*").select(*[quoted(c) for c in df.columns])


# A key with more rows than this is split across tasks by ``successive_pairs``.
DEFAULT_MAX_KEY_ROWS = 2_000_000


def successive_pairs(
    df: DataFrame,
    key: str,
    order: str,
    columns: Sequence[str],
    max_key_rows: int = DEFAULT_MAX_KEY_ROWS,
    sizing: DataFrame | None = None,
) -> DataFrame:
    """Pair every record with its predecessor of the same key.

    Returns ``key``, then ``order`` and each of ``columns``, then their
    ``prev_`` counterparts.  The first record of a key has no row.  Rows that
    share key and order must be copies; they count as one record.

    The largest key is measured first, on ``sizing`` (a cheaper frame whose
    key counts bound those of ``df``, such as the rows before de-duplication;
    only the key column is read).  Keys within ``max_key_rows`` use a window
    partitioned by key; otherwise ``ranged_pairs`` splits hot keys over tasks.
    """
    cols = [order, *[c for c in columns if c != order]]
    counts = (sizing if sizing is not None else df).groupBy(quoted(key)).agg(F.count(F.lit(1)).alias("n"))
    largest = counts.agg(F.max("n")).first()[0] or 0
    if largest <= max_key_rows:
        return window_pairs(df, key, cols)
    from trestle.session import layout_partitions

    return ranged_pairs(df, key, cols, layout_partitions(df.sparkSession, sizing if sizing is not None else df))


def window_pairs(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """``successive_pairs`` by a window partitioned by key (each key in one task)."""
    w = Window.partitionBy(quoted(key)).orderBy(quoted(cols[0]))
    lagged = df.select(
        quoted(key),
        *[quoted(c) for c in cols],
        *[F.lag(quoted(c)).over(w).alias(f"prev_{c}") for c in cols],
    )
    return lagged.where(F.col(f"prev_{cols[0]}") < quoted(cols[0]))


def ranged_pairs(df: DataFrame, key: str, cols: Sequence[str], partitions: int | None = None) -> DataFrame:
    """``successive_pairs`` for skewed keys: a global order split over tasks.

    Rows are range-partitioned on (key, order) - the sampled bounds cut
    through a hot key - sorted within partitions and numbered, then
    checkpointed so every later step sees the same numbering.  A row's
    predecessor is the row numbered one less, or, for the first row of a
    partition, the last row of the previous non-empty partition (a table as
    small as the partition count).  Pairs come from an equi-join on those
    unique numbers, which no key can skew.
    """
    from trestle.session import reliable_checkpoint

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = cols[0]
    ranged = (
        df.select(quoted(key), *[quoted(c) for c in cols])
        .repartitionByRange(n, quoted(key), quoted(order))
        .sortWithinPartitions(quoted(key), quoted(order))
        .withColumn("__rid", F.monotonically_increasing_id())
        .withColumn("__part", F.spark_partition_id())
    )
    ranged = reliable_checkpoint(ranged)
    edges = ranged.groupBy("__part").agg(F.min("__rid").alias("__lo"), F.max("__rid").alias("__hi"))
    edges = edges.select(
        "__part", "__lo", F.lag("__hi").over(Window.partitionBy(F.lit(0)).orderBy("__part")).alias("__before")
    )
    current = ranged.join(F.broadcast(edges), "__part").withColumn(
        "__prev", F.when(F.col("__rid") == F.col("__lo"), F.col("__before")).otherwise(F.col("__rid") - 1)
    )
    previous = ranged.select(
        F.col("__rid").alias("__prev"),
        quoted(key).alias("__prev_key"),
        *[quoted(c).alias(f"prev_{c}") for c in cols],
    )
    same_key = F.col("__prev_key") == quoted(key)
    pairs = current.join(previous, "__prev").where(same_key & (F.col(f"prev_{order}") < quoted(order)))
    return pairs.select(quoted(key), *[quoted(c) for c in cols], *[F.col(f"prev_{c}") for c in cols])


def changed_columns(columns: Sequence[str]) -> Column:
    """Array of the names whose ``prev_<c>`` and ``<c>`` differ (NULL-safe)."""
    flags = [F.when(~F.col(f"prev_{c}").eqNullSafe(F.col(c)), F.lit(c)) for c in columns]
    if not flags:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*flags))


def _segmented_exclusive_min(key: str, value: str, out: str):
    """Per task: running minimum of ``value`` over the earlier rows of the same key.

    Rows arrive sorted by key then by the scan order; a key may continue from
    one Arrow batch to the next, so its running minimum is carried along.
    Self-contained for Python workers (pandas only).
    """

    def run(batches):
        import pandas as pd

        last_key, last_min = None, None
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(**{out: pd.Series(dtype=pdf[value].dtype)})
                continue
            k, v = pdf[key], pdf[value]
            running = v.groupby(k, sort=False).cummin()
            before = running.groupby(k, sort=False).shift(1)
            if last_key is not None:
                same = k == last_key
                carried = before[same].fillna(last_min)
                before[same] = carried.where(carried < last_min, last_min)
            tail_key, tail_min = k.iloc[-1], running.iloc[-1]
            if tail_key == last_key and last_min < tail_min:
                tail_min = last_min
            last_key, last_min = tail_key, tail_min
            yield pdf.assign(**{out: before})

    return run


def newer_minimum(
    df: DataFrame,
    key: str,
    order: str,
    value: str,
    out: str = "newer_min",
    max_key_rows: int = DEFAULT_MAX_KEY_ROWS,
    sizing: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: the smallest ``value`` among rows of the same key with a greater ``order``.

    Expects one row per (key, order).  Ordinary keys use a window partitioned
    by key.  When a key could exceed ``max_key_rows`` the rows are
    range-partitioned on (key, order descending) and checkpointed; each task
    scans its sorted rows (vectorized, carried across batches) and a carry
    table - the minimum per (key, partition), folded over earlier partitions
    of the same key, at most one row per key and partition - completes keys
    that span partitions.
    """
    from pyspark.sql import types as T

    from trestle.session import reliable_checkpoint

    counts = (sizing if sizing is not None else df).groupBy(quoted(key)).agg(F.count(F.lit(1)).alias("n"))
    largest = counts.agg(F.max("n")).first()[0] or 0
    if largest <= max_key_rows:
        newer = Window.partitionBy(quoted(key)).orderBy(quoted(order).desc()).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(out, F.min(quoted(value)).over(newer))

    from trestle.session import layout_partitions

    n = layout_partitions(df.sparkSession, sizing if sizing is not None else df)
    ranged = (
        df.repartitionByRange(n, quoted(key), quoted(order).desc())
        .sortWithinPartitions(quoted(key), quoted(order).desc())
        .withColumn("__part", F.spark_partition_id())
    )
    ranged = reliable_checkpoint(ranged)
    value_type = dict((f.name, f.dataType) for f in ranged.schema.fields)[value]
    schema = T.StructType(ranged.schema.fields + [T.StructField("__local", value_type)])
    local = ranged.mapInPandas(_segmented_exclusive_min(key, value, "__local"), schema)
    per_part = ranged.groupBy(quoted(key), "__part").agg(F.min(quoted(value)).alias("__m"))
    earlier = Window.partitionBy(quoted(key)).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_part.select(quoted(key), "__part", F.min("__m").over(earlier).alias("__carry"))
    joined = local.join(carry, [key, "__part"])
    merged = F.least(F.col("__local"), F.col("__carry"))
    return joined.withColumn(out, merged).drop("__part", "__local", "__carry")
