"""Table profiling operators: summaries, correlations, category counts, rules.

Each profile is a single pass over the table (a wide aggregation, or per-task
numpy moments for correlations) followed by a reshape into one row per column
or per pair; no per-column jobs and no rows pulled to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trestle.operators.columns import quoted

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def _unpivot(row: DataFrame, structs: list[Column]) -> DataFrame:
    return row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def describe_columns(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample stddev, min, max per integer or text column.

    mean and stddev are NULL for text; min and max are text (decimal digits
    for integers, code-point order for text), NULL when no value is present.
    """
    types = dict(df.dtypes)
    cols = [c for c in (names or df.columns) if types[c] in INTEGER_TYPES or types[c] == "string"]
    aggs = []
    for i, c in enumerate(cols):
        numeric = types[c] != "string"
        v = quoted(c)
        aggs += [
            F.count(v).alias(f"c{i}"),
            (F.avg(v) if numeric else F.lit(None).cast("double")).alias(f"m{i}"),
            (F.stddev_samp(v) if numeric else F.lit(None).cast("double")).alias(f"s{i}"),
            F.min(v).cast("string").alias(f"lo{i}"),
            F.max(v).cast("string").alias(f"hi{i}"),
        ]
    row = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"c{i}").alias("count"),
            F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("stddev"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return _unpivot(row, structs)


PAIR_MOMENTS_SCHEMA = (
    "i int, j int, n long, mx double, my double, cxx double, cyy double, cxy double, "
    "xlo double, xhi double, ylo double, yhi double"
)


def _partial_moments(width: int):
    """Per-task reducer: centred moments of every column pair over its rows.

    Self-contained (helpers nested, imports inside) so that Python workers
    need nothing but numpy and pandas.
    """

    def run(batches):
        import numpy as np
        import pandas as pd

        keys = ("n", "mx", "my", "cxx", "cyy", "cxy", "xlo", "xhi", "ylo", "yhi")

        def merge(a, b):
            # Pairwise update of Chan et al., vectorized over pairs.
            n = a["n"] + b["n"]
            safe = np.where(n > 0, n, 1)
            dx = b["mx"] - a["mx"]
            dy = b["my"] - a["my"]
            w = a["n"] * b["n"] / safe
            return {
                "n": n,
                "mx": a["mx"] + dx * b["n"] / safe,
                "my": a["my"] + dy * b["n"] / safe,
                "cxx": a["cxx"] + b["cxx"] + dx * dx * w,
                "cyy": a["cyy"] + b["cyy"] + dy * dy * w,
                "cxy": a["cxy"] + b["cxy"] + dx * dy * w,
                "xlo": np.fmin(a["xlo"], b["xlo"]),
                "xhi": np.fmax(a["xhi"], b["xhi"]),
                "ylo": np.fmin(a["ylo"], b["ylo"]),
                "yhi": np.fmax(a["yhi"], b["yhi"]),
            }

        def moments(x, ii, jj):
            present = ~np.isnan(x)
            out = {key: np.zeros(len(ii)) for key in keys}
            for j in np.unique(jj):
                at = np.flatnonzero(jj == j)
                xs = x[:, ii[at]]
                y = x[:, [j]]
                both = present[:, ii[at]] & present[:, [j]]
                n = both.sum(axis=0)
                safe = np.where(n > 0, n, 1)
                mx = np.where(both, xs, 0.0).sum(axis=0) / safe
                my = np.where(both, y, 0.0).sum(axis=0) / safe
                xc = np.where(both, xs - mx, 0.0)
                yc = np.where(both, y - my, 0.0)
                out["n"][at] = n
                out["mx"][at] = mx
                out["my"][at] = my
                out["cxx"][at] = (xc * xc).sum(axis=0)
                out["cyy"][at] = (yc * yc).sum(axis=0)
                out["cxy"][at] = (xc * yc).sum(axis=0)
                out["xlo"][at] = np.where(both, xs, np.inf).min(axis=0, initial=np.inf)
                out["xhi"][at] = np.where(both, xs, -np.inf).max(axis=0, initial=-np.inf)
                out["ylo"][at] = np.where(both, y, np.inf).min(axis=0, initial=np.inf)
                out["yhi"][at] = np.where(both, y, -np.inf).max(axis=0, initial=-np.inf)
            return out

        ii, jj = np.triu_indices(width)
        acc = None
        for pdf in batches:
            m = moments(pdf.to_numpy(dtype="float64", na_value=np.nan), ii, jj)
            acc = m if acc is None else merge(acc, m)
        if acc is not None:
            frame = pd.DataFrame({"i": ii.astype("int32"), "j": jj.astype("int32"), **acc})
            yield frame.astype({"n": "int64"})

    return run


def correlation_matrix(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair, over rows where both are present.

    Each task reduces its rows to centred moments per column pair with numpy
    (one small row per pair, merged across Arrow batches with the pairwise
    update of Chan et al.), so the shuffle carries pairs x tasks rows,
    whatever the table size.  Spark then combines the partitions exactly the
    same way: pooled means first, then within-partition moments plus the
    spread of the partition means around them.  Centring keeps large
    magnitudes (years, costs) from cancelling.  A pair is NULL when fewer than
    two rows qualify or either column holds one value over them (an exact
    min/max test); results are clamped to [-1, 1] and the diagonal is 1.
    """
    width = len(names)
    values = df.select(*[quoted(c).cast("double").alias(f"c{k}") for k, c in enumerate(names)])
    parts = values.mapInPandas(_partial_moments(width), PAIR_MOMENTS_SCHEMA).where(F.col("n") > 0)
    pair = Window.partitionBy("i", "j")
    total_n = F.sum("n").over(pair)
    pooled = parts.select(
        "*",
        total_n.alias("tn"),
        (F.sum(F.col("n") * F.col("mx")).over(pair) / total_n).alias("tmx"),
        (F.sum(F.col("n") * F.col("my")).over(pair) / total_n).alias("tmy"),
    )
    dx, dy = F.col("mx") - F.col("tmx"), F.col("my") - F.col("tmy")
    stats = pooled.groupBy("i", "j").agg(
        F.first("tn").alias("n"),
        F.sum(F.col("cxx") + F.col("n") * dx * dx).alias("sxx"),
        F.sum(F.col("cyy") + F.col("n") * dy * dy).alias("syy"),
        F.sum(F.col("cxy") + F.col("n") * dx * dy).alias("sxy"),
        F.min("xlo").alias("xlo"),
        F.max("xhi").alias("xhi"),
        F.min("ylo").alias("ylo"),
        F.max("yhi").alias("yhi"),
    )
    # Every pair is listed, even one with no rows in any partition.
    grid = values.sparkSession.range(width).select(F.col("id").cast("int").alias("i"))
    all_pairs = grid.select("i", F.explode(F.sequence(F.col("i"), F.lit(width - 1))).alias("j"))
    full = all_pairs.join(F.broadcast(stats), ["i", "j"], "left")
    defined = (F.col("n") >= 2) & (F.col("xlo") < F.col("xhi")) & (F.col("ylo") < F.col("yhi"))
    raw = F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw))
    corr = F.when(defined, F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(clamped))
    tri = full.select("i", "j", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), corr.alias("corr"))
    mirrored = tri.where(F.col("i") != F.col("j")).select(F.col("j").alias("i"), F.col("i").alias("j"), "n", "corr")
    both = tri.unionByName(mirrored)
    label = F.array(*[F.lit(c) for c in names])
    return both.select(
        F.element_at(label, F.col("i") + 1).alias("col_x"),
        F.element_at(label, F.col("j") + 1).alias("col_y"),
        "n",
        "corr",
    )


def category_counts(df: DataFrame, name: str, dropna: bool = True) -> DataFrame:
    """Rows per value of ``name``; NULL values are left out when ``dropna``."""
    src = df.where(quoted(name).isNotNull()) if dropna else df
    return src.groupBy(quoted(name)).agg(F.count(F.lit(1)).alias("rows"))


def count_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Rows breaking each named rule (a boolean column), one row per rule."""
    names = list(rules)
    row = df.agg(*[F.count_if(F.coalesce(rules[n], F.lit(False))).alias(f"r{i}") for i, n in enumerate(names)])
    structs = [F.struct(F.lit(n).alias("rule"), F.col(f"r{i}").alias("violations")) for i, n in enumerate(names)]
    return _unpivot(row, structs)
