"""Data-quality checks: rule counts, raw column profiles, lookup misses, quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trestle.functions.lenient import is_blank, is_unparsable, lenient_int
from trestle.operators.columns import quoted
from trestle.operators.lookup import RepeatedCodeError, broadcast_if_small, code_report
from trestle.operators.profile import count_rules
from trestle.plans import spec
from trestle.plans.layers import SILVER_SQL, WITH_GOLD, gold_of, lenient_sql, inventory, read_code_tables, silver_of
from trestle.session import new_shared_folder
from trestle.sources.layers import read_layer, write_layer
from trestle.sources.tables import read_table


def quality_report_of(inv: DataFrame, code_tables: dict[str, DataFrame]) -> DataFrame:
    any_unparsable = F.lit(False)
    for c in spec.INTEGER_MEASURES:
        any_unparsable = any_unparsable | F.coalesce(is_unparsable(c), F.lit(False))
    # Raw values are judged once a submission, whatever its codes join.
    raw = {"unparsable_integer": any_unparsable, "blank_or_null_cost": F.col("cost").isNull() | is_blank("cost")}
    joined = {
        "negative_cost": F.col("cost_local") < 0,
        "owner_miss": F.col("owner_name").isNull(),
        "historic_miss": F.col("historic_name").isNull(),
        "fracture_miss": F.col("fracture_weight").isNull(),
        "material_miss": F.col("material_name").isNull(),
        "restriction_miss": F.col("restriction_weight").isNull(),
        "null_risk": F.col("risk").isNull(),
    }
    per_rule = count_rules(inv, raw).unionByName(count_rules(gold_of(silver_of(inv), code_tables), joined))
    # Copies beyond the first of each distinct row; a hash stands for the
    # columns beside the key, so only narrow rows are shuffled.
    repeated = (
        inv.groupBy(spec.KEY, spec.EVENT_TIME, F.xxhash64(*[quoted(c) for c in inv.columns]))
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("violations"))
        .select(F.lit("repeated_row").alias("rule"), "violations")
    )
    return per_rule.unionByName(repeated)


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows breaking each named data-quality rule over raw values and gold."""
    return quality_report_of(inventory(spark, source_dir), read_code_tables(spark, source_dir))


def column_profile_of(df: DataFrame, lenient_columns: tuple[str, ...] = spec.INTEGER_MEASURES) -> DataFrame:
    """Per column: rows, NULLs, blank texts, distinct values, non-lenient values.

    Every (column, value) pair is counted once per map task before the shuffle
    (partial aggregation), so the shuffle carries distinct values, not rows.
    """
    cols = df.columns
    types = dict(df.dtypes)
    text_idx = [i for i, c in enumerate(cols) if types[c] == "string"]
    measure_idx = [i for i, c in enumerate(cols) if c in lenient_columns]
    pairs = F.explode(
        F.array(*[F.struct(F.lit(i).alias("idx"), quoted(c).cast("string").alias("v")) for i, c in enumerate(cols)])
    )
    per_value = df.select(pairs.alias("p")).select("p.*").groupBy("idx", "v").agg(F.count(F.lit(1)).alias("n"))
    v, n, idx = F.col("v"), F.col("n"), F.col("idx")
    profile = per_value.groupBy("idx").agg(
        F.sum(n).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(v.isNull(), n)), F.lit(0)).cast("long").alias("nulls"),
        F.coalesce(F.sum(F.when(is_blank(v), n)), F.lit(0)).cast("long").alias("blanks"),
        F.count(v).alias("distinct_values"),
        F.coalesce(F.sum(F.when(is_unparsable(v), n)), F.lit(0)).cast("long").alias("unparsable"),
    )
    names = F.element_at(F.array(*[F.lit(c) for c in cols]), idx + 1)
    return profile.select(
        names.alias("column"),
        "rows",
        "nulls",
        F.when(idx.isin(text_idx), F.col("blanks")).alias("blanks"),
        "distinct_values",
        F.when(idx.isin(measure_idx), F.col("unparsable")).alias("unparsable"),
    )


def column_profile_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of every raw inventory column."""
    return column_profile_of(inventory(spark, source_dir))


def _as_text(c: Column, dtype: str) -> Column:
    return c if dtype == "string" else c.cast("string")


MISS_JOINS = {
    "owner": ("owner_code", "owner_codes"),
    "historic": ("historic_code", "historic_codes"),
    "fracture": ("fracture_code", "fracture_codes"),
    "material": ("material_code", "material_codes"),
    "restriction": ("restriction_code", "restriction_codes"),
    "state": ("state_code", "state_codes"),
}


def lookup_miss_report_of(silver: DataFrame, code_tables: dict[str, DataFrame]) -> DataFrame:
    types = dict(silver.dtypes)
    facts = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("lookup"), _as_text(F.col(col), types[col]).alias("code"))
                for name, (col, _) in MISS_JOINS.items()
            ]
        )
    )
    per_code = silver.select(facts.alias("f")).select("f.*").groupBy("lookup", "code").agg(
        F.count(F.lit(1)).alias("rows")
    )
    known = None
    for name, (_, table) in MISS_JOINS.items():
        t = code_tables[table]
        part = t.select(F.lit(name).alias("lookup"), _as_text(F.col("code"), dict(t.dtypes)["code"]).alias("code"))
        known = part if known is None else known.unionByName(part)
    # NULL codes never match, so they stay in the anti join, as intended.
    return per_code.join(broadcast_if_small(known.distinct()), ["lookup", "code"], "left_anti")


def lookup_miss_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per code table, the fact code values without a match and their row counts."""
    tables = read_code_tables(spark, source_dir, spec.CODE_TABLES)
    return lookup_miss_report_of(silver_of(inventory(spark, source_dir)), tables)


def _lookup_miss_sql() -> str:
    fact_types = {"fracture_code": "text", "restriction_code": "text"}
    facts = " UNION ALL ".join(
        f"SELECT '{name}' AS lookup, "
        + (col if col in fact_types else f"CAST({col} AS VARCHAR)")
        + f" AS code FROM s"
        for name, (col, _) in MISS_JOINS.items()
    )
    known = " UNION ALL ".join(
        f"SELECT '{name}' AS lookup, CAST(code AS VARCHAR) AS code FROM {table}"
        for name, (_, table) in MISS_JOINS.items()
    )
    return (
        f"WITH s AS ({SILVER_SQL}), f AS ({facts}), k AS ({known}) "
        "SELECT lookup, code, count(*) AS rows FROM f WHERE NOT EXISTS "
        "(SELECT 1 FROM k WHERE k.lookup = f.lookup AND k.code = f.code) GROUP BY lookup, code"
    )


LOOKUP_MISS_REPORT_SQL = _lookup_miss_sql()


def _membership(df: DataFrame, fact: Column, codes: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``fact`` equals some code (NULL never does)."""
    known = codes.select(F.col("code").alias(f"__{flag}_code")).distinct().withColumn(flag, F.lit(True))
    joined = df.join(broadcast_if_small(known), fact == F.col(f"__{flag}_code"), "left").drop(f"__{flag}_code")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


# Quarantine rules, in name order (the order reasons are listed in).
QUARANTINE_RULES = ("bad_cost", "no_inspection_date", "unknown_fracture", "unknown_material", "unknown_restriction")


def with_reasons(inv: DataFrame, code_tables: dict[str, DataFrame]) -> DataFrame:
    """Add ``reasons``: the sorted names of the quarantine rules a row breaks."""
    df = _membership(inv, lenient_int("material_code"), code_tables["material_codes"], "__has_material")
    df = _membership(df, F.col("fracture_code"), code_tables["fracture_codes"], "__has_fracture")
    df = _membership(df, F.col("restriction_code"), code_tables["restriction_codes"], "__has_restriction")
    broken = {
        "bad_cost": lenient_int("cost").isNull(),
        "no_inspection_date": F.col("inspection_date").isNull() | (F.col("inspection_date") == 0),
        "unknown_fracture": ~F.col("__has_fracture"),
        "unknown_material": ~F.col("__has_material"),
        "unknown_restriction": ~F.col("__has_restriction"),
    }
    reasons = F.array_compact(F.array(*[F.when(broken[r], F.lit(r)) for r in QUARANTINE_RULES]))
    return df.withColumn("reasons", reasons).drop("__has_material", "__has_fracture", "__has_restriction")


def split_invalid_rows(inv: DataFrame, code_tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """(valid rows with the input's columns, quarantined rows with reasons)."""
    marked = with_reasons(inv, code_tables)
    valid = marked.where(F.size("reasons") == 0).drop("reasons")
    quarantined = marked.where(F.size("reasons") > 0)
    return valid, quarantined


def quarantine_invalid_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inventory rows breaking at least one validity rule, with the rules they break."""
    _, quarantined = split_invalid_rows(inventory(spark, source_dir), read_code_tables(spark, source_dir))
    return quarantined.select(spec.KEY, spec.EVENT_TIME, "reasons")


def store_quarantine_split(spark: SparkSession, source_dir: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Write valid rows to ``root/valid`` and quarantined rows to ``root/quarantine``.

    The split is computed once into the quarantine-marked table, then each
    side is written; returns both as read back from storage.
    """
    marked = with_reasons(inventory(spark, source_dir), read_code_tables(spark, source_dir))
    write_layer(marked, f"{root}/marked")
    stored = read_layer(spark, f"{root}/marked")
    write_layer(stored.where(F.size("reasons") == 0).drop("reasons"), f"{root}/valid")
    write_layer(stored.where(F.size("reasons") > 0), f"{root}/quarantine")
    return read_layer(spark, f"{root}/valid"), read_layer(spark, f"{root}/quarantine")


def store_valid_silver(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write silver from the valid rows and the quarantine of invalid ones; returns the quarantine as stored."""
    root = (root or new_shared_folder(spark, "validated")).rstrip("/")
    valid, quarantined = store_quarantine_split(spark, source_dir, root)
    write_layer(silver_of(valid), f"{root}/silver")
    return quarantined.select(spec.KEY, spec.EVENT_TIME, "reasons")


CODE_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("lookup", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("distinct_codes", T.LongType()),
        T.StructField("repeated_codes", T.LongType()),
        T.StructField("null_codes", T.LongType()),
    ]
)


def load_code_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct, repeated and NULL codes per code table; fails on a repeated code."""
    tables = {name: read_table(spark, source_dir, name) for name in spec.CODE_TABLES}
    rows = code_report(tables).collect()
    repeated = [r.lookup for r in rows if r.repeated_codes]
    if repeated:
        raise RepeatedCodeError(f"codes repeat in code tables: {', '.join(repeated)}")
    return spark.createDataFrame(rows, CODE_REPORT_SCHEMA)


LOAD_CODE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS lookup, count(*) AS rows, count(DISTINCT code) AS distinct_codes, "
    f"(SELECT count(*) FROM (SELECT code FROM {t} WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1)) "
    f"AS repeated_codes, count(*) FILTER (WHERE code IS NULL) AS null_codes FROM {t}"
    for t in spec.CODE_TABLES
)


def _quality_sql() -> str:
    unparsable = " OR ".join(f"({c} IS NOT NULL AND ({lenient_sql(c)}) IS NULL)" for c in spec.INTEGER_MEASURES)
    raw = (
        f"SELECT 'unparsable_integer' AS rule, count(*) FILTER (WHERE {unparsable}) AS violations "
        "FROM bridge_inventory "
        "UNION ALL SELECT 'blank_or_null_cost', count(*) FILTER (WHERE cost IS NULL OR trim(cost) = '') "
        "FROM bridge_inventory UNION ALL SELECT 'repeated_row', "
        "(SELECT count(*) FROM bridge_inventory) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bridge_inventory))"
    )
    misses = [
        ("negative_cost", "cost_local < 0"),
        ("owner_miss", "owner_name IS NULL"),
        ("historic_miss", "historic_name IS NULL"),
        ("fracture_miss", "fracture_weight IS NULL"),
        ("material_miss", "material_name IS NULL"),
        ("restriction_miss", "restriction_weight IS NULL"),
        ("null_risk", "risk IS NULL"),
    ]
    gold = " UNION ALL ".join(f"SELECT '{r}', count(*) FILTER (WHERE {cond}) FROM gold" for r, cond in misses)
    return WITH_GOLD + f"{raw} UNION ALL {gold}"


QUALITY_REPORT_SQL = _quality_sql()
