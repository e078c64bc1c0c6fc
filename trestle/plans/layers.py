"""Silver and gold layers of the bridge inventory, and current gold.

* silver: one typed row per submitted row (repeats and corrections stay).
* gold: silver enriched with five code tables and the additive risk score.
* current gold: gold of each bridge's latest submission.

The ``*_of`` functions transform DataFrames; the functions of
``(spark, source_dir)`` read the tables from a folder and are the entry points
used by the questions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.functions.scoring import additive_score, last_two_characters, local_cost
from trestle.functions.lenient import lenient_int
from trestle.operators.columns import clean_projection, cleaned_integer
from trestle.operators.lookup import DEFAULT_MAX_BROADCAST_ROWS, Lookup, assert_unique_codes, enrich
from trestle.operators.records import latest_records
from trestle.plans import spec
from trestle.sources.tables import read_table


# Raw columns that gold's derived columns are computed from.
GOLD_INPUTS = ("owner_code", "historic_code", "fracture_code", "material_code", "restriction_code",
               "inspection_date", "cost")


def silver_of(inventory: DataFrame, report: bool = True) -> DataFrame:
    """Clean and type raw submissions into silver rows (one per input row).

    Drops the noisy columns, casts the text measures leniently to zero-filled
    integers, and derives the two-digit inspection year and the local cost,
    all in one projection that stays inside whole-stage code generation.
    """
    cols = clean_projection(inventory, spec.SILVER_DROPPED, spec.INTEGER_MEASURES, fill=0, report=report)
    year = F.coalesce(lenient_int(last_two_characters("inspection_date")), F.lit(0)).alias("inspection_yy")
    cost = local_cost(cleaned_integer(inventory, "cost", 0), spec.COST_FACTOR).alias("cost_local")
    return inventory.select(*cols, year, cost)


def gold_lookups(code_tables: Mapping[str, DataFrame]) -> list[Lookup]:
    return [
        Lookup(name, code_tables[s.table], s.fact_key, "code", s.columns)
        for name, s in spec.GOLD_LOOKUPS.items()
    ]


def gold_of(
    silver: DataFrame, code_tables: Mapping[str, DataFrame], validate: bool = False, presized: bool = False
) -> DataFrame:
    """Enrich silver with the five code tables and add ``risk``.

    With ``validate`` a repeated code raises ``RepeatedCodeError`` instead of
    repeating silver rows.  ``presized`` code tables come from
    ``operators.lookup.sized_tables`` and are not checked again.
    """
    limit = None if presized else DEFAULT_MAX_BROADCAST_ROWS
    enriched = enrich(silver, gold_lookups(code_tables), max_broadcast_rows=limit, validate=validate)
    return enriched.withColumn("risk", additive_score(spec.RISK_TERMS))


def current_records_of(inventory: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each bridge's submission with the greatest ``submitted_at``.

    With ``columns``, only those columns (plus key and submission time) are
    carried through the aggregation, so the scan reads only them: Spark cannot
    prune fields packed inside the aggregated struct by itself.
    """
    if columns is not None:
        keep = [spec.KEY, spec.EVENT_TIME, *[c for c in columns if c not in (spec.KEY, spec.EVENT_TIME)]]
        inventory = inventory.select(*dict.fromkeys(keep))
    return latest_records(inventory, spec.KEY, spec.EVENT_TIME)


def read_code_tables(spark: SparkSession, source_dir: str, names=None) -> dict[str, DataFrame]:
    """The code tables by name (the five gold lookups unless ``names`` says otherwise)."""
    wanted = names or [s.table for s in spec.GOLD_LOOKUPS.values()]
    return {name: read_table(spark, source_dir, name) for name in wanted}


def validated_code_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The gold code tables, after checking (in one job) that no code repeats.

    Current gold holds one row per bridge; a repeated code would multiply
    bridges, so it fails with ``RepeatedCodeError`` instead.
    """
    tables = read_code_tables(spark, source_dir)
    assert_unique_codes(tables)
    return tables


def inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, spec.INVENTORY, spread=True)


def build_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver rows of the whole inventory."""
    return silver_of(inventory(spark, source_dir))


def build_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold rows of the whole inventory (every submission)."""
    return gold_of(build_silver(spark, source_dir), read_code_tables(spark, source_dir))


def latest_bridge_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current record of each bridge; arrival order and repeats do not matter."""
    return current_records_of(inventory(spark, source_dir))


def current_silver(spark: SparkSession, source_dir: str, columns: Sequence[str]) -> DataFrame:
    """Silver of each bridge's current record, for questions that need no code table.

    Of the raw columns only ``columns`` and those of silver's derived columns are read.
    """
    needed = ["inspection_date", "cost", *columns]
    return silver_of(current_records_of(inventory(spark, source_dir), needed), report=False)


def current_gold(spark: SparkSession, source_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Gold of each bridge's current record: one row per bridge.

    De-duplicating before cleaning means the lenient casts and lookups run
    once per bridge rather than once per submission.  ``columns`` names the
    raw columns a question needs beyond gold's own inputs; the others are
    then never read.
    """
    needed = None if columns is None else [*GOLD_INPUTS, *columns]
    current = current_records_of(inventory(spark, source_dir), needed)
    return gold_of(silver_of(current, report=columns is None), read_code_tables(spark, source_dir), validate=True)


def with_state_names(df: DataFrame, states: DataFrame) -> DataFrame:
    """Add ``state_name`` from the state code table (a plain left join)."""
    s = spec.STATE_LOOKUP
    return enrich(df, [Lookup("state", states, s.fact_key, "code", s.columns)])


def enrich_state_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every gold row with the name of its state, exactly as stored."""
    return with_state_names(build_gold(spark, source_dir), read_table(spark, source_dir, "state_codes"))


def state_names(states: DataFrame) -> DataFrame:
    """One name per state code (the smallest if a code were repeated)."""
    return states.groupBy(F.col("code").alias("state_code")).agg(F.min("name").alias("state_name"))


# --- Reference SQL (DuckDB dialect) stating what silver, gold and current gold hold.


def lenient_sql(x: str) -> str:
    """SQL for the lenient integer rule applied to text expression ``x``."""
    return (
        f"CASE WHEN regexp_matches({x}, '^\\s*[+-]?[0-9]+(\\.[0-9]*)?\\s*$') "
        f"THEN TRY_CAST(regexp_extract({x}, '^\\s*([+-]?[0-9]+)', 1) AS INTEGER) "
        f"WHEN regexp_matches({x}, '^\\s*[+-]?\\.[0-9]*\\s*$') THEN 0 END"
    )


def _silver_select(source: str) -> str:
    measures = set(spec.INTEGER_MEASURES)
    cols = []
    for c in (
        "bridge_id structure_number state_code owner_code historic_code fracture_code material_code "
        "restriction_code inspection_date inspection_months cost year_built maintenance_year lanes "
        "daily_traffic future_traffic traffic_year truck_traffic design_code spans operating_rating "
        "inventory_rating structural_eval superstructure substructure remarks submitted_at received_at"
    ).split():
        cols.append(f"coalesce({lenient_sql(c)}, 0) AS {c}" if c in measures else c)
    cols.append(f"coalesce({lenient_sql('right(CAST(inspection_date AS VARCHAR), 2)')}, 0) AS inspection_yy")
    cols.append(f"CAST(coalesce({lenient_sql('cost')}, 0) AS BIGINT) * {spec.COST_FACTOR} AS cost_local")
    return "SELECT " + ", ".join(cols) + f" FROM {source}"


def _gold_select(silver: str) -> str:
    return (
        "SELECT s.*, o.name AS owner_name, h.name AS historic_name, f.weight AS fracture_weight, "
        "m.name AS material_name, m.weight AS material_weight, r.weight AS restriction_weight, "
        "s.historic_code + r.weight + m.weight + f.weight AS risk "
        f"FROM ({silver}) s "
        "LEFT JOIN owner_codes o ON s.owner_code = o.code "
        "LEFT JOIN historic_codes h ON s.historic_code = h.code "
        "LEFT JOIN fracture_codes f ON s.fracture_code = f.code "
        "LEFT JOIN material_codes m ON s.material_code = m.code "
        "LEFT JOIN restriction_codes r ON s.restriction_code = r.code"
    )


CURRENT_RECORDS_SQL = (
    "SELECT * FROM bridge_inventory "
    "QUALIFY row_number() OVER (PARTITION BY bridge_id ORDER BY submitted_at DESC) = 1"
)
SILVER_SQL = _silver_select("bridge_inventory")
GOLD_SQL = _gold_select(SILVER_SQL)
CURRENT_SILVER_SQL = _silver_select(f"({CURRENT_RECORDS_SQL})")
CURRENT_GOLD_SQL = _gold_select(CURRENT_SILVER_SQL)
# Common table expressions for questions asked of gold or of current gold.
WITH_GOLD = f"WITH gold AS ({GOLD_SQL}) "
WITH_CURRENT = f"WITH cur AS ({CURRENT_GOLD_SQL}) "
ENRICH_STATE_NAMES_SQL = (
    WITH_GOLD + "SELECT gold.*, st.name AS state_name FROM gold LEFT JOIN state_codes st ON gold.state_code = st.code"
)
