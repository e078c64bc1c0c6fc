"""Operators on small rows built here, odd values included.

All rows below are made up for the tests; none is real inventory data.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from trestle.functions.scoring import last_two_characters
from trestle.operators.columns import (
    apply_dictionary,
    conform_layout,
    drop_columns,
    rename_columns,
    sanitize_names,
)
from trestle.operators.lookup import Lookup, RepeatedCodeError, enrich
from trestle.operators.profile import category_counts, correlation_matrix
from trestle.operators.records import distinct_records, latest_records
from trestle.plans.layers import gold_of, silver_of
from trestle.sources.files import read_csv, read_lookups

GOLDEN_INPUT = "bridge_id long, inspection_date int, cost string, owner_code int, historic_code string, " \
    "fracture_code string, material_code string, restriction_code string"
# bridge_id, inspection_date, cost, owner, historic, fracture, material, restriction
GOLDEN_ROWS = [
    (1, 715, "100", 1, "5", "N", "1", "A"),
    (2, 1200, "32.7", 2, "1", "Y12", "3", "K"),
    (3, None, None, 9, "2", "Y24", "5", "P"),
    (4, 105, "-1", 3, None, "N", "2", "A"),
    (5, 698, "390451", 4, "3", "N", "N", "P"),
    (6, 316, "390452", 5, "4", "N", "7", "A"),
    (7, 1114, "999999", 1, "5", None, "4", "A"),
    (8, 913, "1,5", 1, "9", "N", "6", "A"),
    (9, 913, " 12 ", 1, "5", "N", "1", "a"),
]
# inspection_yy, cost_local, owner_name, material_name, risk
GOLDEN_OUTPUT = {
    1: (15, 550000, "state", "concrete", 8),
    2: (0, 176000, "county", "steel", 15),
    3: (0, 0, None, "timber", 13),
    4: (5, -5500, "town", "concrete", 2),
    5: (98, 2147480500, "city", "other", 7),
    6: (16, 2147486000, "private", None, None),
    7: (14, 5499994500, "state", "steel", None),
    8: (13, 0, "state", "masonry", 11),
    9: (13, 66000, "state", "concrete", None),
}


@pytest.fixture()
def code_tables(spark):
    return {
        "owner_codes": spark.createDataFrame(
            [(1, "state"), (2, "county"), (3, "town"), (4, "city"), (5, "private")], "code int, name string"
        ),
        "historic_codes": spark.createDataFrame(
            [(1, "listed"), (2, "eligible"), (3, "possible"), (4, "undetermined"), (5, "ineligible")],
            "code int, name string",
        ),
        "fracture_codes": spark.createDataFrame([("N", 0), ("Y24", 3), ("Y12", 5)], "code string, weight int"),
        "material_codes": spark.createDataFrame(
            [(0, "other", 1), (1, "concrete", 3), (2, "concrete", 2), (3, "steel", 4), (4, "steel", 3),
             (5, "timber", 5), (6, "masonry", 2)],
            "code int, name string, weight int",
        ),
        "restriction_codes": spark.createDataFrame([("A", 0), ("P", 3), ("K", 5)], "code string, weight int"),
    }


def test_golden_rows_through_silver_and_gold(spark, code_tables):
    facts = spark.createDataFrame(GOLDEN_ROWS, GOLDEN_INPUT)
    gold = gold_of(silver_of(facts), code_tables)
    got = {
        r.bridge_id: (r.inspection_yy, r.cost_local, r.owner_name, r.material_name, r.risk)
        for r in gold.collect()
    }
    assert got == GOLDEN_OUTPUT
    assert dict(gold.dtypes)["cost_local"] == "bigint"


def test_gold_plan_broadcasts_every_lookup_without_python(spark, code_tables):
    facts = spark.createDataFrame(GOLDEN_ROWS, GOLDEN_INPUT)
    plan = gold_of(silver_of(facts), code_tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 5
    assert "SortMergeJoin" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_duplicate_lookup_key_doubles_rows_or_fails_when_validated(spark):
    facts = spark.createDataFrame([(1, "A"), (2, "B")], "id int, code string")
    twice = spark.createDataFrame([("A", 1), ("A", 2)], "code string, weight int")
    lk = Lookup("restriction", twice, "code", "code", {"weight": "w"})
    assert enrich(facts, [lk]).count() == 3
    with pytest.raises(RepeatedCodeError):
        enrich(facts, [lk], validate=True)


def test_text_keys_compare_exactly_and_null_matches_nothing(spark):
    facts = spark.createDataFrame([(1, "a"), (2, "A"), (3, None), (4, " A")], "id int, code string")
    codes = spark.createDataFrame([("A", 7)], "code string, weight int")
    out = enrich(facts, [Lookup("r", codes, "code", "code", {"weight": "w"})])
    assert {r.id: r.w for r in out.collect()} == {1: None, 2: 7, 3: None, 4: None}


def test_inspection_year_from_several_types(spark):
    df = spark.createDataFrame(
        [(715, "7", 715.0, dt.date(2015, 7, 4)), (1200, "x", 1.0, dt.date(2000, 1, 1))],
        "i int, s string, d double, t date",
    )
    row = df.select(*[last_two_characters(c).alias(c) for c in df.columns]).first()
    assert tuple(row) == ("15", "7", ".0", "04")


def test_sanitize_and_rename(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], ["QTD VÃO", "a (b)", "x=1;y", "a.b/c"])
    assert sanitize_names(df).columns == ["QTD_VÃO", "a__b_", "x_1_y", "a.b/c"]
    clash = spark.createDataFrame([(1, 2)], ["a b", "A_B"])
    with pytest.raises(ValueError, match="a b"):
        sanitize_names(clash)
    chained = spark.createDataFrame([(1, 2)], ["x", "y"])
    assert rename_columns(chained, {"x": "y", "y": "w"}).columns == ["y", "w"]


def test_drop_is_exact_and_reports_absent(spark, caplog):
    df = spark.createDataFrame([(1, 2, 3)], ["local", "LOCAL2", "keep"])
    out = drop_columns(df, ["LOCAL", "local"])
    assert out.columns == ["LOCAL2", "keep"]
    assert any("LOCAL" in r.getMessage() for r in caplog.records)


def test_dictionary_labels_and_layout(spark):
    df = spark.createDataFrame([("01", "3", "3", "x")], ["ITEM1", "ITEM43A", "ITEM44A", "EXTRA"])
    labels = {"ITEM1": "State code", "ITEM43A": "Main span material", "ITEM44A": "Main span material"}
    named = apply_dictionary(df, labels)
    assert named.columns == ["State code", "Main span material (ITEM43A)", "Main span material (ITEM44A)", "EXTRA"]
    laid = conform_layout(df, ["ITEM1", "ITEM8", "ITEM43A"])
    assert laid.columns == ["ITEM1", "ITEM8", "ITEM43A"]
    assert tuple(laid.first()) == ("01", None, "3")
    headless = spark.createDataFrame([("01", "9")], ["_c0", "_c1"])
    assert conform_layout(headless, ["ITEM1", "ITEM8"], by_position=True).columns == ["ITEM1", "ITEM8"]


def test_csv_sources_with_encoding_and_inference(spark, scratch):
    folder = Path(scratch)
    (folder / "a b.CSV").write_bytes("K;DESCRIÇÃO\n01;aço\n".encode("iso-8859-1"))
    tables = read_lookups(spark, {"materials": str(folder / "a b.CSV")}, encoding="ISO-8859-1")
    row = tables["materials"].first()
    assert tables["materials"].columns == ["K", "DESCRIÇÃO"]
    assert row.K == 1 and row["DESCRIÇÃO"] == "aço"
    (folder / "raw.csv").write_text("ITEM1,ITEM8\n01,000123\n")
    typed = read_csv(spark, str(folder / "raw.csv"), schema="ITEM1 string, ITEM8 string")
    assert tuple(typed.first()) == ("01", "000123")


def test_correlation_edge_cases(spark):
    df = spark.createDataFrame([(1, 2), (2, 4), (3, None), (4, 9)], "x int, y int")
    got = {(r.col_x, r.col_y): r.corr for r in correlation_matrix(df, ["x", "y"]).collect()}
    assert got[("x", "y")] == pytest.approx(0.998625, abs=1e-6)
    assert got[("x", "x")] == 1.0 and got[("y", "x")] == got[("x", "y")]
    constant = spark.createDataFrame([(1, 1), (1, 2), (1, 3)], "x int, y int")
    assert {(r.col_x, r.col_y): r.corr for r in correlation_matrix(constant, ["x", "y"]).collect()}[("x", "y")] is None
    spread = spark.range(0, 343, 1, 7).select(F.lit(1).alias("x"), F.col("id").alias("y"))
    rows = {(r.col_x, r.col_y): r for r in correlation_matrix(spread, ["x", "y"]).collect()}
    assert rows[("x", "y")].corr is None and rows[("x", "y")].n == 343


def test_category_counts_and_record_history(spark):
    df = spark.createDataFrame(
        [(1, "steel", dt.datetime(2020, 1, 1)), (1, "steel", dt.datetime(2020, 1, 1)),
         (1, "timber", dt.datetime(2021, 1, 1)), (2, None, dt.datetime(2019, 1, 1))],
        "id int, m string, t timestamp_ntz",
    )
    assert {r.m: r.rows for r in category_counts(df, "m").collect()} == {"steel": 2, "timber": 1}
    assert distinct_records(df).count() == 3
    latest = {r.id: r.m for r in latest_records(df, "id", "t").collect()}
    assert latest == {1: "timber", 2: None}


def test_ranged_pairs_split_a_hot_key(spark):
    from trestle.operators.records import ranged_pairs, successive_pairs, window_pairs

    # Made-up history: key 1 holds most rows, the others a few each.
    rows = [(1, i, i % 7) for i in range(3000)] + [(k, t, k + t) for k in range(2, 40) for t in range(3)]
    df = spark.createDataFrame(rows, "k int, t int, v int").repartition(5)
    expected = sorted(tuple(r) for r in window_pairs(df, "k", ["t", "v"]).collect())
    assert len(expected) == 2999 + 38 * 2
    assert sorted(tuple(r) for r in ranged_pairs(df, "k", ["t", "v"], partitions=7).collect()) == expected
    chosen = successive_pairs(df, "k", "t", ["v"], max_key_rows=100)
    assert sorted(tuple(r) for r in chosen.collect()) == expected
