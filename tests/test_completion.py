"""Gold from catalog and text sources, and gaps filled from raw exports."""

from __future__ import annotations

import uuid

from tests.oracle import rows_of_spark
from trestle.plans import gaps, layers, refresh, risk, spec
from trestle.sources.files import read_lookups
from trestle.sources.tables import read_table


def test_gaps_take_the_one_value_that_exports_agree_on(spark):
    # Bridges and export rows made up for the test.
    current = spark.createDataFrame(
        [(1, 5, " 0012 ", None, "N", 715, "3"), (2, 5, "13", "1990", "0", 0, " "), (3, 5, "000", "0", None, None, None), (4, None, "12", None, "1", 1, "1")],
        "bridge_id long, state_code int, structure_number string, year_built string, material_code string, inspection_date int, cost string",
    )
    exports = spark.createDataFrame(
        [("05", "12", "1950", "0", "0816", "9"), ("5", "0 12", " 1950 ", "N", None, None), ("5", "00013", "1", "4", "0320", "7"),
         ("5", "13", None, None, "0321", "7.9"), ("5", "0", "1900", "1", "1", "1"), (None, "12", "1900", "1", "1", "1")],
        "ITEM1 string, ITEM8 string, ITEM27 string, ITEM43A string, ITEM90 string, ITEM94 string",
    )
    fills = gaps.gap_fills_of(current, exports)
    assert sorted(map(tuple, fills.collect())) == [(1, "material_code", "N", 0), (1, "year_built", None, 1950), (2, "cost", " ", 7)]
    filled = gaps.with_gaps_filled(current, fills)
    assert filled.dtypes == current.dtypes
    rows = {r.bridge_id: r for r in filled.collect()}
    assert (rows[1].year_built, rows[1].material_code, rows[1].cost, rows[2].cost) == ("1950", "0", "3", "7")
    assert rows[3].year_built == "0" and len(rows) == 4


def test_completed_records_are_stored(spark, sf0001, scratch):
    fills = gaps.fill_gaps_from_exports(spark, sf0001, scratch)
    assert fills.count() > 0
    stored = gaps.read_layer(spark, f"{scratch}/current_records")
    assert stored.count() == layers.latest_bridge_records(spark, sf0001).count()
    assert gaps.gap_fills_of(stored, gaps.ingest_raw_inventory(spark, sf0001)).count() == 0


def test_gold_from_a_catalog_table_and_code_files(spark, sf0001, tmp_path):
    inventory = read_table(spark, sf0001, spec.INVENTORY)
    table = f"inventory_{uuid.uuid4().hex}"
    readable = inventory.toDF(*[c.replace("_", " ") for c in inventory.columns])
    readable.write.option("path", str(tmp_path / "table")).saveAsTable(table)
    files = {}
    for name in spec.CODE_SCHEMAS:
        files[name] = str(tmp_path / f"{name}.csv")
        read_table(spark, sf0001, name).toPandas().to_csv(files[name], sep=";", index=False)
    want = layers.build_gold(spark, sf0001)
    for _ in range(2):
        gold = refresh.store_gold_from_sources(spark, table, files, str(tmp_path / "layers"))
        assert gold.dtypes == want.dtypes
        assert rows_of_spark(gold) == rows_of_spark(want)
    assert rows_of_spark(risk.risk_by_material_of(gold)) == rows_of_spark(risk.risk_by_material(spark, sf0001))


def test_code_files_keep_text_as_it_is(spark, tmp_path):
    # Codes made up for the test.
    path = tmp_path / "codes.csv"
    path.write_bytes('code;weight\n007;1\n" a;b ";2\n"say ""é""";3\n"two\r\nlines";4\n"";5\n  x ;6\n'.encode())
    codes = read_lookups(spark, {"codes": str(path)}, schemas={"codes": "code string, weight int"})["codes"]
    assert [r.code for r in codes.orderBy("weight").collect()] == ["007", " a;b ", 'say "é"', "two\r\nlines", "", "  x "]
