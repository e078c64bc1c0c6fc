"""Stored layers: refresh, schema evolution, publication, manifests, incremental merge."""

from __future__ import annotations

import uuid
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from trestle.operators.lookup import RepeatedCodeError, assert_unique_codes
from trestle.plans import layers, refresh
from trestle.sources.layers import (
    layer_manifest,
    publish_table,
    read_batches,
    read_layer,
    stored_batches,
    write_batch,
    write_batches,
    write_layer,
)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_refresh_layers_round_trip_and_rerun(spark, sf0001, scratch):
    expected = _bag(layers.build_gold(spark, sf0001))
    first = refresh.refresh_layers_at(spark, sf0001, scratch)
    assert first.columns == layers.build_gold(spark, sf0001).columns
    assert _bag(first) == expected
    again = refresh.refresh_layers_at(spark, sf0001, scratch)
    assert _bag(again) == expected
    assert _bag(read_layer(spark, f"{scratch}/silver")) == _bag(layers.build_silver(spark, sf0001))
    assert _bag(spark.read.parquet(f"{scratch}/gold")) == expected


def test_layer_manifest_laws(spark, sf0001, scratch):
    gold = refresh.refresh_layers_at(spark, sf0001, scratch)
    rows = layer_manifest(spark, f"{scratch}/gold").collect()
    names = [r.file_name for r in rows]
    assert len(names) == len(set(names))
    assert all(r.rows > 0 and r.file_size > 0 for r in rows)
    assert sum(r.rows for r in rows) == gold.count()


def test_write_layer_merges_schemas(spark, scratch):
    path = f"{scratch}/evolving"
    write_layer(spark.createDataFrame([Row(a=1, b="x")]), path)
    write_layer(spark.createDataFrame([Row(a=2, c=3.5)]), path)
    out = read_layer(spark, path)
    assert sorted(out.columns) == ["a", "b", "c"]
    assert [tuple(r) for r in out.select("a", "b", "c").collect()] == [(2, None, 3.5)]
    assert [tuple(r) for r in spark.read.parquet(path).select("a", "b", "c").collect()] == [(2, None, 3.5)]
    with pytest.raises(ValueError):
        write_layer(spark.createDataFrame([Row(a="text")]), path)


def test_repeated_code_fails_before_writing(spark):
    # A made-up code table with code 1 twice.
    codes = spark.createDataFrame([Row(code=1, name="a"), Row(code=1, name="b"), Row(code=2, name="c")])
    with pytest.raises(RepeatedCodeError, match="owner_codes"):
        assert_unique_codes({"owner_codes": codes})


def test_publish_twice_replaces(spark, sf0001, scratch):
    path = f"{scratch}/published"
    first = refresh.publish_gold_table(spark, sf0001, path)
    n = first.count()
    second = refresh.publish_gold_table(spark, sf0001, path)
    assert second.count() == n == layers.build_gold(spark, sf0001).count()
    assert spark.table("bridge.bridge_gold").count() == spark.read.parquet(path).count() == n
    location = spark.sql("DESCRIBE EXTENDED bridge.bridge_gold").where("col_name = 'Location'").first().data_type
    assert location.removeprefix("file:") == path


def test_published_table_takes_new_columns_and_keeps_catalog_files(spark, scratch):
    publish_table(spark.range(3), "bridge", "evolving", f"{scratch}/a")
    out = publish_table(spark.range(2).selectExpr("id", "id * 2 AS twice"), "bridge", "evolving", f"{scratch}/b")
    assert sorted(map(tuple, out.collect())) == [(0, 0), (1, 2)]
    assert spark.read.parquet(f"{scratch}/a").count() == 3
    name = f"owned_{uuid.uuid4().hex}"
    spark.range(4).write.saveAsTable(f"bridge.{name}")
    with pytest.raises(ValueError, match="belong to the catalog"):
        publish_table(spark.range(1), "bridge", name, f"{scratch}/c")
    assert spark.table(f"bridge.{name}").count() == 4


def test_a_layer_may_be_computed_from_itself_and_keeps_its_earlier_rows_aside(spark, scratch):
    path = f"{scratch}/layers/numbers"
    write_layer(spark.range(5), path)
    write_layer(read_layer(spark, path).where("id > 2"), path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [3, 4]
    aside = list(Path(scratch, "layers", "_replaced").glob("*/numbers"))
    assert [spark.read.parquet(str(p)).count() for p in aside] == [5]
    assert spark.read.parquet(f"{scratch}/layers/*").count() == 2


def test_failed_write_leaves_the_layer_as_it_was(spark, scratch):
    path = f"{scratch}/numbers"
    write_layer(spark.range(5), path)
    with pytest.raises(Exception, match="stopped on purpose"):
        write_layer(spark.range(5).where("id < 4 OR raise_error('stopped on purpose') IS NULL"), path)
    assert read_layer(spark, path).count() == 5


def test_partitioned_layer_is_replaced_whole(spark, scratch):
    path = f"{scratch}/parts"
    write_layer(spark.range(6).selectExpr("id", "id % 3 AS part"), path, partition_by=["part"])
    write_layer(spark.range(2).selectExpr("id", "id % 3 AS part"), path, merge_schema=False, partition_by=["part"])
    assert sorted((r.id, r.part) for r in spark.read.parquet(path).collect()) == [(0, 0), (1, 1)]


def test_incremental_refresh_resumes_to_current_gold(spark, sf0001, scratch):
    expected = _bag(layers.current_gold(spark, sf0001))
    partial = refresh.incremental_gold_refresh_at(spark, sf0001, scratch, stop_after=2)
    assert partial.count() < len(expected)
    done = refresh.incremental_gold_refresh_at(spark, sf0001, scratch)
    assert _bag(done) == expected
    # A replay after completion changes nothing; other periods give the same result.
    assert _bag(refresh.incremental_gold_refresh_at(spark, sf0001, scratch)) == expected
    assert _bag(refresh.incremental_gold_refresh_at(spark, sf0001, scratch, period="month")) == expected


def test_catalog_table_and_session_view_read_back(spark, sf0001, scratch):
    from trestle.sources.layers import register_view
    from trestle.sources.tables import read_catalog_table

    published = refresh.publish_gold_table(spark, sf0001, f"{scratch}/catalog")
    assert _bag(read_catalog_table(spark, "bridge.bridge_gold")) == _bag(published)
    register_view(layers.build_silver(spark, sf0001), "silver_view")
    assert spark.sql("SELECT count(*) AS n FROM silver_view").first().n == layers.inventory(spark, sf0001).count()


def test_incremental_refresh_takes_later_arrivals(spark, sf0001, scratch):
    rows = layers.inventory(spark, sf0001)
    early = F.col("received_at") <= F.lit("2022-05-01").cast("timestamp_ntz")
    for table in ("owner_codes", "historic_codes", "fracture_codes", "material_codes", "restriction_codes"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").write.parquet(f"{scratch}/src/{table}.parquet")
    arriving = f"{scratch}/src/bridge_inventory.parquet"
    rows.where(early).write.parquet(arriving)
    first = refresh.incremental_gold_refresh_at(spark, f"{scratch}/src", scratch)
    assert _bag(first) == _bag(layers.current_gold(spark, f"{scratch}/src"))
    rows.where(~early).write.mode("append").parquet(arriving)
    then = refresh.incremental_gold_refresh_at(spark, f"{scratch}/src", scratch)
    assert _bag(then) == _bag(layers.current_gold(spark, sf0001))


def test_new_columns_show_after_a_table_is_rewritten(spark, scratch):
    from trestle.sources.tables import read_table

    spark.range(2).write.parquet(f"{scratch}/t.parquet")
    assert read_table(spark, scratch, "t").columns == ["id"]
    spark.range(2).withColumn("more", F.lit(1)).write.mode("overwrite").parquet(f"{scratch}/t.parquet")
    assert read_table(spark, scratch, "t").columns == ["id", "more"]


def test_replayed_batches_are_replaced(spark, scratch):
    table = f"{scratch}/batches"
    like = spark.createDataFrame([], "id long, note string")
    assert read_batches(spark, table, like).count() == 0
    write_batch(spark.range(3), table, 0)
    write_batch(spark.range(3, 5).selectExpr("id", "'late' AS note"), table, 1)
    write_batch(spark.range(4), table, 0)
    stored = _bag(read_batches(spark, table, like))
    assert stored == Counter([(0, None), (1, None), (2, None), (3, None), (3, "late"), (4, "late")])
    write_batches(spark.range(2).selectExpr("id", "'again' AS note", "id + 1 AS batch"), table, "batch")
    assert stored_batches(spark, table, "batch") == ["0", "1", "2"]
    assert read_batches(spark, table, like).count() == 6
