"""Taking a load back out of stored current records."""

from __future__ import annotations

from pyspark.sql import functions as F

from trestle.plans import refresh
from trestle.plans.layers import current_records_of, inventory


def test_withdrawn_load_leaves_the_rest(spark, sf001, scratch):
    refresh.store_current_records(spark, sf001, scratch)
    changes = refresh.withdraw_load_at(spark, sf001, scratch).collect()
    assert {c.change for c in changes} == {"restored", "removed"}
    outside = inventory(spark, sf001).where((F.col("received_at") < "2023-10-01") | (F.col("received_at") >= "2023-11-01"))
    want = sorted(map(repr, current_records_of(outside).collect()))
    path = f"{scratch}/current_records"
    assert sorted(map(repr, spark.read.parquet(path).collect())) == want
    assert refresh.withdraw_load_at(spark, sf001, scratch).count() == 0
    assert sorted(map(repr, spark.read.parquet(path).collect())) == want


def test_other_bridges_are_left_out_before_the_shuffle(spark, sf0001, scratch, monkeypatch, capsys):
    refresh.store_current_records(spark, sf0001, scratch)
    latest = refresh.latest_by_bridge
    monkeypatch.setattr(refresh, "latest_by_bridge", lambda rows: (rows.explain(), latest(rows))[1])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        refresh.withdraw_load_at(spark, sf0001, scratch)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
