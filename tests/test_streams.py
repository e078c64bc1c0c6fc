"""Streaming jobs: drained results equal the batch answers, across restarts."""

from __future__ import annotations

import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from trestle.plans import layers, spec
from tests.oracle import assert_same, duck
from trestle.streaming import inventory as streams


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def arriving(sf0001, scratch):
    """A source folder whose inventory is split into arrival-ordered files, released in two steps."""
    src = Path(scratch) / "source"
    inv_dir = src / "bridge_inventory.parquet"
    inv_dir.mkdir(parents=True)
    for t in spec.CODE_TABLES:
        shutil.copy(f"{sf0001}/{t}.parquet", src / f"{t}.parquet")
    table = pq.read_table(f"{sf0001}/bridge_inventory.parquet").sort_by("received_at")
    n = table.num_rows
    chunks = [table.slice(i * n // 4, (i + 1) * n // 4 - i * n // 4) for i in range(4)]

    def release(parts):
        for i in parts:
            pq.write_table(chunks[i], inv_dir / f"part-{i:03d}.parquet")

    return str(src), release


def test_silver_ingest_restarts_without_loss(spark, sf0001, arriving, scratch):
    src, release = arriving
    root = f"{scratch}/silver-job"
    release([0, 1])
    streams.stream_silver_ingest_at(spark, src, root, max_files_per_trigger=1)
    release([2, 3])
    out = streams.stream_silver_ingest_at(spark, src, root, max_files_per_trigger=1)
    assert _bag(out) == _bag(layers.build_silver(spark, sf0001))


def test_current_inventory_restarts(spark, sf0001, arriving, scratch):
    src, release = arriving
    root = f"{scratch}/current-job"
    release([0])
    streams.stream_current_inventory_at(spark, src, root, max_files_per_trigger=1)
    release([1, 2, 3])
    out = streams.stream_current_inventory_at(spark, src, root, max_files_per_trigger=1)
    assert _bag(out) == _bag(layers.latest_bridge_records(spark, sf0001))


def test_daily_submissions_count_late_rows(spark, sf0001, arriving, scratch):
    src, release = arriving
    root = f"{scratch}/daily-job"
    release([0, 1])
    streams.stream_daily_submissions_at(spark, src, root, max_files_per_trigger=1)
    release([2, 3])
    out = streams.stream_daily_submissions_at(spark, src, root, max_files_per_trigger=1)
    inv = layers.inventory(spark, sf0001)
    day = F.date_trunc("day", F.col("submitted_at"))
    want = inv.groupBy(day.alias("window_start"), "state_code").agg(F.count(F.lit(1)).alias("submissions"))
    want = want.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 DAY")).alias("window_end"),
        "state_code",
        "submissions",
    )
    assert _bag(out) == _bag(want)


def test_risk_alerts_keep_earliest(spark, sf0001, arriving, scratch):
    src, release = arriving
    root = f"{scratch}/alerts-job"
    release([2, 3])
    streams.stream_risk_alerts_at(spark, src, root, max_files_per_trigger=1)
    release([0, 1])
    out = streams.stream_risk_alerts_at(spark, src, root, max_files_per_trigger=1)
    gold = layers.build_gold(spark, sf0001).where(F.col("risk") >= 12)
    first = gold.groupBy(spec.KEY).agg(F.min(F.struct(spec.EVENT_TIME, "state_code", "risk")).alias("f"))
    want = first.select(spec.KEY, "f.*")
    assert _bag(out) == _bag(want)


def test_late_rows_correct_silences(spark, sf0001, arriving, scratch):
    src, release = arriving
    root = f"{scratch}/silences-job"
    release([1, 3])
    before = _bag(streams.silent_bridges_at(spark, src, root, max_files_per_trigger=1))
    release([0, 2])
    after = streams.silent_bridges_at(spark, src, root, max_files_per_trigger=1)
    assert_same(after, duck(sf0001), streams.SILENT_BRIDGES_SQL)
    assert before - _bag(after)
