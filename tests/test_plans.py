"""Physical plans: pruned scans, broadcast lookups, partial aggregation and group limits."""

from __future__ import annotations

import re

from trestle.plans import condition, history, investment, layers, models, risk


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _inventory_scans(plan: str) -> list[list[str]]:
    scans = []
    for line in plan.split("\n"):
        if "FileScan parquet" in line and "bridge_inventory" in line:
            cols = re.search(r"FileScan parquet \[([^\]]*)\]", line).group(1)
            scans.append([c.split("#")[0] for c in cols.split(",")])
    return scans


def test_current_gold_questions_read_only_needed_columns(spark, sf001):
    scans = _inventory_scans(_plan(risk.risk_by_state(spark, sf001)))
    assert scans and all(len(cols) <= 11 for cols in scans)
    assert "remarks" not in scans[0] and "location" not in scans[0]


def test_gold_question_prunes_and_broadcasts(spark, sf001):
    plan = _plan(risk.risk_by_material(spark, sf001))
    cols = _inventory_scans(plan)[0]
    assert "remarks" not in cols and "latitude" not in cols
    assert plan.count("BroadcastHashJoin") == 5 and "SortMergeJoin" not in plan
    assert "partial_count" in plan


def test_per_state_top_k_limits_before_the_shuffle(spark, sf001):
    df = risk.riskiest_per_state(spark, sf001)
    df.collect()
    final = _plan(df)
    assert "WindowGroupLimit" in final and "Partial" in final


def test_filters_reach_the_scan(spark, sf001):
    inv = layers.inventory(spark, sf001)
    plan = _plan(inv.where(inv.state_code == 48).select("bridge_id"))
    assert "PushedFilters: [IsNotNull(state_code), EqualTo(state_code,48)]" in plan


def test_latest_records_combine_before_the_shuffle(spark, sf001):
    plan = _plan(layers.latest_bridge_records(spark, sf001))
    assert "partial_max" in plan


def test_snapshot_diff_is_one_aggregation(spark, sf001):
    plan = _plan(history.snapshot_diff(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1


def test_no_python_in_gold_questions(spark, sf001):
    for df in (layers.build_gold(spark, sf001), investment.investment_rollup(spark, sf001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_submission_pairs_shuffle_rows_once(spark, sf001):
    for df in (history.submission_changes(spark, sf001), condition.condition_drops(spark, sf001)):
        assert _plan(df).count("Exchange hashpartitioning") == 1


def test_models_compute_features_once(spark, sf001, monkeypatch):
    scans, stored = [], models.reliable_checkpoint

    def counted(df):
        scans.extend(_inventory_scans(_plan(df)))
        return stored(df)

    monkeypatch.setattr(models, "reliable_checkpoint", counted)
    for model in (models.bridge_segments, models.poor_condition_model, models.traffic_forecast_model, models.risk_weight_calibration):
        scans.clear()
        answer = model(spark, sf001)
        assert len(scans) == 1 and not _inventory_scans(_plan(answer))
