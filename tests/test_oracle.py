"""Every query with reference SQL returns the same rows as DuckDB at sf0.01."""

from __future__ import annotations

import pytest

from trestle.plans import ageing, condition, history, inspection, investment, layers, outlook, profiling, quality, refresh, risk, workforce
from trestle.streaming import inventory as streams
from tests.oracle import assert_same, duck

CASES = {
    "build_silver": (layers.build_silver, layers.SILVER_SQL),
    "build_gold": (layers.build_gold, layers.GOLD_SQL),
    "latest_bridge_records": (layers.latest_bridge_records, history.LATEST_BRIDGE_RECORDS_SQL),
    "deduplicate_inventory": (history.deduplicate_inventory, history.DEDUPLICATE_INVENTORY_SQL),
    "snapshot_diff": (history.snapshot_diff, history.SNAPSHOT_DIFF_SQL),
    "late_submission_report": (history.late_submission_report, history.LATE_SUBMISSION_REPORT_SQL),
    "withdraw_load": (refresh.withdraw_load, refresh.WITHDRAW_LOAD_SQL),
    "time_to_poor": (ageing.time_to_poor, ageing.TIME_TO_POOR_SQL),
    "condition_forecast": (ageing.condition_forecast, ageing.CONDITION_FORECAST_SQL),
    "risk_by_material": (risk.risk_by_material, risk.RISK_BY_MATERIAL_SQL),
    "risk_by_age": (risk.risk_by_age, risk.RISK_BY_AGE_SQL),
    "risk_by_inspection_interval": (risk.risk_by_inspection_interval, risk.RISK_BY_INSPECTION_INTERVAL_SQL),
    "risk_by_state": (risk.risk_by_state, risk.RISK_BY_STATE_SQL),
    "risk_by_owner": (risk.risk_by_owner, risk.RISK_BY_OWNER_SQL),
    "risk_distribution": (risk.risk_distribution, risk.RISK_DISTRIBUTION_SQL),
    "riskiest_bridges": (risk.riskiest_bridges, risk.RISKIEST_BRIDGES_SQL),
    "riskiest_per_state": (risk.riskiest_per_state, risk.RISKIEST_PER_STATE_SQL),
    "modal_inspection_interval": (inspection.modal_inspection_interval, inspection.MODAL_INSPECTION_INTERVAL_SQL),
    "inspection_demand": (inspection.inspection_demand, inspection.INSPECTION_DEMAND_SQL),
    "inspector_demand_by_state": (inspection.inspector_demand_by_state, inspection.INSPECTOR_DEMAND_BY_STATE_SQL),
    "overdue_inspections": (inspection.overdue_inspections, inspection.OVERDUE_INSPECTIONS_SQL),
    "inspections_due_by_month": (inspection.inspections_due_by_month, inspection.INSPECTIONS_DUE_BY_MONTH_SQL),
    "total_investment": (investment.total_investment, investment.TOTAL_INVESTMENT_SQL),
    "investment_by_state": (investment.investment_by_state, investment.INVESTMENT_BY_STATE_SQL),
    "investment_by_owner": (investment.investment_by_owner, investment.INVESTMENT_BY_OWNER_SQL),
    "investment_rollup": (investment.investment_rollup, investment.INVESTMENT_ROLLUP_SQL),
    "investment_by_inspection_year": (
        investment.investment_by_inspection_year,
        investment.INVESTMENT_BY_INSPECTION_YEAR_SQL,
    ),
    "budget_priority_list": (investment.budget_priority_list, investment.BUDGET_PRIORITY_LIST_SQL),
    "poor_condition_bridges": (condition.poor_condition_bridges, condition.POOR_CONDITION_BRIDGES_SQL),
    "condition_by_material": (condition.condition_by_material, condition.CONDITION_BY_MATERIAL_SQL),
    "condition_drops": (condition.condition_drops, condition.CONDITION_DROPS_SQL),
    "maintenance_backlog": (condition.maintenance_backlog, condition.MAINTENANCE_BACKLOG_SQL),
    "traffic_growth_by_state": (condition.traffic_growth_by_state, condition.TRAFFIC_GROWTH_BY_STATE_SQL),
    "traffic_by_structure": (condition.traffic_by_structure, condition.TRAFFIC_BY_STRUCTURE_SQL),
    "bridges_per_material": (profiling.bridges_per_material, profiling.BRIDGES_PER_MATERIAL_SQL),
    "preview_layer": (profiling.preview_layer, profiling.PREVIEW_LAYER_SQL),
    "query_gold_view": (profiling.query_gold_view, profiling.QUERY_GOLD_VIEW_SQL),
    "quality_report": (quality.quality_report, quality.QUALITY_REPORT_SQL),
    "lookup_miss_report": (quality.lookup_miss_report, quality.LOOKUP_MISS_REPORT_SQL),
    "load_code_tables": (quality.load_code_tables, quality.LOAD_CODE_TABLES_SQL),
    "overdue_by_owner": (inspection.overdue_by_owner, inspection.OVERDUE_BY_OWNER_SQL),
    "state_scorecard": (condition.state_scorecard, condition.STATE_SCORECARD_SQL),
    "condition_trend_by_state": (condition.condition_trend_by_state, condition.CONDITION_TREND_BY_STATE_SQL),
    "deterioration_rate_by_material": (condition.deterioration_rate_by_material, condition.DETERIORATION_RATE_BY_MATERIAL_SQL),
    "multi_year_plan": (investment.multi_year_plan, investment.MULTI_YEAR_PLAN_SQL),
    "cost_outliers": (investment.cost_outliers, investment.COST_OUTLIERS_SQL),
    "inspection_capacity": (workforce.inspection_capacity, workforce.INSPECTION_CAPACITY_SQL),
    "inspection_assignments": (workforce.inspection_assignments, workforce.INSPECTION_ASSIGNMENTS_SQL),
    "years_until_poor": (outlook.years_until_poor, outlook.YEARS_UNTIL_POOR_SQL),
    "risk_score_validation": (outlook.risk_score_validation, outlook.RISK_SCORE_VALIDATION_SQL),
    "silent_bridges": (streams.silent_bridges, streams.SILENT_BRIDGES_SQL),
    "risk_history": (outlook.risk_history, outlook.RISK_HISTORY_SQL),
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(name, spark, sf001, con):
    query, sql = CASES[name]
    assert_same(query(spark, sf001), con, sql)
