"""The odd copy of the tables: NULLs, repeated rows and repeated code-table keys."""

from __future__ import annotations

import pytest

from trestle.operators.lookup import RepeatedCodeError
from trestle.plans import condition, history, layers, quality, refresh, risk


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root.rstrip('/')}/odd"


def test_gold_repeats_rows_for_repeated_codes(spark, odd):
    silver = layers.build_silver(spark, odd).count()
    assert silver == layers.inventory(spark, odd).count()
    assert layers.build_gold(spark, odd).count() > silver


@pytest.mark.parametrize(
    "query",
    [risk.risk_by_material, quality.quality_report, history.submission_changes, condition.condition_drops,
     quality.lookup_miss_report, layers.latest_bridge_records],
)
def test_row_level_queries_run(spark, odd, query):
    query(spark, odd).write.format("noop").mode("overwrite").save()


@pytest.mark.parametrize(
    "query", [risk.risk_by_state, quality.load_code_tables, refresh.refresh_layers, condition.state_scorecard]
)
def test_current_gold_and_refresh_refuse_repeated_codes(spark, odd, query):
    with pytest.raises(RepeatedCodeError):
        query(spark, odd).write.format("noop").mode("overwrite").save()


def test_raw_values_are_judged_once_a_submission(spark, odd):
    report = {r.rule: r.violations for r in quality.quality_report(spark, odd).collect()}
    costs = [r.cost for r in layers.inventory(spark, odd).select("cost").collect()]
    assert report["blank_or_null_cost"] == sum(c is None or not c.strip() for c in costs)


def test_an_endless_interval_never_falls_due(spark):
    from datetime import date

    from trestle.functions.calendar import due_date

    # Intervals made up for the test.
    rows = spark.createDataFrame([(715, 24), (715, 999999999), (715, 0)], "d int, m int")
    assert [r[0] for r in rows.select(due_date("d", "m", date(2024, 1, 1))).collect()] == [date(2017, 7, 1), None, None]
