"""Results do not depend on the session's ANSI mode or time zone."""

from __future__ import annotations

from collections import Counter

import pytest

from trestle.plans import history, inspection, investment, layers, quality, risk

QUERIES = [
    layers.build_silver,
    risk.risk_by_material,
    history.snapshot_diff,
    history.late_submission_report,
    inspection.overdue_inspections,
    investment.budget_priority_list,
    quality.quality_report,
]


def _bag(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def baseline(spark, sf0001):
    return {q.__name__: _bag(q(spark, sf0001)) for q in QUERIES}


SETTINGS = [
    ("spark.sql.ansi.enabled", "false"),
    ("spark.sql.session.timeZone", "Asia/Kolkata"),
    ("spark.sql.session.timeZone", "America/New_York"),
]


@pytest.mark.parametrize("setting", SETTINGS)
def test_same_results_under_other_settings(spark, sf0001, baseline, setting):
    name, value = setting
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        for q in QUERIES:
            assert _bag(q(spark, sf0001)) == baseline[q.__name__], q.__name__
    finally:
        spark.conf.set(name, before)
