"""Choices of bridges within a budget keep their laws, whatever the prices."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from trestle.plans.investment import best_risk_reduction, best_risk_reduction_of
from trestle.plans.layers import current_gold


def check(rows, chosen, share):
    """Within budget, nothing else fits, and less than one bridge's risk below the bound for partial payments."""
    budget = int(Fraction(str(share)) * sum(r.cost_local for r in rows if r.cost_local and r.cost_local > 0))
    candidates = {r.bridge_id: r for r in rows if r.cost_local and r.cost_local > 0 and (r.risk or 0) > 0}
    ids = {r.bridge_id for r in chosen}
    assert len(ids) == len(chosen) and all(candidates[r.bridge_id] == r for r in chosen)
    left = budget - sum(r.cost_local for r in chosen)
    assert left >= 0 and all(r.cost_local > left for k, r in candidates.items() if k not in ids)
    bound, money = Fraction(0), budget
    for r in sorted(candidates.values(), key=lambda r: Fraction(-r.risk, r.cost_local)):
        part = min(money, r.cost_local)
        bound, money = bound + Fraction(r.risk * part, r.cost_local), money - part
    if candidates:
        assert sum(r.risk for r in chosen) > bound - max(r.risk for r in candidates.values())


@pytest.mark.parametrize("share", [0, 0.03, 0.4, 1])
def test_made_up_prices(spark, share):
    draw = random.Random(3)
    prices = [(i, i % 3, draw.choice([None, -1, 0, 5, 9, 14]), draw.choice([None, -5, 0, 7, draw.randint(1, 10**6), 50_000])) for i in range(400)]
    rows = spark.createDataFrame(prices, "bridge_id long, state_code int, risk int, cost_local long")
    check(rows.collect(), best_risk_reduction_of(rows, share).collect(), share)


def test_stored_bridges(spark, sf001):
    rows = current_gold(spark, sf001, ["state_code"]).select("bridge_id", "state_code", "risk", "cost_local").collect()
    check(rows, best_risk_reduction(spark, sf001).collect(), 0.01)
