"""Queries without reference SQL, checked against brute-force pandas versions."""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
import pytest

from trestle.plans import condition, history, layers, profiling, quality, sampling, spec


@pytest.fixture(scope="module")
def gold_pd(spark, sf001):
    return layers.build_gold(spark, sf001).toPandas()


@pytest.fixture(scope="module")
def raw_pd(sf001):
    return pd.read_parquet(f"{sf001}/bridge_inventory.parquet")


def _close(a, b, tol=1e-6):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    return abs(a - b) <= tol * max(1.0, abs(b))


def test_describe_gold(spark, sf001, gold_pd):
    got = {r.column: r for r in profiling.describe_gold(spark, sf001).collect()}
    for c in gold_pd.columns:
        if c in ("submitted_at", "received_at"):
            assert c not in got
            continue
        s = gold_pd[c].dropna()
        r = got[c]
        assert r["count"] == len(s)
        if gold_pd[c].dtype == object:
            assert r["mean"] is None and r["stddev"] is None
            values = sorted(s.tolist())
            assert (r["min"], r["max"]) == ((values[0], values[-1]) if values else (None, None))
        else:
            assert _close(r["mean"], float(s.mean()))
            assert _close(r["stddev"], float(s.std(ddof=1)) if len(s) > 1 else None)
            assert (r["min"], r["max"]) == (str(int(s.min())), str(int(s.max())))


def test_gold_correlations_match_pandas(spark, sf001, gold_pd):
    cols = [c for c in gold_pd.columns if c != spec.KEY and c not in ("submitted_at", "received_at")]
    cols = [c for c in cols if gold_pd[c].dtype != object]
    rows = profiling.gold_correlations(spark, sf001).collect()
    assert len(rows) == 27 * 27
    got = {(r.col_x, r.col_y): r for r in rows}
    frame = gold_pd[cols].astype("float64")
    want = frame.corr(min_periods=2)
    for x in cols:
        for y in cols:
            r = got[(x, y)]
            mask = frame[x].notna() & frame[y].notna()
            assert r.n == int(mask.sum())
            expected = want.loc[x, y]
            if frame[x][mask].nunique() < 2 or frame[y][mask].nunique() < 2:
                expected = None
            assert _close(r.corr, None if expected is None or np.isnan(expected) else float(expected), 1e-6), (x, y)
            assert got[(y, x)].corr == r.corr


def test_submission_changes_brute_force(spark, sf001, raw_pd):
    compared = [c for c in raw_pd.columns if c not in ("bridge_id", "submitted_at", "received_at")]
    distinct = raw_pd.astype(object).where(raw_pd.notna(), None).drop_duplicates()
    want = {}
    for bid, g in distinct.sort_values("submitted_at").groupby("bridge_id"):
        recs = g.to_dict("records")
        for prev, cur in zip(recs, recs[1:]):
            changed = [c for c in compared if prev[c] != cur[c]]
            want[(bid, cur["submitted_at"])] = (prev["submitted_at"], changed)
    got = {
        (r.bridge_id, pd.Timestamp(r.submitted_at)): (pd.Timestamp(r.prev_submitted_at), list(r.changed_columns))
        for r in history.submission_changes(spark, sf001).collect()
    }
    assert got == want


def _lenient(v):
    if v is None:
        return None
    m = re.fullmatch(r"\s*([+-]?)([0-9]*)(\.[0-9]*)?\s*", v)
    if not m or (m.group(2) == "" and m.group(3) is None):
        return None
    if m.group(2) == "":
        return 0
    n = int(m.group(1) + m.group(2))
    return n if -(2**31) <= n < 2**31 else None


def test_column_profile_raw(spark, sf001, raw_pd):
    got = {r.column: r for r in quality.column_profile_raw(spark, sf001).collect()}
    assert list(got) == list(raw_pd.columns) or set(got) == set(raw_pd.columns)
    for c in raw_pd.columns:
        s = raw_pd[c]
        r = got[c]
        values = [None if (v is None or (isinstance(v, float) and math.isnan(v))) else v for v in s.tolist()]
        present = [v for v in values if v is not None]
        assert r.rows == len(values)
        assert r.nulls == len(values) - len(present)
        assert r.distinct_values == len(set(present))
        if s.dtype == object:
            assert r.blanks == sum(1 for v in present if re.fullmatch(r"\s*", v))
        else:
            assert r.blanks is None
        if c in spec.INTEGER_MEASURES:
            assert r.unparsable == sum(1 for v in present if _lenient(v) is None)
        else:
            assert r.unparsable is None


def test_lenient_edge_cases(spark):
    from pyspark.sql import Row

    from trestle.functions.lenient import lenient_int

    cases = {
        "12": 12, " 12 ": 12, "007": 7, "+5": 5, "32.7": 32, "-32.7": -32, "5.": 5, ".5": 0, ".": 0,
        "24.0": 24, "N": None, "": None, "-": None, "1e2": None, "1,5": None, "1.2.3": None,
        "1_0": None, "0x10": None, "2147483648": None, "-2147483648": -2147483648, None: None,
    }
    df = spark.createDataFrame([Row(v=k) for k in cases], "v string")
    got = {r.v: r.n for r in df.select("v", lenient_int("v").alias("n")).collect()}
    assert got == cases
    for k, v in cases.items():
        assert _lenient(k) == v


def test_quarantine_brute_force(spark, sf001, raw_pd):
    mats = set(pd.read_parquet(f"{sf001}/material_codes.parquet")["code"])
    fracs = set(pd.read_parquet(f"{sf001}/fracture_codes.parquet")["code"])
    rests = set(pd.read_parquet(f"{sf001}/restriction_codes.parquet")["code"])
    want = []
    for r in raw_pd.astype(object).where(raw_pd.notna(), None).to_dict("records"):
        reasons = []
        if _lenient(r["cost"]) is None:
            reasons.append("bad_cost")
        if r["inspection_date"] is None or r["inspection_date"] == 0:
            reasons.append("no_inspection_date")
        if r["fracture_code"] not in fracs:
            reasons.append("unknown_fracture")
        if _lenient(r["material_code"]) not in mats:
            reasons.append("unknown_material")
        if r["restriction_code"] not in rests:
            reasons.append("unknown_restriction")
        if reasons:
            want.append((r["bridge_id"], pd.Timestamp(r["submitted_at"]), tuple(reasons)))
    got = [
        (r.bridge_id, pd.Timestamp(r.submitted_at), tuple(r.reasons))
        for r in quality.quarantine_invalid_rows(spark, sf001).collect()
    ]
    assert sorted(got) == sorted(want)


def test_deterioration_matches_polyfit(spark, sf001, raw_pd):
    cur = raw_pd.sort_values("submitted_at").groupby("bridge_id").tail(1)
    mats = pd.read_parquet(f"{sf001}/material_codes.parquet")
    names = dict(zip(mats["code"], mats["name"]))
    pts = {}
    for r in cur.astype(object).where(cur.notna(), None).to_dict("records"):
        built = _lenient(r["year_built"])
        sup = r["superstructure"]
        year = pd.Timestamp(r["submitted_at"]).year
        if built is None or not (1800 <= built <= year) or sup is None or not re.fullmatch(r"\s*[0-9]\s*", sup):
            continue
        name = names.get(_lenient(r["material_code"]) or 0)
        pts.setdefault(name, []).append((year - built, int(sup.strip())))
    got = {r.material_name: r for r in condition.deterioration_rate_by_material(spark, sf001).collect()}
    assert set(got) == {k for k, v in pts.items() if len(v) >= 2}
    for name, p in pts.items():
        if len(p) < 2:
            continue
        x = np.array([a for a, _ in p], float)
        y = np.array([b for _, b in p], float)
        slope, intercept = np.polyfit(x, y, 1)
        assert got[name].n == len(p)
        assert _close(got[name].slope, float(slope), 1e-6)
        assert _close(got[name].intercept, float(intercept), 1e-6)


def test_approximations_and_sample(spark, sf001, raw_pd):
    exact = raw_pd.groupby("state_code")["bridge_id"].nunique().to_dict()
    approx = {r.state_code: r.approx_bridges for r in sampling.approx_bridges_per_state(spark, sf001).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[s] - exact[s]) <= 0.05 * exact[s] for s in exact)

    cur = layers.current_gold(spark, sf001).toPandas()
    for r in sampling.approx_cost_quantiles(spark, sf001).collect():
        costs = np.sort(cur[(cur.state_code == r.state_code) & (cur.cost_local > 0)].cost_local.to_numpy())
        n = len(costs)
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = np.searchsorted(costs, v, "left") + 1
            hi = np.searchsorted(costs, v, "right")
            assert lo <= hi, "value must occur"
            best = min(abs(k - q * n) for k in (lo, hi, min(max(round(q * n), lo), hi)))
            assert best <= 0.01 * n + 1

    first = sampling.audit_sample(spark, sf001, 0.1, seed=3).collect()
    again = sampling.audit_sample(spark, sf001, 0.1, seed=3).collect()
    assert sorted(first) == sorted(again)
    ids = [r.bridge_id for r in first]
    assert len(ids) == len(set(ids))
    per_state = cur.groupby("state_code").size().to_dict()
    sampled = pd.Series([r.state_code for r in first]).value_counts().to_dict()
    for s, n in per_state.items():
        k = sampled.get(s, 0)
        assert abs(k - n * 0.1) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1


def test_split_layout_gives_the_same_history(spark, sf001):
    from collections import Counter

    inv = layers.inventory(spark, sf001)
    def bag(df):
        return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())

    window = bag(history.submission_changes_of(inv))
    split = bag(history.submission_changes_of(inv, max_key_rows=0))
    assert split == window and sum(window.values()) > 0
    drops_w = Counter(tuple(r) for r in condition.condition_drops_of(inv).collect())
    drops_s = Counter(tuple(r) for r in condition.condition_drops_of(inv, max_key_rows=0).collect())
    assert drops_s == drops_w


def test_split_layout_gives_the_same_late_report(spark, sf001):
    inv = layers.inventory(spark, sf001)
    window = sorted(tuple(r) for r in history.late_submission_report_of(inv).collect())
    split = sorted(tuple(r) for r in history.late_submission_report_of(inv, max_key_rows=0).collect())
    assert split == window


def test_newer_minimum_on_a_hot_key(spark):
    import datetime as dt

    from trestle.operators.records import newer_minimum

    base = dt.datetime(2020, 1, 1)
    # Made-up arrivals: key 1 holds most rows and arrives in a scrambled order.
    rows = [(1, i, base + dt.timedelta(hours=(i * 7919) % 5000)) for i in range(4000)]
    rows += [(k, i, base + dt.timedelta(hours=k * 10 - i)) for k in range(2, 30) for i in range(3)]
    df = spark.createDataFrame(rows, "k int, t int, r timestamp_ntz").repartition(3)
    want = {(k, t): None for k, t, _ in rows}
    by_key = {}
    for k, t, r in rows:
        by_key.setdefault(k, []).append((t, r))
    for k, items in by_key.items():
        items.sort(reverse=True)
        best = None
        for t, r in items:
            want[(k, t)] = best
            best = r if best is None or r < best else best
    got = {(x.k, x.t): x.newer_min for x in newer_minimum(df, "k", "t", "r", max_key_rows=10).collect()}
    assert got == want
