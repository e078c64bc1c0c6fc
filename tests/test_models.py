"""Learned queries: held-out quality and structural laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from trestle.plans import layers, models


@pytest.fixture(scope="module")
def current_count(spark, sf001):
    return layers.current_gold(spark, sf001).count()


def test_segments_cover_every_current_bridge(spark, sf001, current_count):
    out = models.bridge_segments(spark, sf001, k=4)
    rows = out.collect()
    assert len(rows) == current_count == len({r.bridge_id for r in rows})
    seg = [r.segment for r in rows if r.segment is not None]
    assert set(seg) <= {0, 1, 2, 3} and len(set(seg)) == 4
    complete = [r for r in rows if None not in (r.age, r.daily_traffic, r.lanes, r.spans, r.risk)]
    assert all(r.segment is not None for r in complete)


def test_poor_condition_model_beats_base_rate_on_held_out(spark, sf001, current_count):
    pdf = models.poor_condition_model(spark, sf001).toPandas()
    assert len(pdf) == current_count
    assert pdf.poor_probability.between(0, 1).all()
    test = pdf[pdf.held_out & pdf.poor.notna()]
    y = test.poor.astype(bool).to_numpy()
    p = test.poor_probability.to_numpy()
    # Rank quality: probability of ranking a poor bridge above a sound one.
    pos, neg = p[y], p[~y]
    auc = (pos[:, None] > neg[None, :]).mean() + 0.5 * (pos[:, None] == neg[None, :]).mean()
    assert auc > 0.55


def test_calibrated_weights_track_evaluations(spark, sf001):
    weights = models.risk_weight_calibration(spark, sf001).collect()
    fitted = {(r.term, r.code): r.fitted_weight for r in weights}
    assert {r.term for r in weights} == set(models.CALIBRATED_TERMS)
    cur = layers.current_gold(spark, sf001).where(
        F.col("risk").isNotNull() & F.col("structural_eval").between(0, 9)
    ).toPandas()
    assert all(min(r.fitted_weight for r in weights if r.term == t) == 0 for t in models.CALIBRATED_TERMS)
    raw = layers.latest_bridge_records(spark, sf001).select("bridge_id", F.col("structural_eval").alias("raw")).toPandas()
    cur = cur.merge(raw[raw.raw.str.fullmatch(r"\s*[0-9]\s*", na=False)], on="bridge_id")
    target = 9 - cur.structural_eval.to_numpy()
    score = sum(
        cur[col].astype(str).map(lambda c, t=t: fitted.get((t, c), 0.0)).to_numpy()
        for t, col in models.CALIBRATED_TERMS.items()
    )
    fitted_corr = np.corrcoef(score, target)[0, 1]
    current_corr = np.corrcoef(cur.risk.to_numpy(), target)[0, 1]
    assert fitted_corr >= current_corr - 1e-9


def test_traffic_forecast_beats_no_growth_on_held_out(spark, sf001, current_count):
    pdf = models.traffic_forecast_model(spark, sf001).toPandas()
    assert len(pdf) == current_count
    assert (pdf.is_forecast == pdf.future_traffic.isna()).all()
    test = pdf[pdf.held_out & pdf.future_traffic.notna() & (pdf.daily_traffic > 0)]
    actual = np.log1p(test.future_traffic.to_numpy(float))
    model_err = np.mean((np.log1p(test.forecast_traffic.to_numpy()) - actual) ** 2)
    naive_err = np.mean((np.log1p(test.daily_traffic.to_numpy(float)) - actual) ** 2)
    assert model_err < naive_err
