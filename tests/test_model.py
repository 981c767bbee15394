"""Retention model: planted signal is learned, saved models reload exactly, scoring rows are fixed."""

from __future__ import annotations

from pyspark.sql import functions as F

from seasonlens.plans import model
from seasonlens.operators.lines import focus_lines
from seasonlens.sources import tables


def test_planted_signal_is_separated(spark, sf001):
    row = model.retention_model_planted_signal(spark, sf001).first()
    assert row.train_rows > 1000 and row.holdout_rows > 0
    assert row.holdout_auc >= 0.99


def test_train_then_predict(spark, sf001):
    summary = model.train_retention_job(spark, sf001).first()
    assert summary.season == 2019 and summary.train_rows >= 1000
    assert summary.holdout_auc > 0.6
    predictions = model.predict_retention_job(spark, sf001)
    active = focus_lines(tables.order_lines(spark, sf001)).filter(F.col("season") == 2019).select("customer_id").distinct()
    assert predictions.count() == active.count()
    assert predictions.filter((F.col("probability") < 0.5) | (F.col("probability") > 1)).count() == 0
    assert {r.season for r in predictions.select("season").distinct().collect()} == {2020}


def test_retention_scores_by_territory_reconcile(spark, sf001):
    scores = model.retention_scores_by_territory(spark, sf001).collect()
    predictions = model.predict_retention_job(spark, sf001).count()
    for level in ("region", "region_area"):
        rows = [r for r in scores if r.level == level]
        assert sum(r.customers for r in rows) == predictions
        for r in rows:
            assert 0 <= r.predicted_returning <= r.customers
            assert 0 <= r.expected_returning <= r.customers + 1e-9
