"""Campaign roll-ups reconcile with their base table."""

from __future__ import annotations

from seasonlens.plans import campaign


def test_rollup_levels_reconcile_with_base(spark, sf001):
    base = campaign.campaign_base(spark, sf001).collect()
    rollup = campaign.territory_rollup(spark, sf001).collect()
    per_season = {}
    for r in base:
        t = per_season.setdefault(r.season, [0, 0.0, 0])
        t[0] += 1
        t[1] += r.quantity
        t[2] += r.client
    for level in ("region", "area", "region_area"):
        for season, (rows, qty, clients) in per_season.items():
            sel = [r for r in rollup if r.level == level and r.season == season]
            assert sum(r.new + r.retained + r.regained + r.churn + r.not_client for r in sel) == rows
            assert abs(sum(r.quantity for r in sel) - qty) < 1e-6
            assert sum(r.clients for r in sel) == clients


def test_exposure_law(spark, sf001):
    for r in campaign.campaign_exposure(spark, sf001).collect():
        assert r.exposed == r.eff + r.exposed_churn
        assert r.exposed_clients <= r.exposed
