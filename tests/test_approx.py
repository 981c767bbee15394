"""Approximate queries stay within their stated error of the exact ones."""

from __future__ import annotations

from helpers import rows_by_key
from seasonlens.plans import customer, products


def _close(approx, exact):
    return abs(approx - exact) <= 2 if exact < 40 else abs(approx - exact) <= 0.05 * exact


def test_product_reach_approx(spark, sf001):
    exact = rows_by_key(products.product_reach(spark, sf001), "product", "product_group", "season")
    approx = rows_by_key(products.product_reach_approx(spark, sf001), "product", "product_group", "season")
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        assert a["lines"] == e["lines"]
        for c in ("customers", "retailers", "points_of_sale"):
            assert _close(a[c], e[c]) and a[c] <= a["lines"], (k, c, a[c], e[c])


def test_active_customers_approx(spark, sf001):
    from pyspark.sql import functions as F

    from seasonlens.operators.lines import focus_lines
    from seasonlens.sources import tables

    exact = rows_by_key(
        focus_lines(tables.order_lines(spark, sf001))
        .groupBy("season", "region")
        .agg(F.count_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("lines")),
        "season",
        "region",
    )
    approx = rows_by_key(products.active_customers_approx(spark, sf001), "season", "region")
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        assert approx[k]["lines"] == e["lines"]
        assert _close(approx[k]["customers"], e["customers"])


def test_size_band_approx_only_differs_near_quartiles(spark, sf001):
    exact = rows_by_key(customer.customer_size_band(spark, sf001), "customer_id", "season")
    approx = rows_by_key(customer.customer_size_band_approx(spark, sf001), "customer_id", "season")
    assert exact.keys() == approx.keys()
    values = sorted(r["quantity_lag1"] for r in exact.values())
    n = len(values)
    def rank_range(lo, hi):
        return values[int(lo * n)], values[min(int(hi * n), n - 1)]
    bands = [rank_range(0.24, 0.26), rank_range(0.74, 0.76)]
    for k, e in exact.items():
        a = approx[k]
        assert a["quantity_lag1"] == e["quantity_lag1"]
        if a["size_band"] != e["size_band"]:
            q = e["quantity_lag1"]
            assert any(lo <= q <= hi for lo, hi in bands), (k, q)
