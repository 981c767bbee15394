"""Hand-derived lifecycle and history cases on small made-up tables."""

from __future__ import annotations

import os

import pytest

from helpers import line, rows_by_key, write_tables
from seasonlens.operators.joins import weighted_join
from seasonlens.plans import customer, features, products

# Made-up customers: quantity per season 2013..2019 (0 = no purchase).
HISTORY = {
    "NE1": [10, 10, 10, 10, 10, 10, 10],
    "NE2": [5, 0, 0, 8, 4, 0, 0],
    "NE3": [0, 0, 0, 0, 0, 6, 3],
    "NE4": [0, 7, 7, 0, 2, 2, 0],
}


@pytest.fixture(scope="module")
def lifecycle_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("lifecycle"))
    rows = []
    for cust, quantities in HISTORY.items():
        for season, q in zip(range(2013, 2020), quantities):
            if q:
                rows.append(line(cust, season, q))
    # Odd rows: free goods, returns, other groups and missing keys never count as purchases.
    rows += [
        line("NE3", 2014, 0),
        line("NE3", 2015, -5),
        line("NE3", 2016, 9, group="Sunflower"),
        line(None, 2016, 9),
        line("NE3", None, 9),
        line("NE3", 2016, 9, group=None),
    ]
    return write_tables(spark, root, order_lines=rows)


def test_lifecycle_status(spark, lifecycle_root):
    got = {k: v["status"] for k, v in rows_by_key(customer.customer_lifecycle_status(spark, lifecycle_root), "customer_id", "season").items()}
    expected = {
        **{("NE1", y): "retained" for y in range(2014, 2020)},
        ("NE2", 2014): "churn",
        ("NE2", 2016): "regained",
        ("NE2", 2017): "retained",
        ("NE2", 2018): "churn",
        ("NE3", 2018): "new",
        ("NE3", 2019): "retained",
        ("NE4", 2014): "new",
        ("NE4", 2015): "retained",
        ("NE4", 2016): "churn",
        ("NE4", 2017): "regained",
        ("NE4", 2018): "retained",
        ("NE4", 2019): "churn",
    }
    assert got == expected


def test_churn_quantity_is_previous_season(spark, lifecycle_root):
    rows = rows_by_key(customer.customer_lifecycle_status(spark, lifecycle_root), "customer_id", "season")
    assert rows[("NE4", 2016)]["quantity"] == 7.0
    assert rows[("NE2", 2014)]["quantity"] == 5.0


def test_status_laws(spark, lifecycle_root):
    panel = customer.customer_season_panel(spark, lifecycle_root).collect()
    active = {}
    for r in panel:
        active[r.season] = active.get(r.season, 0) + r.active
    status = customer.customer_lifecycle_status(spark, lifecycle_root).collect()
    for y in range(2014, 2020):
        s = [r.status for r in status if r.season == y]
        assert s.count("retained") + s.count("churn") == active[y - 1]
        assert s.count("new") + s.count("retained") + s.count("regained") == active[y]


def test_activity_history_target_2019(spark, lifecycle_root):
    rows = rows_by_key(customer.customer_activity_history(spark, lifecycle_root), "customer_id", "season")
    assert ("NE2", 2019) not in rows
    ne1, ne3, ne4 = rows[("NE1", 2019)], rows[("NE3", 2019)], rows[("NE4", 2019)]
    assert (ne1["label"], ne3["label"], ne4["label"]) == (1, 1, 0)
    assert (ne1["active_lags"], ne1["inactive_lags"]) == (6, 0)
    assert (ne3["active_lags"], ne3["inactive_lags"]) == (1, 5)
    assert (ne4["active_lags"], ne4["inactive_lags"]) == (4, 2)
    assert (ne1["qty_sum"], ne1["qty_mean"], ne1["qty_max"]) == (60, 10, 10)
    assert (ne3["qty_sum"], ne3["qty_mean"], ne3["qty_max"]) == (6, 1, 6)
    assert (ne4["qty_sum"], ne4["qty_mean"], ne4["qty_max"]) == (18, 3, 7)


def test_lag_differences_target_2019(spark, lifecycle_root):
    rows = rows_by_key(customer.lag_differences(spark, lifecycle_root), "customer_id", "season")
    def diffs(c):
        return [rows[(c, 2019)][f"diff_qty_lag{k}"] for k in range(6, 0, -1)]
    assert diffs("NE1") == [0, 0, 0, 0, 0, 10]
    assert diffs("NE3") == [0, 0, 0, 0, -6, 6]
    assert diffs("NE4") == [-7, 0, 7, -2, 0, 2]


def test_recent_ratio_and_streaks_target_2019(spark, lifecycle_root):
    ratio = rows_by_key(customer.recent_ratio(spark, lifecycle_root), "customer_id", "season")
    assert [ratio[(c, 2019)]["qty_ratio"] for c in ("NE1", "NE3", "NE4")] == [1, 1, 1]
    default = rows_by_key(customer.loyalty_streaks(spark, lifecycle_root), "customer_id", "season")
    literal = rows_by_key(customer.loyalty_streaks_literal(spark, lifecycle_root), "customer_id", "season")
    def triple(rows, c):
        r = rows[(c, 2019)]
        return (r["longest_streak"], r["current_streak"], r["times_left"])
    assert [triple(default, c) for c in ("NE1", "NE3", "NE4")] == [(6, 6, 0), (1, 1, 0), (2, 2, 1)]
    assert [triple(literal, c) for c in ("NE1", "NE3", "NE4")] == [(6, 4, 0), (2, 0, 0), (2, 1, 2)]


def test_scoring_snapshot_holds_customers_active_in_last_season(spark, lifecycle_root):
    rows = customer.scoring_snapshot(spark, lifecycle_root).collect()
    assert sorted(r.customer_id for r in rows) == ["NE1", "NE3"]
    assert all(r.season == 2020 and r.label is None for r in rows)
    ne3 = [r for r in rows if r.customer_id == "NE3"][0]
    assert [ne3[f"qty_lag{k}"] for k in range(1, 7)] == [3, 6, 0, 0, 0, 0]


def test_scoring_rows_equal_training_rows_once_known(spark, lifecycle_root, tmp_path):
    """Features built for last+1 from data up to last equal those of a training build once last+1 exists."""
    later = [line(c, 2020, 1) for c in ("NE1", "NE3")]
    rows = []
    for cust, quantities in HISTORY.items():
        for season, q in zip(range(2013, 2020), quantities):
            if q:
                rows.append(line(cust, season, q))
    root = write_tables(spark, str(tmp_path), order_lines=rows + later)
    snap = {r.customer_id: r for r in customer.scoring_snapshot(spark, lifecycle_root).collect()}
    trained = rows_by_key(customer.customer_activity_history(spark, root), "customer_id", "season")
    for c, r in snap.items():
        t = trained[(c, 2020)]
        assert t["active_lags"] == r["active_lags"]


@pytest.fixture(scope="module")
def product_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("product"))
    rows = [line("NE9", 2013, 4, product="OTHER")]
    for season, q in zip(range(2013, 2020), [0, 10, 20, 0, 12, 14, 5]):
        if q:
            rows.append(line("NE8", season, q, product="HYB"))
    return write_tables(spark, root, order_lines=rows)


def test_product_lifecycle(spark, product_root):
    rows = rows_by_key(products.product_lifecycle(spark, product_root), "product", "season")
    got = [rows[("HYB", y)] for y in range(2013, 2020)]
    assert [r["age"] for r in got] == [0, 1, 2, 3, 4, 5, 6]
    assert [r["top_season"] for r in got] == [None, 2014, 2015, 2015, 2015, 2015, 2015]
    assert [r["vs_top"] for r in got] == [None, 1, 1, 0, 0.6, 0.7, 0.25]
    assert [r["vs_top_phase"] for r in got] == [None, 1, 1, -1, -1, 1, -1]
    assert [r["phase"] for r in got] == [None, 1, 1, -1, -1, 1, -1]
    for y in range(2013, 2020):
        shares = [r["vs_others"] for k, r in rows.items() if k[1] == y]
        if any(shares):
            assert abs(sum(shares) - 100) < 1e-9


def test_size_band_example(spark, tmp_path):
    rows = [line(f"NE{i}", 2018, q) for i, q in enumerate([1, 2, 3, 4, 5])] + [line("NE0", 2019, 1)]
    root = write_tables(spark, str(tmp_path), order_lines=rows)
    bands = {r.quantity_lag1: r.size_band for r in customer.customer_size_band(spark, root).collect()}
    assert bands == {1.0: 0, 2.0: 1, 3.0: 1, 4.0: 1, 5.0: 3}


def test_top_choices_ties_and_home_territory(spark, tmp_path):
    rows = [
        line("NE1", 2018, 9, product="A", region="East", date="01.10.2017"),
        line("NE1", 2018, 1, product="B", region="East", date="01.11.2017"),
        line("NE1", 2018, 5, product="C", region="West", retailer="R2", date="31.02.2018"),
        line("NE1", 2018, 4, product="D", region="West", retailer="R2", date="02.11.2017"),
        line("NE1", 2019, 1),
    ]
    root = write_tables(spark, str(tmp_path), order_lines=rows)
    top = rows_by_key(customer.customer_top_choices(spark, root), "customer_id", "season")[("NE1", 2019)]
    assert (top["top_product"], top["top_product_qty"]) == ("A", 9)
    assert (top["top_retailer"], top["top_retailer_qty"]) == ("R1", 10)
    assert (top["top_month"], top["top_month_qty"]) == (10, 9)
    home = rows_by_key(customer.customer_home_territory(spark, root), "customer_id", "season")[("NE1", 2019)]
    assert home["home_region"] == "East"


def test_customer_features_need_no_join(spark, data_root):
    rows = features.customer_features(spark, os.path.join(data_root, "sf0.001"))
    assert "Join" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_only_heavy_lookup_rows_are_copied(spark):
    large = spark.createDataFrame([(i, "big" if i else "small") for i in range(100)] + [(100, None), (101, "none")], "id int, k string")
    lookup = spark.createDataFrame([("big", 99, 1), ("small", 1, 2), ("unused", None, 3)], "name string, rows int, v int")
    joined = weighted_join(large, lookup, {"k": "name"}, "rows", ["id"], broadcast_rows=0, rows_per_copy=10)
    assert joined.columns == ["id", "k", "rows", "v"]
    assert {r["id"]: r["v"] for r in joined.collect()} == {0: 2, 100: None, 101: None} | dict.fromkeys(range(1, 100), 1)
    assert joined.count() == 102
