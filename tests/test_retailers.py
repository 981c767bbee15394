"""Retailer features of a small table, worked out by hand."""

from __future__ import annotations

import pytest
from helpers import line, rows_by_key, write_tables

from seasonlens.plans import features


def test_retailer_features(spark, tmp_path):
    rows = [
        line("NE1", 2016, 4, product="P1", date="11.09.2015", region="East", area="A1"),
        line("NE2", 2016, 6, product="P2", date="21.09.2015", region="East", area="A2"),
        line("NE2", 2016, 2, product="P2", date="21.09.2015", region="West", area="A2"),
        line("NE1", 2017, 3, product="P1", date="02.09.2016", region="West", area="A1"),
        line("NE1", 2016, 7, group="Oil", date="11.09.2015"),
        line("NE1", 2018, 1, retailer="R2", date="02.09.2017"),
        line("NE3", 2018, 9, retailer=None, date="02.09.2017"),
    ]
    root = write_tables(spark, str(tmp_path), order_lines=rows)
    found = rows_by_key(features.retailer_features(spark, root), "RET_retailer_id", "season")
    assert {key[0] for key in found} == {"R1", "R2"}
    row = {name.removeprefix("RET_"): value for name, value in found["R1", 2017].items()}
    expected = {
        "qty_lag1": 12.0, "lines_lag1": 3, "products_lag1": 2, "customers_lag1": 2, "qty_lag2": None, "is_active_lag1": 1, "is_active_lag2": 0,
        "products_mean": 2.0, "products_max": 2, "diff_lines_lag1": 3, "lines_ratio": 1.0, "non_focus_qty": 7.0, "non_focus_lines": 1,
        "home_region": "East", "home_area": "A2", "max_day": 20,
    }
    assert {name: row[name] for name in expected} == expected
    assert row["mean_day"] == pytest.approx(50 / 3)
    row = {name.removeprefix("RET_"): value for name, value in found["R1", 2018].items()}
    expected = {
        "lines_lag1": 1, "lines_lag2": 3, "diff_lines_lag2": 2, "products_lag1": 1, "products_mean": 1.5, "products_max": 2, "customers_max": 2,
        "non_focus_qty": 7.0, "home_region": "West", "home_area": "A1", "mean_day": 1.0, "max_day": 1,
    }
    assert {name: row[name] for name in expected} == expected
    assert row["lines_ratio"] == pytest.approx(1 / 3) and row["qty_ratio"] == pytest.approx(3 / 12)
