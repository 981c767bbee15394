"""Cohorts, re-delivery effects, retailer profiles and correlations on small tables worked out by hand."""

from __future__ import annotations

import math
import random
import statistics

import pytest
from helpers import line, rows_by_key, write_tables
from seasonlens.plans import customer, features


def test_cohorts_keep_empty_cells_and_returning_customers(spark, tmp_tables):
    lines = [line("NE1", 2015, 2), line("NE2", 2015, 3), line("NE2", 2015, 3), line("NE1", 2018, 1), line("NE3", 2016, 5), line("NE3", 2016, -5), line("NE4", 2017, 4, group="Rye")]
    root = write_tables(spark, tmp_tables, order_lines=lines)
    found = sorted(tuple(r) for r in customer.cohort_retention(spark, root).collect())
    assert found == [
        (2015, 2015, 2, 2, 1.0, 8.0),
        (2015, 2016, 2, 0, 0.0, 0.0),
        (2015, 2017, 2, 0, 0.0, 0.0),
        (2015, 2018, 2, 1, 0.5, 1.0),
        (2016, 2016, 1, 1, 1.0, 5.0),
        (2016, 2017, 1, 0, 0.0, 0.0),
        (2016, 2018, 1, 0, 0.0, 0.0),
    ]


STORED = [line("NE1", 2017, 1), line("NE1", 2018, 2), line("NE2", 2018, 3), line("NE2", 2019, 3), line("NE3", 2017, 4), line("NE3", 2019, 4)]


def _changes(spark, root, redelivery):
    write_tables(spark, root, order_lines=STORED, redelivery=redelivery)
    return {k: tuple(r.values())[2:] for k, r in rows_by_key(customer.redelivery_status_changes(spark, root), "customer_id", "season").items()}


def test_redelivery_changes_later_seasons_too(spark, tmp_tables):
    found = _changes(spark, tmp_tables, [line("NE2", 2018, 3.0005), line("NE3", 2018, 9), line(None, 2018, 1), line("NE9", None, 1)])
    assert found == {
        ("NE1", 2018): ("retained", 2.0, "churn", 1.0),
        ("NE1", 2019): ("churn", 2.0, None, None),
        ("NE3", 2018): ("churn", 4.0, "retained", 9.0),
        ("NE3", 2019): ("regained", 4.0, "retained", 4.0),
    }


def test_the_same_lines_again_change_nothing(spark, tmp_tables):
    assert _changes(spark, tmp_tables, [r for r in reversed(STORED) if r[7] != 2017]) == {}


def test_a_new_last_season_lets_customers_churn_who_were_not_delivered(spark, tmp_tables):
    found = _changes(spark, tmp_tables, [line("NE2", 2020, 1)])
    assert found == {("NE2", 2020): (None, None, "retained", 1.0), ("NE3", 2020): (None, None, "churn", 4.0)}


def test_retailer_profile(spark, tmp_tables):
    lines = [
        line("NE1", 2017, 1, "A", date="02.09.2016", retailer="R1", region="West", area=" B "),
        line("NE2", 2017, 1, "B", date="04.09.2016", retailer="R1", region="East", area="B"),
        line("NE2", 2017, 1, "B", date="bad", retailer="R1", region="East", area=None),
        line("NE1", 2018, 2, "A", retailer="R1", region="South", area="C"),
        line("NE1", 2017, 7, "A", group="Rye", retailer="R1"),
        line("NE1", 2019, 1, "A", retailer="R2"),
    ]
    root = write_tables(spark, tmp_tables, order_lines=lines)
    found = rows_by_key(features.retailer_season_profile(spark, root), "retailer_id", "season")
    assert set(found) == {(r, s) for r in ("R1", "R2") for s in (2018, 2019)}
    first, second, idle = found["R1", 2018], found["R1", 2019], found["R2", 2019]
    assert [first[c] for c in ("active_lag1", "active_lag2", "diff_lines_lag1", "diff_lines_lag2", "products_lag1", "products_lag2", "lines_ratio")] == [1, 0, 3, None, 2, None, 1.0]
    assert [first[c] for c in ("home_region", "home_area", "home_region_code", "home_area_code", "mean_day", "max_day", "non_focus_qty")] == ["East", "B", 0, 0, 2.0, 3, 7.0]
    assert [second[c] for c in ("diff_lines_lag1", "diff_lines_lag2", "products_mean", "products_max", "home_region", "home_region_code", "home_area_code")] == [1, 2, 1.5, 2, "South", 1, 1]
    assert second["lines_ratio"] == pytest.approx(1 / 3)
    assert [idle[c] for c in ("active_lag1", "products_mean", "lines_ratio", "home_region", "home_region_code", "mean_day", "max_day", "non_focus_qty")] == [0, 0.0, 0.0, None, None, None, None, 0.0]
