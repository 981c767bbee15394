"""Physical plans: no Python evaluation, filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import pytest

from seasonlens.plans import campaign, contacts, customer, products


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn",
    [customer.customer_activity_history, customer.customer_lifecycle_status, campaign.campaign_base, contacts.contact_counts, products.product_lifecycle],
)
def test_no_python_in_plans(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_focus_filter_and_pruning_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = _plan(customer.customer_activity_history(spark, sf001))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "GreaterThan(quantity,0.0)" in scan and "IsNotNull(customer_id)" in scan
    read = scan.split("FileScan parquet [")[1].split("]")[0]
    assert set(read.replace(" ", "").split(",")) and "material" not in read and "order_date" not in read
