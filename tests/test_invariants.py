"""Results do not depend on row order or file layout, and history features do not look ahead."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import normalized
from seasonlens.plans import campaign, customer, products
from seasonlens.sources import tables


def _copy_tables(spark, src, dst, lines_transform=None):
    lines = tables.order_lines(spark, src)
    if lines_transform is not None:
        lines = lines_transform(lines)
    lines.write.parquet(os.path.join(dst, "order_lines.parquet"))
    for name in ("contacts", "market_size"):
        tables.read_table(spark, src, name).write.parquet(os.path.join(dst, f"{name}.parquet"))
    return dst


def test_results_do_not_depend_on_layout(spark, sf001, tmp_path):
    shuffled = _copy_tables(
        spark, sf001, str(tmp_path), lambda df: df.withColumn("_r", F.rand(seed=11)).orderBy("_r").drop("_r").repartition(7)
    )
    for fn in (customer.customer_activity_history, customer.customer_top_choices, campaign.campaign_base, products.product_lifecycle):
        assert normalized(fn(spark, sf001).collect()) == normalized(fn(spark, shuffled).collect()), fn.__name__


def test_target_season_sales_do_not_leak_into_its_features(spark, sf001, tmp_path):
    """Doubling every quantity of the last season changes no history feature of that target season."""
    changed = _copy_tables(
        spark,
        sf001,
        str(tmp_path),
        lambda df: df.withColumn("quantity", F.when(F.col("season") == 2019, F.col("quantity") * 2).otherwise(F.col("quantity"))),
    )
    for fn in (customer.customer_activity_history, customer.lag_differences, customer.loyalty_streaks, customer.customer_top_choices):
        before = fn(spark, sf001).filter(F.col("season") == 2019).collect()
        after = fn(spark, changed).filter(F.col("season") == 2019).collect()
        assert normalized(before) == normalized(after), fn.__name__
