"""Streaming totals: independent of batching, and restartable without double counting."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from seasonlens.operators.lines import focus_lines
from seasonlens.sources import tables
from seasonlens.sources.schemas import ORDER_LINES
from seasonlens.streaming.jobs import season_sales_totals


def _publish(part_dir, source, tag):
    """Make the Parquet files of a written part appear in the watched folder."""
    for name in sorted(os.listdir(part_dir)):
        if name.endswith(".parquet"):
            os.link(os.path.join(part_dir, name), os.path.join(source, f"{tag}-{name}"))


def test_season_sales_survive_restart(spark, sf001, tmp_path):
    source = str(tmp_path / "incoming")
    os.makedirs(source)
    lines = tables.order_lines(spark, sf001)
    parts = lines.randomSplit([1.0, 1.0, 1.0, 1.0], seed=3)
    for i, p in enumerate(parts):
        p.coalesce(2).write.parquet(str(tmp_path / f"part{i}"))
    updates, checkpoint = str(tmp_path / "updates"), str(tmp_path / "checkpoint")

    def stream():
        return spark.readStream.schema(ORDER_LINES).option("maxFilesPerTrigger", 1).parquet(source)

    _publish(str(tmp_path / "part0"), source, "p0")
    assert season_sales_totals(stream(), updates, checkpoint).count() > 0
    for i in range(1, 4):
        _publish(str(tmp_path / f"part{i}"), source, f"p{i}")
    result = sorted(season_sales_totals(stream(), updates, checkpoint).collect())
    again = sorted(season_sales_totals(stream(), updates, checkpoint).collect())
    expected = sorted(
        focus_lines(lines)
        .groupBy("customer_id", "season")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"))
        .collect()
    )
    assert [tuple(r) for r in result] == [tuple(r) for r in expected]
    assert [tuple(r) for r in again] == [tuple(r) for r in expected]
