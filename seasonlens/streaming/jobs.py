"""Streaming versions of the season totals and the contact label counts."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlens.config import DEFAULT, Settings
from seasonlens.operators import contacts as contact_ops
from seasonlens.operators.lines import focus_lines
from seasonlens.session import job_path
from seasonlens.sources import tables
from seasonlens.streaming.incremental import keep_totals


def _paths(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    base = job_path(spark, f"{name}-{hashlib.sha1(root.encode()).hexdigest()[:10]}")
    return f"{base}/updates", f"{base}/checkpoint"


def season_sales_totals(source: DataFrame, updates: str, checkpoint: str, settings: Settings = DEFAULT) -> DataFrame:
    """Lines and quantity of focus purchases per customer and season, kept up to date from a stream."""
    return keep_totals(
        source,
        lambda s: focus_lines(s, settings),
        ["customer_id", "season"],
        {"lines": F.count(F.lit(1)), "quantity": F.sum("quantity")},
        updates,
        checkpoint,
    )


def contact_label_totals(source: DataFrame, updates: str, checkpoint: str, settings: Settings = DEFAULT) -> DataFrame:
    """Customer contact label occurrences per season, kept up to date from a stream.

    Late or mistyped contact dates still count in their own season: the
    totals are exact counts kept in state, not windows closed by a watermark.
    """

    def prepare(s: DataFrame) -> DataFrame:
        customer = contact_ops.customer_contacts(s, settings)
        return contact_ops.occurrences(customer, settings, keep=("season",))

    return keep_totals(source, prepare, ["season", "label"], {"contacts": F.count(F.lit(1))}, updates, checkpoint)


def streaming_season_sales(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per-customer season totals of focus purchases from the order lines read as a stream."""
    updates, checkpoint = _paths(spark, root, "stream_season_sales")
    return season_sales_totals(tables.stream_table(spark, root, "order_lines"), updates, checkpoint, settings)


def streaming_contact_counts(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per-season label counts of customer contacts from the contact log read as a stream."""
    updates, checkpoint = _paths(spark, root, "stream_contact_counts")
    return contact_label_totals(tables.stream_table(spark, root, "contacts"), updates, checkpoint, settings)
