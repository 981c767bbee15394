"""Contact-log queries: flags, counts, monthly bars, label cleaning and timing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlens.config import DEFAULT, Settings
from seasonlens.functions.dates import parse_dmy
from seasonlens.functions.labels import clean_labels, clean_labels_literal
from seasonlens.operators import contacts as ops
from seasonlens.operators.lines import focus_lines
from seasonlens.sources import tables


def _customer_contacts(spark: SparkSession, root: str, settings: Settings) -> DataFrame:
    return ops.customer_contacts(tables.contacts(spark, root), settings)


def contact_flags(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Which channel and label combinations each customer was contacted with per season."""
    return ops.contact_flags(_customer_contacts(spark, root, settings), settings)


def contact_flags_previous_season(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """For each training row (customer, target season), the flags of the season before.

    Unlike target-season flags these are known before the target season
    starts, so they can be used at scoring time.
    """
    from seasonlens.plans.customer import customer_history

    h = customer_history(tables.order_lines(spark, root), settings)
    targets = h.targets().select("customer_id", "season")
    flags = ops.contact_flags(_customer_contacts(spark, root, settings), settings)
    shifted = flags.withColumn("season", (F.col("season") + 1).cast("int"))
    return targets.join(shifted, ["customer_id", "season"], "inner").select(
        "customer_id", "season", "channel", "label"
    )


def contact_counts(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Contacts per customer, season, territory and label, summed across channels."""
    occ = ops.occurrences(
        _customer_contacts(spark, root, settings), settings, keep=("customer_id", "season", "region", "sales_area")
    )
    return occ.groupBy("customer_id", "season", "region", "sales_area", "label").agg(
        F.count(F.lit(1)).alias("contacts")
    )


def monthly_contacts(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Customer contacts per season, calendar month and label."""
    c = _customer_contacts(spark, root, settings).withColumn("month", F.month("contact_day"))
    occ = ops.occurrences(c, settings, keep=("season", "month"))
    return occ.groupBy("season", "month", "label").agg(F.count(F.lit(1)).alias("contacts"))


def clean_contact_labels(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Every distinct raw channel value with its cleaned labels, intended and historical."""
    values = ops.channel_values(tables.contacts(spark, root), settings)
    counted = values.groupBy("channel", F.col("value").alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(
        "channel",
        "raw_value",
        "rows",
        clean_labels("raw_value").alias("labels"),
        clean_labels_literal("raw_value").alias("labels_literal"),
    )


def contact_order_timing(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Whether a customer's first contact of a season came on or after the first focus order."""
    lines = focus_lines(tables.order_lines(spark, root), settings).withColumn("order_day", parse_dmy("order_date"))
    orders = (
        lines.filter(F.col("order_day").isNotNull())
        .groupBy("customer_id", "season")
        .agg(F.min("order_day").alias("first_order"))
    )
    first_contact = (
        _customer_contacts(spark, root, settings)
        .groupBy("customer_id", "season")
        .agg(F.min("contact_day").alias("first_contact"))
    )
    return orders.join(first_contact, ["customer_id", "season"], "left").select(
        "customer_id",
        "season",
        "first_order",
        "first_contact",
        (F.col("first_contact") >= F.col("first_order")).cast("int").alias("contact_after_order"),
    )
