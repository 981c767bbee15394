"""Data-quality queries over the raw exports, and state-name canonicalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlens.config import DEFAULT, Settings
from seasonlens.functions.text import state_key
from seasonlens.operators import quality as ops
from seasonlens.sources import tables


def order_line_quality_report(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Number of order lines failing each defect check."""
    return ops.order_line_checks(tables.order_lines(spark, root), settings)


def contact_quality_report(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Number of contact rows failing each defect check."""
    return ops.contact_checks(tables.contacts(spark, root), settings)


def repeated_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per season, identical order lines occurring more than once and their surplus."""
    return ops.repeated_lines(tables.order_lines(spark, root))


def season_mismatch_lines(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Order lines dated in another season than the supplied one, by both seasons."""
    return ops.season_mismatch(tables.order_lines(spark, root), settings)


def canonical_states(states: DataFrame) -> DataFrame:
    """Map each raw state spelling to a key and the key's most used spelling.

    ``states`` has one column ``state``.  The spelling counts are aggregated
    first, so the canonical choice works on distinct spellings only.
    """
    counts = (
        states.filter(F.col("state").isNotNull())
        .groupBy(F.col("state").alias("raw_state"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("state_key", state_key("raw_state"))
        .filter(F.col("state_key") != "")
    )
    best = counts.groupBy("state_key").agg(
        F.min_by("raw_state", F.struct((-F.col("rows")).alias("m"), F.col("raw_state").alias("r"))).alias("canonical")
    )
    return counts.join(best, "state_key").select("state_key", "raw_state", "rows", "canonical")


def state_name_canonical(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants of state names in order lines and contacts under one key and spelling."""
    states = tables.order_lines(spark, root).select("state").unionByName(tables.contacts(spark, root).select("state"))
    return canonical_states(states)


def with_canonical_state(df: DataFrame, canonical: DataFrame) -> DataFrame:
    """Replace ``state`` by its canonical spelling; spellings without a key stay as they are.

    ``canonical`` is the output of ``canonical_states`` (one row per raw
    spelling, a small table joined with a size-checked broadcast).
    """
    from seasonlens.operators.joins import lookup_join

    mapping = canonical.select(F.col("raw_state").alias("_raw"), F.col("canonical").alias("_canonical"))
    joined = lookup_join(df, mapping, df["state"] == mapping["_raw"])
    return joined.withColumn("state", F.coalesce(F.col("_canonical"), F.col("state"))).drop("_raw", "_canonical")
