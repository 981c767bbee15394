"""Product queries: lifecycle, reach and regional leadership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlens.config import DEFAULT, Settings
from seasonlens.operators import products as ops
from seasonlens.operators.lines import focus_lines, keyed, season_bounds
from seasonlens.operators.panel import season_totals
from seasonlens.sources import tables


def _focus(spark: SparkSession, root: str, settings: Settings) -> DataFrame:
    return focus_lines(tables.order_lines(spark, root), settings)


def product_lifecycle(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per focus product and season: quantity, age, running peak, phase and share of the season."""
    focus = _focus(spark, root, settings)
    first, last = season_bounds(focus)
    return ops.product_lifecycle(season_totals(focus, "product"), first, last, settings)


def _reach_lines(spark: SparkSession, root: str) -> DataFrame:
    return keyed(tables.order_lines(spark, root)).filter(F.col("quantity") > 0)


def product_reach(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers, retailers and points of sale per product, group and season."""
    return ops.product_reach(_reach_lines(spark, root))


def product_reach_approx(spark: SparkSession, root: str) -> DataFrame:
    """Product reach with sketch-based distinct counts (bounded memory per group)."""
    return ops.product_reach(_reach_lines(spark, root), approximate=True)


def active_customers_approx(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Approximate active focus customers and exact focus lines per season and region."""
    focus = _focus(spark, root, settings)
    return focus.groupBy("season", "region").agg(
        F.least(F.approx_count_distinct("customer_id", 0.01), F.count(F.lit(1))).alias("customers"),
        F.count(F.lit(1)).alias("lines"),
    )


def top_region_per_product(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per focus product, the region with the most focus lines per season and overall."""
    return ops.top_region_per_product(_focus(spark, root, settings))


def leading_region(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per season, the region that leads for the most focus products."""
    return ops.leading_region(_focus(spark, root, settings))
