"""One aggregation of the order lines that feeds every customer, retailer and product feature.

The purchase cube holds positive purchases with a customer and a season,
totalled per (customer, season, focus flag, product, retailer, region, sales
area, order month).  It is built with map-side partial aggregation, so a
customer holding a large share of all lines is already collapsed before the
shuffle, and it is much smaller than the lines.  The feature builders read the
cube instead of rescanning the lines; when several of them run together the
cube is stored once and read many times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonlens.config import DEFAULT, Settings
from seasonlens.functions.dates import days_into_season, parse_dmy
from seasonlens.functions.text import trim_to_null
from seasonlens.operators.lines import keyed

CUBE_KEY = ["customer_id", "season", "focus", "product", "retailer_id", "region", "sales_area", "month"]


def purchases(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Positive purchases, each with the columns of a cube row of its own."""
    day = parse_dmy("order_date")
    into_season = days_into_season(day, F.col("season"), settings.season_start_month)
    return keyed(lines).filter(F.col("quantity") > 0).select(
        "customer_id",
        "season",
        F.col("product_group").eqNullSafe(F.lit(settings.focus_group)).alias("focus"),
        "product",
        "retailer_id",
        "region",
        trim_to_null("sales_area").alias("sales_area"),
        F.month(day).alias("month"),
        F.lit(1).cast("long").alias("lines"),
        "quantity",
        into_season.alias("day_sum"),
        into_season.isNotNull().cast("long").alias("day_n"),
        into_season.alias("day_max"),
    )


def purchase_cube(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Positive purchases totalled per cube key.

    Measures: ``lines`` (identical rows counted), ``quantity``, and for lines
    with a parseable order date ``day_sum``, ``day_n`` and ``day_max`` (days
    since the start of the line's season).
    """
    totals = [F.sum(c).alias(c) for c in ("lines", "quantity", "day_sum", "day_n")]
    return purchases(lines, settings).groupBy(*CUBE_KEY).agg(*totals, F.max("day_max").alias("day_max"))


def focus_part(cube: DataFrame) -> DataFrame:
    return cube.filter(F.col("focus"))


def other_part(cube: DataFrame) -> DataFrame:
    return cube.filter(~F.col("focus"))


def cube_totals(cube: DataFrame, entity: str, distinct: dict[str, str] | None = None) -> DataFrame:
    """Per (entity, season): ``lines``, ``quantity`` and distinct counts, from cube rows."""
    aggs = [F.sum("lines").alias("lines"), F.sum("quantity").alias("quantity")]
    for name, column in (distinct or {}).items():
        aggs.append(F.count_distinct(column).alias(name))
    return cube.groupBy(entity, "season").agg(*aggs)
