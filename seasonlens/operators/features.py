"""Feature blocks of the retention model.

Customer and retailer blocks are lag snapshots of their dense panels; the
product block is the product lifecycle and the market block the market
summary, both of the season before the target.  Blocks are joined on the
keys they describe: (customer, season), (top retailer, season), (top product,
season - 1) and (season - 1).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonlens.operators import history
from seasonlens.operators.choices import attach_previous, season_profile
from seasonlens.operators.cube import cube_totals, focus_part, other_part
from seasonlens.operators.joins import lookup_join, weighted_join
from seasonlens.operators.panel import dense_panel


def mean_max(measure: str, lags: int, prefix: str) -> dict[str, Column]:
    cols = history.lag_cols(measure, lags)
    present = reduce(lambda a, b: a + b, [c.isNotNull().cast("int") for c in cols])
    total = reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0)) for c in cols])
    return {
        f"{prefix}_mean": F.try_divide(total.cast("double"), F.nullif(present, F.lit(0)).cast("double")),
        f"{prefix}_max": F.greatest(*cols).cast("long"),
    }


def customer_block(snapshot_rows: DataFrame, lags: int, details: tuple = ()) -> DataFrame:
    """History features of customer target rows (lag columns of qty, lines, products, retailers), then the columns ``details``."""
    cols: dict[str, Column] = {}
    for measure, cast in (("qty", "double"), ("lines", "long"), ("products", "long"), ("retailers", "long")):
        for k, c in enumerate(history.lag_cols(measure, lags), start=1):
            cols[f"{measure}_lag{k}"] = c.cast(cast)
    for k, f in enumerate(history.active_flags("qty", lags), start=1):
        cols[f"is_active_lag{k}"] = f
    cols.update(history.activity_stats(lags))
    cols.update({k: v.cast("double") for k, v in history.lag_differences("qty", lags, "diff_qty").items()})
    cols.update({k: v.cast("long") for k, v in history.lag_differences("lines", lags, "diff_lines").items()})
    cols.update(history.peak_shares("qty", lags, "peak_share"))
    cols.update(mean_max("products", lags, "products"))
    cols.update(mean_max("retailers", lags, "retailers"))
    cols["qty_ratio"] = history.recent_ratio("qty")
    cols["lines_ratio"] = history.recent_ratio("lines")
    cols.update(history.loyalty_streaks(lags))
    return snapshot_rows.select("customer_id", "season", F.col("label").cast("int").alias("label"), *[c.alias(n) for n, c in cols.items()], *details)


def non_focus_history(targets: DataFrame, other_totals: DataFrame, first: int, lags: int, key: str = "customer_id") -> DataFrame:
    """Non-focus quantity and lines of each target row over its lag seasons (not before ``first``)."""
    following = F.explode(F.sequence(F.col("season") + 1, F.col("season") + lags)).alias("season")
    bought = other_totals.filter(F.col("season") >= first).select(key, following, "quantity", "lines").groupBy(key, "season")
    totals = bought.agg(F.sum("quantity").alias("non_focus_qty"), F.sum("lines").alias("non_focus_lines"))
    return targets.select(key, "season").join(totals, [key, "season"], "left").fillna(0, subset=["non_focus_qty", "non_focus_lines"])


def retailer_panel(focus_cube: DataFrame, first: int, last: int) -> DataFrame:
    """Dense retailer x season panel of focus purchases with distinct products and customers, from cube rows."""
    totals = cube_totals(focus_cube, "retailer_id", {"products": "product", "customers": "customer_id"})
    return dense_panel(totals, "retailer_id", first, last)


def retailer_block(cube: DataFrame, first: int, last: int, lags: int, prefix: str = "RET_") -> DataFrame:
    """Retailer history per (retailer, target season) for every target season after ``first`` up to ``last``.

    Home region and area and the days of purchase describe the season before the target.
    """
    focus = focus_part(cube)
    measures = {"qty": "quantity", "lines": "lines", "products": "products", "customers": "customers"}
    snap = history.lag_snapshot(retailer_panel(focus, first, last), "retailer_id", measures, lags)
    cols: dict[str, Column] = {}
    for measure, cast in (("qty", "double"), ("lines", "long"), ("products", "long"), ("customers", "long")):
        for k, c in enumerate(history.lag_cols(measure, lags), start=1):
            cols[f"{measure}_lag{k}"] = c.cast(cast)
    for k, f in enumerate(history.active_flags("qty", lags), start=1):
        cols[f"is_active_lag{k}"] = f
    cols.update(history.activity_stats(lags))
    cols.update(mean_max("products", lags, "products"))
    cols.update(mean_max("customers", lags, "customers"))
    cols.update({k: v.cast("double") for k, v in history.lag_differences("qty", lags, "diff_qty").items()})
    cols.update({k: v.cast("long") for k, v in history.lag_differences("lines", lags, "diff_lines").items()})
    cols.update(history.peak_shares("qty", lags, "peak_share"))
    cols["qty_ratio"] = history.recent_ratio("qty")
    cols["lines_ratio"] = history.recent_ratio("lines")
    cols.update(history.loyalty_streaks(lags))
    rows = snap.filter(F.col("qty_lag1").isNotNull() & F.col("retailer_id").isNotNull())
    block = rows.select("retailer_id", "season", *[c.alias(n) for n, c in cols.items()])
    block = attach_previous(block, season_profile(focus, ("region", "area", "timing"), "retailer_id"), "retailer_id")
    other = non_focus_history(rows, cube_totals(other_part(cube), "retailer_id"), first, lags, "retailer_id")
    return prefixed(block.join(other, ["retailer_id", "season"], "left"), prefix)


def attach_retailers(customers: DataFrame, retailers: DataFrame) -> DataFrame:
    """Left-join the stored retailer block to customer rows by their top retailer.

    With many retailers this shuffles the customer rows, so they should still be narrow.  A
    retailer is the top one of at most the customers that it had in that season.
    """
    return weighted_join(
        customers,
        retailers.withColumnRenamed("season", "RET_season"),
        {"top_retailer": "RET_retailer_id", "season": "RET_season"},
        "RET_customers_lag1",
        ["customer_id", "season"],
        broadcast_rows=100_000,
    )


def attach_blocks(customers: DataFrame, products: DataFrame | None, market: DataFrame | None) -> DataFrame:
    """Left-join the product and market blocks to customer rows.

    The market block has one row per season and is broadcast.  The product block may
    grow with the data, and a few products are the top ones of very many customers, so it
    goes through a size-checked, salted join, which counts it: pass a stored table.
    """
    out = customers
    if products is not None:
        shifted = products.withColumn("PROD_season", (F.col("season") + 1).cast("int")).drop("season")
        out = lookup_join(
            out,
            shifted,
            (out["top_product"] == shifted["PROD_product"]) & (out["season"] == shifted["PROD_season"]),
            broadcast_rows=100_000,
            salt_by=["customer_id", "season"],
        ).drop("PROD_product", "PROD_season")
    if market is not None:
        shifted = market.withColumn("MKT_season", (F.col("season") + 1).cast("int")).drop("season")
        out = out.join(F.broadcast(shifted), out["season"] == shifted["MKT_season"], "left").drop("MKT_season")
    return out


def prefixed(df: DataFrame, prefix: str, keep: tuple = ("season",)) -> DataFrame:
    return df.select(*[F.col(c) if c in keep else F.col(c).alias(f"{prefix}{c}") for c in df.columns])


def fill_missing(df: DataFrame) -> DataFrame:
    """Missing numbers become 0 and missing text ``none``."""
    numeric = [f.name for f in df.schema.fields if f.dataType.typeName() in ("integer", "long", "double", "float", "short", "decimal")]
    text = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.fillna(0, subset=numeric).fillna("none", subset=text)
