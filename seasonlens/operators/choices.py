"""What a customer chose in a season: top items, home territory, timing, item lists, size band.

All builders read purchase-cube rows (see ``seasonlens.operators.cube``) and
return one row per (customer, season), attached to the following target season
with ``attach_previous``.  ``season_profile`` computes the top product,
retailer and month, the home region and area and the purchase timing in one
pass: every cube row is expanded into one item per choice, the items are
totalled, and a second aggregation picks each choice, so the whole profile costs
two shuffles of already aggregated data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["customer_id", "season"]

PROFILE_KINDS = ("product", "retailer", "month", "region", "area", "timing")
ITEM_KINDS = (*PROFILE_KINDS, "total", "other")

# Columns of a season's choices, in the order of the feature table.
PROFILE_COLUMNS = (
    *("top_product", "top_product_qty", "top_retailer", "top_retailer_qty", "top_month", "top_month_qty"),
    *("home_region", "home_area", "mean_day", "max_day"),
)


def attach_previous(targets: DataFrame, per_season: DataFrame, key: str = "customer_id") -> DataFrame:
    """Joins season ``y - 1`` of ``per_season`` to each target row of season ``y``."""
    shifted = per_season.withColumn("season", (F.col("season") + 1).cast("int"))
    return targets.join(shifted, [key, "season"], "left")


def _item(kind: str) -> Column:
    """One item of a cube row: what was chosen, and the measures that decide about it."""
    bought = (F.col("quantity"), F.col("lines"), F.lit(None))
    item, (qty, n, last) = {
        "product": (F.col("product"), bought),
        "retailer": (F.col("retailer_id"), bought),
        "month": (F.lpad(F.col("month").cast("string"), 2, "0"), bought),
        "region": (F.col("region"), bought),
        "area": (F.col("sales_area"), bought),
        "timing": (F.lit(""), (F.col("day_sum"), F.col("day_n"), F.col("day_max"))),
        "total": (F.lit(""), bought),
        "other": (F.lit(""), bought),
    }[kind]
    return F.struct(
        F.lit(ITEM_KINDS.index(kind)).cast("tinyint").alias("kind"),
        item.alias("item"),
        qty.cast("double").alias("qty"),
        n.cast("long").alias("n"),
        last.cast("int").alias("last"),
    )


def _item_totals(cube: DataFrame, items: Column, key: str) -> DataFrame:
    rows = cube.select(key, "season", F.explode(items).alias("x")).select(key, "season", "x.*").filter(F.col("item").isNotNull())
    return rows.groupBy(key, "season", "kind", "item").agg(F.sum("qty").alias("qty"), F.sum("n").alias("n"), F.max("last").alias("last"))


def _on(kind: str, value: Column) -> Column:
    return F.when(F.col("kind") == ITEM_KINDS.index(kind), value)


def _choices(kinds: tuple) -> list[Column]:
    # A choice and its quantity come out of one maximum: texts make an aggregation sort its rows
    # and copy what it keeps, so it should keep little.
    aggs: list[Column] = []
    for kind, name in (("product", "top_product"), ("retailer", "top_retailer"), ("month", "top_month")):
        if kind in kinds:
            top = F.max(_on(kind, F.struct("qty", "item")))
            aggs.append((top["item"].cast("int") if kind == "month" else top["item"]).alias(name))
            aggs.append(top["qty"].alias(f"{name}_qty"))
    for kind, name in (("region", "home_region"), ("area", "home_area")):
        if kind in kinds:
            aggs.append(F.min(_on(kind, F.struct((-F.col("n")).alias("m"), F.col("item").alias("i"))))["i"].alias(name))
    if "timing" in kinds:
        days = F.nullif(F.max(_on("timing", F.col("n"))), F.lit(0)).cast("double")
        aggs.append(F.try_divide(F.max(_on("timing", F.col("qty"))), days).alias("mean_day"))
        aggs.append(F.max(_on("timing", F.col("last"))).alias("max_day"))
    return aggs


def season_profile(cube: DataFrame, kinds: tuple = PROFILE_KINDS, key: str = "customer_id") -> DataFrame:
    """Per (customer, season) the requested choices.

    product, retailer, month: largest summed quantity (``top_*`` and
    ``top_*_qty``); ties go to the larger product or retailer text and the
    later month; months of unparseable dates are left out.  region, area:
    most lines (``home_region``, ``home_area``), NULLs ignored, ties to the
    smaller text.  timing: mean and latest day within the season of dated
    lines (``mean_day``, ``max_day``).
    """
    return _item_totals(cube, F.array(*[_item(k) for k in kinds]), key).groupBy(key, "season").agg(*_choices(kinds))


def season_facts(bought: DataFrame) -> DataFrame:
    """All that the features need to know of a customer's season, in one pass over purchases or their cube.

    A customer's season is moved to one task as it is; item totals and choices follow there, so
    the many items are never shuffled.

    Focus purchases: ``lines``, ``quantity``, distinct ``products`` and ``retailers`` and the
    choices of ``season_profile``; others: ``other_quantity`` and ``other_lines``.  A measure is
    NULL in a season without such purchases.
    """
    items = F.when(F.col("focus"), F.array(*[_item(k) for k in (*PROFILE_KINDS, "total")])).otherwise(F.array(_item("other")))
    return _item_totals(bought.repartition(*KEY), items, "customer_id").groupBy(*KEY).agg(
        F.max(_on("total", F.col("n"))).alias("lines"),
        F.max(_on("total", F.col("qty"))).alias("quantity"),
        F.count(_on("product", F.lit(1))).alias("products"),
        F.count(_on("retailer", F.lit(1))).alias("retailers"),
        F.max(_on("other", F.col("qty"))).alias("other_quantity"),
        F.max(_on("other", F.col("n"))).alias("other_lines"),
        *_choices(PROFILE_KINDS),
    )


def item_lists(cube: DataFrame, key: str = "customer_id") -> DataFrame:
    """Products of the season, each with its line count and quantity, sorted by product."""
    per_item = cube.groupBy(key, "season", "product").agg(
        F.sum("lines").alias("lines"), F.sum("quantity").alias("quantity")
    )
    return per_item.groupBy(key, "season").agg(
        F.sort_array(F.collect_list(F.struct("product", "lines", "quantity"))).alias("items")
    )


def quartiles(rows: DataFrame, column: str, exact: bool = True) -> tuple[float, float]:
    """The 25th and 75th percentiles of ``column``: two scalars taken to the driver.

    ``exact`` interpolates linearly between neighbouring ranks, located with
    a distributed selection (see ``ranking.exact_quantiles``); otherwise a
    quantile sketch with a rank error far below one percent is used, whose
    memory does not grow with the input.
    """
    if exact:
        from seasonlens.operators.ranking import exact_quantiles

        p25, p75 = exact_quantiles(rows, column, [0.25, 0.75])
        return (p25, p75)
    q = F.percentile_approx(F.col(column), [0.25, 0.75], 20000)
    row = rows.agg(q.alias("q")).first()
    values = row["q"] if row else None
    if not values:
        return (None, None)
    return float(values[0]), float(values[1])


def size_band(rows: DataFrame, column: str, exact: bool = True, bounds: tuple[float, float] | None = None) -> DataFrame:
    """0 below the first quartile, 3 above the third, 1 in between (quartile values included).

    ``bounds`` reuses quartiles fitted elsewhere, e.g. on the training rows.
    """
    p25, p75 = bounds or quartiles(rows, column, exact)
    c = F.col(column)
    band = F.when(c < F.lit(p25), F.lit(0)).when(c > F.lit(p75), F.lit(3)).otherwise(F.lit(1))
    return rows.withColumn("size_band", band.cast("int"))
