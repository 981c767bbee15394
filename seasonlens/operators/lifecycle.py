"""Customer lifecycle: new, retained, regained and churned customers per season."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonlens.config import STATUSES
from seasonlens.functions.text import growth, safe_ratio
from seasonlens.operators.panel import entity_window


def lifecycle_status(panel: DataFrame, entity: str = "customer_id", churn_quantity: str = "previous") -> DataFrame:
    """First match wins for each season after the first of the panel.

    churn: inactive now, active last season; retained: active in both;
    regained: active now and in some season before last; new: active now.
    Inactive in both seasons gives no row.  ``quantity`` is the season's
    quantity, or for churn last season's (``churn_quantity='previous'``) or 0
    (``'zero'``).
    """
    w = entity_window(entity)
    prev_active = F.lag("active", 1).over(w)
    earlier = F.max("active").over(w.rowsBetween(Window.unboundedPreceding, -2))
    prev_qty = F.lag("quantity", 1).over(w)
    staged = panel.withColumns(
        {"_prev": prev_active, "_earlier": F.coalesce(earlier, F.lit(0)), "_prev_qty": prev_qty}
    ).filter(F.col("_prev").isNotNull())
    status = (
        F.when((F.col("active") == 0) & (F.col("_prev") == 1), F.lit("churn"))
        .when((F.col("active") == 1) & (F.col("_prev") == 1), F.lit("retained"))
        .when((F.col("active") == 1) & (F.col("_earlier") == 1), F.lit("regained"))
        .when(F.col("active") == 1, F.lit("new"))
    )
    churn_qty = F.col("_prev_qty") if churn_quantity == "previous" else F.lit(0.0)
    qty = F.when(status == "churn", churn_qty).otherwise(F.col("quantity")).cast("double")
    return staged.select(entity, "season", status.alias("status"), qty.alias("quantity")).filter(
        F.col("status").isNotNull()
    )


def status_summary(status: DataFrame, first_target: int, last: int) -> DataFrame:
    """Per season and status: customers and sum / mean / max / min of quantity.

    Every season ``first_target..last`` and every status gets a row; a status no
    customer has is all NULL.  The spine is a fixed small grid built on the
    executors (seasons x four statuses).
    """
    agg = status.groupBy("season", "status").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("quantity").alias("qty_sum"),
        F.avg("quantity").alias("qty_mean"),
        F.max("quantity").alias("qty_max"),
        F.min("quantity").alias("qty_min"),
    )
    spark = status.sparkSession
    grid = spark.range(first_target, last + 1).select(F.col("id").cast("int").alias("season")).select(
        "season", F.explode(F.array(*[F.lit(s) for s in STATUSES])).alias("status")
    )
    return grid.join(agg, ["season", "status"], "left").select(
        "season", "status", "customers", "qty_sum", "qty_mean", "qty_max", "qty_min"
    )


def cohort_triangle(panel: DataFrame, entity: str = "customer_id") -> DataFrame:
    """Per first active season and season from then on: customers won, those active and their quantity.

    The panel has a row for every entity and season, so cells in which nobody is active are there too.
    """
    cohort = F.min(F.when(F.col("active") == 1, F.col("season"))).over(Window.partitionBy(entity))
    cells = panel.withColumn("cohort", cohort).filter(F.col("season") >= F.col("cohort")).groupBy("cohort", "season")
    found = cells.agg(F.count(F.lit(1)).alias("cohort_customers"), F.sum("active").alias("active_customers"), F.sum("quantity").alias("quantity"))
    return found.withColumn("retention", F.col("active_customers") / F.col("cohort_customers"))


def status_changes(before: DataFrame, after: DataFrame, entity: str = "customer_id", tolerance: float = 0.001) -> DataFrame:
    """Rows of two status tables that only one has, or whose status or quantity differs by more than ``tolerance``."""
    key = [entity, "season"]
    sides = [t.select(*key, F.col("status").alias(f"status_{n}"), F.col("quantity").alias(f"quantity_{n}")) for t, n in ((before, "before"), (after, "after"))]
    same = F.col("status_before").eqNullSafe(F.col("status_after")) & (F.abs(F.col("quantity_before") - F.col("quantity_after")) <= tolerance)
    return sides[0].join(sides[1], key, "full").filter(~F.coalesce(same, F.lit(False)))


def market_summary(summary: DataFrame) -> DataFrame:
    """One row per season: the status summary side by side, growth and churn ratios."""
    measures = ["customers", "qty_sum", "qty_mean", "qty_max", "qty_min"]
    wide = summary.groupBy("season").agg(
        *[
            F.max(F.when(F.col("status") == s, F.col(m))).alias(f"{s}_{m}")
            for s in STATUSES
            for m in measures
        ]
    )
    # Growth compares each season with the season before: a join of the
    # one-row-per-season table with itself shifted by one season.
    grown = [f"{s}_{m}" for s in STATUSES for m in ("customers", "qty_sum")]
    previous = wide.select((F.col("season") + 1).alias("season"), *[F.col(c).alias(f"_prev_{c}") for c in grown])
    wide = wide.join(previous, "season", "left")
    cols: dict[str, Column] = {f"{c}_vs_previous": growth(F.col(c), F.col(f"_prev_{c}")) for c in grown}
    others = F.coalesce(F.col("new_customers"), F.lit(0)) + F.coalesce(F.col("retained_customers"), F.lit(0)) + F.coalesce(
        F.col("regained_customers"), F.lit(0)
    )
    others = F.when(
        F.col("new_customers").isNull() & F.col("retained_customers").isNull() & F.col("regained_customers").isNull(),
        F.lit(None),
    ).otherwise(others)
    cols["churn_vs_retained"] = safe_ratio("churn_customers", "retained_customers")
    cols["churn_vs_others"] = safe_ratio(F.col("churn_customers"), others)
    return wide.withColumns(cols).drop(*[f"_prev_{c}" for c in grown])
