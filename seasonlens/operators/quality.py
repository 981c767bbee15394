"""Data-quality checks that gate loading.

Row-level defects are counted where the rows are read.  Surplus copies are found by the
rows' hashes first, so that whole rows are only shuffled where they may be repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonlens.config import DEFAULT, Settings
from seasonlens.functions.text import strip
from seasonlens.functions.dates import parse_dmy, season_end, season_of, season_start
from seasonlens.functions.labels import is_placeholder
from seasonlens.operators.joins import lookup_join
from seasonlens.session import stored


def repeated_groups(df: DataFrame) -> DataFrame:
    """Rows that occur more than once (NULLs equal to NULLs), each one time with its multiplicity ``_n``.

    Equal rows have equal hashes, so only rows whose hash occurs again are compared in full.
    """
    mark = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    again = stored(df.groupBy(mark.alias("_mark")).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("_mark"))
    suspects = lookup_join(df.withColumn("_mark", mark), again, ["_mark"], "left_semi").drop("_mark")
    return suspects.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)


def _report(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    failing = df.agg(*[F.count_if(cond).alias(name) for name, cond in checks.items()])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).alias("rows")) for c in checks]))
    surplus = F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long")
    repeated = repeated_groups(df).agg(surplus.alias("rows")).select(F.lit("repeated_row").alias("check"), "rows")
    return failing.select(stacked.alias("x")).select("x.check", "x.rows").unionByName(repeated)


def order_line_checks(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Rows failing each check of the order-line export (a row may fail several)."""
    day = parse_dmy("order_date")
    start, end = season_start("season", settings.season_start_month), season_end("season", settings.season_start_month)
    checks = {
        "null_customer": F.col("customer_id").isNull(),
        "null_season": F.col("season").isNull(),
        "null_group": F.col("product_group").isNull(),
        "bad_date": day.isNull(),
        "date_outside_season": day.isNotNull() & F.col("season").isNotNull() & ((day < start) | (day > end)),
        "zero_quantity": F.col("quantity") == 0,
        "negative_quantity": F.col("quantity") < 0,
        "blank_area": F.col("sales_area").isNull() | (strip("sales_area") == ""),
    }
    return _report(lines, {k: F.coalesce(v, F.lit(False)) for k, v in checks.items()})


def contact_checks(contacts: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Rows failing each check of the contact log."""
    channels = [F.col(c) for c in settings.channels]
    placeholder = [F.coalesce(is_placeholder(c), F.lit(False)) for c in channels]
    real = [c.isNotNull() & ~p for c, p in zip(channels, placeholder)]
    checks = {
        "bad_date": parse_dmy("contact_date").isNull(),
        "retailer_party": ~F.coalesce(F.col("party_id").startswith(settings.customer_prefix), F.lit(False)),
        "no_label": ~F.greatest(*[r.cast("int") for r in real]).cast("boolean"),
        "placeholder": F.greatest(*[p.cast("int") for p in placeholder]).cast("boolean"),
        "multi_label": F.greatest(*[(r & c.rlike("[,;]")).cast("int") for c, r in zip(channels, real)]).cast("boolean"),
    }
    return _report(contacts, {k: F.coalesce(v, F.lit(False)) for k, v in checks.items()})


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Per season, groups of identical rows with two or more copies and their surplus."""
    return repeated_groups(lines).groupBy("season").agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum(F.col("_n") - 1).cast("long").alias("surplus_rows"),
        F.sum((F.col("_n") - 1) * F.col("quantity")).alias("surplus_quantity"),
    )


def season_mismatch(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Lines whose order date falls in another season than the supplied one."""
    day = parse_dmy("order_date")
    dated = lines.filter(F.col("season").isNotNull()).withColumn("date_season", season_of(day, settings.season_start_month))
    return (
        dated.filter(F.col("date_season").isNotNull() & (F.col("date_season") != F.col("season")))
        .groupBy("season", "date_season")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"))
    )
