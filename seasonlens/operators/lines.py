"""Row selections on order lines that every analysis starts from.

Identical rows are kept everywhere: the export has no line key, so a repeated
row may be a genuine second line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonlens.config import DEFAULT, Settings
from seasonlens.functions.dates import parse_dmy
from seasonlens.functions.text import trim_to_null


def keyed(lines: DataFrame) -> DataFrame:
    """Lines that carry a customer and a season."""
    return lines.filter(F.col("customer_id").isNotNull() & F.col("season").isNotNull())


def focus_lines(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Qualifying purchases: focus group, positive quantity, customer and season known."""
    return keyed(lines).filter(
        (F.col("product_group") == F.lit(settings.focus_group)) & (F.col("quantity") > 0)
    )


def non_focus_lines(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Positive purchases outside the focus group; a missing group counts as outside."""
    return keyed(lines).filter(
        ~F.col("product_group").eqNullSafe(F.lit(settings.focus_group)) & (F.col("quantity") > 0)
    )


def report_lines(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Lines of the campaign report: focus group, free goods included, from the first report season.

    ``sales_area`` and ``state`` are trimmed with empty text as NULL and the
    order date is parsed into ``order_day``.
    """
    return (
        keyed(lines)
        .filter(
            (F.col("product_group") == F.lit(settings.focus_group))
            & (F.col("quantity") >= 0)
            & (F.col("season") >= F.lit(settings.report_first_season))
        )
        .withColumns(
            {
                "sales_area": trim_to_null("sales_area"),
                "state": trim_to_null("state"),
                "order_day": parse_dmy("order_date"),
            }
        )
    )


def season_bounds(df: DataFrame, column: str = "season") -> tuple[int | None, int | None]:
    """Smallest and largest season of ``df``: two scalars, the only values taken to the driver."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return (row["lo"], row["hi"]) if row else (None, None)
