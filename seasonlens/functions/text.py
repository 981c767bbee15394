"""Text tidying expressions for territory columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# German letters folded into plain ASCII when building a state key.
UMLAUT_FOLDS = (("ä", "ae"), ("ö", "oe"), ("ü", "ue"), ("ß", "ss"))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Text without leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def trim_to_null(c) -> Column:
    """Leading and trailing white space removed; empty text becomes NULL."""
    t = strip(c)
    return F.when(t != F.lit(""), t)


def state_key(c) -> Column:
    """Spelling-insensitive key of a state name.

    Lower case, umlauts and sharp s folded to their two-letter forms, then every
    character outside a-z removed, so case, spaces, hyphens and dots never split
    a key, while a dropped letter does.
    """
    k = F.lower(_col(c))
    for src, dst in UMLAUT_FOLDS:
        k = F.replace(k, F.lit(src), F.lit(dst))
    return F.regexp_replace(k, "[^a-z]", "")


def safe_ratio(num, den) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), F.nullif(_col(den).cast("double"), F.lit(0.0)))


def growth(current, previous) -> Column:
    """Relative change ``(current - previous) / previous``; NULL without a usable previous."""
    return safe_ratio(_col(current) - _col(previous), previous)
