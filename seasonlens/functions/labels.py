"""Cleaning of contact-channel values into label lists.

A channel value may list several labels separated by ``,`` or ``;`` and carries
typing slips (``lll`` for ``ll``, a stray ``null``).  ``clean_labels`` gives the
intended list; ``clean_labels_literal`` reproduces the historical cleaning, which
only splits at a comma, turns ``a, b`` into ``a`` and ``_b`` and keeps
placeholders, so that old outputs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seasonlens.config import LABEL_PLACEHOLDERS, RAW_PLACEHOLDERS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fix_slips(c: Column) -> Column:
    return F.replace(F.replace(c, F.lit("lll"), F.lit("ll")), F.lit("null"), F.lit(""))


def clean_labels(c, placeholders=LABEL_PLACEHOLDERS) -> Column:
    """Split a channel value at ``,`` and ``;`` into tidy labels.

    Each part has ``lll`` turned into ``ll`` and ``null`` removed, is trimmed and
    has runs of spaces replaced by ``_``.  Empty parts and placeholders are
    dropped; the order of the remaining parts is kept.  NULL stays NULL.
    """
    parts = F.split(_col(c), "[,;]")
    tidy = F.transform(parts, lambda p: F.regexp_replace(F.trim(_fix_slips(p)), " +", "_"))
    drop = F.array(*[F.lit(p) for p in placeholders])
    return F.filter(tidy, lambda p: (p != F.lit("")) & ~F.array_contains(drop, p))


def clean_labels_literal(c) -> Column:
    """The historical cleaning: ``,`` to ``; ``, slips fixed, spaces to ``_``, split at ``;_``."""
    text = F.replace(_col(c), F.lit(","), F.lit("; "))
    text = F.replace(_fix_slips(text), F.lit(" "), F.lit("_"))
    return F.split(text, ";_")


def split_list(c, sep: str = ";") -> Column:
    """Plain split of a value's text at ``sep`` (no cleaning)."""
    import re

    return F.split(_col(c), re.escape(sep))


def is_placeholder(c, placeholders=RAW_PLACEHOLDERS) -> Column:
    """True when a raw channel value, trimmed, is a placeholder for "no label"."""
    return F.trim(_col(c)).isin(*placeholders)
