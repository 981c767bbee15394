"""Joins of a large table to a keyed lookup whose keys may be very unequally used.

A lookup (one row per key, such as retailer features per (retailer, season))
is broadcast only when its measured row count is below a limit.  Beyond that
limit the large side is spread over ``buckets`` random salt values and each
lookup row is copied once per bucket, so a key carried by a third of the large
side is split over that many tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of a narrow lookup (a key and a few values) that are broadcast; wide lookups pass a lower limit.
BROADCAST_ROWS = 1_000_000


def lookup_join(
    large: DataFrame,
    lookup: DataFrame,
    on: Column | list[str],
    how: str = "left",
    broadcast_rows: int = BROADCAST_ROWS,
    buckets: int = 32,
    lookup_rows: int | None = None,
    salt_by: list[str] | None = None,
) -> DataFrame:
    """Join ``large`` to ``lookup`` with a size-checked broadcast, salting the large side otherwise.

    ``on`` is a list of shared column names or a join condition between the
    two frames.  ``lookup_rows`` passes a row count known elsewhere;
    otherwise the lookup is counted, so it should be cheap to compute (a
    checkpointed or small aggregated table).  The salt is a hash of
    ``salt_by`` (default: every column of ``large``), so a recomputed task
    after a lost executor assigns the same buckets.
    """
    rows = lookup.count() if lookup_rows is None else lookup_rows
    if rows < broadcast_rows:
        return large.join(F.broadcast(lookup), on, how)
    salt_cols = [F.col(f"`{c}`") for c in (salt_by or large.columns)]
    salted_large = large.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(buckets)).cast("int"))
    salted_lookup = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    if isinstance(on, list):
        condition = on + ["_salt"]
    else:
        condition = on & (salted_large["_salt"] == salted_lookup["_salt"])
    joined = salted_large.join(salted_lookup, condition, how)
    if isinstance(on, list):
        return joined.drop("_salt")
    return joined.drop(salted_large["_salt"]).drop(salted_lookup["_salt"])


def weighted_join(
    large: DataFrame, lookup: DataFrame, keys: dict[str, str], weight: str, salt_by: list[str], broadcast_rows: int = BROADCAST_ROWS, rows_per_copy: int = 50_000
) -> DataFrame:
    """Left join of ``large`` to a stored ``lookup``, for keys whose share of ``large`` is roughly known.

    ``keys`` maps columns of ``large`` to those of ``lookup``, which are dropped.  The column ``weight`` of
    ``lookup`` says how many rows of ``large`` may have its key.  Beyond ``broadcast_rows`` only rows
    heavier than ``rows_per_copy`` are copied, so a wide lookup hardly grows.  Each task holds
    its part of the lookup in memory and lets the rows of ``large`` pass without sorting them.
    """
    match = [F.col(a) == F.col(b) for a, b in keys.items()]
    if lookup.count() < broadcast_rows:
        return large.join(F.broadcast(lookup), match, "left").drop(*keys.values())
    copies = F.ceil(F.coalesce(F.col(weight), F.lit(0)) / rows_per_copy).cast("int")
    heavy = lookup.select(*keys.values(), copies.alias("_copies")).filter(F.col("_copies") > 1)
    salt = F.pmod(F.xxhash64(*salt_by), F.coalesce(F.col("_copies"), F.lit(1))).cast("int")
    salted = large.join(F.broadcast(heavy), match, "left").withColumn("_salt", salt).drop("_copies", *keys.values())
    copied = lookup.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.greatest(copies, F.lit(1)) - 1)))
    return salted.join(copied.hint("shuffle_hash"), [*match, F.col("_salt") == F.col("_copy")], "left").drop("_salt", "_copy", *keys.values())
