"""Entity-by-season panels.

``season_totals`` aggregates lines to one row per (entity, season) with partial
(map-side) aggregation, so a very large customer costs no more than a small one
after the first stage.  ``dense_panel`` then gathers each entity's few season
rows (the season span is short and fixed) and lays them out on the full season
spine with zeros for inactive seasons.  Both steps key on the entity, so the
windows that follow need no further exchange.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def season_totals(lines: DataFrame, entity: str, distinct: Mapping[str, str] | None = None) -> DataFrame:
    """Per (entity, season): ``lines`` count, summed ``quantity`` and distinct counts.

    ``distinct`` maps an output name to the column whose distinct values are counted.
    """
    aggs = [F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity")]
    for name, column in (distinct or {}).items():
        aggs.append(F.count_distinct(column).alias(name))
    return lines.groupBy(entity, "season").agg(*aggs)


def _zero_like(dtype: str) -> Column:
    return F.lit(0.0) if dtype in ("double", "float") or dtype.startswith("decimal") else F.lit(0).cast(dtype)


def dense_panel(totals: DataFrame, entity: str, first: int, last: int, details: tuple = ()) -> DataFrame:
    """Every entity of ``totals`` on every season ``first..last``; inactive seasons are 0.

    Adds ``active`` = 1 when the entity has lines in the season.  Columns named in ``details``
    describe a season's purchases and stay NULL where there are none.
    """
    measures = [(f.name, f.dataType.simpleString()) for f in totals.schema.fields if f.name not in (entity, "season")]
    by_entity = totals.groupBy(entity).agg(
        F.map_from_entries(F.collect_list(F.struct("season", F.struct(*[m for m, _ in measures])))).alias("_m")
    )
    spine = by_entity.select(entity, "_m", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("season"))
    cell = F.try_element_at(F.col("_m"), F.col("season"))
    cols = [(cell[m] if m in details else F.coalesce(cell[m], _zero_like(t))).alias(m) for m, t in measures]
    return spine.select(entity, F.col("season").cast("int").alias("season"), *cols).withColumn(
        "active", (F.col("lines") > 0).cast("int")
    )


def entity_window(entity: str) -> Window:
    return Window.partitionBy(entity).orderBy("season")


def season_matrix(totals: DataFrame, entity: str, measure: str, seasons: list[int]) -> DataFrame:
    """Wide export: one row per entity, one column per season, zeros for gaps."""
    wide = totals.groupBy(entity).pivot("season", seasons).agg(F.sum(measure))
    return wide.fillna(0, subset=[str(s) for s in seasons])
