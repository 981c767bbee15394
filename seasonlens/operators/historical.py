"""Historical forms of a few features, for comparing with outputs produced before.

The default features fix these computations; the forms here reproduce them
exactly:

- distinct counts per season read one too high for an entity that also has
  rows in another season, and an inactive season reads 1;
- the "dominant" region or area is the alphabetically largest value;
- the top item is the largest name, paired with the largest summed quantity
  of any item (two independent maxima);
- size bands are 0, 1 and 3, and a value equal to a quartile gets no band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_per_season(lines: DataFrame, entity: str, column: str, name: str) -> DataFrame:
    """Per (entity, season) of the entity's seasons: distinct ``column`` values, historical form.

    Rows of other seasons add a blank value, so the count is one higher when
    the entity has rows in any other season.
    """
    per_season = lines.groupBy(entity, "season").agg(F.count_distinct(column).alias("_n"))
    seasons = F.count(F.lit(1)).over(Window.partitionBy(entity))
    return per_season.select(
        entity, "season", (F.col("_n") + F.when(seasons > 1, F.lit(1)).otherwise(F.lit(0))).cast("long").alias(name)
    )


def dominant_value(lines: DataFrame, entity: str, column: str, name: str) -> DataFrame:
    """Per (entity, season): the alphabetically largest value of ``column``."""
    return lines.groupBy(entity, "season").agg(F.max(column).alias(name))


def top_by_quantity(lines: DataFrame, entity: str, column: str, name: str) -> DataFrame:
    """Per (entity, season): the largest ``column`` value and, independently, the largest item quantity."""
    per_item = lines.groupBy(entity, "season", column).agg(F.sum("quantity").alias("_q"))
    return per_item.groupBy(entity, "season").agg(F.max(column).alias(name), F.max("_q").alias(f"{name}_qty"))


def size_band(rows: DataFrame, column: str, bounds: tuple[float, float]) -> DataFrame:
    """0 below the first quartile, 1 strictly between the quartiles, 3 above the third; NULL on a quartile."""
    p25, p75 = bounds
    c = F.col(column)
    band = F.when(c < F.lit(p25), F.lit(0)).when((c > F.lit(p25)) & (c < F.lit(p75)), F.lit(1)).when(c > F.lit(p75), F.lit(3))
    return rows.withColumn("size_band", band.cast("int"))
