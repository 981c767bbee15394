"""Historical feature forms on the small hand-derived cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from seasonlens.functions.labels import split_list
from seasonlens.operators import historical


def _lines(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, season int, product string, region string, quantity double")


def test_distinct_products_historical_form(spark):
    lines = _lines(spark, [("NE1", 2018, "A", "E", 1.0), ("NE1", 2018, "B", "E", 1.0), ("NE1", 2019, "A", "E", 1.0)])
    got = {r.season: r.products for r in historical.distinct_per_season(lines, "customer_id", "product", "products").collect()}
    assert got == {2018: 3, 2019: 2}


def test_dominant_region_historical_form(spark):
    lines = _lines(spark, [("NE1", 2018, "A", "East", 1.0), ("NE1", 2018, "A", "East", 1.0), ("NE1", 2018, "A", "West", 1.0)])
    assert historical.dominant_value(lines, "customer_id", "region", "region").first().region == "West"


def test_top_product_historical_form(spark):
    lines = _lines(spark, [("NE1", 2018, "A", "E", 9.0), ("NE1", 2018, "B", "E", 1.0)])
    row = historical.top_by_quantity(lines, "customer_id", "product", "top_product").first()
    assert (row.top_product, row.top_product_qty) == ("B", 9.0)


def test_size_band_historical_form(spark):
    rows = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 5)], "q double")
    got = [r.size_band for r in historical.size_band(rows, "q", (2.0, 4.0)).orderBy("q").collect()]
    assert got == [0, None, 1, None, 3]


def test_split_list(spark):
    df = spark.createDataFrame([("a;b",), ("a.b;c",)], "v string")
    assert [r[0] for r in df.select(split_list(F.col("v"))).collect()] == [["a", "b"], ["a.b", "c"]]
