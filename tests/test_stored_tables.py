"""Stored and streamed tables: any storage, empty results, white space and early seasons."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from seasonlens.plans import campaign, loading
from seasonlens.sources import tables
from seasonlens.sources.schemas import TABLES


def _write(spark, root, name, rows):
    """Rows given as dicts; fields they leave out are null."""
    fields = TABLES[name].fieldNames()
    spark.createDataFrame([tuple(row.get(f) for f in fields) for row in rows], TABLES[name]).write.parquet(f"{root}/{name}.parquet")


def _line(**fields):
    return {"customer_id": "NE1", "product_group": "Corn", "product": "P", "order_date": "01.10.2014", "season": 2015, "quantity": 5.0, "region": "R", "sales_area": "A"} | fields


def test_ingestion_of_rejected_rows_only_gives_an_empty_table(spark, tmp_tables):
    _write(spark, tmp_tables, "order_lines", [_line(order_date="never", season=None, customer_id=None)])
    _write(spark, tmp_tables, "contacts", [{"party_id": "NE1", "contact_date": ""}])
    assert loading.ingest_order_lines(spark, tmp_tables).count() == 0
    assert loading.ingest_contacts(spark, tmp_tables).count() == 0


def test_census_areas_differ_by_more_than_white_space(spark, tmp_tables):
    _write(spark, tmp_tables, "market_size", [{"area": "North\t", "total_farms": 2}, {"area": " North ", "total_farms": 3}])
    assert [tuple(r) for r in campaign.load_market_size(spark, tmp_tables).select("area", "total_farms").collect()] == [("North", 5)]


def test_customers_of_the_first_delivered_season_are_new(spark, tmp_tables):
    _write(spark, tmp_tables, "order_lines", [_line(), _line(season=2016, order_date="01.10.2015")])
    found = {r["season"]: r["status"] for r in campaign.report_customer_status(spark, tmp_tables).collect()}
    assert found == {2015: "new", 2016: "retained"}


def test_streams_read_folders_named_by_url(spark, tmp_tables, sf001, tmp_path):
    shutil.copy(f"{sf001}/contacts.parquet", tmp_path / "one.parquet")
    whole = spark.read.parquet(str(tmp_path / "one.parquet"))
    whole.repartition(3).write.parquet(f"{tmp_tables}/contacts.parquet")
    stream = tables.stream_table(spark, f"file://{tmp_tables}", "contacts").groupBy().agg(F.count("*").alias("n"))
    query = stream.writeStream.outputMode("complete").format("memory").queryName("contacts_by_url").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("contacts_by_url").first()["n"] == whole.count()
