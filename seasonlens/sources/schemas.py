"""Explicit schemas of the raw inputs; nothing is inferred at read time."""

from pyspark.sql import types as T

_S = T.StringType()

ORDER_LINES = T.StructType(
    [
        T.StructField("customer_id", _S),
        T.StructField("retailer_id", _S),
        T.StructField("pos_id", _S),
        T.StructField("material", _S),
        T.StructField("product", _S),
        T.StructField("product_group", _S),
        T.StructField("order_date", _S),
        T.StructField("season", T.IntegerType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("region", _S),
        T.StructField("sales_area", _S),
        T.StructField("state", _S),
        T.StructField("postal_code", _S),
        T.StructField("city", _S),
        T.StructField("political_district", _S),
        T.StructField("promoter_area", _S),
        T.StructField("distribution_channel", _S),
        T.StructField("order_assignment", _S),
    ]
)

CONTACTS = T.StructType(
    [
        T.StructField("party_id", _S),
        T.StructField("contact_date", _S),
        T.StructField("visit", _S),
        T.StructField("phone", _S),
        T.StructField("services", _S),
        T.StructField("mail", _S),
        T.StructField("events", _S),
        T.StructField("sales_activities", _S),
        T.StructField("others", _S),
        T.StructField("region", _S),
        T.StructField("sales_area", _S),
        T.StructField("state", _S),
        T.StructField("postal_code", _S),
        T.StructField("city", _S),
        T.StructField("political_district", _S),
        T.StructField("promoter_area", _S),
    ]
)

MARKET_SIZE = T.StructType(
    [
        T.StructField("area", _S),
        T.StructField("total_farms", T.LongType()),
    ]
)

TABLES = {
    "order_lines": ORDER_LINES,
    "order_redelivery": ORDER_LINES,
    "contacts": CONTACTS,
    "market_size": MARKET_SIZE,
}
