"""Loading the vendor's delimited exports: records that may span lines, columns found by their headers.

Fields are separated by ``;`` and may be quoted; a quoted field keeps its separators, quotes
(doubled), line breaks and outer white space.  An empty field is NULL.  One task reads a
file from its start, since only there is it known which line breaks end a record, so
large deliveries should come in several files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seasonlens.session import scratch_path
from seasonlens.sources.ingest import CONTACT_COLUMNS, ORDER_LINE_COLUMNS, Split, split_contacts, split_order_lines
from seasonlens.sources.schemas import CONTACTS, ORDER_LINES

# Headers of the territory columns, which both exports have.
TERRITORY_HEADERS = {
    "Region": "region",
    "Activity Sales Area": "sales_area",
    "Activity State": "state",
    "Activity Postal Code": "postal_code",
    "Activity City": "city",
    "Activity Political District": "political_district",
    "Activity Promoter Area": "promoter_area",
}

# Headers of the order-line export and the columns they stand for.
ORDER_LINE_HEADERS = {
    "Farmer": "customer_id",
    "Soldto": "retailer_id",
    "Shipto": "pos_id",
    "Material": "material",
    "Product": "product",
    "Product Group": "product_group",
    "Order Date": "order_date",
    "Season_year": "season",
    "Order Qty (Chg + FOC)": "quantity",
    "Distribution channel": "distribution_channel",
    "Auftragszuordnung": "order_assignment",
} | TERRITORY_HEADERS

# Headers of the sales-contact export and the columns they stand for.
CONTACT_HEADERS = {
    "SAP ID": "party_id",
    "Date": "contact_date",
    "Visit": "visit",
    "Phone": "phone",
    "Services": "services",
    "Mail": "mail",
    "Events": "events",
    "Sales Activities": "sales_activities",
    "Others": "others",
} | TERRITORY_HEADERS


def read_export(spark: SparkSession, path: str, headers: dict[str, str], required: list[str], encoding: str = "UTF-8") -> DataFrame:
    """The columns named in ``headers`` as text, in any order of the file's own; surplus columns are left out.

    ValueError names the headers of ``required`` columns that the files lack.  Files of one
    delivery must agree in their header line.
    """
    reader = spark.read.option("sep", ";").option("quote", '"').option("escape", '"').option("encoding", encoding)
    reader = reader.option("header", True).option("enforceSchema", False).option("multiLine", True).option("lineSep", "\n")
    raw = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    missing = [header for header, column in headers.items() if column in required and header not in raw.columns]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")

    def text(header: str, column: str) -> Column:
        return F.nullif(F.col(f"`{header}`"), F.lit("")).alias(column) if header in raw.columns else F.lit(None).cast("string").alias(column)

    return raw.select(*(text(header, column) for header, column in headers.items()))


def _typed(rows: DataFrame, schema: StructType) -> DataFrame:
    """Text columns in the types of ``schema``; what doesn't fit its type becomes NULL."""
    return rows.select(*(F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema), F.struct(*rows.columns).alias("exported"))


def _staged(rows: DataFrame, schema: StructType) -> DataFrame:
    """The export as a Parquet table, so that its text is parsed only once."""
    path = scratch_path(rows.sparkSession, "export")
    rows.write.parquet(path)
    return _typed(rows.sparkSession.read.schema(rows.schema).parquet(path), schema)


def _as_exported(split: Split) -> Split:
    """Rejected rows with their text as it came."""
    return Split(split.clean, split.quarantine.select("exported.*", "reason"))


def order_line_export(spark: SparkSession, path: str) -> Split:
    """Typed lines of the order-line export, and those without a customer, a season or a real date."""
    rows = read_export(spark, path, ORDER_LINE_HEADERS, ORDER_LINE_COLUMNS)
    return _as_exported(split_order_lines(_staged(rows, ORDER_LINES)))


def contact_export(spark: SparkSession, path: str) -> Split:
    """Dated contacts of the sales-contact export, which is in ISO-8859-1, and those without a real date."""
    rows = read_export(spark, path, CONTACT_HEADERS, ["party_id", "contact_date", *CONTACT_COLUMNS], "ISO-8859-1")
    return _as_exported(split_contacts(_staged(rows, CONTACTS)))
