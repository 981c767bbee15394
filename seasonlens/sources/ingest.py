"""Loading raw exports into season-partitioned tables, with a quarantine for unusable rows.

Every input row ends up either in the cleaned table or in the quarantine with
its reason, so the two add up to the input.  Outputs are replaced as a whole
on a rerun.  Identical rows are kept: the exports have no line key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seasonlens.config import DEFAULT, Settings
from seasonlens.functions.dates import parse_dmy, season_of
from seasonlens.functions.text import trim_to_null
from seasonlens.sources.season_store import deliver
from seasonlens.sources.sinks import replace_table

ORDER_LINE_COLUMNS = [
    "customer_id",
    "retailer_id",
    "pos_id",
    "product",
    "product_group",
    "order_date",
    "season",
    "quantity",
    "region",
    "sales_area",
    "state",
]

CONTACT_COLUMNS = [
    "party_id",
    "party_type",
    "contact_date",
    "season",
    "visit",
    "phone",
    "services",
    "mail",
    "events",
    "sales_activities",
    "others",
    "region",
    "sales_area",
    "state",
]


@dataclass
class Split:
    clean: DataFrame
    quarantine: DataFrame


def order_line_reason() -> Column:
    """Why an order line cannot be loaded (first failing check), NULL when it can."""
    return (
        F.when(F.col("customer_id").isNull(), F.lit("no customer"))
        .when(F.col("season").isNull(), F.lit("no season"))
        .when(parse_dmy("order_date").isNull(), F.lit("bad date"))
    )


def split_order_lines(raw: DataFrame) -> Split:
    """Typed, tidied order lines and the rejected rows with their reason."""
    reason = order_line_reason()
    clean = raw.filter(reason.isNull()).select(
        "customer_id",
        "retailer_id",
        "pos_id",
        "product",
        "product_group",
        parse_dmy("order_date").alias("order_date"),
        "season",
        "quantity",
        "region",
        trim_to_null("sales_area").alias("sales_area"),
        trim_to_null("state").alias("state"),
    )
    quarantine = raw.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return Split(clean, quarantine)


def split_contacts(raw: DataFrame, settings: Settings = DEFAULT) -> Split:
    """Dated contacts with season and party type, and the undated rows."""
    day = parse_dmy("contact_date")
    party = F.when(F.col("party_id").startswith(settings.customer_prefix), F.lit("customer")).otherwise(F.lit("retailer"))
    clean = raw.filter(day.isNotNull()).select(
        "party_id",
        party.alias("party_type"),
        day.alias("contact_date"),
        season_of(day, settings.season_start_month).alias("season"),
        *settings.channels,
        "others",
        "region",
        trim_to_null("sales_area").alias("sales_area"),
        trim_to_null("state").alias("state"),
    )
    quarantine = raw.filter(day.isNull()).withColumn("reason", F.lit("bad date"))
    return Split(clean, quarantine)


def ingest(split: Split, out: str, quarantine_out: str) -> None:
    """Store the cleaned rows partitioned by season and the quarantine beside them."""
    replace_table(split.clean, out, partition_by="season")
    replace_table(split.quarantine, quarantine_out)


def read_ingested(spark: SparkSession, path: str, columns: list[str], schema: StructType) -> DataFrame:
    """A stored season-partitioned table with its columns in their usual order, also if it has no rows."""
    return spark.read.schema(schema).parquet(path).select(*columns)


def replace_delivered_seasons(store: str, redelivery: DataFrame) -> dict:
    """Replace every season of ``store`` that ``redelivery`` covers by the re-delivered lines.

    Other seasons are left untouched.  Re-delivered lines without a season are
    rejected and counted.  A rerun, also after a stop, gives the same table.
    """
    rejected = redelivery.filter(F.col("season").isNull()).count()
    return {"rejected": rejected, "seasons": deliver(redelivery.filter(F.col("season").isNotNull()), store)}
