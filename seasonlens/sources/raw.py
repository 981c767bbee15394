"""Readers for the raw exports as delivered: semicolon-separated text files.

The order-line export is UTF-8, the contact log ISO-8859-1, and the market
census a headerless two-column table.  Columns are found by their names in the
header, in any order, and cast to an explicit schema; ``names`` maps an
export's own column names to the ones used here.  Quoted fields may span lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seasonlens.sources.schemas import CONTACTS, MARKET_SIZE, ORDER_LINES


def _reader(spark: SparkSession, encoding: str) -> DataFrameReader:
    return spark.read.option("sep", ";").option("encoding", encoding).option("quote", '"').option("escape", '"')


def _read_named(spark: SparkSession, path: str, schema: StructType, encoding: str, names: dict[str, str] | None) -> DataFrame:
    """The schema's columns by header name; values that don't fit their type become null."""
    reader = _reader(spark, encoding).option("header", True).option("multiLine", True).option("lineSep", "\n")
    raw = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path).withColumnsRenamed(names or {})
    missing = [c for c in schema.fieldNames() if c not in raw.columns]
    if missing:
        raise ValueError(f"{path} has no column for {', '.join(missing)}")
    return raw.select(*(F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema))


def read_order_lines_csv(spark: SparkSession, path: str, names: dict[str, str] | None = None) -> DataFrame:
    """The order-line export; the two source-system code columns are dropped."""
    return _read_named(spark, path, ORDER_LINES, "UTF-8", names).drop("distribution_channel", "order_assignment")


def read_contacts_csv(spark: SparkSession, path: str, names: dict[str, str] | None = None) -> DataFrame:
    """The sales-contact log (ISO-8859-1 text)."""
    return _read_named(spark, path, CONTACTS, "ISO-8859-1", names)


def read_market_size_csv(spark: SparkSession, path: str) -> DataFrame:
    """The market census: area and number of farms, no header line."""
    return _reader(spark, "UTF-8").schema(MARKET_SIZE).csv(path)
