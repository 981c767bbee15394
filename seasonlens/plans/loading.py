"""Loading jobs: ingest the exports by season and apply a season re-delivery.

The jobs write below the shared checkpoint folder of the session (see
``seasonlens.session``), one stable folder per input folder, so a rerun on the
same input replaces its previous output.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlens.config import DEFAULT, Settings
from seasonlens.session import job_path
from seasonlens.sources import exports, ingest, season_store, tables
from seasonlens.sources.schemas import ORDER_LINES

log = logging.getLogger(__name__)


def _out(spark: SparkSession, root: str, name: str) -> str:
    tag = hashlib.sha1(root.encode()).hexdigest()[:10]
    return job_path(spark, f"{name}-{tag}")


def ingest_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Load the order-line export by season; rows without customer, season or a valid date are quarantined."""
    out, bad = _out(spark, root, "order_lines_clean"), _out(spark, root, "order_lines_quarantine")
    split = ingest.split_order_lines(tables.order_lines(spark, root))
    ingest.ingest(split, out, bad)
    return ingest.read_ingested(spark, out, ingest.ORDER_LINE_COLUMNS, split.clean.schema)


def ingest_contacts(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Load the contact log by season with party types; undated rows are quarantined."""
    out, bad = _out(spark, root, "contacts_clean"), _out(spark, root, "contacts_quarantine")
    split = ingest.split_contacts(tables.contacts(spark, root), settings)
    ingest.ingest(split, out, bad)
    return ingest.read_ingested(spark, out, ingest.CONTACT_COLUMNS, split.clean.schema)


def load_order_export(spark: SparkSession, path: str) -> DataFrame:
    """Load the delimited order-line export at ``path`` by season; unusable lines are quarantined with their reason."""
    return _loaded(spark, path, "order_export", exports.order_line_export(spark, path), ingest.ORDER_LINE_COLUMNS)


def load_contact_export(spark: SparkSession, path: str) -> DataFrame:
    """Load the delimited sales-contact export at ``path`` by season; undated contacts are quarantined."""
    return _loaded(spark, path, "contact_export", exports.contact_export(spark, path), ingest.CONTACT_COLUMNS)


def _loaded(spark: SparkSession, path: str, name: str, split: ingest.Split, columns: list[str]) -> DataFrame:
    out = _out(spark, path, name)
    ingest.ingest(split, out, quarantine_path(spark, path, name))
    return ingest.read_ingested(spark, out, columns, split.clean.schema)


def quarantine_path(spark: SparkSession, path: str, name: str) -> str:
    """Where the rejected rows of the export at ``path`` are; ``name`` is order_export or contact_export."""
    return _out(spark, path, f"{name}_quarantine")


def stored_order_lines(spark: SparkSession, root: str) -> str:
    """The season store of the order lines below ``root``, built unless those very files are stored already."""
    lines = tables.order_lines(spark, root)
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = lines.select(file.alias("file")).distinct().agg(F.count("*").alias("n"), F.bit_xor("file").alias("mark")).first()
    store = f"{_out(spark, root, 'order_lines_store')}/{files['n']}-{(files['mark'] or 0) & (2**64 - 1):016x}"
    if not season_store.is_stored(spark, store):
        season_store.deliver(lines, store)
    return store


def replace_season_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Swap every season that the re-delivery covers into the stored order lines."""
    store = stored_order_lines(spark, root)
    result = ingest.replace_delivered_seasons(store, tables.order_redelivery(spark, root))
    log.info("replaced seasons %s; rejected %d re-delivered lines without a season", result["seasons"], result["rejected"])
    return season_store.read_stored(spark, store, ORDER_LINES)
