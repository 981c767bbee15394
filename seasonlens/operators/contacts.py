"""Sales contacts: customer contacts, their seasons and their cleaned labels.

An occurrence is one (contact row, channel, label).  Channels are unpivoted
and labels exploded inside the scan stage, so occurrences never cost a shuffle
of their own; identical contact rows stay separate, since the log has no
contact key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonlens.config import DEFAULT, Settings
from seasonlens.functions.dates import parse_dmy, season_of
from seasonlens.functions.labels import clean_labels
from seasonlens.functions.text import trim_to_null
from seasonlens.operators.joins import lookup_join
from seasonlens.operators.ranking import dense_codes


def customer_contacts(contacts: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Contacts of customers (id prefix) with a parseable date; adds ``contact_day`` and ``season``."""
    day = parse_dmy("contact_date")
    return (
        contacts.filter(F.col("party_id").startswith(settings.customer_prefix))
        .withColumn("contact_day", day)
        .filter(F.col("contact_day").isNotNull())
        .withColumns(
            {
                "customer_id": F.col("party_id"),
                "season": season_of("contact_day", settings.season_start_month),
                "sales_area": trim_to_null("sales_area"),
            }
        )
    )


def channel_values(contacts: DataFrame, settings: Settings = DEFAULT, keep: tuple = ()) -> DataFrame:
    """One row per (contact row, channel) with a non-null value: columns ``keep``, channel, value."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("channel"), F.col(c).alias("value")) for c in settings.channels])
    ).alias("cv")
    return (
        contacts.select(*keep, pairs)
        .select(*keep, F.col("cv.channel").alias("channel"), F.col("cv.value").alias("value"))
        .filter(F.col("value").isNotNull())
    )


def occurrences(contacts: DataFrame, settings: Settings = DEFAULT, keep: tuple = ()) -> DataFrame:
    """One row per (contact row, channel, cleaned label); a label repeated within one value counts once."""
    values = channel_values(contacts, settings, keep)
    return values.select(*keep, "channel", F.explode(F.array_distinct(clean_labels("value"))).alias("label"))


def contact_flags(customer: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct (customer, season, channel, label) the customer was contacted with."""
    occ = occurrences(customer, settings, keep=("customer_id", "season"))
    return occ.distinct()


def flag_vocabulary(flags: DataFrame) -> DataFrame:
    """(channel, label, place) of every combination in ``flags``, numbered from 0 by name."""
    names = flags.select(F.lit("flags").alias("column_name"), F.to_json(F.struct("channel", "label")).alias("value"))
    coded = dense_codes(names)
    parts = F.from_json("value", "channel string, label string")
    return coded.select(parts.alias("x"), F.col("code").alias("place")).select("x.channel", "x.label", "place")


def flag_places(flags: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(customer_id, season, places): the places of all combinations of a customer's season that ``vocabulary`` has."""
    known = lookup_join(flags, vocabulary, ["channel", "label"], "inner", salt_by=["customer_id", "season"])
    return known.groupBy("customer_id", "season").agg(F.sort_array(F.collect_set("place")).alias("places"))


def flag_vector(places: Column, size: int) -> Column:
    """A sparse vector of ``size`` flags with 1 at ``places``, in the form in which vectors are stored; NULL has no flag."""
    places = F.coalesce(places, F.array().cast("array<int>"))
    return F.struct(F.lit(0).cast("tinyint").alias("type"), F.lit(size).alias("size"), places.alias("indices"), F.transform(places, lambda _: F.lit(1.0)).alias("values"))
