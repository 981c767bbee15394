"""Building small hand-made tables for tests."""

from __future__ import annotations

import os

from seasonlens.sources.schemas import CONTACTS, MARKET_SIZE, ORDER_LINES


def line(customer, season, qty, product="P1", group="Corn", date=None, retailer="R1", region="East", area="A1", state="S1", pos="1"):
    """One order line with only the columns a test cares about filled in."""
    return (customer, retailer, pos, "m", product, group, date or f"15.01.{season}", season, float(qty) if qty is not None else None,
            region, area, state, None, None, None, None, "10", "Z")


def contact(party, date, visit=None, phone=None, services=None, mail=None, events=None, sales=None, region="East", area="A1"):
    return (party, date, visit, phone, services, mail, events, sales, None, region, area, "S1", None, None, None, None)


def write_tables(spark, root, order_lines=None, contacts=None, market=None, redelivery=None):
    """Write the given rows as the tables of a table folder."""
    for name, rows, schema in (
        ("order_lines", order_lines, ORDER_LINES),
        ("contacts", contacts, CONTACTS),
        ("market_size", market, MARKET_SIZE),
        ("order_redelivery", redelivery, ORDER_LINES),
    ):
        if rows is not None:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))
    return root


def rows_by_key(df, *key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}
