"""Delimited exports: line breaks, quotes and white space inside fields, any column order, rejected rows."""

from __future__ import annotations

import datetime

import pytest

from seasonlens.plans import loading

# Made-up exports with every kind of odd field.
ORDERS = '''Farmer;Season_year;Product;Product Group;Order Date;Order Qty (Chg + FOC);Soldto;Shipto;Region;Activity Sales Area;Activity State;Surplus
NE1;2019;"Two
lines";Corn;1.3.2019;2.5;R1;P1;East; Area 1 ;"";x
NE1;2019;"He said ""yes""; twice";" Corn ";01.03.2019;-1;R1;P1;;;S1;
;2019;A;Corn;01.03.2019;1;R1;P1;East;A;S;
NE2;soon;A;Corn;01.03.2019;1;R1;P1;East;A;S;
NE3;2018;A;Corn;31.02.2018;1;R1;P1;East;A;S;
NE4;2018;"A
";Corn;05.10.2017;1e1;R1;P1;East;A;S;
'''
CONTACTS = '''SAP ID;Date;Visit;Phone;Services;Mail;Events;Sales Activities;Others;Region;Activity Sales Area;Activity State
NE1;2.10.2018;Besuch;;;;;;"Grüße; bis
bald "" ";East;A;S
R7;30.02.2018;;;;;;;x;East;A;S
'''


def swapped(text, order):
    """The same records with their columns in another order; fields hold no separator of their own here."""
    return "\n".join(";".join(row.split(";")[i] for i in order) for row in text.strip().split("\n")) + "\n"


def test_order_export_keeps_odd_text(spark, tmp_path):
    file = tmp_path / "orders.csv"
    file.write_text(ORDERS, encoding="utf-8", newline="")
    rows = sorted((r["customer_id"], r["product"], r["product_group"], r["order_date"], r["season"], r["quantity"], r["region"], r["sales_area"], r["state"]) for r in _twice(loading.load_order_export, spark, str(file)))
    day = datetime.date(2019, 3, 1)
    assert rows == [
        ("NE1", 'He said "yes"; twice', " Corn ", day, 2019, -1.0, None, None, "S1"),
        ("NE1", "Two\nlines", "Corn", day, 2019, 2.5, "East", "Area 1", None),
        ("NE4", "A\n", "Corn", datetime.date(2017, 10, 5), 2018, 10.0, "East", "A", "S"),
    ]
    rejected = {(r["customer_id"], r["season"], r["reason"]) for r in spark.read.parquet(loading.quarantine_path(spark, str(file), "order_export")).collect()}
    assert rejected == {(None, "2019", "no customer"), ("NE2", "soon", "no season"), ("NE3", "2018", "bad date")}


def _twice(load, spark, path):
    first = load(spark, path).collect()
    assert sorted(map(str, load(spark, path).collect())) == sorted(map(str, first))
    return first


def test_contact_export_is_in_its_own_encoding(spark, tmp_path):
    file = tmp_path / "contacts.csv"
    file.write_bytes(CONTACTS.encode("iso-8859-1"))
    (row,) = _twice(loading.load_contact_export, spark, str(file))
    assert (row["party_id"], row["party_type"], row["season"], row["visit"], row["others"]) == ("NE1", "customer", 2019, "Besuch", 'Grüße; bis\nbald " ')
    assert [r["reason"] for r in spark.read.parquet(loading.quarantine_path(spark, str(file), "contact_export")).collect()] == ["bad date"]


def test_columns_may_come_in_any_order(spark, tmp_path):
    plain = "\n".join(r for r in ORDERS.replace('"Two\nlines"', "Two").replace('"A\n"', "A").split("\n") if "yes" not in r)
    loaded = []
    for name, order in (("a", range(12)), ("b", [11, 3, 5, 0, 2, 1, 4, 10, 9, 8, 7, 6])):
        file = tmp_path / f"{name}.csv"
        file.write_text(swapped(plain, order), encoding="utf-8")
        loaded.append(sorted(map(str, loading.load_order_export(spark, str(file)).collect())))
    assert loaded[0] == loaded[1] and len(loaded[0]) == 2


def test_a_missing_column_is_named(spark, tmp_path):
    file = tmp_path / "orders.csv"
    file.write_text(ORDERS.replace("Soldto", "Sold to"), encoding="utf-8")
    with pytest.raises(ValueError, match="Soldto"):
        loading.load_order_export(spark, str(file))
