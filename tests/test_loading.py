"""Ingestion keeps every row (cleaned or quarantined); season re-delivery is idempotent."""

from __future__ import annotations

import os

import pytest
from helpers import line, write_tables

from seasonlens.plans import loading
from seasonlens.sources import ingest, season_store, tables
from seasonlens.sources.raw import read_contacts_csv, read_order_lines_csv
from seasonlens.sources.schemas import ORDER_LINES


def test_ingest_order_lines_adds_up_and_replaces(spark, sf001, tmp_path):
    raw = tables.order_lines(spark, sf001)
    split = ingest.split_order_lines(raw)
    out, bad = str(tmp_path / "clean"), str(tmp_path / "bad")
    ingest.ingest(split, out, bad)
    ingest.ingest(split, out, bad)
    clean = spark.read.parquet(out)
    quarantine = spark.read.parquet(bad)
    assert clean.count() + quarantine.count() == raw.count()
    assert set(r.reason for r in quarantine.select("reason").distinct().collect()) <= {"no customer", "no season", "bad date"}
    assert os.path.isdir(os.path.join(out, "season=2019"))


def test_ingest_contacts_adds_up(spark, sf001, tmp_path):
    raw = tables.contacts(spark, sf001)
    split = ingest.split_contacts(raw)
    assert split.clean.count() + split.quarantine.count() == raw.count()
    types = {r.party_type for r in split.clean.select("party_type").distinct().collect()}
    assert types <= {"customer", "retailer"}


def test_replace_season_is_idempotent(spark, tmp_path):
    old = [line("NE1", 2018, 1), line("NE1", 2019, 2), line("NE2", 2019, 3), line("NE3", None, 4)]
    new = [line("NE1", 2019, 5), line("NE1", 2019, 5), line("NE9", None, 7)]
    root = write_tables(spark, str(tmp_path / "t"), order_lines=old, redelivery=new)
    store = str(tmp_path / "store")
    season_store.deliver(tables.order_lines(spark, root), store)
    first = ingest.replace_delivered_seasons(store, tables.order_redelivery(spark, root))
    snapshot = _stored(spark, store)
    second = ingest.replace_delivered_seasons(store, tables.order_redelivery(spark, root))
    assert first == second == {"rejected": 1, "seasons": [2019]}
    assert snapshot == _stored(spark, store) == sorted([("NE1", 2018, 1.0), ("NE1", 2019, 5.0), ("NE1", 2019, 5.0), ("NE3", None, 4.0)])


def _stored(spark, store):
    return sorted((r.customer_id, r.season, r.quantity) for r in season_store.read_stored(spark, store, ORDER_LINES).collect())


@pytest.mark.parametrize("step", ["write_lines", "list_seasons"])
def test_a_stopped_replacement_leaves_the_old_season(spark, tmp_path, monkeypatch, step):
    old, new = (spark.createDataFrame(rows, ORDER_LINES) for rows in ([line("NE1", 2018, 1), line("NE1", 2019, 2)], [line("NE2", 2019, 3)]))
    store = str(tmp_path / "store")
    season_store.deliver(old, store)
    files = {p: p.stat().st_mtime_ns for p in (tmp_path / "store" / "lines").rglob("*.parquet")}

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(season_store, step, stop)
        season_store.deliver(new, store)
    assert _stored(spark, store) == [("NE1", 2018, 1.0), ("NE1", 2019, 2.0)]
    season_store.deliver(new, store)
    assert _stored(spark, store) == [("NE1", 2018, 1.0), ("NE2", 2019, 3.0)]
    assert files == {p: p.stat().st_mtime_ns for p in files}


def test_a_changed_source_is_stored_anew(spark, tmp_path):
    root = write_tables(spark, str(tmp_path / "t"), order_lines=[line("NE1", 2018, 1)], redelivery=[line("NE1", 2019, 5)])
    assert loading.replace_season_delivery(spark, root).count() == 2
    assert loading.stored_order_lines(spark, root) == loading.stored_order_lines(spark, root)
    write_tables(spark, root, order_lines=[line("NE7", 2017, 1)])
    assert {r.customer_id for r in loading.replace_season_delivery(spark, root).collect()} == {"NE7", "NE1"}
    assert loading.replace_season_delivery(spark, root).filter("season = 2018").count() == 0


def test_csv_round_trip_with_semicolons_and_latin1(spark, tmp_path):
    # Made-up contact rows with umlauts and separators inside a quoted note.
    text = (
        "party_id;contact_date;visit;phone;services;mail;events;sales_activities;others;region;sales_area;state;"
        "postal_code;city;political_district;promoter_area\n"
        'NE1;01.10.2018;Farm Visit, Guided Planting;;;;;;"Notiz; mit Komma, und ""Zitat"" Größe";Süd;SA Über;Thüringen;1;Öd;K;P\n'
    )
    path = tmp_path / "contacts.csv"
    path.write_bytes(text.encode("iso-8859-1"))
    row = read_contacts_csv(spark, str(path)).first()
    assert row.others == 'Notiz; mit Komma, und "Zitat" Größe'
    assert (row.region, row.sales_area, row.state) == ("Süd", "SA Über", "Thüringen")
    lines = tmp_path / "lines.csv"
    header = ";".join(f.name for f in ORDER_LINES.fields)
    lines.write_text(header + "\nNE1;39;390;m;P;Corn;6.3.2016;2016;1.5;Ost;SA Über;Thüringen;1;2;3;4;10;ZAUF\n", encoding="utf-8")
    df = read_order_lines_csv(spark, str(lines))
    assert "distribution_channel" not in df.columns
    assert df.first().quantity == 1.5 and df.first().season == 2016


def test_csv_columns_are_found_by_header_name(spark, tmp_path):
    names = [f.name for f in ORDER_LINES.fields]
    values = dict.fromkeys(names, "x") | {"customer_id": "NE1", "retailer_id": "39", "season": "2016", "quantity": "1.5"}
    swapped = ["retailer_id", "customer_id", *names[2:]]
    for name, order in (("plain", names), ("swapped", swapped)):
        header = ["Client No" if c == "customer_id" else c for c in order]
        (tmp_path / name).write_text(";".join(header) + "\n" + ";".join(values[c] for c in order) + "\n", encoding="utf-8")
    plain, other = (read_order_lines_csv(spark, str(tmp_path / n), {"Client No": "customer_id"}).collect() for n in ("plain", "swapped"))
    assert plain == other and (plain[0].customer_id, plain[0].season, plain[0].quantity) == ("NE1", 2016, 1.5)
    with pytest.raises(ValueError, match="customer_id"):
        read_order_lines_csv(spark, str(tmp_path / "plain"))
