"""Column expressions: dates, seasons, label cleaning and state keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from seasonlens.functions.dates import days_into_season, parse_dmy, season_of
from seasonlens.functions.labels import clean_labels, clean_labels_literal
from seasonlens.functions.text import state_key, trim_to_null


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_dmy_accepts_only_real_day_month_year(spark):
    got = _one(spark, ["6.3.2016", "06.03.2016", "31.02.2016", "2016-03-06", "", None, "1.1.", "29.02.2016", "12.12.20191"], parse_dmy)
    assert got == [dt.date(2016, 3, 6), dt.date(2016, 3, 6), None, None, None, None, None, dt.date(2016, 2, 29), None]


def test_season_and_day_within_season(spark):
    df = spark.createDataFrame([("31.08.2018",), ("01.09.2018",)], "v string").select(parse_dmy("v").alias("d"))
    rows = df.select(season_of("d").alias("s"), days_into_season("d", season_of("d")).alias("day")).collect()
    assert [(r.s, r.day) for r in rows] == [(2018, 364), (2019, 0)]


def test_clean_labels_intended_form(spark):
    got = _one(
        spark,
        ["Farm Visit, Guided Planting", "a;b", "Farm Visit,Guided Planting", "? Keine ?", "Halll Check null", "x,,y", "--none--;Farm  Visit"],
        clean_labels,
    )
    assert got == [
        ["Farm_Visit", "Guided_Planting"],
        ["a", "b"],
        ["Farm_Visit", "Guided_Planting"],
        [],
        ["Hall_Check"],
        ["x", "y"],
        ["Farm_Visit"],
    ]


def test_clean_labels_literal_form(spark):
    got = _one(spark, ["Farm Visit,Guided Planting", "Farm Visit, Guided Planting", "a;b", "? Keine ?"], clean_labels_literal)
    assert got == [["Farm_Visit", "Guided_Planting"], ["Farm_Visit", "_Guided_Planting"], ["a;b"], ["?_Keine_?"]]


def test_state_key_merges_case_spacing_and_umlauts(spark):
    got = _one(spark, ["Wendland-Süd", "WENDLAND-SÜD", "Wendland Sued", "Wendland - Süd ", "St. Irmen", "Sankt Irmen", "..."], state_key)
    assert got[:4] == ["wendlandsued"] * 4
    assert got[4] != got[5]
    assert got[6] == ""


def test_trim_to_null(spark):
    assert _one(spark, ["  SA X ", "", "   ", None, "SA Y"], trim_to_null) == ["SA X", None, None, None, "SA Y"]


def test_canonical_state_applied_to_rows(spark):
    from seasonlens.plans.quality import canonical_states, with_canonical_state

    rows = spark.createDataFrame([("Thüringen",), ("Thüringen",), ("THUERINGEN",), ("Thueringen ",), (None,), ("...",)], "state string")
    canonical = canonical_states(rows)
    got = sorted((r.state or "") for r in with_canonical_state(rows, canonical).collect())
    assert got == ["", "...", "Thüringen", "Thüringen", "Thüringen", "Thüringen"]
