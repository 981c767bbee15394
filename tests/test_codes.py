"""Distributed dense codes equal a brute-force ranking."""

from __future__ import annotations


def test_salted_lookup_join_equals_plain_join(spark):
    from seasonlens.operators.joins import lookup_join

    # Made-up rows: one key carries two thirds of the large side.
    large = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i % 7}") for i in range(600)], "id int, k string")
    lookup = spark.createDataFrame([("hot", 1), ("k0", 2), ("k3", 3)], "k string, v int")
    plain = sorted(large.join(lookup, ["k"], "left").collect())
    assert sorted(lookup_join(large, lookup, ["k"], broadcast_rows=0, salt_by=["id"]).collect()) == plain
    assert sorted(lookup_join(large, lookup, ["k"], broadcast_rows=10).collect()) == plain
    cond = sorted(lookup_join(large, lookup, large["k"] == lookup["k"], broadcast_rows=0).collect())
    assert cond == sorted(large.join(lookup, large["k"] == lookup["k"], "left").collect())
    semi = sorted(lookup_join(large, lookup.select("k"), ["k"], how="left_semi", broadcast_rows=0).collect())
    assert semi == sorted(large.join(lookup.select("k"), ["k"], "left_semi").collect())
