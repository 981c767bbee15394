"""Tasks hold little more than what they read."""

from __future__ import annotations

import os

from pyspark.sql import DataFrameWriter

from helpers import line, rows_by_key
from seasonlens.operators.choices import season_facts
from seasonlens.operators.cube import purchases
from seasonlens.operators.joins import weighted_join
from seasonlens.operators.quality import repeated_groups
from seasonlens.plans import customer
from seasonlens.sources.schemas import ORDER_LINES
from seasonlens.sources.season_store import write_lines
from seasonlens.sources.sinks import OPEN_SEASONS, replace_table


def test_only_equal_rows_are_repeated(spark):
    # The hash passes over nulls, so the first two rows share theirs.
    rows = [(None, "a"), ("a", None), ("b", None), ("b", None), ("b", None), ("c", "d")]
    assert [tuple(r) for r in repeated_groups(spark.createDataFrame(rows, "x string, y string")).collect()] == [("b", None, 3)]


def test_top_choices_need_no_purchase_cube(spark, data_root):
    plan = customer.customer_top_choices(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "sales_area" not in "".join(step for step in plan.splitlines() if "Relation" not in step)


def test_seasons_are_written_without_sorting(spark, tmp_path, monkeypatch):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before, seen, write = spark.conf.get(name), [], DataFrameWriter.parquet

    def spy(*args, **kwargs):
        seen.append(int(spark.conf.get(name)))
        write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy)
    lines = spark.range(20).selectExpr("id", "int(id % 3) season")
    replace_table(lines, str(tmp_path / "table"), "season")
    assert write_lines(lines, str(tmp_path / "store")) == [0, 1, 2]
    assert seen == [OPEN_SEASONS] * 2 and spark.conf.get(name) == before
    assert spark.read.parquet(str(tmp_path / "table")).count() == 20


def test_facts_of_a_season_take_one_shuffle(spark):
    rows = [line("NE1", 2018, 5), line("NE1", 2018, 7, product="P2"), line("NE1", 2018, 2, group="Rapeseed"), line("NE1", 2019, 1)]
    facts = season_facts(purchases(spark.createDataFrame(rows, ORDER_LINES)))
    assert facts._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    found = rows_by_key(facts, "season")
    assert [found[(2018,)][c] for c in ("lines", "quantity", "products", "other_quantity", "top_product")] == [2, 12.0, 2, 2.0, "P2"]
    assert found[(2019,)]["other_lines"] is None


def test_a_choice_and_its_quantity_take_one_maximum(spark):
    rows = [line("NE1", 2018, 5, retailer="R1"), line("NE1", 2018, 5, product="P2", retailer="R1"), line("NE1", 2018, 7, product="P3", retailer=None, date="?")]
    facts = season_facts(purchases(spark.createDataFrame(rows, ORDER_LINES)))
    plan = facts._jdf.queryExecution().optimizedPlan().toString()
    assert "max_by" not in plan and "min_by" not in plan
    (found,) = facts.collect()
    assert [found[c] for c in ("top_product", "top_product_qty", "top_retailer", "top_retailer_qty", "top_month", "top_month_qty")] == ["P3", 7.0, "R1", 10.0, 1, 10.0]


def test_a_large_lookup_is_joined_without_sorting(spark):
    large, lookup = spark.range(9).selectExpr("id", "id % 3 k"), spark.range(3).selectExpr("id name", "3 rows", "id * 2 twice")
    joined = weighted_join(large, lookup, {"k": "name"}, "rows", ["id"], broadcast_rows=0)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert sorted(r["twice"] for r in joined.collect()) == [0, 0, 0, 2, 2, 2, 4, 4, 4]
