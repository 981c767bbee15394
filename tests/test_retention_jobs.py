"""Feature tables hold what the single queries give; saved models are whole; backtests know nothing of the future."""

from __future__ import annotations

import os
import threading

import pytest
from pyspark.sql import functions as F

from compare import normalized
from helpers import contact, line, rows_by_key, write_tables
from seasonlens.config import Settings
from seasonlens.plans import contacts, customer, features, model
from seasonlens.sources import tables, versions

QUICK = Settings(trees=3, depth=2)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_feature_tables_hold_the_values_of_single_queries(spark, small):
    training = rows_by_key(features.training_table(spark, small), "customer_id", "season")
    block = rows_by_key(features.customer_features(spark, small), "customer_id", "season")
    assert set(training) == set(block)
    for query in (customer.customer_activity_history, customer.lag_differences, customer.share_of_peak, customer.recent_ratio, customer.loyalty_streaks,
                  customer.customer_top_choices, customer.purchase_timing, customer.customer_home_territory, customer.non_focus_quantity):
        single = rows_by_key(query(spark, small), "customer_id", "season")
        assert set(single) == set(block)
        for key, row in single.items():
            assert normalized([[block[key][c] for c in row]]) == normalized([list(row.values())])
            filled = [v if v is not None else "none" if isinstance(training[key][c], str) else 0 for c, v in row.items()]
            assert normalized([[training[key][c] for c in row]]) == normalized([filled])


def test_scoring_rows_are_the_training_rows_of_the_next_season(spark, small):
    scoring = features.scoring_table(spark, small, 2018)
    training = features.training_table(spark, small, 2019)
    assert scoring.columns == training.columns
    fitted = ["label", "size_band"]  # these depend on the rows known so far
    before, after = (t.filter("season = 2019").drop(*fitted).collect() for t in (scoring, training))
    assert normalized(before) == normalized(after) and before


def test_contact_flags_are_one_vector(spark, small):
    table = features.training_table(spark, small)
    lines_contacts = tables.contacts(spark, small)
    vocabulary = {r["place"]: (r["channel"], r["label"]) for r in features.flag_vocabulary(lines_contacts).collect()}
    assert sorted(vocabulary) == list(range(len(vocabulary))) and list(vocabulary[p] for p in sorted(vocabulary)) == sorted(vocabulary.values())
    wanted: dict = {}
    for r in contacts.contact_flags(spark, small).collect():
        wanted.setdefault((r["customer_id"], r["season"]), set()).add((r["channel"], r["label"]))
    for r in table.select("customer_id", "season", features.FLAGS).collect():
        flags = r[features.FLAGS]
        assert flags["size"] == len(vocabulary) and len(flags["indices"]) == len(flags["values"])
        assert {vocabulary[i] for i in flags["indices"]} == wanted.get((r["customer_id"], r["season"]), set())


def test_contact_labels_are_cleaned_once(spark, small, monkeypatch):
    cleaned, occurrences = [], features.contact_ops.occurrences
    monkeypatch.setattr(features.contact_ops, "occurrences", lambda *args, **kwargs: cleaned.append(args) or occurrences(*args, **kwargs))
    features.training_table(spark, small, 2018)
    assert len(cleaned) == 1


def test_a_stopped_training_leaves_the_old_model(spark, small, tmp_path, monkeypatch):
    lines, log, out = tables.order_lines(spark, small), tables.contacts(spark, small), str(tmp_path / "out")
    table, spec = model.build_features(lines, log, 2019, fit_before=2019)
    built = table.checkpoint(), spec
    monkeypatch.setattr(model, "build_features", lambda *args, **kwargs: built)
    model.train_retention(spark, lines, log, 2019, out, QUICK)
    before = versions.current(spark, f"{out}/model/season=2019")

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    for step in ("fit_retention", "mops.save", "versions.publish"):
        with monkeypatch.context() as patched:
            patched.setattr(f"seasonlens.plans.model.{step}", stop)
            with pytest.raises(KeyboardInterrupt):
                model.train_retention(spark, lines, log, 2019, out, QUICK)
        assert versions.current(spark, f"{out}/model/season=2019") == before
    fitted, meta = model.mops.load(spark, before)
    assert meta["season"] == 2019 and spark.read.parquet(f"{before}/codes").count() and fitted.stages
    model.train_retention(spark, lines, log, 2019, out, QUICK)
    assert versions.current(spark, f"{out}/model/season=2019") != before


def test_retraining_reads_the_saved_table_only(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(model, "_model_root", lambda *_: str(tmp_path / "out"))
    figures = model.train_retention_job(spark, small, 2018, QUICK).first()
    path = model.saved_training_path(spark, str(tmp_path / "out"), 2018)
    saved = normalized(spark.read.parquet(path).collect())
    monkeypatch.setattr(model.tables, "order_lines", None)
    found = {r["season"]: r for r in model.retrain_saved_table_job(spark, small, 2018, QUICK).collect()}
    monkeypatch.undo()
    history = customer.customer_activity_history(spark, small).filter("season <= 2018").groupBy("season").agg(F.count("*").alias("rows"), F.sum("label").alias("ones"))
    assert {s: (r["rows"], r["returning"]) for s, r in found.items()} == {r["season"]: (r["rows"], r["ones"]) for r in history.collect()}
    assert found[2018]["held_out"] == 1 and sum(r["held_out"] for r in found.values()) == 1
    assert found[2018]["auc"] == pytest.approx(figures["holdout_auc"], abs=1e-9)
    assert normalized(spark.read.parquet(path).collect()) == saved


def test_the_held_out_season_changes_nothing_that_is_fitted(spark, small, tmp_path):
    lines, log = tables.order_lines(spark, small), tables.contacts(spark, small)
    fitted = []
    for name, sales in (("a", lines), ("b", lines.filter("season < 2019 or customer_id like '%1'"))):
        model.train_retention(spark, sales, log, 2019, str(tmp_path / name), QUICK)
        _, meta = model.mops.load(spark, versions.current(spark, f"{tmp_path / name}/model/season=2019"))
        fitted.append(meta)
    assert fitted[0] == fitted[1]


def test_backtests_know_nothing_of_later_seasons(spark, small):
    lines, log = tables.order_lines(spark, small), tables.contacts(spark, small)
    whole = {r["season"]: r for r in model.retention_backtest(lines, log, QUICK).collect()}
    assert sorted(whole) == list(range(2015, 2020))
    later = lines.withColumn("quantity", F.when(F.col("season") > 2017, F.col("quantity") * 3).otherwise(F.col("quantity"))).filter("season < 2019")
    changed = {r["season"]: r for r in model.retention_backtest(later, log.filter(F.try_to_timestamp("contact_date", F.lit("dd.MM.yyyy")) < "2016-09-01"), QUICK).collect()}
    assert sorted(changed) == list(range(2015, 2019))
    assert all(changed[s] == whole[s] for s in (2015, 2016, 2017))


def test_backtests_fit_several_seasons_at_once(spark, small, monkeypatch):
    started, together = [], threading.Event()

    def fit(*args, **kwargs):
        started.append(args)
        if len(started) > 1:
            together.set()
        raise InterruptedError if together.wait(60) else TimeoutError

    monkeypatch.setattr(model, "fit_retention", fit)
    with pytest.raises(InterruptedError):
        model.retention_backtest(tables.order_lines(spark, small), tables.contacts(spark, small), QUICK)


def test_trees_take_no_more_tasks_than_their_rows_need(spark, monkeypatch):
    seen = []

    class Fit:
        def fit(self, rows):
            seen.append((rows.count(), rows.rdd.getNumPartitions()))

    monkeypatch.setattr(model.mops, "gbt_pipeline", lambda *_: Fit())
    model.mops.fit(spark.range(300, numPartitions=40).selectExpr("id x", "id % 2 label"), ["x"])
    assert seen == [(300, 1)]
    assert [model.mops.fit_tasks(rows, 12) for rows in (0, 25_000, 2_000_000, 20_000_000)] == [1, 3, 12, 100]


def test_area_under_the_curve(spark):
    rows = [(1, 0.9, 1), (1, 0.5, 1), (1, 0.5, 0), (1, 0.1, 0), (1, 0.95, 0), (2, 0.3, 1), (2, 0.4, 1)]
    found = {r["season"]: tuple(r)[1:] for r in model.mops.auc_by_season(spark.createDataFrame(rows, "season int, score double, label int")).collect()}
    assert found == {1: (5, 2, pytest.approx(3.5 / 6)), 2: (2, 2, None)}


def test_one_customer_is_enough(spark, tmp_tables):
    root = write_tables(spark, tmp_tables, order_lines=[line("NE1", 2018, 1), line("NE1", 2019, 1)], contacts=[contact("NE1", "bad")])
    (row,) = features.training_table(spark, root).collect()
    assert (row["label"], row[features.FLAGS]["indices"]) == (1, [])


def test_retailers_are_joined_to_narrow_customer_rows(spark, small, monkeypatch):
    seen, attach = [], features.fops.attach_retailers
    monkeypatch.setattr(features.fops, "attach_retailers", lambda rows, retailers: seen.append(rows) or attach(rows, retailers))
    table = features.training_table(spark, small, 2018)
    assert {"qty_mean", "peak_share_lag1", "RET_qty_mean"} <= set(table.columns)
    assert not {"qty_mean", "peak_share_lag1"} & set(seen[0].columns)


def test_scoring_joins_retailers_of_its_season_alone(spark, small, monkeypatch):
    seen, attach = [], features.fops.attach_retailers
    monkeypatch.setattr(features.fops, "attach_retailers", lambda rows, retailers: seen.append(retailers) or attach(rows, retailers))
    features.scoring_table(spark, small, 2018)
    assert [r["season"] for r in seen[0].select("season").distinct().collect()] == [2019]


def test_a_first_prediction_reads_the_purchases_once(spark, small, tmp_path, monkeypatch):
    built, cube = [], features.feature_cube
    monkeypatch.setattr(features, "feature_cube", lambda *args: built.append(args) or cube(*args))
    monkeypatch.setattr(model, "_model_root", lambda *_: str(tmp_path))
    assert model.predict_retention_job(spark, small, 2018, QUICK).count() > 0
    assert len(built) == 1
