"""Retention model queries and jobs: selection, preprocessing, training and scoring.

``train_retention`` builds the training table up to season Y, keeps the most
label-correlated features plus all contact flags, fits codes and min-max
bounds on the seasons before Y, trains boosted trees on them and measures the
area under the ROC curve on season Y.  ``predict_retention`` scores the
customers active in Y for season Y + 1 with exactly that model.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from seasonlens.config import DEFAULT, Settings
from seasonlens.functions.text import trim_to_null
from seasonlens.operators import model as mops
from seasonlens.operators import choices, selection
from seasonlens.operators.lines import focus_lines
from seasonlens.operators.moments import best_correlated, moments_before, moments_by_season
from seasonlens.plans.customer import customer_activity_history
from seasonlens.plans.features import FLAGS, TEXT_FEATURES, FeatureSpec, Purchases, build_features, customer_features, stored_purchases
from seasonlens.session import job_path, materialize, scratch_path, stored
from seasonlens.sources import tables, versions
from seasonlens.sources.sinks import read_season, write_season

HISTORY_FEATURES = [
    "active_lags",
    "inactive_lags",
    "lines_sum",
    "lines_mean",
    "qty_sum",
    "qty_mean",
    "qty_max",
    "qty_diff_max_mean",
]

# Seasons whose models are fitted at the same time in a backtest.
FITS_AT_ONCE = 3


def _model_root(spark: SparkSession, root: str) -> str:
    return job_path(spark, f"retention-{hashlib.sha1(root.encode()).hexdigest()[:10]}")


def feature_correlations(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Pearson correlation of each history feature with the retention label, ranked."""
    rows = customer_activity_history(spark, root, settings)
    return selection.ranked(selection.correlations(rows, HISTORY_FEATURES, "label")).select(
        "feature", "correlation", "rank"
    )


def feature_correlation_matrix(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Pearson correlation of every pair of numeric customer features, season and label included."""
    rows = stored(customer_features(spark, root, settings))
    return selection.correlation_matrix(rows, selection.numeric_columns(rows))


def min_max_scaled_history(spark: SparkSession, root: str, season: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """History features scaled to 0..1 with bounds from the seasons before ``season`` (default: the settings' season)."""
    season = season or settings.default_season
    rows = customer_activity_history(spark, root, settings)
    bounds = selection.fit_min_max(rows.filter(F.col("season") < season), HISTORY_FEATURES)
    return selection.apply_min_max(rows, bounds).select("customer_id", "season", *HISTORY_FEATURES)


def code_values(lines: DataFrame, season: int, settings: Settings = DEFAULT, first_season: bool = False) -> DataFrame:
    """(column_name, value) of the categorical columns on qualifying lines of the seasons before ``season``.

    With ``first_season`` each value comes once, with the season it was first seen in.
    """
    focus = focus_lines(lines, settings).filter(F.col("season") < season)
    pairs = F.explode(
        F.array(
            F.struct(F.lit("region").alias("column_name"), F.col("region").alias("value")),
            F.struct(F.lit("sales_area").alias("column_name"), trim_to_null("sales_area").alias("value")),
            F.struct(F.lit("product").alias("column_name"), F.col("product").alias("value")),
            F.struct(F.lit("retailer_id").alias("column_name"), F.col("retailer_id").alias("value")),
        )
    )
    values = focus.select("season", pairs.alias("x")).select("x.column_name", "x.value", "season").filter(F.col("value").isNotNull())
    return values.groupBy("column_name", "value").agg(F.min("season").alias("first_season")) if first_season else values.drop("season")


def category_codes(spark: SparkSession, root: str, season: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Integer codes of region, sales area, product and retailer values in code-point order."""
    season = season or settings.default_season
    return selection.category_codes(code_values(tables.order_lines(spark, root), season, settings))


def _training(spark: SparkSession, root: str, season: int | None, settings: Settings):
    season = season or settings.default_season
    table, _ = build_features(tables.order_lines(spark, root), tables.contacts(spark, root), season, False, settings)
    return stored(table), season


def drop_uninformative(spark: SparkSession, root: str, season: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """The training table without placeholder and constant columns (contact flags kept)."""
    table, _ = _training(spark, root, season, settings)
    return selection.drop_uninformative(table, (FLAGS,))


def select_features(spark: SparkSession, root: str, season: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """The training table reduced to the best-correlated features, contact flags and text columns."""
    table, season = _training(spark, root, season, settings)
    informative = selection.drop_uninformative(table, (FLAGS,))
    _, chosen = selection.select_features(informative.filter(F.col("season") < season), "label", settings.selected_features, (FLAGS,))
    return informative.select("customer_id", "season", "label", *[F.col(f"`{c}`") for c in chosen], FLAGS, *TEXT_FEATURES)


def read_vectors(spark: SparkSession, path: str) -> DataFrame:
    """A stored feature table with its contact flags as vectors."""
    stored = spark.read.parquet(path)
    row = stored.select(f"{FLAGS}.size").first()
    size = {"ml_attr": {"num_attrs": row[0] if row else 1}}
    flags = StructField(FLAGS, VectorUDT(), metadata=size)
    return spark.read.schema(StructType([flags if f.name == FLAGS else f for f in stored.schema])).parquet(path)


def _with_vectors(rows: DataFrame) -> DataFrame:
    path = scratch_path(rows.sparkSession, "features")
    rows.write.parquet(path)
    return read_vectors(rows.sparkSession, path)


@dataclass
class Fitted:
    """A model with what its input went through, and all rows as it takes them."""

    model: PipelineModel
    features: list[str]
    bounds: dict[str, tuple[float, float]]
    rows: DataFrame


def fit_retention(table: DataFrame, season: int, settings: Settings = DEFAULT) -> Fitted:
    """Scale a table of chosen features and fit the trees, both on the rows of seasons before ``season`` alone.

    The result depends on those rows, not on how they are stored or what follows them.
    """
    numbers = selection.numeric_columns(table, ("season", "label"))
    columns = ["customer_id", "season", "label", *[F.col(f"`{c}`") for c in numbers], FLAGS]
    tasks = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = table.select(*columns).repartition(tasks, "customer_id").sortWithinPartitions("customer_id", "season")
    narrow = materialize(ordered)  # the bounds, the fit and every scoring read this narrow table
    bounds = selection.fit_min_max(narrow.filter(F.col("season") < season), numbers)
    rows = selection.apply_min_max(narrow, bounds)
    features = [*numbers, FLAGS]
    return Fitted(mops.fit(rows.filter(F.col("season") < season), features, "label", settings), features, bounds, rows)


def _model_path(out: str, season: int) -> str:
    return f"{out}/model/season={season}"


def saved_training_path(spark: SparkSession, out: str, season: int) -> str | None:
    """Folder of the training table that the current model of ``season`` was fitted on; None without a model.

    Its rows keep their own target seasons, and it holds all that a fit needs.
    """
    version = versions.current(spark, _model_path(out, season))
    return version and f"{version}/training_table"


def train_retention(
    spark: SparkSession,
    lines: DataFrame,
    contacts: DataFrame,
    season: int,
    out: str,
    settings: Settings = DEFAULT,
    contact_lag: int = 0,
    bought: Purchases | None = None,
) -> dict:
    """Train, evaluate and save the retention model for ``season``; returns the run figures.

    Quartiles, flag vocabulary, chosen columns, codes and scaling come from the
    seasons before ``season`` alone.  Training table, model and all that scoring needs are
    written to a new folder, which replaces the last one in a single step at the end.
    ``bought`` passes the stored purchases up to ``season`` if scoring reads them too.
    """
    table, spec = build_features(lines, contacts, season, False, settings, contact_lag=contact_lag, fit_before=season, bought=bought)
    table = stored(table)
    moments = moments_by_season(table, selection.numeric_columns(table, ("season", "label")))
    chosen = best_correlated(moments_before(moments, season), settings.selected_features)
    codes = materialize(selection.category_codes(code_values(lines, season, settings)))
    version = versions.new_version(_model_path(out, season))
    _coded(table, chosen, codes).write.parquet(f"{version}/training_table")

    fitted = fit_retention(read_vectors(spark, f"{version}/training_table"), season, settings)
    meta = {
        "season": season,
        "chosen": chosen,
        "features": fitted.features,
        "bounds": {c: list(b) for c, b in fitted.bounds.items()},
        "quartiles": list(spec.quartiles) if spec.quartiles else None,
        "contact_lag": contact_lag,
    }
    mops.save(spark, fitted.model, version, meta)
    codes.write.parquet(f"{version}/codes")
    spec.flags.write.parquet(f"{version}/flags")
    versions.publish(spark, _model_path(out, season), version)
    rows = fitted.rows.groupBy((F.col("season") == season).alias("held_out")).count().collect()
    counts = {r["held_out"]: r["count"] for r in rows}
    return {
        "season": season,
        "train_rows": counts.get(False, 0),
        "holdout_rows": counts.get(True, 0),
        "features": len(fitted.features),
        "holdout_auc": mops.auc(mops.score(fitted.model, fitted.rows.filter(F.col("season") == season), fitted.features)),
    }


def _coded(table: DataFrame, chosen: list[str], codes: DataFrame) -> DataFrame:
    """Ids, label, chosen features, contact flags, and the codes of all texts."""
    coded = selection.with_codes(table, codes, TEXT_FEATURES)
    return coded.select("customer_id", "season", "label", *[F.col(f"`{c}`") for c in chosen], FLAGS, *TEXT_FEATURES, *(f"{c}_code" for c in TEXT_FEATURES))


def predict_retention(
    spark: SparkSession,
    lines: DataFrame,
    contacts: DataFrame,
    season: int,
    out: str,
    settings: Settings = DEFAULT,
    bought: Purchases | None = None,
) -> DataFrame:
    """Score customers active in ``season`` for ``season + 1`` with the model saved for ``season``.

    ``bought`` passes the stored purchases up to ``season`` if training has read them already.
    """
    version = versions.current(spark, _model_path(out, season))
    if version is None:
        raise ValueError(f"no retention model is saved for season {season}")
    model, meta = mops.load(spark, version)
    spec = FeatureSpec(tuple(meta["quartiles"]) if meta["quartiles"] else None, spark.read.parquet(f"{version}/flags"))
    rows, _ = build_features(lines, contacts, season, True, settings, spec, contact_lag=meta["contact_lag"], bought=bought)
    rows = _with_vectors(_coded(rows, meta["chosen"], spark.read.parquet(f"{version}/codes")))
    rows = selection.apply_min_max(rows, {c: tuple(b) for c, b in meta["bounds"].items()})
    predictions = mops.score(model, rows, meta["features"]).select("customer_id", "prediction", "probability")
    write_season(predictions, out, "predictions", season + 1)
    return read_season(spark, out, "predictions", season + 1).select("customer_id", "season", "prediction", "probability")


def retrain_saved_table_job(spark: SparkSession, root: str, season: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Fit the model of ``season`` (default: the settings' season) again from its saved training table alone.

    One row for each target season in the table, with how well the new model ranks its
    customers; ``held_out`` marks the season that it wasn't fitted on.  Order lines and contacts are
    only read if no model has been saved yet.  The saved table and model stay.
    """
    season = season or settings.default_season
    out = _model_root(spark, root)
    if saved_training_path(spark, out, season) is None:
        train_retention(spark, tables.order_lines(spark, root), tables.contacts(spark, root), season, out, settings)
    fitted = fit_retention(read_vectors(spark, saved_training_path(spark, out, season)), season, settings)
    found = mops.auc_by_season(mops.score(fitted.model, fitted.rows, fitted.features))
    return found.select("season", (F.col("season") == season).cast("int").alias("held_out"), "rows", "returning", "auc")


def retention_backtest(lines: DataFrame, contacts: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """How well each past season's returns could have been predicted from what was known before it.

    Features look at earlier seasons only, contact flags at the season before.  For each
    held-out season everything is fitted anew on the rows of seasons before it.
    """
    spark = lines.sparkSession
    # The size band depends on quartiles, which each cut has its own of.
    table, _ = build_features(lines, contacts, None, False, settings, FeatureSpec(quartiles=(0.0, 0.0)), contact_lag=1)
    table = _with_vectors(table.drop("size_band"))
    moments = moments_by_season(table, selection.numeric_columns(table, ("season", "label")))
    seen = focus_lines(lines, settings).select(F.max("season")).first()[0] or 0
    values = materialize(code_values(lines, seen + 1, settings, first_season=True))

    def tested(season: int) -> tuple:
        earlier = F.col("season") < season
        quartiles = choices.quartiles(table.filter(earlier).select(F.col("qty_lag1").cast("double").alias("q")), "q")
        rows = choices.size_band(table.filter(F.col("season") <= season), "qty_lag1", bounds=quartiles)
        band = moments_by_season(rows.select("season", "label", "size_band"), ["size_band"])
        chosen = best_correlated(moments_before(moments, season) | moments_before(band, season), settings.selected_features)
        codes = materialize(selection.category_codes(values.filter(F.col("first_season") < season)))
        fitted = fit_retention(_coded(rows, chosen, codes), season, settings)
        scored = mops.score(fitted.model, fitted.rows.filter(F.col("season") == season), fitted.features)
        held_out = mops.auc_by_season(scored).first()
        train_rows = sum(next(iter(m.values())).rows for s, m in moments.items() if s < season)
        return season, train_rows, held_out["rows"], held_out["returning"], held_out["auc"]

    # A fit is hundreds of short jobs, one after the other; several fits side by side keep the cores busy.
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        found = list(pool.map(inheritable_thread_target(spark)(tested), sorted(moments)[:0:-1]))
    return spark.createDataFrame(found, "season int, train_rows bigint, holdout_rows bigint, returning bigint, holdout_auc double")


def retention_backtest_job(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """One row for each season from the second target season on: rows, returning customers and hold-out accuracy."""
    return retention_backtest(tables.order_lines(spark, root), tables.contacts(spark, root), settings)


def train_retention_job(spark: SparkSession, root: str, season: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Train and save the next-season retention model for ``season`` (default: the settings' season); one summary row."""
    season = season or settings.default_season
    figures = train_retention(spark, tables.order_lines(spark, root), tables.contacts(spark, root), season, _model_root(spark, root), settings)
    return spark.createDataFrame(
        [(figures["season"], figures["train_rows"], figures["holdout_rows"], figures["features"], figures["holdout_auc"])],
        "season int, train_rows bigint, holdout_rows bigint, features int, holdout_auc double",
    )


def predict_retention_job(spark: SparkSession, root: str, season: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Write next-season retention predictions for the customers active in ``season`` (default: the settings' season).

    Trains the season's model first when none has been saved yet; both then read the same
    stored purchases.
    """
    season = season or settings.default_season
    out = _model_root(spark, root)
    lines, contacts = tables.order_lines(spark, root), tables.contacts(spark, root)
    bought = stored_purchases(lines, season, settings)
    if versions.current(spark, _model_path(out, season)) is None:
        train_retention(spark, lines, contacts, season, out, settings, bought=bought)
    return predict_retention(spark, lines, contacts, season, out, settings, bought)


def retention_model_planted_signal(spark: SparkSession, root: str, season: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Train on a label planted from the history features and check the fit separates it.

    The stand-in label is 1 when the customer was active in at least four of
    the six lags; a correct learner must nearly separate it.  The model is
    saved, reloaded and must reproduce its scores exactly.
    """
    season = season or settings.default_season
    rows = customer_activity_history(spark, root, settings).withColumn(
        "planted", (F.col("active_lags") >= 4).cast("int")
    ).drop("label")
    rows = materialize(rows)
    train = rows.filter(F.col("season") < season)
    holdout = rows.filter(F.col("season") == season)
    model = mops.fit(train, HISTORY_FEATURES, "planted", settings)
    path = f"{_model_root(spark, root)}/planted/season={season}"
    mops.save(spark, model, path, {"features": HISTORY_FEATURES})
    reloaded, _ = mops.load(spark, path)
    scored = mops.score(model, holdout.withColumnRenamed("planted", "label"), HISTORY_FEATURES)
    rescored = mops.score(reloaded, holdout.withColumnRenamed("planted", "label"), HISTORY_FEATURES)
    diff = scored.alias("a").join(rescored.alias("b"), ["customer_id", "season"]).filter(
        (F.col("a.score") != F.col("b.score")) | (F.col("a.prediction") != F.col("b.prediction"))
    )
    if diff.limit(1).count():
        raise RuntimeError("reloaded model scores differ from the fitted model")
    counts = holdout.agg(F.count(F.lit(1)).alias("n"), F.sum("planted").alias("pos")).first()
    return spark.createDataFrame(
        [(train.count(), counts["n"], int(counts["pos"] or 0), mops.auc(scored))],
        "train_rows bigint, holdout_rows bigint, positives bigint, holdout_auc double",
    )


def retention_scores_by_territory(spark: SparkSession, root: str, season: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Next-season retention predictions rolled up by region and by sales area within region.

    Customers are placed in the territory of their latest report line.  Per
    territory: scored customers, customers predicted to buy again, and the
    expected number of returning customers (sum of the probability of buying
    again).  Trains the season's model first when none is saved.
    """
    from seasonlens.operators.campaigns import latest_geography
    from seasonlens.operators.lines import report_lines

    predictions = predict_retention_job(spark, root, season, settings)
    geography = latest_geography(report_lines(tables.order_lines(spark, root), settings)).select("customer_id", "region", "sales_area")
    p_return = F.when(F.col("prediction") == 1, F.col("probability")).otherwise(1 - F.col("probability"))
    rows = predictions.join(geography, "customer_id", "left").withColumn("p_return", p_return)
    agg = rows.groupingSets(
        [["season", "region"], ["season", "region", "sales_area"]], "season", "region", "sales_area"
    ).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("prediction").cast("long").alias("predicted_returning"),
        F.sum("p_return").alias("expected_returning"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 1, F.lit("region")).otherwise(F.lit("region_area"))
    return agg.select(level.alias("level"), "season", "region", "sales_area", "customers", "predicted_returning", "expected_returning")
