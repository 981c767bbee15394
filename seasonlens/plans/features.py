"""Feature tables of the retention model: customer, retailer, training and scoring tables.

Training and scoring share one builder.  Training rows are (customer, target
season y <= Y) with a qualifying purchase in y - 1 and the label "buys again in
y"; scoring rows are the customers active in Y with target Y + 1 and no label.
Features only look at seasons before the target, so a training row equals the
scoring row built once its season is known.  Contact flags describe the
target season itself by default (``contact_lag=0``), as the historical model
did; they carry most of the signal in training but are sparse at scoring time,
when the target season has barely started.  ``contact_lag=1`` uses the season
before the target instead, which is fully known when scoring.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlens.config import DEFAULT, Settings
from seasonlens.operators import choices, features as fops, history, selection
from seasonlens.operators import contacts as contact_ops
from seasonlens.operators import products as product_ops
from seasonlens.operators.lifecycle import lifecycle_status, market_summary, status_summary
from seasonlens.operators.lines import focus_lines, season_bounds
from seasonlens.operators.joins import lookup_join
from seasonlens.operators.cube import cube_totals, focus_part, other_part, purchase_cube, purchases
from seasonlens.operators.panel import dense_panel
from seasonlens.plans.customer import CustomerHistory
from seasonlens.session import materialize, stored
from seasonlens.sources import tables

# Column with the contact labels of a row, as one sparse vector.
FLAGS = "contact_flags"
TEXT_FEATURES = {
    "home_region": "region",
    "home_area": "sales_area",
    "top_product": "product",
    "top_retailer": "retailer_id",
    "RET_home_region": "region",
    "RET_home_area": "sales_area",
}


@dataclass
class FeatureSpec:
    """What a scoring build must reuse from training: quartiles and the stored vocabulary of contact flags."""

    quartiles: tuple | None = None
    flags: DataFrame | None = None


def customer_flags(contacts: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct (customer, season, channel, label) of customer contacts."""
    return contact_ops.contact_flags(contact_ops.customer_contacts(contacts, settings), settings)


def flag_vocabulary(contacts: DataFrame, settings: Settings = DEFAULT, before: int | None = None, flags: DataFrame | None = None) -> DataFrame:
    """(channel, label, place) of all labels of customer contacts, of seasons before ``before`` if given; a stored table.

    ``flags`` passes the customers' flags if they are stored already.
    """
    known = customer_flags(contacts, settings) if flags is None else flags
    return materialize(contact_ops.flag_vocabulary(known if before is None else known.filter(F.col("season") < before)))


def attach_flags(rows: DataFrame, flags: DataFrame, vocabulary: DataFrame, contact_lag: int) -> DataFrame:
    """``rows`` with a sparse vector of the customer's ``flags`` from ``contact_lag`` seasons before their target season."""
    places = contact_ops.flag_places(flags, vocabulary).withColumn("season", (F.col("season") + contact_lag).cast("int"))
    size = (vocabulary.agg(F.max("place")).first()[0] or 0) + 1
    # One row per customer, so that the join keeps the customers' rows where their panel put them.
    by_customer = places.groupBy("customer_id").agg(F.map_from_entries(F.collect_list(F.struct("season", "places"))).alias("_places"))
    known = F.try_element_at(F.col("_places"), F.col("season"))
    return rows.join(by_customer, "customer_id", "left").withColumn(FLAGS, contact_ops.flag_vector(known, size)).drop("_places")


def _cut(lines: DataFrame, season: int | None) -> DataFrame:
    return lines if season is None else lines.filter(F.col("season") <= season)


def feature_cube(lines: DataFrame, season: int | None, settings: Settings = DEFAULT) -> DataFrame:
    """The purchase cube of the lines up to ``season``, stored: every feature block reads it."""
    return stored(purchase_cube(_cut(lines, season), settings))


@dataclass
class Purchases:
    """What training and scoring tables of the same lines are both built from, stored once.

    ``retailers`` describes them up to the season after ``last``, the latest one.
    """

    last: int
    cube: DataFrame
    facts: DataFrame
    retailers: DataFrame


def stored_purchases(lines: DataFrame, season: int | None, settings: Settings = DEFAULT) -> Purchases:
    """The purchases up to ``season`` (default: all) by cube key, by customer and season, and as retailer features."""
    cube = feature_cube(lines, season, settings)
    facts = stored(choices.season_facts(cube))
    first, last = _focus_bounds(facts)
    return Purchases(last, cube, facts, stored(fops.retailer_block(cube, first, last + 1, settings.lags)))


def _focus_bounds(facts: DataFrame) -> tuple[int, int]:
    return season_bounds(facts.filter(F.col("lines").isNotNull()))


def customer_feature_rows(
    facts: DataFrame,
    scoring: bool,
    settings: Settings,
    quartiles=None,
    fit_before: int | None = None,
    attach: Callable[[DataFrame], DataFrame] | None = None,
):
    """Customer block with choices, territory, timing, non-focus history and size band, from stored season facts.

    One panel that reaches a season past the data holds the rows to train on and those to score.
    All of a customer's seasons lie side by side on it, so no feature needs a join.
    ``attach`` adds columns to the rows while they hold just the history that the features
    are computed from; these columns come last.
    """
    first, last = _focus_bounds(facts)
    panel = dense_panel(facts, "customer_id", first, last + 1, choices.PROFILE_COLUMNS)
    h = CustomerHistory(None, panel, first, last, settings)
    rows = h.targets(details=True).filter(F.col("season") > last if scoring else F.col("season") <= last)
    wider = attach(rows) if attach else rows
    added = [c for c in wider.columns if c not in rows.columns]
    block = fops.customer_block(wider, settings.lags, (*choices.PROFILE_COLUMNS, "non_focus_qty", "non_focus_lines", *added))
    if quartiles is None:
        # Last season's quantity of a target row is the quantity of the season before.
        known = facts.filter((F.col("season") >= first) & (F.col("quantity") > 0))
        fitted = known.filter(F.col("season") + 1 <= (last if fit_before is None else min(last, fit_before - 1)))
        quartiles = choices.quartiles(fitted.select(F.col("quantity").cast("double").alias("q")), "q")
    banded = choices.size_band(block, "qty_lag1", bounds=quartiles)
    return banded.select(*[c for c in banded.columns if c not in added], *added), h, quartiles


def build_features(
    lines: DataFrame,
    contacts: DataFrame,
    season: int | None = None,
    scoring: bool = False,
    settings: Settings = DEFAULT,
    spec: FeatureSpec | None = None,
    contact_lag: int = 0,
    fit_before: int | None = None,
    bought: Purchases | None = None,
) -> tuple[DataFrame, FeatureSpec]:
    """The full feature table (training or scoring) and the spec a scoring build must reuse.

    With ``fit_before``, quartiles and flag vocabulary come from target seasons before it.
    Training and scoring tables have the same columns.  ``bought`` passes the stored
    purchases of ``lines`` up to ``season`` if another table was built from them.
    """
    spec = spec or FeatureSpec()
    bought = bought or stored_purchases(lines, season, settings)
    flags, vocabulary = customer_flags(contacts, settings), spec.flags
    if vocabulary is None:
        flags = stored(flags)  # cleaning labels is slow, and both the vocabulary and the rows need them
        vocabulary = flag_vocabulary(contacts, settings, None if fit_before is None else fit_before - contact_lag, flags)

    def attach(rows: DataFrame) -> DataFrame:
        retailers = bought.retailers.filter(F.col("season") > bought.last if scoring else F.col("season") <= bought.last)
        return fops.attach_retailers(attach_flags(rows, flags, vocabulary, contact_lag), retailers)

    block, h, quartiles = customer_feature_rows(bought.facts, scoring, settings, spec.quartiles, fit_before, attach)
    products = fops.prefixed(
        product_ops.product_lifecycle(cube_totals(focus_part(bought.cube), "product"), h.first, h.last, settings).drop("quantity", "top_quantity"),
        "PROD_",
    )
    products = stored(products)
    known = h.panel.filter(F.col("season") <= h.last)
    market = fops.prefixed(market_summary(status_summary(lifecycle_status(known), h.first + 1, h.last)), "MKT_")
    table = fops.fill_missing(fops.attach_blocks(block, products, market))
    return table.select(*[F.col(f"`{c}`") for c in table.columns if c != FLAGS], FLAGS), FeatureSpec(quartiles, vocabulary)


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return tables.order_lines(spark, root), tables.contacts(spark, root)


def customer_features(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Full customer feature block per customer and target season (missing values kept)."""
    facts = stored(choices.season_facts(purchases(tables.order_lines(spark, root), settings)))
    block, _, _ = customer_feature_rows(facts, False, settings)
    return block


def retailer_features(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Retailer feature block per retailer and target season, prefixed for joining to customers."""
    lines = tables.order_lines(spark, root)
    first, last = season_bounds(focus_lines(lines, settings))
    return fops.retailer_block(purchase_cube(lines, settings), first, last, settings.lags)


def retailer_activity_history(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per retailer and target season: activity, quantity and customer-count statistics over the lags."""
    lines = tables.order_lines(spark, root)
    first, last = season_bounds(focus_lines(lines, settings))
    panel = fops.retailer_panel(focus_part(purchase_cube(lines, settings)), first, last)
    snap = history.lag_snapshot(panel, "retailer_id", {"qty": "quantity", "customers": "customers"}, settings.lags)
    stats = history.activity_stats(settings.lags, lines=None)
    customers = fops.mean_max("customers", settings.lags, "customers")
    return snap.filter(F.col("season") > first).select(
        "retailer_id",
        "season",
        stats["active_lags"].alias("active_lags"),
        stats["qty_sum"].alias("qty_sum"),
        stats["qty_mean"].alias("qty_mean"),
        stats["qty_max"].alias("qty_max"),
        customers["customers_mean"].alias("customers_mean"),
        customers["customers_max"].alias("customers_max"),
    )


def retailer_season_profile(spark: SparkSession, root: str, season: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Per retailer and target season: products, line counts, territory and timing that the activity history lacks.

    Territories also come as codes, their rank among those of target seasons before
    ``season`` (default: the settings' season); later ones share the next number.
    """
    lags = settings.lags
    cube = materialize(purchase_cube(tables.order_lines(spark, root).filter(F.col("retailer_id").isNotNull()), settings))
    focus = focus_part(cube)
    first, last = season_bounds(focus)
    snap = history.lag_snapshot(fops.retailer_panel(focus, first, last), "retailer_id", {"lines": "lines", "products": "products"}, lags)
    rows = snap.filter(F.col("season") > first)
    cols = {f"active_lag{k}": flag for k, flag in enumerate(history.active_flags("lines", lags), start=1)}
    cols |= {name: c.cast("long") for name, c in history.lag_differences("lines", lags, "diff_lines").items()}
    cols |= {f"products_lag{k}": c.cast("long") for k, c in enumerate(history.lag_cols("products", lags), start=1)}
    cols |= fops.mean_max("products", lags, "products")
    cols["lines_ratio"] = history.recent_ratio("lines")
    block = rows.select("retailer_id", "season", *[c.alias(name) for name, c in cols.items()])
    block = choices.attach_previous(block, choices.season_profile(focus, ("region", "area", "timing"), "retailer_id"), "retailer_id")
    other = fops.non_focus_history(rows, cube_totals(other_part(cube), "retailer_id"), first, lags, "retailer_id")
    block = materialize(block.join(other, ["retailer_id", "season"], "left"))
    territories = ["home_region", "home_area"]
    values = selection.column_values(block.filter(F.col("season") < (season or settings.default_season)), {c: c for c in territories})
    coded = selection.with_codes(block, materialize(selection.category_codes(values)), {c: c for c in territories})
    return coded.select("retailer_id", "season", *cols, "non_focus_qty", *territories, *(f"{c}_code" for c in territories), "mean_day", "max_day")


def training_table(spark: SparkSession, root: str, season: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Customer training rows up to ``season`` (default: the latest) with every feature block, missing values 0."""
    lines, contacts = _inputs(spark, root)
    table, _ = build_features(lines, contacts, season, False, settings)
    return table


def scoring_table(spark: SparkSession, root: str, season: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Rows for the season after ``season`` (default: the latest), for customers active in it.

    The columns are those of the training table; the label is unknown (NULL).
    """
    lines, contacts = _inputs(spark, root)
    rows, _ = build_features(lines, contacts, season, True, settings)
    return rows.withColumn("label", F.lit(None).cast("int"))


def active_cohort_history(spark: SparkSession, root: str, season: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Full order history of every customer with any line in ``season`` (default: the settings' season)."""
    lines = tables.order_lines(spark, root)
    season = season or settings.default_season
    cohort = materialize(lines.filter((F.col("season") == season) & F.col("customer_id").isNotNull()).select("customer_id").distinct())
    # One customer may hold a large share of all lines: the cohort is broadcast when
    # small and otherwise joined with the large side salted.
    return lookup_join(lines, cohort, ["customer_id"], how="left_semi")
