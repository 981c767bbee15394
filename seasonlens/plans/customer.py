"""Customer history queries: panel, lifecycle status and lag features.

Every function here takes a SparkSession and the folder holding the tables and
returns a lazy DataFrame.  All of them start from the qualifying focus
purchases, aggregate them once per (customer, season) and derive everything
else with windows over each customer's short season history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlens.config import DEFAULT, Settings
from seasonlens.operators import choices, history
from seasonlens.operators.joins import lookup_join
from seasonlens.operators.lifecycle import cohort_triangle, lifecycle_status, market_summary as _market_summary, status_changes
from seasonlens.operators.lifecycle import status_summary as _status_summary
from seasonlens.operators.lines import focus_lines, keyed, season_bounds
from seasonlens.operators.cube import cube_totals, focus_part, other_part, purchase_cube, purchases
from seasonlens.operators.panel import dense_panel, entity_window, season_matrix, season_totals
from seasonlens.session import materialize
from seasonlens.sources import tables

PANEL_MEASURES = {"qty": "quantity", "lines": "lines", "products": "products", "retailers": "retailers"}


@dataclass
class CustomerHistory:
    """Customer panel and season bounds of some order lines, with their purchase cube.

    The cube is built only when a feature needs more than the panel's
    measures (choices, territory, timing, non-focus purchases); panel-only
    queries aggregate straight from the pruned focus lines.
    """

    lines: DataFrame | None
    panel: DataFrame
    first: int
    last: int
    settings: Settings
    built_cube: DataFrame | None = None

    @property
    def cube(self) -> DataFrame:
        if self.built_cube is None:
            self.built_cube = purchase_cube(self.lines, self.settings)
        return self.built_cube

    @property
    def focus(self) -> DataFrame:
        """Focus-group cube rows."""
        return focus_part(self.cube)

    def snapshot(self) -> DataFrame:
        """All lag columns for every (customer, season) of the panel."""
        return history.lag_snapshot(self.panel, "customer_id", PANEL_MEASURES, self.settings.lags)

    def targets(self, details: bool = False) -> DataFrame:
        """Training rows: one per (customer, target season) with activity in the season before.

        With ``details`` they have last season's choices and the non-focus purchases of all lags,
        which the panel must hold by season.
        """
        rows = self.snapshot()
        if details:
            w = entity_window("customer_id")
            before = w.rowsBetween(-self.settings.lags, -1)
            columns = {c: F.lag(c).over(w) for c in choices.PROFILE_COLUMNS}
            columns |= {"non_focus_qty": F.sum("other_quantity").over(before), "non_focus_lines": F.sum("other_lines").over(before)}
            rows = rows.withColumns(columns)
        return rows.filter(F.col("qty_lag1") > 0)


def customer_history(
    lines: DataFrame | None, settings: Settings = DEFAULT, scoring: bool = False, cube: DataFrame | None = None
) -> CustomerHistory:
    """Build the customer panel from ``lines`` or from an already built (checkpointed) purchase cube.

    With ``scoring`` the panel reaches one season past the data.
    """
    distinct = {"products": "product", "retailers": "retailer_id"}
    if cube is None:
        focus = focus_lines(lines, settings)
        first, last = season_bounds(focus)
        totals = season_totals(focus, "customer_id", distinct)
    else:
        focus = focus_part(cube)
        first, last = season_bounds(focus)
        totals = cube_totals(focus, "customer_id", distinct)
    panel = dense_panel(totals, "customer_id", first, last + (1 if scoring else 0))
    return CustomerHistory(lines, panel, first, last, settings, cube)


def _history(spark: SparkSession, root: str, settings: Settings = DEFAULT, scoring: bool = False) -> CustomerHistory:
    return customer_history(tables.order_lines(spark, root), settings, scoring)


def customer_season_panel(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Dense customer x season panel of focus purchases, zeros where inactive."""
    h = _history(spark, root, settings)
    return h.panel.select("customer_id", "season", "active", "lines", "quantity", "products", "retailers")


def customer_season_matrix(
    spark: SparkSession, root: str, measure: str = "quantity", settings: Settings = DEFAULT
) -> DataFrame:
    """Wide export: one row per customer, one ``<measure>_<season>`` column per season."""
    h = _history(spark, root, settings)
    totals = season_totals(focus_lines(h.lines, settings), "customer_id")
    seasons = list(range(h.first, h.last + 1))
    wide = season_matrix(totals, "customer_id", measure, seasons)
    return wide.select("customer_id", *[F.col(str(s)).alias(f"{measure}_{s}") for s in seasons])


def season_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Seasons present in the order lines with their distance from the latest one."""
    lines = keyed(tables.order_lines(spark, root))
    _, latest = season_bounds(lines)
    counts = lines.groupBy("season").agg(F.count(F.lit(1)).alias("lines"))
    return counts.select("season", (F.lit(latest) - F.col("season")).cast("int").alias("offset"), "lines")


def customer_lifecycle_status(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """New, retained, regained or churned per customer and season from focus purchases."""
    h = _history(spark, root, settings)
    return lifecycle_status(h.panel)


def status_summary(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per season and status: customers and their quantity statistics."""
    h = _history(spark, root, settings)
    return _status_summary(lifecycle_status(h.panel), h.first + 1, h.last)


def cohort_retention(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per entry season, how many of the customers won then buy in each later season, and how much.

    Customers of the first season in the data may be older; they form its cohort.
    """
    h = _history(spark, root, settings)
    return cohort_triangle(h.panel).select("cohort", "season", "cohort_customers", "active_customers", "retention", "quantity")


def redelivery_status_changes(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Every customer and season whose status or quantity would change if the re-delivered seasons replaced the stored ones.

    Only customers with purchases in the delivered seasons, stored or re-delivered, are
    compared, unless the data would begin or end with another season: then anyone's
    status may change.  Nothing is stored.
    """
    old, new = tables.order_lines(spark, root), tables.order_redelivery(spark, root)
    # Seasons are few, whatever the number of lines.
    delivered = sorted(r["season"] for r in new.filter(F.col("season").isNotNull()).select("season").distinct().collect())
    was, will = season_totals(focus_lines(old, settings), "customer_id"), season_totals(focus_lines(new, settings), "customer_id")
    was = materialize(was)
    replaced = F.col("season").isin(delivered)
    now = materialize(was.filter(~replaced).unionByName(will))
    bounds = season_bounds(was), season_bounds(now)
    if bounds[0] == bounds[1]:
        touched = materialize(was.filter(replaced).select("customer_id").union(now.filter(replaced).select("customer_id")).distinct())
        was, now = (lookup_join(t, touched, ["customer_id"], "left_semi") for t in (was, now))
    statuses = [lifecycle_status(dense_panel(t, "customer_id", first or 0, last or 0)) for t, (first, last) in zip((was, now), bounds, strict=True)]
    return status_changes(*statuses).select("customer_id", "season", "status_before", "quantity_before", "status_after", "quantity_after")


MARKET_COLUMNS = (
    ["season"]
    + [f"{s}_{m}" for s in ("new", "retained", "regained", "churn") for m in ("customers", "qty_sum", "qty_mean", "qty_max", "qty_min")]
    + [f"{s}_{m}_vs_previous" for s in ("new", "retained", "regained", "churn") for m in ("customers", "qty_sum")]
    + ["churn_vs_retained", "churn_vs_others"]
)


def market_summary(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """One row per season describing the whole market."""
    h = _history(spark, root, settings)
    summary = _status_summary(lifecycle_status(h.panel), h.first + 1, h.last)
    return _market_summary(summary).select(*MARKET_COLUMNS)


def customer_activity_history(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Retention label with activity and quantity statistics over the previous seasons."""
    h = _history(spark, root, settings)
    stats = history.activity_stats(settings.lags)
    return h.targets().select(
        "customer_id", "season", F.col("label").cast("int").alias("label"), *[c.alias(n) for n, c in stats.items()]
    )


def lag_differences(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Season-on-season differences (older minus newer) of quantity and line counts."""
    h = _history(spark, root, settings)
    q = history.lag_differences("qty", settings.lags, "diff_qty")
    n = history.lag_differences("lines", settings.lags, "diff_lines")
    return h.targets().select(
        "customer_id",
        "season",
        *[c.cast("double").alias(k) for k, c in q.items()],
        *[c.cast("long").alias(k) for k, c in n.items()],
    )


def share_of_peak(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each previous season's quantity as a share of the customer's peak over the lags."""
    h = _history(spark, root, settings)
    shares = history.peak_shares("qty", settings.lags, "peak_share")
    return h.targets().select("customer_id", "season", *[c.alias(k) for k, c in shares.items()])


def recent_ratio(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Last season's quantity and line count relative to the season before."""
    h = _history(spark, root, settings)
    return h.targets().select(
        "customer_id",
        "season",
        history.recent_ratio("qty").alias("qty_ratio"),
        history.recent_ratio("lines").alias("lines_ratio"),
    )


def loyalty_streaks(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Longest and current runs of active seasons and departures, over the lags only."""
    h = _history(spark, root, settings)
    cols = history.loyalty_streaks(settings.lags)
    return h.targets().select("customer_id", "season", *[c.alias(k) for k, c in cols.items()])


def loyalty_streaks_literal(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """The historical streak features, off-by-one windows included, for comparison with old outputs."""
    h = _history(spark, root, settings)
    cols = history.loyalty_streaks_literal(settings.lags)
    return h.targets().select("customer_id", "season", *[c.alias(k) for k, c in cols.items()])


def scoring_snapshot(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Lag snapshot for the season after the latest, for customers active in the latest season."""
    h = _history(spark, root, settings, scoring=True)
    q = history.lag_cols("qty", settings.lags)
    active = history.activity_stats(settings.lags, lines=None)["active_lags"]
    return (
        h.snapshot()
        .filter((F.col("season") == h.last + 1) & (F.col("qty_lag1") > 0))
        .select(
            "customer_id",
            "season",
            *[c.cast("double").alias(f"qty_lag{k}") for k, c in enumerate(q, start=1)],
            active.alias("active_lags"),
            F.lit(None).cast("int").alias("label"),
        )
    )


def non_focus_quantity(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Quantity and lines bought outside the focus group over the previous seasons."""
    from seasonlens.operators.features import non_focus_history

    h = _history(spark, root, settings)
    other = cube_totals(other_part(h.cube), "customer_id")
    return non_focus_history(h.targets(), other, h.first, settings.lags)


def _profile(spark: SparkSession, root: str, settings: Settings, kinds: tuple, columns: list[str]) -> DataFrame:
    h = _history(spark, root, settings)
    # The choices total the lines themselves; a cube in between would be held in memory beside them.
    profile = choices.season_profile(focus_part(purchases(h.lines, settings)), kinds)
    return choices.attach_previous(h.targets().select("customer_id", "season"), profile).select("customer_id", "season", *columns)


def customer_top_choices(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Last season's top product, retailer and order month by quantity."""
    return _profile(
        spark,
        root,
        settings,
        ("product", "retailer", "month"),
        ["top_product", "top_product_qty", "top_retailer", "top_retailer_qty", "top_month", "top_month_qty"],
    )


def customer_home_territory(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Last season's dominant region and sales area by number of focus lines."""
    return _profile(spark, root, settings, ("region", "area"), ["home_region", "home_area"])


def purchase_timing(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Mean and latest day within last season on which focus orders were placed."""
    return _profile(spark, root, settings, ("timing",), ["mean_day", "max_day"])


def customer_item_lists(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Products bought last season with their line counts and quantities."""
    h = _history(spark, root, settings)
    items = choices.item_lists(h.focus)
    return choices.attach_previous(h.targets().select("customer_id", "season"), items).select(
        "customer_id", "season", "items"
    )


def customer_size_band(spark: SparkSession, root: str, settings: Settings = DEFAULT, exact: bool = True) -> DataFrame:
    """Band by last season's quantity against quartiles pooled over all target seasons."""
    h = _history(spark, root, settings)
    rows = h.targets().select("customer_id", "season", F.col("qty_lag1").cast("double").alias("quantity_lag1"))
    return choices.size_band(rows, "quantity_lag1", exact=exact)


def customer_size_band_approx(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Size bands from approximate quartiles, for inputs too large to sort exactly."""
    return customer_size_band(spark, root, settings, exact=False)
