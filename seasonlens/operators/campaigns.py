"""Campaign-effectiveness report: status with territory, campaign base, roll-ups and reach.

The report counts a zero-quantity focus line as activity, looks at seasons
from the first report season on and publishes from the season after it.
Geography comes from an explicit order (latest dated line) rather than from
file order, and a customer's sales and contacts are matched on (customer,
season) so that neither is lost when the territory changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonlens.config import DEFAULT, Settings
from seasonlens.functions.text import growth, safe_ratio, strip
from seasonlens.operators.lifecycle import lifecycle_status
from seasonlens.operators.lines import season_bounds
from seasonlens.operators.panel import dense_panel

REPORT_STATUSES = ("new", "retained", "regained", "churn", "not_client")


def _text_key(c: str) -> list[Column]:
    """Ascending sort key for text with NULLs last."""
    return [F.col(c).isNull(), F.coalesce(F.col(c), F.lit(""))]


def customer_season_sales(report: DataFrame) -> DataFrame:
    """Summed quantity and line count per customer, season and territory."""
    return report.groupBy("customer_id", "season", "region", "sales_area", "state").agg(
        F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("lines")
    )


def _geography_key() -> Column:
    """Ascending sort key of a report line: dated before undated, latest date, latest season, then territory."""
    undated = F.col("order_day").isNull()
    return F.struct(
        undated.alias("u"),
        F.when(undated, F.lit(0)).otherwise(-F.unix_date("order_day")).alias("d"),
        F.when(undated, -F.col("season")).otherwise(F.lit(0)).alias("s"),
        *[k.alias(f"k{i}") for i, k in enumerate(_text_key("region") + _text_key("sales_area") + _text_key("state"))],
    )


def report_season_rows(report: DataFrame) -> DataFrame:
    """Per (customer, season) of report lines: ``lines``, ``quantity`` and the season's latest line's territory.

    The small table the status panel, the latest geography and the season
    bounds all derive from.  ``geo_key`` orders the seasons' territories so
    that the best of the seasons' bests is the customer's latest.
    """
    return report.groupBy("customer_id", "season").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.min_by(F.struct("region", "sales_area", "state"), _geography_key()).alias("geo"),
        F.min(_geography_key()).alias("geo_key"),
    )


def latest_geography_of(season_rows: DataFrame) -> DataFrame:
    """Each customer's territory of its latest report line, from ``report_season_rows``."""
    return season_rows.groupBy("customer_id").agg(F.min_by("geo", "geo_key").alias("g")).select(
        "customer_id", "g.region", "g.sales_area", "g.state"
    )


def latest_geography(report: DataFrame) -> DataFrame:
    """Region, area and state of each customer's latest report line.

    Dated lines beat undated ones; undated lines rank by season; remaining ties
    go to the smallest territory with NULLs last.
    """
    return latest_geography_of(report_season_rows(report))


def report_status(season_rows: DataFrame, first: int, last: int, settings: Settings = DEFAULT) -> DataFrame:
    """Lifecycle status per customer and season on report lines (free goods count as activity).

    ``season_rows`` comes from ``report_season_rows``; churn rows carry
    quantity 0 and seasons start at the first KPI season.
    """
    totals = season_rows.select("customer_id", "season", "lines", "quantity")
    status = lifecycle_status(dense_panel(totals, "customer_id", first, last), churn_quantity="zero")
    return status.filter(F.col("season") >= settings.kpi_first_season)


def contact_summary(customer_contacts: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per customer and season: label occurrences, campaign counts and the latest contact's territory.

    One aggregation over the contacts expanded into occurrences; contacts
    without any label stay as one row with a NULL label, so they count for
    the latest contact but not as occurrences.
    """
    from seasonlens.functions.labels import clean_labels

    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("channel"), F.col(c).alias("value")) for c in settings.channels])
    )
    keep = ("customer_id", "season", "contact_day", "region", "sales_area")
    values = customer_contacts.select(*keep, pairs.alias("cv")).select(*keep, F.col("cv.value").alias("value"))
    labels = F.when(F.col("value").isNotNull(), F.array_distinct(clean_labels("value")))
    occ = values.select(*keep, F.explode_outer(labels).alias("label"))
    key = F.struct(
        (-F.unix_date("contact_day")).alias("d"),
        *[k.alias(f"k{i}") for i, k in enumerate(_text_key("region") + _text_key("sales_area"))],
    )
    return occ.groupBy("customer_id", "season").agg(
        F.count("label").alias("occurrences"),
        *[F.count(F.when(F.col("label") == F.lit(label), F.lit(1))).alias(col) for label, col in settings.campaigns],
        F.min_by(F.struct(F.col("region").alias("c_region"), F.col("sales_area").alias("c_area")), key).alias("w"),
    ).select("customer_id", "season", "occurrences", *[c for _, c in settings.campaigns], "w.c_region", "w.c_area")


def campaign_base(
    status: DataFrame, geography: DataFrame, contacts: DataFrame, last: int, settings: Settings = DEFAULT
) -> DataFrame:
    """Per customer and season: status, client flag, quantity, territory and campaign counts.

    Contacted customers without a status appear as ``not_client``.
    """
    campaign_cols = [c for _, c in settings.campaigns]
    contacts = contacts.filter(
        (F.col("season") >= settings.kpi_first_season) & (F.col("season") <= F.lit(last)) & (F.col("occurrences") > 0)
    )
    base = status.join(contacts, ["customer_id", "season"], "full_outer")
    base = base.join(geography.select("customer_id", F.lit(True).alias("_has_sales"), "region", "sales_area"), "customer_id", "left")
    quantity = F.coalesce(F.col("quantity"), F.lit(0.0))
    return base.select(
        "customer_id",
        F.col("season").cast("int").alias("season"),
        F.coalesce(F.col("status"), F.lit("not_client")).alias("status"),
        (quantity > 0).cast("int").alias("client"),
        quantity.alias("quantity"),
        F.when(F.col("_has_sales"), F.col("region")).otherwise(F.col("c_region")).alias("region"),
        F.when(F.col("_has_sales"), F.col("sales_area")).otherwise(F.col("c_area")).alias("sales_area"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in campaign_cols],
    )


def quantity_by_status(base: DataFrame) -> DataFrame:
    return base.groupBy("season", "status").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("client").cast("long").alias("clients"),
        F.sum("quantity").alias("quantity"),
    )


def _status_counts() -> list[Column]:
    return [F.sum("client").cast("long").alias("clients")] + [
        F.count(F.when(F.col("status") == s, F.lit(1))).alias(s) for s in REPORT_STATUSES
    ]


LEVELS = {"region": ["region"], "area": ["sales_area"], "region_area": ["region", "sales_area"]}


def territory_rollup(base: DataFrame, levels: tuple = ("region", "area", "region_area")) -> DataFrame:
    """Clients, status counts and quantity per season at each territory level, in one grouping-sets pass."""
    sets = [["season", *LEVELS[lv]] for lv in levels]
    agg = base.groupingSets(sets, "season", "region", "sales_area").agg(
        *_status_counts(), F.sum("quantity").alias("quantity"), F.grouping_id().alias("_gid")
    )
    # grouping_id bits, high to low: season, region, sales_area (1 = rolled up).
    level = F.when(F.col("_gid") == 1, F.lit("region")).when(F.col("_gid") == 2, F.lit("area")).when(
        F.col("_gid") == 0, F.lit("region_area")
    )
    return agg.select(
        level.alias("level"),
        "season",
        "region",
        "sales_area",
        "clients",
        *REPORT_STATUSES,
        "quantity",
    )


def territory_kpis(rollup: DataFrame, areas: DataFrame) -> DataFrame:
    """Penetration, status shares, churn rate and season-on-season growth per territory.

    ``areas`` (area, region, total_farms) is the market census mapped to
    regions; it has one row per census area and does not grow with the sales.
    """
    both = F.explode(
        F.array(
            F.struct(F.lit("region").alias("level"), F.col("region").alias("territory")),
            F.struct(F.lit("area").alias("level"), F.col("area").alias("territory")),
        )
    )
    farms = (
        areas.select("total_farms", both.alias("x"))
        .groupBy(F.col("x.level").alias("level"), F.col("x.territory").alias("territory"))
        .agg(F.sum("total_farms").alias("total_farms"))
    )
    rows = rollup.filter(F.col("level").isin("region", "area")).withColumn(
        "territory", F.when(F.col("level") == "region", F.col("region")).otherwise(F.col("sales_area"))
    ).filter(F.col("territory").isNotNull())
    rows = rows.join(F.broadcast(farms), ["level", "territory"], "left")
    w = Window.partitionBy("level", "territory").orderBy("season")
    adjacent = F.lag("season", 1).over(w) == F.col("season") - 1

    def prev(c: str) -> Column:
        return F.when(adjacent, F.lag(c, 1).over(w))

    growth_cols = {"quantity": "quantity_growth", "clients": "clients_growth"}
    growth_cols.update({s: f"{s}_growth" for s in REPORT_STATUSES})
    return rows.select(
        "level",
        "territory",
        "season",
        F.col("total_farms").cast("long").alias("total_farms"),
        safe_ratio("clients", "total_farms").alias("pct_customers"),
        safe_ratio("new", "clients").alias("pct_new"),
        safe_ratio("retained", "clients").alias("pct_retained"),
        safe_ratio("regained", "clients").alias("pct_regained"),
        safe_ratio(F.col("churn"), prev("clients")).alias("pct_churn"),
        *[growth(F.col(c), prev(c)).alias(name) for c, name in growth_cols.items()],
    )


def status_totals(base: DataFrame, first: int, last: int) -> DataFrame:
    """All-territory clients and status counts per season as (series, season, value), zeros included."""
    per_season = base.groupBy("season").agg(*_status_counts())
    spine = base.sparkSession.range(first, last + 1).select(F.col("id").cast("int").alias("season"))
    wide = spine.join(per_season, "season", "left")
    series = ["clients", *REPORT_STATUSES]
    stacked = F.explode(F.array(*[F.struct(F.lit(s).alias("series"), F.col(s).alias("value")) for s in series]))
    return wide.select("season", stacked.alias("x")).select(
        "x.series", "season", F.coalesce(F.col("x.value"), F.lit(0)).cast("long").alias("value")
    )


def exposures(base: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per (base row, campaign) the row was exposed to (count > 0)."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(label).alias("campaign"), F.col(col).alias("n")) for label, col in settings.campaigns])
    )
    return (
        base.select("customer_id", "season", "status", "client", "region", "sales_area", pairs.alias("x"))
        .filter(F.col("x.n") > 0)
        .select("customer_id", "season", "status", "client", "region", "sales_area", F.col("x.campaign").alias("campaign"))
    )


def campaign_exposure(exposed: DataFrame, first: int, last: int, settings: Settings = DEFAULT) -> DataFrame:
    """Per campaign and season: exposed customers by status, exposed clients and the effectiveness count."""
    agg = exposed.groupBy("campaign", "season").agg(
        F.count(F.lit(1)).alias("exposed"),
        *[F.count(F.when(F.col("status") == s, F.lit(1))).alias(f"exposed_{s}") for s in ("new", "not_client", "regained", "retained", "churn")],
        F.sum("client").cast("long").alias("exposed_clients"),
    )
    spark = exposed.sparkSession
    spine = spark.range(first, last + 1).select(
        F.col("id").cast("int").alias("season"),
        F.explode(F.array(*[F.lit(label) for label, _ in settings.campaigns])).alias("campaign"),
    )
    counts = ["exposed", "exposed_new", "exposed_not_client", "exposed_regained", "exposed_retained", "exposed_churn", "exposed_clients"]
    out = spine.join(agg, ["campaign", "season"], "left").select(
        "campaign", "season", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]
    )
    eff = F.col("exposed_new") + F.col("exposed_not_client") + F.col("exposed_regained") + F.col("exposed_retained")
    return out.withColumn("eff", eff.cast("long"))


def campaign_reach_by_territory(exposed: DataFrame) -> DataFrame:
    """Exposed customers per campaign and season by region and by area within region."""
    agg = exposed.groupingSets(
        [["campaign", "season", "region"], ["campaign", "season", "region", "sales_area"]],
        "campaign",
        "season",
        "region",
        "sales_area",
    ).agg(
        F.count(F.lit(1)).alias("exposed"),
        F.count(F.when(F.col("status") != "churn", F.lit(1))).alias("eff"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 1, F.lit("region")).otherwise(F.lit("region_area"))
    return agg.select(level.alias("level"), "campaign", "season", "region", "sales_area", "exposed", "eff")


def campaign_reach_by_status(exposed: DataFrame) -> DataFrame:
    """Exposed customers per campaign, season and status, each campaign on its own column."""
    return exposed.groupBy("campaign", "season", "status").agg(F.count(F.lit(1)).alias("exposed"))


def market_areas(census: DataFrame, lines: DataFrame) -> DataFrame:
    """Census farms per trimmed area with the region each area was last seen in.

    The census is a fixed, small table (tens of rows), so it is broadcast to
    the order lines; areas never seen with a region are dropped.
    """
    from seasonlens.functions.dates import parse_dmy
    from seasonlens.functions.text import trim_to_null

    farms = census.groupBy(strip("area").alias("area")).agg(F.sum("total_farms").alias("total_farms"))
    seen = lines.select(trim_to_null("sales_area").alias("area"), "region", parse_dmy("order_date").alias("day")).filter(
        F.col("area").isNotNull() & F.col("region").isNotNull()
    )
    seen = seen.join(F.broadcast(farms.select("area")), "area", "left_semi")
    key = F.struct(
        F.col("day").isNull().alias("u"),
        F.coalesce(-F.unix_date("day"), F.lit(0)).alias("d"),
        F.col("region").alias("r"),
    )
    regions = seen.groupBy("area").agg(F.min_by("region", key).alias("region"))
    return farms.join(regions, "area", "inner").select("area", "region", F.col("total_farms").cast("long"))


def retention_uplift(base: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Next-season retention of a season's clients, exposed to a campaign or not.

    For each campaign and season y with clients: clients of y exposed to the
    campaign in y and those not exposed, how many of each are retained in
    y + 1 (report status ``retained``), both rates and their difference
    (``uplift``).  The last season has no following season and no row.
    """
    kept = base.filter(F.col("status") == "retained").select(
        "customer_id", (F.col("season") - 1).cast("int").alias("season"), F.lit(1).alias("kept")
    )
    _, last = season_bounds(base)
    clients = base.filter((F.col("client") == 1) & (F.col("season") < F.lit(last)))
    rows = clients.join(kept, ["customer_id", "season"], "left").withColumn("kept", F.coalesce(F.col("kept"), F.lit(0)))
    pairs = F.explode(
        F.array(*[F.struct(F.lit(label).alias("campaign"), (F.col(col) > 0).alias("exposed")) for label, col in settings.campaigns])
    )
    per = rows.select("season", "kept", pairs.alias("x")).select("season", "kept", "x.campaign", "x.exposed")
    agg = per.groupBy("campaign", "season").agg(
        F.count(F.when(F.col("exposed"), F.lit(1))).alias("exposed_clients"),
        F.sum(F.when(F.col("exposed"), F.col("kept")).otherwise(F.lit(0))).cast("long").alias("exposed_retained"),
        F.count(F.when(~F.col("exposed"), F.lit(1))).alias("unexposed_clients"),
        F.sum(F.when(~F.col("exposed"), F.col("kept")).otherwise(F.lit(0))).cast("long").alias("unexposed_retained"),
    )
    exposed_rate = safe_ratio("exposed_retained", "exposed_clients")
    unexposed_rate = safe_ratio("unexposed_retained", "unexposed_clients")
    return agg.select(
        "campaign",
        "season",
        "exposed_clients",
        "exposed_retained",
        "unexposed_clients",
        "unexposed_retained",
        exposed_rate.alias("exposed_rate"),
        unexposed_rate.alias("unexposed_rate"),
        (exposed_rate - unexposed_rate).alias("uplift"),
    )
