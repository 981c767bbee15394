"""Campaign-effectiveness queries and the market census.

The report base joins each customer's report status (sales) with its contact
counts for the five campaigns; every roll-up, KPI and reach series is an
aggregation of that base.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlens.config import DEFAULT, Settings
from seasonlens.functions.text import strip
from seasonlens.operators import campaigns as ops
from seasonlens.operators import contacts as contact_ops
from seasonlens.operators.lines import report_lines, season_bounds
from seasonlens.session import materialize
from seasonlens.sources import tables


@dataclass
class ReportInputs:
    """Report lines reduced to one checkpointed row per (customer, season), with their season bounds."""

    season_rows: DataFrame
    first: int
    last: int
    settings: Settings


def report_inputs(lines: DataFrame, settings: Settings = DEFAULT) -> ReportInputs:
    """One scan of the order lines: report lines aggregated per (customer, season) and checkpointed.

    Status, geography and season bounds all read this small table instead of
    scanning the lines again for each of them.
    """
    season_rows = materialize(ops.report_season_rows(report_lines(lines, settings)))
    first, last = season_bounds(season_rows)
    if first is None:
        first = last = settings.report_first_season
    return ReportInputs(season_rows, first, last, settings)


def _report(spark: SparkSession, root: str, settings: Settings) -> ReportInputs:
    return report_inputs(tables.order_lines(spark, root), settings)


def customer_season_sales(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Summed focus quantity per customer, season and territory (the report's sales base)."""
    return ops.customer_season_sales(report_lines(tables.order_lines(spark, root), settings))


def latest_customer_geography(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Region, sales area and state of each customer's most recent report line."""
    return ops.latest_geography(report_lines(tables.order_lines(spark, root), settings))


def _status_with_geography(r: ReportInputs) -> tuple[DataFrame, DataFrame]:
    status = ops.report_status(r.season_rows, min(r.first, r.settings.report_first_season), r.last, r.settings)
    geography = ops.latest_geography_of(r.season_rows)
    return status, geography


def report_customer_status(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Report status per customer and season (free goods count as activity) with territory."""
    r = _report(spark, root, settings)
    status, geography = _status_with_geography(r)
    return status.join(geography.select("customer_id", "region", "sales_area"), "customer_id", "left").select(
        "customer_id", "season", "status", "quantity", "region", "sales_area"
    )


def build_campaign_base(lines: DataFrame, contacts: DataFrame, settings: Settings = DEFAULT) -> tuple[DataFrame, int, int]:
    """The campaign base from raw order lines and contacts, with its first and last season."""
    r = report_inputs(lines, settings)
    status, geography = _status_with_geography(r)
    summary = ops.contact_summary(contact_ops.customer_contacts(contacts, settings), settings)
    base = ops.campaign_base(status, geography, summary, r.last, settings)
    return base, settings.kpi_first_season, r.last


def _base(spark: SparkSession, root: str, settings: Settings) -> tuple[DataFrame, int, int]:
    return build_campaign_base(tables.order_lines(spark, root), tables.contacts(spark, root), settings)


def campaign_base(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per customer and season: status, client flag, quantity, territory and campaign counts."""
    return _base(spark, root, settings)[0]


def quantity_by_status(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Focus quantity, customers and clients per season and status of the campaign base."""
    return ops.quantity_by_status(_base(spark, root, settings)[0])


def territory_rollup(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Clients, status counts and quantity per season by region, by area, and by area within region."""
    return ops.territory_rollup(_base(spark, root, settings)[0])


def market_size_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Census farms per sales area seen in the sales, with the area's latest region."""
    return ops.market_areas(tables.market_size(spark, root), tables.order_lines(spark, root))


def load_market_size(spark: SparkSession, root: str) -> DataFrame:
    """Total farms per trimmed census area; areas listed twice with different padding add up."""
    census = tables.market_size(spark, root)
    return census.groupBy(strip("area").alias("area")).agg(
        F.sum("total_farms").cast("long").alias("total_farms")
    )


def territory_kpis(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Market penetration, status shares, churn rate and growth per region or area and season."""
    base, _, _ = _base(spark, root, settings)
    rollup = ops.territory_rollup(base, levels=("region", "area"))
    return ops.territory_kpis(rollup, market_size_by_area(spark, root))


def status_totals(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """All-territory clients and status counts per season."""
    base, first, last = _base(spark, root, settings)
    return ops.status_totals(base, first, last)


def campaign_exposure(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per campaign and season, exposed customers by status and the effectiveness count."""
    base, first, last = _base(spark, root, settings)
    return ops.campaign_exposure(ops.exposures(base, settings), first, last, settings)


def campaign_reach_by_territory(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Exposed customers per campaign and season by region and by area within region."""
    base, _, _ = _base(spark, root, settings)
    return ops.campaign_reach_by_territory(ops.exposures(base, settings))


def campaign_reach_by_status(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Exposed customers per campaign, season and status."""
    base, _, _ = _base(spark, root, settings)
    return ops.campaign_reach_by_status(ops.exposures(base, settings))


def campaign_retention_uplift(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Next-season retention of exposed against unexposed clients, per campaign and season."""
    base, _, _ = _base(spark, root, settings)
    return ops.retention_uplift(base, settings)


REPORT_COLUMNS = "section string, scope string, series string, period string, value double"


def _long(df: DataFrame, section: str, scope, period, series: list[str]) -> DataFrame:
    """Stack ``series`` columns of ``df`` into (section, scope, series, period, value) rows."""
    stacked = F.explode(F.array(*[F.struct(F.lit(s).alias("series"), F.col(s).cast("double").alias("value")) for s in series]))
    return df.select(
        F.lit(section).alias("section"),
        scope.cast("string").alias("scope"),
        period.cast("string").alias("period"),
        stacked.alias("x"),
    ).select("section", "scope", F.col("x.series").alias("series"), "period", F.col("x.value").alias("value"))


def campaign_report(
    lines: DataFrame, contacts: DataFrame, census: DataFrame, season: int | None = None, settings: Settings = DEFAULT
) -> DataFrame:
    """Every series of the campaign-effectiveness report as one long table.

    Sections: status overview, quantity by status, territory KPIs, campaign
    exposure, reach by territory and by status, and the monthly contact bars
    of ``season`` (default: the latest report season).
    """
    if season is not None:
        lines = lines.filter(F.col("season") <= season)
    base, first, last = build_campaign_base(lines, contacts, settings)
    season = season or last
    exposed = ops.exposures(base, settings)
    kpis = ops.territory_kpis(ops.territory_rollup(base, levels=("region", "area")), ops.market_areas(census, lines))
    kpi_series = [c for c in kpis.columns if c.startswith("pct_") or c.endswith("_growth")]
    exposure = ops.campaign_exposure(exposed, first, last, settings)
    reach = ops.campaign_reach_by_territory(exposed)
    by_status = ops.campaign_reach_by_status(exposed)
    customer = contact_ops.customer_contacts(contacts, settings).filter(F.col("season") == season)
    monthly = (
        contact_ops.occurrences(customer.withColumn("month", F.month("contact_day")), settings, keep=("month",))
        .groupBy("month", "label")
        .agg(F.count(F.lit(1)).alias("contacts"))
    )
    parts = [
        _long(ops.status_totals(base, first, last).withColumnRenamed("value", "v"), "overview", F.col("series"), F.col("season"), ["v"]),
        _long(ops.quantity_by_status(base), "quantity_by_status", F.col("status"), F.col("season"), ["customers", "clients", "quantity"]),
        _long(kpis, "territory_kpis", F.concat_ws(":", "level", "territory"), F.col("season"), kpi_series),
        _long(exposure, "campaign_exposure", F.col("campaign"), F.col("season"), [c for c in exposure.columns if c not in ("campaign", "season")]),
        _long(reach, "campaign_reach_by_territory", F.concat_ws(":", "campaign", "level", F.coalesce("region", F.lit("")), F.coalesce("sales_area", F.lit(""))), F.col("season"), ["exposed", "eff"]),
        _long(by_status, "campaign_reach_by_status", F.concat_ws(":", "campaign", "status"), F.col("season"), ["exposed"]),
        _long(monthly, "monthly_contacts", F.col("label"), F.col("month"), ["contacts"]),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("series", F.when(F.col("section") == "overview", F.col("scope")).otherwise(F.col("series"))).withColumn(
        "scope", F.when(F.col("section") == "overview", F.lit("all")).otherwise(F.col("scope"))
    )


def campaign_report_job(spark: SparkSession, root: str, season: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Build the campaign report for ``season`` and store it as one table below the session's job folder."""
    import hashlib

    from seasonlens.session import job_path
    from seasonlens.sources.sinks import replace_table

    out = job_path(spark, f"campaign_report-{hashlib.sha1(root.encode()).hexdigest()[:10]}")
    report = campaign_report(tables.order_lines(spark, root), tables.contacts(spark, root), tables.market_size(spark, root), season, settings)
    replace_table(report, out)
    return spark.read.schema(REPORT_COLUMNS).parquet(out)
