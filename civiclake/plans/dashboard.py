"""Named dashboard and geography jobs over the gold tables and dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civiclake import storage
from civiclake.operators import geo as GEO
from civiclake.operators import serving as SV
from civiclake.plans.layers import DEFAULT_AS_OF, Lake


def _lake(spark, base) -> Lake:
    return Lake.of(spark, base)


def geo_daily_view(spark: SparkSession, base: str) -> DataFrame:
    """Geographic volume joined to backlog and compliance for dashboards."""
    return _lake(spark, base).geo_daily()


def open_tickets_view(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Unclosed tickets with days open and deadline risk as of a time."""
    return SV.open_tickets_view(_lake(spark, base).tickets(), as_of)


def sla_summary_view(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per type: totals, open and closed, closure rate and mean whole days to close."""
    return SV.sla_summary_view(_lake(spark, base).tickets(), as_of)


def filter_catalog(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF.date()) -> DataFrame:
    """Day range, types, channels and departments offered by dashboard filters."""
    lake = _lake(spark, base)
    return SV.filter_catalog(lake.volume_national_daily(), lake.volume_dept_daily(), as_of)


def executive_kpis(spark: SparkSession, base: str, flt: SV.DashboardFilter = SV.NO_FILTER) -> DataFrame:
    """The five headline numbers of the executive dashboard under a filter."""
    lake = _lake(spark, base)
    return SV.executive_kpis(lake.volume_national_daily(), lake.volume_dept_daily(), lake.geo_daily(), flt)


def total_volume(spark: SparkSession, base: str, flt: SV.DashboardFilter = SV.NO_FILTER) -> DataFrame:
    """Total tickets in the filtered national series."""
    return SV.total_volume(_lake(spark, base).volume_national_daily(), flt)


def avg_daily_change(spark: SparkSession, base: str, flt: SV.DashboardFilter = SV.NO_FILTER) -> DataFrame:
    """Mean day-over-day change of the filtered national series."""
    return SV.avg_daily_change(_lake(spark, base).volume_national_daily(), flt)


def avg_sla(spark: SparkSession, base: str, flt: SV.DashboardFilter = SV.NO_FILTER) -> DataFrame:
    """Unweighted mean compliance over filtered geographic rows."""
    return SV.avg_sla(_lake(spark, base).geo_daily(), flt)


def total_backlog(spark: SparkSession, base: str, flt: SV.DashboardFilter = SV.NO_FILTER) -> DataFrame:
    """Backlog summed over filtered geographic rows and days."""
    return SV.total_backlog(_lake(spark, base).geo_daily(), flt)


def series_by_type(spark: SparkSession, base: str, flt: SV.DashboardFilter = SV.NO_FILTER) -> DataFrame:
    """National daily volume by type."""
    return SV.series_by_type(_lake(spark, base).volume_national_daily(), flt)


def series_by_department(spark: SparkSession, base: str, flt: SV.DashboardFilter = SV.NO_FILTER) -> DataFrame:
    """Daily volume per department."""
    return SV.series_by_department(_lake(spark, base).volume_dept_daily(), flt)


def type_mix(spark: SparkSession, base: str, flt: SV.DashboardFilter = SV.NO_FILTER) -> DataFrame:
    """Volume by type under a filter."""
    return SV.type_mix(_lake(spark, base).volume_national_daily(), flt)


def executive_detail(spark: SparkSession, base: str, flt: SV.DashboardFilter = SV.NO_FILTER) -> DataFrame:
    """Volume, backlog and compliance by day, department, type and channel."""
    return SV.executive_detail(_lake(spark, base).geo_daily(), flt)


def volume_pivot_by_type(spark: SparkSession, base: str, flt: SV.DashboardFilter = SV.NO_FILTER) -> DataFrame:
    """Day x type matrix of national volume, gaps filled with 0."""
    return SV.volume_pivot_by_type(_lake(spark, base).volume_national_daily(), flt)


def volume_pivot_by_department(spark: SparkSession, base: str, flt: SV.DashboardFilter = SV.NO_FILTER) -> DataFrame:
    """Volume per day as a map from department to count."""
    return SV.volume_pivot_by_department(_lake(spark, base).volume_dept_daily(), flt)


def top_departments_volume(spark: SparkSession, base: str, flt: SV.DashboardFilter = SV.NO_FILTER) -> DataFrame:
    """The twenty departments with the most tickets under a filter."""
    return SV.top_departments_volume(_lake(spark, base).volume_dept_daily(), flt, 20)


def department_ranking(spark: SparkSession, base: str, flt: SV.DashboardFilter = SV.NO_FILTER) -> DataFrame:
    """All departments ranked by volume under a filter."""
    return SV.top_departments_volume(_lake(spark, base).volume_dept_daily(), flt, None)


def top_departments_backlog(spark: SparkSession, base: str, flt: SV.DashboardFilter = SV.NO_FILTER) -> DataFrame:
    """The twenty departments with the largest summed backlog under a filter."""
    return SV.top_departments_backlog(_lake(spark, base).geo_daily(), flt, 20)


def worst_departments_sla(spark: SparkSession, base: str, flt: SV.DashboardFilter = SV.NO_FILTER) -> DataFrame:
    """The twenty departments with the lowest mean compliance under a filter."""
    return SV.worst_departments_sla(_lake(spark, base).geo_daily(), flt, 20)


def latest_day_change(spark: SparkSession, base: str, flt: SV.DashboardFilter = SV.NO_FILTER) -> DataFrame:
    """Summed day-over-day change on the latest filtered day."""
    return SV.latest_day_change(_lake(spark, base).volume_national_daily(), flt)


def latest_kpi_rows(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The most recent daily-intake rows, for eyeballing a run."""
    return SV.latest_rows(_lake(spark, base).volume_daily(), k)


def build_dim_geo(spark: SparkSession, base: str) -> DataFrame:
    """The geography dimension built from the municipality list; also exported as CSV."""
    lake = _lake(spark, base)
    storage.export_csv(lake.dim_geo(), lake.folder("dim_geo_csv"))
    return lake.dim_geo()


def consolidate_city_weights(spark: SparkSession, base: str) -> DataFrame:
    """One normalised ticket-share probability per city code."""
    return GEO.consolidate_city_weights(_lake(spark, base).table("city_weights"))


def enrich_tickets_geo(spark: SparkSession, base: str) -> DataFrame:
    """Region, department and city names attached to each ticket from the dimension."""
    return _lake(spark, base).enriched_tickets()


def geo_metrics_by_department(spark: SparkSession, base: str, flt: SV.DashboardFilter = SV.NO_FILTER) -> DataFrame:
    """Per-department measures and mean position for the map."""
    lake = _lake(spark, base)
    return GEO.geo_metrics_by_department(lake.geo_daily(), lake.dim_geo(), flt)


def department_map(spark: SparkSession, base: str, flt: SV.DashboardFilter = SV.NO_FILTER) -> DataFrame:
    """Department measures joined to each department's mean city position."""
    lake = _lake(spark, base)
    return GEO.department_map(lake.geo_daily(), lake.dim_geo(), flt)


def map_layer_scaling(spark: SparkSession, base: str, metric: str = "tickets_count",
                      flt: SV.DashboardFilter = SV.NO_FILTER) -> DataFrame:
    """A department metric scaled to circle size and colour."""
    return GEO.map_layer_scaling(geo_metrics_by_department(spark, base, flt), metric)


def geo_drilldown(spark: SparkSession, base: str) -> DataFrame:
    """Ticket totals rolled up by region, department and city, with a grand total."""
    return GEO.geo_drilldown(_lake(spark, base).enriched_tickets())


def top_cities_by_department(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The cities with the most tickets in each department."""
    return GEO.top_cities_by_department(_lake(spark, base).enriched_tickets(), n)


def tickets_per_100k(spark: SparkSession, base: str) -> DataFrame:
    """Tickets per 100,000 inhabitants by city and year."""
    lake = _lake(spark, base)
    return GEO.tickets_per_100k(lake.tickets(), lake.table("municipal_population"))


def dashboard_refresh(spark: SparkSession, base: str, flt: SV.DashboardFilter = SV.NO_FILTER) -> DataFrame:
    """One dashboard render as a single table: every panel's rows, tagged by panel, as JSON.

    Runs the filter catalog, the five headline numbers, the type and department series
    and the map layer for one filter, the way the dashboard issues them per render.
    """
    from pyspark.sql import functions as F

    panels = {
        "filter_catalog": filter_catalog(spark, base),
        "executive_kpis": executive_kpis(spark, base, flt),
        "series_by_type": series_by_type(spark, base, flt),
        "series_by_department": series_by_department(spark, base, flt),
        "department_ranking": department_ranking(spark, base, flt),
        "map_layer": map_layer_scaling(spark, base, flt=flt),
    }
    out = None
    for name, df in panels.items():
        part = df.select(F.lit(name).alias("panel"), F.to_json(F.struct(*df.columns)).alias("row_json"))
        out = part if out is None else out.unionByName(part)
    return out
