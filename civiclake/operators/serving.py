"""Dashboard views and queries over the gold tables.

A `DashboardFilter` becomes Column predicates (an empty list means "no filter"), so the
predicates reach the Parquet scans of materialised gold. Means of two-decimal
percentages are computed from exact integer hundredths and rounded half away from
zero, as a SQL `round(avg(x), 2)` over decimals would.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.numeric import ratio_half_away, to_cents
from civiclake.functions.time import utc_day

GEO_JOIN_KEYS = ["day", "region_name", "department_name", "dane_city_code", "pqrs_type"]


@dataclass(frozen=True)
class DashboardFilter:
    """Inclusive day range and optional IN lists; an empty list applies no filter."""

    date_from: dt.date | None = None
    date_to: dt.date | None = None
    types: tuple = field(default_factory=tuple)
    channels: tuple = field(default_factory=tuple)
    departments: tuple = field(default_factory=tuple)

    def predicate(self, df: DataFrame, use_departments: bool = True) -> Column:
        cond = F.lit(True)
        if self.date_from is not None:
            cond = cond & (F.col("day") >= F.lit(self.date_from))
        if self.date_to is not None:
            cond = cond & (F.col("day") <= F.lit(self.date_to))
        if self.types:
            cond = cond & F.col("pqrs_type").isin(list(self.types))
        if self.channels and "channel" in df.columns:
            cond = cond & F.col("channel").isin(list(self.channels))
        if use_departments and self.departments and "department_name" in df.columns:
            cond = cond & F.col("department_name").isin(list(self.departments))
        return cond

    def apply(self, df: DataFrame, use_departments: bool = True) -> DataFrame:
        return df.filter(self.predicate(df, use_departments))


NO_FILTER = DashboardFilter()


def mean_2dp_half_away(c: str, nulls_as_zero: bool = False) -> Column:
    """Mean of a two-decimal column, rounded half away from zero; nulls skipped unless counted as 0."""
    cents = to_cents(c)
    if nulls_as_zero:
        return ratio_half_away(F.sum(F.coalesce(cents, F.lit(0))), F.count(F.lit(1)), 0) / 100
    return ratio_half_away(F.sum(cents), F.count(cents), 0) / 100


def geo_daily_view(volume_geo: DataFrame, backlog_geo: DataFrame, sla_geo: DataFrame) -> DataFrame:
    """Geographic volume left-joined to backlog and compliance on (day, geography, type)."""
    return (
        volume_geo.join(backlog_geo, GEO_JOIN_KEYS, "left")
        .join(sla_geo, GEO_JOIN_KEYS, "left")
        .select(*GEO_JOIN_KEYS, "channel", "tickets_count", "backlog_count", "within_sla_pct", "overdue_count",
                "avg_overdue_days")
    )


def open_tickets_view(tickets: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Unclosed tickets with calendar days open and deadline risk as of `as_of`."""
    at = F.lit(as_of).cast("timestamp")
    due = F.col("sla_due_at")
    health = (
        F.when(due < at, "OVERDUE")
        .when(due < at + F.expr("INTERVAL 2 DAYS"), "AT_RISK")
        .otherwise("HEALTHY")
    )
    return (
        tickets.filter(F.col("closed_at").isNull())
        .select(
            "ticket_id", "external_id", "source_channel", "pqrs_type", "priority", "created_at", "current_status",
            "region", "sla_due_at",
            F.datediff(utc_day(at), utc_day("created_at")).alias("days_open"),
            health.alias("sla_health"),
        )
        .orderBy(F.col("sla_due_at").asc_nulls_last(), "ticket_id")
    )


def sla_summary_view(tickets: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per stored type: totals, open and closed, closure rate and mean whole days to close."""
    at = F.lit(as_of).cast("timestamp")
    end = F.coalesce("closed_at", at)
    whole_days = F.when(
        F.col("created_at").isNotNull(),
        ((F.unix_micros(end) - F.unix_micros("created_at")) / F.lit(86_400_000_000)).cast("bigint"),
    )
    agg = tickets.groupBy("pqrs_type").agg(
        F.count(F.lit(1)).alias("total_tickets"),
        F.count("closed_at").alias("closed_tickets"),
        F.sum(whole_days).alias("_days"),
        F.count(whole_days).alias("_n"),
    )
    return agg.select(
        "pqrs_type", "total_tickets", "closed_tickets",
        (F.col("total_tickets") - F.col("closed_tickets")).alias("open_tickets"),
        ratio_half_away(F.col("closed_tickets") * 100, "total_tickets", 2).alias("closure_pct"),
        (F.col("_days") / F.col("_n")).cast("double").alias("avg_days_to_close"),
    )


def filter_catalog(national: DataFrame, department: DataFrame, as_of: dt.date) -> DataFrame:
    """Day range, sorted types and channels of the national series, sorted departments."""
    nat = national.agg(
        F.min("day").alias("min_day"), F.max("day").alias("max_day"),
        F.array_sort(F.collect_set("pqrs_type")).alias("pqrs_types"),
        F.array_sort(F.collect_set("channel")).alias("channels"),
    )
    dep = department.agg(F.array_sort(F.collect_set("department_name")).alias("departments"))
    empty = F.array().cast("array<string>")
    return nat.join(dep, how="inner").select(
        F.coalesce("min_day", F.date_sub(F.lit(as_of), 180)).alias("min_day"),
        F.coalesce("max_day", F.lit(as_of)).alias("max_day"),
        F.coalesce("pqrs_types", empty).alias("pqrs_types"),
        F.coalesce("channels", empty).alias("channels"),
        F.coalesce("departments", empty).alias("departments"),
    )


def total_volume(national: DataFrame, flt: DashboardFilter = NO_FILTER) -> DataFrame:
    rows = flt.apply(national, use_departments=False)
    return rows.agg(F.coalesce(F.sum("tickets_count"), F.lit(0)).cast("bigint").alias("total_tickets"))


def avg_daily_change(national: DataFrame, flt: DashboardFilter = NO_FILTER) -> DataFrame:
    rows = flt.apply(national, use_departments=False)
    return rows.agg(mean_2dp_half_away("pct_vs_prev_day").alias("avg_pct_vs_prev_day"))


def avg_sla(geo_daily: DataFrame, flt: DashboardFilter = NO_FILTER) -> DataFrame:
    rows = flt.apply(geo_daily)
    return rows.agg(mean_2dp_half_away("within_sla_pct").alias("within_sla_pct_avg"))


def total_backlog(geo_daily: DataFrame, flt: DashboardFilter = NO_FILTER) -> DataFrame:
    rows = flt.apply(geo_daily)
    return rows.agg(F.coalesce(F.sum("backlog_count"), F.lit(0)).cast("bigint").alias("backlog_total"))


def latest_day_change(national: DataFrame, flt: DashboardFilter = NO_FILTER) -> DataFrame:
    """Sum of pct_vs_prev_day over the national rows of the latest day in the filter."""
    rows = flt.apply(national, use_departments=False)
    per_day = rows.groupBy("day").agg(F.sum("pct_vs_prev_day").alias("pct_sum"))
    latest = per_day.agg(F.max_by(F.struct("day", "pct_sum"), "day").alias("_l"))
    return latest.select(
        F.col("_l.day").alias("day"), F.coalesce(F.col("_l.pct_sum"), F.lit(0.0)).cast("double").alias("pct_sum")
    )


def executive_kpis(national: DataFrame, department: DataFrame, geo_daily: DataFrame,
                   flt: DashboardFilter = NO_FILTER) -> DataFrame:
    """The five headline numbers; each is 0 when nothing matches."""
    nat = total_volume(national, flt).withColumnRenamed("total_tickets", "total_national")
    dep = flt.apply(department).agg(F.coalesce(F.sum("tickets_count"), F.lit(0)).cast("bigint").alias("total_department"))
    geo = flt.apply(geo_daily).agg(
        F.coalesce(mean_2dp_half_away("within_sla_pct"), F.lit(0.0)).alias("avg_sla"),
        F.coalesce(F.sum("backlog_count"), F.lit(0)).cast("bigint").alias("total_backlog"),
    )
    change = latest_day_change(national, flt).select(F.col("pct_sum").alias("latest_day_change"))
    # Four single-row aggregates side by side.
    return nat.join(dep, how="inner").join(geo, how="inner").join(change, how="inner")


def series_by_type(national: DataFrame, flt: DashboardFilter = NO_FILTER) -> DataFrame:
    rows = flt.apply(national, use_departments=False)
    return rows.groupBy("day", "pqrs_type").agg(F.sum("tickets_count").cast("bigint").alias("tickets_count")).orderBy(
        "day", "pqrs_type"
    )


def series_by_department(department: DataFrame, flt: DashboardFilter = NO_FILTER) -> DataFrame:
    rows = flt.apply(department)
    return rows.groupBy("day", "department_name").agg(
        F.sum("tickets_count").cast("bigint").alias("tickets_count")
    ).orderBy("day", "department_name")


def type_mix(national: DataFrame, flt: DashboardFilter = NO_FILTER) -> DataFrame:
    rows = flt.apply(national, use_departments=False)
    return rows.groupBy("pqrs_type").agg(F.sum("tickets_count").cast("bigint").alias("tickets_count"))


def executive_detail(geo_daily: DataFrame, flt: DashboardFilter = NO_FILTER) -> DataFrame:
    rows = flt.apply(geo_daily)
    return rows.groupBy("day", "department_name", "pqrs_type", "channel").agg(
        F.sum("tickets_count").cast("bigint").alias("tickets_count"),
        F.sum(F.coalesce("backlog_count", F.lit(0))).cast("bigint").alias("backlog_count"),
        mean_2dp_half_away("within_sla_pct", nulls_as_zero=True).alias("within_sla_pct"),
    ).orderBy(F.col("day").desc(), "department_name", "pqrs_type", "channel")


PIVOT_TYPES = ("P", "Q", "R", "S")


def volume_pivot_by_type(national: DataFrame, flt: DashboardFilter = NO_FILTER) -> DataFrame:
    """Summed volume per day in one column for each type; other spellings and types are summed in `other`."""
    rows = flt.apply(national, use_departments=False)
    known = F.coalesce(F.col("pqrs_type").isin(*PIVOT_TYPES), F.lit(False))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("tickets_count"))), F.lit(0)).cast("bigint")
    return rows.groupBy("day").agg(*[total(F.col("pqrs_type") == t).alias(t) for t in PIVOT_TYPES],
                                   total(~known).alias("other")).orderBy("day")


def volume_pivot_by_department(by_department: DataFrame, flt: DashboardFilter = NO_FILTER) -> DataFrame:
    """Summed volume per day as a map from department to count; a department without tickets has no entry."""
    name = F.coalesce("department_name", F.lit("")).alias("name")
    rows = flt.apply(by_department).groupBy("day", name).agg(F.sum("tickets_count").cast("bigint").alias("n"))
    entry = F.when(F.col("n") != 0, F.struct("name", "n"))
    return rows.groupBy("day").agg(F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("tickets_by_department")).orderBy("day")


def ranked(df: DataFrame, order: list[Column], k: int | None) -> DataFrame:
    """Rows in `order` with rank 1..n; `k` keeps only the first k.

    `df` is an aggregate with one row per department, a small dimension, so the final
    numbering runs on already-reduced data (after a top-k when `k` is given).
    """
    top = df.orderBy(*order)
    if k is not None:
        top = top.limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_departments_volume(department: DataFrame, flt: DashboardFilter = NO_FILTER, k: int | None = 20) -> DataFrame:
    agg = flt.apply(department).groupBy("department_name").agg(F.sum("tickets_count").cast("bigint").alias("tickets_count"))
    out = ranked(agg, [F.col("tickets_count").desc(), F.col("department_name").asc()], k)
    return out.select("rank", "department_name", "tickets_count")


def top_departments_backlog(geo_daily: DataFrame, flt: DashboardFilter = NO_FILTER, k: int = 20) -> DataFrame:
    agg = flt.apply(geo_daily).groupBy("department_name").agg(F.sum("backlog_count").cast("bigint").alias("backlog_count"))
    out = ranked(agg, [F.col("backlog_count").desc_nulls_first(), F.col("department_name").asc()], k)
    return out.select("rank", "department_name", "backlog_count")


def worst_departments_sla(geo_daily: DataFrame, flt: DashboardFilter = NO_FILTER, k: int = 20) -> DataFrame:
    agg = flt.apply(geo_daily).groupBy("department_name").agg(mean_2dp_half_away("within_sla_pct").alias("within_sla_pct"))
    out = ranked(agg, [F.col("within_sla_pct").asc_nulls_last(), F.col("department_name").asc()], k)
    return out.select("rank", "department_name", "within_sla_pct")


def latest_rows(volume_daily: DataFrame, k: int = 20) -> DataFrame:
    """The first k daily-intake rows by day descending, then channel and type."""
    return volume_daily.orderBy(F.col("day").desc(), "channel", "pqrs_type").limit(k).select(
        "day", "channel", "pqrs_type", "tickets_count"
    )
