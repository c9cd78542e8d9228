"""Named jobs of the ingestion chain: raw lines -> bronze -> silver -> gold.

Each function takes a session and the folder holding the input tables and returns the
job's result as a DataFrame; tables shared between jobs come from `Lake`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civiclake.operators import gold as G
from civiclake.plans.layers import Lake


def raw_to_bronze(spark: SparkSession, base: str) -> DataFrame:
    """Valid raw events as bronze rows (repeats kept), stamped with the run and ingestion time."""
    return Lake.of(spark, base).bronze()


def raw_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Raw lines that break a rule, with the first rule broken."""
    return Lake.of(spark, base).rejects()


def dedup_bronze_events(spark: SparkSession, base: str) -> DataFrame:
    """One event per event_id: earliest ts, then earliest landing position."""
    return Lake.of(spark, base).events().select("event_id", "ticket_id", "event_type", "ts", "source_channel", "data")


def bronze_to_silver(spark: SparkSession, base: str) -> DataFrame:
    """The current ticket snapshot."""
    return Lake.of(spark, base).tickets()


def silver_messages(spark: SparkSession, base: str) -> DataFrame:
    """Message events as silver rows with a stable id, normalised role and text length."""
    return Lake.of(spark, base).messages()


def silver_status_events(spark: SparkSession, base: str) -> DataFrame:
    """Status-change events as the silver transition history."""
    return Lake.of(spark, base).status_events()


def silver_preclassification(spark: SparkSession, base: str) -> DataFrame:
    """The upstream prediction of each ticket, copied with fallbacks."""
    return Lake.of(spark, base).preclassification()


def silver_attachments(spark: SparkSession, base: str) -> DataFrame:
    """Attachment events with file type, integer size and channel."""
    return Lake.of(spark, base).attachments()


def kpi_volume_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily ticket intake by channel and type."""
    return Lake.of(spark, base).volume_daily()


def kpi_volume_geo_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily ticket intake by geography, type and channel."""
    return Lake.of(spark, base).volume_geo_daily()


def kpi_backlog_daily(spark: SparkSession, base: str) -> DataFrame:
    """Open tickets at the end of each reporting day by type and region."""
    return Lake.of(spark, base).backlog_daily()


def kpi_backlog_geo_daily(spark: SparkSession, base: str) -> DataFrame:
    """Open tickets at the end of each reporting day by geography and type."""
    return Lake.of(spark, base).backlog_geo_daily()


def kpi_sla_daily(spark: SparkSession, base: str) -> DataFrame:
    """Deadline compliance of tickets closed each day, by type."""
    return Lake.of(spark, base).sla_daily()


def kpi_sla_geo_daily(spark: SparkSession, base: str) -> DataFrame:
    """Deadline compliance of tickets closed each day, by geography and type."""
    return Lake.of(spark, base).sla_geo_daily()


def kpi_volume_dept_daily(spark: SparkSession, base: str) -> DataFrame:
    """Dense daily intake per department, type and channel with trend measures."""
    return Lake.of(spark, base).volume_dept_daily()


def kpi_volume_national_daily(spark: SparkSession, base: str) -> DataFrame:
    """Dense daily national intake per type and channel with trend measures."""
    return Lake.of(spark, base).volume_national_daily()


def volume_by_channel_type(spark: SparkSession, base: str) -> DataFrame:
    """Tickets by stored channel and type, without days."""
    return G.volume_by_channel_type(Lake.of(spark, base).tickets())


def silver_to_gold(spark: SparkSession, base: str) -> DataFrame:
    """All eight gold tables of the run, summarised as one row per table with its row count."""
    lake = Lake.of(spark, base)
    rows = [(name, df.count()) for name, df in lake.gold().items()]
    return spark.createDataFrame(rows, "table_name string, rows bigint")

