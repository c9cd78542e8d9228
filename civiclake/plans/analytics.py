"""Named analytics jobs over the lakehouse layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.operators import analytics as A
from civiclake.operators import bronze as B
from civiclake.operators import drift as D
from civiclake.operators import history as H
from civiclake.operators import places as P
from civiclake.plans.layers import DEFAULT_AS_OF, Lake


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Per landing day: lines, lines two or more days late, the largest lateness and future-dated lines."""
    return A.late_arrivals(Lake.of(spark, base).bronze_positioned())


def reject_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rejected raw lines per landing day and first failing rule."""
    return A.reject_summary(B.rejected_lines(Lake.of(spark, base).parsed()))


def ticket_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per ticket: events of each type and first and last event time, to expose noisy tickets."""
    return A.ticket_activity(Lake.of(spark, base).events())


def attachment_stats(spark: SparkSession, base: str) -> DataFrame:
    """Attachment counts, total size and tickets per normalised file type and channel."""
    return A.attachment_stats(Lake.of(spark, base).attachments())


def closed_from_events(spark: SparkSession, base: str) -> DataFrame:
    """Closing time derived from the status history beside the payload's closing time."""
    lake = Lake.of(spark, base)
    return A.closed_from_events(lake.tickets(), lake.status_events())


def backlog_aging(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open tickets by status, priority and age bucket as of a time."""
    return A.backlog_aging(Lake.of(spark, base).tickets(), as_of)


def daily_flow(spark: SparkSession, base: str) -> DataFrame:
    """Arrivals, closures and the running open count per calendar day."""
    return A.daily_flow(Lake.of(spark, base).tickets())


def status_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Tickets and events entering each state, with conversion from the previous normal-path state."""
    lake = Lake.of(spark, base)
    return A.status_funnel(lake.status_events(), lake.tickets())


def reopen_rates(spark: SparkSession, base: str) -> DataFrame:
    """Share of tickets reopened per type and department."""
    lake = Lake.of(spark, base)
    return A.reopen_rates(lake.tickets(), lake.status_events())


def response_times(spark: SparkSession, base: str) -> DataFrame:
    """Mean hours to the first agent message and to resolution per type."""
    lake = Lake.of(spark, base)
    return A.response_times(lake.tickets(), lake.messages())


def resolution_time_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of filing-to-closing days per type."""
    return A.resolution_time_quantiles(Lake.of(spark, base).tickets())


def volume_band(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quartiles of daily national intake per type."""
    return A.volume_band(Lake.of(spark, base).volume_national_daily())


def volume_spikes(spark: SparkSession, base: str) -> DataFrame:
    """Days far above the previous 28 days' intake, with the type that grew most."""
    return A.volume_spikes(Lake.of(spark, base).volume_national_daily())


def spike_drivers(spark: SparkSession, base: str) -> DataFrame:
    """For each day of unusually high intake, the smallest group of tickets that explains most of the rise."""
    lake = Lake.of(spark, base)
    national, volume = lake.volume_national_daily(), lake.volume_geo_daily()
    return D.spike_drivers(volume, A.volume_spikes(national).filter("is_spike").select("day"), volume.agg(F.min("day").alias("day")))


def intake_drift(spark: SparkSession, base: str) -> DataFrame:
    """Daily intake against the same weekday before, and shifts between ticket types, with alerts."""
    return D.intake_drift(Lake.of(spark, base).volume_national_daily())


def ticket_history(spark: SparkSession, base: str) -> DataFrame:
    """Every past version of each ticket, with the landing days over which it was known."""
    lake = Lake.of(spark, base)
    days = lake.table("event_lines").select("load_day").distinct()
    return lake._layer("ticket_history", lambda: H.ticket_history(lake.bronze_positioned(), days))


def locate_tickets(spark: SparkSession, base: str) -> DataFrame:
    """Each ticket's municipality, found by its city code or its place names."""
    lake = Lake.of(spark, base)
    return P.locate_tickets(lake.tickets(), lake.dim_geo())


def cumulative_volume(spark: SparkSession, base: str) -> DataFrame:
    """Month- and year-to-date intake per type and channel, against the 7-day mean."""
    return A.cumulative_volume(Lake.of(spark, base).volume_national_daily())


def topic_trends(spark: SparkSession, base: str) -> DataFrame:
    """Top five topics per department and week, with change against the previous week."""
    lake = Lake.of(spark, base)
    return A.topic_trends(lake.creations(), lake.tickets())


def topic_sla_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Which topics go together with missed deadlines."""
    lake = Lake.of(spark, base)
    return A.topic_sla_correlation(lake.creations(), lake.tickets())


def territory_risk(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cities where open tickets pile up, and how many of them miss or are about to miss their deadline."""
    lake = Lake.of(spark, base)
    return A.territory_risk(lake.tickets(), lake.enriched_tickets(), as_of)


def sla_due_dates(spark: SparkSession, base: str) -> DataFrame:
    """Legal due time recomputed in business days and compared with the one sent."""
    return A.sla_due_dates(Lake.of(spark, base).tickets())


def slo_compliance(spark: SparkSession, base: str, margin: int = 2) -> DataFrame:
    """Compliance with a stricter internal target beside the legal one, per closing day and type."""
    return A.slo_compliance(Lake.of(spark, base).tickets(), margin)


def backlog_end_of_period(spark: SparkSession, base: str, period: str = "month") -> DataFrame:
    """Open tickets per department and type at each month (or week) end, zeros included."""
    return A.backlog_end_of_period(Lake.of(spark, base).tickets(), period)


def sla_weighted_geo(spark: SparkSession, base: str) -> DataFrame:
    """Ticket-weighted compliance per department and type."""
    return A.sla_weighted_geo(Lake.of(spark, base).tickets())
