"""Serving-table merges over landing-day batches, and lifecycle jobs.

Batch b is every event line that landed on day b, processed on its own (parsed,
deduplicated, turned into silver) with run id 'YYYY-MM-DD', then merged into the
serving tables in landing order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.operators import gold as G
from civiclake.operators import lifecycle as LC
from civiclake.operators import merge as M
from civiclake.operators import silver as S
from civiclake.plans.layers import DEFAULT_AS_OF, DEFAULT_RUN_ID, Lake


def _per_batch(lake: Lake) -> DataFrame:
    return lake._chosen("batch_events", lambda store: M.batch_events(lake.bronze_positioned(), store))


def upsert_tickets(spark: SparkSession, base: str) -> DataFrame:
    """The serving ticket table after merging each landing day's tickets in order."""
    lake = Lake.of(spark, base)
    return lake._layer("serving_tickets", lambda: M.replay_ticket_upserts(_per_batch(lake)))


def append_new_events(spark: SparkSession, base: str) -> DataFrame:
    """The serving status-event table: each event_id from the first batch that held it."""
    per_batch = _per_batch(Lake.of(spark, base))
    rows = S.silver_status_events(per_batch, M.batch_run_id(), keep=[M.BATCH])
    return M.replay_appends(rows, ["event_id"]).select(
        "event_id", "ticket_id", "ts", "status_from", "status_to", "actor_role", "reason", "run_id"
    )


def append_new_messages(spark: SparkSession, base: str) -> DataFrame:
    """The serving message table, merged the same way by message_id."""
    per_batch = _per_batch(Lake.of(spark, base))
    rows = S.silver_messages(per_batch, M.batch_run_id(), keep=[M.BATCH])
    return M.replay_appends(rows, ["message_id"]).select(
        "message_id", "event_id", "ticket_id", "ts", "role", "text", "text_len", "run_id"
    )


def upsert_preclassification(spark: SparkSession, base: str) -> DataFrame:
    """Predictions merged by (ticket, run, model version) across batches."""
    per_batch = _per_batch(Lake.of(spark, base))
    creations = S.latest_creations(per_batch, by=[M.BATCH])
    rows = S.preclassification_from_creations(creations, M.batch_run_id()).withColumn(M.BATCH, F.col("run_id").cast("date"))
    return M.replay_replacements(rows, ["ticket_id", "run_id", "model_version"]).select(
        "ticket_id", "run_id", "model_version", "model_type", "predicted_type", "predicted_priority", "score",
        "explain_json",
    )


def merged_gold(lake: Lake) -> dict[str, DataFrame]:
    """All eight gold tables after merging each landing day's rows by grain, stored as layers."""
    tickets = lake._layer("batch_tickets", lambda: M.batch_tickets(_per_batch(lake)))
    volume_geo = lake._layer("batch_volume_geo", lambda: G.kpi_volume_geo_daily(tickets, [M.BATCH]))
    merged = M.replay_gold(tickets, volume_geo)
    return {name: lake._layer(f"merged_{name}", lambda: rows) for name, rows in merged.items()}


def upsert_gold_kpis(spark: SparkSession, base: str) -> DataFrame:
    """The gold tables merged by grain across batches, each key keeping the last batch's values; returns kpi_volume_daily."""
    return merged_gold(Lake.of(spark, base))["kpi_volume_daily"].select("day", "channel", "pqrs_type", "tickets_count", "run_id")


def recompute_gold_after_merge(spark: SparkSession, base: str) -> DataFrame:
    """Backlog rebuilt from the final merged tickets (a replaced snapshot, not merged totals)."""
    return G.kpi_backlog_daily(upsert_tickets(spark, base))


def invalid_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Status changes that are not edges of the ticket state machine."""
    return LC.invalid_transitions(Lake.of(spark, base).status_events())


def _positioned_status(lake: Lake) -> DataFrame:
    return S.silver_status_events(lake.events(), lake.run_id, keep=["load_day", "file_name", "line_no"])


def audit_lifecycle(spark: SparkSession, base: str) -> DataFrame:
    """Per ticket, flags for broken lifecycle rules in its status history."""
    lake = Lake.of(spark, base)
    return LC.audit_lifecycle(lake.tickets(), _positioned_status(lake))


def sla_clock(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Hours each ticket spent in counting states, and its clock state, as of a time."""
    lake = Lake.of(spark, base)
    return lake._layer("sla_clock", lambda: LC.sla_clock(lake.status_events(), as_of), as_of)


def sla_snapshot(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Per ticket, the service clock against its legal target: IN_TIME or LATE. Each run's snapshot is stored beside the others."""
    lake = Lake.of(spark, base)
    return lake._layer("sla_snapshot", lambda: LC.sla_snapshot(
        lake.tickets(), lake.status_events(), sla_clock(spark, base, as_of), as_of, run_id), as_of, run_id)


def sla_status_daily(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Snapshot tickets per snapshot day, type and state."""
    return LC.sla_status_daily(sla_snapshot(spark, base, as_of), as_of)
