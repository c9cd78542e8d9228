"""Bronze events to the silver entities.

Silver holds the current ticket snapshot (one row per ticket with a creation event)
and three child tables: messages, the status-change history and the upstream
predictions, plus attachments. "Latest" always means greatest (ts, event_id), so the
result does not depend on file order. The latest status of a ticket is an aggregation with
`max_by`, whose map-side partial step keeps a ticket with millions of events from
landing whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.time import parse_iso_instant
from civiclake.operators.bronze import Store, first_row
from civiclake.schemas import TICKET_COLUMNS


PAYLOAD = "_pv"


def with_payload(df: DataFrame) -> DataFrame:
    """Parse the bronze payload (compact JSON text) once per row into a VARIANT column."""
    return df.withColumn(PAYLOAD, F.parse_json(F.col("data")))


def payload() -> Column:
    """The parsed payload added by `with_payload`."""
    return F.col(PAYLOAD)


def pget(v: Column, path: str, typ: str = "string") -> Column:
    """A payload field; JSON null and absence both give SQL NULL."""
    return F.try_variant_get(v, f"$.{path}", typ)


def _kind(v: Column, path: str) -> Column:
    return F.substring_index(F.schema_of_variant(F.variant_get(v, f"$.{path}", "variant")), "<", 1)


def of_type(events: DataFrame, event_type: str) -> DataFrame:
    return events.filter(F.col("event_type") == event_type)


def latest_creations(events: DataFrame, by: list[str] | None = None, store: Store | None = None) -> DataFrame:
    """The winning TICKET_CREATED event of each ticket: greatest (ts, event_id).

    `by` adds grouping columns (for example a batch column) so that one pass can pick a
    winner per ticket and batch. `store` is that of `first_row`.
    """
    keys = ["ticket_id", *(by or [])]
    return first_row(of_type(events, "TICKET_CREATED"), keys, [F.col("ts").desc(), F.col("event_id").desc()], store)


def latest_status(events: DataFrame, by: list[str] | None = None) -> DataFrame:
    """status_to of each ticket's greatest (ts, event_id) STATUS_CHANGED event."""
    keys = ["ticket_id", *(by or [])]
    status = of_type(events, "STATUS_CHANGED").transform(with_payload).select(
        *keys, "ts", "event_id", pget(payload(), "status_to").alias("status_to"))
    return status.groupBy(*keys).agg(F.max_by("status_to", F.struct("ts", "event_id")).alias("last_status_to"))


def _run_col(run_id) -> Column:
    return run_id if isinstance(run_id, Column) else F.lit(run_id)


def tickets_from_creations(creations: DataFrame, statuses: DataFrame, run_id, by: list[str] | None = None) -> DataFrame:
    """Ticket rows from winning creation events, left-joined to their latest status.

    `run_id` is a string or a Column (for example one derived from a batch column in `by`).
    """
    keys = ["ticket_id", *(by or [])]
    v = payload()
    t = creations.transform(with_payload).select(
        *keys,
        pget(v, "external_id").alias("external_id"),
        pget(v, "source_channel").alias("source_channel"),
        F.coalesce(pget(v, "pqrs_type"), F.lit("P")).alias("pqrs_type"),
        F.coalesce(pget(v, "priority"), F.lit("media")).alias("priority"),
        pget(v, "dane_city_code").alias("dane_city_code"),
        pget(v, "geo_municipio").alias("city_name"),
        pget(v, "geo_region").alias("department_name"),
        pget(v, "geo_region").alias("region"),
        F.col("ts").alias("created_at"),
        parse_iso_instant(pget(v, "radicated_at"), require_zone=False).alias("radicated_at"),
        parse_iso_instant(pget(v, "sla_due_at"), require_zone=False).alias("sla_due_at"),
        parse_iso_instant(pget(v, "closed_at"), require_zone=False).alias("closed_at"),
    )
    joined = t.join(statuses, keys, "left")
    status = F.coalesce(F.nullif(F.col("last_status_to"), F.lit("")), F.lit("RECEIVED"))
    cols = [F.col(c) for c in TICKET_COLUMNS if c not in ("current_status", "run_id")]
    return joined.select(
        *[F.col(k) for k in by or []],
        *cols[:5], status.alias("current_status"), *cols[5:], _run_col(run_id).alias("run_id"),
    )


def silver_tickets(events: DataFrame, run_id: str) -> DataFrame:
    """Current ticket snapshot: one row per ticket_id having a creation event."""
    return tickets_from_creations(latest_creations(events), latest_status(events), run_id)


def silver_messages(events: DataFrame, run_id, keep: list[str] | None = None) -> DataFrame:
    """One row per MESSAGE_ADDED event, with a message id derived from the event id alone."""
    v = payload()
    text = F.coalesce(pget(v, "text"), F.lit(""))
    return of_type(events, "MESSAGE_ADDED").transform(with_payload).select(
        *(keep or []),
        message_id(F.col("event_id")).alias("message_id"),
        "event_id", "ticket_id", "ts",
        F.upper(F.coalesce(pget(v, "role"), F.lit("CITIZEN"))).alias("role"),
        text.alias("text"),
        F.coalesce(pget(v, "text_len", "int"), F.length(text)).alias("text_len"),
        _run_col(run_id).alias("run_id"),
    )


def message_id(event_id: Column) -> Column:
    """Stable, collision-free message id: a fixed prefix on the event id."""
    return F.concat(F.lit("msg-"), event_id)


def silver_status_events(events: DataFrame, run_id, keep: list[str] | None = None) -> DataFrame:
    """The status-change history, orphans included; `keep` passes extra columns through."""
    v = payload()
    return of_type(events, "STATUS_CHANGED").transform(with_payload).select(
        *(keep or []),
        "event_id", "ticket_id", "ts",
        pget(v, "status_from").alias("status_from"),
        pget(v, "status_to").alias("status_to"),
        F.upper(F.coalesce(pget(v, "actor_role"), F.lit("SYSTEM"))).alias("actor_role"),
        pget(v, "reason").alias("reason"),
        _run_col(run_id).alias("run_id"),
    )


DEFAULT_RULES_VERSION = "rules_pqrs_v1"


def preclassification_from_creations(creations: DataFrame, run_id_col: Column) -> DataFrame:
    """Copy the upstream prediction carried by each winning creation event, with fallbacks."""
    v = payload()
    text_len = F.coalesce(pget(v, "text_len", "int"), F.length(pget(v, "text")), F.lit(0))
    explain = F.to_json(
        F.struct(
            pget(v, "preclassifier.topic").alias("topic"),
            F.coalesce(pget(v, "preclassifier.matched_keywords", "array<string>"), F.array().cast("array<string>")).alias(
                "matched_keywords"
            ),
            pget(v, "subject").alias("subject"),
            text_len.alias("text_len"),
        ),
        {"ignoreNullFields": "false"},
    )
    return creations.transform(with_payload).select(
        "ticket_id",
        run_id_col.alias("run_id"),
        F.coalesce(pget(v, "preclassifier.rules_version"), F.lit(DEFAULT_RULES_VERSION)).alias("model_version"),
        F.lit("rules").alias("model_type"),
        F.coalesce(pget(v, "preclassifier.predicted_pqrs_type"), pget(v, "pqrs_type"), F.lit("P")).alias("predicted_type"),
        F.coalesce(pget(v, "preclassifier.predicted_priority"), pget(v, "priority"), F.lit("media")).alias(
            "predicted_priority"
        ),
        F.coalesce(pget(v, "preclassifier.score", "double"), F.lit(0.0)).alias("score"),
        explain.alias("explain_json"),
    )


def silver_preclassification(events: DataFrame, run_id: str) -> DataFrame:
    return preclassification_from_creations(latest_creations(events), F.lit(run_id))


def silver_attachments(events: DataFrame) -> DataFrame:
    """Attachment events: file type as given, integer size or null, bronze channel."""
    v = payload()
    is_int = _kind(v, "size_kb").isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    return of_type(events, "ATTACHMENT_ADDED").transform(with_payload).select(
        "event_id", "ticket_id", "ts",
        pget(v, "file_type").alias("file_type"),
        F.when(is_int, pget(v, "size_kb", "bigint")).alias("size_kb"),
        "source_channel",
    )
