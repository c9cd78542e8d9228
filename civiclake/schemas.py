"""Declared schemas of inputs and of the tables the pipeline writes.

Nothing is inferred: every input is read with the schema below, so a drifted file
fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, TS, DT, B = (
    T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType(), T.DateType(), T.BooleanType(),
)


def struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EVENT_LINES = struct(("file_name", S), ("line_no", L), ("load_day", DT), ("line", S))

EMAIL_ATTACHMENT = struct(("filename", S), ("content_type", S), ("size_bytes", L))
EMAIL = struct(
    ("message_id", S), ("from", S), ("to", T.ArrayType(S)), ("cc", T.ArrayType(S)), ("subject", S), ("body", S),
    ("attachments", T.ArrayType(EMAIL_ATTACHMENT)), ("received_timestamp", S),
)
RAW_EMAILS = struct(
    ("schema_version", S), ("event_id", S), ("ingestion_timestamp", S), ("source", S), ("tenant_id", S), ("email", EMAIL),
)
EMAIL_REPLIES = struct(("reply_id", S), ("in_reply_to", S), ("sent_timestamp", S), ("reply_type", S))
TICKET_REVIEWS = struct(
    ("ticket_id", S), ("reviewed_type", S), ("reviewed_priority", S), ("reviewed_at", TS), ("reviewer", S),
)
TICKET_EMBEDDINGS = struct(("ticket_id", S), ("model_version", S), ("embedding", T.ArrayType(T.FloatType())))
MUNICIPALITIES = struct(
    ("codigo_departamento", S), ("codigo_municipio", S), ("nombre_departamento", S), ("nombre_municipio", S),
    ("longitud", D), ("latitud", D),
)
CITY_WEIGHTS = struct(
    ("dane_department_code", S), ("department_name", S), ("dane_city_code", S), ("city_name", S), ("probability", S),
)
MUNICIPAL_POPULATION = struct(("dane_city_code", S), ("year", I), ("population", L))

STORED_TICKETS = struct(
    ("ticket_id", S), ("external_id", S), ("source_channel", S), ("pqrs_type", S), ("priority", S), ("current_status", S), ("region", S),
    ("desk", S), ("created_at", TS), ("radicated_at", TS), ("sla_due_at", TS), ("closed_at", TS), ("run_id", S), ("updated_ts", TS),
)

INPUT_TABLES = {
    "event_lines": EVENT_LINES,
    "raw_emails": RAW_EMAILS,
    "email_replies": EMAIL_REPLIES,
    "ticket_reviews": TICKET_REVIEWS,
    "ticket_embeddings": TICKET_EMBEDDINGS,
    "municipalities": MUNICIPALITIES,
    "city_weights": CITY_WEIGHTS,
    "municipal_population": MUNICIPAL_POPULATION,
    "stored_tickets": STORED_TICKETS,
}

BRONZE_COLUMNS = ["event_id", "ticket_id", "event_type", "ts", "source_channel", "data", "run_id", "ingested_at"]
EVENT_COLUMNS = ["event_id", "ticket_id", "event_type", "ts", "source_channel", "data"]
POSITION_COLUMNS = ["load_day", "file_name", "line_no"]

TICKET_COLUMNS = [
    "ticket_id", "external_id", "source_channel", "pqrs_type", "priority", "current_status", "dane_city_code",
    "city_name", "department_name", "region", "created_at", "radicated_at", "sla_due_at", "closed_at", "run_id",
]
EVENT_TYPES = ["TICKET_CREATED", "MESSAGE_ADDED", "STATUS_CHANGED", "ATTACHMENT_ADDED"]
