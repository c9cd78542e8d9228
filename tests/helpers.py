import datetime as dt
import json


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)


MISSING = object()


def line(event_id, ticket_id, event_type, ts_text, data=MISSING, **extra):
    """One raw event line; leave `data` out to omit the key, pass None for a JSON null."""
    obj = {"event_id": event_id, "ticket_id": ticket_id, "event_type": event_type, "ts": ts_text}
    if data is not MISSING:
        obj["data"] = data
    obj.update(extra)
    return json.dumps(obj, ensure_ascii=False)


def lines_df(spark, rows):
    """rows: (load_day 'YYYY-MM-DD', file_name, line_no, line)."""
    return spark.createDataFrame(
        [(f, n, dt.date.fromisoformat(d), text) for d, f, n, text in rows],
        "file_name string, line_no bigint, load_day date, line string",
    )


TICKET_SCHEMA = (
    "ticket_id string, external_id string, source_channel string, pqrs_type string, priority string, "
    "current_status string, dane_city_code string, city_name string, department_name string, region string, "
    "created_at timestamp, radicated_at timestamp, sla_due_at timestamp, closed_at timestamp, run_id string"
)


def tickets_df(spark, rows):
    """rows: dicts with any ticket columns; the rest are null."""
    cols = [c.split()[0] for c in TICKET_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], TICKET_SCHEMA)
