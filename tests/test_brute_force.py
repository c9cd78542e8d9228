"""The core chain against a plain-Python reading of the same rules over real lines.

The plain-Python reading below is deliberately naive (json with a duplicate-key hook, dictionaries,
a days x tickets loop for backlog) so that it shares no code with the Spark jobs.
"""

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict

import pytest

from civiclake.plans import core

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$")
TYPES = {"TICKET_CREATED", "MESSAGE_ADDED", "STATUS_CHANGED", "ATTACHMENT_ADDED"}


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _instant(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    t = text.replace("Z", "+00:00")
    m = re.match(r"^(.*T\d{2}:\d{2}:\d{2})(\.\d+)?([+-]\d{2}:\d{2})$", t)
    frac = (m.group(2) or "")[1:7].ljust(6, "0") if m.group(2) else "000000"
    try:
        base = dt.datetime.fromisoformat(m.group(1) + "." + frac + m.group(3))
    except ValueError:
        return None
    return base.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _loose_instant(v):
    if not isinstance(v, str):
        return None
    if ISO.match(v):
        return _instant(v)
    try:
        return dt.datetime.fromisoformat(v).replace(tzinfo=None) if re.match(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}", v) else None
    except ValueError:
        return None


def _plain_reading(lines):
    bronze, rejects = [], Counter()
    for file_name, line_no, load_day, text in lines:
        if text is None or text.strip() == "":
            continue
        try:
            obj = json.loads(text, object_pairs_hook=_no_dupes)
        except ValueError:
            rejects["invalid_json"] += 1
            continue
        if not isinstance(obj, dict):
            rejects["invalid_json"] += 1
            continue
        if not (isinstance(obj.get("event_id"), str) and obj["event_id"]):
            rejects["missing_event_id"] += 1
            continue
        if not (isinstance(obj.get("ticket_id"), str) and obj["ticket_id"]):
            rejects["missing_ticket_id"] += 1
            continue
        ts = _instant(obj.get("ts"))
        if ts is None:
            rejects["bad_ts"] += 1
            continue
        if obj.get("event_type") not in TYPES:
            rejects["unknown_event_type"] += 1
            continue
        if "data" in obj and not isinstance(obj["data"], dict):
            rejects["bad_data"] += 1
            continue
        bronze.append(dict(event_id=obj["event_id"], ticket_id=obj["ticket_id"], event_type=obj["event_type"], ts=ts,
                           data=obj.get("data", {}), pos=(load_day, file_name, line_no)))
    events = {}
    for e in bronze:
        k = (e["ts"], e["pos"], json.dumps(e["data"], sort_keys=True))
        if e["event_id"] not in events or k < events[e["event_id"]][0]:
            events[e["event_id"]] = (k, e)
    events = [e for _, e in events.values()]
    creations, statuses = {}, {}
    for e in events:
        key = (e["ts"], e["event_id"])
        slot = creations if e["event_type"] == "TICKET_CREATED" else statuses if e["event_type"] == "STATUS_CHANGED" else None
        if slot is not None and (e["ticket_id"] not in slot or key > slot[e["ticket_id"]][0]):
            slot[e["ticket_id"]] = (key, e)
    tickets = {}
    for tid, (_, e) in creations.items():
        d = {k: v for k, v in e["data"].items() if v is not None}
        st = statuses.get(tid)
        status = st[1]["data"].get("status_to") if st else None
        tickets[tid] = dict(
            channel=d.get("source_channel"), pqrs_type=d.get("pqrs_type", "P"), region=d.get("geo_region"),
            city_code=d.get("dane_city_code"),
            created_at=e["ts"], closed_at=_loose_instant(d.get("closed_at")), sla_due_at=_loose_instant(d.get("sla_due_at")),
            current_status=status if status else "RECEIVED",
        )
    return bronze, rejects, events, tickets


def _clean(v, fallback="unknown"):
    if v is None:
        return fallback
    s = str(v).strip()
    return s if s else fallback


@pytest.fixture(scope="module")
def expected(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    rows = spark.read.parquet(os.path.join(base, "event_lines.parquet")).collect()
    return base, _plain_reading([(r["file_name"], r["line_no"], r["load_day"], r["line"]) for r in rows])


def test_bronze_and_rejects(spark, expected):
    base, (bronze, rejects, events, _) = expected
    assert core.raw_to_bronze(spark, base).count() == len(bronze)
    got = Counter(r["reason"] for r in core.raw_rejects(spark, base).collect())
    assert got == rejects
    ids = {r["event_id"]: r for r in core.dedup_bronze_events(spark, base).collect()}
    assert set(ids) == {e["event_id"] for e in events}
    for e in events:
        assert ids[e["event_id"]]["ts"] == e["ts"]
        assert json.loads(ids[e["event_id"]]["data"]) == e["data"]


def test_tickets(spark, expected):
    base, (_, _, _, tickets) = expected
    got = {r["ticket_id"]: r for r in core.bronze_to_silver(spark, base).collect()}
    assert set(got) == set(tickets)
    for tid, t in tickets.items():
        g = got[tid]
        assert (g["source_channel"], g["pqrs_type"], g["region"], g["current_status"]) == (
            t["channel"], t["pqrs_type"], t["region"], t["current_status"]), tid
        assert (g["created_at"], g["closed_at"], g["sla_due_at"]) == (t["created_at"], t["closed_at"], t["sla_due_at"]), tid


def test_volume_backlog_sla(spark, expected):
    base, (_, _, _, tickets) = expected
    vol = Counter((t["created_at"].date(), _clean(t["channel"]), _clean(t["pqrs_type"], "P")) for t in tickets.values())
    got = {(r["day"], r["channel"], r["pqrs_type"]): r["tickets_count"] for r in core.kpi_volume_daily(spark, base).collect()}
    assert got == dict(vol)

    days = sorted({t["created_at"].date() for t in tickets.values()})
    backlog = Counter()
    for d in days:
        for t in tickets.values():
            closed = t["closed_at"].date() if t["closed_at"] else None
            if t["created_at"].date() <= d and (closed is None or closed > d):
                backlog[(d, _clean(t["pqrs_type"], "P"), _clean(t["region"]))] += 1
    got = {(r["day"], r["pqrs_type"], r["region"]): r["backlog_count"] for r in core.kpi_backlog_daily(spark, base).collect()}
    assert got == dict(backlog)

    groups = defaultdict(list)
    for t in tickets.values():
        if t["closed_at"]:
            groups[(t["closed_at"].date(), _clean(t["pqrs_type"], "P"))].append(t)
    got = {(r["day"], r["pqrs_type"]): r for r in core.kpi_sla_daily(spark, base).collect()}
    assert set(got) == set(groups)
    from decimal import ROUND_HALF_EVEN, Decimal

    for key, ts in groups.items():
        within = sum(1 for t in ts if t["sla_due_at"] and t["closed_at"] <= t["sla_due_at"])
        late = [t for t in ts if t["sla_due_at"] and t["closed_at"] > t["sla_due_at"]]
        pct = float((Decimal(100 * within) / Decimal(len(ts))).quantize(Decimal("0.01"), ROUND_HALF_EVEN))
        micros = sum((t["closed_at"] - t["sla_due_at"]) // dt.timedelta(microseconds=1) for t in late)
        avg = float((Decimal(micros) / Decimal(len(late) * 86_400_000_000)).quantize(Decimal("0.01"), ROUND_HALF_EVEN)) if late else 0.0
        assert (got[key]["within_sla_pct"], got[key]["overdue_count"], got[key]["avg_overdue_days"]) == (pct, len(late), avg), key


def test_landing_day_merges(spark, data_dir):
    """upsert_tickets and append_new_events against folding the batches one by one in Python."""
    from civiclake.plans import batches

    base = os.path.join(data_dir, "sf0.01")
    rows = spark.read.parquet(os.path.join(base, "event_lines.parquet")).collect()
    by_day = defaultdict(list)
    for r in rows:
        by_day[r["load_day"]].append((r["file_name"], r["line_no"], r["load_day"], r["line"]))
    first_seen = ("external_id", "created_at", "run_id")
    target, status_target = {}, {}
    for day in sorted(by_day):
        _, _, events, tickets = _plain_reading(by_day[day])
        run_id = day.isoformat()
        for tid, t in tickets.items():
            row = dict(t, run_id=run_id)
            if tid in target:
                row.update({k: target[tid][k] for k in first_seen if k in target[tid]})
            target[tid] = row
        for e in events:
            if e["event_type"] == "STATUS_CHANGED" and e["event_id"] not in status_target:
                status_target[e["event_id"]] = (e["data"].get("status_to"), run_id)
    got = {r["ticket_id"]: r for r in batches.upsert_tickets(spark, base).collect()}
    assert set(got) == set(target)
    for tid, t in target.items():
        g = got[tid]
        assert (g["source_channel"], g["pqrs_type"], g["current_status"], g["created_at"], g["run_id"]) == (
            t["channel"], t["pqrs_type"], t["current_status"], t["created_at"], t["run_id"]), tid
    events = {r["event_id"]: (r["status_to"], r["run_id"]) for r in batches.append_new_events(spark, base).collect()}
    assert events == status_target


def _city(code):
    c = (code or "").strip()
    if not c:
        return "00000"
    c = c[:5]
    return c.zfill(5) if c.isdigit() and len(c) < 5 else c


def test_volume_geo(spark, expected):
    base, (_, _, _, tickets) = expected
    want = Counter(
        (t["created_at"].date(), _clean(t["region"]), _clean(t["region"]), _city(t["city_code"]),
         _clean(t["pqrs_type"], "P"), _clean(t["channel"]))
        for t in tickets.values()
    )
    got = {(r["day"], r["region_name"], r["department_name"], r["dane_city_code"], r["pqrs_type"], r["channel"]):
           r["tickets_count"] for r in core.kpi_volume_geo_daily(spark, base).collect()}
    assert got == dict(want)
