"""Ordered per-ticket logic against a naive per-ticket loop over the real status history."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from civiclake.operators import analytics as A
from civiclake.operators import lifecycle as LC
from civiclake.operators import silver as S
from civiclake.plans.layers import Lake

AS_OF = dt.datetime(2026, 3, 1)


@pytest.fixture(scope="module")
def history(spark, data_dir):
    lake = Lake.of(spark, os.path.join(data_dir, "sf0.01"))
    status = S.silver_status_events(lake.events(), "r", keep=["load_day", "file_name", "line_no"])
    rows = status.collect()
    by_ticket = defaultdict(list)
    for r in rows:
        by_ticket[r["ticket_id"]].append(r)
    return lake, status, by_ticket


def test_clock(history):
    lake, status, by_ticket = history
    got = {r["ticket_id"]: r for r in LC.sla_clock(status, AS_OF).collect()}
    want = {}
    for tid, evs in by_ticket.items():
        evs = sorted((e for e in evs if e["ts"] <= AS_OF), key=lambda e: (e["ts"], e["event_id"]))
        if not evs:
            continue
        micros = 0
        for i, e in enumerate(evs):
            end = evs[i + 1]["ts"] if i + 1 < len(evs) else AS_OF
            if e["status_to"] in LC.COUNTING_STATES:
                micros += (end - e["ts"]) // dt.timedelta(microseconds=1)
        last = evs[-1]["status_to"]
        state = ("RUNNING" if last in LC.COUNTING_STATES else "PAUSED" if last == "ON_HOLD"
                 else "STOPPED" if last in ("CLOSED", "ARCHIVED") else "NOT_STARTED")
        want[tid] = (micros / 3_600_000_000, state)
    assert set(got) == set(want)
    for tid, (hours, state) in want.items():
        assert got[tid]["clock_state"] == state
        assert got[tid]["elapsed_hours"] == pytest.approx(hours, abs=1e-9)


def test_audit(history):
    lake, status, by_ticket = history
    tickets = lake.tickets()
    got = {r["ticket_id"]: r for r in LC.audit_lifecycle(tickets, status).collect()}
    ids = [r["ticket_id"] for r in tickets.select("ticket_id").collect()]
    assert set(got) == set(ids)
    for tid in ids:
        evs = sorted(by_ticket.get(tid, []), key=lambda e: (e["ts"], e["event_id"]))
        g = got[tid]
        if not evs:
            assert g["no_events"] and not any(g[k] for k in ("repeated_transition", "time_disorder", "bad_start"))
            continue
        landed = sorted(evs, key=lambda e: (e["load_day"], e["file_name"], e["line_no"]))
        want = dict(
            events=len(evs),
            repeated_transition=any(b["status_to"] is not None and a["status_to"] == b["status_to"]
                                    for a, b in zip(evs, evs[1:])),
            time_disorder=any(later["ts"] < earlier["ts"] for i, earlier in enumerate(landed) for later in landed[i + 1:]),
            unknown_actor=any(e["actor_role"] not in ("SYSTEM", "AGENT") for e in evs),
            bad_start=evs[0]["status_from"] != "RECEIVED",
            never_radicated=not any(e["status_to"] == "RADICATED" for e in evs),
            not_terminal=evs[-1]["status_to"] not in ("CLOSED", "ARCHIVED"),
        )
        assert {k: g[k] for k in want} == want, tid


def test_closed_from_events(history):
    lake, status, by_ticket = history
    got = {r["ticket_id"]: r for r in A.closed_from_events(lake.tickets(), status).collect()}
    for tid, g in got.items():
        evs = sorted(by_ticket.get(tid, []), key=lambda e: (e["ts"], e["event_id"]))
        closes = [i for i, e in enumerate(evs) if e["status_to"] == "CLOSED"]
        want = None
        if closes:
            last = closes[-1]
            if not any(e["status_to"] == "REOPENED" for e in evs[last + 1:]):
                want = evs[last]["ts"]
        assert g["closed_at_events"] == want, tid
        assert g["agrees"] == (g["closed_at_payload"] == want)
