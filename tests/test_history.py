"""Ticket versions against the ticket table of each landing day, on made-up lines."""

import datetime as dt
import random

from pyspark.sql import functions as F

from civiclake.operators import bronze as B
from civiclake.operators import history as H
from civiclake.operators import silver as S
from tests.helpers import line, lines_df


def _lines(seed: int):
    """Events of a few tickets; some land again, late, with another time, or under an id that another ticket has used."""
    r = random.Random(seed)
    days = [f"2026-01-{d:02}" for d in range(1, 8)]
    rows, ids = [], [f"e{i}" for i in range(25)]
    for n in range(70):
        ts = f"2026-01-{r.randint(1, 9):02}T{r.randint(0, 23):02}:00:00Z"
        if r.random() < 0.4:
            data = {"source_channel": r.choice(["email", "chat", None]), "pqrs_type": r.choice("PQ"), "closed_at": r.choice([None, "2026-02-01T00:00:00Z"])}
            text = line(r.choice(ids), f"t{r.randint(1, 4)}", "TICKET_CREATED", ts, data)
        else:
            text = line(r.choice(ids), f"t{r.randint(1, 4)}", "STATUS_CHANGED", ts, {"status_to": r.choice(["CLOSED", "ASSIGNED", "", None])})
        day = r.choice(days)
        rows.append((day, f"{day}.jsonl", n, text))
        if r.random() < 0.2:
            rows.append((days[-1], "again.jsonl", n, text))
    return rows


def test_versions_equal_the_state_after_each_landing_day(spark):
    for seed in (1, 2):
        lines = lines_df(spark, _lines(seed))
        events = B.valid_events(B.parse_lines(lines)).cache()
        days = [r[0] for r in lines.select("load_day").distinct().orderBy("load_day").collect()]
        versions = [r.asDict() for r in H.ticket_history(events, lines.select("load_day").distinct()).collect()]
        for day in days:
            known = S.silver_tickets(B.dedup_events(events.filter(F.col("load_day") <= F.lit(day))), "r")
            want = {r["ticket_id"]: tuple(r)[1:] for r in known.select("ticket_id", *H.TRACKED).collect()}
            got = [v for v in versions if v["valid_from"] <= day and (v["valid_to"] is None or v["valid_to"] > day)]
            assert {v["ticket_id"]: tuple(v[c] for c in H.TRACKED) for v in got} == want and len(got) == len(want)
        for ticket in {v["ticket_id"] for v in versions}:
            own = sorted((v for v in versions if v["ticket_id"] == ticket), key=lambda v: v["version"])
            assert [v["version"] for v in own] == list(range(1, len(own) + 1))
            for a, b in zip(own, own[1:]):
                assert a["valid_to"] <= b["valid_from"]
                assert a["valid_to"] < b["valid_from"] or any(a[c] != b[c] for c in H.TRACKED)
        assert isinstance(days[0], dt.date) and any(v["valid_to"] for v in versions)
