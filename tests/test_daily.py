"""Landed days merge alike one by one and together; reprocessed days replace only themselves; email answers against deadlines."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from civiclake.operators import email as EM
from civiclake.operators import gold as G
from civiclake.operators import merge as M
from civiclake.plans import daily
from civiclake.plans.layers import Lake
from tests.helpers import line, lines_df, ts

# The landed lines and emails below are made up for the test.


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rows(df, leave_out=("updated_ts",)):
    return sorted(map(str, df.select(*[c for c in sorted(df.columns) if c not in leave_out]).collect()))


def _lines(spark):
    created = lambda e, t, day, **data: line(e, t, "TICKET_CREATED", f"2026-01-{day}T10:00:00Z", data)
    return lines_df(spark, [
        ("2026-01-05", "a", 1, created("c1", "t1", "05", source_channel="email", closed_at="2026-01-07T10:00:00Z", sla_due_at="2026-01-06T10:00:00Z")),
        ("2026-01-05", "a", 2, line("m1", "t1", "MESSAGE_ADDED", "2026-01-05T11:00:00Z", {"text": "x"})),
        ("2026-01-06", "b", 1, created("c2", "t1", "02", source_channel="chat", pqrs_type="Q")),
        ("2026-01-06", "b", 2, created("c3", "t2", "06", source_channel="chat")),
        ("2026-01-06", "b", 3, line("m1", "t1", "MESSAGE_ADDED", "2026-01-05T11:00:00Z", {"text": "x"})),
        ("2026-01-06", "b", 4, line("s1", "t2", "STATUS_CHANGED", "2026-01-06T11:00:00Z", {"status_to": "CLOSED"})),
        ("2026-01-07", "c", 1, "not json"),
        ("2026-01-08", "d", 1, "  "),
        ("2026-01-09", "e", 1, created("c4", "t3", "05", source_channel="email")),
        ("2026-01-09", "e", 2, created("c5", "t2", "09", source_channel="email")),
    ])


def test_days_apply_alike_in_one_or_many_runs(spark):
    lines, once, stepwise = _lines(spark), _scratch(), _scratch()
    log = daily.apply_landed_days(lines, once)
    for day in (6, 9):
        daily.apply_landed_days(lines.filter(F.col("load_day") <= dt.date(2026, 1, day)), stepwise)
    again = daily.apply_landed_days(lines, stepwise)  # finds nothing that is due
    own = ("snapshot", "recorded_at")
    assert _rows(log, own) == _rows(again, own)
    got = [tuple(r)[:8] for r in log.orderBy("load_day").collect()]
    d = lambda n: dt.date(2026, 1, n)
    assert got == [(d(5), 2, 0, 1, 0, 1, 0, 1), (d(6), 4, 0, 1, 1, 0, 1, 2), (d(7), 0, 1, 0, 0, 0, 0, 2), (d(8), 0, 0, 0, 0, 0, 0, 2),
                   (d(9), 2, 0, 1, 1, 0, 0, 3)]
    current = lambda root, df, name: spark.read.parquet(os.path.join(
        root, "serving", name, f"snapshot={df.orderBy(F.col('load_day').desc()).first()['snapshot']}"))
    for name in ("tickets", "messages", "status_events", "preclassification", *G.GRAINS):
        assert _rows(current(once, log, name)) == _rows(current(stepwise, again, name)), name


def test_gold_by_batch_equals_gold_of_each_batch(spark, data_dir):
    lake = Lake.of(spark, os.path.join(data_dir, "sf0.001"))
    tickets = M.batch_tickets(M.batch_events(lake.bronze_positioned())).filter(F.col(M.BATCH).between("2025-11-17", "2025-11-19")).checkpoint()
    together = M.batch_gold(tickets, G.kpi_volume_geo_daily(tickets, [M.BATCH]))
    for day in (17, 19):
        own = tickets.filter(F.col(M.BATCH) == dt.date(2025, 11, day)).drop(M.BATCH)
        geo = G.kpi_volume_geo_daily(own)
        alone = {"kpi_volume_daily": G.kpi_volume_daily(own, f"2025-11-{day}"), "kpi_volume_geo_daily": geo,
                 "kpi_backlog_daily": G.kpi_backlog_daily(own), "kpi_backlog_geo_daily": G.kpi_backlog_geo_daily(own),
                 "kpi_sla_daily": G.kpi_sla_daily(own), "kpi_sla_geo_daily": G.kpi_sla_geo_daily(own),
                 "kpi_volume_dept_daily": G.kpi_volume_dept_daily(geo), "kpi_volume_national_daily": G.kpi_volume_national_daily(geo)}
        for name, want in alone.items():
            got = together[name].filter(F.col(M.BATCH) == dt.date(2025, 11, day)).drop(M.BATCH)
            assert _rows(got) == _rows(want) and want.count(), name


def test_backfill_replaces_only_its_days(spark, data_dir):
    base, root = os.path.join(data_dir, "sf0.001"), _scratch()
    first, last, until = dt.date(2025, 11, 1), dt.date(2025, 11, 30), dt.date(2025, 11, 30)
    result = daily.backfill_days(spark, base, root=root)
    now, then = Lake.of(spark, base).gold(), Lake.of(spark, base, landed_until=until).gold()
    inside = F.col("day").between(F.lit(first), F.lit(last))
    for name in ("kpi_volume_daily", "kpi_backlog_geo_daily", "kpi_sla_daily"):
        want = now[name].filter(inside).unionByName(then[name].filter(~inside))
        assert _rows(daily.released(spark, root, name)) == _rows(want)
        assert _rows(want) != _rows(then[name])
    assert result.filter(F.col("backfilled") != inside).isEmpty()
    daily.release_days(now, root, first, last)
    assert _rows(daily.released(spark, root, "kpi_volume_daily")) == _rows(
        now["kpi_volume_daily"].filter(inside).unionByName(then["kpi_volume_daily"].filter(~inside)))


def test_email_answers_and_deadlines(spark):
    day = dt.date(2026, 1, 5)
    silver = spark.createDataFrame([(f"e{i}", f"m{i}", day, None, "P") for i in range(5)],
                                   "event_id string, message_id string, day date, tenant_id string, pqrs_type string")
    bronze = spark.createDataFrame([(f"e{i}", ts("2026-01-05T10:00:00Z")) for i in (0, 0, 1, 2, 3, 4)], "event_id string, received_timestamp timestamp")
    replies = spark.createDataFrame([
        ("m0", "2026-01-06T10:00:00Z", "FINAL"), ("m0", "2026-01-06T10:00:00Z", " final"), ("m0", "2026-05-06T10:00:00Z", "final"),
        ("m0", "2026-01-05T10:01:00Z", "acknowledgement"), ("m1", "2026-05-01T10:00:00Z", "final"), ("m2", "2026-01-01T10:00:00Z", "final"),
        ("m3", "", "final"), (None, "2026-01-06T10:00:00Z", None), ("other", "2026-01-06T10:00:00Z", "final")],
        "in_reply_to string, sent_timestamp string, reply_type string")
    r = EM.email_sla_metrics(silver, bronze, replies, dt.datetime(2026, 6, 1)).first()
    assert (r["emails"], r["acknowledged"], r["answered"], r["answered_in_time"], r["answered_late"], r["open_late"]) == (5, 1, 2, 1, 1, 3)
    assert r["within_sla_pct"] == 20.0
    scores = silver.withColumn("priority_score", F.when(F.col("event_id") == "e0", 1.0).otherwise(0.5))
    assert {(x["priority_score"], x["share"]) for x in EM.email_priority_distribution(scores).collect()} == {(1.0, 0.2), (0.5, 0.8)}
