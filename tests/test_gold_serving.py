"""The five-ticket worked example: every ticket type P, same city, January 2026 (UTC)."""

import datetime as dt

from civiclake.operators import gold as G
from civiclake.operators import serving as SV
from tests.helpers import tickets_df, ts


def _tickets(spark):
    base = {"pqrs_type": "P", "dane_city_code": "11001", "department_name": "Capital", "region": "Capital",
            "city_name": "Capital", "priority": "media", "current_status": "RECEIVED"}
    rows = [
        ("t1", "email", "2026-01-01T10:00:00", "2026-01-03T10:00:00", "2026-01-03T10:00:00"),
        ("t2", "email", "2026-01-01T12:00:00", "2026-01-02T00:00:00", "2026-01-03T12:00:00"),
        ("t3", "email", "2026-01-02T09:00:00", None, "2026-01-03T09:00:00"),
        ("t4", "email", "2026-01-04T08:00:00", "2026-01-10T00:00:00", None),
        ("t5", "chat", "2026-01-04T09:00:00", "2026-01-10T00:00:00", "2026-01-04T15:00:00"),
    ]
    out = []
    for tid, ch, created, due, closed in rows:
        r = dict(base, ticket_id=tid, source_channel=ch, created_at=ts(created))
        r["sla_due_at"] = ts(due) if due else None
        r["closed_at"] = ts(closed) if closed else None
        out.append(r)
    return tickets_df(spark, out)


def d(day):
    return dt.date(2026, 1, day)


def test_volume_backlog_sla(spark):
    t = _tickets(spark)
    vol = {(r["day"], r["channel"]): r["tickets_count"] for r in G.kpi_volume_daily(t, "r").collect()}
    assert vol == {(d(1), "email"): 2, (d(2), "email"): 1, (d(4), "email"): 1, (d(4), "chat"): 1}
    backlog = {r["day"]: r["backlog_count"] for r in G.kpi_backlog_daily(t).collect()}
    assert backlog == {d(1): 2, d(2): 3, d(4): 1}
    sla = {r["day"]: (r["within_sla_pct"], r["overdue_count"], r["avg_overdue_days"]) for r in G.kpi_sla_daily(t).collect()}
    assert sla == {d(3): (33.33, 1, 1.5), d(4): (100.0, 0, 0.0)}


def test_dense_series(spark):
    t = _tickets(spark)
    nat = G.kpi_volume_national_daily(G.kpi_volume_geo_daily(t))
    rows = sorted(nat.collect(), key=lambda r: (r["channel"], r["day"]))
    email = [r for r in rows if r["channel"] == "email"]
    chat = [r for r in rows if r["channel"] == "chat"]
    assert [r["tickets_count"] for r in email] == [2, 1, 0, 1]
    assert [r["tickets_mavg_7d"] for r in email] == [2.0, 1.5, 1.0, 1.0]
    assert [r["pct_vs_prev_day"] for r in email] == [0.0, -50.0, -100.0, 0.0]
    assert [r["pct_vs_prev_week"] for r in email] == [0.0] * 4
    assert [r["tickets_count"] for r in chat] == [0, 0, 0, 1]
    assert [r["tickets_mavg_7d"] for r in chat] == [0.0, 0.0, 0.0, 0.25]


def test_dashboard_numbers(spark):
    t = _tickets(spark)
    geo = SV.geo_daily_view(G.kpi_volume_geo_daily(t), G.kpi_backlog_geo_daily(t), G.kpi_sla_geo_daily(t))
    assert geo.count() == 4
    nat = G.kpi_volume_national_daily(G.kpi_volume_geo_daily(t))
    # Eight national rows: email changes 0, -50, -100, 0 and four zero changes for chat.
    assert SV.avg_daily_change(nat).first()[0] == -18.75
    assert SV.avg_sla(geo).first()[0] == 100.0
    assert SV.total_backlog(geo).first()[0] == 7
    assert SV.total_volume(nat).first()[0] == 5
    detail = SV.executive_detail(geo).collect()
    assert {r["within_sla_pct"] for r in detail} == {0.0, 100.0}


def test_views(spark):
    t = _tickets(spark)
    as_of = dt.datetime(2026, 1, 9)
    open_rows = SV.open_tickets_view(t, as_of).collect()
    assert [(r["ticket_id"], r["days_open"], r["sla_health"]) for r in open_rows] == [("t4", 5, "AT_RISK")]
    summary = SV.sla_summary_view(t, as_of).first()
    assert (summary["total_tickets"], summary["closed_tickets"], summary["open_tickets"]) == (5, 4, 1)
    assert summary["closure_pct"] == 80.0 and summary["avg_days_to_close"] == 1.8


def test_top_k_order(spark):
    dept = spark.createDataFrame(
        [(d(1), "B", "P", "email", 5), (d(1), "A", "P", "email", 5), (d(1), "C", "P", "email", 9)],
        "day date, department_name string, pqrs_type string, channel string, tickets_count long",
    )
    got = [(r["rank"], r["department_name"]) for r in SV.top_departments_volume(dept, k=2).collect()]
    assert got == [(1, "C"), (2, "A")]
    flt = SV.DashboardFilter(departments=("B",))
    assert [r["department_name"] for r in SV.top_departments_volume(dept, flt, None).collect()] == ["B"]


def test_dense_series_matches_naive_window(spark):
    import random

    from pyspark.sql import functions as F

    rnd = random.Random(3)
    start = dt.date(2025, 12, 1)
    rows = []
    for key in ("a", "b", "c"):
        for k in range(60):
            if rnd.random() < (0.5 if key != "c" else 0.05):
                rows.append((start + dt.timedelta(days=k), key, rnd.randint(1, 9)))
    rows.append((dt.date(2025, 10, 1), "b", 2))  # a lone early day stretches the calendar
    counts = spark.createDataFrame(rows, "day date, k string, tickets_count long")
    got = G.dense_series(counts, ["k"])
    lo, hi = min(r[0] for r in rows), max(r[0] for r in rows)
    n = (hi - lo).days + 1
    by = {(d, k): c for d, k, c in rows}
    grid = [(lo + dt.timedelta(days=i), k, by.get((lo + dt.timedelta(days=i), k), 0))
            for k in ("a", "b", "c") for i in range(n)]
    dense = spark.createDataFrame(grid, "day date, k string, tickets_count long")
    want = G.with_series_measures(dense, ["k"])
    assert got.count() == 3 * n
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())
    assert got.filter(F.col("tickets_count") > 0).count() == len(rows)
