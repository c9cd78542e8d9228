import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from civiclake.operators import bronze as B
from civiclake.operators import gold as G
from civiclake.operators import lifecycle as LC
from civiclake.operators import merge as M
from civiclake.operators.sequence import with_neighbour
from tests.helpers import line, lines_df

# Event lines and status histories below are made up for the tests.


def _batches(spark):
    rows = [
        ("2026-01-05", "a.jsonl", 1, line("c1", "t1", "TICKET_CREATED", "2026-01-05T10:00:00Z",
                                           {"external_id": "X1", "source_channel": "email", "pqrs_type": "P"})),
        ("2026-01-05", "a.jsonl", 2, line("s1", "t1", "STATUS_CHANGED", "2026-01-05T11:00:00Z", {"status_to": "RADICATED"})),
        ("2026-01-06", "b.jsonl", 1, line("c2", "t1", "TICKET_CREATED", "2026-01-06T10:00:00Z",
                                           {"external_id": "X2", "source_channel": "chat", "pqrs_type": "Q",
                                            "closed_at": None})),
        ("2026-01-06", "b.jsonl", 2, line("c3", "t2", "TICKET_CREATED", "2026-01-06T10:00:00Z", {"source_channel": "call"})),
        ("2026-01-06", "b.jsonl", 3, line("s1", "t1", "STATUS_CHANGED", "2026-01-05T11:00:00Z", {"status_to": "RADICATED"})),
        ("2026-01-07", "c.jsonl", 1, line("s2", "t2", "STATUS_CHANGED", "2026-01-07T11:00:00Z", {"status_to": "CLOSED"})),
    ]
    return B.valid_events(B.parse_lines(lines_df(spark, rows)))


def test_replay_equals_fold(spark):
    positioned = _batches(spark)
    per_batch = M.batch_events(positioned)
    at = dt.datetime(2026, 2, 1)
    replay = M.replay_ticket_upserts(per_batch, at)
    bt = M.batch_tickets(per_batch)
    target = None
    for day in sorted(r[0] for r in bt.select(M.BATCH).distinct().collect()):
        batch = bt.filter(F.col(M.BATCH) == day).drop(M.BATCH)
        if target is None:
            target = batch.withColumn("updated_ts", F.lit(at).cast("timestamp"))
        else:
            target = M.merge_tickets(target, batch, at)
    assert sorted(replay.collect()) == sorted(target.select(*replay.columns).collect())
    t1 = replay.filter("ticket_id = 't1'").first()
    assert (t1["external_id"], t1["source_channel"], t1["pqrs_type"], t1["run_id"]) == ("X1", "chat", "Q", "2026-01-05")
    again = M.merge_tickets(target, bt.filter(F.col(M.BATCH) == dt.date(2026, 1, 6)).drop(M.BATCH), at)
    assert sorted(again.collect()) == sorted(target.collect())


def test_append_and_replace(spark):
    target = spark.createDataFrame([("e1", "old")], "event_id string, v string")
    new = spark.createDataFrame([("e1", "new"), ("e2", "new")], "event_id string, v string")
    assert sorted(M.append_new(target, new, ["event_id"]).collect()) == [("e1", "old"), ("e2", "new")]
    assert sorted(M.replace_by_key(target, new, ["event_id"]).collect()) == [("e1", "new"), ("e2", "new")]


def test_neighbour_matches_window(spark):
    import random

    rnd = random.Random(7)
    rows = [("hot", i, f"e{i:05d}", rnd.randint(0, 9)) for i in range(600)]  # one key holds most rows
    rows += [(f"k{k}", rnd.randint(0, 50), f"x{k}_{j}", rnd.randint(0, 9)) for k in range(40) for j in range(5)]
    df = spark.createDataFrame(rows, "k string, t int, id string, v int")
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.select("id", F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("n"))
    prev = with_neighbour(df, "k", ["t", "id"], ["v"], "previous", partitions=7).select("id", F.col("prev_v").alias("p"))
    nxt = with_neighbour(df, "k", ["t", "id"], ["v"], "next", partitions=7).select("id", F.col("next_v").alias("n"))
    got = prev.join(nxt, "id")
    assert sorted(got.collect()) == sorted(want.select("id", "p", "n").collect())


def _status(spark, rows):
    base = dt.datetime(2026, 1, 5, 8)
    data = [(f"{tid}-{i:02d}", tid, base + dt.timedelta(hours=h), frm, to, actor, "2026-01-05", "f", i)
            for i, (tid, h, frm, to, actor) in enumerate(rows)]
    return spark.createDataFrame(
        data, "event_id string, ticket_id string, ts timestamp, status_from string, status_to string, "
              "actor_role string, load_day string, file_name string, line_no int",
    ).withColumn("load_day", F.col("load_day").cast("date"))


def test_clock_cases(spark):
    normal = [("n", 0, "RECEIVED", "RADICATED", "SYSTEM"), ("n", 1, "RADICATED", "CLASSIFIED", "SYSTEM"),
              ("n", 2, "CLASSIFIED", "ASSIGNED", "AGENT"), ("n", 3, "ASSIGNED", "IN_PROGRESS", "AGENT"),
              ("n", 10, "IN_PROGRESS", "RESPONDED", "AGENT"), ("n", 12, "RESPONDED", "CLOSED", "AGENT"),
              ("n", 20, "CLOSED", "ARCHIVED", "SYSTEM")]
    hold = [("h", 0, "RECEIVED", "RADICATED", "SYSTEM"), ("h", 3, "ASSIGNED", "IN_PROGRESS", "AGENT"),
            ("h", 4, "IN_PROGRESS", "ON_HOLD", "AGENT"), ("h", 9, "ON_HOLD", "IN_PROGRESS", "AGENT"),
            ("h", 12, "RESPONDED", "CLOSED", "AGENT")]
    reopened = [(("r",) + r[1:]) for r in normal[:6]] + [
        ("r", 20, "CLOSED", "REOPENED", "AGENT"), ("r", 21, "REOPENED", "IN_PROGRESS", "AGENT"),
        ("r", 23, "IN_PROGRESS", "RESPONDED", "AGENT"), ("r", 24, "RESPONDED", "CLOSED", "AGENT")]
    invalid = [("i", 0, "RECEIVED", "RADICATED", "SYSTEM"), ("i", 1, "RADICATED", "CLOSED", "bot")]
    st = _status(spark, normal + hold + reopened + invalid)
    clock = {r["ticket_id"]: (r["elapsed_hours"], r["clock_state"])
             for r in LC.sla_clock(st, dt.datetime(2026, 3, 1)).collect()}
    assert clock["n"] == (12.0, "STOPPED") and clock["h"] == (7.0, "STOPPED") and clock["r"] == (16.0, "STOPPED")
    bad = {r["event_id"] for r in LC.invalid_transitions(st).collect()}
    assert bad == {st.filter("ticket_id = 'i' and status_to = 'CLOSED'").first()["event_id"]}
    tickets = spark.createDataFrame([("n",), ("h",), ("r",), ("i",), ("none",)], "ticket_id string")
    audit = {r["ticket_id"]: r for r in LC.audit_lifecycle(tickets, st).collect()}
    assert audit["none"]["no_events"] and not audit["none"]["bad_start"]
    assert audit["i"]["unknown_actor"] and not audit["n"]["unknown_actor"]
    assert not audit["n"]["not_terminal"] and not audit["n"]["time_disorder"]


def test_out_of_order_flagged(spark):
    rows = [("o", 0, "RECEIVED", "RADICATED", "SYSTEM"), ("o", 1, "RADICATED", "CLASSIFIED", "SYSTEM"),
            ("o", 0.5, "CLASSIFIED", "ASSIGNED", "AGENT")]
    st = _status(spark, rows)
    audit = LC.audit_lifecycle(spark.createDataFrame([("o",)], "ticket_id string"), st).first()
    assert audit["time_disorder"] and audit["events"] == 3


def test_dense_series_merge_like_single_batches(spark):
    """Calendars overlap, contain each other, lie apart and leave days between them."""
    r = random.Random(3)
    spans = [(0, 40), (10, 12), (30, 60), (5, 50), (100, 110), (90, 95), (20, 20), (104, 104)]
    rows = [(dt.date(2026, 1, 1 + b), dt.date(2025, 1, 1) + dt.timedelta(days=day), r.choice("xy"), "P", c, r.randint(1, 9))
            for b, (lo, hi) in enumerate(spans) for day in {lo, hi, r.randint(lo, hi)} for c in r.sample("kmn", 2)]
    counts = spark.createDataFrame(rows, "load_day date, day date, department_name string, pqrs_type string, channel string, tickets_count long")
    for name, keys in G.SERIES_KEYS.items():
        merged = G.latest_dense_series(counts, keys, M.BATCH)
        want = M.replay_replacements(G.dense_series(counts, keys, [M.BATCH]), G.GRAINS[name]).select(*merged.columns)
        assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, want.collect()))
