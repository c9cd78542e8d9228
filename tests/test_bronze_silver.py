import datetime as dt
import json

from civiclake.operators import bronze as B
from civiclake.operators import silver as S
from tests.helpers import line, lines_df

# Raw event lines in these tests are made up, including the deliberately broken ones.

E1 = "11111111-1111-1111-1111-111111111111"
T1 = "aaaaaaaa-aaaa-aaaa-aaaa-aaaaaaaaaaaa"


def _parse(spark, texts):
    rows = [("2026-01-05", "f1.jsonl", i + 1, t) for i, t in enumerate(texts)]
    return B.parse_lines(lines_df(spark, rows))


def test_validation_reasons(spark):
    texts = [
        "   ",  # blank: skipped
        line("e1", "t1", "TICKET_CREATED", "2026-01-05T10:00:00Z", {"source_channel": "email"}),
        line("e2", "t1", "MESSAGE_ADDED", "2026-01-05T10:00:00-05:00"),  # missing data: accepted
        '{"event_id": "e3", "event_id": "e3", "ticket_id": "t", "event_type": "NOTE", "ts": "x"}',  # repeated key
        line("", "t1", "MESSAGE_ADDED", "2026-01-05T10:00:00Z", {}),
        line("e5", "t1", "MESSAGE_ADDED", "junk", {}),
        line("e6", "t1", "status_changed", "2026-01-05T10:00:00Z", {}),
        line("e7", "t1", "MESSAGE_ADDED", "2026-01-05T10:00:00Z", None),
        line("e8", "t1", "MESSAGE_ADDED", "2026-01-05T10:00:00Z", [1]),
        '{"event_id": "e9", "ticket_id": ',  # truncated
        line("e10", 7, "MESSAGE_ADDED", "2026-01-05T10:00:00Z", {}),
        line("e11", "t1", "MESSAGE_ADDED", "1970-01-01T00:00:00Z", {}),  # 1970 passes
    ]
    got = {r["line_no"]: r["reject_reason"] for r in _parse(spark, texts).collect()}
    assert len(got) == len(texts) - 1
    reasons = [got[i + 1] for i in range(1, len(texts))]
    assert reasons == [None, None, "invalid_json", "missing_event_id", "bad_ts", "unknown_event_type", "bad_data",
                       "bad_data", "invalid_json", "missing_ticket_id", None]


def test_bronze_fields(spark):
    texts = [
        line("e1", "t1", "TICKET_CREATED", "2026-01-05T05:00:00-05:00", {"source_channel": "email", "x": 1}, extra=1),
        line("e2", "t1", "MESSAGE_ADDED", "2026-01-05T10:00:00.5Z"),
        line("e3", "t1", "MESSAGE_ADDED", "2026-01-05T10:00:00+00:00", {"source_channel": ""}),
    ]
    rows = {r["event_id"]: r for r in B.valid_events(_parse(spark, texts)).collect()}
    assert rows["e1"]["ts"] == dt.datetime(2026, 1, 5, 10, 0)
    assert json.loads(rows["e1"]["data"]) == {"source_channel": "email", "x": 1}
    assert rows["e1"]["source_channel"] == "email"
    assert rows["e2"]["data"] == "{}" and rows["e2"]["source_channel"] == "unknown"
    assert rows["e3"]["source_channel"] == "unknown"


def test_dedup_earliest_ts_then_position(spark):
    a = line("e1", "t1", "MESSAGE_ADDED", "2026-01-05T10:00:00Z", {"text": "late copy"})
    b = line("e1", "t1", "MESSAGE_ADDED", "2026-01-05T09:00:00Z", {"text": "earliest"})
    c = line("e2", "t1", "MESSAGE_ADDED", "2026-01-05T09:00:00Z", {"text": "first landed"})
    d = line("e2", "t1", "MESSAGE_ADDED", "2026-01-05T09:00:00Z", {"text": "second landed"})
    rows = [("2026-01-06", "b.jsonl", 1, a), ("2026-01-07", "c.jsonl", 1, b),
            ("2026-01-06", "b.jsonl", 2, c), ("2026-01-06", "c.jsonl", 1, d), ("2026-01-06", "c.jsonl", 1, d)]
    ev = B.valid_events(B.parse_lines(lines_df(spark, rows)))
    got = {r["event_id"]: json.loads(r["data"])["text"] for r in B.dedup_events(ev).collect()}
    assert got == {"e1": "earliest", "e2": "first landed"}
    again = B.dedup_events(B.dedup_events(ev))
    assert sorted(again.collect()) == sorted(B.dedup_events(ev).collect())


def _events(spark, texts):
    rows = [("2026-01-05", "f.jsonl", i + 1, t) for i, t in enumerate(texts)]
    return B.dedup_events(B.valid_events(B.parse_lines(lines_df(spark, rows))))


def test_ticket_snapshot_and_children(spark):
    texts = [
        line("c1", "t1", "TICKET_CREATED", "2026-01-05T10:00:00Z", {"source_channel": "chat", "pqrs_type": "Q"}),
        line("c2", "t2", "TICKET_CREATED", "2026-01-05T10:00:00Z",
             {"source_channel": "email", "pqrs_type": None, "geo_region": " Capital ", "closed_at": "garbage",
              "preclassifier": {"predicted_pqrs_type": "S", "predicted_priority": "baja", "score": 0.25,
                                "topic": "parks", "matched_keywords": ["bench", "tree"]}}),
        line("c3", "t2", "TICKET_CREATED", "2026-01-05T09:00:00Z", {"source_channel": "older"}),
        line("s1", "t2", "STATUS_CHANGED", "2026-01-05T11:00:00Z", {"status_from": "RECEIVED", "status_to": "RADICATED"}),
        line("s2", "t2", "STATUS_CHANGED", "2026-01-05T12:00:00Z",
             {"status_from": "RADICATED", "status_to": "CLASSIFIED", "actor_role": " agent", "reason": "r"}),
        line("s3", "t9", "STATUS_CHANGED", "2026-01-05T12:00:00Z", {"status_to": ""}),
        line("m1", "t1", "MESSAGE_ADDED", "2026-01-05T12:00:00Z", {"role": "agent", "text": "café"}),
        line("m2", "t1", "MESSAGE_ADDED", "2026-01-05T12:00:00Z", {"role": None, "text_len": 99}),
        line("a1", "t1", "ATTACHMENT_ADDED", "2026-01-05T12:00:00Z", {"file_type": "PDF", "size_kb": 12.5}),
    ]
    ev = _events(spark, texts)
    t = {r["ticket_id"]: r for r in S.silver_tickets(ev, "run-1").collect()}
    assert set(t) == {"t1", "t2"}
    assert t["t1"]["current_status"] == "RECEIVED" and t["t1"]["pqrs_type"] == "Q" and t["t1"]["priority"] == "media"
    assert t["t2"]["source_channel"] == "email" and t["t2"]["pqrs_type"] == "P"
    assert t["t2"]["current_status"] == "CLASSIFIED" and t["t2"]["region"] == " Capital "
    assert t["t2"]["closed_at"] is None
    st = {r["event_id"]: r for r in S.silver_status_events(ev, "run-1").collect()}
    assert st["s2"]["actor_role"] == " AGENT" and st["s1"]["actor_role"] == "SYSTEM" and "s3" in st
    msgs = {r["event_id"]: r for r in S.silver_messages(ev, "run-1").collect()}
    assert msgs["m1"]["role"] == "AGENT" and msgs["m1"]["text_len"] == 5
    assert msgs["m2"]["role"] == "CITIZEN" and msgs["m2"]["text"] == "" and msgs["m2"]["text_len"] == 99
    assert len({r["message_id"] for r in msgs.values()}) == 2
    pre = {r["ticket_id"]: r for r in S.silver_preclassification(ev, "run-001").collect()}
    assert (pre["t2"]["predicted_type"], pre["t2"]["predicted_priority"], pre["t2"]["score"]) == ("S", "baja", 0.25)
    assert pre["t2"]["model_version"] == "rules_pqrs_v1" and pre["t2"]["model_type"] == "rules"
    assert json.loads(pre["t2"]["explain_json"])["matched_keywords"] == ["bench", "tree"]
    assert (pre["t1"]["predicted_type"], pre["t1"]["predicted_priority"], pre["t1"]["score"]) == ("Q", "media", 0.0)
    att = S.silver_attachments(ev).collect()
    assert att[0]["file_type"] == "PDF" and att[0]["size_kb"] is None


def test_first_rows_are_the_same_with_few_and_many_repeated_keys(spark, monkeypatch):
    rows = spark.createDataFrame([("a", 2, "x"), ("a", 1, "y"), ("b", 1, "z"), (None, 3, "n"), (None, 2, "m"), ("c", 1, "c"), ("c", 1, "c")],
                                 "k string, at int, data string")
    want = [("a", 1, "y"), ("b", 1, "z"), ("c", 1, "c"), (None, 2, "m")]
    for few in (B.FEW_REPEATS, 1):
        monkeypatch.setattr(B, "FEW_REPEATS", few)
        assert sorted(map(tuple, B.first_row(rows, ["k"], ["at", "data"]).collect()), key=str) == sorted(want, key=str)


def test_a_stored_choice_holds_only_rows_of_repeated_keys(spark):
    rows = spark.createDataFrame([("a", 2, "x"), ("a", 1, "y"), ("b", 1, "z"), ("c", 1, "c")], "k string, at int, data string")
    stored = {}

    def store(part, df):
        stored[part] = [tuple(r) for r in df.collect()]
        return df

    chosen = B.first_row(rows, ["k"], ["at", "data"], store)
    assert sorted(map(tuple, chosen.collect())) == [("a", 1, "y"), ("b", 1, "z"), ("c", 1, "c")]
    assert stored["first"] == [("a", 1, "y")] and len(stored["repeated"]) == 1


def test_white_space_around_a_line_is_no_fault(spark):
    good = line("e1", "t1", "MESSAGE_ADDED", "2026-01-05T12:00:00Z", {"role": "agent"})
    texts = [good, f" \t{good} \n", good + "x", "x" + good, " \u00a0\t", ""]
    lines = lines_df(spark, [("2026-01-05", "f", n, text) for n, text in enumerate(texts)])
    assert [r["reject_reason"] for r in B.parse_lines(lines).collect()] == [None, None, "invalid_json", "invalid_json"]
