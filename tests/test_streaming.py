import os
import tempfile

import pytest
from pyspark.sql import functions as F
from civiclake.plans import quality
from tests.helpers import line, lines_df

# The landed lines below are made up for the test, one of them deliberately broken.


def _lines(spark):
    rows = [
        ("2026-01-05", "d1.jsonl", 1, line("e1", "t1", "TICKET_CREATED", "2026-01-05T10:00:00Z",
                                            {"source_channel": "email", "pqrs_type": "P"})),
        ("2026-01-05", "d1.jsonl", 2, line("e2", "t1", "MESSAGE_ADDED", "2026-01-05T11:00:00Z", {"text": "first"})),
        ("2026-01-05", "d1.jsonl", 3, "{broken"),
        ("2026-01-06", "d2.jsonl", 1, line("e2", "t1", "MESSAGE_ADDED", "2026-01-05T09:00:00Z", {"text": "re-sent"})),
        ("2026-01-06", "d2.jsonl", 2, line("e3", "t2", "TICKET_CREATED", "2026-01-06T10:00:00Z",
                                            {"source_channel": "chat", "pqrs_type": "Q"})),
        ("2026-01-07", "d3.jsonl", 1, line("e4", "t1", "TICKET_CREATED", "2026-01-07T10:00:00Z",
                                            {"source_channel": "call", "pqrs_type": "R"})),
    ]
    return lines_df(spark, rows)


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_lines_are_landed_in_landing_order(spark):
    """Each day fills one file, not one for every part of the input that holds some of it."""
    base = _scratch()
    rows = [(f"2026-01-{1 + i % 9:02}", "a.jsonl", i, line(f"e{i}", "t", "MESSAGE_ADDED", "2026-01-05T10:00:00Z", {"text": "x"})) for i in range(90)]
    lines_df(spark, rows).repartition(5).write.parquet(os.path.join(base, "event_lines.parquet"))
    landed = spark.read.parquet(quality._landed(spark, base))
    assert landed.count() == 90
    assert landed.select(F.input_file_name()).distinct().count() == 9
