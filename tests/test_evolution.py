"""A stored set of tables brought up to newer columns and tables."""

import os
import tempfile

import pytest

from civiclake import evolution
from civiclake.plans import quality


def test_old_files_read_with_current_columns(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(1, "north")], "id int, desk string").write.parquet(os.path.join(root, "tickets"))
    files = lambda: {f: os.path.getmtime(os.path.join(root, "tickets", f)) for f in os.listdir(os.path.join(root, "tickets")) if f.startswith("part-")}
    before = files()
    schema = lambda ddl: spark.createDataFrame([], ddl).schema
    current = {"tickets": schema("id int, region string"), "messages": schema("message_id string")}
    evolution.align(spark, root, current)
    evolution.align(spark, root, current)
    assert evolution.schema_history(spark, root)["tickets"][0] == 1
    assert evolution.read_aligned(spark, root, "messages").count() == 0
    spark.createDataFrame([(2, "south")], "id int, region string").write.mode("append").parquet(os.path.join(root, "tickets"))
    got = evolution.read_aligned(spark, root, "tickets")
    assert got.columns == ["id", "region", "desk"]
    assert sorted(map(tuple, got.collect())) == [(1, None, "north"), (2, "south", None)]
    assert before.items() <= files().items()

    evolution.align(spark, root, {"tickets": schema("id int, region string, city string")})
    assert evolution.schema_history(spark, root)["tickets"][0] == 2
    assert evolution.read_aligned(spark, root, "tickets").columns == ["id", "region", "city", "desk"]
    with pytest.raises(TypeError):
        evolution.align(spark, root, {"tickets": schema("id string")})


def test_stored_tickets_of_an_earlier_release(spark, data_dir):
    base, root = os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    aligned = quality.align_table_schema(spark, base, root)
    stored = spark.read.parquet(os.path.join(base, "stored_tickets.parquet"))
    assert {"desk", "city_name", "dane_city_code"} <= set(aligned.columns)
    assert aligned.select(stored.columns).exceptAll(stored).count() == 0 and aligned.count() == stored.count() > 0
    assert {"messages", "status_events", "kpi_sla_daily"} <= set(os.listdir(root))
