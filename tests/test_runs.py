"""Batch runs and streams stay right over stops, reruns, new files and other parameters."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from civiclake.operators import serving as SV
from civiclake.plans import analytics, batches, classify, core, dashboard
from civiclake.plans import pipeline as PL
from civiclake.plans.layers import DEFAULT_AS_OF, DEFAULT_RUN_ID, Lake
from tests.helpers import line, lines_df

# The landed lines below are made up for the test.


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_stopped_landing_is_completed_and_run_id_kept(spark, data_dir):
    base, root = os.path.join(data_dir, "sf0.001"), _scratch()
    lines = Lake.of(spark, base).table("event_lines")
    PL.land_raw(lines.limit(50), os.path.join(root, "raw"), "0007")
    done = {r["dataset"]: r["rows_written"] for r in PL.etl_run(spark, base, "0007", root=root).collect()}
    assert done["land_raw_batches"] == lines.count()
    assert len(done) == 29 and not {"run_ledger", "silver_attachments"} & set(done)
    stored = PL.stored_run(spark, root, "0007")
    assert stored["land_raw_batches"][1].select("run_id").first()[0] == "0007"
    assert spark.read.option("header", True).csv(os.path.join(root, "exports", "dim_geo")).count() == done["build_dim_geo"]
    before = PL.current_snapshot(spark, root)
    first = {r["dataset"]: r["checksum"] for r in PL.run_manifest(spark, root, "0007").collect()}
    PL.etl_run(spark, base, "0007", root=root)
    assert {r["dataset"]: r["checksum"] for r in PL.run_manifest(spark, root, "0007").collect()} == first
    assert PL.current_snapshot(spark, root) != before
    gold = PL.stored_run(spark, root, "0007")["kpi_volume_daily"][1]
    grain = ["day", "channel", "pqrs_type"]
    files = gold.groupBy(F.input_file_name().alias("file")).agg(F.min(F.struct(*grain)).alias("lo"), F.max(F.struct(*grain)).alias("hi")).orderBy("lo").collect()
    assert all(a["hi"] < b["lo"] for a, b in zip(files, files[1:]))


def test_failed_rerun_keeps_the_published_snapshot(spark, data_dir, monkeypatch):
    base, root = os.path.join(data_dir, "sf0.001"), _scratch()
    PL.etl_run(spark, base, "0008", root=root)
    published = PL.current_snapshot(spark, root)
    seed, started = PL.ledger(spark, root).select("seed", "started_at").first()

    def fail(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(PL, "publish_serving", fail)
    with pytest.raises(RuntimeError):
        PL.etl_run(spark, base, "0008", root=root, seed=7)
    assert PL.current_snapshot(spark, root) == published
    row = PL.ledger(spark, root).first()
    assert (row["status"], row["seed"], row["started_at"]) == ("FAILED", seed, started)
    assert PL.run_attempts(spark, root).count() == 2


def test_failed_run_is_recorded(spark, data_dir, monkeypatch):
    def fail(*args, **kwargs):
        raise RuntimeError("stopped")

    root = _scratch()
    monkeypatch.setattr(PL, "run_datasets", fail)
    with pytest.raises(RuntimeError):
        PL.etl_run(spark, os.path.join(data_dir, "sf0.001"), "bad", root=root)
    assert [(r["run_id"], r["status"]) for r in PL.ledger(spark, root).collect()] == [("bad", "FAILED")]


def test_named_jobs_store_what_they_return(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    lake, at, run = Lake.of(spark, base), DEFAULT_AS_OF, DEFAULT_RUN_ID
    stored = {
        lake.folder("attachments"): core.silver_attachments, lake.folder("classification_metrics", run): classify.classification_metrics,
        lake.folder("sla_snapshot", at, run): batches.sla_snapshot, lake.folder("bronze_email", run): classify.bronze_email,
        lake.folder("gold_daily_kpis"): classify.email_daily_kpis, lake.folder("ticket_history"): analytics.ticket_history,
    }
    for folder, job in stored.items():
        rows = job(spark, base)
        assert spark.read.schema(rows.schema).parquet(folder).count() == rows.count() > 0
    assert "day" in [r[0].split("=")[0] for r in spark.read.parquet(lake.folder("bronze_email", run)).select(
        F.element_at(F.split(F.input_file_name(), "/"), -2)).distinct().collect()]
    geography = dashboard.build_dim_geo(spark, base)
    exported = spark.read.option("header", True).csv(lake.folder("dim_geo_csv"))
    assert exported.columns == geography.columns and exported.count() == geography.count()


def test_layers_follow_parameters_and_new_files(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    hours = [batches.sla_clock(spark, base, dt.datetime(2026, m, 1, tzinfo=dt.timezone.utc)).agg(F.sum("elapsed_hours")).first()[0]
             for m in (1, 3)]
    assert hours[0] < hours[1]
    assert classify.silver_email(spark, base, "run-b").select("run_id").distinct().collect()[0][0] == "run-b"
    folder = _scratch()
    for name, day in (("a", "2026-01-05"), ("b", "2026-01-06")):
        row = (day, name, 1, line(name, "t1", "MESSAGE_ADDED", day + "T10:00:00Z", {"text": "x"}))
        lines_df(spark, [row]).write.mode("append").parquet(os.path.join(folder, "event_lines.parquet"))
        assert core.raw_to_bronze(spark, folder).count() == (1 if name == "a" else 2)


def test_pivots_and_map_filter(spark, data_dir):
    day = dt.date(2026, 1, 5)
    rows = spark.createDataFrame([(day, "q", "Norte", 1), (day, "Q", "NORTE", 2), (day, None, None, 4)],
                                 "day date, pqrs_type string, department_name string, tickets_count long")
    assert tuple(SV.volume_pivot_by_type(rows).first()) == (day, 0, 2, 0, 0, 5)
    assert SV.volume_pivot_by_department(rows).first()[1] == {"": 4, "NORTE": 2, "Norte": 1}
    base = os.path.join(data_dir, "sf0.001")
    one_day = SV.DashboardFilter(date_from=dt.date(2025, 11, 20), date_to=dt.date(2025, 11, 20))
    assert dashboard.map_layer_scaling(spark, base, flt=one_day).collect() != dashboard.map_layer_scaling(spark, base).collect()


def test_events_are_stored_once_and_packed_well(spark, data_dir):
    lake = Lake.of(spark, os.path.join(data_dir, "sf0.001"))
    events = lake.events().count()
    assert 0 < spark.read.parquet(lake.folder("events_first")).count() < events / 10
    assert all(name.endswith(".zstd.parquet") for name in lake.parsed().inputFiles())
