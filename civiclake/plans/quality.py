"""Named quality, reconciliation and run-control jobs."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake import evolution, storage
from civiclake.functions.text import strip_unicode
from civiclake.operators import quality as QA
from civiclake.operators.drift import intake_drift
from civiclake.plans import pipeline as PL
from civiclake.plans.layers import DEFAULT_AS_OF, DEFAULT_RUN_ID, Lake


def validate_raw_contract(spark: SparkSession, base: str) -> DataFrame:
    """Every raw line checked against the raw event contract, one row per broken rule."""
    return QA.validate_raw_contract(Lake.of(spark, base).table("event_lines"))


def _serving_tickets(lake: Lake) -> DataFrame:
    enriched = lake.enriched_tickets()
    return lake.tickets().drop("department_name", "city_name", "dane_city_code").join(enriched, "ticket_id", "left")


def check_constraints(spark: SparkSession, base: str) -> DataFrame:
    """Violations of the serving tables' constraints, counted before loading."""
    lake = Lake.of(spark, base)
    return QA.check_constraints(_serving_tickets(lake), lake.messages(), lake.status_events(), lake.preclassification(),
                                lake.dim_geo())


def reconcile_gold_silver(spark: SparkSession, base: str) -> DataFrame:
    """Per day, the silver ticket count against the four gold volume sums."""
    lake = Lake.of(spark, base)
    return QA.reconcile_gold_silver(lake.tickets(), lake.volume_daily(), lake.volume_geo_daily(),
                                    lake.volume_dept_daily(), lake.volume_national_daily())


def stage_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows in, out and rejected per stage and table of a run."""
    lake = Lake.of(spark, base)
    parsed = lake.parsed()
    events = lake.events()
    creations = events.filter(F.col("event_type") == "TICKET_CREATED")
    rows = [
        ("raw_to_bronze", "bronze", parsed, lake.bronze_positioned(), None),
        ("bronze_to_silver", "tickets", creations, lake.tickets(), None),
        ("bronze_to_silver", "messages", events.filter(F.col("event_type") == "MESSAGE_ADDED"), lake.messages(), None),
        ("bronze_to_silver", "status_events", events.filter(F.col("event_type") == "STATUS_CHANGED"),
         lake.status_events(), None),
        ("bronze_to_silver", "preclassification", lake.tickets(), lake.preclassification(), None),
        *[("silver_to_gold", name, lake.tickets(), df, None) for name, df in lake.gold().items()],
    ]
    out = QA.counts_table(rows)
    return out.withColumn(
        "rows_rejected",
        F.when(F.col("table_name") == "bronze", F.col("rows_in") - F.col("rows_out")).otherwise(F.col("rows_rejected")),
    )


def land_raw_batches(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN_ID, source: str = "mixed",
                     root: str | None = None) -> DataFrame:
    """Event lines stored unchanged under source, landing day and run folders."""
    root = root or storage.new_run_folder(spark, "landing")
    return PL.land_raw(Lake.of(spark, base).table("event_lines"), root, run_id, source)


def etl_run(spark: SparkSession, base: str) -> DataFrame:
    """The whole batch run into a fresh folder; one row per dataset written."""
    return PL.etl_run(spark, base).drop("path")


def publish_serving(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Publish one run's serving snapshot into a fresh root; one row per serving table with its rows."""
    root, snapshot = storage.new_run_folder(spark, "serving"), PL.new_snapshot(run_id)
    lake = Lake.of(spark, base, run_id)
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
             for n, df in PL.publish_serving(lake, root, run_id, snapshot).items()]
    PL.record_run(root, PL.ledger_row(lake, run_id, 42, "civiclake", "SUCCESS", DEFAULT_AS_OF, snapshot))
    return reduce(DataFrame.unionByName, parts)


def run_ledger(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN_ID, seed: int = 42,
               executed_by: str = "civiclake") -> DataFrame:
    """The run's ledger row, recorded in a fresh ledger folder."""
    root = storage.new_run_folder(spark, "ledger")
    lake = Lake.of(spark, base, run_id)
    return record(lake, root, run_id, seed, executed_by).select(
        "run_id", "status", "seed", "executed_by", "started_at", "min_day", "max_day", "bronze_rows", "reject_rows", "tickets")


def record(lake: Lake, root: str, run_id: str, seed: int, executed_by: str) -> DataFrame:
    """Run every stage and record the outcome: SUCCESS with its counts, or FAILED when a stage raises an error."""
    started = dt.datetime.now(dt.timezone.utc)
    try:
        PL.run_datasets(lake)  # stores each layer
        row = PL.ledger_row(lake, run_id, seed, executed_by, "SUCCESS", started)
    except Exception:
        row = PL.failed_row(lake.spark, run_id, seed, executed_by, started)
    return PL.record_run(root, row)


def run_manifest(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """A batch run's datasets with row counts and order-independent checksums."""
    done = PL.etl_run(spark, base, run_id)
    root = done.select("path").first()["path"]
    return PL.run_manifest(spark, root, run_id)


def compare_runs(spark: SparkSession, base: str) -> DataFrame:
    """Two runs over the same input compared dataset by dataset."""
    a = PL.etl_run(spark, base, "run-a").select("path").first()["path"]
    b = PL.etl_run(spark, base, "run-b").select("path").first()["path"]
    return PL.compare_run_roots(spark, a, "run-a", b, "run-b")


def align_table_schema(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The ticket table as an earlier release stored it, read with the current columns.

    The stored set holds that table alone. Aligning it adds the other serving tables, empty, and records the
    current columns beside the data, whose files stay as they are.
    """
    lake = Lake.of(spark, base)
    root = root or storage.new_run_folder(spark, "stored_serving")
    storage.materialize(lake.table("stored_tickets"), os.path.join(root, "tickets"))
    tickets = {"tickets": _serving_tickets(lake).withColumn("updated_ts", F.lit(None).cast("timestamp"))}
    children = {"messages": lake.messages(), "status_events": lake.status_events(), "preclassification": lake.preclassification()}
    current = {name: table.schema for name, table in {**tickets, **children, **lake.gold()}.items()}
    evolution.align(spark, root, current)
    return evolution.read_aligned(spark, root, "tickets")


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-layer checks with PASS / FAIL / WARN, the measured value and its threshold.

    Besides broken and missing values they watch for days with far more or fewer tickets than usual, and for
    a changed mix of ticket types.
    """
    lake = Lake.of(spark, base)
    parsed, tickets = lake.parsed(), lake.tickets()
    dim_codes = lake.dim_geo().select("dane_city_code").distinct()

    def share(df: DataFrame, condition) -> DataFrame:
        return df.agg((F.count_if(condition) / F.count(F.lit(1))).alias("v"))

    bronze_m = share(parsed, F.col("reject_reason").isNotNull())
    bronze_dup = lake.bronze_positioned().agg((F.lit(1.0) - F.count_distinct("event_id") / F.count(F.lit(1))).alias("v"))
    null_created = share(tickets, F.col("created_at").isNull())
    close_order = share(tickets.filter(F.col("closed_at").isNotNull()), F.col("closed_at") < F.col("created_at"))
    coverage = tickets.select(strip_unicode("dane_city_code").alias("dane_city_code")).join(
        dim_codes.withColumn("_hit", F.lit(1)), "dane_city_code", "left").agg(
        (F.count("_hit") / F.count(F.lit(1))).alias("v"))
    valid_type = share(tickets, F.col("pqrs_type").isin("P", "Q", "R", "S"))
    unique_tickets = tickets.agg((F.count(F.lit(1)) - F.count_distinct("ticket_id")).cast("double").alias("v"))
    # Drift is judged on the last week of the calendar, one odd day in it is a warning.
    drift = intake_drift(lake.volume_national_daily()).orderBy(F.col("day").desc()).limit(7)
    recon = reconcile_gold_silver(spark, base).agg(F.count_if(~F.col("all_match")).cast("double").alias("v"))
    specs = [
        ("bronze", "reject_share", bronze_m, 0.05, "le", 0.01),
        ("bronze", "duplicate_event_share", bronze_dup, 0.10, "le", 0.02),
        ("silver", "tickets_unique", unique_tickets, 0.0, "le", None),
        ("silver", "created_at_null_share", null_created, 0.0, "le", None),
        ("silver", "closed_before_created_share", close_order, 0.01, "le", 0.0),
        ("silver", "geo_coverage", coverage, 0.95, "ge", None),
        ("silver", "known_type_share", valid_type, 0.99, "ge", None),
        ("gold", "volume_reconciles", recon, 0.0, "le", None),
        ("gold", "days_out_of_usual_volume", drift.agg(F.count_if("volume_alert").alias("v")), 1.0, "le", 0.0),
        ("gold", "days_with_shifted_types", drift.agg(F.count_if("mix_alert").alias("v")), 1.0, "le", 0.0),
    ]
    parts = []
    for layer, name, metric, threshold, op, warn in specs:
        v = F.col("v").cast("double")
        ok = v <= threshold if op == "le" else v >= threshold
        status = F.when(v.isNull(), "SKIPPED").when(~ok, "FAIL")
        if warn is not None:
            status = status.when(v > warn, "WARN") if op == "le" else status.when(v < warn, "WARN")
        status = status.otherwise("PASS")
        parts.append(metric.select(F.lit(layer).alias("layer"), F.lit(name).alias("check_name"), status.alias("status"),
                                   v.alias("value"), F.lit(float(threshold)).alias("threshold")))
    return reduce(DataFrame.unionByName, parts)


def _landed(spark: SparkSession, base: str) -> str:
    """Lands the event lines in landing order, so that a micro-batch holds neighbouring days and touches few others."""
    root = storage.new_run_folder(spark, "landing")
    PL.land_raw(Lake.of(spark, base).table("event_lines").repartitionByRange("load_day", "file_name"), root, DEFAULT_RUN_ID)
    return root


def ingest_incremental(spark: SparkSession, base: str) -> DataFrame:
    """Land the event lines, then ingest them as a file stream of micro-batches."""
    from civiclake.streaming.ingest import ingest_incremental as run

    return run(spark, _landed(spark, base), storage.new_run_folder(spark, "stream"))


def stream_volume_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Daily intake kept current while landed files stream in."""
    from civiclake.streaming.ingest import stream_volume_refresh as run

    return run(spark, _landed(spark, base), storage.new_run_folder(spark, "stream"))
