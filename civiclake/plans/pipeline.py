"""The batch run: land, bronze, silver, gold, dimension, serving snapshot and ledger.

Every dataset of a run is written to its own `run_id=` folder with overwrite, so a
rerun of the same run id after a stop rewrites the same rows instead of adding
duplicates. Serving tables are merged into a new `snapshot=` folder of each attempt (never the
folder being read), and the ledger row is written last. The ledger keeps a row for every
attempt and none is ever replaced: the current serving snapshot is that of the latest
successful attempt, so a failed, stopped or half-finished run leaves it current, also when
it repeats the very run that published it.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake import storage
from civiclake.operators import email as EM
from civiclake.operators import geo as GEO
from civiclake.operators import merge as M
from civiclake.operators import quality as QA
from civiclake.operators.gold import GRAINS as GOLD_GRAINS
from civiclake.functions.time import utc_day
from civiclake.plans.layers import DEFAULT_RUN_ID, Lake

LEDGER_SCHEMA = (
    "run_id string, status string, seed bigint, executed_by string, started_at timestamp, min_day date, max_day date, "
    "bronze_rows bigint, reject_rows bigint, tickets bigint, recorded_at timestamp, snapshot string"
)
RAW_SCHEMA = "file_name string, line_no bigint, line string, source string, day date, run_id string"


def land_raw(lines: DataFrame, root: str, run_id: str, source: str = "mixed", resume: bool = False) -> DataFrame:
    """Store landed lines unchanged under source=/day=/run_id=; refuse a run already stored.

    With `resume`, the run's own folders are written anew instead, which completes a landing that was stopped.
    """
    spark = lines.sparkSession
    stored = None if resume else storage.read_or_none(spark, root, RAW_SCHEMA)
    if stored is not None:
        days = lines.select(F.col("load_day").alias("day")).distinct()
        clash = stored.filter((F.col("source") == source) & (F.col("run_id") == run_id)).select("day").distinct().join(days, "day")
        if clash.limit(1).count() > 0:
            raise FileExistsError(f"run {run_id} is already stored for source {source}")
    out = lines.select(F.lit(source).alias("source"), F.col("load_day").alias("day"), F.lit(run_id).alias("run_id"),
                       "file_name", "line_no", "line")
    writer = storage.writer(out, "overwrite" if resume else "append").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("source", "day", "run_id").parquet(root)
    return spark.read.schema(RAW_SCHEMA).parquet(root).filter((F.col("source") == source) & (F.col("run_id") == run_id)).select(
        "source", "day", "run_id", "file_name", "line_no", "line"
    )


def failed_row(spark: SparkSession, run_id: str, seed: int, executed_by: str, started_at) -> DataFrame:
    """The ledger row of a run that failed; it reads no layer, as that may be what failed."""
    return spark.createDataFrame([(run_id, "FAILED", seed, executed_by, started_at, *[None] * 5,
                                   dt.datetime.now(dt.timezone.utc), None)], LEDGER_SCHEMA)


def ledger_row(lake: Lake, run_id: str, seed: int, executed_by: str, status: str, started_at,
               snapshot: str | None = None) -> DataFrame:
    """The ledger row of a run: status, data day range and real row counts."""
    lo_hi = lake.volume_daily().agg(F.min("day").alias("min_day"), F.max("day").alias("max_day"))
    counts = lake.parsed().agg(
        F.count_if(F.col("reject_reason").isNull()).alias("bronze_rows"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("reject_rows"),
    )
    tickets = lake.tickets().agg(F.count(F.lit(1)).alias("tickets"))
    return lo_hi.join(counts, how="inner").join(tickets, how="inner").select(
        F.lit(run_id).alias("run_id"), F.lit(status).alias("status"), F.lit(seed).cast("bigint").alias("seed"),
        F.lit(executed_by).alias("executed_by"), F.lit(started_at).cast("timestamp").alias("started_at"),
        "min_day", "max_day", "bronze_rows", "reject_rows", "tickets", F.current_timestamp().alias("recorded_at"),
        F.lit(snapshot).cast("string").alias("snapshot"),
    )


def run_attempts(spark: SparkSession, root: str) -> DataFrame | None:
    """The ledger as stored: a row for every attempt of every run; None before the first."""
    return storage.read_or_none(spark, os.path.join(root, "ledger"), LEDGER_SCHEMA)


def record_run(root: str, row: DataFrame) -> DataFrame:
    """Add an attempt to the ledger and return its run's row: the latest attempt's, with the first one's seed and start."""
    spark, values = row.sparkSession, row.first().asDict()
    spark.createDataFrame([values], LEDGER_SCHEMA).write.mode("append").partitionBy("run_id").parquet(os.path.join(root, "ledger"))
    return ledger(spark, root).filter(F.col("run_id") == values["run_id"])


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """One row for each run."""
    kept = ["seed", "started_at"]
    names = [c for c in LEDGER_SCHEMA.replace(",", "").split()[::2] if c != "run_id"]
    runs = run_attempts(spark, root).groupBy("run_id").agg(
        F.max_by(F.struct(*names), "recorded_at").alias("last"), F.min_by(F.struct(*kept), "recorded_at").alias("first"))
    return runs.select("run_id", *[F.col(f"{'first' if c in kept else 'last'}.{c}") for c in names])


def current_snapshot(spark: SparkSession, root: str, exclude: str | None = None, only: str | None = None) -> str | None:
    """Folder name of the serving snapshot in force: that of the latest successful attempt, of one run or without one if asked."""
    attempts = run_attempts(spark, root)
    if attempts is None:
        return None
    ok = attempts.filter((F.col("status") == "SUCCESS") & F.col("snapshot").isNotNull())
    if exclude is not None:
        ok = ok.filter(F.col("run_id") != exclude)
    if only is not None:
        ok = ok.filter(F.col("run_id") == only)
    last = ok.orderBy(F.col("recorded_at").desc(), F.col("run_id").desc()).select("snapshot").first()
    return last["snapshot"] if last else None


def new_snapshot(run_id: str) -> str:
    """A folder name of its own for each attempt, so that a stopped rerun leaves the snapshot in force whole."""
    return f"{run_id}-{uuid.uuid4().hex[:12]}"


def publish_serving(lake: Lake, root: str, run_id: str, snapshot: str, updated_ts=None) -> dict[str, DataFrame]:
    """Merge the run's silver and gold into a new serving snapshot on top of the current one."""
    spark = lake.spark
    base_run = current_snapshot(spark, root, exclude=run_id)
    at = updated_ts or dt.datetime.now(dt.timezone.utc)

    def previous(table: str) -> DataFrame | None:
        if base_run is None:
            return None
        return storage.read_or_none(spark, os.path.join(root, "serving", table, f"snapshot={base_run}"))

    def named(tickets: DataFrame) -> DataFrame:
        """Tickets with region, department and city names from the geography dimension where it knows the city."""
        names = GEO.enrich_tickets_geo(tickets, lake.dim_geo()).select("ticket_id", "region_name", "department_name", "city_name")
        return tickets.drop("region_name", "department_name", "city_name").join(names, "ticket_id", "left")

    tickets = named(lake.tickets())
    violations = QA.check_constraints(tickets, lake.messages(), lake.status_events(), lake.preclassification(), lake.dim_geo())
    violations.write.mode("overwrite").parquet(os.path.join(root, "constraints", f"snapshot={snapshot}"))
    new = {
        "tickets": tickets,
        "messages": lake.messages(),
        "status_events": lake.status_events(),
        "preclassification": lake.preclassification(),
        **lake.gold(),
    }
    merged: dict[str, DataFrame] = {}
    for name, df in new.items():
        old = previous(name)
        if old is None:
            out = df.withColumn("updated_ts", F.lit(at).cast("timestamp")) if name == "tickets" else df
        elif name == "tickets":
            out = named(M.merge_tickets(old, df, at))
        elif name in ("messages", "status_events"):
            key = ["message_id"] if name == "messages" else ["event_id"]
            out = M.append_new(old, df, key)
        elif name == "preclassification":
            out = M.replace_by_key(old, df, ["ticket_id", "run_id", "model_version"])
        else:
            out = M.replace_by_key(old, df.select(*old.columns), GOLD_GRAINS[name])
        path = os.path.join(root, "serving", name, f"snapshot={snapshot}")
        storage.writer(out, "overwrite").parquet(path)
        merged[name] = spark.read.parquet(path)
    return merged


DATASET_NAMES = [
    "raw_to_bronze", "rejects", "dedup_bronze_events", "bronze_to_silver", "silver_messages", "silver_status_events",
    "silver_preclassification", *GOLD_GRAINS, "build_dim_geo",
]


def run_datasets(lake: Lake) -> dict[str, DataFrame]:
    """Every table one run writes before it publishes, by name."""
    tickets = lake.tickets().withColumn("month", F.date_format(utc_day("created_at"), "yyyy-MM"))
    return {
        "raw_to_bronze": lake.bronze(),
        "rejects": lake.rejects(),
        "dedup_bronze_events": lake.events().drop("load_day", "file_name", "line_no"),
        "bronze_to_silver": tickets,
        "silver_messages": lake.messages(),
        "silver_status_events": lake.status_events(),
        "silver_preclassification": lake.preclassification(),
        **lake.gold(),
        "build_dim_geo": lake.dim_geo(),
    }


def in_order(df: DataFrame, grain: list[str]) -> DataFrame:
    """Rows sorted by their grain across all files, each file holding a range of it."""
    return df.repartitionByRange(*grain).sortWithinPartitions(*grain)


def etl_run(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN_ID, root: str | None = None,
            seed: int = 42, executed_by: str = "civiclake") -> DataFrame:
    """Run the whole flow for `run_id` into `root`; returns (dataset, rows_written, run_id, path).

    Gold tables are stored in the order of their grain, so that a filter on days skips most files.
    """
    root = root or storage.new_run_folder(spark, "etl")
    lake = Lake.of(spark, base, run_id)
    started = dt.datetime.now(dt.timezone.utc)
    written = []
    try:
        raw_root = os.path.join(root, "raw")
        landed = land_raw(lake.table("event_lines"), raw_root, run_id, resume=True)
        written.append(("land_raw_batches", landed.count()))
        for name, df in run_datasets(lake).items():
            path = os.path.join(root, "tables", name, f"run_id={run_id}")
            writer = storage.writer(in_order(df, GOLD_GRAINS[name]) if name in GOLD_GRAINS else df, "overwrite")
            if name == "bronze_to_silver":
                writer = writer.partitionBy("month")
            writer.parquet(path)
            written.append((name, spark.read.parquet(path).count()))
        storage.export_csv(lake.dim_geo(), os.path.join(root, "exports", "dim_geo", f"run_id={run_id}"))
        snapshot = new_snapshot(run_id)
        for name, df in publish_serving(lake, root, run_id, snapshot).items():
            written.append((f"serving_{name}", df.count()))
        record_run(root, ledger_row(lake, run_id, seed, executed_by, "SUCCESS", started, snapshot))
    except Exception:
        record_run(root, failed_row(spark, run_id, seed, executed_by, started))
        raise
    out = spark.createDataFrame(written, "dataset string, rows_written bigint").withColumn("run_id", F.lit(run_id))
    return out.withColumn("path", F.lit(root))


SERVING_TABLES = ["tickets", "messages", "status_events", "preclassification", *GOLD_GRAINS]


def stored_run(spark: SparkSession, root: str, run_id: str) -> dict[str, tuple[str, DataFrame]]:
    """Every dataset a run wrote under `root`, by the name etl_run reports: (path, rows)."""
    out: dict[str, tuple[str, DataFrame]] = {}
    raw = os.path.join(root, "raw")
    out["land_raw_batches"] = (raw, spark.read.schema(RAW_SCHEMA).parquet(raw).filter(F.col("run_id") == run_id))
    for name in DATASET_NAMES:
        path = os.path.join(root, "tables", name, f"run_id={run_id}")
        out[name] = (path, spark.read.parquet(path))
    snapshot = current_snapshot(spark, root, only=run_id)
    for name in SERVING_TABLES:
        path = os.path.join(root, "serving", name, f"snapshot={snapshot}")
        out[f"serving_{name}"] = (path, spark.read.parquet(path))
    return out


def run_manifest(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """Per dataset of a stored run: path, row count and an order-independent checksum; written beside it."""
    parts = [
        QA.row_checksum(df, RUN_SET_COLUMNS).select(F.lit(name).alias("dataset"), F.lit(path).alias("path"), "rows", "checksum")
        for name, (path, df) in stored_run(spark, root, run_id).items()
    ]
    manifest = reduce(DataFrame.unionByName, parts)
    out = os.path.join(root, "manifest", f"run_id={run_id}")
    manifest.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# Columns a run sets by itself, ignored when two runs are compared.
RUN_SET_COLUMNS = ["run_id", "ingested_at", "updated_ts", "recorded_at", "started_at", "snapshot"]


def compare_run_roots(spark: SparkSession, root_a: str, run_a: str, root_b: str, run_b: str) -> DataFrame:
    """Per (dataset, side): rows only in that run's dataset, as a multiset difference."""
    a_sets, b_sets = stored_run(spark, root_a, run_a), stored_run(spark, root_b, run_b)
    parts = []
    for name, (_, a) in a_sets.items():
        b = b_sets[name][1]
        cols = [c for c in a.columns if c not in RUN_SET_COLUMNS]
        diff = QA.multiset_differences(a.select(*cols), b.select(*cols))
        parts.append(diff.select(F.lit(name).alias("dataset"),
                                 F.expr("stack(2, 'only_a', only_a, 'only_b', only_b) as (side, rows)")))
    return reduce(DataFrame.unionByName, parts)


def email_run(spark: SparkSession, base: str, root: str, run_id: str = DEFAULT_RUN_ID, inference_timestamp=None) -> dict[str, DataFrame]:
    """Write the email feed's layers for one run and read them back: bronze by receipt day, silver and three KPI tables."""
    at = inference_timestamp or dt.datetime.now(dt.timezone.utc)
    lake = Lake.of(spark, base)
    tables: dict[str, DataFrame] = {}

    def write(name: str, df: DataFrame, *partitions: str) -> DataFrame:
        path = os.path.join(root, name, f"run_id={run_id}")
        storage.writer(df.drop("run_id"), "overwrite").partitionBy(*partitions).parquet(path)
        tables[name] = spark.read.schema(df.drop("run_id").schema).parquet(path).withColumn("run_id", F.lit(run_id))
        return tables[name]

    bronze = write("bronze_email", EM.bronze_email(lake.table("raw_emails"), run_id), "day")
    silver = write("silver_email", EM.silver_email(bronze, EM.email_places(bronze, lake.dim_geo()), run_id, at))
    write("gold_daily_kpis", EM.email_daily_kpis(silver))
    write("gold_sla_metrics", EM.email_sla_metrics(silver, bronze, lake.table("email_replies"), at))
    write("gold_priority_distribution", EM.email_priority_distribution(silver))
    return tables


def email_etl_run(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN_ID, root: str | None = None) -> DataFrame:
    """Run the email flow and return the checks of every layer, which are stored under the run id."""
    root = root or storage.new_run_folder(spark, "email")
    tables = email_run(spark, base, root, run_id)
    checks = EM.email_checks(tables["bronze_email"], tables["silver_email"], tables["gold_daily_kpis"])
    path = os.path.join(root, "checks", f"run_id={run_id}")
    checks.withColumn("checked_at", F.current_timestamp()).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(F.lit(run_id).alias("run_id"), "*")
