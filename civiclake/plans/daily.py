"""Daily operation: applying newly landed days to the serving tables, and reprocessing past days.

Both keep their state under a folder of their own and commit by writing a small log row last, so a run
that stops before that leaves the published tables as they were.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake import storage
from civiclake.operators import bronze as B
from civiclake.operators import gold as G
from civiclake.operators import merge as M
from civiclake.operators import silver as S
from civiclake.plans.layers import Lake

DAY_LOG_SCHEMA = (
    "load_day date, bronze_rows bigint, reject_rows bigint, tickets_inserted bigint, tickets_updated bigint, "
    "messages_appended bigint, status_events_appended bigint, tickets_total bigint, snapshot string, recorded_at timestamp"
)
KEYS = {"messages": ["message_id"], "status_events": ["event_id"], "preclassification": ["ticket_id", "run_id", "model_version"]}


def apply_landed_days(lines: DataFrame, root: str) -> DataFrame:
    """Merges every landing day of `lines` that is later than the last one applied; returns the log, a row per day.

    Each day is a run over its own lines. The merge rules keep the first or the last write of a key, so all
    days that are due go through in one pass, with the result of merging them one after the other. The new
    tables form a snapshot beside the old one, which stays in force until the days' log rows are written:
    a day is never applied twice, and a stop leaves nothing half done.
    """
    spark = lines.sparkSession
    log_path = os.path.join(root, "log")
    log = storage.read_or_none(spark, log_path, DAY_LOG_SCHEMA)
    last = log.orderBy(F.col("load_day").desc()).first() if log is not None else None
    if last is not None:
        lines = lines.filter(F.col("load_day") > F.lit(last["load_day"]))
    if lines.isEmpty():
        return log if log is not None else spark.createDataFrame([], DAY_LOG_SCHEMA)
    snapshot = uuid.uuid4().hex
    step = lambda name, df: storage.materialize(df, os.path.join(root, "steps", snapshot, name))
    stored = lambda name: spark.read.parquet(os.path.join(root, "serving", name, f"snapshot={last['snapshot']}")) if last else None

    parsed = step("parsed", B.parse_lines(lines))
    events = step("events", M.batch_events(B.valid_events(parsed)))
    tickets = step("tickets", M.batch_tickets(events))
    rows = {
        "messages": S.silver_messages(events, M.batch_run_id(), keep=[M.BATCH]),
        "status_events": S.silver_status_events(events, M.batch_run_id(), keep=[M.BATCH]),
        "preclassification": S.preclassification_from_creations(
            S.latest_creations(events, by=[M.BATCH]), M.batch_run_id()).withColumn(M.BATCH, F.col("run_id").cast("date")),
    }
    at = dt.datetime.now(dt.timezone.utc)
    new = {"tickets": M.replay_tickets(tickets, at),
           **{name: M.replay_appends(rows[name], KEYS[name]) for name in ("messages", "status_events")},
           "preclassification": M.replay_replacements(rows["preclassification"], KEYS["preclassification"]),
           **M.replay_gold(tickets, step("volume_geo", G.kpi_volume_geo_daily(tickets, [M.BATCH])))}
    for name, df in new.items():
        old = stored(name)
        if old is not None and name == "tickets":
            df = M.merge_tickets(old, df.drop("updated_ts"), at)
        elif old is not None and name in ("messages", "status_events"):
            df = M.append_new(old, df, KEYS[name])
        elif old is not None:
            df = M.replace_by_key(old, df, KEYS.get(name) or G.GRAINS[name])
        storage.writer(df).parquet(os.path.join(root, "serving", name, f"snapshot={snapshot}"))

    def first_seen(df: DataFrame, key: str, table: str, count: str) -> DataFrame:
        """Keys that were not stored before, counted on the day that brought them."""
        fresh, old = df.groupBy(key).agg(F.min(M.BATCH).alias(M.BATCH)), stored(table)
        if old is not None:
            fresh = fresh.join(old.select(key), key, "left_anti")
        return fresh.groupBy(M.BATCH).agg(F.count("*").alias(count))

    valid = F.col("reject_reason").isNull()
    counts = [
        parsed.groupBy(M.BATCH).agg(F.count_if(valid).alias("bronze_rows"), F.count_if(~valid).alias("reject_rows")),
        tickets.groupBy(M.BATCH).agg(F.count("*").alias("_tickets")),
        first_seen(tickets, "ticket_id", "tickets", "tickets_inserted"),
        first_seen(rows["messages"], "message_id", "messages", "messages_appended"),
        first_seen(rows["status_events"], "event_id", "status_events", "status_events_appended"),
    ]
    days = reduce(lambda a, b: a.join(b, M.BATCH, "left"), counts, lines.select(M.BATCH).distinct()).fillna(0)
    total = F.sum("tickets_inserted").over(Window.orderBy(M.BATCH)) + F.lit(last["tickets_total"] if last else 0)
    days.select(  # one row for each landing day
        M.BATCH, "bronze_rows", "reject_rows", "tickets_inserted", (F.col("_tickets") - F.col("tickets_inserted")).alias("tickets_updated"),
        "messages_appended", "status_events_appended", total.alias("tickets_total"), F.lit(snapshot).alias("snapshot"),
        F.lit(at).alias("recorded_at"),
    ).coalesce(1).write.mode("append").parquet(log_path)
    return spark.read.schema(DAY_LOG_SCHEMA).parquet(log_path)


def daily_runs(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The log of all landing days after applying those that are due: what each day inserted, updated and appended."""
    lines = Lake.of(spark, base).table("event_lines")
    return apply_landed_days(lines, root or storage.new_run_folder(spark, "daily")).drop("snapshot", "recorded_at")


RELEASE_SCHEMA = "release int, folder string, date_from date, date_to date"
FIRST_DAY, LAST_DAY = dt.date(1, 1, 1), dt.date(9999, 12, 31)


def _within(date_from: dt.date, date_to: dt.date) -> Column:
    return F.col("day").between(*[F.lit(d.isoformat()).cast("date") for d in (date_from, date_to)])


def release_days(tables: dict[str, DataFrame], root: str, date_from: dt.date = FIRST_DAY, date_to: dt.date = LAST_DAY) -> None:
    """Publishes the rows of a range of days; they replace all rows of these days released before, in every table.

    Only these days are written. They count once the release is on the list, which is written last.
    """
    spark = next(iter(tables.values())).sparkSession
    folder = uuid.uuid4().hex
    for name, df in tables.items():
        storage.writer(df.filter(_within(date_from, date_to))).parquet(os.path.join(root, folder, name))
    releases = storage.read_or_none(spark, os.path.join(root, "releases"), RELEASE_SCHEMA)
    number = 1 + (releases.agg(F.max("release")).first()[0] or 0 if releases is not None else 0)
    spark.createDataFrame([(number, folder, date_from, date_to)], RELEASE_SCHEMA).coalesce(1).write.mode("append").parquet(
        os.path.join(root, "releases"))


def released(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A published table: each day's rows come from the latest release that covers the day."""
    releases = spark.read.schema(RELEASE_SCHEMA).parquet(os.path.join(root, "releases")).orderBy(F.col("release").desc()).collect()
    parts, replaced = [], F.lit(False)
    for r in releases:
        parts.append(spark.read.parquet(os.path.join(root, r["folder"], name)).filter(~replaced))
        replaced = replaced | _within(r["date_from"], r["date_to"])
    return reduce(DataFrame.unionByName, parts)


def _total(columns: list[str]) -> Column:
    return F.sum(next(c for c in ("tickets_count", "backlog_count", "overdue_count") if c in columns))


def backfill_days(spark: SparkSession, base: str, landed_until: dt.date = dt.date(2025, 11, 30), date_from: dt.date = dt.date(2025, 11, 1),
                  date_to: dt.date = dt.date(2025, 11, 30), root: str | None = None) -> DataFrame:
    """Recomputes a range of days in the eight gold tables with all lines that have landed since.

    The tables are first published as they stood at the end of `landed_until`. Returns rows and total per
    table and day afterwards, and whether the day was reprocessed.
    """
    root = root or storage.new_run_folder(spark, "releases")
    release_days(Lake.of(spark, base, landed_until=landed_until).gold(), root)
    release_days(Lake.of(spark, base).gold(), root, date_from, date_to)
    parts = []
    for name in G.GRAINS:
        table = released(spark, root, name)
        parts.append(table.groupBy("day").agg(F.count("*").alias("rows"), _total(table.columns).cast("bigint").alias("total")).select(
            F.lit(name).alias("table_name"), "day", "rows", "total", _within(date_from, date_to).alias("backfilled")))
    return reduce(DataFrame.unionByName, parts)
