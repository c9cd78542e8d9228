"""Ticket lifecycle: the state machine, history audits and the service clock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.text import strip_unicode
from civiclake.functions.time import MICROS_PER_HOUR, utc_day
from civiclake.operators.sequence import with_neighbour

# The eleven allowed edges of the ticket state machine, as (from, to).
ALLOWED_TRANSITIONS = [
    ("RECEIVED", "RADICATED"),
    ("RADICATED", "CLASSIFIED"),
    ("CLASSIFIED", "ASSIGNED"),
    ("ASSIGNED", "IN_PROGRESS"),
    ("IN_PROGRESS", "RESPONDED"),
    ("IN_PROGRESS", "ON_HOLD"),
    ("ON_HOLD", "IN_PROGRESS"),
    ("RESPONDED", "CLOSED"),
    ("CLOSED", "ARCHIVED"),
    ("CLOSED", "REOPENED"),
    ("REOPENED", "IN_PROGRESS"),
]
# States whose time counts on the service clock.
COUNTING_STATES = ["RADICATED", "CLASSIFIED", "ASSIGNED", "IN_PROGRESS", "RESPONDED", "REOPENED"]
PAUSED_STATES = ["ON_HOLD"]
STOPPED_STATES = ["CLOSED", "ARCHIVED"]
KNOWN_ACTORS = ["SYSTEM", "AGENT"]
# Legal response time in business days per ticket type; other types get the default.
LEGAL_BUSINESS_DAYS = {"P": 15, "Q": 10, "R": 8, "S": 20}
DEFAULT_BUSINESS_DAYS = 10


def legal_business_days(pqrs_type: Column) -> Column:
    pairs = [x for k, v in LEGAL_BUSINESS_DAYS.items() for x in (F.lit(k), F.lit(v))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), pqrs_type), F.lit(DEFAULT_BUSINESS_DAYS))


def invalid_transitions(status_events: DataFrame) -> DataFrame:
    """Status events whose exact (status_from, status_to) pair is not an allowed edge."""
    spark = status_events.sparkSession
    edges = spark.createDataFrame(ALLOWED_TRANSITIONS, "status_from string, status_to string")
    return status_events.join(F.broadcast(edges), ["status_from", "status_to"], "left_anti").select(
        "event_id", "ticket_id", "ts", "status_from", "status_to"
    )


def audit_lifecycle(tickets: DataFrame, status_events: DataFrame) -> DataFrame:
    """One row per ticket with flags for broken lifecycle rules.

    `status_events` carries the landing position (load_day, file_name, line_no) of each
    event. Per-ticket facts are aggregations; the two "compared with the previous event"
    rules use the skew-safe neighbour operator. Events of unknown tickets only drop out at the end, as a join
    before the aggregations would gather a ticket's events in one task.
    """
    ev = status_events
    by_time = with_neighbour(ev, "ticket_id", ["ts", "event_id"], ["status_to"], "previous")
    repeats = by_time.groupBy("ticket_id").agg(
        F.bool_or(F.coalesce(F.col("status_to") == F.col("prev_status_to"), F.lit(False))).alias("repeated_transition")
    )
    by_landing = with_neighbour(ev, "ticket_id", ["load_day", "file_name", "line_no"], ["ts"], "previous")
    disorder = by_landing.groupBy("ticket_id").agg(
        F.bool_or(F.coalesce(F.col("prev_ts") > F.col("ts"), F.lit(False))).alias("time_disorder")
    )
    order = F.struct("ts", "event_id")
    facts = ev.groupBy("ticket_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.bool_or(~F.coalesce(F.col("actor_role").isin(KNOWN_ACTORS), F.lit(False))).alias("unknown_actor"),
        F.min_by("status_from", order).alias("_first_from"),
        F.bool_or(F.coalesce(F.col("status_to") == "RADICATED", F.lit(False))).alias("_radicated"),
        F.max_by("status_to", order).alias("_last_to"),
    )
    per_ticket = facts.join(repeats, "ticket_id").join(disorder, "ticket_id")
    out = tickets.select("ticket_id").join(per_ticket, "ticket_id", "left")
    has = F.col("events").isNotNull()

    def flag(c: Column) -> Column:
        return F.when(has, F.coalesce(c, F.lit(True))).otherwise(F.lit(False))

    return out.select(
        "ticket_id",
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        (~has).alias("no_events"),
        F.when(has, F.col("repeated_transition")).otherwise(False).alias("repeated_transition"),
        F.when(has, F.col("time_disorder")).otherwise(False).alias("time_disorder"),
        F.when(has, F.col("unknown_actor")).otherwise(False).alias("unknown_actor"),
        flag(F.col("_first_from") != "RECEIVED").alias("bad_start"),
        F.when(has, ~F.col("_radicated")).otherwise(False).alias("never_radicated"),
        flag(~F.col("_last_to").isin(STOPPED_STATES)).alias("not_terminal"),
    )


def sla_clock(status_events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Hours each ticket spent in counting states up to `as_of`, and the clock's state."""
    at = F.lit(as_of).cast("timestamp")
    ev = status_events.filter(F.col("ts") <= at).select("ticket_id", "event_id", "ts", "status_to")
    nxt = with_neighbour(ev, "ticket_id", ["ts", "event_id"], ["ts"], "next")
    until = F.coalesce(F.col("next_ts"), at)
    span = F.when(F.col("status_to").isin(COUNTING_STATES), F.unix_micros(until) - F.unix_micros("ts")).otherwise(0)
    agg = nxt.groupBy("ticket_id").agg(
        F.sum(span).alias("_micros"), F.max_by("status_to", F.struct("ts", "event_id")).alias("_last")
    )
    last = F.col("_last")
    state = (
        F.when(last.isin(COUNTING_STATES), "RUNNING")
        .when(last.isin(PAUSED_STATES), "PAUSED")
        .when(last.isin(STOPPED_STATES), "STOPPED")
        .otherwise("NOT_STARTED")
    )
    return agg.select("ticket_id", (F.col("_micros") / F.lit(MICROS_PER_HOUR)).alias("elapsed_hours"), state.alias("clock_state"))


def sla_snapshot(tickets: DataFrame, status_events: DataFrame, clock: DataFrame, as_of: dt.datetime,
                 run_id: str) -> DataFrame:
    """Per ticket: clock against the legal target in hours, labelled IN_TIME or LATE."""
    at = F.lit(as_of).cast("timestamp")
    last = status_events.filter(F.col("ts") <= at).groupBy("ticket_id").agg(
        F.max_by("ts", F.struct("ts", "event_id")).alias("_last_ts")
    )
    t = tickets.select(
        "ticket_id", "current_status", "created_at",
        F.when(F.coalesce(strip_unicode("pqrs_type"), F.lit("")) == "", F.lit("P")).otherwise(F.col("pqrs_type")).alias(
            "pqrs_type"
        ),
    )
    j = t.join(last, "ticket_id", "left").join(clock.select("ticket_id", "elapsed_hours"), "ticket_id", "left")
    target = (legal_business_days(F.col("pqrs_type")) * 24).cast("int")
    elapsed = F.coalesce("elapsed_hours", F.lit(0.0))
    return j.select(
        "ticket_id", "pqrs_type", "current_status",
        F.coalesce("_last_ts", "created_at").alias("last_update"),
        target.alias("target_hours"),
        elapsed.alias("elapsed_hours"),
        F.when(elapsed <= target, "IN_TIME").otherwise("LATE").alias("sla_state"),
        F.lit(run_id).alias("run_id"),
    )


def sla_status_daily(snapshot: DataFrame, as_of: dt.datetime) -> DataFrame:
    day = utc_day(F.lit(as_of).cast("timestamp"))
    return snapshot.groupBy(day.alias("snapshot_day"), "pqrs_type", "sla_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("tickets")
    )
