"""Every past version of each ticket, by landing day.

What is known of a ticket changes when lines land: a later event wins, or an earlier line of an event that was
already known replaces the one chosen so far. Each line is therefore in force for a span of landing days, and a
ticket's version on a day comes from the latest events in force then. Lines are reduced to one winner for each
ticket and day before they are compared over time, so a ticket with millions of events has at most one row for each
landing day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclake.operators import silver as S

TRACKED = ["source_channel", "pqrs_type", "priority", "current_status", "closed_at"]
DAY = "load_day"


def chosen_lines(positioned: DataFrame) -> DataFrame:
    """The lines that were ever an event's chosen one, with `until`, the landing day that replaced them (null: none did).

    Of an event's lines the one with the earliest ts, then the earliest landing position counts.
    """
    order = F.struct("ts", DAY, "file_name", "line_no", "data")
    by_landing = Window.partitionBy("event_id").orderBy(DAY, order)
    best_before = F.min(order).over(by_landing.rowsBetween(Window.unboundedPreceding, -1))
    chosen = positioned.withColumn("_before", best_before).filter(F.col("_before").isNull() | (order < F.col("_before"))).drop("_before")
    return chosen.withColumn("until", F.lead(DAY).over(Window.partitionBy("event_id").orderBy(DAY)))


def _winners(lines: DataFrame, value: list[str], days: DataFrame) -> DataFrame:
    """(ticket_id, load_day, latest): the event with the greatest (ts, event_id) in force on each day on which that may change.

    Most lines stay in force for good, so a running maximum finds their winner. The few that were replaced
    count on each landing day until then.
    """
    event = F.struct("ts", "event_id", *value)
    lasting = lines.filter(F.col("until").isNull()).groupBy("ticket_id", DAY).agg(F.max(event).alias("lasting"))
    spans = lines.filter(F.col("until").isNotNull())
    # The day of the replacement takes part without an event, as the winner may change back then.
    each = spans.select("ticket_id", event.alias("event"), F.col(DAY).alias("_from"), "until").join(
        days, (F.col(DAY) >= F.col("_from")) & (F.col(DAY) <= F.col("until")))
    passing = each.groupBy("ticket_id", DAY).agg(F.max(F.when(F.col(DAY) < F.col("until"), F.col("event"))).alias("passing"))
    running = F.max("lasting").over(Window.partitionBy("ticket_id").orderBy(DAY).rowsBetween(Window.unboundedPreceding, 0))
    return lasting.join(passing, ["ticket_id", DAY], "full_outer").select("ticket_id", DAY, F.greatest(running, "passing").alias("latest"))


def ticket_history(positioned: DataFrame, landing_days: DataFrame) -> DataFrame:
    """One row per ticket and unbroken run of landing days over which its TRACKED columns stay the same.

    `positioned` has all valid events with their landing position, repeats kept; `landing_days` the distinct days.
    """
    lines = chosen_lines(positioned)
    days = F.broadcast(landing_days.select(DAY))  # one row for each calendar date at most
    created = _winners(S.of_type(lines, "TICKET_CREATED"), ["data"], days)
    status = S.of_type(lines, "STATUS_CHANGED").transform(S.with_payload).withColumn("status_to", S.pget(S.payload(), "status_to")).drop(S.PAYLOAD)
    moved = _winners(status, ["status_to"], days)

    def so_far(c: str):
        """The value on the latest day up to this one that has its event kind; a row without an event counts as a value."""
        return F.last(F.when(F.col(f"_has_{c}"), F.struct(c)), ignorenulls=True).over(
            Window.partitionBy("ticket_id").orderBy(DAY).rowsBetween(Window.unboundedPreceding, 0))[c]

    both = created.select("ticket_id", DAY, F.col("latest").alias("creation"), F.lit(True).alias("_has_creation")).join(
        moved.select("ticket_id", DAY, F.col("latest").alias("move"), F.lit(True).alias("_has_move")), ["ticket_id", DAY], "full_outer")
    known = both.select("ticket_id", DAY, so_far("creation").alias("creation"), so_far("move").alias("move"))
    creations = known.select("ticket_id", DAY, F.col("creation.ts").alias("ts"), F.col("creation.data").alias("data"))
    moves = known.select("ticket_id", DAY, F.col("move.status_to").alias("last_status_to"))
    # A ticket without a creation event in force has no version; its row stays until neighbours are compared.
    states = S.tickets_from_creations(creations, moves, "", by=[DAY]).select("ticket_id", DAY, F.col("created_at").isNotNull().alias("_exists"), *TRACKED)

    in_order = Window.partitionBy("ticket_id").orderBy(DAY)
    state = F.struct("_exists", *TRACKED)
    changes = states.withColumn("_last", F.lag(state).over(in_order)).filter(~F.col("_last").eqNullSafe(state))
    versions = changes.withColumn("valid_to", F.lead(DAY).over(in_order)).filter("_exists")
    return versions.select("ticket_id", F.row_number().over(in_order).alias("version"), F.col(DAY).alias("valid_from"), "valid_to", *TRACKED)
