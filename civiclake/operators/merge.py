"""Merging batches into serving tables, without a table format.

Parquet has no MERGE, so a merge is a join that produces the next snapshot, written
to a new folder (never over the one being read). The `replay_*` functions give the
state after applying landing-day batches in order in a single pass: because each merge
rule is "first write wins" or "last write wins" per key, the fold over batches equals
a grouped `min_by` / `max_by` over the batch column, which is partial-aggregated and
needs one shuffle however many batches there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.operators import gold as G
from civiclake.operators import silver as S
from civiclake.operators.bronze import Store, first_row
from civiclake.schemas import TICKET_COLUMNS

# Ticket columns a later batch overwrites (a null included); the rest keep their first value.
TICKET_MUTABLE = [
    "source_channel", "pqrs_type", "priority", "current_status", "dane_city_code", "city_name", "department_name",
    "region", "sla_due_at", "closed_at",
]
TICKET_FIRST_SEEN = ["external_id", "created_at", "radicated_at", "run_id"]


def merge_tickets(target: DataFrame, batch: DataFrame, updated_ts=None) -> DataFrame:
    """Upsert batch tickets into the target by ticket_id (full outer join, per-column choice)."""
    at = F.lit(updated_ts).cast("timestamp") if updated_ts is not None else F.current_timestamp()
    t = target.select(
        "ticket_id", *[F.col(c).alias(f"t_{c}") for c in TICKET_COLUMNS[1:]], F.col("updated_ts").alias("t_updated_ts"),
        F.lit(True).alias("_in_target"),
    )
    b = batch.select("ticket_id", *[F.col(c).alias(f"b_{c}") for c in TICKET_COLUMNS[1:]], F.lit(True).alias("_in_batch"))
    j = t.join(b, "ticket_id", "full_outer")
    in_b = F.coalesce(F.col("_in_batch"), F.lit(False))
    in_t = F.coalesce(F.col("_in_target"), F.lit(False))
    cols = []
    for c in TICKET_COLUMNS[1:]:
        if c in TICKET_MUTABLE:
            cols.append(F.when(in_b, F.col(f"b_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
        else:
            cols.append(F.when(in_t, F.col(f"t_{c}")).otherwise(F.col(f"b_{c}")).alias(c))
    return j.select("ticket_id", *cols, F.when(in_b, at).otherwise(F.col("t_updated_ts")).alias("updated_ts"))


def append_new(target: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Target plus the new rows whose key is not stored yet (deduplicated on the key)."""
    fresh = new.dropDuplicates(key).join(target.select(*key), key, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def replace_by_key(target: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Rows of `new` replace target rows with the same key; other target rows stay; nothing is deleted."""
    return target.join(new.select(*key), key, "left_anti").unionByName(new.select(*target.columns))


# Replays of landing-day batches -------------------------------------------------

BATCH = "load_day"


def batch_run_id() -> Column:
    return F.date_format(F.col(BATCH), "yyyy-MM-dd")


def batch_events(positioned: DataFrame, store: Store | None = None) -> DataFrame:
    """Each batch deduplicated on its own: per (event_id, batch) the earliest ts, then line. `store` is that of `first_row`."""
    return first_row(positioned, ["event_id", BATCH], ["ts", "file_name", "line_no", "data"], store)


def batch_tickets(per_batch: DataFrame) -> DataFrame:
    """bronze_to_silver applied to each batch alone: one row per (ticket, batch with a creation)."""
    creations = S.latest_creations(per_batch, by=[BATCH])
    statuses = S.latest_status(per_batch, by=[BATCH])
    return S.tickets_from_creations(creations, statuses, batch_run_id(), by=[BATCH])


def replay_ticket_upserts(per_batch: DataFrame, updated_ts=None) -> DataFrame:
    """The ticket table after merging every batch in landing order."""
    return replay_tickets(batch_tickets(per_batch), updated_ts)


def replay_tickets(bt: DataFrame, updated_ts=None) -> DataFrame:
    """The same from the tickets of each batch."""
    at = F.lit(updated_ts).cast("timestamp") if updated_ts is not None else F.current_timestamp()
    agg = bt.groupBy("ticket_id").agg(
        F.min_by(F.struct(*TICKET_FIRST_SEEN), BATCH).alias("_first"),
        F.max_by(F.struct(*TICKET_MUTABLE), BATCH).alias("_last"),
    )
    cols = [F.col(f"_first.{c}") if c in TICKET_FIRST_SEEN else F.col(f"_last.{c}") for c in TICKET_COLUMNS[1:]]
    return agg.select("ticket_id", *[c.alias(n) for c, n in zip(cols, TICKET_COLUMNS[1:])], at.alias("updated_ts"))


def replay_appends(rows: DataFrame, key: list[str]) -> DataFrame:
    """Append-if-absent over batches: each key keeps its row from the first batch holding it."""
    rest = [c for c in rows.columns if c not in key and c != BATCH]
    return rows.groupBy(*key).agg(F.min_by(F.struct(*[F.col(c) for c in rest]), BATCH).alias("_r")).select(*key, "_r.*")


def replay_replacements(rows: DataFrame, key: list[str]) -> DataFrame:
    """Replace-by-key over batches: each key keeps its row from the last batch producing it."""
    rest = [c for c in rows.columns if c not in key and c != BATCH]
    return rows.groupBy(*key).agg(F.max_by(F.struct(*[F.col(c) for c in rest]), BATCH).alias("_r")).select(*key, "_r.*")


def batch_gold(tickets: DataFrame, volume_geo: DataFrame) -> dict[str, DataFrame]:
    """All eight gold tables of every batch, each from the batch's own tickets.

    `volume_geo` is `kpi_volume_geo_daily` of the same tickets by batch. The dense series have a
    calendar for each batch, so their rows are bounded by batches, dates and keys.
    """
    by = [BATCH]
    return {
        "kpi_volume_daily": G.kpi_volume_daily(tickets, batch_run_id(), by),
        "kpi_volume_geo_daily": volume_geo,
        "kpi_backlog_daily": G.kpi_backlog_daily(tickets, by),
        "kpi_backlog_geo_daily": G.kpi_backlog_geo_daily(tickets, by),
        "kpi_sla_daily": G.kpi_sla_daily(tickets, by),
        "kpi_sla_geo_daily": G.kpi_sla_geo_daily(tickets, by),
        "kpi_volume_dept_daily": G.kpi_volume_dept_daily(volume_geo, by),
        "kpi_volume_national_daily": G.kpi_volume_national_daily(volume_geo, by),
    }


def replay_gold(tickets: DataFrame, volume_geo: DataFrame) -> dict[str, DataFrame]:
    """The gold tables after every batch replaced the rows of its keys; nothing is ever deleted.

    The dense series are merged before their zero rows are generated, see `gold.latest_dense_series`.
    """
    merged = {name: replay_replacements(rows, G.GRAINS[name]) for name, rows in batch_gold(tickets, volume_geo).items()
              if name not in G.SERIES_KEYS}
    return {**merged, **{name: G.latest_dense_series(volume_geo, keys, BATCH) for name, keys in G.SERIES_KEYS.items()}}
