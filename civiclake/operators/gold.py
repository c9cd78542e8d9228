"""Silver tickets to the gold KPI tables.

Six sparse daily tables (volume, backlog and deadline compliance, each plain and by
geography) and two dense series (department and national intake with a 7-day mean
and day and week changes). Every table is a grouped aggregation over tickets; the
backlog uses +1/-1 deltas and a running sum per key instead of joining every
reporting day to every ticket, so its cost grows with tickets + keys x days.

`by` names further columns of the tickets, such as the day they landed: each table is
then computed for every value of these columns on its own, in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from civiclake.functions.numeric import ratio_half_even
from civiclake.functions.text import clean_city_code, clean_text
from civiclake.functions.time import utc_day

GEO_KEYS = ["region_name", "department_name", "dane_city_code"]
#: The columns that identify a row of each gold table.
GRAINS = {
    "kpi_volume_daily": ["day", "channel", "pqrs_type"],
    "kpi_volume_geo_daily": ["day", *GEO_KEYS, "pqrs_type", "channel"],
    "kpi_backlog_daily": ["day", "pqrs_type", "region"],
    "kpi_backlog_geo_daily": ["day", *GEO_KEYS, "pqrs_type"],
    "kpi_sla_daily": ["day", "pqrs_type"],
    "kpi_sla_geo_daily": ["day", *GEO_KEYS, "pqrs_type"],
    "kpi_volume_dept_daily": ["day", "department_name", "pqrs_type", "channel"],
    "kpi_volume_national_daily": ["day", "pqrs_type", "channel"],
}


def with_gold_dims(tickets: DataFrame) -> DataFrame:
    """Add the cleaned grain columns used by gold: channel, type, region and geography."""
    dept_src = F.when(F.col("department_name").isNull() | (F.col("department_name") == ""), F.col("region")).otherwise(
        F.col("department_name")
    )
    return tickets.select(
        "*",
        clean_text("source_channel").alias("g_channel"),
        clean_text("pqrs_type", "P").alias("g_type"),
        clean_text("region").alias("g_region"),
        clean_text(dept_src).alias("g_department"),
        clean_city_code("dane_city_code").alias("g_city"),
        utc_day("created_at").alias("created_day"),
        utc_day("closed_at").alias("closed_day"),
    )


def _geo_select():
    return [
        F.col("g_region").alias("region_name"),
        F.col("g_department").alias("department_name"),
        F.col("g_city").alias("dane_city_code"),
    ]


def kpi_volume_daily(tickets: DataFrame, run_id: str | Column, by: Sequence[str] = ()) -> DataFrame:
    t = with_gold_dims(tickets).filter(F.col("created_at").isNotNull())
    return (
        t.groupBy(*by, F.col("created_day").alias("day"), F.col("g_channel").alias("channel"), F.col("g_type").alias("pqrs_type"))
        .agg(F.count(F.lit(1)).alias("tickets_count"))
        .withColumn("run_id", F.lit(run_id))
    )


def kpi_volume_geo_daily(tickets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    t = with_gold_dims(tickets).filter(F.col("created_at").isNotNull())
    return t.groupBy(
        *by, F.col("created_day").alias("day"), *_geo_select(), F.col("g_type").alias("pqrs_type"), F.col("g_channel").alias("channel")
    ).agg(F.count(F.lit(1)).alias("tickets_count"))


def day_bounds(df: DataFrame, col: str = "day"):
    """(min, max) of a date column, as Python dates; one small aggregate job."""
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return row["lo"], row["hi"]


def backlog_counts(dims: DataFrame, keys: list[str], by: Sequence[str] = ()) -> DataFrame:
    """Open tickets at the end of each reporting day, per key; only positive counts.

    `dims` has `created_day`, `closed_day` and the key columns; the distinct creation days
    are the reporting days. A ticket opens (+1) on its creation day and closes (-1) on its
    closing day when that is later; a ticket closed on or before its creation day is never
    open. The running sum of deltas per key is constant between delta days, so each run is
    expanded only over the reporting days it covers (a calendar: at most one row per date,
    broadcast).
    """
    keys = [*by, *keys]
    reporting_days = dims.filter(F.col("created_day").isNotNull()).select(*by, F.col("created_day").alias("day")).distinct()
    live = dims.filter(F.col("created_day").isNotNull()).filter(
        F.col("closed_day").isNull() | (F.col("closed_day") > F.col("created_day"))
    )
    plus = live.select(*keys, F.col("created_day").alias("day"), F.lit(1).alias("delta"))
    minus = live.filter(F.col("closed_day").isNotNull()).select(*keys, F.col("closed_day").alias("day"), F.lit(-1).alias("delta"))
    deltas = plus.unionByName(minus).groupBy(*keys, "day").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy(*keys).orderBy("day")
    runs = deltas.select(
        *keys, "day",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("open_count"),
        F.lead("day").over(w).alias("next_day"),
    ).filter(F.col("open_count") > 0)
    if by:
        last_day = F.col("_last_day")
        runs = runs.join(F.broadcast(reporting_days.groupBy(*by).agg(F.max("day").alias("_last_day"))), [*by])
    else:
        last_day = F.lit(day_bounds(reporting_days)[1]).cast("date")
    end = F.least(F.coalesce(F.date_sub("next_day", 1), last_day), last_day)
    spans = runs.filter(F.col("day") <= last_day).select(
        *keys, "open_count", F.explode(F.sequence(F.col("day"), end)).alias("day")
    )
    return spans.join(F.broadcast(reporting_days), [*by, "day"]).select(
        "day", *keys, F.col("open_count").cast("bigint").alias("backlog_count")
    )


def kpi_backlog_daily(tickets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    d = with_gold_dims(tickets).select(
        *by, "created_day", "closed_day", F.col("g_type").alias("pqrs_type"), F.col("g_region").alias("region")
    )
    return backlog_counts(d, ["pqrs_type", "region"], by)


def kpi_backlog_geo_daily(tickets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    d = with_gold_dims(tickets).select(*by, "created_day", "closed_day", *_geo_select(), F.col("g_type").alias("pqrs_type"))
    return backlog_counts(d, [*GEO_KEYS, "pqrs_type"], by)


def sla_measures(closed_at="closed_at", due_at="sla_due_at"):
    """Aggregates of deadline compliance over closed tickets."""
    closed, due = F.col(closed_at), F.col(due_at)
    late = closed > due
    late_micros = F.when(late, F.unix_micros(closed) - F.unix_micros(due)).cast("decimal(38,0)")
    total = F.count(F.lit(1))
    within = F.count_if(closed <= due)
    overdue = F.count_if(late)
    return total, within, overdue, F.sum(late_micros)


def _sla_table(tickets: DataFrame, keys) -> DataFrame:
    t = with_gold_dims(tickets).filter(F.col("closed_at").isNotNull())
    total, within, overdue, late_sum = sla_measures()
    agg = t.groupBy(F.col("closed_day").alias("day"), *keys).agg(
        total.alias("_total"), within.alias("_within"), overdue.alias("overdue_count"), late_sum.alias("_late")
    )
    return agg.select(
        "day",
        *[c for c in agg.columns if c not in ("day", "_total", "_within", "overdue_count", "_late")],
        ratio_half_even(F.col("_within") * 100, "_total", 2).alias("within_sla_pct"),
        F.col("overdue_count").cast("bigint").alias("overdue_count"),
        F.coalesce(
            ratio_half_even("_late", F.col("overdue_count").cast("decimal(38,0)") * F.lit(86_400_000_000), 2, wide=True), F.lit(0.0)
        ).alias("avg_overdue_days"),
    )


def kpi_sla_daily(tickets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return _sla_table(tickets, [*by, F.col("g_type").alias("pqrs_type")])


def kpi_sla_geo_daily(tickets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return _sla_table(tickets, [*by, *_geo_select(), F.col("g_type").alias("pqrs_type")])


def dense_series(counts: DataFrame, keys: list[str], by: Sequence[str] = ()) -> DataFrame:
    """Dense daily series per observed key with a 7-day mean and day and week changes.

    `counts` has `day`, the keys and `tickets_count`. Every key gets every date between the
    global first and last day (one shared calendar); missing days count 0. Measures are built from the contributions of observed days and the
    days no contribution reaches are emitted as zero rows, so the dense output is
    generated in parallel without shuffling or sorting it.
    """
    columns = [*by, "day", *keys]
    summed = counts.groupBy(*columns).agg(F.sum("tickets_count").alias("tickets_count"))
    if by:
        observed, keys = _with_calendars(summed, by), [*by, *keys, "_lo", "_hi"]
        lo, hi = F.col("_lo"), F.col("_hi")
    else:
        observed = summed
        lo, hi = (F.lit(day).cast("date") for day in day_bounds(summed))
    return _with_zero_days(_contributions(observed, keys, hi), keys, lo, hi, lo).select(*columns, *SERIES_MEASURES)


SERIES_MEASURES = ["tickets_count", "tickets_mavg_7d", "pct_vs_prev_day", "pct_vs_prev_week"]


def latest_dense_series(counts: DataFrame, keys: list[str], batch: str) -> DataFrame:
    """The dense series of every batch merged by day and keys, later batches replacing the rows of earlier ones.

    A batch has a row for each of its keys on each day of its calendar, most of them zero rows that a later batch
    replaces. So the batch that counts is found for ranges of days, and only its rows are generated: the
    work grows with the observed days and the merged table, not with batches times calendars.
    """
    columns = ["day", *keys]
    summed = counts.groupBy(batch, *columns).agg(F.sum("tickets_count").alias("tickets_count"))
    observed = _with_calendars(summed, [batch])
    calendars = observed.select(*keys, batch, "_lo", "_hi").distinct()
    number = lambda day: F.unix_date(day).cast("bigint")
    spans = calendars.select(*keys, batch, number("_lo").alias("_lo"), number("_hi").alias("_hi"))
    names = [f.name for f in spans.schema if f.name not in ("_lo", "_hi")]
    schema = StructType([*(spans.schema[n] for n in names), *(StructField(n, LongType()) for n in ("_lo", "_from", "_to"))])

    def last_cover(rows: pd.DataFrame) -> pd.DataFrame:
        """The ranges of days on which each batch of one key is the last to have rows."""
        rows = rows.sort_values(batch, ignore_index=True)
        edges = np.unique(np.concatenate([rows["_lo"], rows["_hi"] + 1]))
        last = np.full(len(edges), -1)
        for i, (a, b) in enumerate(zip(np.searchsorted(edges, rows["_lo"]), np.searchsorted(edges, rows["_hi"] + 1))):
            last[a:b] = i
        starts = np.flatnonzero(np.diff(last, prepend=-1))  # the last edge is the end of some calendar, so no range is open
        ends = np.append(edges[starts[1:]], edges[-1]) - 1
        covered = last[starts] >= 0
        found = rows.loc[last[starts[covered]], [*names, "_lo"]]
        return found.assign(_from=edges[starts[covered]], _to=ends[covered])[schema.names]

    ranges = spans.groupBy(*keys).applyInPandas(last_cover, schema).select(
        *names, *[F.date_from_unix_date(F.col(n).cast("int")).alias(n) for n in ("_lo", "_from", "_to")])
    sparse = _contributions(observed, [*names, "_hi"], F.col("_hi")).drop("_hi")
    counted = ranges.alias("r").join(
        sparse.alias("s"), [*(F.col(f"r.{n}") == F.col(f"s.{n}") for n in names), F.col("s.day").between(F.col("r._from"), F.col("r._to"))], "left"
    ).select(*[f"r.{n}" for n in [*names, "_lo", "_from", "_to"]], "s.day", *CONTRIBUTIONS)
    return _with_zero_days(counted, [*names, "_lo", "_from", "_to"], F.col("_from"), F.col("_to"), F.col("_lo")).select(*columns, *SERIES_MEASURES)


def _with_calendars(summed: DataFrame, by: Sequence[str]) -> DataFrame:
    """Adds the first and last day of each value of `by`."""
    calendars = summed.groupBy(*by).agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    return summed.join(F.broadcast(calendars), [*by])


CONTRIBUTIONS = ["c", "s7", "p1", "p7"]


def _contributions(observed: DataFrame, keys: list[str], hi: Column) -> DataFrame:
    """Per key, the days up to `hi` on which a measure can be non-zero, with what the measures are made of."""
    # Every measure is a sum of contributions of observed days: a count x on day o is the
    # count of o, enters the 7-day sums of o..o+6, is "one day back" for o+1 and "seven
    # days back" for o+7. Summing contributions per (key, day) gives every day a measure
    # can be non-zero on; all other calendar days are zero rows.
    x = F.col("tickets_count").cast("bigint")
    zero = F.lit(0).cast("bigint")

    def part(k, c, s7, p1, p7):
        return F.struct(F.date_add("day", k).alias("day"), c.alias("c"), s7.alias("s7"), p1.alias("p1"), p7.alias("p7"))

    pieces = [part(0, x, x, zero, zero), part(1, zero, x, x, zero)]
    pieces += [part(k, zero, x, zero, zero) for k in range(2, 7)]
    pieces += [part(7, zero, zero, zero, x)]
    return (
        observed.select(*keys, F.explode(F.array(*pieces)).alias("_p"))
        .select(*keys, "_p.*")
        .filter(F.col("day") <= hi)
        .groupBy(*keys, "day")
        .agg(*[F.sum(c).alias(c) for c in CONTRIBUTIONS])
    )


def _with_zero_days(sparse: DataFrame, keys: list[str], lo: Column, hi: Column, first_day: Column) -> DataFrame:
    """The series of `sparse` with a row for every day from `lo` to `hi`; `first_day` is where its 7-day means begin.

    A key without any day in that range has one row whose day is null.
    """
    parts = int(sparse.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    zero = F.lit(0).cast("bigint")
    # Gaps between a key's non-zero days become zero rows. The window runs over the
    # sparse rows only (at most eight per observed day); the zero rows are generated after
    # a round-robin spread, so the dense expansion is neither shuffled nor sorted.
    w = Window.partitionBy(*keys).orderBy("day")
    bounds = sparse.select(
        *keys, "day", *CONTRIBUTIONS,
        F.coalesce(F.date_add("day", 1), lo).alias("_after_lo"),
        F.coalesce(F.date_sub(F.lead("day").over(w), 1), hi).alias("_after_hi"),
        F.when(F.lag("day").over(w).isNull(), F.date_sub("day", 1)).alias("_before_hi"),
    )
    spread = bounds.repartition(parts)

    def zeros(gap_lo, gap_hi):
        return spread.filter(gap_hi >= gap_lo).select(
            *keys, F.explode(F.sequence(gap_lo, gap_hi)).alias("day"),
            *[zero.alias(c) for c in CONTRIBUTIONS],
        )

    dense = (
        spread.filter(F.col("day").isNotNull()).select(*keys, "day", *CONTRIBUTIONS)
        .unionByName(zeros(F.col("_after_lo"), F.col("_after_hi")))
        .unionByName(zeros(lo, F.col("_before_hi")))
    )
    return _series_ratios(dense.select(
        "day", *keys, F.col("c").alias("tickets_count"), F.col("s7").alias("_sum7"),
        F.least(F.lit(7), F.datediff("day", first_day) + 1).cast("bigint").alias("_n7"),
        F.col("p1").alias("_prev_day"), F.col("p7").alias("_prev_week"),
    ), keys)


def _series_ratios(windowed: DataFrame, keys: list[str]) -> DataFrame:
    x = F.col("tickets_count")

    def change(prev: str):
        p = F.col(prev)
        return F.when(p > 0, ratio_half_even((x - p) * 100, p, 2)).otherwise(F.lit(0.0))

    return windowed.select(
        "day", *keys, "tickets_count",
        ratio_half_even("_sum7", "_n7", 2).alias("tickets_mavg_7d"),
        change("_prev_day").alias("pct_vs_prev_day"),
        change("_prev_week").alias("pct_vs_prev_week"),
    )


def with_series_measures(dense: DataFrame, keys: list[str]) -> DataFrame:
    """7-day trailing mean and day and week changes of a dense `tickets_count` series."""
    w = Window.partitionBy(*keys).orderBy("day")
    x = F.col("tickets_count")
    frame = w.rowsBetween(-6, 0)
    windowed = dense.select(
        "day", *keys, "tickets_count",
        F.sum(x).over(frame).alias("_sum7"),
        F.count(x).over(frame).alias("_n7"),
        F.lag(x, 1, 0).over(w).alias("_prev_day"),
        F.lag(x, 7, 0).over(w).alias("_prev_week"),
    )
    return _series_ratios(windowed, keys)


#: The keys of the dense series.
SERIES_KEYS = {"kpi_volume_dept_daily": ["department_name", "pqrs_type", "channel"], "kpi_volume_national_daily": ["pqrs_type", "channel"]}


def kpi_volume_dept_daily(volume_geo: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return dense_series(volume_geo, SERIES_KEYS["kpi_volume_dept_daily"], by)


def kpi_volume_national_daily(volume_geo: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return dense_series(volume_geo, SERIES_KEYS["kpi_volume_national_daily"], by)


def volume_by_channel_type(tickets: DataFrame) -> DataFrame:
    """Tickets by stored channel and type, without days; a null channel reads 'unknown'."""
    return tickets.groupBy(
        F.coalesce("source_channel", F.lit("unknown")).alias("source_channel"), F.col("pqrs_type")
    ).agg(F.count(F.lit(1)).alias("ticket_count"))
