"""Operational analytics over silver and gold: arrivals, flow, aging, funnels, trends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.numeric import ratio_half_even
from civiclake.functions.text import clean_text, strip_unicode
from civiclake.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, add_business_days, utc_day
from civiclake.operators.gold import day_bounds
from civiclake.operators.lifecycle import legal_business_days
from civiclake.operators.silver import payload, pget, with_payload


def _clean_type():
    return clean_text("pqrs_type", "P")


def late_arrivals(bronze_positioned: DataFrame) -> DataFrame:
    """Per landing day: lines, lines two or more days late, the largest lateness, future-dated lines."""
    late = F.datediff("load_day", utc_day("ts"))
    return bronze_positioned.groupBy("load_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late >= 2).alias("late_lines"),
        F.max(late).cast("int").alias("max_lateness_days"),
        F.count_if(late < 0).alias("future_lines"),
    )


def reject_summary(rejects: DataFrame) -> DataFrame:
    return rejects.groupBy("load_day", "reason").agg(F.count(F.lit(1)).alias("rejects"))


def ticket_activity(events: DataFrame) -> DataFrame:
    """Per ticket: events of each type, total, and first and last event time."""
    et = F.col("event_type")
    return events.groupBy("ticket_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(et == "TICKET_CREATED").alias("creations"),
        F.count_if(et == "MESSAGE_ADDED").alias("messages"),
        F.count_if(et == "STATUS_CHANGED").alias("status_changes"),
        F.count_if(et == "ATTACHMENT_ADDED").alias("attachments"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    ).withColumn("has_creation", F.col("creations") > 0)


def attachment_stats(attachments: DataFrame) -> DataFrame:
    ft = F.coalesce(F.lower(strip_unicode("file_type")), F.lit("unknown"))
    return attachments.groupBy(ft.alias("file_type"), "source_channel").agg(
        F.count(F.lit(1)).alias("attachments"),
        F.sum("size_kb").cast("bigint").alias("total_kb"),
        F.count_distinct("ticket_id").alias("tickets"),
    )


def closed_from_events(tickets: DataFrame, status_events: DataFrame) -> DataFrame:
    """Closing time from the status history (latest CLOSED not followed by REOPENED) against the payload's."""
    order = F.struct("ts", "event_id")
    st = status_events.filter(F.col("status_to").isin("CLOSED", "REOPENED"))
    agg = st.groupBy("ticket_id").agg(
        F.max(F.when(F.col("status_to") == "CLOSED", order)).alias("_c"),
        F.max(F.when(F.col("status_to") == "REOPENED", order)).alias("_r"),
    )
    derived = agg.select(
        "ticket_id",
        F.when(F.col("_c").isNotNull() & (F.col("_r").isNull() | (F.col("_r") < F.col("_c"))), F.col("_c.ts")).alias(
            "closed_at_events"
        ),
    )
    j = tickets.select("ticket_id", F.col("closed_at").alias("closed_at_payload")).join(derived, "ticket_id", "left")
    return j.select(
        "ticket_id", "closed_at_payload", "closed_at_events",
        F.coalesce(F.col("closed_at_payload") == F.col("closed_at_events"),
                   F.col("closed_at_payload").isNull() & F.col("closed_at_events").isNull()).alias("agrees"),
    )


def backlog_aging(tickets: DataFrame, as_of: dt.datetime) -> DataFrame:
    at = F.lit(as_of).cast("timestamp")
    age = F.datediff(utc_day(at), utc_day("created_at"))
    bucket = F.when(age <= 3, "0-3").when(age <= 7, "4-7").when(age <= 15, "8-15").otherwise(">15")
    open_t = tickets.filter(F.col("closed_at").isNull() & (F.col("created_at") <= at))
    return open_t.groupBy("current_status", "priority", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("tickets"))


def daily_flow(tickets: DataFrame) -> DataFrame:
    """Arrivals and closures per day on a full calendar, with the running open count.

    Per-day counts are aggregated first (one row per date), so the running sum runs over
    a calendar-sized table.
    """
    arr = tickets.filter(F.col("created_at").isNotNull()).groupBy(utc_day("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("arrivals")
    )
    clo = tickets.filter(F.col("closed_at").isNotNull()).groupBy(utc_day("closed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("closures")
    )
    per_day = arr.join(clo, "day", "full_outer")
    lo, hi = day_bounds(per_day)
    if lo is None:
        return per_day.select("day", F.lit(0).cast("bigint").alias("arrivals"), F.lit(0).cast("bigint").alias("closures"),
                              F.lit(0).cast("bigint").alias("net"), F.lit(0).cast("bigint").alias("open_end")).limit(0)
    cal = per_day.sparkSession.range(1).select(F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("day"))
    d = cal.join(per_day, "day", "left").select(
        "day", F.coalesce("arrivals", F.lit(0)).cast("bigint").alias("arrivals"),
        F.coalesce("closures", F.lit(0)).cast("bigint").alias("closures"),
    ).withColumn("net", F.col("arrivals") - F.col("closures"))
    # One row per calendar date: a single ordered window over a calendar-sized table.
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return d.withColumn("open_end", F.sum("net").over(w).cast("bigint"))


STATUS_PATH = ["RADICATED", "CLASSIFIED", "ASSIGNED", "IN_PROGRESS", "RESPONDED", "CLOSED", "ARCHIVED"]


def status_funnel(status_events: DataFrame, tickets: DataFrame) -> DataFrame:
    ev = status_events.join(tickets.select("ticket_id"), "ticket_id", "left_semi").filter(F.col("status_to").isNotNull())
    per = ev.groupBy(F.col("status_to").alias("status")).agg(
        F.count_distinct("ticket_id").alias("tickets"), F.count(F.lit(1)).alias("events")
    )
    prev_pairs = [x for a, b in zip(STATUS_PATH[1:], STATUS_PATH[:-1]) for x in (F.lit(a), F.lit(b))]
    prev_of = F.try_element_at(F.create_map(*prev_pairs), F.col("status"))
    p = per.select("status", "tickets", "events", prev_of.alias("_prev"))
    prev_counts = per.select(F.col("status").alias("_prev"), F.col("tickets").alias("_prev_tickets"))
    j = p.join(prev_counts, "_prev", "left")
    return j.select(
        "status", "tickets", "events",
        F.when(F.col("_prev").isNotNull(), ratio_half_even(F.col("tickets") * 100, F.coalesce("_prev_tickets", F.lit(0)), 2)).alias(
            "conversion_pct"
        ),
    )


def reopen_rates(tickets: DataFrame, status_events: DataFrame) -> DataFrame:
    reopened = status_events.filter(F.col("status_to") == "REOPENED").select("ticket_id").distinct()
    t = tickets.select("ticket_id", _clean_type().alias("pqrs_type"), clean_text("department_name").alias("department_name"))
    j = t.join(reopened.withColumn("_r", F.lit(1)), "ticket_id", "left")
    agg = j.groupBy("pqrs_type", "department_name").agg(
        F.count(F.lit(1)).alias("tickets"), F.count("_r").alias("reopened")
    )
    return agg.withColumn("reopen_pct", ratio_half_even(F.col("reopened") * 100, "tickets", 2))


def response_times(tickets: DataFrame, messages: DataFrame) -> DataFrame:
    t = tickets.select("ticket_id", "created_at", "closed_at", _clean_type().alias("pqrs_type"))
    agent = messages.filter(F.col("role") == "AGENT").select("ticket_id", F.col("ts").alias("_mts"))
    # Messages are reduced to the first of each hour before they meet the tickets, so a busy ticket's never gather in one
    # task; single messages matter only in the hour in which their ticket was created.
    agent = agent.withColumn("_hour", F.date_trunc("hour", "_mts"))
    hourly = agent.groupBy("ticket_id", "_hour").agg(F.min("_mts").alias("_mts"))
    created = t.select("ticket_id", "created_at", F.date_trunc("hour", "created_at").alias("_created_hour"))
    later = created.join(hourly, "ticket_id").filter(F.col("_hour") > F.col("_created_hour"))
    same = created.withColumnRenamed("_created_hour", "_hour").join(agent, ["ticket_id", "_hour"]).filter(
        F.col("_mts") >= F.col("created_at"))
    first = later.select("ticket_id", "_mts").unionByName(same.select("ticket_id", "_mts")).groupBy("ticket_id").agg(
        F.min("_mts").alias("_first")
    )
    j = t.join(first, "ticket_id", "left")
    resp = (F.unix_micros("_first") - F.unix_micros("created_at")) / F.lit(MICROS_PER_HOUR)
    res = F.when(F.col("closed_at") >= F.col("created_at"),
                 (F.unix_micros("closed_at") - F.unix_micros("created_at")) / F.lit(MICROS_PER_HOUR))
    return j.groupBy("pqrs_type").agg(
        F.count(F.lit(1)).alias("tickets"), F.avg(resp).alias("first_response_hours"), F.avg(res).alias("resolution_hours")
    )


def resolution_time_quantiles(tickets: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of filing-to-closing days per type (rank error under 1%)."""
    t = tickets.filter(
        F.col("closed_at").isNotNull() & F.col("radicated_at").isNotNull() & (F.col("closed_at") >= F.col("radicated_at"))
    ).select(_clean_type().alias("pqrs_type"),
             ((F.unix_micros("closed_at") - F.unix_micros("radicated_at")) / F.lit(MICROS_PER_DAY)).alias("d"))
    return t.groupBy("pqrs_type").agg(
        F.count(F.lit(1)).alias("closed"),
        F.percentile_approx("d", 0.5, accuracy).alias("p50_days"),
        F.percentile_approx("d", 0.9, accuracy).alias("p90_days"),
    )


def volume_band(national: DataFrame, accuracy: int = 10000) -> DataFrame:
    daily = national.groupBy("day", "pqrs_type").agg(F.sum("tickets_count").alias("n"))
    return daily.groupBy("pqrs_type").agg(
        F.count(F.lit(1)).alias("days"),
        F.percentile_approx("n", 0.25, accuracy).cast("double").alias("p25"),
        F.percentile_approx("n", 0.5, accuracy).cast("double").alias("p50"),
        F.percentile_approx("n", 0.75, accuracy).cast("double").alias("p75"),
    )


def volume_spikes(national: DataFrame) -> DataFrame:
    """Days whose national intake is over 3 standard deviations above the previous 28 days."""
    per_type = national.groupBy("day", "pqrs_type").agg(F.sum("tickets_count").alias("n"))
    # 28 previous calendar days present, by date distance (rows are one per date per type).
    wt = Window.partitionBy("pqrs_type").orderBy(F.unix_date("day")).rangeBetween(-28, -1)
    typed = per_type.withColumn("_growth", F.col("n") - F.avg("n").over(wt))
    top = typed.groupBy("day").agg(
        F.min_by("pqrs_type", F.struct((-F.coalesce("_growth", F.lit(float("-inf")))).alias("g"), F.col("pqrs_type"))).alias(
            "_top"
        )
    )
    daily = per_type.groupBy("day").agg(F.sum("n").cast("bigint").alias("tickets"))
    # The national series has one row per date, so this window runs over a calendar-sized table.
    w = Window.orderBy(F.unix_date("day")).rangeBetween(-28, -1)
    s = daily.select(
        "day", "tickets", F.avg("tickets").over(w).alias("_m"), F.stddev_samp("tickets").over(w).alias("_s"),
        F.count("tickets").over(w).alias("_k"),
    )
    mean = F.when(F.col("_k") >= 2, F.col("_m"))
    std = F.when(F.col("_k") >= 2, F.col("_s"))
    z = F.when(std.isNotNull() & (std != 0), (F.col("tickets") - mean) / std)
    out = s.select("day", "tickets", mean.alias("mean_28d"), std.alias("std_28d"), z.alias("z"))
    out = out.withColumn("is_spike", F.coalesce(F.col("z") > 3, F.lit(False)))
    return out.join(top, "day", "left").select(
        "day", "tickets", "mean_28d", "std_28d", "z", "is_spike", F.when(F.col("is_spike"), F.col("_top")).alias("top_type")
    )


def cumulative_volume(national: DataFrame) -> DataFrame:
    keys = ["pqrs_type", "channel"]
    mtd = Window.partitionBy(*keys, F.trunc("day", "month")).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    ytd = Window.partitionBy(*keys, F.trunc("day", "year")).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    m = F.col("tickets_mavg_7d")
    pct = F.when(m != 0, ratio_half_even(
        (F.col("tickets_count") * 100 - F.round(m * 100).cast("bigint")) * 100, F.round(m * 100).cast("bigint"), 2
    )).otherwise(F.lit(0.0))
    return national.select(
        "day", *keys, "tickets_count",
        F.sum("tickets_count").over(mtd).cast("bigint").alias("mtd"),
        F.sum("tickets_count").over(ytd).cast("bigint").alias("ytd"),
        pct.alias("pct_vs_mavg_7d"),
    )


def ticket_topics(creations: DataFrame) -> DataFrame:
    """(ticket_id, topic): the topic given upstream, 'unknown' without one."""
    topic = F.coalesce(pget(payload(), "topic_preclassified"), F.lit("unknown"))
    return creations.transform(with_payload).select("ticket_id", topic.alias("topic"))


def topic_trends(creations: DataFrame, tickets: DataFrame, k: int = 5) -> DataFrame:
    """Top topics per department and Monday week, with change against the previous week."""
    t = tickets.filter(F.col("created_at").isNotNull()).select(
        "ticket_id", clean_text("department_name").alias("department_name"),
        F.date_trunc("week", utc_day("created_at").cast("timestamp")).cast("date").alias("week_start"),
    ).join(ticket_topics(creations), "ticket_id")
    counts = t.groupBy("department_name", "week_start", "topic").agg(F.count(F.lit(1)).alias("tickets"))
    prev = counts.select("department_name", F.date_add("week_start", 7).alias("week_start"), "topic",
                         F.col("tickets").alias("_p"))
    j = counts.join(prev, ["department_name", "week_start", "topic"], "left")
    w = Window.partitionBy("department_name", "week_start").orderBy(F.col("tickets").desc(), F.col("topic").asc())
    ranked = j.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select(
        "department_name", "week_start", "rank", "topic", F.col("tickets").cast("bigint"),
        F.when(F.col("_p") > 0, ratio_half_even((F.col("tickets") - F.col("_p")) * 100, "_p", 2)).alias("pct_vs_prev_week"),
    )


def topic_sla_correlation(creations: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per topic, closed tickets that missed their deadline, and how far the topic and lateness go together.

    The Pearson correlation of two yes-or-no values follows from four counts, so tickets are grouped once.
    """
    closed = tickets.filter(F.col("closed_at").isNotNull() & F.col("sla_due_at").isNotNull()).select(
        "ticket_id", (F.col("closed_at") > F.col("sla_due_at")).alias("_late"))
    per_topic = closed.join(ticket_topics(creations), "ticket_id").groupBy("topic").agg(
        F.count(F.lit(1)).alias("closed"), F.count_if("_late").alias("late"))
    totals = per_topic.agg(F.sum("closed").cast("double").alias("_n"), F.sum("late").cast("double").alias("_l"))
    n, all_late, k, late = (F.col(c) for c in ("_n", "_l", "closed", "late"))
    spread = F.sqrt(k * (n - k)) * F.sqrt(all_late * (n - all_late))
    return per_topic.join(F.broadcast(totals), how="cross").select(
        "topic", "closed", "late", ratio_half_even(late * 100, k, 2).alias("late_pct"),
        F.try_divide(n * late - k * all_late, spread).alias("correlation"))


def territory_risk(tickets: DataFrame, geography: DataFrame, as_of) -> DataFrame:
    """Per city, tickets open now and a week ago, and those past their deadline or within two days of it.

    `geography` has the department and city name of each ticket_id.
    """
    now = F.lit(as_of).cast("timestamp")
    week_ago, soon = now - F.expr("interval 168 hours"), now + F.expr("interval 48 hours")

    def open_at(t: Column) -> Column:
        return (F.col("created_at") <= t) & (F.col("closed_at").isNull() | (F.col("closed_at") > t))

    due = F.col("sla_due_at")
    names = geography.select("ticket_id", "department_name", "city_name")
    t = tickets.select("ticket_id", due, open_at(now).alias("_now"), open_at(week_ago).alias("_before")).filter("_now or _before")
    counts = t.join(names, "ticket_id").groupBy("department_name", "city_name").agg(
        F.count_if("_now").alias("open_now"), F.count_if("_before").alias("open_week_ago"),
        F.count_if(F.col("_now") & (due < now)).alias("overdue"),
        F.count_if(F.col("_now") & (due >= now) & (due < soon)).alias("at_risk"))
    return counts.select(
        "department_name", "city_name", "open_now", "open_week_ago", (F.col("open_now") - F.col("open_week_ago")).alias("change"),
        "overdue", "at_risk", ratio_half_even((F.col("overdue") + F.col("at_risk")) * 100, "open_now", 2).alias("risk_pct"))


def sla_due_dates(tickets: DataFrame) -> DataFrame:
    t = tickets.filter(F.col("radicated_at").isNotNull())
    n = legal_business_days(F.col("pqrs_type"))
    due = add_business_days(F.col("radicated_at"), n)
    return t.select(
        "ticket_id", n.cast("int").alias("business_days"), due.alias("due_at"), "sla_due_at",
        F.when(F.col("sla_due_at").isNotNull(), due == F.col("sla_due_at")).alias("matches"),
    )


def slo_compliance(tickets: DataFrame, margin: int = 2) -> DataFrame:
    """Per closing day and type: legal compliance beside a stricter internal target."""
    t = tickets.filter(F.col("closed_at").isNotNull()).withColumn("_type", _clean_type())
    slo_due = add_business_days(F.col("radicated_at"), legal_business_days(F.col("_type")) - F.lit(margin))
    agg = t.groupBy(utc_day("closed_at").alias("day"), F.col("_type").alias("pqrs_type")).agg(
        F.count(F.lit(1)).alias("closed"),
        F.count_if(F.col("closed_at") <= F.col("sla_due_at")).alias("_within"),
        F.count_if(F.col("closed_at") <= slo_due).alias("_slo"),
    )
    return agg.select(
        "day", "pqrs_type", "closed",
        ratio_half_even(F.col("_within") * 100, "closed", 2).alias("within_sla_pct"),
        ratio_half_even(F.col("_slo") * 100, "closed", 2).alias("within_slo_pct"),
    )


def backlog_end_of_period(tickets: DataFrame, period: str = "month") -> DataFrame:
    """Open tickets per department and type at the end of each week or month, zeros included.

    Deltas per (key, day) are summed, expanded over period ends, and a running sum per
    key gives the open count; keys seen anywhere get every period end.
    """
    if period not in ("month", "week"):
        raise ValueError("period must be 'month' or 'week'")
    t = tickets.filter(F.col("created_at").isNotNull()).select(
        clean_text("department_name").alias("department_name"), _clean_type().alias("pqrs_type"),
        utc_day("created_at").alias("c"), utc_day("closed_at").alias("x"),
    )
    lo, hi = day_bounds(t, "c")
    if lo is None:
        return t.select(F.col("c").alias("period_end"), "department_name", "pqrs_type", F.lit(0).cast("bigint").alias("backlog")).limit(0)

    def period_end(d):
        return F.last_day(d) if period == "month" else F.date_add(F.date_trunc("week", d.cast("timestamp")).cast("date"), 6)

    keys = ["department_name", "pqrs_type"]
    live = t.filter(F.col("x").isNull() | (F.col("x") > F.col("c")))
    plus = live.select(*keys, period_end(F.col("c")).alias("pe"), F.lit(1).alias("d"))
    # A ticket closed on day x stops counting at every period end >= x.
    minus = live.filter(F.col("x").isNotNull()).select(*keys, period_end(F.col("x")).alias("pe"), F.lit(-1).alias("d"))
    deltas = plus.unionByName(minus).groupBy(*keys, "pe").agg(F.sum("d").alias("d"))
    if period == "month":
        months = F.sequence(F.trunc(F.lit(lo), "month"), F.trunc(F.lit(hi), "month"), F.expr("INTERVAL 1 MONTH"))
        ends = F.transform(months, lambda d: F.last_day(d))
    else:
        ends = F.sequence(period_end(F.lit(lo)), period_end(F.lit(hi)), F.expr("INTERVAL 7 DAYS"))
    per_key = t.select(*keys).distinct().select(*keys, F.explode(ends).alias("period_end"))
    j = per_key.join(deltas.withColumnRenamed("pe", "period_end"), [*keys, "period_end"], "left")
    w = Window.partitionBy(*keys).orderBy("period_end").rowsBetween(Window.unboundedPreceding, 0)
    return j.select("period_end", *keys, F.sum(F.coalesce("d", F.lit(0))).over(w).cast("bigint").alias("backlog"))


def sla_weighted_geo(tickets: DataFrame, date_from=None, date_to=None) -> DataFrame:
    t = tickets.filter(F.col("closed_at").isNotNull()).withColumn("_d", utc_day("closed_at"))
    if date_from is not None:
        t = t.filter(F.col("_d") >= F.lit(date_from))
    if date_to is not None:
        t = t.filter(F.col("_d") <= F.lit(date_to))
    agg = t.groupBy(clean_text("department_name").alias("department_name"), _clean_type().alias("pqrs_type")).agg(
        F.count(F.lit(1)).alias("closed"),
        F.count_if(F.col("closed_at") <= F.col("sla_due_at")).alias("within"),
        F.count_if(F.col("closed_at") > F.col("sla_due_at")).alias("overdue"),
    )
    return agg.withColumn("within_sla_pct", ratio_half_even(F.col("within") * 100, "closed", 2))
