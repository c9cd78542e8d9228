"""The inbound email feed: bronze flattening, rule classification and daily KPIs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.numeric import ratio_half_even
from civiclake.functions.text import strip_unicode
from civiclake.functions.time import add_business_days, hours_between, parse_iso_instant, utc_day
from civiclake.operators.classify import RULES_VERSION, priority_score, with_classification
from civiclake.operators.lifecycle import legal_business_days
from civiclake.operators.places import find_places

EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"


def bronze_email(raw: DataFrame, run_id: str) -> DataFrame:
    """One row per raw email (repeats kept): normalised sender, UTC times, counts, body length."""
    e = F.col("email")
    received = parse_iso_instant(e["received_timestamp"], require_zone=False)
    n_att = F.coalesce(F.size(e["attachments"]), F.lit(0))
    n_att = F.when(e["attachments"].isNull(), F.lit(0)).otherwise(n_att)
    return raw.select(
        "event_id", "tenant_id",
        parse_iso_instant("ingestion_timestamp", require_zone=False).alias("ingestion_timestamp"),
        e["message_id"].alias("message_id"),
        F.lower(strip_unicode(e["from"])).alias("sender_email"),
        F.when(e["to"].isNull(), F.lit(0)).otherwise(F.size(e["to"])).cast("int").alias("recipient_count"),
        e["subject"].alias("subject"),
        e["body"].alias("body"),
        F.coalesce(F.length(e["body"]), F.lit(0)).cast("int").alias("body_length"),
        (n_att > 0).alias("has_attachments"),
        n_att.cast("int").alias("attachment_count"),
        received.alias("received_timestamp"),
        utc_day(received).alias("day"),
        F.lit(run_id).alias("run_id"),
    )


def email_text() -> Column:
    return F.concat_ws(" ", F.coalesce("subject", F.lit("")), F.coalesce("body", F.lit("")))


def email_places(emails: DataFrame, dim_geo: DataFrame) -> DataFrame:
    """(event_id, places, dane_city_codes): the municipalities that each distinct email names in its subject or body."""
    distinct = emails.dropDuplicates(["event_id"])
    return find_places(distinct.select("event_id", email_text().alias("text")), dim_geo)


def silver_email(bronze: DataFrame, places: DataFrame, run_id: str, inference_timestamp) -> DataFrame:
    """One classified row per distinct event_id (re-deliveries are identical copies), with the places of `email_places`."""
    distinct = bronze.dropDuplicates(["event_id"]).join(places, "event_id", "left")
    cls = with_classification(distinct.withColumn("_text", email_text()), "_text")
    entities = F.to_json(F.struct(
        F.col("matched_keywords").alias("keywords"),
        F.array_distinct(F.regexp_extract_all(F.coalesce("body", F.lit("")), F.lit(EMAIL_PATTERN), 0)).alias("emails"),
        "places", "dane_city_codes",
    ))
    return cls.select(
        "event_id", "tenant_id", "message_id", "sender_email", "subject", "body",
        F.col("predicted_type").alias("pqrs_type"),
        priority_score(F.col("predicted_priority")).alias("priority_score"),
        entities.alias("entities_json"),
        F.lit(None).cast("double").alias("sentiment_score"),
        F.lit(RULES_VERSION).alias("model_version"),
        F.lit(inference_timestamp).cast("timestamp").alias("inference_timestamp"),
        "day", F.lit(run_id).alias("run_id"),
    )


def email_daily_kpis(silver: DataFrame) -> DataFrame:
    t = F.col("pqrs_type")
    return silver.groupBy("day", "tenant_id").agg(
        F.count(F.lit(1)).alias("total_emails"),
        F.count_if(t == "P").alias("petitions"),
        F.count_if(t == "Q").alias("complaints"),
        F.count_if(t == "R").alias("claims"),
        F.count_if(t == "S").alias("suggestions"),
        F.avg("priority_score").alias("avg_priority"),
        (F.count_if(F.col("priority_score") == 1.0) / F.count(F.lit(1))).alias("high_priority_ratio"),
        F.lit(None).cast("double").alias("sla_breach_ratio"),
    )


def email_priority_distribution(silver: DataFrame) -> DataFrame:
    """Emails per day, tenant and priority score, and their share of that day and tenant (a null tenant is one of its own)."""
    per = silver.groupBy("day", "tenant_id", "priority_score").agg(F.count(F.lit(1)).alias("emails"))
    everything = F.sum("emails").over(Window.partitionBy("day", "tenant_id"))
    return per.withColumn("share", F.col("emails") / everything)


def email_sla_metrics(silver: DataFrame, bronze: DataFrame, replies: DataFrame, as_of) -> DataFrame:
    """Deadline metrics of email-borne requests per receipt day and tenant.

    A request is due after the legal business days of its classified type and answered by the first final
    reply that was sent at or after its receipt; later corrections do not move that time. Without one it is
    open, and late once its due time is before `as_of`. `within_sla_pct` is the share answered in time of all
    that are answered or late.
    """
    received = F.col("received_timestamp")
    times = bronze.filter(received.isNotNull()).groupBy("event_id").agg(F.min(received).alias("received_timestamp"))
    requests = silver.select("event_id", "message_id", "day", "tenant_id", "pqrs_type").join(times, "event_id", "left")
    sent = parse_iso_instant("sent_timestamp", require_zone=False)
    sent_replies = replies.select(F.col("in_reply_to").alias("message_id"), F.lower(strip_unicode("reply_type")).alias("_kind"), sent.alias("_sent"))
    # Only the first reply of each kind counts, so repeated exports change nothing.
    answers = requests.select("event_id", "message_id", received).join(sent_replies, "message_id").filter(F.col("_sent") >= received).groupBy(
        "event_id").agg(F.min(F.when(F.col("_kind") == "acknowledgement", F.col("_sent"))).alias("_acknowledged"),
                        F.min(F.when(F.col("_kind") == "final", F.col("_sent"))).alias("_answered"))
    due = add_business_days(received, legal_business_days(F.col("pqrs_type")))
    answered, now = F.col("_answered"), F.lit(as_of).cast("timestamp")
    agg = requests.join(answers, "event_id", "left").withColumn("_due", due).groupBy("day", "tenant_id").agg(
        F.count(F.lit(1)).alias("emails"),
        F.count("_acknowledged").alias("acknowledged"),
        F.count(answered).alias("answered"),
        F.count_if(answered <= F.col("_due")).alias("answered_in_time"),
        F.count_if(answered > F.col("_due")).alias("answered_late"),
        F.count_if(answered.isNull() & (F.col("_due") < now)).alias("open_late"),
        F.avg(hours_between(answered, received)).alias("avg_answer_hours"),
    )
    decided = F.col("answered") + F.col("open_late")
    return agg.withColumn("within_sla_pct", ratio_half_even(F.col("answered_in_time") * 100, decided, 2))


def email_checks(bronze: DataFrame, silver: DataFrame, daily: DataFrame) -> DataFrame:
    """(layer, check_name, status, record_count): offending rows of each quality check, zeros included."""
    def repeats(*key: str) -> Column:
        return F.count(F.lit(1)) - F.count_distinct(F.struct(*key))

    score = F.col("priority_score")
    types = sum((F.col(c) for c in ("complaints", "claims", "suggestions")), F.col("petitions"))
    checks = {
        "bronze": (bronze, {
            "event_id_unique": repeats("event_id"),
            "message_id_not_null": F.count_if(F.col("message_id").isNull()),
            "body_not_empty": F.count_if(F.col("body_length") == 0),
            "timestamps_valid": F.count_if(F.col("received_timestamp").isNull() | F.col("ingestion_timestamp").isNull()),
        }),
        "silver": (silver, {
            "pqrs_type_not_null": F.count_if(F.col("pqrs_type").isNull()),
            "model_version_not_null": F.count_if(F.col("model_version").isNull()),
            "priority_score_range": F.count_if(score.isNull() | ~score.between(0, 1)),
            "entities_json_valid": F.count_if(F.try_parse_json("entities_json").isNull()),
            "sentiment_present": F.count_if(F.col("sentiment_score").isNull()),
        }),
        "gold": (daily, {
            "total_not_negative": F.count_if(F.col("total_emails") < 0),
            "category_sum": F.count_if(types > F.col("total_emails")),
            "day_tenant_unique": repeats("day", "tenant_id"),
        }),
    }
    parts = []
    for layer, (table, counts) in checks.items():
        rows = F.explode(F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(name).alias("record_count")) for name in counts]))
        parts.append(table.agg(*[c.alias(name) for name, c in counts.items()]).select(rows.alias("_c")).select(F.lit(layer).alias("layer"), "_c.*"))
    bad = F.when(F.col("check_name") == "sentiment_present", "WARNING").otherwise("CRITICAL")
    status = F.when(F.col("record_count") == 0, "PASS").otherwise(bad)
    return reduce(DataFrame.unionByName, parts).select("layer", "check_name", status.alias("status"), "record_count")
