"""Raw event lines to bronze events.

A raw line is one JSON object `{event_id, ticket_id, event_type, ts, data}`. Lines are
parsed once into a VARIANT (which rejects broken JSON and repeated keys), checked
against the envelope rules, and split into bronze rows and rejects that keep the
original line and the first rule it breaks. Validation is a projection, so it runs
inside whole-stage code generation with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.time import parse_iso_instant
from civiclake.schemas import EVENT_COLUMNS, EVENT_TYPES, POSITION_COLUMNS

# Reasons, in the order they are checked; a reject carries the first that fails.
REJECT_REASONS = [
    "invalid_json", "missing_event_id", "missing_ticket_id", "bad_ts", "unknown_event_type", "bad_data",
]


def _kind(v: Column) -> Column:
    """Top-level type of a variant value: OBJECT, ARRAY, STRING, BIGINT, VOID, ... (null if absent)."""
    return F.substring_index(F.schema_of_variant(v), "<", 1)


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def is_blank_line(line: Column) -> Column:
    """Null or white space alone. Most lines start with a brace, which settles it without a pattern."""
    return line.isNull() | (~line.startswith("{") & line.rlike(r"(?U)^\s*$"))


def with_object(lines: DataFrame, name: str) -> DataFrame:
    """Adds a line's JSON object as a VARIANT; null if it is no object or if anything follows the object.

    The parser stops after the first value, so the line is parsed as the first of two elements of an array,
    in a column of its own, or else each use of it would parse the line again.
    """
    pair = F.col("_pair")
    alone = (F.try_variant_get(pair, "$[1]", "string") == "0") & F.variant_get(pair, "$[2]", "variant").isNull()
    line = F.col("line")  # patterns only where white space surrounds the braces
    braced = (line.startswith("{") | line.rlike(r"^\s*\{")) & (line.endswith("}") | line.rlike(r"\}\s*$"))
    parsed = lines.withColumn("_pair", F.when(braced, F.try_parse_json(F.concat(F.lit("["), "line", F.lit(",0]")))))
    return parsed.withColumn(name, F.when(alone, F.variant_get(pair, "$[0]", "variant"))).drop("_pair")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse and check non-blank raw lines.

    Keeps the landing position columns when present and adds the envelope fields, the
    payload as compact JSON text, the parsed `ts`, and `reject_reason` (null when valid).
    Each field is extracted once in its own projection step, so the rule chain only
    compares ready values.
    """
    keep = [c for c in ["file_name", "line_no", "load_day"] if c in lines.columns]
    v = F.col("_v")
    parsed = with_object(lines.filter(~is_blank_line(F.col("line"))).select(*keep, "line"), "_v")
    fields = parsed.select(
        *keep, "line",
        v.isNotNull().alias("_is_object"),
        *[x for name in ("event_id", "ticket_id", "ts", "event_type")
          for x in (_kind(_field(v, name)).alias(f"_{name}_k"),
                    F.try_variant_get(v, f"$.{name}", "string").alias(f"_{name}"))],
        _field(v, "data").alias("_data"),
    ).select(
        "*",
        F.to_json(F.col("_data")).alias("_data_json"),
        parse_iso_instant(F.col("_ts")).alias("_ts_parsed"),
    )

    def nonempty_string(name: str) -> Column:
        return (F.col(f"_{name}_k") == "STRING") & (F.length(F.col(f"_{name}")) > 0)

    reason = (
        F.when(~F.col("_is_object"), "invalid_json")
        .when(~nonempty_string("event_id"), "missing_event_id")
        .when(~nonempty_string("ticket_id"), "missing_ticket_id")
        .when((F.col("_ts_k") != "STRING") | F.col("_ts_parsed").isNull(), "bad_ts")
        .when((F.col("_event_type_k") != "STRING") | ~F.col("_event_type").isin(EVENT_TYPES), "unknown_event_type")
        .when(F.col("_data").isNotNull() & ~F.col("_data_json").startswith("{"), "bad_data")
    )
    checked = fields.select("*", reason.alias("reject_reason"))
    valid = F.col("reject_reason").isNull()
    channel = F.try_variant_get(F.col("_data"), "$.source_channel", "string")
    return checked.select(
        *keep,
        # Valid lines live on as bronze columns; only rejects keep the original text.
        F.when(~valid, F.col("line")).alias("line"),
        "reject_reason",
        F.when(valid, F.col("_event_id")).alias("event_id"),
        F.when(valid, F.col("_ticket_id")).alias("ticket_id"),
        F.when(valid, F.col("_event_type")).alias("event_type"),
        F.when(valid, F.col("_ts_parsed")).alias("ts"),
        F.when(valid, F.coalesce(F.nullif(channel, F.lit("")), F.lit("unknown"))).alias("source_channel"),
        F.when(valid, F.coalesce(F.col("_data_json"), F.lit("{}"))).alias("data"),
    )


def valid_events(parsed: DataFrame) -> DataFrame:
    """Rows of `parse_lines` that pass every rule, with their landing position when known."""
    pos = [c for c in POSITION_COLUMNS if c in parsed.columns]
    return parsed.filter(F.col("reject_reason").isNull()).select(*EVENT_COLUMNS, *pos)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rows of `parse_lines` that break a rule: the original line and the first reason."""
    pos = [c for c in POSITION_COLUMNS if c in parsed.columns]
    return parsed.filter(F.col("reject_reason").isNotNull()).select(*pos, "line", F.col("reject_reason").alias("reason"))


def stamp_batch(events: DataFrame, run_id: str, ingested_at=None) -> DataFrame:
    """Add the batch's run id and one ingestion time for the whole batch."""
    at = F.lit(ingested_at).cast("timestamp") if ingested_at is not None else F.current_timestamp()
    return events.withColumn("run_id", F.lit(run_id)).withColumn("ingested_at", at)


def dedup_events(events: DataFrame, store: Store | None = None) -> DataFrame:
    """One row per event_id: the earliest `ts`, ties broken by earliest landing position.

    The result does not depend on input order. `store` is that of `first_row`.
    """
    pos = [c for c in POSITION_COLUMNS if c in events.columns]
    return first_row(events, ["event_id"], ["ts", *pos, "data"], store)


#: Stores a named part of a result and reads it back.
Store = Callable[[str, DataFrame], DataFrame]
#: So many hashes of repeated keys are sent to every task; with more, all rows are sorted.
FEW_REPEATS = 4_000_000


def first_row(rows: DataFrame, keys: list[str], order: list[str | Column], store: Store | None = None) -> DataFrame:
    """The first row of each key in the given order, keys leading.

    Hashes of the keys tell which may repeat, and only the rows of these are exchanged and sorted. All others
    stay where they are, with their payloads. With `store`, the parts that took an exchange are stored, so that
    reading the result again repeats no exchange and no other row is stored a second time; `rows` should be a
    stored table then.
    """
    store = store or (lambda part, df: df)
    columns = [*keys, *[c for c in rows.columns if c not in keys]]
    number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    first = lambda some: some.withColumn("_row", number).filter(F.col("_row") == 1).select(*columns)
    hashed = rows.withColumn("_key", F.xxhash64(*keys))
    repeated = store("repeated", hashed.groupBy("_key").agg(F.count("*").alias("_n")).filter(F.col("_n") > 1).select("_key"))
    if repeated.count() > FEW_REPEATS:
        return store("first", first(rows))
    once = hashed.join(F.broadcast(repeated), "_key", "left_anti").select(*columns)
    return once.unionByName(store("first", first(hashed.join(F.broadcast(repeated), "_key", "left_semi"))))


def by_hash(rows: DataFrame, hashes: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose hash in `_key` is among some others (`left_anti`: is not). A few hashes are sent to every task, so that no row moves."""
    return rows.join(F.broadcast(hashes) if hashes.count() <= FEW_REPEATS else hashes, "_key", how)
