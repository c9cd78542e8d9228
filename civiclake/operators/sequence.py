"""Neighbouring rows within a key, safe for keys that hold a large share of all rows.

`Window.partitionBy(key)` sends every row of a key to one task; a ticket fed by an
automated loop can hold a tenth of all events. Here rows are range-partitioned on
(key, order...) so a hot key is split across tasks, neighbours are found inside each
range partition, and the one row per partition that needs a neighbour from the
adjacent partition is resolved through a table with one row per partition
(bounded by the partition count, so it is broadcast). The range-partitioned rows are
written once with their partition number, which keeps both passes consistent.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclake import storage


def with_neighbour(df: DataFrame, key: str, order: list[str], cols: list[str], direction: str = "previous",
                   prefix: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add `<prefix><col>` holding `col` of the previous (or next) row of the same `key` in `order`.

    `order` must make rows of one key unique (for example ts, event_id). Rows without a
    neighbour get nulls.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    prefix = prefix if prefix is not None else ("prev_" if direction == "previous" else "next_")
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [key, *order]
    # Range bounds come from a sample, and an input without a fixed row order can be cut
    # differently each time it is evaluated; the partition number is therefore written
    # with the rows once, so the neighbour and boundary passes see the same cut.
    ranged = storage.materialize(
        df.repartitionByRange(n, *sort_cols).withColumn("_part", F.spark_partition_id()),
        storage.scratch_folder(spark, "neighbours", uuid.uuid4().hex),
    )

    w = Window.partitionBy("_part", key).orderBy(*order)
    shift = F.lag if direction == "previous" else F.lead
    edge_rank = F.row_number().over(w) if direction == "previous" else F.row_number().over(
        Window.partitionBy("_part", key).orderBy(*[F.col(c).desc() for c in order])
    )
    local = ranged.select(
        *df.columns, "_part",
        *[shift(c).over(w).alias(f"_n_{c}") for c in cols],
        (edge_rank == 1).alias("_edge"),
    )

    # The row each partition offers its neighbour partition: its last row (for the next
    # partition's "previous") or its first row (for the preceding partition's "next").
    carried = F.struct(*[F.col(c) for c in [key, *cols]])
    ordering = F.struct(*[F.col(c) for c in sort_cols])
    pick = F.max_by if direction == "previous" else F.min_by
    offers = ranged.groupBy("_part").agg(pick(carried, ordering).alias("_offer"))
    link = F.lag if direction == "previous" else F.lead
    # One row per non-empty partition; a single small window links adjacent partitions.
    bridge = offers.select(
        F.col("_part"), link("_offer").over(Window.orderBy("_part")).alias("_b")
    ).filter(F.col("_b").isNotNull())

    joined = local.join(F.broadcast(bridge), "_part", "left")
    use_bridge = F.col("_edge") & (F.col("_b").getField(key) == F.col(key))
    return joined.select(
        *df.columns,
        *[F.when(use_bridge, F.col("_b").getField(c)).otherwise(F.col(f"_n_{c}")).alias(f"{prefix}{c}") for c in cols],
    )
