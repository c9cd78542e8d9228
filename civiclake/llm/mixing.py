"""Mixing sources of documents to target weights.

Every document gets a hash-random key. Within each source, prefix sums of word counts in key order
say where the source's budget ends: first over ranges of keys, then over the keys of the one range
that holds the cut. Documents before the cut are taken whole, the one at the cut in part, and a budget
above the source's size starts with whole epochs of it. What a document gives follows from its key and
its source's cut alone, so texts are never shuffled and reruns agree.

Weights go by the order of the sources' names (code points, null last). A null text has no words.
Repeated rows share one key; where the cut falls on them they share what is left of the budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclake.llm.tables import written
from civiclake.llm.words import WORD, word_count

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
#: Bits of the key that name its range: a source's documents fall into 4,096 ranges of about equal size.
RANGE_BITS = 12


def with_keys(docs: DataFrame) -> DataFrame:
    """Adds `size` in words and `key`, a random number of 62 bits fixed by the document's id and text."""
    key = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id", "text"), 2)
    return docs.withColumn("size", word_count("text")).withColumn("key", key)


def targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MAX_EPOCHS) -> DataFrame:
    """(source, source_size, target) from one row per source.

    All sizes together are shared by weight. A target stops at `most` times its source's size, and the
    excess is shared among the others: in order of limit per weight, each source's fair share is what is
    left by those before it, and the largest such share holds for all that stay below their limits.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    limit = most * F.col("source_size")
    everything = Window.partitionBy()
    before = Window.orderBy(limit / F.col("weight"), F.col("rank")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    shares = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (sizes.withColumn("rank", rank).withColumn("weight", F.element_at(cycle, (F.col("rank") - 1) % len(weights) + 1))
            .withColumn("share", left / shares)
            .withColumn("share", F.max("share").over(everything))
            .select("source", "source_size", F.least(limit.cast("double"), F.col("weight") * F.col("share")).alias("target")))


def cuts(keyed: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MAX_EPOCHS) -> DataFrame:
    """For each source: its size and target, the whole epochs taken, and the key and words at the cut."""
    range_of = F.shiftright("key", 62 - RANGE_BITS)
    ranges = written(keyed.groupBy("source", range_of.alias("range")).agg(F.sum("size").alias("words")), "key-ranges")
    budget = F.round("target").cast("long")
    goal = written(targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
                   .withColumn("epochs", F.coalesce(F.floor(F.try_divide(budget, F.col("source_size"))), F.lit(0)))
                   .withColumn("rest", budget - F.col("epochs") * F.col("source_size")), "mix-targets")
    running = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
    cut_range = (ranges.withColumn("end", running).alias("r").join(goal.alias("g"), F.col("r.source").eqNullSafe(F.col("g.source")))
                 .where("end - words <= rest and rest < end")
                 .select("g.source", F.col("range").alias("cut_range"), (F.col("rest") - F.col("end") + F.col("words")).alias("left")))
    cut_range = written(cut_range, "cut-ranges")
    inside = keyed.alias("k").join(cut_range.alias("c"), F.col("k.source").eqNullSafe(F.col("c.source")) & (range_of == F.col("cut_range")))
    by_key = inside.groupBy("c.source", "left", "key").agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
    end = F.sum("words").over(Window.partitionBy("source").orderBy("key"))
    cut = (by_key.withColumn("end", end).where("end - words <= left and left < end")
           .select(F.col("source").alias("cut_source"), F.col("key").alias("cut_key"),
                   F.floor((F.col("left") - F.col("end") + F.col("words")) / F.col("rows")).alias("cut_words")))
    return goal.join(cut, F.col("source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source", "rest")


def take(keyed: DataFrame, cut: DataFrame) -> DataFrame:
    """Adds source_size, target, `epochs` (whole copies taken) and `part` (words of one more copy)."""
    cut = written(cut, "source-cuts").withColumnRenamed("source", "cut_source")
    part = (F.when(F.col("key") < F.col("cut_key"), F.col("size"))
            .when(F.col("key") == F.col("cut_key"), F.least("size", "cut_words")).otherwise(0))
    return (keyed.join(cut, F.col("source").eqNullSafe(F.col("cut_source")), "left").withColumn("part", part)
            .drop("cut_source", "cut_key", "cut_words"))


def mix_sizes(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, and `taken`, its words in the mix with repeats."""
    keyed = written(with_keys(docs.select("doc_id", "source", "text")).drop("text"), "document-sizes")
    return take(keyed, cuts(keyed)).select("doc_id", "size", "source_size", "target",
                                           (F.col("epochs") * F.col("size") + F.col("part")).alias("taken"))


def mix(docs: DataFrame) -> DataFrame:
    """The mix itself: rows of `docs`, repeated by epoch; the document at a source's cut keeps its first words only."""
    columns = docs.columns
    keyed = with_keys(docs.select(F.struct(*[docs[f"`{c}`"] for c in columns]).alias("row"), "doc_id", "source", "text"))
    sizes = written(keyed.select("source", "size", "key"), "document-sizes")
    taken = take(keyed, cuts(sizes))
    copies = F.array_repeat(F.col("size"), F.col("epochs").cast("int"))
    copies = F.when(F.col("part") > 0, F.array_append(copies, F.col("part"))).otherwise(copies)
    rows = taken.withColumn("words", F.explode(copies))
    first_words = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), 1, F.col("words").cast("int")), " ")
    cut_text = F.when(F.col("words") < F.col("size"), first_words).otherwise(F.col("text"))
    return rows.withColumn("row", F.col("row").withField("text", cut_text)).select("row.*")
