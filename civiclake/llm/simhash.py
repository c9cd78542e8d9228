"""Near-duplicate documents by SimHash, found through per-segment bit counts.

A fingerprint's 64 bits are cut into 32 segments of two, and each segment is mapped to its number of
set bits. The Manhattan distance between two such vectors is never more than the number of differing
bits, so fingerprints within `MAX_BITS` = 4 of each other lie within distance 2 in the first or the
second half of the vector, and then within distance 1 of a common point of that half's grid. Each
distinct fingerprint is filed under the grid points within 1 of its own; those that share a point are
compared exactly. Only links that join two groups are kept, so a large group of copies gives about as
many links as it has members, not as many as it has pairs.

A null or empty text has fingerprint zero and links like any other. Rows may repeat; a null doc_id
takes part but never names a group unless all its members lack one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from civiclake.llm.components import connected_components
from civiclake.llm.tables import written
from civiclake.llm.words import as_bytes

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Fingerprints under one grid point that are compared in one task; more are dealt out by pairs of blocks.
BLOCK = 4096


def fingerprint(data: bytes) -> int:
    """A bit is set if more than half of the hashes of the text's word shingles set it."""
    words = data.lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    joined = b" ".join(words)
    last = max(0, len(words) - SHINGLE_WORDS)
    starts = np.concatenate([[0], ends[:last]]).tolist()
    hashes = [xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, (ends[len(words) - last - 1 :] - 1).tolist())]
    bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[at : at + (1 << 16)], ">u8")
        bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes)).tobytes(), "big", signed=True)


@F.arrow_udf(LongType())
def simhash(texts: pa.Array) -> pa.Array:
    return pa.array([fingerprint(x) for x in as_bytes(texts)], pa.int64())


def grid_points(value: Column) -> Column:
    """Keys of the grid points within 1 of the bit counts of either half of a fingerprint.

    The counts of the 32 segments fill two bits each; a key holds 16 of them and, above, the half.
    """
    points = []
    for half in (0, 1):
        bits = F.shiftrightunsigned(value, 32 * half).bitwiseAND(F.lit(0xFFFFFFFF))
        own = bits - F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(0x55555555)) + F.lit(half << 32)
        points.append(own)
        for at in range(0, 32, 2):
            count = F.shiftrightunsigned(own, at).bitwiseAND(F.lit(3))
            points.append(F.when(count < 2, own + F.lit(1 << at)))
            points.append(F.when(count > 0, own - F.lit(1 << at)))
    return F.array_compact(F.array(*points))


def _links(groups: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of a group within MAX_BITS of each other; rows are sorted by group."""
    nodes, node = np.unique(values, return_inverse=True)
    parent = list(range(len(nodes)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    found, at, step = [], np.arange(len(values)), 1
    top = np.arange(len(nodes))
    while True:
        at = at[at < len(values) - step]
        at = at[groups[at] == groups[at + step]]
        if not len(at):
            break
        a, b = node[at], node[at + step]
        near = (top[a] != top[b]) & (np.bitwise_count((values[at] ^ values[at + step]).view(np.uint64)) <= MAX_BITS)
        for x, y in zip(a[near].tolist(), b[near].tolist()):
            p, q = root(x), root(y)
            if p != q:
                parent[max(p, q)] = min(p, q)
                found.append((x, y))
        if near.any():
            top = np.array(parent)
            while (top != top[top]).any():
                top = top[top]
        step += 1
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return nodes[pairs[:, 0]], nodes[pairs[:, 1]]


def link_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct `value`s within MAX_BITS of each other, directly or through others."""
    n = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # each value becomes some fifty rows
    filed = fingerprints.select("value").repartition(n).select("value", F.explode(grid_points(F.col("value"))).alias("point"))
    crowded = filed.groupBy("point").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
    blocks = F.coalesce(F.ceil(F.col("n") / BLOCK), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("value"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (filed.join(crowded, "point", "left").withColumn("blocks", blocks)
             .select("value", "point", own.alias("own"), other.alias("other"))
             .select("value", F.xxhash64("point", F.least("own", "other"), F.greatest("own", "other")).alias("task")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if parts:
            values, tasks = (np.concatenate(x) for x in zip(*parts))
            order = np.lexsort((values, tasks))
            a, b = _links(tasks[order], values[order])
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return dealt.repartition("task").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, value, component_id): each document's fingerprint and the smallest doc_id linked to it."""
    prints = written(docs.select("doc_id", simhash("text").alias("value")), "fingerprints")
    distinct = written(prints.groupBy("value").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    component = connected_components(written(link_fingerprints(distinct), "fingerprint-links"))
    named = distinct.join(component.withColumnRenamed("node", "value"), "value", "left").withColumn(
        "component", F.coalesce("component", "value"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(named.join(smallest, "component").select("value", "component_id"), "value", "left").select(
        "doc_id", "value", "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """`docs` without documents that have a near copy of a smaller id.

    Of equal rows one stays; an id that stays keeps all its different texts.
    """
    groups = near_duplicates(docs)
    keep = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    kept = docs.alias("d").join(keep.alias("k"), F.col("d.doc_id").eqNullSafe(F.col("k.doc_id")), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"])
