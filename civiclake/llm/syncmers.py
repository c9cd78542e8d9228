"""Document fingerprints from closed syncmers.

A k-mer of a text's bytes is an anchor if the smallest hash among its inner s-mers is the first or the
last of them. That depends on the k-mer alone, so an edit elsewhere never moves an anchor. A fingerprint
keeps every anchor and where it first occurs, in order of position, so it grows with the text.

Two fingerprints are alike by the anchors that they share in the same order: their share of both texts,
0 to 1. Equal texts have equal fingerprints. A text without anchors (null, empty or very
short ones) is one anchor itself.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

INNER = 8
WINDOW = 17
LENGTH = INNER + WINDOW - 1
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * MIX
    return (x ^ (x >> np.uint64(29))) * MIX


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the closed syncmers of `data`."""
    n = len(data) - LENGTH + 1
    if n < 1:
        return np.array([crc32(data)], np.uint32), np.zeros(1, np.uint32)
    inner = _mixed(np.ndarray(n + WINDOW - 1, "<u8", data, 0, (1,)))
    least, width = inner, 1
    while 2 * width < WINDOW:  # the smallest of 2, 4, 8, ... neighbours, then of the whole window
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:n], least[WINDOW - width : WINDOW - width + n])
    at = np.flatnonzero((least == inner[:n]) | (least == inner[WINDOW - 1 :]))
    if not len(at):
        return np.array([crc32(data)], np.uint32), np.zeros(1, np.uint32)
    whole = _mixed(_mixed(_mixed(inner[at]) + inner[at + INNER]) + inner[at + WINDOW - 1])
    return (whole >> np.uint64(32)).astype(np.uint32), at.astype(np.uint32)


def fingerprint(data: bytes) -> np.ndarray:
    """(hash, position) rows of the distinct anchors, by position."""
    hashes, at = anchors(data)
    first = np.sort(np.unique(hashes, return_index=True)[1])
    return np.stack([hashes[first], at[first]], axis=1)


def packed(rows: np.ndarray) -> bytes:
    """Eight bytes an anchor: its hash and its position."""
    return rows.astype(">u4").tobytes()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Twice the part of all anchors that is shared in the same order, over both texts."""
    shared, in_a, in_b = np.intersect1d(a[:, 0], b[:, 0], assume_unique=True, return_indices=True)
    places = in_b[np.argsort(in_a)]
    ends: list[int] = []  # of the longest runs of shared anchors in the same order
    if (np.diff(places) > 0).all():
        ends = places
    else:
        for place in places.tolist():
            at = bisect_left(ends, place)
            ends[at : at + 1] = [place]
    part = len(ends) / (len(a) + len(b) - len(shared))
    return 2 * part / (1 + part)


COLUMNS = "n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"


def compare(text: str, following: str, own: np.ndarray, other: np.ndarray) -> tuple:
    """A document's row: it is edited by putting the start of the next one in place of its last quarter."""
    cut = len(text) // 4
    edited = (text[: len(text) - cut] + following[:cut]).encode("utf-8", "surrogatepass")
    changed = fingerprint(edited)
    return (len(text), sha256(edited).hexdigest(), packed(own), packed(changed), likeness(own, changed), likeness(own, other))


def _print(text: str) -> np.ndarray:
    return fingerprint(text.encode("utf-8", "surrogatepass"))


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint beside those of its edited text and of the next document by doc_id.

    Null ids come first, equal ids go by text, and the first document follows the last. Texts are shuffled
    once, by range of id; each range also gets the first text of the next one, so fingerprints go
    straight into the result and are never stored in between.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    result = StructType.fromDDL(f"doc_id {id_type}, {COLUMNS}")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # named, as ids alone are so small that ranges would be merged
    ranges = docs.select("doc_id").repartitionByRange(n, "doc_id").groupBy(F.spark_partition_id()).agg(F.min("doc_id").alias("first"))
    bounds = sorted(r["first"] for r in ranges.where("first is not null").collect())[1:]  # one id for each range
    known = F.array(*map(F.lit, bounds)).cast(f"array<{id_type}>")
    part = F.coalesce(F.size(F.filter(known, lambda x: x <= F.col("doc_id"))), F.lit(0))
    part = F.when(F.col("doc_id").isNull(), 0).otherwise(part)

    firsts = docs.where(F.col("doc_id").isin(bounds)).groupBy("doc_id").agg(F.min("text").alias("text"))
    very_first = docs.orderBy(F.asc_nulls_first("doc_id"), "text").limit(1)
    ends = firsts.select("doc_id", "text", (part - 1).alias("part")).unionByName(very_first.withColumn("part", F.lit(len(bounds))))
    rows = docs.withColumns({"part": part, "is_end": F.lit(False)}).unionByName(ends.withColumn("is_end", F.lit(True)))
    ordered = rows.repartitionById(len(bounds) + 1, F.col("part")).sortWithinPartitions("part", "is_end", "doc_id", "text")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            found = []
            for doc_id, text, is_end in zip(*(c.to_pylist() for c in batch.columns)):
                now = (doc_id, text, _print(text))
                if last is not None:
                    found.append((last[0], *compare(last[1], text, last[2], now[2])))
                last = None if is_end else now
            yield pa.RecordBatch.from_pylist([dict(zip(result.names, r)) for r in found], to_arrow_schema(result))

    compared = ordered.select("doc_id", "text", "is_end").mapInArrow(walk, result)
    return compared.withColumns({c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint")})
