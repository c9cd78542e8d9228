"""How surprising texts are, from all n-grams of their corpus: a table that grows with the corpus.

An n-gram is `ORDER` bytes as they are, read as one number. Spark counts them and keeps them in sorted
files in the session's checkpoint folder; no process ever holds them all. A task reads the files once for
each `CHUNK` of texts and keeps the counts of the n-grams in those texts. Counts of 1, 2 and more are
discounted apart, by how many of each there are (modified Kneser-Ney), and what that leaves goes to the next
shorter model.

A text's own n-grams are taken off the counts first, so it is judged by the other texts alone: else every
random string would be well known, having been seen once. What others never wrote falls back to the
folded 4-grams of `language_model`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.llm import language_model
from civiclake.llm.language_model import CLASS_OF_BYTE, CLASSES, KneserNey, discounts
from civiclake.llm.tables import written
from civiclake.llm.words import as_bytes

ORDER = 6
MASK = np.int64(256**ORDER - 1)
#: Bytes of text whose n-grams a task holds at a time.
CHUNK = 4_000_000
#: Log of a byte's share of its class, all bytes of a class alike.
SHARE_OF_CLASS = -np.log(np.bincount(CLASS_OF_BYTE, minlength=CLASSES)[CLASS_OF_BYTE])


def grams(data: bytes) -> np.ndarray:
    """The n-gram that ends at each byte; the text is taken to follow line breaks."""
    return np.ndarray(len(data), ">i8", b"\n" * 7 + data, 0, (1,)).astype(np.int64) & MASK


def chunks(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Successive texts of about CHUNK bytes together."""
    part, size = [], 0
    for data in texts:
        part.append(data)
        size += len(data)
        if size >= CHUNK:
            yield part
            part, size = [], 0
    if part:
        yield part


def count_grams(docs: DataFrame) -> DataFrame:
    """Counts (gram, n) over every whole text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(as_bytes(batch.column(0))):
                found, n = np.unique(np.concatenate([grams(x) for x in part]), return_counts=True)
                for at in range(0, len(found), 100_000):
                    yield pa.RecordBatch.from_arrays([pa.array(found[at : at + 100_000]), pa.array(n[at : at + 100_000])], ["gram", "n"])

    return docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


class ByteGrams:
    """The counted n-grams' files, what is taken off counts of 0, 1, 2 and more, and the model for what was not seen."""

    def __init__(self, files: list[str], discounts: np.ndarray, base: KneserNey):
        self.files, self.discounts, self.base = files, discounts, base

    def _discount(self, counts: np.ndarray) -> np.ndarray:
        return self.discounts[np.clip(counts, 0, 3)]

    def _look_up(self, keys: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts of the sorted `keys`; all counts after each of the sorted `contexts`, and what is taken off them."""
        n, total, taken = np.zeros(len(keys), np.int64), np.zeros(len(contexts)), np.zeros(len(contexts))
        for file in self.files:
            store, path = fs.FileSystem.from_uri(file)
            with store.open_input_file(path) as source:
                for batch in pq.ParquetFile(source).iter_batches(1 << 18, columns=["gram", "n"]):
                    gram, count = (c.to_numpy() for c in batch.columns)
                    rows, at = _meeting(gram, keys)
                    n[at] = count[rows]
                    starts = np.flatnonzero(np.diff(gram >> 8, prepend=-1))
                    rows, at = _meeting(gram[starts] >> 8, contexts)
                    total[at] += np.add.reduceat(count, starts)[rows]
                    taken[at] += np.add.reduceat(self._discount(count), starts)[rows]
        return n, total, taken

    def _base_chance(self, keys: np.ndarray) -> np.ndarray:
        codes = np.zeros(len(keys), np.int64)
        for k in range(language_model.ORDER - 1, -1, -1):
            codes = codes * CLASSES + CLASS_OF_BYTE[keys >> 8 * k & 255]
        return np.exp(self.base.table()[codes] + SHARE_OF_CLASS[keys & 255])

    def entropies(self, texts: list[bytes]) -> list[float]:
        """Mean bits a byte of each text of a chunk, which must be among those counted; 0 for an empty one."""
        own = [np.unique(grams(x), return_counts=True) for x in texts]
        keys = np.unique(np.concatenate([k for k, _ in own]))
        if not len(keys):
            return [0.0] * len(texts)
        contexts, context_of = np.unique(keys >> 8, return_inverse=True)
        n, total, taken = self._look_up(keys, contexts)
        base = self._base_chance(keys)
        out = []
        for data, (found, count) in zip(texts, own):
            if not data:
                out.append(0.0)
                continue
            at = np.searchsorted(keys, found)
            starts = np.flatnonzero(np.diff(found >> 8, prepend=~(found[0] >> 8)))
            group = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(found)))
            context = context_of[at[starts]]
            others = n[at] - count
            left = (total[context] - np.add.reduceat(count, starts))[group]
            moved = self._discount(others) - self._discount(n[at])
            new = (taken[context] + np.add.reduceat(moved, starts))[group]
            chance = np.where(left > 0, (others - self._discount(others) + new * base[at]) / np.maximum(left, 1), base[at])
            out.append(float(-(count * np.log2(chance)).sum() / len(data)))
        return out


def _meeting(rows: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where two sorted arrays of different numbers have the same ones: places in the first, and in the second."""
    first, last = np.searchsorted(wanted, [rows[0], rows[-1] + 1])
    at = np.searchsorted(rows, wanted[first:last])
    same = np.flatnonzero(rows[at] == wanted[first:last])
    return at[same], same + first


def train(docs: DataFrame) -> ByteGrams:
    """Counts all texts; only the files' names, four sums and the folded base model come to the driver."""
    table = written(count_grams(docs).repartitionByRange("gram").sortWithinPartitions("gram"), "byte-grams")
    sums = np.array(table.agg(*[F.count_if(F.col("n") == k) for k in range(1, 5)]).first())
    return ByteGrams(table.inputFiles(), discounts(sums), language_model.train(docs))
