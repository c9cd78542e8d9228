"""A character n-gram model with modified Kneser-Ney smoothing, counted by Spark.

Bytes are folded to `CLASSES` classes (letters, one class for capitals, digits, kinds of
punctuation, groups of multi-byte characters). An n-gram's hash is its number in base `CLASSES`, so
the model never holds more than `CLASSES ** ORDER` entries however much text it is counted over.
`byte_grams` has the unfolded n-grams, whose number grows with the text, and falls back to this model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.llm.words import as_bytes

ORDER = 4
CLASSES = 48
#: Bytes that share a class, after the 26 lower-case letters.
KINDS = [b" \t\r\x0b\x0c", b"\n", b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b".", b",", b"!?", b"'\"`", b"-_", b":;",
         b"()[]{}", b"#*$%&|<>", b"@/\\+=~^"]


def _class_of_byte() -> np.ndarray:
    table = np.zeros(256, np.uint32)
    for i in range(26):
        table[ord("a") + i] = 1 + i
    for i, kind in enumerate(KINDS):
        table[list(kind)] = 27 + i
    table[128:192] = 40 + np.arange(64) % 4
    table[192:] = 44 + np.arange(64) % 4
    return table


CLASS_OF_BYTE = _class_of_byte()
START = CLASS_OF_BYTE[ord("\n")]


def gram_codes(data: bytes) -> np.ndarray:
    """The n-gram that ends at each byte; the text is taken to follow line breaks."""
    w = np.concatenate([np.full(ORDER - 1, START, np.uint32), CLASS_OF_BYTE[np.frombuffer(data, np.uint8)]])
    codes = w[: len(data)]
    for k in range(1, ORDER):
        codes = codes * np.uint32(CLASSES) + w[k : k + len(data)]
    return codes


def count_grams(docs: DataFrame) -> DataFrame:
    """Counts (gram, n) over every whole text; each task sums its own before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**ORDER, np.int64)
        for batch in batches:
            for data in as_bytes(batch.column(0)):
                np.add.at(total, gram_codes(data), 1)
        seen = np.flatnonzero(total)
        for at in range(0, len(seen), 100_000):
            part = seen[at : at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(total[part])], ["gram", "n"])

    return docs.select("text").mapInArrow(count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def discounts(seen: np.ndarray) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and 3 or more, by how many n-grams were seen once to four times; one half where too few tell."""
    c = seen.astype(float)
    if (c == 0).any():
        return np.array([0, 0.5, 0.5, 0.5])
    y = c[0] / (c[0] + 2 * c[1])
    return np.array([0, *(np.clip(k - (k + 1) * y * c[k] / c[k - 1], 0.05, k - 0.05) for k in (1, 2, 3))])


class KneserNey:
    """Interpolated modified Kneser-Ney probabilities in arrays sorted by n-gram hash.

    `grams[k]` and `log_prob[k]` hold the seen n-grams of order k + 1, `contexts[k]` and `back_off[k]`
    what is left of each context for n-grams it was not seen with.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        order = np.argsort(grams)
        levels = [(grams[order].astype(np.int64), counts[order].astype(np.float64))]
        for k in range(ORDER - 1, 0, -1):  # below the highest order, a gram counts once for each gram it ends
            codes, n = np.unique(levels[0][0] % CLASSES**k, return_counts=True)
            levels.insert(0, (codes, n.astype(np.float64)))
        self.grams, self.log_prob, self.contexts, self.back_off = [], [], [], []
        self._table: np.ndarray | None = None
        for k, (codes, n) in enumerate(levels):
            discount = discounts(np.array([np.count_nonzero(n == i) for i in range(1, 5)]))[np.minimum(n, 3).astype(int)]
            contexts, at = np.unique(codes // CLASSES, return_inverse=True)
            total = np.bincount(at, n)
            back_off = np.bincount(at, discount) / total if len(total) else total
            lower = np.exp(self.score(codes % CLASSES**k, k)) if k else np.full(len(codes), 1 / CLASSES)
            self.grams.append(codes)
            self.log_prob.append(np.log((n - discount) / total[at] + back_off[at] * lower).astype(np.float32))
            self.contexts.append(contexts)
            self.back_off.append(np.log(back_off).astype(np.float32))

    def score(self, codes: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Natural log of the probability of each n-gram's last class after the others."""
        if order == 0 or not len(self.grams) or not len(self.grams[order - 1]):
            return np.full(len(codes), -np.log(CLASSES))
        grams, contexts = self.grams[order - 1], self.contexts[order - 1]
        at = np.minimum(np.searchsorted(grams, codes), len(grams) - 1)
        out = self.log_prob[order - 1][at].astype(np.float64)
        rest = np.flatnonzero(grams[at] != codes)
        if len(rest):
            context = codes[rest] // CLASSES
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            left = np.where(contexts[at] == context, self.back_off[order - 1][at], 0)
            out[rest] = left + self.score(codes[rest] % CLASSES ** (order - 1), order - 1)
        return out

    def entropy(self, data: bytes) -> float:
        """Mean bits a byte, the logarithm of the perplexity; 0 for an empty text."""
        if not data:
            return 0.0
        return float(-self.table()[gram_codes(data)].mean(dtype=np.float64) / np.log(2))

    def table(self) -> np.ndarray:
        """The score of each n-gram there can be, made once in a worker."""
        if self._table is None:
            parts = np.split(np.arange(CLASSES**ORDER), CLASSES)
            self._table = np.concatenate([self.score(x).astype(np.float32) for x in parts])
        return self._table

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_table": None}


def train(docs: DataFrame) -> KneserNey:
    """The model of all texts; its table has at most CLASSES ** ORDER rows, so it fits the driver."""
    rows = count_grams(docs).toPandas()
    return KneserNey(rows["gram"].to_numpy(np.int64), rows["n"].to_numpy(np.int64))
