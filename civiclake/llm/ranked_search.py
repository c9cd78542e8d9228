"""The documents that match each item's terms best, exactly, by inner products over ball trees.

A term is a run of letters, digits and characters beyond ASCII, with A-Z in lower case. A term weighs more
the fewer documents hold it, and counts for less with each repeat and in long documents. All scores are
whole numbers.

A document is a sparse vector of its terms' worth, an item one of its terms' counts, and the score is their
inner product. Each task puts its documents under trees of nested balls. No document of a ball scores above
the score of its centroid plus what its radius allows: the item's length times the radius over all terms,
or, if that is less, the sum of the radii along the item's own terms. Balls are opened best first until no
bound reaches the k-th best score so far, which each task carries on from tree to tree. Bounds are rounded
up by more than their arithmetic can err, and documents are scored in integers.

Items are searched in blocks of about `BLOCK_BYTES` of text, each against all documents, so the vocabulary
that tasks receive stays bounded. A null text has no terms; documents and items without terms match
nothing. Equal items count once, and items that share an id but not the text are ranked apart. Repeated
documents rank each on its own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from heapq import heappop, heappush, heappushpop
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from civiclake.llm.tables import written
from civiclake.llm.words import as_bytes

BEST = 20
#: Text of the items that are searched together.
BLOCK_BYTES = 1 << 16
#: Documents under one tree, and in one of its smallest balls.
TREE, LEAF = 2048, 16
#: Far more than sums over a vocabulary's terms err, relative to their largest part.
ROUNDING = 1e-9
#: Every byte as part of a term, or as a space.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(data: bytes) -> list[bytes]:
    return data.translate(TERM_BYTES).split()


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, length, terms, counts) of each document with a term: all its terms' number, and how often it has those of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL("length long, terms array<int>, counts array<int>")])
    kind = to_arrow_schema(schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.get
        for batch in batches:
            at, lengths, found = [], [], []
            for i, data in enumerate(as_bytes(batch.column(1))):
                if words := terms(data):
                    at.append(i)
                    lengths.append(len(words))
                    numbers = Counter(map(known, words))
                    numbers.pop(None, None)
                    found.append(numbers)
            columns = [batch.column(0).take(pa.array(at, pa.int64())), pa.array(lengths, pa.int64()),
                       pa.array([list(x) for x in found], pa.list_(pa.int32())), pa.array([list(x.values()) for x in found], pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, kind)], schema=kind)

    return docs.select("doc_id", "text").mapInArrow(count, schema)


class BallTree:
    """Sparse vectors under nested balls.

    `starts`, `terms` and `values` hold the vectors row by row; no row is empty. `width` is the number of
    terms there are.
    """

    def __init__(self, starts: np.ndarray, terms: np.ndarray, values: np.ndarray, width: int):
        self.starts, self.terms, self.values, self.width = starts, terms, values, width
        self.rows: list[np.ndarray] = []
        self.children: list[tuple[int, int] | None] = []
        self.centroids: list[np.ndarray] = []
        self.radii: list[float] = []
        self.spreads: list[np.ndarray] = []
        self._grow(np.arange(len(starts) - 1))

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each of some rows begins, and their terms and values, one row after the other."""
        sizes = self.starts[rows + 1] - self.starts[rows]
        begin = np.cumsum(sizes) - sizes
        at = np.repeat(self.starts[rows] - begin, sizes) + np.arange(sizes.sum())
        return begin, self.terms[at], self.values[at]

    def _grow(self, rows: np.ndarray) -> int:
        begin, terms, values = self.take(rows)
        centroid = np.bincount(terms, values, self.width) / len(rows)
        top = np.zeros(self.width)
        np.maximum.at(top, terms, values.astype(float))
        own = np.add.reduceat(values.astype(float) ** 2, begin)
        middle = centroid @ centroid
        away = own - 2 * np.add.reduceat(values * centroid[terms], begin) + middle
        node = len(self.rows)
        self.rows.append(rows)
        self.children.append(None)
        self.centroids.append(centroid)
        self.radii.append(float(np.sqrt(max(away.max(), 0) + ROUNDING * (own.max() + middle))))
        self.spreads.append(top - centroid)
        if len(rows) > LEAF:  # halves along the line from the centroid to the row farthest from it
            far, farthest = np.zeros(self.width), away.argmax()
            _, its_terms, its_values = self.take(rows[farthest : farthest + 1])
            far[its_terms] = its_values
            order = np.argsort(np.add.reduceat(values * (far - centroid)[terms], begin), kind="stable")
            half = len(rows) // 2
            self.children[node] = (self._grow(rows[order[:half]]), self._grow(rows[order[half:]]))
        return node

    def bounds(self, items: np.ndarray) -> np.ndarray:
        """For each ball and item (a column of counts), a number that no score in the ball exceeds."""
        middle = np.array(self.centroids) @ items
        around = np.minimum(np.outer(self.radii, np.sqrt((items**2).sum(axis=0))), np.array(self.spreads) @ items)
        return (middle + around) * (1 + ROUNDING) + 1


class Search:
    """A block of items, each term's weight, and the corpus's number of documents and of terms."""

    def __init__(self, items: list[Counter[int]], weights: np.ndarray, n_docs: int, n_terms: int, k: int):
        self.items = np.zeros((len(items), len(weights)), np.int64)
        for row, item in zip(self.items, items):
            row[list(item)] = list(item.values())
        self.weights, self.n_docs, self.n_terms, self.k = weights, n_docs, n_terms, k

    def worth(self, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What each term is worth in a document of so many terms that has it so often."""
        length = 75 + 25 * lengths * self.n_docs // self.n_terms
        return self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * length))

    def add(self, best: list[list[tuple[int, int, int]]], tree: BallTree, ids: np.ndarray, serial: int) -> None:
        """Puts a tree's documents among the k best of each item: (score, minus doc_id, a number of its own), the worst first."""
        bounds = tree.bounds(self.items.T.astype(float))
        leaves: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for item, found, bound in zip(self.items, best, bounds.T.tolist()):
            queue = [(-bound[0], 0)]
            while queue:
                most, node = heappop(queue)
                if len(found) == self.k and -most < found[0][0]:
                    break
                if tree.children[node]:
                    for child in tree.children[node]:
                        heappush(queue, (-bound[child], child))
                    continue
                if node not in leaves:
                    leaves[node] = tree.take(tree.rows[node])
                begin, terms, values = leaves[node]
                scores = np.add.reduceat(item[terms] * values, begin)
                least = found[0][0] if len(found) == self.k else 1
                for at in np.flatnonzero(scores >= least).tolist():
                    row = int(tree.rows[node][at])
                    entry = (int(scores[at]), -int(ids[row]), serial + row)
                    if len(found) < self.k:
                        heappush(found, entry)
                    else:
                        heappushpop(found, entry)


def best_documents(counted: DataFrame, search: Search) -> DataFrame:
    """(item, doc_id, score) with each task's k best documents for each item, given by its number in the block."""
    shared = counted.sparkSession.sparkContext.broadcast(search)
    last = np.iinfo(np.int64).max  # stands for a null id, which comes after all others

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, serial = shared.value, 0
        best: list[list[tuple[int, int, int]]] = [[] for _ in search.items]
        for whole in batches:
            for batch in (whole.slice(at, TREE) for at in range(0, len(whole), TREE)):
                ids, lengths, terms, counts = batch.columns
                sizes = terms.value_lengths().to_numpy()
                terms, counts = (c.flatten().to_numpy().astype(np.int64) for c in (terms, counts))
                full = np.flatnonzero(sizes)
                if len(full):
                    values = search.worth(terms, counts, np.repeat(lengths.to_numpy(), sizes))
                    tree = BallTree(np.concatenate([[0], np.cumsum(sizes[full])]), terms, values, len(search.weights))
                    search.add(best, tree, ids.fill_null(last).to_numpy()[full], serial)
                serial += len(batch)
        rows = [(item, None if -doc_id == last else -doc_id, score) for item, found in enumerate(best) for score, doc_id, _ in found]
        columns = list(zip(*rows)) or [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int32(), pa.int64(), pa.int64()))], ["item", "doc_id", "score"])

    return counted.mapInArrow(find, "item int, doc_id long, score long")


def _search_block(docs: DataFrame, items: list[tuple[object, str]], item_id: StructField, k: int) -> DataFrame:
    spark = docs.sparkSession
    vocabulary: dict[bytes, int] = {}
    numbered = [Counter(vocabulary.setdefault(t, len(vocabulary)) for t in terms(text.encode("utf-8", "surrogatepass"))) for _, text in items]
    counted = written(term_counts(docs.withColumn("doc_id", F.col("doc_id").cast(LongType())), vocabulary), "term-counts")
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(1))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row for each of the items' terms
        holding[term] = n
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
    found = best_documents(counted, Search(numbered, weights, n_docs, n_terms, k))

    def ranked(*by: str) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    found = found.withColumn("part", F.spark_partition_id() % 64)  # so that no task ranks what all tasks found for an item
    found = ranked("item", "part")
    names = spark.createDataFrame([(i, x) for i, (x, _) in enumerate(items)], StructType([StructField("item", LongType()), item_id]))
    return ranked("item").join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score) of the k best documents with a score above 0 for each item; of equal scores the smaller doc_id ranks first."""
    items = items.select("item_id", "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [_search_block(docs, [tuple(r) for r in items.where(block == b).collect()], items.schema["item_id"], k) for b in range(blocks)]
    return reduce(DataFrame.unionByName, found)
