"""Good and poor documents told apart by regularised quadratic discriminant analysis.

A text is described by transformed statistics (`STATISTICS`). Each class has a mean and a covariance that
is shrunk towards the covariance common to both and towards its own mean variance. A score is the
difference of the two log-densities, by Mahalanobis distances through cached Cholesky factors, as a
probability.

Labels that are null are left out, and the labels of a repeated id are averaged. A class with fewer than
`LEAST_LABELS` documents cannot be described: then every score is the share of good labels, or one half.
A null text is empty; empty texts are scored like any other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from civiclake.llm.tables import written
from civiclake.llm.words import as_bytes

STATISTICS = ("words", "word length", "distinct words", "capitals", "digits", "symbols", "end marks", "bars", "lines",
              "repeated lines", "spaces")
LEAST_LABELS = 5
#: Shares of the covariance common to both classes, and of a round one, in each class's own.
TO_COMMON, TO_ROUND = 0.1, 0.02
SYMBOLS, END_MARKS = b"#*$%&|<>@^~=+_{}[]\\", b"!?"


def describe(data: bytes) -> list[float]:
    words, lines = data.split(), data.split(b"\n")
    n, size = max(1, len(words)), len(data) + 1
    share = lambda characters: np.log((size - 1 - len(data.translate(None, characters)) + 0.5) / size)
    capitals, digits = bytes(range(65, 91)), bytes(range(48, 58))
    return [np.log(n), np.log(size / n), np.log(len(set(words)) / n + 1 / n), share(capitals), share(digits), share(SYMBOLS),
            share(END_MARKS), share(b"|"), np.log(len(lines) / n), np.log((len(lines) - len(set(lines)) + 1) / (len(lines) + 1)),
            np.log((data.count(b" ") + 1) / size)]


@F.arrow_udf(ArrayType(DoubleType()))
def statistics(texts: pa.Array) -> pa.Array:
    return pa.array([describe(x) for x in as_bytes(texts)], pa.list_(pa.float64()))


@dataclass
class Discriminant:
    """Per class (poor, good): mean, inverse Cholesky factor of the covariance, and constant of the log-density."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality of each row of statistics."""
        distance = [(((x - m) @ f.T) ** 2).sum(axis=1) for m, f in zip(self.means, self.factors)]
        poor, good = (c - d / 2 for c, d in zip(self.constants, distance))
        return 1 / (1 + np.exp(np.clip(poor - good, -700, 700)))


def fit(labelled: DataFrame) -> Discriminant | float:
    """The classifier of rows (x, good); the share of good rows where a class has too few to describe it.

    Only sums over each class leave Spark: one row of counts, means and products for either.
    """
    p = len(STATISTICS)
    value = lambda i: F.col("x")[i]
    sums = [F.sum(value(i)) for i in range(p)] + [F.sum(value(i) * value(j)) for i in range(p) for j in range(i + 1)]
    found = {r[0]: np.array(r[1:], float) for r in labelled.groupBy("good").agg(F.count("*"), *sums).collect()}
    n = np.array([found[c][0] if c in found else 0 for c in (False, True)])
    if n.min() < LEAST_LABELS:
        return float(n[1] / n.sum()) if n.sum() else 0.5
    means = np.array([found[c][1 : p + 1] / found[c][0] for c in (False, True)])
    own = np.zeros((2, p, p))
    for c in (0, 1):
        own[c][np.tril_indices(p)] = found[bool(c)][p + 1 :] / n[c]
        own[c] = own[c] + np.tril(own[c], -1).T - np.outer(means[c], means[c])
    common = np.tensordot(n / n.sum(), own, 1)
    scale = np.sqrt(np.diag(common) + 1e-6)  # statistics are shrunk on a common scale
    factors, constants = [], []
    for c in (0, 1):
        mixed = ((1 - TO_COMMON) * own[c] + TO_COMMON * common) / np.outer(scale, scale)
        mixed = (1 - TO_ROUND) * mixed + TO_ROUND * np.eye(p) * max(np.trace(mixed) / p, 1e-3)
        factor = np.linalg.inv(np.linalg.cholesky(mixed))
        factors.append(factor / scale)
        constants.append(np.log(np.diag(factor)).sum() + np.log(n[c] / n.sum()))
    return Discriminant(means, np.array(factors), np.array(constants))


def score_documents(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document; labels of held-out ids are never read.

    `held_out` is a condition on doc_id. `labels` has doc_id and quality (1 is good).
    """
    described = written(docs.select("doc_id", statistics("text").alias("x")), "document-statistics")
    known = labels.where(~held_out).groupBy("doc_id").agg(F.avg("quality").alias("quality")).where("quality is not null")
    model = fit(described.join(known, "doc_id").select("x", (F.col("quality") >= 0.5).alias("good")))

    @F.arrow_udf(DoubleType())
    def score(x: pa.Array) -> pa.Array:
        if isinstance(model, float):
            return pa.array(np.full(len(x), model))
        return pa.array(model.score(np.asarray(x.flatten()).reshape(-1, len(STATISTICS))))

    scored = described.select("doc_id", held_out.alias("held_out"), score("x").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
