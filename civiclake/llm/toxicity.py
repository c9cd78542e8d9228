"""Toxic spans by a linear-chain conditional random field, and document scores from its marginals.

Only documents are labelled, so tokens get their labels from them: a word, or its first letters, that
occurs in far more toxic documents than chance allows marks its tokens there as toxic; all other tokens,
and all of clean documents, are labelled clean. The field learns from these tokens how far each such
feature, and a toxic or clean neighbour, can be trusted.

Tokens without a learned feature look alike to the field, so a run of them is one power of its
transition matrix, and forward-backward steps over it at once: results are exact, at the cost of the few
tokens that matter.

A null text is empty. Without labels of both kinds every score is the share of toxic labels, or 0. Labels
that are null are left out, and the labels of a repeated id are averaged.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.llm.tables import written

#: Labelled documents of either kind that the model is fitted on, those with the smallest hashes of their ids.
MAX_TOXIC, MAX_CLEAN = 1500, 3000
PREFIXES = (4, 5, 6)
#: Least likelihood-ratio statistic of a feature that marks tokens, and least toxic documents with it.
LEAST_EVIDENCE, LEAST_DOCUMENTS = 20.0, 4
#: Tokens of a training window, and one in how many windows without any feature is used (and weighed as many).
TRAINING_WINDOW, SKIPPED = 8, 50
LONGEST_STEP = 64
EDGES = ".,;:!?\"'()[]{}*#$%&|<>"


def tokens(text: str) -> list[str]:
    return text.lower().split()


def features(token: str) -> set[str]:
    """The bare word and its beginnings; a beginning ends in a hyphen."""
    word = token.strip(EDGES)
    return {word, *(word[:n] + "-" for n in PREFIXES if len(word) >= n)} if word else set()


def without_copies(texts: list[str]) -> list[str]:
    """Leaves out texts that begin or end like an earlier one, whose other words would look telling too."""
    seen: set[str] = set()
    kept = []
    for text in texts:
        ends = {"^" + text[:40], text[-40:] + "$"}
        if not ends & seen:
            kept.append(text)
        seen |= ends
    return kept


def telling_features(toxic: list[str], clean: list[str]) -> set[str]:
    """Features that occur in more toxic documents than their frequency over all documents explains."""
    kinds = [lambda w: w, *(lambda w, n=n: w[:n] + "-" if len(w) >= n else "" for n in PREFIXES)]
    seen = lambda text, kind: {kind(t.strip(EDGES)) for t in set(tokens(text))} - {""}
    share, found = len(toxic) / max(1, len(toxic) + len(clean)), set()
    for kind in kinds:  # one kind at a time, which bounds the memory
        inside: Counter = Counter()
        for text in toxic:
            inside.update(seen(text, kind))
        inside = Counter({f: n for f, n in inside.items() if n >= LEAST_DOCUMENTS})
        outside: Counter = Counter()
        for text in clean:
            outside.update(seen(text, kind) & inside.keys())
        for feature, a in inside.items():
            b = outside[feature]
            expected = (a + b) * share
            evidence = 2 * (a * np.log(a / expected) + (b * np.log(b / (a + b - expected)) if b else 0))
            if a > expected and evidence >= LEAST_EVIDENCE:
                found.add(feature)
    return found


class ToxicSpans:
    """Weights of the field: one for each feature, the bias of a toxic token, and the four transitions."""

    def __init__(self, weights: dict[str, float], bias: float, transitions: np.ndarray):
        self.weights, self.bias = weights, bias
        self.transitions = np.exp(transitions)
        plain = self.transitions * np.exp([0.0, bias])  # from a state to the state of a plain token
        plain /= np.abs(np.linalg.eigvals(plain)).max()
        self.steps = [np.eye(2)]  # powers beyond the last no longer change
        for _ in range(LONGEST_STEP):
            self.steps.append(self.steps[-1] @ plain)
        self.calibration = (0.0, 1.0)
        self._evidence: _Evidence | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_evidence": None}

    def marginals(self, text: str) -> tuple[list[int], list[float]]:
        """Places of the tokens with a learned feature and the probability that each is toxic."""
        if self._evidence is None or len(self._evidence) > 1_000_000:
            self._evidence = _Evidence(self.weights)
        evidence = np.array(list(map(self._evidence.__getitem__, tokens(text))))
        places = np.flatnonzero(evidence).tolist()
        if not places:
            return [], []
        step = lambda gap: self.steps[min(gap, LONGEST_STEP)]
        forward, before, at = [], np.array([1.0, np.exp(self.bias)]), 0
        emissions = [np.array([1.0, np.exp(self.bias + evidence[i])]) for i in places]
        for i, emission in zip(places, emissions):
            if i == 0:
                now = emission
            else:
                now = before @ step(i - at - 1) @ self.transitions * emission
            before, at = now / now.sum(), i
            forward.append(before)
        after, at, out = np.ones(2), len(evidence) - 1, []
        for k in range(len(places) - 1, -1, -1):
            i = places[k]
            if k == len(places) - 1:
                after = step(at - i) @ np.ones(2)
            else:
                after = step(places[k + 1] - i - 1) @ self.transitions @ (emissions[k + 1] * after)
            after = after / after.sum()
            both = forward[k] * after
            out.append(float(both[1] / both.sum()))
        return places, out[::-1]

    def raw_score(self, text: str) -> tuple[float, list[int]]:
        """Log-odds that any token is toxic, and the places of those that probably are."""
        places, chance = self.marginals(text)
        clean = float(np.log1p(-np.minimum(chance, 1 - 1e-9)).sum()) if places else 0.0
        odds = np.log(max(-np.expm1(clean), 1e-6)) - max(clean, -14.0)
        return float(odds), [i for i, p in zip(places, chance) if p >= 0.5]

    def score(self, text: str) -> tuple[float, list[tuple[int, int]]]:
        """The probability that a text is toxic, and the code points of its toxic spans."""
        odds, places = self.raw_score(text)
        a, b = self.calibration
        spans: list[tuple[int, int]] = []
        if places:
            found = [m.span() for m in re.finditer(r"\S+", text)]
            for last, i in zip([-2, *places], places):
                start, end = found[i] if i < len(found) else (len(text), len(text))
                if i == last + 1:
                    start = spans.pop()[0]
                spans.append((start, end))
        return float(1 / (1 + np.exp(-(a + b * odds)))), spans


class _Evidence(dict):
    """Sum of the learned weights of a token's features, kept for each token once seen."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, token: str) -> float:
        value = self[token] = sum(self.weights.get(f, 0.0) for f in features(token))
        return value


def _training_windows(texts: Iterable[tuple[str, bool]], found: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features (window, token, up to 4), labels (window, token) and weights of windows; feature 0 is none."""
    rows, labels, weights, plain = [], [], [], 0
    known: dict[str, list[int]] = {}
    for text, toxic in texts:
        words = tokens(text)
        for at in range(0, len(words) - TRAINING_WINDOW + 1, TRAINING_WINDOW):
            window = []
            for w in words[at : at + TRAINING_WINDOW]:
                if w not in known:
                    own = sorted(found[f] for f in features(w) if f in found)
                    known[w] = own + [0] * (1 + len(PREFIXES) - len(own))
                window.append(known[w])
            marked = [toxic and w[0] > 0 for w in window]
            if any(w[0] for w in window):
                weights.append(1.0)
            else:
                plain += 1
                if plain % SKIPPED:
                    continue
                weights.append(float(SKIPPED))
            rows.append(window)
            labels.append(marked)
    return np.array(rows, np.int64), np.array(labels, np.int64), np.array(weights)


def train(toxic: list[str], clean: list[str], steps: int = 150) -> ToxicSpans:
    """Maximises the penalised likelihood of the derived token labels by gradient steps over short windows."""
    names = sorted(telling_features(toxic, clean))
    number = {f: i + 1 for i, f in enumerate(names)}
    rows, labels, weight = _training_windows([(t, True) for t in toxic] + [(t, False) for t in clean], number)
    emission, move = np.zeros(len(names) + 1), np.zeros((2, 2))  # emission[0] is the bias of a toxic token
    if len(rows):
        pairs = np.zeros((2, 2))
        np.add.at(pairs, (labels[:, :-1], labels[:, 1:]), weight[:, None])
        want = np.zeros(len(names) + 1)
        np.add.at(want, rows, (labels * weight[:, None])[..., None])
        want[0] = (labels * weight[:, None]).sum()
        size_e, size_m = np.ones_like(emission), np.ones_like(move)
        for _ in range(steps):
            own = np.where(rows > 0, emission[rows], 0).sum(axis=2) + emission[0]
            state = np.exp(np.stack([np.zeros_like(own), own], axis=2))
            step, n = np.exp(move), rows.shape[1]
            forward, backward = [state[:, 0]], [np.ones_like(state[:, 0])]
            for t in range(1, n):
                forward.append(forward[-1] @ step * state[:, t])
                backward.append((backward[-1] * state[:, n - t]) @ step.T)
            backward = backward[::-1]
            total = forward[-1].sum(axis=1)
            chance = np.stack([f[:, 1] * b[:, 1] / total for f, b in zip(forward, backward)], axis=1) * weight[:, None]
            got = np.bincount(rows.ravel(), np.repeat(chance.ravel(), rows.shape[2]), len(emission))
            got[0] = chance.sum()
            slope = want - got - 0.1 * emission
            slope_m = pairs - 0.1 * move
            for t in range(n - 1):
                joint = forward[t][:, :, None] * step * (state[:, t + 1] * backward[t + 1])[:, None, :]
                slope_m -= (joint * (weight / total)[:, None, None]).sum(axis=0)
            size_e, size_m = size_e + slope**2, size_m + slope_m**2
            emission, move = emission + slope / np.sqrt(size_e), move + slope_m / np.sqrt(size_m)
    model = ToxicSpans(dict(zip(names, emission[1:].tolist())), float(emission[0]), move)
    return model


def calibrate(model: ToxicSpans, toxic: list[str], clean: list[str], share: float) -> None:
    """Fits the logistic curve from the field's log-odds to a document's, with toxic documents at their true share."""
    x = np.array([model.raw_score(t)[0] for t in toxic + clean])
    y = np.repeat([1.0, 0.0], [len(toxic), len(clean)])
    weight = np.where(y == 1, share / len(toxic), (1 - share) / len(clean)) * len(y)
    design, theta = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ theta, -30, 30)))
        slope = design.T @ (weight * (y - p)) - 0.1 * theta
        theta = theta + np.linalg.solve((design * (weight * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), slope)
    model.calibration = (float(theta[0]), max(0.0, float(theta[1])))


def fit(docs: DataFrame, labels: DataFrame) -> ToxicSpans | float:
    """The model of a bounded sample of labelled documents; the share of toxic labels where a kind is missing."""
    known = labels.groupBy("doc_id").agg(F.avg("toxic").alias("toxic")).where("toxic is not null and doc_id is not null")
    known = written(known.select("doc_id", (F.col("toxic") >= 0.5).alias("toxic")), "toxic-labels")
    counts = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    share = counts.get(True, 0) / max(1, sum(counts.values()))
    first = lambda kind, n: known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    sample = written(first(True, MAX_TOXIC).unionByName(first(False, MAX_CLEAN)), "labelled-sample")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(sample, "doc_id").dropDuplicates(["doc_id"])
    texts = rows.orderBy("doc_id").select("text", "toxic").collect()
    toxic, clean = (without_copies([t for t, bad in texts if bad is kind]) for kind in (True, False))
    if not toxic or not clean:
        return share
    model = train(toxic, clean)
    calibrate(model, toxic, clean, share)
    return model


def score_documents(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """(doc_id, held_out, score, predicted, spans) for every whole text; labels of held-out ids are never read.

    `held_out` is a condition on doc_id. `labels` has doc_id and toxic (1 is toxic). `spans` are the
    (start, end) code points of runs of tokens that are probably toxic.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels.where(~held_out)))

    @F.arrow_udf("score double, spans array<struct<start:int,end:int>>")
    def score(texts: pa.Array) -> pa.Array:
        found = [(model.value, []) if isinstance(model.value, float) else model.value.score(t or "") for t in texts.to_pylist()]
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.StructArray.from_arrays([
            pa.array([s for s, _ in found], pa.float64()),
            pa.array([[{"start": a, "end": b} for a, b in x] for _, x in found], pa.list_(span))], ["score", "spans"])

    scored = docs.select("doc_id", held_out.alias("held_out"), score("text").alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.spans")
