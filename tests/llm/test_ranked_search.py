"""Ranked search against scores worked out one by one, on made-up rows."""

import random
import re
from collections import Counter
from math import floor, log

import numpy as np

from civiclake.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force(docs, items, k):
    read = lambda text: Counter(TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)})))
    held = [(i, c, c.total()) for i, c in ((i, read(t)) for i, t in docs) if c]
    n_docs, n_terms = len(held), sum(n for *_, n in held)
    holding = Counter(t for _, c, _ in held for t in c)
    out = Counter()
    for item, text in set(items):
        scores = []
        for i, counts, n in held:
            length = 75 + 25 * n * n_docs // n_terms
            score = sum(times * floor(1000 * log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * length))
                        for t, times in read(text).items() if counts[t])
            scores += [(-score, i is None, i or 0, i)] if score else []
        out.update((item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scores)[:k], 1))
    return out


def test_best_documents_equal_brute_force(spark, monkeypatch):
    r = random.Random(2)
    words = ["".join(r.choices("aeioustrné", k=r.randint(1, 4))) for _ in range(150)]
    texts = [" ".join(r.choices(words[: r.choice([20, 150])], k=r.randint(0, 80))) for _ in range(300)]
    texts += [texts[1]] * 30 + [None, "", "_-.", "A_b's\nC", " ".join(r.choices(words, k=20_000))]  # copies tie
    docs = [*enumerate(texts), (3, texts[3]), (None, texts[4])]
    items = [(i, " ".join(r.choices(words, k=r.randint(1, 30)))) for i in range(25)] + [(1, "a b C"), (90, None), (91, "nowhere"), (92, "!"), (93, texts[1])]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS item", "2 AS score").repartition(3)
    asked = spark.createDataFrame(items + items[:2], "item_id long, text string")
    for size in (1 << 16, 300):  # in one block, then in several
        monkeypatch.setattr(ranked_search, "BLOCK_BYTES", size)
        got = Counter(tuple(x) for x in ranked_search.search(table, asked, 7).collect())
        assert got == brute_force(docs, items, 7)
    assert ranked_search.search(table.limit(0), asked).count() == 0 and ranked_search.search(table, asked.limit(0)).count() == 0


def test_bounds_hold_and_prune():
    """No document scores above the bound of any ball that holds it, and balls of unlike documents are left closed."""
    r = np.random.default_rng(4)
    sizes = r.integers(1, 12, 400)
    terms = np.concatenate([np.sort(r.choice(40, n, replace=False)) + 40 * (i % 4) for i, n in enumerate(sizes)])
    values = r.integers(1, 10**9, sizes.sum())
    starts = np.concatenate([[0], np.cumsum(sizes)])
    tree = ranked_search.BallTree(starts, terms, values, 160)
    items = np.zeros((160, 4), np.int64)
    for k in range(4):
        items[r.choice(40, 6, replace=False) + 40 * k, k] = r.integers(1, 4, 6)
    bounds = tree.bounds(items.astype(float))
    for node, rows in enumerate(tree.rows):
        for row in rows:
            part = slice(starts[row], starts[row + 1])
            assert (values[part] @ items[terms[part]] <= bounds[node]).all()
    search = ranked_search.Search([Counter({int(t): int(items[t, k]) for t in np.flatnonzero(items[:, k])}) for k in range(4)], np.ones(160, np.int64), 1, 1, 3)
    opened = []
    monitored = tree.take
    tree.take = lambda rows: opened.append(len(rows)) or monitored(rows)
    search.add([[] for _ in range(4)], tree, np.arange(400), 0)
    assert sum(opened) < 400
