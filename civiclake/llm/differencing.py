"""Karmarkar-Karp differencing: sizes dealt into a given number of windows with near-equal sums."""

from __future__ import annotations

import heapq

import numpy as np


def balance(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each item.

    Every item starts as a partition of its own. The two partitions with the widest spread are merged
    again and again, the fullest windows of one with the emptiest of the other, until one is left.
    """
    n = len(sizes)
    if windows == 1 or not n:
        return np.zeros(n, np.int64)
    # a partition: its spread (negative, for the heap), then loads and contents of the windows in use, fullest first
    heap = [(-int(s), i, np.array([s]), np.array([i])) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    merged: list[np.ndarray] = []  # contents of two windows that became one; they count on from n
    next_node = n
    while len(heap) > 1:
        _, name, a, a_nodes = heapq.heappop(heap)
        _, _, b, b_nodes = heapq.heappop(heap)
        shared = max(0, len(a) + len(b) - windows)
        loads = np.concatenate([a, b[: len(b) - shared]])
        nodes = np.concatenate([a_nodes, b_nodes[: len(b) - shared]])
        if shared:  # the emptiest windows of one partition meet the fullest that the other has left for them
            at = slice(windows - len(b), windows - len(b) + shared)
            loads[at] += b[::-1][:shared]
            merged.append(np.stack([nodes[at], b_nodes[::-1][:shared]], axis=1))
            nodes[at] = next_node + np.arange(shared)
            next_node += shared
        order = np.argsort(-loads, kind="stable")
        loads, nodes = loads[order], nodes[order]
        if len(loads) == windows:
            loads = loads - loads[-1]
        heapq.heappush(heap, (-int(loads[0]), name, loads, nodes))
    pairs = np.concatenate(merged).tolist() if merged else []
    window = np.zeros(n, np.int64)
    stack = [(int(x), w) for w, x in enumerate(heap[0][3])]
    while stack:
        node, w = stack.pop()
        if node < n:
            window[node] = w
        else:
            stack.extend((x, w) for x in pairs[node - n])
    return window


def fill(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each item, in the fewest near-equal windows found whose sums stay within `capacity`."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = balance(sizes, windows)
        most = int(np.bincount(window, sizes, minlength=1).max()) if len(sizes) else 0
        if most <= capacity:
            return window
        windows = max(windows + 1, -(-windows * most // capacity))
