"""Jaccard links among a bounded number of n-gram sets, found in a prefix tree."""

from __future__ import annotations

import numpy as np


class _Node:
    """Elements ``begin`` to ``end`` that the sorted sets ``lo`` to ``hi`` share, and what follows them."""

    __slots__ = ("begin", "end", "lo", "hi", "shortest", "longest", "children")

    def __init__(self, begin: int, end: int, lo: int, hi: int, lengths: np.ndarray, children: list[_Node]):
        self.begin, self.end, self.lo, self.hi, self.children = begin, end, lo, hi, children
        self.shortest, self.longest = int(lengths[lo:hi].min()), int(lengths[lo:hi].max())


def _common(x: np.ndarray, y: np.ndarray) -> int:
    n = min(len(x), len(y))
    differ = np.flatnonzero(x[:n] != y[:n])
    return int(differ[0]) if len(differ) else n


def _build(sets: list[np.ndarray], lengths: np.ndarray) -> list[_Node]:
    """The tree's top nodes; ``sets`` are sorted and differ from each other."""
    shared = [_common(x, y) for x, y in zip(sets, sets[1:])]

    roots: list[_Node] = []
    work = [(0, len(sets), 0, roots)]
    while work:
        lo, hi, depth, out = work.pop()
        # Sets that part at this depth begin different branches.
        cuts = [lo, *(i + 1 for i in range(lo, hi - 1) if shared[i] <= depth), hi]
        for a, b in zip(cuts, cuts[1:]):
            end = int(lengths[a]) if b - a == 1 else min(shared[a : b - 1])
            node = _Node(depth, end, a, b, lengths, [])
            out.append(node)
            if b - a > 1:
                first = a + (int(lengths[a]) == end)  # a set that ends here is a leaf of this node
                if first < b:
                    work.append((first, b, end, node.children))
    return roots


def jaccard_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Label sets that Jaccard similarity of ``percent`` or more connects.

    ``sets`` hold different values each and no set is empty. Returns for each
    set the index of one set of its group. Elements are ordered by how many
    sets hold them, so that similar sets share long paths: the overlap with a
    path is computed once for all sets below it. A branch is left when the
    elements that remain cannot make any of its sets similar enough, or when
    all its sets are in the searching set's group already.
    """
    values, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(values), dtype=np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(values))
    ordered = [np.sort(x) for x in np.split(rank[inverse], np.cumsum([len(x) for x in sets])[:-1])]
    keys = [x.astype(">u4").tobytes() for x in ordered]
    order = sorted(range(len(sets)), key=keys.__getitem__)
    unique = [i for i, at in enumerate(order) if i == 0 or keys[at] != keys[order[i - 1]]]
    slot = np.searchsorted(unique, np.arange(len(order)), side="right") - 1
    rows = [ordered[order[i]] for i in unique]
    lengths = np.array([len(x) for x in rows])
    groups = np.arange(len(rows))
    roots = _build(rows, lengths)
    present = np.zeros(len(values), dtype=bool)
    total = 100 + percent
    shared_ranks = int(np.count_nonzero(counts > 1))  # these come first in the order
    for q, query in enumerate(rows):
        if 100 * int(np.searchsorted(query, shared_ranks)) < percent * len(query):
            continue  # too few of its elements are in any other set
        present[query] = True
        a = len(query)
        work = [(node, 0) for node in roots]
        while work:
            node, overlap = work.pop()
            # Earlier sets have searched for this one.
            if node.hi <= q + 1 or (groups[max(node.lo, q) : node.hi] == groups[q]).all():
                continue
            path = rows[node.lo][node.begin : node.end]
            overlap += int(np.count_nonzero(present[path]))
            ahead = a - int(np.searchsorted(query, path[-1], side="right")) if len(path) else a
            if total * (overlap + min(ahead, node.longest - node.end)) < percent * (a + node.shortest):
                continue
            if lengths[node.lo] == node.end and total * overlap >= percent * (a + node.end) and groups[node.lo] != groups[q]:
                groups[groups == groups[node.lo]] = groups[q]
            work.extend((child, overlap) for child in node.children)
        present[query] = False
    first = np.empty(len(rows), dtype=np.int64)
    first[slot[::-1]] = np.array(order)[::-1]
    out = np.empty(len(sets), dtype=np.int64)
    out[np.array(order)] = first[groups[slot]]
    return out
