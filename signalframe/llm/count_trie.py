"""Pairs of words one letter apart, found in a trie of letter counts.

Letters fall into groups, and a word's counts per group, one after the other,
are its path in the trie. One inserted, deleted or replaced letter adds at most
one to a count and takes at most one from another, so a search goes down the
trie with one surplus and one deficit to spend. The words at its leaves are
compared letter by letter.

A letter's change leaves the first two letters of a word as they are, or the last
two. So there is a trie for each beginning and one for each ending, and words
that are only put together from the same parts in another order do not meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Letters by group; all others share one more group. The groups part words of European languages evenly.
GROUPS = ("e", "a", "io", "n", "r", "t", "s", "lgv", "uhbw", "dcmpk")

#: Counts are told apart up to this one. A letter more or less still changes a count by one at most.
MOST = 63

#: Pairs of branches, and of words, that are looked at together.
TOGETHER = 200_000

#: Words up to this length are compared as rows of a matrix.
ROW_LETTERS = 32


def letter_counts(words: np.ndarray) -> np.ndarray:
    """Counts per letter group, as rows of small integers, of Latin-1 ``words`` (an array of bytes objects)."""
    group = np.full(256, len(GROUPS), dtype=np.int64)
    for i, letters in enumerate(GROUPS):
        group[list(letters.encode())] = i
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer(b"".join(words), np.uint8)
    size = len(GROUPS) + 1
    places = np.repeat(np.arange(len(words)) * size, lengths) + group[letters]
    counts = np.bincount(places, minlength=len(words) * size).reshape(len(words), size)
    return np.minimum(counts, MOST).astype(np.int8)


def _products(a_from: np.ndarray, a_to: np.ndarray, b_from: np.ndarray, b_to: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of a number in ``a_from`` to ``a_to`` and one in ``b_from`` to ``b_to``, with the row they are from."""
    width = b_to - b_from
    sizes = (a_to - a_from) * width
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return a_from[row] + at // width[row], b_from[row] + at % width[row], row


def one_apart(a: bytes, b: bytes) -> bool:
    """Whether one inserted, deleted or replaced letter makes ``b`` of ``a``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def word_end(words: list[bytes] | np.ndarray, last: bool) -> np.ndarray:
    """The first two letters of each word as a number, or the last two."""
    pairs = b"".join(w[-2:] if last else w[:2] for w in words)
    return np.frombuffer(pairs, ">u2").astype(np.int64)


class CountTrie:
    """Tries whose levels are letter groups, their branches counts, and their leaves words with equal counts.

    Words are Latin-1 and have four letters at least. There is a trie for each
    pair of first letters or, with ``last``, for each pair of last letters; the
    latter leave out pairs of words that the former find. ``searching`` marks
    words that are pairs only with words that are not so marked.
    """

    def __init__(self, words: list[bytes], searching: np.ndarray, last: bool = False):
        self.words = np.empty(len(words), dtype=object)
        self.words[:] = words
        counts = np.column_stack([word_end(words, last), letter_counts(self.words)])
        self.begin = word_end(words, False) if last else None
        order = np.lexsort(counts.T[::-1])
        self.order, counts = order, counts[order]
        self.words, self.home = self.words[order], ~searching[order]
        self.lengths = np.fromiter(map(len, self.words), np.int64, len(order))
        self.rows = np.array([w[:ROW_LETTERS] for w in self.words], dtype=f"S{ROW_LETTERS}").view(np.uint8).reshape(-1, ROW_LETTERS)
        #: Per level: the count on each branch, where its branches on the next level begin and end, and if it leads home.
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        parted = np.zeros(len(order), dtype=bool)
        parted[0] = True
        starts = []
        for level in range(counts.shape[1]):
            parted[1:] |= counts[1:, level] != counts[:-1, level]
            starts.append(np.flatnonzero(parted))
        for level, begins in enumerate(starts):
            below = starts[level + 1] if level + 1 < len(starts) else np.arange(len(order))
            lo = np.searchsorted(below, begins)
            hi = np.append(lo[1:], len(below))
            self.levels.append((counts[begins, level], lo, hi, np.logical_or.reduceat(self.home, begins)))

    def candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of words whose counts have at most one surplus and one deficit, by depth-first search.

        The trie is searched for all its words at once: a step takes pairs of
        branches and goes down to those of their branches that the budget
        still allows.
        """
        top = np.arange(len(self.levels[0][0]))
        work = [(0, top, top, np.zeros_like(top))]
        while work:
            level, a, b, spent = work.pop()
            if len(a) > TOGETHER // 8 and len(a) > 1:
                half = len(a) // 2
                work += [(level, a[half:], b[half:], spent[half:]), (level, a[:half], b[:half], spent[:half])]
                continue
            _, lo, hi, _ = self.levels[level]
            x, y, row = _products(lo[a], hi[a], lo[b], hi[b])
            if level + 1 == len(self.levels):
                keep = (x < y) & (self.home[x] | self.home[y])
                yield x[keep], y[keep]
                continue
            count, _, _, home = self.levels[level + 1]
            more = count[y] - count[x]
            now = (more > 0) + 2 * (more < 0)
            keep = (x <= y) & (np.abs(more) <= 1) & (spent[row] & now == 0) & (home[x] | home[y])
            if keep.any():
                work.append((level + 1, x[keep], y[keep], (spent[row] | now)[keep]))

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions in the given list of all pairs of words that are one letter apart."""
        for a, b in self.candidates():
            for at in range(0, len(a), TOGETHER):
                x, y = a[at : at + TOGETHER], b[at : at + TOGETHER]
                swap = self.lengths[x] > self.lengths[y]
                x, y = np.where(swap, y, x), np.where(swap, x, y)
                near = self._near(x, y)
                x, y = self.order[x[near]], self.order[y[near]]
                if self.begin is not None:
                    other = self.begin[x] != self.begin[y]
                    x, y = x[other], y[other]
                yield x, y

    def _near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether words ``a``, not longer than ``b``, are one letter apart from them."""
        out = np.zeros(len(a), dtype=bool)
        long = self.lengths[b] > ROW_LETTERS
        equal = ~long & (self.lengths[a] == self.lengths[b])
        out[equal] = np.count_nonzero(self.rows[a[equal]] != self.rows[b[equal]], axis=1) == 1
        more = np.flatnonzero(~long & (self.lengths[a] + 1 == self.lengths[b]))
        x, y = self.rows[a[more]], self.rows[b[more]]
        first = (x != y).argmax(axis=1)
        # From the first difference on, the longer word goes on one letter later.
        last = ROW_LETTERS - 1 - (x[:, :-1] != y[:, 1:])[:, ::-1].argmax(axis=1) - 1
        some = (x[:, :-1] != y[:, 1:]).any(axis=1)
        out[more] = ~some | (last < first)
        out[long] = [one_apart(*p) for p in zip(self.words[a[long]], self.words[b[long]], strict=True)]
        return out
