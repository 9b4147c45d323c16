"""Group the spelling variants of a corpus's words around their most frequent form.

Words one letter apart are found in tries of letter counts (``count_trie``). The
tries are cut into ranges of their leaves with about as many words each. A word
belongs to one range and visits those later ones in which its neighbours' paths
can end, so every pair meets once, in a task of bounded size.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe import workspace
from signalframe.llm.count_trie import CountTrie, letter_counts, word_end

MIN_LETTERS = 5
MIN_OCCURRENCES = 3
#: A word's form occurs at least so many times as often as the word.
FORM_RATIO = 2

#: Words of one range of the tries, and distinct words that a task counts before it passes them on.
RANGE_WORDS = 50_000
COUNTED_WORDS = 500_000

#: Levels of the tries that tell ranges apart, and the bits of a count there.
RANGE_LEVELS = 6
COUNT_BITS = 7

#: In UTF-8, U+00C0 to U+00FF are C3 and one more byte; ASCII letters stand for themselves.
PARTING = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))
OTHER_LETTERS = re.compile(rb"[\xc2\xc4-\xf4][\x80-\xbf]+")


def letter_runs(text: bytes | None) -> list[bytes]:
    """Maximal runs of ``A-Z``, ``a-z`` and U+00C0 to U+00FF in a UTF-8 text, with A-Z lower-cased."""
    return OTHER_LETTERS.sub(b" ", (text or b"").lower().translate(PARTING)).split()


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences, of all words long and frequent enough; a null text has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def passed_on() -> pa.RecordBatch:
            found = {w: n for w, n in counts.items() if len(w) - w.count(b"\xc3") >= MIN_LETTERS}
            counts.clear()
            words = pa.array(found.keys(), pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                for t in batch.column(0).slice(i, 500).to_pylist():
                    counts.update(letter_runs(t))
                if len(counts) > COUNTED_WORDS:
                    yield passed_on()
        yield passed_on()

    found = docs.select(F.col(text).cast("binary")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_OCCURRENCES)


def trie_places(words: list[bytes], last: bool) -> np.ndarray:
    """Numbers in the order in which the leaves of all tries stand, with or without ``last``."""
    place = word_end(words, last) + (int(last) << 16)
    for level in letter_counts(np.array([*words, b""], dtype=object))[:-1, :RANGE_LEVELS].T:
        place = (place << COUNT_BITS) + level
    return place


def _steps() -> np.ndarray:
    """What a surplus and a deficit of one each can add to a place."""
    one = [1 << (COUNT_BITS * i) for i in range(RANGE_LEVELS)]
    changes = {0, *one, *(-x for x in one), *(x - y for x in one for y in one)}
    return np.array(sorted(x for x in changes if x >= 0))


def _visits(words: DataFrame) -> tuple[DataFrame, int]:
    """Rows ``range``, ``searching``, ``last``, ``word`` and ``n``: each word at home and where it searches."""

    def latin(column: pa.Array) -> list[bytes]:
        return [w.encode("latin-1") for w in column.to_pylist()]

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = latin(batch.column("word"))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([trie_places(found, x) for x in (False, True)]))], ["place"])

    count = max(1, math.ceil(2 * words.count() / RANGE_WORDS))
    shares = [i / count for i in range(1, count)]
    found = words.mapInArrow(places, "place long").agg(F.percentile_approx("place", shares or [0.5], 20 * count)).first()[0]
    borders = np.unique(np.array(found if shares and found else [], dtype=np.int64))
    steps = _steps()

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 10_000):
                part = batch.slice(at, 10_000)
                for last in (False, True):
                    place = trie_places(latin(part.column("word")), last)
                    home = np.searchsorted(borders, place, side="right")
                    reached = np.sort(np.searchsorted(borders, place[:, None] + steps, side="right"), axis=1)
                    new = np.column_stack([reached[:, 0] > home, (reached[:, 1:] > reached[:, :-1]) & (reached[:, 1:] > home[:, None])])
                    row, column = np.nonzero(new)
                    rows = pa.array(np.concatenate([np.arange(len(home)), row]))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.concatenate([home, reached[row, column]]).astype(np.int32)),
                            pa.array(np.arange(len(rows)) >= len(home)), pa.array(np.full(len(rows), last)),
                            part.column("word").take(rows), part.column("n").take(rows),
                        ],
                        ["range", "searching", "last", "word", "n"],
                    )

    return words.select("word", "n").mapInArrow(visit, "range int, searching boolean, last boolean, word string, n long"), count


def near_words(words: DataFrame) -> DataFrame:
    """Per word with a near one: ``word``, ``n_near``, and ``form`` and ``form_n`` of the most frequent near word.

    ``words`` hold different words (``word``, ``n``). Of equally frequent near
    words the first in code-point order is meant.
    """
    visits, count = _visits(words)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for i in range(0, b.num_rows, 5_000) for row in zip(*(c.to_pylist() for c in b.slice(i, 5_000).columns), strict=True))
        for (_, last), group in groupby(rows, key=lambda r: r[:2]):
            _, _, searching, names, counts = zip(*group, strict=True)
            found = [w.encode("latin-1") for w in names]
            pairs = [np.concatenate([[x, y], [y, x]], axis=1) for x, y in CountTrie(found, np.array(searching), last).pairs() if len(x)]
            if not pairs:
                continue
            word, near = np.concatenate(pairs, axis=1)
            n = np.array(counts)
            rank = np.empty(len(found), dtype=np.int64)
            rank[sorted(range(len(found)), key=found.__getitem__)] = np.arange(len(found))
            order = np.lexsort((rank[near], -n[near], word))
            word, near = word[order], near[order]
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            names = np.array(names, dtype=object)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(names[word[first]], pa.string()), pa.array(np.diff(np.append(first, len(word)))),
                    pa.array(names[near[first]], pa.string()), pa.array(n[near[first]]),
                ],
                ["word", "n_near", "form", "form_n"],
            )

    met = visits.select("range", "last", "searching", "word", "n").repartition(count, "range").sortWithinPartitions("range", "last")
    found = met.mapInArrow(search, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("_best")).select(
        "word", "n_near", F.col("_best.form").alias("form"), (-F.col("_best.less")).alias("form_n")
    )


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that begins at each ``word`` with its ``form``.

    Each step doubles how far every word looks ahead. A form is more frequent than
    its word, so chains have an end.
    """
    ahead = workspace.reliable_checkpoint(forms.select("word", F.col("form").alias("root")))
    while True:
        beyond = ahead.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        found = workspace.reliable_checkpoint(ahead.join(beyond, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), "_next"))
        ahead = found.drop("_next")
        if found.where("_next is not null").isEmpty():
            return ahead


def spelling_groups(docs: DataFrame, text: str = "text") -> DataFrame:
    """Group the words of all texts: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words are runs of Latin letters, A-Z lower-cased, of five letters or more
    that occur three times or more. Two words are near if one inserted, deleted
    or replaced letter makes one of the other. A word's ``form`` is its most
    frequent near word, if that occurs at least twice as often, else null; its
    ``root`` is where the forms of forms end, the word itself if it has none.
    Null and empty texts have no words; repeated rows count again; without words
    the result is empty.
    """
    words = workspace.write_table(count_words(docs, text), f"{workspace.run_folder(docs.sparkSession, 'spellings')}/words")
    near = words.join(near_words(words), "word", "left")
    found = F.col("form_n") >= FORM_RATIO * F.col("n")
    near = workspace.reliable_checkpoint(
        near.select("word", F.when(found, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(found, F.col("form_n")).alias("form_n"))
    )
    return near.join(follow_forms(near.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
