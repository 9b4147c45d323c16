"""Pack documents into training sequences of a fixed token budget.

The packing is planned on the histogram of piece lengths, which has at most
one entry per token of the budget, however large the corpus. Non-negative
least squares finds how often to repeat each few-document length pattern so
that the patterns together match the histogram; the counts are rounded down,
and the pieces left over are packed best-fit. Spark then ranks the pieces of
each length and puts each one where the plan has its rank.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalframe import workspace
from signalframe.llm.tokens import encoder, tokenizer_file
from signalframe.operators.sampling import running_total

SEQUENCE_TOKENS = 4096

#: Lengths are grouped into this many classes for the patterns, and a pattern has at most so many documents.
LENGTH_CLASSES = 64
PATTERN_DOCS = 2

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(
    docs: DataFrame, budget: int = SEQUENCE_TOKENS, key: str = "doc_id", text: str = "text", end_id: int = 1,
    tokenizer: str | None = None,
) -> DataFrame:
    """Encode each text, append ``end_id`` and cut it into pieces of at most ``budget`` tokens.

    A null or empty text is one piece that holds the end id.
    """
    path = tokenizer_file(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(path)
        last = np.array([end_id], dtype=enc.dtype).tobytes()
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                rows = []
                for doc, packed in zip(part.column(0).to_pylist(), enc.encode(part.column(1).to_pylist()), strict=True):
                    ids = np.frombuffer(packed + last, dtype=enc.dtype).astype("<u4")
                    for n, at in enumerate(range(0, len(ids), budget)):
                        piece = ids[at : at + budget]
                        rows.append((doc, n, at, len(piece), zlib.crc32(piece.tobytes())))
                columns = zip(*rows, strict=True)
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    rows = docs.select(F.col(key).cast("long"), F.col(text).cast("binary"))
    return rows.mapInArrow(cut, PIECE_SCHEMA)


def length_patterns(classes: int = LENGTH_CLASSES, most_docs: int = PATTERN_DOCS) -> list[tuple[int, ...]]:
    """All multisets of at most ``most_docs`` length classes that fill a sequence exactly, longest first."""

    def split(left: int, most: int, docs: int) -> Iterator[tuple[int, ...]]:
        if left == 0:
            yield ()
        elif docs:
            for first in range(min(left, most), math.ceil(left / docs) - 1, -1):
                for rest in split(left - first, first, docs - 1):
                    yield (first, *rest)

    return list(split(classes, classes, most_docs))


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, steps: int = 2_000) -> np.ndarray:
    """``x >= 0`` that minimises ``|a x - b|``, by accelerated projected gradient steps."""
    gram, target = a @ a.T, a.T @ b
    rate = 1.0 / max(np.linalg.eigvalsh(gram)[-1], 1e-9)
    x = y = np.zeros(a.shape[1])
    t = 1.0
    for _ in range(steps):
        new = np.maximum(0.0, y - rate * (a.T @ (a @ y) - target))
        t_new = (1 + math.sqrt(1 + 4 * t * t)) / 2
        y = new + (t - 1) / t_new * (new - x)
        x, t = new, t_new
    return x


class PackingPlan(NamedTuple):
    """Runs of equal-length pieces: ranks from ``first`` on go to sequences from ``sequence`` on, at ``offset``."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    n_sequences: int


def plan_packing(histogram: dict[int, int], budget: int = SEQUENCE_TOKENS) -> PackingPlan:
    """Plan sequences for ``histogram[length]`` pieces of each length from 1 to ``budget``.

    Each step of the plan repeats one composition of lengths until a length
    or the pattern runs out, so the plan's size depends on the budget and not
    on the number of pieces.
    """
    left = np.zeros(budget + 1, dtype=np.int64)
    for length, n in histogram.items():
        left[length] = n
    taken = np.zeros_like(left)
    width = math.ceil(budget / LENGTH_CLASSES)
    runs: list[tuple[int, int, int, int]] = []
    n_sequences = 0

    def longest(chosen: dict[int, int], least: int, most: int) -> int:
        """The longest length in the range that still has an unused piece, or 0."""
        for at in np.flatnonzero(left[least : most + 1])[::-1].tolist():
            if left[least + at] > chosen.get(least + at, 0):
                return least + at
        return 0

    def fill(pattern: tuple[int, ...], repeats: int) -> int:
        """Put one composition that begins with ``pattern`` into up to ``repeats`` sequences."""
        nonlocal n_sequences
        chosen: dict[int, int] = {}
        room = budget
        for c in pattern[:-1] or pattern:
            length = longest(chosen, (c - 1) * width + 1, min(c * width, room))
            if not length:
                return 0
            chosen[length] = chosen.get(length, 0) + 1
            room -= length
        while room and (length := longest(chosen, 1, room)):
            n = min(room // length, int(left[length]) - chosen.get(length, 0))
            chosen[length] = chosen.get(length, 0) + n
            room -= n * length
        times = min([repeats, *(int(left[length]) // n for length, n in chosen.items())])
        offset = 0
        for length, n in chosen.items():
            for _ in range(n):
                runs.append((length, int(taken[length]), n_sequences, offset))
                taken[length] += times
                left[length] -= times
                offset += length
        n_sequences += times
        return times

    patterns = length_patterns()
    matrix = np.zeros((LENGTH_CLASSES, len(patterns)))
    for j, pattern in enumerate(patterns):
        for c in pattern:
            matrix[c - 1, j] += 1
    by_class = np.add.reduceat(np.append(left[1:], np.zeros(LENGTH_CLASSES * width - budget)), np.arange(0, LENGTH_CLASSES * width, width))
    repeats = np.floor(non_negative_least_squares(matrix, by_class)).astype(np.int64)
    for j in range(len(patterns)):
        open_ = int(repeats[j])
        while open_ > 0 and (done := fill(patterns[j], open_)):
            open_ -= done
    while left.any():
        length = int(np.flatnonzero(left)[-1])
        fill((math.ceil(length / width),), int(left[length]))
    order = sorted(runs)
    columns = np.array(order, dtype=np.int64).reshape(-1, 4).T
    return PackingPlan(*columns, n_sequences)


def pack(pieces: DataFrame, budget: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    Offsets in a sequence are gapless from 0. Repeated rows are packed as
    rows of their own; an empty table stays empty.
    """
    pieces = workspace.reliable_checkpoint(pieces)
    counts = pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()  # one row per length
    plan = plan_packing({r["length"]: r["n"] for r in counts}, budget)
    # Runs sort by length and first rank, so one number finds a piece's run.
    rank_bits = max(1, int(max([1, *(r["n"] for r in counts)])).bit_length())
    keys = (plan.length << rank_bits) + plan.first
    schema = T.StructType([*pieces.schema, *(T.StructField(c, T.LongType()) for c in ("sequence_id", "offset"))])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("_before").to_numpy(zero_copy_only=False).astype(np.int64)
            length = batch.column("length").to_numpy(zero_copy_only=False)
            run = np.searchsorted(keys, (length << rank_bits) + rank, side="right") - 1
            kept = [c for n, c in zip(batch.schema.names, batch.columns, strict=True) if n not in ("_before", "_one")]
            placed = [plan.sequence[run] + rank - plan.first[run], plan.offset[run]]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, placed)], schema.names)

    ranked = running_total(pieces.withColumn("_one", F.lit(1)), ["length"], ["doc_id", "piece"], "_one")
    return ranked.select(*pieces.columns, "_before").mapInArrow(place, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all ``documents`` into sequences of 4096 tokens: one row per piece with its place."""
    return pack(token_pieces(spark.read.parquet(f"{data_dir}/documents.parquet")))
