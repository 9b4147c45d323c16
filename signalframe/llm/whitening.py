"""Whiten embeddings by their exact covariance, which variances alone give.

Entries become whole numbers, so that sums over any number of rows are exact
and the same in any order. For every dimension and every sum of two dimensions
the squares of the centred values are added up. As
``var(a + b) = var(a) + var(b) + 2 cov(a, b)``, differences of these variances are
all covariances. The matrix has the size of a vector squared, however many rows
there are, and its eigenvectors turn and scale each vector on its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe import workspace

#: Steps per unit that entries are rounded down to, and what is added to make them positive.
STEPS = 64
SHIFT = 1_000_000
#: Entries beyond this size count as this size.
LARGEST = float(1 << 30)

COMPONENTS = 16

#: Numbers that a task takes at a time, and the greatest for which sums of squares fit 64 bits.
ENTRIES_AT_A_TIME = 1_000_000
SMALL = 1 << 20


class Whitening(NamedTuple):
    """``n`` different vectors with ``sums``, the leading ``axes`` as columns, their variances and shares of all variance."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def whole_numbers(vector: str | Column) -> Column:
    """``floor(64 c) + 1000000`` of each entry ``c``, and null for a vector with a null or infinite entry or NaN."""
    vector = (F.col(vector) if isinstance(vector, str) else vector).cast("array<double>")
    sound = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    limited = F.transform(vector, lambda c: F.floor(F.greatest(F.least(c, F.lit(LARGEST)), F.lit(-LARGEST)) * STEPS) + SHIFT)
    return F.when(sound, limited)


def _matrices(batches: Iterator[pa.RecordBatch], column: str = "x") -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with their vectors as rows of a matrix."""
    for batch in batches:
        at = 0
        while at < batch.num_rows:
            size = len(batch.column(column)[at])
            part = batch.slice(at, max(1, ENTRIES_AT_A_TIME // max(1, size)))
            yield part, part.column(column).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, size)
            at += part.num_rows


def _wide(values: np.ndarray, limit: int) -> np.ndarray:
    """``values``, as Python's unbounded integers where one of them is over ``limit``."""
    return values.astype(object) if len(values) and int(np.abs(values).max()) > limit else values


def pair_squares(values: np.ndarray) -> np.ndarray:
    """Sums of squares over the rows: of column ``i`` at ``(i, i)``, and of columns ``i`` and ``j`` added at ``(i, j)``."""
    values = _wide(values, SMALL)
    size = values.shape[1]
    out = np.zeros((size, size), dtype=object)
    for i in range(size):
        added = values[:, i:] + values[:, i : i + 1]
        added[:, 0] = values[:, i]
        out[i, i:] = (added * added).sum(axis=0)
    return out


def covariance(n: int, remainders: list[int], squares: np.ndarray) -> np.ndarray:
    """Covariances, divisor ``n``, from ``pair_squares`` of values that add up to ``remainders``; each rounded once."""
    size = len(remainders)
    # n * n times each variance, as exact integers.
    own = [n * int(squares[i, i]) - remainders[i] ** 2 for i in range(size)]
    out = np.zeros((size, size))
    for i in range(size):
        out[i, i] = own[i] / n**2
        for j in range(i + 1, size):
            both = n * int(squares[i, j]) - (remainders[i] + remainders[j]) ** 2
            out[i, j] = out[j, i] = (both - own[i] - own[j]) / (2 * n**2)
    return out


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on all rows of ``vectors``, whose column ``x`` holds whole numbers; None without rows.

    The driver gets one number for each pair of dimensions, whatever the
    number of rows. Directions without variance are no components.
    """
    by_place = vectors.select(F.posexplode("x").alias("i", "v")).groupBy("i")
    totals = by_place.agg(F.sum(F.col("v").cast("decimal(38,0)")).alias("s"), F.count(F.lit(1)).alias("n")).orderBy("i").collect()
    if not totals:
        return None
    n, sums = totals[0]["n"], [int(r["s"]) for r in totals]
    centre = np.array([s // n for s in sums], dtype=np.int64)

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for _, x in _matrices(batches):
            total = total + pair_squares(x - centre)
        if not isinstance(total, int):
            i, j = np.triu_indices(len(centre))
            added = pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), added], ["i", "j", "v"])

    found = np.zeros((len(sums), len(sums)), dtype=object)
    per_task = vectors.select("x").mapInArrow(squares, "i int, j int, v decimal(38,0)")
    for r in per_task.groupBy("i", "j").agg(F.sum("v").alias("v")).collect():  # one row per pair of dimensions
        found[r["i"], r["j"]] = int(r["v"])
    matrix = covariance(n, [s - n * int(c) for s, c in zip(sums, centre, strict=True)], found)
    variances, axes = np.linalg.eigh(matrix)
    order = np.argsort(-variances, kind="stable")[:components]
    all_variance = float(np.trace(matrix))
    order = order[variances[order] > all_variance * len(sums) * np.finfo(float).eps]
    return Whitening(n, sums, axes[:, order], variances[order], variances[order] / all_variance if all_variance else variances[order])


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Add ``deviation`` and ``whitened`` to rows with whole numbers in ``x``.

    ``whitened`` holds the centred vector's place on each component in standard
    deviations. ``deviation`` is the exact sum of ``(n x - sum)`` squared over the
    dimensions, as ``decimal(38,0)``.
    """
    n, size = model.n, len(model.sums)
    centre = np.array([s // n for s in model.sums], dtype=np.int64)
    remainders = np.array([s % n for s in model.sums], dtype=np.int64)
    scaled = model.axes / np.sqrt(model.variances)
    limit = math.isqrt((1 << 62) // size) // n - 1

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _matrices(batches):
            y = x - centre
            exact = _wide(y, limit) * n - remainders
            deviations = pa.array([Decimal(int(v)) for v in (exact * exact).sum(axis=1)], pa.decimal128(38, 0))
            places = (y - remainders / n) @ scaled
            ends = pa.array(np.arange(part.num_rows + 1) * places.shape[1], pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(places.ravel()))
            yield pa.RecordBatch.from_arrays([*part.columns, deviations, lists], [*part.schema.names, "deviation", "whitened"])

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema]
    return vectors.mapInArrow(project, ", ".join([*kept, "deviation decimal(38,0)", "whitened array<double>"]))


def identity_error(whitened: DataFrame) -> float:
    """Largest entry, signs aside, of the covariance of ``whitened`` arrays minus the identity matrix."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, w in _matrices(batches, "whitened"):
            total = np.column_stack([w, np.ones(len(w))])
            total = total.T @ total
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["i", "v"])

    per_task = whitened.select("whitened").mapInArrow(products, "i long, v double")
    found = per_task.groupBy("i").agg(F.sum("v").alias("v")).orderBy("i").collect()  # one row per pair of components
    size = math.isqrt(len(found))
    total = np.array([r["v"] for r in found]).reshape(size, size)
    means = total[-1, :-1] / total[-1, -1]
    matrix = total[:-1, :-1] / total[-1, -1] - np.outer(means, means)
    return float(np.abs(matrix - np.eye(size - 1)).max())


def whitened_components(
    rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS
) -> DataFrame:
    """Whiten all vectors: a row for each vector and component.

    Columns: ``key``, ``component`` (from 1), ``n``, ``deviation``, ``whitened``,
    ``explained`` (the component's share of all variance) and
    ``identity_error``. Vectors that are null or hold a null or infinite entry
    or NaN are left out, as are those of another length than most. Equal vectors
    count once in the fit, and each of their rows is returned; so are rows with a
    null key. Without two different vectors there is no component and no row.
    """
    spark = rows.sparkSession
    folder = workspace.run_folder(spark, "whitening")
    numbers = rows.select(F.col(key).alias("_key"), whole_numbers(vector).alias("x")).where("x is not null and size(x) > 0")
    numbers = workspace.write_table(numbers, f"{folder}/numbers")
    lengths = numbers.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    numbers = numbers.where(F.size("x") == (lengths["size"] if lengths else 0))
    different = workspace.write_table(numbers.select("x").distinct(), f"{folder}/different")
    model = fit_whitening(different, components)
    if model is None or not len(model.variances):
        schema = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
        none = spark.createDataFrame([], schema)
        return numbers.where(F.lit(False)).select(F.col("_key").alias(key)).join(none)
    error = identity_error(whiten(different, model))
    explained = F.array(*map(F.lit, model.explained.tolist()))
    placed = whiten(numbers, model).select("_key", "deviation", F.posexplode("whitened").alias("_at", "whitened"))
    return placed.select(
        F.col("_key").alias(key), (F.col("_at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("_at")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten all ``embeddings`` on their 16 leading components; ``deviation`` is null where 64 bits cannot hold it."""
    found = whitened_components(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
