"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe import workspace

#: Edges that a task contracts at a time.
CONTRACTED = 1_000_000


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect what ``a``-``b`` connect, each from a node to its component's least one."""
    names, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[: len(a)], at[len(a) :]
    label = np.arange(len(names))
    while (differ := label[x] != label[y]).any():
        low, high = np.sort(np.stack([label[x[differ]], label[y[differ]]]), axis=0)
        np.minimum.at(label, high, low)
        while (label[label] != label).any():
            label = label[label]
    hung = np.flatnonzero(label != np.arange(len(names)))
    return names[hung], names[label[hung]]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of a task by stars, a bounded number at a time."""

    def contracted(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b = (np.concatenate([x.column(i).to_numpy(zero_copy_only=False) for x in held]) for i in (0, 1))
        return pa.RecordBatch.from_arrays([*map(pa.array, stars(a, b))], ["u", "v"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) >= CONTRACTED:
            yield contracted(held)
            held = []
    if held:
        yield contracted(held)


def _nearest(pairs: DataFrame) -> DataFrame:
    """``(u, v)`` rows with ``m``, the least neighbour of ``u`` or ``u`` itself."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m"))
    return pairs.join(least.select("u", F.least("u", "m").alias("m")), "u")


def _pairs(df: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """A row ``(u, v)`` for each of the named column ``pairs`` of every row."""
    both = F.array(*[F.struct(F.col(u).alias("u"), F.col(v).alias("v")) for u, v in pairs])
    return df.select(F.inline(both))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected ``edges`` (``a``, ``b``) with the least node it reaches.

    Returns ``node`` and ``component`` for every node in an edge with another
    node. Each task first contracts its own edges. Then two steps alternate
    that hang neighbours on ever smaller nodes, until every node hangs on its
    component's least one; the number of steps grows with the logarithm of
    the longest path. Loops and repeated edges do no harm.
    """
    own = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).mapInArrow(_contract, "u long, v long")
    links = workspace.reliable_checkpoint(own.distinct())
    while not _hang_on_roots(links):
        large = _nearest(_pairs(links, ("u", "v"), ("v", "u"))).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = _pairs(_nearest(large), ("v", "m"), ("u", "m"))
        links = workspace.reliable_checkpoint(small.where("u <> v").distinct())
    labels = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = labels.select(F.col("component").alias("node"), "component").distinct()
    return labels.union(roots)


def _hang_on_roots(links: DataFrame) -> bool:
    """Whether every ``u`` has a single ``v``, and no ``v`` hangs on another node."""
    ends = links.select(F.inline(F.array(
        F.struct(F.col("u").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")),
        F.struct(F.col("v").alias("node"), F.lit(0).alias("hangs"), F.lit(1).alias("holds")),
    )))
    nodes = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return not nodes.agg(F.max(F.col("hangs") + F.col("holds")) > 1).first()[0]
