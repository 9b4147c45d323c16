"""A deep regression tree on many rows.

MLlib keeps statistics of every node, channel and bin in every partition. That suits the few
large nodes near the root, but a deep tree has a node for about ten rows. So MLlib grows the
first levels, the rows are then brought together by the leaf they reach, and each leaf is grown
further where its rows are. Both parts use the same bins and the same rules, and the result is
one ordinary ``DecisionTreeRegressionModel``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorIndexerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe import workspace

#: Levels that MLlib grows; up to 256 leaves are then grown on their own.
TOP_LEVELS = 8
#: Rows that set the limits of the bins, about; MLlib takes 10,000. The quantiles are then off by 0.1% of the rows.
BIN_ROWS = 200_000
QUANTILE_ERROR = 0.001
#: Smallest gain, as a share of a node's variance, that is more than rounding.
LEAST_GAIN = 1e-12
#: Nodes as MLlib's tree models store them.
NODE_SCHEMA = (
    "id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, gain double, "
    "leftChild int, rightChild int, split struct<featureIndex:int, leftCategoriesOrThreshold:array<double>, numCategories:int>"
)


def bin_limits(values: DataFrame, categories: dict[int, int], n_channels: int, bins: int) -> list[np.ndarray]:
    """Upper limits of each channel's bins but the last, from quantiles of ``values.x``; none for categorical channels."""
    continuous = [j for j in range(n_channels) if j not in categories]
    limits = [np.empty(0)] * n_channels
    if continuous:
        columns = values.select([F.col("x")[j].alias(f"x{j}") for j in continuous])
        found = columns.approxQuantile(columns.columns, [i / bins for i in range(1, bins)], QUANTILE_ERROR)
        for j, quantiles in zip(continuous, found, strict=True):
            limits[j] = np.unique(quantiles)
    return limits


def binned(values: DataFrame, limits: list[np.ndarray], categories: dict[int, int]) -> DataFrame:
    """``label`` and ``bins``, the number of each channel's bin or category."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(limits))
            codes = np.empty(x.shape, dtype=np.int8)
            for j, upper in enumerate(limits):
                codes[:, j] = x[:, j] if j in categories else np.searchsorted(upper, x[:, j])
            offsets = pa.array(np.arange(0, codes.size + 1, len(limits), dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.ListArray.from_arrays(offsets, pa.array(codes.ravel()))], ["label", "bins"]
            )

    return values.mapInArrow(convert, "label double, bins array<tinyint>")


def best_splits(
    codes: np.ndarray, y: np.ndarray, node: np.ndarray, n_nodes: int, categories: dict[int, int], bins: int, least_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The split of each node that lowers its variance most: ``gain, channel, goes_left``.

    ``goes_left`` tells for each bin of the chosen channel whether its rows go left.
    Categories are ordered by their mean label, those without rows last.
    """
    best = np.full(n_nodes, -np.inf)
    channel = np.zeros(n_nodes, dtype=np.int32)
    goes_left = np.zeros((n_nodes, bins), dtype=bool)
    rows = np.arange(n_nodes)
    for j in range(codes.shape[1]):
        cell = node * bins + codes[:, j]
        count = np.bincount(cell, minlength=n_nodes * bins).reshape(n_nodes, bins)
        total = np.bincount(cell, weights=y, minlength=n_nodes * bins).reshape(n_nodes, bins)
        order = np.tile(np.arange(bins), (n_nodes, 1))
        if j in categories:
            mean = np.where(count > 0, total / np.maximum(count, 1), np.inf)
            order = np.argsort(mean, axis=1, kind="stable")
            count, total = np.take_along_axis(count, order, 1), np.take_along_axis(total, order, 1)
        left_n, left_sum = count.cumsum(axis=1), total.cumsum(axis=1)
        n, s = left_n[:, -1:], left_sum[:, -1:]
        right_n, right_sum = n - left_n, s - left_sum
        gain = (left_sum**2 / np.maximum(left_n, 1) + right_sum**2 / np.maximum(right_n, 1) - s**2 / n) / n
        gain[(left_n < least_rows) | (right_n < least_rows)] = -np.inf
        at = gain.argmax(axis=1)
        better = gain[rows, at] > best
        best[better], channel[better] = gain[rows, at][better], j
        position = np.argsort(order, axis=1)
        goes_left[better] = (position <= at[:, None])[better]
    return best, channel, goes_left


def grow(
    codes: np.ndarray, y: np.ndarray, limits: list[np.ndarray], categories: dict[int, int], bins: int, levels: int,
    least_rows: int, least_gain: float,
) -> list[dict]:
    """A regression tree on binned rows, as nodes in the order of their levels; children are positions in that list."""
    nodes: list[dict] = [{}]
    ids = np.array([0])  # this level's nodes in the list
    node = np.zeros(len(y), dtype=np.int64)
    middle = y.mean()
    y = y - middle  # small numbers keep the sums exact enough
    for level in range(levels + 1):
        n, s, q = (np.bincount(node, weights=w, minlength=len(ids)) for w in (None, y, y * y))
        variance = np.maximum(q / n - (s / n) ** 2, 0)
        for i, k in enumerate(ids):
            mean = s[i] / n[i] + middle
            stats = [float(n[i]), float(mean * n[i]), float((variance[i] + mean**2) * n[i])]
            nodes[k] |= {
                "prediction": float(mean), "impurity": float(variance[i]), "impurityStats": stats, "rawCount": int(n[i]), "gain": -1.0,
                "leftChild": -1, "rightChild": -1, "split": {"featureIndex": -1, "leftCategoriesOrThreshold": [], "numCategories": -1},
            }
        # Only nodes that may be split, and their rows, are looked at further.
        open_ = (n >= 2 * least_rows) & (variance > np.finfo(float).eps)
        if level == levels or not open_.any():
            break
        keep = open_[node]
        codes, y, node, ids, variance = codes[keep], y[keep], (open_.cumsum() - 1)[node[keep]], ids[open_], variance[open_]
        gain, channel, goes_left = best_splits(codes, y, node, len(ids), categories, bins, least_rows)
        split = (gain > LEAST_GAIN * variance) & (gain >= least_gain)
        if not split.any():
            break
        first = len(nodes)
        for i in np.flatnonzero(split):
            j = int(channel[i])
            left = np.flatnonzero(goes_left[i])
            value = [float(c) for c in left if c < categories[j]] if j in categories else [float(limits[j][left[-1]])]
            nodes[ids[i]] |= {
                "gain": float(gain[i]), "leftChild": len(nodes), "rightChild": len(nodes) + 1,
                "split": {"featureIndex": j, "leftCategoriesOrThreshold": value, "numCategories": categories.get(j, -1)},
            }
            nodes += [{}, {}]
        keep = split[node]
        codes, y, node = codes[keep], y[keep], node[keep]
        right = ~goes_left[node, codes[np.arange(len(y)), channel[node]]]
        node = 2 * (split.cumsum() - 1)[node] + right
        ids = np.arange(first, len(nodes))
    return nodes


def fit_deep_tree(train: DataFrame, indexer: VectorIndexerModel, estimator: DecisionTreeRegressor) -> PipelineModel:
    """``indexer`` and the tree that ``estimator`` describes, fitted on ``train``'s ``features`` and ``label``."""
    spark = train.sparkSession
    run = workspace.run_folder(spark, "deep_tree")
    column, bins = indexer.getOutputCol(), estimator.getMaxBins()
    # A channel's categories, with one more for values that the indexer has not seen.
    unseen = int(indexer.getHandleInvalid() == "keep")
    categories = {int(j): len(codes) + unseen for j, codes in dict(indexer.categoryMaps).items()}
    indexed = indexer.transform(train)
    values = indexed.select(F.col("label").cast("double").alias("label"), vector_to_array(column).alias("x"))
    n_rows = train.count()
    some = values.sample(BIN_ROWS / n_rows, estimator.getSeed()) if n_rows > BIN_ROWS else values
    limits = bin_limits(some, categories, indexer.numFeatures, bins)
    rows = workspace.write_table(binned(values, limits, categories), f"{run}/rows")

    kinds = indexed.schema[column].metadata
    vectors = rows.withColumn(column, array_to_vector(F.col("bins").cast("array<double>")).alias(column, metadata=kinds))
    levels = min(TOP_LEVELS, estimator.getMaxDepth())
    top = estimator.copy({estimator.maxDepth: levels, estimator.leafCol: "leaf"}).fit(vectors)
    model = top.copy({top.maxDepth: estimator.getMaxDepth(), top.leafCol: estimator.getLeafCol()})
    model.write().save(f"{run}/model")
    top_nodes = spark.read.parquet(f"{run}/model/data").orderBy("id").collect()

    # A leaf's number is its place among the leaves from left to right, which is the order of their ids.
    leaves = [n.id for n in top_nodes if n.leftChild < 0]
    depth = {0: 0}
    for n in top_nodes:
        if n.leftChild >= 0:
            depth[n.leftChild] = depth[n.rightChild] = depth[n.id] + 1
    levels_left = [estimator.getMaxDepth() - depth[i] for i in leaves]
    least_rows = max(estimator.getMinInstancesPerNode(), math.ceil(estimator.getMinWeightFractionPerNode() * n_rows))
    least_gain = estimator.getMinInfoGain()

    def finish(table: pa.Table) -> pa.Table:
        leaf = table.column("leaf")[0].as_py()
        codes = table.column("bins").combine_chunks().flatten().to_numpy().reshape(-1, len(limits))
        grown = grow(
            codes, table.column("label").to_numpy(), limits, categories, bins, levels_left[leaf], least_rows, least_gain
        )
        return pa.Table.from_pylist([{"leaf": leaf, "id": i} | n for i, n in enumerate(grown)], arrow_schema)

    split = pa.struct([("featureIndex", pa.int32()), ("leftCategoriesOrThreshold", pa.list_(pa.float64())), ("numCategories", pa.int32())])
    arrow_schema = pa.schema(
        [("leaf", pa.int32()), ("id", pa.int32()), ("prediction", pa.float64()), ("impurity", pa.float64()),
         ("impurityStats", pa.list_(pa.float64())), ("rawCount", pa.int64()), ("gain", pa.float64()),
         ("leftChild", pa.int32()), ("rightChild", pa.int32()), ("split", split)]
    )
    reached = top.transform(vectors).select(F.col("leaf").cast("int").alias("leaf"), "label", "bins")
    grown = workspace.write_table(reached.groupBy("leaf").applyInArrow(finish, f"leaf int, {NODE_SCHEMA}"), f"{run}/grown")

    # A grown leaf's root takes the leaf's id; its other nodes follow all earlier ones.
    sizes = {r.leaf: r["count"] for r in grown.groupBy("leaf").count().collect()}
    places, following = [], len(top_nodes)
    for leaf, top_id in enumerate(leaves):
        places.append((leaf, top_id, following - 1))
        following += sizes[leaf] - 1
    placed = grown.join(F.broadcast(spark.createDataFrame(places, "leaf int, _root int, _shift int")), "leaf")
    moved = {c: F.when(F.col(c) > 0, F.col(c) + F.col("_shift")).otherwise(F.col(c)) for c in ("leftChild", "rightChild")}
    moved["id"] = F.when(F.col("id") == 0, F.col("_root")).otherwise(F.col("id") + F.col("_shift"))
    inner = []
    for n in top_nodes:
        if n.leftChild >= 0:
            j, value, kind = n.split
            inner.append((*n[:-1], (j, value if j in categories else [float(limits[j][math.floor(value[0])])], kind)))
    nodes = placed.withColumns(moved).drop("leaf", "_root", "_shift").unionByName(spark.createDataFrame(inner, NODE_SCHEMA))
    nodes.write.mode("overwrite").parquet(f"{run}/model/data")
    return PipelineModel([indexer, DecisionTreeRegressionModel.load(f"{run}/model")])
