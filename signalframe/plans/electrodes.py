"""Which electrodes an age estimate needs, for a cap with fewer of them.

Forward selection looks at many linear fits, but each of them depends on the samples only
through sums of products. One pass over the samples adds those up in every task; the
selection itself then works on a 25 x 25 table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.functions import text as tx
from signalframe.plans import jobs

#: A channel is a linear function of others if they leave less than this share of its variance.
LEAST_SHARE = 1e-10
#: Relative difference up to which two errors tie.
TIE = 1e-9


def centre(samples: DataFrame) -> tuple[int, np.ndarray]:
    """The number of samples, and the means of the 24 channels and the age."""
    means = [F.avg(F.col("channels")[i]) for i in range(tx.N_CHANNELS)]
    n, *mean = samples.agg(F.count(F.lit(1)), *means, F.avg("age")).first()
    return n, np.array(mean, dtype=float)


def products_about(samples: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Sums of products of the channels and the age, each taken from ``mean``."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            if len(batch):
                x = np.column_stack([np.array(batch["channels"].tolist(), dtype=float), batch["age"]]) - mean
                total += x.T @ x
        yield pd.DataFrame({"i": np.arange(total.size), "s": total.ravel()})

    sums = samples.select("channels", "age").mapInPandas(add_up, "i int, s double").groupBy("i").agg(F.sum("s").alias("s"))
    total = np.zeros(len(mean) ** 2)
    for i, s in sums.collect():
        total[i] = s
    return total.reshape(len(mean), len(mean))


def forward_selection(products: np.ndarray, n: int, mean: np.ndarray) -> list[tuple[list[int], float]]:
    """The chosen channels after each step, counted from 0, with the squared error of their fit.

    ``products`` are about ``mean``, with the age last. Each step takes the chosen
    channel's share out of all others, so the next errors can be read off directly.
    """
    own = np.diag(products).copy()
    own[own <= n * (LEAST_SHARE * mean) ** 2] = 0
    scale = np.sqrt(np.where(own > 0, own, 1))
    rest = products / np.outer(scale, scale)
    left = [i for i in range(len(mean) - 1) if own[i] > 0]
    steps, chosen = [], []
    while left := [i for i in left if rest[i, i] > LEAST_SHARE]:
        errors = np.array([max(rest[-1, -1] - rest[i, -1] ** 2 / rest[i, i], 0) for i in left])
        pick = left[int(np.argmax(errors <= errors.min() * (1 + TIE)))]
        rest = rest - np.outer(rest[:, pick], rest[pick]) / rest[pick, pick]
        left.remove(pick)
        chosen = [*chosen, pick]
        steps.append((chosen, max(rest[-1, -1], 0) * scale[-1] ** 2))
    return steps


def electrode_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24 electrodes in the order in which each adds most to a linear age estimate.

    Errors are those of the fit on all channels chosen so far, over the balanced training
    samples and over the eval samples.
    """
    p = jobs.prepare(spark, data_dir)
    n_train, mean = centre(p.train)
    schema = "step int, channel int, train_rmse double, eval_rmse double"
    if n_train == 0:
        return spark.createDataFrame([], schema)
    train, holdout = products_about(p.train, mean), products_about(p.eval, mean)
    n_eval = p.eval.count()
    rows = []
    for step, (chosen, error) in enumerate(forward_selection(train, n_train, mean), 1):
        size = np.sqrt(np.diag(train)[chosen])
        weights = np.linalg.solve(train[np.ix_(chosen, chosen)] / np.outer(size, size), train[chosen, -1] / size) / size
        fit = np.zeros(len(mean))
        fit[chosen], fit[-1] = -weights, 1
        eval_rmse = float(np.sqrt(max(fit @ holdout @ fit, 0) / n_eval)) if n_eval else None
        rows.append((step, chosen[-1] + 1, float(np.sqrt(error / n_train)), eval_rmse))
    return spark.createDataFrame(rows, schema)
