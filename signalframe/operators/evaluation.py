"""Error metrics as DataFrames.

Every metric weighs each sample equally and is computed in one aggregate
(partial sums per task, one small merge), never by collecting predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRIC_SCHEMA = "model string, metric string, value double"


def error_aggregates(label: str = "label", prediction: str = "prediction") -> dict[str, F.Column]:
    err = F.col(prediction) - F.col(label)
    return {
        "n": F.count(F.lit(1)),
        "rmse": F.sqrt(F.avg(err * err)),
        "mae": F.avg(F.abs(err)),
        "mean_prediction": F.avg(F.col(prediction)),
    }


def regression_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``n, rmse, mae``."""
    a = error_aggregates(label, prediction)
    return pred.agg(a["n"].alias("n"), a["rmse"].alias("rmse"), a["mae"].alias("mae"))


def metric_report(
    pred: DataFrame, model: str, metrics: tuple[str, ...] = ("rmse", "mae"), label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """``model, metric, value`` rows for the requested metrics, from one aggregate."""
    err = F.col(prediction) - F.col(label)
    exprs = {
        "rmse": F.sqrt(F.avg(err * err)),
        "mae": F.avg(F.abs(err)),
        "accuracy": F.avg((F.col(prediction) == F.col(label)).cast("double")),
    }
    wide = pred.agg(*[exprs[m].alias(m) for m in metrics])
    long = wide.unpivot([], list(metrics), "metric", "value")
    return long.select(F.lit(model).alias("model"), "metric", F.col("value").cast("double").alias("value"))


def grouped_errors(pred: DataFrame, keys: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per group: ``n, mean_prediction, rmse, mae``."""
    a = error_aggregates(label, prediction)
    return pred.groupBy(*keys).agg(
        a["n"].alias("n"), a["mean_prediction"].alias("mean_prediction"), a["rmse"].alias("rmse"), a["mae"].alias("mae")
    )
