"""Jobs on the rhythm of recordings: band powers, an age model on them, and cleaned signals."""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe import workspace
from signalframe.functions import text as tx
from signalframe.operators import evaluation as ev
from signalframe.operators import ingest as ing
from signalframe.operators import models as md
from signalframe.operators import sampling as smp
from signalframe.operators import signals as sg
from signalframe.sources import tables


def epoch_band_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delta, theta, alpha and beta power of every whole one-second epoch and channel."""
    epochs = sg.epoch_powers(ing.parse_recordings(tables.current_files(spark, data_dir)))
    width = len(sg.BANDS)
    per_channel = F.transform(F.sequence(F.lit(0), F.lit(tx.N_CHANNELS - 1)), lambda c: F.slice("powers", c * width + 1, width))
    rows = epochs.select("path", "split", "epoch", F.posexplode(per_channel).alias("_channel", "_bands"))
    bands = [F.col("_bands")[i].alias(name) for i, name in enumerate(sg.BANDS)]
    return rows.select("path", "split", "epoch", (F.col("_channel") + 1).alias("channel"), *bands)


def signal_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid sample referred to its common average, without slow drift, and marked near artifacts.

    The cleaned samples are written as a table partitioned by split, and read from there.
    """
    cleaned = sg.clean_samples(ing.parse_recordings(tables.current_files(spark, data_dir)))
    return workspace.write_table(cleaned, workspace.run_folder(spark, "clean_samples"), ("split",))


def band_power_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One age per held-out recording from a regression tree on the band powers of its epochs.

    Single samples carry no rhythm; an epoch's 96 band powers do. All training epochs are
    used. The errors over eval epochs are written as a report beside the predictions.
    Without training epochs there is no model and the result is empty.
    """
    run = workspace.run_folder(spark, "band_power_age")
    epochs = workspace.write_table(
        sg.epoch_powers(ing.parse_recordings(tables.current_files(spark, data_dir))), f"{run}/epochs", ("split",)
    )
    cases = epochs.select("path", "split", "epoch", "age", F.col("age").alias("label"), array_to_vector("powers").alias("features"))
    train = cases.where("split = 'train'")
    n_train = train.count()
    if n_train == 0:
        return spark.createDataFrame([], "path string, age double, n_epochs bigint, estimated_age double, error double")
    staged = smp.stage_training(train, math.ceil(n_train / smp.ROWS_PER_PARTITION), ("path", "epoch"))
    model = md.fit_with_stage("tree_regressor", staged)
    scored = model.transform(cases.where("split = 'eval'")).select("path", "epoch", "age", "label", "prediction")
    predictions = workspace.write_table(scored, f"{run}/predictions")
    workspace.write_table(ev.metric_report(predictions, "band_power_tree"), f"{run}/report")
    estimates = predictions.groupBy("path", "age").agg(
        F.count(F.lit(1)).alias("n_epochs"), F.percentile("prediction", 0.5).alias("estimated_age")
    )
    return estimates.withColumn("error", F.col("estimated_age") - F.col("age"))
