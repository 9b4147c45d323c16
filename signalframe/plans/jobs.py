"""The full-size age jobs and the reports built on their predictions.

Shape of every job:

1. ingest the current files of both folders (file cap 100,000) and write the
   samples table, partitioned by split, to the shared folder; later stages
   read that table, so a lost executor never re-parses text;
2. label the samples (``age - 11`` for classifiers, ``age`` for the tree);
3. keep the first 100,000 training samples per label (an exact cap computed
   on per-file counts, see ``operators.sampling``);
4. stage the training set (fixed partitioning and order, checkpointed);
5. fit the preset model; score every eval sample (a map-only transform with
   the model shipped to the tasks); write the predictions table;
6. report errors from one aggregate over the predictions.

Training sets are bounded by the cap (at most 100,000 rows per label), so
fitting cost does not grow with the data; ingest and scoring are per-row and
scale out with the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe import workspace
from signalframe.functions import text as tx
from signalframe.operators import evaluation as ev
from signalframe.operators import ingest as ing
from signalframe.operators import models as md
from signalframe.operators import sampling as smp
from signalframe.operators import trees
from signalframe.sources import tables

#: Partitions of the deep tree's training rows, at most. Each partition sends statistics of every node that
#: MLlib grows, so many more would cost more than they save.
TREE_PARTITIONS = 24
#: Training rows up to which MLlib grows the whole deep tree; on more rows its last levels take most of the time.
WHOLE_TREE_ROWS = 100_000
PREDICTION_COLUMNS = ("path", "row_idx", "age", "label", "prediction", "channels")


@dataclass
class Prepared:
    """Labelled samples of one ingest: staged training rows and all eval rows."""

    samples: DataFrame
    train: DataFrame
    eval: DataFrame


def write_samples(spark: SparkSession, data_dir: str, file_cap: int | None = tx.FILE_CAP, name: str = "samples") -> DataFrame:
    """Ingest the delivered files of both splits and write their samples table."""
    return write_file_samples(spark, tables.current_files(spark, data_dir), file_cap, name)


def write_file_samples(spark: SparkSession, files: DataFrame, file_cap: int | None = tx.FILE_CAP, name: str = "samples") -> DataFrame:
    """Ingest current ``files`` and write the samples table partitioned by split."""
    samples = ing.ingest(files, file_cap)
    return workspace.write_table(samples, workspace.run_folder(spark, name), ("split",))


def prepare(
    spark: SparkSession,
    data_dir: str,
    file_cap: int | None = tx.FILE_CAP,
    label_cap: int = smp.LABEL_CAP,
    offset: float = tx.AGE_OFFSET,
    classes_only: bool = False,
    samples: DataFrame | None = None,
    most_partitions: int = smp.MAX_PARTITIONS,
) -> Prepared:
    """Samples with ``label = age - offset`` and ``features``; training rows capped and staged.

    With ``classes_only`` training rows whose label is negative or fractional
    are left out before the cap (classifiers need class indices); eval rows
    are never dropped.
    """
    if samples is None:
        samples = write_samples(spark, data_dir, file_cap)
    labelled = ing.with_label(samples, offset)
    train = labelled.where(F.col("split") == "train")
    if classes_only:
        train = train.where(F.col("valid_class"))
    kept = smp.cap_per_label(train, label_cap)
    # Features repeat the channels, so they are added after the shuffle.
    staged = md.with_features(smp.stage_training(kept, most=most_partitions))
    holdout = md.with_features(labelled.where(F.col("split") == "eval"))
    return Prepared(samples, staged, holdout)


def fit_scope(p: Prepared, include_eval: bool = True) -> DataFrame:
    """Rows the indexer and scalers are fitted on: kept training rows, plus eval rows."""
    t = p.train.select("features")
    return t.unionByName(p.eval.select("features")) if include_eval else t


def score(model: PipelineModel, holdout: DataFrame, offset: float = 0.0) -> DataFrame:
    """Eval samples with ``prediction`` (label scale) and ``predicted_age``."""
    pred = model.transform(holdout).select(*PREDICTION_COLUMNS)
    return pred.withColumn("predicted_age", F.col("prediction") + F.lit(offset))


def write_predictions(spark: SparkSession, pred: DataFrame, name: str) -> DataFrame:
    return workspace.write_table(pred, workspace.run_folder(spark, name))


def preview(pred: DataFrame, n: int = 100, seed: int = md.SEED) -> DataFrame:
    """``n`` eval predictions chosen uniformly at random, repeatable under ``seed``.

    The order key is a hash of the seed and the sample's key, so the plan is a
    top-k (no full sort) and the choice does not depend on partitioning.
    """
    key = tx.uniform_hash(seed, "path", "row_idx")
    return pred.orderBy(key, "path", "row_idx").limit(n)


# ---------------------------------------------------------------- tree job


@dataclass
class TreeJob:
    model: PipelineModel
    predictions: DataFrame
    train: DataFrame


def fit_tree_model(
    spark: SparkSession, data_dir: str, include_eval_in_index: bool = True, seed: int = md.SEED,
    samples: DataFrame | None = None, **overrides
) -> tuple[PipelineModel, Prepared]:
    """Deep regression tree on age (no offset), categorical channels at 24 values, and the rows it was fitted for."""
    p = prepare(spark, data_dir, offset=0.0, samples=samples, most_partitions=TREE_PARTITIONS)
    # A live or corrected sample can hold a value that no indexed one has; it must not stop a stream.
    indexer = md.fit_indexer(fit_scope(p, include_eval_in_index), md.INDEX_LIMITS["tree_regressor"], "keep")
    if p.train.count() > WHOLE_TREE_ROWS:
        model = trees.fit_deep_tree(p.train, indexer, md.estimator("tree_regressor", indexer.getOutputCol(), seed, **overrides))
    else:
        model = md.fit_with_stage("tree_regressor", p.train, indexer, seed, **overrides)
    return model, p


def fit_tree_job(
    spark: SparkSession, data_dir: str, include_eval_in_index: bool = True, seed: int = md.SEED,
    samples: DataFrame | None = None, **overrides
) -> TreeJob:
    """``fit_tree_model`` with its eval predictions written as a table."""
    model, p = fit_tree_model(spark, data_dir, include_eval_in_index, seed, samples, **overrides)
    pred = write_predictions(spark, score(model, p.eval, 0.0), "tree_predictions")
    return TreeJob(model, pred, p.train)


def tree_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and MAE, in years, of the deep tree on held-out recordings.

    Also writes the per-sample eval predictions and a preview of 100 random
    predictions next to them.
    """
    job = fit_tree_job(spark, data_dir)
    workspace.write_table(preview(job.predictions), workspace.run_folder(spark, "tree_preview"))
    return ev.metric_report(job.predictions, "tree_regressor")


def tree_job_train_only_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree job with categorical channels decided on training rows only.

    Eval values the training rows never showed get a code of their own
    instead of failing, so no eval statistic reaches the model.
    """
    job = fit_tree_job(spark, data_dir, include_eval_in_index=False)
    return ev.metric_report(job.predictions, "tree_regressor_train_only")


def prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 eval predictions of the tree job, chosen at random under a fixed seed."""
    pred = fit_tree_job(spark, data_dir).predictions
    return preview(pred).select("path", "row_idx", "label", "prediction", "channels")


def per_recording_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree job's held-out error per eval recording."""
    pred = fit_tree_job(spark, data_dir).predictions
    g = ev.grouped_errors(pred.withColumn("label", F.col("age")), ["path", "age"])
    return g.select("path", "age", "n", "mean_prediction", "rmse", "mae")


def per_age_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree job's held-out error per true age."""
    pred = fit_tree_job(spark, data_dir).predictions
    err = F.col("prediction") - F.col("age")
    return pred.groupBy("age").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count_distinct("path").alias("n_recordings"),
        F.avg("prediction").alias("mean_prediction"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    )


def recording_age_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One age per eval recording: the median of its samples' tree predictions.

    The exact median holds one file's predictions at a time, at most the
    file cap of 100,000 values.
    """
    pred = fit_tree_job(spark, data_dir).predictions
    est = pred.groupBy("path", "age").agg(
        F.count(F.lit(1)).alias("n"), F.percentile("prediction", 0.5).alias("estimated_age")
    )
    return est.select("path", "age", "n", "estimated_age", (F.col("estimated_age") - F.col("age")).alias("error"))


# ------------------------------------------------------------ classifier jobs


@dataclass
class ClassifierJob:
    model: PipelineModel
    predictions: DataFrame


def fit_classifier_job(spark: SparkSession, data_dir: str, name: str, p: Prepared | None = None, seed: int = md.SEED) -> ClassifierJob:
    """A classifier over whole-year classes ``age - 11`` with the full-size caps."""
    p = p or prepare(spark, data_dir, classes_only=True)
    model = md.fit_with_stage(name, p.train, None, seed)
    pred = write_predictions(spark, score(model, p.eval, tx.AGE_OFFSET), f"{name}_predictions")
    return ClassifierJob(model, pred)


def coefficient_table(spark: SparkSession, model: PipelineModel, offset: float = tx.AGE_OFFSET) -> DataFrame:
    """A multinomial logistic model as ``class_label, age, channel, coefficient`` rows.

    Channel 0 is the class intercept. The matrix is model-sized (classes x
    25), already on the driver after fitting.
    """
    lr = model.stages[-1]
    mat = lr.coefficientMatrix.toArray()
    icpt = lr.interceptVector.toArray()
    rows = []
    for k in range(mat.shape[0]):
        rows.append((float(k), float(k) + offset, 0, float(icpt[k])))
        for j in range(mat.shape[1]):
            rows.append((float(k), float(k) + offset, j + 1, float(mat[k, j])))
    return spark.createDataFrame(rows, "class_label double, age double, channel int, coefficient double")


def logistic_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and MAE of multinomial logistic regression over age classes.

    Writes the per-sample predictions, a preview and the class by channel
    coefficient table.
    """
    job = fit_classifier_job(spark, data_dir, "logistic")
    workspace.write_table(preview(job.predictions), workspace.run_folder(spark, "logistic_preview"))
    workspace.write_table(coefficient_table(spark, job.model), workspace.run_folder(spark, "logistic_coefficients"))
    return ev.metric_report(job.predictions, "logistic")


def forest_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and MAE of the predicted class of a 20-tree random forest."""
    job = fit_classifier_job(spark, data_dir, "forest_classifier")
    workspace.write_table(preview(job.predictions), workspace.run_folder(spark, "forest_preview"))
    return ev.metric_report(job.predictions, "forest_classifier")


def folder_age_job(spark: SparkSession, folder: str, name: str = "tree_regressor") -> DataFrame:
    """RMSE and MAE of an age job on the text files ``train/*.csv`` and ``eval/*.csv`` under ``folder``.

    ``name`` is ``tree_regressor``, ``logistic`` or ``forest_classifier``.
    """
    samples = write_file_samples(spark, tables.folder_files(spark, folder))
    if name == "tree_regressor":
        predictions = fit_tree_job(spark, folder, samples=samples).predictions
    else:
        predictions = fit_classifier_job(spark, folder, name, prepare(spark, folder, classes_only=True, samples=samples)).predictions
    return ev.metric_report(predictions, name)


def folder_age_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE and MAE of all three age jobs on the text files ``train/*.csv`` and ``eval/*.csv`` under ``folder``.

    Tables written aside: rejected files and lines, training samples whose age is no
    class, each model's eval predictions with a preview, and the logistic coefficients.
    """
    files = tables.folder_files(spark, folder)
    samples = write_file_samples(spark, files)
    run = workspace.run_folder(spark, "folder_age_jobs")
    workspace.write_table(ing.quarantine(ing.parse_recordings(files)), f"{run}/quarantine")
    no_class = ing.with_label(samples.where("split = 'train'")).where("not valid_class")
    workspace.write_table(no_class.select("path", "row_idx", "age"), f"{run}/ages_without_class")
    tree = fit_tree_job(spark, folder, samples=samples)
    classes = prepare(spark, folder, classes_only=True, samples=samples)
    logistic = fit_classifier_job(spark, folder, "logistic", classes)
    forest = fit_classifier_job(spark, folder, "forest_classifier", classes)
    workspace.write_table(coefficient_table(spark, logistic.model), f"{run}/logistic_coefficients")
    reports = []
    for name, job in (("tree_regressor", tree), ("logistic", logistic), ("forest_classifier", forest)):
        workspace.write_table(preview(job.predictions), f"{run}/{name}_preview")
        reports.append(ev.metric_report(job.predictions, name))
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def forest_channel_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel, the split importance of the forest age job (importances sum to 1).

    The importances are part of the fitted model (24 numbers), already on
    the driver after fitting.
    """
    job = fit_classifier_job(spark, data_dir, "forest_classifier")
    imp = job.model.stages[-1].featureImportances.toArray()
    rows = [(j + 1, float(v)) for j, v in enumerate(imp)]
    ranked = sorted(rows, key=lambda r: (-r[1], r[0]))
    rank = {c: i + 1 for i, (c, _) in enumerate(ranked)}
    return spark.createDataFrame([(c, v, rank[c]) for c, v in rows], "channel int, importance double, rank int")


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class by channel weights (channel 0: intercept) of the logistic age model."""
    job = fit_classifier_job(spark, data_dir, "logistic")
    return coefficient_table(spark, job.model)


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every eval sample scored by the logistic age model, written as a table."""
    pred = fit_classifier_job(spark, data_dir, "logistic").predictions
    return pred.select("path", "row_idx", "age", "label", "prediction", "predicted_age")


def classifier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of eval samples whose class is exactly right, for the logistic and forest jobs."""
    p = prepare(spark, data_dir, classes_only=True)
    out = []
    for name in ("logistic", "forest_classifier"):
        pred = fit_classifier_job(spark, data_dir, name, p).predictions
        out.append(
            pred.agg(
                F.count(F.lit(1)).alias("n_eval"),
                F.count(F.when(F.col("prediction") == F.col("label"), 1)).alias("n_correct"),
            ).select(F.lit(name).alias("model"), "*")
        )
    both = out[0].unionByName(out[1])
    return both.withColumn("accuracy", F.col("n_correct") / F.col("n_eval"))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eval samples counted by true and predicted class, for the logistic job."""
    pred = fit_classifier_job(spark, data_dir, "logistic").predictions
    return pred.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))


# ------------------------------------------------------------- linear model


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net linear regression of ``age - 11`` on 24 channels over the balanced training set.

    Channel 0 is the intercept. Spark solves it through the normal equations
    (24 channels), which reach the exact minimizer.
    """
    p = prepare(spark, data_dir)
    model = md.fit_with_stage("linear", p.train, None)
    lin = model.stages[-1]
    rows = [(0, float(lin.intercept))] + [(j + 1, float(w)) for j, w in enumerate(lin.coefficients.toArray())]
    return spark.createDataFrame(rows, "channel int, coefficient double")
