"""Age estimates judged on people the models have not seen.

Sessions of one subject resemble each other, so training subjects go whole into folds
and each fold is predicted by models fitted on the others, with the settings, labels and
caps of the full-size jobs. Everything after the fits works on one row per recording or
subject.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe import workspace
from signalframe.functions import text as tx
from signalframe.operators import evaluation as ev
from signalframe.operators import models as md
from signalframe.operators import sampling as smp
from signalframe.plans import jobs
from signalframe.plans.trials import fit_concurrently

N_FOLDS = 6
#: The three full-size age models, in reporting order.
AGE_MODELS = ("tree_regressor", "logistic", "forest_classifier")
#: Below this spread, in years, estimates lie on their line up to rounding.
LEAST_SPREAD = 1e-9


def subject_key(path: str = "path") -> Column:
    """The subject's number, or the whole path where it has none."""
    number = tx.subject_of(path)
    return F.when(number == "", F.col(path)).otherwise(number)


def subject_folds(samples: DataFrame, seed: int = md.SEED) -> tuple[DataFrame, int]:
    """``samples`` with a ``fold`` that keeps subjects whole, and the number of folds.

    Subjects are dealt out in a random order, so folds differ by one subject at most.
    There are six, or as many as there are subjects.
    """
    keyed = samples.withColumn("_subject", subject_key())
    subjects = keyed.select("_subject").distinct().withColumn("_draw", tx.uniform_hash(seed, "_subject")).withColumn("_one", F.lit(1))
    dealt = workspace.reliable_checkpoint(smp.running_total(subjects, [], ["_draw", "_subject"], "_one"))
    n_folds = min(N_FOLDS, dealt.count())
    folds = dealt.select("_subject", (F.col("_before") % max(n_folds, 1)).cast("int").alias("fold"))
    return keyed.join(folds, "_subject").drop("_subject"), n_folds


def fit_groups(names: tuple[str, ...]) -> list[tuple[str, ...]]:
    """``names`` in groups of models that are fitted on the same balanced rows: the tree, and the classifiers."""
    tree = tuple(n for n in names if n == "tree_regressor")
    return [g for g in (tree, tuple(n for n in names if n not in tree)) if g]


def predictions(spark: SparkSession, data_dir: str, names: tuple[str, ...], samples: DataFrame) -> dict[str, DataFrame]:
    """The age jobs of one fit group, fitted on the training split of ``samples``; their predictions of the eval split.

    The predictions are not written; each use of them scores the eval samples anew.
    """
    if names == ("tree_regressor",):
        model, prepared = jobs.fit_tree_model(spark, data_dir, samples=samples)
        return {names[0]: jobs.score(model, prepared.eval)}
    prepared = jobs.prepare(spark, data_dir, classes_only=True, samples=samples)
    return {n: jobs.score(md.fit_with_stage(n, prepared.train), prepared.eval, tx.AGE_OFFSET) for n in names}


def recording_estimates(predicted: DataFrame) -> DataFrame:
    """One estimate per recording, the median of its samples' predicted ages: ``path, age, estimate``."""
    return predicted.groupBy("path", "age").agg(F.percentile("predicted_age", 0.5).alias("estimate"))


def model_estimates(spark: SparkSession, data_dir: str, names: tuple[str, ...], samples: DataFrame) -> DataFrame:
    """``recording_estimates`` of the eval split by the age jobs of one fit group, with their ``model``."""
    run = workspace.run_folder(spark, "model_estimates")
    # Each is written on its own, so that no task has to hold more than one model.
    parts = [
        workspace.write_table(recording_estimates(predicted).withColumn("model", F.lit(name)), f"{run}/{name}")
        for name, predicted in predictions(spark, data_dir, names, samples).items()
    ]
    return reduce(DataFrame.unionByName, parts)


def unseen_estimates(spark: SparkSession, data_dir: str, names: tuple[str, ...], samples: DataFrame) -> DataFrame | None:
    """Estimates of the training recordings by models that have not seen their subject.

    Columns ``model, path, age, estimate``; None with fewer than two training subjects.
    """
    folded, n_folds = subject_folds(samples.where("split = 'train'"))
    if n_folds < 2:
        return None
    folded = workspace.write_table(folded, workspace.run_folder(spark, "subject_folds"))

    def one(task: tuple[tuple[str, ...], int]) -> DataFrame:
        group, fold = task
        side = F.when(F.col("fold") == fold, "eval").otherwise("train")
        return model_estimates(spark, data_dir, group, folded.withColumn("split", side).drop("fold"))

    parts = fit_concurrently(one, [(group, fold) for group in fit_groups(names) for fold in range(n_folds)])
    return reduce(DataFrame.unionByName, parts)


def age_gaps(estimates: DataFrame, reference: DataFrame | None) -> DataFrame:
    """How far each estimate lies from what is usual at its age, in years and in spreads.

    A least-squares line through the ``reference`` estimates of unseen people gives the
    usual estimate, as models pull everyone toward the average age.
    """
    rows = estimates.select("path", "age", F.col("estimate").alias("estimated_age"))
    if reference is None:
        nothing = F.lit(None).cast("double")
        return rows.withColumns({"usual_estimate": nothing, "gap": nothing, "z": nothing})
    level = F.min("age") == F.max("age")
    line = reference.agg(
        F.when(level, 0.0).otherwise(F.regr_slope("estimate", "age")).alias("b"), F.avg("age").alias("x"), F.avg("estimate").alias("y")
    ).first()
    usual = F.lit(line.y) + F.lit(line.b) * (F.col("age") - F.lit(line.x))
    spread = reference.agg(F.sqrt(F.avg((F.col("estimate") - usual) ** 2))).first()[0]
    gap = F.col("estimated_age") - F.col("usual_estimate")
    z = F.col("gap") / F.lit(spread) if spread > LEAST_SPREAD else F.lit(None).cast("double")
    return rows.withColumn("usual_estimate", usual).withColumn("gap", gap).withColumn("z", z)


def age_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much older or younger each held-out recording looks than is usual at its age."""
    samples = jobs.write_samples(spark, data_dir)
    reference = unseen_estimates(spark, data_dir, ("tree_regressor",), samples)
    return age_gaps(model_estimates(spark, data_dir, ("tree_regressor",), samples), reference)


def blend_weights(products: np.ndarray) -> np.ndarray:
    """Weights, none negative and with sum 1, that minimize ``w' products w``.

    ``products`` holds the mean products of the models' errors. The best weights are the
    unconstrained ones of some subset of the models, so every subset is tried.
    """
    n = len(products)
    best = np.full(n, 1 / n)
    for size in range(1, n + 1):
        for subset in map(list, combinations(range(n), size)):
            system = np.ones((size + 1, size + 1))
            system[:size, :size] = products[np.ix_(subset, subset)]
            system[size, size] = 0
            w = np.zeros(n)
            w[subset] = np.linalg.lstsq(system, np.eye(size + 1)[size], rcond=None)[0][:size]
            if w.min() >= 0 and abs(w.sum() - 1) < 1e-9 and w @ products @ w < best @ products @ best:
                best = w
    return best


def side_by_side(estimates: DataFrame) -> DataFrame:
    """``path, age`` and one column of estimates per model."""
    return estimates.groupBy("path", "age").pivot("model", list(AGE_MODELS)).agg(F.first("estimate"))


def blended_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One age per held-out recording, blended from the three age models.

    The weights minimize the squared error on training recordings of unseen people; with
    fewer than two training subjects they are equal. They are written as a table, and so
    are the errors of the blend and of each model.
    """
    samples = jobs.write_samples(spark, data_dir)
    unseen = unseen_estimates(spark, data_dir, AGE_MODELS, samples)
    weights = np.full(len(AGE_MODELS), 1 / len(AGE_MODELS))
    if unseen is not None:
        errors = [F.col(m) - F.col("age") for m in AGE_MODELS]
        row = side_by_side(unseen).agg(*[F.avg(a * b) for a in errors for b in errors]).first()
        weights = blend_weights(np.array(row, dtype=float).reshape(len(AGE_MODELS), -1))
    final = fit_concurrently(lambda group: model_estimates(spark, data_dir, group, samples), fit_groups(AGE_MODELS))
    table = side_by_side(reduce(DataFrame.unionByName, final))
    blend = sum((F.col(m) * float(w) for m, w in zip(AGE_MODELS, weights, strict=True)), F.lit(0.0))
    # The weights sum to 1 up to rounding, which must not carry the blend past all three estimates.
    blend = F.least(F.greatest(blend, F.least(*AGE_MODELS)), F.greatest(*AGE_MODELS))
    run = workspace.run_folder(spark, "blended_age")
    blended = workspace.write_table(table.withColumn("estimated_age", blend), f"{run}/estimates")
    report = ev.metric_report(blended, "blend", label="age", prediction="estimated_age")
    for m in AGE_MODELS:
        report = report.unionByName(ev.metric_report(blended, m, label="age", prediction=m))
    workspace.write_table(report, f"{run}/report")
    weight_rows = [(m, float(w)) for m, w in zip(AGE_MODELS, weights, strict=True)]
    workspace.write_table(spark.createDataFrame(weight_rows, "model string, weight double"), f"{run}/weights")
    return blended.select(
        "path",
        "age",
        F.col("tree_regressor").alias("tree_estimate"),
        F.col("logistic").alias("logistic_estimate"),
        F.col("forest_classifier").alias("forest_estimate"),
        "estimated_age",
        (F.col("estimated_age") - F.col("age")).alias("error"),
    )


def compare_models(errors: DataFrame) -> DataFrame:
    """Each pair of models compared over subjects, given one column of mean errors per model.

    ``better`` names a model only if the 95% interval of the mean difference excludes 0.
    """
    pairs = list(combinations(AGE_MODELS, 2))
    differences = F.array(
        *[F.struct(F.lit(i).alias("i"), F.lit(a).alias("model_a"), F.lit(b).alias("model_b"), (F.col(a) - F.col(b)).alias("d")) for i, (a, b) in enumerate(pairs)]
    )
    order = errors.sparkSession.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, model_a string, model_b string")
    stats = errors.select(F.inline(differences)).groupBy("i").agg(
        F.count("d").alias("n_subjects"), F.avg("d").alias("difference"), F.stddev_samp("d").alias("_s")
    )
    margin = 1.96 * F.col("_s") / F.sqrt("n_subjects")
    rows = order.join(stats, "i", "left").withColumns({"low": F.col("difference") - margin, "high": F.col("difference") + margin})
    better = F.when(F.col("high") < 0, F.col("model_a")).when(F.col("low") > 0, F.col("model_b"))
    return rows.orderBy("i").select(
        "model_a", "model_b", F.coalesce("n_subjects", F.lit(0)).alias("n_subjects"), "difference", "low", "high", better.alias("better")
    )


def best_model_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the three age models is best on held-out people, and whether its lead is more than chance."""
    samples = jobs.write_samples(spark, data_dir)
    run = workspace.run_folder(spark, "best_model_check")

    def subject_errors(group: tuple[str, ...]) -> list[DataFrame]:
        error = F.avg(F.abs(F.col("predicted_age") - F.col("age")))
        return [
            workspace.write_table(predicted.groupBy(subject_key().alias("subject")).agg(error.alias(name)), f"{run}/{name}")
            for name, predicted in predictions(spark, data_dir, group, samples).items()
        ]

    errors = [own for group in fit_concurrently(subject_errors, fit_groups(AGE_MODELS)) for own in group]
    return compare_models(reduce(lambda a, b: a.join(b, "subject"), errors))
