"""Small-cap model trials: the model search that chose the full-size jobs.

All trials read samples with a file cap of 2,000 lines and keep the first
2,000 training samples per label (``age - 11``). Classifiers leave out
training labels that are not class indices; eval rows are never dropped.
Training sets are bounded by the caps, so each fit is small whatever the data
size; ingest and scoring scale out.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalframe.functions import text as tx
from signalframe.operators import evaluation as ev
from signalframe.operators import models as md
from signalframe.operators import sampling as smp
from signalframe.plans import jobs

N_FOLDS = 6
CV_PARALLELISM = 2
#: Independent trial fits submitted at once; each is a small, bounded job.
FIT_PARALLELISM = 4
GRID_COLUMNS = "max_bins int, max_depth int, min_instances int, min_weight_fraction double, avg_rmse double, selected boolean"


class TrialData:
    """Samples of one trial ingest, with the regression and the classifier training sets."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        samples = jobs.write_samples(spark, data_dir, tx.TRIAL_FILE_CAP, "trial_samples")
        self.all = jobs.prepare(spark, data_dir, tx.TRIAL_FILE_CAP, smp.TRIAL_LABEL_CAP, samples=samples)
        # Labels are per file, so dropping non-class labels removes whole label
        # groups and leaves the other groups' caps unchanged.
        self.classes = jobs.Prepared(samples, self.all.train.where(F.col("valid_class")), self.all.eval)

    def data_for(self, name: str) -> jobs.Prepared:
        return self.classes if name in md.CLASSIFIERS else self.all


def _stage_for(name: str, d: TrialData):
    if name in md.INDEX_LIMITS:
        return md.fit_indexer(jobs.fit_scope(d.all), md.INDEX_LIMITS[name])
    if name == "fm":
        return md.fit_minmax(jobs.fit_scope(d.all))
    return None


def fit_concurrently(fit, items: list) -> list:
    """``[fit(item) for item in items]``, with up to ``FIT_PARALLELISM`` fits running at once.

    Each fit is a small job bounded by the trial caps and keeps its own seed,
    so the results do not depend on the order in which they finish.
    """
    with ThreadPoolExecutor(max_workers=FIT_PARALLELISM) as pool:
        return list(pool.map(fit, items))


def fit_trial(name: str, d: TrialData, seed: int = md.SEED, **overrides) -> DataFrame:
    """Fit one preset on the trial training set; return eval predictions."""
    p = d.data_for(name)
    model = md.fit_with_stage(name, p.train, _stage_for(name, d), seed, **overrides)
    return jobs.score(model, p.eval)


# ------------------------------------------------------------ grid search


def gbt_param_grid(gbt) -> list:
    """maxBins {32} x maxDepth {0, 5} x minInstancesPerNode {5, 10, 50} x minWeightFractionPerNode {0.12}."""
    return (
        ParamGridBuilder()
        .addGrid(gbt.maxBins, [32])
        .addGrid(gbt.maxDepth, [0, 5])
        .addGrid(gbt.minInstancesPerNode, [5, 10, 50])
        .addGrid(gbt.minWeightFractionPerNode, [0.12])
        .build()
    )


def row_folds(df: DataFrame, seed: int = md.SEED, n_folds: int = N_FOLDS) -> DataFrame:
    """Assign each row to a random fold by a hash of its key (repeatable, partition-independent)."""
    return df.withColumn("fold", F.floor(tx.uniform_hash(seed, "path", "row_idx") * n_folds).cast("int"))


def recording_folds(df: DataFrame, seed: int = md.SEED, n_folds: int = N_FOLDS) -> DataFrame:
    """Assign whole recordings to folds, every fold holding at least one recording.

    A path's fold is a hash of the path; if some fold is left empty the hash is
    salted again (a 6-row count per try), so no list of paths is gathered.
    """
    for salt in range(64):
        folded = df.withColumn(
            "fold", F.floor(tx.uniform_hash(seed + salt * 7919, "path") * n_folds).cast("int")
        )
        n_used = folded.select("fold").distinct().count()
        if n_used == n_folds:
            return folded
    raise ValueError(f"cannot spread the training recordings over {n_folds} folds")


def cross_validate_gbt(d: TrialData, folds: str = "rows", seed: int = md.SEED):
    """Six-fold search of the one-round boosted tree; returns (best model, fold score rows)."""
    train = d.all.train
    train = row_folds(train, seed) if folds == "rows" else recording_folds(train, seed)
    indexer = _stage_for("gbt", d)
    gbt = md.estimator("gbt", indexer.getOutputCol(), seed)
    grid = gbt_param_grid(gbt)
    cv = CrossValidator(
        estimator=Pipeline(stages=[indexer, gbt]),
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(metricName="rmse"),
        numFolds=N_FOLDS,
        foldCol="fold",
        parallelism=CV_PARALLELISM,
        seed=seed,
    )
    model = cv.fit(train)
    scores = list(model.avgMetrics)
    best = min(range(len(scores)), key=lambda i: (scores[i], i))
    rows = []
    for i, pm in enumerate(grid):
        v = {p.name: val for p, val in pm.items()}
        rows.append(
            (
                int(v["maxBins"]),
                int(v["maxDepth"]),
                int(v["minInstancesPerNode"]),
                float(v["minWeightFractionPerNode"]),
                float(scores[i]),
                i == best,
            )
        )
    return model.bestModel, d.spark.createDataFrame(rows, GRID_COLUMNS)


def gbt_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE of the boosted tree chosen by six-fold cross-validation."""
    d = TrialData(spark, data_dir)
    best, _ = cross_validate_gbt(d)
    return ev.metric_report(jobs.score(best, d.all.eval), "gbt", ("rmse",))


def gbt_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean six-fold RMSE of every boosted-tree setting; the selected one is flagged."""
    _, scores = cross_validate_gbt(TrialData(spark, data_dir))
    return scores


def cross_validate_by_recording(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boosted-tree grid scored with folds that keep each recording whole."""
    _, scores = cross_validate_gbt(TrialData(spark, data_dir), folds="recordings")
    return scores


# ------------------------------------------------------------ single trials


def tree_classifier_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of a default decision-tree classifier over age classes."""
    pred = fit_trial("tree_classifier", TrialData(spark, data_dir))
    return ev.metric_report(pred, "tree_classifier", ("accuracy",))


def tree_regressor_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and MAE of the deep regression tree with categorical channels."""
    pred = fit_trial("tree_regressor", TrialData(spark, data_dir))
    return ev.metric_report(pred, "tree_regressor")


def forest_regressor_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE of a default random-forest regressor."""
    pred = fit_trial("forest_regressor", TrialData(spark, data_dir))
    return ev.metric_report(pred, "forest_regressor", ("mae",))


def forest_classifier_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and MAE of the predicted class of a default random-forest classifier."""
    pred = fit_trial("forest_classifier", TrialData(spark, data_dir))
    return ev.metric_report(pred, "forest_classifier")


def linear_regression_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and MAE of elastic-net linear regression on the 24 channels."""
    pred = fit_trial("linear", TrialData(spark, data_dir))
    return ev.metric_report(pred, "linear")


def logistic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and MAE of the predicted class of multinomial logistic regression."""
    pred = fit_trial("logistic", TrialData(spark, data_dir))
    return ev.metric_report(pred, "logistic")


def fm_regressor_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and MAE of a factorization machine on min-max scaled channels."""
    pred = fit_trial("fm", TrialData(spark, data_dir))
    return ev.metric_report(pred, "fm")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eight trials on the same samples, ranked by held-out RMSE (ties by name).

    The fits are independent, so they run concurrently (``fit_concurrently``),
    as cross-validation does with its ``parallelism``.
    """
    d = TrialData(spark, data_dir)

    def predictions(name: str) -> DataFrame:
        if name == "gbt":
            best, _ = cross_validate_gbt(d)
            return jobs.score(best, d.all.eval)
        return fit_trial(name, d)

    preds = fit_concurrently(predictions, list(md.MODEL_NAMES))
    parts = [
        ev.regression_metrics(pred).select(F.lit(name).alias("model"), "rmse", "mae")
        for name, pred in zip(md.MODEL_NAMES, preds)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Eight rows: a single-partition window is the whole result, not data.
    w = Window.orderBy("rmse", "model")
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def tree_regressor_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deep tree against the two alternative stopping rules the trials tried."""
    d = TrialData(spark, data_dir)
    variants = [
        ("base", {}),
        ("min_weight_0.001", {"minWeightFractionPerNode": 0.001}),
        ("min_gain_8", {"minInfoGain": 8.0}),
    ]
    preds = fit_concurrently(lambda v: fit_trial("tree_regressor", d, **v[1]), variants)
    parts = [
        ev.regression_metrics(pred).select(F.lit(variant).alias("variant"), "rmse", "mae")
        for (variant, _), pred in zip(variants, preds)
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def scaling_gain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logistic trial on raw, standardized and L1-normalized channels."""
    d = TrialData(spark, data_dir)
    p = d.classes
    stages = {
        "none": None,
        "standard": md.fit_standard(p.train),
        "l1": md.l1_normalizer(),
    }
    models = fit_concurrently(lambda stage: md.fit_with_stage("logistic", p.train, stage), list(stages.values()))
    parts = [
        ev.regression_metrics(jobs.score(model, p.eval)).select(F.lit(variant).alias("variant"), "rmse", "mae")
        for variant, model in zip(stages, models)
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
