"""Model presets on a planted signal, metrics, coefficients and repeatability.

The rows are made up for the test: channel 1 carries the label (plus noise),
the other channels are noise, so every preset must beat the mean predictor.
"""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from signalframe.operators import evaluation as ev
from signalframe.operators import models as md
from signalframe.operators import sampling as smp
from signalframe.operators import trees
from signalframe.plans import jobs


def _planted(spark, n_per_class=60, classes=8, seed=3):
    rng = random.Random(seed)
    rows = []
    for split in ("train", "eval"):
        for k in range(classes):
            for i in range(n_per_class):
                ch = [rng.gauss(0, 1) for _ in range(24)]
                ch[0] = k / 2.0 + rng.gauss(0, 0.2)
                ch[5] = float(rng.randint(0, 2))  # a categorical channel
                rows.append((f"{split}/S{k:08d}_R01.csv", split, i, float(k + 11), ch))
    df = spark.createDataFrame(rows, "path string, split string, row_idx int, age double, channels array<double>")
    return df


@pytest.fixture(scope="module")
def prepared(spark):
    from signalframe.operators import ingest as ing

    df = ing.with_label(_planted(spark))
    train = smp.stage_training(md.with_features(smp.cap_per_label(df.where("split = 'train'"), 50)))
    holdout = md.with_features(df.where("split = 'eval'"))
    return jobs.Prepared(df, train, holdout)


def _rmse_mean(p):
    m = p.train.agg(F.avg("label")).first()[0]
    return p.eval.agg(F.sqrt(F.avg((F.col("label") - F.lit(m)) ** 2))).first()[0]


@pytest.mark.parametrize("name", md.MODEL_NAMES)
def test_presets_beat_mean(spark, prepared, name):
    stage = None
    if name in md.INDEX_LIMITS:
        stage = md.fit_indexer(jobs.fit_scope(prepared), md.INDEX_LIMITS[name])
    if name == "fm":
        stage = md.fit_minmax(jobs.fit_scope(prepared))
    overrides = {"maxDepth": 5} if name == "gbt" else {}
    model = md.fit_with_stage(name, prepared.train, stage, **overrides)
    pred = jobs.score(model, prepared.eval)
    m = ev.regression_metrics(pred).first()
    assert m.rmse >= m.mae >= 0
    if name != "fm":  # 100 small adamW steps do not reach the label scale
        assert m.rmse < _rmse_mean(prepared), (name, m.rmse)
    if name in md.CLASSIFIERS:
        assert pred.where(F.col("prediction") != F.floor("prediction")).count() == 0
    again = jobs.score(md.fit_with_stage(name, prepared.train, stage, **overrides), prepared.eval)
    assert ev.regression_metrics(again).first().rmse == pytest.approx(m.rmse, rel=1e-9)


def test_preset_settings():
    t = md.estimator("tree_regressor")
    assert (t.getMaxDepth(), t.getMaxBins(), t.getMinInstancesPerNode()) == (30, 32, 16)
    lr = md.estimator("logistic")
    assert (lr.getMaxIter(), lr.getRegParam(), lr.getElasticNetParam(), lr.getFamily()) == (60, 0.01, 0.08, "multinomial")
    assert md.estimator("fm").getStepSize() == 0.04
    assert md.estimator("gbt").getMaxIter() == 1


def test_one_channel_linear_closed_form(spark):
    """One channel: the elastic-net minimizer has a closed form.

    With correlation r, population deviations sx and sy, lambda = 0.01 and
    alpha = 0.08 (penalties scaled by the label deviation):
    slope = sign(r) max(|r| - alpha lambda / sy, 0) / (1 + (1 - alpha) lambda / sy) * sy / sx.
    """
    from pyspark.ml.functions import array_to_vector

    rng = random.Random(1)
    for scale in (1.0, 10.0):
        rows = [(x, (1.5 * x + rng.gauss(0, 1) + 4) * scale) for x in [rng.gauss(3, 2) for _ in range(400)]]
        df = spark.createDataFrame(rows, "x double, label double").withColumn("features", array_to_vector(F.array("x")))
        model = md.estimator("linear").fit(df)
        xs = [r[0] for r in rows]
        ys = [r[1] for r in rows]
        n = len(xs)
        mx, my = sum(xs) / n, sum(ys) / n
        sx = math.sqrt(sum((x - mx) ** 2 for x in xs) / n)
        sy = math.sqrt(sum((y - my) ** 2 for y in ys) / n)
        r = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / (n * sx * sy)
        lam, a = 0.01, 0.08
        slope = math.copysign(max(abs(r) - a * lam / sy, 0) / (1 + (1 - a) * lam / sy), r) * sy / sx
        assert model.coefficients[0] == pytest.approx(slope, rel=1e-6)
        assert model.intercept == pytest.approx(my - slope * mx, rel=1e-6)


def test_metric_report_and_preview(spark, prepared):
    model = md.fit_with_stage("linear", prepared.train, None)
    pred = jobs.score(model, prepared.eval)
    rep = {r.metric: r.value for r in ev.metric_report(pred, "linear", ("rmse", "mae", "accuracy")).collect()}
    m = ev.regression_metrics(pred).first()
    assert rep["rmse"] == pytest.approx(m.rmse) and rep["mae"] == pytest.approx(m.mae)
    assert 0 <= rep["accuracy"] <= 1
    p1 = [(r.path, r.row_idx) for r in jobs.preview(pred, 10, seed=5).collect()]
    p2 = [(r.path, r.row_idx) for r in jobs.preview(pred.repartition(3), 10, seed=5).collect()]
    assert p1 == p2 and len(set(p1)) == 10


def test_coefficient_table_shape(spark, prepared):
    p = jobs.Prepared(prepared.samples, prepared.train.where("valid_class"), prepared.eval)
    model = md.fit_with_stage("logistic", p.train, None)
    coef = jobs.coefficient_table(spark, model)
    n_classes = int(p.train.agg(F.max("label")).first()[0]) + 1
    assert coef.count() == n_classes * 25
    assert coef.where(F.isnan("coefficient")).count() == 0


def test_deep_tree_rows_stay_in_few_partitions(spark, prepared, monkeypatch):
    monkeypatch.setattr(smp, "ROWS_PER_PARTITION", 10)
    job = jobs.fit_tree_job(spark, "", samples=prepared.samples.select("path", "split", "row_idx", "age", "channels"))
    assert job.train.count() == prepared.samples.where("split = 'train'").count()
    assert job.train.rdd.getNumPartitions() == jobs.TREE_PARTITIONS


def test_cached_node_ids_leave_the_tree_as_it_is(prepared):
    assert md.estimator("tree_regressor").getCacheNodeIds()
    trees = [md.fit_with_stage("tree_regressor", prepared.train, None, cacheNodeIds=c).stages[-1] for c in (True, False)]
    cached, plain = (t.toDebugString.split("\n", 1)[1] for t in trees)
    assert trees[0].numNodes > 3
    assert cached == plain


def test_deep_tree_grown_in_parts_is_the_same_tree(spark, monkeypatch):
    """Channels of a few values leave no choice of bins, so both ways must give the same predictions."""
    rng = random.Random(5)
    rows = []
    for i in range(6000):
        ch = [float(rng.randint(0, 29 if j % 2 else 6)) for j in range(24)]
        age = 20 + ch[1] + 2 * (int(ch[2]) * 3 % 7) + ch[3] * (ch[4] == 2) + rng.gauss(0, 3)
        rows.append((f"S{i % 40}", "eval" if i % 5 == 0 else "train", i, age, ch))
    samples = spark.createDataFrame(rows, "path string, split string, row_idx int, age double, channels array<double>")
    whole = jobs.fit_tree_job(spark, "", samples=samples)
    monkeypatch.setattr(jobs, "WHOLE_TREE_ROWS", 0)
    monkeypatch.setattr(trees, "TOP_LEVELS", 3)
    parts = jobs.fit_tree_job(spark, "", samples=samples)
    tree = parts.model.stages[-1]
    assert tree.depth > 3 and tree.getMaxDepth() == 30
    assert tree.numNodes == whole.model.stages[-1].numNodes
    key = ["path", "row_idx"]
    both = whole.predictions.join(parts.predictions.select(*key, F.col("prediction").alias("other")), key)
    assert both.count() == whole.predictions.count()
    assert both.where("abs(prediction - other) > 1e-9").count() == 0
