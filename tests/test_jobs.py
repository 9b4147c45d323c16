"""Laws of the age jobs and their reports, at sf0.01."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from signalframe.operators import evaluation as ev
from signalframe.operators import models as md
from signalframe.plans import balance, jobs, trials
from signalframe.plans.ingest import RECORDING_INGEST_SQL
from signalframe.sources import tables

from .oracle import duckdb_rows


def _metrics(df):
    return {r.metric: r.value for r in df.collect()}


def test_tree_job_and_breakdowns(spark, sf001):
    job = jobs.fit_tree_job(spark, sf001)
    pred = job.predictions
    overall = _metrics(ev.metric_report(pred.withColumn("label", F.col("age")), "tree_regressor"))
    assert overall["rmse"] >= overall["mae"] >= 0
    _, eval_rows = duckdb_rows(RECORDING_INGEST_SQL + " WHERE split = 'eval'", sf001)
    assert pred.count() == len(eval_rows)
    per_rec = jobs.per_recording_error(spark, sf001).collect()
    n = sum(r.n for r in per_rec)
    assert n == len(eval_rows)
    assert sum(r.n * r.rmse**2 for r in per_rec) / n == pytest.approx(overall["rmse"] ** 2, rel=1e-9)
    for r in per_rec:
        assert r.rmse + 1e-9 >= r.mae >= abs(r.mean_prediction - r.age) - 1e-9
    per_age = jobs.per_age_error(spark, sf001).collect()
    assert sum(r.n_samples for r in per_age) == len(eval_rows)
    est = {r.path: r for r in jobs.recording_age_estimate(spark, sf001).collect()}
    lo_hi = {r.path: (r.lo, r.hi) for r in pred.groupBy("path").agg(F.min("prediction").alias("lo"), F.max("prediction").alias("hi")).collect()}
    for path, r in est.items():
        lo, hi = lo_hi[path]
        assert lo - 1e-9 <= r.estimated_age <= hi + 1e-9
        assert r.error == pytest.approx(r.estimated_age - r.age)


def test_tree_job_from_a_folder_equals_the_tables(spark, sf0001, tmp_path):
    for r in tables.current_files(spark, sf0001).collect():
        target = tmp_path / r.path
        target.parent.mkdir(exist_ok=True)
        target.write_bytes((r.content or "").encode())
    assert _metrics(jobs.folder_age_job(spark, str(tmp_path))) == pytest.approx(_metrics(jobs.tree_age_job(spark, sf0001)))


def test_train_only_index_scores_every_eval_row(spark, sf0001):
    got = _metrics(jobs.tree_job_train_only_index(spark, sf0001))
    assert got["rmse"] >= got["mae"] > 0


def test_tree_job_beats_mean(spark, sf001):
    m = _metrics(jobs.tree_age_job(spark, sf001))
    base = balance.mean_predictor_baseline(spark, sf001).first()
    # The baseline is on age - 11; a shared shift leaves RMSE unchanged.
    assert m["rmse"] < base.rmse
    assert base.rmse >= base.mae


def test_preview(spark, sf001):
    a = jobs.prediction_preview(spark, sf001).collect()
    b = jobs.prediction_preview(spark, sf001).collect()
    assert len(a) == 100
    assert [(r.path, r.row_idx) for r in a] == [(r.path, r.row_idx) for r in b]
    _, rows = duckdb_rows(RECORDING_INGEST_SQL + " WHERE split = 'eval'", sf001)
    truth = {(r[0], r[2]): (r[3], tuple(r[4])) for r in rows}
    for r in a:
        age, ch = truth[(r.path, r.row_idx)]
        assert r.label == age and tuple(r.channels) == ch


def test_classifier_reports(spark, sf001):
    acc = {r.model: r for r in jobs.classifier_accuracy(spark, sf001).collect()}
    assert set(acc) == {"logistic", "forest_classifier"}
    assert acc["logistic"].n_eval == acc["forest_classifier"].n_eval
    for r in acc.values():
        assert 0 <= r.accuracy <= 1 and r.accuracy == pytest.approx(r.n_correct / r.n_eval)
    scored = jobs.batch_score(spark, sf001)
    assert scored.where(F.col("predicted_age") - F.col("prediction") != 11).count() == 0
    assert scored.where(F.col("prediction") != F.floor("prediction")).count() == 0
    conf = jobs.confusion_counts(spark, sf001).collect()
    assert sum(r.n for r in conf) == acc["logistic"].n_eval
    coef = jobs.logistic_coefficients(spark, sf001)
    max_label = coef.agg(F.max("class_label")).first()[0]
    assert coef.count() == (int(max_label) + 1) * 25
    imp = jobs.forest_channel_importance(spark, sf001).collect()
    assert len(imp) == 24 and sum(r.importance for r in imp) == pytest.approx(1.0)
    assert sorted(r.rank for r in imp) == list(range(1, 25))


def test_grid_laws(spark, sf001):
    for fn in (trials.gbt_fold_scores, trials.cross_validate_by_recording):
        rows = fn(spark, sf001).collect()
        assert len(rows) == 6
        depth0 = [r.avg_rmse for r in rows if r.max_depth == 0]
        assert max(depth0) - min(depth0) < 1e-9
        sel = [r for r in rows if r.selected]
        assert len(sel) == 1 and all(r.avg_rmse >= sel[0].avg_rmse for r in rows)


def test_recording_folds_keep_paths_whole(spark, sf001):
    d = trials.TrialData(spark, sf001)
    folded = trials.recording_folds(d.all.train)
    per_path = folded.groupBy("path").agg(F.count_distinct("fold").alias("k")).where("k > 1").count()
    assert per_path == 0
    assert folded.select("fold").distinct().count() == trials.N_FOLDS


def test_linear_coefficients_shape(spark, sf001):
    rows = jobs.linear_coefficients(spark, sf001).collect()
    assert [r.channel for r in rows] == list(range(25))
    assert all(math.isfinite(r.coefficient) for r in rows)


def test_linear_coefficients_are_the_minimizer(spark, sf001):
    """KKT conditions of (1/2n)|y - b0 - Xw|^2 + l*a*sum s_j|w_j| + (l*(1-a)/(2 s_y)) sum s_j^2 w_j^2."""
    import numpy as np

    from signalframe.operators import sampling as smp

    s = balance.labelled_samples(spark, sf001, ("train",))
    kept = smp.cap_per_label(s, smp.LABEL_CAP).select("channels", "label").toPandas()
    X = np.array(kept["channels"].tolist())
    y = kept["label"].to_numpy()
    n = len(y)
    coef = {r.channel: r.coefficient for r in jobs.linear_coefficients(spark, sf001).collect()}
    b0 = coef[0]
    w = np.array([coef[j] for j in range(1, 25)])
    sx = X.std(axis=0)
    sy = y.std()
    lam, a = 0.01, 0.08
    r = y - b0 - X @ w
    assert abs(r.mean()) < 1e-6 * max(1.0, abs(y.mean()))
    grad_smooth = -(X.T @ r) / n + lam * (1 - a) / sy * sx**2 * w
    scale = np.abs(X.T @ (y - y.mean()) / n).max()
    for j in range(24):
        if sx[j] == 0:
            assert w[j] == 0
        elif w[j] != 0:
            assert abs(grad_smooth[j] + lam * a * sx[j] * np.sign(w[j])) <= 1e-3 * scale
        else:
            assert abs(grad_smooth[j]) <= lam * a * sx[j] + 1e-3 * scale


def test_concurrent_trials_equal_one_at_a_time(spark, sf0001):
    comparison = {r.model: r for r in trials.model_comparison(spark, sf0001).collect()}
    assert sorted(comparison) == sorted(md.MODEL_NAMES)
    ranked = sorted(comparison.values(), key=lambda r: r.rank)
    assert [r.rank for r in ranked] == list(range(1, 9))
    assert all(a.rmse <= b.rmse for a, b in zip(ranked, ranked[1:]))
    # The same presets fitted alone, one after another.
    for name, search in (
        ("tree_regressor", trials.tree_regressor_search),
        ("forest_classifier", trials.forest_classifier_search),
        ("logistic", trials.logistic_search),
    ):
        alone = _metrics(search(spark, sf0001))
        assert math.isclose(comparison[name].rmse, alone["rmse"], rel_tol=1e-12)
        assert math.isclose(comparison[name].mae, alone["mae"], rel_tol=1e-12)

    d = trials.TrialData(spark, sf0001)
    variants = {r.variant: (r.rmse, r.mae) for r in trials.tree_regressor_variants(spark, sf0001).collect()}
    for variant, overrides in (("base", {}), ("min_gain_8", {"minInfoGain": 8.0})):
        m = ev.regression_metrics(trials.fit_trial("tree_regressor", d, **overrides)).first()
        assert variants[variant] == pytest.approx((m.rmse, m.mae), rel=1e-12)
