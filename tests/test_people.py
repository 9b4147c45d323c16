"""Comparisons on unseen people, and the choice of electrodes, against direct computations."""

from __future__ import annotations

import numpy as np
import pytest

from signalframe.plans import electrodes, jobs, people


def test_subjects_stay_whole(spark):
    paths = [f"train/S{i:08d}_R{r:02d}.csv" for i in range(20) for r in range(i % 3 + 1)] + ["train/odd.csv"]
    folded, n = people.subject_folds(spark.createDataFrame([(p,) for p in paths], "path string"))
    rows = folded.withColumn("subject", people.subject_key()).collect()
    assert n == 6 and sorted(r.path for r in rows) == sorted(paths)
    fold_of = {(r.subject, r.fold) for r in rows}
    assert len(fold_of) == 21
    sizes = np.bincount([fold for _, fold in fold_of])
    assert len(sizes) == 6 and sizes.max() - sizes.min() <= 1
    few, n = people.subject_folds(spark.createDataFrame([(p,) for p in paths[:3]], "path string"))
    assert n == 2 and few.select("fold").distinct().count() == 2


def test_age_gaps(spark):
    rng = np.random.default_rng(1)
    ages = rng.uniform(11, 90, 50)
    estimates = 20 + 0.5 * ages + rng.normal(0, 3, 50)
    schema = "path string, age double, estimate double"
    reference = spark.createDataFrame([(str(i), float(a), float(e)) for i, (a, e) in enumerate(zip(ages, estimates))], schema)
    b, a = np.polyfit(ages, estimates, 1)
    sd = np.sqrt(np.mean((estimates - a - b * ages) ** 2))
    new = spark.createDataFrame([("x", 30.0, 41.0), ("y", 30.0, 30.0)], schema)
    for r in people.age_gaps(new, reference).collect():
        assert r.usual_estimate == pytest.approx(a + 30 * b)
        assert r.gap == pytest.approx(r.estimated_age - a - 30 * b) and r.z == pytest.approx(r.gap / sd)
    alone = people.age_gaps(new, None).first()
    assert (alone.usual_estimate, alone.gap, alone.z) == (None, None, None)
    same_age = people.age_gaps(new, spark.createDataFrame([("p", 50.0, 40.0), ("q", 50.0, 44.0)], schema)).first()
    assert same_age.usual_estimate == 42.0 and same_age.z == same_age.gap / 2
    exact = people.age_gaps(new, spark.createDataFrame([("p", 50.0, 40.0)], schema)).first()
    assert exact.gap == exact.estimated_age - 40.0 and exact.z is None


def test_blend_weights_are_the_best():
    grid = [np.array([i, j, 60 - i - j]) / 60 for i in range(61) for j in range(61 - i)]
    rng = np.random.default_rng(2)
    for _ in range(50):
        errors = rng.normal(rng.normal(0, 1, 3), rng.uniform(0.2, 3, 3), (8, 3)) @ rng.normal(0, 1, (3, 3))
        products = errors.T @ errors / 8
        w = people.blend_weights(products)
        assert w.min() >= 0 and w.sum() == pytest.approx(1)
        assert w @ products @ w <= min(g @ products @ g for g in grid) + 1e-9
    assert people.blend_weights(np.ones((3, 3))).sum() == pytest.approx(1)


def test_compare_models(spark):
    schema = "subject string, tree_regressor double, logistic double, forest_classifier double"
    rows = people.compare_models(spark.createDataFrame([("a", 1.0, 5.0, 1.0), ("b", 2.0, 6.5, 3.0), ("c", 3.0, 7.0, 2.0)], schema)).collect()
    assert [(r.model_a, r.model_b, r.better) for r in rows] == [
        ("tree_regressor", "logistic", "tree_regressor"),
        ("tree_regressor", "forest_classifier", None),
        ("logistic", "forest_classifier", "forest_classifier"),
    ]
    d = np.array([-4.0, -4.5, -4.0])
    assert rows[0].low == pytest.approx(d.mean() - 1.96 * d.std(ddof=1) / np.sqrt(3))
    one = people.compare_models(spark.createDataFrame([("a", 1.0, 5.0, 1.0)], schema)).first()
    assert (one.n_subjects, one.difference, one.low, one.better) == (1, -4.0, None, None)
    none = people.compare_models(spark.createDataFrame([], schema)).collect()
    assert [(r.n_subjects, r.difference) for r in none] == [(0, None)] * 3


def _rmse(x: np.ndarray, y: np.ndarray, chosen: list[int]) -> float:
    a = np.column_stack([np.ones(len(x)), x[:, chosen]])
    return float(np.sqrt(np.mean((y - a @ np.linalg.lstsq(a, y, rcond=None)[0]) ** 2)))


def test_forward_selection(spark):
    """Channel 3 is constant, 7 repeats 2, and 9 is a sum of others."""
    rng = np.random.default_rng(3)
    x = rng.normal(5, 40, (400, 24))
    x[:, 3], x[:, 7], x[:, 9] = 1000.1, 3 * x[:, 2] + 1, x[:, 0] - x[:, 1]
    y = 40 + 0.1 * x[:, 2] + 0.05 * x[:, 0] + rng.normal(0, 2, 400)
    samples = spark.createDataFrame([(r.tolist(), float(a)) for r, a in zip(x, y)], "channels array<double>, age double")
    n, mean = electrodes.centre(samples)
    steps = electrodes.forward_selection(electrodes.products_about(samples, mean), n, mean)
    order = steps[-1][0]
    assert len(order) == 21 and 3 not in order and 7 not in order and len({0, 1, 9} & set(order)) == 2
    for chosen, error in steps:
        assert np.sqrt(error / n) == pytest.approx(_rmse(x, y, chosen), rel=1e-9)
        others = [_rmse(x, y, [*chosen[:-1], i]) for i in range(24) if i not in chosen]
        assert np.sqrt(error / n) <= min(others) * (1 + 1e-8)


def test_jobs_on_delivered_files(spark, sf0001):
    steps = electrodes.electrode_selection(spark, sf0001).collect()
    errors = [r.train_rmse for r in steps]
    assert len({r.channel for r in steps}) == len(steps) and errors == sorted(errors, reverse=True)
    gaps = people.age_gap_report(spark, sf0001).collect()
    assert gaps and all(r.gap == r.estimated_age - r.usual_estimate for r in gaps)
    assert len(people.best_model_check(spark, sf0001).collect()) == 3


def test_classifiers_share_one_balanced_training_set(spark, sf0001, monkeypatch):
    made = []
    prepare = jobs.prepare
    monkeypatch.setattr(jobs, "prepare", lambda *a, **k: made.append(k.get("classes_only", False)) or prepare(*a, **k))
    checks = people.best_model_check(spark, sf0001).collect()
    assert len(checks) == 3 and sorted(made) == [False, True]
