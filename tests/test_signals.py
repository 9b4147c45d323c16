"""Band powers and cleaned signals against plain loops over the same samples."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from signalframe.operators import ingest as ing
from signalframe.operators import signals as sg
from signalframe.plans import signals
from signalframe.sources import tables


def _made_up_file(n: int, seed: int, bad: tuple[int, ...] = ()) -> str:
    """A made-up recording of ``n`` samples whose lines ``bad`` are broken."""
    x = np.random.default_rng(seed).normal(0, 120, (n, 24)).round(2)
    x[n // 2] *= 10
    lines = [",".join(map(str, row)) for row in x]
    for i in bad:
        lines[i] = "1,NaN,ERR"
    return "\n".join(["# Age = 40", "names", "note", *lines])


@pytest.fixture(scope="module")
def recordings(spark):
    """Made-up recordings: longer than a cleaning window, with gaps, tiny, and without samples."""
    rows = [
        ("train/S1_R1.csv", "train", _made_up_file(2 * sg.CLEAN_LINES + 77, 1, (0, 5, 300, 2047, 2048, 2049))),
        ("train/S2_R1.csv", "train", _made_up_file(256, 2)),
        ("eval/S3_R1.csv", "eval", _made_up_file(255, 3)),
        ("eval/S4_R1.csv", "eval", _made_up_file(1, 4)),
        ("eval/S5_R1.csv", "eval", "# Age = 40\nnames\nnote"),
        ("eval/S6_R1.csv", "eval", ""),
        ("eval/S7_R1.csv", "eval", None),
    ]
    files = spark.createDataFrame(rows, "path string, split string, content string")
    return ing.parse_recordings(files.selectExpr("path", "split", "timestamp'2026-01-01' AS modified_at", "content"))


def _samples(parsed) -> dict[str, dict[int, np.ndarray]]:
    out = defaultdict(dict)
    for r in ing.explode_samples(parsed).collect():
        out[r.path][r.row_idx] = np.array(r.channels)
    return out


def _slow_powers(x: np.ndarray) -> list[float]:
    k = np.arange(256)
    power = [2 / 256**2 * abs(np.sum(x * np.exp(-2j * np.pi * f * k / 256))) ** 2 for f in range(31)]
    return [sum(power[1:4]), sum(power[4:8]), sum(power[8:13]), sum(power[13:31])]


def _check_powers(rows, samples):
    got = {(r.path, r.epoch): np.array(r.powers).reshape(24, 4) for r in rows}
    want = {
        (path, e)
        for path, values in samples.items()
        for e in range(max(values) // 256 + 1)
        if all(256 * e + k in values for k in range(256))
    }
    assert set(got) == want and len(rows) == len(want)
    for (path, e), powers in got.items():
        x = np.array([samples[path][256 * e + k] for k in range(256)])
        for c in (0, 11, 23):
            np.testing.assert_allclose(powers[c], _slow_powers(x[:, c]), atol=1e-9 * np.mean(x[:, c] ** 2))
        assert (powers.sum(axis=1) <= x.var(axis=0) * (1 + 1e-9)).all()


def _check_cleaned(rows, samples):
    assert len(rows) == sum(map(len, samples.values()))
    for r in rows:
        values = samples[r.path]
        if r.row_idx % 97 and r.row_idx not in (1, 2046, 2050):
            continue
        near = [values[i] for i in range(r.row_idx - 128, r.row_idx + 129) if i in values]
        drift = np.mean([v - v.mean() for v in near], axis=0)
        own = values[r.row_idx]
        np.testing.assert_allclose(r.channels, own - own.mean() - drift, atol=1e-8)
        assert r.artifact == any(abs(v).max() > 500 for v in near)


def test_epoch_powers(recordings):
    rows = sg.epoch_powers(recordings).collect()
    assert {r.path for r in rows} == {"train/S1_R1.csv", "train/S2_R1.csv"}
    _check_powers(rows, _samples(recordings))


def test_cleaned_samples(recordings):
    _check_cleaned(sg.clean_samples(recordings).collect(), _samples(recordings))


def test_delivered_files(spark, odd):
    parsed = ing.parse_recordings(tables.current_files(spark, odd))
    samples = _samples(parsed)
    _check_powers(sg.epoch_powers(parsed).collect(), samples)
    _check_cleaned(signals.signal_cleaning(spark, odd).collect(), samples)
    long = signals.epoch_band_power(spark, odd)
    assert long.columns == ["path", "split", "epoch", "channel", "delta", "theta", "alpha", "beta"]
    assert long.count() == 24 * sg.epoch_powers(parsed).count()


def test_band_power_ages(spark, sf001):
    rows = signals.band_power_age_job(spark, sf001).collect()
    ages = [r.age for r in tables_ages(spark, sf001)]
    assert rows and len({r.path for r in rows}) == len(rows)
    for r in rows:
        assert r.n_epochs > 0 and min(ages) <= r.estimated_age <= max(ages)
        assert r.error == r.estimated_age - r.age


def tables_ages(spark, data_dir):
    return ing.parse_recordings(tables.current_files(spark, data_dir, ("train",))).where("age is not null").select("age").collect()
