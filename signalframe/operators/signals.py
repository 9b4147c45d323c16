"""Rhythm analysis of recordings: band powers of one-second epochs, and signal cleaning.

Both need runs of successive samples. A recording's lines are therefore cut into
windows inside the task that reads the file, so no sample is shuffled to meet its
neighbours, and a task in Python holds a few windows at a time, however long the
recording is. The line rules stay those of ``functions.text``; Python only sees numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.functions import text as tx
from signalframe.operators.ingest import ARTIFACT_UV

#: Samples per second, and so per epoch.
RATE = 256
#: Whole frequencies (Hz) of each band, both ends included.
BANDS = {"delta": (1, 3), "theta": (4, 7), "alpha": (8, 12), "beta": (13, 30)}
#: Drift is the mean over this many lines on either side of a sample (half a second). A power of two.
DRIFT_REACH = 128
#: Lines cleaned at a time.
CLEAN_LINES = 2048


def sample_windows(parsed: DataFrame, length: int, margin: int = 0) -> DataFrame:
    """Successive windows of ``length`` sample lines: ``path, split, age, start, lead, values``.

    ``start`` is the ``row_idx`` of the window's first line. ``values`` holds 24 numbers
    a line, NaN for a line that is not valid, and reaches up to ``margin`` lines beyond
    the window on both sides; ``lead`` of those lines come before it.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.size("body") - 1, F.lit(0)), F.lit(length))

    def cut(start):
        lead = F.least(start, F.lit(margin))
        return F.slice("body", start - lead + 1, lead + length + margin)

    rows = parsed.select("path", "split", "age", F.posexplode_outer(F.transform(starts, cut)).alias("_window", "_lines"))
    missing = F.array_repeat(F.lit(float("nan")), tx.N_CHANNELS)
    numbers = F.transform("_lines", lambda line: F.when(tx.line_is_valid(line), tx.line_channels(line)).otherwise(missing))
    start = (F.col("_window") * length).cast("int")
    return rows.where(F.size("_lines") > 0).select(
        "path", "split", "age", start.alias("start"), F.least(start, F.lit(margin)).alias("lead"), F.flatten(numbers).alias("values")
    )


def band_powers(signal: np.ndarray) -> np.ndarray:
    """Power per band of signals shaped ``(epochs, samples, channels)``, as ``(epochs, channels, bands)``."""
    n = signal.shape[1]
    centred = signal - signal.mean(axis=1, keepdims=True)
    power = 2.0 / n**2 * np.abs(np.fft.rfft(centred, axis=1)) ** 2
    return np.stack([power[:, low : high + 1].sum(axis=1) for low, high in BANDS.values()], axis=2)


def _epochs_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        signal = np.array(batch["values"].tolist(), dtype=float).reshape(len(batch), RATE, tx.N_CHANNELS)
        whole = ~np.isnan(signal).any(axis=(1, 2))
        out = batch.loc[whole, ["path", "split", "age"]]
        out["epoch"] = batch.loc[whole, "start"] // RATE
        out["powers"] = list(band_powers(signal[whole]).reshape(whole.sum(), len(BANDS) * tx.N_CHANNELS))
        yield out


def epoch_powers(parsed: DataFrame) -> DataFrame:
    """One row per whole one-second epoch: ``path, split, age, epoch, powers``.

    ``powers`` holds delta, theta, alpha and beta of channel 1, then of channel 2, and so
    on. An epoch with a missing or rejected line is left out.
    """
    full = sample_windows(parsed, RATE).where(F.size("values") == RATE * tx.N_CHANNELS)
    return full.select("path", "split", "age", "start", "values").mapInPandas(
        _epochs_of, "path string, split string, age double, epoch int, powers array<double>"
    )


def reach_sums(x: np.ndarray, reach: int) -> np.ndarray:
    """Sums over each row and ``reach`` rows (a power of two) on both sides, for all rows that have them.

    Sums of 2, 4, 8, ... rows are built from one another. Unlike differences of a running
    total, they lose no precision in a long recording.
    """
    total, step = x, 1
    while step <= reach:
        total = total[:-step] + total[step:]
        step *= 2
    return total[:-1] + x[2 * reach :]


def clean_window(values: np.ndarray, lead: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cleaned channels, artifact flags and validity of one window's lines (see ``clean_samples``)."""
    raw = values.reshape(-1, tx.N_CHANNELS)
    valid = ~np.isnan(raw[:, 0])
    raw = np.where(valid[:, None], raw, 0.0)
    referred = raw - raw.mean(axis=1, keepdims=True)
    spoilt = (np.abs(raw) > ARTIFACT_UV).any(axis=1)
    columns = np.column_stack([referred, valid, spoilt])
    sums = reach_sums(np.pad(columns, ((DRIFT_REACH, DRIFT_REACH), (0, 0))), DRIFT_REACH)
    drift = sums[:, : tx.N_CHANNELS] / np.maximum(sums[:, tx.N_CHANNELS, None], 1)
    own = slice(lead, lead + CLEAN_LINES)
    return (referred - drift)[own], (sums[:, -1] > 0)[own], valid[own]


def _cleaned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for w in batch.itertuples(index=False):
            channels, artifact, valid = clean_window(np.asarray(w.values, dtype=float), w.lead)
            rows = np.flatnonzero(valid)
            yield pd.DataFrame(
                {"path": w.path, "split": w.split, "row_idx": w.start + rows, "age": w.age,
                 "channels": list(channels[rows]), "artifact": artifact[rows]}
            )


def clean_samples(parsed: DataFrame) -> DataFrame:
    """Valid samples with cleaned channels: ``path, split, row_idx, age, channels, artifact``.

    Each sample is first referred to the mean of its 24 channels. Then each channel loses
    its drift, the mean over the valid samples at most 128 lines away. ``artifact`` is
    true if one of those samples exceeds 500 µV in a channel.
    """
    return sample_windows(parsed, CLEAN_LINES, DRIFT_REACH).mapInPandas(
        _cleaned, "path string, split string, row_idx int, age double, channels array<double>, artifact boolean"
    )
