"""Sample changes, clean files and monthly models."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta
from signalframe.sources import exports


def _line(v) -> str:
    return ",".join([str(v)] * 24)


def _versions(spark, rows):
    """Made-up versions of recordings: path, day, age, and first values of the samples."""
    t0 = datetime(2026, 1, 1)
    texts = [
        ("train", path, t0 + timedelta(days=day), "\n".join([f"# Age = {age}", "names", "note", *map(_line, values)]))
        for path, day, age, values in rows
    ]
    return spark.createDataFrame(texts, "split string, path string, modified_at timestamp, content string")


def test_text_files_hold_their_content(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    texts = {"train/a b.csv": "x\r\ny\n\n", "eval/ü.csv": "﻿é", "eval/none.csv": None}
    for root in (folder, f"file:{folder}"):
        exports.write_text_files(spark.createDataFrame(list(texts.items()), "path string, content string"), root)
        for path, text in texts.items():
            with open(os.path.join(folder, path), "rb") as f:
                assert f.read() == (text or "").encode()
