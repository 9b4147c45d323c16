"""Parsing rules on hand-written recordings, and the folder reader."""

from __future__ import annotations

import itertools
import os
import tempfile

from pyspark.sql import functions as F

from signalframe.functions import text as tx
from signalframe.operators import ingest as ing
from signalframe.sources import tables

ROW = ",".join(f"{v:.2f}" for v in range(26))


def _files(spark, items):
    rows = [("train", p, "2026-01-01 00:00:00", c) for p, c in items]
    return spark.createDataFrame(rows, "split string, path string, modified_at string, content string").withColumn(
        "modified_at", F.to_timestamp("modified_at")
    )


def _samples(spark, items, cap=100_000):
    parsed = ing.parse_recordings(_files(spark, items), cap)
    s = sorted(ing.explode_samples(parsed).collect(), key=lambda r: (r.path, r.row_idx))
    q = sorted(ing.quarantine(parsed).collect(), key=lambda r: (r.path, r.row_idx or -1))
    return s, q


def test_plain_file(spark):
    s, q = _samples(spark, [("a", "# Age = 47\nh\nc\n" + "\n".join([ROW] * 5) + "\n")])
    assert [r.row_idx for r in s] == [0, 1, 2, 3, 4]
    assert all(r.age == 47.0 and len(r.channels) == 24 and r.channels[1] == 1.0 for r in s)
    assert q == []


def test_file_cap_and_endings(spark):
    text = "\ufeff# Age = 47.0 \r\nh\r\nc\r\n" + "\r\n".join([ROW + ","] * 5) + "\r\n\r\n"
    s, q = _samples(spark, [("a", text)], cap=3)
    assert [r.row_idx for r in s] == [0, 1, 2]
    assert s[0].age == 47.0 and s[0].channels == [float(v) for v in range(24)]
    assert q == []


def test_spaces_around_fields(spark):
    s, _ = _samples(spark, [("a", "# Age = 30\nh\nc\n" + ", ".join(["-0.50"] * 26))])
    assert s[0].channels == [-0.5] * 24


def test_rejects(spark):
    bad_nan = ",".join(["NaN"] + ["1"] * 25)
    bad_err = ",".join(["1"] * 25 + ["ERR"])
    short = ",".join(["1"] * 23)
    body = "\n".join([ROW, "", bad_nan, short, bad_err, "  ", ROW])
    s, q = _samples(
        spark,
        [
            ("a", "# Age = 40\nh\nc\n" + body + "\n"),
            ("b", "# Age = n/a\nh\nc\n" + ROW + "\n"),
            ("c", ""),
            ("d", "# Age = 50\nh\nc\n"),
        ],
    )
    assert [(r.path, r.row_idx) for r in s] == [("a", 0), ("a", 6)]
    got = [(r.path, r.row_idx, r.reason) for r in q]
    assert got == [
        ("a", 1, "blank_line"),
        ("a", 2, "bad_value"),
        ("a", 3, "short_row"),
        ("a", 4, "bad_value"),
        ("a", 5, "blank_line"),
        ("b", None, "bad_age"),
        ("c", None, "empty_file"),
        ("d", None, "no_samples"),
    ]


def test_rank_counts_valid_lines_only(spark):
    body = "\n".join([ROW, "x", ROW, ROW])
    parsed = ing.parse_recordings(_files(spark, [("a", "# Age = 40\nh\nc\n" + body)]))
    s = sorted(ing.explode_samples(parsed).collect(), key=lambda r: r.row_idx)
    assert [r.row_idx for r in s] == [0, 2, 3]


def test_folder_reader_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    texts = {
        "S00000001_R01.csv": "# Age = 21\nh\nc\n" + "\n".join([ROW] * 3) + "\n",
        "S00000002_R01.csv": "# Age = 64\r\nh\r\nc\r\n" + ROW + "\r\n",
    }
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(text)
    files = tables.latest_versions(tables.read_recording_files(spark, os.path.join(folder, "*.csv"), "train"))
    s = ing.ingest(files).collect()
    assert sorted((os.path.basename(r.path), r.row_idx, r.age) for r in s) == [
        ("S00000001_R01.csv", 0, 21.0),
        ("S00000001_R01.csv", 1, 21.0),
        ("S00000001_R01.csv", 2, 21.0),
        ("S00000002_R01.csv", 0, 64.0),
    ]


def test_folders_are_listed_without_a_job_per_file(spark, tmp_path):
    """Folders of 40 files each, more than Spark looks up on its own when a pattern names them; others are ignored."""
    for split in tables.SPLITS:
        (tmp_path / split).mkdir()
        for i in range(40):
            (tmp_path / split / f"S{i:08d}_R01.csv").write_text(f"# Age = 30\nh\nc\n{ROW}\n")
        (tmp_path / split / "notes.txt").write_text("not a recording")
    spark.sparkContext.setJobGroup("folder listing", "folder listing")
    try:
        files = tables.folder_files(spark, str(tmp_path))
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("folder listing")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert list(jobs) == []
    paths = [r.path for r in files.select("path").collect()]
    assert sorted(paths) == sorted(f"{s}/S{i:08d}_R01.csv" for s in tables.SPLITS for i in range(40))


def test_very_long_runs_of_lines_and_fields(spark):
    """Made-up texts: many empty lines at the end, and a line of many fields."""
    wide = ",".join(["1.5"] * 10_000)
    df = spark.createDataFrame([("a\nb" + "\n" * 100_000, wide), ("\r\n" * 100_000, wide + ",x")], "content string, line string")
    rows = df.select(tx.text_lines("content").alias("lines"), tx.line_is_valid("line").alias("valid")).collect()
    assert [r["lines"] for r in rows] == [["a", "b"], []]
    assert [r["valid"] for r in rows] == [True, False]


def test_only_the_end_of_a_text_meets_patterns(spark):
    """Made-up texts: line ends in every order give the lines that the rules name, without a pattern tried on each character."""
    endings = ["".join(e) for k in range(5) for e in itertools.product("\r\n", repeat=k)]
    texts = [mark + body + end for mark in ("", tx.BOM) for body in ("", "a", "a\r\nb", "a\n\nb") for end in endings]

    def expected(text):
        lines = [line.removesuffix("\r") for line in text.removeprefix(tx.BOM).split("\n")]
        while lines and not lines[-1]:
            lines.pop()
        return lines

    df = spark.createDataFrame([(t,) for t in texts], "content string").select("content", tx.text_lines("content").alias("lines"))
    assert {r.content: r.lines for r in df.collect()} == {t: expected(t) for t in texts}
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace(content" not in plan
    assert "\\r?\\n" not in plan
