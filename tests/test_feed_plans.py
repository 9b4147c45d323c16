"""Feed reports against DuckDB statements, on sf0.01 and the dirty copy."""

from __future__ import annotations

import pytest

from signalframe.plans import feed
from signalframe.sources import tables

from .oracle import assert_same

CASES = [
    ("feed_dedup", feed.FEED_DEDUP_SQL),
    ("feed_gap_report", feed.FEED_GAP_REPORT_SQL),
    ("feed_late_rows", feed.FEED_LATE_ROWS_SQL),
    ("feed_latency_by_hour", feed.FEED_LATENCY_BY_HOUR_SQL),
    ("feed_session_progress", feed.FEED_SESSION_PROGRESS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, sql, folder, sf001, odd):
    data_dir = sf001 if folder == "sf0.01" else odd
    assert_same(getattr(feed, name)(spark, data_dir), sql, data_dir, rel=1e-9, abs_=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_samples(spark, folder, sf001, odd):
    data_dir = sf001 if folder == "sf0.01" else odd
    assert_same(feed.feed_samples(tables.read_feed(spark, data_dir)), feed.FEED_SAMPLES_SQL, data_dir)


def test_gaps_across_small_blocks(spark):
    """Block edges are stitched: tiny blocks give the same runs as one block."""
    rows = [("r", s) for s in [0, 1, 2, 5, 6, 9, 10, 11, 20, 21, 40]] + [("q", s) for s in [3, 4, 8]]
    df = spark.createDataFrame(rows, "recording_id string, seq bigint")
    expect = sorted([("r", 3, 4, 2), ("r", 7, 8, 2), ("r", 12, 19, 8), ("r", 22, 39, 18), ("q", 0, 2, 3), ("q", 5, 7, 3)])
    for block in (1, 2, 3, 4, 7, 1 << 16):
        got = sorted(tuple(r) for r in feed.gaps(df, block).select("recording_id", "gap_start", "gap_end", "n_missing").collect())
        assert got == expect, block
