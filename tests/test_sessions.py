"""Live samples completed from session files, and the delays of live predictions."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from signalframe.sources import tables
from signalframe.streaming import feed as feed_stream
from signalframe.streaming import sessions
from signalframe.streaming.store import CommitStore

from .oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backfill_matches_sql(spark, folder, sf001, odd):
    data_dir = sf001 if folder == "sf0.01" else odd
    assert_same(sessions.session_backfill(spark, data_dir), sessions.SESSION_BACKFILL_SQL, data_dir)


def _line(v: float) -> str:
    return ",".join(str(v + j) for j in range(24))


def test_newer_file_replaces_older(spark):
    """Made-up sessions: a file breaks off, comes again in full, and the older one comes once more."""
    t0 = datetime(2026, 1, 1)
    store = CommitStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store")
    packets = [("a", 0, "# Age = 30"), ("a", 3, _line(1)), ("a", 4, None), ("a", 6, _line(4)), ("b", 3, _line(9)), ("c", 3, _line(8))]
    feed = spark.createDataFrame([(r, s, t0, t0, line) for r, s, line in packets], tables.FEED_SCHEMA)
    feed_stream.append_batch(store, feed.withColumn("replaces", F.lit(False)), "0")

    def deliver(commit, day, recording, *lines, age="n/a"):
        text = "\n".join([f"# Age = {age}", "names", "note", *lines])
        row = [("session", recording, t0 + timedelta(days=day), text)]
        files = spark.createDataFrame(row, "split string, path string, modified_at timestamp, content string")
        sessions.apply_session_files(store, files, commit)

    def current():
        rows = sessions.completed_samples(store).collect()
        return sorted((r.recording_id, r.row_idx, r.age, r.channels[0], r.source) for r in rows)

    assert current() == [("a", 0, 30.0, 1.0, "feed"), ("a", 3, 30.0, 4.0, "feed")]
    deliver("1", 1, "a", _line(10), _line(20))
    assert current() == [("a", 0, 30.0, 10.0, "file"), ("a", 1, 30.0, 20.0, "file"), ("a", 3, 30.0, 4.0, "feed")]
    deliver("2", 2, "a", _line(1), "1,ERR", _line(3), age="31")
    deliver("3", 2, "b", age="50")
    full = [("a", 0, 31.0, 1.0, "file"), ("a", 2, 31.0, 3.0, "file"), ("a", 3, 31.0, 4.0, "feed"), ("b", 0, 50.0, 9.0, "feed")]
    assert current() == full
    deliver("4", 1, "a", _line(10), _line(20))
    deliver("5", 2, "a", _line(1), "1,ERR", _line(3), age="31")
    assert current() == full


def test_live_estimates(spark, sf001):
    rows = sessions.live_estimate_check(spark, sf001).collect()
    assert rows and len({r.recording_id for r in rows}) == len(rows)
    for r in rows:
        assert min(r.n_live, r.n_file) > 0 and r.difference == r.live_estimate - r.file_estimate


def test_scoring_latency(spark):
    """Made-up scores: delays of 1, 2 and 6 seconds, and one of 0.5."""
    t0 = datetime(2026, 1, 1)
    rows = [("a", 0, 0, 1.0), ("a", 1, 1, 3.0), ("a", 2, 2, 8.0), ("b", 0, 0, 0.5)]
    scores = spark.createDataFrame(
        [(r, i, t0 + timedelta(seconds=at), t0 + timedelta(seconds=done)) for r, i, at, done in rows],
        "recording_id string, row_idx bigint, received_at timestamp, scored_at timestamp",
    )
    got = sorted(map(tuple, feed_stream.scoring_latency(scores).collect()))
    second = [t0 + timedelta(seconds=s) for s in (1, 8, 0.5)]
    assert got == [("a", 3, second[0], second[1], 1.0, 3.0, 6.0), ("b", 1, second[2], second[2], 0.5, 0.5, 0.5)]


def test_latency_of_the_feed(spark, sf0001):
    before = datetime.now()
    rows = feed_stream.feed_scoring_latency(spark, sf0001).collect()
    after = datetime.now()
    counts = feed_stream.feed_ingest_stream(spark, sf0001).groupBy("recording_id").agg(F.count(F.lit(1)))
    assert {r.recording_id: r.n_samples for r in rows} == dict(map(tuple, counts.collect()))
    for r in rows:
        assert before <= r.first_scored_at <= r.last_scored_at <= after
        assert r.min_delay_seconds <= r.mean_delay_seconds <= r.max_delay_seconds
