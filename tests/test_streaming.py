"""Streams stop and restart without loss or doubles; replayed commits change nothing."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from signalframe.functions import text as tx
from signalframe.plans import feed as feed_reports
from signalframe.sources import tables
from signalframe.streaming import feed as feed_stream
from signalframe.streaming.store import CommitStore, land_in_order

from .oracle import assert_same


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_feed_stream_restart_and_scoring(spark, sf001, sf0001):
    run = _scratch()
    store = CommitStore(spark, f"{run}/store")
    feed = tables.read_feed(spark, sf001)
    land_in_order(feed.where(F.col("received_at") < "2026-02-05"), f"{run}/landing", "received_at", "day", "early")
    from signalframe.plans.jobs import fit_tree_job

    fit_tree_job(spark, sf0001).model.write().save(f"{run}/model")
    model = PipelineModel.load(f"{run}/model")
    feed_stream.start_feed_stream(spark, f"{run}/landing", store, f"{run}/checkpoint", model).awaitTermination()
    land_in_order(feed.where(F.col("received_at") >= "2026-02-05"), f"{run}/landing", "received_at", "day", "late")
    feed_stream.start_feed_stream(spark, f"{run}/landing", store, f"{run}/checkpoint", model).awaitTermination()
    samples = feed_stream.current_samples(store)
    assert_same(samples, feed_reports.FEED_SAMPLES_SQL, sf001)
    bad = feed_reports.first_copies(feed).where((F.col("seq") >= 3) & ~tx.line_is_valid("line"))
    rejects = sorted((r.recording_id, r.seq) for r in feed_stream.quarantine(store).collect())
    assert rejects == sorted((r.recording_id, r.seq) for r in bad.collect())
    scores = feed_stream.read_scores(store)
    n = samples.count()
    assert scores.count() == n
    assert scores.select("recording_id", "row_idx").distinct().count() == n
    # Each streamed prediction equals the batch prediction of the same model.
    from pyspark.ml.functions import array_to_vector

    batch = model.transform(samples.withColumn("features", array_to_vector("channels"))).select(
        "recording_id", "row_idx", F.col("prediction").alias("batch_prediction")
    )
    joined = scores.join(batch, ["recording_id", "row_idx"])
    assert joined.count() == n
    assert joined.where(F.col("prediction") != F.col("batch_prediction")).count() == 0


def test_feed_window_means_match_sql(spark, sf001):
    assert_same(
        feed_stream.feed_window_channel_means(spark, sf001), feed_stream.FEED_WINDOW_CHANNEL_MEANS_SQL, sf001, rel=1e-9
    )


def test_unified_samples_match_sql(spark, odd):
    assert_same(feed_stream.unified_samples(spark, odd), feed_stream.UNIFIED_SAMPLES_SQL, odd)


def test_feed_scoring_incremental_cases(spark):
    """Each sample is scored once, in the batch where both its line and its header are known."""
    from datetime import datetime, timedelta

    from pyspark.ml import Pipeline
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import DecisionTreeRegressor

    # Made-up packets for the test: three batches of a small live feed.
    t0 = datetime(2026, 1, 1)

    def line(v: float) -> str:
        return ",".join(str(v + j) for j in range(24))

    def pkt(rec, seq, text, minute):
        return (rec, seq, t0 + timedelta(seconds=seq), t0 + timedelta(minutes=minute), text)

    batches = [
        # "a": samples before its header; seq 5 first arrives broken. "b": header first.
        [pkt("a", 3, line(1), 0), pkt("a", 4, line(2), 0), pkt("a", 5, "1,2,x", 0),
         pkt("b", 0, "# Age = 50", 0), pkt("b", 3, line(3), 0)],
        # "a" header arrives late; seq 5 repeated valid (the broken first copy stands).
        # "b" repeats seq 3 and adds seq 4. "c" has an unparsable header.
        [pkt("a", 0, "# Age = 30", 1), pkt("a", 6, line(4), 1), pkt("a", 5, line(5), 1),
         pkt("b", 3, line(3), 1), pkt("b", 4, line(6), 1), pkt("b", 4, line(6), 1),
         pkt("c", 0, "# Age = ?", 1), pkt("c", 3, line(7), 1)],
        # Later copy of "c"'s header does not replace the first; "d" never sends one.
        [pkt("a", 7, line(8), 2), pkt("a", 4, line(2), 2), pkt("c", 0, "# Age = 40", 2),
         pkt("d", 3, line(9), 2)],
    ]
    train = spark.createDataFrame([(float(i), [float(i + j) for j in range(24)]) for i in range(20)], "age double, v array<double>")
    model = Pipeline(stages=[DecisionTreeRegressor(labelCol="age", maxDepth=3)]).fit(
        train.withColumn("features", array_to_vector("v"))
    )
    run = _scratch()
    store = CommitStore(spark, f"{run}/store")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, tables.FEED_SCHEMA).coalesce(1).write.parquet(f"{run}/landing/chunk-{i}")
        feed_stream.start_feed_stream(spark, f"{run}/landing", store, f"{run}/checkpoint", model).awaitTermination()

    scores = feed_stream.read_scores(store)
    got = sorted((r.recording_id, r.row_idx, r.age, r.commit) for r in scores.join(
        store.read("scores", feed_stream.SCORE_SCHEMA).select("recording_id", "row_idx", "commit"), ["recording_id", "row_idx"]
    ).collect())
    assert got == [
        ("a", 0, 30.0, "000000001"),
        ("a", 1, 30.0, "000000001"),
        ("a", 3, 30.0, "000000001"),
        ("a", 4, 30.0, "000000002"),
        ("b", 0, 50.0, "000000000"),
        ("b", 1, 50.0, "000000001"),
    ]
    final = sorted((r.recording_id, r.row_idx) for r in feed_stream.current_samples(store).collect())
    assert final == [(g[0], g[1]) for g in got]
    assert [(r.recording_id, r.seq, r.line) for r in feed_stream.quarantine(store).collect()] == [("a", 5, "1,2,x")]
    # Repeats of known lines are not passed on: "a" 5 and 4, "b" 3, and the second header of "c".
    passed = store.read("packets", feed_stream.PACKET_SCHEMA)
    assert passed.count() == passed.select("recording_id", "seq").distinct().count() == 12

    # Copies received before all others arrive last: a sample of "a", a broken one, and both headers.
    spark.createDataFrame(
        [pkt("a", 4, line(15), -1), pkt("a", 6, "1,2,x", -1), pkt("a", 0, "# Age = 31", -1), pkt("c", 0, "# Age = 45", -1)],
        tables.FEED_SCHEMA,
    ).coalesce(1).write.parquet(f"{run}/landing/chunk-3")
    feed_stream.start_feed_stream(spark, f"{run}/landing", store, f"{run}/checkpoint", model).awaitTermination()
    batch = model.transform(feed_stream.current_samples(store).withColumn("features", array_to_vector("channels")))
    columns = ["recording_id", "row_idx", "age", "prediction"]
    assert sorted((r.recording_id, r.seq) for r in feed_stream.quarantine(store).collect()) == [("a", 5), ("a", 6)]
    want = sorted(map(tuple, batch.select(*columns).collect()))
    assert sorted(map(tuple, feed_stream.read_scores(store).select(*columns).collect())) == want
    assert [w[:3] for w in want] == [("a", 0, 31.0), ("a", 1, 31.0), ("a", 4, 31.0), ("b", 0, 50.0), ("b", 1, 50.0), ("c", 0, 45.0)]
