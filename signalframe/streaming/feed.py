"""Continuous ingest and scoring of the live sample feed.

The feed is read as a file stream with a declared schema. Streaming state keeps
the first copy of every line, so a batch passes on only lines not seen before,
and lines whose new copy was received earlier than the known one. What a batch
costs depends on its own packets, not on the length of the feed. Each batch is
one commit (idempotent, see ``store``) of these tables:

* ``packets``: the lines passed on; ``replaced`` names those that had a later copy before;
* ``headers``: header lines (seq 0);
* ``samples``: parsed sample lines. Those of a recording without a usable header
  wait in ``held`` and are released by the batch that brings the header;
* ``quarantine``: null and invalid sample lines with the reason;
* ``scores``: predictions of the batch's samples, given a model.

The windowed means with a watermark use streaming state keyed by recording and minute.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalframe import workspace
from signalframe.functions import text as tx
from signalframe.plans import feed as feed_reports
from signalframe.sources import tables
from signalframe.streaming.store import BATCH_BYTES, CommitStore, land_in_order

PACKET_SCHEMA = tables.FEED_SCHEMA
ARRIVAL_SCHEMA = T.StructType([*PACKET_SCHEMA.fields, T.StructField("replaces", T.BooleanType())])
#: ``arrived`` is the commit that brought the line; of two copies the one that arrived later stands.
_ARRIVED = T.StructField("arrived", T.StringType())
HELD_SCHEMA = T.StructType([*PACKET_SCHEMA.fields, _ARRIVED])
REPLACED_SCHEMA = T.StructType([T.StructField("recording_id", T.StringType()), T.StructField("seq", T.LongType()), _ARRIVED])
SAMPLE_SCHEMA = T.StructType(
    [
        T.StructField("recording_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("sampled_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("channels", T.ArrayType(T.DoubleType())),
        _ARRIVED,
    ]
)
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("recording_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        _ARRIVED,
    ]
)
SCORE_SCHEMA = T.StructType(
    [
        T.StructField("recording_id", T.StringType()),
        T.StructField("row_idx", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
        _ARRIVED,
    ]
)
#: State grows with the feed, so it lives in RocksDB on disk, saved as changes, not in executor memory.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def land_feed(spark: SparkSession, data_dir: str, landing_dir: str) -> None:
    """Replay ``sample_feed`` as files arriving by ``received_at``, one folder per day."""
    land_in_order(tables.read_feed(spark, data_dir), landing_dir, "received_at", "day")


def new_first_copies(feed: DataFrame) -> DataFrame:
    """Streaming: the lines whose first copy came in this batch, in ``ARRIVAL_SCHEMA``.

    Copies are ordered as in ``first_copies`` of the feed reports. The batch's own time
    tells copies of this batch from those in the state; a batch that runs again keeps it.
    """
    order = feed_reports.copy_order()
    batches = feed.withColumn("_batch", F.current_timestamp())
    first = F.min_by(F.struct("sampled_at", "received_at", "line", "_batch"), F.struct(order, "_batch"))
    lines = batches.groupBy("recording_id", "seq").agg(
        first.alias("_first"), F.min("_batch").alias("_oldest"), F.max("_batch").alias("_now")
    )
    return lines.where(F.col("_first._batch") == F.col("_now")).select(
        "recording_id", "seq", "_first.sampled_at", "_first.received_at", "_first.line", (F.col("_oldest") < F.col("_now")).alias("replaces")
    )


def first_packets(store: CommitStore) -> DataFrame:
    """The first copy of every committed line."""
    return feed_reports.first_copies(store.read("packets", PACKET_SCHEMA))


def first_headers(store: CommitStore) -> DataFrame:
    """The first copy of every recording's header line."""
    return feed_reports.first_copies(store.read("headers", PACKET_SCHEMA))


def _standing(store: CommitStore, rows: DataFrame) -> DataFrame:
    """``rows`` (with ``recording_id, seq, arrived``) without copies that a later commit replaced.

    Replaced lines are few and in a table of their own, so ``rows`` need no shuffle as a rule.
    """
    last = store.read("replaced", REPLACED_SCHEMA).groupBy("recording_id", "seq").agg(F.max("arrived").alias("_last"))
    kept = rows.join(last, ["recording_id", "seq"], "left").where(F.col("_last").isNull() | (F.col("arrived") >= F.col("_last")))
    return kept.drop("_last")


def current_samples(store: CommitStore) -> DataFrame:
    """The labelled samples so far: ``recording_id, row_idx, sampled_at, age, channels``."""
    rows = _standing(store, store.read("samples", SAMPLE_SCHEMA))
    return rows.join(feed_reports.header_ages(first_headers(store)), "recording_id").select(
        "recording_id", (F.col("seq") - tx.HEADER_LINES).alias("row_idx"), "sampled_at", "age", "channels"
    )


def quarantine(store: CommitStore) -> DataFrame:
    """Sample lines whose first copy is null or invalid: ``recording_id, seq, line, reason``."""
    return _standing(store, store.read("quarantine", REJECT_SCHEMA)).select("recording_id", "seq", "line", "reason")


def append_batch(store: CommitStore, batch: DataFrame, commit: str) -> None:
    """Write a batch of ``new_first_copies`` as ``commit`` of every table but ``scores``.

    A recording is open from the first header with a valid age on. Lines of open
    recordings become samples at once; the others are held. Only commits up to this one
    are read, so a batch that runs again writes the same rows.
    """
    store.write(batch, "packets", commit)
    now = store.read("packets", ARRIVAL_SCHEMA).where(F.col("commit") == commit).withColumnRenamed("commit", "arrived")
    store.write(now.where(F.col("seq") == 0).select(*PACKET_SCHEMA.names), "headers", commit)
    store.write(now.where("replaces").select(*REPLACED_SCHEMA.names), "replaced", commit)

    headers = store.read("headers", PACKET_SCHEMA).where(F.col("commit") <= commit)
    usable = (F.col("seq") == 0) & tx.age_from_line("line").isNotNull()
    opened = headers.where(usable).groupBy("recording_id").agg(F.min("commit").alias("_opened"))
    lines = now.where(F.col("seq") >= tx.HEADER_LINES).select(*HELD_SCHEMA.names)
    store.write(lines.join(opened, "recording_id", "left_anti"), "held", commit)
    waiting = store.read("held", HELD_SCHEMA).where(F.col("commit") < commit).drop("commit")
    released = waiting.join(opened.where(F.col("_opened") == commit), "recording_id", "left_semi")
    ready = lines.join(opened, "recording_id", "left_semi").unionByName(released)
    samples = ready.where(tx.line_is_valid("line")).withColumn("channels", tx.line_channels("line"))
    store.write(samples.select(*SAMPLE_SCHEMA.names), "samples", commit)

    reason = F.when(F.col("line").isNull(), "null_line").otherwise(tx.reject_reason("line"))
    rejects = lines.where(~tx.line_is_valid("line")).withColumn("reason", reason)
    store.write(rejects.select(*REJECT_SCHEMA.names), "quarantine", commit)


def score_new(store: CommitStore, model: PipelineModel, commit: str) -> None:
    """Score the samples of ``commit``; write them as its ``scores``.

    Scores that an earlier run of the batch completed stand, with the time
    ``scored_at`` at which they were made.
    """
    if store.is_complete("scores", commit):
        return
    samples = store.read("samples", SAMPLE_SCHEMA).where(F.col("commit") == commit)
    scored = model.transform(samples.withColumn("features", array_to_vector("channels")))
    scored = scored.withColumn("row_idx", F.col("seq") - tx.HEADER_LINES).withColumn("scored_at", F.current_timestamp())
    store.write(scored.select(*SCORE_SCHEMA.names), "scores", commit)


def read_scores(store: CommitStore) -> DataFrame:
    """One row per live sample: ``recording_id, row_idx, age, prediction, received_at, scored_at``.

    The copy received first decides on a sample, and the header received
    first on its age, in whichever commits they came.
    """
    scores = store.read("scores", SCORE_SCHEMA).withColumn("seq", F.col("row_idx") + tx.HEADER_LINES)
    ages = feed_reports.header_ages(first_headers(store))
    return _standing(store, scores).join(ages, "recording_id").select(
        "recording_id", "row_idx", "age", "prediction", "received_at", "scored_at"
    )


def scoring_latency(scores: DataFrame) -> DataFrame:
    """Per recording, the delay in seconds from a sample's first arrival to its prediction."""
    delay = feed_reports.delay_seconds("scored_at", "received_at")
    return scores.groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.min("scored_at").alias("first_scored_at"),
        F.max("scored_at").alias("last_scored_at"),
        F.min(delay).alias("min_delay_seconds"),
        F.avg(delay).alias("mean_delay_seconds"),
        F.max(delay).alias("max_delay_seconds"),
    )


def start_feed_stream(
    spark: SparkSession,
    landing_dir: str,
    store: CommitStore,
    checkpoint: str,
    model: PipelineModel | None = None,
    bytes_per_batch: int = BATCH_BYTES,
):
    """Stream landed feed files into ``store`` (and score, given a model) until caught up."""
    src = (
        spark.readStream.schema(tables.FEED_SCHEMA)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(f"{landing_dir}/*/*.parquet")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        commit = f"{batch_id:09d}"
        append_batch(store, batch, commit)
        if model is not None:
            score_new(store, model, commit)

    writer = (
        new_first_copies(src)
        .writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    with _settings(spark, STATE_SETTINGS):
        return writer.start()


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]):
    """Session settings for a query's start; the query keeps them, the session gets its own back."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def run_feed(spark: SparkSession, data_dir: str, name: str, model: PipelineModel | None = None) -> CommitStore:
    run = workspace.run_folder(spark, name)
    land_feed(spark, data_dir, f"{run}/landing")
    store = CommitStore(spark, f"{run}/store")
    start_feed_stream(spark, f"{run}/landing", store, f"{run}/checkpoint", model).awaitTermination()
    return store


def feed_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's labelled samples after the whole feed has streamed in; rejects are written aside."""
    return current_samples(run_feed(spark, data_dir, "feed_ingest_stream"))


def window_means(samples: DataFrame) -> DataFrame:
    """Per recording and one-minute window of ``sampled_at``: sample count and 24 channel means."""
    means = [F.avg(F.col("channels")[j]).alias(f"m{j}") for j in range(tx.N_CHANNELS)]
    g = samples.groupBy("recording_id", F.window("sampled_at", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("n"), *means
    )
    return g.select(
        "recording_id",
        F.col("w.start").alias("window_start"),
        "n",
        F.array(*[F.col(f"m{j}") for j in range(tx.N_CHANNELS)]).alias("means"),
    )


def feed_window_channel_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute channel means per live recording over the streamed samples, late rows kept."""
    store = run_feed(spark, data_dir, "feed_window_channel_means")
    return window_means(current_samples(store))


def feed_watermark_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute channel means emitted once final, under a ten-minute watermark on device time.

    A streaming aggregation in append mode: a window is written when the
    watermark (latest ``sampled_at`` seen minus ten minutes) passes its end,
    and rows older than the watermark are dropped. Repeats are dropped within
    the watermark. Valid sample lines are averaged whether or not the header
    has arrived. A row is late by its own delay, so the result does not depend
    on how many files hold the feed or in which order they are read.
    """
    run = workspace.run_folder(spark, "feed_watermark_windows")
    land_feed(spark, data_dir, f"{run}/landing")
    src = (
        spark.readStream.schema(tables.FEED_SCHEMA)
        .parquet(f"{run}/landing/*/*.parquet")
    )
    on_time = F.col("received_at") <= F.col("sampled_at") + F.expr("interval 10 minutes")
    samples = (
        src.where((F.col("seq") >= 3) & tx.line_is_valid("line") & on_time)
        .withWatermark("sampled_at", "10 minutes")
        .dropDuplicatesWithinWatermark(["recording_id", "seq"])
        .select("recording_id", "sampled_at", tx.line_channels("line").alias("channels"))
    )
    q = (
        window_means(samples)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{run}/windows")
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(f"{run}/windows")


def _tree_model(spark: SparkSession, data_dir: str, run: str) -> PipelineModel:
    """Fit the tree age model on the recording files, save it, and load it once."""
    from signalframe.plans.jobs import fit_tree_job

    fit_tree_job(spark, data_dir).model.write().save(f"{run}/model")
    return PipelineModel.load(f"{run}/model")


def _scored_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    run = workspace.run_folder(spark, "feed_stream_scoring_model")
    return read_scores(run_feed(spark, data_dir, "feed_stream_scoring", _tree_model(spark, data_dir, run)))


def feed_stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live sample scored once by the tree age model, as samples become available."""
    return _scored_feed(spark, data_dir).select("recording_id", "row_idx", "age", "prediction")


def feed_scoring_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per live recording, how long its samples waited for their predictions; a late header counts as waiting."""
    return scoring_latency(_scored_feed(spark, data_dir))


def feed_session_age_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One running age estimate per live recording: the mean of its scored samples."""
    scores = feed_stream_scoring(spark, data_dir)
    est = scores.groupBy("recording_id").agg(
        F.max("age").alias("age"), F.count(F.lit(1)).alias("n"), F.avg("prediction").alias("estimated_age")
    )
    return est.withColumn("error", F.col("estimated_age") - F.col("age"))


def unified_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """File-delivered and live-streamed samples in one labelled table, with their source."""
    from signalframe.operators import ingest as ing

    files = ing.ingest(tables.current_files(spark, data_dir)).select(
        F.col("split").alias("source"),
        tx.recording_name("path").alias("recording"),
        F.col("row_idx").cast("bigint").alias("row_idx"),
        "age",
        "channels",
    )
    live = feed_ingest_stream(spark, data_dir).select(
        F.lit("feed").alias("source"), F.col("recording_id").alias("recording"), "row_idx", "age", "channels"
    )
    return files.unionByName(live)


# DuckDB statements of the final results, for tests.
FEED_INGEST_STREAM_SQL = feed_reports.FEED_SAMPLES_SQL
FEED_WINDOW_CHANNEL_MEANS_SQL = feed_reports.FEED_WINDOW_CHANNEL_MEANS_SQL


def _unified_sql() -> str:
    from signalframe.plans.ingest import CURRENT_FILES_SQL

    return (
        "WITH "
        + CURRENT_FILES_SQL
        + ", "
        + feed_reports.FEED_SAMPLES_CTE
        + r"""SELECT split AS source,
       regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.csv$', '') AS recording,
       CAST(row_idx AS BIGINT) AS row_idx, age, vals[1:24] AS channels FROM samples
UNION ALL
SELECT 'feed', recording_id, row_idx, age, channels FROM fs"""
    )


UNIFIED_SAMPLES_SQL = _unified_sql()
