"""Live samples completed from the files that amplifiers keep of each session.

The live link loses and damages lines; the amplifier's own file, copied hours later,
has them all. Session files are merged by recording into the store that the feed streams
into: a newer version replaces a recording's earlier file samples, older and repeated
ones change nothing, and rejects go to the quarantine table. A sample found in both
places is taken from the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.functions import text as tx
from signalframe.operators import models as md
from signalframe.plans import feed as feed_reports
from signalframe.plans import ingest as ingest_plans
from signalframe.plans.jobs import fit_tree_job
from signalframe.sources import tables
from signalframe.streaming import feed as feed_stream
from signalframe.streaming import files as file_stream
from signalframe.streaming.store import CommitStore


def apply_session_files(store: CommitStore, files: DataFrame, commit: str) -> None:
    """Merge session files (as ``tables.read_session_files`` gives them) into ``store``.

    All their lines count, and so do samples below a header without a valid age.
    """
    file_stream.apply_deliveries(store, files, commit, max_lines=None, need_age=False)


def file_samples(store: CommitStore) -> DataFrame:
    """Samples of each recording's latest session file: ``recording_id, row_idx, channels``."""
    rows = file_stream.current_samples(store)
    return rows.select(F.col("path").alias("recording_id"), F.col("row_idx").cast("bigint").alias("row_idx"), "channels")


def live_samples(first: DataFrame) -> DataFrame:
    """Valid samples among the first copies of feed lines: ``recording_id, row_idx, channels``."""
    valid = first.where((F.col("seq") >= tx.HEADER_LINES) & tx.line_is_valid("line"))
    return valid.select("recording_id", (F.col("seq") - tx.HEADER_LINES).alias("row_idx"), tx.line_channels("line").alias("channels"))


def session_ages(store: CommitStore) -> DataFrame:
    """``recording_id, age``: the file header's age, else the feed's; recordings with neither are left out."""
    from_file = file_stream.latest_accepted(store).select(F.col("path").alias("recording_id"), F.col("age").alias("_file_age"))
    from_feed = feed_reports.header_ages(feed_stream.first_headers(store))
    ages = from_file.join(from_feed, "recording_id", "full").select("recording_id", F.coalesce("_file_age", "age").alias("age"))
    return ages.where(F.col("age").isNotNull())


def completed_samples(store: CommitStore) -> DataFrame:
    """All samples of live recordings: ``recording_id, row_idx, age, channels, source``."""
    filed = file_samples(store)
    only_live = live_samples(feed_stream.first_packets(store)).join(
        filed.select("recording_id", "row_idx"), ["recording_id", "row_idx"], "left_anti"
    )
    rows = filed.withColumn("source", F.lit("file")).unionByName(only_live.withColumn("source", F.lit("feed")))
    return rows.join(session_ages(store), "recording_id").select("recording_id", "row_idx", "age", "channels", "source")


def _filled_store(spark: SparkSession, data_dir: str, name: str) -> CommitStore:
    store = feed_stream.run_feed(spark, data_dir, name)
    apply_session_files(store, tables.read_session_files(spark, data_dir), "session-files")
    return store


def session_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live samples table after the feed has streamed in and the session files have filled its gaps."""
    return completed_samples(_filled_store(spark, data_dir, "session_backfill"))


def live_estimate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each live recording's age estimate beside the one from its complete file.

    Both are means of the tree age model's predictions, over the samples of the feed and
    over those of the file. Only recordings with both are compared.
    """
    store = _filled_store(spark, data_dir, "live_estimate_check")
    model = fit_tree_job(spark, data_dir).model

    def estimates(samples: DataFrame, name: str) -> DataFrame:
        scored = model.transform(md.with_features(samples))
        return scored.groupBy("recording_id").agg(
            F.count(F.lit(1)).alias(f"n_{name}"), F.avg("prediction").alias(f"{name}_estimate")
        )

    live = estimates(live_samples(feed_stream.first_packets(store)), "live")
    both = session_ages(store).join(live, "recording_id").join(estimates(file_samples(store), "file"), "recording_id")
    return both.withColumn("difference", F.col("live_estimate") - F.col("file_estimate"))


# The rules for files, applied to session files without a line cap.
_SESSION_FILES_SQL = (
    "files AS (SELECT 'session' AS split, recording_id AS path, modified_at, content FROM session_files), cur AS ("
    + ingest_plans.CURRENT_FILES_SQL.split("cur AS (", 1)[1].replace("lines[4:100003]", "lines[4:]")
)

SESSION_BACKFILL_SQL = (
    "WITH "
    + _SESSION_FILES_SQL
    + ", "
    + feed_reports.FEED_FIRST_COPIES_SQL
    + r""", filed AS (
  SELECT path AS recording_id, CAST(row_idx AS BIGINT) AS row_idx,
         CAST(string_split_regex(trim(stripped), ' *, *') AS DOUBLE[])[1:24] AS channels, 'file' AS source
  FROM checked WHERE ok),
live AS (
  SELECT recording_id, seq - 3 AS row_idx,
         CAST(string_split_regex(trim(regexp_replace(line, ',+\z', '')), ' *, *') AS DOUBLE[])[1:24] AS channels, 'feed' AS source
  FROM v WHERE seq >= 3 AND ok),
merged AS (SELECT * FROM filed UNION ALL SELECT * FROM live ANTI JOIN filed USING (recording_id, row_idx)),
feed_ages AS (SELECT recording_id, max(hdr_age) AS age FROM v GROUP BY recording_id)
SELECT m.recording_id, m.row_idx, coalesce(h.age, f.age) AS age, m.channels, m.source
FROM merged m LEFT JOIN headed h ON h.path = m.recording_id LEFT JOIN feed_ages f ON f.recording_id = m.recording_id
WHERE coalesce(h.age, f.age) IS NOT NULL"""
)
