"""Batch reports over the live sample feed.

The feed's keys are ``(recording_id, seq)``; one overnight session can hold a
large share of all rows, so nothing here partitions work by recording alone:
aggregations combine map-side (one partial row per task and recording), and
the gap finder orders lines inside fixed blocks of ``seq`` before stitching
block edges on a table of one row per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalframe.functions import text as tx
from signalframe.functions.time import utc_floor
from signalframe.sources import tables

#: Lines per block of the gap finder.
SEQ_BLOCK = 1 << 16
LATE_SECONDS = 60


def delay_seconds(received: str = "received_at", sampled: str = "sampled_at") -> Column:
    """``received - sampled`` in seconds, to the microsecond."""
    return (F.unix_micros(F.col(received)) - F.unix_micros(F.col(sampled))) / F.lit(1_000_000.0)


def copy_order() -> Column:
    """Orders the copies of a line: the one received first comes first, then as ``first_copies`` says."""
    return F.struct("received_at", F.col("line").isNull(), F.coalesce(F.col("line"), F.lit("")), "sampled_at")


def first_copies(feed: DataFrame) -> DataFrame:
    """One row per ``(recording_id, seq)``: its copy with the earliest ``received_at``.

    Adds ``first_received_at`` and ``n_copies``. Copies that arrived at the
    same instant are ordered by a non-null line first, then line text, then
    sample time, so the choice is deterministic. The grouping combines
    map-side, so repeats collapse before the shuffle.
    """
    first = F.min_by(F.struct("sampled_at", "line"), copy_order())
    return feed.groupBy("recording_id", "seq").agg(
        first.alias("_first"),
        F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).alias("n_copies"),
    ).select(
        "recording_id",
        "seq",
        F.col("_first.sampled_at").alias("sampled_at"),
        "first_received_at",
        "n_copies",
        F.col("_first.line").alias("line"),
    )


def feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per recording line: first arrival, number of copies and the first copy's content."""
    return first_copies(tables.read_feed(spark, data_dir))


FEED_DEDUP_SQL = """
SELECT recording_id, seq, arg_min_null(sampled_at, struct_pack(r := received_at, n := line IS NULL, l := coalesce(line, ''), s := sampled_at)) AS sampled_at,
       min(received_at) AS first_received_at, count(*) AS n_copies,
       arg_min_null(line, struct_pack(r := received_at, n := line IS NULL, l := coalesce(line, ''), s := sampled_at)) AS line
FROM sample_feed GROUP BY recording_id, seq
"""


def gaps(seqs: DataFrame, block: int = SEQ_BLOCK) -> DataFrame:
    """Maximal runs of missing ``seq`` in ``[0, max]`` per recording.

    ``seqs`` holds distinct ``(recording_id, seq)``. Gaps inside a block come
    from a window over ``(recording_id, block)``; gaps across block edges and
    before the first line come from a window over one row per block.
    """
    b = seqs.withColumn("block", F.floor(F.col("seq") / F.lit(block)).cast("bigint"))
    w_in = Window.partitionBy("recording_id", "block").orderBy("seq")
    inner = (
        b.withColumn("prev", F.lag("seq").over(w_in))
        .where(F.col("seq") - F.col("prev") > 1)
        .select("recording_id", (F.col("prev") + 1).alias("gap_start"), (F.col("seq") - 1).alias("gap_end"))
    )
    edges = b.groupBy("recording_id", "block").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"))
    w_edge = Window.partitionBy("recording_id").orderBy("block")
    across = (
        edges.withColumn("prev_hi", F.lag("hi", 1, -1).over(w_edge))
        .where(F.col("lo") - F.col("prev_hi") > 1)
        .select("recording_id", (F.col("prev_hi") + 1).alias("gap_start"), (F.col("lo") - 1).alias("gap_end"))
    )
    return inner.unionByName(across).withColumn("n_missing", F.col("gap_end") - F.col("gap_start") + 1)


def feed_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of lines that never arrived, per live recording."""
    seqs = tables.read_feed(spark, data_dir).select("recording_id", "seq").distinct()
    return gaps(seqs)


FEED_GAP_REPORT_SQL = """
WITH s AS (SELECT DISTINCT recording_id, seq FROM sample_feed),
l AS (SELECT recording_id, seq, coalesce(lag(seq) OVER (PARTITION BY recording_id ORDER BY seq), -1) AS prev FROM s)
SELECT recording_id, prev + 1 AS gap_start, seq - 1 AS gap_end, seq - prev - 1 AS n_missing
FROM l WHERE seq - prev > 1
"""


def feed_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows received more than a minute after they were sampled (exact repeats once)."""
    f = tables.read_feed(spark, data_dir)
    late = f.where(delay_seconds() > LATE_SECONDS)
    return (
        late.groupBy("recording_id", "seq", "received_at")
        .agg(F.min("sampled_at").alias("sampled_at"))
        .select("recording_id", "seq", "sampled_at", "received_at", delay_seconds().alias("delay_seconds"))
    )


FEED_LATE_ROWS_SQL = """
SELECT recording_id, seq, min(sampled_at) AS sampled_at, received_at,
       (epoch_us(received_at) - epoch_us(min(sampled_at))) / 1000000.0 AS delay_seconds
FROM sample_feed WHERE epoch_us(received_at) - epoch_us(sampled_at) > 60000000
GROUP BY recording_id, seq, received_at
"""


def feed_latency_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of arrival: rows, late rows, mean and largest delay."""
    f = tables.read_feed(spark, data_dir).withColumn("delay", delay_seconds())
    return f.groupBy(utc_floor("received_at", "hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("delay") > LATE_SECONDS, 1)).alias("n_late"),
        F.avg("delay").alias("mean_delay_seconds"),
        F.max("delay").alias("max_delay_seconds"),
    )


FEED_LATENCY_BY_HOUR_SQL = """
WITH d AS (SELECT date_trunc('hour', received_at) AS hour,
                  (epoch_us(received_at) - epoch_us(sampled_at)) / 1000000.0 AS delay FROM sample_feed)
SELECT hour, count(*) AS n_rows, count(*) FILTER (WHERE delay > 60) AS n_late,
       avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds
FROM d GROUP BY hour
"""


def feed_session_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per live recording: age, valid and bad samples, highest line and time covered."""
    d = first_copies(tables.read_feed(spark, data_dir))
    is_sample = F.col("seq") >= 3
    ok = is_sample & tx.line_is_valid("line")
    return d.groupBy("recording_id").agg(
        F.max(F.when(F.col("seq") == 0, tx.age_from_line("line"))).alias("age"),
        F.count(F.when(ok, 1)).alias("n_samples"),
        F.count(F.when(is_sample & ~ok, 1)).alias("n_bad"),
        F.max("seq").alias("max_seq"),
        F.min(F.when(ok, F.col("sampled_at"))).alias("first_sampled_at"),
        F.max(F.when(ok, F.col("sampled_at"))).alias("last_sampled_at"),
    )


# DuckDB: first copy of each line, header age and line validity.
FEED_FIRST_COPIES_SQL = r"""
d AS (SELECT recording_id, seq, arg_min_null(sampled_at, struct_pack(r := received_at, n := line IS NULL, l := coalesce(line, ''), s := sampled_at)) AS sampled_at,
             arg_min_null(line, struct_pack(r := received_at, n := line IS NULL, l := coalesce(line, ''), s := sampled_at)) AS line
      FROM sample_feed GROUP BY recording_id, seq),
v AS (SELECT *,
        coalesce(regexp_full_match(regexp_replace(line, ',+\z', ''),
          ' *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+) *(?:, *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+) *){23,}'), false) AS ok,
        CASE WHEN seq = 0 AND regexp_full_match(trim(substr(regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r\z', ''), 9)),
                                                '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)')
             THEN CAST(trim(substr(regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r\z', ''), 9)) AS DOUBLE) END AS hdr_age
      FROM d)
"""

FEED_SESSION_PROGRESS_SQL = (
    "WITH "
    + FEED_FIRST_COPIES_SQL
    + """SELECT recording_id, max(hdr_age) AS age,
       count(*) FILTER (WHERE seq >= 3 AND ok) AS n_samples,
       count(*) FILTER (WHERE seq >= 3 AND NOT ok) AS n_bad,
       max(seq) AS max_seq,
       min(sampled_at) FILTER (WHERE seq >= 3 AND ok) AS first_sampled_at,
       max(sampled_at) FILTER (WHERE seq >= 3 AND ok) AS last_sampled_at
FROM v GROUP BY recording_id"""
)

# DuckDB: labelled feed samples as a CTE named ``fs``.
FEED_SAMPLES_CTE = (
    FEED_FIRST_COPIES_SQL
    + """, ages AS (SELECT recording_id, max(hdr_age) AS age FROM v GROUP BY recording_id),
fs AS (SELECT v.recording_id, v.seq - 3 AS row_idx, v.sampled_at, a.age,
              CAST(string_split_regex(trim(regexp_replace(v.line, ',+\\z', '')), ' *, *') AS DOUBLE[])[1:24] AS channels
       FROM v JOIN ages a ON a.recording_id = v.recording_id
       WHERE v.seq >= 3 AND v.ok AND a.age IS NOT NULL)
"""
)

FEED_SAMPLES_SQL = "WITH " + FEED_SAMPLES_CTE + "SELECT * FROM fs"

FEED_WINDOW_CHANNEL_MEANS_SQL = (
    "WITH "
    + FEED_SAMPLES_CTE
    + """, u AS (SELECT recording_id, date_trunc('minute', sampled_at) AS window_start,
                  CAST(unnest(range(1, 25)) AS INTEGER) AS ch, unnest(channels) AS x FROM fs),
g AS (SELECT recording_id, window_start, ch, avg(x) AS m, count(*) AS n FROM u GROUP BY recording_id, window_start, ch)
SELECT recording_id, window_start, max(n) AS n, list(m ORDER BY ch) AS means FROM g GROUP BY recording_id, window_start"""
)


def header_ages(first: DataFrame) -> DataFrame:
    """``recording_id, age`` from first copies of header lines (seq 0) whose age parses."""
    return (
        first.where(F.col("seq") == 0)
        .select("recording_id", tx.age_from_line("line").alias("age"))
        .where(F.col("age").isNotNull())
    )


def label_lines(first: DataFrame, ages: DataFrame) -> DataFrame:
    """Valid sample lines (seq >= 3) of ``first`` joined with their recording's header age."""
    s = first.where((F.col("seq") >= 3) & tx.line_is_valid("line")).select(
        "recording_id",
        (F.col("seq") - 3).alias("row_idx"),
        "sampled_at",
        tx.line_channels("line").alias("channels"),
    )
    return s.join(ages, "recording_id").select("recording_id", "row_idx", "sampled_at", "age", "channels")


def feed_samples(feed: DataFrame) -> DataFrame:
    """Labelled samples of the feed: first copies, valid lines, recordings with a parsable header.

    Columns ``recording_id, row_idx, sampled_at, age, channels``. The header
    ages are one row per recording; adaptive execution broadcasts them once
    measured, or splits the overnight session's partition in a shuffle join.
    """
    d = first_copies(feed)
    return label_lines(d, header_ages(d))
