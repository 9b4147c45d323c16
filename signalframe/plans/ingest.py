"""Ingest jobs: delivered files to current versions, lines, samples and rejects.

Each public function takes ``(spark, data_dir)`` and reads ``train_files`` and
``eval_files`` under ``data_dir``. The ``*_SQL`` constants state the same
results in DuckDB SQL over views of those tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe import workspace
from signalframe.functions import text as tx
from signalframe.functions.time import utc_floor
from signalframe.operators import ingest as ing
from signalframe.sources import tables

# Shared DuckDB definitions: current version per path, normalized lines, age,
# and valid samples (file cap 100,000), written with the same rules as the
# Spark expressions in ``signalframe.functions.text``.
CURRENT_FILES_SQL = r"""
files AS (
  SELECT 'train' AS split, path, modified_at, content FROM train_files
  UNION ALL
  SELECT 'eval' AS split, path, modified_at, content FROM eval_files),
cur AS (
  SELECT * FROM files
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC) = 1),
norm AS (
  SELECT split, path, modified_at, content,
         regexp_replace(regexp_replace(regexp_replace(content, '^' || chr(65279), ''),
                        '^\r?(?:\n\r?)*\z|(?:\n\r?)+\z', ''), '\r\z', '') AS t
  FROM cur),
lined AS (
  SELECT split, path, modified_at, content,
         CASE WHEN t = '' THEN []::VARCHAR[] ELSE string_split_regex(t, '\r?\n') END AS lines
  FROM norm),
headed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(substr(lines[1], 9)),
                                        '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)')
                 THEN CAST(trim(substr(lines[1], 9)) AS DOUBLE) END AS age
  FROM lined),
body AS (
  SELECT split, path, age, lines[4:100003] AS body FROM headed),
all_lines AS (
  SELECT split, path, age, unnest(body) AS line,
         CAST(unnest(range(len(body))) AS INTEGER) AS row_idx
  FROM body),
checked AS (
  SELECT *, regexp_replace(line, ',+\z', '') AS stripped,
         regexp_full_match(regexp_replace(line, ',+\z', ''),
           ' *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+) *(?:, *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+) *){23,}')
           AS ok
  FROM all_lines),
samples AS (
  SELECT path, split, row_idx, age,
         CAST(string_split_regex(trim(stripped), ' *, *') AS DOUBLE[]) AS vals
  FROM checked WHERE ok AND age IS NOT NULL)
"""


def _samples_table(spark: SparkSession, data_dir: str, splits=tables.SPLITS, max_lines=tx.FILE_CAP) -> DataFrame:
    return ing.ingest(tables.current_files(spark, data_dir, splits), max_lines)


def recording_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, labelled 24-channel samples of the current files of both folders.

    Parses each current file once, writes the samples table partitioned by
    split and the quarantine table of rejected files and lines under the
    session's checkpoint folder, and returns the written samples.
    """
    parsed = ing.parse_recordings(tables.current_files(spark, data_dir)).persist()
    try:
        out = workspace.run_folder(spark, "recording_ingest")
        samples = workspace.write_table(ing.explode_samples(parsed), f"{out}/samples", ("split",))
        workspace.write_table(ing.quarantine(parsed), f"{out}/quarantine", ("split",))
    finally:
        parsed.unpersist()
    return samples.select(*ing.SAMPLE_COLUMNS)


RECORDING_INGEST_SQL = (
    "WITH "
    + CURRENT_FILES_SQL
    + "SELECT path, split, row_idx, age, vals[1:24] AS channels FROM samples"
)


def file_version_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per path: latest delivery time, deliveries, versions and size of the latest text."""
    d = tables.read_deliveries(spark, data_dir)
    return d.groupBy("path").agg(
        F.max_by("split", "modified_at").alias("split"),
        F.max("modified_at").alias("latest_modified_at"),
        F.count(F.lit(1)).alias("n_deliveries"),
        F.count_distinct("modified_at").alias("n_versions"),
        F.max_by(tx.utf8_length("content"), "modified_at").alias("latest_bytes"),
    )


FILE_VERSION_RESOLVE_SQL = r"""
WITH files AS (
  SELECT 'train' AS split, * FROM train_files UNION ALL SELECT 'eval' AS split, * FROM eval_files)
SELECT path, arg_max(split, modified_at) AS split, max(modified_at) AS latest_modified_at,
       count(*) AS n_deliveries, count(DISTINCT modified_at) AS n_versions,
       CAST(arg_max(octet_length(encode(content)), modified_at) AS BIGINT) AS latest_bytes
FROM files GROUP BY path
"""


def recording_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current files with their size in bytes and their number of lines.

    Both are taken before the latest version is chosen, so no text is shuffled.
    """
    facts = tables.read_deliveries(spark, data_dir).select(
        "path",
        "split",
        "modified_at",
        tx.utf8_length("content").alias("n_bytes"),
        F.size(tx.text_lines("content")).cast("bigint").alias("n_lines"),
    )
    return tables.latest_versions(facts).drop("modified_at")


RECORDING_SCAN_SQL = (
    "WITH "
    + CURRENT_FILES_SQL
    + "SELECT path, split, CAST(octet_length(encode(content)) AS BIGINT) AS n_bytes, "
    + "CAST(len(lines) AS BIGINT) AS n_lines FROM lined"
)


def header_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of every current file, read from line 1; null when it does not parse.

    The age is read before the latest version is chosen, so no text is shuffled.
    """
    ages = tables.read_deliveries(spark, data_dir).select(
        "path", "split", "modified_at", tx.header_age(tx.text_lines("content")).alias("age")
    )
    return tables.latest_versions(ages).drop("modified_at")


HEADER_LABEL_SQL = "WITH " + CURRENT_FILES_SQL + "SELECT path, split, age FROM headed"


def sample_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sample line position (lines 4 to 100,003) of each current file."""
    return ing.explode_lines(tables.current_files(spark, data_dir), tx.FILE_CAP)


SAMPLE_EXPLODE_SQL = "WITH " + CURRENT_FILES_SQL + "SELECT path, split, row_idx, line FROM all_lines"


def recording_row_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 2,000 sample line positions of each current file, as the small trials read."""
    return ing.explode_lines(tables.current_files(spark, data_dir), tx.TRIAL_FILE_CAP)


RECORDING_ROW_CAP_SQL = (
    "WITH " + CURRENT_FILES_SQL + "SELECT path, split, row_idx, line FROM all_lines WHERE row_idx < 2000"
)


def channel_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of each valid sample line as doubles, with the field count."""
    parsed = ing.parse_recordings(tables.current_files(spark, data_dir))
    vals = tx.line_values("line")
    return ing.checked_lines(parsed).where(F.col("ok")).select(
        "path", "row_idx", F.size(vals).alias("n_fields"), vals.alias("values")
    )


CHANNEL_PARSE_SQL = (
    "WITH " + CURRENT_FILES_SQL + "SELECT path, row_idx, CAST(len(vals) AS INTEGER) AS n_fields, vals AS \"values\" FROM samples"
)


def channel_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sample and channel 1 to 24 with its value."""
    s = _samples_table(spark, data_dir)
    return s.select("path", "split", "row_idx", F.posexplode("channels").alias("pos", "value")).select(
        "path", "split", "row_idx", (F.col("pos") + 1).cast("int").alias("channel"), "value"
    )


CHANNEL_SELECT_SQL = (
    "WITH "
    + CURRENT_FILES_SQL
    + """, ch AS (SELECT path, split, row_idx, vals[1:24] AS c FROM samples)
SELECT path, split, row_idx, CAST(unnest(range(1, 25)) AS INTEGER) AS channel, unnest(c) AS value FROM ch"""
)


def label_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample with ``label = age - 11`` and whether that label is a usable class."""
    s = ing.with_label(_samples_table(spark, data_dir))
    return s.select("path", "split", "row_idx", "age", "label", "valid_class")


LABEL_OFFSET_SQL = (
    "WITH "
    + CURRENT_FILES_SQL
    + """SELECT path, split, row_idx, age, age - 11 AS label,
       (age - 11 >= 0 AND age - 11 = floor(age - 11)) AS valid_class FROM samples"""
)


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected file and sample line of the current versions, with the reason."""
    return ing.quarantine(ing.parse_recordings(tables.current_files(spark, data_dir)))


# DuckDB: quarantine rows as a CTE named ``q`` (after CURRENT_FILES_SQL).
QUARANTINE_CTE = """, file_rows AS (
  SELECT path, split, CAST(NULL AS INTEGER) AS row_idx,
         CASE WHEN len(lines) = 0 THEN 'empty_file'
              WHEN age IS NULL THEN 'bad_age'
              WHEN len(lines) <= 3 THEN 'no_samples' END AS reason,
         CAST(NULL AS VARCHAR) AS line
  FROM headed),
line_rows AS (
  SELECT path, split, row_idx,
         CASE WHEN trim(line) = '' THEN 'blank_line'
              WHEN len(string_split(stripped, ',')) < 24 THEN 'short_row'
              ELSE 'bad_value' END AS reason, line
  FROM checked WHERE NOT ok AND age IS NOT NULL),
q AS (SELECT * FROM file_rows WHERE reason IS NOT NULL UNION ALL SELECT * FROM line_rows)
"""

QUARANTINE_REPORT_SQL = "WITH " + CURRENT_FILES_SQL + QUARANTINE_CTE + "SELECT * FROM q"


def train_eval_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: files, samples, rejected lines and rejected files."""
    per_file = ing.file_counts(ing.parse_recordings(tables.current_files(spark, data_dir)))
    rejected_file = (F.col("n_lines") == 0) | F.col("age").isNull()
    return per_file.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_valid").cast("bigint").alias("n_samples"),
        F.sum("n_rejected").cast("bigint").alias("n_rejected_lines"),
        F.count(F.when(rejected_file, 1)).alias("n_rejected_files"),
    )


TRAIN_EVAL_LOAD_SQL = (
    "WITH "
    + CURRENT_FILES_SQL
    + """, per_file AS (
  SELECT h.split, h.path, h.age, len(h.lines) AS n_lines,
         (SELECT count(*) FROM checked c WHERE c.path = h.path AND c.ok AND h.age IS NOT NULL) AS n_ok,
         (SELECT count(*) FROM checked c WHERE c.path = h.path AND NOT c.ok AND h.age IS NOT NULL) AS n_bad
  FROM headed h)
SELECT split, count(*) AS n_files, CAST(sum(n_ok) AS BIGINT) AS n_samples,
       CAST(sum(n_bad) AS BIGINT) AS n_rejected_lines,
       count(*) FILTER (WHERE n_lines = 0 OR age IS NULL) AS n_rejected_files
FROM per_file GROUP BY split"""
)


def train_eval_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """All samples of both splits stacked, duplicates kept (the indexer and scaler fit scope)."""
    return _samples_table(spark, data_dir).select(*ing.SAMPLE_COLUMNS)


TRAIN_EVAL_UNION_SQL = RECORDING_INGEST_SQL


def recording_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current file: age, sample lines, valid and rejected samples and artifact share.

    A valid sample has an artifact when some channel exceeds 500 in absolute
    value. Counts are keyed by path, as the data already is after the
    latest-version shuffle, so no further exchange of sample rows happens.
    """
    per_file = ing.file_counts(ing.parse_recordings(tables.current_files(spark, data_dir)))
    return per_file.select(
        "path",
        "split",
        "age",
        F.col("n_sample_lines").alias("n_lines"),
        "n_valid",
        "n_rejected",
        F.when(F.col("n_valid") > 0, F.col("n_artifact") / F.col("n_valid")).alias("artifact_share"),
    )


RECORDING_STATS_SQL = (
    "WITH "
    + CURRENT_FILES_SQL
    + """, art AS (
  SELECT path, count(*) AS n_valid,
         count(*) FILTER (WHERE greatest(abs(list_max(vals[1:24])), abs(list_min(vals[1:24]))) > 500) AS n_art
  FROM samples GROUP BY path),
bad AS (SELECT path, count(*) AS n_bad FROM checked WHERE NOT ok AND age IS NOT NULL GROUP BY path)
SELECT h.path, h.split, h.age, CAST(len(h.lines[4:100003]) AS BIGINT) AS n_lines,
       CAST(coalesce(a.n_valid, 0) AS BIGINT) AS n_valid, CAST(coalesce(b.n_bad, 0) AS BIGINT) AS n_rejected,
       CASE WHEN coalesce(a.n_valid, 0) > 0 THEN a.n_art / a.n_valid END AS artifact_share
FROM headed h LEFT JOIN art a ON a.path = h.path LEFT JOIN bad b ON b.path = h.path"""
)


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split and age: files, subjects and samples, over files whose age parses."""
    per_file = ing.file_counts(ing.parse_recordings(tables.current_files(spark, data_dir)))
    return (
        per_file.where(F.col("age").isNotNull())
        .groupBy("split", "age")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.count_distinct(tx.subject_of("path")).alias("n_subjects"),
            F.sum("n_valid").cast("bigint").alias("n_samples"),
        )
    )


AGE_DISTRIBUTION_SQL = (
    "WITH "
    + CURRENT_FILES_SQL
    + """, n AS (SELECT path, count(*) AS k FROM samples GROUP BY path)
SELECT h.split, h.age, count(*) AS n_files,
       count(DISTINCT regexp_extract(regexp_extract(h.path, '([^/]*)$', 1), '^S([0-9]+)_', 1)) AS n_subjects,
       CAST(coalesce(sum(n.k), 0) AS BIGINT) AS n_samples
FROM headed h LEFT JOIN n ON n.path = h.path WHERE h.age IS NOT NULL GROUP BY h.split, h.age"""
)


def subject_overlap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects with files in both the training and the eval folder (a leak)."""
    d = tables.read_deliveries(spark, data_dir).select("split", "path", tx.subject_of("path").alias("subject"))
    per = d.groupBy("subject").agg(
        F.count_distinct(F.when(F.col("split") == "train", F.col("path"))).alias("n_train_files"),
        F.count_distinct(F.when(F.col("split") == "eval", F.col("path"))).alias("n_eval_files"),
    )
    return per.where((F.col("n_train_files") > 0) & (F.col("n_eval_files") > 0))


SUBJECT_OVERLAP_CHECK_SQL = r"""
WITH d AS (
  SELECT 'train' AS split, path FROM train_files UNION ALL SELECT 'eval', path FROM eval_files),
s AS (SELECT split, path, regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^S([0-9]+)_', 1) AS subject FROM d)
SELECT subject, count(DISTINCT path) FILTER (WHERE split = 'train') AS n_train_files,
       count(DISTINCT path) FILTER (WHERE split = 'eval') AS n_eval_files
FROM s GROUP BY subject
HAVING count(DISTINCT path) FILTER (WHERE split = 'train') > 0
   AND count(DISTINCT path) FILTER (WHERE split = 'eval') > 0
"""


def duplicate_content_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current files whose whole text equals another path's (copied recordings).

    Texts are keyed by their SHA-256 digest and byte length, so the shuffle
    carries about 50 bytes per file instead of the text, and the grouping
    combines map-side: a content shared by a third of all files still leaves
    each task one partial row. Equal digest and length stand for equal bytes.
    """
    digests = tables.read_deliveries(spark, data_dir).select(
        "path", "split", "modified_at", F.sha2("content", 256).alias("digest"), tx.utf8_length("content").alias("n_bytes")
    )
    keyed = tables.latest_versions(digests).drop("modified_at").where(F.col("n_bytes") > 0)
    groups = (
        keyed.groupBy("digest", "n_bytes")
        .agg(F.count(F.lit(1)).alias("n_paths"), F.min("path").alias("first_path"))
        .where(F.col("n_paths") > 1)
    )
    return keyed.join(groups, ["digest", "n_bytes"]).select("path", "split", "n_paths", "first_path")


DUPLICATE_CONTENT_CHECK_SQL = (
    "WITH "
    + CURRENT_FILES_SQL
    + """, g AS (SELECT content, count(*) AS n_paths, min(path) AS first_path FROM cur
          WHERE content <> '' GROUP BY content HAVING count(*) > 1)
SELECT c.path, c.split, g.n_paths, g.first_path FROM cur c JOIN g ON c.content = g.content"""
)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected files and lines per split, reason and month of delivery, to watch export quality.

    One aggregate over the quarantine rows of the current versions; the
    month is that of the file version's ``modified_at``.
    """
    parsed = ing.parse_recordings(tables.current_files(spark, data_dir))
    q = ing.quarantine(parsed).join(parsed.select("path", "modified_at"), "path")
    return q.groupBy("split", "reason", utc_floor("modified_at", "month").alias("month")).agg(
        F.count_distinct("path").alias("n_files"),
        F.count(F.lit(1)).alias("n_rows"),
    )


QUARANTINE_SUMMARY_SQL = (
    "WITH "
    + CURRENT_FILES_SQL
    + QUARANTINE_CTE
    + """SELECT q.split, q.reason, date_trunc('month', c.modified_at) AS month,
       count(DISTINCT q.path) AS n_files, count(*) AS n_rows
FROM q JOIN cur c ON c.path = q.path GROUP BY q.split, q.reason, date_trunc('month', c.modified_at)"""
)
