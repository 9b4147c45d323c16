"""Turn delivered recording files into labelled samples.

The work is per file: each current file is one row, its text is split into
lines by JVM string functions, and each sample line becomes one row by
``posexplode``. Rows of a file stay in the task that reads the file, so
ingest has no shuffle; counts per file are combined in those tasks before they
meet.

Plan shape: the age is folded into the exploded array (a file without a
parsable age explodes nothing) and the explode is ``posexplode_outer``;
Catalyst would otherwise push filters below the generator and evaluate the
text split twice per file.

Rules (strict, not best-effort):

* age: line 1 after 8 characters, trimmed, a decimal number; else the file
  gives no samples and is quarantined as ``bad_age``;
* samples: lines 4 to 3 + ``max_lines``; ``row_idx`` = line number - 4;
* a sample line is valid when, after trailing commas are removed, it has at
  least 24 comma-separated fields, each a decimal number once trimmed;
* ``channels`` = the first 24 values. Invalid lines are quarantined with a
  reason and leave a gap in ``row_idx``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.functions import text as tx

SAMPLE_COLUMNS = ("path", "split", "row_idx", "age", "channels")
#: A sample "has an artifact" when some channel exceeds this in absolute value (µV).
ARTIFACT_UV = 500.0


def parse_recordings(files: DataFrame, max_lines: int | None = tx.FILE_CAP, need_age: bool = True) -> DataFrame:
    """One row per file: header facts and its sample lines.

    Columns: ``path, split, modified_at, n_bytes, n_lines, n_body_lines,
    n_sample_lines, age, body``. ``body`` holds the sample lines within the
    cap, and is empty when the age does not parse, unless ``need_age`` is false.
    """
    with_lines = files.select(
        "path",
        "split",
        "modified_at",
        tx.utf8_length("content").alias("n_bytes"),
        tx.text_lines("content").alias("lines"),
    )
    head = with_lines.select(
        "path",
        "split",
        "modified_at",
        "n_bytes",
        "lines",
        F.size("lines").cast("bigint").alias("n_lines"),
        tx.header_age("lines").alias("age"),
    )
    sample = tx.sample_lines(F.col("lines"), max_lines)
    none = F.array().cast("array<string>")
    return head.select(
        "path",
        "split",
        "modified_at",
        "n_bytes",
        "n_lines",
        F.greatest(F.col("n_lines") - tx.HEADER_LINES, F.lit(0)).alias("n_body_lines"),
        F.size(sample).cast("bigint").alias("n_sample_lines"),
        "age",
        F.when(F.col("age").isNotNull() | F.lit(not need_age), F.coalesce(sample, none)).otherwise(none).alias("body"),
    )


def checked_lines(parsed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per sample line of files with a parsable age, with ``ok`` (valid) set."""
    rows = parsed.select("path", "split", "age", *carry, F.posexplode_outer("body").alias("row_idx", "line"))
    return rows.where(F.col("line").isNotNull()).select(
        "path",
        "split",
        F.col("row_idx").cast("int").alias("row_idx"),
        "age",
        *carry,
        "line",
        tx.line_is_valid("line").alias("ok"),
    )


def explode_samples(parsed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per valid sample: ``path, split, row_idx, age, channels`` (+ ``carry``)."""
    valid = checked_lines(parsed, carry).where(F.col("ok"))
    return valid.select("path", "split", "row_idx", "age", tx.line_channels("line").alias("channels"), *carry)


def ingest(files: DataFrame, max_lines: int | None = tx.FILE_CAP) -> DataFrame:
    """Current files to validated samples ``path, split, row_idx, age, channels``."""
    return explode_samples(parse_recordings(files, max_lines))


def explode_lines(files: DataFrame, max_lines: int | None = tx.FILE_CAP) -> DataFrame:
    """One row per sample line position, valid or not, before any parsing."""
    return files.select(
        "path", "split", F.posexplode(tx.sample_lines(tx.text_lines("content"), max_lines)).alias("row_idx", "line")
    ).select("path", "split", F.col("row_idx").cast("int").alias("row_idx"), "line")


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected files and sample lines, with a reason: ``path, split, row_idx, reason, line``.

    File rows (``row_idx`` null): ``empty_file`` (no lines), else ``bad_age``,
    else ``no_samples`` (nothing after line 3). A ``bad_age`` file has no line
    rows. Line rows: ``blank_line``, ``short_row`` or ``bad_value``.
    """
    file_reason = (
        F.when(F.col("n_lines") == 0, F.lit("empty_file"))
        .when(F.col("age").isNull(), F.lit("bad_age"))
        .when(F.col("n_body_lines") == 0, F.lit("no_samples"))
    )
    # Exactly the files with a reason of their own have no line to explode, so one pass finds both kinds of rows.
    rows = parsed.select("path", "split", file_reason.alias("_file"), F.posexplode_outer("body").alias("row_idx", "line"))
    reason = F.when(F.col("line").isNull(), F.col("_file")).otherwise(tx.reject_reason("line"))
    return rows.select("path", "split", F.col("row_idx").cast("int").alias("row_idx"), reason.alias("reason"), "line").where("reason is not null")


def file_counts(parsed: DataFrame) -> DataFrame:
    """Per file: valid and rejected sample lines and valid samples with an artifact.

    Every current file gets a row (zero counts when it has no lines), with its
    header facts. Lines are counted in the task that reads the file, so each text
    is parsed once and no line is shuffled.
    """
    facts = [c for c in parsed.columns if c != "body"]
    big = F.exists(tx.line_channels("line"), lambda x: F.abs(x) > F.lit(ARTIFACT_UV))
    lines = parsed.select(*facts, F.explode_outer("body").alias("line")).withColumn("ok", tx.line_is_valid("line"))
    return lines.groupBy(*facts).agg(
        F.count(F.when(F.col("ok"), 1)).alias("n_valid"),
        F.count(F.when(~F.col("ok") & F.col("line").isNotNull(), 1)).alias("n_rejected"),
        F.count(F.when(F.col("ok") & big, 1)).alias("n_artifact"),
    )


def with_label(samples: DataFrame, offset: float = tx.AGE_OFFSET) -> DataFrame:
    """Add ``label = age - offset`` and ``valid_class`` (a whole number >= 0)."""
    label = F.col("age") - F.lit(offset)
    return samples.withColumn("label", label).withColumn(
        "valid_class", (F.col("label") >= 0) & (F.col("label") == F.floor(F.col("label")))
    )
