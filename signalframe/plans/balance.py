"""Balancing reports: per-label caps, coverage and the mean-predictor floor.

Labels are ``age - 11``. The exact caps never sort a label's samples in one
task; see ``signalframe.operators.sampling``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe import workspace
from signalframe.operators import ingest as ing
from signalframe.operators import sampling as smp
from signalframe.plans.ingest import CURRENT_FILES_SQL
from signalframe.sources import tables


#: What balancing needs to know of a sample.
SAMPLE_KEYS = ("path", "split", "row_idx", "age")


def labelled_samples(
    spark: SparkSession, data_dir: str, splits=tables.SPLITS, columns: tuple[str, ...] = ing.SAMPLE_COLUMNS
) -> DataFrame:
    """Samples of the given splits with ``label`` and ``valid_class``, written as a table.

    Balancing and fitting read samples several times; the table keeps them from
    parsing the texts again. ``columns`` are those of the samples that it holds.
    """
    samples = ing.ingest(tables.current_files(spark, data_dir, splits)).select(*columns)
    return ing.with_label(workspace.write_table(samples, workspace.run_folder(spark, "labelled_samples")))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training samples capped at 100,000 per label, first by path and position; written as a table."""
    train = labelled_samples(spark, data_dir, ("train",), SAMPLE_KEYS)
    kept = smp.cap_per_label(train, smp.LABEL_CAP).select("path", "row_idx", "label")
    return workspace.write_table(kept, workspace.run_folder(spark, "balanced_training"))


# Kept training rows of the 100,000-per-label cap, in DuckDB.
KEPT_SQL = r"""
, lab AS (SELECT *, age - 11 AS label FROM samples),
kept AS (SELECT * FROM lab WHERE split = 'train'
         QUALIFY row_number() OVER (PARTITION BY label ORDER BY path, row_idx) <= 100000)
"""

CLASS_BALANCE_SQL = "WITH " + CURRENT_FILES_SQL + KEPT_SQL + "SELECT path, row_idx, label FROM kept"


def class_balance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: training samples, how many the cap keeps, and recordings before and after."""
    train = labelled_samples(spark, data_dir, ("train",), SAMPLE_KEYS)
    kept = smp.cap_per_label(train, smp.LABEL_CAP)
    before = train.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_samples"), F.count_distinct("path").alias("n_recordings")
    )
    after = kept.groupBy("label").agg(F.count_distinct("path").alias("n_recordings_kept"))
    return before.join(after, "label", "left").select(
        "label",
        "n_samples",
        F.least(F.col("n_samples"), F.lit(smp.LABEL_CAP)).cast("bigint").alias("n_kept"),
        "n_recordings",
        F.coalesce("n_recordings_kept", F.lit(0)).cast("bigint").alias("n_recordings_kept"),
    )


CLASS_BALANCE_COUNTS_SQL = (
    "WITH "
    + CURRENT_FILES_SQL
    + KEPT_SQL
    + """, b AS (SELECT label, count(*) AS n_samples, count(DISTINCT path) AS n_recordings FROM lab
           WHERE split = 'train' GROUP BY label),
k AS (SELECT label, count(DISTINCT path) AS n_recordings_kept FROM kept GROUP BY label)
SELECT b.label, b.n_samples, CAST(least(b.n_samples, 100000) AS BIGINT) AS n_kept, b.n_recordings,
       CAST(coalesce(k.n_recordings_kept, 0) AS BIGINT) AS n_recordings_kept
FROM b LEFT JOIN k ON b.label = k.label"""
)


def class_balance_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training samples capped at 100,000 per label, earliest line positions of all recordings first."""
    train = labelled_samples(spark, data_dir, ("train",), SAMPLE_KEYS)
    return smp.cap_per_label_spread(train, smp.LABEL_CAP).select("path", "row_idx", "label")


CLASS_BALANCE_SPREAD_SQL = (
    "WITH "
    + CURRENT_FILES_SQL
    + """, lab AS (SELECT *, age - 11 AS label FROM samples WHERE split = 'train')
SELECT path, row_idx, label FROM lab
QUALIFY row_number() OVER (PARTITION BY label ORDER BY row_idx, path) <= 100000"""
)


def stratified_balance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded random sampling of training rows toward 100,000 per label."""
    train = labelled_samples(spark, data_dir, ("train",), SAMPLE_KEYS)
    return smp.stratified_sample(train, smp.LABEL_CAP, seed=42).select("path", "row_idx", "label")


def age_class_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label among eval samples or kept training rows: counts and whether a classifier can predict it."""
    s = labelled_samples(spark, data_dir, columns=SAMPLE_KEYS)
    kept = smp.cap_per_label(s.where(F.col("split") == "train"), smp.LABEL_CAP)
    n_eval = s.where(F.col("split") == "eval").groupBy("label").agg(F.count(F.lit(1)).alias("n_eval"))
    n_train = kept.groupBy("label").agg(F.count(F.lit(1)).alias("n_train"))
    both = n_eval.join(n_train, "label", "full")
    n_tr = F.coalesce("n_train", F.lit(0)).cast("bigint")
    whole = (F.col("label") >= 0) & (F.col("label") == F.floor("label"))
    return both.select(
        "label",
        F.coalesce("n_eval", F.lit(0)).cast("bigint").alias("n_eval"),
        n_tr.alias("n_train"),
        (whole & (n_tr > 0)).alias("classifiable"),
    )


AGE_CLASS_COVERAGE_SQL = (
    "WITH "
    + CURRENT_FILES_SQL
    + KEPT_SQL
    + """, e AS (SELECT label, count(*) AS n_eval FROM lab WHERE split = 'eval' GROUP BY label),
t AS (SELECT label, count(*) AS n_train FROM kept GROUP BY label)
SELECT coalesce(e.label, t.label) AS label, CAST(coalesce(n_eval, 0) AS BIGINT) AS n_eval,
       CAST(coalesce(n_train, 0) AS BIGINT) AS n_train,
       (coalesce(e.label, t.label) >= 0 AND coalesce(e.label, t.label) = floor(coalesce(e.label, t.label))
        AND coalesce(n_train, 0) > 0) AS classifiable
FROM e FULL JOIN t ON e.label = t.label"""
)


def mean_predictor_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The constant prediction (mean kept training label) scored on every eval sample."""
    s = labelled_samples(spark, data_dir, columns=SAMPLE_KEYS)
    kept = smp.cap_per_label(s.where(F.col("split") == "train"), smp.LABEL_CAP)
    # The fitted "model" is one number; it reaches the driver like any model.
    fitted = kept.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("m")).collect()[0]
    err = F.col("label") - F.lit(fitted["m"]).cast("double")
    return (
        s.where(F.col("split") == "eval")
        .agg(
            F.count(F.lit(1)).alias("n_eval"),
            F.sqrt(F.avg(err * err)).alias("rmse"),
            F.avg(F.abs(err)).alias("mae"),
        )
        .select(
            F.lit(fitted["n"]).cast("bigint").alias("n_train"),
            "n_eval",
            F.lit(fitted["m"]).cast("double").alias("train_mean_label"),
            "rmse",
            "mae",
        )
    )


MEAN_PREDICTOR_BASELINE_SQL = (
    "WITH "
    + CURRENT_FILES_SQL
    + KEPT_SQL
    + """, m AS (SELECT count(*) AS n_train, avg(label) AS mu FROM kept),
e AS (SELECT * FROM lab WHERE split = 'eval')
SELECT m.n_train, count(*) AS n_eval, m.mu AS train_mean_label,
       sqrt(avg((e.label - m.mu) * (e.label - m.mu))) AS rmse, avg(abs(e.label - m.mu)) AS mae
FROM e, m GROUP BY m.n_train, m.mu"""
)
