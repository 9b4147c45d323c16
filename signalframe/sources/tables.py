"""Readers for the delivered tables.

``train_files`` and ``eval_files`` list delivered recording files: ``path``,
``modified_at`` and the whole ``content``. A path may be delivered again, as
an exact repeat or as a corrected version with a later ``modified_at``; the
latest version is the valid one. ``sample_feed`` holds packets streamed from
amplifiers, one line of a live recording per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalframe import workspace

FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("recording_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("sampled_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

SPLITS = ("train", "eval")

#: Superseded deliveries whose positions every task may hold, about 100 bytes each.
MOST_SUPERSEDED = 2_000_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_deliveries(
    spark: SparkSession, data_dir: str, splits: tuple[str, ...] = SPLITS, positions: bool = False
) -> DataFrame:
    """All file deliveries of the given splits, with a ``split`` column.

    Each split is its own table (``train_files``, ``eval_files``); a query that
    needs one split never scans the other. With ``positions``, ``_file`` and
    ``_row`` tell where a delivery is stored.
    """
    place = [F.xxhash64("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")] if positions else []
    # ``path`` is never null; stating it keeps every branch of a plan that
    # joins on path identical, so the shuffle below is planned once and reused.
    parts = [
        spark.read.schema(FILE_SCHEMA)
        .parquet(table_path(data_dir, f"{s}_files"))
        .where(F.col("path").isNotNull())
        .select(F.lit(s).alias("split"), "path", "modified_at", "content", *place)
        for s in splits
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_versions(deliveries: DataFrame, keys: tuple[str, ...] = ("path",)) -> DataFrame:
    """One row per path (or other ``keys``): its delivery with the latest ``modified_at``.

    Deliveries equal in ``(path, modified_at)`` are copies, so any one of them
    is the version. One shuffle on ``path``; the result stays partitioned by
    ``path``, which later per-file steps reuse without another exchange.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("modified_at").desc())
    return (
        deliveries.withColumn("_version_rank", F.row_number().over(w))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def current_files(spark: SparkSession, data_dir: str, splits: tuple[str, ...] = SPLITS) -> DataFrame:
    """The latest version of every path of the given splits.

    The version is chosen by keys alone. A scan of paths, times and positions
    finds the superseded deliveries, which are few; the texts are then read where
    they are stored, without those, and pass through no shuffle. Only where the
    superseded ones are too many to hold in every task are versions chosen by
    shuffling whole deliveries. A table stored in fewer pieces than there are
    cores is dealt out to all of them.
    """
    return _latest_in_place(spark, data_dir, splits, ("path",))


def all_versions(spark: SparkSession, data_dir: str, splits: tuple[str, ...] = SPLITS) -> DataFrame:
    """Every version of every path, each once however often it was delivered, read as ``current_files`` reads."""
    return _latest_in_place(spark, data_dir, splits, ("split", "path", "modified_at"))


def _latest_in_place(spark: SparkSession, data_dir: str, splits: tuple[str, ...], keys: tuple[str, ...]) -> DataFrame:
    deliveries = read_deliveries(spark, data_dir, splits, positions=True)
    newest_first = Window.partitionBy(*keys).orderBy(F.col("modified_at").desc(), "_file", "_row")
    ranked = deliveries.select("path", "_file", "_row", F.row_number().over(newest_first).alias("_rank"))
    superseded = workspace.reliable_checkpoint(ranked.where("_rank > 1").drop("_rank"))
    if superseded.count() > MOST_SUPERSEDED:
        return latest_versions(read_deliveries(spark, data_dir, splits), keys)
    current = deliveries.join(F.broadcast(superseded), ["path", "_file", "_row"], "left_anti").drop("_file", "_row")
    cores = spark.sparkContext.defaultParallelism
    return current if current.rdd.getNumPartitions() >= cores else current.repartition(cores)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live sample feed as a batch table."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(data_dir, "sample_feed"))


def read_session_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files copied from the amplifiers after live sessions, as deliveries whose ``path`` is the recording's id."""
    files = spark.read.parquet(table_path(data_dir, "session_files")).where(F.col("recording_id").isNotNull())
    return files.select(F.lit("session").alias("split"), F.col("recording_id").alias("path"), "modified_at", "content")


def read_recording_files(spark: SparkSession, path: str, split: str, names: str = "*") -> DataFrame:
    """Deliveries from a folder (or glob) of recording text files, one row per file whose name fits ``names``.

    Each file is read whole (``wholetext=True`` must be passed to ``text``
    itself); ``path`` is the file's location and ``modified_at`` its
    modification time, so the same latest-version and ingest rules apply as
    to the delivery tables. A file must fit in one task's memory, as a
    recording of 100,000 lines (about 18 MB) does.
    """
    raw = spark.read.text(path, wholetext=True, pathGlobFilter=names)
    return raw.select(
        F.lit(split).alias("split"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("content"),
    )


def folder_files(spark: SparkSession, folder: str, splits: tuple[str, ...] = SPLITS) -> DataFrame:
    """The recordings ``train/*.csv`` and ``eval/*.csv`` under ``folder``, with paths relative to it.

    A folder holds one version of each file, so no version has to be chosen. Each folder
    is listed once; a pattern in the path would make Spark look up every file in a task of its own.
    """
    name = F.element_at(F.split("path", "/"), -1)
    parts = [read_recording_files(spark, f"{folder.rstrip('/')}/{s}", s, "*.csv") for s in splits]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("path", F.concat_ws("/", "split", name))
