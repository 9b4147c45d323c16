"""Exact deduplication by 128-bit content hash, with the bytes of each group compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe import workspace

#: ASCII white space, which does not count when texts are compared.
WHITE_SPACE = "\t\n\x0b\x0c\r "


def normalized(text: str | Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), WHITE_SPACE, "")


def mark_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find groups of equal texts and the row of each that stays.

    Returns one row per row of ``docs``: ``key``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` (of the normalized text). The row with the
    most code points in its original text stays, of several the one with the
    smallest key. Null and empty texts are equal to each other. ``key`` must
    be unique and not null.

    The groups are aggregated before the shuffle, so a text with very many
    copies reaches its group once per task, and with it the least and the
    greatest text of the group. Where these two differ, different texts share
    a hash; such a group is divided by the texts themselves.
    """
    body = normalized(text)
    rows = docs.select(
        F.col(key).alias("_id"), F.char_length(F.coalesce(F.col(text), F.lit(""))).alias("_chars"), body.alias("_text")
    ).withColumn("_hash", F.md5("_text"))
    best = F.min(F.struct(-F.col("_chars"), F.col("_id"))).getField("_id")
    groups = workspace.reliable_checkpoint(
        rows.groupBy("_hash")
        .agg(best.alias("keep_id"), F.count(F.lit(1)).alias("group_size"), F.min("_text").alias("_least"), F.max("_text").alias("_most"))
        .select("_hash", "keep_id", "group_size", (F.col("_least") != F.col("_most")).alias("_collides"))
    )
    single = groups.where(~F.col("_collides")).drop("_collides")
    slim = rows.select("_id", "_hash", F.sha2(F.col("_text").cast("binary"), 256).alias("text_sha256"))
    marked = slim.join(single, "_hash").select("_id", "keep_id", "group_size", "text_sha256")
    marked = marked.select(F.col("_id").alias(key), "keep_id", "group_size", (F.col("_id") == F.col("keep_id")).alias("kept"), "text_sha256")
    if groups.where("_collides").isEmpty():
        return marked
    collided = rows.join(groups.where("_collides").select("_hash"), "_hash", "left_semi")
    divided = collided.groupBy("_text").agg(best.alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    regrouped = collided.join(divided, "_text").select(
        "_id", "keep_id", "group_size", F.sha2(F.col("_text").cast("binary"), 256).alias("text_sha256")
    )
    return marked.unionByName(
        regrouped.select(F.col("_id").alias(key), "keep_id", "group_size", (F.col("_id") == F.col("keep_id")).alias("kept"), "text_sha256")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the exact copies among all ``documents``, white space aside."""
    return mark_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
