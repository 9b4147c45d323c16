"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is
written as Parquet and read again for the next stage. All but the last return
the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe import workspace
from signalframe.llm import exact_dedup, line_rules, ngram_join, packing, quality


def _keep(docs: DataFrame, verdicts: DataFrame, condition: str) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` meets ``condition`` in ``verdicts``, all columns unchanged."""
    return docs.join(verdicts.where(condition).select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that the quality classifier finds more likely bad than good."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return _keep(docs, quality.classify_documents(docs, labels), "kept")


def drop_rule_failures(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that are short, repetitive or little but their site's boilerplate."""
    return _keep(docs, line_rules.apply_line_rules(docs), "kept")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of the documents with equal texts."""
    return _keep(docs, exact_dedup.mark_copies(docs), "kept")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of the documents that five-word n-grams connect at a similarity of 80%."""
    return _keep(docs, ngram_join.ngram_components(docs, size=5, percent=80), "doc_id = component_id")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in a training sequence of 4096 tokens."""
    return packing.pack(packing.token_pieces(docs))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("quality rules", drop_rule_failures),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = workspace.run_folder(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        docs = workspace.write_table(stage(spark, docs, data_dir), f"{folder}/{i}")
    return docs
