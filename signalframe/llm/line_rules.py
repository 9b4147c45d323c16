"""Quality rules on repetition: within a document, and of lines across a site's documents.

A line that very many different documents of one site carry is boilerplate.
The cross-document rule removes such lines and rejects the documents that
have little else. Near copies of a text are one document there: they share its
lines because they are copies, and deduplication is to keep one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe import workspace
from signalframe.llm.ngram_join import MOST_HELD, ngram_components
from signalframe.llm.shingles import windows, word_hashes

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: A line is boilerplate in more than this share of its site's documents, and in more than this many.
LINE_SHARE = 0.01
LINE_DOCUMENTS = 10
#: A document is depleted when less than this share of its words is left.
MIN_SHARE_LEFT = 0.3
#: Near copies: word n-grams of this size are alike to this percentage.
COPY_NGRAM = 5
COPY_PERCENT = 80

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_counts(text: bytes) -> tuple[int, int, int, int, int, list[int], list[int]]:
    """The five ``COUNTS`` of a text, then hash and word count of each different line.

    Lines are compared for ``n_dup_lines`` as they are; their hashes ignore
    the case of A-Z and the amount of white space.
    """
    words = text.split()
    n = len(words)
    joined = b"".join(words)
    chars = len(joined.decode(errors="replace"))
    symbols = len(joined) - len(joined.translate(None, SYMBOLS))
    repeated = 0
    if n > 3:
        grams = windows(word_hashes(words))
        order = np.sort(grams)
        again = order[1:][order[1:] == order[:-1]]
        if len(again):
            twice = np.isin(grams, again)
            covered = np.zeros(n, dtype=bool)
            for i in range(3):
                covered[i : i + len(grams)] |= twice
            repeated = int(covered.sum())
    lines = [x for x in text.split(b"\n") if x.strip()]
    by_hash = {}
    for line in set(lines):
        parts = line.lower().split()
        by_hash[xxhash.xxh3_64_intdigest(b" ".join(parts)) - (1 << 63)] = len(parts)
    return n, chars, symbols, len(lines) - len(set(lines)), repeated, list(by_hash), list(by_hash.values())


def count_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", site: str = "source") -> DataFrame:
    """``_id``, ``_site``, ``_copy`` (a hash of the text), ``COUNTS``, ``_lines`` and ``_sizes`` per document."""
    names = ["_id", "_site", "_copy", *COUNTS, "_lines", "_sizes"]
    types = [pa.int64(), pa.string(), pa.int64(), *[pa.int64()] * 5, pa.list_(pa.int64()), pa.list_(pa.int32())]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1_000):
                part = batch.slice(i, 1_000)
                texts = [t or b"" for t in part.column(2).to_pylist()]
                copies = [xxhash.xxh3_64_intdigest(t) - (1 << 63) for t in texts]
                columns = [*part.columns[:2], copies, *zip(*map(text_counts, texts), strict=True)]
                arrays = [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names)

    rows = docs.select(F.col(key).cast("long"), F.col(site).cast("string"), F.col(text).cast("binary"))
    schema = "_id long, _site string, _copy long, " + ", ".join(f"{c} long" for c in COUNTS)
    return rows.mapInArrow(count, schema + ", _lines array<long>, _sizes array<int>")


def apply_line_rules(docs: DataFrame, key: str = "doc_id", text: str = "text", site: str = "source") -> DataFrame:
    """Judge every document: ``key``, ``COUNTS``, ``base_failed``, ``n_words_left`` and ``kept``.

    ``base_failed``: fewer than 50 words, or over half of them in 3-word
    windows that the text repeats. Other documents are kept unless removing
    boilerplate lines depletes them. Exact copies of a text, and near copies among
    the documents at risk, count as one document when lines are counted, as they
    are for deduplication to deal with. Rows without a site form a site of their own; a null or empty text
    has no words and fails. ``key`` must be unique and not null.
    """
    counted = workspace.reliable_checkpoint(count_texts(docs, key, text, site))
    site_key = F.coalesce(F.col("_site"), F.lit("")).alias("_site")
    limits = counted.groupBy(site_key).agg(
        F.greatest(F.lit(float(LINE_DOCUMENTS)), F.count(F.lit(1)) * LINE_SHARE).alias("_limit")
    )
    lines = counted.select("_id", site_key, "_copy", F.explode(F.arrays_zip("_lines", "_sizes")).alias("_l")).select(
        "_id", "_site", "_copy", F.col("_l._lines").alias("_line"), F.col("_l._sizes").alias("_size")
    )

    def frequent(rows: DataFrame, document: str) -> DataFrame:
        counts = rows.groupBy("_site", "_line").agg(F.count_distinct(document).alias("_n")).where(F.col("_n") > LINE_DOCUMENTS)
        return counts.join(limits, "_site").where(F.col("_n") > F.col("_limit")).select("_site", "_line")

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    suspected = workspace.reliable_checkpoint(lines.join(frequent(lines, "_copy"), ["_site", "_line"]))
    removed = suspected.groupBy("_id").agg(F.sum("_size").alias("_removed"))
    # Near copies can only lower a count, and only what becomes of depleted documents depends on it. Copies of these
    # are depleted too, as they have the same lines, so only depleted documents are grouped.
    depleted = workspace.reliable_checkpoint(
        counted.where(~failed).join(removed, "_id").where(F.col("n_words") - F.col("_removed") < MIN_SHARE_LEFT * F.col("n_words")).select("_id")
    )
    n_depleted = depleted.count()
    if n_depleted:
        held = F.broadcast(depleted) if n_depleted <= MOST_HELD else depleted
        texts = docs.select(F.col(key).cast("long").alias("_id"), F.col(text).alias("_text")).join(held, "_id", "left_semi")
        texts = workspace.write_table(texts, f"{workspace.run_folder(docs.sparkSession, 'line-rules')}/depleted")
        groups = workspace.reliable_checkpoint(ngram_components(texts, COPY_NGRAM, COPY_PERCENT, "_id", "_text").select("_id", "component_id"))
        theirs = suspected.join(groups, "_id")
        # A group counts as one document, any other document as its text.
        document = F.struct("component_id", F.when(F.col("component_id").isNull(), F.col("_copy")).alias("_copy"))
        again = suspected.join(theirs.select("_site", "_line").distinct(), ["_site", "_line"]).join(groups, "_id", "left")
        still = theirs.join(frequent(again.withColumn("_document", document), "_document"), ["_site", "_line"])
        removed = removed.join(groups, "_id", "left_anti").unionByName(still.groupBy("_id").agg(F.sum("_size").alias("_removed")))
    left = F.col("n_words") - F.coalesce(F.col("_removed"), F.lit(0))
    return counted.join(removed, "_id", "left").select(
        F.col("_id").alias(key), *COUNTS, failed.alias("base_failed"), left.alias("n_words_left"),
        (~failed & (left >= MIN_SHARE_LEFT * F.col("n_words"))).alias("kept"),
    )


def document_line_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to all ``documents``, with ``source`` as the site."""
    return apply_line_rules(spark.read.parquet(f"{data_dir}/documents.parquet"))
