"""The main text of web pages, by comparing each page with its nearest neighbours by URL.

Pages of a host that are next to each other by path share their template, so
the lines that a longest common subsequence finds in both are the template's
and go. Text that the markup places in an article is left alone, as copies of
an article share it too; text that the markup calls furniture goes in any case.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe import workspace
from signalframe.llm.html_blocks import ARTICLE, DROPPED, OPEN, page_blocks

#: Two pages that share more than this part of their lines outside articles are copies, not only of one template.
COPY_SHARE = 0.8


def url_host(url: str = "url") -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without one."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str = "url") -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _hash(line: str) -> int:
    return xxhash.xxh3_64_intdigest(line.encode()) - (1 << 63)


def common_lines(a: list[int], b: list[int]) -> list[int]:
    """Positions in ``a`` that a longest common subsequence with ``b`` uses."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    every = (1 << len(a)) - 1
    state, states = every, []
    for y in b:
        met = state & places.get(y, 0)
        state = ((state + met) | (state - met)) & every
        states.append(state)
    found, i, j = [], len(a), len(b)
    while i and j:
        if states[j - 1] >> (i - 1) & 1:
            i -= 1
        else:
            j -= 1
            if not j or states[j - 1] >> (i - 1) & 1:
                i -= 1
                found.append(i)
    return found[::-1]


def _template_lines(rows: DataFrame) -> DataFrame:
    """``_id`` and ``_shared``, hashes of the lines that a page shares with a neighbour.

    ``rows`` have ``_id``, ``_host``, ``_path`` and ``_lines``. They are sorted
    over all partitions, so one large host takes many tasks; the rows on both
    sides of a border between partitions are passed along with the task.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["_host", "_path", "_id"]
    placed = workspace.reliable_checkpoint(
        rows.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id())
    )
    row, by = F.struct("_host", "_lines"), F.struct(*order)
    ends = placed.groupBy("_part").agg(F.min_by(row, by).alias("first"), F.max_by(row, by).alias("last"))
    borders = sorted((r["_part"], tuple(r["first"]), tuple(r["last"])) for r in ends.collect())  # one row per partition
    before = {borders[i][0]: borders[i - 1][2] for i in range(1, len(borders))}
    after = {borders[i][0]: borders[i + 1][1] for i in range(len(borders) - 1)}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def shared(page: tuple, *neighbours: tuple | None) -> list[int]:
            lines, out = page[1], set()
            for other in neighbours:
                if other and other[0] == page[0]:
                    found = common_lines(lines, other[1])
                    if len(found) <= COPY_SHARE * max(len(lines), len(other[1])):
                        out.update(lines[i] for i in found)
            return list(out)

        def result(ids: list[int], lines: list[list[int]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(lines, pa.list_(pa.int64()))], ["_id", "_shared"])

        previous = waiting = None
        for batch in batches:
            ids, out = [], []
            columns = (batch.column(c).to_pylist() for c in ("_id", "_host", "_lines", "_part"))
            for name, host, lines, part in zip(*columns, strict=True):
                page = (host, lines)
                if waiting:
                    ids.append(waiting[0])
                    out.append(shared(waiting[1], previous, page))
                    previous = waiting[1]
                else:
                    previous = before.get(part)
                waiting = name, page, part
            yield result(ids, out)
        if waiting:
            yield result([waiting[0]], [shared(waiting[1], previous, after.get(waiting[2]))])

    return placed.mapInArrow(compare, "_id long, _shared array<long>")


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The main text of every page: ``key``, ``url``, ``text`` and ``n_chars``.

    Blocks of text are joined by an empty line. A page with an article or main
    element gives the text in it; any other page what neither furniture nor a
    neighbour accounts for. A null or empty page has an empty text, and pages
    without a host are compared with each other. ``key`` must be unique and
    not null.
    """
    pages = pages.select(F.col(key).cast("long").alias("_id"), F.col(url).alias("_url"), F.col(html).alias("_html"))

    def outside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [[_hash(t) for t, kind in page_blocks(x or "") if kind != ARTICLE] for x in batch.column("_html").to_pylist()]
            kept = [batch.column(c) for c in ("_id", "_host", "_path")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(lines, pa.list_(pa.int64()))], ["_id", "_host", "_path", "_lines"])

    def text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for page, shared in zip(batch.column("_html").to_pylist(), batch.column("_shared").to_pylist(), strict=True):
                blocks, template = page_blocks(page or ""), set(shared or ())
                kinds = {kind for _, kind in blocks}
                wanted = ARTICLE if ARTICLE in kinds else OPEN
                out.append("\n\n".join(t for t, kind in blocks if kind == wanted != DROPPED and (kind == ARTICLE or _hash(t) not in template)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), batch.column("_url"), pa.array(out, pa.string()), pa.array(map(len, out), pa.int64())],
                ["_id", "_url", "text", "n_chars"],
            )

    lines = pages.select("_id", url_host("_url").alias("_host"), url_path("_url").alias("_path"), "_html")
    shared = _template_lines(lines.mapInArrow(outside, "_id long, _host string, _path string, _lines array<long>"))
    return (
        pages.join(shared, "_id", "left")
        .mapInArrow(text, "_id long, _url string, text string, n_chars long")
        .select(F.col("_id").alias(key), F.col("_url").alias(url), "text", "n_chars")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of all ``pages``."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
