"""Similarity join of documents on their word n-grams, complete and without listing pairs.

Two documents link when the Jaccard similarity of their sets of word n-grams
reaches a limit; linked documents form components.

1. Signatures. Documents of similar size divide the hash range into the same
   parts, one more than the n-grams in which two similar sets can differ, so
   similar sets agree in a whole part. Each task joins the documents that
   agree among its own, and passes each signature on once.
2. Candidates. Signatures meet in buckets, which yield edges between documents
   that agree in a part. Their connected components hold every link.
3. Verification. The texts of a candidate component meet in blocks of bounded
   size, where a prefix tree over the n-gram sets finds the true links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe import workspace
from signalframe.llm.components import connected_components
from signalframe.llm.ngram_trie import jaccard_groups
from signalframe.llm.shingles import MIX, windows, word_hashes

#: Text bytes whose signatures share a bucket, and signatures that a task gathers before it passes them on.
BUCKET_TEXT_BYTES = 32 << 20
GATHERED = 2_000_000

#: N-grams of one block of a candidate component; longer components take several blocks.
BLOCK_NGRAMS = 4_000_000

#: Growth of set sizes from one size class to the next.
CLASS_GROWTH = 1.35

#: A set may have more empty sections than expected, by so many standard errors, before it is dealt out again.
STANDARD_ERRORS = 4.0
ATTEMPTS = 6

#: Different documents that must hold an n-gram for it to be common, and how many such n-grams every task knows.
COMMON_IN = 4
MOST_COMMON = 1_000_000

#: Ids that every task may hold, about 100 bytes each, to pick texts where they are stored.
MOST_HELD = 1_000_000

ROWS = "bucket int, a long, b long, n long, low long, high long, data binary"


def ngram_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct n-grams of lower-cased words; of fewer words, the whole sequence."""
    return np.unique(windows(word_hashes((text or b"").lower().split()), size))


@lru_cache(maxsize=1_000)
def _size_class(number: int, percent: int) -> tuple[int, int, np.ndarray | None, int]:
    """Least and greatest set size of a class, inner borders of its parts, and the empty parts it allows."""
    growth = max(CLASS_GROWTH, 102 / percent)
    low, high = 1, 1
    for i in range(number + 1):
        low, high = (high + 1 if i else 1), int((high + 1) * growth) if i else 1
    differ = 2 * high * (100 - percent) // (100 + percent)
    if not differ:
        return low, high, None, 0
    allowed, surest = 0, -math.inf
    for more in range(2 * differ + 6):
        # Empty parts to expect in the smallest sets that meet in this class.
        parts = differ + 1 + more
        empty = parts * math.exp(-percent * low / 100 / parts)
        sure = (more + 0.5 - empty) / math.sqrt(empty + 0.05)
        if sure > surest:
            allowed, surest = more, sure
        if sure > STANDARD_ERRORS:
            break
    parts = differ + 1 + allowed
    return low, high, np.array([(i << 64) // parts for i in range(1, parts)], dtype=np.uint64), allowed


def signatures(grams: np.ndarray, percent: int, common: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the parts of a set, at least one of them common to any two different similar sets.

    The n-grams in ``common`` (sorted) are left out of the parts. As they are
    left out of every set, no two sets differ in more n-grams for it, while
    documents that only share a common line no longer agree. Empty parts say
    nothing and are left out, as the number of parts allows for some. A set with
    more of them is dealt out again, with its common n-grams and in another order,
    where it meets the others like it.
    """
    n = len(grams)
    number = 0
    while n and _size_class(number, percent)[1] < n:
        number += 1
    rare = grams
    if common is not None and len(common) and n:
        at = np.minimum(np.searchsorted(common, grams), len(common) - 1)
        rare = grams[common[at] != grams]
    out = []
    for c in (number, number + 1):
        low, _, borders, allowed = _size_class(c, percent)
        if not n or 100 * n < percent * low or borders is None:
            continue
        for attempt in range(ATTEMPTS):
            chosen = np.sort((grams ^ np.uint64(attempt)) * MIX) if attempt else rare
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((chosen ^ (chosen >> np.uint64(29))) * MIX)])
            edges = np.concatenate([[0], np.searchsorted(chosen, borders), [len(chosen)]])
            places = np.arange(len(edges) - 1, dtype=np.uint64) + np.uint64(c << 40 | attempt << 36)
            value = ((sums[edges[1:]] - sums[edges[:-1]]) ^ (places * MIX)) * MIX
            value ^= value >> np.uint64(31)
            full = edges[1:] > edges[:-1]
            few_empty = len(full) - np.count_nonzero(full) <= allowed
            out.append(value[full] if few_empty or attempt + 1 < ATTEMPTS else value)
            if few_empty:
                break
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _batch(**columns: object) -> pa.RecordBatch:
    """Rows of ``ROWS``; columns that are not given are null."""
    types = {"bucket": pa.int32(), "a": pa.int64(), "b": pa.int64(), "n": pa.int64(), "low": pa.int64(), "high": pa.int64(), "data": pa.binary()}
    size = len(next(iter(columns.values())))
    arrays = [pa.array(columns[c], t) if c in columns else pa.nulls(size, t) for c, t in types.items()]
    return pa.RecordBatch.from_arrays(arrays, list(types))


def _chains(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort by key; where each key begins, and pairs of neighbours with equal keys as positions in the order."""
    order = np.lexsort((docs, keys))
    equal = keys[order[1:]] == keys[order[:-1]]
    return order, np.concatenate([[True], ~equal]), np.flatnonzero(equal)


def _edges(docs: np.ndarray, order: np.ndarray, equal: np.ndarray) -> np.ndarray:
    pairs = np.stack([docs[order[equal]], docs[order[equal + 1]]], axis=1)
    return np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)


def _common_ngrams(docs: DataFrame, size: int) -> np.ndarray:
    """Sorted hashes of n-grams that different documents share, the most frequent ones, from all documents.

    They only steer the search for candidates; no result depends on them. Each
    task passes on what several of the documents before it share, which is little.
    Documents with the same least hash are likely copies and count once.
    """

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[np.ndarray] = []

        def passed_on() -> pa.RecordBatch:
            grams = np.concatenate([*found, np.zeros(0, np.uint64)])
            least = np.repeat(np.array([x[0] for x in found], dtype=np.uint64), [len(x) for x in found])
            order = np.lexsort((least, grams))
            grams, least = grams[order], least[order]
            once = np.append(True, (grams[1:] != grams[:-1]) | (least[1:] != least[:-1]))[: len(grams)]
            grams, counts = np.unique(grams[once], return_counts=True)
            several = counts > 1
            return pa.RecordBatch.from_arrays([pa.array(grams[several].astype(np.int64)), pa.array(counts[several])], ["gram", "n"])

        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                found += [x for x in (ngram_set(t, size) for t in batch.column(1).slice(i, 500).to_pylist()) if len(x)]
                if sum(map(len, found)) > GATHERED:
                    yield passed_on()
                    found.clear()
        yield passed_on()

    counted = docs.mapInArrow(shared, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON_IN)
    found = counted.orderBy(F.desc("n"), "gram").limit(MOST_COMMON).select("gram").toPandas()["gram"]
    return np.sort(found.to_numpy(dtype=np.int64).astype(np.uint64))


def _candidates(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Slim rows of ``ROWS`` without data: a row with ``n`` per document, and edges ``a``-``b`` of candidates."""
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0]
    buckets = max(1, math.ceil((text_bytes or 0) / BUCKET_TEXT_BYTES))
    common = _common_ngrams(docs, size)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        found: list[np.ndarray] = []
        held = 0

        def passed_on() -> Iterator[pa.RecordBatch]:
            keys = np.concatenate(found)
            owners = np.repeat(np.array(ids, dtype=np.int64), [len(x) for x in found])
            order, first, equal = _chains(keys, owners)
            pairs = _edges(owners, order, equal)
            if len(pairs):
                yield _batch(bucket=pairs[:, 0] % buckets, a=pairs[:, 0], b=pairs[:, 1])
            keys, owners = keys[order][first], owners[order][first]
            bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
            starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
            ends = [*starts[1:].tolist(), len(keys)]
            data = []
            for a, b in zip(starts.tolist(), ends, strict=True):
                names, at = np.unique(owners[a:b], return_inverse=True)
                data.append(b"".join((len(names).to_bytes(4, "little"), names.tobytes(), keys[a:b].tobytes(), at.astype("<u4").tobytes())))
            yield _batch(bucket=bucket[starts].astype(np.int32), data=data)

        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                names = part.column(0).to_pylist()
                sets = [ngram_set(t, size) for t in part.column(1).to_pylist()]
                low = [int(x.sum().astype(np.int64)) if len(x) else 0 for x in sets]
                high = [int((x * (x ^ MIX)).sum().astype(np.int64)) if len(x) else 0 for x in sets]
                yield _batch(bucket=[x % buckets for x in names], a=names, n=[len(x) for x in sets], low=low, high=high)
                for name, grams in zip(names, sets, strict=True):
                    keys = signatures(grams, percent, common)
                    if len(keys):
                        ids.append(name)
                        found.append(keys)
                        held += len(keys)
                if held > GATHERED:
                    yield from passed_on()
                    ids, found, held = [], [], 0
        if held:
            yield from passed_on()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def agree(blobs: list[bytes]) -> Iterator[pa.RecordBatch]:
            keys, owners = [], []
            for blob in blobs:
                n = int.from_bytes(blob[:4], "little")
                count = (len(blob) - 4 - 8 * n) // 12
                names = np.frombuffer(blob, np.int64, n, 4)
                keys.append(np.frombuffer(blob, np.uint64, count, 4 + 8 * n))
                owners.append(names[np.frombuffer(blob, "<u4", count, 4 + 8 * n + 8 * count)])
            if keys:
                owner = np.concatenate(owners)
                order, _, equal = _chains(np.concatenate(keys), owner)
                pairs = _edges(owner, order, equal)
                if len(pairs):
                    yield _batch(a=pairs[:, 0], b=pairs[:, 1])

        current, blobs = None, []
        for batch in batches:
            data = batch.column("data")
            slim = batch.filter(data.is_null())
            if slim.num_rows:
                yield slim
            full = batch.filter(data.is_valid())
            for bucket, blob in zip(full.column("bucket").to_pylist(), full.column("data").to_pylist(), strict=True):
                if bucket != current:
                    yield from agree(blobs)
                    current, blobs = bucket, []
                blobs.append(blob)
        yield from agree(blobs)

    return docs.mapInArrow(gather, ROWS).repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(meet, ROWS).drop("bucket", "data")


def _linked(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a``-``b`` within each ``(component, block)`` of ``members``, which have ``_id`` and ``text``.

    Gives every member its group's least id, itself included.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for i in range(0, batch.num_rows, 500)
            for row in zip(*(c.to_pylist() for c in batch.slice(i, 500).columns), strict=True)
        )
        a: list[int] = []
        b: list[int] = []
        for _, group in groupby(rows, key=lambda r: r[:2]):
            names, sets = [], []
            for _, _, name, text in group:
                names.append(name)
                sets.append(ngram_set(text, size))
            least: dict[int, int] = {}
            groups = jaccard_groups(sets, percent).tolist()
            for name, g in zip(names, groups, strict=True):
                least[g] = min(name, least.get(g, name))
            a += names
            b += [least[g] for g in groups]
            if len(a) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
                a, b = [], []
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    rows = members.select("component", "block", "_id", "text").repartition("component", "block")
    return rows.sortWithinPartitions("component", "block").mapInArrow(search, "a long, b long")


def ngram_components(
    docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents whose n-gram sets link, directly or through others.

    Returns ``key``, ``n_shingles`` (the size of the set) and
    ``component_id``, the least key of the group, for every document. Words
    lie between ASCII white space and are compared with A-Z lower-cased. A
    text with fewer than ``size`` words has one n-gram, the whole sequence; a
    null or empty text has none and links with nothing. ``key`` must be unique
    and not null.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("_id"), F.col(text).cast("binary").alias("text"))
    found = workspace.write_table(_candidates(docs, size, percent), f"{workspace.run_folder(spark, 'ngram-join')}/candidates")
    rows = found.where("n is not null").select(F.col("a").alias("_id"), "n", "low", "high")
    # Documents with equal sets are one class, which its least document stands for.
    equal = rows.where("n > 0").groupBy("n", "low", "high").agg(F.min("_id").alias("_first"))
    classes = rows.join(equal, ["n", "low", "high"], "left").select("_id", "n", F.coalesce("_first", "_id").alias("_first"))
    candidates = connected_components(found.where("b is not null").select("a", "b"))
    nodes = candidates.join(equal.select(F.col("_first").alias("node"), "n"), "node")
    sizes = nodes.groupBy("component").agg(F.count(F.lit(1)).alias("_sets"), F.sum("n").alias("_grams"), F.min("node").alias("_pivot"))
    members = workspace.reliable_checkpoint(
        nodes.join(sizes.where("_sets > 1"), "component").select(
            "component", F.col("node").alias("_id"), "_pivot", F.ceil(F.col("_grams") / BLOCK_NGRAMS).cast("int").alias("_blocks")
        )
    )
    held = F.broadcast(members) if members.count() <= MOST_HELD else members
    texts = workspace.write_table(
        docs.join(held, "_id").withColumn("block", F.pmod(F.xxhash64("_id"), "_blocks").cast("int")),
        f"{workspace.run_folder(spark, 'ngram-join')}/texts",
    )
    # The pivot of a component joins each of its blocks.
    spread = texts.where("_id = _pivot and _blocks > 1").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    links = workspace.reliable_checkpoint(_linked(texts.where("_id <> _pivot or _blocks = 1").unionByName(spread), size, percent))
    if not members.where("_blocks > 1").isEmpty():
        links = links.unionByName(_links_across_blocks(texts, links, size, percent))
        labels = connected_components(links).select(F.col("node").alias("_first"), "component")
    else:
        labels = links.select(F.col("a").alias("_first"), F.col("b").alias("component"))
    return classes.join(labels, "_first", "left").select(
        F.col("_id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "_first").alias("component_id")
    )


def _links_across_blocks(texts: DataFrame, links: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between different blocks of a component.

    Documents that link with the pivot, directly or not, are in one group
    already. Only the others can add to it, so they alone visit all blocks,
    in portions of bounded size.
    """
    labels = connected_components(links)
    wide = texts.where("_blocks > 1")
    pivots = labels.join(wide.where("_id = _pivot").select(F.col("_id").alias("node")), "node").select(F.col("component").alias("_joined")).distinct()
    apart = (
        wide.join(labels.select(F.col("node").alias("_id"), F.col("component").alias("_joined")), "_id", "left")
        .join(pivots, "_joined", "left_anti")
        .drop("_joined", "block")
    )
    portions = apart.groupBy("component").agg(F.ceil(F.sum(F.octet_length("text")) / (6 * BLOCK_NGRAMS)).cast("int").alias("_portions"))
    apart = apart.join(portions, "component").withColumn("_portion", F.pmod(F.xxhash64(F.lit(1), "_id"), "_portions").cast("int"))
    # Block numbers for each pair of a block and a portion.
    visits = apart.withColumn("_to", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).select(
        "component", (F.col("_to") * F.col("_portions") + F.col("_portion")).alias("block"), "_id", "text"
    )
    hosts = wide.join(portions, "component").withColumn("_portion", F.explode(F.sequence(F.lit(0), F.col("_portions") - 1))).select(
        "component", (F.col("block") * F.col("_portions") + F.col("_portion")).alias("block"), "_id", "text"
    )
    return _linked(visits.unionByName(hosts), size, percent)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of all ``documents`` whose sets of 3-word n-grams are 90% alike."""
    return ngram_components(spark.read.parquet(f"{data_dir}/documents.parquet"), size=3, percent=90)
