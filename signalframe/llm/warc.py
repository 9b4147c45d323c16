"""Web archives (WARC 1.1): written with repeated payloads stored once, read back with segments joined."""

from __future__ import annotations

import gzip
import math
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe import workspace

#: Payload bytes per archive file, which is read back as one row.
FILE_BYTES = 32 << 20

#: A record's block is stored in segments of at most so many bytes, its payload in chunks.
SEGMENT_BYTES = 64 << 10
CHUNK_BYTES = 16 << 10

#: Payloads below this size are stored again, as a revisit record would save nothing.
MIN_REVISIT_BYTES = 100

END = b"\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
FIELD = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)\r\n")
SCHEMA = "record_id string, record_type string, page_id long, url string, refers_to long, origin string, segment int, total long, block binary"

#: What a revisit says about itself: the payload is equal to that of the record it refers to.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Repeated payloads that every task may hold, about 200 bytes each.
MOST_HELD = 500_000


def chunked(payload: bytes) -> bytes:
    """``payload`` in HTTP's chunked transfer framing."""
    parts = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body; None if the framing is damaged or cut."""
    parts, at = [], 0
    while (line := body.find(END, at)) >= 0:
        try:
            size = int(body[at:line].split(b";")[0], 16)
        except ValueError:
            return None
        at = line + 2
        if not size:
            return b"".join(parts)
        if body[at + size : at + size + 2] != END:
            return None
        parts.append(body[at : at + size])
        at += size + 2
    return None


def http_payload(block: bytes) -> bytes | None:
    """The payload of a stored HTTP response, its transfer framing decoded."""
    head, found, body = block.partition(b"\r\n\r\n")
    if not found:
        return None
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def _record(kind: str, name: str, date: str, block: bytes, *fields: tuple[str, object]) -> bytes:
    rows = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:page:{name}>"), ("WARC-Date", date), *fields, ("Content-Length", len(block))]
    head = "".join(f"{k}: {v}\r\n" for k, v in rows if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + END + block


def page_records(date: str, name: str, url: str | None, html: bytes, digest: str, refers_to: str | None) -> Iterator[bytes]:
    """The records of a page: a revisit, a response, or the first segment of one and its continuations."""
    about = ("WARC-Target-URI", quote(url, safe="%/:?#[]@!$&'()*+,;=~") if url else None), ("WARC-Payload-Digest", f"sha256:{digest}")
    if refers_to is not None:
        yield _record("revisit", name, date, b"", *about, ("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE))
        return
    block = HTTP_HEAD + chunked(html)
    parts = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    if len(parts) == 1:
        yield _record("response", name, date, block, *about)
        return
    yield _record("response", name, date, parts[0], *about, ("WARC-Segment-Number", 1))
    for n, part in enumerate(parts[1:], 2):
        total = len(block) if n == len(parts) else None
        origin = ("WARC-Segment-Origin-ID", f"<urn:page:{name}>")
        yield _record("continuation", f"{name}:{n}", date, part, ("WARC-Segment-Number", n), origin, ("WARC-Segment-Total-Length", total))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write gzipped archives of ``pages`` (``page_id``, ``url``, ``html``).

    Of equal payloads of at least 100 bytes the page with the smallest id is
    stored, and the others refer to it. A null page has an empty payload. Repeated
    rows are records of their own. There are as many files as the payloads fill.
    """
    # A record's name is its page and the number of its row.
    rows = pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("html"), F.monotonically_increasing_id().alias("_row"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    sizes = F.sum(F.octet_length("html"))
    files = max(1, math.ceil((rows.agg(sizes).first()[0] or 0) / FILE_BYTES))
    first = (
        rows.where(F.octet_length("html") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min(F.struct("page_id", "_row")).alias("_first"), F.count(F.lit(1)).alias("_n"))
        .where("_n > 1")
        .drop("_n")
    )
    first = workspace.reliable_checkpoint(first)
    first = F.broadcast(first) if first.count() <= MOST_HELD else first

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                columns = (c.to_pylist() for c in batch.slice(i, 500).columns)
                out = [r for row in zip(*columns, strict=True) for r in page_records(date, *row)]
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    refers = F.when(F.col("_first.page_id") != F.col("page_id"), F.concat_ws(":", "_first.page_id", "_first._row"))
    (
        rows.join(first, "digest", "left")
        .select(F.concat_ws(":", "page_id", "_row").alias("name"), "url", "html", "digest", refers.alias("refers_to"))
        .repartition(files, "name")
        .mapInArrow(records, "record binary")
        .select(F.col("record").cast("string"))
        .write.option("zlib.compress.level", "BEST_SPEED")
        .text(folder, compression="gzip", lineSep="\r\n\r\n")
    )


def parse_archive(data: bytes) -> Iterator[tuple[dict[bytes, bytes], bytes]]:
    """Header fields (names in lower case) and block of each record of an uncompressed archive."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at) + 4
        fields = {k.lower(): v for k, v in FIELD.findall(data, data.index(END, at) + 2, end)}
        stop = end + int(fields[b"content-length"])
        yield fields, data[end:stop]
        at = stop


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read archives: ``record_id``, ``url``, ``page_id``, ``record_type``, ``refers_to`` and ``payload`` per response or revisit.

    ``page_id`` and ``refers_to`` are null where records are not named after pages.
    Segments are grouped by the record they continue and joined in order. A
    payload is null for revisits and where a segment is missing, the total
    length is wrong or the transfer framing is damaged.
    """
    names = [x.split()[0] for x in SCHEMA.split(", ")]
    types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.binary()]

    def number(value: bytes | None, before: bytes = b"") -> int | None:
        found = re.search(before + rb"(-?\d+)", value or b"")
        return int(found[1]) if found else None

    def parse(batches: Iterator[pa.RecordBatch], segmented: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content").to_pylist():
                rows: list[tuple] = []
                for f, block in parse_archive(gzip.decompress(content)):
                    kind, segment = f[b"warc-type"].decode(), number(f.get(b"warc-segment-number"))
                    if (segment is not None) != segmented or kind not in ("response", "revisit", "continuation"):
                        continue
                    name, url = f[b"warc-record-id"].decode(), f.get(b"warc-target-uri")
                    origin = None if segment is None else f[b"warc-segment-origin-id"].decode() if segment > 1 else name
                    if segment is None:
                        block = None if kind == "revisit" else http_payload(block)
                    page, refers = (number(f.get(k), b"urn:page:") for k in (b"warc-record-id", b"warc-refers-to"))
                    total = number(f.get(b"warc-segment-total-length"))
                    rows.append((name, kind, page, url and url.decode(), refers, origin, segment, total, block))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for i in range(0, b.num_rows, 100) for r in zip(*(c.to_pylist() for c in b.slice(i, 100).columns), strict=True))
        for origin, group in groupby(rows, key=lambda r: r[0]):
            segments = list(group)
            block = b"".join(s[3] for s in segments)
            whole = [s[1] for s in segments] == list(range(1, len(segments) + 1)) and segments[-1][2] == len(block)
            payload = http_payload(block) if whole else None
            values = (origin, number(origin.encode(), b"urn:page:"), segments[0][4], payload)
            columns = [pa.array([v], t) for v, t in zip(values, (pa.string(), pa.int64(), pa.string(), pa.binary()), strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["record_id", "page_id", "url", "payload"])

    # Two passes over the archives, so that no second copy of all payloads is stored.
    files = spark.read.format("binaryFile").load(folder).select("content")
    whole = files.mapInArrow(lambda batches: parse(batches, False), SCHEMA).select(
        "record_id", "url", "page_id", "record_type", "refers_to", F.col("block").alias("payload")
    )
    joined = (
        files.mapInArrow(lambda batches: parse(batches, True), SCHEMA).select("origin", "segment", "total", "block", "url")
        .repartition("origin").sortWithinPartitions("origin", "segment")
        .mapInArrow(join, "record_id string, page_id long, url string, payload binary")
    )
    return whole.unionByName(joined.select("record_id", "url", "page_id", F.lit("response").alias("record_type"), F.lit(None).cast("long").alias("refers_to"), "payload"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all ``pages``, read the archives back and report every page's payload and record."""
    folder = f"{workspace.run_folder(spark, 'warc')}/archives"
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    read = read_archives(spark, folder).select(
        "page_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest")
    )
    read = workspace.reliable_checkpoint(read)
    stored = read.where("record_type = 'response'")
    revisits = read.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest")
    origin = stored.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    return stored.unionByName(revisits.join(origin, "refers_to", "left")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
