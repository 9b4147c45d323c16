"""Token ids in length-delimited binary record files, with an offset index.

A record is framed as

    length      8 bytes   of the payload, little-endian
    checksum    4 bytes   masked CRC-32 of the length
    payload               key (8 bytes), bytes per id (1 byte), ids
    checksum    4 bytes   masked CRC-32 of the payload
    newline     1 byte

Files are written by Spark's own writer, so their commit survives lost
executors and any file system that Spark reaches will do. Each file holds a range
of keys, in order. The index has one row per record
with its file, byte offset and length, so a shuffled read fetches single
records.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe import workspace
from signalframe.llm.tokens import encoder, tokenizer_file
from signalframe.operators.sampling import running_total

#: Text bytes per file; a file is read back as one row, so it must fit a task's memory.
FILE_TEXT_BYTES = 32 << 20

MASK_DELTA = 0xA282EAD8
HEADER, HEADER_BYTES = "<QI", 12
CHECK, CHECK_BYTES = "<I", 4
KEY, KEY_BYTES = "<qB", 9

INDEX_SCHEMA = "key long, file string, offset long, length long, start_in_file long, n_tokens long, ids_crc32 long"


def masked_crc(data: bytes | memoryview) -> int:
    """CRC-32, rotated and shifted, so that data which holds checksums gets a sound one itself."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack(CHECK, masked_crc(length)), payload, struct.pack(CHECK, masked_crc(payload))))


def unframe(data: bytes | memoryview) -> Iterator[tuple[int, memoryview]]:
    """Offset and payload of each record; a damaged record raises ValueError."""
    view, at = memoryview(data), 0
    while at < len(view):
        try:
            length, check = struct.unpack_from(HEADER, view, at)
            begin = at + HEADER_BYTES
            if masked_crc(view[at : at + 8]) != check:
                raise ValueError(f"damaged length at byte {at}")
            payload = view[begin : begin + length]
            if masked_crc(payload) != struct.unpack_from(CHECK, view, begin + length)[0]:
                raise ValueError(f"damaged record at byte {at}")
        except struct.error as e:
            raise ValueError(f"cut record at byte {at}") from e
        yield at, payload
        at = begin + length + CHECK_BYTES + 1


def crc_of_ids(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def write_records(
    docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text", end_id: int = 1, tokenizer: str | None = None
) -> None:
    """Encode every text, append ``end_id`` and write the record files in ascending key order.

    A null or empty text gives a record of the end id alone. Keys must not be
    null; rows with equal keys each get a record. An empty table gives an
    empty folder.
    """
    path = tokenizer_file(tokenizer)
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(path)
        last = np.array([end_id], dtype=enc.dtype).tobytes()
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                ids = enc.encode(part.column("text").to_pylist())
                keys = part.column("key").to_pylist()
                out = [frame(struct.pack(KEY, k, enc.dtype.itemsize) + x + last) for k, x in zip(keys, ids, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    (
        rows.repartitionByRange(max(1, math.ceil(size / FILE_TEXT_BYTES)), "key")
        .sortWithinPartitions("key")
        .mapInArrow(records, "record binary")
        .select(F.col("record").cast("string").alias("value"))
        .write.text(folder, lineSep="\n")
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read all record files, verify their checksums and return the index rows."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in INDEX_SCHEMA.split(", ")]
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                start, rows = 0, []
                for at, payload in unframe(content.as_buffer()):
                    key, width = struct.unpack_from(KEY, payload)
                    ids = np.frombuffer(payload[KEY_BYTES :], dtype=f"<u{width}")
                    size = len(payload) + HEADER_BYTES + CHECK_BYTES
                    rows.append((key, path, at, size, start, len(ids), crc_of_ids(ids)))
                    start += len(ids)
                if rows:
                    columns = list(zip(*rows, strict=True))
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(scan, INDEX_SCHEMA)


def read_records(spark: SparkSession, folder: str, index: DataFrame) -> DataFrame:
    """Fetch the records that ``index`` rows name, by offset: ``key`` and the framed ``record``."""
    files = spark.read.format("binaryFile").load(folder).select(F.col("path").alias("file"), "content")
    record = F.expr("substring(content, cast(offset + 1 as int), cast(length as int))")
    return index.join(files, "file").select("key", record.alias("record"))


def token_offsets(index: DataFrame) -> DataFrame:
    """Add ``start``: the number of ids in all records before this one.

    Files come in the order of their keys; their names stop sorting that way
    beyond 99,999 files.
    """
    per_file = index.groupBy("file").agg(F.sum("n_tokens").alias("_n"), F.min("key").alias("_first"))
    before = running_total(per_file, [], ["_first", "file"], "_n").select("file", "_before")
    return index.join(before, "file").withColumn("start", F.col("_before") + F.col("start_in_file")).drop("_before")


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all ``documents`` to record files and report what the files hold.

    One row per document: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` (with the end id), ``ids_crc32``, and the record's place.
    """
    run = workspace.run_folder(spark, "token-records")
    write_records(spark.read.parquet(f"{data_dir}/documents.parquet"), f"{run}/records")
    index = workspace.write_table(read_index(spark, f"{run}/records"), f"{run}/index")
    return token_offsets(index).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", "ids_crc32", "file", "offset", "length"
    )
