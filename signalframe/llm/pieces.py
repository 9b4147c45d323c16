"""Encode texts into a byte-pair model's pieces, exactly as the model does, giant texts in parallel.

Pieces are the model's encoding of a text just when each two neighbours are
the model's encoding of what they spell. So the encoding is the one path of
fitting neighbours through the text, and a stretch of text acts on it as a
matrix over the max-plus semiring: entry ``[i, j]`` is 0 if such a path leads
from the ``i``-th piece that can lie across its start to the ``j``-th that can
lie across its end, else minus infinity. Matrices of neighbouring chunks
combine associatively. Once the pieces across the borders are known, each
chunk encodes what lies between them.

Pieces do not continue over a space after a word, so each word is encoded once
and then looked up; the matrix only deals with the words at a chunk's ends.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import filterfalse, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe import workspace

SPACE = "▁"
#: Stands for a space mark that is itself in the text; no valid text holds this code point.
MARK_IN_TEXT = "\udc81"
#: Characters per chunk; longer texts are divided.
CHUNK_CHARS = 32_768
#: Words kept per Python worker, and pairs of pieces.
CACHED_WORDS = 700_000
CACHED_PAIRS = 200_000
#: No piece lies across the ends of these: a word with the spaces before it, other spaces, and characters that only stand alone.
ALONE = frozenset(("\n", MARK_IN_TEXT))
WORD = re.compile(f"{SPACE}*[^{SPACE}\n{MARK_IN_TEXT}]+|{SPACE}+|\n|{MARK_IN_TEXT}")
WORD_START = re.compile(f"(?<=[^{SPACE}]){SPACE}|\n|{MARK_IN_TEXT}")


def model_file(path: str | None = None) -> str:
    """``path``, or the 32k piece model in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceModel:
    """A byte-pair model whose pieces hold no space after a word and no line end."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.model.get_piece_size()
        text = [self.model.id_to_piece(i) for i in range(size)]
        self.bytes = {int(text[i][3:5], 16): i for i in range(size) if self.model.is_byte(i)}
        byte_of = {i: b for b, i in self.bytes.items()}
        self.pieces = {t: i for i, t in enumerate(text) if not (i in byte_of or self.model.is_control(i) or self.model.is_unknown(i))}
        if len(self.bytes) < 256 or any("\n" in t or SPACE in t.lstrip(SPACE) for t in self.pieces):
            raise ValueError(f"{path}: needs a piece for every byte, and none across words or lines")
        self.longest = max(map(len, self.pieces))
        self.as_bytes = [bytes((byte_of[i],)) if i in byte_of else t.replace(SPACE, " ").encode() for i, t in enumerate(text)]
        self.words: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def learn(self, words: set[str]) -> None:
        """Encode new words by the model, many per call, kept apart by line ends."""
        for mark in words & ALONE:
            char = SPACE if mark == MARK_IN_TEXT else mark
            self.words[mark] = np.array([self.bytes[b] for b in char.encode()], dtype="<u4").tobytes()
        plain = list(words - ALONE)
        for i in range(0, len(plain), 2_000):
            part = plain[i : i + 2_000]
            # The model puts a space before the first line end.
            found = np.array(self.model.encode("\n" + "\n".join(part))[1:], dtype="<u4")
            ends = [*(4 * np.flatnonzero(found == self.bytes[10])).tolist(), 4 * len(found)]
            data = found.tobytes()
            for w, start, end in zip(part, ends, ends[1:], strict=False):
                self.words[w] = data[start + 4 : end]

    def encode(self, text: str) -> bytes:
        """Packed ids of a marked text."""
        words = WORD.findall(text)
        new = set(filterfalse(self.words.__contains__, words))
        if new:
            if len(self.words) + len(new) > CACHED_WORDS:
                self.words.clear()
                new = set(words)
            self.learn(new)
        return b"".join(map(self.words.__getitem__, words))

    def fits(self, a: str, b: str) -> bool:
        """Whether the model encodes ``a + b`` as the pieces ``a`` and ``b``; ``a`` may be empty."""
        if b in ALONE:
            return True
        a = "" if a in ALONE else a
        known = self.pairs.get((a, b))
        if known is None:
            if len(self.pairs) >= CACHED_PAIRS:
                self.pairs.clear()
            ids = [i for t in (a, b) if t for i in ([self.pieces[t]] if t in self.pieces else map(self.bytes.get, t.encode()))]
            known = self.pairs[a, b] = self.model.encode("\n" + a + b)[2:] == ids
        return known

    def across(self, text: str, at: int) -> list[tuple[int, int]]:
        """Start and end of each piece that can hold the character before ``at``; at 0, an empty one."""
        if not at:
            return [(0, 0)]
        n = self.longest
        spans = ((i, j) for i in range(max(0, at - n), at) for j in range(at, min(len(text), i + n) + 1))
        return [(i, j) for i, j in spans if j == i + 1 or text[i:j] in self.pieces]

    def transfer(self, text: str, begin: int, end: int) -> np.ndarray:
        """The max-plus matrix of ``text[begin:end]``; ``longest`` characters around it are looked at, where there are any."""
        starts, goals = self.across(text, begin), {span: j for j, span in enumerate(self.across(text, end))}
        out = np.full((len(starts), len(goals)), -np.inf, dtype=np.float16)
        # Pieces that end at a position, each with the starts that lead to it as bits.
        ended: dict[int, dict[str, int]] = {}

        def reach(i: int, j: int, bits: int) -> None:
            if j >= end:
                out[[k for k in range(len(starts)) if bits >> k & 1], goals[i, j]] = 0.0
            else:
                there = ended.setdefault(j, {})
                there[text[i:j]] = there.get(text[i:j], 0) | bits

        for k, (i, j) in enumerate(starts):
            reach(i, j, 1 << k)
        first = WORD_START.search(text, begin, end)
        last = max(text.rfind(c, begin, end) for c in (SPACE, *ALONE))
        while last > begin and text[last] == SPACE == text[last - 1]:
            last -= 1
        at = begin
        while at < end:
            before = ended.pop(at, None)
            if first and at == first.start() < last:
                # Whatever lies between two starts of words has one encoding.
                bits = 0
                for x in (before or {}).values():
                    bits |= x
                at, before = last, {"": bits}
            if before:
                for j in range(at + 1, min(len(text), at + self.longest) + 1):
                    piece = text[at:j]
                    if j == at + 1 or piece in self.pieces:
                        bits = 0
                        for a, x in before.items():
                            if x & ~bits and self.fits(a, piece):
                                bits |= x
                        if bits:
                            reach(at, j, bits)
            at += 1
        return out

    def between(self, text: str, begin: int, end: int, enter: int, leave: int) -> bytes:
        """Packed ids from the ``enter``-th piece across ``begin`` to the ``leave``-th across ``end``, the first not included."""
        return self.encode(text[self.across(text, begin)[enter][1] : self.across(text, end)[leave][1]])

    def decode(self, ids: bytes, first: bool = True) -> bytes:
        """UTF-8 text of packed ids, without the space that the model puts before a text's ``first`` piece."""
        return b"".join(map(self.as_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))[first:]


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def marked(text: str) -> str:
    """The text with spaces as space marks."""
    return text.replace(SPACE, MARK_IN_TEXT).replace(" ", SPACE)


def compose(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus product: the matrix of two neighbouring stretches."""
    return (a[:, :, None] + b[None, :, :]).max(axis=1)


def borders(matrices: list[np.ndarray]) -> list[int]:
    """Which of its possible pieces lies across the end of each chunk but the last.

    Products over the chunks that follow each border are built from the end,
    then the path is fixed from the start.
    """
    if len(matrices) < 2:
        return []
    after = [matrices[-1].max(axis=1, keepdims=True)]  # the path ends with the text
    for matrix in matrices[-2:0:-1]:
        after.append(compose(matrix, after[-1]))
    state, out = 0, []
    for matrix, rest in zip(matrices[:-1], reversed(after), strict=True):
        state = int(np.argmax(matrix[state] + rest[:, 0]))
        out.append(state)
    return out


CHUNKS = "_id long, chunk int, size int, body string"
ENCODED = "_id long, chunk int, ids binary"


def encode_pieces(docs: DataFrame, key: str = "doc_id", text: str = "text", model: str | None = None) -> DataFrame:
    """Encode every text: ``key``, ``chunk`` and its packed 32-bit ``ids``.

    The ids are the model's own, save that a space mark in the text itself is
    written as bytes, so that it does not come back as a space. Texts of up to
    32,768 characters are one chunk 0; longer ones have more, whose ids follow
    each other. A null or empty text has one chunk without ids. ``key`` must
    be unique and not null.
    """
    path = model_file(model)
    docs = docs.select(F.col(key).cast("long").alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    giant = F.char_length("_text") > CHUNK_CHARS

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = piece_model(path)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                ids = [m.encode(marked(" " + t)) if t else b"" for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([0] * len(ids), pa.int32()), pa.array(ids, pa.binary())], ["_id", "chunk", "ids"])

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        around = piece_model(path).longest
        for batch in batches:
            for name, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                body = " " + body
                for n, at in enumerate(range(0, len(body), CHUNK_CHARS)):
                    size = min(CHUNK_CHARS, len(body) - at)
                    row = [[name], [n], [size], [body[max(0, at - around) : at + size + around]]]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(row, (pa.int64(), pa.int32(), pa.int32(), pa.string()))], ["_id", "chunk", "size", "body"])

    def stretches(batch: pa.RecordBatch, around: int) -> Iterator[tuple[str, int, int]]:
        """Each chunk's marked text, and where in it the chunk begins and ends."""
        for n, size, body in zip(*(batch.column(c).to_pylist() for c in ("chunk", "size", "body")), strict=True):
            begin = around if n else 0
            yield marked(body), begin, begin + size

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = piece_model(path)
        for batch in batches:
            found = [m.transfer(*x).tobytes() for x in stretches(batch, m.longest)]
            yield pa.RecordBatch.from_arrays([batch.column("_id"), batch.column("chunk"), pa.array(found, pa.binary())], ["_id", "chunk", "matrix"])

    def fix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True))
        for name, group in groupby(rows, key=lambda r: r[0]):
            chain, width = [], 1
            for r in group:
                chain.append(np.frombuffer(r[2], np.float16).reshape(width, -1))
                width = chain[-1].shape[1]
            across = [0, *borders(chain), 0]
            columns = [[name] * len(chain), range(len(chain)), across[:-1], across[1:]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), *[pa.int32()] * 3))], ["_id", "chunk", "enter", "leave"])

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = piece_model(path)
        for batch in batches:
            pieces = zip(batch.column("enter").to_pylist(), batch.column("leave").to_pylist(), strict=True)
            ids = [m.between(*x, *p) for x, p in zip(stretches(batch, m.longest), pieces, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("_id"), batch.column("chunk"), pa.array(ids, pa.binary())], ["_id", "chunk", "ids"])

    short = docs.where(~giant).mapInArrow(encode, ENCODED)
    folder = workspace.run_folder(docs.sparkSession, "pieces")
    chunks = workspace.write_table(docs.where(giant).mapInArrow(divide, CHUNKS).repartition("_id", "chunk"), f"{folder}/chunks")
    # A text's matrices are a small part of its size, and a text is one row.
    chained = chunks.mapInArrow(matrices, "_id long, chunk int, matrix binary").repartition("_id").sortWithinPartitions("_id", "chunk")
    fixed = chained.mapInArrow(fix, "_id long, chunk int, enter int, leave int")
    return short.unionByName(chunks.join(fixed, ["_id", "chunk"]).mapInArrow(trace, ENCODED)).withColumnRenamed("_id", key)


def joined_crc(first: int, second: int, size: int) -> int:
    """CRC-32 of two byte strings in a row, from the CRC-32 of each and the second one's size."""
    zeros = bytes(size)
    return zlib.crc32(zeros, first) ^ zlib.crc32(zeros) ^ second


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all ``documents`` and decode them again: one row per document.

    ``n_pieces`` counts the ids and ``decoded_chars`` the code points that they
    decode to. ``ids_crc32`` is the CRC-32 of the ids as little-endian 32-bit
    integers, ``decoded_crc32`` that of the decoded text in UTF-8.
    """
    path = model_file()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return decoded_pieces(encode_pieces(docs), path)


def decoded_pieces(encoded: DataFrame, path: str) -> DataFrame:
    """Counts and checksums of the ids in ``encoded`` and of their text, as ``encoded_documents`` describes them."""
    names = ["doc_id", "chunk", "pieces", "chars", "size", "ids_crc", "text_crc"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = piece_model(path)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                ids = part.column("ids").to_pylist()
                texts = [m.decode(x, n == 0) for x, n in zip(ids, part.column("chunk").to_pylist(), strict=True)]
                columns = [[len(x) // 4 for x in ids], [len(t.decode()) for t in texts], map(len, texts), map(zlib.crc32, ids), map(zlib.crc32, texts)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("chunk"), *(pa.array(c, pa.int64()) for c in columns)], names)

    def table(rows: list[tuple[int, ...]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], out)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True))
        found = []
        for name, group in groupby(rows, key=lambda r: r[0]):
            n_pieces = n_chars = ids_crc = text_crc = 0
            for _, _, pieces, chars, size, ids, text in group:
                n_pieces, n_chars = n_pieces + pieces, n_chars + chars
                ids_crc, text_crc = joined_crc(ids_crc, ids, 4 * pieces), joined_crc(text_crc, text, size)
            found.append((name, n_pieces, n_chars, ids_crc, text_crc))
            if len(found) == 10_000:
                yield table(found)
                found = []
        if found:
            yield table(found)

    out = ["doc_id", "n_pieces", "decoded_chars", "ids_crc32", "decoded_crc32"]
    decoded = encoded.mapInArrow(decode, "doc_id long, chunk int, " + ", ".join(f"{c} long" for c in names[2:]))
    return decoded.repartition("doc_id").sortWithinPartitions("doc_id", "chunk").mapInArrow(join, ", ".join(f"{c} long" for c in out))
