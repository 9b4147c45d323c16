"""Byte-pair encoding of whole texts through a trie of their distinct words, and decoding.

A byte-pair encoding can be grown from left to right: the encoding of a prefix
is that of a shorter prefix and one more token, the *last token* of the
prefix. So a word's encoding follows from the last tokens of its prefixes, and
words that begin alike share them. Each task collects the distinct words it has
not met yet and walks their trie depth-first; every node's last token is found
once for all words below it.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from signalframe.llm.tokens import WORD_NORMALIZERS, WORD_PATTERN, tokenizer_file

#: Words that a Python worker keeps before it forgets those that do not recur, and verdicts on neighbouring tokens.
KEPT_WORDS = 300_000
KEPT_VERDICTS = 1_000_000

#: Texts that a worker handles at a time.
TEXTS_AT_A_TIME = 500

#: Lower-case letters and then punctuation without an apostrophe: two pieces that no rule of such a tokenizer changes.
PLAIN_WORD = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in plain)
    letters = {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(others)}
    return [letters[b] for b in range(256)]


class MergeTable:
    """A byte-pair vocabulary: which tokens its merges really build, and which may stand side by side."""

    def __init__(self, vocab: dict[str, int], merges: list, suffix: str):
        self.suffix = suffix
        self.merged: dict[tuple[int, int], int] = {}
        #: Time at which a token comes into being, and the two tokens it is made of.
        self.born = [-1] * (max(vocab.values()) + 1)
        self.parts: list[tuple[int, int] | None] = [None] * len(self.born)
        self.verdicts: dict[int, bool] = {}
        sound = {i for t, i in vocab.items() if len(t.removesuffix(suffix) if suffix else t) == 1}
        for time, merge in enumerate(merges):
            left, right = merge if isinstance(merge, (list, tuple)) else merge.split(" ")
            a, b, token = vocab[left], vocab[right], vocab[left + right]
            if self.parts[token] or max(self.born[a], self.born[b]) >= time:
                raise ValueError("a merge must build a new token from earlier ones")
            self.born[token], self.parts[token] = time, (a, b)
            self.merged[a, b] = time
            if a in sound and b in sound and self._apart(a, b, time):
                sound.add(token)
        #: Tokens inside a word and at its end, by their text; a token that its own text never becomes is in neither.
        self.inner = {t: i for t, i in vocab.items() if i in sound and not (suffix and t.endswith(suffix))}
        self.final = {t.removesuffix(suffix): i for t, i in vocab.items() if i in sound and t.endswith(suffix)} if suffix else self.inner
        self.longest = max(map(len, [*self.inner, *self.final]), default=0)

    def _apart(self, left: int, right: int, until: int) -> bool:
        """Whether no merge before ``until`` crosses the border between two neighbouring tokens.

        The merges inside the tokens are undone, the latest first. Each step
        shows the tokens that met at the border for a time.
        """
        while True:
            crossing = self.merged.get((left, right))
            if crossing is not None and crossing < until:
                return False
            if self.born[left] > self.born[right]:
                until, left = self.born[left], self.parts[left][1]
            elif self.parts[right]:
                # Of equal pairs the left one merges first, so one at the border comes before this one.
                until, right = self.born[right] + 1, self.parts[right][0]
            else:
                return True

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Each distinct word with its tokens, in the order of a depth-first walk through the words' trie.

        Sorted words are the leaves of the trie from left to right. ``last``
        and ``begin`` hold the last token, and where it begins, of every
        prefix on the path to the current leaf, so memory is that of a word.
        """
        verdicts, longest, size = self.verdicts, self.longest, len(self.born)
        last, begin = [-1], [0]
        previous = ""
        for word in sorted(words):
            shared = len(os.path.commonprefix((previous, word)))
            del last[shared + 1 :], begin[shared + 1 :]
            previous = word
            for end in range(len(last), len(word) + 1):
                tokens = self.inner if end < len(word) else self.final
                # Only one of the tokens that end here fits what comes before it.
                for at in range(end - 1, max(0, end - longest) - 1, -1):
                    token = tokens.get(word[at:end])
                    if token is None:
                        continue
                    if not at:
                        break
                    # Does an encoding hold these two side by side?
                    pair = last[at] * size + token
                    verdict = verdicts.get(pair)
                    if verdict is None:
                        verdict = verdicts[pair] = self._apart(last[at], token, len(self.merged))
                    if verdict:
                        break
                else:
                    raise ValueError(f"the vocabulary lacks a character of {word[:100]!r}")
                last.append(token)
                begin.append(at)
            found, at = [], len(word)
            while at:
                found.append(last[at])
                at = begin[at]
            found.reverse()
            yield word, found
            # The end of a word has tokens of its own, which say nothing about words that go on.
            del last[len(word) :], begin[len(word) :]
        if len(verdicts) > KEPT_VERDICTS:
            verdicts.clear()

class TrieEncoder:
    """Encodes texts as the tokenizer of a ``tokenizers`` file with a byte-level byte-pair model does."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("dropout") or model.get("ignore_merges"):
            raise ValueError("a plain byte-pair model is needed")
        self.tokenizer = Tokenizer.from_file(path)
        self.table = MergeTable(model["vocab"], model["merges"], model.get("end_of_word_suffix") or "")
        self.letters = dict(enumerate(byte_letters()))
        self.specials = {x["content"]: x["id"] for x in spec.get("added_tokens", [])}
        self.special = re.compile("|".join(map(re.escape, sorted(self.specials, key=len, reverse=True))) or r"(?!)")
        splits = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
        normalizers = [x["type"] for x in (spec.get("normalizer") or {}).get("normalizers", [])]
        #: Whether white space and case mean nothing to the tokenizer, so that texts can be taken word by word.
        self.by_word = normalizers == WORD_NORMALIZERS and [x["pattern"].get("Regex") for x in splits if x["type"] == "Split"] == [WORD_PATTERN]
        self.kept: dict[bytes, bytes] = {}

    def _pieces(self, text: str) -> list[str]:
        """What the tokenizer's own rules part a text into, in the letters of a byte-level vocabulary."""
        if self.by_word and (plain := PLAIN_WORD.fullmatch(text)):
            word, rest = plain.groups()
            word = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
            return [word, rest] if rest else [word]
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _learn(self, texts: set[bytes]) -> None:
        """Keep the ids of new ``texts``; the pieces of all of them go through one trie."""
        parts: dict[bytes, list[str | int]] = {}
        for data in texts:
            text, at, found = data.decode(), 0, []
            if self.special.search(text):
                for match in self.special.finditer(text):
                    found += [*self._pieces(text[at : match.start()]), self.specials[match[0]]]
                    at = match.end()
            parts[data] = found + self._pieces(text[at:])
        pieces = {p for found in parts.values() for p in found if isinstance(p, str)}
        ids = {piece: struct.pack(f"<{len(x)}i", *x) for piece, x in self.table.encode_words(pieces)}
        for data, found in parts.items():
            self.kept[data] = b"".join(ids[p] if isinstance(p, str) else struct.pack("<i", p) for p in found)

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of each UTF-8 text as packed 32-bit integers, without special tokens added; a null text has none."""
        if self.by_word:
            # Special tokens are matched before letters are lower-cased.
            words = [(t if b"<|" in t else t.lower()).split() if t else [] for t in texts]
        else:
            words = [[t] if t else [] for t in texts]
        distinct = set().union(*words)
        new = distinct.difference(self.kept)
        if len(self.kept) + len(new) > KEPT_WORDS:
            # What recurs is met again in the current texts.
            self.kept = {w: self.kept[w] for w in distinct - new}
        self._learn(new)
        return [b"".join(map(self.kept.__getitem__, found)) for found in words]


@lru_cache(maxsize=2)
def trie_encoder(path: str) -> TrieEncoder:
    """One encoder per tokenizer and Python worker, so the words it keeps serve all tasks of the worker."""
    return TrieEncoder(path)


def encode_texts(docs: DataFrame, text: str = "text", ids: str = "ids", tokenizer: str | None = None) -> DataFrame:
    """Replace ``text`` by ``ids``, its tokens as ``array<int>``; all other columns stay as they are.

    Ids are those of the ``tokenizers`` library without special tokens added.
    A null or empty text has no ids. Each row is encoded on its own, so
    repeated rows and null keys do no harm; an empty table stays empty. An
    existing column named ``ids`` is replaced.
    """
    path = tokenizer_file(tokenizer)
    others = [c for c in docs.columns if c not in (text, ids)]
    schema = T.StructType([*docs.select(*others).schema, T.StructField(ids, T.ArrayType(T.IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = trie_encoder(path)
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_A_TIME):
                part = batch.slice(i, TEXTS_AT_A_TIME)
                packed = encoder.encode(part.column(part.num_columns - 1).to_pylist())
                ends = np.cumsum([0, *map(len, packed)]) // 4
                values = pa.array(np.frombuffer(b"".join(packed), dtype="<i4"))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], lists], schema.names)

    return docs.select(*others, F.col(text).cast("binary").alias(text)).mapInArrow(encode, schema)


def decode_ids(tokens: DataFrame, ids: str = "ids", text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Replace ``ids`` by ``text``, what the tokenizer's file decodes them to, special tokens included.

    A tokenizer without a decoder of its own writes its tokens as they are,
    with a space between. Null ids give an empty text, as no ids do. An
    existing column named ``text`` is replaced.
    """
    path = tokenizer_file(tokenizer)
    others = [c for c in tokens.columns if c not in (text, ids)]
    schema = T.StructType([*tokens.select(*others).schema, T.StructField(text, T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = trie_encoder(path).tokenizer
        size = model.get_vocab_size()
        strings = None if model.decoder else pa.array([model.id_to_token(i) or "" for i in range(size)])
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_A_TIME):
                part = batch.slice(i, TEXTS_AT_A_TIME)
                lists = part.column(part.num_columns - 1)
                if strings is None:
                    texts = pa.array(model.decode_batch([x or [] for x in lists.to_pylist()], skip_special_tokens=False))
                else:
                    written = pa.ListArray.from_arrays(_ends(lists), strings.take(lists.flatten()))
                    texts = pc.binary_join(written, " ")
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], texts], schema.names)

    return tokens.select(*others, ids).mapInArrow(decode, schema)


def _ends(lists: pa.ListArray) -> pa.Array:
    """Offsets of ``lists`` into their flattened values, where null lists are empty."""
    return pa.array(np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))]), pa.int32())


def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all ``documents`` and decode them again: the number of ids, and digests of ids and decoded text."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    encoded = encode_texts(documents).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), "ids")
    return decode_ids(encoded).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
