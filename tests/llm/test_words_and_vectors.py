"""Spelling groups, byte-pair encoding by a trie and whitening, against plain versions over small made-up tables."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from signalframe.llm import bpe_trie, count_trie, spellings, whitening
from signalframe.llm.tokens import tokenizer_file

ODD_TEXTS = [None, "", " \n\t", "İ. İ", "á é.", "<|endoftext|>A<|endoftext|> b <|ENDOFTEXT|>", "x" * 3_000, "it's 42, don't", "中文 한국어 ١2", "Σας"]


def random_texts(letters: str, count: int, seed: int = 1) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice(letters) for _ in range(draw.randint(0, 40))) for _ in range(count)]


# --- byte-pair encoding


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_trie_gives_the_librarys_ids(name):
    path = os.path.join(os.path.dirname(tokenizer_file()), name)
    library, encoder = Tokenizer.from_file(path), bpe_trie.TrieEncoder(path)
    texts = [t or "" for t in ODD_TEXTS] + random_texts("aaaabbcdeth'st.,!?İıÉéßΣσς 0١2 \t\n ́-<|>ç中한💥", 3_000)
    got = [np.frombuffer(x, "<i4").tolist() for x in encoder.encode([t.encode() for t in texts])]
    assert got == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr(bpe_trie, "KEPT_WORDS", 5)
    encoder = bpe_trie.TrieEncoder(tokenizer_file())
    texts = [t.encode() for t in random_texts("abc ", 50)]
    assert [encoder.encode([t])[0] for t in texts] == bpe_trie.TrieEncoder(tokenizer_file()).encode(texts)


def test_encoded_tables(spark):
    """Other columns stay, whatever their names; repeated rows, null keys and an empty table do no harm."""
    rows = [(None if i == 2 else i, t, "x") for i, t in enumerate(ODD_TEXTS)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, size string")
    library = Tokenizer.from_file(tokenizer_file())
    encoded = bpe_trie.encode_texts(docs)
    assert encoded.columns == ["doc_id", "size", "ids"]
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in ODD_TEXTS] * 2
    assert sorted(r["ids"] for r in encoded.collect()) == sorted(ids)
    decoded = sorted(r["text"] for r in bpe_trie.decode_ids(encoded).collect())
    assert decoded == sorted(library.decode(x, skip_special_tokens=False) for x in ids)
    assert bpe_trie.decode_ids(bpe_trie.encode_texts(docs.limit(0))).collect() == []


# --- spelling groups


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_groups(texts: list[str | None]) -> dict[str, tuple]:
    runs = (r for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n = {w: c for w, c in Counter(r.translate(lower) for r in runs).items() if len(w) >= 5 and c >= 3}
    others = {w: [x for x in n if near(w, x)] for w in n}
    best = {w: min(x, key=lambda v: (-n[v], v)) if x else None for w, x in others.items()}
    form = {w: b if b and n[b] >= 2 * n[w] else None for w, b in best.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(others[w]), n[form[w]] if form[w] else None) for w in n}


@pytest.mark.parametrize("range_words", [50_000, 40])
def test_spelling_groups(spark, monkeypatch, range_words):
    """Ties, accents, very long words, other alphabets and null texts; also with the trie cut into many ranges."""
    monkeypatch.setattr(spellings, "RANGE_WORDS", range_words)
    draw = random.Random(3)
    words = ["".join(draw.choice("abÉe") for _ in range(draw.randint(4, 7))) for _ in range(400)]
    texts = [None, "", "中文 ÷×÷×÷ " * 3, *[("q" * 50 + x + " ") * 3 for x in ("", "q", "r", "rr")]]
    texts += [" ".join(draw.choices(words, k=60)) for _ in range(60)]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = {r["word"]: tuple(r)[1:] for r in spellings.spelling_groups(docs).collect()}
    assert got == plain_groups(texts)
    assert sum(v[0] is not None for v in got.values()) > 20
    assert spellings.spelling_groups(docs.limit(0)).collect() == []


def test_words_that_search_do_not_pair_with_each_other():
    draw = random.Random(5)
    words = sorted({bytes(draw.choice(b"abe") for _ in range(draw.randint(5, 8))) for _ in range(300)})
    searching = np.array([draw.random() < 0.4 for _ in words])
    found = sorted(
        tuple(sorted(p)) for last in (False, True) for x, y in count_trie.CountTrie(words, searching, last).pairs() for p in zip(x.tolist(), y.tolist())
    )
    some = range(len(words))
    assert found == [(i, j) for i in some for j in some if i < j and near(words[i].decode(), words[j].decode()) and not (searching[i] and searching[j])]


# --- whitening


def test_whitening_against_floating_point(spark):
    """Equal vectors count once in the fit; null, infinite and short vectors are left out; keys may repeat or be null."""
    draw = np.random.default_rng(7)
    vectors = (draw.normal(size=(300, 5)) @ draw.normal(size=(5, 5))).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(i, vectors[0]) for i in (0, 0, None)]
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0]), (902, [float("nan")] * 5), (903, [float("inf")] * 5), (904, [1.0]), (905, [])]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, n int")
    got = whitening.whitened_components(table, components=3).toPandas()
    assert len(got) == 3 * len(rows) and got["identity_error"].max() < 1e-9 and set(got["n"]) == {300}
    x = np.floor(np.array(vectors) * 64).astype(np.int64) + 1_000_000
    assert len(np.unique(x, axis=0)) == 300
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    for component in (1, 2, 3):
        rows_of = got[(got["component"] == component) & (got["vec_id"] > 0)].sort_values("vec_id")
        wanted = (x - x.mean(axis=0))[1:] @ axes[:, -component] / np.sqrt(values[-component])
        assert np.allclose(np.abs(rows_of["whitened"]), np.abs(wanted), atol=1e-7)
        assert np.allclose(rows_of["explained"], values[-component] / values.sum())
        assert [int(d) for d in rows_of["deviation"]] == ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1)[1:].tolist()


def test_whitening_without_variance(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whitened_components(table).collect() == []
    assert whitening.whitened_components(table.limit(0)).collect() == []


def test_huge_entries_stay_exact():
    values = np.array([[1 << 40, 3], [-(1 << 41), 5]], dtype=np.int64)
    squares = whitening.pair_squares(values)
    assert squares[0, 0] == (1 << 80) + (1 << 82)
    assert squares[0, 1] == ((1 << 40) + 3) ** 2 + (5 - (1 << 41)) ** 2
