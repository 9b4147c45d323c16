"""Token ids of whole texts, encoded word by word with a bounded cache.

A corpus repeats its words, so most words need no tokenizer call. This is
exact only for a tokenizer whose pieces never cross white space, which
``WordEncoder`` reads from the tokenizer's own description; with any other
tokenizer it encodes whole texts.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
from tokenizers import Tokenizer

#: The split pattern and normalizers of tokenizers that drop white space and case.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_NORMALIZERS = ["NFC", "Replace", "Lowercase"]

#: Punctuation that forms a piece of its own after a letter or digit.
TRAILING = b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'

#: Words kept per Python worker, about 150 bytes each; beyond it the cache starts anew.
CACHED_WORDS = 350_000


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the 49k word tokenizer in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Encodes UTF-8 texts to packed little-endian ids of ``dtype``."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        splits = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
        patterns = [x["pattern"].get("Regex") for x in splits if x["type"] == "Split"]
        normalizers = [x["type"] for x in (spec.get("normalizer") or {}).get("normalizers", [])]
        self.specials = {x["content"]: x["id"] for x in spec.get("added_tokens", [])}
        self.by_word = (
            patterns == [WORD_PATTERN]
            and normalizers == WORD_NORMALIZERS
            and bool(self.specials)
            and all(x.startswith("<|") and not x.split()[1:] for x in self.specials)
        )
        self.cache: dict[bytes, bytes] = {}
        if self.by_word:
            # Lower-case letters need no normalizing or splitting, only to be kept apart.
            apart = {"type": "Split", "pattern": {"String": " "}, "behavior": "Removed", "invert": False}
            plain = spec | {"normalizer": None, "pre_tokenizer": {"type": "Sequence", "pretokenizers": [apart, splits[-1]]}}
            self.letters = Tokenizer.from_str(json.dumps(plain))

    def _pack(self, ids: list[int]) -> bytes:
        return np.array(ids, dtype=self.dtype).tobytes()

    def _whole(self, text: str) -> bytes:
        return self._pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_new(self, words: list[bytes]) -> None:
        """Fill the cache for ``words``: many per call, kept apart by a special token."""
        texts = [w.decode() for w in words]
        plain = [t.isalpha() and t == t.lower() and is_normalized("NFC", t) for t in texts]
        for tokenizer, wanted in ((self.letters, True), (self.tokenizer, False)):
            chosen = [i for i, p in enumerate(plain) if p == wanted]
            for at in range(0, len(chosen), 2_000):
                part = chosen[at : at + 2_000]
                self._encode_apart(tokenizer, [words[i] for i in part], [texts[i] for i in part])

    def _encode_apart(self, tokenizer: Tokenizer, words: list[bytes], texts: list[str]) -> None:
        mark, mark_id = next(iter(self.specials.items()))
        width = self.dtype.itemsize
        packed = np.array(tokenizer.encode(mark.join(texts), add_special_tokens=False).ids, dtype=self.dtype)
        ends = [*(np.flatnonzero(packed == mark_id) * width).tolist(), len(packed) * width]
        data, at = packed.tobytes(), 0
        for word, end in zip(words, ends, strict=True):
            self.cache[word] = data[at:end]
            at = end + width

    def _learn(self, words: set[bytes]) -> None:
        cores: dict[bytes, tuple[bytes, bytes]] = {}
        plain: set[bytes] = set()
        for word in words:
            if b"<|" in word:
                self.cache[word] = self._whole(word.decode())
                continue
            # A letter that ends in a combining mark when lower-cased, as İ does, is one piece with the punctuation.
            core = word.rstrip(TRAILING)
            if core and core != word and b"'" not in word and (core[-1:].isalnum() or core.decode().lower()[-1].isalpha()):
                cores[word] = core, word[len(core) :]
                plain.update(cores[word])
            else:
                plain.add(word)
        self._encode_new([w for w in plain if w not in self.cache])
        for word, (core, rest) in cores.items():
            self.cache[word] = self.cache[core] + self.cache[rest]

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Packed ids of each text, without special tokens added; a null text has none."""
        if not self.by_word:
            return [self._whole(t.decode()) if t else b"" for t in texts]
        out = []
        for text in texts:
            text = text or b""
            # Special tokens are matched before letters are lower-cased.
            words = text.split() if b"<|" in text else text.lower().split()
            found = list(map(self.cache.get, words))
            gaps = [i for i, ids in enumerate(found) if ids is None]
            if gaps:
                new = {words[i] for i in gaps}
                if len(self.cache) + len(new) > CACHED_WORDS:
                    self.cache.clear()
                self._learn(new)
                for i in gaps:
                    found[i] = self.cache[words[i]]
            out.append(b"".join(found))
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder per tokenizer and Python worker, so its cache serves all of a worker's tasks."""
    return WordEncoder(path)
