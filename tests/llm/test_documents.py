"""Operators on documents, against brute-force versions over small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from signalframe.llm import exact_dedup, line_rules, ngram_join, packing, pieces, quality, records
from signalframe.llm.ngram_trie import jaccard_groups
from signalframe.llm.tokens import encoder, tokenizer_file

LONG = " ".join(f"word{i}" for i in range(3_000))
TEXTS = [None, "", " \n", "one", "Two words", "a b c", "A  b\nc", LONG, LONG + " end", LONG.upper(), "é <|endoftext|> it's.", "x" * 9_000, LONG]
SCHEMA = "doc_id long, text string, lang string, source string, length string, key long"


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with nulls in other columns and columns named like the operators' own."""
    rows = [(i * 7, t, None if i % 3 else "en", None if i % 2 else "s", "x", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def token_ids() -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return {i * 7: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(TEXTS)}


def test_records_hold_every_text_in_order(spark, docs, empty, tmp_path):
    records.write_records(docs, f"{tmp_path}/a")
    index = records.read_index(spark, f"{tmp_path}/a").persist()
    rows = records.token_offsets(index).orderBy("key").collect()
    start = 0
    for row, (key, ids) in zip(rows, token_ids().items(), strict=True):
        crc = records.crc_of_ids(np.array(ids))
        assert (row["key"], row["start"], row["n_tokens"], row["ids_crc32"]) == (key, start, len(ids), crc)
        start += len(ids)
    one = records.read_records(spark, f"{tmp_path}/a", index.where("key = 35")).first()["record"]
    assert len(list(records.unframe(bytes(one) + b"\n"))) == 1
    records.write_records(empty, f"{tmp_path}/b")
    assert records.read_index(spark, f"{tmp_path}/b").count() == 0


def test_files_count_in_the_order_of_their_keys(spark):
    """File names need not sort like the keys in them."""
    rows = [(key, f"part-{99_998 + key}", 0, 10) for key in range(4)]
    index = spark.createDataFrame(rows, "key long, file string, start_in_file long, n_tokens long")
    assert [r["start"] for r in records.token_offsets(index).orderBy("key").collect()] == [0, 10, 20, 30]


def test_words_are_encoded_as_the_library_does():
    draw = random.Random(4)
    texts = ["".join(draw.choices("abİıÉß.,!'-\u0301 \n1٢Σ", k=20)) for _ in range(3_000)] + ["İ.", "x İ!"]
    library, words = Tokenizer.from_file(tokenizer_file()), encoder(tokenizer_file())
    got = [np.frombuffer(x, words.dtype).tolist() for x in words.encode([t.encode() for t in texts])]
    assert got == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_damaged_records_are_noticed():
    data = bytearray(records.frame(b"payload") + b"\n")
    data[14] ^= 1  # deliberately corrupted
    with pytest.raises(ValueError, match="damaged"):
        list(records.unframe(bytes(data)))


def test_packing_places_every_piece_once(docs, empty):
    rows = packing.pack(packing.token_pieces(docs, budget=256), budget=256).orderBy("sequence_id", "offset").collect()
    assert sum(r["length"] for r in rows) == sum(map(len, token_ids().values()))
    end: dict[int, int] = {}
    for r in rows:
        assert r["offset"] == end.get(r["sequence_id"], 0)
        end[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(end.values()) <= 256
    assert packing.pack(packing.token_pieces(empty)).count() == 0


def test_packing_plan_is_close_to_the_least_number_of_sequences():
    lengths = np.clip(np.random.default_rng(1).lognormal(6.8, 1, 100_000), 1, 4096).astype(int)
    histogram = {n: int(c) for n, c in enumerate(np.bincount(lengths)) if c}
    assert packing.plan_packing(histogram).n_sequences <= 1.01 * lengths.sum() / 4096


def test_exact_copies(docs, empty):
    def same(text: str | None) -> str:
        return re.sub(r"[\x20\x09-\x0D]", "", text or "")

    rows = {r["doc_id"]: r for r in exact_dedup.mark_copies(docs).collect()}
    for i, t in enumerate(TEXTS):
        group = [j for j, u in enumerate(TEXTS) if same(u) == same(t)]
        keep = min(group, key=lambda j: (-len(TEXTS[j] or ""), j)) * 7
        digest = hashlib.sha256(same(t).encode()).hexdigest()
        row = rows[i * 7]
        assert (row["keep_id"], row["group_size"], row["kept"], row["text_sha256"]) == (keep, len(group), keep == i * 7, digest)
    assert exact_dedup.mark_copies(empty).count() == 0


@pytest.mark.parametrize("block", [10**9, 500])
def test_ngram_components_match_all_pairs(docs, empty, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", block)
    sets = {}
    for i, t in enumerate(TEXTS):
        words = (t or "").lower().split()
        sets[i * 7] = {tuple(words[j : j + 3]) for j in range(max(1, len(words) - 2))} if words else set()
    label = {k: k for k in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 10 * len(sets[a] & sets[b]) >= 9 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = {k: low if v == high else v for k, v in label.items()}
    rows = ngram_join.ngram_components(docs, size=3, percent=90).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {k: (len(s), label[k]) for k, s in sets.items()}
    assert ngram_join.ngram_components(empty).count() == 0


def test_prefix_tree_finds_every_link():
    rng = np.random.default_rng(0)
    for _ in range(100):
        base = rng.choice(200, size=40, replace=False).astype(np.uint64)
        sets = [np.unique(base[rng.random(40) > rng.choice([0.0, 0.05, 0.3])]) for _ in range(12)]
        label = list(range(12))
        for i, j in combinations(range(12), 2):
            common = len(np.intersect1d(sets[i], sets[j]))
            if 100 * common >= 80 * (len(sets[i]) + len(sets[j]) - common):
                label = [label[i] if x == label[j] else x for x in label]
        found = jaccard_groups(sets, 80)
        assert all((found[i] == found[j]) == (label[i] == label[j]) for i, j in combinations(range(12), 2))


def test_line_rules_remove_boilerplate(spark, empty):
    own = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(40)]
    shared = "\n".join(" ".join(f"menu{k}x{j}" for j in range(60)) for k in range(5))
    rows = [(i, own[i] + ("\n" + shared if i < 20 else ""), None, "s") for i in range(40)]
    rows += [(100 + i, own[0], None, None) for i in range(30)] + [(200, None, None, None), (201, "a b\na b\n", None, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r["doc_id"]: r for r in line_rules.apply_line_rules(docs).collect()}
    assert not any(got[i]["kept"] for i in range(20)) and all(got[i]["kept"] for i in range(20, 40))
    assert all(got[100 + i]["kept"] for i in range(30))  # copies are one document
    assert got[200]["base_failed"] and got[201]["n_dup_lines"] == 1
    assert line_rules.apply_line_rules(empty).count() == 0


def test_line_rules_count_near_copies_once(spark):
    def lines(name: str, n: int) -> str:
        return "\n".join(" ".join(f"{name}{k}x{j}" for j in range(60)) for k in range(n))

    # Each copy has one word changed in a long last line, so most of its words are in shared lines.
    rows = [(i, lines("text", 5) + "\n" + " ".join(f"end{j}" for j in range(30)) + f" copy{i}", "s") for i in range(30)]
    # Pages that share a menu but little else are no copies of each other.
    rows += [(100 + i, lines("menu", 3) + "\n" + lines(f"own{i}x", 1), "s") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["doc_id"]: r for r in line_rules.apply_line_rules(docs).collect()}
    assert all(got[i]["kept"] and got[i]["n_words_left"] == got[i]["n_words"] for i in range(30))
    assert not any(got[100 + i]["kept"] for i in range(20))


def test_site_priors_are_those_of_made_up_sites(spark):
    """Sites and sections drawn with known variances: both are found again, and rates shrink by them."""
    rng = np.random.default_rng(5)
    rows = []
    for site in range(400):
        level = 0.5 + rng.normal(0, 0.10)
        for section in range(5):
            mean = level + rng.normal(0, 0.05)
            rows += [(f"s{site}", str(section), float(v)) for v in mean + rng.normal(0, 0.2, rng.integers(1, 40))]
    scored = spark.createDataFrame(rows, "_site string, _section string, value double")
    sections = scored.groupBy("_site", "_section").agg(
        F.sum("value").alias("_good"), F.count("*").alias("_n"), F.sum(F.col("value") ** 2).alias("_squares")
    )
    prior = quality.site_priors(sections).first()
    assert abs(prior["_section_within"] ** 0.5 - 0.2) < 0.005
    assert abs(prior["_section_between"] ** 0.5 - 0.05) < 0.01
    assert abs(prior["_site_between"] ** 0.5 - 0.10) < 0.015
    # A single document moves its site less than many do; equal sites keep the corpus mean.
    few = [("big", "a", 0.9)] * 50 + [("big", "a", 0.7)] * 50 + [("one", "a", 0.8)] + [("low", "a", 0.1), ("low", "a", 0.3)] * 50
    rates = {r["_site"]: r for r in quality.site_rates(spark.createDataFrame(few, scored.schema), "value").collect()}
    assert rates["low"].site_quality < rates["one"]["_all"] < rates["one"].site_quality < rates["big"].site_quality
    same = spark.createDataFrame([(s, "a", v) for s in "xyz" for v in (0.2, 0.6)], scored.schema)
    assert all(abs(r.site_quality - 0.4) < 1e-12 for r in quality.site_rates(same, "value").collect())


def test_quality_on_held_out_documents(spark, docs, empty, sf001):
    table, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    known = table.join(labels, "doc_id")
    model = quality.fit_classifier(known.where("doc_id % 2 = 0"))
    good = labels.select("doc_id", (labels["quality"] == 1).alias("good"))
    scored = quality.score_quality(known.where("doc_id % 2 = 1"), model).join(good, "doc_id")
    right, n = scored.where("kept = good").count(), scored.count()
    assert right >= 0.9 * n
    assert quality.score_quality(docs, model).count() == len(TEXTS)
    assert quality.fit_classifier(known.where("quality = 1")) is None
    assert quality.score_quality(empty, None).count() == 0


def test_quality_in_a_session_that_observed_a_metric(spark, docs, sf001):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    table, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.fit_classifier(table.join(labels, "doc_id"))
    assert quality.score_quality(docs, model).count() == len(TEXTS)


def test_pieces_are_the_models_own():
    model = pieces.piece_model(pieces.model_file())
    for text in ("the cat sat", " the  cat\nsat ", "\n\n a", "don't  stop... 1234\t字é", LONG):
        assert np.frombuffer(model.encode(pieces.marked(" " + text)), "<u4").tolist() == model.model.encode(text)


def test_chunked_pieces_are_those_of_whole_texts(docs, empty, monkeypatch):
    model = pieces.piece_model(pieces.model_file())
    rng = np.random.default_rng(0)
    random = ["".join(rng.choice(list(letters), 150)) for letters in ("ab", "the in", "aeinrst", " .=", "é字\n▁ x") for _ in range(10)]
    for text in ("the singing " * 9, "nospacesinthistext" * 6, "é▁\n字 a  b" * 8, "x" * 99, " " * 99, *random):
        body, n = pieces.marked(" " + text), model.longest
        chunks = [(body[max(0, i - n) : i + 20 + n], n if i else 0, (n if i else 0) + min(20, len(body) - i)) for i in range(0, len(body), 20)]
        across = [0, *pieces.borders([model.transfer(*c) for c in chunks]), 0]
        parts = [model.between(*c, across[i], across[i + 1]) for i, c in enumerate(chunks)]
        assert b"".join(parts) == model.encode(body)
        assert model.decode(b"".join(parts)).decode() == text
        if "▁" not in text:
            assert np.frombuffer(b"".join(parts), "<u4").tolist() == model.model.encode(text)
    monkeypatch.setattr(pieces, "CHUNK_CHARS", 100)
    encoded = pieces.encode_pieces(docs)
    rows = sorted(tuple(r) for r in encoded.collect())
    sums = {r["doc_id"]: r for r in pieces.decoded_pieces(encoded, pieces.model_file()).collect()}
    for i, t in enumerate(TEXTS):
        ids = b"".join(bytes(r[2]) for r in rows if r[0] == i * 7)
        assert np.frombuffer(ids, "<u4").tolist() == model.model.encode(t or "")
        assert model.decode(ids).decode() == (t or "")
        assert tuple(sums[i * 7])[1:] == (len(ids) // 4, len(t or ""), zlib.crc32(ids), zlib.crc32((t or "").encode()))
    assert pieces.encode_pieces(empty).count() == 0
