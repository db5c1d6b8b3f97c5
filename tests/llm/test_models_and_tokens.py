"""Token ids, token files, vector search and the toxicity score, against the tokenizer
libraries, brute force and held-out rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer, models, pre_tokenizers

from wakewatch.llm import byte_bpe, graph_search, token_files, toxicity

FOLDER = os.environ["TOKENIZER_DIR"]
ALPHABET = " \n\t\r\x0b\x1c\x85 abcdeéßaaaZZ'st12٣中文😀-_%%́\x00<|>"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["the", "aaaa", "", " \n", "\n", "ing", "'re", "Don't", "<|endoftext|>", "x<|endoftext|>y"]
    out = [None, "", " ", "a" * 3000] + ["".join(rng.choices(ALPHABET, k=rng.randint(0, 60))) for _ in range(1500)]
    return out + [" ".join(rng.choices(words, k=12)) for _ in range(500)]


def test_byte_bpe_equals_merging_by_rank(spark, texts):
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = byte_bpe.parse_ranks(f)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in byte_bpe.encode_documents(docs, path).collect()}
    assert all(found[i].tokens == library.encode_ordinary(t or "") for i, t in enumerate(texts))
    for r in byte_bpe.token_digests(docs, path).collect():
        ids = found[r.doc_id].tokens
        assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
    assert byte_bpe.encode_documents(docs.limit(0), path).count() == 0


@pytest.mark.parametrize("sequence", [7, 2048])
def test_token_files_round_trip(spark, texts, tmp_path, sequence):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    files = token_files.write_token_files(docs, str(tmp_path), path, end_id=1, sequence=sequence)
    start = 0
    for i, r in enumerate(sorted(token_files.read_documents(files).collect())):
        ids = [*library.encode(texts[i] or "", add_special_tokens=False).ids, 1]
        assert tuple(r) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    none = token_files.write_token_files(docs.limit(0), str(tmp_path / "none"), path, end_id=1)
    assert token_files.read_documents(none).count() == 0


def test_plain_words_are_encoded_by_the_model_alone():
    library = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    encoder = token_files.WordEncoder(library.to_str())
    encoder._tokenizer = None  # what other words need
    rng = random.Random(5)
    words = [f"{a}{m}{a}{b}{m}{m}" for a, b in zip(token_files.LETTERS, token_files.LETTERS[1:]) for m in token_files.MARKS]
    words += ["".join(rng.choices(token_files.LETTERS + token_files.MARKS, k=rng.randint(1, 12))) for _ in range(2000)]
    assert encoder.encode(" ".join(words)).tolist() == library.encode(" ".join(words), add_special_tokens=False).ids


def test_words_that_a_vocabulary_keeps_whole_stay_whole():
    vocabulary = {"a": 0, "b": 1, ".": 2, "a.": 3, "a.b": 4}
    library = Tokenizer(models.BPE(vocab=vocabulary, merges=[("a", "."), ("a.", "b")]))
    library.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    assert token_files.WordEncoder(library.to_str()).encode("a.b b.a ab").tolist() == [4, 1, 2, 0, 0, 1]


def test_nearest_vectors_recall_and_exact_scores(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 16)) * 2
    vectors = centres[rng.integers(0, 12, 5000)] + rng.normal(size=(5000, 16))
    vectors[1000:2500] = vectors[1000]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(-1, None), (-2, [0.0] * 16), (-3, [float("nan")] * 16), (-4, [None] * 16), (-5, [1.0, 2.0]), (-6, []), (None, [1.0] * 16), (7, vectors[7].tolist())]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    asked = df.where("vec_id % 50 = 0 or vec_id = -5")
    found: dict[int, list] = {}
    for r in graph_search.nearest_vectors(df, asked, k=10, shard=1500).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 5000, 50):
        scores = (vectors * vectors[q]).sum(axis=1)
        assert all(s == pytest.approx(scores[i], rel=1e-12) and i != q for i, s in found[q])
        order = [i for i in np.lexsort((np.arange(5000), -scores)) if i != q][:10]
        hits += len(set(order) & {i for i, _ in found[q]})
    assert hits >= 0.9 * 1000 and set(found) == set(range(0, 5000, 50))
    assert graph_search.nearest_vectors(df.limit(0), asked.limit(0)).count() == 0


def test_toxicity_on_held_out_rows(spark):
    # Insults and texts made up for the test; stems come with endings not seen in training.
    rng = random.Random(3)
    common = ["".join(rng.choices("aeioubcdfg", k=5)) for _ in range(400)]
    rows = []
    for i in range(1500):
        words, toxic = rng.choices(common, k=rng.randint(5, 120)), i % 6 == 0
        if toxic:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(["zorgl", "quixx", "wumpf"]) + rng.choice(["", "en", "er", str(i)])
        rows.append((i, " ".join(words), "en", int(toxic)))
    df = spark.createDataFrame(rows + [(5000, None, None, None), (5001, "", "en", None)], "doc_id long, text string, lang string, toxic int")
    labels = df.select("doc_id", "toxic").where("doc_id % 5 > 0 or doc_id >= 5000")
    model = toxicity.fit(df.drop("toxic"), labels)
    scored = {r.row.doc_id: r.score for r in model.score(df).collect()}
    held = [(scored[i], toxic) for i, _, _, toxic in rows if i % 5 == 0]
    assert sum((s >= 0.5) == bool(t) for s, t in held) >= 0.97 * len(held)
    assert scored[5000] == scored[5001] < 0.5
    kept = toxicity.without_toxic(df, model)
    assert kept.columns == df.columns and kept.where("toxic = 1").count() < 15 and kept.where("toxic = 0").count() > 1200
    assert model.score(df.limit(0)).count() == 0


def test_toxicity_without_labels_or_documents(spark):
    texts = spark.createDataFrame([(1, "some words", "en"), (2, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    scored = toxicity.fit(texts, labels).score(texts).collect()
    assert len(scored) == 2 and all(0 <= r.score <= 1 for r in scored)
    assert toxicity.fit(texts.limit(0), labels).score(texts.limit(0)).count() == 0
