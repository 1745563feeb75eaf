"""Encoding, counting, storing and scoring texts, against the plain libraries."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from casetrail.llm import byte_pairs, quality, token_counts, token_store

# Made up for the tests: blanks of all kinds, marks, special strings and other scripts.
ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "two  blanks and   three",
    " leads, trails \n",
    "tab\t here there \x1c odd\x1f",
    "It's we'll DON'T <|endoftext|> x<|endoftext|>",
    "naïve Ünïcode 東京 12,345.67 é ###, wow!!",
    "word " * 300,
    "a" * 3000,
    "same text",
    "same text",
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, "clash") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_pairs_equal_tiktoken_and_decode(odd):
    path = tokenizer_path("byte_bpe_50k.tiktoken")
    ranks = {piece: rank for rank, piece in enumerate(byte_pairs.read_ranks(path))}
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    found = byte_pairs.decode(byte_pairs.encode(odd, path), path).collect()
    assert len(found) == len(ODD_TEXTS)
    for row in found:
        text = ODD_TEXTS[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == plain.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_token_counts_equal_the_tokenizer(odd):
    path = tokenizer_path("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    for row in token_counts.count_tokens(odd, path).collect():
        text = ODD_TEXTS[row["doc_id"]] or ""
        assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), len(plain.encode(text, add_special_tokens=False).ids))


@pytest.mark.parametrize("text", ["plain words, and more.\n" * 40, "x" * 700 + " y " + "z" * 500, "é  ü\n\n" * 90])
def test_long_texts_are_spliced_exactly(text):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    spliced = token_counts.TokenCounter(tokenizer, chunk=100, overlap=8).count(text.encode())
    assert spliced == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_token_store_round_trip(spark, odd, tmp_path):
    path = tokenizer_path("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    token_store.write_store(odd, str(tmp_path / "store"), path, end_id=1)
    start = 0
    for row in sorted(token_store.read_store(spark, str(tmp_path / "store")).collect()):
        ids = plain.encode(ODD_TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids + [1]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_chosen_documents_are_read_alone(spark, odd, tmp_path):
    token_store.write_store(odd, str(tmp_path / "store"), tokenizer_path("word_bpe_49k.json"), end_id=1)
    whole = {r["doc_id"]: (r["n_tokens"], r["ids"]) for r in token_store.read_store(spark, str(tmp_path / "store")).collect()}
    chosen = [0, 3, len(ODD_TEXTS) - 1]
    found = token_store.read_documents(spark, str(tmp_path / "store"), [*chosen, 10**9]).collect()
    assert {r["doc_id"]: (r["n_tokens"], r["ids"]) for r in found} == {i: whole[i] for i in chosen}
    assert token_store.read_documents(spark, str(tmp_path / "store"), []).count() == 0


def test_empty_token_store(spark, odd, tmp_path):
    token_store.write_store(odd.limit(0), str(tmp_path / "store"), tokenizer_path("word_bpe_49k.json"), end_id=1)
    assert token_store.read_store(spark, str(tmp_path / "store")).count() == 0


def test_boundaries_select_each_end():
    ends = np.cumsum(np.random.default_rng(2).integers(1, 900, 3000))
    bounds = token_store.Boundaries.of(ends)
    assert bounds.all().tolist() == ends.tolist()
    assert [bounds.select(i) for i in range(0, 3000, 37)] == ends[::37].tolist()
    assert len(bounds.lows) + len(bounds.highs) < 2 * len(ends)


def test_quality_separates_held_out_texts(spark):
    # Made up: prose against shouted marks.
    rows = [(i, "Some calm words, in a row. " * (i % 7 + 1) if i % 2 else "BUY!! $$$ NOW!! ### " * (i % 5 + 1), i % 2) for i in range(80)]
    docs = spark.createDataFrame([*rows, (80, None, None), (81, "", None)], "doc_id long, text string, label int")
    features = quality.text_features(docs)
    model = quality.fit(features.join(docs.where("doc_id < 40").select("doc_id", "label"), "doc_id"), "label")
    scores = {r["doc_id"]: r["score"] for r in quality.score(features, model).collect()}
    assert len(scores) == 82 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(40, 80))
    unlearnt = quality.fit(features.withColumn("label", F.lit(1)), "label")
    assert {r["score"] for r in quality.score(features, unlearnt).collect()} == {1.0}
