"""Stages of the corpus pipeline on small rows."""

from __future__ import annotations

import random

import corpus_pipeline


def sentence(rng, count):
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(count))


def test_repeated_rows_keep_their_text_once(spark):
    rng = random.Random(2)
    first, other, third = (sentence(rng, 90) for _ in range(3))
    rows = [(1, first), (1, first), (2, first + " end"), (3, other), (3, other + " end"), (3, third), (4, ""), (4, "")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.cut_repeats(spark, corpus_pipeline.keep_one_of_similar(spark, docs, ""), "").collect()
    texts = sorted((r["doc_id"], r["text"].removesuffix(" end")) for r in kept)
    assert texts == sorted([(1, first), (3, other), (3, third), (4, "")])


def test_rows_without_an_id_are_judged_and_stay(spark, tmp_path):
    # Made up: prose against shouted marks.
    rows = [(i, "Some calm words, in a row. " * (i % 7 + 1) if i % 2 else "BUY!! $$$ NOW!! ### " * (i % 5 + 1)) for i in range(80)]
    rows += [(None, "Some calm words, in a row, and a few more. " * 3), (None, "BUY!! $$$ NOW!! ### " * 6)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    docs.where("doc_id is not null").selectExpr("doc_id", "int(doc_id % 2) quality").write.parquet(str(tmp_path / "labels.parquet"))
    good = corpus_pipeline.keep_good(spark, docs, str(tmp_path))
    kept = corpus_pipeline.cut_repeats(spark, good.where("doc_id < 0"), "").collect()
    assert [r["text"] for r in kept] == [rows[80][1]]
