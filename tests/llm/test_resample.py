"""Importance resampling against a brute-force version that spells out every run of words."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from casetrail.llm import resample

# Made up: marks, capitals, other scripts, a word that is a NUL apart, and very long words.
ODD = [None, "", " ", "a", "A b", "--x--Y--", "é è É 1é", "a\0b c\1d", "w" * 700 + " b " + "w" * 700, "日本 語 x y", "\t\n", "Z" * 257]


def spelled(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def expected(docs, target):
    source, wanted = Counter(), Counter()
    for _, text in docs:
        source.update(spelled(text)[1])
    for text in target:
        wanted.update(spelled(text)[1])
    all_source, all_wanted = sum(source.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (all_source + 10_000) / ((source[b] + 1) * (all_wanted + 10_000))))
    rows = {}
    for id, text in docs:
        n, runs = spelled(text)
        h = int(hashlib.sha256(f"42:{id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, runs))
        rows[id] = [len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n]
    fit = sorted((id for id in rows if rows[id][4] >= 20), key=lambda id: (-rows[id][2], id))
    for rank, id in enumerate(fit[: 5 * len(fit) // 100], 1):
        rows[id][3] = rank
    return {id: tuple(row[:4]) for id, row in rows.items()}


@pytest.fixture(scope="module")
def made():
    rng = random.Random(3)
    words = [a + b for a in ("ka", "Lo", "mi", "né") for b in ("ban", "dor", "fil", "7")]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", ", ", "\n"]) for _ in range(rng.randrange(60))) for _ in range(150)]
    return list(enumerate(ODD + texts)), ["Ka ban kaban, lodor lodor", "kaban lodor 7", None, ""] * 3


def test_draw_equals_brute_force(spark, made):
    docs, target = made
    frame = spark.createDataFrame([(i, t, 5) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    wanted = spark.createDataFrame([(t, "x") for t in target], "text string, doc_id string")
    found = resample.draw_like(frame, wanted)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected(docs, target)


def test_pieces_of_any_size_give_the_same_runs(made):
    texts = [(t or "").encode() for _, t in made[0]]
    whole = [run for text in texts for run in sorted(spelled(text.decode())[1])]
    for piece in (1, 7, 100, 1 << 20):
        runs, words = resample.text_features(texts, piece=piece)
        assert words.tolist() == [spelled(t.decode())[0] for t in texts]
        ends = np.cumsum(words + np.maximum(words - 1, 0) + np.maximum(words - 2, 0))
        assert [run for part in np.split(runs, ends[:-1]) for run in sorted(part.tolist())] == whole


def test_rows_without_an_id_repeated_rows_and_empty_tables(spark):
    text = "one two three four " * 6
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), *((i, text) for i in range(2, 40))], "doc_id long, text string")
    found = resample.draw_like(docs, docs.limit(0)).collect()
    assert len(found) == 41
    assert [r["score"] for r in found if r["doc_id"] is None] == [None]
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2]
    assert resample.draw_like(docs.limit(0), docs).collect() == []
