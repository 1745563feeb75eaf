"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from casetrail.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def expected(rows):
    held = [
        (id, label, [math.floor(256 * x) for x in vector])
        for id, vector, label in rows
        if None not in (id, vector, label) and all(x is not None and math.isfinite(x) for x in vector)
    ]
    out = set()
    for anchor, label, vector in held:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), id, other) for id, other, v in held if id != anchor and len(v) == len(vector))
        for high, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(id, -s) for s, id, other in scored if other != label and 80 * -high <= 100 * -s <= 100 * -high]
            out |= {(anchor, positive, rank, id, -high, score) for rank, (id, score) in enumerate(near[:5], 1)}
    return out


@pytest.mark.parametrize("blocks", [(256, 16384), (4, 23)])
def test_equals_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", blocks[0])
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", blocks[1])
    rng = np.random.default_rng(5)
    vectors = np.float32(rng.normal(size=(160, 6)) + rng.integers(0, 3, (160, 1)))
    vectors[40:70] = vectors[40]  # one vector on many rows
    rows = [(i, v.tolist(), int(rng.integers(0, 4))) for i, v in enumerate(vectors)]
    rows += [(200, None, 1), (201, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (210, [float("nan")] * 6, 1), (220, [float("inf")] * 6, 1)]
    rows += [(230, [0.0] * 6, 1), (240, [1.0] * 6, None), (None, [1.0] * 6, 1), (250, [2.0, 1.0], 1), (251, [2.0, 1.0], 1), (252, [2.0, 0.9], 2)]
    frame = spark.createDataFrame([(*row, "clash") for row in rows + rows[:20]], SCHEMA)
    found = hard_negatives.mine(frame, F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows))


def test_scores_are_exact_at_every_size():
    rng = np.random.default_rng(6)
    for size, top in ((1, 2), (64, 256), (64, 1 << 23), (300, 4000), (2, 94_000_000), (700, 255)):
        left, right = (rng.integers(-top, top + 1, (7, size)) for _ in range(2))
        left[0], right[0], right[1] = top, top, -top
        exact = left.astype(object) @ right.T.astype(object)
        assert (hard_negatives.exact_scores(left, right) == exact).all()


def test_empty_table(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).collect() == []
