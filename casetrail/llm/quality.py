"""Quality scores by regularised quadratic discriminant analysis.

Each document is described by transformed counts of its bytes and lines. Each
class has a mean and a covariance, shrunk towards the diagonal of the pooled one.
A score is the difference of the two log densities, from Mahalanobis distances by
Cholesky factors, turned into a probability with the class shares as priors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casetrail.llm.text_bytes import text_slices
from casetrail.llm.workers import tidy

SHRINKAGE = 0.1

# Byte classes whose shares describe a text.
CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "blank": b" \t\r\n\v\f",
    "stop": b".,;:'\"()-?",
    "symbol": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "wide": bytes(range(0x80, 0x100)),
}
FEATURES = ["length", *CLASSES, "line_length", "repeated_lines"]


def text_features(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and one double per feature, over whole texts; NULL counts as empty."""
    schema = T.StructType([docs.schema[id], *(T.StructField(name, T.DoubleType()) for name in FEATURES)])
    members = [np.isin(np.arange(256), list(chars)).astype(np.uint8) for chars in CLASSES.values()]

    @tidy
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_slices(batch.column(text)):
                size = np.diff(bounds).astype(float)
                columns = [np.log1p(size)]
                for member in members:
                    sums = np.concatenate([[0], np.cumsum(member[data], dtype=np.int64)])
                    count = np.diff(sums[bounds])
                    columns.append(np.log((count + 0.5) / (size - count + 10)))
                raw = data.tobytes()
                lines = [raw[a:b].split(b"\n") for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                total = np.array([len(x) for x in lines])
                columns.append(np.log1p(size / total))
                columns.append(np.log((total - np.array([len(set(x)) for x in lines]) + 0.5) / total))
                ids = batch.column(id).slice(first, len(size))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, pa.float64()) for c in columns)], schema.names)

    return docs.select(id, text).mapInArrow(describe, schema)


@dataclass
class Discriminant:
    """Both classes' means and Cholesky factors; without them, every score is the prior."""

    prior: float
    means: list[np.ndarray]
    factors: list[np.ndarray]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        if not self.factors:
            return np.full(len(rows), self.prior)
        logs = []
        for mean, factor in zip(self.means, self.factors):
            distance = np.linalg.solve(factor, (rows - mean).T)
            logs.append(-0.5 * (distance**2).sum(0) - np.log(np.diag(factor)).sum())
        odds = logs[1] - logs[0] + np.log(self.prior / (1 - self.prior))
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def fit(labelled: DataFrame, label: str, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Learn from all rows of features with a ``label`` of 0 or 1; other labels are ignored.

    Spark sums the moments; only one row per class reaches the driver. If a class has
    fewer than two rows, the scores are the share of label 1 (0.5 without any row).
    """
    pairs = [(a, b) for i, a in enumerate(FEATURES) for b in FEATURES[i:]]
    sums = [F.sum(F.col(a)).alias(f"sum_{a}") for a in FEATURES]
    products = [F.sum(F.col(a) * F.col(b)).alias(f"sum_{a}_{b}") for a, b in pairs]
    rows = {
        r[label]: r
        for r in labelled.where(F.col(label).isin(0, 1)).groupBy(label).agg(F.count(F.lit(1)).alias("n"), *sums, *products).collect()
    }
    counts = [rows[c]["n"] if c in rows else 0 for c in (0, 1)]
    prior = counts[1] / sum(counts) if sum(counts) else 0.5
    if min(counts) < 2:
        return Discriminant(prior, [], [])
    means, spreads = [], []
    for c in (0, 1):
        mean = np.array([rows[c][f"sum_{a}"] for a in FEATURES]) / counts[c]
        second = np.zeros((len(FEATURES), len(FEATURES)))
        for a, b in pairs:
            i, j = FEATURES.index(a), FEATURES.index(b)
            second[i, j] = second[j, i] = rows[c][f"sum_{a}_{b}"] / counts[c]
        means.append(mean)
        spreads.append(second - np.outer(mean, mean))
    pooled = np.diag(np.diag(prior * spreads[1] + (1 - prior) * spreads[0]) + 1e-6)
    return Discriminant(prior, means, [np.linalg.cholesky((1 - shrinkage) * s + shrinkage * pooled) for s in spreads])


def score(features: DataFrame, model: Discriminant, id: str = "doc_id") -> DataFrame:
    """``id`` and ``score``, the probability of label 1, for every row of features."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({id: frame[id], "score": model.scores(frame[FEATURES].to_numpy())})

    return features.mapInPandas(run, T.StructType([features.schema[id], T.StructField("score", T.DoubleType())]))
