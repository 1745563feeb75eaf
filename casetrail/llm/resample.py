"""Draws documents that resemble a target collection, by importance resampling.

Runs of one to three words are hashed into buckets by their CRC. A bucket's gain says how much
more common it is in the target than in the documents; a document weighs the sum of its gains,
and noise that depends on its id alone turns the heaviest into a sample.

Each stretch of text gets an Aho-Corasick dictionary of its distinct words between blanks, with
each word's CRC and length. One scan emits them in order, and the CRC of a run of words follows
from those of its words, so no run is ever spelled out.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casetrail.functions.keys import dense_keys
from casetrail.llm.text_bytes import text_slices
from casetrail.session import stored

BUCKETS = 10_000
PERCENT = 5
LEAST_WORDS = 20
SEED = "42"

# Text under one dictionary. A word of more than LONG_WORD bytes is scanned as a short stand-in.
PIECE_BYTES = 4 << 20
LONG_WORD = 256

# Words are digits, a-z and everything beyond ASCII; A-Z count as a-z, all else is blank.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
TEXT_END = b"\0"


def _shift_tables(bits: int = 32) -> np.ndarray:
    """For each ``k``, what ``2**k`` more zero bytes make of every byte of a CRC."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, one >> 1 ^ np.uint32(0xEDB88320), one >> 1).astype(np.uint32)
    places = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    tables = [places >> 8 ^ one[places & 255]]
    while len(tables) < bits:
        tables.append(_through(tables[-1], tables[-1]))
    return np.stack(tables)


def _through(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


SHIFTS = _shift_tables()


def joined_crc(crc: np.ndarray, next_crc: np.ndarray, next_size: np.ndarray) -> np.ndarray:
    """CRCs of two adjacent byte strings from those of each, and the second one's length."""
    crc = crc.copy()
    for k in range(int(next_size.max(initial=0)).bit_length()):
        at = np.flatnonzero(next_size >> k & 1)
        crc[at] = _through(SHIFTS[k], crc[at])
    return crc ^ next_crc


def scan_words(text: bytes) -> np.ndarray:
    """CRC, CRC with a blank before it, and length of every word in order; a text's end has length 0."""
    words = {word: word for word in set(text.split())}
    if max(map(len, words), default=0) > LONG_WORD:
        stand_ins: dict[bytes, bytes] = {}
        text = re.sub(rb"[^ ]{%d,}" % (LONG_WORD + 1), lambda m: stand_ins.setdefault(m[0], b"\1%d" % len(stand_ins)), text)
        words = {stand_ins.get(word, word): word for word in words}
    payloads = np.zeros((len(words), 3), np.int64)
    dictionary = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for i, (spelled, word) in enumerate(words.items()):
        dictionary.add_word(f" {spelled.decode('latin-1')} ", i)
        if word != TEXT_END:
            payloads[i] = zlib.crc32(word), zlib.crc32(b" " + word), len(word)
    if not words:
        return payloads
    dictionary.make_automaton()
    found = dictionary.iter(f" {text.decode('latin-1')} ")
    return payloads[np.fromiter((i for _, i in found), np.int64)]


def _pieces(text: bytes, limit: int) -> Iterator[bytes]:
    """The text in pieces of about ``limit`` bytes, cut at blanks."""
    begin = 0
    while begin < len(text):
        end = text.find(b" ", begin + limit)
        end = len(text) if end < 0 else end
        yield text[begin:end]
        begin = end


def text_features(texts: list[bytes], buckets: int = BUCKETS, piece: int = PIECE_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all runs of one to three words, text after text, and each text's number of words."""
    ends = b" %s " % TEXT_END
    before = np.zeros((2, 3), np.int64)
    found, words, total = [], [], 0
    for part in _pieces(ends.join([t.translate(FOLD) for t in texts] + [b""]), piece):
        scanned = np.concatenate([before, scan_words(part)])
        before = scanned[-2:]
        crc, spaced, size = scanned.T
        crc, spaced = crc.astype(np.uint32), spaced.astype(np.uint32)
        word = size > 0
        pairs = joined_crc(crc[1:-1], spaced[2:], size[2:] + 1)
        triples = joined_crc(joined_crc(crc[:-2], spaced[1:-1], size[1:-1] + 1), spaced[2:], size[2:] + 1)
        runs = np.stack([crc[2:], pairs, triples], 1) % np.uint32(buckets)
        whole = np.logical_and.accumulate([word[2:], word[1:-1], word[:-2]]).T
        found.append(runs[whole].astype("<u4"))
        counts = np.cumsum(word[2:]) + total
        words.append(counts[~word[2:]])
        total += int(word[2:].sum())
    return np.concatenate(found), np.diff(np.concatenate([[0], *words]))


def bucketed(docs: DataFrame, id: str = "doc_id", text: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """``id``, ``n_words``, ``n_features`` and ``runs`` (their buckets, 32-bit) of every whole text."""
    schema = "id long, n_words long, n_features long, runs binary"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_slices(batch.column("text"), PIECE_BYTES):
                raw = data.tobytes()
                runs, words = text_features([raw[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], buckets)
                counts = words + np.maximum(words - 1, 0) + np.maximum(words - 2, 0)
                ends = np.concatenate([[0], np.cumsum(counts)]).tolist()
                made = [runs[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
                ids = batch.column("id").slice(first, len(made))
                yield pa.RecordBatch.from_arrays([ids, pa.array(words), pa.array(counts), pa.array(made, pa.binary())], ["id", "n_words", "n_features", "runs"])

    return docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(scan, schema)


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all texts; at most one row per bucket and task is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, data, _ in text_slices(batch.column("runs")):
                total += np.bincount(data.view("<u4"), minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in features.select("runs").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of how much likelier it is in the target, rounded down."""
    buckets, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    return np.array(
        [
            math.floor(1000 * math.log(float((t + 1) * (all_source + buckets)) / float((s + 1) * (all_target + buckets))))
            for s, t in zip(source.tolist(), target.tolist())
        ],
        np.int64,
    )


def weighed(features: DataFrame, gain: np.ndarray) -> DataFrame:
    """``id``, ``n_words``, ``n_features`` and ``weight``, the sum of the gains of a text's runs."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = []
            for _, data, bounds in text_slices(batch.column("runs")):
                sums = np.concatenate([[0], np.cumsum(gain[data.view("<u4")])])
                weights.append(np.diff(sums[bounds // 4]))
            weight = pa.array(np.concatenate([np.zeros(0, np.int64), *weights]))
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(3)), weight], ["id", "n_words", "n_features", "weight"])

    return features.mapInArrow(weigh, "id long, n_words long, n_features long, weight long")


def draw_like(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: str = SEED,
    id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """``id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred are drawn
    and ranked from 1, best score first, ties to the smaller id; the others have no rank. The
    score is the weight plus Gumbel noise from the seed and the id. A NULL or empty text has no
    features and weighs 0. Rows without an id have no score and are not drawn. Repeated rows
    each count and get a row. Only ``text`` is read from ``target``; other columns are left out.
    """
    features = stored(bucketed(docs, id, text))
    gain = gains(bucket_counts(features), bucket_counts(bucketed(target.withColumn(id, F.lit(0)), id, text)))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8)
    even = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(even)))
    rows = stored(weighed(features, gain).withColumn("score", F.col("weight") + noise))
    fit = F.col("id").isNotNull() & (F.col("n_words") >= least_words)
    limit = percent * rows.where(fit).count() // 100
    ranked = dense_keys(rows.where(fit).withColumn("lightness", -F.col("score")), ["lightness", "id"], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= limit, F.col("rank")))
    others = rows.where(~fit).withColumn("rank", F.lit(None).cast("long"))
    return ranked.drop("lightness").unionByName(others).select(F.col("id").alias(id), "n_features", "weight", "score", "rank")
