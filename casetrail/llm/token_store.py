"""Token ids in compact binary blocks with Elias-Fano document boundaries.

A store is a folder of Parquet files whose rows are blocks: the ids of many
documents in one binary array, 16 bits each where the vocabulary allows, and the
ends of the documents as an Elias-Fano code of about two bits plus the average
length's logarithm per document. Blocks and the documents in them ascend by id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from casetrail.llm.pieces import MEMO_ENTRIES
from casetrail.llm.text_bytes import as_bytes

# A block is closed once its ids take this many bytes.
BLOCK_BYTES = 4 << 20

# Bits of the upper half that one select entry covers.
SELECT_BITS = 512

BLOCK_SCHEMA = (
    "part int, start long, n_ids long, width int, doc_ids array<long>, low_bits int, lows binary, highs binary, ids binary"
)


class Boundaries:
    """Ascending document ends; ``select`` finds one without decoding the rest."""

    def __init__(self, count: int, low_bits: int, lows: bytes, highs: bytes):
        self.count, self.low_bits = count, low_bits
        self.lows, self.highs = np.frombuffer(lows, np.uint8), np.frombuffer(highs, np.uint8)
        per_entry = np.add.reduceat(np.bitwise_count(self.highs).astype(np.int64), np.arange(0, len(self.highs), SELECT_BITS // 8))
        self.before = np.concatenate([[0], np.cumsum(per_entry)])

    @classmethod
    def of(cls, ends: np.ndarray) -> Boundaries:
        count, top = len(ends), int(ends[-1])
        low_bits = max(0, int(math.log2(top / count))) if top > count else 0
        upper = np.zeros((top >> low_bits) + count + 1, np.uint8)
        upper[(ends >> low_bits) + np.arange(count)] = 1
        lower = (ends[:, None] >> np.arange(low_bits)) & 1
        return cls(
            count,
            low_bits,
            np.packbits(lower.astype(np.uint8).ravel(), bitorder="little").tobytes(),
            np.packbits(upper, bitorder="little").tobytes(),
        )

    def _low(self, first: int, count: int) -> np.ndarray:
        begin, end = first * self.low_bits, (first + count) * self.low_bits
        bits = np.unpackbits(self.lows[begin // 8 : (end + 7) // 8], bitorder="little")[begin % 8 :][: end - begin]
        return bits.reshape(count, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, index: int) -> int:
        """The end of document ``index``."""
        entry = int(np.searchsorted(self.before, index, "right")) - 1
        begin = entry * SELECT_BITS // 8
        ones = np.flatnonzero(np.unpackbits(self.highs[begin : begin + SELECT_BITS // 8], bitorder="little"))
        upper = entry * SELECT_BITS + int(ones[index - self.before[entry]]) - index
        return (upper << self.low_bits) | int(self._low(index, 1)[0])

    def all(self) -> np.ndarray:
        upper = np.flatnonzero(np.unpackbits(self.highs, bitorder="little")) - np.arange(self.count)
        return (upper << self.low_bits) | self._low(0, self.count)


class WordEncoder(dict):
    """Ids of white-space separated words, for encoders that drop white space."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.folds = self._ids(b"A") == self._ids(b"a")
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        body, small = word.rstrip(b".,!?;:"), word.lower()
        if self.folds and small != word and b"<" not in word:  # special strings keep their case
            found = self[small]
        elif len(body) < len(word) and body[-1:].isalnum():  # a cut lies between a letter or digit and a mark
            found = self[body] + self[word[len(body) :]]
        else:
            found = np.array(self._ids(word), self.dtype).tobytes()
        self[word] = found
        return found

    def _ids(self, word: bytes) -> list[int]:
        return self.tokenizer.encode(word.decode(), add_special_tokens=False).ids

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """One encoder per Python worker."""
    return WordEncoder(path)


def write_store(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, append ``end_id`` to each, and write the store to ``path``.

    The tokenizer must cut at white space and drop it. NULL and empty texts hold
    only the end id. Rows with equal ids stay apart, in any order among themselves;
    a NULL id sorts first. Other columns are left out.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_path)
        part, start = TaskContext.get().partitionId(), 0
        end = np.array([end_id], words.dtype).tobytes()
        names, ids, size = [], [], 0
        for batch in batches:
            for name, value in zip(batch.column(id).to_pylist(), as_bytes(batch.column(text))):
                names.append(name)
                ids.append(words.encode(value.as_py()) + end)
                size += len(ids[-1])
                if size >= BLOCK_BYTES:
                    yield _block(part, start, words.dtype.itemsize, names, ids)
                    start += size // words.dtype.itemsize
                    names, ids, size = [], [], 0
        if names:
            yield _block(part, start, words.dtype.itemsize, names, ids)

    ordered = docs.select(F.col(id).cast("long").alias(id), text).repartitionByRange(id).sortWithinPartitions(id)
    ordered.mapInArrow(pack, BLOCK_SCHEMA).write.parquet(path)


def _block(part: int, start: int, width: int, names: list[int], ids: list[bytes]) -> pa.RecordBatch:
    ends = np.cumsum([len(x) // width for x in ids], dtype=np.int64)
    bounds = Boundaries.of(ends)
    return pa.RecordBatch.from_pydict(
        {
            "part": pa.array([part], pa.int32()),
            "start": pa.array([start], pa.int64()),
            "n_ids": pa.array([int(ends[-1])], pa.int64()),
            "width": pa.array([width], pa.int32()),
            "doc_ids": pa.array([names], pa.list_(pa.int64())),
            "low_bits": pa.array([bounds.low_bits], pa.int32()),
            "lows": pa.array([bounds.lows.tobytes()], pa.binary()),
            "highs": pa.array([bounds.highs.tobytes()], pa.binary()),
            "ids": pa.array([b"".join(ids)], pa.binary()),
        }
    )


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit) of every document.

    ``start`` counts the ids of all documents before it in the whole store.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    schema = T.StructType.fromDDL("doc_id long, part int, start_in_part long, n_tokens long, ids binary")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                names = block["doc_ids"]
                ends = Boundaries(len(names), block["low_bits"], block["lows"], block["highs"]).all()
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(block["ids"], f"<u{block['width']}").astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(names, pa.int64()),
                        pa.array([block["part"]] * len(names), pa.int32()),
                        pa.array(block["start"] + starts, pa.int64()),
                        pa.array(ends - starts, pa.int64()),
                        pa.array([ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                    ],
                    schema.names,
                )

    # One row per written partition, so the running total and the broadcast are small at any size.
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("size"))
    before = sizes.select(
        "part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before")
    )
    return blocks.mapInArrow(unpack, schema).join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids"
    )


def read_documents(spark: SparkSession, path: str, chosen: list[int]) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian 32-bit) of the documents with the ``chosen`` ids.

    Only their own offsets and token ids are decoded; blocks without any of them are skipped.
    """
    schema = T.StructType.fromDDL("doc_id long, n_tokens long, ids binary")
    wanted = pa.array(chosen, pa.int64())

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                width, low_bits = (batch.column(name)[row].as_py() for name in ("width", "low_bits"))
                lows, highs, ids = (batch.column(name)[row].as_buffer() for name in ("lows", "highs", "ids"))
                names = batch.column("doc_ids")[row].values
                bounds = Boundaries(len(names), low_bits, lows, highs)
                found = []
                for i in np.flatnonzero(pc.is_in(names, wanted).to_numpy(zero_copy_only=False)).tolist():
                    start, end = bounds.select(i - 1) if i else 0, bounds.select(i)
                    own = np.frombuffer(ids, f"<u{width}", end - start, start * width)
                    found.append({"doc_id": names[i].as_py(), "n_tokens": end - start, "ids": own.astype("<u4").tobytes()})
                yield pa.RecordBatch.from_pylist(found, pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())]))

    held = F.arrays_overlap("doc_ids", F.lit(chosen).cast("array<long>"))
    return spark.read.schema(BLOCK_SCHEMA).parquet(path).where(held).mapInArrow(fetch, schema)
