"""Byte-level byte-pair encoding through a sentencepiece model.

A rank file lists byte strings, the earliest merges first. The same vocabulary is
serialised as a sentencepiece model: each byte becomes one letter, each piece
scores its negative rank, and nothing is normalised. The best-scored merge of
that model is then the lowest-ranked one. Texts are cut by the split pattern and
every match is encoded by itself; decoding looks the byte strings up again.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from casetrail.llm.pieces import MEMO_ENTRIES, MEMO_WORD_BYTES, SpacedPieces, emptied_after
from casetrail.llm.text_bytes import as_bytes
from casetrail.llm.workers import Batches, tidy

# Splits a text into contractions, words, numbers, marks and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Every byte is written as the letter this far up, clear of blanks and controls.
FIRST_LETTER = 0x100

# Texts encoded between two batches handed back to Spark.
OUTPUT_BYTES = 4 << 20


def as_letters(data: bytes) -> str:
    return data.decode("latin-1").translate(_LETTERS)


_LETTERS = {byte: chr(FIRST_LETTER + byte) for byte in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file in rank order."""
    with open(path, "rb") as lines:
        ranked = [(int(rank), base64.b64decode(piece)) for piece, rank in map(bytes.split, filter(bytes.strip, lines))]
    ranked.sort()
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"the ranks in {path} are not 0..{len(ranked) - 1}")
    return [piece for _, piece in ranked]


def sentencepiece_model(vocabulary: list[bytes]) -> bytes:
    """The serialised model whose piece ids are the ranks."""
    model = sentencepiece_model_pb2.ModelProto()
    for rank, piece in enumerate(vocabulary):
        model.pieces.add(piece=as_letters(piece), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=model.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model.trainer_spec.BPE
    model.trainer_spec.unk_id = len(vocabulary)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class BytePairCodec:
    """Encodes texts to little-endian 32-bit ids and back."""

    def __init__(self, vocabulary: list[bytes]):
        self.vocabulary = vocabulary
        self.whole = {piece: np.uint32(rank).tobytes() for rank, piece in enumerate(vocabulary)}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(vocabulary))
        self.split = regex.compile(SPLIT)
        self.words: dict[str, bytes] = {}
        self.pieces = SpacedPieces(self._encode_piece)

    def _encode_piece(self, piece: str) -> bytes:
        return b"".join(map(self._encode_word, self.split.findall(piece)))

    def _encode_word(self, word: str) -> bytes:
        found = self.words.get(word)
        if found is None:
            raw = word.encode()
            found = self.whole.get(raw) or np.array(self.model.encode(as_letters(raw)), "<u4").tobytes()
            if len(self.words) >= MEMO_ENTRIES // 4:
                self.words.clear()
            if len(word) <= MEMO_WORD_BYTES:
                self.words[word] = found
        return found

    def encode(self, text: bytes) -> bytes:
        return b"".join(self.pieces.parts(text))

    def decode(self, ids: bytes) -> bytes:
        return spell(self.vocabulary, ids)


def spell(vocabulary: list[bytes], ids: bytes) -> bytes:
    """The byte strings of little-endian 32-bit ids, joined."""
    return b"".join(map(vocabulary.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def codec(path: str) -> BytePairCodec:
    """One codec per Python worker."""
    return BytePairCodec(read_ranks(path))


def encode(docs: DataFrame, ranks_path: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``ids`` (binary, little-endian unsigned 32-bit) of every text.

    A NULL or empty text has no ids. Special tokens are not known: their strings
    are ordinary text. Repeated rows each get a row; other columns are left out.
    ``ranks_path`` must be readable on every executor.
    """

    @contextmanager
    def encoder() -> Iterator[Callable[[bytes], bytes]]:
        pairs = codec(ranks_path)
        with emptied_after(pairs.pieces, pairs.words):
            yield pairs.encode

    return _apply(docs.select(id, text), text, "ids", encoder)


def decode(encoded: DataFrame, ranks_path: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with a column ``decoded``: the bytes its ids stand for (NULL: empty)."""
    return _apply(encoded, ids, "decoded", lambda: nullcontext(partial(spell, read_ranks(ranks_path))), keep=True)


def _apply(frame: DataFrame, source: str, target: str, function: Callable[[], AbstractContextManager], keep: bool = False) -> DataFrame:
    """Add ``target``, the binary result for each value of ``source``, batch by batch."""
    names = [c for c in frame.columns if keep or c != source]
    schema = T.StructType([*(frame.schema[c] for c in names), T.StructField(target, T.BinaryType())])

    @tidy
    def run(batches: Batches) -> Batches:
        with function() as convert:
            for batch in batches:
                values = as_bytes(batch.column(source))
                first = size = 0
                made: list[bytes] = []
                for row in range(len(values)):
                    made.append(convert(values[row].as_py()))
                    size += len(made[-1])
                    if size >= OUTPUT_BYTES or row == len(values) - 1:
                        kept = [batch.column(c).slice(first, len(made)) for c in names]
                        yield pa.RecordBatch.from_arrays([*kept, pa.array(made, pa.binary())], [*names, target])
                        first, size, made = row + 1, 0, []

    return frame.mapInArrow(run, schema)
