"""Token counts of texts of any length.

A long text is encoded in overlapping chunks. Two neighbouring encodings agree
from a stable boundary on: a place inside the overlap where both start a token
and where white space follows other text, which the encoder always cuts. The
counts are spliced there. If an overlap has no such place, it is widened.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from casetrail.llm.pieces import SpacedPieces, emptied_after
from casetrail.llm.text_bytes import as_bytes

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 256


class TokenCounter:
    def __init__(self, tokenizer: Tokenizer, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer, self.chunk, self.overlap = tokenizer, chunk, overlap
        self.pieces = SpacedPieces(lambda piece: len(tokenizer.encode(piece, add_special_tokens=False).ids))

    def count(self, text: bytes) -> int:
        if len(text) > self.chunk and len(decoded := text.decode()) > self.chunk:
            return self._count_long(decoded)
        return sum(self.pieces.parts(text)) if text else 0

    def _starts(self, text: str, begin: int, end: int) -> list[int]:
        """Where the tokens of one chunk start, in characters of the whole text."""
        found = self.tokenizer.encode(text[begin:end], add_special_tokens=False)
        return [begin + start for start, _ in found.offsets]

    def _count_long(self, text: str) -> int:
        total, begin, counted_from, overlap = 0, 0, 0, self.overlap
        end = min(len(text), self.chunk + overlap)
        left = self._starts(text, begin, end)
        while end < len(text):
            next_begin = end - overlap
            next_end = min(len(text), next_begin + self.chunk + self.overlap)
            right = self._starts(text, next_begin, next_end)
            boundary = self._stable(text, left, right, max(counted_from, next_begin))
            if boundary is None:
                # No agreement yet: read the left chunk further and overlap more.
                overlap *= 2
                end = min(len(text), end + overlap)
                left = self._starts(text, begin, end)
                continue
            total += sum(counted_from <= start < boundary for start in left)
            begin, end, left, counted_from, overlap = next_begin, next_end, right, boundary, self.overlap
        return total + sum(start >= counted_from for start in left)

    @staticmethod
    def _stable(text: str, left: list[int], right: list[int], after: int) -> int | None:
        """The last common token start that white space opens after other text."""
        both = set(left).intersection(right)
        cuts = (at for at in both if at > after and text[at].isspace() and not text[at - 1].isspace())
        return max(cuts, default=None)


@lru_cache(maxsize=1)
def counter(path: str) -> TokenCounter:
    """One counter per Python worker."""
    return TokenCounter(Tokenizer.from_file(path))


def count_tokens(docs: DataFrame, tokenizer_path: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    A NULL or empty text has none of either. Special strings in a text count as
    the tokenizer takes them by default; no special token is added. Repeated rows
    each get a row; other columns are left out.
    """
    schema = T.StructType(
        [docs.schema[id], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(tokenizer_path)
        with emptied_after(tokens.pieces):
            for batch in batches:
                texts = as_bytes(batch.column(text))
                sizes, counts = [], []
                for value in texts:
                    raw = value.as_py()
                    sizes.append(len(raw))
                    counts.append(tokens.count(raw))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(id), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())], schema.names
                )

    return docs.select(id, text).mapInArrow(run, schema)
