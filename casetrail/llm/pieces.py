"""Encodings of words remembered by each Python worker.

Byte-pair encoders cut a text before every run of white space, and no merge
crosses a cut. The pieces between single spaces can therefore be encoded apart,
and common ones only once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

# Entries kept per worker, about 200 bytes each; a full memo starts afresh.
MEMO_ENTRIES = 1_000_000
# Longer words are rare, and encoded anew each time.
MEMO_WORD_BYTES = 64

# Control characters 1C-1F are white space for Python but not for the encoders.
_PIECES = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


@contextmanager
def emptied_after(*memos: dict) -> Iterator[None]:
    """Empty the memos when a partition ends: Spark keeps idle workers, and their memory, for later stages."""
    try:
        yield
    finally:
        for memo in memos:
            memo.clear()


class SpacedPieces(dict):
    """Memo of pieces that follow a single space, by their bytes without it.

    ``encode`` turns a piece with its white space into anything that can be
    joined. A piece that begins or ends in white space belongs to a longer run;
    it is held as None, and its text takes the exact way by ``_PIECES``.
    """

    def __init__(self, encode: Callable[[str], object]):
        super().__init__()
        self.encode = encode
        self.marks: dict[bytes, object] = {}

    def __missing__(self, piece: bytes):
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        body = piece.rstrip(b".,!?;:")
        if len(body) < len(piece) and body[-1:].isalnum():  # a cut lies between a letter or digit and a mark
            marks, found = piece[len(body) :], self[body]
            if found is not None and len(marks) < 4:
                if marks not in self.marks:
                    self.marks[marks] = self.encode(marks.decode())
                found = found + self.marks[marks]
            elif found is not None:
                found = found + self.encode(marks.decode())
        else:
            text = piece.decode()
            found = None if not text or text[0].isspace() or text[-1].isspace() else self.encode(" " + text)
        if len(piece) <= MEMO_WORD_BYTES:
            self[piece] = found
        return found

    def parts(self, text: bytes) -> list:
        """The encodings of the text's pieces in order."""
        first, *rest = text.split(b" ")
        head, found = first.decode(), list(map(self.__getitem__, rest))
        if None in found or not head or head[-1].isspace():
            return [self.encode(piece) for piece in _PIECES.findall(text.decode())]
        return [self.encode(head), *found]
