"""Arrow text columns as flat byte arrays, and hashes over them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_STEP = 0xD1342543DE82EF95  # odd, so it has an inverse modulo 2**64
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)


def as_bytes(column: pa.Array) -> pa.Array:
    """A text column as binary with 64-bit offsets; NULL counts as empty."""
    return pc.fill_null(column.cast(pa.binary()).cast(pa.large_binary()), b"")


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, bounds)`` of consecutive row ranges.

    Row ``first + i`` is ``bytes[bounds[i]:bounds[i + 1]]``. A range ends before
    it exceeds ``limit`` bytes; a single longer text is a range of its own.
    """
    flat = as_bytes(column)
    if not len(flat):
        return
    bounds = np.frombuffer(flat.buffers()[1], np.int64, len(flat) + 1, flat.offset * 8)
    data = np.frombuffer(flat.buffers()[2], np.uint8) if flat.buffers()[2] is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(flat):
        last = int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(flat))
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the whole range (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * _MULTIPLIER
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


class RollingHash:
    """64-bit hashes of any byte range, from one running sum over the bytes.

    ``fold`` maps every byte value to the one it is hashed as.
    """

    def __init__(self, fold: np.ndarray | None = None):
        codes = mix(np.arange(1, 257, dtype=np.uint64))
        self.codes = codes if fold is None else codes[fold]
        self.up = self.down = np.ones(0, np.uint64)

    def _powers(self, size: int) -> None:
        if len(self.up) < size:
            with np.errstate(over="ignore"):
                for name, step in (("up", _STEP), ("down", _STEP_INVERSE)):
                    powers = np.full(size, np.uint64(step))
                    powers[0] = 1
                    setattr(self, name, np.multiply.accumulate(powers))

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Running sums that ``ranges`` takes its hashes from."""
        self._powers(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.up[: len(data)], out=sums[1:])
        return sums

    def ranges(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each range; equal bytes give equal hashes wherever they start."""
        return mix((sums[ends] - sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))
