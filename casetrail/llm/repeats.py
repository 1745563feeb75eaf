"""Long byte strings that occur more than once, found by sorting sparse suffixes.

Every string of ``span`` bytes is looked after by one anchor: the place in it whose
next ``CORE`` bytes hash lowest. Equal strings have their anchors at the same place,
so only suffixes that start at anchors need sorting, and of those only the ones whose
core occurs again. Tasks sort their suffixes into runs, front-coded by the length of
the prefix shared with the one before. Runs that may hold equal suffixes meet in one
task, where a loser tree merges them; it carries the known common prefixes along and
never compares them again. Strings that start before the anchor are equal if the bytes
up to the anchor and enough of the common prefix are.

Strings of so many words are found the same way, with every word as a code of
``WORD_CODE`` bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrail.llm.text_bytes import RollingHash, as_bytes, mix, text_slices
from casetrail.llm.workers import Batches, tidy
from casetrail.session import stored

SPAN = 400
CORE = 64
# Bytes of the hash that stands for a word.
WORD_CODE = 8
# Suffixes that meet in one task on average.
MERGE_ROWS = 30_000

KEY = ["doc_id", "text_id"]


def _anchors(data: np.ndarray, bounds: np.ndarray, hashes: RollingHash, span: int) -> tuple[np.ndarray, ...]:
    """``at``, ``low``, ``high``, ``core`` and row of each anchor of the texts in ``data``.

    The spans that start from ``low`` to ``high`` are those it looks after.
    """
    if len(data) < span:
        return (np.zeros(0, np.int64),) * 5
    reach = span - CORE + 1  # cores that start inside one span
    starts = np.arange(len(data) - CORE + 1)
    cores = hashes.ranges(hashes.sums(data), starts, starts + CORE)
    # The upper half orders, the lower half tells the place: of equal cores the first wins.
    ranked = (cores & np.uint64(0xFFFFFFFF00000000)) | starts.astype(np.uint64)
    blocks = np.full(-(-len(ranked) // reach) * reach, np.uint64(0xFFFFFFFFFFFFFFFF))
    blocks[: len(ranked)] = ranked
    blocks = blocks.reshape(-1, reach)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    spans = len(data) - span + 1
    lowest = np.minimum(behind[:spans], ahead[reach - 1 : reach - 1 + spans])
    at = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    opens = np.ones(spans + 1, bool)
    opens[1:-1] = at[1:] != at[:-1]
    for edge in (bounds, bounds - span + 1):  # texts begin, and no more spans fit in
        opens[edge[(edge >= 0) & (edge < spans)]] = True
    low = np.flatnonzero(opens)
    low, high = low[:-1], low[1:] - 1
    row = np.searchsorted(bounds, low, "right") - 1
    inside = low + span <= bounds[row + 1]
    low, high, row = low[inside], high[inside], row[inside]
    return at[low], low, high, cores[at[low]].view(np.int64), row


def _shared(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that share ``known`` bytes at least."""
    low, high = known, min(len(a), len(b))
    if a[low : low + 1] != b[low : low + 1]:
        return low
    if a[low:high] == b[low:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def front_code(suffixes: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """Prefix lengths shared with the one before, and the rest of each sorted suffix."""
    shared = [0] + [_shared(a, b, 0) for a, b in zip(suffixes, suffixes[1:])]
    return np.array(shared, np.uint16), [s[n:] for s, n in zip(suffixes, shared)]


def merge_runs(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs of ``(shared, rest)``; gives ``(run, shared with the one before)``.

    Each string in the tree knows what it shares with the last one given out, so two of
    them are compared only from there on, and only if they share equally much.
    """
    width = 1 << max(0, len(runs) - 1).bit_length()
    heads: list[bytes | None] = [None] * width
    known = [0] * width

    def advance(run: int) -> None:
        following = next(runs[run], None) if run < len(runs) else None
        if following is None:
            heads[run] = None
        else:
            known[run] = following[0]
            heads[run] = (heads[run] or b"")[: following[0]] + following[1]

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's known prefix is then the one shared with the winner."""
        if heads[a] is None or heads[b] is None:
            return (b, a) if heads[a] is None else (a, b)
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        same = _shared(heads[a], heads[b], known[a])
        if heads[a][same : same + 1] <= heads[b][same : same + 1]:
            known[b] = same
            return a, b
        known[a] = same
        return b, a

    for run in range(width):
        advance(run)
    losers = [0] * width
    winners = [0] * width + list(range(width))
    for node in range(width - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if width > 1 else 0
    while heads[best] is not None:
        yield best, known[best]
        advance(best)
        node = (best + width) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def _repeated(shared: np.ndarray, lefts: list[bytes], nearest: np.ndarray, farthest: np.ndarray, span: int) -> tuple[np.ndarray, ...]:
    """``(suffix, from, to)``: distances before the anchor at which repeated spans start.

    ``shared`` are the common prefixes of neighbouring sorted suffixes, ``lefts`` the bytes
    before them; distances from ``nearest`` to ``farthest`` belong to each.
    """
    count, deepest = len(lefts), int(farthest.max())
    before = np.zeros((deepest, count), np.uint8)
    for i, left in enumerate(lefts):
        before[: len(left), i] = np.frombuffer(left, np.uint8)[::-1]
    left_hash = np.zeros(count, np.uint64)
    since = np.full(count, -1)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for distance in range(deepest + 2):
        now = np.zeros(count, bool)
        alive = np.flatnonzero((nearest <= distance) & (distance <= farthest))
        if len(alive):
            alike = np.cumsum(shared < span - distance).astype(np.uint64)[alive]
            # Only one of the two is mixed: the sum of two mixed ones stays the same if they swap values.
            whole = left_hash[alive] + alike
            _, group, size = np.unique(whole, return_inverse=True, return_counts=True)
            now[alive] = size[group] > 1
        ended = np.flatnonzero((since >= 0) & ~now)
        found.append((ended, since[ended], np.full(len(ended), distance - 1)))
        since[ended] = -1
        since[now & (since < 0)] = distance
        if distance < deepest:
            left_hash = mix(left_hash + before[distance].astype(np.uint64) + np.uint64(1))
    return tuple(np.concatenate(x) for x in zip(*found))


def repeated_spans(docs: DataFrame, span: int = SPAN, coding: Callable[[Batches], Batches] = iter) -> DataFrame:
    """``doc_id``, ``text_id``, ``begin`` and ``end`` of bytes covered by repeated strings of ``span`` bytes.

    ``docs`` has a long ``doc_id``, ``text`` and ``text_id`` (a hash of the text). The
    ranges of one text may overlap. ``coding`` rewrites the texts of batches before they are
    searched; the ranges are those of the rewritten ones.
    """

    @tidy
    def anchor(batches: Batches) -> Batches:
        hashes = RollingHash()
        for batch in coding(batches):
            for first, data, bounds in text_slices(batch.column("text")):
                at, low, high, core, row = _anchors(data, bounds, hashes, span)
                begin = bounds[row]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(pa.array(first + row)) for c in KEY), *(pa.array(x - begin) for x in (at, low, high)), pa.array(core)],
                    [*KEY, "at", "low", "high", "core"],
                )

    anchors = stored(docs.mapInArrow(anchor, "doc_id long, text_id long, at long, low long, high long, core long"))
    again = anchors.groupBy("core").count().where("count > 1").select("core")
    kept = stored(anchors.join(again, "core"))
    buckets = kept.count() // MERGE_ROWS + 1
    places = kept.groupBy(*KEY).agg(
        F.collect_set(F.struct("at", "low", "high", F.pmod(F.xxhash64("core"), F.lit(buckets)).cast("int").alias("bucket"))).alias("places")
    )

    @tidy
    def sort(batches: Batches) -> Batches:
        """One front-coded run for each bucket from each slice of texts."""
        for batch in coding(batches):
            for first, data, bounds in text_slices(batch.column("text"), 8 << 20):
                raw, runs = data.tobytes(), {}
                for row, begin in enumerate(bounds[:-1].tolist()):
                    owner = [batch.column(c)[first + row].as_py() for c in KEY]
                    for place in batch.column("places")[first + row].as_py():
                        at, low, high = (begin + place[x] for x in ("at", "low", "high"))
                        entry = raw[at : high + span], raw[low:at], *owner, place["at"], at - high
                        runs.setdefault(place["bucket"], []).append(entry)
                coded = []
                for bucket, entries in runs.items():
                    entries.sort()
                    suffixes, lefts, *numbers = zip(*entries)
                    shared, rests = front_code(suffixes)
                    fresh = [i == 0 or lefts[i] != lefts[i - 1] for i in range(len(lefts))]
                    coded.append(
                        {
                            "bucket": bucket,
                            "shared": shared.tobytes(),
                            "rest_sizes": np.array([len(r) for r in rests], np.uint16).tobytes(),
                            "rests": b"".join(rests),
                            "left_sizes": np.array([len(x) for x in lefts], np.uint16).tobytes(),
                            "lefts": b"".join(x for x, new in zip(lefts, fresh) if new),
                            "fresh": np.array(fresh, np.uint8).tobytes(),
                            "numbers": np.array(numbers, np.int64).tobytes(),
                        }
                    )
                if coded:
                    yield pa.RecordBatch.from_pylist(coded, run_schema)

    names = ["shared", "rest_sizes", "rests", "left_sizes", "lefts", "fresh", "numbers"]
    run_schema = pa.schema([("bucket", pa.int32()), *((n, pa.binary()) for n in names)])

    def merge(runs: pd.DataFrame) -> pd.DataFrame:
        lefts, numbers, streams, offsets = [], [], [], [0]
        for run in runs.itertuples():
            shared = np.frombuffer(run.shared, np.uint16).tolist()
            streams.append(zip(shared, _cut(run.rests, np.frombuffer(run.rest_sizes, np.uint16))))
            sizes, fresh = np.frombuffer(run.left_sizes, np.uint16), np.frombuffer(run.fresh, np.uint8).astype(bool)
            distinct = list(_cut(run.lefts, sizes[fresh]))
            lefts += [distinct[i] for i in (np.cumsum(fresh) - 1).tolist()]
            numbers.append(np.frombuffer(run.numbers, np.int64).reshape(4, -1))
            offsets.append(len(lefts))
        order, shared, following = [], [], offsets[:-1].copy()
        for run, same in merge_runs(streams):
            order.append(following[run])
            shared.append(same)
            following[run] += 1
        doc, text, at, nearest = np.concatenate(numbers, 1)[:, order]
        ordered = [lefts[i] for i in order]
        farthest = np.array([len(x) for x in ordered])
        suffix, least, most = _repeated(np.array(shared), ordered, nearest, farthest, span)
        return pd.DataFrame(
            {"doc_id": doc[suffix], "text_id": text[suffix], "begin": at[suffix] - most, "end": at[suffix] - least + span}
        )

    sorted_runs = docs.join(places, KEY).mapInArrow(sort, "bucket int, " + ", ".join(f"{n} binary" for n in names))
    return sorted_runs.groupBy("bucket").applyInPandas(merge, "doc_id long, text_id long, begin long, end long")


def _cut(joined: bytes, sizes: np.ndarray) -> Iterator[bytes]:
    ends = np.cumsum(sizes, dtype=np.int64).tolist()
    return (joined[a:b] for a, b in zip([0, *ends], ends))


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of the texts in ``data`` begin and end; ASCII white space parts them."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    across = edges[inside[edges] & inside[edges + 1]]
    begins[across] = ends[across] = True
    return np.flatnonzero(begins), np.flatnonzero(ends)


def _word_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with each word replaced by its hash."""
    hashes = RollingHash()
    for batch in batches:
        for first, data, bounds in text_slices(batch.column("text")):
            begins, ends = _words(data, bounds)
            codes = hashes.ranges(hashes.sums(data), begins, ends)
            offsets = (np.searchsorted(begins, bounds) * WORD_CODE).astype(np.int32)
            coded = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(codes.tobytes())])
            others = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(first, len(coded)) for c in others), coded], [*others, "text"])


def _long_worded(words: int):
    """Keeps the texts with a string of ``SPAN`` bytes that holds fewer than ``words`` words between its ends."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keeps = []
            for _, data, bounds in text_slices(batch.column("text")):
                begins, ends = _words(data, bounds)
                for low, high in zip(bounds[:-1], bounds[1:]):
                    a, b = np.searchsorted(begins, (low, high)) if high - low >= SPAN else (0, 0)
                    opens, closes = np.r_[low, begins[a:b]], np.r_[ends[a:b], high]
                    last = np.minimum(np.arange(len(opens)) + words - 1, len(closes) - 1)
                    keeps.append(high - low >= SPAN and bool((closes[last] - opens >= SPAN).any()))
            yield batch.filter(pa.array(keeps, pa.bool_()))

    return keep


def remove_repeats(docs: DataFrame, whole_letters: bool = False, words: int | None = None) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary).

    Removed is every byte of ``text`` (as UTF-8) covered by a string of ``SPAN`` bytes that
    starts anywhere else too, in the same text or another; all occurrences go, judged on the
    input. ``n_spans`` counts the maximal removed ranges. With ``whole_letters``, ranges
    shrink to whole characters, so that ``kept`` is valid UTF-8. With ``words``, strings of
    so many words go too, however short; white space between them may differ. NULL counts as empty.
    Repeated rows are repeats of each other; rows without a ``doc_id`` are left out. Other
    columns stay, but those named like a result are replaced.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept"]
    docs = docs.drop(*added, "text_id").where(F.col("doc_id").isNotNull()).withColumn("text_id", F.xxhash64("text"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text_id", "text")
    if words is None:
        spans = repeated_spans(texts).groupBy(*KEY).agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    else:
        # Any other string of SPAN bytes holds enough words to be found by them.
        long_worded = stored(texts.mapInArrow(_long_worded(words), texts.schema))
        found = repeated_spans(long_worded).withColumn("coded", F.lit(False)).unionByName(
            repeated_spans(texts, words * WORD_CODE, _word_codes).withColumn("coded", F.lit(True))
        )
        spans = found.groupBy(*KEY).agg(F.collect_set(F.struct("begin", "end", "coded")).alias("spans"))

    @tidy
    def cut(batches: Batches) -> Batches:
        for batch in batches:
            flat, spans = as_bytes(batch.column("text")), batch.column("spans")
            others = [c for c in batch.schema.names if c != "spans"]
            for first in range(0, len(flat), 1000):
                rows = [_without(flat[i].as_py(), spans[i].as_py() or [], whole_letters) for i in range(first, min(first + 1000, len(flat)))]
                sizes, removed, counts, kept = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c).slice(first, len(rows)) for c in others),
                        *(pa.array(x, pa.int64()) for x in (sizes, removed, counts)),
                        pa.array(kept, pa.binary()),
                    ],
                    [*others, *added],
                )

    # A join by KEY puts these columns first.
    columns = [*KEY, *(c for c in docs.columns if c not in KEY)]
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)
    found = docs.join(spans, KEY, "left").mapInArrow(cut, f"{schema}, n_bytes long, n_removed long, n_spans long, kept binary")
    return found.drop("text_id")


def _merged(ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for begin, end in sorted(ranges):
        if merged and begin <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([begin, end])
    return merged


def _without(text: bytes, spans: list[dict], whole_letters: bool) -> tuple[int, int, int, bytes]:
    ranges = [(s["begin"], s["end"]) for s in spans if not s.get("coded")]
    if len(ranges) < len(spans):
        begins, ends = _words(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
        # Codes of different words may begin or end alike, so only whole ones count.
        for begin, end in _merged((-(-s["begin"] // WORD_CODE), s["end"] // WORD_CODE) for s in spans if s.get("coded")):
            ranges.append((int(begins[begin]), int(ends[end - 1])))
    merged = _merged(ranges)
    if whole_letters:
        for span in merged:
            while span[0] < len(text) and text[span[0]] & 0xC0 == 0x80:
                span[0] += 1
            while span[1] < len(text) and text[span[1]] & 0xC0 == 0x80:
                span[1] -= 1
    kept = b"".join(text[a:b] for a, b in zip([0, *(e for _, e in merged)], [*(b for b, _ in merged), len(text)]))
    return len(text), len(text) - len(kept), len(merged), kept
