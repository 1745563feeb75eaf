"""Documents whose sets of word n-grams are similar, by partitioned signatures.

Sets of up to a given size and similarity differ in a bounded number of elements.
The domain of hashed n-grams is cut into more partitions than that, so that some
hold the same elements in both sets; each set signs every partition. To spare one
signature per possible difference, partitions come in groups that tolerate one
difference, and the subsets left without one of the group's parts are enumerated.

Sets are signed within bands of equal size, with the next band's partitions as well,
so that any two that can be similar sign the same partitions once. Sets that share a
signature meet at the first of them and are compared there by small sketches that never
part two similar sets. Sets that these link, directly or through others, are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casetrail.functions.components import connected_components
from casetrail.llm.sizes import small_side
from casetrail.llm.text_bytes import RollingHash, mix, text_slices
from casetrail.llm.workers import tidy
from casetrail.session import stored

# Parts of a group of partitions, and the differences a group tolerates.
PARTS, TOLERATED = 3, 1
SUBSETS = np.array(list(combinations(range(PARTS), PARTS - TOLERATED)))
# Sets of one cluster and band that are compared with as many others in one task.
BLOCK_SETS = 512
# The same for sketches, which take far less memory than whole sets.
BLOCK_SKETCHES = 4096
# Sets of a larger cluster and band that all others are compared with first.
HUBS = 64
# Distinct shared n-grams multiplied at a time.
BLOCK_GRAMS = 4096

BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
FOLD = np.arange(256)
FOLD[65:91] += 32  # A-Z count as a-z


@dataclass(frozen=True)
class Band:
    """The shared signing scheme of all sets whose size lies in this band or the one below."""

    index: int
    largest: int
    numerator: int
    denominator: int

    @cached_property
    def groups(self) -> tuple[int, int]:
        """Number of groups of partitions, and of those that may hold an empty subset.

        With ``spare`` groups more than differences can spoil, at least one of the
        groups that agree has no empty subset unless a set has over ``spare`` groups
        with one. Only such sets must sign empty subsets.
        """
        differences = 2 * self.largest * (self.denominator - self.numerator) // (self.denominator + self.numerator)
        needed = differences // (TOLERATED + 1) + 1
        spare = 0
        while True:
            per_part = self.largest / ((needed + spare) * PARTS)
            expected = (needed + spare) * PARTS * math.exp(-per_part * (PARTS - TOLERATED))
            if spare >= min(needed, expected + 3 * math.sqrt(expected)) or self.largest < 4:
                return needed + spare, spare
            spare += 1

    @cached_property
    def edges(self) -> np.ndarray:
        """Where the parts, ranges of the hashed domain, end; the last one's end is left out."""
        parts = self.groups[0] * PARTS
        return np.array([i * (1 << 64) // parts for i in range(1, parts)], np.uint64)

    @cached_property
    def places(self) -> np.ndarray:
        """A hash for each subset of parts in each group."""
        groups = np.arange(self.groups[0], dtype=np.uint64)[:, None] * np.uint64(64)
        return mix(groups + np.arange(len(SUBSETS), dtype=np.uint64) + np.uint64(self.index << 40))

    def signatures(self, grams: np.ndarray) -> np.ndarray:
        """One 64-bit signature for each subset of parts in each group; ``grams`` ascend."""
        groups, spare = self.groups
        bounds = np.concatenate([[0], np.searchsorted(grams, self.edges), [len(grams)]])
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams))])[bounds]
        signed = mix(np.diff(sums).reshape(groups, PARTS)[:, SUBSETS].sum(2) + self.places)
        filled = np.diff(bounds).reshape(groups, PARTS)[:, SUBSETS].any(2)
        return signed.ravel() if (~filled.all(1)).sum() > spare else signed[filled]


class Scheme:
    """Bands for pairs with ``denominator * shared >= numerator * united`` elements."""

    def __init__(self, numerator: int, denominator: int):
        self.numerator, self.denominator = numerator, denominator
        self.first = [1]  # smallest size of each band
        self.bands: list[Band] = []

    def of(self, size: int) -> tuple[Band, Band]:
        """The bands that a set of ``size`` elements signs in: its own and the next."""
        while len(self.bands) < 2 or self.bands[-2].largest < size:
            # No set similar to one of this band is larger than those of the next.
            self.first.append(self.first[-1] * self.denominator // self.numerator + 1)
            self.bands.append(Band(len(self.bands), self.first[-1] - 1, self.numerator, self.denominator))
        own = int(np.searchsorted(self.first, size, "right")) - 1
        return self.bands[own], self.bands[own + 1]


def _gram_sets(column: pa.Array, words: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """``(first row, ascending distinct n-gram hashes of each row)``, slice by slice."""
    hashes = RollingHash(FOLD)
    for first, data, bounds in text_slices(column):
        full = ~BLANK[data]
        opens, closes = full.copy(), full.copy()
        opens[1:] &= ~full[:-1]
        closes[:-1] &= ~full[1:]
        edges = bounds[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        opens[edges] = full[edges]
        closes[edges - 1] = full[edges - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        word = hashes.ranges(hashes.sums(data), starts, ends)
        grams = np.zeros(max(0, len(word) - words + 1), np.uint64)
        for i in range(words):
            grams = mix(grams + word[i : i + len(grams)])
        at = np.searchsorted(starts, bounds)
        sets = []
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            if b - a >= words:
                sets.append(np.unique(grams[a : b - words + 1]))
            elif b > a:  # fewer words: the whole sequence is the one element
                one = np.full(1, b - a, np.uint64)
                for i in range(a, b):
                    one = mix(one + word[i])
                sets.append(one)
            else:
                sets.append(grams[:0])
        yield first, sets


def _set_id(grams: np.ndarray) -> int:
    return int(mix(mix(grams).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(grams))).view(np.int64)[0])


def _sketch(grams: np.ndarray, largest: int) -> bytes:
    """Whether each of a power of two of cells holds an odd number of elements, a bit each.

    Two sketches differ in no more bits than the sets do in elements. The halves of a
    sketch, combined by exclusive or, are the sketch of half as many cells.
    """
    cells = max(64, 1 << largest.bit_length())
    held = np.bincount((grams & np.uint64(cells - 1)).astype(np.int64), minlength=cells)
    return np.packbits((held & 1).astype(np.uint8)).tobytes()


def similar_documents(
    docs: DataFrame, words: int, numerator: int, denominator: int, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` (the smallest id linked, directly or not).

    A document's set holds its distinct runs of ``words`` words; A-Z count as a-z and only
    ASCII white space parts words. Shorter texts are one element; NULL, empty and blank texts
    have none and are linked with nothing. Two documents link when ``denominator * shared >=
    numerator * united``. Rows without an id are left out, as are other columns; every other
    row is returned, and rows with one id belong to one component only if their texts link.
    """
    texts = docs.where(F.col(id).isNotNull()).select(id, text)

    @tidy
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scheme = Scheme(numerator, denominator)
        for batch in batches:
            for first, sets in _gram_sets(batch.column(text), words):
                bands = [scheme.of(len(s))[0] if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(id).slice(first, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                        pa.array([band and band.index for band in bands], pa.int32()),
                        pa.array([band and _sketch(s, band.largest) for s, band in zip(sets, bands)], pa.binary()),
                    ],
                    measured.names,
                )

    measured = T.StructType([docs.schema[id]]).add("n_shingles", "long").add("set_id", "long").add("band", "integer").add("sketch", "binary")
    sizes = stored(texts.mapInArrow(measure, measured))
    meetings = stored(_meetings(texts, text, words, numerator, denominator))
    sets = stored(
        sizes.join(meetings.select("set_id").distinct(), "set_id")
        .groupBy("set_id", "band", "n_shingles")
        .agg(F.min(id).alias(id), F.first("sketch").alias("sketch"))
    )
    maybe = _linked_sets(
        meetings.join(sets.select("set_id", "band"), "set_id"),
        lambda placed: _compared_sketches(placed, sets, numerator, denominator),
        BLOCK_SKETCHES,
    )
    closer = connected_components(maybe, "a", "b").select(F.col("node").alias("set_id"), F.col("component").alias("cluster"))
    links = _linked_sets(
        sets.drop("n_shingles", "sketch").join(closer, "set_id"),
        lambda placed: _compared(texts, placed, id, text, words, numerator, denominator),
        BLOCK_SETS,
    )
    joined = connected_components(links, "a", "b").select(F.col("node").alias("set_id"), F.col("component").alias("root"))
    rooted = stored(sizes.drop("sketch").join(joined, "set_id", "left").withColumn("root", F.coalesce("root", "set_id")))
    least = rooted.where(F.col("root").isNotNull()).groupBy("root").agg(F.min(id).alias("component_id"))
    return rooted.join(least, "root", "left").select(id, "n_shingles", F.coalesce("component_id", id).alias("component_id"))


def _meetings(texts: DataFrame, text: str, words: int, numerator: int, denominator: int) -> DataFrame:
    """``set_id`` and ``cluster`` of the sets that share signatures with others.

    The sets of a signature form part of the cluster named by the first of them. A set is in
    several clusters, but chance signatures in common never chain clusters into one.
    """

    @tidy
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scheme = Scheme(numerator, denominator)
        for batch in batches:
            seen: set[int] = set()
            for _, sets in _gram_sets(batch.column(text), words):
                found, owners = [], []
                for grams in sets:
                    if len(grams) and (owner := _set_id(grams)) not in seen:  # copies sign once a batch
                        seen.add(owner)
                        for band in scheme.of(len(grams)):
                            found.append(band.signatures(grams))
                            owners.append(np.full(len(found[-1]), owner, np.int64))
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(owners))], ["signature", "set_id"]
                    )

    @tidy
    def star(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each set of a shared signature with the first one, in rows sorted by both; needs no more than a batch at once."""
        last = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            signature, owner = (np.concatenate([last[i], batch.column(i).to_numpy()]) for i in (0, 1))
            opens = np.concatenate([[True], signature[1:] != signature[:-1]])
            first = owner[np.maximum.accumulate(np.where(opens, np.arange(len(owner)), 0))]
            a, b = first[first != owner], owner[first != owner]
            _, once = np.unique(mix(a.view(np.uint64)) + b.view(np.uint64), return_index=True)
            alone = np.unique(a)
            met = np.concatenate([a[once], alone]), np.concatenate([b[once], alone])
            yield pa.RecordBatch.from_arrays([pa.array(met[0]), pa.array(met[1])], ["cluster", "set_id"])
            last = signature[-1:], first[-1:]

    signed = texts.select(text).mapInArrow(sign, "signature long, set_id long")
    ordered = signed.repartition("signature").sortWithinPartitions("signature", "set_id")
    return ordered.mapInArrow(star, "cluster long, set_id long").distinct()


def _linked_sets(sets: DataFrame, compared: Callable[[DataFrame], DataFrame], block: int) -> DataFrame:
    """Links that ``compared`` finds between sets of one cluster, enough of them to connect all.

    A small cluster meets as a whole, a larger one band by band. There every set first
    meets a few hubs. Most near copies of one text are connected by that, and two sets
    that are need no comparison; the others meet every set.
    """
    totals = sets.groupBy("cluster").agg(F.count(F.lit(1)).alias("total"))
    sets = stored(sets.join(totals, "cluster"))
    # A pair meets in the band of its larger set, where the smaller one is a guest if it has another.
    whole = F.array(F.struct(F.lit(-1).alias("band"), F.lit(True).alias("own")))
    bands = F.array(
        F.struct("band", F.lit(True).alias("own")), F.struct((F.col("band") + 1).alias("band"), F.lit(False).alias("own"))
    )
    members = sets.withColumn("in", F.explode(F.when(F.col("total") <= block, whole).otherwise(bands)))
    members = members.drop("band", "total").select("*", "in.*").drop("in")
    counts = members.groupBy("cluster", "band").agg(F.count(F.lit(1)).alias("n"), F.bool_or("own").alias("needed"))
    members = stored(members.join(counts.where("needed AND n > 1"), ["cluster", "band"]))

    hub = F.pmod(F.xxhash64("set_id"), F.col("n")) < HUBS
    links = stored(compared(_placed(members.withColumn("open", (F.col("n") <= block) | hub), block)))
    large = members.where(F.col("n") > block)
    if large.isEmpty():
        return links
    joined = connected_components(links, "a", "b").select(F.col("node").alias("set_id"), "component")
    rooted = stored(large.join(joined, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")))
    sized = rooted.groupBy("cluster", "band", "component").agg(F.count(F.lit(1)).alias("held"))
    largest = sized.groupBy("cluster", "band").agg(F.max_by("component", F.struct("held", "component")).alias("largest"))
    rest = rooted.join(largest, ["cluster", "band"]).withColumn("open", F.col("component") != F.col("largest"))
    # Components stand for the links they came from, so joining them again takes few rounds.
    found = joined.where("set_id != component").select(F.col("set_id").alias("a"), F.col("component").alias("b"))
    return found.unionByName(stored(compared(_placed(rest, block))))


def _placed(members: DataFrame, block_sets: int) -> DataFrame:
    """``members`` with the tasks each takes part in, so that every pair of a cluster and band
    meets in one of them, but for pairs in which neither set is ``open``."""
    group = ["cluster", "band"]
    blocks = members.groupBy(group).agg(
        F.ceil(F.count_if("open") / block_sets).cast("int").alias("open_blocks"),
        F.ceil(F.count_if(~F.col("open")) / block_sets).cast("int").alias("other_blocks"),
    )
    # Two blocks meet in one task: a set goes to as many tasks as there are blocks for it to meet.
    spread = F.xxhash64("set_id", F.lit(1))
    block = F.when(F.col("open"), F.pmod(spread, "open_blocks")).otherwise(F.col("open_blocks") + F.pmod(spread, "other_blocks")).cast("int")
    last = F.col("open_blocks") - 1 + F.when(F.col("open"), F.col("other_blocks")).otherwise(0)
    tasks = F.transform(
        F.sequence(F.lit(0), last),
        lambda other: F.struct("set_id", *group, F.least(block, other).alias("low"), F.greatest(block, other).alias("high")),
    )
    return members.join(blocks.where("open_blocks > 0"), group).withColumn("tasks", tasks)


def _compared_sketches(placed: DataFrame, sets: DataFrame, numerator: int, denominator: int) -> DataFrame:
    """Links among the sets of each task that their sketches allow to be similar."""

    @tidy
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tasks in _whole_tasks(batches):
            task, sizes = tasks["task"].to_numpy(), tasks["n_shingles"].to_numpy()
            sketches, roots = tasks["sketch"].to_pylist(), np.arange(len(task))
            bounds = [0, *(np.flatnonzero(np.diff(task)) + 1).tolist(), len(task)]
            for a, b in zip(bounds[:-1], bounds[1:]):
                width = min(map(len, sketches[a:b]))
                cells = np.stack([_folded(sketch, width) for sketch in sketches[a:b]])
                root = roots[a:b]
                for i in range(b - a - 1):
                    apart = np.bitwise_count(cells[i + 1 :] ^ cells[i]).sum(1, dtype=np.int64)
                    allowed = (denominator + numerator) * apart <= (denominator - numerator) * (sizes[a + i] + sizes[a + i + 1 : b])
                    joined = root[i + 1 :][allowed]
                    if (joined != root[i]).any():
                        joined = np.append(joined, root[i])
                        root[np.isin(root, joined)] = joined.min()
            yield pa.RecordBatch.from_pandas(_links(tasks["set_id"].to_numpy(), roots), preserve_index=False)

    # The number of a task is hashed: two that fall together only cost some comparisons more.
    number = F.xxhash64("task.cluster", "task.band", "task.low", "task.high").alias("task")
    rows = placed.select("set_id", "tasks").join(sets.select("set_id", "n_shingles", "sketch"), "set_id")
    rows = rows.select("set_id", "n_shingles", "sketch", F.explode("tasks").alias("task")).select(number, "set_id", "n_shingles", "sketch")
    return rows.repartition("task").sortWithinPartitions("task").mapInArrow(compare, "a long, b long")


def _whole_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``task``, cut only between tasks."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        task = batch.column("task").to_numpy()
        if held and len(task) and held[-1].column("task")[-1].as_py() != task[0]:
            yield pa.Table.from_batches(held)
            held = []
        starts = np.flatnonzero(np.diff(task)) + 1
        if len(starts):
            yield pa.Table.from_batches([*held, batch.slice(0, starts[-1])])
            held, batch = [], batch.slice(starts[-1])
        if batch.num_rows:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _folded(sketch: bytes, width: int) -> np.ndarray:
    cells = np.frombuffer(sketch, np.uint64)
    while cells.nbytes > width:
        cells = cells[: len(cells) // 2] ^ cells[len(cells) // 2 :]
    return cells


def _compared(
    texts: DataFrame, placed: DataFrame, id: str, text: str, words: int, numerator: int, denominator: int
) -> DataFrame:
    """Links among the sets of each task that are similar indeed."""
    places = stored(placed.groupBy(id).agg(F.flatten(F.collect_list("tasks")).alias("places")))
    gathered = pa.schema(
        [("set_id", pa.int64()), ("cluster", pa.int64()), *((n, pa.int32()) for n in ("band", "low", "high")), ("grams", pa.binary())]
    )

    @tidy
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in _gram_sets(batch.column(text), words):
                for places, grams in zip(batch.column("places").slice(first, len(sets)).to_pylist(), sets):
                    own = _set_id(grams) if len(grams) else None  # an id may have several texts
                    rows = [place | {"grams": grams.tobytes()} for place in places if place["set_id"] == own]
                    yield pa.RecordBatch.from_pylist(rows, gathered)

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        grams = [np.frombuffer(g, np.uint64) for g in frame["grams"]]
        return _links(frame["set_id"].to_numpy(), _linked(grams, numerator, denominator))

    task = "set_id long, cluster long, band int, low int, high int, grams binary"
    met = texts.join(small_side(places), id).select("places", text).mapInArrow(gather, task)
    return met.groupBy("cluster", "band", "low", "high").applyInPandas(compare, "a long, b long")


def _links(owners: np.ndarray, roots: np.ndarray) -> pd.DataFrame:
    moved = roots != np.arange(len(roots))
    return pd.DataFrame({"a": owners[moved], "b": owners[roots[moved]]})


def _linked(grams: list[np.ndarray], numerator: int, denominator: int) -> np.ndarray:
    """For each set, the position of the first set it is connected with by similar pairs."""
    sizes = np.array([len(g) for g in grams], np.int64)
    owner, every = np.repeat(np.arange(len(grams)), sizes), np.concatenate(grams)
    _, gram, count = np.unique(every, return_inverse=True, return_counts=True)
    owner, gram = owner[count[gram] > 1], gram[count[gram] > 1]  # n-grams of one set alone are shared by no pair
    _, gram = np.unique(gram, return_inverse=True)
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    shared = np.zeros((len(grams), len(grams)), np.float32)
    for first in range(0, int(gram[-1]) + 1 if len(gram) else 0, BLOCK_GRAMS):
        a, b = np.searchsorted(gram, [first, first + BLOCK_GRAMS])
        held = np.zeros((len(grams), BLOCK_GRAMS), np.float32)
        held[owner[a:b], gram[a:b] - first] = 1
        shared += held @ held.T
    shared = shared.astype(np.int64)
    return _roots(denominator * shared >= numerator * (sizes[:, None] + sizes - shared))


def _roots(similar: np.ndarray) -> np.ndarray:
    """The first row that each is connected with."""
    roots = np.arange(len(similar))
    while True:
        least = np.where(similar, roots, len(roots)).min(1)
        least = np.minimum(least, roots)[np.minimum(least, roots)]
        if (least == roots).all():
            return roots
        roots = least
